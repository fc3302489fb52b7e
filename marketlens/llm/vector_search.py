"""Exact top-k search by inner product over a vector-approximation file.

Every vector is written twice: exactly, and as one byte for each component, the
number of the cell that it lies in. A search scans only the bytes, which bound
every score from both sides. The kth highest lower bound of a query rules out all
vectors whose upper bound is below it; the exact vectors of the few others are
then read and ranked.

Queries go through the scan in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.words import HashFilter
from marketlens.session import materialize

#: Vectors in one block of cells, and bytes of the queries that are sent to all tasks at once.
BLOCK, QUERY_BYTES = 32_768, 16 << 20
CELLS = 256

_CELLS = "dims int, entries binary, ids binary, low binary, width binary, cells binary"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector, floor(scale * x) of each component, of all vectors with an id and only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    )


def without_needless(vectors: DataFrame, k: int) -> DataFrame:
    """Leaves out what can never be among the k best: of equal vectors, all but the k + 1 smallest ids.

    One more than k, as a query does not find itself.
    """
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return vectors.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")


def approximations(stored: DataFrame) -> DataFrame:
    """Blocks of vectors of equal length, reduced to cells: where they begin, how wide they are, and each vector's."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            entries, ids, vectors = (np.concatenate(part) for part in zip(*waiting.pop(dims), strict=True))
            low = vectors.min(axis=0).astype(np.float64)
            width = np.maximum((vectors.max(axis=0) - low) / CELLS, 1e-9)
            cells = np.minimum((vectors - low) / width, CELLS - 1).astype(np.uint8)
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), *(pa.array([x.tobytes()]) for x in (entries, ids, low, width, cells))],
                names=["dims", "entries", "ids", "low", "width", "cells"],
            )

        for batch in batches:
            entries, ids = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1))
            lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            begins = np.cumsum(lengths) - lengths
            for dims in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dims)
                for start in range(0, len(own), BLOCK):
                    some = own[start:start + BLOCK]
                    if sum(len(part[0]) for part in waiting.get(dims, ())) + len(some) > BLOCK:
                        yield block(dims)
                    waiting.setdefault(dims, []).append((entries[some], ids[some], values[begins[some][:, None] + np.arange(dims)]))
        for dims in list(waiting):
            yield block(dims)

    return stored.select("entry", "vec_id", "vector").mapInArrow(pack, _CELLS)


def bounded(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The vectors of one block that may be among a query's k best: query id, their places, lower and upper bounds."""
    centres = (low + (cells + 0.5) * width).T
    reach = np.abs(low) + CELLS * width
    for start in range(0, len(queries), 64):
        some = queries[start:start + 64].astype(np.float64)
        middle = some @ centres
        # Half a cell in every component, and what rounding can add.
        slack = np.abs(some) @ (width / 2 * (1 + 1e-6) + reach * 1e-12)
        for row, query_id in enumerate(query_ids[start:start + 64]):
            others = np.flatnonzero(ids != query_id)
            if not len(others):
                continue
            score = middle[row, others]
            count = min(k, len(others))
            least = np.partition(score, len(score) - count)[len(score) - count] - 2 * slack[row]
            near = score >= least
            yield int(query_id), others[near], score[near] - slack[row], score[near] + slack[row]


def candidates(cells: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """What a scan of the cells leaves for each of the queries, block by block: query_id, entry, lower, upper."""
    shared = cells.sparkSession.sparkContext.broadcast((query_ids, queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                entries, ids = (np.frombuffer(row[c], np.int64) for c in ("entries", "ids"))
                low, width = (np.frombuffer(row[c], np.float64) for c in ("low", "width"))
                own = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), len(low))
                for query_id, at, lower, upper in bounded(*shared.value, ids, low, width, own, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), query_id)), pa.array(entries[at]), pa.array(lower), pa.array(upper)],
                        names=["query_id", "entry", "lower", "upper"],
                    )

    return cells.where(F.col("dims") == queries.shape[1]).mapInArrow(scan, "query_id long, entry long, lower double, upper double")


def query_blocks(asked: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of queries of equal length, QUERY_BYTES at a time."""
    sizes = asked.groupBy(F.size("vector").alias("dims")).count().orderBy("dims").collect()
    for dims, count in sizes:
        parts = -(-count * max(dims, 1) * 8 // QUERY_BYTES)
        for part in range(parts):
            own = (F.size("vector") == dims) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)
            rows = asked.where(own).select("vec_id", "vector").toArrow()
            if rows.num_rows:
                values = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
                yield rows.column("vec_id").to_numpy().astype(np.int64), values.reshape(rows.num_rows, dims)


def inner_product(a: str, b: str) -> Column:
    return F.reduce(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def still_open(found: DataFrame, k: int) -> DataFrame:
    """The candidates whose upper bound reaches their query's kth highest lower bound: query_id, entry."""
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    certain = (
        found.select("query_id", "lower").withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= k)
        .groupBy("query_id").agg(F.min("lower").alias("least"), F.count("*").alias("n"))
    )
    # With fewer than k vectors in all, none can be ruled out.
    return found.join(certain, "query_id").where((F.col("upper") >= F.col("least")) | (F.col("n") < k)).select("query_id", "entry")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the highest integer inner product for every query.

    Both inputs have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id. Vectors that are NULL, lack
    an id or hold NULL or non-finite components take no part, and vectors are
    only compared with queries of their own length. Rows with a query's id are
    not its candidates; a query id that repeats is answered once. Scores are
    64-bit integers. Other columns are not read.
    """
    spark = vectors.sparkSession
    asked = materialize(whole_vectors(queries, scale).dropDuplicates(["vec_id"]), "queries")
    stored = without_needless(whole_vectors(vectors, scale), k).withColumn("entry", F.monotonically_increasing_id())
    stored = materialize(stored, "exact_vectors")
    cells = materialize(approximations(stored), "vector_cells")
    open_pairs = None
    for query_ids, block in query_blocks(asked):
        found = materialize(candidates(cells, query_ids, block, k), "bounded_vectors")
        left = materialize(still_open(found, k), "open_vectors")
        open_pairs = left if open_pairs is None else open_pairs.unionByName(left)
    if open_pairs is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Only vectors that some query still needs leave the file.
    needed = HashFilter(open_pairs.select(F.xxhash64("entry").alias("hash")), "hash")
    exact = stored.where(needed.passes(spark, F.xxhash64("entry")))
    scored = (
        open_pairs.join(exact, "entry")
        .join(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
        .select("query_id", "vec_id", inner_product("vector", "asked").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector (by id) among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
