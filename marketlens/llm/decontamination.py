"""Finds benchmark passages in training documents by winnowing.

Of every ``SPAN`` consecutive words, the run of ``GRAM`` words with the
smallest hash is kept as a fingerprint, on both sides. Equal spans choose
equal fingerprints, so each shared span of ``SPAN`` words has a fingerprint in
common; joining on fingerprints finds them all. A hit is then extended word by
word to both sides and counts if at least ``SPAN`` words agree. Shorter items
have one fingerprint, their whole text, which is looked for at every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import ALPHANUMERIC, HashFilter, Words, read, row_key, without
from marketlens.session import materialize

SPAN, GRAM = 10, 5
#: Words on either side of a fingerprint that can lie in a span with it.
REACH = SPAN - GRAM

_MARKS = "array<struct<hash: long, size: int, at: int, before: array<long>, after: array<long>>>"


def winnow(words: Words) -> np.ndarray:
    """Starts of the fingerprints: the last smallest GRAM-run of every SPAN words."""
    grams, _ = words.sequences(GRAM)
    starts = np.flatnonzero(words.room() >= SPAN)
    best, at = grams[starts], starts.copy()
    for step in range(1, SPAN - GRAM + 1):
        other = grams[starts + step]
        better = other <= best
        best[better] = other[better]
        at[better] = starts[better] + step
    return np.unique(at)


def context(words: Words, at: np.ndarray, size: int, text: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Up to REACH words before (nearest first) and after each fingerprint, within its text."""
    low, high = words.bounds[text], words.bounds[text + 1]
    steps = np.arange(1, REACH + 1)
    sides = []
    for places, inside in (
        (at[:, None] - steps, at[:, None] - steps >= low[:, None]),
        (at[:, None] + size - 1 + steps, at[:, None] + size - 1 + steps < high[:, None]),
    ):
        offsets = np.concatenate([[0], np.cumsum(inside.sum(axis=1))])
        sides.append(pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(words.hashes[places[inside]].view(np.int64))
        ))
    return sides[0], sides[1]


def fingerprints(texts: pa.Array, short: list[int] | None, known: HashFilter | None) -> pa.Array:
    """Number of words and fingerprints of each text.

    Documents pass the lengths of the short items, to be looked for at every
    word, and the filter of all items' fingerprints. Items pass neither.
    """
    numbers, lists = [], []
    for words in read(texts, ALPHANUMERIC):
        counts = np.diff(words.bounds)
        found = [(GRAM, winnow(words), True)] if len(words.hashes) >= SPAN else []
        if short is None:
            whole = [(int(n), words.bounds[:-1][counts == n], False) for n in np.unique(counts[(counts > 0) & (counts < SPAN)])]
        else:
            whole = [(n, np.flatnonzero(words.room() >= n), False) for n in short]
        parts = []
        for size, at, winnowed in found + whole:
            if not len(at):
                continue
            hashes = words.sequences(size)[0][at]
            if known is not None:
                kept = known.may_hold(hashes)
                at, hashes = at[kept], hashes[kept]
            text = np.searchsorted(words.bounds, at, "right") - 1
            before, after = context(words, at, size, text)
            parts.append((text, pa.StructArray.from_arrays(
                [
                    pa.array(hashes.view(np.int64)),
                    # Winnowed runs and whole items of the same length are different things.
                    pa.array(np.full(len(at), 0 if winnowed else size, np.int32)),
                    pa.array((at - words.bounds[text]).astype(np.int32)), before, after,
                ],
                names=["hash", "size", "at", "before", "after"],
            )))
        numbers.append(counts)
        if parts:
            text = np.concatenate([t for t, _ in parts])
            order = np.argsort(text, kind="stable")
            marks = pa.concat_arrays([m for _, m in parts]).take(pa.array(order))
            offsets = np.searchsorted(text[order], np.arange(len(counts) + 1))
            lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), marks))
        else:
            lists.append(pa.nulls(len(counts)))
    marks = next((x.type for x in lists if not pa.types.is_null(x.type)), pa.null())
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(numbers), pa.int64()), pa.concat_arrays([x.cast(marks) for x in lists])],
        names=["n_words", "marks"],
    )


def marked(texts: DataFrame, short: list[int] | None = None, known: HashFilter | None = None) -> DataFrame:
    """``texts`` with its column ``text`` replaced by ``n_words`` and ``marks``."""
    shared = texts.sparkSession.sparkContext.broadcast((short, known))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield fingerprints(batch, *shared.value)

    found = F.arrow_udf(run, f"struct<n_words: long, marks: {_MARKS}>")("text")
    return texts.withColumn("text", found).select(*[c for c in texts.columns if c != "text"], "text.n_words", "text.marks")


def agreeing(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_other = F.array_position(same, False)
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document stand in a passage of the benchmark.

    Returns doc_id, row_key, n_words, n_hit and item_ids (distinct, as text,
    sorted), one row per row of ``documents``.
    NULL and empty texts have no words. Rows that repeat an id keep their own
    results; items that repeat an id count once, and items without an id mark
    words but are not listed. Columns other than ids and texts are not read.
    """
    items = materialize(
        marked(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"))
        .select("item_id", F.explode("marks").alias("item")), "benchmark_fingerprints",
    )
    short = [r[0] for r in items.select("item.size").where("size > 0").distinct().collect()]  # at most SPAN - 1
    known = HashFilter(items.select("item.hash"), "hash")
    documents = documents.select("doc_id", row_key().alias("row_key"), "text")
    scanned = materialize(marked(documents, short, known), "document_fingerprints")
    pairs = (
        scanned.select("row_key", F.explode("marks").alias("doc"))
        .join(items, (F.col("doc.hash") == F.col("item.hash")) & (F.col("doc.size") == F.col("item.size")))
        .withColumn("left", agreeing(F.col("doc.before"), F.col("item.before")))
        .withColumn("right", agreeing(F.col("doc.after"), F.col("item.after")))
    )
    whole = F.col("doc.size") > 0
    spans = pairs.where(whole | (F.col("left") + F.col("right") >= REACH)).select(
        "row_key", "item_id",
        F.when(whole, F.col("doc.at")).otherwise(F.col("doc.at") - F.col("left")).alias("first"),
        F.when(whole, F.col("doc.at") + F.col("doc.size") - 1)
        .otherwise(F.col("doc.at") + GRAM - 1 + F.col("right")).alias("last"),
    )
    hits = (
        spans.groupBy("row_key")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"),
        )
        .select("row_key", "item_ids", covered("spans").alias("n_hit"))
    )
    return (
        scanned.select("doc_id", "row_key", "n_words").join(hits, "row_key", "left")
        .select(
            "doc_id", "row_key", "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def covered(spans: str) -> Column:
    """How many words sorted (first, last) spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-1).alias("end"))
    return F.aggregate(
        spans, start,
        lambda acc, s: F.struct(
            (acc["total"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, acc["end"]), F.lit(0))).alias("total"),
            F.greatest(acc["end"], s["last"]).alias("end"),
        ),
        lambda acc: acc["total"],
    )


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of the benchmark, with all their columns."""
    return without(documents, contamination(documents, benchmark).where("n_hit > 0"))


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks the documents that hold passages of the benchmark table."""
    found = contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
