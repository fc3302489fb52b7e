"""Deals documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a key that keeps equal texts together. A sample, in
which a document's chance is proportional to its size, gives the quantiles at
which the key space is cut into ranges; ranges that turn out overfull are cut
again. Each range is ordered in its own task. With the ranges' totals this
gives every document its place in the whole order, and the order is cut into
shards by bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Documents in a range, about; ranges in any case; sampled keys per range.
RANGE_ROWS, LEAST_RANGES, SAMPLES = 500_000, 32, 200
#: Low bits of the key, which tell documents with equal texts apart.
OWN_BITS = 24


def sized(documents: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus one), text_crc32 and the ordering key."""
    text = F.coalesce("text", F.lit(""))
    group = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), OWN_BITS + 1), OWN_BITS)
    own = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << OWN_BITS) - 1))
    return documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), group.bitwiseOR(own).alias("key"),
    )


def quantiles(rows: DataFrame, total: int, n: int, count: int) -> np.ndarray:
    """``count - 1`` keys that part ``rows`` about equally, from a size-weighted sample.

    Half of a document's weight is its size, half is the same for all, so
    neither bytes nor a great many empty texts can fill one part.
    """
    weight = (F.col("size") / max(total, 1) + 1 / max(n, 1)) / 2 * (SAMPLES * count)
    chance = F.shiftrightunsigned(F.xxhash64("key", "text_crc32", F.lit("sample")), 11) / float(1 << 53)
    sample = rows.where(chance < weight).select("key", F.greatest(weight, F.lit(1.0)).alias("weight")).toArrow()
    keys, weights = (sample.column(c).to_numpy() for c in ("key", "weight"))
    order = np.argsort(keys)
    at = np.searchsorted(np.cumsum(weights[order]), weights.sum() * np.arange(1, count) / count)
    return keys[order][at[at < len(keys)]]


def at_groups(cuts: np.ndarray) -> np.ndarray:
    """Moves each cut to the start of its group of equal texts, unless the group has several cuts."""
    groups, counts = np.unique(cuts >> OWN_BITS, return_counts=True)
    alone = np.isin(cuts >> OWN_BITS, groups[counts == 1])
    return np.unique(np.where(alone, cuts >> OWN_BITS << OWN_BITS, cuts))


def range_of(spark: SparkSession, key: str, cuts: np.ndarray) -> Column:
    shared = spark.sparkContext.broadcast(cuts)

    def find(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in keys:
            yield pa.array(np.searchsorted(shared.value, part.to_numpy(zero_copy_only=False), "right"), pa.int64())

    return F.arrow_udf(find, "long")(key)


def shards(documents: DataFrame, count: int = 8, together: float = 0.02) -> DataFrame:
    """Deals all documents into ``count`` shards whose bytes are nearly equal.

    Returns doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0
    in each shard). Documents with equal texts share a shard. Only texts whose
    copies fill more than ``together`` of a shard are parted where equal bytes
    require it; shards may differ by about that share. A NULL text is as long as an empty
    one. Every row is dealt, repeated ones too; other columns are not read.
    """
    spark = documents.sparkSession
    rows = materialize(sized(documents), "sized_documents")
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(LEAST_RANGES, -(-n // RANGE_ROWS))
    cuts = at_groups(quantiles(rows, total, n, ranges))
    while True:
        placed = rows.withColumn("range", range_of(spark, "key", cuts))
        sums = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("range").toArrow()
        number, size, length = (sums.column(c).to_numpy() for c in ("range", "size", "n"))
        overfull = number[((size > 4 * total / ranges) | (length > 4 * max(n / ranges, 1))) & (length > 1)]
        if not len(overfull):
            break
        finer = [
            quantiles(placed.where(F.col("range") == int(r)), int(size[number == r][0]), int(length[number == r][0]), 4)
            for r in overfull
        ]
        more = np.unique(np.concatenate([cuts, *finer]))
        if len(more) == len(cuts):  # single documents fill these ranges
            break
        cuts = more

    offsets = spark.createDataFrame(
        [
            (int(r), int(b), int(p)) for r, b, p in
            zip(number, np.cumsum(size) - size, np.cumsum(length) - length, strict=True)
        ],
        "range long, bytes_before long, rows_before long",
    )
    order = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32", "size")
    group = Window.partitionBy("range", F.shiftright("key", OWN_BITS))
    own_middle = 2 * F.col("start") + F.col("size")
    group_middle = 2 * F.min("start").over(group) + F.sum("size").over(group)
    small = F.sum("size").over(group) <= together * total / count
    dealt = materialize(
        placed.join(F.broadcast(offsets), "range")  # one row per range
        .withColumn("start", F.col("bytes_before") + F.sum("size").over(order) - F.col("size"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(order) - 1)
        .withColumn("middle", F.when(small, group_middle).otherwise(own_middle))
        .select(
            "doc_id", "size", "text_crc32", "place",
            F.least(F.floor(F.col("middle") / (2 * max(total, 1) / count)), F.lit(count - 1)).cast("int").alias("shard"),
        ),
        "dealt_documents",
    )
    first = dealt.groupBy("shard").agg(F.min("place").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def run_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals the documents table into eight shards of nearly equal bytes."""
    dealt = shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
