"""Draws the documents that look most like a target corpus, by importance resampling.

Every run of one to a few words is a feature, hashed into a fixed number of
buckets. How much likelier a bucket is in the target than in the corpus is its
gain; a document's weight is the mean gain of its features. Adding Gumbel noise
to the weights and keeping the highest sums draws documents without
replacement, in proportion to their likeness. The noise comes from the
document's id and a seed, so a draw can be repeated.

Texts are read once: each document's buckets are written, and both the
corpus-wide counts and the weights come from that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from marketlens.session import materialize

#: Letters, digits and everything beyond ASCII, once A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Features whose bucket a worker remembers.
MEMORY = 200_000


def word_splitter() -> PreTokenizer:
    return Split(Regex(WORD), behavior="removed", invert=True)


class BucketMemory(dict):
    """The bucket of each feature, found out once."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        bucket = self[feature] = crc32(feature.encode()) % self.buckets
        return bucket


def feature_buckets(text: str, splitter: PreTokenizer, longest: int, memory: BucketMemory) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    pieces = PreTokenizedString(text.encode().lower().decode())  # bytes: only A-Z change
    splitter.pre_tokenize(pieces)
    words = [word for word, _, _ in pieces.get_splits(offset_type="byte")]  # the cheaper offsets
    features = words
    if longest > 1:
        joined = " ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words]).tolist()
        starts = [0, *ends]
        for size in range(2, longest + 1):  # a window goes from its first word's offset to its last one's
            features = features + [joined[a:b - 1] for a, b in zip(starts, ends[size - 1:], strict=False)]
    found = np.fromiter(map(memory.__getitem__, features), np.int32, len(features))
    if len(memory) > MEMORY:
        memory.clear()
    return len(words), found


def with_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``texts`` with ``text`` replaced by n_words and histogram: (bucket, n) of its features, by bucket."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter, memory = word_splitter(), BucketMemory(buckets)
        for batch in batches:
            words, sizes, bucket, times = [], [0], [], []
            for value in batch:
                n, found = feature_buckets(value.as_py() or "", splitter, longest, memory)
                own, repeats = np.unique(found, return_counts=True)
                words.append(n)
                sizes.append(len(own))
                bucket.append(own)
                times.append(repeats)
            cells = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(bucket or [[]]), pa.int32()), pa.array(np.concatenate(times or [[]]), pa.int64())],
                names=["bucket", "n"],
            )
            yield pa.StructArray.from_arrays(
                [pa.array(words, pa.int64()), pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), cells)],
                names=["n_words", "histogram"],
            )

    found = F.arrow_udf(count, "struct<n_words: long, histogram: array<struct<bucket: int, n: long>>>")("text")
    return texts.withColumn("text", found).select(
        *[c for c in texts.columns if c != "text"], "text.n_words", "text.histogram"
    )


def bucket_totals(counted: DataFrame) -> DataFrame:
    """How many features fall into each bucket: bucket, n."""
    return counted.select(F.inline("histogram")).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus.

    Both tables come from :func:`with_buckets`. One number for each bucket,
    whatever the size of the tables.
    """
    spark = corpus.sparkSession
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    s = bucket_totals(corpus).withColumnRenamed("n", "s")
    t = bucket_totals(target).withColumnRenamed("n", "t")
    rows = every.join(s, "bucket", "left").join(t, "bucket", "left").na.fill(0, ["s", "t"]).orderBy("bucket").toArrow()
    s, t = (rows.column(c).to_numpy().astype(object) for c in ("s", "t"))  # whole numbers of any size
    ratios = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratios.astype(float))).astype(np.int64)


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampled(
    documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
    seed: int = 2024, buckets: int = BUCKETS,
) -> DataFrame:
    """Weighs every document by its likeness to the target's texts and draws ``percent`` of them.

    Returns doc_id, n_words, n_features, weight, score and rank, one row per
    row of ``documents``. Of the documents with at least ``least_words`` words,
    the ``percent`` (rounded down) with the highest scores are drawn and
    ranked from 1, equal scores by doc_id; the others have no rank. Texts
    that are NULL or without words have no features and weigh 0. Documents
    without an id have no score and are never drawn. Rows that repeat an id
    are ranked one after the other. Other columns are not read.
    """
    counted = materialize(with_buckets(documents.select("doc_id", "text"), longest, buckets), "document_buckets")
    gains = bucket_gains(counted, with_buckets(target.select("text"), longest, buckets), buckets)
    return drawn(materialize(weighed(counted, gains, seed), "weighed_documents"), percent, least_words)


def weighed(counted: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight (the floored mean gain) and score of every counted document."""
    shared = counted.sparkSession.sparkContext.broadcast(gains)

    def add(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            cells = lists.flatten()
            n = cells.field("n").to_numpy()
            ends = np.cumsum(np.append(0, lists.value_lengths().to_numpy(zero_copy_only=False)))
            sums = [np.append(0, np.cumsum(x))[ends] for x in (n, n * shared.value[cells.field("bucket").to_numpy()])]
            yield pa.StructArray.from_arrays([pa.array(np.diff(x)) for x in sums], names=["n_features", "total"])

    summed = counted.select(
        "doc_id", "n_words", F.arrow_udf(add, "struct<n_features: long, total: long>")("histogram").alias("sums")
    ).select("doc_id", "n_words", "sums.*")
    down = F.expr("(total - pmod(total, n_features)) div n_features")
    return summed.withColumn("weight", F.when(F.col("n_features") > 0, down).otherwise(F.lit(0)).cast("long")).select(
        "doc_id", "n_words", "n_features", "weight", (F.col("weight") + noise("doc_id", seed)).alias("score")
    )


def drawn(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Adds the rank of the ``percent`` highest scores among documents of enough words; the others get NULL."""
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are thousandths of logarithms, so there are a few ten thousand different ones at most.
    tally = scored.where(able).groupBy("score").count().orderBy(F.desc("score")).toArrow()
    score, count = (tally.column(c).to_numpy() for c in ("score", "count"))
    wanted = int(count.sum()) * percent // 100
    before = np.cumsum(count) - count
    reached = before < wanted
    if not reached.any():
        return scored.withColumn("rank", F.lit(None).cast("long"))
    places = scored.sparkSession.createDataFrame(
        pa.table({"score": score[reached], "before": before[reached]})
    )
    high = F.coalesce(able & (F.col("score") >= int(score[reached][-1])), F.lit(False))
    order = Window.partitionBy("score").orderBy("doc_id", "n_words", "weight")
    place = F.col("before") + F.row_number().over(order)
    ranked = scored.where(high).join(F.broadcast(places), "score").withColumn("rank", F.when(place <= wanted, place))
    return scored.where(~high).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked.drop("before"))


def run_resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of the documents table by likeness to the benchmark table."""
    found = resampled(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    return found.select("doc_id", "n_features", "weight", "score", "rank")
