"""Token counts per document, without shuffling words.

Words differ far less than texts do, so a count is mostly look-ups. Tier one
is a table of frequent words' token counts, of a fixed number of entries and
chosen from a bounded sample of texts, sent to every worker. Tier two is each worker's own memory of the
words it had to encode. Both only save work: every count is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tokenizer import MEMORY, load, marked_words, model_bytes

#: Words in the table that every worker gets, and texts that it is chosen from, about.
FREQUENT, SAMPLE_TEXTS = 50_000, 5_000
#: Longer words are encoded each time, never stored.
LONGEST_WORD = 64


def frequent_words(documents: DataFrame, size: int = FREQUENT, texts: int = SAMPLE_TEXTS) -> list[str]:
    """The most frequent words of a sample of about ``texts`` whole texts, or of all if there are no more."""
    chance = min(1.0, texts / max(documents.count(), 1))
    sample = documents.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < F.lit(chance * (1 << 53))).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(marked_words(value.as_py() or ""))
        words = [w for w in counts if len(w) <= LONGEST_WORD]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"]
        )

    elected = (
        sample.mapInArrow(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    )
    return [row.word for row in elected.select("word").collect()]


def token_counts(documents: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether they exceed ``limit``.

    Columns: doc_id, n_bytes, n_tokens, over_limit. A NULL text counts as
    empty. No begin or end token is counted. One row per input row, repeated
    ids included; columns other than doc_id and text are not read.
    """
    spark = documents.sparkSession
    model = model_bytes(model_path)
    sp = load(model)
    words = frequent_words(documents)
    table = dict(zip(words, map(len, sp.encode(words)), strict=True)) if words else {}
    table[""] = 1  # a single space at the end of a text
    shared = spark.sparkContext.broadcast((model, table))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, frequent = shared.value
        encoder, own = load(model), {}
        for texts in batches:
            totals = []
            for value in texts:
                parts = marked_words(value.as_py() or "")
                rare = [w for w in parts if w not in frequent]
                missing = list({w for w in rare if w not in own})
                own.update(zip(missing, map(len, encoder.encode(missing, num_threads=1)), strict=True))
                totals.append(sum(map(frequent.get, parts, repeat(0))) + sum(map(own.__getitem__, rare)))
                for word in missing:
                    if len(word) > LONGEST_WORD:
                        del own[word]
                if len(own) > MEMORY:
                    own.clear()
            yield pa.array(totals, pa.int64())

    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.arrow_udf(count, "long")("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts the tokens of every text of the documents table."""
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
