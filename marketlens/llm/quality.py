"""Scores texts for quality with a quadratic discriminant over simple statistics.

Each text is reduced to a few statistics of its characters, words and lines,
transformed so that good texts form one compact cloud. Each class is described
by a mean and a covariance; a class covariance is shrunk towards that of both
classes, the more the fewer texts the class has. A text's evidence is the
difference of its two log-densities, from Mahalanobis distances with Cholesky
factors computed once. A logistic curve turns it into a score.

Texts are read once: learning and scoring both work on the written statistics.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, sqrt
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.calibration import fit_logistic
from marketlens.session import materialize

#: The shrunk covariance counts as if this many more texts had that of both classes.
PRIOR_TEXTS = 50
#: Added to every variance, so that a statistic that never varies does no harm.
LEAST_VARIANCE = 1e-4
#: Log-densities beyond this difference count as this; evidence is binned to BIN for the fit of the curve.
LARGEST, BIN = 200.0, 0.25

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:'\"-()"
_CALLS = b"!?"
_SPACES = b" \t\n\r\x0b\x0c"
_LETTERS = bytes(range(97, 123)) + bytes(range(128, 256))
_EVERY = bytes(range(256))
#: Everything that is none of the above: controls, brackets, signs.
_SIGNS = _EVERY.translate(None, _CAPITALS + _DIGITS + _STOPS + _CALLS + _SPACES + _LETTERS)

STATISTICS = (
    "length", "word_length", "capitals", "digits", "stops", "calls", "signs", "non_ascii",
    "repeated_words", "distinct_words", "top_word", "distinct_lines", "line_length",
)


def statistics(text: str) -> tuple[float, ...]:
    """The transformed statistics of one text, in the order of STATISTICS."""
    data = text.encode()
    size = max(len(data), 1)
    words = data.split()
    n = max(len(words), 1)
    lines = [line for line in data.split(b"\n") if line]
    counts = Counter(words)

    def share(kind: bytes) -> float:
        """The square root brings out small shares."""
        return sqrt((len(data) - len(data.translate(None, kind))) / size)

    return (
        log(1 + len(data)),
        log(1 + sum(map(len, words)) / n),
        share(_CAPITALS), share(_DIGITS), share(_STOPS), share(_CALLS), share(_SIGNS), share(_EVERY[128:]),
        sqrt(sum(map(eq, words, words[1:])) / n),
        log((1 + len(counts)) / (1 + n)) / log(2 + n),
        sqrt(max(counts.values(), default=0) / n),
        sqrt(len(set(lines)) / max(len(lines), 1)),
        log(1 + len(data) / max(len(lines), 1)),
    )


def measured(texts: Column | str) -> Column:
    """The statistics of a text column as array<float>; a NULL text counts as empty."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([statistics(value.as_py() or "") for value in batch], np.float32).ravel()
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows))

    return F.arrow_udf(measure, "array<float>")(texts)


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.float64).reshape(-1, len(STATISTICS))


@dataclass
class QualityModel:
    """Mean, inverse Cholesky factor and its log-determinant of each class, and the curve from evidence to score."""

    means: np.ndarray
    factors: np.ndarray
    scales: np.ndarray
    offset: float = 0.0
    slope: float = 0.0

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Log-density as a good text less that as a poor one."""
        density = [
            scale - (((x - mean) @ factor.T) ** 2).sum(axis=1) / 2
            for mean, factor, scale in zip(self.means, self.factors, self.scales, strict=True)
        ]
        return np.clip(density[1] - density[0], -LARGEST, LARGEST)


def class_moments(labelled: DataFrame) -> np.ndarray:
    """Sums of 1, x and all products of two statistics, for each class: shape (2, 1 + k, 1 + k)."""
    width = 1 + len(STATISTICS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width, width))
        for batch in batches:
            x = np.insert(matrix(batch.column(0)), 0, 1, axis=1)
            good = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for kind, rows in enumerate((x[~good], x[good])):
                total[kind] += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    sums = labelled.select("statistics", "quality").mapInArrow(add, "cell long, value double")
    rows = sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(2 * width * width)
    total[rows.column("cell").to_numpy()] = rows.column("value").to_numpy()
    return total.reshape(2, width, width)


def discriminant(moments: np.ndarray) -> QualityModel:
    """Means and shrunk covariances from :func:`class_moments`; a class without texts is that of both together."""

    def spread(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / max(sums[0, 0], 1)
        return mean, sums[1:, 1:] / max(sums[0, 0], 1) - np.outer(mean, mean)

    counts = moments[:, 0, 0]
    means, own = zip(*(spread(sums if sums[0, 0] else moments.sum(axis=0)) for sums in moments), strict=True)
    both = sum(n * covariance for n, covariance in zip(counts, own, strict=True)) / max(counts.sum(), 1)
    factors, scales = [], []
    for n, covariance in zip(counts, own, strict=True):
        shrunk = (n * covariance + PRIOR_TEXTS * both) / (n + PRIOR_TEXTS) + LEAST_VARIANCE * np.eye(len(both))
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        scales.append(-np.log(np.diag(lower)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(scales))


def evidence_of(spark: SparkSession, column: str, model: QualityModel) -> Column:
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array(shared.value.evidence(matrix(lists)))

    return F.arrow_udf(judge, "double")(column)


def fit(labelled: DataFrame) -> QualityModel:
    """Learns from all rows of ``labelled`` (statistics, quality 0 or 1).

    Without texts of both classes the curve is flat.
    """
    labelled = labelled.where(F.col("quality").isin(0, 1))
    model = discriminant(class_moments(labelled))
    bins = (
        labelled.select(F.round(evidence_of(labelled.sparkSession, "statistics", model) / BIN).alias("bin"), "quality")
        .groupBy("bin", "quality").count().toArrow()
    )
    x, y, n = (bins.column(c).to_numpy().astype(np.float64) for c in ("bin", "quality", "count"))
    model.offset, model.slope = fit_logistic(x * BIN, y, n) or (0.0, 0.0)
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Learns quality from labelled documents and scores all of them.

    Returns doc_id, evidence, score (0 to 1, higher for better texts) and
    predicted (1 from 0.5 on), one row per row of ``documents``. ``labels``
    has doc_id and quality (0 or 1; a document is good if any of its labels
    says so); rows where ``held_out``, a condition on doc_id, holds are not
    learned from. NULL texts count as empty ones, which are scored like any.
    Without labels of both classes every score is 0.5. Other columns are not
    read.
    """
    known = labels.where("quality in (0, 1)")
    if held_out is not None:
        known = known.where(~F.coalesce(held_out, F.lit(False)))
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = materialize(documents.select("doc_id", measured("text").alias("statistics")), "text_statistics")
    # Labels grow with the documents, so they are never broadcast; a row of statistics is small.
    model = fit(materialize(rows.join(known.hint("merge"), "doc_id").select("statistics", "quality"), "labelled_statistics"))
    evidence = evidence_of(documents.sparkSession, "statistics", model)
    return rows.select("doc_id", evidence.alias("evidence")).select(
        "doc_id", "evidence", (1 / (1 + F.exp(-(model.offset + model.slope * F.col("evidence"))))).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the documents table, leaving the labels of a third of the ids for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = quality_scores(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"), held_out
    )
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
