"""The quality classifier: its densities against a plain formula, and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import quality
from marketlens.llm.calibration import fit_logistic
from tests.llm.rows import documents, odd_texts, words


def good(seed: int) -> str:
    return ". ".join(" ".join(words(100 * seed + i, 8 + (seed + i) % 9)).capitalize() for i in range(3 + seed % 7)) + "."


def poor(seed: int) -> str:
    """Made-up junk of three kinds."""
    picked = words(seed, 20 + seed % 30)
    return (" ".join(w.upper() + "!!" for w in picked), " ".join(w for w in picked for _ in range(9)), " ### | ".join(picked))[seed % 3]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, score string")


def test_evidence_is_the_difference_of_gaussian_log_densities():
    pick = np.random.default_rng(3)
    k = len(quality.STATISTICS)
    clouds = [pick.normal(size=(n, k)) @ pick.normal(size=(k, k)) + pick.normal(size=k) for n in (80, 300)]
    moments = np.array([(x := np.insert(c, 0, 1, axis=1)).T @ x for c in clouds])
    model = quality.discriminant(moments)
    both = sum(len(c) * np.cov(c.T, bias=True) for c in clouds) / 380
    at, density = pick.normal(size=(20, k)), []
    for cloud in clouds:
        n = len(cloud)
        shrunk = (n * np.cov(cloud.T, bias=True) + quality.PRIOR_TEXTS * both) / (n + quality.PRIOR_TEXTS)
        shrunk += quality.LEAST_VARIANCE * np.eye(k)
        gap = at - cloud.mean(axis=0)
        density.append(-np.einsum("ij,jk,ik->i", gap, np.linalg.inv(shrunk), gap) / 2 - np.linalg.slogdet(shrunk)[1] / 2)
    want = np.clip(density[1] - density[0], -quality.LARGEST, quality.LARGEST)
    assert np.allclose(model.evidence(at), want, rtol=1e-6, atol=1e-6)


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, good(i) if i % 4 else poor(i // 12)) for i in range(1, 801)]
    known = labels(spark, [(i, int(i % 4 > 0), "x") for i, _ in rows])
    held_out = F.col("doc_id") % 3 == 1
    found = quality.quality_scores(documents(spark, rows + odd_texts()), known, held_out)
    got = [(r.doc_id, r.predicted) for r in found.where(held_out & (F.col("doc_id") > 12)).collect()]
    assert len(got) > 250
    assert sum(p == (i % 4 > 0) for i, p in got) >= 0.97 * len(got)
    assert found.count() == len(rows) + len(odd_texts())
    assert found.where("score is null or score < 0 or score > 1 or isnan(score)").count() == 0


def test_held_out_documents_of_the_sample_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.run_quality(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0


def test_without_labels_or_rows(spark):
    some = documents(spark, odd_texts())
    for known in ([], [(1, None, "x")], [(5, 1, "x"), (6, 1, "x")]):
        found = quality.quality_scores(some, labels(spark, known)).collect()
        assert {r.score for r in found} == {0.5}
    assert quality.quality_scores(documents(spark, []), labels(spark, [(1, 1, "x")])).collect() == []


def test_curve_needs_both_classes():
    x = np.arange(10.0)
    assert fit_logistic(x, np.ones(10), np.ones(10)) is None
    offset, slope = fit_logistic(x, (x > 4).astype(float), np.ones(10))
    assert slope > 0 and 4 < -offset / slope < 5
