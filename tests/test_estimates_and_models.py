"""Approximate and model-based jobs, checked against exact computations,
brute-force versions and held-out data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from marketlens.plans import retail, workforce
from marketlens.sources.raw import PURCHASE_FIELDS, RawTables

from .conftest import tables_dir

SALES_SCHEMA = ", ".join(f"{f} string" for f in PURCHASE_FIELDS)


@pytest.fixture(scope="module")
def sample(spark):
    return RawTables(spark, tables_dir("sf0.01"))


def test_heavy_hitters_bounds(sample):
    purchases = sample.purchases
    n = purchases.count()
    exact = {r.product_id: r["count"] / n for r in purchases.groupBy("product_id").count().collect() if r.product_id}
    got = {r.product_id: r.share_estimate for r in retail.heavy_hitter_products(purchases).collect()}
    for p, share in exact.items():
        if share >= 0.01:
            assert p in got
        if share < 0.009:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001


def test_salary_quantiles_positions(sample):
    staff = workforce.paid_area_staff(sample.employees, sample.departments).collect()
    by_area = {}
    for r in staff:
        by_area.setdefault(r.area, []).append(r.salary_value)
    got = workforce.approx_salary_quantiles_by_area(sample.employees, sample.departments).collect()
    assert {r.area for r in got} == set(by_area)
    for r in got:
        values = sorted(by_area[r.area])
        n = len(values)
        for q, v in ((0.5, r.median_salary), (0.9, r.p90_salary)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "estimate must be one of the salaries"
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n)
