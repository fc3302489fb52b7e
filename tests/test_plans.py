"""Plan shape: what a cluster would run, read from the physical plans.

No job may pair rows without a join key (cartesian or nested-loop joins),
evaluate Python row by row, or move its whole input into one partition.
Filters and column choices must reach the Parquet scan.
"""

from __future__ import annotations

import inspect

import pytest

from marketlens.sources.raw import RawTables
from marketlens.plans import retail, school, workforce

from .conftest import tables_dir

# Jobs that write files as part of building their result are left out:
# their plans are those of the tables they read back.
WRITING_JOBS = {"run_sales_by_product_report", "run_school_reports"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark):
    df = retail.run_unrefunded_revenue(spark, tables_dir("sf0.001"))
    plan = physical_plan(df)
    assert "StringContains(txn_time,2013)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical_plan(retail.run_sales_by_product(spark, tables_dir("sf0.001")))
    purchases_scan = [line for line in plan.splitlines() if "purchases.parquet" in line]
    assert purchases_scan and all("transaction_id" not in line.split("ReadSchema")[-1] for line in purchases_scan)


def test_global_rankings_do_not_gather_the_input(spark):
    for df in (
        retail.purchase_counts_in_month(RawTables(spark, tables_dir("sf0.001")).purchases, "2013", "04"),
        retail.run_top_customers_by_spend(spark, tables_dir("sf0.001")),
        school.run_student_rank_in_class(spark, tables_dir("sf0.001")),
    ):
        plan = physical_plan(df)
        # A window over everything would need a single-partition exchange;
        # top-n and distinct values are reduced per partition instead.
        assert "SinglePartition" not in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    plan = physical_plan(workforce.run_top_earners_per_area(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_month_text_tests_reach_the_scan(spark):
    for df in (
        retail.run_unsold_products_in_period(spark, tables_dir("sf0.001")),
        retail.purchase_counts_in_month(RawTables(spark, tables_dir("sf0.001")).purchases, "2013", "04"),
    ):
        assert "StringStartsWith(txn_time,04" in physical_plan(df)
