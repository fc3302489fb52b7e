"""Ingestion jobs write typed tables with their quarantines, and the
writing jobs produce what their lazy counterparts compute."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from marketlens.plans import retail, school
from marketlens.session import materialize, new_output_dir
from marketlens.sources import loaders
from marketlens.sources.raw import RawTables

from .conftest import  normalized_rows, tables_dir


def test_strict_load_on_clean_rows_equals_load(spark):
    raw = RawTables(spark, tables_dir("sf0.001")).purchases
    typed = loaders.purchases(raw)
    clean_ids = typed.filter(
        F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("txn_time").isNotNull() & F.col("amount").isNotNull() & F.col("quantity").isNotNull()
    ).select("transaction_id")
    # Written once, so the strict check sees only the clean rows (the
    # optimizer may otherwise evaluate it below the filtering join).
    clean = materialize(raw.join(clean_ids.distinct(), "transaction_id", "left_semi"))
    strict = loaders.purchases_strict(clean)
    assert normalized_rows(strict.collect()) == normalized_rows(loaders.purchases(clean).collect())


def test_school_reports_equal_the_single_reports(spark):
    t = RawTables(spark, tables_dir("odd"))
    out = new_output_dir(spark, "test_school_reports")
    paths = school.write_school_reports(spark, t.students, t.marks, out)
    singles = {
        "student_totals": school.student_totals(t.marks),
        "pass_fail_by_section": school.pass_fail_by_section(t.students, t.marks),
        "section_top_scorers": school.section_top_scorers(t.students, t.marks),
        "class_toppers": school.class_toppers(t.students, t.marks),
    }
    for name, df in singles.items():
        written = spark.read.parquet(paths[name])
        assert written.columns == df.columns
        assert normalized_rows(written.collect()) == normalized_rows(df.collect())


def test_report_job_writes_the_report_lines(spark):
    tdir = tables_dir("odd")
    t = RawTables(spark, tdir)
    written = retail.run_sales_by_product_report(spark, tdir)
    assert normalized_rows(written.collect()) == normalized_rows(
        retail.sales_report_lines(t.purchases, t.products).collect()
    )


def test_report_lines_keep_their_order_over_several_files(spark):
    tdir = tables_dir("odd")
    t = RawTables(spark, tdir)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = [r.line for r in retail.run_sales_by_product_report(spark, tdir).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = retail.sales_report_rows(t.purchases, t.products).collect()
    assert lines == [r.line for r in sorted(rows, key=lambda r: r.product_id)]
