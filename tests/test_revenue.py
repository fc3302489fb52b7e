"""Revenue jobs against their reference SQL and small made-up records."""

from __future__ import annotations

import pytest

from marketlens.plans import revenue
from marketlens.sources.raw import PURCHASE_FIELDS, text_schema

from .conftest import assert_same_rows, duck, tables_dir

CASES = {
    "customer_retention_cohorts": (revenue.run_customer_retention_cohorts, revenue.CUSTOMER_RETENTION_COHORTS_SQL),
    "product_abc_classes": (revenue.run_product_abc_classes, revenue.PRODUCT_ABC_CLASSES_SQL),
    "revenue_by_traffic_source": (revenue.run_revenue_by_traffic_source, revenue.REVENUE_BY_TRAFFIC_SOURCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    tdir = tables_dir(folder)
    assert_same_rows(run(spark, tdir), duck(tdir), sql)


def sales(spark, *rows):
    return spark.createDataFrame(list(rows), text_schema(PURCHASE_FIELDS))


def test_customers_who_return(spark):
    found = revenue.customer_retention_cohorts(sales(
        spark,
        ("T1", "C1", "P1", "12/30/2012 10:00:00", "$1", "1"),
        ("T2", "C1", "P1", "2013-02-01 10:00:00", "$1", "1"),
        ("T2", "C1", "P1", "2013-02-01 10:00:00", "$1", "1"),
        ("T3", "C2", "P1", "12/01/2012 10:00:00", "$1", "1"),
        ("T4", "C3", "P1", None, "$1", "1"),
        ("T5", None, "P1", "12/01/2012 10:00:00", "$1", "1"),
    ))
    assert sorted(map(tuple, found.collect())) == [("2012-12", 0, 2, 2, 1.0), ("2012-12", 2, 2, 1, 0.5)]


def test_classes_at_their_exact_limits(spark):
    amounts = {"P1": "$80.00", "P3": "$7.50", "P2": "$7.50", "P4": "$5.00", "P5": "$-3.00", "P6": "N/A"}
    found = revenue.product_abc_classes(sales(spark, *((f"T{p}", "C1", p, None, a, "1") for p, a in amounts.items())))
    assert sorted((r.product_id, r.abc_class, r.cumulative_share) for r in found.collect()) == [
        ("P1", "A", 0.8), ("P2", "B", 0.875), ("P3", "B", 0.95), ("P4", "C", 1.0)
    ]


def test_sales_are_shared_among_the_latest_hosts(spark):
    sold = sales(
        spark,
        ("T1", "C1", "P1", "01/05/2013 10:00:00", "$9.00", "1"),
        ("T1", "C1", "P1", "01/05/2013 10:00:00", "$9.00", "1"),
        ("T2", "C1", "P1", "01/01/2013 10:00:00", "$2.00", "1"),
        ("T3", "C2", "P1", "01/05/2013 10:00:00", "$4.00", "1"),
    )
    lines = [
        "C1 http://a.test/x 2013-01-02", "C1 http://a.test/ 2013-01-05", "C1 http://B.test/ 2013-01-05",
        "C1 http://b.test/?q 2013-01-05", "C1 http://c.test/ 2013-01-06", "C2 http://c.test/ 2013-02-30",
    ]
    log = spark.createDataFrame([(line,) for line in lines], "line string")
    found = {r.host: (r.sales, r.revenue) for r in revenue.revenue_by_traffic_source(sold, log).collect()}
    assert found == {"a.test": (1, 4.5), "b.test": (1, 4.5), None: (2, 6.0)}
