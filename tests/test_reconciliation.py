"""Statements, reach, reconciliation and search reports against reference SQL and small made-up records."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from urllib.parse import unquote_to_bytes

import pytest

from marketlens.plans import accounts, reconciliation
from marketlens.sources import loaders
from marketlens.sources.raw import PRODUCT_FIELDS, PURCHASE_FIELDS, REFUND_FIELDS, SHOPPER_FIELDS, RawTables, text_schema

from .conftest import assert_same_rows, duck, tables_dir

CASES = {
    "customer_account_statement": (accounts.run_customer_account_statement, accounts.CUSTOMER_ACCOUNT_STATEMENT_SQL),
    "match_orphan_refunds": (reconciliation.run_match_orphan_refunds, reconciliation.MATCH_ORPHAN_REFUNDS_SQL),
    "sales_by_channel": (reconciliation.run_sales_by_channel, reconciliation.SALES_BY_CHANNEL_SQL),
    "retail_warehouse": (reconciliation.run_retail_warehouse, reconciliation.RETAIL_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    tdir = tables_dir(folder)
    assert assert_same_rows(run(spark, tdir), duck(tdir), sql) > 0


def rows(spark, fields, *values):
    return spark.createDataFrame(list(values), text_schema(fields))


def test_refunds_find_sales_up_to_sixty_days_before(spark):
    sold = rows(
        spark, PURCHASE_FIELDS,
        ("T1", "C1", "P1", "01/01/2013 10:00:00", "$1", "1"),  # 60 days before R1, to the second
        ("T2", "C1", "P1", "01/01/2013 09:59:59", "$1", "1"),
        ("T3", "C1", "P1", "03/02/2013 10:00:00", "$1", "1"),  # at the same time
        ("T3", "C1", "P1", "03/02/2013 10:00:00", "$1", "1"),
        ("T4", "C1", "P1", "03/02/2013 10:00:01", "$1", "1"),
        ("T5", None, "P1", "03/01/2013 10:00:00", "$1", "1"),
        ("T6", "C1", None, "03/01/2013 10:00:00", "$1", "1"),
    )
    refunded = rows(
        spark, REFUND_FIELDS,
        ("R1", "T99", "C1", "P1", "03/02/2013 10:00:00", "$1", "1"),
        ("R1", "T99", "C1", "P1", "03/02/2013 10:00:00", "$1", "1"),
        ("R2", "T1", "C1", "P1", "03/02/2013 10:00:00", "$1", "1"),
        ("R3", None, None, "P1", "03/02/2013 10:00:00", "$1", "1"),
        ("R4", None, "C1", "P1", None, "$1", "1"),
    )
    found = reconciliation.match_orphan_refunds(refunded, sold).collect()
    assert sorted((r.refund_id, r.transaction_id or "", r.candidates) for r in found) == [
        ("R1", "T1", 2), ("R1", "T3", 2), ("R3", "", 0), ("R4", "", 0),
    ]


def test_statement_runs_on_over_many_ranges(spark):
    """One customer with most entries, so the balance must be carried from range to range."""
    sold = [(f"T{i:05}", "C1" if i % 5 else f"C{i}", "P1", f"2013-01-{1 + i // 200:02} 10:{i // 60 % 60:02}:{i % 60:02}", f"${i}.01", "1") for i in range(4_000)]
    refunded = [(f"R{i}", None, "C1", "P1", f"2013-01-{1 + i:02} 23:00:00", "$1,000.00" if i == 3 else "$10.50", "1") for i in range(20)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = accounts.customer_account_statement(rows(spark, PURCHASE_FIELDS, *sold), rows(spark, REFUND_FIELDS, *refunded)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    entries = [(datetime.fromisoformat(t), 0, i, Decimal(a[1:])) for i, c, _, t, a, _ in sold if c == "C1"]
    entries += [(datetime.fromisoformat(t), 1, i, None if "," in a else -Decimal(a[1:])) for i, _, _, _, t, a, _ in refunded]
    balance, last_sale, want = Decimal(0), None, []
    for time, kind, entry_id, amount in sorted(entries):
        balance += amount or 0
        want.append((entry_id, amount, balance, last_sale and (time.date() - last_sale).days))
        last_sale = last_sale if kind else time.date()
    got = sorted((r for r in found if r.customer_id == "C1"), key=lambda r: (r.entry_time, r.entry == "refund", r.entry_id))
    assert [(r.entry_id, r.amount, r.balance, r.days_since_sale) for r in got] == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimated_reach_is_near_the_exact_count(spark, folder):
    tdir = tables_dir(folder)
    exact = {tuple(r[:3]): r[3] for r in duck(tdir).execute(accounts.BUYER_REACH_SQL).fetchall()}
    found = {(r.level, r.product_type, r.month): r.buyers_estimate for r in accounts.run_buyer_reach_report(spark, tdir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_stored_summaries_answer_other_questions(spark):
    t = RawTables(spark, tables_dir("sf0.001"))
    summaries = accounts.buyer_summaries(t.purchases, t.products)
    spring = accounts.buyers_over(summaries.filter("month between '2013-03' and '2013-05'")).first()[0]
    sales = loaders.purchases(t.purchases).filter("sold_at >= '2013-03-01' and sold_at < '2013-06-01'")
    exact = sales.select("customer_id").dropna().distinct().count()
    assert abs(spring - exact) <= 0.05 * exact
    assert accounts.buyers_over(summaries.filter("false")).first()[0] == 0
    assert accounts.buyer_reach_report(summaries.filter("false")).collect() == []


def test_warehouse_joins_by_transaction_without_an_exchange(spark, tmp_path):
    t = RawTables(spark, tables_dir("odd"))
    warehouse = reconciliation.RetailWarehouse(spark, str(tmp_path / "tables"), "odd_warehouse", buckets=4)
    sales = warehouse.load(t.purchases, t.refunds, t.products, t.shoppers)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = sales.join(warehouse.table("refunds"), "transaction_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    for name, raw, key in (("customers", t.shoppers, "customer_id"), ("products", t.products, "product_id"), ("refunds", t.refunds, "refund_id")):
        ids = [r[0] for r in warehouse.table(name).select(key).collect()]
        assert sorted(ids, key=str) == sorted({r[0] for r in raw.select(key).collect()}, key=str)
    unknown = warehouse.table("sales_exceptions")
    assert unknown.count() == sales.filter("not (customer_known and product_known)").count() > 0
    sold = {r[0] for r in t.purchases.select("transaction_id").collect()}
    orphans = {r.refund_id for r in t.refunds.collect() if r.original_transaction_id not in sold}
    assert {r.refund_id for r in warehouse.table("refund_exceptions").collect()} == orphans


def test_warehouse_of_empty_tables(spark, tmp_path):
    warehouse = reconciliation.RetailWarehouse(spark, str(tmp_path / "tables"), "empty_warehouse", buckets=2)
    tables = [rows(spark, fields) for fields in (PURCHASE_FIELDS, REFUND_FIELDS, PRODUCT_FIELDS, SHOPPER_FIELDS)]
    assert warehouse.load(*tables).collect() == []


def test_empty_tables_give_empty_reports(spark):
    sold, refunded = rows(spark, PURCHASE_FIELDS), rows(spark, REFUND_FIELDS)
    assert accounts.customer_account_statement(sold, refunded).collect() == []
    assert reconciliation.match_orphan_refunds(refunded, sold).collect() == []


def plain_term(url: str) -> str | None:
    """The decoded search term; '' if there is none, None if it does not decode."""
    base = url.split("#", 1)[0]
    values = [p.partition("=")[2] for p in base.partition("?")[2].split("&") if p.partition("=")[0] == "q"]
    value = values[0] if values else ""
    if re.search("%(?![0-9A-Fa-f]{2})", value):
        return None
    try:
        return unquote_to_bytes(value.replace("+", " ")).decode().strip(" ").lower()
    except UnicodeDecodeError:
        return None


URLS = [
    "http://x.test/s?q=Copper+Mug", "http://x.test/s?a=1&q=copper%20mug&q=other", "http://x.test/s?q=caf%C3%A9#q=no", "http://x.test/s?q=café",
    "http://x.test/s?q=%FF", "http://x.test/s?q=100%", "http://x.test/s?q=%EF%BF%BD", "http://x.test/s?q=%C3%EF%BF%BD", "http://x.test/s?q",
    "http://x.test/s?Q=a&xq=b", "http://x.test/s?q=&q=late", "http://x.test/s#?q=a", "http://x.test/s?x=?q=a&q=b=c", "http://x.test/s?q=+%20", "q=a",
    "http://x.test/s?q=%+1", "http://x.test/s?aq=1&q=%e2%82%ac&z",
]


def test_lines_of_separators_alone_have_no_fields(spark):
    lines = {"": ("", None, None), "   ": (None,) * 3, "\t\t": (None,) * 3, " \r": (None,) * 3, " a": ("", "a", None), "a \r": ("a", None, None)}
    log = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: tuple(r)[1:] for r in loaders.traffic_with_line(log).collect()} == lines
