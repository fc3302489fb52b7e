"""Different forms of the same question agree, and the field readers match
a plain-Python statement of their rules on random text."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import parsing
from marketlens.plans import retail, school
from marketlens.sources import loaders
from marketlens.sources.raw import RawTables

from .conftest import tables_dir


def clean_sample(spark):
    t = RawTables(spark, tables_dir("sf0.001"))
    products = t.products.dropDuplicates(["product_id"])
    purchases = t.purchases.filter(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("txn_time").isNotNull()
    )
    return t, products, purchases


def test_report_lines_agree_with_sales_by_product(spark):
    _, products, purchases = clean_sample(spark)
    table = retail.sales_by_product(purchases, products).collect()
    lines = [r.line for r in retail.sales_report_lines(purchases, products).collect()]
    assert len(lines) == len(table)
    for row, line in zip(table, lines):
        assert line.startswith(f"Product id: {row.product_id} Product Name: {row.product_name or ''} ")
        amount = Decimal(line.rsplit("Total Amt: ", 1)[1])
        assert float(amount) == (row.total_amount or 0.0)
        assert int(line.split(" Quantity: ")[1].split(" ")[0]) == (row.total_quantity or 0)


def test_repeat_counts_agree_without_nulls(spark):
    _, _, purchases = clean_sample(spark)
    assert (
        retail.repeat_purchase_count(purchases).collect()[0][0]
        == retail.repeat_purchase_count_by_key(purchases).collect()[0][0]
    )


def test_anti_join_equals_outer_join_and_null_test(spark):
    t = RawTables(spark, tables_dir("odd"))
    raw_april = t.purchases.filter(F.col("txn_time").startswith("04/"))
    products = t.products
    anti = retail.unsold_products(products, raw_april).collect()
    sold = raw_april.select(F.col("product_id").alias("sold_id")).distinct()
    outer = (
        products.join(sold, products["product_id"] == sold["sold_id"], "left")
        .filter(F.col("sold_id").isNull())
        .select("product_id", "product_name")
        .collect()
    )
    assert sorted(map(tuple, anti), key=repr) == sorted(map(tuple, outer), key=repr)


def test_top_places_match_sorted_arrays(spark):
    t = RawTables(spark, tables_dir("odd"))
    joined = loaders.student_marks(t.students, t.marks)
    windowed = school.top_places(joined, "class_section", 3).groupBy("class_section").agg(
        F.sort_array(F.collect_list("total_marks"), asc=False).alias("v")
    )
    arrays = joined.filter(F.col("total_marks").isNotNull()).groupBy("class_section").agg(
        F.slice(F.sort_array(F.collect_list("total_marks"), asc=False), 1, 3).alias("v")
    )
    assert sorted(map(tuple, windowed.collect()), key=repr) == sorted(map(tuple, arrays.collect()), key=repr)


# ---------------------------------------------------------------------------
# Field readers against their rules, on random text

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")
WHOLE = re.compile(r"[+-]?[0-9]+")


def money_rule(text):
    if text is None:
        return None
    t = text.replace("$", "").strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return value if abs(value) < Decimal(10) ** 16 else None


def whole_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not WHOLE.fullmatch(t):
        return None
    value = int(t)
    return value if -(2**31) <= value < 2**31 else None


def clock_rule(text):
    if text is None:
        return None
    for layout, pattern in (
        ("%m/%d/%Y %H:%M:%S", r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
        ("%Y-%m-%d %H:%M:%S", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, layout)
            except ValueError:
                return None
    return None


# Random, made-up field text: well-formed amounts and times mixed with
# deliberately malformed ones (impossible dates, stray signs and letters).
amount_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789$., -+Na/", max_size=12),
    st.decimals(min_value=-10**6, max_value=10**6, places=2).map(lambda d: f"${d}"),
    st.integers(min_value=-10**12, max_value=10**12).map(lambda i: f" {i} "),
)
clock_text = st.one_of(
    st.none(),
    st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2030, 12, 31)).map(
        lambda d: d.strftime("%m/%d/%Y %H:%M:%S")
    ),
    st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2030, 12, 31)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.builds(
        lambda m, d, h: f"{m:02d}/{d:02d}/2013 {h:02d}:00:00",
        st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    ),
    st.text(alphabet="0123456789/-: ", max_size=20),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(amount_text, amount_text, clock_text), min_size=50, max_size=150))
def test_field_readers_follow_their_rules(spark, rows):
    df = spark.createDataFrame(rows, "a string, q string, t string")
    got = df.select(
        parsing.money("a").alias("amount"),
        parsing.whole_number("q").alias("quantity"),
        parsing.wall_clock("t").alias("sold_at"),
    ).collect()
    for (a, q, t), r in zip(rows, got):
        assert r.amount == money_rule(a), a
        assert r.quantity == whole_rule(q), q
        assert r.sold_at == clock_rule(t), t
