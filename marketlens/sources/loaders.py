"""Typed views of the raw tables, one loader per dataset.

Each loader keeps every raw row (repeats included) and reads fields through
:mod:`marketlens.functions.parsing`. Loaders are lazy projections: Catalyst
prunes the fields a job does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    dash_key,
    day_text,
    marks_total,
    money,
    number,
    wall_clock,
    whole_number,
)
from .text import WHITESPACE_RUN, field_at, split_fields

PURCHASE_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "txn_time", "day", "sold_at", "amount", "quantity",
)
SUBJECTS = ("english", "hindi", "math", "computers")


def failed_fields(checks: dict[str, Column]) -> Column:
    """Array of the names whose parsed value is NULL, empty when all parse."""
    return F.array_compact(F.array(*(F.when(c.isNull(), F.lit(n)) for n, c in checks.items())))


def _purchase_parsers() -> dict[str, tuple[str, Column]]:
    """Typed sales column -> (raw field it reads, expression)."""
    return {
        "transaction_id": ("transaction_id", F.col("transaction_id")),
        "customer_id": ("customer_id", F.col("customer_id")),
        "product_id": ("product_id", F.col("product_id")),
        "txn_time": ("txn_time", F.col("txn_time")),
        "day": ("txn_time", day_text("txn_time").alias("day")),
        "sold_at": ("txn_time", wall_clock("txn_time").alias("sold_at")),
        "amount": ("total_amount", money("total_amount").alias("amount")),
        "quantity": ("total_quantity", whole_number("total_quantity").alias("quantity")),
    }


def purchase_columns() -> list[Column]:
    return [expr for _, expr in _purchase_parsers().values()]


def purchases_from(raw: DataFrame) -> DataFrame:
    """Typed sales columns for whichever raw fields ``raw`` carries."""
    present = set(raw.columns)
    return raw.select(*(expr for field, expr in _purchase_parsers().values() if field in present))


def purchases(raw: DataFrame) -> DataFrame:
    """Sales records typed: day text, wall-clock time, exact amount, quantity."""
    return raw.select(*purchase_columns())


def purchase_requirements(typed: DataFrame) -> dict[str, Column]:
    """Raw field name -> parsed value that must not be NULL for a good row."""
    return {
        "txn_time": typed["sold_at"],
        "total_amount": typed["amount"],
        "total_quantity": typed["quantity"],
    }


def purchases_with_failures(raw: DataFrame) -> DataFrame:
    """Typed sales plus the raw amount and quantity text and the failing fields."""
    typed = raw.select(*purchase_columns(), "total_amount", "total_quantity")
    return typed.withColumn("failed_fields", failed_fields(purchase_requirements(typed)))


def purchases_strict(raw: DataFrame) -> DataFrame:
    """Typed sales that stop the job at the first row with a field that does not parse.

    A NULL transaction_id, product_id or txn_time, or an amount or quantity
    that does not parse, raises inside the plan, so the job fails on the
    executor that meets the row and nothing is committed. The check is a
    filter, which the optimizer may move below filters of the input; to
    check only a filtered subset, materialize the subset first.
    """
    message = F.concat(
        F.lit("unparseable sales record: "),
        F.to_json(F.struct(*(F.col(c) for c in raw.columns))),
    )
    typed = raw.select(*purchase_columns(), message.alias("_record"))
    bad = (
        F.col("transaction_id").isNull()
        | F.col("product_id").isNull()
        | F.col("txn_time").isNull()
        | F.col("amount").isNull()
        | F.col("quantity").isNull()
    )
    checked = typed.withColumn(
        "_valid", F.when(bad, F.raise_error(F.col("_record"))).otherwise(F.lit(True))
    )
    return checked.filter("_valid").select(*PURCHASE_COLUMNS)


def products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id", "product_name", "product_type", "product_version",
        money("product_price").alias("price"),
    )


def shoppers(raw: DataFrame) -> DataFrame:
    return raw.select("customer_id", "customer_first_name", "customer_last_name", "phone_number")


def refunds(raw: DataFrame) -> DataFrame:
    return raw.select(
        "refund_id", "original_transaction_id", "customer_id", "product_id", "refund_time",
        money("refund_amount").alias("refund_amount"),
        whole_number("refund_quantity").alias("refund_quantity"),
    )


def departments(raw: DataFrame) -> DataFrame:
    return raw.select("dept_id", "area")


def employees(raw: DataFrame) -> DataFrame:
    """Staff with salary kept as text and also read as a number."""
    return raw.select("emp_id", "dept_id", "salary", number("salary").alias("salary_value"))


def marks(raw: DataFrame) -> DataFrame:
    """Subject marks as numbers, with total and percentage (total / 4)."""
    typed = raw.select("admn_no", *(number(s).alias(s) for s in SUBJECTS))
    total = marks_total(*(F.col(s) for s in SUBJECTS))
    return typed.withColumn("total_marks", total).withColumn("percentage", F.col("total_marks") / 4)


def students(raw: DataFrame) -> DataFrame:
    """Enrolment with the class-section label ('9-A'; NULL if either is NULL)."""
    return raw.select(
        "admn_no", "class", "section", dash_key("class", "section").alias("class_section")
    )


def traffic(raw: DataFrame) -> DataFrame:
    """Visit lines split on runs of whitespace into cust_id, url and date.

    A line starting with whitespace yields an empty first field, shifting the
    rest right; trailing whitespace adds no field. Later fields (a time) are
    ignored, and a missing field is NULL.
    """
    return traffic_with_line(raw).drop("line")


def traffic_with_line(raw: DataFrame) -> DataFrame:
    parts = split_fields(F.col("line"), WHITESPACE_RUN)
    return raw.select(
        "line",
        field_at(parts, 0).alias("cust_id"),
        field_at(parts, 1).alias("url"),
        field_at(parts, 2).alias("date"),
    )


def traffic_with_failures(raw: DataFrame) -> DataFrame:
    """Split visits with the raw line and the names of missing fields."""
    split = traffic_with_line(raw)
    checks = {n: split[n] for n in ("cust_id", "url", "date")}
    return split.withColumn("failed_fields", failed_fields(checks))


def student_marks(students_raw: DataFrame, marks_raw: DataFrame) -> DataFrame:
    """Every (student, marks row) pair with equal admn_no, marks typed.

    Repeated rows on either side multiply; unmatched rows drop.
    """
    return students(students_raw).join(marks(marks_raw), "admn_no", "inner")
