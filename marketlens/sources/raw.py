"""Raw tables: the fields of each source file, by position, all as text.

A raw table is what a delimited source file carries, one text column per
field, nothing trimmed or cast. It may come from Parquet (one table per
``<name>.parquet`` file or folder under a tables folder) or from the original
delimited text files (see :mod:`marketlens.sources.text`). Either way the
loaders in :mod:`marketlens.sources.loaders` see the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names of each positional (headerless) source, in file order.
PRODUCT_FIELDS = ("product_id", "product_name", "product_type", "product_version", "product_price")
PURCHASE_FIELDS = (
    "transaction_id", "customer_id", "product_id", "txn_time", "total_amount", "total_quantity",
)
SALES_FEED_FIELDS = (*PURCHASE_FIELDS, "received_at")
SHOPPER_FIELDS = ("customer_id", "customer_first_name", "customer_last_name", "phone_number")
REFUND_FIELDS = (
    "refund_id", "original_transaction_id", "customer_id", "product_id", "refund_time",
    "refund_amount", "refund_quantity",
)
DEPARTMENT_FIELDS = ("dept_id", "dept_name", "area")
EMPLOYEE_FIELDS = ("emp_id", "dept_id", "first_name", "last_name", "title", "hire_date", "salary")
TRAFFIC_FIELDS = ("line",)

POSITIONAL_FIELDS: dict[str, tuple[str, ...]] = {
    "products": PRODUCT_FIELDS,
    "purchases": PURCHASE_FIELDS,
    "shoppers": SHOPPER_FIELDS,
    "refunds": REFUND_FIELDS,
    "departments": DEPARTMENT_FIELDS,
    "employees": EMPLOYEE_FIELDS,
    "traffic_log": TRAFFIC_FIELDS,
    "sales_feed": SALES_FEED_FIELDS,
}

# Header-named sources: columns are found by name, in any order, and the
# file may carry more columns than these.
HEADER_FIELDS: dict[str, tuple[str, ...]] = {
    "students": ("admn_no", "class", "section"),
    "marks": ("admn_no", "english", "hindi", "math", "computers"),
}


def text_schema(fields: tuple[str, ...]) -> str:
    """DDL of an all-text schema, e.g. for a stream source."""
    return ", ".join(f"`{f}` string" for f in fields)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path of a table for a file stream source.

    The file stream source wants a folder or a glob. A one-letter character
    class makes the table's path a glob that matches only the table itself,
    so a table stored as one file and a table stored as a folder of part
    files both stream.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def apply_positional_schema(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Names the columns of a headerless source by position, as text.

    The source must carry exactly ``len(fields)`` fields; anything else is a
    different file layout and fails here instead of mis-assigning fields.
    """
    if len(raw.columns) != len(fields):
        raise ValueError(
            f"expected {len(fields)} positional fields {fields}, got {len(raw.columns)}: {raw.columns}"
        )
    return raw.select(*(F.col(f"`{c}`").cast("string").alias(f) for c, f in zip(raw.columns, fields)))


def select_header_fields(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Picks header-named columns by name, as text."""
    missing = [f for f in fields if f not in raw.columns]
    if missing:
        raise ValueError(f"header lacks columns {missing}: {raw.columns}")
    return raw.select(*(F.col(f).cast("string").alias(f) for f in fields))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one raw table from ``<tables_dir>/<name>.parquet``.

    Positional tables get their fixed schema by position; header-named tables
    keep all their columns (loaders pick the ones they need by name).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in POSITIONAL_FIELDS:
        return apply_positional_schema(df, POSITIONAL_FIELDS[name])
    return df


class RawTables:
    """The raw tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in POSITIONAL_FIELDS or name in HEADER_FIELDS:
            return read_raw(self.spark, self.tables_dir, name)
        raise AttributeError(name)
