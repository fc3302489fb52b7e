"""Brings the records of sales, refunds and tills together and shows where they disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import MONEY_TYPE, money, month_text, wall_clock, whole_number
from ..session import materialize, new_output_dir
from ..sources import loaders
from ..sources.raw import RawTables
from .retail import distinct_transactions
from .sql_text import TYPED_PURCHASES, TYPED_REFUNDS, clock_sql, typed_sales_sql

#: How many days before a refund its sale may lie.
REFUND_DAYS = 60


def day_number(time: str | Column) -> Column:
    return F.unix_date(F.col(time).cast("date") if isinstance(time, str) else time.cast("date"))


def match_orphan_refunds(refunds_raw: DataFrame, purchases_raw: DataFrame, days: int = REFUND_DAYS) -> DataFrame:
    """Sales that each refund without a known sale may belong to.

    A candidate has the refund's customer and product and was sold at most
    ``days`` times 24 hours before the refund. Refunds without candidates have
    one row with a NULL sale. Repeated records count once.

    Time is cut into stretches of ``days``, and a refund looks into its own and
    the one before. The stretch is part of the join key, so the sales of one
    customer and product over many years are spread over many tasks.
    """
    refunds = refunds_raw.select("refund_id", "original_transaction_id", "customer_id", "product_id", "refund_time").distinct()
    known = purchases_raw.select(F.col("transaction_id").alias("original_transaction_id")).distinct()
    # Written, as the candidates and the final list both start from the few orphans.
    orphans = materialize(
        refunds.join(known, "original_transaction_id", "left_anti")
        .select("refund_id", "customer_id", "product_id", wall_clock("refund_time").alias("refunded_at")),
        "orphan_refunds",
    )
    stretch = F.floor(day_number("refunded_at") / days)
    looking = orphans.filter("refunded_at is not null").withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    sales = (
        loaders.purchases_from(purchases_raw.select("transaction_id", "customer_id", "product_id", "txn_time"))
        .select("transaction_id", "customer_id", "product_id", "sold_at", F.floor(day_number("sold_at") / days).alias("stretch"))
    )
    earliest = F.col("refunded_at") - F.make_dt_interval(F.lit(days))
    candidates = materialize(
        looking.join(sales, ["customer_id", "product_id", "stretch"])
        .filter((F.col("sold_at") <= F.col("refunded_at")) & (F.col("sold_at") >= earliest))
        .select("refund_id", "transaction_id", "sold_at").distinct(),
        "refund_candidates",
    )
    counts = candidates.groupBy("refund_id").agg(F.count(F.lit(1)).alias("candidates"))
    return (
        orphans.select("refund_id", "refunded_at").join(counts, "refund_id", "left").join(candidates, "refund_id", "left")
        .select("refund_id", "refunded_at", "transaction_id", "sold_at", F.coalesce("candidates", F.lit(0)).alias("candidates"))
    )


MATCH_ORPHAN_REFUNDS_SQL = f"""WITH {TYPED_PURCHASES},
txns AS (SELECT DISTINCT transaction_id, customer_id, product_id, sold_at FROM typed_purchases),
orphans AS (SELECT DISTINCT refund_id, customer_id, product_id, {clock_sql('refund_time')} AS refunded_at FROM refunds r
            WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.transaction_id = r.original_transaction_id))
SELECT o.refund_id, o.refunded_at, t.transaction_id, t.sold_at, count(t.transaction_id) OVER (PARTITION BY o.refund_id) AS candidates
FROM orphans o LEFT JOIN txns t ON t.customer_id = o.customer_id AND t.product_id = o.product_id
  AND t.sold_at <= o.refunded_at AND t.sold_at >= o.refunded_at - INTERVAL 60 DAY"""


def sales_by_channel(purchases_raw: DataFrame, sales_feed_raw: DataFrame) -> DataFrame:
    """Sales and amounts per month and product in the sales records and in the tills' feed, side by side.

    What only one source holds has zeros for the other. Both are added up in
    one aggregation, so products without an ID match as well and no hot
    product meets a join.
    """
    def sold(raw: DataFrame, name: str, other: str) -> DataFrame:
        sales = distinct_transactions(raw, ("product_id", "txn_time", "total_amount")).filter("sold_at is not null")
        one, none = F.lit(1), F.lit(0)
        return sales.select(
            month_text("sold_at").alias("month"), "product_id",
            one.alias(f"{name}_sales"), F.col("amount").alias(f"{name}_amount"),
            none.alias(f"{other}_sales"), F.lit(None).cast(MONEY_TYPE).alias(f"{other}_amount"),
        )

    both = sold(purchases_raw, "recorded", "till").unionByName(sold(sales_feed_raw, "till", "recorded"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("double").alias(column)

    return both.groupBy("month", "product_id").agg(
        F.sum("recorded_sales").alias("recorded_sales"), total("recorded_amount"),
        F.sum("till_sales").alias("till_sales"), total("till_amount"),
    )


SALES_BY_CHANNEL_SQL = f"""WITH {TYPED_PURCHASES}, {typed_sales_sql('typed_feed', 'sales_feed')},
a AS (SELECT strftime(sold_at, '%Y-%m') AS month, product_id, count(*) AS sales, coalesce(sum(amount), 0) AS amount
      FROM (SELECT DISTINCT * FROM typed_purchases) WHERE sold_at IS NOT NULL GROUP BY 1, 2),
b AS (SELECT strftime(sold_at, '%Y-%m') AS month, product_id, count(*) AS sales, coalesce(sum(amount), 0) AS amount
      FROM (SELECT DISTINCT * FROM typed_feed) WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.month, b.month) AS month, coalesce(a.product_id, b.product_id) AS product_id,
       coalesce(a.sales, 0) AS recorded_sales, CAST(coalesce(a.amount, 0) AS DOUBLE) AS recorded_amount,
       coalesce(b.sales, 0) AS till_sales, CAST(coalesce(b.amount, 0) AS DOUBLE) AS till_amount
FROM a FULL JOIN b ON a.month = b.month AND a.product_id IS NOT DISTINCT FROM b.product_id"""


# ---------------------------------------------------------------------------
# The retail warehouse


class RetailWarehouse:
    """Checked retail tables of one load, in the session's catalogue.

    ``sales`` and ``refunds`` are stored in buckets of their transaction ID, so
    joins and sums by transaction read them without moving a row. ``customers``
    and ``products`` have one row per ID. ``sales_exceptions`` holds sales of an
    unknown customer or product, ``refund_exceptions`` refunds without a known
    sale. The files of all tables lie under ``path``, the catalogue names start
    with ``prefix``.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str, buckets: int = 64):
        self.spark, self.path, self.prefix, self.buckets = spark, path, prefix, buckets

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}_{name}")

    def write(self, name: str, rows: DataFrame, bucketed: bool = False) -> DataFrame:
        if bucketed:
            # One file for each bucket, whatever the number of tasks.
            writer = rows.repartition(self.buckets, "transaction_id").write.bucketBy(self.buckets, "transaction_id")
        else:
            writer = rows.write
        writer.mode("errorifexists").option("path", f"{self.path}/{name}").format("parquet").saveAsTable(f"{self.prefix}_{name}")
        return self.table(name)

    def load(self, purchases_raw: DataFrame, refunds_raw: DataFrame, products_raw: DataFrame, shoppers_raw: DataFrame) -> DataFrame:
        """Fills all tables and returns the sales."""
        products = self.write("products", one_listing(loaders.products(products_raw), "product_id"))
        customers = self.write("customers", one_listing(loaders.shoppers(shoppers_raw), "customer_id"))
        refunds = self.write("refunds", refunds_raw.distinct().select(
            "refund_id", F.col("original_transaction_id").alias("transaction_id"), "customer_id", "product_id",
            wall_clock("refund_time").alias("refunded_at"), money("refund_amount").alias("refund_amount"),
            whole_number("refund_quantity").alias("refund_quantity"),
        ), bucketed=True)
        refunded = refunds.filter("transaction_id is not null").groupBy("transaction_id").agg(
            F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").alias("refunded_amount")
        )
        sales = (
            distinct_transactions(purchases_raw)
            .join(known(customers, "customer_id", "customer_known"), "customer_id", "left")
            .join(known(products, "product_id", "product_known"), "product_id", "left")
            .join(refunded, "transaction_id", "left")
            .select(
                "transaction_id", "customer_id", "product_id", "sold_at", "amount", "quantity",
                F.coalesce("refunds", F.lit(0)).alias("refunds"),
                F.coalesce("refunded_amount", F.lit(0)).cast(MONEY_TYPE).alias("refunded_amount"),
                F.coalesce("customer_known", F.lit(False)).alias("customer_known"),
                F.coalesce("product_known", F.lit(False)).alias("product_known"),
            )
        )
        sales = self.write("sales", sales, bucketed=True)
        self.write("sales_exceptions", sales.filter("not customer_known or not product_known"))
        self.write("refund_exceptions", refunds.join(sales, "transaction_id", "left_anti"))
        return sales


def one_listing(listed: DataFrame, key: str) -> DataFrame:
    """One row per ID: of several listings the smallest in the order of their fields."""
    fields = F.struct(*(c for c in listed.columns if c != key))
    return listed.groupBy(key).agg(F.min(fields).alias("listing")).select(key, "listing.*")


def known(listed: DataFrame, key: str, flag: str) -> DataFrame:
    return listed.select(key, F.lit(True).alias(flag))


RETAIL_WAREHOUSE_SQL = f"""WITH {TYPED_PURCHASES}, {TYPED_REFUNDS},
refs AS (SELECT original_transaction_id AS tid, count(*) AS refunds, sum(refund_amount) AS refunded
         FROM (SELECT DISTINCT * FROM typed_refunds) GROUP BY 1)
SELECT DISTINCT transaction_id, customer_id, product_id, sold_at, amount, quantity, coalesce(r.refunds, 0) AS refunds,
       coalesce(r.refunded, 0) AS refunded_amount,
       coalesce(customer_id IN (SELECT customer_id FROM shoppers), false) AS customer_known,
       coalesce(product_id IN (SELECT product_id FROM products), false) AS product_known
FROM typed_purchases p LEFT JOIN refs r ON r.tid = p.transaction_id"""


# ---------------------------------------------------------------------------
# Jobs


def run_match_orphan_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return match_orphan_refunds(t.refunds, t.purchases)


def run_sales_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return sales_by_channel(t.purchases, t.sales_feed)


def run_retail_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the raw tables into a new warehouse and returns its sales."""
    t = RawTables(spark, tables_dir)
    path = new_output_dir(spark, "retail_warehouse")
    warehouse = RetailWarehouse(spark, path, f"retail_{path.rsplit('/', 1)[1]}")
    return warehouse.load(t.purchases, t.refunds, t.products, t.shoppers)
