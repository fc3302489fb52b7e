"""What customers bought and returned over time, and how many of them each range of goods reaches.

As in :mod:`marketlens.plans.retail`, functions take raw tables. A customer may
hold a large part of all rows (the guest account does), so nothing here orders
or gathers one customer's records in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import MONEY_TYPE, money, month_text, normalized_label, wall_clock
from ..session import materialize
from ..sources import loaders
from ..sources.raw import RawTables
from .sql_text import TYPED_PURCHASES, clock_sql, money_sql

#: Registers of each stored distinct-count sketch, as a power of two: a standard error under 1%.
SKETCH_SIZE = 14


def account_entries(purchases_raw: DataFrame, refunds_raw: DataFrame) -> DataFrame:
    """Every distinct sale and refund with its customer, time and signed amount."""
    sales = purchases_raw.select("transaction_id", "customer_id", "txn_time", "total_amount").distinct().select(
        F.lit("sale").alias("entry"), F.col("transaction_id").alias("entry_id"), "customer_id",
        wall_clock("txn_time").alias("entry_time"), money("total_amount").alias("amount"),
    )
    refunds = refunds_raw.select("refund_id", "customer_id", "refund_time", "refund_amount").distinct().select(
        F.lit("refund").alias("entry"), F.col("refund_id").alias("entry_id"), "customer_id",
        wall_clock("refund_time").alias("entry_time"), (-money("refund_amount")).cast(MONEY_TYPE).alias("amount"),
    )
    return sales.unionByName(refunds).filter("customer_id is not null and entry_time is not null")


def customer_account_statement(purchases_raw: DataFrame, refunds_raw: DataFrame) -> DataFrame:
    """Each customer's sales and refunds in order of time, with the running balance.

    ``days_since_sale`` counts calendar days since the customer's previous
    sale. At equal times sales come before refunds, then the smaller ID.

    All entries are put in one order of customer and time and cut into ranges
    of about equal size, so a customer with many entries spans several. Sums run
    within each range and start from what the customer's earlier ranges left.
    """
    time_order = (F.col("entry_time"), F.col("entry").desc(), F.col("entry_id"))
    # Written once, as the limits of the ranges are sampled and must not move between scans.
    ranged = materialize(
        account_entries(purchases_raw, refunds_raw)
        .repartitionByRange("customer_id", *time_order).withColumn("range", F.spark_partition_id()),
        "account_entries",
    )
    sale_day = F.when(F.col("entry") == "sale", F.col("entry_time").cast("date"))
    parts = ranged.groupBy("customer_id", "range").agg(F.sum("amount").alias("amount"), F.max(sale_day).alias("last_sale"))
    earlier = Window.partitionBy("customer_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "customer_id", "range", F.sum("amount").over(earlier).alias("carried"), F.max("last_sale").over(earlier).alias("carried_sale"),
        F.count(F.lit(1)).over(earlier).alias("ranges_before"),
    ).filter("ranges_before > 0")
    own = Window.partitionBy("range", "customer_id").orderBy(*time_order)
    so_far, before = (own.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    zero = F.lit(0).cast(MONEY_TYPE)
    return (
        ranged.withColumn("own", F.sum("amount").over(so_far)).withColumn("own_sale", F.max(sale_day).over(before))
        # A range continues one customer at most, so there is no more than one row for each range.
        .join(F.broadcast(carried), ["customer_id", "range"], "left")
        .select(
            "entry", "entry_id", "customer_id", "entry_time", "amount",
            (F.coalesce("own", zero) + F.coalesce("carried", zero)).cast(MONEY_TYPE).alias("balance"),
            F.date_diff(F.col("entry_time").cast("date"), F.coalesce("own_sale", "carried_sale")).alias("days_since_sale"),
        )
    )


CUSTOMER_ACCOUNT_STATEMENT_SQL = f"""WITH {TYPED_PURCHASES}, entries AS (
  SELECT DISTINCT 'sale' AS entry, 0 AS place, transaction_id AS entry_id, customer_id, sold_at AS entry_time, amount,
         CAST(sold_at AS DATE) AS sale_day FROM typed_purchases
  UNION ALL
  SELECT DISTINCT 'refund', 1, refund_id, customer_id, {clock_sql('refund_time')}, -{money_sql('refund_amount')},
         CAST(NULL AS DATE) FROM refunds
)
SELECT entry, entry_id, customer_id, entry_time, amount,
       coalesce(sum(amount) OVER (so_far ROWS UNBOUNDED PRECEDING), 0) AS balance,
       CAST(entry_time AS DATE) - max(sale_day) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS days_since_sale
FROM entries WHERE customer_id IS NOT NULL AND entry_time IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id ORDER BY entry_time, place, entry_id)"""


def buyer_summaries(purchases_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """One sketch of the distinct buyers for each product type and month: product_type, month, buyers.

    Sketches can be merged, so any later report over months and types starts
    from these few rows. A product listed under several types counts in each;
    sales of unlisted products have a NULL type.
    """
    sales = loaders.purchases_from(purchases_raw.select("customer_id", "product_id", "txn_time"))
    bought = sales.filter("sold_at is not null and customer_id is not null").select(
        "customer_id", "product_id", month_text("sold_at").alias("month")
    )
    types = products_raw.select("product_id", normalized_label("product_type").alias("product_type")).distinct()
    return bought.join(types, "product_id", "left").groupBy("product_type", "month").agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers")
    )


def buyers_over(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers over all rows of ``summaries``, which may be any selection of them."""
    return summaries.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers_estimate"))


def buyer_reach_report(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers by type and month, with all subtotals, from stored summaries."""
    both = ["product_type", "month"]
    merged = summaries.groupingSets([both, ["product_type"], ["month"], []], *both).agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"), F.grouping_id().alias("left_out")
    )
    level = F.element_at(F.array(*map(F.lit, ("type and month", "type", "month", "total"))), (F.col("left_out") + 1).cast("int"))
    return merged.select(level.alias("level"), *both, "buyers_estimate")


#: The exact counts that the report estimates.
BUYER_REACH_SQL = f"""WITH {TYPED_PURCHASES},
types AS (SELECT DISTINCT product_id, lower(trim(product_type)) AS product_type FROM products),
bought AS (SELECT y.product_type, strftime(s.sold_at, '%Y-%m') AS month, s.customer_id
           FROM typed_purchases s LEFT JOIN types y ON s.product_id = y.product_id
           WHERE s.sold_at IS NOT NULL AND s.customer_id IS NOT NULL)
SELECT CASE grouping(product_type, month) WHEN 0 THEN 'type and month' WHEN 1 THEN 'type' WHEN 2 THEN 'month' ELSE 'total' END
         AS level, product_type, month, count(DISTINCT customer_id) AS buyers
FROM bought GROUP BY GROUPING SETS ((product_type, month), (product_type), (month), ()) HAVING count(*) > 0"""


# ---------------------------------------------------------------------------
# Jobs


def run_customer_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return customer_account_statement(t.purchases, t.refunds)


def run_buyer_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the summaries by type and month and reports from them."""
    t = RawTables(spark, tables_dir)
    return buyer_reach_report(materialize(buyer_summaries(t.purchases, t.products), "buyer_summaries"))
