"""What brings revenue: returning customers, a few products, and web traffic.

As in :mod:`marketlens.plans.retail`, functions take raw tables and sales are
reduced before anything is joined to them or ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import month_text
from ..session import materialize
from ..sources import loaders
from ..sources.raw import RawTables
from .retail import distinct_transactions
from .sql_text import HOST, TYPED_PURCHASES, VISITS
from .traffic import HAS_ISO_DATE, host_visits


def customer_retention_cohorts(purchases_raw: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again so many months later.

    Sales without a readable time or without a customer are left out. Each
    customer counts once a month, so the windows hold at most one row per
    month, however much the customer buys.
    """
    sales = loaders.purchases_from(purchases_raw.select("customer_id", "txn_time"))
    months = (
        sales.filter(F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc(F.col("sold_at").cast("date"), "MM").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (
        months.withColumn("cohort", first)
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # Everyone in a cohort bought in its first month, which also has the most buyers.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        month_text("cohort").alias("cohort_month"), "months_later", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH {TYPED_PURCHASES},
months AS (SELECT DISTINCT customer_id, year(sold_at) * 12 + month(sold_at) AS m, strftime(sold_at, '%Y-%m') AS month
           FROM typed_purchases WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS m, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_month, CAST(b.m - f.m AS INTEGER) AS months_later, s.cohort_size, count(*) AS customers,
       count(*) / s.cohort_size AS retention
FROM months b JOIN firsts f ON b.customer_id = f.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3"""


def product_abc_classes(purchases_raw: DataFrame) -> DataFrame:
    """Classes products by their part in revenue: the top 80% are A, the next 15% B, the rest C.

    The running total over all products is taken in ranges: products are
    range-partitioned in order of revenue, summed within each range, and each
    range starts from the sum of those before it. Shares are compared as exact
    decimals.
    """
    sales = loaders.purchases_from(purchases_raw.select("product_id", "total_amount"))
    totals = (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.sum("amount").alias("total"))
        .filter(F.col("total") > 0)
    )
    # Written once, as the limits of the ranges are sampled and must not move between scans.
    ranged = materialize(
        totals.repartitionByRange(F.col("total").desc(), F.col("product_id")).withColumn("range", F.spark_partition_id()),
        "products_by_revenue",
    )
    ranges = ranged.groupBy("range").agg(F.sum("total").alias("sum"))
    # One row per partition, so one task and a broadcast are enough for these.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"),
        F.sum("sum").over(Window.partitionBy()).alias("all"),
    )
    running = F.sum("total").over(Window.partitionBy("range").orderBy(F.col("total").desc(), "product_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.withColumn("running", running).join(F.broadcast(starts), "range").withColumn("reached", F.col("start") + F.col("running"))
    before = F.col("reached") - F.col("total")
    return placed.select(
        "product_id", F.col("total").cast("double").alias("total_amount"),
        (F.col("reached").cast("double") / F.col("all").cast("double")).alias("cumulative_share"),
        F.when(before * 100 < F.col("all") * 80, "A").when(before * 100 < F.col("all") * 95, "B").otherwise("C").alias("abc_class"),
    )


PRODUCT_ABC_CLASSES_SQL = f"""WITH {TYPED_PURCHASES},
totals AS (SELECT product_id, sum(amount) AS total FROM typed_purchases
           WHERE product_id IS NOT NULL GROUP BY 1 HAVING sum(amount) > 0),
placed AS (SELECT *, sum(total) OVER (ORDER BY total DESC, product_id ROWS UNBOUNDED PRECEDING) AS reached,
                  sum(total) OVER () AS whole FROM totals)
SELECT product_id, CAST(total AS DOUBLE) AS total_amount,
       CAST(reached AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
       CASE WHEN (reached - total) * 100 < whole * 80 THEN 'A'
            WHEN (reached - total) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed"""


def revenue_by_traffic_source(purchases_raw: DataFrame, traffic_raw: DataFrame) -> DataFrame:
    """Sales and revenue credited to the hosts each customer last visited before buying.

    A sale is split equally among the hosts of the customer's latest visit day
    up to the day of the sale; without one it counts under a NULL host. Sales
    and visits are first reduced to one row per customer and day, so the
    search for the latest visit orders a customer's days, not their rows.
    """
    fields = ("transaction_id", "customer_id", "txn_time", "total_amount")
    sold = (
        distinct_transactions(purchases_raw, fields)
        .filter("customer_id is not null and sold_at is not null and amount is not null")
        .groupBy("customer_id", F.col("sold_at").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"))
    )
    visits = (
        host_visits(traffic_raw.filter(F.col("line").rlike(HAS_ISO_DATE)))
        .select(F.col("cust_id").alias("customer_id"), F.col("date").try_cast("date").alias("visit_day"), "host")
        .filter("visit_day is not null and host is not null")
        .distinct()
    )
    days = visits.groupBy("customer_id", "visit_day").agg(F.count(F.lit(1)).alias("hosts")).select(
        "customer_id", F.col("visit_day").alias("day"), F.struct("visit_day", "hosts").alias("visit")
    )
    so_far = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (
        sold.unionByName(days, allowMissingColumns=True)
        .withColumn("latest", F.max("visit").over(so_far))
        .filter("sales is not null")
        .select("customer_id", "latest.visit_day", F.coalesce("latest.hosts", F.lit(1)).alias("hosts"), "sales", "amount")
    )
    # Exact sums first; only the division by the number of hosts leaves decimals.
    shares = credited.join(visits, ["customer_id", "visit_day"], "left").groupBy("host", "hosts").agg(
        F.sum("sales").alias("sales"), F.sum("amount").cast("double").alias("amount")
    )
    return shares.groupBy("host").agg(
        F.sum("sales").alias("sales"), F.sum(F.col("amount") / F.col("hosts")).alias("revenue")
    )


REVENUE_BY_TRAFFIC_SOURCE_SQL = f"""WITH {TYPED_PURCHASES}, {VISITS},
sold AS (SELECT DISTINCT transaction_id, customer_id, CAST(sold_at AS DATE) AS day, amount FROM typed_purchases
         WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL AND amount IS NOT NULL),
seen AS (SELECT DISTINCT cust_id, TRY_CAST(date AS DATE) AS day, {HOST} AS host FROM visits
         WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
hosts AS (SELECT * FROM seen WHERE day IS NOT NULL AND host IS NOT NULL),
latest AS (SELECT s.transaction_id, s.customer_id, s.amount, max(h.day) AS day
           FROM sold s LEFT JOIN hosts h ON h.cust_id = s.customer_id AND h.day <= s.day GROUP BY 1, 2, 3),
shares AS (SELECT l.transaction_id, h.host, l.amount / count(*) OVER (PARTITION BY l.transaction_id) AS share
           FROM latest l LEFT JOIN hosts h ON h.cust_id = l.customer_id AND h.day = l.day)
SELECT host, count(*) AS sales, CAST(sum(share) AS DOUBLE) AS revenue FROM shares GROUP BY host"""


# ---------------------------------------------------------------------------
# Jobs


def run_customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention_cohorts(RawTables(spark, tables_dir).purchases)


def run_product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_abc_classes(RawTables(spark, tables_dir).purchases)


def run_revenue_by_traffic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return revenue_by_traffic_source(t.purchases, t.traffic_log)
