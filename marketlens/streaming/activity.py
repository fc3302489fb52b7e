"""Streams that follow what each customer or user does over time.

Sessions, lapses and abandoned carts all depend on the time between events, and
late events can change them. Each job therefore cuts time into slots so short
that a slot cannot hold the pause it looks for, and keeps only the first and
last event and the counts of each slot as streaming state. A key's slots are
spread over all state partitions, so one busy user is not one task's work, and
an event that comes twice or late just updates its slot.

Every micro-batch publishes the slots it changed (see
:mod:`marketlens.streaming.jobs`). The ``*_found`` functions put the published
slots together; they can be called at any time while the stream runs, and what
they return replaces what they returned before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import wall_clock
from ..plans.sql_text import HOST, TYPED_PURCHASES, VISITS, clock_sql
from ..plans.traffic import HAS_ISO_DATE
from ..session import new_output_dir
from ..sources import loaders
from ..sources.raw import PURCHASE_FIELDS, SALES_FEED_FIELDS, TRAFFIC_FIELDS, stream_path
from .jobs import JobFolders, read_stream, run_update_aggregation, settled_rows

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
#: Minutes without an event that end a session; days without a purchase that make a customer lapse.
SESSION_PAUSE, LAPSE_DAYS = 30, 90
#: Days in which a cart visit should lead to a purchase.
CART_DAYS = 7
#: Paths of the pages on which a purchase is made ready.
CART_PATHS = ("/cart", "/checkout")


def slot_of(time: str, minutes: int) -> Column:
    """The number of the slot of ``minutes`` that a wall-clock time lies in."""
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    return F.floor(since / (minutes * 60_000_000)).alias("slot")


# ---------------------------------------------------------------------------
# Sessions


def user_sessions_stream(
    spark: SparkSession, source: str, folders: JobFolders, pause: int = SESSION_PAUSE, files_per_batch: int | None = None
) -> DataFrame:
    """Groups each user's events into sessions that a pause of more than ``pause`` minutes ends.

    Events without a user or time are left out; repeated ones count. No event
    is too late: it may extend a session or join two.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(source).filter("user_id is not null and ts is not null")
    slots = events.groupBy("user_id", slot_of("ts", pause)).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    run_update_aggregation(slots, folders, "slots")
    return user_sessions_found(spark, folders, pause)


def user_sessions_found(spark: SparkSession, folders: JobFolders, pause: int = SESSION_PAUSE) -> DataFrame:
    """All sessions as far as the stream has read: user_id, started_at, ended_at, events, purchases."""
    slots = settled_rows(spark, folders.output("slots"), ["user_id", "slot"], folders.snapshots("slots"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    goes_on = F.col("first") - F.lag("last").over(by_time) <= F.make_dt_interval(mins=F.lit(pause))
    begins = F.when(goes_on, 0).otherwise(1)
    return (
        slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(by_time))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
            F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
        )
        .drop("session")
    )


USER_SESSIONS_SQL = """WITH timed AS (SELECT user_id, ts, event_type, ts - lag(ts) OVER w > INTERVAL 30 MINUTE AS paused FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM timed)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session"""


# ---------------------------------------------------------------------------
# Lapsed customers


def lapsed_customers_stream(
    spark: SparkSession, source: str, folders: JobFolders, days: int = LAPSE_DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Reports every stretch of more than ``days`` days in which a customer bought nothing.

    Sales without a customer or a readable time are left out, and so are those
    dated after their receipt. A late sale withdraws the lapse that it closes.
    """
    feed = read_stream(spark, source, SALES_FEED_FIELDS, files_per_batch).select(
        "customer_id", wall_clock("txn_time").alias("sold_at"), wall_clock("received_at").alias("received_at")
    )
    sales = feed.filter("customer_id is not null and sold_at <= received_at")
    slots = sales.groupBy("customer_id", slot_of("sold_at", days * 24 * 60)).agg(
        F.min("sold_at").alias("first"), F.max("sold_at").alias("last"), F.max("received_at").alias("received_at")
    )
    run_update_aggregation(slots, folders, "slots")
    return lapsed_customers_found(spark, folders, days)


def lapsed_customers_found(spark: SparkSession, folders: JobFolders, days: int = LAPSE_DAYS) -> DataFrame:
    """All lapses up to the latest receipt: customer_id, last_purchase, returned_at (NULL while it lasts)."""
    slots = settled_rows(spark, folders.output("slots"), ["customer_id", "slot"], folders.snapshots("slots"))
    now = slots.agg(F.max("received_at")).scalar()
    following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("slot"))
    gaps = slots.select("customer_id", F.col("last").alias("last_purchase"), following.alias("returned_at"))
    return gaps.filter(F.coalesce("returned_at", now) - F.col("last_purchase") > F.make_dt_interval(F.lit(days)))


LAPSED_CUSTOMERS_SQL = f"""WITH sold AS (SELECT DISTINCT customer_id, {clock_sql('txn_time')} AS sold_at, {clock_sql('received_at')} AS received_at
  FROM sales_feed),
kept AS (SELECT * FROM sold WHERE customer_id IS NOT NULL AND sold_at <= received_at),
gaps AS (SELECT customer_id, sold_at AS last_purchase, lead(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) AS returned_at
         FROM kept)
SELECT * FROM gaps WHERE coalesce(returned_at, (SELECT max(received_at) FROM kept)) - last_purchase > INTERVAL 90 DAY"""


# ---------------------------------------------------------------------------
# Abandoned carts


def url_path(url: str) -> Column:
    """What follows the host, up to the next '?' or '#'."""
    return F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def abandoned_carts_stream(
    spark: SparkSession, visits_source: str, sales_source: str, folders: JobFolders,
    lateness: str = "45 days", files_per_batch: int | None = None,
) -> DataFrame:
    """Customers who visited the cart or checkout but bought nothing within a week.

    Visits and sales are two streams; both are counted per customer and day.
    A day leaves the state once both streams are ``lateness`` past it; rows
    that come later still are not counted. ``lateness`` must exceed the week.
    """
    lines = read_stream(spark, visits_source, TRAFFIC_FIELDS, files_per_batch).filter(F.col("line").rlike(HAS_ISO_DATE))
    visits = loaders.traffic(lines).filter(url_path("url").isin(*CART_PATHS)).select(
        F.col("cust_id").alias("customer_id"), F.col("date").try_cast("date").alias("day"),
        F.lit(1).alias("visits"), F.lit(0).alias("sales"),
    )
    sales = read_stream(spark, sales_source, PURCHASE_FIELDS, files_per_batch).select(
        "customer_id", wall_clock("txn_time").cast("date").alias("day"), F.lit(0).alias("visits"), F.lit(1).alias("sales")
    )

    def timed(rows: DataFrame) -> DataFrame:
        at = F.timestamp_seconds(F.unix_date("day").cast("long") * 86400)  # the day as an instant, in any time zone
        return rows.filter("day is not null").withColumn("at", at).drop("day").withWatermark("at", lateness)

    days = timed(visits).unionByName(timed(sales)).groupBy("customer_id", "at").agg(
        F.sum("visits").alias("visits"), F.sum("sales").alias("sales")
    )
    run_update_aggregation(days, folders, "days")
    return abandoned_carts_found(spark, folders)


def abandoned_carts_found(spark: SparkSession, folders: JobFolders, within: int = CART_DAYS) -> DataFrame:
    """Abandoned carts whose week is over: cust_id, visit_date, visits."""
    days = settled_rows(spark, folders.output("days"), ["customer_id", "at"], folders.snapshots("days")).withColumn(
        "day", F.floor(F.unix_seconds("at") / 86400).cast("int")
    )
    latest_sale = days.filter("sales > 0").agg(F.max("day")).scalar()
    week = Window.partitionBy("customer_id").orderBy("day").rangeBetween(0, within)
    return (
        days.filter("customer_id is not null").withColumn("bought", F.sum("sales").over(week))
        .filter((F.col("visits") > 0) & (F.col("bought") == 0) & (F.col("day") + within < latest_sale))
        .select(F.col("customer_id").alias("cust_id"), F.date_from_unix_date("day").alias("visit_date"), "visits")
    )


ABANDONED_CARTS_SQL = f"""WITH {TYPED_PURCHASES}, {VISITS},
carts AS (SELECT cust_id, TRY_CAST(date AS DATE) AS visit_date, count(*) AS visits FROM visits
          WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {HOST} IS NOT NULL
            AND regexp_extract(url, '://[^/?#]*([^?#]*)', 1) IN ('/cart', '/checkout') GROUP BY 1, 2),
bought AS (SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS day FROM typed_purchases WHERE sold_at IS NOT NULL)
SELECT * FROM carts c WHERE visit_date + 7 < (SELECT max(day) FROM bought)
  AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = c.cust_id AND b.day BETWEEN c.visit_date AND c.visit_date + 7)"""


# ---------------------------------------------------------------------------
# Jobs over a tables folder: stream each table once, to its end.


def run_streaming_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = JobFolders(new_output_dir(spark, "streaming_user_sessions"))
    return user_sessions_stream(spark, stream_path(tables_dir, "events"), folders)


def run_streaming_lapsed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = JobFolders(new_output_dir(spark, "streaming_lapsed_customers"))
    return lapsed_customers_stream(spark, stream_path(tables_dir, "sales_feed"), folders)


def run_streaming_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = JobFolders(new_output_dir(spark, "streaming_abandoned_carts"))
    return abandoned_carts_stream(
        spark, stream_path(tables_dir, "traffic_log"), stream_path(tables_dir, "purchases"), folders
    )
