"""Retail questions over sales, products, customers and refunds.

Every function takes raw tables (all-text columns, as the source files
carry them) and returns a DataFrame; nothing runs until the caller acts on
it, except that a job reading an intermediate result several times
computes it once into the checkpoint folder first. The ``run_*`` functions read the raw tables from a tables
folder and are the jobs' entry points.

Plans are written in the order a cluster wants them: aggregate the large
sales table before joining it to a catalogue, take distinct keys before an
anti join, and rank with partitioned windows (which Spark limits per
partition before shuffling) or with count-based joins, never with an
unpartitioned window over the whole table. Join strategies are left to
adaptive execution, which broadcasts a side only when its measured size is
under the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import dash_key, money, month_text, normalized_label
from ..operators.ranking import nth_highest_value, rank_within, top_n_ranked
from ..operators.sketches import approx_distinct, frequent_items
from ..session import materialize, new_output_dir
from ..sources import loaders
from ..sources.raw import PURCHASE_FIELDS, RawTables
from .sql_text import TYPED_PURCHASES, TYPED_REFUNDS

# ---------------------------------------------------------------------------
# Sales per product


def product_totals(purchases_raw: DataFrame) -> DataFrame:
    """Gross amount (exact decimal) and quantity (long) per product_id."""
    sales = loaders.purchases(purchases_raw)
    return sales.groupBy("product_id").agg(
        F.sum("amount").alias("amount_sum"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity_sum"),
    )


def sales_by_product(purchases_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Amount and quantity per known product over all time, gross of refunds.

    One row per (product totals, catalogue row): an ID listed twice in the
    catalogue gives two rows with equal totals. Sorted by product_id as text.
    """
    totals = product_totals(purchases_raw)
    catalogue = products_raw.select("product_id", "product_name", "product_type")
    return (
        totals.join(catalogue, "product_id", "inner")
        .select(
            "product_id",
            "product_name",
            "product_type",
            F.col("amount_sum").cast("double").alias("total_amount"),
            F.col("quantity_sum").alias("total_quantity"),
        )
        .orderBy("product_id")
    )


SALES_BY_PRODUCT_SQL = f"""WITH {TYPED_PURCHASES}, totals AS (
  SELECT product_id, sum(amount) AS amount_sum, CAST(sum(quantity) AS BIGINT) AS quantity_sum
  FROM typed_purchases GROUP BY product_id
)
SELECT t.product_id, p.product_name, p.product_type,
       CAST(t.amount_sum AS DOUBLE) AS total_amount, t.quantity_sum AS total_quantity
FROM totals t JOIN products p ON t.product_id = p.product_id
ORDER BY t.product_id"""


def merge_duplicate_products(products_raw: DataFrame, keep_type: bool = False) -> DataFrame:
    """One row per product_id, merging IDs listed several times.

    A repeated ID's name is its non-NULL names (repeats kept) in code-point
    order joined without separator, and its type takes that same text, as
    the sales report has always printed it. With ``keep_type`` the type is
    instead the smallest non-NULL type of its rows.
    """
    grouped = products_raw.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("product_name").alias("only_name"),
        F.min("product_type").alias("only_type"),
        F.sort_array(F.collect_list("product_name")).alias("names"),
    )
    merged = F.when(F.size("names") > 0, F.array_join("names", ""))
    single = F.col("listings") == 1
    merged_type = F.col("only_type") if keep_type else merged
    return grouped.select(
        "product_id",
        F.when(single, F.col("only_name")).otherwise(merged).alias("product_name"),
        F.when(single, F.col("only_type")).otherwise(merged_type).alias("product_type"),
        "listings",
    )


MERGE_DUPLICATE_PRODUCTS_SQL = """SELECT product_id,
  CASE WHEN count(*) = 1 THEN min(product_name) ELSE string_agg(product_name, '' ORDER BY product_name) END AS product_name,
  CASE WHEN count(*) = 1 THEN min(product_type) ELSE string_agg(product_name, '' ORDER BY product_name) END AS product_type,
  count(*) AS listings
FROM products GROUP BY product_id"""


def sales_report_rows(
    purchases_raw: DataFrame, products_raw: DataFrame, keep_type: bool = False
) -> DataFrame:
    """product_id and the labelled text line of every sold product.

    Repeated catalogue IDs are merged first (see
    :func:`merge_duplicate_products` for ``keep_type``). Amounts print with
    exactly two decimals and no grouping, quantities as plain integers.
    """
    totals = product_totals(purchases_raw)
    merged = merge_duplicate_products(products_raw, keep_type)
    amount = F.coalesce(F.col("amount_sum"), F.lit(0).cast("decimal(28,2)")).cast("decimal(38,2)")
    line = F.concat(
        F.lit("Product id: "), F.col("product_id"),
        F.lit(" Product Name: "), F.coalesce(F.col("product_name"), F.lit("")),
        F.lit(" Product Type: "), F.coalesce(F.col("product_type"), F.lit("")),
        F.lit(" Quantity: "), F.coalesce(F.col("quantity_sum"), F.lit(0)).cast("string"),
        F.lit(" Total Amt: "), amount.cast("string"),
    )
    return merged.join(totals, "product_id", "inner").select("product_id", line.alias("line"))


def sales_report_lines(
    purchases_raw: DataFrame, products_raw: DataFrame, keep_type: bool = False
) -> DataFrame:
    """The lines of :func:`sales_report_rows` in product_id order."""
    return sales_report_rows(purchases_raw, products_raw, keep_type).orderBy("product_id").select("line")


SALES_BY_PRODUCT_REPORT_SQL = f"""WITH {TYPED_PURCHASES}, totals AS (
  SELECT product_id, sum(amount) AS amount_sum, CAST(sum(quantity) AS BIGINT) AS quantity_sum
  FROM typed_purchases GROUP BY product_id
), merged AS ({MERGE_DUPLICATE_PRODUCTS_SQL})
SELECT 'Product id: ' || t.product_id || ' Product Name: ' || coalesce(m.product_name, '')
       || ' Product Type: ' || coalesce(m.product_type, '')
       || ' Quantity: ' || CAST(coalesce(t.quantity_sum, 0) AS VARCHAR)
       || ' Total Amt: ' || CAST(CAST(coalesce(t.amount_sum, 0) AS DECIMAL(38,2)) AS VARCHAR) AS line
FROM merged m JOIN totals t ON m.product_id = t.product_id
ORDER BY t.product_id"""


def write_report(lines: DataFrame, path: str) -> str:
    """Writes report lines as a text folder, keeping their order across files."""
    lines.write.mode("errorifexists").text(path)
    return path


def top_products_by_amount(
    purchases_raw: DataFrame, products_raw: DataFrame, n: int = 23
) -> DataFrame:
    """The n catalogue products with the largest gross amount, ranked 1..n.

    Ties are broken by product_id as text; a NULL total ranks last.
    """
    totals = product_totals(purchases_raw)
    names = products_raw.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    known = totals.join(names, "product_id", "inner")
    order = [F.col("amount_sum").desc_nulls_last(), F.col("product_id").asc()]
    return top_n_ranked(known, order, n).select(
        "product_id",
        "rank",
        F.col("amount_sum").cast("double").alias("total_amount"),
        F.col("quantity_sum").alias("total_quantity"),
        "product_name",
    )


TOP_PRODUCTS_BY_AMOUNT_SQL = f"""WITH {TYPED_PURCHASES}, totals AS (
  SELECT product_id, sum(amount) AS amount_sum, CAST(sum(quantity) AS BIGINT) AS quantity_sum
  FROM typed_purchases GROUP BY product_id
), names AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id),
ranked AS (
  SELECT t.*, n.product_name,
         CAST(row_number() OVER (ORDER BY t.amount_sum DESC NULLS LAST, t.product_id) AS INTEGER) AS rank
  FROM totals t JOIN names n ON t.product_id = n.product_id
)
SELECT product_id, rank, CAST(amount_sum AS DOUBLE) AS total_amount, quantity_sum AS total_quantity, product_name
FROM ranked WHERE rank <= 23"""


def top_products_per_type(
    purchases_raw: DataFrame, products_raw: DataFrame, k: int = 3
) -> DataFrame:
    """The k best-selling products by amount within each normalised type, ties kept."""
    totals = product_totals(purchases_raw).filter(F.col("amount_sum").isNotNull())
    types = products_raw.select(
        "product_id", normalized_label("product_type").alias("product_type")
    ).distinct()
    ranked = rank_within(
        totals.join(types, "product_id", "inner"), ["product_type"], F.col("amount_sum").desc(), k
    )
    return ranked.select(
        "product_type",
        "product_id",
        F.col("amount_sum").cast("double").alias("total_amount"),
        "rank",
    )


TOP_PRODUCTS_PER_TYPE_SQL = f"""WITH {TYPED_PURCHASES}, totals AS (
  SELECT product_id, sum(amount) AS amount_sum FROM typed_purchases GROUP BY product_id
), types AS (SELECT DISTINCT product_id, lower(trim(product_type)) AS product_type FROM products),
ranked AS (
  SELECT y.product_type, t.product_id, t.amount_sum,
         CAST(rank() OVER (PARTITION BY y.product_type ORDER BY t.amount_sum DESC) AS INTEGER) AS rank
  FROM totals t JOIN types y ON t.product_id = y.product_id
  WHERE t.amount_sum IS NOT NULL
)
SELECT product_type, product_id, CAST(amount_sum AS DOUBLE) AS total_amount, rank
FROM ranked WHERE rank <= 3"""


# ---------------------------------------------------------------------------
# Unsold products


def unsold_products(products_raw: DataFrame, purchases_raw: DataFrame) -> DataFrame:
    """Catalogue rows whose product_id appears in no sale, refunded or not.

    The sales side is reduced to its distinct product IDs before the anti
    join, so only one row per product (per partition) is shuffled.
    """
    sold = purchases_raw.select("product_id").distinct()
    return products_raw.join(sold, "product_id", "left_anti").select("product_id", "product_name")


UNSOLD_PRODUCTS_SQL = """SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM purchases s WHERE s.product_id = p.product_id)"""


def month_bounds(month: str):
    """Start of a 'yyyy-MM' month and of the next, as timestamp_ntz literals."""
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    return start, start + F.expr("INTERVAL 1 MONTH")


def unsold_products_in_period(
    products_raw: DataFrame, purchases_raw: DataFrame, month: str = "2013-04"
) -> DataFrame:
    """Catalogue rows with no sale in the given calendar month ('yyyy-MM')."""
    start, end = month_bounds(month)
    year, month_number = month.split("-")
    # A sale of the month has its time text in one of the two layouts, so it
    # starts with 'MM/' or 'yyyy-MM-'. That text test is implied by the exact
    # range test below and is pushed into the Parquet scan.
    maybe = F.col("txn_time").startswith(f"{month_number}/") | F.col("txn_time").startswith(
        f"{year}-{month_number}-"
    )
    sales = loaders.purchases_from(purchases_raw.filter(maybe).select("product_id", "txn_time"))
    sold = sales.filter((F.col("sold_at") >= start) & (F.col("sold_at") < end))
    sold_ids = sold.select("product_id").distinct()
    return products_raw.join(sold_ids, "product_id", "left_anti").select("product_id", "product_name")


UNSOLD_PRODUCTS_IN_PERIOD_SQL = f"""WITH {TYPED_PURCHASES}
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM typed_purchases s
  WHERE s.product_id = p.product_id AND strftime(s.sold_at, '%Y-%m') = '2013-04'
)"""


# ---------------------------------------------------------------------------
# Refunds


def refunded_ids(refunds_raw: DataFrame) -> DataFrame:
    """Distinct non-NULL transaction IDs that received at least one refund."""
    return (
        refunds_raw.select(F.col("original_transaction_id").alias("transaction_id"))
        .filter(F.col("transaction_id").isNotNull())
        .distinct()
    )


def unrefunded_sales(purchases_raw: DataFrame, refunds_raw: DataFrame, year: str) -> DataFrame:
    """Sales rows whose time text contains the year and that no refund names.

    The text test is pushed into the Parquet scan as a string filter.
    """
    in_year = purchases_raw.filter(F.col("txn_time").contains(year))
    kept = in_year.join(refunded_ids(refunds_raw), "transaction_id", "left_anti")
    return loaders.purchases(kept)


def unrefunded_revenue(
    purchases_raw: DataFrame, refunds_raw: DataFrame, year: str = "2013"
) -> DataFrame:
    """Revenue in a year from sales that were never refunded at all (one row).

    Any refund removes the whole sale, whatever its amount or date. NULL when
    no sale qualifies.
    """
    sales = unrefunded_sales(purchases_raw, refunds_raw, year)
    return sales.agg(F.sum("amount").cast("double").alias("unrefunded_revenue"))


UNREFUNDED_REVENUE_SQL = f"""WITH {TYPED_PURCHASES}
SELECT CAST(sum(amount) AS DOUBLE) AS unrefunded_revenue FROM typed_purchases s
WHERE contains(s.txn_time, '2013')
  AND NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = s.transaction_id)"""


def unrefunded_revenue_strict(
    purchases_raw: DataFrame, refunds_raw: DataFrame, year: str = "2013"
) -> DataFrame:
    """As :func:`unrefunded_revenue`, but the job fails when no sale qualifies."""
    sales = unrefunded_sales(purchases_raw, refunds_raw, year)
    agg = sales.agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("rows"))
    message = F.lit(f"no unrefunded sale in year {year}")
    return agg.select(
        F.when(F.col("rows") == 0, F.raise_error(message))
        .otherwise(F.col("total").cast("double"))
        .cast("double")
        .alias("unrefunded_revenue")
    )


# ---------------------------------------------------------------------------
# Transactions counted once, and refunds against them


def distinct_transactions(purchases_raw: DataFrame, fields: tuple[str, ...] = PURCHASE_FIELDS) -> DataFrame:
    """One typed row per transaction_id, reading only the given raw fields.

    Rows sharing a transaction_id are identical copies, so removing
    duplicate rows of the needed fields leaves one row per transaction.
    ``distinct`` on those fields is a hash aggregation that drops copies on
    each partition before the shuffle.
    """
    needed = ("transaction_id",) + tuple(f for f in fields if f != "transaction_id")
    return loaders.purchases_from(purchases_raw.select(*needed).distinct())


def distinct_refunds(refunds_raw: DataFrame) -> DataFrame:
    """One typed row per refund_id (rows sharing a refund_id are identical copies)."""
    needed = refunds_raw.select("refund_id", "original_transaction_id", "refund_amount").distinct()
    return needed.select(
        "refund_id", "original_transaction_id", money("refund_amount").alias("refund_amount")
    )


def refunds_per_transaction(refunds_raw: DataFrame) -> DataFrame:
    """Refunded amount and number of distinct refunds per original transaction."""
    return (
        distinct_refunds(refunds_raw)
        .filter(F.col("original_transaction_id").isNotNull())
        .groupBy(F.col("original_transaction_id").alias("transaction_id"))
        .agg(
            F.sum("refund_amount").alias("refunded_amount"),
            F.count(F.lit(1)).alias("refund_count"),
        )
    )


def net_revenue_by_product(purchases_raw: DataFrame, refunds_raw: DataFrame) -> DataFrame:
    """Gross sales, refunded amount and net revenue per product.

    Each transaction and each refund counts once; a refund is charged to the
    product of the transaction it names. Both sides are keyed by
    transaction_id, so the join reuses the deduplication's partitioning.
    """
    txns = distinct_transactions(purchases_raw, ("product_id", "total_amount")).filter(
        F.col("product_id").isNotNull()
    )
    refunds = refunds_per_transaction(refunds_raw)
    joined = txns.join(refunds, "transaction_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    per_product = joined.groupBy("product_id").agg(
        F.coalesce(F.sum("amount"), zero).alias("gross"),
        F.coalesce(F.sum("refunded_amount"), zero).alias("refunded"),
    )
    return per_product.select(
        "product_id",
        F.col("gross").cast("double").alias("gross_amount"),
        F.col("refunded").cast("double").alias("refunded_amount"),
        (F.col("gross") - F.col("refunded")).cast("double").alias("net_amount"),
    )


NET_REVENUE_BY_PRODUCT_SQL = f"""WITH {TYPED_PURCHASES}, {TYPED_REFUNDS},
txns AS (SELECT transaction_id, any_value(product_id) AS product_id, any_value(amount) AS amount
         FROM typed_purchases GROUP BY transaction_id),
refs AS (SELECT refund_id, any_value(original_transaction_id) AS tid, any_value(refund_amount) AS refund_amount
         FROM typed_refunds GROUP BY refund_id),
per_txn AS (SELECT tid, sum(refund_amount) AS refunded FROM refs WHERE tid IS NOT NULL GROUP BY tid),
per_product AS (
  SELECT t.product_id, coalesce(sum(t.amount), 0) AS gross, coalesce(sum(r.refunded), 0) AS refunded
  FROM txns t LEFT JOIN per_txn r ON r.tid = t.transaction_id
  WHERE t.product_id IS NOT NULL GROUP BY t.product_id
)
SELECT product_id, CAST(gross AS DOUBLE) AS gross_amount, CAST(refunded AS DOUBLE) AS refunded_amount,
       CAST(gross - refunded AS DOUBLE) AS net_amount
FROM per_product"""


def refund_rate_by_product(purchases_raw: DataFrame, refunds_raw: DataFrame) -> DataFrame:
    """Share of each product's distinct transactions that got at least one refund."""
    txns = (
        purchases_raw.select("transaction_id", "product_id")
        .filter(F.col("product_id").isNotNull())
        .distinct()
    )
    flagged = refunded_ids(refunds_raw).withColumn("was_refunded", F.lit(1))
    joined = txns.join(flagged, "transaction_id", "left")
    per_product = joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sold"),
        F.count("was_refunded").alias("refunded"),
    )
    return per_product.withColumn(
        "refund_rate", F.col("refunded").cast("double") / F.col("sold").cast("double")
    )


REFUND_RATE_BY_PRODUCT_SQL = """WITH txns AS (
  SELECT DISTINCT transaction_id, product_id FROM purchases WHERE product_id IS NOT NULL
), refunded AS (
  SELECT DISTINCT original_transaction_id AS tid FROM refunds WHERE original_transaction_id IS NOT NULL
)
SELECT product_id, count(*) AS sold, count(r.tid) AS refunded,
       CAST(count(r.tid) AS DOUBLE) / count(*) AS refund_rate
FROM txns t LEFT JOIN refunded r ON r.tid = t.transaction_id
GROUP BY product_id"""


def orphan_refunds(refunds_raw: DataFrame, purchases_raw: DataFrame) -> DataFrame:
    """Refund rows naming no known sale (or no sale at all), unchanged."""
    known = purchases_raw.select(F.col("transaction_id").alias("original_transaction_id")).distinct()
    return refunds_raw.join(known, "original_transaction_id", "left_anti").select(*refunds_raw.columns)


ORPHAN_REFUNDS_SQL = """SELECT * FROM refunds r
WHERE r.original_transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM purchases s WHERE s.transaction_id = r.original_transaction_id)"""


def refunds_exceeding_sale(purchases_raw: DataFrame, refunds_raw: DataFrame) -> DataFrame:
    """Sales whose distinct refunds add up to more than the amount sold."""
    txns = distinct_transactions(purchases_raw, ("total_amount",)).filter(F.col("amount").isNotNull())
    refunds = refunds_per_transaction(refunds_raw)
    joined = txns.join(refunds, "transaction_id", "inner")
    return joined.filter(F.col("refunded_amount") > F.col("amount")).select(
        "transaction_id",
        F.col("amount").alias("sale_amount"),
        F.col("refunded_amount").cast("decimal(18,2)").alias("refunded_amount"),
        "refund_count",
    )


REFUNDS_EXCEEDING_SALE_SQL = f"""WITH {TYPED_PURCHASES}, {TYPED_REFUNDS},
txns AS (SELECT transaction_id, any_value(amount) AS amount FROM typed_purchases GROUP BY transaction_id),
refs AS (SELECT refund_id, any_value(original_transaction_id) AS tid, any_value(refund_amount) AS refund_amount
         FROM typed_refunds GROUP BY refund_id),
per_txn AS (SELECT tid, sum(refund_amount) AS refunded, count(*) AS refund_count
            FROM refs WHERE tid IS NOT NULL GROUP BY tid)
SELECT t.transaction_id, t.amount AS sale_amount, CAST(r.refunded AS DECIMAL(18,2)) AS refunded_amount,
       r.refund_count
FROM txns t JOIN per_txn r ON r.tid = t.transaction_id
WHERE t.amount IS NOT NULL AND r.refunded > t.amount"""


def duplicate_transactions(purchases_raw: DataFrame) -> DataFrame:
    """Transaction IDs recorded more than once, with their number of rows."""
    counts = purchases_raw.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


DUPLICATE_TRANSACTIONS_SQL = """SELECT transaction_id, count(*) AS copies FROM purchases
GROUP BY transaction_id HAVING count(*) > 1"""


def refunds_by_customer(purchases_raw: DataFrame, refunds_raw: DataFrame) -> DataFrame:
    """Per buying customer: distinct purchases, how many were refunded, and the amounts.

    Refunds are charged to the customer of the sale they name (a refund
    record may carry another customer). Each transaction and each refund
    counts once.
    """
    txns = distinct_transactions(purchases_raw, ("customer_id", "total_amount")).filter(
        F.col("customer_id").isNotNull()
    )
    refunds = refunds_per_transaction(refunds_raw)
    joined = txns.join(refunds, "transaction_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    per_customer = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("refund_count").alias("refunded_purchases"),
        F.coalesce(F.sum("amount"), zero).alias("spent"),
        F.coalesce(F.sum("refunded_amount"), zero).alias("refunded"),
    )
    return per_customer.select(
        "customer_id",
        "purchases",
        "refunded_purchases",
        (F.col("refunded_purchases") / F.col("purchases")).alias("refund_rate"),
        F.col("spent").cast("double").alias("total_amount"),
        F.col("refunded").cast("double").alias("refunded_amount"),
    )


REFUNDS_BY_CUSTOMER_SQL = f"""WITH {TYPED_PURCHASES}, {TYPED_REFUNDS},
txns AS (SELECT transaction_id, any_value(customer_id) AS customer_id, any_value(amount) AS amount
         FROM typed_purchases GROUP BY transaction_id),
refs AS (SELECT refund_id, any_value(original_transaction_id) AS tid, any_value(refund_amount) AS refund_amount
         FROM typed_refunds GROUP BY refund_id),
per_txn AS (SELECT tid, sum(refund_amount) AS refunded, count(*) AS refund_count
            FROM refs WHERE tid IS NOT NULL GROUP BY tid)
SELECT t.customer_id, count(*) AS purchases, count(r.tid) AS refunded_purchases,
       CAST(count(r.tid) AS DOUBLE) / count(*) AS refund_rate,
       CAST(coalesce(sum(t.amount), 0) AS DOUBLE) AS total_amount,
       CAST(coalesce(sum(r.refunded), 0) AS DOUBLE) AS refunded_amount
FROM txns t LEFT JOIN per_txn r ON r.tid = t.transaction_id
WHERE t.customer_id IS NOT NULL GROUP BY t.customer_id"""


def conflicting_shopper_records(shoppers_raw: DataFrame) -> DataFrame:
    """Customer IDs listed with different details (another surname, name or phone).

    Exact repeated rows are not conflicts; only IDs with two or more
    distinct records are listed, with how many and how many surnames.
    """
    records = shoppers_raw.select(
        "customer_id", "customer_first_name", "customer_last_name", "phone_number"
    ).distinct()
    per_id = records.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("customer_last_name").alias("surnames"),
        F.min("customer_last_name").alias("first_surname"),
        F.max("customer_last_name").alias("last_surname"),
    )
    return per_id.filter(F.col("records") > 1)


CONFLICTING_SHOPPER_RECORDS_SQL = """WITH records AS (
  SELECT DISTINCT customer_id, customer_first_name, customer_last_name, phone_number FROM shoppers
)
SELECT customer_id, count(*) AS records, count(DISTINCT customer_last_name) AS surnames,
       min(customer_last_name) AS first_surname, max(customer_last_name) AS last_surname
FROM records GROUP BY customer_id HAVING count(*) > 1"""


# ---------------------------------------------------------------------------
# Calendar reports


def monthly_sales_by_product_type(purchases_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Sales rows, amount and quantity per month and normalised product type.

    Sales are first reduced to one row per (month, product_id), so the join
    to the catalogue's types moves partial sums rather than sales rows, and
    a best-selling product's rows never meet in one join partition.
    """
    sales = loaders.purchases(purchases_raw).filter(F.col("sold_at").isNotNull())
    per_product = sales.groupBy(month_text("sold_at").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount_sum"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity_sum"),
    )
    types = products_raw.select(
        "product_id", normalized_label("product_type").alias("product_type")
    ).distinct()
    typed = per_product.join(types, "product_id", "left")
    return typed.groupBy("month", "product_type").agg(
        F.sum("sales").alias("sales"),
        F.sum("amount_sum").cast("double").alias("total_amount"),
        F.sum("quantity_sum").alias("total_quantity"),
    )


MONTHLY_SALES_BY_PRODUCT_TYPE_SQL = f"""WITH {TYPED_PURCHASES},
types AS (SELECT DISTINCT product_id, lower(trim(product_type)) AS product_type FROM products)
SELECT strftime(s.sold_at, '%Y-%m') AS month, y.product_type, count(*) AS sales,
       CAST(sum(s.amount) AS DOUBLE) AS total_amount, CAST(sum(s.quantity) AS BIGINT) AS total_quantity
FROM typed_purchases s LEFT JOIN types y ON s.product_id = y.product_id
WHERE s.sold_at IS NOT NULL
GROUP BY 1, 2"""


def daily_sales_totals(purchases_raw: DataFrame) -> DataFrame:
    """Sales rows, amount and distinct buyers per calendar day."""
    sales = loaders.purchases(purchases_raw).filter(F.col("sold_at").isNotNull())
    return sales.groupBy(F.to_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.countDistinct("customer_id").alias("buyers"),
    )


DAILY_SALES_TOTALS_SQL = f"""WITH {TYPED_PURCHASES}
SELECT CAST(sold_at AS DATE) AS sale_date, count(*) AS sales, CAST(sum(amount) AS DOUBLE) AS total_amount,
       count(DISTINCT customer_id) AS buyers
FROM typed_purchases WHERE sold_at IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------------------
# Customers


def customer_totals(purchases_raw: DataFrame) -> DataFrame:
    """Per non-NULL customer: distinct transactions and their exact amount."""
    txns = distinct_transactions(
        purchases_raw, ("customer_id", "product_id", "txn_time", "total_amount")
    ).filter(F.col("customer_id").isNotNull())
    return txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("amount_sum"),
        F.countDistinct("product_id").alias("products"),
        F.min("sold_at").alias("first_purchase"),
        F.max("sold_at").alias("last_purchase"),
    )


def customer_spend_summary(purchases_raw: DataFrame) -> DataFrame:
    """Purchases, spend, distinct products and first and last purchase per customer."""
    return customer_totals(purchases_raw).select(
        "customer_id",
        "transactions",
        F.col("amount_sum").cast("double").alias("total_amount"),
        "products",
        "first_purchase",
        "last_purchase",
    )


CUSTOMER_SPEND_SUMMARY_SQL = f"""WITH {TYPED_PURCHASES},
txns AS (SELECT transaction_id, any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
                any_value(amount) AS amount, any_value(sold_at) AS sold_at
         FROM typed_purchases GROUP BY transaction_id)
SELECT customer_id, count(*) AS transactions, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_amount,
       count(DISTINCT product_id) AS products, min(sold_at) AS first_purchase, max(sold_at) AS last_purchase
FROM txns WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def top_customers_by_spend(purchases_raw: DataFrame, n: int = 10) -> DataFrame:
    """The n customers who spent the most, ties broken by customer_id."""
    txns = distinct_transactions(purchases_raw, ("customer_id", "total_amount"))
    totals = txns.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("amount_sum")
    )
    order = [F.col("amount_sum").desc(), F.col("customer_id").asc()]
    return top_n_ranked(totals, order, n).select(
        "rank", "customer_id", F.col("amount_sum").cast("double").alias("total_amount")
    )


TOP_CUSTOMERS_BY_SPEND_SQL = f"""WITH {TYPED_PURCHASES},
txns AS (SELECT transaction_id, any_value(customer_id) AS customer_id, any_value(amount) AS amount
         FROM typed_purchases GROUP BY transaction_id),
totals AS (SELECT customer_id, coalesce(sum(amount), 0) AS amount_sum FROM txns
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY amount_sum DESC, customer_id) AS INTEGER) AS rank,
                  customer_id, CAST(amount_sum AS DOUBLE) AS total_amount FROM totals)
SELECT * FROM ranked WHERE rank <= 10"""


def in_month_text(day, year: str, month: str):
    """The day text starts with the month and ends with the year (month-first dates)."""
    return day.startswith(month) & day.endswith(year)


def purchase_counts_in_month(purchases_raw: DataFrame, year: str, month: str) -> DataFrame:
    """Purchases of every customer in one month."""
    # A day that starts with the month and ends with the year belongs to a
    # time text that starts with the month and contains the year; that
    # implied text test reaches the Parquet scan, the exact test follows.
    maybe = purchases_raw.filter(
        F.col("txn_time").startswith(month) & F.col("txn_time").contains(year)
    )
    sales = loaders.purchases_from(maybe.select("customer_id", "txn_time"))
    in_month = sales.filter(in_month_text(F.col("day"), year, month))
    return in_month.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))


def nth_most_active_customers(
    purchases_raw: DataFrame,
    shoppers_raw: DataFrame,
    year: str = "2013",
    month: str = "04",
    n: int = 2,
) -> DataFrame:
    """Names of all customers tied at the n-th highest distinct purchase count in a month.

    The n-th distinct count is found among the (few) distinct counts, then
    joined back, so no window ever spans the whole table.
    """
    counts = materialize(purchase_counts_in_month(purchases_raw, year, month), "month_counts")
    chosen = counts.join(nth_highest_value(counts, "purchases", n), "purchases", "inner")
    return chosen.join(shoppers_raw, "customer_id", "inner").select(
        "customer_first_name", "customer_last_name"
    )


NTH_MOST_ACTIVE_CUSTOMERS_SQL = """WITH counts AS (
  SELECT customer_id, count(*) AS purchases FROM purchases
  WHERE starts_with(split_part(txn_time, ' ', 1), '04') AND ends_with(split_part(txn_time, ' ', 1), '2013')
  GROUP BY customer_id
), levels AS (SELECT DISTINCT purchases FROM counts),
nth AS (SELECT purchases FROM levels ORDER BY purchases DESC LIMIT 1 OFFSET 1)
SELECT s.customer_first_name, s.customer_last_name
FROM counts c JOIN nth ON c.purchases = nth.purchases JOIN shoppers s ON s.customer_id = c.customer_id"""


def nth_most_active_customers_by_month(purchases_raw: DataFrame, n: int = 2) -> DataFrame:
    """Per calendar month, the customers tied at the n-th highest distinct purchase count."""
    sales = loaders.purchases(purchases_raw).filter(
        F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    counts = sales.groupBy(month_text("sold_at").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("purchases")
    )
    levels = counts.select("month", "purchases").distinct()
    by_month = Window.partitionBy("month").orderBy(F.col("purchases").desc())
    nth = levels.withColumn("level", F.dense_rank().over(by_month)).filter(F.col("level") == n)
    return counts.join(nth.select("month", "purchases"), ["month", "purchases"], "inner").select(
        "month", "customer_id", "purchases"
    )


NTH_MOST_ACTIVE_CUSTOMERS_BY_MONTH_SQL = f"""WITH {TYPED_PURCHASES},
counts AS (SELECT strftime(sold_at, '%Y-%m') AS month, customer_id, count(*) AS purchases
           FROM typed_purchases WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
levels AS (SELECT month, purchases, dense_rank() OVER (PARTITION BY month ORDER BY purchases DESC) AS level
           FROM (SELECT DISTINCT month, purchases FROM counts))
SELECT c.month, c.customer_id, c.purchases FROM counts c
JOIN levels l ON c.month = l.month AND c.purchases = l.purchases WHERE l.level = 2"""


# ---------------------------------------------------------------------------
# Repeat purchases


def repeat_purchase_groups(purchases_raw: DataFrame) -> DataFrame:
    """(customer, product, day) groups with more than one sales row."""
    sales = loaders.purchases(purchases_raw)
    counts = sales.groupBy("customer_id", "product_id", "day").agg(
        F.count(F.lit(1)).alias("purchases")
    )
    return counts.filter(F.col("purchases") > 1)


REPEAT_PURCHASE_GROUPS_SQL = """SELECT customer_id, product_id, split_part(txn_time, ' ', 1) AS day, count(*) AS purchases
FROM purchases GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def repeat_purchase_count(purchases_raw: DataFrame) -> DataFrame:
    """How many (customer, product, day) groups hold more than one sales row."""
    return repeat_purchase_groups(purchases_raw).agg(F.count(F.lit(1)).alias("repeat_groups"))


REPEAT_PURCHASE_COUNT_SQL = f"SELECT count(*) AS repeat_groups FROM ({REPEAT_PURCHASE_GROUPS_SQL})"


def repeat_purchase_count_by_key(purchases_raw: DataFrame) -> DataFrame:
    """The same count keyed by one text key 'product-day-customer'.

    A NULL part makes the key NULL, and all NULL keys form one group.
    """
    sales = loaders.purchases(purchases_raw)
    key = dash_key("product_id", "day", "customer_id")
    counts = sales.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1).agg(F.count(F.lit(1)).alias("repeat_groups"))


REPEAT_PURCHASE_COUNT_BY_KEY_SQL = """SELECT count(*) AS repeat_groups FROM (
  SELECT product_id || '-' || split_part(txn_time, ' ', 1) || '-' || customer_id AS key
  FROM purchases GROUP BY 1 HAVING count(*) > 1
)"""


# ---------------------------------------------------------------------------
# Baskets


def frequently_bought_together(
    purchases_raw: DataFrame, min_baskets: int = 5, max_basket_size: int = 50
) -> DataFrame:
    """Product pairs bought by one customer on one day in at least min_baskets baskets.

    A basket is the distinct products of a (customer, day). Baskets larger
    than max_basket_size are shared accounts and are left out, which also
    bounds the pairs any basket can produce. Products in fewer than
    min_baskets baskets cannot be in a frequent pair and are dropped before
    pairing. The basket items are computed once into the checkpoint folder,
    since sizing, pruning and pairing each read them.
    """
    sales = loaders.purchases_from(purchases_raw.select("customer_id", "product_id", "txn_time"))
    items = materialize(
        sales.filter(
            F.col("customer_id").isNotNull() & F.col("day").isNotNull() & F.col("product_id").isNotNull()
        )
        .select("customer_id", "day", "product_id")
        .distinct()
    )
    sizes = items.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("size"))
    small = sizes.filter(F.col("size") <= max_basket_size).select("customer_id", "day")
    baskets = items.join(small, ["customer_id", "day"], "left_semi")
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_baskets)
        .select("product_id")
    )
    candidates = baskets.join(frequent, "product_id", "left_semi")
    a = candidates.select("customer_id", "day", F.col("product_id").alias("product_a"))
    b = candidates.select("customer_id", "day", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["customer_id", "day"], "inner").filter(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.filter(F.col("baskets") >= min_baskets)


FREQUENTLY_BOUGHT_TOGETHER_SQL = """WITH items AS (
  SELECT DISTINCT customer_id, split_part(txn_time, ' ', 1) AS day, product_id FROM purchases
  WHERE customer_id IS NOT NULL AND txn_time IS NOT NULL AND product_id IS NOT NULL
), small AS (SELECT customer_id, day FROM items GROUP BY 1, 2 HAVING count(*) <= 50),
baskets AS (SELECT i.* FROM items i JOIN small s ON i.customer_id = s.customer_id AND i.day = s.day)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5"""


# ---------------------------------------------------------------------------
# Estimates with bounded memory


def approx_distinct_buyers_by_month(purchases_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per calendar month."""
    sales = loaders.purchases(purchases_raw).filter(
        F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    est = approx_distinct(
        sales.withColumn("month", month_text("sold_at")), ["month"], "customer_id", rsd
    )
    return est.select("month", F.col("estimate").alias("buyers_estimate"))


def heavy_hitter_products(purchases_raw: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all sales rows, in one pass.

    Uses a summary of bounded size; the share estimate is within 0.0005 of
    the true share.
    """
    return frequent_items(purchases_raw.select("product_id"), "product_id", threshold)


# ---------------------------------------------------------------------------
# Jobs: read the raw tables from a folder and run one question.


def run_sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return sales_by_product(t.purchases, t.products)


def run_sales_by_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the report as a text folder and returns its lines in product_id order.

    The rows are written once with their ids: a text folder of several files
    does not keep its order when it is read back.
    """
    t = RawTables(spark, tables_dir)
    ordered = materialize(sales_report_rows(t.purchases, t.products), "sales_report_rows").orderBy("product_id").select("line")
    write_report(ordered, new_output_dir(spark, "sales_report"))
    return ordered


def run_merge_duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_duplicate_products(RawTables(spark, tables_dir).products)


def run_top_products_by_amount(spark: SparkSession, tables_dir: str, n: int = 23) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return top_products_by_amount(t.purchases, t.products, n)


def run_top_products_per_type(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return top_products_per_type(t.purchases, t.products, k)


def run_unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return unsold_products(t.products, t.purchases)


def run_unsold_products_in_period(
    spark: SparkSession, tables_dir: str, month: str = "2013-04"
) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return unsold_products_in_period(t.products, t.purchases, month)


def run_unrefunded_revenue(spark: SparkSession, tables_dir: str, year: str = "2013") -> DataFrame:
    t = RawTables(spark, tables_dir)
    return unrefunded_revenue(t.purchases, t.refunds, year)


def run_unrefunded_revenue_strict(
    spark: SparkSession, tables_dir: str, year: str = "2013"
) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return unrefunded_revenue_strict(t.purchases, t.refunds, year)


def run_net_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return net_revenue_by_product(t.purchases, t.refunds)


def run_refund_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return refund_rate_by_product(t.purchases, t.refunds)


def run_orphan_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return orphan_refunds(t.refunds, t.purchases)


def run_refunds_exceeding_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return refunds_exceeding_sale(t.purchases, t.refunds)


def run_refunds_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return refunds_by_customer(t.purchases, t.refunds)


def run_conflicting_shopper_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_shopper_records(RawTables(spark, tables_dir).shoppers)


def run_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_transactions(RawTables(spark, tables_dir).purchases)


def run_monthly_sales_by_product_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return monthly_sales_by_product_type(t.purchases, t.products)


def run_daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales_totals(RawTables(spark, tables_dir).purchases)


def run_customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend_summary(RawTables(spark, tables_dir).purchases)


def run_top_customers_by_spend(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return top_customers_by_spend(RawTables(spark, tables_dir).purchases, n)


def run_nth_most_active_customers(
    spark: SparkSession, tables_dir: str, year: str = "2013", month: str = "04", n: int = 2
) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return nth_most_active_customers(t.purchases, t.shoppers, year, month, n)


def run_nth_most_active_customers_by_month(
    spark: SparkSession, tables_dir: str, n: int = 2
) -> DataFrame:
    return nth_most_active_customers_by_month(RawTables(spark, tables_dir).purchases, n)


def run_repeat_purchase_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_purchase_groups(RawTables(spark, tables_dir).purchases)


def run_repeat_purchase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_purchase_count(RawTables(spark, tables_dir).purchases)


def run_repeat_purchase_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_purchase_count_by_key(RawTables(spark, tables_dir).purchases)


def run_frequently_bought_together(
    spark: SparkSession, tables_dir: str, min_baskets: int = 5
) -> DataFrame:
    return frequently_bought_together(RawTables(spark, tables_dir).purchases, min_baskets)


def run_approx_distinct_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_month(RawTables(spark, tables_dir).purchases)


def run_heavy_hitter_products(
    spark: SparkSession, tables_dir: str, threshold: float = 0.01
) -> DataFrame:
    return heavy_hitter_products(RawTables(spark, tables_dir).purchases, threshold)
