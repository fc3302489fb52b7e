"""Retail jobs against their reference SQL, on the sample and odd tables."""

from __future__ import annotations

import pytest

from marketlens.plans import retail
from marketlens.sources.raw import RawTables

from .conftest import assert_same_rows, duck, tables_dir

CASES = {
    "sales_by_product": (lambda t: retail.sales_by_product(t.purchases, t.products), retail.SALES_BY_PRODUCT_SQL),
    "merge_duplicate_products": (lambda t: retail.merge_duplicate_products(t.products), retail.MERGE_DUPLICATE_PRODUCTS_SQL),
    "sales_report_lines": (lambda t: retail.sales_report_lines(t.purchases, t.products), retail.SALES_BY_PRODUCT_REPORT_SQL),
    "top_products_by_amount": (lambda t: retail.top_products_by_amount(t.purchases, t.products), retail.TOP_PRODUCTS_BY_AMOUNT_SQL),
    "top_products_per_type": (lambda t: retail.top_products_per_type(t.purchases, t.products), retail.TOP_PRODUCTS_PER_TYPE_SQL),
    "unsold_products": (lambda t: retail.unsold_products(t.products, t.purchases), retail.UNSOLD_PRODUCTS_SQL),
    "unsold_products_in_period": (lambda t: retail.unsold_products_in_period(t.products, t.purchases), retail.UNSOLD_PRODUCTS_IN_PERIOD_SQL),
    "unrefunded_revenue": (lambda t: retail.unrefunded_revenue(t.purchases, t.refunds), retail.UNREFUNDED_REVENUE_SQL),
    "unrefunded_revenue_strict": (lambda t: retail.unrefunded_revenue_strict(t.purchases, t.refunds), retail.UNREFUNDED_REVENUE_SQL),
    "net_revenue_by_product": (lambda t: retail.net_revenue_by_product(t.purchases, t.refunds), retail.NET_REVENUE_BY_PRODUCT_SQL),
    "refund_rate_by_product": (lambda t: retail.refund_rate_by_product(t.purchases, t.refunds), retail.REFUND_RATE_BY_PRODUCT_SQL),
    "orphan_refunds": (lambda t: retail.orphan_refunds(t.refunds, t.purchases), retail.ORPHAN_REFUNDS_SQL),
    "refunds_exceeding_sale": (lambda t: retail.refunds_exceeding_sale(t.purchases, t.refunds), retail.REFUNDS_EXCEEDING_SALE_SQL),
    "refunds_by_customer": (lambda t: retail.refunds_by_customer(t.purchases, t.refunds), retail.REFUNDS_BY_CUSTOMER_SQL),
    "conflicting_shopper_records": (lambda t: retail.conflicting_shopper_records(t.shoppers), retail.CONFLICTING_SHOPPER_RECORDS_SQL),
    "duplicate_transactions": (lambda t: retail.duplicate_transactions(t.purchases), retail.DUPLICATE_TRANSACTIONS_SQL),
    "monthly_sales_by_product_type": (lambda t: retail.monthly_sales_by_product_type(t.purchases, t.products), retail.MONTHLY_SALES_BY_PRODUCT_TYPE_SQL),
    "daily_sales_totals": (lambda t: retail.daily_sales_totals(t.purchases), retail.DAILY_SALES_TOTALS_SQL),
    "customer_spend_summary": (lambda t: retail.customer_spend_summary(t.purchases), retail.CUSTOMER_SPEND_SUMMARY_SQL),
    "top_customers_by_spend": (lambda t: retail.top_customers_by_spend(t.purchases), retail.TOP_CUSTOMERS_BY_SPEND_SQL),
    "nth_most_active_customers": (lambda t: retail.nth_most_active_customers(t.purchases, t.shoppers), retail.NTH_MOST_ACTIVE_CUSTOMERS_SQL),
    "nth_most_active_customers_by_month": (lambda t: retail.nth_most_active_customers_by_month(t.purchases), retail.NTH_MOST_ACTIVE_CUSTOMERS_BY_MONTH_SQL),
    "repeat_purchase_groups": (lambda t: retail.repeat_purchase_groups(t.purchases), retail.REPEAT_PURCHASE_GROUPS_SQL),
    "repeat_purchase_count": (lambda t: retail.repeat_purchase_count(t.purchases), retail.REPEAT_PURCHASE_COUNT_SQL),
    "repeat_purchase_count_by_key": (lambda t: retail.repeat_purchase_count_by_key(t.purchases), retail.REPEAT_PURCHASE_COUNT_BY_KEY_SQL),
    "frequently_bought_together": (lambda t: retail.frequently_bought_together(t.purchases), retail.FREQUENTLY_BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    build, sql = CASES[name]
    tdir = tables_dir(folder)
    assert_same_rows(build(RawTables(spark, tdir)), duck(tdir), sql)
