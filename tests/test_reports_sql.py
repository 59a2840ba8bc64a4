"""Every report job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from retail_marts.plans import analytics, analytics_sql
from tests.compare import assert_matches_sql

CASES = {
    "stg_orders": analytics_sql.STG_ORDERS_SQL,
    "stg_order_items": analytics_sql.STG_ORDER_ITEMS_SQL,
    "stg_customers": analytics_sql.STG_CUSTOMERS_SQL,
    "stg_products": analytics_sql.STG_PRODUCTS_SQL,
    "stg_payments": analytics_sql.STG_PAYMENTS_SQL,
    "staging_drop_report": analytics_sql.STAGING_DROP_REPORT_SQL,
    "raw_row_counts": analytics_sql.RAW_ROW_COUNTS_SQL,
    "fact_orders_count": analytics_sql.FACT_ORDERS_COUNT_SQL,
    "star_join": analytics_sql.STAR_JOIN_SQL,
    "orphan_customer_rows": analytics_sql.ORPHAN_CUSTOMER_ROWS_SQL,
    "orphan_product_rows": analytics_sql.ORPHAN_PRODUCT_ROWS_SQL,
    "dq_row_count": analytics_sql.DQ_ROW_COUNT_SQL,
    "dq_orphaned_customers": analytics_sql.DQ_ORPHANED_CUSTOMERS_SQL,
    "dq_orphaned_products": analytics_sql.DQ_ORPHANED_PRODUCTS_SQL,
    "dq_calendar_coverage": analytics_sql.DQ_CALENDAR_COVERAGE_SQL,
    "dq_duplicate_dimension_keys": analytics_sql.DQ_DUPLICATE_DIMENSION_KEYS_SQL,
    "star_verification": analytics_sql.STAR_VERIFICATION_SQL,
    "customer_spend": analytics_sql.CUSTOMER_SPEND_SQL,
    "customer_spend_by_person": analytics_sql.CUSTOMER_SPEND_BY_PERSON_SQL,
    "monthly_revenue": analytics_sql.MONTHLY_REVENUE_SQL,
    "revenue_by_state": analytics_sql.REVENUE_BY_STATE_SQL,
    "kpis": analytics_sql.KPIS_SQL,
    "avg_delivery_days_per_order": analytics_sql.AVG_DELIVERY_DAYS_PER_ORDER_SQL,
    "top_categories": analytics_sql.TOP_CATEGORIES_SQL,
    "monthly_kpis": analytics_sql.MONTHLY_KPIS_SQL,
    "revenue_by_state_month": analytics_sql.REVENUE_BY_STATE_MONTH_SQL,
    "delivery_days_by_state": analytics_sql.DELIVERY_DAYS_BY_STATE_SQL,
    "top_categories_by_month": analytics_sql.TOP_CATEGORIES_BY_MONTH_SQL,
    "quarterly_revenue": analytics_sql.QUARTERLY_REVENUE_SQL,
    "revenue_by_weekday": analytics_sql.REVENUE_BY_WEEKDAY_SQL,
    "seller_revenue": analytics_sql.SELLER_REVENUE_SQL,
    "payment_totals_by_type": analytics_sql.PAYMENT_TOTALS_BY_TYPE_SQL,
    "payment_reconciliation": analytics_sql.PAYMENT_RECONCILIATION_SQL,
    "late_delivery_rate_by_state": analytics_sql.LATE_DELIVERY_RATE_BY_STATE_SQL,
    "repeat_customer_share": analytics_sql.REPEAT_CUSTOMER_SHARE_SQL,
    "seller_state_revenue": analytics_sql.SELLER_STATE_REVENUE_SQL,
    "freight_share_by_category": analytics_sql.FREIGHT_SHARE_BY_CATEGORY_SQL,
    "payment_type_by_state": analytics_sql.PAYMENT_TYPE_BY_STATE_SQL,
    "seller_handover": analytics_sql.SELLER_HANDOVER_SQL,
    "customer_rfm": analytics_sql.CUSTOMER_RFM_SQL,
    "order_stage_durations": analytics_sql.ORDER_STAGE_DURATIONS_SQL,
    "products_bought_together": analytics_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "raw_reference_audit": analytics_sql.RAW_REFERENCE_AUDIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_sf001(spark, sf001, name):
    assert_matches_sql(getattr(analytics, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_odd(spark, odd, name):
    assert_matches_sql(getattr(analytics, name)(spark, odd), odd, CASES[name])
