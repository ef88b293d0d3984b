"""Analytics reports against their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from retail_spark.plans import analytics as A
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (A.order_status_transitions, A.ORDER_STATUS_TRANSITIONS_SQL),
    (A.late_order_arrivals, A.LATE_ORDER_ARRIVALS_SQL),
    (A.sales_by_category_month, A.SALES_BY_CATEGORY_MONTH_SQL),
    (A.sales_daily_calendar_filled, A.SALES_DAILY_CALENDAR_FILLED_SQL),
    (A.revenue_rolling_7d, A.REVENUE_ROLLING_7D_SQL),
    (A.revenue_running_ytd, A.REVENUE_RUNNING_YTD_SQL),
    (A.customer_cohort_retention, A.CUSTOMER_COHORT_RETENTION_SQL),
    (A.days_between_orders, A.DAYS_BETWEEN_ORDERS_SQL),
    (A.top_products_by_category, A.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (A.return_rates_by_category, A.RETURN_RATES_BY_CATEGORY_SQL),
    (A.payment_method_mix_monthly, A.PAYMENT_METHOD_MIX_MONTHLY_SQL),
    (A.revenue_by_state, A.REVENUE_BY_STATE_SQL),
    (A.days_of_stock_cover, A.DAYS_OF_STOCK_COVER_SQL),
    (A.revenue_bridge_monthly, A.REVENUE_BRIDGE_MONTHLY_SQL),
    (A.customer_revenue_deciles, A.CUSTOMER_REVENUE_DECILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, d), d, sql, float_tol=1e-9)
