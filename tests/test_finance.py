"""Finance extract: a case worked out by hand, and the reference SQL on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from retail_spark.plans import finance
from retail_spark.sources.raw import ORDER_HEADERS, ORDER_ITEMS, PRODUCTS
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

DAY, LATER = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 3)


def _order(order_id, when, subtotal, updated=DAY):
    money = [None if subtotal is None else D(subtotal), D("5.00"), D("1.00"), D("99.00")]
    return (order_id, 1, when, "cancelled", *money, "paypal", None, None, None, None, when, updated)


def test_charged_booked_and_unbooked_amounts(spark, tmp_dir):
    # Made-up orders: one in two versions, one without lines or subtotal, one without a date.
    orders = spark.createDataFrame([_order(1, DAY, "10.00"), _order(1, DAY, "50.00", LATER), _order(2, DAY, None),
                                    _order(3, None, "7.00")], ORDER_HEADERS)
    line = lambda item, order, product, total: (item, order, product, 1, D(total), D("0.00"), D(total))
    items = spark.createDataFrame([line(101, 1, 10, "30.00"), line(101, 1, 10, "30.00"), line(102, 1, None, "15.00"),
                                   line(103, 1, 77, "9.00"), line(301, 3, 10, "7.00"), line(901, 9, 10, "4.00")], ORDER_ITEMS)
    products = spark.createDataFrame([(10, "S", "P", None, 1, "Books", D("1.00"), None, 1, True, DAY, DAY)], PRODUCTS)
    days = finance.write_extract(finance.daily_charges(items, orders, products), f"{tmp_dir}/extract")
    assert [tuple(r) for r in days.collect()] == [
        (DAY.date(), 2, D("50.00"), D("10.00"), D("2.00"), D("198.00"), D("30.00"), D("24.00"), D("-4.00")),
        (None, 1, D("7.00"), D("5.00"), D("1.00"), D("99.00"), D("7.00"), D("0.00"), D("0.00"))]
    files = [f for f in os.listdir(f"{tmp_dir}/extract") if f.endswith(".csv")]
    assert len(files) == 1
    empty = finance.daily_charges(items.limit(0), orders.limit(0), products.limit(0))
    assert empty.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(finance.finance_revenue_extract(spark, data_dir), data_dir, finance.FINANCE_REVENUE_EXTRACT_SQL)
