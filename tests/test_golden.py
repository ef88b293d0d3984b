"""A seven-line shop with answers worked out by hand from the model rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from retail_spark.operators.checks import orphans
from retail_spark.plans.marts import customer_lifetime, daily_sales, product_performance
from retail_spark.plans.warehouse import calendar, customer_dimension, product_dimension, sales_fact
from retail_spark.sources.raw import CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS, PRODUCTS

AS_OF = dt.date(2024, 6, 30)
TS = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def shop(spark):
    # Made-up shop rows for the test.
    customers = spark.createDataFrame([
        (cid, f"c{cid}@example.com", "Ann", f"Lee{cid}", None, "1 Main St", "Springfield", "IL", "00501", "USA",
         "regular", reg, True, TS, TS)
        for cid, reg in [(1, dt.date(2024, 4, 2)), (2, dt.date(2024, 4, 1)), (3, dt.date(2023, 7, 1)),
                         (4, dt.date(2022, 7, 1))]], CUSTOMERS)
    products = spark.createDataFrame([
        (pid, f"SKU-{pid}", f"P{pid}", None, cat_id, cat, D(price), D(cost), stock, True, TS, TS)
        for pid, cat_id, cat, price, cost, stock in [
            (10, 5, "Books", "24.99", "18.74", 0), (11, 5, "Books", "25.00", "18.75", 19),
            (12, 1, "Electronics", "100.00", "85.00", 20), (13, 1, "Electronics", "500.00", "425.00", 100),
            (14, 5, "Books", "0.00", "0.00", 99)]], PRODUCTS)
    orders = spark.createDataFrame([
        (oid, cid, ts, status, None, None, None, None, "paypal", None, None, None, None, ts, ts)
        for oid, cid, ts, status in [
            (100, 1, dt.datetime(2024, 5, 31, 10), "completed"), (101, 2, dt.datetime(2024, 5, 31, 12), "cancelled"),
            (102, 2, dt.datetime(2024, 5, 30, 9), "shipped"), (103, 1, dt.datetime(2024, 1, 1, 8), "processing"),
            (104, 3, dt.datetime(2024, 6, 2, 15), "returned")]], ORDER_HEADERS)
    items = spark.createDataFrame([
        (iid, oid, pid, q, D(up), D(disc), D(lt)) for iid, oid, pid, q, up, disc, lt in [
            (1, 100, 11, 2, "25.00", "2.50", "45.00"), (2, 100, 12, 1, "100.00", "0.00", "100.00"),
            (3, 101, 13, 1, "500.00", "50.00", "450.00"), (4, 102, 10, 2, "24.99", "0.00", "49.98"),
            (5, 103, 12, 3, "100.00", "20.00", "240.00"), (6, 104, 11, 1, "25.00", "0.00", "25.00"),
            (7, 999, 10, 1, "24.99", "0.00", "24.99")]], ORDER_ITEMS)
    fact = sales_fact(items, orders, products).cache()
    return customers, products, orders, items, fact


def test_dimensions(spark, shop):
    customers, products, *_ = shop
    got = {r.customer_id: (r.days_since_registration, r.tenure_segment)
           for r in customer_dimension(customers, AS_OF).collect()}
    assert got == {1: (89, "New"), 2: (90, "Active"), 3: (365, "Mature"), 4: (730, "Veteran")}
    got = {r.product_id: (r.margin_percent, r.price_tier, r.stock_status) for r in product_dimension(products).collect()}
    assert got == {10: (D("25.01"), "Budget", "Out of Stock"), 11: (D("25.00"), "Mid-Range", "Low Stock"),
                   12: (D("15.00"), "Premium", "Normal"), 13: (D("15.00"), "Luxury", "Well Stocked"),
                   14: (None, "Budget", "Normal")}


def test_fact_and_orphans(spark, shop):
    _, _, orders, items, fact = shop
    got = {r.sales_key: (r.cost_amount, r.profit_amount) for r in fact.collect()}
    assert got == {1: (D("37.50"), D("7.50")), 2: (D("85.00"), D("15.00")), 3: (D("425.00"), D("25.00")),
                   4: (D("37.48"), D("12.50")), 5: (D("255.00"), D("-15.00")), 6: (D("18.75"), D("6.25"))}
    assert [tuple(r) for r in orphans(items, "order_id", orders, "order_id").collect()] == [(999, 1)]


def test_daily_mart(spark, shop):
    fact = shop[4]
    rows = [(r.date_key, r.day_of_week, r.total_orders, r.unique_customers, r.total_units_sold, r.gross_revenue,
             r.total_discounts, r.total_cost, r.gross_profit, r.avg_order_value, r.profit_margin_pct,
             r.completed_orders, r.cancelled_orders, r.returned_orders)
            for r in daily_sales(fact, calendar(spark)).collect()]
    assert rows == [
        (dt.date(2024, 1, 1), 1, 1, 1, 3, D("240.00"), D("20.00"), D("255.00"), D("-15.00"), D("240.00"), D("-6.25"),
         0, 0, 0),
        (dt.date(2024, 5, 30), 4, 1, 1, 2, D("49.98"), D("0.00"), D("37.48"), D("12.50"), D("49.98"), D("25.01"),
         0, 0, 0),
        (dt.date(2024, 5, 31), 5, 2, 2, 4, D("595.00"), D("52.50"), D("547.50"), D("47.50"), D("297.50"), D("7.98"),
         1, 1, 0),
        (dt.date(2024, 6, 2), 0, 1, 1, 1, D("25.00"), D("0.00"), D("18.75"), D("6.25"), D("25.00"), D("25.00"),
         0, 0, 1)]


def test_customer_mart(spark, shop):
    customers, _, _, _, fact = shop
    out = customer_lifetime(customer_dimension(customers, AS_OF), fact, AS_OF)
    got = {r.customer_id: (r.total_orders, r.total_units_purchased, r.lifetime_revenue, r.lifetime_profit,
                           r.lifetime_discounts, r.avg_order_value, r.days_since_last_order,
                           r.purchase_frequency_segment, r.recency_segment, r.value_segment) for r in out.collect()}
    never = (0, 0, D("0.00"), D("0.00"), D("0.00"), None, None, "Never Purchased", "Never Purchased", "No Value")
    assert got == {
        1: (2, 6, D("385.00"), D("7.50"), D("22.50"), D("192.50"), 30, "Repeat", "Active", "Medium Value"),
        2: (1, 2, D("49.98"), D("12.50"), D("0.00"), D("49.98"), 31, "One-Time", "Recent", "Low Value"),
        3: never, 4: never}


def test_product_mart(spark, shop):
    _, products, _, _, fact = shop
    out = product_performance(product_dimension(products), fact)
    got = {r.product_id: (r.total_orders, r.total_units_sold, r.total_revenue, r.total_cost, r.total_profit,
                          r.total_discounts, r.avg_selling_price, r.profit_margin_pct, r.revenue_rank_in_category,
                          r.units_rank_in_category, r.overall_revenue_rank, r.overall_units_rank)
           for r in out.collect()}
    z = D("0.00")
    assert got == {
        10: (1, 2, D("49.98"), D("37.48"), D("12.50"), z, D("24.99"), D("25.01"), 1, 1, 2, 2),
        11: (1, 2, D("45.00"), D("37.50"), D("7.50"), D("2.50"), D("22.50"), D("16.67"), 2, 1, 3, 2),
        12: (2, 4, D("340.00"), D("340.00"), z, D("20.00"), D("85.00"), z, 1, 1, 1, 1),
        13: (0, 0, z, z, z, z, None, None, 2, 2, 4, 4),
        14: (0, 0, z, z, z, z, None, None, 3, 3, 4, 4)}


def test_ratios_round_once(spark):
    from retail_spark.functions.money import ratio
    df = spark.createDataFrame([(D("123449.96"), D("1000000.00"), D("2.01"), 2)],
                               "p decimal(18,2), r decimal(18,2), g decimal(18,2), n long")
    row = df.select(ratio("p", "r", percent=True).alias("m"), ratio("g", "n").alias("a")).first()
    assert (row.m, row.a) == (D("12.34"), D("1.01"))
