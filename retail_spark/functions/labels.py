"""Bucket labels used by the dimensions and marts. In each rule the first match wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenure_segment(days: Column) -> Column:
    """Days since registration: under 90 New, under 365 Active, under 730 Mature, else (and NULL) Veteran."""
    return (F.when(days < 90, "New").when(days < 365, "Active").when(days < 730, "Mature")
            .otherwise("Veteran"))


def price_tier(price: Column) -> Column:
    """Price under 25 Budget, under 100 Mid-Range, under 500 Premium, else (and NULL) Luxury."""
    return (F.when(price < 25, "Budget").when(price < 100, "Mid-Range").when(price < 500, "Premium")
            .otherwise("Luxury"))


def stock_status(stock: Column) -> Column:
    """Stock exactly 0 Out of Stock, under 20 Low Stock, under 100 Normal, else (and NULL) Well Stocked."""
    return (F.when(stock == 0, "Out of Stock").when(stock < 20, "Low Stock").when(stock < 100, "Normal")
            .otherwise("Well Stocked"))


def purchase_frequency_segment(orders: Column) -> Column:
    """Order count: NULL or 0 Never Purchased, 1 One-Time, 2-3 Repeat, 4-10 Loyal, else VIP."""
    return (F.when(orders.isNull() | (orders == 0), "Never Purchased").when(orders == 1, "One-Time")
            .when(orders.between(2, 3), "Repeat").when(orders.between(4, 10), "Loyal").otherwise("VIP"))


def recency_segment(days: Column) -> Column:
    """Days since the last order: none Never Purchased, <=30 Active, <=90 Recent, <=180 Lapsed, else Dormant."""
    return (F.when(days.isNull(), "Never Purchased").when(days <= 30, "Active").when(days <= 90, "Recent")
            .when(days <= 180, "Lapsed").otherwise("Dormant"))


def value_segment(revenue: Column) -> Column:
    """Lifetime revenue: NULL or 0 No Value, <100 Low, <500 Medium, <2000 High Value, else Premium."""
    return (F.when(revenue.isNull() | (revenue == 0), "No Value").when(revenue < 100, "Low Value")
            .when(revenue < 500, "Medium Value").when(revenue < 2000, "High Value").otherwise("Premium"))
