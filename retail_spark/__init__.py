"""Retail warehouse on Spark.

Loads shop extracts (customers, products, categories, orders, order lines and the
daily customer and product feeds), builds a star schema with an incrementally
maintained sales fact and Type 2 histories, and derives daily, customer and
product marts, data checks and analytics, all as DataFrame transformations.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
