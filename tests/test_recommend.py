"""Recommendations: eligibility against a brute-force version, and hits in the months that follow."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from retail_spark.plans import recommend
from retail_spark.plans.marts import kept_sales
from retail_spark.plans.warehouse import fact_from_raw
from retail_spark.sources.raw import Raw
from tests.conftest import data_root

BEFORE, AFTER = dt.datetime(2025, 5, 1), dt.datetime(2026, 2, 1)


def _by_buyer(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["customer_id"], r["rank"])):
        found[r["customer_id"]].append(r)
    return found


def test_buyers_get_the_best_products_they_have_not_bought(spark):
    # Made-up sales: buyer 1 has bought everything, buyer 2 all but two products, and product 9 is inactive.
    rows = [(1, p, "completed", BEFORE) for p in range(10)] + [(2, p, "shipped", BEFORE) for p in range(8) if p != 3]
    rows += [(c, p, "completed", BEFORE) for c in range(3, 30) for p in range(10) if (c * 7 + p * p) % 5 < 2]
    rows += [(3, 50, "completed", AFTER), (4, 51, "returned", BEFORE), (None, 52, "completed", BEFORE), (4, 0, None, BEFORE)]
    sales = spark.createDataFrame(rows + rows[:20], "customer_id long, product_id long, order_status string, order_date timestamp_ntz")
    fact = sales.withColumns({"category_id": (F.col("product_id") % 3).cast("int"), "is_active": F.col("product_id") != 9})
    products = fact.select("product_id").distinct()
    bought = defaultdict(set)
    for c, p, status, when in rows:
        if c is not None and when == BEFORE and status in ("completed", "shipped"):
            bought[c].add(p)
    found = _by_buyer(recommend.recommend(fact, products, per_buyer=4, groups=3).collect())
    for c, have in bought.items():
        open_products = set(range(9)) - have
        got = [r["product_id"] for r in found[c]]
        assert len(got) == len(set(got)) == min(4, len(open_products)) and set(got) <= open_products
        assert [r["rank"] for r in found[c]] == list(range(1, len(got) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(found[c], found[c][1:]))
    assert set(found) <= set(bought) and not found[1]
    # With one group, the ranking is the number of buyers.
    buyers = Counter(p for have in bought.values() for p in have)
    for c, got in _by_buyer(recommend.recommend(fact, products, per_buyer=4, groups=1).collect()).items():
        best = sorted((buyers[p] for p in set(range(9)) - bought[c]), reverse=True)[:4]
        assert [buyers[r["product_id"]] for r in got] == best
    assert recommend.recommend(fact.limit(0), products).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_hits_in_the_following_months(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = _by_buyer(recommend.product_recommendations(spark, data_dir).collect())
    fact = fact_from_raw(Raw(spark, data_dir), product_extra=("is_active",))
    sales = kept_sales(fact).filter("customer_id IS NOT NULL").select(
        "customer_id", "product_id", "is_active", (F.col("order_date") < F.lit(recommend.CUTOFF)).alias("past"),
        (F.col("order_date") < dt.datetime(2026, 7, 1)).alias("judged")).distinct().collect()
    bought, later = defaultdict(set), defaultdict(set)
    for r in sales:
        if r["past"]:
            bought[r["customer_id"]].add(r["product_id"])
        elif r["judged"]:
            later[r["customer_id"]].add(r["product_id"])
    buyers = Counter(p for have in bought.values() for p in have)
    active = {r["product_id"] for r in sales if r["is_active"] and r["past"]}
    popular = sorted(active, key=lambda p: (-buyers[p], p))
    judged = hits = popular_hits = 0
    for c, have in bought.items():
        got = {r["product_id"] for r in found[c]}
        assert len(got) == min(10, len(active - have)) and got <= active - have
        if wanted := later[c] & active - have:
            judged += 1
            hits += bool(got & wanted)
            popular_hits += bool(set([p for p in popular if p not in have][:10]) & wanted)
    print(folder, judged, hits, popular_hits)
    assert judged < 2000 or hits >= 0.8 * popular_hits
    assert len({tuple(r["product_id"] for r in rows) for rows in found.values()}) > 10
