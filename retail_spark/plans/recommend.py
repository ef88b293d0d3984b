"""Product recommendations: what buyers of similar taste bought and the buyer has not.

Buyers are grouped by how their purchases spread over the categories. Each group ranks
all products that can be recommended, by the share of its buyers that bought them. A buyer gets the first
products of that ranking that they have not bought. Those places follow from counts
alone: the j-th product still to buy lies behind j - 1 others and behind every bought
product that has fewer than j unbought ones before it. So no buyer is paired with the whole catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.operators.joins import broadcast_if_small, rows_upper_bound
from retail_spark.operators.ranking import rank_table
from retail_spark.plans.marts import kept_sales
from retail_spark.plans.warehouse import fact_from_raw
from retail_spark.session import checkpoint_root
from retail_spark.sources.raw import Raw

CUTOFF = dt.date(2026, 1, 1)
TASTES = 12
# Categories take turns in this many places of a buyer's profile.
PROFILE = 32
# The ranking of a group counts as many buyers of average taste as this beside its own.
AVERAGE_BUYERS = 50


def purchases(fact: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Each buyer's products from kept sales before ``cutoff``, once each; ``fact`` carries category and active flag."""
    sales = kept_sales(fact).filter(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    return (sales.select("customer_id", "product_id", "category_id", "is_active")
            .dropDuplicates(["customer_id", "product_id"]))


def taste_groups(bought: DataFrame, groups: int = TASTES, seed: int = 42) -> DataFrame:
    """Each buyer with ``taste``, the k-means cluster of the shares that categories have in their products."""
    place = F.pmod(F.coalesce("category_id", F.lit(0)), F.lit(PROFILE))
    counts = [F.count(F.when(place == i, 1)) / F.count(F.lit(1)) for i in range(PROFILE)]
    profiles = bought.groupBy("customer_id").agg(F.array(*counts).alias("shares"))
    # Fitting reads the profiles many times.
    profiles = profiles.select("customer_id", array_to_vector("shares").alias("profile")).checkpoint()
    if groups < 2 or profiles.isEmpty():
        return profiles.select("customer_id", F.lit(0).alias("taste"))
    model = KMeans(featuresCol="profile", predictionCol="taste", k=groups, seed=seed).fit(profiles)
    return model.transform(profiles).select("customer_id", "taste").checkpoint()


def taste_rankings(bought: DataFrame, groups: int = TASTES) -> DataFrame:
    """``place`` (from 1) and ``score`` of every active product that anyone bought, for each taste.

    The score is the share of the group's buyers that bought the product. Some buyers of
    average taste are added, so small groups lean on what all buyers bought.
    """
    sizes = dict(bought.groupBy("taste").agg(F.count_distinct("customer_id")).collect())
    everyone = max(sum(sizes.values()), 1)
    products = bought.filter("is_active").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), *[F.count(F.when(F.col("taste") == g, 1)).alias(f"n{g}") for g in range(groups)])
    average = F.col("buyers") * (AVERAGE_BUYERS / everyone)
    scores = [F.struct(F.lit(g).alias("taste"), ((F.col(f"n{g}") + average) / (size + AVERAGE_BUYERS)).alias("score"))
              for g, size in sorted(sizes.items())]
    if not scores:
        scores = [F.struct(F.lit(0).alias("taste"), F.lit(0.0).alias("score"))]
    ranked = products.select("product_id", F.inline(F.array(*scores)))
    return rank_table(ranked, "score", "place", group="taste", then=("product_id",))


def recommend(fact: DataFrame, products: DataFrame, cutoff: dt.date = CUTOFF, per_buyer: int = 10,
              groups: int = TASTES) -> DataFrame:
    """Up to ``per_buyer`` active products for each buyer that others bought before ``cutoff`` and they did not.

    Buyers who have bought all active products get none. The rows of one buyer number at most
    the products they bought, and are sorted as pairs of numbers.
    """
    checkpoint_root(fact.sparkSession)
    bought = purchases(fact, cutoff).checkpoint()
    tastes = taste_groups(bought, groups)
    bought = bought.join(tastes, "customer_id").checkpoint()
    rankings = taste_rankings(bought, groups).checkpoint()
    rankings = broadcast_if_small(rankings, groups * rows_upper_bound(products))

    in_order = Window.partitionBy("customer_id").orderBy("place")
    before = F.col("place") - F.row_number().over(in_order)
    placed = bought.join(rankings, ["taste", "product_id"]).select("customer_id", before.alias("unbought_before"))
    ranks = range(1, per_buyer + 1)
    passed = placed.filter(F.col("unbought_before") < per_buyer).groupBy("customer_id").agg(
        F.array(*[F.count(F.when(F.col("unbought_before") < j, 1)) for j in ranks]).alias("passed"))
    nothing = F.array(*[F.lit(0).cast("long") for _ in ranks])
    places = (tastes.join(passed, "customer_id", "left")
              .select("customer_id", "taste", F.posexplode(F.coalesce("passed", nothing)).alias("i", "passed"))
              .select("customer_id", "taste", (F.col("i") + 1).alias("rank"),
                      (F.col("i") + 1 + F.col("passed")).alias("place")))
    return places.join(rankings, ["taste", "place"]).select("customer_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Ten products for every buyer of a folder of raw extracts, learned from the sales before ``cutoff``."""
    raw = Raw(spark, data_dir)
    return recommend(fact_from_raw(raw, product_extra=("category_id", "is_active")), raw.products, cutoff)
