"""Connected components of a large graph by alternating star contractions.

Edges are kept as (small, large) pairs. A large-star step hangs every larger
neighbour of a node below the node's smallest neighbour; a small-star step does
the same for the smaller ones. The two steps keep the components as they are and
turn each into one star around its smallest node, in a number of passes that
grows with the logarithm of the longest chain. A pass is grouped minimums joined
back to the edges, so a hub is combined map-side and split by adaptive skew
handling. Each pass is checkpointed: a lost executor recomputes one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label = smallest node id of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (undirected).
    Edges with a NULL end are ignored; a node without edges is its own label.
    """
    checkpoint_root(nodes.sparkSession)
    links = (edges.select(F.least("src", "dst").alias("small"), F.greatest("src", "dst").alias("large"))
             .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("small") < F.col("large")))
             .distinct().checkpoint())
    before, now = None, _fingerprint(links)
    while now != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _fingerprint(links)
    return (nodes.select("node").distinct().join(links.withColumnRenamed("large", "node"), "node", "left")
            .select("node", F.coalesce("small", "node").alias("label")))


def _large_star(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("small").alias("node"), F.col("small").alias("other")).unionByName(
        links.select(F.col("large").alias("node"), F.col("small").alias("other")))
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    return (links.join(least.withColumnRenamed("node", "small"), "small")
            .select(F.col("least").alias("small"), "large").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("large").agg(F.min("small").alias("least"))
    joined = links.join(least, "large")
    return (joined.select(F.col("least").alias("small"), F.col("small").alias("large")).filter("small < large")
            .unionByName(least.select(F.col("least").alias("small"), "large")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for two passes only if they hold the same edges."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("small", "large"))).first())
