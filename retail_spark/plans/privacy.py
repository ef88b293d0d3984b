"""Erasure requests: remove the personal data of given customers and keep the sales figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.operators.joins import broadcast_if_small
from retail_spark.session import checkpoint_root
from retail_spark.sources import versioned

CONTACT = ("email", "first_name", "last_name", "phone", "address", "city", "zip_code")

# The personal columns of each table that names a customer.
PERSONAL = {
    "customers": CONTACT,
    "customer_feed": CONTACT,
    "order_headers": ("shipping_address", "shipping_city", "shipping_zip"),
}


def erase_personal_data(tables: dict[str, DataFrame], customer_ids: DataFrame, out_dir: str) -> DataFrame:
    """Store ``tables`` (named as in ``PERSONAL``) below ``out_dir`` without the personal data of ``customer_ids``.

    Personal columns become NULL in every row of those customers, in all extracts
    and order versions. All rows and all other columns stay. Returns one row for
    each personal column with the number of values erased.
    """
    checkpoint_root(customer_ids.sparkSession)
    ids = customer_ids.select("customer_id").dropna().distinct().checkpoint()
    ids = broadcast_if_small(ids, ids.count())
    counts = []
    for name, df in tables.items():
        columns = PERSONAL[name]
        erased = df.join(ids.withColumn("_erase", F.lit(True)), "customer_id", "left").select(
            *[F.when(F.col("_erase").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
        versioned.write_version(erased, out_dir, name)
        held = df.join(ids, "customer_id", "left_semi").agg(*[F.count(c).alias(c) for c in columns])
        counts.append(held.unpivot([], list(columns), "column_name", "values_erased")
                      .select(F.lit(name).alias("table_name"), "column_name", "values_erased"))
    return reduce(DataFrame.unionByName, counts)
