"""Cleaned extracts and revenue restatements."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retail_spark.plans import analytics, cleaning, quality
from retail_spark.sources import load, versioned
from tests.oracle import assert_matches_sql


def test_clean_tables_pass_every_check(spark, sf001, tmp_dir):
    assert_matches_sql(cleaning.clean_extracts(spark, sf001, tmp_dir), sf001, cleaning.CLEAN_EXTRACTS_SQL)

    def table(name):
        return versioned.read_current(spark, tmp_dir, name)

    assert all(r.passed for r in quality.check_results(table, quality.RAW_CHECKS).collect())
    for name in cleaning.TABLES:
        assert table(name).count() > 0 and load.violations(table(name), name).isEmpty()


def test_restatements_match_reference_sql(spark, sf001):
    assert_matches_sql(analytics.revenue_restatements(spark, sf001), sf001, analytics.REVENUE_RESTATEMENTS_SQL)


def test_csv_faults_fail_only_their_table(spark, tmp_dir):
    # Made-up category files: the second has a margin that is no number and a column the table lacks.
    for name, text in [("good", "name,id,margin\nTea,1,0.10\n"), ("bad", "id,name,margin,colour\n2,Rum,much,red\n")]:
        os.makedirs(os.path.join(tmp_dir, name))
        with open(os.path.join(tmp_dir, name, "categories.csv"), "w") as f:
            f.write(text)
    wh = os.path.join(tmp_dir, "wh")
    good, bad = [load.load_csv_folder(spark, os.path.join(tmp_dir, n), wh, ("categories",)).first()
                 for n in ("good", "bad")]
    assert tuple(good) == ("categories", "loaded", 1, 0, 0, 1)
    assert tuple(bad) == ("categories", "failed", 1, 1, 1, 1)
    assert versioned.read_current(spark, wh, "categories").first().name == "Tea"
    found = versioned.read_current(spark, wh, "categories_violations").filter(F.col("rows") > 0)
    assert {(r.rule, r.column_name) for r in found.collect()} == {("wrong_type", "margin"), ("unknown_column", "colour")}
