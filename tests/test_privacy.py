"""Erased personal data, on made-up customers."""

from __future__ import annotations

from retail_spark.plans.privacy import PERSONAL, erase_personal_data
from retail_spark.sources import versioned
from retail_spark.sources.raw import SCHEMAS, Raw, conform


def test_only_personal_values_of_named_customers_go(spark, tmp_dir):
    customers = conform(spark.createDataFrame(
        [(1, "a@x.com", "", None, "new"), (1, "a@x.com", "", None, "new"), (2, "b@x.com", "Bo", None, "new"),
         (None, "c@x.com", "Cy", None, "new")],
        "customer_id long, email string, first_name string, phone string, segment string"), SCHEMAS["customers"])
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "customer_id long")
    found = erase_personal_data({"customers": customers}, ids, tmp_dir)
    assert {r.column_name: r.values_erased for r in found.collect() if r.values_erased} == {"email": 2, "first_name": 2}
    left = versioned.read_current(spark, tmp_dir, "customers").select("customer_id", "email", "first_name", "segment")
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(1, None, None, "new"), (1, None, None, "new"), (2, "b@x.com", "Bo", "new"), (None, "c@x.com", "Cy", "new")],
        key=str)


def test_second_run_erases_nothing(spark, sf0001, tmp_dir):
    tables = {name: Raw(spark, sf0001).table(name) for name in PERSONAL}
    ids = tables["customers"].select("customer_id").filter("customer_id % 3 = 0")
    first = erase_personal_data(tables, ids, tmp_dir).collect()
    assert len(first) == 17 and all(r.values_erased > 0 for r in first)
    stored = {name: versioned.read_current(spark, tmp_dir, name) for name in PERSONAL}
    for name, df in tables.items():
        others = [c for c in df.columns if c not in PERSONAL[name]]
        assert stored[name].select(others).exceptAll(df.select(others)).isEmpty() and stored[name].count() == df.count()
    assert all(r.values_erased == 0 for r in erase_personal_data(stored, ids, tmp_dir).collect())
