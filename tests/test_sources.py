"""Load job, load violations, CSV and JDBC round trips."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_spark.sources import csv_io, load, versioned
from retail_spark.sources.raw import CUSTOMERS, Raw
from tests.oracle import assert_matches_sql, rows_of_spark


def test_load_violations_match_reference_sql(spark, sf001):
    assert_matches_sql(load.load_violations(spark, sf001), sf001, load.LOAD_VIOLATIONS_SQL)


def test_load_keeps_failed_tables_and_replaces_clean_ones(spark, tmp_dir):
    good = spark.createDataFrame([(1, "a", Decimal("0.10"))], "id int, name string, margin decimal(5,2)")
    bad = spark.createDataFrame([(1, "a", Decimal("0.10")), (1, "a", Decimal("0.10")), (2, "x" * 101, None)],
                                "id int, name string, margin decimal(5,2)")
    data = os.path.join(tmp_dir, "in")
    wh = os.path.join(tmp_dir, "wh")
    good.write.parquet(os.path.join(data, "categories.parquet"))
    first = load.load_tables(spark, data, wh, tables=("categories",)).first()
    assert (first.status, first.rows_read, first.violating_rows, first.row_count) == ("loaded", 1, 0, 1)
    data2 = os.path.join(tmp_dir, "in2")
    bad.write.parquet(os.path.join(data2, "categories.parquet"))
    second = load.load_tables(spark, data2, wh, tables=("categories",)).first()
    assert (second.status, second.rows_read, second.violating_rows, second.row_count) == ("failed", 3, 3, 1)
    assert len(versioned.committed_versions(spark, wh, "categories")) == 1


def test_load_report_matches_reference_sql(spark, sf001):
    assert_matches_sql(load.load_raw_tables(spark, sf001), sf001, load.LOAD_RAW_TABLES_SQL)


def test_load_raw_tables_reports_each_table(spark, sf0001):
    rows = {r.table_name: r for r in load.load_raw_tables(spark, sf0001).collect()}
    assert set(rows) == {"customers", "products", "categories", "order_headers", "order_items"}
    for r in rows.values():
        assert r.row_count == (r.rows_read if r.status == "loaded" else 0)
        assert (r.status == "loaded") == (r.violating_rows == 0)


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_dir):
    # Made-up customer rows with awkward text for the test.
    rows = [(1, "a,b@x.com", "Zoë", 'O"Neil', "555\n0101", " 1 Main St ", "City", "ny", "00501", "NA", " regular",
             dt.date(2024, 1, 2), True, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3, 4, 5, 6, 789012)),
            (2, None, "", None, None, None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, CUSTOMERS)
    path = os.path.join(tmp_dir, "customers")
    csv_io.write_csv(df.select(*reversed(df.columns)), path)
    back = csv_io.read_csv(spark, path, "customers")
    assert back.columns == df.columns
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(df))


def test_export_tables_csv_reproduces_customers(spark, sf0001):
    back = csv_io.export_tables_csv(spark, sf0001)
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(Raw(spark, sf0001).customers))


def test_missing_extract_leaves_table_untouched(spark, tmp_dir):
    data = os.path.join(tmp_dir, "in")
    os.makedirs(data)
    row = load.load_tables(spark, data, os.path.join(tmp_dir, "wh"), tables=("categories",)).first()
    assert (row.status, row.rows_read, row.row_count) == ("missing", 0, 0)


def test_layers_are_created_once(spark, tmp_dir):
    from retail_spark.sources import catalog
    first = catalog.create_layers(spark)
    again = catalog.create_layers(spark)
    assert first == again == [f"raw.{t}" for t in ("customers", "products", "categories", "order_headers",
                                                   "order_items")]
    assert spark.table("raw.order_items").count() == 0
    assert [f.name for f in spark.table("raw.customers").schema.fields][:2] == ["customer_id", "email"]
    dbs = {d.name for d in spark.catalog.listDatabases()}
    assert {"staging", "warehouse", "analytics", "snapshots"} <= dbs
    name = catalog.publish(spark.range(3), "staging.tiny", kind="view")
    assert spark.table(name).count() == 3
    catalog.publish(spark.range(4), "warehouse.tiny", location=os.path.join(tmp_dir, "pub"))
    assert spark.table("warehouse.tiny").count() == 4
    catalog.publish(spark.range(6), "warehouse.tiny", location=os.path.join(tmp_dir, "pub"))
    assert spark.table("warehouse.tiny").count() == 6
    assert len(os.listdir(os.path.join(tmp_dir, "pub", "warehouse.tiny"))) == 2


def test_values_that_do_not_fit_fail_only_their_table(spark, tmp_dir):
    spark.createDataFrame([(1, "Tea", Decimal("123456.00")), (2, "Milk", Decimal("0.10"))],
                          "id int, name string, margin decimal(12,2)").write.parquet(f"{tmp_dir}/in/categories.parquet")
    spark.sql("SELECT '7' AS order_id, 'paid' AS status, 2.5D AS total, TIMESTAMP_NTZ '2025-01-02 03:04:05' AS updated_at") \
        .write.parquet(f"{tmp_dir}/in/orders.parquet")
    rows = {r.table_name: tuple(r)[1:] for r in load.load_tables(
        spark, f"{tmp_dir}/in", f"{tmp_dir}/out", ("categories", "order_headers")).collect()}
    assert rows == {"categories": ("failed", 2, 1, 0), "order_headers": ("loaded", 1, 0, 1)}
    wrong = versioned.read_current(spark, f"{tmp_dir}/out", "categories_violations").collect()
    assert [(r.rule, r.column_name, r.key_value) for r in wrong] == [("wrong_type", "margin", "1")]
    order = versioned.read_current(spark, f"{tmp_dir}/out", "order_headers").first()
    assert (order.order_id, order.total, order.customer_id) == (7, Decimal("2.50"), None)


def test_orders_file_and_unknown_columns(spark, tmp_dir):
    with open(f"{tmp_dir}/orders.csv", "w") as f:
        f.write("status,order_id,updated_at\npaid,3,2025-01-02T03:04:05.000000\n")
    with pytest.warns(UserWarning, match="no extract of customers"):
        rows = load.load_csv_folder(spark, tmp_dir, f"{tmp_dir}/out", ("order_headers", "customers")).collect()
    assert [(r.status, r.row_count) for r in rows] == [("loaded", 1), ("missing", 0)]
    with open(f"{tmp_dir}/categories.csv", "w") as f:
        f.write("id,name,colour\n1,Tea,red\n")
    with pytest.raises(ValueError, match="colour"):
        csv_io.read_csv(spark, f"{tmp_dir}/categories.csv", "categories")


def test_text_is_parsed_once_for_checks_and_load(spark, tmp_dir, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def count(value):
        parsed.add(1)
        return value

    read_text = csv_io.read_text
    monkeypatch.setattr(csv_io, "read_text", lambda *args: read_text(*args).withColumn(
        "id", F.udf(count).asNondeterministic()("id")))
    for rows, status in (("1,Tea,0.10\n2,Milk,0.20\n", "loaded"), ("1,Tea,much\n2,Milk,0.20\n", "failed")):
        folder = os.path.join(tmp_dir, status)
        os.makedirs(folder)
        with open(f"{folder}/categories.csv", "w") as f:
            f.write(f"id,name,margin\n{rows}")
        before = parsed.value
        row = load.load_csv_folder(spark, folder, f"{tmp_dir}/out", ("categories",)).first()
        assert (row.status, row.rows_read, row.row_count, parsed.value - before) == (status, 2, 2, 2)
