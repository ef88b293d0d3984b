"""The command line runs the scheduled jobs end to end."""

from __future__ import annotations

import os

from retail_spark.__main__ import main
from retail_spark.sources import history_store


def test_refresh_and_snapshot_commands(spark, sf0001, tmp_dir, capsys):
    out = os.path.join(tmp_dir, "wh")
    main(["refresh", "--data", sf0001, "--out", out])
    main(["refresh", "--data", sf0001, "--out", out])
    main(["snapshot", "--data", sf0001, "--out", out])
    before = history_store.read_history(spark, out, "snap_customers").count()
    main(["compact", "--out", out])
    assert history_store.read_history(spark, out, "snap_customers").count() == before
    main(["freshness", "--data", sf0001, "--run-ts", "2026-07-01T00:00:00"])
    text = capsys.readouterr().out
    assert "rebuilt" in text and "unchanged" in text and "order_headers" in text
    assert history_store.read_history(spark, out, "snap_customers").count() > 0


def test_finance_command_writes_the_extract(spark, sf0001, tmp_dir, capsys):
    out = os.path.join(tmp_dir, "finance")
    main(["finance", "--data", sf0001, "--out", out])
    assert "booked_revenue" in capsys.readouterr().out
    assert spark.read.option("header", True).csv(out).count() > 0
