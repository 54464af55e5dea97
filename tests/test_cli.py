"""The command line runs the batch jobs and catalog queries."""

import os

from pulsegrid.__main__ import main
from tests.conftest import data_dir


def test_rebuild_and_check_alerts(spark, scratch_dir, capsys):
    store = f"{data_dir('sf0.01')}/sensor_points.parquet"
    out = os.path.join(scratch_dir, "published")
    assert main(["rebuild", "--store", store, "--out", out, "--as-of", "2026-05-08T00:00:00Z"]) == 0
    assert sorted(os.listdir(out)) == ["avg_temperature", "max_speed", "readings_wide"]
    outbox = os.path.join(scratch_dir, "outbox")
    assert main(["check-alerts", "--readings", os.path.join(out, "readings_wide"), "--outbox", outbox]) == 0
    printed = capsys.readouterr().out
    assert "published" in printed and "high temperature alerts" in printed


def test_ingest_once_from_a_capture(spark, scratch_dir):
    capture = os.path.join(scratch_dir, "capture")
    spark.read.parquet(f"{data_dir('sf0.001')}/gps_messages.parquet").write.parquet(capture)
    store = os.path.join(scratch_dir, "store")
    args = ["ingest", "--capture", capture, "--store", store, "--quarantine", os.path.join(scratch_dir, "q"),
            "--checkpoint", os.path.join(scratch_dir, "ck"), "--once"]
    assert main(args) == 0
    assert spark.read.parquet(store).count() > 0


def test_unknown_query_is_refused(spark, capsys):
    assert main(["query", "no_such_query", "--tables", data_dir("sf0.001")]) == 2
