"""Queries that SQL can state, compared with DuckDB over the same tables."""

import pytest

from pulsegrid import catalog
from pulsegrid.operators.aggregates import (
    ALERT_SUMMARY_SQL,
    AVG_TEMPERATURE_BY_LOCATION_SQL,
    MAX_SPEED_BY_SENSOR_SQL,
)
from pulsegrid.operators.points import FORMAT_EVENT_TIME_SQL, MERGE_POINT_STORE_SQL, PIVOT_READINGS_SQL
from pulsegrid.operators.reports import (
    HOURLY_STATISTICS_SQL,
    SENSOR_OUTAGES_SQL,
    SENSOR_TEMPERATURE_BIAS_SQL,
    SENSOR_TRIPS_SQL,
    TEMPERATURE_INCIDENTS_SQL,
)
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, rows_of

CASES = [
    (catalog.avg_temperature_by_location, AVG_TEMPERATURE_BY_LOCATION_SQL, ["wide_readings"]),
    (catalog.max_speed_by_sensor, MAX_SPEED_BY_SENSOR_SQL, ["wide_readings"]),
    (catalog.alert_summary, ALERT_SUMMARY_SQL, ["wide_readings"]),
    (catalog.pivot_readings, PIVOT_READINGS_SQL, ["sensor_points"]),
    (catalog.merge_point_store, MERGE_POINT_STORE_SQL, ["sensor_points"]),
    (catalog.format_event_time, FORMAT_EVENT_TIME_SQL, ["sensor_points"]),
    (catalog.filter_high_temperature, catalog.FILTER_HIGH_TEMPERATURE_SQL, ["wide_readings"]),
    (catalog.filter_any_threshold, catalog.FILTER_ANY_THRESHOLD_SQL, ["wide_readings"]),
    (catalog.format_alert_message, catalog.FORMAT_ALERT_MESSAGE_SQL, ["wide_readings"]),
    (catalog.unpivot_fields, catalog.UNPIVOT_FIELDS_SQL, ["wide_readings"]),
    (catalog.filter_time_range, catalog.FILTER_TIME_RANGE_SQL, ["sensor_points"]),
    (catalog.cast_sensor_id, catalog.CAST_SENSOR_ID_SQL, ["sensor_points"]),
    (catalog.rebuild_daily_readings, catalog.DAILY_READINGS_SQL, ["sensor_points"]),
    (catalog.rebuild_daily_max_speed, catalog.DAILY_MAX_SPEED_SQL, ["sensor_points"]),
    (catalog.rebuild_daily_avg_temperature, catalog.DAILY_AVG_TEMPERATURE_SQL, ["sensor_points"]),
    (catalog.check_temperature_alerts, catalog.CHECK_TEMPERATURE_ALERTS_SQL, ["wide_readings"]),
    (catalog.preview_readings, catalog.PREVIEW_READINGS_SQL, ["wide_readings"]),
    (catalog.backfill_daily_readings, catalog.BACKFILL_READINGS_SQL, ["sensor_points"]),
    (catalog.backfill_daily_max_speed, catalog.BACKFILL_MAX_SPEED_SQL, ["sensor_points"]),
    (catalog.backfill_daily_avg_temperature, catalog.BACKFILL_AVG_TEMPERATURE_SQL, ["sensor_points"]),
    (catalog.daily_temperature_alerts, catalog.DAILY_TEMPERATURE_ALERTS_SQL, ["sensor_points"]),
    (catalog.union_csv_parts_by_name, catalog.UNION_CSV_PARTS_BY_NAME_SQL, ["csv_part_lines"]),
    (catalog.downsample_point_store, HOURLY_STATISTICS_SQL, ["sensor_points"]),
    (catalog.temperature_incidents, TEMPERATURE_INCIDENTS_SQL, ["sensor_points"]),
    (catalog.sensor_outages, SENSOR_OUTAGES_SQL, ["sensor_points"]),
    (catalog.sensor_trips, SENSOR_TRIPS_SQL, ["sensor_points"]),
    (catalog.sensor_temperature_bias, SENSOR_TEMPERATURE_BIAS_SQL, ["sensor_points"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql, tables):
    base = data_dir(scale)
    assert_same_rows(rows_of(query(spark, base)), duckdb_rows(sql, base, tables))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciled_alerts_add_up(spark, scale):
    base = data_dir(scale)
    rows = catalog.reconcile_alert_deliveries(spark, base).collect()
    tags = {r.delivery_tag for r in spark.read.parquet(f"{base}/alert_messages.parquet").collect() if not r.redelivered}
    assert sum(r.expected for r in rows) == catalog.encode_alert_bodies(spark, base).count()
    assert sum(r.delivered for r in rows) == len(tags)
    assert all(r.lost == max(0, r.expected - r.delivered) for r in rows)
    assert len({(r.sensor_id, r.message) for r in rows}) == len(rows)
