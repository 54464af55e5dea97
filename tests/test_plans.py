"""Physical plans: native expressions only, and scans that read only what they need."""

import pytest

from pulsegrid import catalog
from tests.conftest import data_dir

BATCH_QUERIES = [
    catalog.avg_temperature_by_location, catalog.max_speed_by_sensor, catalog.filter_high_temperature,
    catalog.filter_any_threshold, catalog.format_alert_message, catalog.encode_alert_bodies,
    catalog.alert_summary, catalog.approx_location_count, catalog.unpivot_fields, catalog.preview_readings,
    catalog.round_measures, catalog.filter_time_range, catalog.pivot_readings, catalog.cast_sensor_id,
    catalog.format_event_time, catalog.decode_readings, catalog.parse_event_time, catalog.validate_readings,
    catalog.reject_reason_counts, catalog.reading_to_point,
    catalog.decode_alert_bodies, catalog.union_csv_parts_by_name,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plan(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for node in ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_aggregates_read_only_their_columns(spark):
    plan = _plan(catalog.max_speed_by_sensor(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<Sensor_ID:int,Speed:float>" in plan


def test_messages_are_parsed_once(spark):
    plan = _plan(catalog.validate_readings(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1


def test_message_copies_are_dropped_after_parsing(spark):
    plan = _plan(catalog.validate_readings(spark, data_dir("sf0.001")))
    exchange = plan[plan.index("Exchange hashpartitioning"):]
    assert "value" not in exchange.split("\n")[0]


@pytest.mark.parametrize("query,partial", [
    (catalog.max_speed_by_sensor, "partial_max("),
    (catalog.avg_temperature_by_location, "partial_avg("),
    (catalog.reject_reason_counts, "partial_count("),
    (catalog.pivot_readings, "partial_max_by("),
])
def test_hot_keys_are_combined_before_the_shuffle(spark, query, partial):
    plan = _plan(query(spark, data_dir("sf0.001")))
    exchange = plan.index("Exchange hashpartitioning")
    assert partial in plan[exchange:]
