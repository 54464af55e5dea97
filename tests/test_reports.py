"""Reports that SQL can't state plainly, compared with loops over the rows."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from pulsegrid import catalog
from pulsegrid.config import MEASURES
from pulsegrid.operators import csvlines, messages
from pulsegrid.operators.reports import sensor_temperature_bias, sensor_trips
from pulsegrid.plans.restatement import publish_in_time, restate_late_days
from pulsegrid.schemas import TOPIC_MESSAGE
from tests.conftest import assert_same_rows, data_dir


def _points(spark, readings):
    """Store records of made-up readings: sensor, time text, latitude, longitude, temperature, speed."""
    rows = []
    for sensor, time, *values in readings:
        at = dt.datetime.fromisoformat(time)
        for field, value in zip(("Latitude", "Longitude", "Temperature", "Speed"), values):
            rows.append(("m", sensor, at, field, value, 1, at.date()))
    return spark.createDataFrame(rows, "_measurement string, Sensor_ID string, _time timestamp, _field string, _value double, _seq bigint, _date date")


def test_trips(spark):
    trips = sensor_trips(_points(spark, [
        ("1", "2026-05-04 23:00:00", 0.0, 0.0, 1.0, 5.0), ("1", "2026-05-05 01:00:00", 0.0, 1.0, 1.0, 5.0),  # over midnight
        ("1", "2026-05-05 02:00:00", 0.0, 2.0, 1.0, 0.0), ("1", "2026-05-05 03:00:00", 0.0, 3.0, 1.0, 5.0),  # a stop between
        ("1", "2026-05-05 04:00:00", 91.0, 3.0, 1.0, 0.0), ("1", "2026-05-05 09:00:00", 0.0, 5.0, 1.0, 5.0),  # no real position, six hours
        ("1", "2026-05-07 09:00:01", 0.0, 5.0, 1.0, 5.0), ("2", "2026-05-05 09:00:00", None, 5.0, 1.0, 5.0),
        (None, "2026-05-05 09:00:00", 0.0, 5.0, 1.0, 5.0),
    ]))
    degree = math.radians(1) * 6371.0088
    got = sorted(map(tuple, trips.collect()), key=lambda r: r[1])
    assert [r[:4] for r in got] == [
        (1, "2026-05-04 23:00:00", "2026-05-05 01:00:00", 2), (1, "2026-05-05 03:00:00", "2026-05-05 09:00:00", 2),
        (1, "2026-05-07 09:00:01", "2026-05-07 09:00:01", 1)]
    assert [r[4] for r in got] == pytest.approx([degree, 2 * degree, 0])


def test_temperature_bias(spark):
    got = sensor_temperature_bias(_points(spark, [
        ("1", "2026-05-04 10:00:00", 0.1, 0.1, 20.0, 1.0), ("1", "2026-05-04 10:10:00", 0.1, 0.1, 22.0, 1.0),
        ("2", "2026-05-04 10:20:00", 0.2, 0.0, 24.0, 1.0), ("3", "2026-05-04 10:59:59", 0.24, 0.24, 27.0, 1.0),
        ("4", "2026-05-04 10:00:00", 0.25, 0.1, 90.0, 1.0), ("4", "2026-05-04 11:00:00", 0.1, 0.1, 90.0, 1.0),  # alone there
        ("4", "2026-05-04 10:00:01", -0.1, 0.1, 90.0, 1.0), ("1", "2026-05-04 12:00:00", 0.1, 0.1, None, 1.0)]))
    assert sorted(map(tuple, got.collect())) == [(1, 1, -4.5), (2, 1, 0.0), (3, 1, 4.5)]


TYPES = {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array", type(None): "null"}


def _profile(rows):
    seen = {}
    for r in {(r.topic, r.partition, r.offset): r for r in rows}.values():
        try:
            body = json.loads((r.value or b"").decode())
        except ValueError:
            continue
        for field, value in body.items() if isinstance(body, dict) else ():
            seen.setdefault((field, TYPES[type(value)]), []).append(r.timestamp)
    return sorted((*k, len(v), min(v), max(v)) for k, v in seen.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_profile(spark, scale):
    rows = spark.read.schema(TOPIC_MESSAGE).parquet(f"{data_dir(scale)}/gps_messages.parquet").collect()
    assert sorted(map(tuple, catalog.topic_field_profile(spark, data_dir(scale)).collect())) == _profile(rows)


def test_field_profile_of_odd_bodies(spark):
    bodies = [b'{"a": 1, "a": "x", "\\u0061 ": null, "A": [1], "b": {"c": true}}', b'{"a": NaN, "b": true, "": 1e99}', b"{}", b"[1]", b"7",
              b'{"a": "\xff"}', None, b"", b'{"a": 1} {"z": 2}', b'{"a": 123456789012345678901234567890123456789012345}']  # made up for this test
    at = dt.datetime(2026, 5, 7)
    topic = spark.createDataFrame([(None, b, "t", 0, i, at + dt.timedelta(hours=i), 0) for i, b in enumerate(bodies)] * 2, TOPIC_MESSAGE)
    assert sorted(map(tuple, messages.field_profile(topic).collect())) == _profile(topic.collect())


def _latest(rows, until=None):
    """Readings by day, sensor and second, from messages before the end of the day or from all."""
    table = {}
    for r in sorted(rows, key=lambda r: (r.broker_time, r.partition, r.offset)):
        day = r.event_time.date()
        if not until or r.broker_time < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1):
            values = {m: r[m] for m in MEASURES if r[m] is not None}
            if values:
                table.setdefault((day, r.Sensor_ID, str(r.event_time)), {}).update(values)
    return table


def test_days_without_late_readings_stay_untouched(spark, scratch_dir):
    body = '{"Sensor_ID": 3, "Timestamp": "2026-05-0%d 08:00:00", "Latitude": null, "Longitude": null, "Temperature": %s, "Humidity": null, "Speed": 1}'
    sent = [(5, 20.0, dt.datetime(2026, 5, 5, 8)), (6, 21.0, dt.datetime(2026, 5, 6, 8)), (5, 22.0, dt.datetime(2026, 5, 6, 0)),
            (6, 21.0, dt.datetime(2026, 5, 8))]  # made-up readings: a correction after midnight, and a late one that alters nothing
    topic = spark.createDataFrame([(None, (body % (d, t)).encode(), "t", 0, i, at, 0) for i, (d, t, at) in enumerate(sent)], TOPIC_MESSAGE)
    tables, changed = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "changes")
    publish_in_time(spark, topic, tables)
    files = lambda day: {os.path.join(folder, n) for folder, _, names in os.walk(tables) for n in names if f"day=2026-05-0{day}" in folder}
    fifth, sixth = files(5), files(6)
    changes = restate_late_days(spark, topic, tables, changed).collect()
    assert [(r.day.day, r.change, r.Temperature) for r in changes] == [(5, "changed", 22.0)]
    assert files(6) == sixth and not files(5) & fifth
    averages = spark.read.parquet(os.path.join(tables, "avg_temperature"))
    assert sorted((r.day.day, r.Avg_Temperature) for r in averages.collect()) == [(5, 22.0), (6, 21.0)]
    assert restate_late_days(spark, topic, tables, changed).count() == 0


def test_published_tables_are_verified(spark):
    wide = ["Sensor_ID,Timestamp,Latitude,Longitude,Temperature,Humidity,Speed", "1,t,1.5,2.0,10.0,,5.0", "1,t,1.5,2.0,11.0,,7.0", "2,t,3.0,,,,", ",t,4.0,4.0,9.0,,1.0"]
    avg = ["Latitude,Longitude,Avg_Temperature", "1.5,2.0,10.500000001", "3.0,,4.0", "9.0,9.0,1.0", "9.0,9.0,2.0"]
    top = ["Max_Speed,Sensor_ID", "7.0,1", "7.0,1", ",2", "1.5,"]
    folders = {"readings_wide": wide, "avg_temperature": avg, "max_speed": top}  # made up for this test
    rows = [(f, "part-0.csv", i, line) for f, own in folders.items() for i, line in enumerate(own, 1)]
    lines = spark.createDataFrame(rows, "folder string, file_name string, line_no int, line string")
    got = [tuple(r) for r in csvlines.verify_published_tables(lines).collect()]
    assert_same_rows(got, [
        ("avg_temperature", None, 3.0, None, "different", None, 4.0), ("avg_temperature", None, 4.0, 4.0, "missing", 9.0, None),
        ("avg_temperature", None, 9.0, 9.0, "unexpected", None, None), ("max_speed", 1, None, None, "repeated", 7.0, None),
        ("max_speed", None, None, None, "different", 1.0, 1.5)])
    with pytest.raises(csvlines.NoCsvFiles):
        csvlines.verify_published_tables(lines.where(F.col("folder") != "max_speed"))


def test_the_tables_folders_agree_where_they_say_so(spark):
    rows = catalog.verify_published_tables(spark, data_dir("sf0.01")).collect()
    assert len({(r.table_name, r.Sensor_ID, r.Latitude, r.Longitude) for r in rows}) == len(rows)
