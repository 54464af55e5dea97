"""Operators on the published readings, against brute-force Python over the same rows."""

import json
import math
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulsegrid import catalog
from pulsegrid.operators import aggregates, alerts, readings
from pulsegrid.schemas import WIDE_READING
from tests.conftest import assert_same_rows, data_dir, rows_of

MEASURES = ["Latitude", "Longitude", "Temperature", "Humidity", "Speed"]


def f32(x):
    return None if x is None else float(np.float32(x))


def f32_text(x):
    return np.format_float_positional(np.float32(x), unique=True, trim="0")


def is_num(x):
    return x is not None and not math.isnan(x)


def message(t, s):
    return f"High temperature detected: {f32_text(t)}°C at Sensor {s if s is not None else 'unknown'}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wide(request):
    base = data_dir(request.param)
    return base, pq.read_table(f"{base}/wide_readings.parquet").to_pylist()


def _tuple(r):
    return tuple(r[c] for c in ["Sensor_ID", "Timestamp"] + MEASURES)


def test_filter_high_temperature(spark, wide):
    base, rows = wide
    want = [_tuple(r) for r in rows if is_num(r["Temperature"]) and r["Temperature"] > 25]
    assert_same_rows(rows_of(catalog.filter_high_temperature(spark, base)), [tuple(_n(x) for x in w) for w in want])


def _n(x):
    if isinstance(x, float):
        return "NaN" if math.isnan(x) else round(x, 9)
    return x


def test_filter_any_threshold(spark, wide):
    base, rows = wide
    want = [
        _tuple(r) for r in rows
        if (is_num(r["Temperature"]) and r["Temperature"] > 40) or (is_num(r["Speed"]) and r["Speed"] > 100)
    ]
    assert_same_rows(rows_of(catalog.filter_any_threshold(spark, base)), [tuple(_n(x) for x in w) for w in want])


def test_alert_messages(spark, wide):
    base, rows = wide
    want = [(r["Sensor_ID"], message(r["Temperature"], r["Sensor_ID"])) for r in rows if is_num(r["Temperature"])]
    assert_same_rows(rows_of(catalog.format_alert_message(spark, base)), want)
    hot = [(r["Sensor_ID"], message(r["Temperature"], r["Sensor_ID"])) for r in rows
           if is_num(r["Temperature"]) and r["Temperature"] > 25]
    assert_same_rows(rows_of(catalog.check_temperature_alerts(spark, base)), hot)
    summary = catalog.alert_summary(spark, base).collect()
    assert [(s.alert_count, s.message) for s in summary] == [(len(hot), None if hot else "No high temperature alerts")]


def test_alert_bodies_parse_back(spark, wide):
    base, rows = wide
    bodies = [json.loads(bytes(r.body).decode("utf-8")) for r in catalog.encode_alert_bodies(spark, base).collect()]
    want = [{"sensor_id": r["Sensor_ID"], "message": message(r["Temperature"], r["Sensor_ID"])}
            for r in rows if is_num(r["Temperature"]) and r["Temperature"] > 25]
    key = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(map(key, bodies)) == sorted(map(key, want))


def test_json_records_parse_back(spark, wide):
    base, rows = wide
    got = [json.loads(r.record) for r in catalog.export_json_records(spark, base).collect()]
    want = [{c: (None if isinstance(r[c], float) and math.isnan(r[c]) else r[c]) for c in r} for r in rows]
    key = lambda d: json.dumps({k: (f32_text(v) if isinstance(v, float) else v) for k, v in d.items()}, sort_keys=True)
    assert sorted(map(key, got)) == sorted(map(key, want))
    assert all(set(d) == set(rows[0]) for d in got)


def test_topic_messages_decode_to_rows(spark, wide):
    base, rows = wide
    got = catalog.publish_readings_to_topic(spark, base).collect()
    assert len(got) == len(rows)
    for m in got:
        payload = json.loads(bytes(m.value).decode("utf-8"))
        key = None if m.key is None else bytes(m.key).decode("utf-8")
        assert key == (None if payload["Sensor_ID"] is None else str(payload["Sensor_ID"]))


def test_unpivot_fields(spark, wide):
    base, rows = wide
    want = [(r["Sensor_ID"], r["Timestamp"], m, _n(r[m])) for r in rows for m in MEASURES if is_num(r[m])]
    assert_same_rows(rows_of(catalog.unpivot_fields(spark, base)), want)


def test_round_measures(spark, wide):
    base, rows = wide
    places = {"Latitude": 6, "Longitude": 6, "Temperature": 1, "Humidity": 1, "Speed": 1}

    def rnd(x, n):
        if x is None or math.isnan(x):
            return x
        return float(Decimal(x).quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_EVEN))

    want = [tuple(_n(v) for v in (r["Sensor_ID"], r["Timestamp"], *[rnd(r[m], places[m]) for m in MEASURES]))
            for r in rows]
    assert_same_rows(rows_of(catalog.round_measures(spark, base)), want, rel=0)


def test_preview_readings(spark, wide):
    base, rows = wide

    def key(r):
        out = []
        for c in ["Sensor_ID", "Timestamp"] + MEASURES:
            v = r[c]
            if v is None:
                out.append((0, 0))
            elif isinstance(v, float) and math.isnan(v):
                out.append((2, 0))
            else:
                out.append((1, v))
        return out

    want = sorted(rows, key=key)[:10]
    got = catalog.preview_readings(spark, base).collect()
    assert [g["rank"] for g in got] == list(range(1, len(want) + 1))
    assert [tuple(_n(x) for x in g[1:]) for g in got] == [tuple(_n(x) for x in _tuple(w)) for w in want]


def test_approx_location_count_within_five_percent(spark, wide):
    base, rows = wide
    exact = len({(r["Latitude"], r["Longitude"]) for r in rows if r["Latitude"] is not None and r["Longitude"] is not None})
    got = catalog.approx_location_count(spark, base).collect()[0]
    assert abs(got.locations - exact) <= 0.05 * exact
    assert got.exact_rows == len(rows)


def test_publish_csv_reads_back_unchanged(spark, wide):
    base, rows = wide
    got = rows_of(catalog.publish_readings_csv(spark, base))
    assert_same_rows(got, [tuple(_n(x) for x in _tuple(r)) for r in rows], rel=0)


def test_thresholds_are_strict_and_narrowed(spark):
    df = spark.createDataFrame(
        [(1, "t", 1.0, 1.0, t, 1.0, 1.0) for t in [24.9, 25.0, 25.1, None, float("nan")]], WIDE_READING
    )
    assert [r.Temperature for r in readings.filter_high_temperature(df).collect()] == [pytest.approx(25.1)]
    assert readings.filter_high_temperature(df, 25.1).count() == 0
    report = aggregates.alert_summary(alerts.temperature_alerts(df, 25.1)).collect()[0]
    assert (report.alert_count, report.message) == (0, "No high temperature alerts")


def test_alert_text_uses_float_digits(spark):
    df = spark.createDataFrame([(4, "t", 1.0, 1.0, 28.7, 1.0, 1.0), (None, "t", 1.0, 1.0, 26.0, 1.0, 1.0),
                                (7, "t", 1.0, 1.0, -3.5, 1.0, 1.0)], WIDE_READING)
    got = [r.message for r in alerts.format_alert_messages(df).collect()]
    assert got == [
        "High temperature detected: 28.7°C at Sensor 4",
        "High temperature detected: 26.0°C at Sensor unknown",
        "High temperature detected: -3.5°C at Sensor 7",
    ]


def test_lone_average_shows_float_precision(spark):
    df = spark.createDataFrame([(1, "t", 38.5, -103.983571, 21.7, 1.0, 1.0), (1, "t", 38.5, -103.983573, 20.0, 1.0, 1.0),
                                (1, "t", 38.5, -103.9836, float("nan"), 1.0, 1.0)], WIDE_READING)
    got = {(round(r.Longitude, 4), r.Avg_Temperature) for r in aggregates.avg_temperature_by_location(df).collect()}
    assert len(got) == 2
    assert (round(f32(-103.983571), 4), pytest.approx(20.850000381469727)) in [(a, pytest.approx(b)) for a, b in got]
    lone = spark.createDataFrame([(1, "t", 1.0, 2.0, 21.7, 1.0, 1.0)], WIDE_READING)
    assert aggregates.avg_temperature_by_location(lone).collect()[0].Avg_Temperature == 21.700000762939453


def test_rounding_ties_go_to_even_on_the_float_value(spark):
    df = spark.createDataFrame([(1, "t", 38.1234565, -103.0, 0.15, 0.25, 0.35)], WIDE_READING)
    row = readings.round_measures(df).collect()[0]
    # As FLOAT, 0.15 lies just above the tie, 0.35 just below it, and 0.25 is an exact tie.
    assert (row.Temperature, row.Humidity, row.Speed) == (0.2, 0.2, 0.3)
    assert row.Latitude == float(Decimal(float(np.float32(38.1234565))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_EVEN))


def test_conform_wide_orders_types_and_fills(spark):
    df = spark.createDataFrame([("38.5", 7, "2026-05-07 08:00:00", 26.0)], "Latitude string, Sensor_ID long, Timestamp string, Temperature double")
    out = readings.conform_wide(df)
    assert out.schema == WIDE_READING
    row = out.collect()[0]
    assert (row.Sensor_ID, row.Latitude, row.Temperature, row.Speed) == (7, 38.5, 26.0, None)


def test_identical_alerts_are_kept_apart(spark):
    df = spark.createDataFrame([(1, "2026-05-07 08:00:00", 1.0, 1.0, 28.7, 1.0, 1.0),
                                (1, "2026-05-07 09:00:00", 1.0, 1.0, 28.7, 1.0, 1.0)], WIDE_READING)
    got = [tuple(r) for r in alerts.temperature_alerts(df).collect()]
    assert got == [(1, "High temperature detected: 28.7°C at Sensor 1")] * 2
