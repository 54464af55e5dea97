"""Topic message decoding and validation, against a brute-force reading with Python's json module."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from pulsegrid import catalog
from pulsegrid.operators import messages
from pulsegrid.schemas import TOPIC_MESSAGE
from tests.conftest import data_dir

KEYS = ["Sensor_ID", "Timestamp", "Latitude", "Longitude", "Temperature", "Humidity", "Speed"]
MEASURES = KEYS[2:]
SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def brute_reason(value):
    if value is None:
        return "not_json", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(k not in obj for k in KEYS):
        return "missing_key", obj
    sid = obj["Sensor_ID"]
    if isinstance(sid, bool):
        ok = False
    elif isinstance(sid, int):
        ok = -(2**31) <= sid < 2**31
    elif isinstance(sid, str):
        ok = re.fullmatch(r"[0-9]+", sid) is not None and int(sid) < 2**31
    else:
        ok = False
    if not ok:
        return "bad_sensor_id", obj
    ts = obj["Timestamp"]
    good = False
    if isinstance(ts, str) and SHAPE.match(ts) and int(ts[17:19]) < 60:
        try:
            dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
            good = True
        except ValueError:
            pass
    if not good:
        return "bad_timestamp", obj
    for m in MEASURES:
        x = obj[m]
        if x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))):
            return "bad_measure", obj
    return None, obj


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request):
    base = data_dir(request.param)
    rows = pq.read_table(f"{base}/gps_messages.parquet").to_pylist()
    expected = {(r["partition"], r["offset"]): brute_reason(r["value"]) for r in rows}
    return base, rows, expected


def test_quarantine_matches_brute_force(spark, topic):
    base, _, expected = topic
    got = {(r.partition, r.offset): r.reason for r in catalog.quarantine_bad_messages(spark, base).collect()}
    want = {k: v[0] for k, v in expected.items() if v[0] is not None}
    assert got == want


def test_valid_plus_rejected_is_every_distinct_message(spark, topic):
    base, rows, _ = topic
    valid = catalog.validate_readings(spark, base).count()
    rejected = catalog.quarantine_bad_messages(spark, base).count()
    assert valid + rejected == len({(r["partition"], r["offset"]) for r in rows})


def test_validated_values(spark, topic):
    base, _, expected = topic
    for r in catalog.validate_readings(spark, base).collect():
        reason, obj = expected[(r.partition, r.offset)]
        assert reason is None
        assert r.Sensor_ID == int(obj["Sensor_ID"])
        assert r.event_time == dt.datetime.strptime(obj["Timestamp"], "%Y-%m-%d %H:%M:%S")
        for m in MEASURES:
            x = obj[m]
            want = None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)
            assert getattr(r, m) == want


def test_reject_counts_add_up(spark, topic):
    base, _, expected = topic
    counts = {r.reason: r.messages for r in catalog.reject_reason_counts(spark, base).collect()}
    want = {}
    for reason, _ in expected.values():
        if reason:
            want[reason] = want.get(reason, 0) + 1
    assert counts == want


def test_decode_readings_matches_json(spark, topic):
    base, rows, _ = topic
    got = catalog.decode_readings(spark, base).collect()
    assert len(got) == len(rows)
    decoded = {(r.partition, r.offset): r for r in got}
    for r in rows:
        g = decoded[(r["partition"], r["offset"])]
        try:
            obj = json.loads(r["value"].decode()) if r["value"] is not None else None
        except ValueError:
            obj = None
        assert g.is_object == isinstance(obj, dict)
        if not isinstance(obj, dict):
            continue
        for m in MEASURES:
            x = obj.get(m)
            want = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
            have = getattr(g, m)
            assert (want is None and have is None) or (math.isnan(want) and math.isnan(have)) or want == have


def _messages(spark, values):
    rows = [
        (None, v.encode("utf-8") if isinstance(v, str) else v, "t", 0, i, dt.datetime(2026, 5, 8, 0, 0, i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


# Made-up message bodies for the tests; several below are broken on purpose.
GOOD = '{"Sensor_ID": 4, "Timestamp": "2026-05-08 08:15:02", "Latitude": 38.5, "Longitude": -103.2, "Temperature": 26.0, "Humidity": 41.5, "Speed": 63.2}'


@pytest.mark.parametrize(
    "body,reason",
    [
        ("{bad", "not_json"),
        ("", "not_json"),
        ("[1, 2]", "not_json"),
        ("{'Sensor_ID': 4}", "not_json"),
        (GOOD + " trailing", "not_json"),
        ("  " + GOOD + "\n", None),
        (GOOD.replace(', "Speed": 63.2', ""), "missing_key"),
        (GOOD.replace('"Sensor_ID"', '"sensor_id"'), "missing_key"),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": "abc"'), "bad_sensor_id"),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": ""'), "bad_sensor_id"),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": "12.5"'), "bad_sensor_id"),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": 12.5'), "bad_sensor_id"),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": 4.0'), "bad_sensor_id"),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": true'), "bad_sensor_id"),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": 99999999999'), "bad_sensor_id"),
        (GOOD.replace("2026-05-08 08:15:02", "2026-05-08T08:15:02Z"), "bad_timestamp"),
        (GOOD.replace("2026-05-08 08:15:02", "2026-05-08 08:15:02.5"), "bad_timestamp"),
        (GOOD.replace("2026-05-08 08:15:02", "2026-02-30 08:15:02"), "bad_timestamp"),
        (GOOD.replace("2026-05-08 08:15:02", ""), "bad_timestamp"),
        (GOOD.replace('"Speed": 63.2', '"Speed": "63.2"'), "bad_measure"),
        (GOOD.replace('"Speed": 63.2', '"Speed": "n/a"'), "bad_measure"),
        (GOOD, None),
        (GOOD.replace('"Speed": 63.2', '"Speed": null'), None),
        (GOOD.replace('"Speed": 63.2', '"Speed": NaN'), None),
        (GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": "007"'), None),
        (GOOD.replace("}", ', "Pressure": 1001.2, "site": "Lager S\\u00fcd"}'), None),
    ],
)
def test_reject_reason_of_hand_made_bodies(spark, body, reason):
    classified = messages.classify_messages(_messages(spark, [body]))
    assert classified.select("reason").collect()[0].reason == reason


def test_null_value_is_not_json(spark):
    classified = messages.classify_messages(_messages(spark, [None]))
    assert classified.select("reason").collect()[0].reason == "not_json"


def test_quarantine_table_and_strict_mode(spark, scratch_dir):
    from pulsegrid.plans.quality import quarantine_messages

    df = _messages(spark, [GOOD, "{bad", None])
    df = df.unionByName(df)
    written = quarantine_messages(spark, df, f"{scratch_dir}/q")
    assert sorted((r.offset, r.reason) for r in written.collect()) == [(1, "not_json"), (2, "not_json")]
    with pytest.raises(Exception, match="rejected message"):
        quarantine_messages(spark, df, f"{scratch_dir}/q2", strict=True)


def test_strict_mode_raises_on_reject(spark):
    classified = messages.fail_on_reject(messages.classify_messages(_messages(spark, [GOOD, "{bad"])))
    with pytest.raises(Exception, match="rejected message"):
        classified.collect()


def test_point_form_of_a_reading(spark):
    body = GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": "007"').replace('"Speed": 63.2', '"Speed": NaN')
    valid = messages.valid_readings(messages.classify_messages(_messages(spark, [body])))
    point = messages.reading_points(valid).collect()[0]
    assert point.measurement == "iot_sensor_data"
    assert point.tags == {"Sensor_ID": "7"}
    assert point.fields == {"Latitude": 38.5, "Longitude": -103.2, "Temperature": 26.0, "Humidity": 41.5}
    assert point.time == dt.datetime(2026, 5, 8, 8, 15, 2)
    records = messages.point_records(valid).collect()
    assert sorted(r._field for r in records) == ["Humidity", "Latitude", "Longitude", "Temperature"]
    assert {r._date for r in records} == {dt.date(2026, 5, 8)}


def test_latest_delivery_wins_per_measure(spark):
    first = GOOD
    second = GOOD.replace('"Temperature": 26.0', '"Temperature": null').replace('"Speed": 63.2', '"Speed": 70.0')
    df = _messages(spark, [first, second])
    df = df.unionByName(df.where("offset = 0"))
    valid = messages.valid_readings(messages.classify_messages(df))
    row = messages.latest_readings(valid).collect()
    assert len(row) == 1
    assert row[0].Temperature == pytest.approx(26.0)
    assert row[0].Speed == pytest.approx(70.0)
    assert row[0].Timestamp == "2026-05-08 08:15:02"


def test_topic_to_daily_tables_matches_brute_force(spark, topic):
    base, rows, expected = topic
    start, end = dt.datetime(2026, 5, 7), dt.datetime(2026, 5, 8)
    latest = {}
    seen = set()
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        reason, obj = expected[(r["partition"], r["offset"])]
        if reason is not None or key in seen:
            continue
        seen.add(key)
        t = dt.datetime.strptime(obj["Timestamp"], "%Y-%m-%d %H:%M:%S")
        if not (start <= t < end):
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        slot = latest.setdefault((int(obj["Sensor_ID"]), obj["Timestamp"]), {})
        for m in MEASURES:
            x = obj[m]
            if x is None or (isinstance(x, float) and math.isnan(x)):
                continue
            if m not in slot or slot[m][0] < order:
                slot[m] = (order, float(x))
    want = {k: {m: v[1] for m, v in slot.items()} for k, slot in latest.items() if slot}
    got = catalog.topic_to_daily_tables(spark, base).collect()
    assert len(got) == len(want)
    for g in got:
        w = want[(g.Sensor_ID, g.Timestamp)]
        for m in MEASURES:
            if m in w:
                assert g[m] == pytest.approx(w[m], rel=1e-6)
            else:
                assert g[m] is None


def test_parse_event_time_matches_python(spark, topic):
    base, rows, _ = topic
    want = {}
    for r in rows:
        try:
            obj = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not isinstance(obj.get("Timestamp"), str):
            continue
        ts = obj["Timestamp"]
        parsed = None
        if SHAPE.match(ts) and int(ts[17:19]) < 60:
            try:
                parsed = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                parsed = None
        want[(r["partition"], r["offset"])] = (ts, parsed)
    got = {(r.partition, r.offset): (r.Timestamp, r.event_time) for r in catalog.parse_event_time(spark, base).collect()}
    assert got == want


def test_decoded_text_of_numbers(spark):
    bodies = [GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": NaN'), GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": 12.5'),
              GOOD.replace('"Sensor_ID": 4', '"Sensor_ID": "007"')]
    got = [r.Sensor_ID for r in messages.decode_readings(_messages(spark, bodies)).orderBy("offset").collect()]
    assert got == ["NaN", "12.5", "007"]


def test_decoded_numbers_keep_their_text(spark):
    # Made-up ids; the second key of the same name further inside must not be taken for the first.
    numbers = ["40.0", "1e2", "40", "1E+2", "0.10", "-0", "-0.0", "NaN", "12345678901234567890123", "1.5e-7"]
    bodies = [f'{{"more": {{"Sensor_ID": 7.0}}, "Sensor_ID" : {n}, "Timestamp": 1.50}}' for n in numbers]
    rows = [(None, b.encode(), "t", 0, i, dt.datetime(2026, 5, 7), 0) for i, b in enumerate(bodies)]
    decoded = messages.decode_readings(spark.createDataFrame(rows, TOPIC_MESSAGE)).orderBy("offset").collect()
    assert [r.Sensor_ID for r in decoded] == numbers
    assert {r.Timestamp for r in decoded} == {"1.50"}


# Made-up bodies with what a lenient reader would let through, and the reason each is rejected for.
_STRICT = {
    b'"7\\n"': "bad_sensor_id", b'"7"': None, b'" 7"': "bad_sensor_id", b'"0000000000000000000012\\n"': "bad_sensor_id",
    b'"0000000000000000000012"': None, b'"\xff"': "not_json", b'7, "site": "caf\xe9"': "not_json", b'7, "site": "caf\xc3\xa9"': None,
}


def test_ids_and_bytes_are_read_strictly(spark, scratch_dir):
    body = (b'{"Sensor_ID": %s, "Timestamp": "2026-05-07 08:00:00", "Latitude": null, "Longitude": null, "Temperature": 1.5, '
            b'"Humidity": null, "Speed": null}')
    bodies = [body % i for i in _STRICT] + [(body % b"7").replace(b":00\"", b":00\\n\"")]
    rows = [(None, b, "t", 0, i, dt.datetime(2026, 5, 7), 0) for i, b in enumerate(bodies)]
    topic = spark.createDataFrame(rows, TOPIC_MESSAGE)
    want = {i: r for i, r in enumerate([*_STRICT.values(), "bad_timestamp"]) if r}
    rejects = messages.rejected_messages(messages.classify_messages(topic))
    assert {r.offset: r.reason for r in rejects.collect()} == want
    assert {r.offset: r.value_text for r in rejects.collect()} == {i: bodies[i].decode(errors="replace") for i in want}

    from pulsegrid.sources.tables import stream_table
    from pulsegrid.streaming.jobs import start_ingest

    topic.write.parquet(f"{scratch_dir}/in")
    query, = start_ingest(stream_table(spark, f"{scratch_dir}/in", TOPIC_MESSAGE), f"{scratch_dir}/store", f"{scratch_dir}/q",
                          f"{scratch_dir}/ck", {"availableNow": True})
    query.awaitTermination()
    assert {r.offset: r.reason for r in spark.read.parquet(f"{scratch_dir}/q").collect()} == want
    assert spark.read.parquet(f"{scratch_dir}/store").count() == len(bodies) - len(want)


def test_number_texts_come_from_the_top_level(spark):
    bodies = {  # made up for this test
        '{"more": {"Sensor_ID": 40.00}, "Sensor_ID": 40.0}': "40.0",
        '{"Sensor_ID":\t40.10\n, "more": [{"Sensor_ID": 40.100}]}': "40.10",
        '{"note": "\\"Sensor_ID\\": 1.000, {", "Sensor_ID": 1.0}': "1.0",
        '{"Sensor_ID": 1.50, "Sensor_ID": 1.500}': "1.500",
        '{"Sensor_ID": 1E+2}': "1E+2", '{"Sensor_ID": -0}': "-0", '{"Sensor_ID": [1.0]}': None, '{"Sensor_ID": "1.0"}': "1.0",
    }
    rows = [(None, b.encode(), "t", 0, i, dt.datetime(2026, 5, 7), 0) for i, b in enumerate(bodies)]
    decoded = messages.decode_readings(spark.createDataFrame(rows, TOPIC_MESSAGE))
    assert [r.Sensor_ID for r in decoded.orderBy("offset").collect()] == list(bodies.values())
