"""Decoding alert-queue deliveries, against Python's json module."""

import json
import os

import pyarrow.parquet as pq
import pytest

from pulsegrid import catalog
from pulsegrid.operators import alerts
from pulsegrid.schemas import ALERT_DELIVERY
from pulsegrid.sinks.alerts import publish_partitions
from tests.conftest import data_dir


def file_connector(folder):
    """Stands in for a broker: each connection writes the bodies it gets to a file of its own."""
    def connect():
        import tempfile

        os.makedirs(folder, exist_ok=True)
        file = tempfile.NamedTemporaryFile(dir=folder, delete=False)
        file.publish = lambda body: file.write(body + b"\n")
        return file

    return connect


def brute(body):
    text = body.decode("utf-8")
    try:
        obj = json.loads(text)
    except ValueError:
        return text, None, None
    if not isinstance(obj, dict):
        return text, None, None
    sid = obj.get("sensor_id")
    if isinstance(sid, bool):
        sid = None
    elif isinstance(sid, int):
        sid = sid if -(2**31) <= sid < 2**31 else None
    elif isinstance(sid, str) and sid.isascii() and sid.isdigit() and int(sid) < 2**31:
        sid = int(sid)
    else:
        sid = None
    msg = obj.get("message")
    return text, sid, msg if isinstance(msg, str) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_json(spark, scale):
    base = data_dir(scale)
    rows = pq.read_table(f"{base}/alert_messages.parquet").to_pylist()
    got = catalog.decode_alert_bodies(spark, base).collect()
    assert sorted((r.delivery_tag, r.body_text, r.sensor_id, r.message) for r in got) == sorted(
        (r["delivery_tag"], *brute(r["body"])) for r in rows
    )


def test_escaped_and_raw_degree_sign_decode_alike(spark):
    # Made-up deliveries, including a plain-text and an empty body.
    raw = '{"sensor_id": 4, "message": "High temperature detected: 28.7°C at Sensor 4"}'
    escaped = '{"sensor_id": "4", "message": "High temperature detected: 28.7\\u00b0C at Sensor 4"}'
    df = spark.createDataFrame(
        [(i, "", "alerts", False, b.encode("utf-8"), None) for i, b in enumerate([raw, escaped, "Temperature exceeds 50°C", ""])],
        ALERT_DELIVERY,
    )
    got = [(r.sensor_id, r.message) for r in alerts.decode_alert_bodies(df).orderBy("delivery_tag").collect()]
    assert got[0] == got[1] == (4, "High temperature detected: 28.7°C at Sensor 4")
    assert got[2] == (None, None) and got[3] == (None, None)


def test_publisher_sends_every_body_once_per_task(spark, scratch_dir):
    bodies = spark.createDataFrame([(f'{{"n": {i}}}'.encode(),) for i in range(50)], "body binary").repartition(4)
    spool = os.path.join(scratch_dir, "spool")
    publish_partitions(bodies, file_connector(spool))
    sent = []
    for name in os.listdir(spool):
        with open(os.path.join(spool, name), "rb") as f:
            sent += [json.loads(line)["n"] for line in f.read().splitlines()]
    assert sorted(sent) == list(range(50))


def test_queue_delivery_carries_every_alert_body(spark):
    base = data_dir("sf0.01")
    delivered = sorted(json.dumps(json.loads(bytes(r.body)), sort_keys=True)
                       for r in catalog.publish_alerts_to_queue(spark, base).collect())
    encoded = sorted(json.dumps(json.loads(bytes(r.body)), sort_keys=True)
                     for r in catalog.encode_alert_bodies(spark, base).collect())
    assert delivered == encoded


def test_each_check_sends_every_match_again(spark, scratch_dir):
    from pulsegrid.plans.alerts import check_temperature_alerts
    from pulsegrid.sources.tables import read_table

    wide = read_table(spark, data_dir("sf0.01"), "wide_readings")
    outbox = os.path.join(scratch_dir, "outbox")
    first, report1 = check_temperature_alerts(spark, wide, outbox)
    second, report2 = check_temperature_alerts(spark, wide, outbox)
    n = first.count()
    assert n > 0 and second.count() == n
    assert report1.collect()[0].alert_count == report2.collect()[0].alert_count == n
    assert spark.read.parquet(outbox).count() == 2 * n


def test_outbox_run_is_delivered(spark, scratch_dir):
    from pulsegrid.plans.alerts import check_temperature_alerts, deliver_outbox
    from pulsegrid.sources.tables import read_table

    wide = read_table(spark, data_dir("sf0.01"), "wide_readings")
    outbox = os.path.join(scratch_dir, "outbox")
    sent, _ = check_temperature_alerts(spark, wide, outbox, run_id="run-1")
    spool = os.path.join(scratch_dir, "spool")
    assert deliver_outbox(spark, outbox, "run-1", file_connector(spool)) == sent.count()
    lines = []
    for name in os.listdir(spool):
        with open(os.path.join(spool, name), "rb") as f:
            lines += f.read().splitlines()
    messages = sorted(json.loads(line)["message"] for line in lines)
    assert messages == sorted(r.message for r in sent.collect())


def test_a_check_without_alerts_reports_none(spark, scratch_dir):
    from pulsegrid.plans.alerts import check_temperature_alerts
    from pulsegrid.sources.tables import read_table

    wide = read_table(spark, data_dir("sf0.001"), "wide_readings")
    sent, report = check_temperature_alerts(spark, wide, os.path.join(scratch_dir, "outbox"), limit=1e6)
    assert sent.count() == 0 and report.count() == 1


def test_alert_ids_are_read_strictly(spark):
    ids = {b'"7\\n"': None, b'"7"': 7, b'"007"': 7, b"7": 7, b"7.0": None, b'"7\xff"': None, b'"2147483648"': None}  # made up for this test
    rows = [(i, b'{"sensor_id": %s, "message": "m"}' % b) for i, b in enumerate(ids)]
    decoded = alerts.decode_alert_bodies(spark.createDataFrame(rows, "delivery_tag bigint, body binary")).orderBy("delivery_tag").collect()
    assert [r.sensor_id for r in decoded] == list(ids.values())
    assert [r.message for r in decoded] == [None if b"\xff" in b else "m" for b in ids]
    assert decoded[5].body_text == '{"sensor_id": "7�", "message": "m"}'
