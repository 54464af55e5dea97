"""The query catalog: every job of the package as a function of (spark, tables folder).

Each function reads the tables it needs from ``base_dir`` (one
``<name>.parquet`` per table), runs one operator or job, and returns a
DataFrame. Jobs that publish or store output write it to a new run folder
under the cluster's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back. Window jobs take ``as_of`` from the argument, else
the ``pulsegrid.asOf`` session setting, else :data:`DEFAULT_AS_OF`.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pulsegrid.config import DEFAULT_LOOKBACK_HOURS, MEASURES
from pulsegrid.operators import aggregates, alerts, csvlines, encode, messages, points, readings, reports
from pulsegrid.plans import alerts as alert_plans
from pulsegrid.plans import compaction, daily, quality, restatement, topic_daily
from pulsegrid.schemas import WIDE_READING
from pulsegrid.session import run_dir, use_rocksdb_state, use_utc
from pulsegrid.sinks import alerts as alert_sinks
from pulsegrid.sinks.files import overwrite_partitions, write_csv_folder, write_json_lines
from pulsegrid.sinks.topic import write_capture
from pulsegrid.sources.csv_folder import read_csv_parts
from pulsegrid.sources.tables import read_table, stream_table, table_path
from pulsegrid.streaming import jobs as stream_jobs
from pulsegrid import schemas

# Report date of the window jobs when none is given: the end of the
# 24 hours the bundled daily report covers.
DEFAULT_AS_OF = "2026-05-08T00:00:00Z"

_AS_OF_CONF = "pulsegrid.asOf"

# SQL statements of what some catalog queries return at their defaults, over
# the tables as views of the same names; the tests compare them with DuckDB.
def _window_sql(as_of: str, lookback_hours: float = DEFAULT_LOOKBACK_HOURS) -> str:
    start, end = points.time_range_bounds(as_of, lookback_hours)
    fmt = "%Y-%m-%d %H:%M:%S.%f+00"
    return f"_time >= TIMESTAMPTZ '{start.strftime(fmt)}' AND _time < TIMESTAMPTZ '{end.strftime(fmt)}'"


_WINDOW = _window_sql(DEFAULT_AS_OF)

FILTER_HIGH_TEMPERATURE_SQL = """
SELECT * FROM wide_readings
WHERE Temperature IS NOT NULL AND NOT isnan(Temperature) AND Temperature > CAST(25 AS FLOAT)
"""

FILTER_ANY_THRESHOLD_SQL = """
SELECT * FROM wide_readings
WHERE (Temperature IS NOT NULL AND NOT isnan(Temperature) AND Temperature > CAST(40 AS FLOAT))
   OR (Speed IS NOT NULL AND NOT isnan(Speed) AND Speed > CAST(100 AS FLOAT))
"""

FORMAT_ALERT_MESSAGE_SQL = """
SELECT Sensor_ID AS sensor_id,
       'High temperature detected: ' || CAST(Temperature AS VARCHAR) || '°C at Sensor '
       || coalesce(CAST(Sensor_ID AS VARCHAR), 'unknown') AS message
FROM wide_readings
WHERE Temperature IS NOT NULL AND NOT isnan(Temperature)
"""

UNPIVOT_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT Sensor_ID, Timestamp, '{m}' AS _field, {m} AS _value FROM wide_readings "
    f"WHERE {m} IS NOT NULL AND NOT isnan({m})"
    for m in ["Latitude", "Longitude", "Temperature", "Humidity", "Speed"]
)

FILTER_TIME_RANGE_SQL = f"SELECT * FROM sensor_points WHERE {_WINDOW}"

CAST_SENSOR_ID_SQL = """
SELECT DISTINCT Sensor_ID,
       CASE WHEN regexp_full_match(trim(Sensor_ID), '[0-9]+') THEN TRY_CAST(trim(Sensor_ID) AS INTEGER) END AS sensor_id
FROM sensor_points
"""

DAILY_READINGS_SQL = points.PIVOT_READINGS_SQL.replace(
    "FROM sensor_points", f"FROM sensor_points WHERE {_WINDOW}"
)

DAILY_MAX_SPEED_SQL = f"""
SELECT Sensor_ID, CAST(max(CASE WHEN NOT isnan(Speed) THEN Speed END) AS FLOAT) AS Max_Speed
FROM ({DAILY_READINGS_SQL}) GROUP BY Sensor_ID
"""

CHECK_TEMPERATURE_ALERTS_SQL = """
SELECT Sensor_ID AS sensor_id,
       'High temperature detected: ' || CAST(Temperature AS VARCHAR) || '°C at Sensor '
       || coalesce(CAST(Sensor_ID AS VARCHAR), 'unknown') AS message
FROM wide_readings
WHERE Temperature IS NOT NULL AND NOT isnan(Temperature) AND Temperature > CAST(25 AS FLOAT)
"""

PREVIEW_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Sensor_ID NULLS FIRST, Timestamp NULLS FIRST, Latitude NULLS FIRST,
           Longitude NULLS FIRST, Temperature NULLS FIRST, Humidity NULLS FIRST, Speed NULLS FIRST) AS INTEGER) AS rank,
       *
FROM wide_readings
QUALIFY rank <= 10
"""

BACKFILL_READINGS_SQL = points.PIVOT_READINGS_SQL.replace(
    "SELECT Sensor_ID, strftime(sec", "SELECT CAST(sec AS DATE) AS day, Sensor_ID, strftime(sec"
)

BACKFILL_MAX_SPEED_SQL = f"""
SELECT day, Sensor_ID, CAST(max(CASE WHEN NOT isnan(Speed) THEN Speed END) AS FLOAT) AS Max_Speed
FROM ({BACKFILL_READINGS_SQL}) GROUP BY day, Sensor_ID
"""

BACKFILL_AVG_TEMPERATURE_SQL = f"""
SELECT day, Latitude, Longitude,
       avg(CASE WHEN NOT isnan(Temperature) THEN CAST(Temperature AS DOUBLE) END) AS Avg_Temperature
FROM ({BACKFILL_READINGS_SQL}) GROUP BY day, Latitude, Longitude
"""

DAILY_TEMPERATURE_ALERTS_SQL = f"""
SELECT Sensor_ID AS sensor_id, Timestamp,
       'High temperature detected: ' || CAST(Temperature AS VARCHAR) || '°C at Sensor '
       || coalesce(CAST(Sensor_ID AS VARCHAR), 'unknown') AS message
FROM ({DAILY_READINGS_SQL})
WHERE Temperature IS NOT NULL AND NOT isnan(Temperature) AND Temperature > CAST(25 AS FLOAT)
"""

def _cell_sql(name: str, sql_type: str) -> str:
    text = f"nullif(cells[list_position(names, '{name}')], '')"
    return f"{text} AS {name}" if sql_type == "VARCHAR" else f"TRY_CAST({text} AS {sql_type}) AS {name}"


UNION_CSV_PARTS_BY_NAME_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM csv_part_lines WHERE folder = 'readings_wide' AND suffix(file_name, '.csv')
), kept AS (SELECT * FROM lines WHERE line <> ''),
heads AS (SELECT file_name, arg_min(line, line_no) AS header, min(line_no) AS header_no FROM kept GROUP BY file_name),
cells AS (
  SELECT k.file_name, k.line_no, string_split(h.header, ',') AS names, string_split(k.line, ',') AS cells
  FROM kept k JOIN heads h USING (file_name) WHERE k.line_no > h.header_no
)
SELECT file_name, line_no, {_cell_sql("Sensor_ID", "INTEGER")}, {_cell_sql("Timestamp", "VARCHAR")},
       {", ".join(_cell_sql(m, "FLOAT") for m in ["Latitude", "Longitude", "Temperature", "Humidity", "Speed"])}
FROM cells
"""

DAILY_AVG_TEMPERATURE_SQL = f"""
SELECT Latitude, Longitude,
       avg(CASE WHEN NOT isnan(Temperature) THEN CAST(Temperature AS DOUBLE) END) AS Avg_Temperature
FROM ({DAILY_READINGS_SQL}) GROUP BY Latitude, Longitude
"""


def _as_of(spark: SparkSession, as_of: dt.datetime | str | None) -> dt.datetime | str:
    if as_of is not None:
        return as_of
    return spark.conf.get(_AS_OF_CONF, None) or DEFAULT_AS_OF


def _wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wide_readings")


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_points")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gps_messages")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_part_lines")


# ---- published readings -------------------------------------------------

def avg_temperature_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average temperature per exact coordinate pair of the published readings."""
    return aggregates.avg_temperature_by_location(_wide(spark, base_dir))


def max_speed_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest speed per sensor of the published readings."""
    return aggregates.max_speed_by_sensor(_wide(spark, base_dir))


def filter_high_temperature(spark: SparkSession, base_dir: str, limit: float = 25.0) -> DataFrame:
    """Published readings strictly above a temperature limit."""
    return readings.filter_high_temperature(_wide(spark, base_dir), limit)


def filter_any_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published readings above 40 degrees or faster than 100."""
    return readings.filter_any_threshold(_wide(spark, base_dir))


def format_alert_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert text for every published reading with a temperature."""
    return alerts.format_alert_messages(_wide(spark, base_dir))


def encode_alert_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each high-temperature alert as its queue body."""
    return alerts.encode_alert_bodies(alerts.temperature_alerts(_wide(spark, base_dir)))


def alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many alerts a check raises, or that there are none."""
    return aggregates.alert_summary(alerts.temperature_alerts(_wide(spark, base_dir)))


def approx_location_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct coordinate pairs and exact row count."""
    return aggregates.approx_location_count(_wide(spark, base_dir))


def unpivot_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long record per published reading and measure with a value."""
    return readings.unpivot_fields(_wide(spark, base_dir))


def preview_readings(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first rows of the published readings in a repeatable order."""
    return readings.preview_readings(_wide(spark, base_dir), n)


def round_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published measures rounded to device precision."""
    return readings.round_measures(_wide(spark, base_dir))


def check_temperature_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan the published readings, append every alert to the outbox and return them."""
    out = run_dir(spark, "alert-check")
    sent, report = alert_plans.check_temperature_alerts(spark, _wide(spark, base_dir), os.path.join(out, "outbox"))
    report.write.json(os.path.join(out, "report"))
    return sent


def export_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the published readings as JSON Lines and return the written records."""
    out = os.path.join(run_dir(spark, "json-export"), "readings_wide")
    write_json_lines(encode.json_records(_wide(spark, base_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("record"))


def publish_readings_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the readings as a headed CSV folder and return it read back."""
    out = os.path.join(run_dir(spark, "csv-publish"), "readings_wide")
    write_csv_folder(_wide(spark, base_dir), out)
    return read_csv_parts(spark, out, WIDE_READING, line_breaks=True)


def publish_readings_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the readings as keyed topic messages, append them to a topic capture, return them."""
    out = os.path.join(run_dir(spark, "topic-publish"), "gps_stream")
    write_capture(encode.topic_messages(_wide(spark, base_dir)), out)
    return spark.read.parquet(out).select("key", "value")


def publish_alerts_to_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver every alert to a queue (a spool folder here) and return the delivered bodies."""
    spool = os.path.join(run_dir(spark, "alert-queue"), "spool")
    alert_sinks.write_spool(alerts.encode_alert_bodies(alerts.temperature_alerts(_wide(spark, base_dir))), spool)
    return spark.read.text(spool).select(F.encode(F.col("value"), "UTF-8").alias("body"))


# ---- point store ---------------------------------------------------------

def filter_time_range(spark: SparkSession, base_dir: str, as_of: str | None = None,
                      lookback_hours: float = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Point-store records of the trailing window before ``as_of``."""
    use_utc(spark)
    return points.filter_time_range(_points(spark, base_dir), _as_of(spark, as_of), lookback_hours)


def pivot_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole store as one wide row per sensor and second."""
    use_utc(spark)
    return points.pivot_records(_points(spark, base_dir))


def merge_point_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the store to the latest write per series, field and time; write it by ``_date``."""
    out = os.path.join(run_dir(spark, "merged-store"), "sensor_points")
    return compaction.compact_point_store(spark, table_path(base_dir, "sensor_points"), out)


def cast_sensor_id(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Each distinct store tag as an INT sensor id.

    ``Sensor_ID`` and ``sensor_id`` differ in case only, so the result belongs to a
    session of its own that tells them apart; the caller's session stays as it is.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return points.cast_sensor_ids(_points(exact, base_dir), strict)


def format_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct point time as published second text."""
    use_utc(spark)
    return points.format_event_times(_points(spark, base_dir))


def _rebuild(spark: SparkSession, base_dir: str, as_of: str | None) -> daily.PublishedTables:
    out = run_dir(spark, "daily")
    return daily.rebuild_daily_tables(
        spark, table_path(base_dir, "sensor_points"), out, _as_of(spark, as_of), DEFAULT_LOOKBACK_HOURS
    )


def rebuild_daily_readings(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Rebuild and publish the daily tables; return the readings table."""
    return _rebuild(spark, base_dir, as_of).readings


def rebuild_daily_avg_temperature(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Rebuild and publish the daily tables; return the average temperature per location."""
    return _rebuild(spark, base_dir, as_of).avg_temperature


def rebuild_daily_max_speed(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Rebuild and publish the daily tables; return the maximum speed per sensor."""
    return _rebuild(spark, base_dir, as_of).max_speed


def show_daily_tables(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Rebuild the daily tables and print the first 20 rows of each; return the printed rows."""
    return daily.show_tables(_rebuild(spark, base_dir, as_of))


def _backfill(spark: SparkSession, base_dir: str) -> daily.PublishedTables:
    return daily.backfill_daily_tables(spark, table_path(base_dir, "sensor_points"), run_dir(spark, "backfill"))


def backfill_daily_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings table of every day of the store, each day on its own."""
    return _backfill(spark, base_dir).readings


def backfill_daily_avg_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average temperature per location for every day of the store."""
    return _backfill(spark, base_dir).avg_temperature


def backfill_daily_max_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum speed per sensor for every day of the store."""
    return _backfill(spark, base_dir).max_speed


def daily_temperature_alerts(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Alerts on the readings rebuilt from the store for the window before ``as_of``."""
    out = run_dir(spark, "daily-alerts")
    sent, report = alert_plans.daily_temperature_alerts(
        spark, table_path(base_dir, "sensor_points"), os.path.join(out, "outbox"), _as_of(spark, as_of)
    )
    report.write.json(os.path.join(out, "report"))
    return sent


def downsample_point_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write hourly statistics of the store by UTC date and return them."""
    use_utc(spark)
    out = os.path.join(run_dir(spark, "hourly"), "hourly_statistics")
    hourly = reports.hourly_statistics(_points(spark, base_dir))
    overwrite_partitions(hourly.withColumn("_date", F.to_date("hour")), out, ["_date"], cluster_by=["hour"])
    return spark.read.schema(hourly.schema).parquet(out).select(*hourly.columns)


def temperature_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot spells of each sensor over the whole store."""
    use_utc(spark)
    return reports.temperature_incidents(_points(spark, base_dir))


def sensor_outages(spark: SparkSession, base_dir: str, as_of: str = "2026-05-11T00:00:00Z") -> DataFrame:
    """Silences of more than six hours of each sensor before ``as_of``."""
    use_utc(spark)
    return reports.sensor_outages(_points(spark, base_dir), as_of)


def sensor_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips of each sensor over the whole store, with their length."""
    use_utc(spark)
    return reports.sensor_trips(_points(spark, base_dir))


def sensor_temperature_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much warmer each sensor measures than others near it, over the whole store."""
    use_utc(spark)
    return reports.sensor_temperature_bias(_points(spark, base_dir))


def reconcile_alert_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts called for and alerts delivered, per sensor and message."""
    return reports.reconcile_alert_deliveries(_wide(spark, base_dir), read_table(spark, base_dir, "alert_messages"))


# ---- readings topic ------------------------------------------------------

def decode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic message's seven fields, without validation."""
    return messages.decode_readings(_messages(spark, base_dir))


def parse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device time text of each distinct message and its UTC time."""
    use_utc(spark)
    return messages.parse_event_times(_messages(spark, base_dir))


def validate_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages that are well-formed readings, typed for storage."""
    use_utc(spark)
    classified = messages.classify_messages(_messages(spark, base_dir))
    return messages.valid_readings(classified).dropDuplicates(["partition", "offset"])


def _rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    classified = messages.classify_messages(_messages(spark, base_dir))
    return messages.rejected_messages(classified).dropDuplicates(["partition", "offset"])


def quarantine_bad_messages(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Write distinct rejected messages with their first failing reason to a quarantine table; return it."""
    path = os.path.join(run_dir(spark, "quarantine"), "quarantine")
    return quality.quarantine_messages(spark, _messages(spark, base_dir), path, strict)


def recover_rejected_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add rejected readings with a device time in another ISO form to the store; return them."""
    out = run_dir(spark, "recovery")
    return quality.recover_rejected_readings(
        spark, _messages(spark, base_dir), os.path.join(out, "store"), os.path.join(out, "quarantine"))


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per reason."""
    return messages.reject_reason_counts(_rejects(spark, base_dir))


def reading_to_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct valid reading as a time-series point."""
    return messages.reading_points(validate_readings(spark, base_dir))


def topic_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the topic's messages by type, with how often and since when they occur."""
    return messages.field_profile(_messages(spark, base_dir))


def restate_late_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each day's tables as its end found the topic, then correct those that got late readings; return the changes."""
    use_utc(spark)
    out = run_dir(spark, "restatement")
    tables = os.path.join(out, "tables")
    # Both steps read the whole topic; decoding is most of their work, so it is done once.
    decoded = messages.valid_readings(messages.classify_messages(_messages(spark, base_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        restatement.publish_in_time(spark, decoded, tables)
        return restatement.restate_late_days(spark, decoded, tables, os.path.join(out, "changes"))
    finally:
        decoded.unpersist()


def topic_to_daily_tables(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Ingest the topic into store and quarantine, then publish the window's readings."""
    out = run_dir(spark, "topic-daily")
    tables = topic_daily.topic_to_daily_tables(
        spark,
        _messages(spark, base_dir),
        os.path.join(out, "store"),
        os.path.join(out, "quarantine"),
        os.path.join(out, "published"),
        _as_of(spark, as_of),
        batch=0,
    )
    return tables.readings


# ---- streams -------------------------------------------------------------

_ONCE = {"availableNow": True}


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _stream(spark: SparkSession, base_dir: str, name: str, schema: StructType) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of them."""
    use_rocksdb_state(spark)
    path = table_path(base_dir, name)
    return stream_table(spark, f"{path[:-1]}[{path[-1]}]", schema)  # a pattern may name a file, a plain path only a folder


def _topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stream(spark, base_dir, "gps_messages", schemas.TOPIC_MESSAGE)


def _live(spark: SparkSession, base_dir: str, name: str, start: Callable[..., StreamingQuery]) -> str:
    """Run a live job over the topic until it has read all of it; return the folder it keeps."""
    use_utc(spark)
    out = run_dir(spark, name)
    table = os.path.join(out, "table")
    _run(start(_topic_stream(spark, base_dir), table, os.path.join(out, "checkpoint"), _ONCE))
    return table


_STORED = ["_measurement", "Sensor_ID", "_time", "_field", "_value", "_partition", "_offset", "_date"]


def _ingest(spark: SparkSession, base_dir: str, out: str) -> str:
    """Stream the whole topic into a new point store and quarantine under ``out``; return the store's folder."""
    use_utc(spark)
    store, quarantine = os.path.join(out, "store"), os.path.join(out, "quarantine")
    _run(stream_jobs.start_ingest(_topic_stream(spark, base_dir), store, quarantine, os.path.join(out, "checkpoints"), _ONCE))
    return store


def ingest_topic_to_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic into the point store (by ``_date``) and quarantine; return the stored records."""
    return spark.read.schema(schemas.INGESTED_RECORD).parquet(_ingest(spark, base_dir, run_dir(spark, "ingest"))).select(*_STORED)


def live_point_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic into the point store, compact it and return its current values, later writes replacing earlier ones."""
    out = run_dir(spark, "live-store")
    store, compacted = _ingest(spark, base_dir, out), os.path.join(out, "compacted")
    compaction.compact_live_points(spark, store, compacted)
    return compaction.read_live_points(spark, store, compacted).select(*_STORED)


def stream_temperature_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream alerts for valid readings above 25 degrees into the outbox; return the outbox."""
    outbox = _live(spark, base_dir, "stream-alerts", stream_jobs.start_temperature_alerts)
    return spark.read.schema("partition INT, offset BIGINT, sensor_id INT, _time TIMESTAMP, message STRING").parquet(outbox)


def alert_feed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream alert-queue deliveries into the alert history; return the history."""
    out = run_dir(spark, "alert-feed")
    history = os.path.join(out, "history")
    stream = _stream(spark, base_dir, "alert_messages", schemas.ALERT_DELIVERY)
    _run(stream_jobs.start_alert_feed(stream, history, os.path.join(out, "checkpoint"), _ONCE))
    return spark.read.schema(
        "delivery_tag BIGINT, received_at TIMESTAMP, redelivered BOOLEAN, body_text STRING, sensor_id INT, message STRING"
    ).parquet(history)


def stream_max_speed_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live maximum speed per sensor over the topic stream."""
    table = _live(spark, base_dir, "live-max-speed", stream_jobs.start_max_speed_table)
    return spark.read.schema("Sensor_ID INT, Max_Speed FLOAT").parquet(table)


def stream_latest_sensor_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live last known position and measures of every sensor on the topic stream."""
    table = _live(spark, base_dir, "live-sensor-state", stream_jobs.start_sensor_state_table)
    measures = ", ".join(f"{m} FLOAT" for m in MEASURES)
    return spark.read.schema(f"Sensor_ID INT, last_seen TIMESTAMP, {measures}").parquet(table)


def stream_avg_temperature_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live average temperature per coordinate pair over the topic stream."""
    log = _live(spark, base_dir, "live-avg-temperature", stream_jobs.start_avg_temperature_log)
    return stream_jobs.read_live_avg_temperature(spark, log)


def stream_pivot_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live wide readings table over the topic stream."""
    return stream_jobs.read_live_wide(spark, _live(spark, base_dir, "live-wide", stream_jobs.start_wide_log))


def stream_reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live count of rejected topic messages per reason."""
    log = _live(spark, base_dir, "live-reject-counts", stream_jobs.start_reject_count_log)
    return stream_jobs.read_live_reject_counts(spark, log)


# ---- alert queue ---------------------------------------------------------

def decode_alert_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert-queue delivery decoded: text, sensor id and message."""
    return alerts.decode_alert_bodies(read_table(spark, base_dir, "alert_messages"))


# ---- published CSV folders -----------------------------------------------

def union_csv_parts_by_name(spark: SparkSession, base_dir: str, folder: str = "readings_wide") -> DataFrame:
    """The readings folder's CSV parts as one table, columns aligned by header name."""
    return csvlines.union_by_name(_lines(spark, base_dir), WIDE_READING, folder)


def read_csv_folder(spark: SparkSession, base_dir: str, folder: str = "avg_temperature") -> DataFrame:
    """A CSV folder whose parts share one header, with types inferred over the folder."""
    return csvlines.read_single_header(_lines(spark, base_dir), folder)


def verify_published_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the published average-temperature and maximum-speed folders disagree with the published readings."""
    return csvlines.verify_published_tables(_lines(spark, base_dir))


def export_published_json(spark: SparkSession, base_dir: str, folder: str = "readings_wide") -> DataFrame:
    """A CSV folder as one JSON record per data line."""
    return csvlines.json_records(_lines(spark, base_dir), folder)


def export_avg_temperature_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published average-temperature folder as JSON records, one per data line."""
    return csvlines.json_records(_lines(spark, base_dir), "avg_temperature")


def export_max_speed_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published maximum-speed folder as JSON records, one per data line."""
    return csvlines.json_records(_lines(spark, base_dir), "max_speed")

