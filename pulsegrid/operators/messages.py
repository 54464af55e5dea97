"""Operators on readings-topic messages: decoding, validation and the point form.

A message body is parsed once into typed VARIANT fields; every later check
reads those fields, so validation, quarantine and the point records share one
JSON parse per message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT_MEASUREMENT, MEASURES, READING_KEYS
from pulsegrid.functions import jsonwire as J
from pulsegrid.functions.numbers import is_number, nan_to_null
from pulsegrid.functions.timefmt import format_event_time, parse_event_time, parse_iso_time, second_of

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): replayed copies of a message count once."""
    return messages.dropDuplicates(MESSAGE_ID)


def _parsed(messages: DataFrame, keep: list[str]) -> DataFrame:
    return J.with_object(messages.select(*keep, J.body_text(F.col("value")).alias("value_text")), "value_text", READING_KEYS)


def decode_readings(messages: DataFrame) -> DataFrame:
    """Each message's seven reading fields, without validation.

    ``Sensor_ID`` and ``Timestamp`` give a string's content or a number's JSON
    text; measures give a JSON number as DOUBLE (NaN kept). An absent key, a
    JSON null or another type gives null; a body that is not a JSON object
    gives ``is_object`` false and seven nulls.
    """
    p = _parsed(messages, ["partition", "offset"])
    obj = F.col("_j").isNotNull()
    return p.select(
        "partition",
        "offset",
        obj.alias("is_object"),
        F.when(obj, J.as_text(F.col("_j.Sensor_ID"), "Sensor_ID", F.col("value_text"))).alias("Sensor_ID"),
        F.when(obj, J.as_text(F.col("_j.Timestamp"), "Timestamp", F.col("value_text"))).alias("Timestamp"),
        *[F.when(obj, J.as_number(F.col(f"_j.{m}"))).alias(m) for m in MEASURES],
    )


def parse_event_times(messages: DataFrame) -> DataFrame:
    """Per distinct message holding a JSON string under ``Timestamp``: the text and its UTC time.

    Bodies are parsed first; copies are dropped afterwards on the small
    result columns rather than on raw bodies.
    """
    p = _parsed(messages, ["topic", "partition", "offset"])
    obj = F.col("_j").isNotNull()
    ts = J.as_string(F.col("_j.Timestamp"))
    found = p.select(
        "topic", "partition", "offset", F.when(obj, ts).alias("Timestamp")
    ).where(F.col("Timestamp").isNotNull())
    unique = found.dropDuplicates(MESSAGE_ID)
    return unique.select("partition", "offset", "Timestamp", parse_event_time(F.col("Timestamp")).alias("event_time"))


def classify_messages(messages: DataFrame, parse_time: Callable[[Column], Column] = parse_event_time) -> DataFrame:
    """Validate every message and type its fields.

    Output: ``topic``, ``partition``, ``offset``, ``broker_time`` (the
    message's timestamp), ``value_text``, ``reason`` (null for a valid
    reading, else the first failing check of not_json, missing_key,
    bad_sensor_id, bad_timestamp, bad_measure), ``Sensor_ID`` as INT,
    ``event_time`` and the five measures as DOUBLE with NaN kept.
    ``parse_time`` reads the device time; null means ``bad_timestamp``.

    The body is parsed once, and each key's JSON type and value are taken
    once, before the checks that use them; the result passes through a one-row ``inline`` so that later filters on
    ``reason`` stay above it instead of repeating the parse.
    """
    keep = ["topic", "partition", "offset", "broker_time"]
    p = _parsed(messages.withColumnRenamed("timestamp", "broker_time"), keep)
    j = F.col("_j")
    typed = p.select(
        *keep,
        "value_text",
        j.isNotNull().alias("_obj"),
        *[j[k].alias(f"_v_{k}") for k in READING_KEYS],
        *[J.json_type(j[k]).alias(f"_t_{k}") for k in READING_KEYS],
    )
    v = {k: F.col(f"_v_{k}") for k in READING_KEYS}
    t = {k: F.col(f"_t_{k}") for k in READING_KEYS}
    all_present = _all([v[k].isNotNull() for k in READING_KEYS])
    sensor_id = J.int_id_of_type(v["Sensor_ID"], t["Sensor_ID"])
    event_time = parse_time(J.string_of_type(v["Timestamp"], t["Timestamp"]))
    measures_ok = _all([J.type_is_null(t[m]) | J.type_is_number(t[m]) for m in MEASURES])
    fields = typed.select(
        *keep,
        "value_text",
        "_obj",
        all_present.alias("_all_present"),
        sensor_id.alias("Sensor_ID"),
        event_time.alias("event_time"),
        measures_ok.alias("_measures_ok"),
        *[J.number_of_type(v[m], t[m]).alias(m) for m in MEASURES],
    )
    reason = (
        F.when(~F.col("_obj"), F.lit("not_json"))
        .when(~F.col("_all_present"), F.lit("missing_key"))
        .when(F.col("Sensor_ID").isNull(), F.lit("bad_sensor_id"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
        .when(~F.col("_measures_ok"), F.lit("bad_measure"))
    )
    row = F.struct(
        *[F.col(c) for c in keep],
        J.readable("value_text").alias("value_text"),
        reason.alias("reason"),
        *[F.col(c) for c in ("Sensor_ID", "event_time", *MEASURES)],
    )
    return fields.select(F.inline(F.array(row)))


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def keep_reject_text(classified: DataFrame) -> DataFrame:
    """Drop the body text of valid messages; only quarantine needs it.

    Use before caching classified messages, so the cache holds typed fields
    and the text of rejects only, not every raw body.
    """
    return classified.withColumn("value_text", F.when(F.col("reason").isNotNull(), F.col("value_text")))


def valid_readings(classified: DataFrame) -> DataFrame:
    """Accepted messages, typed for storage: measures as DOUBLE with NaN given as null."""
    return classified.where(F.col("reason").isNull()).select(
        "partition",
        "offset",
        "Sensor_ID",
        "event_time",
        *[nan_to_null(F.col(m)).alias(m) for m in MEASURES],
        "broker_time",
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Rejected messages with their body text and first failing reason."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "value_text", "reason")


def recovered_readings(classified: DataFrame) -> DataFrame:
    """Rejected messages whose only fault is a device time in another ISO form, as valid readings.

    Only messages rejected for their time are parsed again.
    """
    other_form = classified.where(F.col("reason") == "bad_timestamp").select(
        "topic", "partition", "offset", F.col("broker_time").alias("timestamp"), F.encode("value_text", "UTF-8").alias("value"))
    return valid_readings(classify_messages(other_form, parse_iso_time))


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first rejected message it meets."""
    fail = F.raise_error(
        F.concat(
            F.lit("rejected message at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("reason"),
        )
    )
    return classified.withColumn("reason", F.when(F.col("reason").isNull(), F.col("reason")).otherwise(fail.cast("string")))


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """How many rejects carry each reason; only reasons that occur."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("messages"))


def reading_points(valid: DataFrame, measurement: str = DEFAULT_MEASUREMENT) -> DataFrame:
    """Each valid reading as a point: measurement, one sensor tag, its usable fields and a time."""
    fields = F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(m).alias("k"), F.col(m).alias("v")) for m in MEASURES]),
            lambda e: e["v"].isNotNull() & ~F.isnan(e["v"]),
        )
    )
    return valid.select(
        "partition",
        "offset",
        F.lit(measurement).alias("measurement"),
        F.create_map(F.lit("Sensor_ID"), F.col("Sensor_ID").cast("string")).alias("tags"),
        fields.alias("fields"),
        F.col("event_time").alias("time"),
    )


def point_records(valid: DataFrame, measurement: str = DEFAULT_MEASUREMENT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each valid reading as long store records, one per measure holding a number.

    Columns: _measurement, Sensor_ID (decimal text), _time, _field, _value,
    _partition, _offset, _date, _seq, then ``extra`` input columns. ``_seq``
    is the store's write sequence, taken from the broker's append time in
    microseconds, so a later delivery of the same sensor and second wins when
    the store is pivoted.
    """
    long = valid.select(
        F.lit(measurement).alias("_measurement"),
        F.col("Sensor_ID").cast("string").alias("Sensor_ID"),
        F.col("event_time").alias("_time"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.unix_micros("broker_time").alias("_seq"),
        *extra,
        *MEASURES,
    ).unpivot(
        ["_measurement", "Sensor_ID", "_time", "_partition", "_offset", "_seq", *extra], MEASURES, "_field", "_value"
    )
    return long.where(is_number(F.col("_value"))).select(
        "_measurement", "Sensor_ID", "_time", "_field", "_value", "_partition", "_offset",
        F.to_date("_time").alias("_date"), "_seq", *extra,
    )


def latest_readings(valid: DataFrame) -> DataFrame:
    """Valid readings to one wide row per (sensor, second), the latest delivery winning per measure.

    Latest means the largest broker time, then partition, then offset. Only
    keys with at least one usable measure get a row. Replayed copies carry
    the same order and value, so they need no de-duplication first.
    """
    order = F.struct("broker_time", "partition", "offset")
    aggs = [F.max_by(m, F.when(is_number(F.col(m)), order)).alias(m) for m in MEASURES]
    wide = valid.groupBy("Sensor_ID", second_of(F.col("event_time")).alias("_second")).agg(*aggs)
    any_value = _any([F.col(m).isNotNull() for m in MEASURES])
    return wide.where(any_value).select(
        "Sensor_ID",
        format_event_time(F.col("_second")).alias("Timestamp"),
        *[F.col(m).cast("float").alias(m) for m in MEASURES],
    )


def latest_sensor_state(valid: DataFrame) -> DataFrame:
    """Each sensor's last known position and measures, and when it was last seen.

    A measure comes from the message with the latest device time that has it, then the latest
    broker time, partition and offset, so one row can mix messages. Copies change nothing.
    """
    order = ["event_time", "broker_time", "partition", "offset"]
    latest = lambda m: F.max(F.when(is_number(F.col(m)), F.struct(*order, m)))[m].cast("float").alias(m)
    return valid.groupBy("Sensor_ID").agg(F.max("event_time").alias("last_seen"), *[latest(m) for m in MEASURES])


def field_profile(messages: DataFrame) -> DataFrame:
    """The fields that the bodies' objects have at their top level, by type of value, with their messages and times.

    Every message that is a JSON object counts once, valid reading or not. The last of repeated keys counts.
    Bodies are parsed before copies are dropped, on the names and types alone.
    """
    text = messages.select(*MESSAGE_ID, "timestamp", J.body_text(F.col("value")).alias("value_text"))
    entries = F.map_entries("_m")
    named = J.with_members(text, "value_text").where("_m IS NOT NULL").select(*MESSAGE_ID, "timestamp", F.transform(
        entries, lambda e: F.struct(e["key"].alias("field"), J.type_name(J.json_type(e["value"])).alias("type"))).alias("fields"))
    names = F.transform("fields", lambda f: f["field"])
    last = F.filter("fields", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size("fields")), f["field"]))
    once = named.withColumn("fields", last).dropDuplicates(MESSAGE_ID)
    return once.select("timestamp", F.inline("fields")).groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
