"""Operators on the point store: long records of (measurement, tag, time, field, value).

The store's overwrite rule is last write wins: for one series, field and time
the record with the largest ``_seq`` holds. The wide pivot resolves it per
field while grouping, in a single shuffle on (sensor, second).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT_LOOKBACK_HOURS, MEASURES
from pulsegrid.functions.numbers import cast_sensor_tag, is_number
from pulsegrid.functions.timefmt import (
    format_event_time,
    micros_within_second,
    second_of,
    to_utc_datetime,
    utc_literal,
)

_TWO_POW_64 = Decimal(2**64)

PIVOT_READINGS_SQL = """
WITH keyed AS (
  SELECT CASE WHEN regexp_full_match(trim(Sensor_ID), '[0-9]+')
              THEN TRY_CAST(trim(Sensor_ID) AS INTEGER) END AS Sensor_ID,
         date_trunc('second', _time) AS sec, _time, _seq, _field, _value
  FROM sensor_points
)
SELECT Sensor_ID, strftime(sec, '%Y-%m-%d %H:%M:%S') AS Timestamp,
  CAST(arg_max(_value, (_time, _seq)) FILTER (WHERE _field = 'Latitude' AND _value IS NOT NULL AND NOT isnan(_value)) AS FLOAT) AS Latitude,
  CAST(arg_max(_value, (_time, _seq)) FILTER (WHERE _field = 'Longitude' AND _value IS NOT NULL AND NOT isnan(_value)) AS FLOAT) AS Longitude,
  CAST(arg_max(_value, (_time, _seq)) FILTER (WHERE _field = 'Temperature' AND _value IS NOT NULL AND NOT isnan(_value)) AS FLOAT) AS Temperature,
  CAST(arg_max(_value, (_time, _seq)) FILTER (WHERE _field = 'Humidity' AND _value IS NOT NULL AND NOT isnan(_value)) AS FLOAT) AS Humidity,
  CAST(arg_max(_value, (_time, _seq)) FILTER (WHERE _field = 'Speed' AND _value IS NOT NULL AND NOT isnan(_value)) AS FLOAT) AS Speed
FROM keyed
GROUP BY Sensor_ID, sec
"""

MERGE_POINT_STORE_SQL = """
SELECT _measurement, Sensor_ID, _time, _field, _value, _seq, _date
FROM (SELECT DISTINCT * FROM sensor_points)
QUALIFY row_number() OVER (PARTITION BY _measurement, Sensor_ID, _time, _field ORDER BY _seq DESC) = 1
"""

FORMAT_EVENT_TIME_SQL = """
SELECT DISTINCT _time, strftime(_time, '%Y-%m-%d %H:%M:%S') AS Timestamp FROM sensor_points
"""


def write_order(time: Column, seq: Column) -> Column:
    """Order of writes within one second: later time first, then larger sequence.

    Packed into one DECIMAL(38,0) (microseconds past the second times 2^64,
    plus the sequence) so ``max_by`` keeps a fixed-width buffer and the
    aggregate stays a hash aggregate.
    """
    shift = F.lit(_TWO_POW_64).cast("decimal(38,0)")
    return micros_within_second(time).cast("decimal(38,0)") * shift + seq.cast("decimal(38,0)")


def delivery_order(broker_micros: Column, partition: Column, offset: Column) -> Column:
    """Order of deliveries: broker time, then partition, then offset, packed into one DECIMAL(38,0).

    51 bits hold the microseconds until the year 2041, 15 the partition and 60 the offset.
    """
    wide = lambda c, bits: c.cast("decimal(38,0)") * F.lit(Decimal(2**bits)).cast("decimal(38,0)")
    return (wide(broker_micros, 75) + wide(partition, 60) + offset.cast("decimal(38,0)")).cast("decimal(38,0)")


def told_apart(order: Column, records: DataFrame) -> Column:
    """``order`` of at most 84 bits, with equal values of ingested records told apart by partition and offset.

    The sequence of an ingested record is its broker time, which two messages can share. The
    low 12 bits of the partition and 30 of the offset decide then.
    """
    if "_offset" not in records.columns:
        return order
    wide = lambda n: F.lit(Decimal(n)).cast("decimal(38,0)")
    low = lambda name, bits: F.coalesce(F.pmod(name, F.lit(2**bits)), F.lit(0)).cast("decimal(38,0)")
    return (order.cast("decimal(38,0)") * wide(2**42) + low("_partition", 12) * wide(2**30) + low("_offset", 30)).cast("decimal(38,0)")


def time_range_bounds(
    as_of: dt.datetime | str, lookback_hours: float = DEFAULT_LOOKBACK_HOURS
) -> tuple[dt.datetime, dt.datetime]:
    end = to_utc_datetime(as_of)
    return end - dt.timedelta(hours=lookback_hours), end


def filter_time_range(
    records: DataFrame, as_of: dt.datetime | str, lookback_hours: float = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Records with ``as_of - lookback <= _time < as_of``, every measurement and field.

    The matching ``_date`` bounds let a store partitioned by ``_date`` read only
    the partitions the range touches; both bounds also reach the Parquet scan
    as pushed filters.
    """
    start, end = time_range_bounds(as_of, lookback_hours)
    first_day = start.date()
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return records.where(
        (F.col("_date") >= F.lit(first_day))
        & (F.col("_date") <= F.lit(last_day))
        & (F.col("_time") >= utc_literal(start))
        & (F.col("_time") < utc_literal(end))
    )


def pivot_records(records: DataFrame, with_day: bool = False) -> DataFrame:
    """Long records to one wide row per (sensor, second), last write winning per field.

    The sensor is the trimmed tag read as INT (null for a null, empty or
    non-integer tag; null is a valid key). Each measure takes, among the
    key's records of exactly that field with a usable value, the one with the
    latest time and then the largest ``_seq``, narrowed to FLOAT. Keys whose
    records carry no usable value still get a row of nulls; other fields are
    dropped. With ``with_day`` a leading ``day`` column holds the UTC date.
    """
    keyed = records.select(
        cast_sensor_tag(F.col("Sensor_ID")).alias("Sensor_ID"),
        second_of(F.col("_time")).alias("_second"),
        F.col("_field"),
        F.col("_value"),
        told_apart(write_order(F.col("_time"), F.col("_seq")), records).alias("_order"),
    )
    usable = is_number(F.col("_value"))
    aggs = [
        F.max_by("_value", F.when((F.col("_field") == F.lit(m)) & usable, F.col("_order"))).alias(m)
        for m in MEASURES
    ]
    wide = keyed.groupBy("Sensor_ID", "_second").agg(*aggs)
    day = [F.to_date("_second").alias("day")] if with_day else []
    return wide.select(
        *day,
        "Sensor_ID",
        format_event_time(F.col("_second")).alias("Timestamp"),
        *[F.col(m).cast("float").alias(m) for m in MEASURES],
    )


def merge_point_store(records: DataFrame) -> DataFrame:
    """Keep, per (measurement, tag, time, field), only the record with the largest ``_seq``.

    Null is a key value of its own and text is compared exactly. The winning
    record's value is kept even when null or NaN. Exact copies collapse.
    """
    keys = ["_measurement", "Sensor_ID", "_time", "_field"]
    order = told_apart(F.col("_seq"), records)
    merged = records.groupBy(*keys).agg(
        F.max_by("_value", order).alias("_value"),
        F.max("_seq").alias("_seq"),
        F.max_by("_date", order).alias("_date"),
    )
    return merged.select(*keys, "_value", "_seq", "_date")


def latest_writes(records: DataFrame) -> DataFrame:
    """Ingested records with one value per series, field and time: that of the latest delivery.

    Columns are those of the records. Copies of a record collapse.
    """
    keys = ["_time", "Sensor_ID", "_field", "_measurement"]
    latest = F.max(F.struct("_seq", "_partition", "_offset", "_value", "_date")).alias("_latest")
    return records.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*records.columns)


def cast_sensor_ids(records: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct tag with its INT sensor id.

    Lenient mode gives null for a tag that is not an integer; strict mode
    fails the job on such a tag. Null, empty and blank tags give null in both.
    """
    tags = records.select("Sensor_ID").distinct()
    sensor = cast_sensor_tag(F.col("Sensor_ID"))
    if strict:
        blank = F.col("Sensor_ID").isNull() | (F.regexp_replace("Sensor_ID", r"[\s\p{Z}]", "") == "")
        sensor = F.when(sensor.isNotNull() | blank, sensor).otherwise(
            F.raise_error(F.concat(F.lit("sensor tag is not an integer: "), F.col("Sensor_ID"))).cast("int")
        )
    return tags.select("Sensor_ID", sensor.alias("sensor_id"))


def format_event_times(records: DataFrame) -> DataFrame:
    """Each distinct point time with its published second text."""
    return records.select("_time").distinct().select("_time", format_event_time(F.col("_time")).alias("Timestamp"))
