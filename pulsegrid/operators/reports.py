"""Reports on the point store and the alert queue for operators of the fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT_TEMPERATURE_LIMIT
from pulsegrid.functions.alerts import above_limit
from pulsegrid.functions.numbers import cast_sensor_tag, is_number
from pulsegrid.functions.timefmt import utc_literal
from pulsegrid.operators.alerts import decode_alert_bodies, temperature_alerts
from pulsegrid.operators.points import MERGE_POINT_STORE_SQL, PIVOT_READINGS_SQL, merge_point_store, pivot_records

# What the reports return at their defaults, over the tables as views of the same names.
HOURLY_STATISTICS_SQL = f"""
SELECT _measurement, Sensor_ID, _field, date_trunc('hour', _time) AS hour, avg(_value) AS mean_value,
       min(_value) AS min_value, max(_value) AS max_value, count(*) AS points
FROM ({MERGE_POINT_STORE_SQL}) WHERE _value IS NOT NULL AND NOT isnan(_value) GROUP BY ALL
"""

TEMPERATURE_INCIDENTS_SQL = f"""
WITH judged AS (
  SELECT *, NOT isnan(Temperature) AND Temperature > CAST(25 AS FLOAT) AS hot FROM ({PIVOT_READINGS_SQL}) WHERE Temperature IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT hot) OVER (PARTITION BY Sensor_ID ORDER BY Timestamp) AS spell FROM judged
)
SELECT Sensor_ID, min(Timestamp) AS started, max(Timestamp) AS ended, count(*) AS readings, max(Temperature) AS Peak_Temperature
FROM numbered WHERE hot GROUP BY Sensor_ID, spell
"""

SENSOR_OUTAGES_SQL = """
WITH signs AS (
  SELECT DISTINCT TRY_CAST(trim(Sensor_ID) AS INTEGER) AS Sensor_ID, _time FROM sensor_points
  WHERE regexp_full_match(trim(Sensor_ID), '[0-9]+') AND _time < TIMESTAMPTZ '2026-05-11 00:00:00+00'
), followed AS (
  SELECT Sensor_ID, _time AS silent_from, lead(_time) OVER (PARTITION BY Sensor_ID ORDER BY _time) AS silent_until
  FROM signs WHERE Sensor_ID IS NOT NULL
)
SELECT * FROM followed
WHERE coalesce(silent_until, TIMESTAMPTZ '2026-05-11 00:00:00+00') - silent_from > INTERVAL 6 HOUR
"""


# Kilometres; the mean radius of the Earth.
EARTH_RADIUS = 6371.0088

SENSOR_TRIPS_SQL = f"""
WITH used AS (
  SELECT Sensor_ID, Timestamp, Speed, radians(CAST(Latitude AS DOUBLE)) AS lat, radians(CAST(Longitude AS DOUBLE)) AS lon
  FROM ({PIVOT_READINGS_SQL})
  WHERE Sensor_ID IS NOT NULL AND Speed IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
), followed AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
         coalesce(lag(Speed) OVER w > 0 AND CAST(Timestamp AS TIMESTAMP) - CAST(lag(Timestamp) OVER w AS TIMESTAMP) <= INTERVAL 6 HOUR, false) AS goes_on
  FROM used WINDOW w AS (PARTITION BY Sensor_ID ORDER BY Timestamp)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY Sensor_ID ORDER BY Timestamp) AS trip FROM followed WHERE Speed > 0
)
SELECT Sensor_ID, min(Timestamp) AS started, max(Timestamp) AS ended, count(*) AS readings,
       sum(CASE WHEN goes_on THEN 2 * {EARTH_RADIUS} * asin(least(1, sqrt(
         sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) ELSE 0 END) AS distance_km
FROM numbered GROUP BY Sensor_ID, trip
"""

SENSOR_TEMPERATURE_BIAS_SQL = f"""
WITH levels AS (
  SELECT floor(CAST(Latitude AS DOUBLE) / 0.25) AS y, floor(CAST(Longitude AS DOUBLE) / 0.25) AS x, Timestamp[1:13] AS hour, Sensor_ID,
         avg(CAST(Temperature AS DOUBLE)) AS level
  FROM ({PIVOT_READINGS_SQL})
  WHERE Sensor_ID IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL AND Temperature IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT a.Sensor_ID, a.level - avg(b.level) AS difference
  FROM levels a JOIN levels b ON a.y = b.y AND a.x = b.x AND a.hour = b.hour AND a.Sensor_ID <> b.Sensor_ID
  GROUP BY a.Sensor_ID, a.level, a.y, a.x, a.hour
)
SELECT Sensor_ID, count(*) AS comparisons, round(avg(difference), 6) AS mean_difference FROM compared GROUP BY Sensor_ID
"""


def hourly_statistics(records: DataFrame) -> DataFrame:
    """Mean, least and largest value and their number, per series, field and UTC hour.

    Of each series, field and time only the latest write counts; where that has no
    value, no older one stands in for it.
    """
    latest = merge_point_store(records).where(is_number(F.col("_value")))
    return latest.groupBy("_measurement", "Sensor_ID", "_field", F.date_trunc("hour", "_time").alias("hour")).agg(
        F.avg("_value").alias("mean_value"), F.min("_value").alias("min_value"), F.max("_value").alias("max_value"),
        F.count(F.lit(1)).alias("points"))


def temperature_incidents(records: DataFrame, limit: float = DEFAULT_TEMPERATURE_LIMIT) -> DataFrame:
    """Each sensor's unbroken runs of readings above ``limit``, one row per run.

    The readings of a run have the same number of cooler readings before them. That number
    is counted within days and summed over them, so no task holds all readings of a sensor.
    """
    wide = pivot_records(records, with_day=True).where("Temperature IS NOT NULL")
    judged = wide.select("Sensor_ID", "day", "Timestamp", "Temperature", above_limit(F.col("Temperature"), limit).alias("hot"))
    cool = F.count(F.when(~F.col("hot"), 1))
    days = judged.groupBy("Sensor_ID", "day").agg(cool.alias("cool"))
    earlier = Window.partitionBy("Sensor_ID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("Sensor_ID").alias("_sensor"), F.col("day").alias("_day"), F.coalesce(F.sum("cool").over(earlier), F.lit(0)).alias("before"))
    in_day = cool.over(Window.partitionBy("Sensor_ID", "day").orderBy("Timestamp"))
    same_day = F.col("Sensor_ID").eqNullSafe(F.col("_sensor")) & (F.col("day") == F.col("_day"))
    return (
        judged.withColumn("in_day", in_day).where("hot").join(days, same_day)
        .groupBy("Sensor_ID", (F.col("before") + F.col("in_day")).alias("spell"))
        .agg(F.min("Timestamp").alias("started"), F.max("Timestamp").alias("ended"), F.count(F.lit(1)).alias("readings"),
             F.max("Temperature").alias("Peak_Temperature"))
        .drop("spell")
    )


def sensor_trips(records: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Each sensor's trips: unbroken runs of readings in motion that follow each other by at most ``max_gap``.

    Only readings with a sensor, a speed and a real position count. ``distance_km`` adds up the great-circle
    distances between successive positions. Trips are numbered within days, and the numbers and last readings of
    whole days are carried over to the next, so no task holds all readings of a sensor.
    """
    row = ["at", "Speed", "Latitude", "Longitude"]
    used = pivot_records(records, with_day=True).where(
        "Sensor_ID IS NOT NULL AND Speed IS NOT NULL AND abs(Latitude) <= 90 AND abs(Longitude) <= 180"
    ).select("Sensor_ID", "day", "Timestamp", F.struct(F.unix_timestamp("Timestamp").alias("at"), *row[1:]).alias("now"))

    by_day = Window.partitionBy("Sensor_ID").orderBy("day")
    days = used.groupBy("Sensor_ID", "day").agg(F.max("now").alias("last"))
    days = days.select("Sensor_ID", "day", F.lag("last").over(by_day).alias("day_before"))
    in_day = Window.partitionBy("Sensor_ID", "day").orderBy("Timestamp")
    followed = used.withColumn("before", F.lag("now").over(in_day)).join(days, ["Sensor_ID", "day"]).withColumn(
        "before", F.coalesce("before", "day_before")).where("now.Speed > 0")
    goes_on = (F.col("before.Speed") > 0) & (F.col("now.at") - F.col("before.at") <= int(max_gap.total_seconds()))
    moving = followed.withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))

    starts = F.count(F.when(~F.col("goes_on"), 1))
    begun = moving.groupBy("Sensor_ID", "day").agg(starts.alias("starts")).select(
        "Sensor_ID", "day", F.coalesce(F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return (
        moving.withColumn("starts", starts.over(in_day)).join(begun, ["Sensor_ID", "day"])
        .groupBy("Sensor_ID", (F.col("earlier") + F.col("starts")).alias("trip"))
        .agg(F.min("Timestamp").alias("started"), F.max("Timestamp").alias("ended"), F.count(F.lit(1)).alias("readings"),
             F.sum(F.when(F.col("goes_on"), _distance_km("before", "now")).otherwise(0.0)).alias("distance_km"))
        .drop("trip")
    )


def _distance_km(a: str, b: str) -> Column:
    """Along a great circle, by the haversine formula."""
    lat, lon = ([F.radians(F.col(f"{p}.{c}").cast("double")) for p in (a, b)] for c in ("Latitude", "Longitude"))
    chord = F.pow(F.sin((lat[1] - lat[0]) / 2), 2) + F.cos(lat[0]) * F.cos(lat[1]) * F.pow(F.sin((lon[1] - lon[0]) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def sensor_temperature_bias(records: DataFrame, degrees: float = 0.25) -> DataFrame:
    """How much warmer each sensor measures than the others of its area and hour, on average.

    An area is a square of ``degrees``. There, each sensor has the mean of its temperatures as level, and is compared
    with the mean level of the others, so that one that reports more often doesn't weigh more.
    """
    square = lambda c: F.floor(F.col(c).cast("double") / degrees).alias(c)
    place = ["Latitude", "Longitude", "hour"]
    levels = pivot_records(records).where("Sensor_ID IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL AND Temperature IS NOT NULL")
    levels = levels.select("Sensor_ID", square("Latitude"), square("Longitude"), F.substring("Timestamp", 1, 13).alias("hour"), "Temperature")
    levels = levels.groupBy("Sensor_ID", *place).agg(F.avg(F.col("Temperature").cast("double")).alias("level"))
    together = levels.groupBy(*place).agg(F.sum("level").alias("sum"), F.count(F.lit(1)).alias("sensors")).where("sensors > 1")
    difference = F.col("level") - (F.col("sum") - F.col("level")) / (F.col("sensors") - 1)
    return levels.join(together, place).groupBy("Sensor_ID").agg(
        F.count(F.lit(1)).alias("comparisons"), F.round(F.avg(difference), 6).alias("mean_difference"))


def sensor_outages(records: DataFrame, as_of: dt.datetime | str, max_gap: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Periods of more than ``max_gap`` without any record of a sensor, up to ``as_of``.

    A silence can't lie inside a slot as long as ``max_gap``, so only the first and last
    record of each slot are compared. ``silent_until`` is null while the sensor is silent.
    """
    gap = int(max_gap.total_seconds() * 1_000_000)
    end = utc_literal(as_of)
    signs = records.where(F.col("_time") < end).select(cast_sensor_tag(F.col("Sensor_ID")).alias("Sensor_ID"), "_time")
    slots = signs.where("Sensor_ID IS NOT NULL").groupBy("Sensor_ID", F.floor(F.unix_micros("_time") / gap).alias("slot")).agg(
        F.min("_time").alias("first"), F.max("_time").alias("last"))
    following = F.lead("first").over(Window.partitionBy("Sensor_ID").orderBy("slot"))
    silences = slots.select("Sensor_ID", F.col("last").alias("silent_from"), following.alias("silent_until"))
    return silences.where(F.unix_micros(F.coalesce("silent_until", end)) - F.unix_micros("silent_from") > gap)


def reconcile_alert_deliveries(wide: DataFrame, deliveries: DataFrame, limit: float = DEFAULT_TEMPERATURE_LIMIT) -> DataFrame:
    """Alerts that the readings call for beside those the queue delivered, per sensor and message.

    Redeliveries don't count, and each delivery tag counts once. ``lost`` is what is missing.
    """
    sent = decode_alert_bodies(deliveries.where(~F.col("redelivered")).dropDuplicates(["delivery_tag"]))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = temperature_alerts(wide, limit).select("sensor_id", "message", one.alias("e"), none.alias("d")).union(
        sent.select("sensor_id", "message", none, one))
    counted = both.groupBy("sensor_id", "message").agg(F.sum("e").alias("expected"), F.sum("d").alias("delivered"))
    return counted.withColumn("lost", F.greatest(F.col("expected") - F.col("delivered"), none))
