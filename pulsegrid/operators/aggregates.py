"""Aggregates of the published readings.

All of them use hash aggregation with a map-side partial step, so a sensor or
location that holds a large share of the rows is combined inside each task
before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.config import NO_ALERTS_MESSAGE
from pulsegrid.functions.numbers import nan_to_null

AVG_TEMPERATURE_BY_LOCATION_SQL = """
SELECT Latitude, Longitude,
       avg(CASE WHEN NOT isnan(Temperature) THEN CAST(Temperature AS DOUBLE) END) AS Avg_Temperature
FROM wide_readings
GROUP BY Latitude, Longitude
"""

MAX_SPEED_BY_SENSOR_SQL = """
SELECT Sensor_ID, CAST(max(CASE WHEN NOT isnan(Speed) THEN Speed END) AS FLOAT) AS Max_Speed
FROM wide_readings
GROUP BY Sensor_ID
"""

ALERT_SUMMARY_SQL = """
SELECT count(*) AS alert_count,
       CASE WHEN count(*) = 0 THEN 'No high temperature alerts' END AS message
FROM wide_readings
WHERE Temperature IS NOT NULL AND NOT isnan(Temperature) AND Temperature > CAST(25 AS FLOAT)
"""


def avg_temperature_by_location(wide: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean Temperature (DOUBLE) per exact (Latitude, Longitude) FLOAT pair.

    Null is a group of its own; null and NaN temperatures are skipped; a group
    with none is null. ``by`` adds leading keys, such as a day.
    """
    temperature = nan_to_null(F.col("Temperature")).cast("double")
    return wide.groupBy(*by, "Latitude", "Longitude").agg(F.avg(temperature).alias("Avg_Temperature"))


def max_speed_by_sensor(wide: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Highest Speed per Sensor_ID (null sensor included), skipping null and NaN.

    ``by`` adds leading keys, such as a day.
    """
    speed = nan_to_null(F.col("Speed"))
    return wide.groupBy(*by, "Sensor_ID").agg(F.max(speed).cast("float").alias("Max_Speed"))


def approx_location_count(wide: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct coordinate pairs and the exact row count.

    HyperLogLog++ sketches merge across tasks, so the estimate costs one pass
    and a single small shuffle however large the table is.
    """
    both = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    pair = F.when(both, F.struct("Latitude", "Longitude"))
    return wide.agg(
        F.approx_count_distinct(pair, rsd=relative_error).cast("long").alias("locations"),
        F.count(F.lit(1)).cast("long").alias("exact_rows"),
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Exactly one row: how many alerts there are, and the no-alert text when there are none."""
    n = F.count(F.lit(1)).cast("long")
    return alerts.agg(n.alias("alert_count")).select(
        "alert_count",
        F.when(F.col("alert_count") == 0, F.lit(NO_ALERTS_MESSAGE)).alias("message"),
    )
