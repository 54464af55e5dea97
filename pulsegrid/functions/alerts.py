"""Alert predicates and alert text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.config import ALERT_MIDDLE, ALERT_PREFIX, ALERT_UNKNOWN_SENSOR
from pulsegrid.functions.numbers import float_text


def above_limit(c: Column, limit: float) -> Column:
    """Strictly above ``limit`` compared in the column's FLOAT type; null and NaN never pass.

    The limit is narrowed to FLOAT too, so a 25.1 reading does not pass a 25.1 limit.
    Plain comparisons, which Spark pushes into the scan; null for a null value.
    """
    return c.isNotNull() & ~F.isnan(c) & (c.cast("float") > F.lit(limit).cast("float"))


def alert_message(temperature: Column, sensor_id: Column) -> Column:
    """``High temperature detected: 28.7°C at Sensor 4``; ``unknown`` for a null sensor."""
    sensor_text = F.coalesce(sensor_id.cast("string"), F.lit(ALERT_UNKNOWN_SENSOR))
    return F.concat(F.lit(ALERT_PREFIX), float_text(temperature.cast("float")), F.lit(ALERT_MIDDLE), sensor_text)


def alert_body(sensor_id: Column, message: Column) -> Column:
    """The queue body: UTF-8 JSON ``{"sensor_id": ..., "message": ...}`` with explicit nulls."""
    payload = F.struct(sensor_id.cast("int").alias("sensor_id"), message.alias("message"))
    return F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8")
