"""High-temperature alerts: selection, text, queue bodies and decoding of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT_TEMPERATURE_LIMIT
from pulsegrid.functions import jsonwire as J
from pulsegrid.functions.alerts import above_limit, alert_body, alert_message
from pulsegrid.functions.numbers import is_number


def temperature_alerts(
    wide: DataFrame, limit: float = DEFAULT_TEMPERATURE_LIMIT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One alert per row strictly above ``limit``; repeated rows give repeated alerts.

    Columns: ``sensor_id``, any ``keep`` columns, ``message``.
    """
    hot = wide.where(above_limit(F.col("Temperature"), limit))
    return hot.select(
        F.col("Sensor_ID").cast("int").alias("sensor_id"),
        *keep,
        alert_message(F.col("Temperature"), F.col("Sensor_ID")).alias("message"),
    )


def format_alert_messages(wide: DataFrame) -> DataFrame:
    """The alert text for every row that has a Temperature, whatever its value."""
    return wide.where(is_number(F.col("Temperature"))).select(
        F.col("Sensor_ID").cast("int").alias("sensor_id"),
        alert_message(F.col("Temperature"), F.col("Sensor_ID")).alias("message"),
    )


def encode_alert_bodies(alerts: DataFrame) -> DataFrame:
    """Each alert as the queue's UTF-8 JSON body."""
    return alerts.select(alert_body(F.col("sensor_id"), F.col("message")).alias("body"))


def decode_alert_bodies(deliveries: DataFrame, keep: tuple[str, ...] = ("delivery_tag",)) -> DataFrame:
    """Decode delivery bodies: text, and sensor id and message where the body is a JSON object.

    ``sensor_id`` must be an integer number or a string of digits within INT
    range, ``message`` a string; anything else is null. Plain text and broken
    JSON leave both null. An escaped and a raw degree sign decode alike.
    """
    texts = deliveries.select(*keep, J.body_text(F.col("body")).alias("body_text"))
    parsed = J.with_object(texts, "body_text", ["sensor_id", "message"])
    obj = F.col("_j").isNotNull()
    return parsed.select(
        *keep,
        J.readable("body_text").alias("body_text"),
        F.when(obj, J.as_int_id(F.col("_j.sensor_id"))).alias("sensor_id"),
        F.when(obj, J.as_string(F.col("_j.message"))).alias("message"),
    )
