"""Encode readings as JSON records and as keyed topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.config import MEASURES
from pulsegrid.functions.numbers import nan_to_null

_EXPLICIT_NULLS = {"ignoreNullFields": "false"}


def reading_json() -> Column:
    """A reading as JSON text with every key present: nulls and NaN as explicit null.

    FLOAT measures are written in their shortest decimal form.
    """
    payload = F.struct(
        F.col("Sensor_ID").cast("int").alias("Sensor_ID"),
        F.col("Timestamp").alias("Timestamp"),
        *[nan_to_null(F.col(m).cast("float")).alias(m) for m in MEASURES],
    )
    return F.to_json(payload, _EXPLICIT_NULLS)


def json_records(wide: DataFrame) -> DataFrame:
    """One JSON record per row, repeats included."""
    return wide.select(reading_json().alias("record"))


def topic_messages(wide: DataFrame) -> DataFrame:
    """Each reading as a topic message keyed by its sensor id, so a sensor stays on one partition."""
    key = F.encode(F.col("Sensor_ID").cast("int").cast("string"), "UTF-8")
    return wide.select(key.alias("key"), F.encode(reading_json(), "UTF-8").alias("value"))
