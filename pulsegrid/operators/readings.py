"""Operators on the published wide readings table (one row per sensor and second)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import (
    DEFAULT_ANY_SPEED_LIMIT,
    DEFAULT_ANY_TEMPERATURE_LIMIT,
    DEFAULT_TEMPERATURE_LIMIT,
    MEASURE_DECIMALS,
    MEASURES,
    WIDE_COLUMNS,
)
from pulsegrid.functions.alerts import above_limit
from pulsegrid.functions.numbers import is_number, round_half_even
from pulsegrid.schemas import WIDE_READING


def conform_wide(df: DataFrame) -> DataFrame:
    """Fix the published column order and types; a missing column becomes typed nulls."""
    present = set(df.columns)
    cols = []
    for field in WIDE_READING.fields:
        src = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def filter_high_temperature(wide: DataFrame, limit: float = DEFAULT_TEMPERATURE_LIMIT) -> DataFrame:
    """Rows whose Temperature is strictly above ``limit`` (as FLOAT); repeats stay."""
    return wide.where(above_limit(F.col("Temperature"), limit))


def filter_any_threshold(
    wide: DataFrame,
    temperature_limit: float = DEFAULT_ANY_TEMPERATURE_LIMIT,
    speed_limit: float = DEFAULT_ANY_SPEED_LIMIT,
) -> DataFrame:
    """Rows with Temperature above its limit or Speed above its limit, both strict."""
    return wide.where(
        above_limit(F.col("Temperature"), temperature_limit) | above_limit(F.col("Speed"), speed_limit)
    )


def unpivot_fields(wide: DataFrame) -> DataFrame:
    """One long record per row and measure that holds a number (0.0 included)."""
    long = wide.unpivot(["Sensor_ID", "Timestamp"], MEASURES, "_field", "_value")
    return long.where(is_number(F.col("_value")))


def preview_readings(wide: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1.

    Sorted by every column ascending, nulls first; NaN sorts after all numbers.
    Runs as a distributed top-k: each partition keeps its best ``n`` rows.
    """
    order = [F.col(c).asc_nulls_first() for c in WIDE_COLUMNS]
    top = wide.select(*WIDE_COLUMNS).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *WIDE_COLUMNS)


def round_measures(wide: DataFrame) -> DataFrame:
    """Round coordinates to 6 decimals and other measures to 1, halves to even, as DOUBLE."""
    rounded = [round_half_even(F.col(c), MEASURE_DECIMALS[c]).alias(c) for c in MEASURES]
    return wide.select("Sensor_ID", "Timestamp", *rounded)
