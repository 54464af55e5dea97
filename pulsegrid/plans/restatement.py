"""Correct daily tables that were published before all readings of their day had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import MEASURES
from pulsegrid.operators.messages import classify_messages, latest_readings, valid_readings
from pulsegrid.plans.daily import publish_days, readings_of_days
from pulsegrid.session import use_utc


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.select(F.to_date("Timestamp").alias("day"), "*")


def _valid(messages: DataFrame) -> DataFrame:
    """Valid readings of raw messages; those that are decoded already are taken as they are."""
    return valid_readings(classify_messages(messages)) if "value" in messages.columns else messages


def publish_in_time(spark: SparkSession, messages: DataFrame, tables_dir: str) -> None:
    """Publish the three tables of every UTC day from the messages that the topic held when the day ended.

    ``messages`` are those of the topic, or what :func:`pulsegrid.operators.messages.valid_readings` made of them.
    """
    use_utc(spark)
    in_time = F.col("broker_time") < F.date_add(F.to_date("event_time"), 1).cast("timestamp")
    publish_days(spark, _with_day(latest_readings(_valid(messages).where(in_time))), tables_dir)


def restate_late_days(spark: SparkSession, messages: DataFrame, tables_dir: str, changes_path: str) -> DataFrame:
    """Publish every day again whose readings table no longer says what the topic holds, and return what changed.

    ``messages`` are as for :func:`publish_in_time`. ``tables_dir`` holds daily tables as
    :func:`pulsegrid.plans.daily.publish_days` writes them; other days stay as they are. One row per reading that is ``added`` or ``changed``, with its new measures. The corrected readings of all days are
    written to ``changes_path`` first, so a run that stops half-way can be repeated.
    """
    use_utc(spark)
    key = ["day", "Sensor_ID", "Timestamp"]
    corrected = _with_day(latest_readings(_valid(messages)))
    published = readings_of_days(spark, tables_dir).select(*key, F.struct(*MEASURES).alias("published"))
    same = F.struct(*MEASURES).eqNullSafe(F.col("published"))
    change = F.when(F.col("published").isNull(), "added").when(~same, "changed")
    corrected.join(published, key, "left").withColumn("change", change).drop("published").write.mode("overwrite").parquet(changes_path)

    written = spark.read.schema(f"day DATE, Sensor_ID INT, Timestamp STRING, {', '.join(f'{m} FLOAT' for m in MEASURES)}, change STRING").parquet(changes_path)
    changes = written.where("change IS NOT NULL").select(*key, "change", *MEASURES)
    days = [r["day"] for r in changes.select("day").distinct().collect()]
    if days:
        publish_days(spark, written.where(F.col("day").isin(days)).drop("change"), tables_dir, days)
    return changes
