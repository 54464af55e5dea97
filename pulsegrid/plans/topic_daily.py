"""From raw topic messages to the published tables of a trailing window, in batch.

Valid readings are stored as long point records carrying their delivery
order (broker time, partition, offset); rejects go to quarantine with their
reason; the window's records are then pivoted, latest delivery winning per
measure, and published as three headed CSV folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from pulsegrid.config import DEFAULT_LOOKBACK_HOURS, DEFAULT_MEASUREMENT, MEASURES
from pulsegrid.functions.numbers import is_number
from pulsegrid.functions.timefmt import format_event_time, second_of
from pulsegrid.operators.messages import (
    classify_messages,
    keep_reject_text,
    point_records,
    rejected_messages,
    valid_readings,
)
from pulsegrid.operators.points import delivery_order, filter_time_range
from pulsegrid.plans.daily import PublishedTables, publish_tables
from pulsegrid.schemas import INGESTED_RECORD
from pulsegrid.session import use_utc
from pulsegrid.sinks.files import overwrite_partitions

DELIVERY_ORDER = "_broker_time"


def store_messages(
    messages: DataFrame,
    store_path: str,
    quarantine_path: str,
    batch: int,
    measurement: str = DEFAULT_MEASUREMENT,
) -> None:
    """Add valid readings to the store (by ``_date``) and rejects to quarantine.

    Copies of one message (same topic, partition and offset) are written once.
    ``batch`` numbers the run, as a stream numbers its own: running it again replaces
    what it wrote before, and a new number adds to the store.
    The decoded messages are kept (memory, then local disk) between the two
    writes so each body is parsed once; a lost block is decoded again from
    its source split.
    """
    classified = keep_reject_text(classify_messages(messages)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = point_records(
            valid_readings(classified).withColumn(DELIVERY_ORDER, F.col("broker_time")),
            measurement,
            extra=(DELIVERY_ORDER,),
        ).dropDuplicates(["_partition", "_offset", "_field"])
        tag = F.lit(batch).cast("long").alias("_batch")
        overwrite_partitions(records.select("*", tag), store_path, ["_date", "_batch"])
        rejects = rejected_messages(classified).dropDuplicates(["partition", "offset"])
        overwrite_partitions(rejects.select("*", tag), quarantine_path, ["_batch"])
    finally:
        classified.unpersist()


def latest_from_records(records: DataFrame) -> DataFrame:
    """Stored delivery records to one wide row per (sensor, second), latest delivery winning per measure."""
    order = delivery_order(F.unix_micros(DELIVERY_ORDER), F.col("_partition"), F.col("_offset"))
    aggs = [
        F.max_by("_value", F.when((F.col("_field") == F.lit(m)) & is_number(F.col("_value")), order)).alias(m)
        for m in MEASURES
    ]
    keyed = records.select(
        F.col("Sensor_ID").cast("int").alias("Sensor_ID"),
        second_of(F.col("_time")).alias("_second"),
        "_field", "_value", DELIVERY_ORDER, "_partition", "_offset",
    )
    wide = keyed.groupBy("Sensor_ID", "_second").agg(*aggs)
    return wide.select(
        "Sensor_ID",
        format_event_time(F.col("_second")).alias("Timestamp"),
        *[F.col(m).cast("float").alias(m) for m in MEASURES],
    )


def topic_to_daily_tables(
    spark: SparkSession,
    messages: DataFrame,
    store_path: str,
    quarantine_path: str,
    publish_dir: str,
    as_of: dt.datetime | str,
    batch: int,
    lookback_hours: float = DEFAULT_LOOKBACK_HOURS,
    measurement: str = DEFAULT_MEASUREMENT,
) -> PublishedTables:
    """Ingest ``messages`` into the store and quarantine as run ``batch``, then publish the window before ``as_of``."""
    use_utc(spark)
    store_messages(messages, store_path, quarantine_path, batch, measurement)
    schema = StructType([*INGESTED_RECORD.fields, StructField(DELIVERY_ORDER, TimestampType())])
    stored = spark.read.schema(schema).parquet(store_path)
    window = filter_time_range(stored.where(F.col("_measurement") == F.lit(measurement)), as_of, lookback_hours)
    return publish_tables(spark, latest_from_records(window), publish_dir)
