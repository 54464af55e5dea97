"""Data-quality jobs over the readings topic: the quarantine table of rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT_MEASUREMENT
from pulsegrid.operators.messages import (
    classify_messages,
    fail_on_reject,
    point_records,
    recovered_readings,
    rejected_messages,
)
from pulsegrid.schemas import INGESTED_RECORD
from pulsegrid.session import shared_dir, use_utc
from pulsegrid.sinks.files import append_partitioned


def quarantine_messages(spark: SparkSession, messages: DataFrame, quarantine_path: str, strict: bool = False) -> DataFrame:
    """Write each distinct rejected message with its first failing reason to a quarantine table.

    In strict mode the job fails on the first rejected message instead and
    writes nothing. A run replaces what an earlier one wrote to the same path.
    Returns the quarantine table as written.
    """
    use_utc(spark)
    classified = classify_messages(messages)
    if strict:
        classified = fail_on_reject(classified)
    rejects = rejected_messages(classified).dropDuplicates(["partition", "offset"])
    rejects.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(rejects.schema).parquet(quarantine_path).select("partition", "offset", "value_text", "reason")


def recover_rejected_readings(
    spark: SparkSession,
    messages: DataFrame,
    store_path: str,
    quarantine_path: str,
    measurement: str = DEFAULT_MEASUREMENT,
) -> DataFrame:
    """Add readings whose only fault is a device time in another ISO form to the point store; return them.

    The store is one that ingest keeps, or a new one. A message that it already holds is not
    added again. The other rejects replace the quarantine table.
    """
    use_utc(spark)
    shared_dir(spark)  # checkpoint() needs the cluster's shared folder
    message = ["partition", "offset"]
    classified = classify_messages(messages)
    recovered = recovered_readings(classified).dropDuplicates(message).checkpoint()

    def add(readings: DataFrame) -> None:
        records = point_records(readings, measurement).withColumn("_batch", F.lit(-1).cast("long"))  # of no stream's batch
        append_partitioned(records, store_path, ["_date", "_batch"])

    add(recovered.limit(0))  # creates a store that doesn't exist yet
    stored = spark.read.schema(INGESTED_RECORD).parquet(store_path)
    # Few messages are recovered, so the store is narrowed to them before anything is shuffled.
    known = stored.select(F.col("_partition").alias("partition"), F.col("_offset").alias("offset")).join(
        recovered, message, "left_semi").distinct().checkpoint()
    add(recovered.join(known, message, "left_anti"))

    others = rejected_messages(classified).dropDuplicates(message).join(recovered, message, "left_anti")
    others.write.mode("overwrite").parquet(quarantine_path)
    return recovered
