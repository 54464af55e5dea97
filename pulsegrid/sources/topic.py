"""The readings topic, live from Kafka or from a captured Parquet copy.

A capture has the Kafka source's columns (key, value, topic, partition,
offset, timestamp, timestampType), so every operator runs unchanged on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schemas import TOPIC_MESSAGE
from pulsegrid.sources.tables import stream_table

DEFAULT_TOPIC = "gps_stream"


def read_topic_capture(spark: SparkSession, path: str) -> DataFrame:
    """A captured topic as a batch DataFrame."""
    return spark.read.schema(TOPIC_MESSAGE).parquet(path)


def stream_topic_capture(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of captured topic files as a stream; each new file is new input."""
    return stream_table(spark, folder, TOPIC_MESSAGE, file_glob, max_files_per_trigger)


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The live topic through Spark's Kafka source (needs the Kafka connector on the classpath).

    ``min_partitions`` splits large offset ranges over more tasks without a
    shuffle, so JSON decoding uses every core even for a topic with few
    partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*TOPIC_MESSAGE.fieldNames())
