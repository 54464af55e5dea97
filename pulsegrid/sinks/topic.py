"""Publishing readings to the topic, through Kafka or as a captured Parquet copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulsegrid.sources.topic import DEFAULT_TOPIC


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Send ``key``/``value`` messages to Kafka (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_capture(messages: DataFrame, path: str) -> None:
    """Append ``key``/``value`` messages to a Parquet capture of the topic."""
    messages.select("key", "value").write.mode("append").parquet(path)
