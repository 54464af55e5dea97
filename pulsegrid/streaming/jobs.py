"""Streaming jobs over the readings topic and the alert queue.

A message counts once, however late it or a replayed copy of it comes.
:func:`drop_repeats` remembers the numbers it has seen as ranges, so its state
grows with the gaps between them and hardly with the messages. Aggregates
whose result a repeat cannot change (maximum, latest delivery) do without it.

Live tables that can grow with the readings are logs: each micro-batch appends
what it adds up to under its batch id, a retried batch replaces its own part,
and readers combine the parts. Nothing rewrites or deletes what is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsegrid.config import DEFAULT_MEASUREMENT, DEFAULT_TEMPERATURE_LIMIT, MEASURES
from pulsegrid.functions.alerts import above_limit, alert_body, alert_message
from pulsegrid.operators.aggregates import max_speed_by_sensor
from pulsegrid.operators.alerts import decode_alert_bodies
from pulsegrid.operators.messages import (
    classify_messages,
    keep_reject_text,
    latest_sensor_state,
    point_records,
    reject_reason_counts,
    rejected_messages,
    valid_readings,
)
from pulsegrid.sinks.files import overwrite_partitions

Trigger = dict


# Numbers that share one state entry.
_SPAN = 1 << 14


def spread(stream: DataFrame, spread_to: int | None) -> DataFrame:
    """Round-robin a stream over ``spread_to`` partitions before decoding, when given.

    For jobs without :func:`drop_repeats`, which shuffles anyway, on sources with fewer
    splits than cores; a Kafka source should use its ``minPartitions`` option instead.
    """
    return stream.repartition(spread_to) if spread_to else stream


def drop_repeats(stream: DataFrame, number: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first copy of each row, told by its ``number`` (not null) within the columns ``within``.

    Exact without a watermark. The state holds ranges of seen numbers, by blocks of
    numbers; consecutive ones are a single range.
    """
    def unseen(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for frame in frames:
            frame = frame.drop_duplicates(number)
            values = frame[number].to_numpy(np.int64)
            at = np.searchsorted(first, values, "right") - 1
            new = (at < 0) | (values > last[at]) if len(first) else np.ones(len(values), bool)
            seen = np.unique(np.concatenate([*(np.arange(a, b + 1) for a, b in zip(first, last)), values[new]]).astype(np.int64))
            breaks = np.flatnonzero(np.diff(seen) > 1)
            first, last = seen[np.r_[0, breaks + 1]], seen[np.r_[breaks, len(seen) - 1]]
            yield frame.loc[new, columns]
        state.update((first.tolist(), last.tolist()))

    columns = stream.columns
    blocks = stream.withColumn("_block", F.floor(F.col(number) / _SPAN))
    return blocks.groupBy(*within, "_block").applyInPandasWithState(
        unseen, stream.schema, "first array<bigint>, last array<bigint>", "append", GroupStateTimeout.NoTimeout)


# Stands for null in whole numbers on their way through pandas, which has no whole numbers beside nulls.
_NONE = -(2**63)


def distinct_readings(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each message of the topic once, with the given columns of :func:`classify_messages`.

    Spark decodes the messages first: Python, which tells copies apart, gets these columns
    instead of the bodies, and the text of rejects only. A NaN comes back as null.
    """
    typed = keep_reject_text(classify_messages(messages)).select("topic", "partition", "offset", *columns)
    times = [c for c, kind in typed.dtypes if kind == "timestamp"]
    ids = [c for c in columns if c == "Sensor_ID"]
    whole = {c: F.unix_micros(c) for c in times} | {c: F.col(c).cast("bigint") for c in ids}
    once = drop_repeats(
        typed.withColumns({c: F.coalesce(x, F.lit(_NONE)) for c, x in whole.items()}), "offset", ("topic", "partition"))
    known = {c: F.nullif(F.col(c), F.lit(_NONE)) for c in whole}
    return once.withColumns({c: F.timestamp_micros(known[c]) for c in times} | {c: known[c].cast("int") for c in ids})


def _append(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def _result_table(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    """Keep ``path`` equal to the aggregation's whole current result (complete mode)."""

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def start_ingest(
    messages: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger: Trigger,
    measurement: str = DEFAULT_MEASUREMENT,
) -> list[StreamingQuery]:
    """Move readings from the topic into the point store, quarantining bad messages.

    One streaming query reads, decodes and de-duplicates the messages.
    Every micro-batch keeps its decoded rows while it writes long records to
    the store (partitioned by ``_date``) and rejects with their reason to
    quarantine, both under a ``_batch`` sub-partition replaced by dynamic
    overwrite: a batch re-run after a failure replaces its own output, so
    nothing is lost or written twice.
    """
    unique = distinct_readings(messages, ["broker_time", "value_text", "reason", "Sensor_ID", "event_time", *MEASURES])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = batch.persist()
        try:
            tag = F.lit(batch_id).cast("long").alias("_batch")
            records = point_records(valid_readings(classified), measurement).select("*", tag)
            overwrite_partitions(records, store_path, ["_date", "_batch"])
            overwrite_partitions(rejected_messages(classified).select("*", tag), quarantine_path, ["_batch"])
        finally:
            classified.unpersist()

    query = (
        unique.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("ingest")
        .trigger(**trigger)
        .start()
    )
    return [query]


def start_temperature_alerts(
    messages: DataFrame,
    outbox_path: str,
    checkpoint_dir: str,
    trigger: Trigger,
    limit: float = DEFAULT_TEMPERATURE_LIMIT,
) -> StreamingQuery:
    """Append an alert for each valid incoming reading above ``limit`` to the outbox.

    A resent reading (new offset) alerts again; a restart adds no alert twice.
    """
    readings = distinct_readings(messages, ["reason", "Sensor_ID", "event_time", "Temperature"])
    temperature = F.col("Temperature").cast("float")
    alerts = readings.where(F.col("reason").isNull() & above_limit(temperature, limit)).select(
        "partition",
        "offset",
        F.col("Sensor_ID").alias("sensor_id"),
        F.col("event_time").alias("_time"),
        alert_message(temperature, F.col("Sensor_ID")).alias("message"),
    )
    alerts = alerts.withColumn("body", alert_body(F.col("sensor_id"), F.col("message")))
    return _append(alerts, outbox_path, checkpoint_dir, trigger, "stream_alerts")


def start_alert_feed(
    deliveries: DataFrame,
    history_path: str,
    checkpoint_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Decode alert-queue deliveries into an append-only history, each delivery tag once."""
    unique = drop_repeats(deliveries, "delivery_tag")
    decoded = decode_alert_bodies(unique, keep=("delivery_tag", "received_at", "redelivered"))
    return _append(decoded, history_path, checkpoint_dir, trigger, "alert_feed")


def _narrowed(valid: DataFrame) -> DataFrame:
    return valid.select(
        "Sensor_ID", *[F.col(m).cast("float").alias(m) for m in MEASURES]
    )


_LATEST_PREFIX = "_latest_"
_LATEST_LOG = "Sensor_ID INT, Timestamp STRING, " + ", ".join(
    f"{_LATEST_PREFIX}{m} STRUCT<broker_time: TIMESTAMP, partition: INT, offset: BIGINT, value: DOUBLE>" for m in MEASURES)


def _latest_per_key(valid: DataFrame) -> DataFrame:
    """Per (sensor, second): for each measure the latest delivery's order and value, as one struct."""
    order = ["broker_time", "partition", "offset"]
    latest = [
        F.max(F.when(F.col(m).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(m).alias("value"))))
        .alias(_LATEST_PREFIX + m)
        for m in MEASURES
    ]
    keyed = valid.withColumn("Timestamp", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"))
    grouped = keyed.groupBy("Sensor_ID", "Timestamp").agg(*latest)
    has_value = F.col(_LATEST_PREFIX + MEASURES[0]).isNotNull()
    for m in MEASURES[1:]:
        has_value = has_value | F.col(_LATEST_PREFIX + m).isNotNull()
    return grouped.where(has_value)


def _merge_latest(rows: DataFrame) -> DataFrame:
    """Combine per-key latest structs; the largest (latest) order wins per measure."""
    merged = rows.groupBy("Sensor_ID", "Timestamp").agg(
        *[F.max(_LATEST_PREFIX + m).alias(_LATEST_PREFIX + m) for m in MEASURES]
    )
    return merged


def read_live_wide(spark: SparkSession, log_path: str) -> DataFrame:
    """The live wide readings table, combined from the log of :func:`start_wide_log`."""
    return _merge_latest(spark.read.schema(_LATEST_LOG).parquet(log_path)).select(
        "Sensor_ID", "Timestamp", *[F.col(_LATEST_PREFIX + m)["value"].cast("float").alias(m) for m in MEASURES]
    )


def _start_log(
    rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], log_path: str, checkpoint_dir: str, trigger: Trigger, name: str
) -> StreamingQuery:
    """Append what ``reduce`` makes of each micro-batch to the log, under its ``batch_id``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(reduce(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), log_path, ["batch_id"])

    return (
        rows.writeStream.outputMode("append")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def start_wide_log(
    messages: DataFrame, log_path: str, checkpoint_dir: str, trigger: Trigger, spread_to: int | None = None
) -> StreamingQuery:
    """Keep a live wide table, one row per (sensor, second), latest delivery winning per measure.

    Each micro-batch appends the latest delivery of each measure per key, with its order, so
    that retried batches, replayed copies and late messages all give the same table.
    """
    valid = valid_readings(classify_messages(spread(messages, spread_to)))
    return _start_log(valid, _latest_per_key, log_path, checkpoint_dir, trigger, "live_wide")


def compact_wide_log(spark: SparkSession, log_path: str, new_path: str) -> None:
    """Write the log of the live wide table to a new folder with one part for all batches so far.

    The old log stays. Stop the stream before, and restart it on the new folder with its checkpoint.
    """
    merged = _merge_latest(spark.read.schema(_LATEST_LOG).parquet(log_path))
    overwrite_partitions(merged.withColumn("batch_id", F.lit(-1).cast("long")), new_path, ["batch_id"])


def _location_partials(valid: DataFrame) -> DataFrame:
    """Per exact FLOAT coordinate pair: the sum and count of usable FLOAT temperatures."""
    t = F.col("Temperature").cast("float")
    usable = F.when(t.isNotNull() & ~F.isnan(t), t.cast("double"))
    return (
        valid.select(F.col("Latitude").cast("float").alias("Latitude"),
                     F.col("Longitude").cast("float").alias("Longitude"), usable.alias("_t"))
        .groupBy("Latitude", "Longitude")
        .agg(F.sum("_t").alias("temperature_sum"), F.count("_t").alias("temperature_count"))
    )


def read_live_avg_temperature(spark: SparkSession, log_path: str) -> DataFrame:
    """The live average temperature per location, combined from the aggregate log."""
    schema = "Latitude FLOAT, Longitude FLOAT, temperature_sum DOUBLE, temperature_count BIGINT"
    log = spark.read.schema(schema).parquet(log_path)
    total = log.groupBy("Latitude", "Longitude").agg(
        F.sum("temperature_sum").alias("s"), F.sum("temperature_count").alias("n")
    )
    return total.select(
        "Latitude", "Longitude", F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("Avg_Temperature")
    )


def start_avg_temperature_log(
    messages: DataFrame,
    log_path: str,
    checkpoint_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Keep the average temperature per exact coordinate pair as an aggregate log.

    The result can hold as many groups as there are readings, so it is never
    rewritten whole: each micro-batch appends its own per-location sums and
    counts under its batch id (a retried batch replaces its own partition),
    and readers combine the log with one hash aggregate. Copies of a message
    count once.
    """
    readings = distinct_readings(messages, ["reason", "Latitude", "Longitude", "Temperature"])
    return _start_log(readings.where("reason IS NULL"), _location_partials, log_path, checkpoint_dir, trigger, "live_avg_temperature")


def start_reject_count_log(messages: DataFrame, log_path: str, checkpoint_dir: str, trigger: Trigger) -> StreamingQuery:
    """Keep the number of rejected messages per reason, copies counted once."""
    rejects = distinct_readings(messages, ["reason"]).where("reason IS NOT NULL")
    return _start_log(rejects, reject_reason_counts, log_path, checkpoint_dir, trigger, "live_reject_counts")


def read_live_reject_counts(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.schema("reason STRING, messages BIGINT").parquet(log_path)
    return log.groupBy("reason").agg(F.sum("messages").alias("messages"))


def start_max_speed_table(
    messages: DataFrame, table_path: str, checkpoint_dir: str, trigger: Trigger, spread_to: int | None = None
) -> StreamingQuery:
    """Keep the highest speed per sensor; the table, one row per sensor, is rewritten each trigger."""
    valid = valid_readings(classify_messages(spread(messages, spread_to)))
    return _result_table(max_speed_by_sensor(_narrowed(valid)), table_path, checkpoint_dir, trigger, "live_max_speed")


def start_sensor_state_table(
    messages: DataFrame, table_path: str, checkpoint_dir: str, trigger: Trigger, spread_to: int | None = None
) -> StreamingQuery:
    """Keep each sensor's last known state; the table, one row per sensor, is rewritten each trigger."""
    valid = valid_readings(classify_messages(spread(messages, spread_to)))
    return _result_table(latest_sensor_state(valid), table_path, checkpoint_dir, trigger, "live_sensor_state")
