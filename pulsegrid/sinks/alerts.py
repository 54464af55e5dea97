"""Alert delivery: an append-only outbox table and an outside queue publisher.

The outbox is the durable record of every alert a check raised, with the
queue body beside it. Publishing to an outside broker runs once per
partition with one connection per task, so the number of connections grows
with tasks, not with alerts. Delivery to an outside queue is at least once:
a retried task sends its partition again, and the outbox keeps the
reading's identity next to the body so receivers can drop repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.alerts import alert_body


class QueuePublisher(Protocol):
    def publish(self, body: bytes) -> None: ...

    def close(self) -> None: ...


def outbox_rows(alerts: DataFrame, run_id: str) -> DataFrame:
    """Alerts as outbox rows: run id, body, and every alert column."""
    return alerts.select(
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("enqueued_at"),
        alert_body(F.col("sensor_id"), F.col("message")).alias("body"),
        *alerts.columns,
    )


def append_to_outbox(alerts: DataFrame, outbox_path: str, run_id: str) -> None:
    """Append each alert to the outbox; every run appends all of its matches again."""
    outbox_rows(alerts, run_id).write.mode("append").partitionBy("run_id").parquet(outbox_path)


def publish_partitions(bodies: DataFrame, connect: Callable[[], QueuePublisher]) -> None:
    """Send each ``body`` to an outside queue, one connection per partition.

    ``connect`` is called on the executors; it must be picklable and open a
    connection to the caller's broker.
    """

    def send(rows: Iterable) -> None:
        publisher = connect()
        try:
            for row in rows:
                publisher.publish(bytes(row["body"]))
        finally:
            publisher.close()

    bodies.select("body").foreachPartition(send)


def write_spool(bodies: DataFrame, folder: str) -> None:
    """Write each ``body`` as a line of JSON to a new folder, where no broker is reachable.

    A bridge process can drain the folder into the queue. Spark's own writer makes it, so it
    may lie on any shared storage, and a retried task adds nothing.
    """
    bodies.select(F.col("body").cast("string")).write.text(folder)
