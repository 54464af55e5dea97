"""Alert checks: scan readings, record every alert in the outbox, report, and deliver."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT_LOOKBACK_HOURS, DEFAULT_TEMPERATURE_LIMIT
from pulsegrid.operators.aggregates import alert_summary
from pulsegrid.operators.alerts import temperature_alerts
from pulsegrid.operators.points import pivot_records
from pulsegrid.schemas import OUTBOX_ROW
from pulsegrid.session import use_utc
from pulsegrid.sinks.alerts import QueuePublisher, append_to_outbox, outbox_rows, publish_partitions
from pulsegrid.sources.point_store import read_points_range


def read_outbox_run(spark: SparkSession, outbox_path: str, run_id: str) -> DataFrame:
    """The alerts one run appended to the outbox; a run without any gives no rows."""
    return spark.read.schema(OUTBOX_ROW).parquet(outbox_path).where(F.col("run_id") == F.lit(run_id))


def check_temperature_alerts(
    spark: SparkSession,
    wide: DataFrame,
    outbox_path: str,
    limit: float = DEFAULT_TEMPERATURE_LIMIT,
    run_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append one alert per reading above ``limit`` to the outbox and report.

    Returns the run's alerts (``sensor_id``, ``message``) as read back from the
    outbox, and the one-row report: the alert count, or the no-alert text.
    Each run sends every match again; nothing is de-duplicated.
    """
    run_id = run_id or uuid.uuid4().hex
    append_to_outbox(temperature_alerts(wide, limit), outbox_path, run_id)
    sent = read_outbox_run(spark, outbox_path, run_id).select("sensor_id", "message")
    return sent, alert_summary(sent)


def daily_temperature_alerts(
    spark: SparkSession,
    store_path: str,
    outbox_path: str,
    as_of: dt.datetime | str,
    lookback_hours: float = DEFAULT_LOOKBACK_HOURS,
    limit: float = DEFAULT_TEMPERATURE_LIMIT,
    run_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Alerts on the wide readings rebuilt from the store for the window before ``as_of``.

    A value overwritten by a later write of the same second raises nothing,
    because alerts are taken after the pivot resolves each field.
    """
    use_utc(spark)
    wide = pivot_records(read_points_range(spark, store_path, as_of, lookback_hours))
    run_id = run_id or uuid.uuid4().hex
    append_to_outbox(temperature_alerts(wide, limit, keep=("Timestamp",)), outbox_path, run_id)
    sent = read_outbox_run(spark, outbox_path, run_id).select("sensor_id", "Timestamp", "message")
    return sent, alert_summary(sent)


def publish_alerts_to_queue(
    wide: DataFrame,
    connect: Callable[[], QueuePublisher],
    limit: float = DEFAULT_TEMPERATURE_LIMIT,
) -> None:
    """Deliver every alert of ``wide`` to an outside queue as its JSON body, one connection per task."""
    publish_partitions(outbox_rows(temperature_alerts(wide, limit), "direct"), connect)


def deliver_outbox(
    spark: SparkSession, outbox_path: str, run_id: str, connect: Callable[[], QueuePublisher]
) -> int:
    """Send the bodies one run appended to the outbox to an outside queue; return how many.

    Delivery runs on the executors, one connection per partition, and is at
    least once: a retried task sends its partition again.
    """
    bodies = read_outbox_run(spark, outbox_path, run_id).select("body")
    publish_partitions(bodies, connect)
    return bodies.count()
