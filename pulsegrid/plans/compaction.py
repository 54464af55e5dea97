"""Compact the point store to the store's overwrite rule: latest write per series, field and time.

The live store is a log that ingest adds to. Compaction writes the days that have gained batches
to new folders and, once they are complete, adds a line for each day to a list of folders in use.
Readers take a day from its newest folder and only later batches from the log. So ingest keeps
running, readers see each value once, and a compaction that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pulsegrid.operators.points import latest_writes, merge_point_store
from pulsegrid.schemas import INGESTED_RECORD, POINT_RECORD
from pulsegrid.sinks.files import overwrite_partitions
from pulsegrid.sources.point_store import read_points

_LOG = StructType([*INGESTED_RECORD.fields, StructField("_batch", LongType())])
_COMPACTED = StructType([*INGESTED_RECORD.fields, StructField("_part", StringType())])
_IN_USE = "_date DATE, _part STRING, last_batch BIGINT"


def compact_point_store(spark: SparkSession, store_path: str, out_path: str) -> DataFrame:
    """Write the merged store to ``out_path`` by ``_date``, replacing only the days it holds.

    One hash aggregate resolves every (measurement, tag, time, field) to its
    largest ``_seq``; the result is range-clustered by day and time so each
    day gets a few time-sorted files. Returns the compacted store as written.
    """
    merged = merge_point_store(read_points(spark, store_path))
    overwrite_partitions(merged, out_path, ["_date"], cluster_by=["_time"])
    return spark.read.schema(POINT_RECORD).parquet(out_path).select(*POINT_RECORD.fieldNames())


def _by_day(values: dict, kind: str) -> Column:
    """A column's day looked up in ``values``. It only needs the partition columns, so that Spark skips folders by it."""
    if not values:
        return F.lit(None).cast(kind)
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("_date"))


def _in_use(spark: SparkSession, compacted_path: str | None) -> dict:
    """The compacted folder of each day, the one that holds most batches, and the last of these."""
    if compacted_path is None:
        return {}
    try:
        listed = spark.read.schema(_IN_USE).parquet(f"{compacted_path}/in_use")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # nothing has been compacted yet
    newest = listed.groupBy("_date").agg(F.max(F.struct("last_batch", "_part")).alias("newest"))
    return {r["_date"]: (r["newest"]["_part"], r["newest"]["last_batch"]) for r in newest.collect()}  # a row a day


def _records(spark: SparkSession, store_path: str, compacted_path: str | None, in_use: dict) -> tuple[DataFrame | None, DataFrame]:
    """Compacted records, if there are any, and those of later batches. Batches below 0 can grow at any time and are always read."""
    log = spark.read.schema(_LOG).parquet(store_path)
    last = _by_day({day: batch for day, (_, batch) in in_use.items()}, "bigint")
    added = log.where((F.col("_batch") > F.coalesce(last, F.lit(-1))) | (F.col("_batch") < 0) | F.col("_batch").isNull()).drop("_batch")
    if not in_use:
        return None, added
    compacted = spark.read.schema(_COMPACTED).parquet(f"{compacted_path}/points")
    return compacted.where(F.col("_part") == _by_day({day: part for day, (part, _) in in_use.items()}, "string")).drop("_part"), added


def read_live_points(spark: SparkSession, store_path: str, compacted_path: str | None = None) -> DataFrame:
    """The store that ingest keeps, later writes having replaced earlier ones of the same series, field and time.

    With ``compacted_path``, what :func:`compact_live_points` wrote there is read in place of the batches it covers.
    Days without later batches are read as they are; only the others are merged.
    """
    compacted, added = _records(spark, store_path, compacted_path, _in_use(spark, compacted_path))
    if compacted is None:
        return latest_writes(added)
    days = [r["_date"] for r in added.select("_date").distinct().collect()]  # a row a day
    if not days:
        return compacted
    grown = F.col("_date").isin(days)
    return compacted.where(~grown).unionByName(latest_writes(compacted.where(grown).unionByName(added)))


def compact_live_points(spark: SparkSession, store_path: str, compacted_path: str) -> None:
    """Write every day that ingest has added to since the last time, with one record per series, field and time.

    Ingest can keep running. Nothing is deleted: :func:`replaced_folders` lists what no reader needs any more.
    """
    in_use = _in_use(spark, compacted_path)
    batches = spark.read.schema(_LOG).parquet(store_path).where("_batch >= 0").groupBy("_date").agg(F.max("_batch").alias("last"))
    due = {r["_date"]: r["last"] for r in batches.collect() if r["last"] > in_use.get(r["_date"], (None, -1))[1]}  # a row a day
    if not due:
        return
    part = uuid.uuid4().hex
    # Batches that come in meanwhile may be in it as well; they are read again, which changes nothing.
    compacted, added = _records(spark, store_path, compacted_path, in_use)
    records = (added if compacted is None else compacted.unionByName(added)).where(F.col("_date").isin(*due))
    # All writes of one value have the same time and series, so the ranges that give sorted files also serve to merge them.
    merged = latest_writes(records.repartitionByRange("_time", "Sensor_ID")).withColumn("_part", F.lit(part))
    overwrite_partitions(merged.sortWithinPartitions("_part", "_date", "_time"), f"{compacted_path}/points", ["_part", "_date"])
    _put_in_use(spark, compacted_path, part, due)


def _put_in_use(spark: SparkSession, compacted_path: str, part: str, due: dict) -> None:
    rows = spark.createDataFrame([(day, part, batch) for day, batch in due.items()], _IN_USE)
    rows.coalesce(1).write.mode("append").parquet(f"{compacted_path}/in_use")  # one file, seen whole or not at all


def replaced_folders(spark: SparkSession, store_path: str, compacted_path: str) -> list[str]:
    """Folders of compacted days and of batches that new readers no longer need.

    They can be deleted once readers that started before the last compaction have ended.
    """
    in_use = _in_use(spark, compacted_path)
    listed = spark.read.schema(_IN_USE).parquet(f"{compacted_path}/in_use").select("_date", "_part").collect() if in_use else []
    old = [f"{compacted_path}/points/_part={part}/_date={day}" for day, part in listed if part != in_use[day][0]]
    batches = spark.read.schema(_LOG).parquet(store_path).where("_batch >= 0").select("_date", "_batch").distinct().collect()
    return sorted(old + [f"{store_path}/_date={day}/_batch={batch}" for day, batch in batches if batch <= in_use.get(day, (None, -1))[1]])
