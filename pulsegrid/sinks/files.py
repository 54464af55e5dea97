"""File outputs: headed CSV folders, JSON Lines and date-partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed CSV parts, one per partition.

    Nulls are empty cells, FLOATs are written in their shortest form and NaN
    as ``NaN``. No ``coalesce(1)``: parts are written in parallel, and none has
    more than a million rows, as text with line breaks can't be split on reading.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("maxRecordsPerFile", 1_000_000)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with JSON Lines parts of the one-column ``record`` text."""
    df.select("record").write.mode("overwrite").text(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: list[str], cluster_by: list[str] | None = None
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    With ``cluster_by``, rows are first range-partitioned and sorted by the
    partition columns and then ``cluster_by``: each task holds one contiguous
    range, so a partition gets a few files instead of one per task, their
    row groups carry tight min/max statistics for range filters, and a large
    partition value is split over several tasks instead of landing in one.
    """
    if cluster_by:
        keys = [*partition_cols, *cluster_by]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)
