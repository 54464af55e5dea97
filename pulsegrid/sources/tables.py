"""Tables stored as Parquet under one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsegrid import schemas

# Declared schemas of the pipeline's own tables; reading with them avoids
# schema inference and keeps types stable when a folder gains files.
DECLARED = {
    "gps_messages": schemas.TOPIC_MESSAGE,
    "sensor_points": schemas.POINT_RECORD,
    "wide_readings": schemas.WIDE_READING,
    "alert_messages": schemas.ALERT_DELIVERY,
    "csv_part_lines": schemas.CSV_LINE,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema when it has one."""
    schema = schema or DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files of ``folder`` (matching ``file_glob``) as a stream, with a declared schema.

    Files added to the folder later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
