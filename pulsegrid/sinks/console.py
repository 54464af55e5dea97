"""Console output: print a table's first rows, or each message of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def show_table(df: DataFrame, n: int = 20) -> DataFrame:
    """Print the first ``n`` rows without truncating values; return exactly those rows as a DataFrame.

    Only ``n`` rows reach the driver.
    """
    head = df.sparkSession.createDataFrame(df.limit(n).collect(), df.schema)
    head.show(n, truncate=False)
    return head


def start_console_stream(stream: DataFrame, trigger: dict, checkpoint_dir: str | None = None) -> StreamingQuery:
    """Print every new row of a stream as it arrives (append mode), untruncated."""
    writer = stream.writeStream.format("console").option("truncate", "false").outputMode("append").trigger(**trigger)
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.start()
