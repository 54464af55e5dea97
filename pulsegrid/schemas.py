"""Schemas of the tables and messages the pipelines read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# A message as the readings topic delivers it.
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One long record of the point store: a point and one of its fields.
POINT_RECORD = T.StructType([
    T.StructField("_measurement", T.StringType()),
    T.StructField("Sensor_ID", T.StringType()),
    T.StructField("_time", T.TimestampType()),
    T.StructField("_field", T.StringType()),
    T.StructField("_value", T.DoubleType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("_date", T.DateType()),
])

# The published wide readings table.
WIDE_READING = T.StructType([
    T.StructField("Sensor_ID", T.IntegerType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Latitude", T.FloatType()),
    T.StructField("Longitude", T.FloatType()),
    T.StructField("Temperature", T.FloatType()),
    T.StructField("Humidity", T.FloatType()),
    T.StructField("Speed", T.FloatType()),
])

# A delivery from the alert queue.
ALERT_DELIVERY = T.StructType([
    T.StructField("delivery_tag", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("routing_key", T.StringType()),
    T.StructField("redelivered", T.BooleanType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("received_at", T.TimestampType()),
])

# Lines of the files of published CSV folders.
CSV_LINE = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# An alert in the outbox; only alerts on rebuilt readings have a Timestamp.
OUTBOX_ROW = T.StructType([
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

# A point-store record with the message it came from, as ingest writes it.
INGESTED_RECORD = T.StructType([
    T.StructField("_measurement", T.StringType()),
    T.StructField("Sensor_ID", T.StringType()),
    T.StructField("_time", T.TimestampType()),
    T.StructField("_field", T.StringType()),
    T.StructField("_value", T.DoubleType()),
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_offset", T.LongType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("_date", T.DateType()),
])
