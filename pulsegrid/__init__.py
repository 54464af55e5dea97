"""pulsegrid: sensor-telemetry pipelines on Spark.

Readings arrive as JSON messages on a topic, are validated and stored as
long time-series records, reshaped into one wide row per sensor and second,
aggregated per location and per sensor, checked against alert thresholds and
published as CSV, JSON or queue messages. Every step is a DataFrame
transformation, so the same code runs in batch and, where it is stateless or
keeps bounded state, in Structured Streaming.
"""

__version__ = "0.1.0"
