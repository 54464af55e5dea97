"""Names and defaults shared by the whole package."""

from __future__ import annotations

# The five measures of a reading, in their published column order.
MEASURES = ["Latitude", "Longitude", "Temperature", "Humidity", "Speed"]

# The seven keys every reading message must carry.
READING_KEYS = ["Sensor_ID", "Timestamp"] + MEASURES

# The published wide table: key columns, then the measures.
WIDE_COLUMNS = ["Sensor_ID", "Timestamp"] + MEASURES

# Measurement name written for readings stored as time-series points.
DEFAULT_MEASUREMENT = "iot_sensor_data"

# Text layout of a device time and of a published second.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Default alert rule: strictly above 25 degrees Celsius.
DEFAULT_TEMPERATURE_LIMIT = 25.0

# Limits of the combined threshold filter.
DEFAULT_ANY_TEMPERATURE_LIMIT = 40.0
DEFAULT_ANY_SPEED_LIMIT = 100.0

# Alert text pieces: "High temperature detected: 28.7°C at Sensor 4".
ALERT_PREFIX = "High temperature detected: "
ALERT_MIDDLE = "°C at Sensor "
ALERT_UNKNOWN_SENSOR = "unknown"
NO_ALERTS_MESSAGE = "No high temperature alerts"

# Reject reasons of message validation, in the order they are tested.
REJECT_REASONS = ["not_json", "missing_key", "bad_sensor_id", "bad_timestamp", "bad_measure"]

# Rounding of published measures: coordinates to 6 decimals, the rest to 1.
MEASURE_DECIMALS = {"Latitude": 6, "Longitude": 6, "Temperature": 1, "Humidity": 1, "Speed": 1}

# Default trailing window of the daily rebuild.
DEFAULT_LOOKBACK_HOURS = 24
