"""Readers: tables by name, the readings topic, the point store, CSV folders and the alert queue."""
