"""Structured Streaming jobs: ingest, live tables, streaming alerts and the alert feed.

Every job takes a streaming DataFrame (the Kafka source, or a folder of
captured files) and a checkpoint folder, so a stopped job resumes where it
left off. File sinks are exactly once. Jobs that write from micro-batches
make each write replace only what that batch id wrote before, so a re-run
batch changes nothing.
"""
