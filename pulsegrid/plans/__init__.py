"""End-to-end batch jobs: daily rebuild, backfill, topic-to-tables, alert checks and exports."""
