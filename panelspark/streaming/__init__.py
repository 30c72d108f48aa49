"""Incremental ingest of the delivery feeds: file streams into month-partitioned
changelogs, monthly cells kept current, and per-day refreshes."""
