"""Structured Streaming jobs: event-table replication from the change feed,
the incremental search index, and windowed attempt counts."""
