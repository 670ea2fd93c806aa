"""Composite jobs that write: rebuild, daily load, ingest, catalog, compaction."""
