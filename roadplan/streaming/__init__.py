"""Structured Streaming jobs: incremental ingest, seen-store upserts and
streaming forecasts. Each runs with a checkpoint location so a restart
resumes from the saved offsets, and writes every micro-batch to a folder
named by its batch id, so a replayed batch overwrites instead of duplicating."""
