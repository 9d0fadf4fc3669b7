"""Structured Streaming jobs: ingest, running counts, alerts, upserts and windows."""
