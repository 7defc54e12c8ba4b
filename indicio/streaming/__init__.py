"""Structured Streaming jobs: payload ingest, load monitor, change-log feed and chunked upserts."""
