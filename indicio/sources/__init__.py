"""Readers and writers: Parquet tables, landed payloads, CSV extracts, document collections."""
