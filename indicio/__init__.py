"""indicio: a Spark-native warehouse for monthly economic time series.

Raw API payloads and CSV extracts are cleaned, deduplicated, gap-filled and
averaged per month, then upserted into a small star schema with a row-level
change log and a per-load audit. Reports, document exports and streaming
monitors sit on top. Every job is a DataFrame plan; nothing loops over series
on the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
