"""Reference SQL (DuckDB dialect) for landed payloads."""

INGEST_PAYLOADS = r"""
WITH ok AS (
  SELECT payload_id, series_id, fetched_at, json_extract(body, '$.bmx.series[0].datos') AS datos
  FROM api_payloads
  WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
),
arr AS (SELECT * FROM ok WHERE json_type(datos) = 'ARRAY')
SELECT payload_id, CAST(i - 1 AS INTEGER) AS position, series_id, fetched_at,
       json_extract_string(datos, '$[' || (i - 1) || '].fecha') AS raw_date,
       json_extract_string(datos, '$[' || (i - 1) || '].dato') AS raw_value
FROM arr, range(1, CAST(json_array_length(datos) AS BIGINT) + 1) r(i)"""

PAYLOAD_QUARANTINE = r"""
WITH r AS (
  SELECT payload_id, series_id, fetched_at,
         CASE WHEN body IS NULL THEN 'no_body'
              WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_status'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(json_extract(body, '$.bmx.series')) IS DISTINCT FROM 'ARRAY'
                   OR json_array_length(json_extract(body, '$.bmx.series')) = 0 THEN 'no_series'
              WHEN json_type(json_extract(body, '$.bmx.series[0].datos')) IS DISTINCT FROM 'ARRAY' THEN 'no_datos'
              WHEN json_array_length(json_extract(body, '$.bmx.series[0].datos')) = 0 THEN 'empty_datos'
         END AS reason
  FROM api_payloads
)
SELECT * FROM r WHERE reason IS NOT NULL"""

EXTRACT_LONG = r"""
WITH p AS (""" + INGEST_PAYLOADS + r""")
SELECT p.payload_id, p.position, p.series_id, c.name, c.category, p.raw_date, p.raw_value
FROM p JOIN series_catalog c ON c.series_id = p.series_id"""

EXTRACTION_SUMMARY = r"""
WITH p AS (""" + EXTRACT_LONG.replace("SELECT p.payload_id,", "SELECT p.fetched_at, p.payload_id,") + r""")
SELECT series_id, name, count(*) AS records,
       arg_min(raw_date, (fetched_at, payload_id, position)) AS first_date,
       arg_min(raw_value, (fetched_at, payload_id, position)) AS first_value,
       arg_max(raw_date, (fetched_at, payload_id, position)) AS last_date,
       arg_max(raw_value, (fetched_at, payload_id, position)) AS last_value,
       '2022-01-01' AS range_start, '2024-12-31' AS range_end
FROM p GROUP BY series_id, name"""
