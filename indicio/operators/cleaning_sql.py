"""Reference SQL (DuckDB dialect) stating what the cleaning queries return.

Tests run these over the same tables, registered as views under their
names, and compare them with the Spark plans. Means and roundings are done
in exact integer arithmetic so both sides agree to the last digit.
"""

# Trimmed value text and parsed date of every api_points row.
_PARSED_POINTS = r"""
parsed AS (
  SELECT seq, series_id, raw_date, raw_value,
         CASE WHEN regexp_full_match(raw_date, '\d{1,2}/\d{1,2}/\d{4}')
              THEN CAST(try_strptime(raw_date, '%d/%m/%Y') AS DATE) END AS obs_date,
         CASE WHEN regexp_full_match(v_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(v_text AS DECIMAL(28,10)) END AS value
  FROM (SELECT *, regexp_replace(replace(raw_value, ',', ''),
               '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS v_text
        FROM api_points)
)"""

_DEDUPED = r"""
deduped AS (
  SELECT seq, series_id, obs_date, value FROM parsed
  WHERE obs_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY seq DESC) = 1
)"""

_FILLED = r"""
ffilled AS (
  SELECT seq, series_id, obs_date, value AS original,
         coalesce(value, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS value
  FROM deduped
),
filled AS (
  SELECT seq, series_id, obs_date,
         coalesce(value, first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value,
         original
  FROM ffilled
)"""

# Exact monthly mean in millionths, rounded half away from zero.
_MONTHLY = r"""
sums AS (
  SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS period_date,
         CAST(replace(CAST(sum(value) AS VARCHAR), '.', '') AS HUGEINT) AS s10,
         count(*) AS n
  FROM filled WHERE value IS NOT NULL
  GROUP BY ALL
),
monthly AS (
  SELECT series_id, period_date, n,
         CAST(CASE WHEN s10 >= 0 THEN (2 * s10 + n * 10000) // (2 * n * 10000)
                   ELSE -((2 * (-s10) + n * 10000) // (2 * n * 10000)) END AS DECIMAL(38,0)) * 0.000001 AS mean
  FROM sums
)"""

DROP_BAD_DATES = "WITH" + _PARSED_POINTS + """
SELECT seq, series_id, obs_date, raw_value FROM parsed WHERE obs_date IS NOT NULL"""

COERCE_VALUES = "WITH" + _PARSED_POINTS + """
SELECT seq, series_id, raw_date, value FROM parsed"""

SELECT_RANGE = "WITH" + _PARSED_POINTS + """
SELECT seq, series_id, obs_date, raw_value FROM parsed
WHERE obs_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  AND series_id IN (SELECT series_id FROM series_catalog)"""

DEDUP_KEEP_LAST = "WITH" + _PARSED_POINTS + "," + _DEDUPED + """
SELECT seq, series_id, obs_date, value FROM deduped"""

FORWARD_FILL = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + """
SELECT seq, series_id, obs_date, f.value, (original IS NULL AND f.value IS NOT NULL) AS imputed
FROM ffilled f"""

BACKWARD_FILL = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + """
SELECT seq, series_id, obs_date, value, (original IS NULL AND value IS NOT NULL) AS imputed FROM filled"""

DROP_UNFILLED = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + """
SELECT seq, series_id, obs_date, value, (original IS NULL) AS imputed FROM filled WHERE value IS NOT NULL"""

MONTHLY_MEAN = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """
SELECT series_id, period_date, CAST(mean AS DECIMAL(28,6)) AS value, n AS n_points FROM monthly"""

CLEAN_TO_MONTHLY = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """
SELECT series_id, period_date, TRY_CAST(mean AS DECIMAL(18,6)) AS value FROM monthly"""

DISTINCT_MONTHS = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """
SELECT DISTINCT period_date FROM monthly"""

MISSING_MONTHS = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """
SELECT DISTINCT period_date FROM monthly WHERE period_date NOT IN (SELECT period_date FROM period_dim)"""

PERIOD_ATTRIBUTES = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """
SELECT DISTINCT period_date, year(period_date) AS year, month(period_date) AS month,
       quarter(period_date) AS quarter, strftime(period_date, '%Y-%m') AS label
FROM monthly"""

SEED_PERIODS = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """,
missing AS (SELECT DISTINCT period_date FROM monthly WHERE period_date NOT IN (SELECT period_date FROM period_dim))
SELECT period_id, period_date, year, month, quarter, label FROM period_dim
UNION ALL
SELECT CAST((SELECT coalesce(max(period_id), 0) FROM period_dim)
            + row_number() OVER (ORDER BY period_date) AS INTEGER),
       period_date, year(period_date), month(period_date), quarter(period_date), strftime(period_date, '%Y-%m')
FROM missing"""

SERIES_COVERAGE = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """,
per AS (SELECT c.series_id, count(m.series_id) AS months
        FROM series_catalog c LEFT JOIN monthly m ON m.series_id = c.series_id GROUP BY c.series_id)
SELECT series_id, months, months > 0 AS has_data,
       (SELECT count(*) FROM per WHERE months > 0) AS series_with_data FROM per"""

VALUE_REVISIONS = "WITH" + _PARSED_POINTS + """
SELECT series_id, obs_date, count(DISTINCT value) AS versions, count(*) AS receipts,
       arg_min(value, seq) FILTER (WHERE value IS NOT NULL) AS first_value,
       arg_max(value, seq) FILTER (WHERE value IS NOT NULL) AS last_value
FROM parsed WHERE obs_date IS NOT NULL
GROUP BY series_id, obs_date
HAVING count(DISTINCT value) >= 2"""

# The long CSV extract (extract_rows): trimmed text, ISO dates, keep-last by row_no, fills.
_LONG = r"""
trimmed AS (
  SELECT row_no,
         regexp_replace(id_serie, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS id_serie,
         regexp_replace(nombre_serie, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS nombre_serie,
         regexp_replace(categoria, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS categoria,
         fecha, valor
  FROM extract_rows
),
typed AS (
  SELECT row_no, id_serie, nombre_serie, categoria,
         CASE WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha,
         CASE WHEN regexp_full_match(v_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(v_text AS DECIMAL(28,10)) END AS valor
  FROM (SELECT *, regexp_replace(replace(valor, ',', ''),
               '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS v_text
        FROM trimmed)
),
kept AS (
  SELECT * FROM typed WHERE fecha IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_serie, fecha ORDER BY row_no DESC) = 1
),
long_filled AS (
  SELECT id_serie, nombre_serie, categoria, fecha, valor AS original,
         coalesce(valor,
                  last_value(valor IGNORE NULLS) OVER (PARTITION BY id_serie ORDER BY fecha
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(valor IGNORE NULLS) OVER (PARTITION BY id_serie ORDER BY fecha
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS valor
  FROM kept
)"""

TRIM_TEXT = "WITH" + _LONG + """
SELECT row_no, id_serie, nombre_serie, categoria, fecha, valor FROM trimmed"""

CLEAN_POINTS = "WITH" + _LONG + """
SELECT id_serie, nombre_serie, categoria, fecha, valor FROM long_filled"""

SORT_POINTS = CLEAN_POINTS + """
ORDER BY id_serie NULLS FIRST, fecha"""

CLEANING_STATS = "WITH" + _LONG + """
SELECT (SELECT count(*) FROM typed) AS rows_in,
       (SELECT count(*) FROM typed WHERE fecha IS NULL) AS bad_dates,
       (SELECT count(*) FROM typed WHERE fecha IS NOT NULL) - (SELECT count(*) FROM kept) AS duplicates_removed,
       (SELECT count(*) FROM long_filled WHERE original IS NULL AND valor IS NOT NULL) AS values_imputed,
       (SELECT count(*) FROM long_filled) AS rows_out"""

SEEDING_STATS = "WITH" + _PARSED_POINTS + "," + _DEDUPED + "," + _FILLED + "," + _MONTHLY + """,
months AS (SELECT DISTINCT period_date FROM monthly),
new_series AS (SELECT count(*) AS n FROM series_catalog WHERE series_id NOT IN (SELECT series_id FROM series_dim))
SELECT 'series' AS dimension, (SELECT n FROM new_series) AS new_rows,
       (SELECT count(*) FROM series_catalog) - (SELECT n FROM new_series) AS existing_rows,
       CAST(NULL AS BIGINT) AS batch_months
UNION ALL
SELECT 'period', (SELECT count(*) FROM months WHERE period_date NOT IN (SELECT period_date FROM period_dim)),
       (SELECT count(*) FROM period_dim), (SELECT count(*) FROM months)"""

WAREHOUSE_DRIFT = """
WITH s AS (""" + CLEAN_TO_MONTHLY + """),
f AS (SELECT o.*, p.period_date FROM observation o JOIN period_dim p USING (period_id)),
r AS (
  SELECT coalesce(f.series_id, s.series_id) AS series_id, coalesce(f.period_date, s.period_date) AS period_date,
         CASE WHEN f.observation_id IS NULL THEN CASE WHEN s.value IS NOT NULL THEN 'missing' END
              WHEN s.series_id IS NULL THEN 'no_source'
              WHEN f.value IS DISTINCT FROM s.value THEN 'different' END AS problem,
         f.observation_id, f.value AS stored_value, s.value AS source_value
  FROM f FULL JOIN s ON s.series_id = f.series_id AND s.period_date = f.period_date
)
SELECT * FROM r WHERE problem IS NOT NULL"""
