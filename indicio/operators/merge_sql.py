"""Reference SQL (DuckDB dialect) for quantizing, period resolution and validation."""

QUANTIZE_VALUES = r"""
SELECT series_id, period_date, TRY_CAST(round(value, 6) AS DECIMAL(18,6)) AS value FROM monthly_batch"""

RESOLVE_PERIODS = r"""
SELECT b.series_id, b.period_date, p.period_id, p.period_id IS NOT NULL AS matched
FROM monthly_batch b LEFT JOIN period_dim p ON p.period_date = CAST(date_trunc('month', b.period_date) AS DATE)"""

VALIDATE_OBSERVATIONS = r"""
WITH q AS (SELECT series_id, period_date, TRY_CAST(round(value, 6) AS DECIMAL(18,6)) AS value FROM monthly_batch)
SELECT q.series_id, q.period_date, p.period_id, q.value,
       CASE WHEN q.value IS NULL THEN 'Observation value cannot be NULL'
            WHEN p.period_id IS NULL THEN 'The specified period does not exist'
            WHEN q.series_id NOT IN (SELECT series_id FROM series_dim) THEN 'The specified series does not exist'
       END AS reject_reason
FROM q LEFT JOIN period_dim p ON p.period_date = CAST(date_trunc('month', q.period_date) AS DATE)"""

SERIES_ATTRIBUTES = r"""
SELECT series_id, name, category,
       CASE category WHEN 'Inflation' THEN 'Index 2018=100' WHEN 'Rates' THEN 'Percentage'
                     WHEN 'ExchangeRates' THEN 'Pesos per Unit' WHEN 'Indicators' THEN 'Various'
                     ELSE 'Various' END AS unit,
       CASE category WHEN 'Inflation' THEN 'Monthly' WHEN 'Rates' THEN 'Daily'
                     WHEN 'ExchangeRates' THEN 'Daily' WHEN 'Indicators' THEN 'Daily'
                     ELSE 'Monthly' END AS frequency
FROM series_catalog"""

SEED_SERIES = r"""
SELECT series_id, name, unit, frequency, category FROM series_dim
UNION ALL
SELECT series_id, name,
       CASE category WHEN 'Inflation' THEN 'Index 2018=100' WHEN 'Rates' THEN 'Percentage'
                     WHEN 'ExchangeRates' THEN 'Pesos per Unit' ELSE 'Various' END,
       CASE category WHEN 'Inflation' THEN 'Monthly' WHEN 'Rates' THEN 'Daily'
                     WHEN 'ExchangeRates' THEN 'Daily' WHEN 'Indicators' THEN 'Daily' ELSE 'Monthly' END,
       category
FROM series_catalog WHERE series_id NOT IN (SELECT series_id FROM series_dim)"""

# Accepted rows of the batch, the stored facts they touch and the new pairs.
_CHANGES = r"""
q AS (SELECT series_id, period_date, TRY_CAST(round(value, 6) AS DECIMAL(18,6)) AS value FROM monthly_batch),
v AS (
  SELECT q.series_id, q.period_date, p.period_id, q.value,
         CASE WHEN q.value IS NULL THEN 'Observation value cannot be NULL'
              WHEN p.period_id IS NULL THEN 'The specified period does not exist'
              WHEN q.series_id NOT IN (SELECT series_id FROM series_dim) THEN 'The specified series does not exist'
         END AS reject_reason
  FROM q LEFT JOIN period_dim p ON p.period_date = CAST(date_trunc('month', q.period_date) AS DATE)
),
acc AS (SELECT DISTINCT period_id, series_id, period_date, value FROM v WHERE reject_reason IS NULL),
base AS (SELECT coalesce(max(id), 0) AS b FROM (SELECT observation_id AS id FROM observation
                                              UNION ALL SELECT TRY_CAST(record_pk AS BIGINT) FROM audit_log)),
fresh AS (
  SELECT (SELECT b FROM base) + row_number() OVER (ORDER BY c.ord NULLS LAST, a.series_id, a.period_date)
             AS observation_id,
         a.period_id, a.series_id, a.value, c.ord
  FROM acc a LEFT JOIN series_catalog c ON c.series_id = a.series_id
  WHERE NOT EXISTS (SELECT 1 FROM observation o WHERE o.period_id = a.period_id AND o.series_id = a.series_id)
),
matched AS (
  SELECT o.observation_id, o.period_id, o.series_id, o.value AS old_value, a.value AS new_value, c.ord
  FROM observation o JOIN acc a ON a.period_id = o.period_id AND a.series_id = o.series_id
  LEFT JOIN series_catalog c ON c.series_id = o.series_id
),
logged AS (
  SELECT 'INSERT' AS operation_type, observation_id, period_id, series_id, ord,
         'New observation. series=' || series_id || ', period=' || period_id || ', value=' || CAST(value AS VARCHAR)
             AS description
  FROM fresh
  UNION ALL
  SELECT 'UPDATE', observation_id, period_id, series_id, ord,
         'Value updated. series=' || series_id || ', period=' || period_id || ', old=' || CAST(old_value AS VARCHAR)
             || ', new=' || CAST(new_value AS VARCHAR)
  FROM matched WHERE old_value <> new_value
),
audit_rows AS (
  SELECT (SELECT coalesce(max(audit_id), 0) FROM audit_log)
             + row_number() OVER (ORDER BY ord NULLS LAST, series_id, period_id, observation_id) AS audit_id,
         'observation' AS table_name, operation_type, CAST(observation_id AS VARCHAR) AS record_pk, description,
         'system' AS user_name, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS event_time
  FROM logged
)"""

ASSIGN_KEYS = "WITH" + _CHANGES + """
SELECT observation_id, series_id, period_id FROM fresh"""

UPSERT_OBSERVATIONS = "WITH" + _CHANGES + """
SELECT o.observation_id, o.period_id, o.series_id, coalesce(a.value, o.value) AS value,
       CASE WHEN a.series_id IS NULL THEN o.loaded_at ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS loaded_at
FROM observation o LEFT JOIN acc a ON a.period_id = o.period_id AND a.series_id = o.series_id
UNION ALL
SELECT observation_id, period_id, series_id, value, TIMESTAMPTZ '2027-01-01 00:00:00+00' FROM fresh"""

AUDIT_INSERTS = "WITH" + _CHANGES + """
SELECT * FROM audit_rows WHERE operation_type = 'INSERT'"""

AUDIT_UPDATES = "WITH" + _CHANGES + """
SELECT * FROM audit_rows WHERE operation_type = 'UPDATE'"""
