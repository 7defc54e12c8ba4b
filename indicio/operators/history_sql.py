"""Reference SQL (DuckDB dialect) for reading the change log."""

AUDIT_TRAIL = r"""
SELECT audit_id, TRY_CAST(record_pk AS BIGINT) AS observation_id, operation_type, event_time,
       nullif(regexp_extract(description, 'series=([^,]*)', 1), '') AS series_id,
       TRY_CAST(nullif(regexp_extract(description, 'period=(-?\d+)', 1), '') AS INTEGER) AS period_id,
       CASE operation_type
            WHEN 'UPDATE' THEN TRY_CAST(nullif(regexp_extract(description, 'old=(-?\d+(?:\.\d+)?)', 1), '') AS DECIMAL(18,6))
            WHEN 'DELETE' THEN TRY_CAST(nullif(regexp_extract(description, 'value=(-?\d+(?:\.\d+)?)', 1), '') AS DECIMAL(18,6))
       END AS old_value,
       CASE operation_type
            WHEN 'UPDATE' THEN TRY_CAST(nullif(regexp_extract(description, 'new=(-?\d+(?:\.\d+)?)', 1), '') AS DECIMAL(18,6))
            WHEN 'INSERT' THEN TRY_CAST(nullif(regexp_extract(description, 'value=(-?\d+(?:\.\d+)?)', 1), '') AS DECIMAL(18,6))
       END AS new_value
FROM audit_log"""

FACTS_AS_OF = r"""
WITH t AS (""" + AUDIT_TRAIL + r"""),
latest AS (
  SELECT * FROM t
  WHERE event_time <= (SELECT max(event_time) FROM audit_log) AND observation_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY event_time DESC, audit_id DESC) = 1
)
SELECT observation_id, series_id, period_id, new_value AS value FROM latest WHERE operation_type <> 'DELETE'"""


UNLOGGED_CHANGES = r"""
WITH t AS (""" + AUDIT_TRAIL.replace("FROM audit_log", "FROM audit_log WHERE table_name = 'observation'") + r"""),
latest AS (
  SELECT * FROM t WHERE observation_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY event_time DESC, audit_id DESC) = 1
),
r AS (
  SELECT coalesce(o.observation_id, l.observation_id) AS observation_id, o.value AS stored_value, l.new_value,
         CASE WHEN l.observation_id IS NULL THEN 'not_logged'
              WHEN o.observation_id IS NULL THEN CASE WHEN l.operation_type <> 'DELETE' THEN 'absent' END
              WHEN l.operation_type = 'DELETE' THEN 'deleted'
              WHEN l.new_value IS NOT NULL AND l.new_value IS DISTINCT FROM o.value THEN 'value' END AS problem
  FROM observation o FULL JOIN latest l ON l.observation_id = o.observation_id
)
SELECT observation_id, problem, stored_value, CASE WHEN problem IN ('absent', 'value') THEN new_value END AS logged_value
FROM r WHERE problem IS NOT NULL"""
