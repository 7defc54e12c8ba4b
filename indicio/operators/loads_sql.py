"""Reference SQL (DuckDB dialect) for the load log queries."""

CURRENT_LOAD_STATUS = r"""
SELECT DISTINCT * FROM load_audit
QUALIFY row_number() OVER (PARTITION BY load_id
        ORDER BY finished_at IS NOT NULL DESC, finished_at DESC, status DESC, records_received DESC) = 1"""

LOAD_RECONCILIATION = r"""
WITH cur AS (""" + CURRENT_LOAD_STATUS + r"""),
checked AS (
  SELECT load_id, series_id, status,
         CASE WHEN status IN ('OK', 'PARTIAL', 'EMPTY') AND records_received <> records_inserted + records_failed
                   THEN 'counts'
              WHEN status = 'EMPTY' AND (records_received <> 0 OR records_inserted <> 0 OR records_failed <> 0
                   OR error_message IS DISTINCT FROM 'No downloaded data found') THEN 'empty'
              WHEN status = 'OK' AND (records_failed <> 0 OR records_received = 0) THEN 'ok'
              WHEN status = 'PARTIAL' AND records_failed = 0 THEN 'partial'
              WHEN status = 'ERROR' AND error_message IS NULL THEN 'error_message'
              WHEN finished_at IS NULL OR finished_at < started_at THEN 'time'
         END AS problem
  FROM cur WHERE status <> 'RUNNING'
)
SELECT * FROM checked WHERE problem IS NOT NULL"""

DAILY_LOAD_TOTALS = r"""
WITH cur AS (""" + CURRENT_LOAD_STATUS + r"""),
d AS (SELECT CAST(max(started_at) AS DATE) AS day FROM load_audit)
SELECT d.day, CAST(coalesce(sum(records_inserted), 0) AS BIGINT) AS total_inserted,
       CAST(coalesce(sum(records_failed), 0) AS BIGINT) AS total_failed
FROM d LEFT JOIN cur ON CAST(cur.started_at AS DATE) = d.day
GROUP BY d.day"""

SERIES_FRESHNESS = r"""
WITH cur AS (""" + CURRENT_LOAD_STATUS + r"""),
f AS (SELECT o.series_id, count(*) AS facts, max(p.period_date) AS last_period_date, max(o.loaded_at) AS last_loaded_at
      FROM observation o JOIN period_dim p ON p.period_id = o.period_id
      WHERE o.value IS NOT NULL GROUP BY o.series_id),
l AS (SELECT series_id, arg_max(status, (started_at, load_id)) AS last_load_status FROM cur GROUP BY series_id)
SELECT s.series_id, coalesce(f.facts, 0) AS facts, f.last_period_date, f.last_loaded_at, l.last_load_status
FROM series_dim s LEFT JOIN f ON f.series_id = s.series_id LEFT JOIN l ON l.series_id = s.series_id"""

OPEN_LOADS = r"""
SELECT (SELECT coalesce(max(load_id), 0) FROM load_audit) + row_number() OVER (ORDER BY ord) AS load_id,
       series_id, DATE '2022-01-01' AS start_date, DATE '2024-12-31' AS end_date,
       0 AS records_received, 0 AS records_inserted, 0 AS records_failed, 'RUNNING' AS status,
       CAST(NULL AS VARCHAR) AS error_message, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS started_at,
       CAST(NULL AS TIMESTAMPTZ) AS finished_at
FROM series_catalog"""

CLOSE_LOADS = r"""
WITH opened AS (""" + OPEN_LOADS + r"""),
q AS (SELECT series_id, period_date, TRY_CAST(round(value, 6) AS DECIMAL(18,6)) AS value FROM monthly_batch),
v AS (
  SELECT q.series_id,
         q.value IS NULL OR p.period_id IS NULL OR q.series_id NOT IN (SELECT series_id FROM series_dim) AS rejected
  FROM q LEFT JOIN period_dim p ON p.period_date = CAST(date_trunc('month', q.period_date) AS DATE)
),
counts AS (SELECT series_id, count(*) AS received, count(*) FILTER (WHERE rejected) AS failed FROM v GROUP BY 1)
SELECT o.load_id, o.series_id, coalesce(c.received, 0) AS records_received,
       coalesce(c.received, 0) - coalesce(c.failed, 0) AS records_inserted, coalesce(c.failed, 0) AS records_failed,
       CASE WHEN coalesce(c.received, 0) = 0 THEN 'EMPTY' WHEN coalesce(c.failed, 0) = 0 THEN 'OK'
            ELSE 'PARTIAL' END AS status,
       CASE WHEN coalesce(c.received, 0) = 0 THEN 'No downloaded data found' END AS error_message,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS finished_at
FROM opened o LEFT JOIN counts c ON c.series_id = o.series_id"""
