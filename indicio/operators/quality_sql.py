"""Reference SQL (DuckDB dialect) for the warehouse constraint checks."""


def _row_rules(table: str, first: str, columns: dict[str, int | None], nullable: set[str]) -> str:
    parts = []
    for col, limit in columns.items():
        if col not in nullable:
            parts.append(f"SELECT '{table}', 'not_null:{col}', CAST({first} AS VARCHAR) FROM {table} "
                         f"WHERE {col} IS NULL")
        if limit is not None:
            parts.append(f"SELECT '{table}', 'length:{col}', CAST({first} AS VARCHAR) FROM {table} "
                         f"WHERE length({col}) > {limit}")
    return "\nUNION ALL\n".join(parts)


_NULLABLE = {"description", "error_message", "finished_at"}

CHECK_CONSTRAINTS = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join([
    "SELECT 'period_dim', 'primary_key', CAST(period_id AS VARCHAR) FROM period_dim WHERE period_id IS NOT NULL "
    "GROUP BY period_id HAVING count(*) > 1",
    "SELECT 'series_dim', 'primary_key', series_id FROM series_dim WHERE series_id IS NOT NULL "
    "GROUP BY series_id HAVING count(*) > 1",
    "SELECT 'observation', 'primary_key', CAST(observation_id AS VARCHAR) FROM observation "
    "WHERE observation_id IS NOT NULL GROUP BY observation_id HAVING count(*) > 1",
    "SELECT 'audit_log', 'primary_key', CAST(audit_id AS VARCHAR) FROM audit_log WHERE audit_id IS NOT NULL "
    "GROUP BY audit_id HAVING count(*) > 1",
    "SELECT 'observation', 'unique', period_id || ',' || series_id FROM observation "
    "WHERE period_id IS NOT NULL AND series_id IS NOT NULL GROUP BY period_id, series_id HAVING count(*) > 1",
    "SELECT 'period_dim', 'unique', strftime(period_date, '%Y-%m-%d') FROM period_dim WHERE period_date IS NOT NULL "
    "GROUP BY period_date HAVING count(*) > 1",
    "SELECT 'period_dim', 'unique', label FROM period_dim WHERE label IS NOT NULL GROUP BY label HAVING count(*) > 1",
    "SELECT 'observation', 'foreign_key', CAST(observation_id AS VARCHAR) FROM observation o "
    "WHERE NOT EXISTS (SELECT 1 FROM period_dim p WHERE p.period_id = o.period_id) "
    "OR NOT EXISTS (SELECT 1 FROM series_dim s WHERE s.series_id = o.series_id)",
    _row_rules("period_dim", "period_id", {"period_id": None, "period_date": None, "year": None, "month": None,
                                           "quarter": None, "label": 10}, _NULLABLE),
    _row_rules("series_dim", "series_id", {"series_id": 20, "name": 200, "unit": 50, "frequency": 20,
                                           "category": 50}, _NULLABLE),
    _row_rules("observation", "observation_id", {"observation_id": None, "period_id": None, "series_id": 20,
                                                 "value": None, "loaded_at": None}, _NULLABLE),
    _row_rules("audit_log", "audit_id", {"audit_id": None, "table_name": 50, "operation_type": 10,
                                         "record_pk": 50, "description": 255, "user_name": 50,
                                         "event_time": None}, _NULLABLE),
    _row_rules("load_audit", "load_id", {"load_id": None, "series_id": 20, "start_date": None, "end_date": None,
                                         "records_received": None, "records_inserted": None,
                                         "records_failed": None, "status": 20, "error_message": None,
                                         "started_at": None, "finished_at": None}, _NULLABLE),
]) + "\n)"

REPAIRED_FACTS = """
SELECT * FROM observation
WHERE value IS NOT NULL AND period_id IN (SELECT period_id FROM period_dim) AND series_id IN (SELECT series_id FROM series_dim)
QUALIFY row_number() OVER (PARTITION BY period_id, series_id ORDER BY loaded_at DESC, observation_id DESC) = 1"""
