"""Reference SQL (DuckDB dialect) for the reports and series views.

Divisions and roundings use exact integer arithmetic on the stored
millionths, rounded half away from zero, so both engines agree exactly.
"""

# Facts with a known period; `u` is the value in millionths.
_FACTS = r"""
facts AS (
  SELECT o.observation_id, o.series_id, o.value, CAST(o.value * 1000000 AS HUGEINT) AS u,
         p.period_id, p.label AS period, p.year, p.month, p.period_date
  FROM observation o JOIN period_dim p ON p.period_id = o.period_id
)"""

SERIES_SLICE = "WITH" + _FACTS + """
SELECT observation_id, period, year, month, period_date, value FROM facts WHERE series_id = 'SP1'"""

SERIES_PAIR = "WITH" + _FACTS + """
SELECT a.period, a.year, a.period_date, a.value AS value_a, b.value AS value_b
FROM facts a JOIN observation b ON b.period_id = a.period_id AND b.series_id = 'SP74665'
WHERE a.series_id = 'SP1'"""

INFLATION_THERMOMETER = "WITH" + _FACTS + """
SELECT period, year, CAST(round(value, 2) AS DECIMAL(18,2)) AS cpi_index,
       CAST(round(value - 100, 2) AS DECIMAL(18,2)) AS accumulated_inflation_since_2018_pct,
       CASE WHEN value - 100 <= 15 THEN 'Under Control'
            WHEN value - 100 <= 30 THEN 'Moderate Alert'
            ELSE 'Red Alert: High Prices' END AS price_status
FROM facts WHERE series_id = 'SP1' AND value IS NOT NULL
ORDER BY period_date"""

# round(k / v, places) for v in millionths: numerator n = k * 10^(6 + places).
PURCHASING_POWER = "WITH" + _FACTS + """
SELECT period, year, CAST(value AS DECIMAL(18,6)) AS udi_value,
       CASE WHEN u = 0 THEN NULL
            ELSE CAST(sign(u) * ((2 * CAST(100000000000 AS HUGEINT) + abs(u)) // (2 * abs(u))) AS DECIMAL(38,0))
                 * 0.0001 END AS purchasing_power_10_pesos_coin
FROM facts WHERE series_id = 'SP68257' AND value IS NOT NULL
ORDER BY period_date"""

CURRENCY_STRENGTH = "WITH" + _FACTS + """
SELECT period, year, CAST(round(value, 4) AS DECIMAL(18,4)) AS pesos_per_dollar,
       CASE WHEN u = 0 THEN NULL
            ELSE CAST(sign(u) * ((2 * CAST(100000000 AS HUGEINT) * 100 + abs(u)) // (2 * abs(u))) AS DECIMAL(38,0))
                 * 0.01 END AS us_cents_per_one_peso
FROM facts WHERE series_id = 'SF43718' AND value IS NOT NULL
ORDER BY period_date"""

SAVINGS_ADVICE = "WITH" + _FACTS + """
SELECT r.period, r.year, CAST(round(r.value, 4) AS DECIMAL(18,4)) AS cetes_rate_28d_pct,
       CAST(round(c.value, 2) AS DECIMAL(18,2)) AS cpi_index,
       CASE WHEN r.value > 5.0 THEN 'Good time to invest'
            ELSE 'The bank pays very little, look for other options' END AS advice
FROM facts r JOIN observation c ON c.period_id = r.period_id AND c.series_id = 'SP1'
WHERE r.series_id = 'SF43936' AND r.value IS NOT NULL AND c.value IS NOT NULL
ORDER BY r.period_date"""

# Mean of millionths rounded to four places (hundreds of millionths).
SEASONAL_PROFILE = "WITH" + _FACTS + """,
m AS (SELECT month, sum(u) AS s, count(*) AS n FROM facts
      WHERE series_id = 'SP1' AND value IS NOT NULL GROUP BY month)
SELECT CAST(month AS INTEGER) AS month_number, monthname(make_date(2000, month, 1)) AS month_name,
       CAST(sign(s) * ((2 * abs(s) + 100 * n) // (2 * 100 * n)) AS DECIMAL(38,0)) * 0.0001
           AS historical_cpi_average,
       n AS years_averaged
FROM m ORDER BY historical_cpi_average DESC, month_number"""

INFLATION_ORIGIN = "WITH" + _FACTS + """
SELECT h.period, h.year, CAST(round(h.value, 2) AS DECIMAL(18,2)) AS headline_cpi,
       CAST(round(c.value, 2) AS DECIMAL(18,2)) AS core_cpi,
       CAST(round(h.value - c.value, 2) AS DECIMAL(18,2)) AS difference_headline_minus_core,
       CASE WHEN h.value > c.value THEN 'Driven by gasoline or fresh foods'
            WHEN c.value > h.value THEN 'Generalized structural inflation'
            ELSE 'Balance between both components' END AS inflation_origin
FROM facts h JOIN observation c ON c.period_id = h.period_id AND c.series_id = 'SP74665'
WHERE h.series_id = 'SP1' AND h.value IS NOT NULL AND c.value IS NOT NULL
ORDER BY h.period_date"""

INFLATION_RATE = "WITH" + _FACTS + """
SELECT n.period, n.year, CAST(round(n.value, 2) AS DECIMAL(18,2)) AS cpi_index,
       CAST(round(p.value, 2) AS DECIMAL(18,2)) AS cpi_index_year_ago,
       CASE WHEN p.u = 0 THEN NULL
            ELSE CAST(sign((n.u - p.u) * p.u)
                      * ((2 * abs((n.u - p.u) * 10000) + abs(p.u)) // (2 * abs(p.u))) AS DECIMAL(38,0)) * 0.01
       END AS annual_inflation_pct
FROM facts n JOIN facts p ON p.period_date = n.period_date - INTERVAL 12 MONTH
WHERE n.series_id = 'SP1' AND p.series_id = 'SP1' AND n.value IS NOT NULL AND p.value IS NOT NULL
ORDER BY n.period_date"""

SERIES_GAPS = r"""
WITH f AS (SELECT o.series_id, p.period_date FROM observation o JOIN period_dim p ON p.period_id = o.period_id
           WHERE o.value IS NOT NULL),
s AS (SELECT series_id, min(period_date) AS a, max(period_date) AS b FROM f GROUP BY series_id),
e AS (SELECT series_id, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS period_date FROM s)
SELECT series_id, period_date FROM e
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.series_id = e.series_id AND f.period_date = e.period_date)"""

ANNUAL_SUMMARY = """
WITH s AS (  -- sums in millionths, so that averages round exactly
  SELECT o.series_id, p.year, count(*) AS facts, CAST(sum(o.value) * 1000000 AS HUGEINT) AS total,
         min(o.value) AS lowest, max(o.value) AS highest
  FROM observation o JOIN period_dim p USING (period_id) WHERE o.value IS NOT NULL GROUP BY o.series_id, p.year
),
y AS (
  SELECT series_id, year, facts,
         CAST(sign(total) * ((2 * abs(total) + facts) // (2 * facts)) / 1000000 AS DECIMAL(18,6)) AS average, lowest, highest
  FROM s
)
SELECT y.*, CAST(round(100 * (CAST(y.average AS DOUBLE) / nullif(b.average, 0) - 1), 2) AS DECIMAL(28,2)) AS change_pct
FROM y LEFT JOIN y b ON b.series_id = y.series_id AND b.year = y.year - 1"""
