"""Reference SQL (DuckDB dialect) for the training data and report queries of `jobs` and `training`."""

from decoupling.plans.series_sql import PANEL_CTES

TRAINING_CTES = PANEL_CTES + """
, training AS (
  SELECT f.*, fr.label FROM features f JOIN frame fr ON fr.date = f.date AND fr.symbol = f.symbol
),
dates AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS r, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM training)
),
split AS (
  SELECT t.*, CASE WHEN d.r < floor(d.n * 0.7) THEN 'train' WHEN d.r < floor(d.n * 0.85) THEN 'validation' ELSE 'test' END AS split
  FROM training t JOIN dates d ON d.date = t.date
)
"""

TRAINING_SET_SQL = TRAINING_CTES + """
SELECT date, symbol, returns, log_returns, volatility, rolling_corr, corr_zscore, vol_zscore, vix, vix_delta, label FROM training
"""

CHRONOLOGICAL_SPLIT_SQL = TRAINING_CTES + "SELECT date, symbol, split FROM split"

CLASS_BALANCE_SQL = TRAINING_CTES + """
SELECT split, count(*) AS n_rows, count(DISTINCT date) AS n_dates, avg(label) AS positive_rate FROM split GROUP BY split
UNION ALL
SELECT NULL, count(*), count(DISTINCT date), avg(label) FROM split
"""

PANEL_EXTENT_SQL = PANEL_CTES + """
SELECT count(DISTINCT symbol) AS n_symbols, count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date FROM panel
"""

CORRELATION_TIMELINE_SQL = PANEL_CTES + """
SELECT symbol AS series, date, rolling_corr AS value FROM features
UNION ALL
SELECT 'vix', date, any_value(vix) FROM features GROUP BY date
"""

QUANTILE_LABELS_SQL = PANEL_CTES + """
, q AS (SELECT quantile_cont(volatility, 0.8) AS q FROM features)
SELECT f.date, f.symbol, q.q, CASE WHEN f.rolling_corr < 0.2 AND f.volatility > q.q THEN 1 ELSE 0 END AS label
FROM features f, q
"""
