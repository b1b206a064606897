"""Reference SQL (DuckDB dialect) for the panel and feature queries of `series`.

Each constant is a complete statement over views named after the landed tables
(`quotes`, `vol_index`). They restate the definitions in plain SQL, written
independently of the Spark plans, and the tests compare the two.
"""

# Shared definitions: latest version per key, cleaned values, trading calendar,
# dense panel before and after filling, features and labels of every panel row.
PANEL_CTES = """
WITH valid AS (
  SELECT * FROM quotes WHERE date IS NOT NULL AND symbol IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol ORDER BY received_at DESC, row_id DESC) AS rn
    FROM valid
  ) WHERE rn = 1
),
cleaned AS (
  SELECT date, symbol,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN close > 0 AND NOT isnan(close) THEN close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    volume
  FROM latest
),
cal AS (SELECT DISTINCT date FROM valid),
span AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM cleaned GROUP BY symbol),
grid AS (SELECT s.symbol, c.date FROM span s JOIN cal c ON c.date BETWEEN s.lo AND s.hi),
raw_panel AS (
  SELECT g.date, g.symbol, c.open, c.high, c.low, c.close, c.adj_close, c.volume
  FROM grid g LEFT JOIN cleaned c ON c.date = g.date AND c.symbol = g.symbol
),
panel AS (
  SELECT date, symbol,
    coalesce(last_value(open IGNORE NULLS) OVER fw, first_value(open IGNORE NULLS) OVER bw) AS open,
    coalesce(last_value(high IGNORE NULLS) OVER fw, first_value(high IGNORE NULLS) OVER bw) AS high,
    coalesce(last_value(low IGNORE NULLS) OVER fw, first_value(low IGNORE NULLS) OVER bw) AS low,
    coalesce(last_value(close IGNORE NULLS) OVER fw, first_value(close IGNORE NULLS) OVER bw) AS close,
    coalesce(last_value(adj_close IGNORE NULLS) OVER fw, first_value(adj_close IGNORE NULLS) OVER bw) AS adj_close,
    coalesce(last_value(volume IGNORE NULLS) OVER fw, first_value(volume IGNORE NULLS) OVER bw) AS volume
  FROM raw_panel
  WINDOW fw AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
bench AS (
  SELECT coalesce(max(CASE WHEN symbol = 'MKT' THEN symbol END), min(symbol)) AS b FROM valid
),
rets AS (
  SELECT date, symbol, close,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS returns,
    CASE WHEN lag(close) OVER w <> 0 AND close / lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_returns
  FROM panel
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
bench_rets AS (
  SELECT date, returns AS bench_ret FROM rets WHERE symbol = (SELECT b FROM bench)
),
index_rows AS (
  SELECT date, level AS vix FROM vol_index WHERE level IS NOT NULL AND NOT isnan(level)
),
index_days AS (
  SELECT c.date, last_value(i.vix IGNORE NULLS) OVER (ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vix
  FROM cal c LEFT JOIN index_rows i ON i.date = c.date
),
index_delta AS (
  SELECT date, vix, vix - lag(vix) OVER (ORDER BY date) AS vix_delta FROM index_days
),
f1 AS (
  SELECT r.date, r.symbol, r.close, r.returns, r.log_returns, b.bench_ret, d.vix, d.vix_delta,
    stddev_samp(r.returns) OVER w20 AS volatility,
    regr_count(r.returns, b.bench_ret) OVER w60 AS n60,
    regr_sxy(r.returns, b.bench_ret) OVER w60 AS sxy,
    regr_sxx(r.returns, b.bench_ret) OVER w60 AS sxx,
    regr_syy(r.returns, b.bench_ret) OVER w60 AS syy
  FROM rets r LEFT JOIN bench_rets b ON b.date = r.date LEFT JOIN index_delta d ON d.date = r.date
  WINDOW w20 AS (PARTITION BY r.symbol ORDER BY r.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY r.symbol ORDER BY r.date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
f2 AS (
  SELECT *, CASE WHEN symbol <> (SELECT b FROM bench) AND n60 >= 30 AND sxx > 0 AND syy > 0
                 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS rolling_corr
  FROM f1
),
f3 AS (
  SELECT *,
    CASE WHEN rolling_corr IS NOT NULL AND stddev_samp(rolling_corr) OVER w120 > 0
         THEN (rolling_corr - avg(rolling_corr) OVER w120) / stddev_samp(rolling_corr) OVER w120 END AS corr_zscore,
    CASE WHEN volatility IS NOT NULL AND stddev_samp(volatility) OVER w120 > 0
         THEN (volatility - avg(volatility) OVER w120) / stddev_samp(volatility) OVER w120 END AS vol_zscore,
    rolling_corr - lag(rolling_corr, 10) OVER w AS corr_delta
  FROM f2
  WINDOW w120 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW),
         w AS (PARTITION BY symbol ORDER BY date)
),
f4 AS (
  SELECT *, CASE WHEN rolling_corr < 0.1 AND corr_delta < -0.3 THEN 1 ELSE 0 END AS trigger FROM f3
),
frame AS (
  SELECT *, max(trigger) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS label FROM f4
),
features AS (
  SELECT date, symbol, returns, log_returns, volatility, rolling_corr, corr_zscore, vol_zscore, vix, vix_delta
  FROM frame
  WHERE symbol <> (SELECT b FROM bench) AND returns IS NOT NULL AND log_returns IS NOT NULL AND volatility IS NOT NULL
    AND rolling_corr IS NOT NULL AND corr_zscore IS NOT NULL AND vol_zscore IS NOT NULL AND vix IS NOT NULL
)
"""

LOAD_QUOTES_SQL = PANEL_CTES + "SELECT date, symbol, open, high, low, close, adj_close, volume FROM panel"

# The staged CSV ingest of prices lands exactly the rows of the direct load.
INGEST_PRICES_SQL = LOAD_QUOTES_SQL

MISSING_COUNT_SQL = PANEL_CTES + """
SELECT b.column_name, b.n AS before, a.n AS after FROM (
  SELECT 'open' AS column_name, count(*) FILTER (WHERE open IS NULL) AS n FROM raw_panel UNION ALL
  SELECT 'high', count(*) FILTER (WHERE high IS NULL) FROM raw_panel UNION ALL
  SELECT 'low', count(*) FILTER (WHERE low IS NULL) FROM raw_panel UNION ALL
  SELECT 'close', count(*) FILTER (WHERE close IS NULL) FROM raw_panel UNION ALL
  SELECT 'adj_close', count(*) FILTER (WHERE adj_close IS NULL) FROM raw_panel UNION ALL
  SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM raw_panel) b
JOIN (
  SELECT 'open' AS column_name, count(*) FILTER (WHERE open IS NULL) AS n FROM panel UNION ALL
  SELECT 'high', count(*) FILTER (WHERE high IS NULL) FROM panel UNION ALL
  SELECT 'low', count(*) FILTER (WHERE low IS NULL) FROM panel UNION ALL
  SELECT 'close', count(*) FILTER (WHERE close IS NULL) FROM panel UNION ALL
  SELECT 'adj_close', count(*) FILTER (WHERE adj_close IS NULL) FROM panel UNION ALL
  SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM panel) a
ON a.column_name = b.column_name
"""

FORWARD_FILL_SQL = PANEL_CTES + """
SELECT date, symbol, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled FROM raw_panel
"""

BACKWARD_FILL_SQL = PANEL_CTES + """
SELECT date, symbol, first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS close_filled FROM raw_panel
"""

INTERPOLATE_LINEAR_SQL = PANEL_CTES + """
, numbered AS (
  SELECT date, symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM raw_panel
), known AS (
  SELECT *,
    max(CASE WHEN close IS NOT NULL THEN i END) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
    min(CASE WHEN close IS NOT NULL THEN i END) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM numbered
)
SELECT k.date, k.symbol,
  CASE WHEN k.close IS NOT NULL THEN k.close
       WHEN k.a IS NULL THEN NULL
       WHEN k.b IS NULL THEN pa.close
       ELSE pa.close + (pb.close - pa.close) * (k.i - k.a) / (k.b - k.a) END AS close_filled
FROM known k
LEFT JOIN numbered pa ON pa.symbol = k.symbol AND pa.i = k.a
LEFT JOIN numbered pb ON pb.symbol = k.symbol AND pb.i = k.b
"""

SIMPLE_RETURNS_SQL = PANEL_CTES + "SELECT date, symbol, returns FROM rets"

LOG_RETURNS_SQL = PANEL_CTES + "SELECT date, symbol, log_returns FROM rets"

ROLLING_VOLATILITY_SQL = PANEL_CTES + "SELECT date, symbol, volatility FROM frame"

ALIGN_BENCHMARK_SQL = PANEL_CTES + """
SELECT r.date, r.symbol, r.returns AS ret, b.bench_ret FROM rets r LEFT JOIN bench_rets b ON b.date = r.date
"""

ROLLING_CORRELATION_SQL = PANEL_CTES + "SELECT date, symbol, rolling_corr FROM frame"

ROLLING_ZSCORE_SQL = PANEL_CTES + "SELECT date, symbol, corr_zscore, vol_zscore FROM frame"

ATTACH_INDEX_SQL = PANEL_CTES + "SELECT p.date, p.symbol, d.vix FROM panel p LEFT JOIN index_days d ON d.date = p.date"

INDEX_DELTA_SQL = PANEL_CTES + "SELECT date, vix, vix_delta FROM index_delta"

CORRELATION_DELTA_SQL = PANEL_CTES + "SELECT date, symbol, corr_delta FROM frame"

BREAKDOWN_TRIGGER_SQL = PANEL_CTES + "SELECT date, symbol, trigger FROM frame"

BREAKDOWN_LABELS_SQL = PANEL_CTES + "SELECT date, symbol, label FROM frame"

BREAKDOWN_VIEW_SQL = PANEL_CTES + "SELECT date, symbol, rolling_corr, label FROM frame"

FEATURE_JOB_SQL = PANEL_CTES + "SELECT * FROM features"

DROP_INCOMPLETE_SQL = PANEL_CTES + """
SELECT f.symbol, count(*) AS rows_in, count(k.symbol) AS rows_kept
FROM frame f LEFT JOIN features k ON k.date = f.date AND k.symbol = f.symbol
GROUP BY f.symbol
"""

FEATURE_VECTOR_SQL = PANEL_CTES + """
SELECT date, symbol, [returns, log_returns, volatility, rolling_corr, corr_zscore, vol_zscore, vix, vix_delta] AS features
FROM features
"""

SLICE_SERIES_SQL = PANEL_CTES + """
, top AS (
  SELECT symbol, min(date) AS first FROM panel WHERE symbol <> (SELECT b FROM bench)
  GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
)
SELECT p.* FROM panel p JOIN top t ON p.symbol = t.symbol
WHERE p.date BETWEEN t.first AND t.first + INTERVAL 365 DAY
"""
