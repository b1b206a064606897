"""Reference SQL (DuckDB dialect) for the feed checks and scans of `feeds` and `landing`."""

LOAD_VOL_INDEX_SQL = """
SELECT date, level AS vix FROM vol_index WHERE date IS NOT NULL AND level IS NOT NULL AND NOT isnan(level)
"""

SCAN_INDEX_SQL = """
SELECT date, level AS vix FROM vol_index
WHERE date >= (SELECT min(date) FROM vol_index) AND date < (SELECT max(date) + INTERVAL 1 DAY FROM vol_index)
"""

KEY_VIOLATIONS_SQL = """
WITH versions AS (
  SELECT date, symbol, open, high, low, close, adj_close, volume, count(*) AS n
  FROM quotes GROUP BY date, symbol, open, high, low, close, adj_close, volume
), keys AS (
  SELECT date, symbol, sum(n) AS n_rows, count(*) AS n_versions FROM versions GROUP BY date, symbol
)
SELECT date, symbol,
  CASE WHEN date IS NULL OR symbol IS NULL THEN 'null_key' WHEN n_versions = 1 THEN 'repeat' ELSE 'conflict' END AS kind,
  n_rows::BIGINT AS n_rows, n_versions::BIGINT AS n_versions
FROM keys WHERE date IS NULL OR symbol IS NULL OR n_rows > 1
"""

_LATENESS = "greatest(datediff('day', q.date, q.received_at::DATE) - 1, 0)"

LATE_ARRIVALS_SQL = f"""
WITH rows AS (
  SELECT coalesce(d.vendor, 'unknown') AS vendor,
    CASE WHEN {_LATENESS} <= 0 THEN '0' WHEN {_LATENESS} <= 2 THEN '1-2' WHEN {_LATENESS} <= 9 THEN '3-9' ELSE '10+' END AS bucket,
    q.symbol
  FROM quotes q LEFT JOIN deliveries d ON d.batch_id = q.batch_id
)
SELECT vendor, bucket, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols FROM rows GROUP BY vendor, bucket
"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH landed AS (
  SELECT q.batch_id, count(*) AS landed_rows, count(*) FILTER (WHERE {_LATENESS} >= 1) AS late_rows
  FROM quotes q GROUP BY q.batch_id
)
SELECT coalesce(d.batch_id, l.batch_id) AS batch_id, d.declared_rows,
  coalesce(l.landed_rows, 0)::BIGINT AS landed_rows, coalesce(l.late_rows, 0)::BIGINT AS late_rows,
  CASE WHEN d.batch_id IS NULL THEN 'unknown_batch' WHEN d.declared_rows = coalesce(l.landed_rows, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM deliveries d FULL OUTER JOIN landed l ON l.batch_id = d.batch_id
"""

UNION_SERIES_SQL = """
SELECT row_id, batch_id, date, symbol, open, high, low, close, adj_close, volume, received_at FROM quotes
"""

# The staged CSV ingest of the index lands exactly the rows of the direct load.
INGEST_INDEX_SQL = LOAD_VOL_INDEX_SQL
