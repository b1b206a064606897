"""Reference SQL (DuckDB dialect) for the score queries of `scoring`.

The forward filter is restated as a recursive query, one step per row of a
series, carrying the last posterior across rows without a score.
"""

from decoupling.plans.series_sql import PANEL_CTES

SCORE_CTES = PANEL_CTES + """
, scores_all AS (
  SELECT date, symbol, CASE WHEN isnan(p_anom) THEN NULL ELSE p_anom END AS p_anom FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores) WHERE rn = 1
),
scores_known AS (
  SELECT date, symbol, p_anom FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE p_anom IS NOT NULL AND NOT isnan(p_anom)) WHERE rn = 1
),
scored AS (
  SELECT s.date, s.symbol, s.p_anom, f.label FROM scores_known s JOIN frame f ON f.date = s.date AND f.symbol = s.symbol
),
st AS (
  SELECT score, pos, neg,
    sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg,
    row_number() OVER (ORDER BY score DESC) - 1 AS step,
    sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM (SELECT p_anom AS score, sum(label) AS pos, count(*) - sum(label) AS neg FROM scored GROUP BY p_anom)
),
seq AS (
  SELECT date, symbol, p_anom, row_number() OVER (PARTITION BY symbol ORDER BY date) AS t FROM scores_all
),
filt AS (
  WITH RECURSIVE rec(symbol, t, date, p_anom, cn, ca) AS (
    SELECT DISTINCT symbol, 0::BIGINT, NULL::DATE, NULL::DOUBLE, 0.5::DOUBLE, 0.5::DOUBLE FROM seq
    UNION ALL
    SELECT s.symbol, s.t, s.date, s.p_anom,
      CASE WHEN s.p_anom IS NULL THEN r.cn ELSE
        (r.cn * 0.97 + r.ca * 0.15) * least(greatest(1 - s.p_anom, 1e-10), 1) /
        ((r.cn * 0.97 + r.ca * 0.15) * least(greatest(1 - s.p_anom, 1e-10), 1)
         + (r.cn * 0.03 + r.ca * 0.85) * least(greatest(s.p_anom, 1e-10), 1) + 1e-10) END,
      CASE WHEN s.p_anom IS NULL THEN r.ca ELSE
        (r.cn * 0.03 + r.ca * 0.85) * least(greatest(s.p_anom, 1e-10), 1) /
        ((r.cn * 0.97 + r.ca * 0.15) * least(greatest(1 - s.p_anom, 1e-10), 1)
         + (r.cn * 0.03 + r.ca * 0.85) * least(greatest(s.p_anom, 1e-10), 1) + 1e-10) END
    FROM rec r JOIN seq s ON s.symbol = r.symbol AND s.t = r.t + 1
  )
  SELECT date, symbol, p_anom,
    CASE WHEN p_anom IS NOT NULL THEN cn END AS post_normal,
    CASE WHEN p_anom IS NOT NULL THEN ca END AS post_anomalous
  FROM rec WHERE t > 0
),
decoded AS (
  SELECT *, CASE WHEN post_normal IS NULL THEN NULL WHEN post_anomalous > post_normal THEN 'A' ELSE 'N' END AS state FROM filt
),
marked AS (
  SELECT *, CASE WHEN post_anomalous > 0.7 THEN 1 ELSE 0 END AS above,
    sum(CASE WHEN post_anomalous > 0.7 THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM filt
),
run_lengths AS (
  SELECT *, CASE WHEN above = 1 THEN count(*) OVER (PARTITION BY symbol, run, above) ELSE 0 END AS run_len FROM marked
)
"""

SCORED_LABELS_SQL = SCORE_CTES + "SELECT date, symbol, p_anom, label FROM scored"

THRESHOLD_SCORES_SQL = """
SELECT score_id, CASE WHEN p_anom > 0.5 AND NOT isnan(p_anom) THEN 1 ELSE 0 END AS pred FROM model_scores
"""

MARKOV_FILTER_SQL = SCORE_CTES + "SELECT date, symbol, p_anom, post_normal, post_anomalous FROM filt"

DECODE_STATE_SQL = SCORE_CTES + "SELECT date, symbol, state FROM decoded"

CONSECUTIVE_FLAGS_SQL = SCORE_CTES + "SELECT date, symbol, CASE WHEN run_len >= 3 THEN 1 ELSE 0 END AS flag FROM run_lengths"

DWELL_CONFIRMATION_SQL = SCORE_CTES + "SELECT date, symbol, CASE WHEN run_len >= 5 THEN 1 ELSE 0 END AS flag FROM run_lengths"

STATE_SWITCHES_SQL = SCORE_CTES + """
, known AS (
  SELECT symbol, CASE WHEN p_anom > 0.5 THEN 1 ELSE 0 END AS raw, state,
    lag(CASE WHEN p_anom > 0.5 THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date) AS raw_prev,
    lag(state) OVER (PARTITION BY symbol ORDER BY date) AS state_prev
  FROM decoded WHERE p_anom IS NOT NULL
)
SELECT symbol, count(*) FILTER (WHERE raw <> raw_prev) AS raw_switches,
  count(*) FILTER (WHERE state <> state_prev) AS smoothed_switches
FROM known GROUP BY symbol
"""

_TRANSITIONS_TAIL = """
, pairs AS (
  SELECT s AS from_state, lead(s) OVER (PARTITION BY symbol ORDER BY date) AS to_state FROM states
),
counts AS (SELECT from_state, to_state, count(*) AS n FROM pairs WHERE to_state IS NOT NULL GROUP BY ALL),
state_grid AS (SELECT a.i AS from_state, b.i AS to_state FROM range(2) a(i), range(2) b(i)),
weighted AS (
  SELECT g.from_state, g.to_state, coalesce(c.n, 0) AS n_pairs,
    coalesce(c.n, 0) + CASE WHEN g.from_state = g.to_state THEN 22.5 ELSE 3.5 END AS w
  FROM state_grid g LEFT JOIN counts c ON c.from_state = g.from_state AND c.to_state = g.to_state
)
SELECT from_state::INTEGER AS from_state, to_state::INTEGER AS to_state, n_pairs, w / sum(w) OVER (PARTITION BY from_state) AS prob
FROM weighted
"""

TRANSITIONS_FROM_LABELS_SQL = SCORE_CTES + """
, states AS (
  SELECT f.date, f.symbol, fr.label AS s FROM features f JOIN frame fr ON fr.date = f.date AND fr.symbol = f.symbol
)""" + _TRANSITIONS_TAIL

TRANSITIONS_FROM_SCORES_SQL = SCORE_CTES + """
, states AS (
  SELECT date, symbol, CASE WHEN p_anom > 0.5 THEN 1 ELSE 0 END AS s FROM scores_all WHERE p_anom IS NOT NULL
)""" + _TRANSITIONS_TAIL

_COUNTS = """
, c AS (
  SELECT count(*) FILTER (WHERE p_anom > 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE p_anom > 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE NOT p_anom > 0.5 AND label = 1) AS fn,
         count(*) FILTER (WHERE NOT p_anom > 0.5 AND label = 0) AS tn
  FROM scored
)
"""

CONFUSION_MATRIX_SQL = SCORE_CTES + _COUNTS + """
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM c UNION ALL
SELECT 0, 1, fp FROM c UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c
"""

PRECISION_RECALL_F1_SQL = SCORE_CTES + _COUNTS + """
, pr AS (
  SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall, tp, fp, fn FROM c
)
SELECT precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  tp, fp, fn FROM pr
"""

CLASSIFICATION_REPORT_SQL = SCORE_CTES + _COUNTS + """
, m AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
    tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
    CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM m
)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f UNION ALL
SELECT '1', p1, r1, f1_1, s1 FROM f UNION ALL
SELECT 'accuracy', NULL, NULL, (tp + tn) / total, total FROM f UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f UNION ALL
SELECT 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total, (f1_0 * s0 + f1_1 * s1) / total, total FROM f
"""

ROC_AUC_SQL = SCORE_CTES + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc FROM st
"""

ROC_AUC_BINNED_SQL = SCORE_CTES + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
  (SELECT count(*) FROM scored) AS n_rows FROM st
"""

PR_AUC_SQL = SCORE_CTES + """
SELECT CASE WHEN max(P) > 0 THEN sum(pos * (tp / (tp + fp) +
  CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2.0) / max(P) END AS pr_auc
FROM st
"""

AVERAGE_PRECISION_SQL = SCORE_CTES + """
SELECT CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision FROM st
"""

PR_CURVE_SQL = SCORE_CTES + """
SELECT score AS threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM st
UNION ALL SELECT NULL, 1.0, 0.0
"""

ROC_CURVE_SQL = SCORE_CTES + """
, kept AS (
  SELECT * FROM st WHERE step = 0 OR next_pos IS NULL OR NOT (next_pos = pos AND next_neg = neg)
)
SELECT 0::BIGINT AS step, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT row_number() OVER (ORDER BY score DESC), score, fp / N, tp / P FROM kept
"""

BEST_THRESHOLD_SQL = SCORE_CTES + """
SELECT 'f1' AS metric, score AS threshold,
  2 * (tp / (tp + fp)) * (tp / P) / ((tp / (tp + fp)) + (tp / P) + 1e-10) AS value
FROM st ORDER BY value DESC, threshold ASC LIMIT 1
"""

TUNE_DECISION_RULE_SQL = SCORE_CTES + """
, taus AS (SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9]) AS tau),
g AS (
  SELECT f.date, f.symbol, t.tau, CASE WHEN f.post_anomalous > t.tau THEN 1 ELSE 0 END AS a,
    sum(CASE WHEN f.post_anomalous > t.tau THEN 0 ELSE 1 END) OVER (PARTITION BY f.symbol, t.tau ORDER BY f.date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM filt f, taus t
),
l AS (SELECT *, CASE WHEN a = 1 THEN count(*) OVER (PARTITION BY symbol, tau, run, a) ELSE 0 END AS len FROM g),
j AS (SELECT l.*, fr.label FROM l JOIN frame fr ON fr.date = l.date AND fr.symbol = l.symbol),
ks AS (SELECT unnest([1, 2, 3, 4, 5]) AS k),
c AS (
  SELECT tau, k, count(*) FILTER (WHERE label = 1 AND len >= k) AS tp, count(*) FILTER (WHERE label = 0 AND len >= k) AS fp,
    count(*) FILTER (WHERE label = 1) AS pos
  FROM j, ks GROUP BY tau, k
),
pr AS (
  SELECT tau, k, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p, CASE WHEN pos > 0 THEN tp / pos ELSE 0 END AS r FROM c
),
f1s AS (SELECT tau, k, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM pr),
best AS (SELECT * FROM f1s ORDER BY f1 DESC, tau, k LIMIT 1)
SELECT CASE WHEN f1 > 0 THEN tau ELSE 0.7 END::DOUBLE AS tau, CASE WHEN f1 > 0 THEN k ELSE 3 END::INTEGER AS k, 0 AS d,
  CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1 FROM best
"""
