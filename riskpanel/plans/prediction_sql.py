"""Expected-result SQL (DuckDB dialect) for the prediction-file queries, used by the tests."""

from riskpanel.plans.feature_sql import CELLS_CTE, _stats_select
from riskpanel.plans.statement_sql import DENOISED_LONG_CTE

PREDICTIONS_CTE = r"""
lines AS (SELECT DISTINCT ON (src_file, customer_ID) src_file, customer_ID, prediction FROM model_predictions),
preds AS (
  SELECT regexp_replace(regexp_extract(src_file, '[^/]+$'), '\.csv$', '') AS model,
         CASE WHEN starts_with(src_file, 'shared/oof/') THEN 'oof' ELSE 'submission' END AS kind,
         customer_ID, CAST(prediction AS DOUBLE) AS prediction, src_file
  FROM lines
),
subs AS (SELECT model, customer_ID, prediction FROM preds WHERE starts_with(src_file, 'shared/submissions/')),
template AS (SELECT DISTINCT customer_ID FROM score_template),
n_files AS (SELECT count(DISTINCT model) AS n FROM subs),
usable_labels AS (SELECT DISTINCT customer_ID, CAST(target AS INTEGER) AS target FROM default_labels WHERE target IN (0, 1)),
oof AS (
  SELECT p.model, p.customer_ID, p.prediction, l.target
  FROM preds p JOIN usable_labels l USING (customer_ID)
  WHERE starts_with(p.src_file, 'shared/oof/') AND p.prediction IS NOT NULL
)
"""

PREDICTION_FILE_SCAN_SQL = "WITH " + PREDICTIONS_CTE + "SELECT model, kind, customer_ID, prediction FROM preds"

_VOTES = """,
votes AS (
  SELECT t.customer_ID,
         CAST(count(s.model) FILTER (WHERE s.prediction > 0.5 AND NOT isnan(s.prediction)) AS BIGINT) AS default_count
  FROM template t LEFT JOIN subs s USING (customer_ID) GROUP BY t.customer_ID
),
consensus AS (
  SELECT customer_ID, default_count, CAST((SELECT n FROM n_files) - default_count AS BIGINT) AS no_default_count,
         default_count / CAST((SELECT n FROM n_files) AS DOUBLE) AS default_pct
  FROM votes
)
"""

CONSENSUS_VOTE_SQL = "WITH " + PREDICTIONS_CTE + _VOTES + "SELECT * FROM consensus"

CONSENSUS_LABELS_SQL = "WITH " + PREDICTIONS_CTE + _VOTES + """
SELECT customer_ID,
       CAST(CASE WHEN default_pct > 0.9::DOUBLE THEN 1 WHEN default_pct < 1 - 0.9::DOUBLE THEN 0 ELSE -127 END AS INTEGER) AS target,
       no_default_count
FROM consensus
"""


def _clip(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 0 THEN 0.0 WHEN {x} > 1 THEN 1.0 ELSE {x} END"


def _mean(src: str) -> str:
    return f"""SELECT t.customer_ID, avg(s.prediction) AS prediction, CAST(count(s.prediction) AS INTEGER) AS models_used
FROM template t LEFT JOIN {src} s USING (customer_ID) GROUP BY t.customer_ID"""


def _rank(src: str) -> str:
    return f"""SELECT t.customer_ID, avg(r.r) AS prediction, CAST(count(r.r) AS INTEGER) AS models_used
FROM template t LEFT JOIN (
  SELECT model, customer_ID,
         (rank() OVER (PARTITION BY model ORDER BY prediction) + (count(*) OVER (PARTITION BY model, prediction) - 1) / 2.0)
         / count(*) OVER (PARTITION BY model) AS r
  FROM {src} WHERE prediction IS NOT NULL AND customer_ID IN (SELECT customer_ID FROM template)
) r USING (customer_ID) GROUP BY t.customer_ID"""


def _weighted(src: str) -> str:
    return f"""SELECT t.customer_ID,
  CASE WHEN count(s.prediction) = 2 THEN sum(s.prediction * CASE s.model WHEN 'sub_01_gbdt_depth4_seed42' THEN 0.67 ELSE 0.33 END) END AS prediction
FROM template t LEFT JOIN (SELECT * FROM {src} WHERE model IN ('sub_01_gbdt_depth4_seed42', 'sub_08_gbdt_lag_features')) s
USING (customer_ID) GROUP BY t.customer_ID"""


_CLIPPED = f""",
clipped AS (SELECT model, customer_ID, {_clip('prediction')} AS prediction FROM subs)
"""

MEAN_ENSEMBLE_SQL = "WITH " + PREDICTIONS_CTE + _mean("subs")
RANK_ENSEMBLE_SQL = "WITH " + PREDICTIONS_CTE + _rank("subs")
WEIGHTED_ENSEMBLE_SQL = "WITH " + PREDICTIONS_CTE + _weighted("subs")

BLEND_PREDICTIONS_JOB_SQL = "WITH " + PREDICTIONS_CTE + _CLIPPED + f""",
m AS ({_mean('clipped')}), r AS ({_rank('clipped')}), w AS ({_weighted('clipped')})
SELECT t.customer_ID, m.prediction AS mean_pred, r.prediction AS rank_pred, w.prediction AS weighted_pred
FROM template t JOIN m USING (customer_ID) JOIN r USING (customer_ID) JOIN w USING (customer_ID)
"""

CONFORM_TO_TEMPLATE_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT t.customer_ID, p.prediction FROM template t
LEFT JOIN (SELECT * FROM preds WHERE model = 'sub_04_leafwise_5fold') p USING (customer_ID)
"""

GLOBAL_PCT_RANK_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT model, customer_ID,
  CASE WHEN prediction IS NULL THEN NULL ELSE
    (rank() OVER (PARTITION BY model ORDER BY prediction ASC NULLS LAST)
     + (count(*) OVER (PARTITION BY model, prediction) - 1) / 2.0)
    / count(prediction) OVER (PARTITION BY model) END AS pct_rank
FROM preds
"""

SCORE_HISTOGRAM_SQL = "WITH " + PREDICTIONS_CTE + """,
s AS (SELECT model, prediction FROM preds WHERE prediction IS NOT NULL),
rng AS (SELECT model, min(prediction) AS lo, max(prediction) AS hi FROM s GROUP BY model),
b AS (
  SELECT s.model, CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((prediction - lo) / ((hi - lo) / 100.0)), 99) END AS INTEGER) AS bin
  FROM s JOIN rng USING (model)
),
grid AS (SELECT model, lo, hi, CAST(unnest(range(0, 100)) AS INTEGER) AS bin FROM rng)
SELECT g.model, g.bin, lo + g.bin * ((hi - lo) / 100.0) AS lower, lo + (g.bin + 1) * ((hi - lo) / 100.0) AS upper,
       CAST(count(b.bin) AS BIGINT) AS count
FROM grid g LEFT JOIN b ON g.model = b.model AND g.bin = b.bin
GROUP BY g.model, g.bin, lo, hi
"""

_SCAN = """,
scan AS (
  SELECT model, customer_ID, target, CASE WHEN target = 1 THEN 1 ELSE 20 END AS w,
    row_number() OVER o AS position,
    sum(CASE WHEN target = 1 THEN 1 ELSE 20 END) OVER o AS cw,
    sum(target) OVER o AS cp
  FROM oof
  WINDOW o AS (PARTITION BY model ORDER BY prediction DESC, customer_ID ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tot AS (SELECT model, count(*) AS n, sum(target) AS P, sum(w) AS T FROM scan GROUP BY model)
"""

CUMULATIVE_GAINS_SQL = "WITH " + PREDICTIONS_CTE + _SCAN + """
SELECT s.model, CAST(position AS BIGINT) AS position, customer_ID, CAST(target AS INTEGER) AS target,
       CAST(cw AS BIGINT) AS cum_weight, CAST(cp AS BIGINT) AS cum_positives,
       CASE WHEN P > 0 THEN cp / CAST(P AS DOUBLE) END AS lorenz,
       CASE WHEN T > 0 THEN cw / CAST(T AS DOUBLE) END AS random
FROM scan s JOIN tot USING (model)
"""

RISK_METRIC_SQL = "WITH " + PREDICTIONS_CTE + _SCAN + """,
parts AS (
  SELECT s.model, n, P, T,
    count(*) FILTER (WHERE target = 1 AND cw <= floor(T * 0.04)) AS captured,
    sum(CAST(w * cp AS HUGEINT)) AS wcp, sum(CAST(w * cw AS HUGEINT)) AS wcw
  FROM scan s JOIN tot USING (model) GROUP BY s.model, n, P, T
),
m AS (
  SELECT model, n, P, T, captured / CAST(P AS DOUBLE) AS capture,
    CAST(wcp AS DOUBLE) / P - CAST(wcw AS DOUBLE) / T AS gini,
    20.0 * (n - P) * (T - 19.0) / (2.0 * T) AS gini_max
  FROM parts
)
SELECT model, CAST(n AS BIGINT) AS rows, CAST(P AS BIGINT) AS positives,
  CASE WHEN P > 0 AND n > P THEN capture END AS capture,
  CASE WHEN P > 0 AND n > P THEN gini END AS gini,
  CASE WHEN P > 0 AND n > P THEN gini_max END AS gini_max,
  CASE WHEN P > 0 AND n > P THEN (gini / gini_max + capture) / 2 END AS metric
FROM m
"""

REGRESSION_METRICS_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT model, CAST(count(*) AS BIGINT) AS rows, avg((prediction - target) ^ 2) AS mse, avg(abs(prediction - target)) AS mae,
       sqrt(avg((prediction - target) ^ 2)) AS rmse,
       CASE WHEN sum((target - t_mean) ^ 2) > 0 THEN 1 - sum((prediction - target) ^ 2) / sum((target - t_mean) ^ 2) END AS r2
FROM (SELECT *, avg(target) OVER (PARTITION BY model) AS t_mean FROM oof) GROUP BY model
"""

CLASSIFICATION_METRICS_SQL = "WITH " + PREDICTIONS_CTE + """,
c AS (SELECT *, least(greatest(prediction, 1e-15), 1 - 1e-15) AS p, CASE WHEN prediction > 0.5 THEN 1 ELSE 0 END AS cls FROM oof)
SELECT model, CAST(count(*) AS BIGINT) AS rows,
  -avg(target * ln(p) + (1 - target) * ln(1 - p)) AS log_loss,
  avg(CASE WHEN cls = target THEN 1.0 ELSE 0.0 END) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0 THEN
    (count(*) FILTER (WHERE cls = 1 AND target = 1) / CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE)
     + count(*) FILTER (WHERE cls = 0 AND target = 0) / CAST(count(*) FILTER (WHERE target = 0) AS DOUBLE)) / 2 END
  AS balanced_accuracy
FROM c GROUP BY model
"""

OOF_REPORT_SQL = "WITH " + DENOISED_LONG_CTE + "," + PREDICTIONS_CTE + """
SELECT p.model, p.customer_ID, l.target, p.prediction AS oof_pred
FROM preds p LEFT JOIN usable_labels l USING (customer_ID)
WHERE starts_with(p.src_file, 'shared/oof/') AND p.customer_ID IN (SELECT customer_ID FROM valid)
"""

EXTEND_TRAINING_SET_SQL = "WITH " + CELLS_CTE + "," + PREDICTIONS_CTE + _VOTES + """,
pseudo AS (
  SELECT customer_ID, CASE WHEN default_pct > 0.9::DOUBLE THEN 1 WHEN default_pct < 1 - 0.9::DOUBLE THEN 0 ELSE -127 END AS target
  FROM consensus
),
base AS (
""" + "\nUNION ALL\n".join(
    [
        _stats_select("cells", "", ["mean", "std_int", "min", "max", "last"], "NOT is_cat"),
        _stats_select("cells", "", ["count", "last", "nunique"], "is_cat"),
    ]
) + """
)
SELECT 'train' AS source, customer_ID, feature, stat, value FROM base WHERE customer_ID IN (SELECT customer_ID FROM default_labels)
UNION ALL
SELECT 'train', l.customer_ID, 'target', 'label', CAST(l.target AS DOUBLE) FROM (SELECT DISTINCT customer_ID, target FROM default_labels) l
WHERE l.customer_ID IN (SELECT customer_ID FROM cells)
UNION ALL
SELECT 'pseudo', b.customer_ID, feature, stat, value FROM base b JOIN pseudo p USING (customer_ID)
WHERE p.target IN (0, 1) AND b.customer_ID NOT IN (SELECT customer_ID FROM default_labels)
UNION ALL
SELECT 'pseudo', customer_ID, 'target', 'label', CAST(target AS DOUBLE) FROM pseudo
WHERE target IN (0, 1) AND customer_ID NOT IN (SELECT customer_ID FROM default_labels) AND customer_ID IN (SELECT customer_ID FROM cells)
"""
