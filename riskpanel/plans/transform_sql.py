"""Expected-result SQL (DuckDB dialect) for encoders, imputation, bins, interactions and scaling, used by the tests."""

from riskpanel.plans.feature_sql import (
    _DIFFS_CTE,
    _ONEHOT_CTE,
    _TARGET_ROWS,
    CELLS_CTE,
    SIX_INT,
    _quantised,
    _stats_select,
)

_TRAIN = """,
train_cells AS (SELECT * FROM cells WHERE customer_ID IN (SELECT customer_ID FROM default_labels))
"""

ONE_HOT_CATEGORIES_SQL = "WITH " + CELLS_CTE + """
SELECT CAST(s.statement_id AS BIGINT) AS statement_id,
       'oneHot_' || v.feature || '_' || CAST(CAST(v.value AS BIGINT) AS VARCHAR) AS feature,
       CAST(CASE WHEN s.value = v.value THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM cells s JOIN vocab v ON s.feature = v.feature
"""

_TRAIN_COUNTS = _TRAIN + """,
tc AS (SELECT feature, value, count(*) AS n FROM train_cells WHERE is_cat AND value IS NOT NULL GROUP BY feature, value)
"""

ORDINAL_ENCODE_SQL = "WITH " + CELLS_CTE + _TRAIN_COUNTS + """,
kept AS (
  SELECT * FROM (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS code
    FROM tc WHERE n >= 10
  ) WHERE code < 100
),
n_kept AS (
  SELECT f.feature, count(k.code) AS k FROM (SELECT DISTINCT feature FROM cells WHERE is_cat) f
  LEFT JOIN kept k ON f.feature = k.feature GROUP BY f.feature
)
SELECT CAST(s.statement_id AS BIGINT) AS statement_id, s.feature, CAST(coalesce(k.code, n.k) AS INTEGER) AS code
FROM cells s JOIN n_kept n ON s.feature = n.feature
LEFT JOIN kept k ON s.feature = k.feature AND s.value = k.value
WHERE s.is_cat
"""

THRESHOLD_ONE_HOT_SQL = "WITH " + CELLS_CTE + _TRAIN_COUNTS + """
SELECT CAST(s.statement_id AS BIGINT) AS statement_id,
       'oneHot_' || v.feature || '_' || CAST(CAST(v.value AS BIGINT) AS VARCHAR) AS feature,
       CAST(CASE WHEN s.value = v.value THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM cells s JOIN (SELECT feature, value FROM tc WHERE n >= 10) v ON s.feature = v.feature
"""

IMPUTE_FROM_TRAIN_SQL = "WITH " + CELLS_CTE + _TRAIN + """,
med AS (SELECT feature, median(value) AS m FROM train_cells WHERE NOT is_cat AND value IS NOT NULL GROUP BY feature)
SELECT CAST(c.statement_id AS BIGINT) AS statement_id, c.feature, coalesce(c.value, med.m) AS value, c.value IS NULL AS imputed
FROM cells c LEFT JOIN med USING (feature) WHERE NOT c.is_cat
"""

DROP_INCOMPLETE_ROWS_SQL = "WITH " + CELLS_CTE + """
SELECT * FROM (
  SELECT CAST(statement_id AS BIGINT) AS statement_id, customer_ID, CAST(count(value) AS INTEGER) AS present
  FROM cells WHERE feature NOT IN ('D_63', 'D_64') GROUP BY statement_id, customer_ID
) WHERE present >= 150
"""

_BASELINE_ROWS = """,
base AS (
""" + "\nUNION ALL\n".join(
    [
        _stats_select("cells", "", ["mean", "std_int", "min", "max", "last"], "NOT is_cat"),
        _stats_select("cells", "", ["count", "last", "nunique"], "is_cat"),
    ]
) + """
)
"""

QUANTILE_BIN_FEATURES_SQL = "WITH " + CELLS_CTE + _BASELINE_ROWS + """,
tv AS (
  SELECT feature, stat, value,
         row_number() OVER (PARTITION BY feature, stat ORDER BY value) AS pos,
         count(*) OVER (PARTITION BY feature, stat) AS n
  FROM base WHERE value IS NOT NULL AND customer_ID IN (SELECT customer_ID FROM default_labels)
),
edges AS (
  SELECT feature, stat, value AS e, j FROM tv, range(1, 10) r(j) WHERE pos = (j * n + 9) // 10
)
SELECT b.customer_ID, b.feature, b.stat,
  CAST(CASE WHEN b.value IS NULL OR NOT EXISTS (SELECT 1 FROM edges e WHERE e.feature = b.feature AND e.stat = b.stat) THEN NULL
       ELSE (SELECT count(*) FROM edges e WHERE e.feature = b.feature AND e.stat = b.stat AND e.e < b.value) END AS INTEGER) AS bin
FROM base b
"""

INTERACTION_FEATURES_SQL = "WITH " + CELLS_CTE + """,
w AS (
  SELECT customer_ID,
    avg(value) FILTER (WHERE feature = 'P_2') AS a0, avg(value) FILTER (WHERE feature = 'D_39') AS a1,
    avg(value) FILTER (WHERE feature = 'B_1') AS a2, avg(value) FILTER (WHERE feature = 'B_2') AS a3,
    avg(value) FILTER (WHERE feature = 'R_1') AS a4
  FROM cells GROUP BY customer_ID
),
names(i, name) AS (VALUES (0, 'P_2_mean'), (1, 'D_39_mean'), (2, 'B_1_mean'), (3, 'B_2_mean'), (4, 'R_1_mean'))
SELECT customer_ID, a.name || '*' || b.name AS term,
  [a0, a1, a2, a3, a4][a.i + 1] * [a0, a1, a2, a3, a4][b.i + 1] AS value
FROM w, names a, names b WHERE a.i <= b.i
"""

_BLOCKS = _ONEHOT_CTE.replace("SRC", "cells") + _DIFFS_CTE.replace("SRC", "filled") + """,
blocks AS (
""" + "\nUNION ALL\n".join(
    [
        _stats_select("onehot", "", ["mean", "std_int", "sum", "last_row"]).replace('"last_row"', '"last"'),
        _stats_select("cells", "", ["last", "nunique"], "is_cat"),
        "SELECT customer_ID, 'S_2' AS feature, 'count' AS stat, CAST(count(DISTINCT statement_id) AS DOUBLE) AS value FROM cells GROUP BY customer_ID",
        _quantised(_stats_select("filled", "", SIX_INT, "NOT is_cat")),
        _quantised(_stats_select("diffs", "", SIX_INT)),
    ]
) + """
),
sides AS (
  SELECT 'oneHot_' || feature || '_' || CAST(CAST(value AS BIGINT) AS VARCHAR) AS name
  FROM (SELECT feature, value, customer_ID IN (SELECT customer_ID FROM default_labels) AS tr FROM cells WHERE is_cat AND value IS NOT NULL)
  GROUP BY feature, value HAVING count(DISTINCT tr) = 2
),
merged AS (
  SELECT CASE WHEN customer_ID IN (SELECT customer_ID FROM default_labels) THEN 'train' ELSE 'test' END AS split,
         customer_ID, feature, stat, coalesce(value, 0.0) AS value
  FROM blocks WHERE NOT starts_with(feature, 'oneHot_') OR feature IN (SELECT name FROM sides)
)
"""

FEATURE_BLOCKS_MERGE_SQL = "WITH " + CELLS_CTE + _BLOCKS + "SELECT * FROM merged"

STANDARD_SCALE_SQL = "WITH " + CELLS_CTE + _BLOCKS + """,
st AS (SELECT feature, stat, avg(value) AS m, stddev_pop(value) AS s FROM merged WHERE split = 'train' GROUP BY feature, stat)
SELECT split, customer_ID, feature, stat, CASE WHEN s > 0 THEN (value - m) / s ELSE 0.0 END AS value
FROM merged LEFT JOIN st USING (feature, stat)
"""

del _TARGET_ROWS
