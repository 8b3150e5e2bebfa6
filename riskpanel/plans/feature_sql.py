"""Expected-result SQL (DuckDB dialect) for the feature tables, used by the tests.

Each constant states one feature table directly over the long denoised panel
with ordered aggregates and windows, independently of the Spark plans.
"""

from riskpanel.plans.statement_sql import DENOISED_LONG_CTE

# The eleven categorical statement columns.
CATEGORICAL_LIST = "'B_30', 'B_38', 'D_114', 'D_116', 'D_117', 'D_120', 'D_126', 'D_63', 'D_64', 'D_66', 'D_68'"

# Python float ``x // 0.01``: floor of the exact quotient, via the exact remainder.
def _q(x: str) -> str:
    return f"(round(({x} - {x} % 0.01::DOUBLE) / 0.01::DOUBLE) - CASE WHEN {x} % 0.01::DOUBLE < 0 THEN 1 ELSE 0 END)"


CELLS_CTE = DENOISED_LONG_CTE + f""",
cells AS (
  SELECT customer_ID, S_2, statement_id, feature, CAST(value AS DOUBLE) AS value,
         feature IN ({CATEGORICAL_LIST}) AS is_cat
  FROM panel_long
),
filled AS (
  SELECT customer_ID, S_2, statement_id, feature, is_cat,
         CASE WHEN value IS NULL AND NOT is_cat AND (feature LIKE 'S!_%' ESCAPE '!' OR feature LIKE 'P!_%' ESCAPE '!')
              THEN 0.0 ELSE value END AS value
  FROM cells
),
labels AS (SELECT DISTINCT customer_ID, CAST(target AS DOUBLE) AS target FROM default_labels WHERE target IS NOT NULL),
vocab AS (SELECT DISTINCT feature, value FROM cells WHERE is_cat AND value IS NOT NULL)
"""

LAST = "last(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL)"
FIRST = "first(value ORDER BY S_2, statement_id) FILTER (WHERE value IS NOT NULL)"


def _stats_select(src: str, prefix: str, stats: list[str], where: str = "TRUE") -> str:
    exprs = {
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "std_int": "CASE WHEN count(value) >= 2 THEN sqrt(CAST(count(value) * sum(CAST(value AS HUGEINT) * CAST(value AS HUGEINT)) - sum(CAST(value AS HUGEINT)) * sum(CAST(value AS HUGEINT)) AS DOUBLE) / CAST(count(value) * (count(value) - 1) AS DOUBLE)) END",
        "min": "min(value)",
        "max": "max(value)",
        "sum": "coalesce(sum(value), 0.0)",
        "last": LAST,
        "first": FIRST,
        "count": "CAST(count(value) AS DOUBLE)",
        "nunique": "CAST(count(DISTINCT value) AS DOUBLE)",
        "last_row": "last(value ORDER BY S_2, statement_id)",
    }
    cols = ", ".join(f"{exprs[s]} AS \"{s.replace('_int', '')}\"" for s in stats)
    names = ", ".join(f'"{s.replace("_int", "")}"' for s in stats)
    return (
        f"SELECT customer_ID, feature, stat, value FROM ("
        f"SELECT customer_ID, '{prefix}' || feature AS feature, {cols} FROM {src} WHERE {where} GROUP BY customer_ID, feature"
        f") UNPIVOT INCLUDE NULLS (value FOR stat IN ({names}))"
    )


def _quantised(select_sql: str) -> str:
    return f"SELECT customer_ID, feature, stat, {_q('value')} AS value FROM ({select_sql})"


_TARGET_ROWS = """
SELECT l.customer_ID, 'target' AS feature, 'label' AS stat, l.target AS value
FROM labels l WHERE l.customer_ID IN (SELECT customer_ID FROM cells)
"""

BASELINE_FEATURES_SQL = "WITH " + CELLS_CTE + "\n" + "\nUNION ALL\n".join(
    [
        _stats_select("cells", "", ["mean", "std_int", "min", "max", "last"], "NOT is_cat"),
        _stats_select("cells", "", ["count", "last", "nunique"], "is_cat"),
        _TARGET_ROWS,
    ]
)

LAG_FEATURES_SQL = "WITH " + CELLS_CTE + "\n" + "\nUNION ALL\n".join(
    [
        _stats_select("cells", "", ["mean", "std_int", "min", "max", "last", "first"], "NOT is_cat"),
        _stats_select("cells", "", ["count", "last", "nunique", "first"], "is_cat"),
        f"""SELECT customer_ID, feature, stat, value FROM (
              SELECT customer_ID, feature, l - f AS lag_sub, CASE WHEN f <> 0 THEN l / f END AS lag_div FROM (
                SELECT customer_ID, feature, {LAST} AS l, {FIRST} AS f FROM cells WHERE NOT is_cat GROUP BY customer_ID, feature))
            UNPIVOT INCLUDE NULLS (value FOR stat IN (lag_sub, lag_div))""",
        _TARGET_ROWS,
    ]
)

SIX = ["mean", "std", "min", "max", "sum", "last"]
FIVE = ["mean", "std", "min", "max", "sum"]
# Integer-valued inputs (denoised measures and their differences): exact standard deviation.
SIX_INT = ["mean", "std_int", "min", "max", "sum", "last"]
FIVE_INT = ["mean", "std_int", "min", "max", "sum"]

NUMERIC_FEATURE_SET_SQL = "WITH " + CELLS_CTE + "\n" + _quantised(_stats_select("filled", "", SIX_INT, "NOT is_cat"))

_ONEHOT_CTE = """,
onehot AS (
  SELECT s.customer_ID, s.S_2, s.statement_id,
         'oneHot_' || v.feature || '_' || CAST(CAST(v.value AS BIGINT) AS VARCHAR) AS feature,
         CASE WHEN s.value = v.value THEN 1.0 ELSE 0.0 END AS value
  FROM SRC s JOIN vocab v ON s.feature = v.feature
)
"""

CATEGORICAL_FEATURE_SET_SQL = "WITH " + CELLS_CTE + _ONEHOT_CTE.replace("SRC", "cells") + "\n" + "\nUNION ALL\n".join(
    [
        _stats_select("onehot", "", ["mean", "std_int", "sum", "last_row"]).replace('"last_row"', '"last"'),
        _stats_select("cells", "", ["last", "nunique"], "is_cat"),
        "SELECT customer_ID, 'S_2' AS feature, 'count' AS stat, CAST(count(DISTINCT statement_id) AS DOUBLE) AS value FROM cells GROUP BY customer_ID",
    ]
)

_DIFFS_CTE = """,
diffs AS (
  SELECT customer_ID, S_2, statement_id, 'diff_' || feature AS feature,
         value - lag(value) OVER (PARTITION BY customer_ID, feature ORDER BY S_2, statement_id) AS value
  FROM SRC WHERE NOT is_cat
)
"""

DIFF_FEATURE_SET_SQL = "WITH " + CELLS_CTE + _DIFFS_CTE.replace("SRC", "filled") + "\n" + _quantised(_stats_select("diffs", "", SIX_INT))

_ENTITY_RANK = """
SELECT statement_id, customer_ID, S_2, feature, value,
  CASE WHEN value IS NULL THEN NULL ELSE
    (rank() OVER (PARTITION BY customer_ID, feature ORDER BY value ASC NULLS LAST)
     + (count(*) OVER (PARTITION BY customer_ID, feature, value) - 1) / 2.0)
    / count(value) OVER (PARTITION BY customer_ID, feature) END AS pct_rank
FROM SRC WHERE NOT is_cat
"""

_MONTH_RANK = """
SELECT statement_id, customer_ID, S_2, strftime(S_2, '%Y-%m') AS month, feature, value,
  CASE WHEN value IS NULL THEN NULL ELSE
    (rank() OVER (PARTITION BY feature, strftime(S_2, '%Y-%m') ORDER BY value ASC NULLS LAST)
     + (count(*) OVER (PARTITION BY feature, strftime(S_2, '%Y-%m'), value) - 1) / 2.0)
    / count(value) OVER (PARTITION BY feature, strftime(S_2, '%Y-%m')) END AS pct_rank
FROM SRC WHERE NOT is_cat
"""

ENTITY_PCT_RANK_SQL = "WITH " + CELLS_CTE + "\nSELECT statement_id, customer_ID, feature, pct_rank FROM (" + _ENTITY_RANK.replace("SRC", "cells") + ")"

MONTH_PCT_RANK_SQL = "WITH " + CELLS_CTE + "\nSELECT statement_id, month, feature, pct_rank FROM (" + _MONTH_RANK.replace("SRC", "cells") + ")"

RANK_FEATURE_SET_SQL = "WITH " + CELLS_CTE + ", ranked AS (SELECT customer_ID, S_2, statement_id, feature, pct_rank AS value FROM (" + _ENTITY_RANK.replace("SRC", "filled") + "))\n" + _stats_select("ranked", "rank_", ["last"])

MONTH_RANK_FEATURE_SET_SQL = "WITH " + CELLS_CTE + ", ranked AS (SELECT customer_ID, S_2, statement_id, feature, pct_rank AS value FROM (" + _MONTH_RANK.replace("SRC", "filled") + "))\n" + _quantised(_stats_select("ranked", "ym_rank_", SIX))

ROW_DIFF_SQL = "WITH " + CELLS_CTE + """
SELECT statement_id, customer_ID, feature,
       value - lag(value) OVER (PARTITION BY customer_ID, feature ORDER BY S_2, statement_id) AS diff
FROM cells WHERE NOT is_cat
"""

_KEPT = """,
statements AS (SELECT DISTINCT customer_ID, S_2, statement_id FROM cells),
date_rank AS (
  SELECT customer_ID, S_2, statement_id,
         rank() OVER (PARTITION BY customer_ID ORDER BY S_2 DESC)
         + (count(*) OVER (PARTITION BY customer_ID, S_2) - 1) / 2.0 AS r
  FROM statements
)
"""

LAST_K_STATEMENTS_SQL = "WITH " + CELLS_CTE + _KEPT + """
SELECT CAST(k AS INTEGER) AS k, CAST(statement_id AS BIGINT) AS statement_id, customer_ID, S_2
FROM date_rank, (VALUES (3), (6)) ks(k) WHERE r <= k
"""


def _kept_cells(k: int) -> str:
    return f""",
kept{k} AS (SELECT f.* FROM filled f JOIN date_rank d USING (statement_id) WHERE d.r <= {k})
"""


FEATURE_SET_LAST3_SQL = (
    "WITH " + CELLS_CTE + _KEPT + _kept_cells(3) + _ONEHOT_CTE.replace("SRC", "kept3")
    + _DIFFS_CTE.replace("SRC", "kept3") + "\n"
    + "\nUNION ALL\n".join(
        [
            _quantised(_stats_select("kept3", "last3_", FIVE_INT, "NOT is_cat")),
            _stats_select("onehot", "last3_", ["mean", "std_int", "sum"]),
            _stats_select("kept3", "last3_", ["nunique"], "is_cat"),
            "SELECT customer_ID, 'last3_S_2' AS feature, 'count' AS stat, CAST(count(DISTINCT statement_id) AS DOUBLE) AS value FROM kept3 GROUP BY customer_ID",
            _quantised(_stats_select("diffs", "last3_", FIVE_INT)),
        ]
    )
)

FEATURE_SET_LAST6_SQL = "WITH " + CELLS_CTE + _KEPT + _kept_cells(6) + "\n" + _quantised(_stats_select("kept6", "last6_", FIVE_INT, "NOT is_cat"))

CALENDAR_FEATURES_SQL = "WITH " + CELLS_CTE + """
SELECT DISTINCT CAST(statement_id AS BIGINT) AS statement_id, customer_ID,
  CAST(year(S_2) AS INTEGER) AS year, CAST(month(S_2) AS INTEGER) AS month, CAST(day(S_2) AS INTEGER) AS day,
  CAST(isodow(S_2) - 1 AS INTEGER) AS weekday, strftime(S_2, '%Y-%m') AS year_month
FROM cells
"""
