"""Expected-result SQL (DuckDB dialect) for profiles, keys, leaderboards and splits, used by the tests."""

from riskpanel.plans.statement_sql import DENOISED_LONG_CTE

_META = "'customer_ID', 'S_2', 'D_63', 'D_64', 'statement_id', 'loaded_at', 'src_file'"

NULL_PROFILE_SQL = """
WITH n AS (SELECT count(*) - count(COLUMNS(*)) FROM card_statements),
nn AS (SELECT count_if(coalesce(typeof(COLUMNS(*)) IN ('DOUBLE', 'FLOAT') AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)), false)) FROM card_statements),
nl AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (null_count FOR column_name IN (COLUMNS(*)))),
nnl AS (SELECT column_name, coalesce(nan_count, 0) AS nan_count FROM nn UNPIVOT INCLUDE NULLS (nan_count FOR column_name IN (COLUMNS(*)))),
r AS (SELECT count(*) AS rows FROM card_statements)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(nan_count AS BIGINT) AS nan_count,
       CAST(rows AS BIGINT) AS rows, (null_count + nan_count) / CAST(rows AS DOUBLE) AS missing_share
FROM nl JOIN nnl USING (column_name), r
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH cells AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM (
    SELECT COLUMNS(lambda c: c NOT IN ({_META})) FROM card_statements
  ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max
FROM cells GROUP BY column_name
UNION ALL
SELECT '*', CAST(count(*) AS BIGINT), NULL, NULL, NULL, NULL FROM card_statements
"""

CLASS_BALANCE_SQL = """
WITH l AS (SELECT DISTINCT customer_ID, target FROM default_labels)
SELECT CAST(target AS INTEGER) AS target, CAST(count(*) AS BIGINT) AS customers,
       count(*) / CAST((SELECT count(*) FROM l) AS DOUBLE) AS share
FROM l GROUP BY target
"""

CLEAN_LABELS_SQL = """
SELECT DISTINCT customer_ID, CAST(target AS INTEGER) AS target FROM default_labels WHERE target IN (0, 1)
"""

STATEMENT_TIME_RANGE_SQL = "WITH " + DENOISED_LONG_CTE + """,
p AS (
  SELECT v.customer_ID, v.dt, v.statement_id,
    CASE WHEN v.customer_ID IN (SELECT customer_ID FROM default_labels) THEN 'train'
         WHEN v.customer_ID IN (SELECT customer_ID FROM score_template) THEN 'test' ELSE 'other' END AS period
  FROM valid v
)
SELECT period, min(dt) AS first_date, max(dt) AS last_date, CAST(count(DISTINCT statement_id) AS BIGINT) AS statements,
       CAST(count(DISTINCT customer_ID) AS BIGINT) AS customers
FROM p GROUP BY period
"""

EDA_SUMMARY_SQL = "WITH " + DENOISED_LONG_CTE + f""",
miss AS (
  SELECT count_if(value IS NULL OR isnan(value)) AS m FROM (
    SELECT COLUMNS(lambda c: c NOT IN ({_META})) FROM card_statements
  ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
lab AS (SELECT DISTINCT customer_ID, target FROM default_labels)
SELECT
  CAST((SELECT count(*) FROM card_statements) AS BIGINT) AS rows,
  CAST((SELECT count(DISTINCT statement_id) FROM card_statements) AS BIGINT) AS statements,
  CAST((SELECT count(DISTINCT customer_ID) FROM card_statements) AS BIGINT) AS customers,
  CAST((SELECT count(DISTINCT customer_ID) FROM lab) AS BIGINT) AS labelled,
  CAST((SELECT count(*) FROM score_template) AS BIGINT) AS template,
  (SELECT count(DISTINCT customer_ID) FILTER (WHERE target = 1) / CAST(count(DISTINCT customer_ID) AS DOUBLE) FROM lab) AS positive_share,
  (SELECT min(dt) FROM valid) AS first_date,
  (SELECT max(dt) FROM valid) AS last_date,
  (SELECT m FROM miss) / (186.0 * (SELECT count(*) FROM card_statements)) AS missing_share
"""

CUSTOMER_SURROGATE_KEY_SQL = """
SELECT DISTINCT customer_ID, md5(customer_ID) AS key_md5, CAST(('0x' || substr(md5(customer_ID), 1, 15)) AS BIGINT) AS key_long
FROM card_statements
"""

TRIAL_LEADERBOARD_SQL = """
WITH t AS (SELECT DISTINCT ON (trial_id) * FROM tuning_trials),
c AS (SELECT * FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, trial_number ASC, trial_id ASC) AS rank FROM c)
SELECT study, CAST(rank AS INTEGER) AS rank, CAST(trial_id AS BIGINT) AS trial_id, CAST(trial_number AS BIGINT) AS trial_number,
       value, params, duration_s, CAST(started_at AS TIMESTAMP) AS started_at
FROM r WHERE rank <= 20
"""

# Labelled customers and the seeded 60-bit hash: the first 15 hex digits of md5('<seed>:<id>').
_LABELLED = "WITH " + DENOISED_LONG_CTE + """,
lc AS (
  SELECT customer_ID, CAST(min(target) AS INTEGER) AS target FROM default_labels
  WHERE customer_ID IN (SELECT customer_ID FROM valid) GROUP BY customer_ID
)
"""


def _hash(seed: int) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || customer_ID), 1, 15)) AS BIGINT)"


KFOLD_ASSIGN_SQL = _LABELLED + f"SELECT customer_ID, CAST({_hash(42)} % 5 AS INTEGER) AS fold FROM lc"

STRATIFIED_KFOLD_ASSIGN_SQL = _LABELLED + f"""
SELECT customer_ID, target,
  CAST((row_number() OVER (PARTITION BY target ORDER BY {_hash(6474)}, customer_ID) - 1) % 2 AS INTEGER) AS fold
FROM lc
"""

HOLDOUT_SPLIT_SQL = _LABELLED + f"""
SELECT f.fraction, customer_ID, {_hash(42)} / CAST(1152921504606846976 AS DOUBLE) < f.fraction AS is_train
FROM lc, (VALUES (0.8::DOUBLE), (0.5::DOUBLE)) f(fraction)
"""

ORDERED_SPLIT_SQL = _LABELLED + """
SELECT customer_ID, CAST(position AS BIGINT) AS position, position <= floor(0.7 * n) AS is_train
FROM (SELECT customer_ID, row_number() OVER (ORDER BY customer_ID) AS position, count(*) OVER () AS n FROM lc)
"""

EXACT_SUBSAMPLE_SQL = _LABELLED + f"""
SELECT customer_ID FROM (
  SELECT customer_ID, row_number() OVER (ORDER BY {_hash(42)}, customer_ID) AS position, count(*) OVER () AS n FROM lc
) WHERE position <= floor(0.3 * n)
"""

CLASS_REBALANCE_SQL = _LABELLED + """,
c AS (SELECT target, count(*) AS n FROM lc GROUP BY target)
SELECT customer_ID, lc.target, (SELECT max(n) FROM c) / CAST(c.n AS DOUBLE) AS weight
FROM lc JOIN c USING (target)
"""

HOT_CUSTOMER_PROFILE_SQL = "WITH " + DENOISED_LONG_CTE + """,
per_day AS (SELECT customer_ID, dt, count(*) AS n FROM valid GROUP BY customer_ID, dt),
per_customer AS (
  SELECT customer_ID, CAST(sum(n) AS BIGINT) AS statements, CAST(count(*) AS BIGINT) AS days, CAST(max(n) AS BIGINT) AS max_per_day
  FROM per_day GROUP BY customer_ID
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY statements DESC, customer_ID ASC) AS INTEGER) AS rank,
         customer_ID, statements, days, max_per_day
  FROM per_customer
) WHERE rank <= 20
"""
