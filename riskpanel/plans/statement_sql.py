"""Expected-result SQL (DuckDB dialect) for the statement ingest, used by the tests.

The SQL states the ingest rules independently of the Spark code: trim, a
strict yyyy-MM-dd calendar date, exact text codes, one row per statement_id,
``floor(x * 100)`` for every other feature with NaN treated as NULL.
"""

# Text-to-code maps of the two text categoricals, as SQL CASE bodies.
D_63_CASE = "CASE d63t WHEN 'CR' THEN 0 WHEN 'XZ' THEN 1 WHEN 'XM' THEN 2 WHEN 'CO' THEN 3 WHEN 'CL' THEN 4 WHEN 'XL' THEN 5 END"
D_64_CASE = "CASE WHEN D_64 IS NULL THEN -1 WHEN d64t = 'O' THEN 0 WHEN d64t = '-1' THEN 1 WHEN d64t = 'R' THEN 2 WHEN d64t = 'U' THEN 3 END"

NON_FEATURES = "'customer_ID', 'S_2', 'D_63', 'D_64', 'statement_id', 'loaded_at', 'src_file', 's2t', 'd63t', 'd64t', 'dt', 'reason'"

# CTEs: distinct statements, checked rows (reason NULL when valid), valid rows.
CHECKED_STATEMENTS_CTE = r"""
dd AS (
  SELECT * FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY statement_id) = 1
),
trimmed AS (
  SELECT *,
    regexp_replace(S_2, '^\s+|\s+$', '', 'g') AS s2t,
    regexp_replace(D_63, '^\s+|\s+$', '', 'g') AS d63t,
    regexp_replace(D_64, '^\s+|\s+$', '', 'g') AS d64t
  FROM dd
),
checked AS (
  SELECT *,
    CASE
      WHEN S_2 IS NULL OR NOT regexp_full_match(s2t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR try_strptime(s2t, '%Y-%m-%d') IS NULL
           OR strftime(try_strptime(s2t, '%Y-%m-%d'), '%Y-%m-%d') <> s2t THEN 'bad_date'
      WHEN D_63 IS NULL OR d63t NOT IN ('CR', 'XZ', 'XM', 'CO', 'CL', 'XL') THEN 'bad_D_63'
      WHEN D_64 IS NOT NULL AND d64t NOT IN ('O', '-1', 'R', 'U') THEN 'bad_D_64'
    END AS reason,
    CAST(try_strptime(s2t, '%Y-%m-%d') AS DATE) AS dt
  FROM trimmed
),
valid AS (SELECT * FROM checked WHERE reason IS NULL)
"""

DENOISED_LONG_CTE = CHECKED_STATEMENTS_CTE + f""",
numeric_cells AS (
  SELECT * FROM (
    SELECT statement_id, customer_ID, dt AS S_2, COLUMNS(lambda c: c NOT IN ({NON_FEATURES}))
    FROM valid
  ) UNPIVOT INCLUDE NULLS (raw_value FOR feature IN (COLUMNS(lambda c: c NOT IN ('statement_id', 'customer_ID', 'S_2'))))
),
panel_long AS (
  SELECT CAST(statement_id AS BIGINT) AS statement_id, customer_ID, S_2, feature,
         CAST(CASE WHEN isnan(raw_value) THEN NULL ELSE floor(raw_value * 100) END AS FLOAT) AS value
  FROM numeric_cells
  UNION ALL
  SELECT CAST(statement_id AS BIGINT), customer_ID, dt, 'D_63', CAST({D_63_CASE} AS FLOAT) FROM valid
  UNION ALL
  SELECT CAST(statement_id AS BIGINT), customer_ID, dt, 'D_64', CAST({D_64_CASE} AS FLOAT) FROM valid
)
"""

DENOISED_PANEL_LONG_SQL = "WITH " + DENOISED_LONG_CTE + """
SELECT statement_id, customer_ID, S_2, feature, value FROM panel_long
"""

QUARANTINE_SQL = "WITH " + CHECKED_STATEMENTS_CTE + """
SELECT CAST(statement_id AS BIGINT) AS statement_id, customer_ID, reason,
       S_2 AS raw_S_2, D_63 AS raw_D_63, D_64 AS raw_D_64, src_file
FROM checked WHERE reason IS NOT NULL
"""

# A merge of the later batch into the earlier panel equals the ingest of the whole table.
UPSERT_MERGE_SQL = DENOISED_PANEL_LONG_SQL

STATEMENT_CSV_EXPORT_SQL = r"""
WITH c AS (SELECT statement_id, count(*) AS copies FROM card_statements GROUP BY statement_id),
one AS (SELECT DISTINCT ON (statement_id) * FROM card_statements),
txt AS (
  SELECT statement_id, column_name, string_value FROM (
    SELECT statement_id, customer_ID, S_2, D_63, D_64, src_file FROM one
  ) UNPIVOT INCLUDE NULLS (string_value FOR column_name IN (customer_ID, S_2, D_63, D_64, src_file))
),
num AS (
  SELECT statement_id, column_name, double_value FROM (
    SELECT statement_id, COLUMNS(lambda c: c NOT IN ('statement_id', 'customer_ID', 'S_2', 'D_63', 'D_64', 'src_file', 'loaded_at')) FROM one
  ) UNPIVOT INCLUDE NULLS (double_value FOR column_name IN (COLUMNS(lambda c: c <> 'statement_id')))
)
SELECT CAST(t.statement_id AS BIGINT) AS statement_id, t.column_name, CAST(c.copies AS BIGINT) AS copies, t.string_value,
       CAST(NULL AS DOUBLE) AS double_value, CAST(NULL AS TIMESTAMP) AS timestamp_value
FROM txt t JOIN c USING (statement_id)
UNION ALL
SELECT CAST(n.statement_id AS BIGINT), n.column_name, CAST(c.copies AS BIGINT), NULL, n.double_value, NULL
FROM num n JOIN c USING (statement_id)
UNION ALL
SELECT CAST(o.statement_id AS BIGINT), 'loaded_at', CAST(c.copies AS BIGINT), NULL, NULL, CAST(o.loaded_at AS TIMESTAMP)
FROM one o JOIN c USING (statement_id)
"""
