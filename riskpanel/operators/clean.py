"""Validation, de-duplication and denoising of raw statements; label cleaning.

Raw statements arrive with text dates, two text-coded categoricals, NaN mixed
with NULL, and repeated deliveries of the same statement.  The denoised panel
keeps one row per valid ``statement_id`` with a real ``DATE`` column, integer
codes for the text categoricals and every other feature quantised to the
integer hidden under hundredths plus noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.scalar import denoise_value
from riskpanel.spec import D_63_CODES, D_64_CODES, D_64_NULL_CODE, DATE, KEY, STATEMENT_ID, PanelSpec

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_ws(c: Column) -> Column:
    """Strip surrounding white space of any kind (``trim`` only strips blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parsed_date(raw: Column) -> Column:
    """The statement date when the trimmed text is a real calendar date written yyyy-MM-dd, else NULL."""
    s = trim_ws(raw)
    d = F.try_to_date(s, "yyyy-MM-dd")
    ok = s.rlike(DATE_PATTERN) & d.isNotNull() & (F.date_format(d, "yyyy-MM-dd") == s)
    return F.when(ok, d)


def _code_map(mapping: dict[str, int]) -> Column:
    """Literal text-to-code map (a handful of entries, inlined into the plan)."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def rejection_reason(df: DataFrame) -> Column:
    """First failing check: 'bad_date', 'bad_D_63', 'bad_D_64'; NULL for a valid row."""
    d63 = trim_ws(F.col("D_63"))
    d64 = trim_ws(F.col("D_64"))
    bad_date = parsed_date(F.col(DATE)).isNull()
    bad_63 = F.col("D_63").isNull() | ~d63.isin(*D_63_CODES)
    bad_64 = F.col("D_64").isNotNull() & ~d64.isin(*D_64_CODES)
    return (
        F.when(bad_date, F.lit("bad_date"))
        .when(bad_63, F.lit("bad_D_63"))
        .when(bad_64, F.lit("bad_D_64"))
    )


def distinct_statements(raw: DataFrame) -> DataFrame:
    """Repeated deliveries are identical rows with the same statement_id: keep one.

    Hash-partitions on statement_id, which is unique per statement, so no key is hot.
    A window sorts whole rows once, after the exchange; an aggregate of all their
    columns would sort them before it as well.
    """
    same = Window.partitionBy(STATEMENT_ID).orderBy(STATEMENT_ID)
    return raw.withColumn("_copy", F.lag(F.lit(True)).over(same)).filter(F.col("_copy").isNull()).drop("_copy")


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per distinct invalid statement with its first failing check and raw values."""
    dd = distinct_statements(raw.select(STATEMENT_ID, KEY, DATE, "D_63", "D_64", "src_file"))
    return (
        dd.select(
            F.col(STATEMENT_ID).cast("long").alias("statement_id"),
            F.col(KEY).alias("customer_ID"),
            rejection_reason(dd).alias("reason"),
            F.col(DATE).alias("raw_S_2"),
            F.col("D_63").alias("raw_D_63"),
            F.col("D_64").alias("raw_D_64"),
            F.col("src_file"),
        ).filter(F.col("reason").isNotNull())
    )


def denoise(valid: DataFrame, spec: PanelSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``select``: parse the date, code D_63/D_64, quantise every other feature to float; ``keep`` stays as it is."""
    cols = [F.col(KEY), parsed_date(F.col(DATE)).alias(DATE), F.col(STATEMENT_ID).cast("long").alias(STATEMENT_ID)]
    for c in spec.features:
        if c == "D_63":
            cols.append(_code_map(D_63_CODES)[trim_ws(F.col(c))].cast("tinyint").alias(c))
        elif c == "D_64":
            code = F.when(F.col(c).isNull(), F.lit(D_64_NULL_CODE)).otherwise(_code_map(D_64_CODES)[trim_ws(F.col(c))])
            cols.append(code.cast("tinyint").alias(c))
        else:
            cols.append(denoise_value(F.col(c)).cast("float").alias(c))
    return valid.select(*cols, *keep)


def denoised_panel(raw: DataFrame, spec: PanelSpec | None = None) -> DataFrame:
    """Raw statements to the denoised panel: denoise, de-duplicate, keep valid rows.

    Denoised rows compress to a third, so they are the ones to be shuffled.
    """
    spec = spec or PanelSpec.from_schema(raw.schema)
    rows = denoise(raw.withColumn("_valid", rejection_reason(raw).isNull()), spec, keep=("_valid",))
    return distinct_statements(rows).filter(F.col("_valid")).drop("_valid")


def panel_long(panel: DataFrame, spec: PanelSpec, value_type: str = "float") -> DataFrame:
    """Unpivot the wide panel to one row per statement and feature (a Generate, no shuffle)."""
    feats = list(spec.features)
    stacked = ", ".join(f"'{f}', CAST(`{f}` AS {value_type})" for f in feats)
    return panel.selectExpr(
        STATEMENT_ID, KEY, DATE, f"stack({len(feats)}, {stacked}) AS (feature, value)"
    )


def clean_labels(labels: DataFrame, key: str = KEY, label: str = "target") -> DataFrame:
    """One numeric 0/1 label per customer; unparsable, non-binary and NULL labels are dropped."""
    t = F.col(label).cast("string").try_cast("double")
    return (
        labels.select(F.col(key).alias(key), t.alias("_t"))
        .filter(F.col("_t").isin(0.0, 1.0) & F.col(key).isNotNull())
        .select(key, F.col("_t").cast("int").alias(label))
        .dropDuplicates([key, label])
    )
