"""Statement ingest: raw files to the denoised panel and the quarantine table.

``run_denoise_ingest`` is the batch job (input and output paths are
arguments; a rerun overwrites its outputs).  The other functions read the
tables of a data folder and return DataFrames for inspection or chaining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators.clean import (
    denoise,
    denoised_panel,
    distinct_statements,
    panel_long,
    quarantine,
    rejection_reason,
)
from riskpanel.session import scratch_path
from riskpanel.sources.statements import read_raw_statements, schema_from_dictionary
from riskpanel.sources.tables import read_table, table_path
from riskpanel.spec import STATEMENT_ID, PanelSpec


def raw_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statements of a data folder, read with the schema declared by its feature dictionary."""
    schema = schema_from_dictionary(read_table(spark, data_dir, "feature_dictionary"))
    return read_raw_statements(spark, table_path(data_dir, "card_statements"), schema)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denoised panel computed from the raw statements of a data folder."""
    return denoised_panel(raw_statements(spark, data_dir))


def panel_spec(df: DataFrame) -> PanelSpec:
    return PanelSpec.from_schema(df.schema)


def run_denoise_ingest(
    spark: SparkSession, raw_path: str, dictionary_path: str, panel_out: str, quarantine_out: str
) -> tuple[str, str]:
    """Batch job: validate, de-duplicate and denoise raw statement files; write panel and quarantine.

    Both outputs are overwritten, so a rerun replaces them without duplicates.
    """
    schema = schema_from_dictionary(spark.read.parquet(dictionary_path))
    raw = read_raw_statements(spark, raw_path, schema)
    # Both outputs come from one de-duplicated read of the raw files.
    distinct = distinct_statements(raw).persist()
    denoise(distinct.filter(rejection_reason(distinct).isNull()), PanelSpec.from_schema(schema)).write.mode(
        "overwrite"
    ).parquet(panel_out)
    quarantine(distinct).write.mode("overwrite").parquet(quarantine_out)
    distinct.unpersist()
    return panel_out, quarantine_out


def statement_denoise_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into fresh scratch folders and return the written panel, one row per feature."""
    out = scratch_path(spark, "denoise_ingest")
    panel_out, _ = run_denoise_ingest(
        spark,
        table_path(data_dir, "card_statements"),
        table_path(data_dir, "feature_dictionary"),
        f"{out}/panel",
        f"{out}/quarantine",
    )
    written = spark.read.parquet(panel_out)
    return panel_long(written, PanelSpec.from_schema(written.schema))


def statement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statements that fail validation, with the first reason (written, then read back)."""
    out = scratch_path(spark, "quarantine")
    quarantine(raw_statements(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- CSV export and merges

TEXT_COLUMNS = ("customer_ID", "S_2", "D_63", "D_64", "src_file")


def export_statements_csv(raw: DataFrame, path: str) -> str:
    """Write raw statements as headed CSV without an index, losslessly.

    Surrounding white space is kept, NULL and empty text stay distinct, NaN is
    written as ``NaN`` and timestamps keep microseconds.
    """
    (
        raw.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return path


def read_statements_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def statement_csv_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export statements to CSV, read them back with the table's schema, one row per statement and column."""
    raw = read_table(spark, data_dir, "card_statements")
    path = export_statements_csv(raw, out or scratch_path(spark, "statements_csv"))
    back = read_statements_csv(spark, path, raw.schema)
    copies = back.groupBy(STATEMENT_ID).agg(F.count(F.lit(1)).alias("copies"))
    one = back.dropDuplicates([STATEMENT_ID]).join(copies, STATEMENT_ID)
    cols = [c for c in raw.columns if c != STATEMENT_ID]
    dtypes = dict(raw.dtypes)
    structs = []
    for c in cols:
        t = dtypes[c]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c) if t == "string" else F.lit(None).cast("string")).alias("string_value"),
                (F.col(c).cast("double") if t in ("double", "float") else F.lit(None).cast("double")).alias("double_value"),
                (F.col(c).cast("timestamp") if t.startswith("timestamp") else F.lit(None).cast("timestamp")).alias("timestamp_value"),
            )
        )
    return one.select(F.col(STATEMENT_ID).cast("long").alias("statement_id"), F.col("copies").cast("long"), F.inline(F.array(*structs))).select(
        "statement_id", "column_name", "copies", "string_value", "double_value", "timestamp_value"
    )


def statement_upsert_merge(spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01 00:00:00") -> DataFrame:
    """Denoise statements loaded before ``cutoff`` into a table, then merge the later batch into it twice.

    The second merge of the same batch must leave the table unchanged.
    """
    from riskpanel.operators.merge import upsert, write_version

    raw = raw_statements(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp")
    loaded = F.col("loaded_at").cast("timestamp")
    out = scratch_path(spark, "upsert")
    current = write_version(denoised_panel(raw.filter(loaded < cut)), f"{out}/v0")
    batch = denoised_panel(raw.filter(loaded >= cut))
    once = write_version(upsert(current, batch, STATEMENT_ID), f"{out}/v1")
    twice = write_version(upsert(once, batch, STATEMENT_ID), f"{out}/v2")
    return panel_long(twice, PanelSpec.from_schema(twice.schema))


def load_delivery_folders(spark: SparkSession, folders: list[str], schema, out: str) -> DataFrame:
    """Read all delivery folders as one table, write it to ``out``, and report what each folder of origin brought.

    Nothing is validated or de-duplicated: every delivered row counts.
    """
    read_raw_statements(spark, folders, schema).write.mode("overwrite").parquet(out)
    rows = spark.read.schema(schema).parquet(out)
    folder = F.when(F.col("src_file").contains("/"), F.regexp_replace("src_file", r"(?s)/[^/]*\z", "")).otherwise("")
    return rows.groupBy(folder.alias("folder")).agg(
        F.count_distinct("src_file").alias("files"),
        F.count("*").alias("rows"),
        F.count_distinct(STATEMENT_ID).alias("statements"),
        F.count_distinct("customer_ID").alias("customers"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
