"""End-to-end batch jobs.  Input and output locations are arguments; reruns overwrite their outputs.

Each ``*_job`` function runs a whole flow and writes its tables; the matching
``(spark, data_dir)`` function runs it over a data folder into fresh folders
under the shared checkpoint location and returns the job's final table.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.scalar import clip
from riskpanel.operators import boosting as bt
from riskpanel.operators import encode as enc
from riskpanel.operators import ensemble as ens
from riskpanel.operators import features as fx
from riskpanel.operators import models as ml
from riskpanel.operators import split as sp
from riskpanel.operators import transform as tf
from riskpanel.operators.histories import feature_pairs, feature_rows, history_arrays
from riskpanel.plans import modeling as md
from riskpanel.plans.predictions import extend_training_set, write_csv
from riskpanel.plans.statements import run_denoise_ingest
from riskpanel.session import scratch_path, stored
from riskpanel.sources.tables import read_table, table_path
from riskpanel.spec import KEY, STATEMENT_ID, PanelSpec

FEATURE_SETS = ("num", "cat", "diff", "rank_num", "ym_rank_num", "last3_num", "last3_cat", "last3_diff", "last6_num")


def _ingest(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    run_denoise_ingest(
        spark, table_path(data_dir, "card_statements"), table_path(data_dir, "feature_dictionary"),
        f"{out}/panel", f"{out}/quarantine",
    )
    return spark.read.parquet(f"{out}/panel")


# --------------------------------------------------------------------------- hand-built feature sets


def feature_set_tables(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """The nine hand-built tables over one shared keyed base, tagged by table name and split."""
    spec = PanelSpec.from_schema(panel.schema)
    vocab = fx.fit_vocabulary(panel, spec.categorical)
    base = fx.cluster_by_entity(panel).persist()
    builds = {
        "num": lambda p, h: fx.numeric_stats(fx.fill_zero_families(p, spec), spec, "", fx.SIX),
        "cat": lambda p, h: fx.categorical_stats(p, spec, vocab),
        "diff": lambda p, h: fx.diff_stats(fx.fill_zero_families(p, spec), spec, "", fx.SIX, h),
        **fx.last3_builds(spec, vocab),
        "last6_num": fx.last6_build(spec),
        "rank_num": fx.rank_build(spec),
    }
    blocks = {
        "num": [fx.measure_block(spec, "", fx.SIX)],
        "cat": fx.category_blocks(spec, vocab),
        "diff": [fx.measure_block(spec, "", fx.SIX, changes=True)],
        **fx.last3_blocks(spec, vocab),
        "last6_num": [fx.measure_block(spec, "last6_", fx.FIVE, recent=6)],
        "rank_num": [fx.rank_block(spec)],
    }
    # One pass over each history fills eight tables; the ninth ranks customers against each other.
    names = [(name, *pair) for name, some in blocks.items() for pair in feature_pairs(some)]
    every = [b for some in blocks.values() for b in some]
    arrays = history_arrays(base.normal, every, feature_pairs(every))
    out = feature_rows(arrays, names, columns=("feature_set", "feature", "stat"))
    months = fx.month_rank_feature_set(base.rows(), spec).withColumn("feature_set", F.lit("ym_rank_num"))
    out = out.unionByName(months)
    if base.hot is not None:
        for name, build in builds.items():
            out = out.unionByName(build(base.hot, True).withColumn("feature_set", F.lit(name)))
    keyed = tf.with_split(out, labels)
    return keyed.select("feature_set", "split", KEY, "feature", "stat", "value")


def manual_feature_sets_job(spark: SparkSession, panel_path: str, labels_path: str, out: str) -> str:
    """Write the nine tables per split as Parquet under ``out/feature_set=<name>/split=<split>``."""
    tables = feature_set_tables(spark.read.parquet(panel_path), spark.read.parquet(labels_path))
    tables.write.mode("overwrite").partitionBy("feature_set", "split").parquet(out)
    return out


def manual_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "manual_feature_sets")
    _ingest(spark, data_dir, f"{out}/ingest")
    path = manual_feature_sets_job(spark, f"{out}/ingest/panel", table_path(data_dir, "default_labels"), f"{out}/tables")
    return spark.read.parquet(path).select("feature_set", "split", KEY, "feature", "stat", "value")


# --------------------------------------------------------------------------- model matrix


def write_keyed_matrix(vectors: DataFrame, names: list[str], path: str) -> None:
    """One CSV line per customer: the key, then the matrix values, for each split separately."""
    cols = [vector_to_array("features")[i].alias(n) for i, n in enumerate(names)]
    vectors.select("split", KEY, *cols).write.mode("overwrite").partitionBy("split").option("header", True).csv(path)


def scale_and_reduce_job(spark: SparkSession, panel: DataFrame, labels: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the standardised and the component matrix; return the components and the standardised vectors."""
    spec = PanelSpec.from_schema(panel.schema)
    merged, pairs = tf.merged_arrays(panel, spec, labels)
    vectors = stored(tf.scaled_vectors(merged), "scaled-vectors")
    write_keyed_matrix(vectors, [f"{f}_{s}" for f, s in pairs], f"{out}/scaled")
    comps = tf.whitened_pca(vectors)
    wide = comps.groupBy("split", KEY).pivot("component").agg(F.first("value"))
    wide.write.mode("overwrite").partitionBy("split").option("header", True).csv(f"{out}/components")
    return comps, vectors


def scale_and_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "scale_and_reduce")
    panel = _ingest(spark, data_dir, f"{out}/ingest")
    return scale_and_reduce_job(spark, panel, read_table(spark, data_dir, "default_labels"), out)[0]


# --------------------------------------------------------------------------- default model job


def default_model_training_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Statements -> baseline features -> five-fold boosted trees -> metrics, importances, template scores."""
    out = out or scratch_path(spark, "default_model")
    panel = _ingest(spark, data_dir, f"{out}/ingest")
    labels = read_table(spark, data_dir, "default_labels")
    spec = PanelSpec.from_schema(panel.schema)
    arrays, pairs = fx.baseline_arrays(panel, spec)
    arrays = stored(arrays, "baseline-arrays")
    fx.labelled_rows(arrays, pairs, ml.usable_labels(labels)).write.mode("overwrite").parquet(f"{out}/baseline")
    data, matrix, cols = md.training_matrix(arrays, pairs, labels)
    oof, models = bt.out_of_fold(data)
    oof.write.mode("overwrite").parquet(f"{out}/oof")
    ml.fold_metrics(spark.read.parquet(f"{out}/oof")).write.mode("overwrite").parquet(f"{out}/metrics")
    per_fold, top = md.importance_tables(models, cols)
    spark.createDataFrame(per_fold, "fold int, feature string, splits long").write.mode("overwrite").parquet(f"{out}/split_counts")
    spark.createDataFrame(top, "rank int, feature string, importance double, folds_used int").write.mode("overwrite").parquet(f"{out}/top_features")
    template = read_table(spark, data_dir, "score_template").select(KEY).distinct()
    scored = bt.scored(template.join(matrix, KEY), models)
    final = template.join(scored, KEY, "left")
    write_csv(final.orderBy(KEY), f"{out}/submission")
    return spark.read.schema("customer_ID string, prediction double").option("header", True).csv(f"{out}/submission")


# --------------------------------------------------------------------------- pseudo-label retraining


def pseudo_label_retrain_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Consensus pseudo-labels extend the training set; two stratified fold models score and blend the template."""
    from riskpanel.plans.predictions import consensus_label_table, consensus_vote_table

    out = out or scratch_path(spark, "pseudo_label")
    consensus_vote_table(spark, data_dir, f"{out}/consensus")
    consensus_label_table(spark, data_dir, f"{out}/pseudo_labels")
    arrays, pairs = md.baseline_arrays(spark, data_dir)
    arrays = stored(arrays, "baseline-arrays")
    extended = extend_training_set(spark, data_dir, f"{out}/extended", features=(arrays, pairs))
    labels = extended.where("feature = 'target'").select(KEY, F.col("value").alias("target"))
    labelled = stored(ml.model_matrix(arrays, labels).filter(F.col("label").isNotNull()), "model-matrix")
    folds = sp.stratified_kfold(labelled.select(KEY, F.col("label").cast("int").alias("target")), 2, 6474)
    data = labelled.join(folds.select(KEY, "fold"), KEY)
    _, models = bt.out_of_fold(data)
    for i, m in enumerate(models):
        m.save(spark, f"{out}/models/fold={i}")
    template = read_table(spark, data_dir, "score_template").select(KEY).distinct()
    tmatrix = ml.model_matrix(arrays.join(template, KEY, "left_semi"), labels)
    preds = None
    for i, m in enumerate(models):
        s = bt.scored(tmatrix, [m]).select(F.lit(f"fold{i}").alias("model"), KEY, clip(F.col("prediction")).alias("prediction"))
        preds = s if preds is None else preds.unionByName(s)
    preds = stored(preds, "fold-scores")  # each blend reads them several times
    blends = {
        "mean_pred": ens.mean_ensemble(preds, template).select(KEY, "prediction"),
        "rank_pred": ens.rank_ensemble(preds, template).select(KEY, "prediction"),
        "weighted_pred": ens.weighted_ensemble(preds, template, {"fold0": 0.67, "fold1": 0.33}),
    }
    result = template
    for name, df in blends.items():
        write_csv(df.orderBy(KEY), f"{out}/{name}")
        result = result.join(df.withColumnRenamed("prediction", name), KEY, "left")
    return result.select(KEY, "mean_pred", "rank_pred", "weighted_pred")


# --------------------------------------------------------------------------- network job


def neural_training_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Statements -> panel -> nine feature tables -> standardised and component matrices -> network scores."""
    out = out or scratch_path(spark, "neural_job")
    panel = _ingest(spark, data_dir, f"{out}/ingest")
    labels = read_table(spark, data_dir, "default_labels")
    manual_feature_sets_job(spark, f"{out}/ingest/panel", table_path(data_dir, "default_labels"), f"{out}/feature_sets")
    _, vectors = scale_and_reduce_job(spark, panel, labels, f"{out}/matrix")
    scored = md.neural_model_fit(spark, data_dir, out=f"{out}/best_model", vectors=vectors)
    template = read_table(spark, data_dir, "score_template").select(KEY).distinct()
    return template.join(scored.filter(F.col("split") == "test").select(KEY, "prediction"), KEY, "left")


# --------------------------------------------------------------------------- preprocessing vector


def preprocess_feature_vector(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    """Per statement: ordinal-coded categoricals, median-imputed and standardised measures, and TF-IDF of the text
    columns, concatenated into one model vector (all fitted on training customers' statements)."""
    from riskpanel.plans.statements import panel

    p = panel(spark, data_dir)
    spec = PanelSpec.from_schema(p.schema)
    keys = read_table(spark, data_dir, "default_labels").select(KEY).distinct()
    train = p.join(keys, KEY, "left_semi")
    codes = enc.ordinal_codes(train, spec.categorical, min_count)
    med = enc.train_medians(train, spec.measures)
    filled = p.select(STATEMENT_ID, KEY, *[F.coalesce(F.col(m).cast("double"), F.lit(med[m])).alias(m) if med[m] is not None else F.col(m).cast("double").alias(m) for m in spec.measures])
    moments = filled.join(keys, KEY, "left_semi").agg(
        *[F.avg(m).alias(f"m_{i}") for i, m in enumerate(spec.measures)],
        *[F.stddev_pop(m).alias(f"s_{i}") for i, m in enumerate(spec.measures)],
    ).first()
    scaled = [
        F.when(F.lit(moments[f"s_{i}"] or 0.0) > 0, (F.coalesce(F.col(m), F.lit(0.0)) - F.lit(moments[f"m_{i}"] or 0.0)) / F.lit(moments[f"s_{i}"] or 1.0)).otherwise(F.lit(0.0))
        for i, m in enumerate(spec.measures)
    ]
    num = filled.select(STATEMENT_ID, F.array(*scaled).alias("num"))
    cat = enc.ordinal_encode(p, codes).groupBy(STATEMENT_ID).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("feature", "code"))), lambda s: s["code"].cast("double")).alias("cat")
    )
    raw = read_table(spark, data_dir, "card_statements").dropDuplicates([STATEMENT_ID])
    text = tf.tfidf(raw, STATEMENT_ID, ["src_file"], fitted_on=train)
    vocab = sorted(r["term"] for r in text.select("term").distinct().collect())
    tx = text.select(STATEMENT_ID, F.col("term").alias("feature"), F.lit("tfidf").alias("stat"), F.col("tf_idf").alias("value"))
    tvec = fx.long_to_array(tx.withColumnRenamed(STATEMENT_ID, KEY), [f"{t}_tfidf" for t in vocab], fill=0.0).withColumnRenamed(KEY, STATEMENT_ID)
    joined = num.join(cat, STATEMENT_ID).join(tvec.withColumnRenamed("values", "txt"), STATEMENT_ID, "left")
    width = len(vocab)
    txt = F.coalesce(F.col("txt"), F.array_repeat(F.lit(0.0), width))
    return joined.select(STATEMENT_ID, F.concat("num", "cat", txt).alias("features"))
