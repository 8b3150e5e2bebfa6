import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = ("card_statements", "default_labels", "score_template", "model_predictions", "tuning_trials", "feature_dictionary")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("riskpanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="riskpanel-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _fmt(x):
    import datetime

    import numpy as np
    import pandas as pd

    if x is None or x is pd.NA or x is pd.NaT or (isinstance(x, float) and math.isnan(x)):
        return "null"
    if isinstance(x, (bool, np.bool_)):
        return str(bool(x))
    if isinstance(x, (int, float, np.integer, np.floating)):
        return f"{float(x):.9g}"
    if isinstance(x, (datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(x).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(x, datetime.date):
        return pd.Timestamp(x).strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(x)


def canonical(pdf):
    """Order-insensitive, float-rounded rows of a pandas frame."""
    rows = [tuple(_fmt(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(spark_df, duck_df):
    got, want = spark_df.toPandas(), duck_df
    assert list(got.columns) == list(want.columns)
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
