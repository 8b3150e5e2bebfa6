"""Per-model prediction files read as one long table.

Each line of a prediction file is one row with its ``src_file``.  The model
name is the file name without directory and ``.csv``; files under
``shared/oof/`` hold out-of-fold scores, the others score the template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.scalar import model_name

OOF_PREFIX = "shared/oof/"
SUBMISSION_PREFIX = "shared/submissions/"


def scan_predictions(lines: DataFrame) -> DataFrame:
    """One row per distinct (file, customer): model, kind, customer_ID, prediction.

    Repeated lines are identical copies; the stray index column is not carried.
    """
    return (
        lines.dropDuplicates(["src_file", "customer_ID"])
        .select(
            model_name(F.col("src_file")).alias("model"),
            F.when(F.col("src_file").startswith(OOF_PREFIX), F.lit("oof")).otherwise(F.lit("submission")).alias("kind"),
            F.col("customer_ID"),
            F.col("prediction").cast("double").alias("prediction"),
            F.col("src_file"),
        )
    )


def submissions(lines: DataFrame) -> DataFrame:
    """Distinct lines of the shared submission files: model, customer_ID, prediction."""
    sub = lines.filter(F.col("src_file").startswith(SUBMISSION_PREFIX))
    return scan_predictions(sub).select("model", "customer_ID", "prediction")


def oof_scores(lines: DataFrame) -> DataFrame:
    """Distinct lines of the shared out-of-fold files: model, customer_ID, prediction."""
    oof = lines.filter(F.col("src_file").startswith(OOF_PREFIX))
    return scan_predictions(oof).select("model", "customer_ID", "prediction")
