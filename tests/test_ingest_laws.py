"""Ingest laws on the odd folder (NULLs, repeated rows, repeated keys)."""

from pyspark.sql import functions as F

from riskpanel.operators.clean import denoised_panel, quarantine
from riskpanel.plans.statements import raw_statements


def test_every_statement_in_exactly_one_of_panel_and_quarantine(spark, data_root):
    raw = raw_statements(spark, f"{data_root}/odd")
    panel_ids = denoised_panel(raw).select("statement_id")
    bad_ids = quarantine(raw).select("statement_id")
    all_ids = raw.select("statement_id").distinct()
    assert panel_ids.count() == panel_ids.distinct().count()
    assert panel_ids.join(bad_ids, "statement_id").count() == 0
    assert panel_ids.unionByName(bad_ids).distinct().count() == all_ids.count()


def test_panel_codes_and_dates(spark, data_root):
    p = denoised_panel(raw_statements(spark, f"{data_root}/odd"))
    assert p.filter(F.col("S_2").isNull() | F.col("D_63").isNull() | F.col("D_64").isNull()).count() == 0
    assert {r[0] for r in p.select("D_63").distinct().collect()} <= {0, 1, 2, 3, 4, 5}
    assert {r[0] for r in p.select("D_64").distinct().collect()} <= {-1, 0, 1, 2, 3}
