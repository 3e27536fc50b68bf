"""The full refresh: stages in order, counts per stage, reruns that do not duplicate."""

from __future__ import annotations

from pyspark.sql import functions as F

from litlake.plans.ingest import full_refresh, write_bronze
from litlake.sources.tables import Tables


def test_full_refresh_reports_each_stage(spark, small, tmp_path):
    t = Tables(spark, small)
    report = [tuple(r) for r in full_refresh(spark, small).orderBy("ordem").collect()]
    loaded = write_bronze(t.landing_files, str(tmp_path / "bronze"))
    bronze_rows = loaded.where(F.col("status") == "ok").agg(F.sum("rows")).first()[0]
    register_rows = t.municipalities.count()
    codes = t.municipalities.select("co_municipio").distinct().count()
    assert report == [
        (1, "bronze", "ok", bronze_rows),
        (2, "silver", "ok", register_rows),
        (3, "gold_official", "ok", codes),
        (4, "gold_computed", "ok", register_rows),
        (5, "quality_gate", "ok", 4),
    ]
    again = [tuple(r) for r in full_refresh(spark, small).orderBy("ordem").collect()]
    assert again == report
