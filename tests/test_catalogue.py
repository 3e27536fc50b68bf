"""The job catalogue, the command line and the folder inventory."""

from __future__ import annotations

import os

from litlake.__main__ import main
from litlake.jobs import catalogue
from litlake.sources.inventory import lake_inventory, listing


def test_catalogue_lists_runnable_jobs():
    jobs = catalogue()
    assert "gold_computed" in jobs and "stream_to_silver" in jobs
    assert "run_full_refresh" not in jobs


def test_command_line_writes_a_result(spark, small, tmp_path):
    out = str(tmp_path / "out")
    assert main(["national_indicator_by_year", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_inventory_of_a_real_folder(spark, tmp_path):
    root = tmp_path / "lake"
    files = {
        "gold/t/part-0.parquet": b"x" * 2048,
        "gold/t/_SUCCESS": b"",
        "gold/t/.part-0.parquet.crc": b"ab",
        "silver/t/part-0.parquet": b"y" * 1024,
        "silver/t/_temporary/0/part-9.parquet": b"z" * 10,
    }
    for key, data in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    listed = listing(spark, str(root))
    keys = {r.object_key for r in listed.collect()}
    assert "gold/t/part-0.parquet" in keys
    got = {r.camada: (r.arquivos, r.tamanho_kb) for r in lake_inventory(listed).collect()}
    assert got == {"gold": (1, 2.0), "silver": (1, 1.0)}
    assert os.path.exists(root / "gold/t/_SUCCESS")


def test_output_folder_setting(spark, small, tmp_path):
    from litlake.plans import gold
    from litlake.session import OUTPUT_SETTING

    spark.conf.set(OUTPUT_SETTING, str(tmp_path / "lake"))
    try:
        gold.gold_by_period(spark, small).count()
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    written = list((tmp_path / "lake").rglob("*.parquet"))
    assert written and all("gold_by_period" in str(p) for p in written)


def test_command_line_passes_job_parameters(spark, small, tmp_path):
    from litlake.plans import serving
    from litlake.session import job_area

    serving.serving_view(spark, small).collect()
    published = f"{job_area(spark, small, 'serving_view')}/gold/indicador_alfabetizacao_anual"
    out = str(tmp_path / "kpi")
    assert main(["kpi_summary", small, "--arg", f"serving_path={published}", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
