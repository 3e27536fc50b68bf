"""Results that must not depend on the order of rows, on other lakes or on earlier failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.rules import classify_three_way, mean_rate, mean_score
from litlake.functions.text import format_rate_text
from litlake.plans import ingest
from litlake.session import slug


@pytest.mark.parametrize("partitions", [1, 2, 5])
def test_scores_that_average_the_cutoff_meet_it(spark, partitions):
    groups = {"at": [742.7, 742.9, 743.1, 743.2, 743.1], "under": [742.7, 742.9, 743.1, 743.2, 743.0999], "one": [742.99999999]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double").repartition(partitions)
    found = rows.groupBy("k").agg(mean_score("v").alias("m")).select("k", classify_three_way("m").alias("s")).collect()
    assert dict(found) == {"at": config.MET, "under": config.BELOW, "one": config.BELOW}


def test_equal_rates_have_equal_means(spark):
    rows = [("A", 74.1), ("A", 74.3), ("B", 74.2), ("B", 74.2), ("B", 74.2), ("T", 74.2), ("T", 74.3), ("N", None)]
    means = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(mean_rate("v")).collect())
    assert means == {"A": 74.2, "B": 74.2, "T": 74.25, "N": None}
    assert spark.range(1).select(format_rate_text(F.lit(means["T"]))).first()[0] == "74.2%"


def test_every_lake_has_its_own_folder():
    ends = ["/x/a", "/x_a", "/x a", "s3a://x/a", "/" + "p" * 90 + "/end", "/q" + "p" * 90 + "/end"]
    assert len({slug(e) for e in ends}) == len(ends)
    assert slug("/x/a/") == slug("/x/a")


def test_bronze_keeps_landed_text(spark, tmp_path):
    # Made-up landing file with every kind of missing value.
    content = "ID_ALUNO;CO_MUNICIPIO;IN_PRESENCA_LP;VL_PROFICIENCIA_LP\n1;NA;;nan\n".encode("latin-1")
    landing = spark.createDataFrame([("raw/ts_aluno/a.csv", bytearray(content))], "path string, content binary")
    ingest.write_bronze(landing, str(tmp_path / "bronze"))
    row = spark.read.parquet(str(tmp_path / "bronze" / "TS_ALUNO")).first()
    assert (row.ID_ALUNO, row.CO_MUNICIPIO, row.IN_PRESENCA_LP, row.VL_PROFICIENCIA_LP) == ("1", "NA", None, None)


def test_no_stage_runs_after_a_failed_one(spark, small, tmp_path, monkeypatch):
    def broken(*args, **kwargs):
        raise ValueError("made-up failure")

    monkeypatch.setattr(ingest.ind, "silver", broken)
    report = ingest.run_full_refresh(spark, small, str(tmp_path))
    assert [r[2] for r in report] == ["ok", "falhou", "falhou", "falhou", "falhou"]
    assert not (tmp_path / "gold").exists()
