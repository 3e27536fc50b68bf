"""Layer writes: partition replacement, incremental refresh, merges, document refresh, gated publish."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from litlake.operators import indicators as ind
from litlake.operators.merge import merge_students, read_curated
from litlake.operators.students import latest_records
from litlake.plans.layers import incremental_refresh
from litlake.plans.quality import publish_if_approved
from litlake.sinks import publish_from_staging, refresh_collection, to_documents, write_partitioned
from litlake.sources.tables import Tables
from tests.helpers import bag, students


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def test_partition_overwrite_replaces_only_written_years(spark, tables, tmp_path):
    gold = ind.gold_by_period(tables.student_scores, tables.municipalities)
    table = str(tmp_path / "gold")
    write_partitioned(gold, table, ["ano"])
    years = sorted(r.ano for r in gold.select("ano").distinct().collect())
    untouched = {y: sorted(os.listdir(f"{table}/ano={y}")) for y in years[1:]}
    write_partitioned(gold.where(F.col("ano") == years[0]), table, ["ano"])
    for y, files in untouched.items():
        assert sorted(os.listdir(f"{table}/ano={y}")) == files
    back = spark.read.parquet(table)
    assert bag(back.select(*gold.columns).collect()) == bag(gold.collect())
    assert back.where(F.col("ano") == years[0]).count() == gold.where(F.col("ano") == years[0]).count()


def test_incremental_refresh_equals_full_rebuild(spark, tables, tmp_path):
    import datetime

    got = incremental_refresh(tables.student_scores, tables.municipalities, str(tmp_path / "t"), datetime.datetime(2025, 6, 1))
    want = ind.gold_by_period(tables.student_scores, tables.municipalities)
    assert bag(got.collect()) == bag(want.collect())


def test_merge_is_idempotent_and_order_free(spark, tables, tmp_path):
    facts = tables.student_scores
    want = bag(latest_records(facts).collect())
    a, b = facts.randomSplit([0.5, 0.5], seed=7)
    one = str(tmp_path / "one")
    merge_students(a, one, buckets=4)
    merge_students(b, one, buckets=4)
    assert bag(merge_students(a, one, buckets=4).collect()) == want
    two = str(tmp_path / "two")
    merge_students(b, two, buckets=4)
    assert bag(merge_students(a, two, buckets=4).collect()) == want


def test_merge_rule_prefers_latest_then_file_then_score(spark, tmp_path):
    rows = [
        (1, 10, None, 2024, 1, 700.0, "2024-10-01 00:00:00", "a.csv"),
        (1, 10, None, 2024, 1, 710.0, "2025-02-01 00:00:00", "retificacao.csv"),
        (2, 10, None, 2024, 1, float("nan"), "2024-10-01 00:00:00", "a.csv"),
        (2, 10, None, 2024, 1, 650.0, "2024-10-01 00:00:00", "a.csv"),
        (3, 10, None, 2024, 0, None, "2024-10-01 00:00:00", "a.csv"),
        (3, 10, None, 2024, 0, None, "2024-10-01 00:00:00", "b.csv"),
        (None, 10, None, 2024, 1, 800.0, "2024-10-01 00:00:00", "a.csv"),
    ]
    got = {r.id_aluno: r for r in merge_students(students(spark, rows), str(tmp_path / "c"), 2).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].vl_proficiencia_lp == 710.0
    assert got[2].vl_proficiencia_lp == 650.0
    assert got[3].no_arquivo == "b.csv"


def test_document_refresh_replaces_without_duplicates(spark, tables, tmp_path):
    gold = ind.gold_official(ind.silver(tables.student_scores, tables.municipalities))
    collection = str(tmp_path / "docs")
    refresh_collection(to_documents(gold, "id_municipio"), collection)
    docs = refresh_collection(to_documents(gold, "id_municipio"), collection).collect()
    assert len(docs) == gold.count()
    parsed = [json.loads(d.documento) for d in docs]
    assert all(set(p) == set(gold.columns) for p in parsed)
    assert any("≥" in p["status_alfabetizacao"] for p in parsed)


def test_gated_publish_keeps_previous_table_on_failure(spark, tables, tmp_path):
    from litlake.operators.register import dedup_register

    computed = ind.gold_computed(tables.student_scores, tables.municipalities)
    gold = dedup_register(computed, "id_municipio", [c for c in computed.columns if c != "id_municipio"])
    published = str(tmp_path / "gold")
    ok = publish_if_approved(gold, published).collect()
    assert all(r.publicado for r in ok)
    before = {f: os.path.getsize(os.path.join(published, f)) for f in os.listdir(published)}
    broken = gold.unionByName(gold.limit(1))
    failed = publish_if_approved(broken, published).collect()
    assert not any(r.publicado for r in failed)
    assert {f: os.path.getsize(os.path.join(published, f)) for f in os.listdir(published)} == before
    assert bag(spark.read.parquet(published).collect()) == bag(gold.collect())
    fresh = str(tmp_path / "never")
    publish_if_approved(broken, fresh).collect()
    assert not os.path.exists(fresh)


def test_merge_rewrites_only_touched_partitions(spark, tables, tmp_path):
    facts = tables.student_scores
    table = str(tmp_path / "curated")
    merge_students(facts, table, buckets=4)
    years = sorted(r.ano for r in facts.select("ano").distinct().collect())
    before = {p: os.listdir(f"{table}/{p}") for y in years for p in (f"ano={y}/{b}" for b in os.listdir(f"{table}/ano={y}"))}
    merge_students(facts.where(F.col("ano") == years[0]), table, buckets=4)
    changed = {p for p in before if before[p] != os.listdir(f"{table}/{p}")}
    assert changed == {p for p in before if p.startswith(f"ano={years[0]}/")}
    assert bag(spark.read.parquet(table).select(*facts.columns).collect()) == bag(latest_records(facts).collect())


def test_a_merge_stopped_before_the_switch_loses_nothing(spark, tables, tmp_path, monkeypatch):
    facts, table = tables.student_scores, str(tmp_path / "curated")
    early, late = facts.where("dt_carga < '2025-01-01'"), facts.where("dt_carga >= '2025-01-01'")
    stored = bag(merge_students(early, table, buckets=2).collect())

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("litlake.operators.merge.replace_folders", stop)
        with pytest.raises(RuntimeError):
            merge_students(late, table, buckets=2)
    assert bag(read_curated(spark, table, facts.schema).collect()) == stored
    assert bag(merge_students(late, table, buckets=2).collect()) == bag(latest_records(facts).collect())


def test_a_stopped_publication_leaves_the_previous_one(spark, tmp_path, monkeypatch):
    published = str(tmp_path / "gold")
    for number in (1, 2):
        spark.range(number).write.parquet(str(tmp_path / f"staged{number}"))
    publish_from_staging(spark, str(tmp_path / "staged1"), published)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr("litlake.sinks.replace_folders", stop)
    with pytest.raises(RuntimeError):
        publish_from_staging(spark, str(tmp_path / "staged2"), published)
    assert spark.read.parquet(published).count() == 1


def test_merge_keeps_records_without_a_year(spark, tmp_path):
    rows = [(1, 10, None, None, 1, 700.0, "2024-10-01 00:00:00", "a.csv"), (2, 10, None, 2024, 1, 1.0, "2024-10-01 00:00:00", "a.csv")]
    table = str(tmp_path / "t")
    merge_students(students(spark, rows), table, 2)
    assert sorted((r.id_aluno, r.ano) for r in merge_students(students(spark, rows[:1]), table, 2).collect()) == [(1, None), (2, 2024)]
