"""Streams: results equal the batch jobs whatever the batch split, and restarts add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from litlake.operators import indicators as ind
from litlake.operators.students import latest_records
from litlake.plans.curation import quarantine as batch_quarantine
from litlake.sources.tables import Tables
from litlake.streaming.documents import replay_documents, stream_gold_documents
from litlake.streaming.quarantine import stream_quarantine, validate_stream
from litlake.streaming.silver import SILVER_COLUMNS, fold_into_silver, stream_to_silver
from litlake.streaming.upsert import stream_upsert_students, upsert_stream
from tests.helpers import bag


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def split_students(tables, tmp_path_factory):
    """The student table written as four files in load-time order, to arrive as four batches."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    tables.student_scores.repartitionByRange(4, "dt_carga").write.mode("overwrite").parquet(folder)
    return folder


def test_stream_to_silver_equals_batch_and_survives_restart(spark, tables, split_students, tmp_path):
    schema = tables.student_scores.schema
    out, ck = str(tmp_path / "silver"), str(tmp_path / "ck")
    first = fold_into_silver(spark, split_students, schema, tables.municipalities, out, ck, max_files_per_trigger=1)
    want = bag(ind.silver(tables.student_scores, tables.municipalities).select(*SILVER_COLUMNS).collect())
    assert bag(first.collect()) == want
    again = fold_into_silver(spark, split_students, schema, tables.municipalities, out, ck, max_files_per_trigger=1)
    assert bag(again.collect()) == want


def test_stream_upsert_equals_batch_merge(spark, tables, split_students, tmp_path):
    schema = tables.student_scores.schema
    table, ck = str(tmp_path / "curated"), str(tmp_path / "ck")
    got = upsert_stream(spark, split_students, schema, table, ck, buckets=4, max_files_per_trigger=1)
    want = bag(latest_records(tables.student_scores).collect())
    assert bag(got.collect()) == want
    replay = upsert_stream(spark, split_students, schema, table, str(tmp_path / "ck2"), buckets=4)
    assert bag(replay.collect()) == want


def test_stream_quarantine_splits_every_row_once(spark, tables, split_students, tmp_path):
    schema = tables.student_scores.schema
    accepted, rejected = validate_stream(
        spark, split_students, schema, tables.municipalities, str(tmp_path / "out"), str(tmp_path / "ck"),
        max_files_per_trigger=1,
    )
    want_rejected = batch_quarantine(tables.student_scores, tables.municipalities, str(tmp_path / "batch"))
    assert bag(rejected.collect()) == bag(want_rejected.collect())
    assert accepted.count() + rejected.count() == tables.student_scores.count()
    accepted2, rejected2 = validate_stream(
        spark, split_students, schema, tables.municipalities, str(tmp_path / "out"), str(tmp_path / "ck"),
    )
    assert rejected2.count() == rejected.count() and accepted2.count() == accepted.count()


def test_document_stream_restart_adds_nothing_and_new_files_add(spark, tables, tmp_path):
    gold = ind.gold_official(ind.silver(tables.student_scores, tables.municipalities))
    incoming, sink, ck = str(tmp_path / "in"), str(tmp_path / "docs"), str(tmp_path / "ck")
    gold.where("id_municipio % 2 = 0").write.mode("append").parquet(incoming)
    first = replay_documents(spark, incoming, sink, ck)
    n_even = gold.where("id_municipio % 2 = 0").count()
    assert first.count() == n_even
    assert replay_documents(spark, incoming, sink, ck).count() == n_even
    gold.where("id_municipio % 2 = 1").write.mode("append").parquet(incoming)
    final = replay_documents(spark, incoming, sink, ck)
    assert final.count() == gold.count()
    assert final.select("tipo_ingestao").distinct().collect()[0][0] == "STREAMING"
    assert final.where(F.to_timestamp("timestamp_ingestao").isNull()).count() == 0
    raw = spark.read.text(sink).where(F.col("value").contains('"taxa_alfabetizacao":null'))
    assert raw.count() == gold.where("taxa_alfabetizacao IS NULL").count()


def test_streams_over_an_empty_folder(spark, tables, tmp_path):
    schema = tables.student_scores.schema
    empty = tmp_path / "nothing"
    empty.mkdir()
    silver_rows = fold_into_silver(spark, str(empty), schema, tables.municipalities, str(tmp_path / "s"), str(tmp_path / "c1"))
    assert silver_rows.count() == tables.municipalities.count()
    assert silver_rows.where("qtd_alunos_avaliados IS NOT NULL").count() == 0
    curated = upsert_stream(spark, str(empty), schema, str(tmp_path / "u"), str(tmp_path / "c2"))
    assert curated.count() == 0


def test_restart_after_new_files_arrive_equals_batch(spark, tables, split_students, tmp_path):
    """Files land in two steps; each restart resumes from the checkpoint and the end state equals batch."""
    import shutil

    schema = tables.student_scores.schema
    files = sorted(f for f in os.listdir(split_students) if f.endswith(".parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    out = {"silver": str(tmp_path / "silver"), "curated": str(tmp_path / "curated"), "checked": str(tmp_path / "checked")}
    ck = {k: str(tmp_path / f"ck_{k}") for k in out}

    def run():
        s = fold_into_silver(spark, str(landing), schema, tables.municipalities, out["silver"], ck["silver"])
        u = upsert_stream(spark, str(landing), schema, out["curated"], ck["curated"], buckets=4)
        a, r = validate_stream(spark, str(landing), schema, tables.municipalities, out["checked"], ck["checked"])
        return s, u, a, r

    for name in files[:2]:
        shutil.copy(os.path.join(split_students, name), landing / name)
    run()
    for name in files[2:]:
        shutil.copy(os.path.join(split_students, name), landing / name)
    silver_rows, curated, accepted, rejected = run()
    facts = tables.student_scores
    assert bag(silver_rows.collect()) == bag(ind.silver(facts, tables.municipalities).select(*SILVER_COLUMNS).collect())
    assert bag(curated.collect()) == bag(latest_records(facts).collect())
    assert accepted.count() + rejected.count() == facts.count()


@pytest.mark.parametrize("job", [stream_gold_documents, stream_to_silver, stream_quarantine, stream_upsert_students])
def test_jobs_resume_in_their_folder(spark, data_dir, tmp_path, job):
    root, area = os.path.join(data_dir, "sf0.001"), str(tmp_path / "area")
    first = bag(job(spark, root, area=area).collect())
    steps = sorted(os.listdir(f"{area}/_checkpoint/commits"))
    assert bag(job(spark, root, area=area).collect()) == first
    assert sorted(os.listdir(f"{area}/_checkpoint/commits")) == steps
