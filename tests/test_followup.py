"""Revisions, weak schools, live indicators, landing to Gold, and the choice of a Gold source."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from litlake import config
from litlake.operators.dashboard import surrogate_ids
from litlake.operators.students import latest_records
from litlake.plans import followup, ingest
from litlake.plans.serving import served_gold
from litlake.sinks.switch import replace_folders, settle
from litlake.sources.delimited import read_csv_files
from litlake.sources.tables import Tables
from litlake.streaming.live_gold import LIVE_GOLD_SQL, keep_gold_current, read_collection
from tests.helpers import REGISTER_DDL, bag, duck, students

# The rows of these tests are made up.
REGISTER = [(10, " Vila  Alta ", "ab", 1, None, None), (20, "Porto", "AB", 1, None, None)]


def test_null_score_loses_to_nan_whatever_the_flag(spark):
    rows = [(1, 10, None, 2024, 1, None, "2024-10-01 00:00:00", "a"), (1, 10, None, 2024, 0, math.nan, "2024-10-01 00:00:00", "a")]
    assert latest_records(students(spark, rows)).first().in_presenca_lp == 0


def test_revisions_show_a_student_who_moved(spark):
    rows = [
        (1, 10, 1, 2024, 1, 743.0, "2024-11-01 00:00:00", "a"), (2, 10, 1, 2024, 1, 700.0, "2024-11-01 00:00:00", "a"),
        (2, 20, 2, 2024, 1, 700.0, "2025-01-01 00:00:00", "b"), (3, 20, 2, 2024, 1, math.nan, "2025-03-01 00:00:00", "b"),
        (4, None, 2, 2024, 1, 800.0, "2024-11-01 00:00:00", "a"), (5, 30, 2, 2024, 0, 800.0, "2024-11-01 00:00:00", "a"),
    ]
    got = {r.co_municipio: tuple(r)[2:] for r in followup.revisions(students(spark, rows)).collect()}
    assert got == {
        10: (2, 1, 721.5, 743.0, config.BELOW, config.MET, True),
        20: (0, 2, None, 700.0, config.NO_DATA, config.BELOW, True),
    }


def test_schools_at_the_cutoff_are_not_weak(spark):
    scores = {1: [742.9, 743.1, 743.0], 2: [742.9, 743.0, 743.0], 3: [None], 4: [100.0]}
    rows = [(100 * s + i, 10 + 10 * (i > 0), s, 2025 - (s == 4), 1, v, "2025-11-01 00:00:00", "a")
            for s, own in scores.items() for i, v in enumerate(own)]
    register = spark.createDataFrame(REGISTER, REGISTER_DDL)
    got = followup.weak_schools(followup.assessed_in_latest_year(students(spark, rows)), register).collect()
    assert [tuple(r)[:5] for r in got] == [(2, 20, "Porto", 3, 1)]


@pytest.fixture()
def arrivals(spark, tmp_path):
    """Three deliveries: the second moves a student and removes another from the count, the third repeats the first."""
    first = [(1, 10, None, 2024, 1, 700.0, "2024-10-01 00:00:00", "a"), (2, 10, None, 2024, 1, 800.0, "2024-10-01 00:00:00", "a"),
             (3, 20, None, 2023, 1, 743.0, "2023-10-01 00:00:00", "a"), (None, 20, None, 2024, 1, 1.0, "2024-10-01 00:00:00", "a")]
    second = [(2, 20, None, 2024, 1, 800.0, "2025-02-01 00:00:00", "b"), (3, 20, None, 2023, 0, None, "2025-02-01 00:00:00", "b")]
    folders = []
    for number, rows in enumerate((first, second, first)):
        folders.append(str(tmp_path / f"delivery{number}"))
        students(spark, rows).coalesce(1).write.parquet(folders[-1])
    return folders


def deliver(folder: str, incoming, number: int) -> None:
    incoming.mkdir(exist_ok=True)
    name = next(n for n in os.listdir(folder) if n.endswith(".parquet"))
    with open(os.path.join(folder, name), "rb") as source:
        (incoming / f"{number}.parquet").write_bytes(source.read())


def test_live_documents_follow_corrections(spark, arrivals, tmp_path):
    register = spark.createDataFrame(REGISTER, REGISTER_DDL)
    schema, incoming, area = spark.read.parquet(arrivals[0]).schema, tmp_path / "incoming", str(tmp_path / "area")

    def run() -> list[tuple]:
        return sorted(map(tuple, keep_gold_current(spark, str(incoming), schema, register, area, buckets=2).collect()))

    deliver(arrivals[0], incoming, 0)
    assert run() == [(10, 2024, "Vila Alta", "AB", 2, 750.0, config.MET), (20, 2023, "Porto", "AB", 1, 743.0, config.MET)]
    final = [(10, 2024, "Vila Alta", "AB", 1, 700.0, config.BELOW), (20, 2024, "Porto", "AB", 1, 800.0, config.MET)]
    for number in (1, 2):
        deliver(arrivals[number], incoming, number)
        assert run() == final
    documents = spark.read.text(f"{area}/documents/indicador_alfabetizacao_anual")
    assert documents.count() == 2


@pytest.mark.parametrize("step", ["replace_documents", "merge_students"])
def test_a_stopped_batch_is_replayed(spark, arrivals, tmp_path, monkeypatch, step):
    from litlake.streaming import live_gold

    register = spark.createDataFrame(REGISTER, REGISTER_DDL)
    schema, incoming, area = spark.read.parquet(arrivals[0]).schema, tmp_path / "incoming", str(tmp_path / "area")
    deliver(arrivals[0], incoming, 0)
    keep_gold_current(spark, str(incoming), schema, register, area, buckets=2)
    deliver(arrivals[1], incoming, 1)
    done = getattr(live_gold, step)

    def stop(*args, **options):
        if step == "merge_students":
            done(*args, **options)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(live_gold, step, stop)
        with pytest.raises(Exception, match="stopped"):
            keep_gold_current(spark, str(incoming), schema, register, area, buckets=2)
    got = keep_gold_current(spark, str(incoming), schema, register, area, buckets=2).collect()
    assert sorted((r.id_municipio, r.ano, r.qtd_alunos_avaliados) for r in got) == [(10, 2024, 1), (20, 2024, 1)]


def test_live_documents_of_many_batches_equal_one_computation(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    t, folder = Tables(spark, root), str(tmp_path / "in")
    t.student_scores.repartitionByRange(3, "dt_carga").write.parquet(folder)
    got = keep_gold_current(
        spark, folder, t.student_scores.schema, t.municipalities, str(tmp_path / "area"), 2, max_files_per_trigger=1)
    assert bag(got.collect()) == bag(duck(root).execute(LIVE_GOLD_SQL).fetchall())
    assert read_collection(spark, str(tmp_path / "nothing")).isEmpty()


def test_a_stopped_switch_is_completed(spark, tmp_path, monkeypatch):
    from litlake.sinks import switch

    table, moves = str(tmp_path / "t"), []
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.partitionBy("k").text(table)
    spark.createDataFrame([(1, "c"), (2, "d")], "k int, v string").write.partitionBy("k").text(f"{table}/_staged/x")
    move = switch.move

    def stop(spark, source, target):
        moves.append(source)
        if len(moves) == 4:  # the first folder is in place, the second one's old content is still there
            raise RuntimeError("stopped")
        move(spark, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(switch, "move", stop)
        with pytest.raises(RuntimeError):
            replace_folders(spark, table, {f"k={k}": f"{table}/_staged/x/k={k}" for k in (1, 2)})
    settle(spark, table)
    assert sorted(map(tuple, spark.read.text(table).collect())) == [("c", 1), ("d", 2)]


def test_sources_that_cannot_be_read_are_passed_over(spark, tmp_path):
    damaged, local = tmp_path / "remote", str(tmp_path / "local")
    gold = spark.createDataFrame([(7, "A", "61.5", 3.0), (8, None, "x", None)],
                                 "id_municipio long, nome_municipio string, taxa_alfabetizacao string, qtd_alunos_avaliados double")
    gold.coalesce(1).write.parquet(str(damaged))
    gold.write.parquet(local)
    part = next(damaged.glob("*.parquet"))
    whole = part.read_bytes()
    part.write_bytes(whole[:4] + bytes(len(whole) // 3) + whole[4 + len(whole) // 3:])  # the footer is intact, the data is not
    (damaged / f".{part.name}.crc").unlink()
    for remote in (str(damaged), "nosuchstore://bucket/gold"):
        got = served_gold(spark, str(tmp_path / "missing"), remote, local)
        assert sorted(map(tuple, got.collect())) == [(7, "A", 61.5, 3, "local"), (8, None, None, None, "local")]
    with pytest.raises(FileNotFoundError):
        served_gold(spark, None, str(damaged), None)


def test_row_numbers_do_not_depend_on_splits(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.range(50_000).select((F.col("id") * 7 % 1000).alias("v"), "id").repartition(3).write.option(
        "parquet.block.size", "65536").parquet(table)
    first = {r.id: r.n for r in surrogate_ids(spark.read.parquet(table), "n").collect()}
    assert sorted(first.values()) == list(range(50_000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
        again = surrogate_ids(spark.read.parquet(table), "n")
        assert {r.id: r.n for r in again.collect()} == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_landed_files_with_a_lone_carriage_return(spark, tmp_path):
    (tmp_path / "a b.csv").write_bytes("X;Y;Z\r\n1;ab\rc;é\r\n\r\n2;s\r\n".encode("latin-1"))
    (tmp_path / "c.csv").write_bytes("Y;W\n\"q;X;Y\nY;W".encode("latin-1"))
    (tmp_path / "d.csv").write_bytes(b"")
    rows = read_csv_files(spark, [str(p) for p in sorted(tmp_path.glob("*.csv"))]).select("X", "Y", "Z", "W").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("1", "ab\rc", "é", None), ("2", "s", None, None), (None, '"q', None, "X"), (None, "Y", None, "W")], key=str)


def test_bronze_of_a_source_without_data_is_emptied(spark, data_dir, tmp_path):
    landing = Tables(spark, os.path.join(data_dir, "sf0.001")).landing_files
    ingest.write_bronze(landing, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/TS_ALUNO").count() > 0
    ingest.write_bronze(landing.where("path not like 'raw/ts_aluno/%'"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/TS_ALUNO").count() == 0
