"""Hot keys: one municipality with a third of all rows, one student-year repeated many times.

The rows are made up for the test.  Results must be exact, and both
operators must aggregate partially in each task before the shuffle, so a hot
key crosses the network as at most one partial row per task.
"""

from __future__ import annotations

import contextlib
import datetime
import io

import pytest

from litlake.operators import indicators as ind
from litlake.operators.students import entity_stats, latest_records
from tests.helpers import REGISTER_DDL, STUDENT_DDL

HOT, TASKS = 3550308, 8


@pytest.fixture(scope="module")
def skewed(spark):
    base = datetime.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        code = HOT if i % 3 == 0 else 1100015 + (i % 50)
        rows.append((i, code, None, 2024, 1, 600.0 + (i % 300), base, "a.csv"))
    for j in range(600):
        rows.append((999999, HOT, None, 2024, 1, 700.0 + j % 7, base + datetime.timedelta(seconds=j), "a.csv"))
    return spark.createDataFrame(rows, STUDENT_DDL).repartition(TASKS)


def test_hot_municipality_is_exact(spark, skewed):
    register = spark.createDataFrame([(HOT, "Capital", "SP", 35, None, None)], REGISTER_DDL)
    row = ind.gold_computed(skewed, register).first()
    present = [r for r in skewed.collect() if r.co_municipio == HOT]
    assert row.qtd_alunos_avaliados == len(present)
    mean = sum(r.vl_proficiencia_lp for r in present) / len(present)
    assert abs(row.proficiencia_media - round(mean, 2)) < 0.006


def test_hot_keys_shrink_before_the_shuffle(spark, skewed):
    stats = entity_stats(skewed).where(f"co_municipio = {HOT}")
    assert stats.first().rows == 1000 + 600
    winners = latest_records(skewed).where("id_aluno = 999999").collect()
    assert len(winners) == 1 and winners[0].dt_carga == datetime.datetime(2025, 1, 1, 0, 9, 59)
    for df, key, partial in ((entity_stats(skewed), "co_municipio", "partial_avg"),
                             (latest_records(skewed), "id_aluno", "partial_max")):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("simple")
        tree = out.getvalue()
        exchange = tree.index(f"Exchange hashpartitioning({key}")
        assert tree.index(partial, exchange) > exchange
