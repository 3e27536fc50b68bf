"""Properties on generated student tables: brute-force agreement and partitioning independence.

Rows are generated with nulls, NaN, sentinel scores, repeated rows and
corrections, so every rule about missing values and repeats is exercised.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from litlake import config
from litlake.operators import indicators as ind
from litlake.operators.students import latest_records
from tests.helpers import REGISTER_DDL, STUDENT_DDL, bag

CODES = [1100015, 1100023, 3550308, 9999999]
SCORES = st.one_of(
    st.none(), st.just(float("nan")), st.just(-1.0), st.just(9999.0), st.just(743.0),
    st.floats(min_value=500, max_value=1000, allow_nan=False).map(lambda x: round(x, 3)),
)
ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(CODES)),
    st.one_of(st.none(), st.integers(10, 11)),
    st.integers(2023, 2024),
    st.one_of(st.none(), st.sampled_from([0, 1, 1, 1, 2])),
    SCORES,
    st.integers(0, 3).map(lambda d: datetime.datetime(2025, 1, 1) + datetime.timedelta(days=d)),
    st.sampled_from(["a.csv", "b.csv", "retificacao.csv"]),
)
REGISTER = [
    (1100015, "Um", "RO", 11, 750.0, 60.0),
    (1100015, "Um", "RO", 11, 750.0, 60.0),
    (1100023, "Dois", "RO", 11, None, -1.0),
    (3550308, "Três", "SP", 35, 742.0, 40.0),
]


def _pandas_gold(rows: list[tuple]) -> list[tuple]:
    df = pd.DataFrame(rows, columns=["id", "code", "school", "ano", "flag", "score", "dt", "file"])
    present = df[(df.flag == 1) & df.code.notna()]
    out = []
    for code, name, uf, *_ in REGISTER:
        group = present[present.code == code]
        scores = group.score.dropna()
        mean = scores.mean() if len(scores) else None
        count = int(group.id.notna().sum())
        status = config.NO_DATA if mean is None else (config.MET if mean >= 743.0 else config.BELOW)
        shown = None if mean is None else float(np.round(mean, 2))
        out.append((code, name, uf, count, shown, status))
    return out


def _pandas_latest(rows: list[tuple]) -> list[tuple]:
    best: dict[tuple, tuple] = {}

    def key(r):
        score = r[5]
        valid = score is not None and not math.isnan(score)
        return (
            r[6], r[7], (1, score) if valid else (0, 0.0),
            (0, 0) if r[4] is None else (1, r[4]),
            (0, 0) if r[1] is None else (1, r[1]),
            (0, 0) if r[2] is None else (1, r[2]),
            0 if score is None else (1 if math.isnan(score) else 0),
        )

    for r in rows:
        if r[0] is None:
            continue
        k = (r[0], r[3])
        if k not in best or key(r) > key(best[k]):
            best[k] = r
    return list(best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=40))
def test_computed_gold_matches_brute_force(spark, rows):
    students = spark.createDataFrame(rows, STUDENT_DDL)
    register = spark.createDataFrame(REGISTER, REGISTER_DDL)
    got = ind.gold_computed(students, register).collect()
    assert bag(got) == bag(_pandas_gold(rows))
    split = ind.gold_computed(students.repartition(5), register.repartition(2)).collect()
    assert bag(split) == bag(got)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=40))
def test_latest_records_match_brute_force(spark, rows):
    students = spark.createDataFrame(rows, STUDENT_DDL)
    got = latest_records(students.repartition(3)).collect()
    assert bag(got) == bag(_pandas_latest(rows))


@pytest.mark.parametrize("parts", [1, 7])
def test_status_counts_add_up(spark, medium, parts):
    from litlake.sources.tables import Tables

    t = Tables(spark, medium)
    gold = ind.gold_by_period(t.student_scores.repartition(parts), t.municipalities)
    total = gold.count()
    per_status = sum(r["count"] for r in gold.groupBy("status_alfabetizacao").count().collect())
    assert per_status == total
