"""Yearly analytics on hand-made statistics with known answers."""

from __future__ import annotations

from litlake import config
from litlake.plans import yearly
from tests.helpers import REGISTER_DDL, students


def _stats(spark, rows):
    return spark.createDataFrame(rows, "co_municipio bigint, ano int, mean double")


def test_consecutive_below_stops_at_a_gap_or_a_met_year(spark):
    rows = [
        (1, 2025, 700.0), (1, 2024, 710.0), (1, 2023, 720.0),   # three years below in a row
        (2, 2025, 700.0), (2, 2023, 700.0),                     # 2024 missing: run of one
        (3, 2025, 700.0), (3, 2024, 750.0), (3, 2023, 700.0),   # 2024 met: run of one
        (4, 2025, 750.0), (4, 2024, 700.0),                     # met in the latest year: no row
        (5, 2024, 700.0),                                       # no mean in the latest year: no row
        (6, 2025, 742.999), (6, 2024, None),                    # null mean ends the run
    ]
    got = {r.co_municipio: (r.anos_consecutivos, r.media_ultimo_ano)
           for r in yearly.consecutive_below(_stats(spark, rows), 2025).collect()}
    assert got == {1: (3, 700.0), 2: (1, 700.0), 3: (1, 700.0), 6: (1, 742.999)}


def test_transitions_and_changes_need_consecutive_years(spark):
    rows = [(1, 2023, 740.0), (1, 2024, 745.0), (1, 2025, None), (2, 2023, 700.0), (2, 2025, 760.0)]
    stats = _stats(spark, rows)
    moves = {(r.co_municipio, r.ano): (r.status_anterior, r.status_atual, r.mudou)
             for r in yearly.transitions(stats).collect()}
    assert moves == {
        (1, 2024): (config.BELOW, config.MET, True),
        (1, 2025): (config.MET, config.NO_DATA, True),
    }
    changes = {(r.co_municipio, r.ano): r.variacao for r in yearly.year_over_year(stats).collect()}
    assert changes == {(1, 2024): 5.0}


def test_top_per_year_breaks_ties_by_code(spark):
    rows = [(c, 2024, 800.0 if c < 5 else 700.0 + c) for c in range(1, 30)]
    top = [(r.posicao, r.co_municipio) for r in yearly.top_per_year(_stats(spark, rows), k=6).orderBy("posicao").collect()]
    assert top == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 29), (6, 28)]


def test_missing_years_lists_register_codes_without_present_students(spark):
    t = "2025-01-01 00:00:00"
    facts = students(spark, [
        (1, 10, None, 2023, 1, 700.0, t, "a"),
        (2, 10, None, 2024, 0, None, t, "a"),     # absent only: 2024 is missing for 10
        (3, 20, None, 2024, 1, 700.0, t, "a"),
        (4, 99, None, 2025, 1, 700.0, t, "a"),    # unknown code still adds the year 2025
    ])
    register = spark.createDataFrame(
        [(10, "A", "SP", 35, None, None), (10, "A", "SP", 35, None, None), (20, "B", "RJ", 33, None, None)],
        REGISTER_DDL,
    )
    got = sorted(tuple(r) for r in yearly.missing_years(facts, register).collect())
    assert got == [(10, 2024), (10, 2025), (20, 2023), (20, 2025)]
