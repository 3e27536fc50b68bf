"""Approximate queries against exact brute-force answers on the medium tables."""

from __future__ import annotations

import math

import pandas as pd

from litlake.plans import yearly


def test_distinct_students_within_five_percent(spark, medium):
    est = {r.ano: (r.estimativa, r.linhas) for r in yearly.approx_distinct_students(spark, medium).collect()}
    df = pd.read_parquet(f"{medium}/student_scores.parquet", columns=["ano", "id_aluno"])
    exact = df.dropna().groupby("ano")["id_aluno"].nunique()
    rows = df.groupby("ano").size()
    for ano, (estimate, lines) in est.items():
        assert abs(estimate - exact[ano]) <= 0.05 * exact[ano]
        assert lines == rows[ano]


def _rank_ok(values: list[float], picked: float, q: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(p - target) <= slack for p in positions)


def test_state_quantiles_within_rank_error(spark, medium):
    df = pd.read_parquet(f"{medium}/student_scores.parquet")
    states = pd.read_parquet(f"{medium}/states.parquet")
    df = df[(df.in_presenca_lp == 1) & df.co_municipio.notna() & df.vl_proficiencia_lp.notna()]
    df = df.assign(co_uf=(df.co_municipio // 100000).astype(int)).merge(states[["co_uf", "sg_uf"]], on="co_uf")
    groups = {k: g.vl_proficiencia_lp.tolist() for k, g in df.groupby(["sg_uf", "ano"])}
    got = yearly.approx_score_quantiles_by_state(spark, medium).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.sg_uf, r.ano)]
        assert r.n == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, v, q, 0.01 * len(values))


def test_municipal_medians_within_rank_error(spark, medium):
    df = pd.read_parquet(f"{medium}/student_scores.parquet")
    codes = set(pd.read_parquet(f"{medium}/municipalities.parquet").co_municipio)
    df = df[(df.in_presenca_lp == 1) & df.co_municipio.isin(codes) & df.vl_proficiencia_lp.notna()]
    groups = {k: g.vl_proficiencia_lp.tolist() for k, g in df.groupby(["co_municipio", "ano"])}
    got = yearly.approx_median_by_municipality(spark, medium).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.co_municipio, r.ano)]
        assert r.n == len(values)
        assert _rank_ok(values, r.mediana, 0.5, 0.01 * len(values) + 1)
