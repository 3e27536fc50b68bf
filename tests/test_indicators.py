"""Gold variants on a hand-made register and student table covering the edge cases.

Municipality 1 has absent and null-flag students, 2 sits just below the
cutoff before rounding, 3 sits exactly on it, 4 has nobody present and a
missing published mean, 5 has only a student without an id; code 99 is
unknown to the register and one student has no code.
"""

from __future__ import annotations

import pytest

from litlake import config
from litlake.operators import indicators as ind
from litlake.operators.quality import gate, gold_checks
from tests.helpers import REGISTER_DDL


@pytest.fixture(scope="module")
def register(spark):
    rows = [
        (1, "São Alfa", "SP", 11, 765.2, 80.0),
        (2, "Beta", "SP", 11, 729.5, 40.0),
        (3, "Gama", "RJ", 12, 743.0, 55.5),
        (4, "Delta", "RJ", 12, None, None),
        (5, "Épsilon", "MG", 13, 742.99, 50.0),
    ]
    return spark.createDataFrame(rows, REGISTER_DDL)


@pytest.fixture(scope="module")
def facts(spark):
    from tests.helpers import students

    t = "2024-01-01 00:00:00"
    rows = [
        (1, 1, None, 2023, 1, 760.0, t, "a"),
        (2, 1, None, 2023, 1, 770.0, t, "a"),
        (3, 1, None, 2023, 0, None, t, "a"),
        (4, 2, None, 2023, 1, 742.996, t, "a"),
        (5, 3, None, 2023, 1, 743.0, t, "a"),
        (6, 3, None, 2024, 1, None, t, "a"),
        (7, 4, None, 2023, 0, None, t, "a"),
        (None, 5, None, 2024, 1, 700.0, t, "a"),
        (9, 99, None, 2024, 1, 750.0, t, "a"),
        (10, None, None, 2024, 1, 750.0, t, "a"),
        (11, 1, None, 2024, None, 100.0, t, "a"),
    ]
    return students(spark, rows)


def test_computed_gold(facts, register):
    got = {r.id_municipio: r for r in ind.gold_computed(facts, register).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[1].qtd_alunos_avaliados, got[1].proficiencia_media, got[1].status_alfabetizacao) == (2, 765.0, config.MET)
    assert (got[2].qtd_alunos_avaliados, got[2].proficiencia_media, got[2].status_alfabetizacao) == (1, 743.0, config.BELOW)
    assert (got[3].qtd_alunos_avaliados, got[3].proficiencia_media, got[3].status_alfabetizacao) == (2, 743.0, config.MET)
    assert (got[4].qtd_alunos_avaliados, got[4].proficiencia_media, got[4].status_alfabetizacao) == (0, None, config.NO_DATA)
    assert (got[5].qtd_alunos_avaliados, got[5].proficiencia_media, got[5].status_alfabetizacao) == (0, 700.0, config.BELOW)


def test_official_gold_two_and_three_way(facts, register):
    silver = ind.silver(facts, register)
    two = {r.id_municipio: r.status_alfabetizacao for r in ind.gold_official(silver).collect()}
    three = {r.id_municipio: r.status_alfabetizacao for r in ind.gold_official(silver, three_way=True).collect()}
    assert two == {1: config.MET_OFFICIAL, 2: config.BELOW_OFFICIAL, 3: config.MET_OFFICIAL,
                   4: config.BELOW_OFFICIAL, 5: config.BELOW_OFFICIAL}
    assert three[4] == config.NO_DATA and three[1] == config.MET_OFFICIAL


def test_official_gold_one_row_per_code(spark, facts, register):
    doubled = register.unionByName(register)
    rows = ind.gold_official(ind.silver(facts, doubled)).collect()
    assert len(rows) == 5
    assert {r.vulnerabilidade_social for r in rows} == {config.NOT_INFORMED_OFFICIAL}


def test_yearly_gold_keeps_unknown_codes(facts, register):
    got = {(r.id_municipio, r.ano): r for r in ind.gold_by_period(facts, register).collect()}
    assert sorted(got) == [(1, 2023), (2, 2023), (3, 2023), (3, 2024), (5, 2024), (99, 2024)]
    assert got[(3, 2024)].status_alfabetizacao == config.NO_DATA
    assert got[(99, 2024)].nome_municipio is None
    assert got[(5, 2024)].qtd_alunos_avaliados == 0


def test_silver_keeps_register_rows(facts, register):
    rows = {r.co_municipio: r for r in ind.silver(facts, register).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[4].qtd_alunos_avaliados is None and rows[4].proficiencia_media_alunos is None
    assert rows[1].proficiencia_media_alunos == 765.0


def _score(df):
    return {r.teste: (r.violacoes, r.score, r.aprovado) for r in gate(df, gold_checks()).collect()}


def test_gate_passes_clean_gold_and_fails_each_defect(spark, facts, register):
    gold = ind.gold_computed(facts, register)
    clean = _score(gold)
    assert all(v == (0, 100.0, True) for v in clean.values())
    first = gold.limit(1)
    assert {v[1] for v in _score(gold.unionByName(first)).values()} == {75.0}
    negative = gold.selectExpr("id_municipio", "nome_municipio", "sigla_uf",
                               "CASE WHEN id_municipio = 1 THEN -1 ELSE qtd_alunos_avaliados END AS qtd_alunos_avaliados",
                               "proficiencia_media", "status_alfabetizacao")
    assert _score(negative)[config.CHECK_NON_NEGATIVE][0] == 1
    assert {v[1] for v in _score(negative).values()} == {75.0}
    label = gold.selectExpr("id_municipio", "qtd_alunos_avaliados",
                            "CASE WHEN id_municipio = 1 THEN 'outro' ELSE status_alfabetizacao END AS status_alfabetizacao")
    assert {v[1] for v in _score(label).values()} == {75.0}
    missing = gold.selectExpr("id_municipio", "qtd_alunos_avaliados",
                              "CASE WHEN id_municipio = 1 THEN NULL ELSE status_alfabetizacao END AS status_alfabetizacao")
    assert {v[1] for v in _score(missing).values()} == {50.0}
    empty = gold.limit(0)
    assert all(v == (0, 100.0, True) for v in _score(empty).values())


def test_gate_treats_null_ids_as_duplicates(spark):
    df = spark.createDataFrame(
        [(None, 1, config.MET), (None, 1, config.MET), (2, 1, config.MET)],
        "id_municipio bigint, qtd_alunos_avaliados bigint, status_alfabetizacao string",
    )
    assert _score(df)[config.CHECK_UNIQUE][0] == 1


def test_computed_gold_from_silver_equals_gold_from_facts(facts, register):
    from tests.helpers import bag

    from_silver = ind.gold_computed_from_silver(ind.silver(facts, register)).collect()
    assert bag(from_silver) == bag(ind.gold_computed(facts, register).collect())


def test_computed_gold_from_silver_on_tables(spark, medium):
    from litlake.sources.tables import Tables
    from tests.helpers import bag

    t = Tables(spark, medium)
    silver_rows = ind.silver(t.student_scores, t.municipalities)
    assert bag(ind.gold_computed_from_silver(silver_rows).collect()) == bag(
        ind.gold_computed(t.student_scores, t.municipalities).collect()
    )


def test_silver_load_time_is_one_value_per_run(spark, facts, register):
    import datetime

    fixed = datetime.datetime(2025, 6, 1, 12, 0, 0)
    stamped = ind.silver(facts, register, clock=fixed).select("_data_ingestao_silver").distinct().collect()
    assert len(stamped) == 1
    live = ind.silver(facts, register).select("_data_ingestao_silver").distinct().collect()
    assert len(live) == 1 and live[0][0] is not None
