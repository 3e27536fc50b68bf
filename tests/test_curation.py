"""Curation rules on hand-made rows with known answers."""

from __future__ import annotations

from litlake.operators import register as reg
from litlake.operators import students as st
from tests.helpers import REGISTER_DDL, STATES_DDL, students


def test_clean_register_takes_the_most_frequent_tidy_value(spark):
    rows = [
        (3550308, "São  Paulo ", "sp ", 35, 750.0, None),
        (3550308, "SÃO PAULO", "SP", 35, 750.0, 60.0),
        (3550308, "São Paulo", " SP", None, None, 61.0),
        (1100015, None, None, None, None, None),
        (1100023, "B", "RO", 11, 700.0, 50.0),
        (1100023, "A", "RO", 11, 701.0, 50.0),
    ]
    got = {r.co_municipio: tuple(r)[1:] for r in reg.clean_municipalities(spark.createDataFrame(rows, REGISTER_DDL)).collect()}
    assert got[3550308] == ("São Paulo", "SP", 35, 750.0, 60.0)
    assert got[1100015] == (None, None, None, None, None)
    assert got[1100023] == ("A", "RO", 11, 700.0, 50.0)


def test_state_code_reasons(spark):
    register = spark.createDataFrame([
        (3550308, "São Paulo", " sp", 35, None, None),     # fine after tidying
        (3550308, "São Paulo", "RJ", 33, None, None),      # wrong co_uf and wrong state
        (9900001, "Nowhere", "XX", 99, None, None),        # prefix 99 matches no state
        (1100015, "Alta", None, None, None, None),         # missing co_uf and state
    ], REGISTER_DDL)
    states = spark.createDataFrame([(35, "SP", "São Paulo", 750.0, 60.0), (11, "RO", "Rondônia", 700.0, 50.0)], STATES_DDL)
    got = sorted((r.co_municipio, r.sg_uf, list(r.motivos)) for r in reg.state_code_issues(register, states).collect())
    assert got == [
        (1100015, None, ["co_uf_divergente", "sigla_divergente"]),
        (3550308, "RJ", ["co_uf_divergente", "sigla_divergente"]),
        (9900001, "XX", ["codigo_sem_uf"]),
    ]


def test_quarantine_reasons_in_rule_order(spark):
    t = "2025-01-01 00:00:00"
    facts = students(spark, [
        (1, 10, None, 2024, 1, 700.0, t, "a"),
        (None, None, None, 2024, 2, float("nan"), t, "a"),
        (3, 99, None, 2024, None, 1000.5, t, "a"),
        (4, 10, None, 2024, 0, -0.5, t, "a"),
        (5, 10, None, 2024, 1, 1000.0, t, "a"),
    ])
    register = spark.createDataFrame([(10, "A", "SP", 35, None, None)], REGISTER_DDL)
    accepted, rejected = st.split_quarantine(facts, register)
    assert sorted(r.id_aluno for r in accepted.collect()) == [1, 5]
    got = {r.id_aluno: list(r.motivos) for r in rejected.collect()}
    assert got == {
        None: ["id_aluno_nulo", "municipio_nulo", "presenca_invalida", "nota_invalida"],
        3: ["municipio_desconhecido", "presenca_invalida", "nota_invalida"],
        4: ["nota_invalida"],
    }


def test_duplicates_tell_repeats_from_corrections(spark):
    t, later = "2025-01-01 00:00:00", "2025-02-01 00:00:00"
    nan = float("nan")
    facts = students(spark, [
        (1, 10, None, 2024, 1, nan, t, "a"), (1, 10, None, 2024, 1, nan, t, "a"),
        (2, 10, None, 2024, 1, 700.0, t, "a"), (2, 10, None, 2024, 1, 705.0, later, "retificacao"),
        (2, 10, None, 2024, 1, 705.0, later, "retificacao"),
        (3, 10, None, 2024, 1, 700.0, t, "a"),
        (None, 10, None, 2024, 1, 700.0, t, "a"), (None, 10, None, 2024, 1, 700.0, t, "a"),
    ])
    got = {r.id_aluno: (r.linhas, r.versoes, r.tipo) for r in st.duplicate_report(facts).collect()}
    assert got == {1: (2, 1, "repetida"), 2: (3, 2, "corrigida")}


def test_late_arrivals_count_loads_after_the_year(spark):
    facts = students(spark, [
        (1, 10, None, 2024, 1, 700.0, "2024-12-31 23:59:59", "a"),
        (2, 10, None, 2024, 1, 700.0, "2025-01-01 00:00:00", "a"),
        (3, 10, None, 2024, 1, 700.0, "2025-03-01 00:00:00", "a"),
        (4, 10, None, 2025, 1, 700.0, "2025-03-01 00:00:00", "a"),
    ])
    got = {r.ano: (r.linhas, r.atrasadas, r.participacao) for r in st.late_arrivals(facts).collect()}
    assert got == {2024: (3, 2, 2 / 3), 2025: (1, 0, 0.0)}


def test_latest_target_keeps_the_revision_even_when_null(spark):
    targets = spark.createDataFrame(
        [(10, 2024, 1, 60.0, "A"), (10, 2024, 2, None, "A"), (10, 2025, 1, 65.0, "A"), (99, 2024, 1, 50.0, None)],
        "co_municipio bigint, ano int, versao int, pc_meta_alfabetizacao double, no_municipio string",
    )
    got = {(r.co_municipio, r.ano): (r.versao, r.pc_meta_alfabetizacao) for r in reg.latest_targets(targets).collect()}
    assert got == {(10, 2024): (2, None), (10, 2025): (1, 65.0), (99, 2024): (1, 50.0)}
