"""Dashboard operators and the one-screen panel."""

from __future__ import annotations

from litlake import config
from litlake.operators import dashboard as dash
from litlake.plans import serving
from tests.helpers import REGISTER_DDL, bag, students


def test_panel_agrees_with_the_separate_figures(spark, medium):
    panel = serving.dashboard_panel(spark, medium).collect()
    parts = {}
    for r in panel:
        parts.setdefault(r.painel, []).append(r)
    summary = serving.kpi_summary(spark, medium).first()
    cards = serving.kpi_cards(spark, medium).first()
    kpi = {r.rotulo: (r.valor, r.texto) for r in parts["kpi"]}
    assert kpi["municipios"] == (float(summary.municipios), cards.municipios_txt)
    assert kpi["alunos"] == (float(summary.alunos), cards.alunos_txt)
    assert kpi["taxa_media"][1] == cards.taxa_txt
    assert kpi["status"][1] == cards.status_txt
    ranks = [(r.posicao, r.sigla_uf, r.taxa_media) for r in serving.rank_states(spark, medium).collect()]
    assert sorted((r.posicao, r.rotulo, r.valor) for r in parts["estado"]) == sorted(ranks)
    shares = {(r.status, r.contagem, r.participacao) for r in serving.status_distribution(spark, medium).collect()}
    assert {(r.rotulo, r.contagem, r.valor) for r in parts["status"]} == shares
    top = [(r.posicao, r.nome_municipio, r.proficiencia_media) for r in serving.top_entities(spark, medium).collect()]
    assert sorted((r.posicao, r.rotulo, r.valor) for r in parts["top"]) == sorted(top)


def _gold(spark):
    # Made-up yearly Gold rows with a dirty state code and a missing state.
    rows = [
        (10, "A", "SP", 5, 750.25, config.MET, 2023),
        (11, "B", " SP", 3, 700.0, config.BELOW, 2024),
        (12, None, None, 0, None, config.NO_DATA, 2024),
        (13, "D", "RJ", 7, 742.55, config.BELOW, 2024),
    ]
    return spark.createDataFrame(
        rows,
        "id_municipio bigint, nome_municipio string, sigla_uf string, qtd_alunos_avaliados bigint, "
        "proficiencia_media double, status_alfabetizacao string, ano int",
    )


def test_conform_schema_adds_proxy_rate_and_placeholders(spark):
    got = {r.id_municipio: r for r in dash.conform_schema(_gold(spark)).collect()}
    assert got[10].taxa_alfabetizacao == 75.0 and got[13].taxa_alfabetizacao == 74.3
    assert got[12].taxa_alfabetizacao is None and got[12].nome_municipio is None
    assert {r.vulnerabilidade_social for r in got.values()} == {config.NOT_INFORMED_SERVING}


def test_conform_schema_fills_missing_columns_and_numbers_rows(spark):
    bare = _gold(spark).drop("id_municipio", "sigla_uf", "nome_municipio").repartition(3)
    out = dash.conform_schema(bare).collect()
    assert sorted(r.id_municipio for r in out) == [0, 1, 2, 3]
    assert {r.sigla_uf for r in out} == {config.DEFAULT_STATE}
    assert {r.nome_municipio for r in out} == {config.NOT_INFORMED_SERVING}


def test_text_numbers_are_coerced(spark):
    df = spark.createDataFrame([("742.5", " 3 "), ("1,5", "x"), (None, "2.0")], "proficiencia_media string, qtd_alunos_avaliados string")
    got = [tuple(r) for r in dash.coerce_numeric(df, {"proficiencia_media": "double", "qtd_alunos_avaliados": "bigint"}).collect()]
    assert got == [(742.5, 3), (None, None), (None, 2)]


def test_slice_with_empty_lists_filters_nothing(spark):
    view = dash.conform_schema(_gold(spark))
    assert dash.slice_rows(view, None, [], []).count() == 4
    assert dash.slice_rows(view, 2024, ["SP"], []).count() == 0
    assert dash.slice_rows(view, 2024, [" SP"], [config.BELOW]).count() == 1


def test_latest_and_choices(spark):
    view = dash.conform_schema(_gold(spark))
    assert {r.id_municipio for r in dash.latest_rows(view).collect()} == {11, 12, 13}
    choices = {(r.faceta, r.valor): r.ordem for r in dash.filter_choices(view).collect()}
    assert choices[("ano", "2024")] == 1 and choices[("ano", "2023")] == 2
    assert choices[("sigla_uf", " SP")] == 1 and choices[("sigla_uf", "RJ")] == 2 and choices[("sigla_uf", "SP")] == 3
    assert ("sigla_uf", None) not in choices


def test_default_view_figures(spark):
    view = dash.default_view(dash.conform_schema(_gold(spark)))
    summary = dash.kpi_summary(view).first()
    assert (summary.municipios, summary.alunos) == (2, 10)
    assert bag(dash.status_distribution(view).collect()) == bag([(config.BELOW, 2, 1.0)])


def test_figures_from_the_published_serving_table_match(spark, small):
    from litlake.session import job_area

    serving.serving_view(spark, small).collect()
    published = f"{job_area(spark, small, 'serving_view')}/gold/indicador_alfabetizacao_anual"
    for job in (serving.kpi_summary, serving.rank_states, serving.top_entities, serving.period_trend):
        assert bag(job(spark, small, published).collect()) == bag(job(spark, small).collect())


def test_serving_view_takes_the_first_stored_source(spark, small, tmp_path):
    remote = str(tmp_path / "remote")
    # Made up: one municipality in a stored table of an older form, without id and rate.
    spark.sql("select 'X' as nome_municipio, 742.0D as proficiencia_media, 2020 as ano").write.parquet(remote)
    got = serving.serving_view(spark, small, yearly=str(tmp_path / "missing"), remote=remote).collect()
    assert [(r.id_municipio is not None, r.nome_municipio, r.taxa_alfabetizacao) for r in got] == [(True, "X", 74.2)]


def test_newest_year_without_present_students_is_passed_over(spark, tmp_path):
    # Made-up students; the only one of 2025 was absent.
    rows = [(1, 11, 1, 2024, 1, 750.0, "2024-12-01", "f"), (2, 11, 1, 2023, 1, 700.0, "2023-12-01", "f"),
            (3, 11, 1, 2025, 0, None, "2025-12-01", "f"), (4, 11, 1, None, 1, 700.0, "2025-12-01", "f")]
    root = str(tmp_path)
    students(spark, rows).write.parquet(f"{root}/student_scores.parquet")
    spark.createDataFrame([(11, "Town", "SP", 35, 750.0, 60.0)], REGISTER_DDL).write.parquet(f"{root}/municipalities.parquet")
    assert [(r.ano, r.proficiencia_media) for r in serving.latest_period(spark, root).collect()] == [(2024, 750.0)]
    students(spark, rows[:2]).write.mode("overwrite").parquet(f"{root}/student_scores.parquet")
    plan = serving.latest_period(spark, root)._jdf.queryExecution().toString()
    assert "student_scores" not in plan  # computed and stored, so later figures do not read the facts again
    students(spark, []).write.mode("overwrite").parquet(f"{root}/student_scores.parquet")
    assert serving.latest_period(spark, root).isEmpty()
