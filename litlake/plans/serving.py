"""Serving view and dashboard jobs.

The serving view is yearly Gold brought to one schema; each dashboard
figure is a query over it.  The default view is the newest year with state
and status present, as the dashboard preselects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.text import format_rate_text, format_thousands
from litlake.operators import dashboard as dash
from litlake.operators import indicators as ind
from litlake.plans.gold import YEARLY_GOLD_SQL
from litlake.session import job_area, shared_dir
from litlake.sinks import read_published, write_layer
from litlake.sources.fallback import load_first_available
from litlake.sources.tables import Tables

# Statuses preselected by the indicator slice (met and below; no-data rows left out).
SLICE_STATUSES = [config.MET, config.BELOW]
SLICE_YEAR = 2024


def serving_rows(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """The serving view: the published table at ``serving_path`` when given, else built from the facts.

    A dashboard in production points at the table ``serving_view``
    publishes; without it the view is derived from the student tables in
    the same plan, where Catalyst pushes the dashboard's year filter down
    to the fact scan.
    """
    if serving_path:
        return dash.conform_schema(read_published(spark, serving_path))
    t = Tables(spark, root)
    return dash.conform_schema(ind.gold_by_period(t.student_scores, t.municipalities))


def newest_rows(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Serving rows of the newest year.

    The newest year in the facts, found by reading that one column, nearly
    always has indicators, so they are computed for it alone and stored, one
    row per municipality.  Only if it has none are those of all years searched.
    """
    rows = serving_rows(spark, root, serving_path)
    if serving_path:
        return dash.latest_rows(rows)
    shared_dir(spark)  # names a checkpoint folder in local sessions without one
    year = Tables(spark, root).student_scores.agg(F.max("ano")).first()[0]
    newest = rows.where(F.col("ano") == year).checkpoint()
    return dash.latest_rows(rows) if newest.isEmpty() else newest


def serving_view(
    spark: SparkSession, root: str, yearly: str | None = None, remote: str | None = None, local: str | None = None
) -> DataFrame:
    """Load the first Gold source that can be read and bring it to the dashboard schema.

    The stored tables ``yearly``, ``remote`` and ``local`` are tried in this
    order.  If none is named or can be read, yearly Gold is built from the student
    tables and published.  The source used is logged; `served_gold` returns it.
    """
    try:
        stored, _ = load_first_available(spark, {"anual": yearly, "remoto": remote, "local": local})
    except FileNotFoundError:
        t = Tables(spark, root)
        path = f"{job_area(spark, root, 'serving_view')}/gold/indicador_alfabetizacao_anual"
        stored = write_layer(ind.gold_by_period(t.student_scores, t.municipalities), path)
    return dash.conform_schema(stored)


def served_gold(spark: SparkSession, yearly: str | None, remote: str | None, local: str | None) -> DataFrame:
    """The first Gold source that can be read, its rate and count as numbers, and ``fonte``, the name of the source.

    Fails if no source can be read.
    """
    stored, source = load_first_available(spark, {"anual": yearly, "remoto": remote, "local": local})
    numbers = {"taxa_alfabetizacao": "double", "qtd_alunos_avaliados": "bigint"}
    return dash.coerce_numeric(stored, numbers).withColumn("fonte", F.lit(source))


def slice_indicators(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Yearly indicators for 2024, states with code below 30 and the met/below statuses."""
    t = Tables(spark, root)
    # The filter's state list comes from the states register, fixed at 27 rows.
    chosen = [r.sg_uf for r in t.states.where(F.col("co_uf") < 30).select("sg_uf").collect()]
    return dash.slice_rows(serving_rows(spark, root, serving_path), SLICE_YEAR, chosen, SLICE_STATUSES)


def latest_period(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Serving rows of the most recent assessment year."""
    return newest_rows(spark, root, serving_path)


def filter_choices(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Years, states and statuses offered by the dashboard's filters."""
    return dash.filter_choices(serving_rows(spark, root, serving_path))


def kpi_summary(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Headline figures of the default view."""
    return dash.kpi_summary(dash.with_labels(newest_rows(spark, root, serving_path)))


def kpi_cards(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Headline figures rendered as display text."""
    return dash.kpi_cards(kpi_summary(spark, root, serving_path))


def rate_by_state(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Unweighted mean literacy rate per state in the default view."""
    return dash.rate_by_state(dash.with_labels(newest_rows(spark, root, serving_path)))


def rank_states(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """States ordered by mean literacy rate for the state chart."""
    return dash.rank_states(rate_by_state(spark, root, serving_path))


def status_distribution(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """Rows per literacy status in the default view, with shares."""
    return dash.status_distribution(dash.with_labels(newest_rows(spark, root, serving_path)))


def period_trend(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """National trend of the mean of municipal means per year."""
    return dash.period_trend(serving_rows(spark, root, serving_path))


def top_entities(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """The 15 municipalities with the highest mean score in the default view."""
    return dash.top_entities(dash.with_labels(newest_rows(spark, root, serving_path)))


def panel(view: DataFrame, year=None, states=None, statuses=None, k: int = 15) -> DataFrame:
    """The whole dashboard for one filter choice, as one table of panels.

    ``painel`` is 'kpi' (headline figures with their display text),
    'estado' (state chart, ranked), 'status' (status counts and shares) or
    'top' (best municipalities).  The filtered view is checkpointed once,
    so the four panels share one computation of it.
    """
    chosen = dash.latest_rows(view) if year is None else dash.slice_rows(view, year)
    chosen = dash.with_labels(dash.slice_rows(chosen, None, states, statuses)).checkpoint()
    figures = dash.kpi_summary(chosen).select(
        F.explode(
            F.array(
                F.struct(
                    F.lit(1).alias("posicao"), F.lit("municipios").alias("rotulo"),
                    F.col("municipios").cast("double").alias("valor"),
                    F.col("municipios").cast("string").alias("texto"),
                ),
                F.struct(
                    F.lit(2).alias("posicao"), F.lit("alunos").alias("rotulo"),
                    F.col("alunos").cast("double").alias("valor"), format_thousands("alunos").alias("texto"),
                ),
                F.struct(
                    F.lit(3).alias("posicao"), F.lit("taxa_media").alias("rotulo"),
                    F.col("taxa_media").alias("valor"), format_rate_text("taxa_media").alias("texto"),
                ),
                F.struct(
                    F.lit(4).alias("posicao"), F.lit("status").alias("rotulo"),
                    F.lit(None).cast("double").alias("valor"), F.lit(config.SERVICE_STATUS).alias("texto"),
                ),
            )
        ).alias("k")
    )
    kpi = figures.select(
        F.lit("kpi").alias("painel"), F.col("k.posicao").cast("int").alias("posicao"), "k.rotulo", "k.valor",
        F.lit(None).cast("bigint").alias("contagem"), "k.texto",
    )
    state = dash.rank_states(dash.rate_by_state(chosen)).select(
        F.lit("estado").alias("painel"), "posicao", F.col("sigla_uf").alias("rotulo"),
        F.col("taxa_media").alias("valor"), F.lit(None).cast("bigint").alias("contagem"),
        F.lit(None).cast("string").alias("texto"),
    )
    status = dash.status_distribution(chosen)
    status = status.select(
        F.lit("status").alias("painel"),
        F.row_number().over(Window.orderBy(F.col("contagem").desc(), F.col("status"))).cast("int").alias("posicao"),
        F.col("status").alias("rotulo"), F.col("participacao").alias("valor"), "contagem",
        F.lit(None).cast("string").alias("texto"),
    )
    top = dash.top_entities(chosen, k).select(
        F.lit("top").alias("painel"), "posicao", F.col("nome_municipio").alias("rotulo"),
        F.col("proficiencia_media").alias("valor"), F.lit(None).cast("bigint").alias("contagem"),
        F.col("status_alfabetizacao").alias("texto"),
    )
    return kpi.unionByName(state).unionByName(status).unionByName(top)


def dashboard_panel(spark: SparkSession, root: str, serving_path: str | None = None) -> DataFrame:
    """The dashboard's default screen: figures, state chart, status chart and top 15 together."""
    return panel(newest_rows(spark, root, serving_path))


# Equivalent DuckDB statements, over views named after the tables, stating what the jobs return.
SERVING_VIEW_SQL = f"""
SELECT id_municipio, nome_municipio, sigla_uf, qtd_alunos_avaliados, proficiencia_media, status_alfabetizacao, ano,
       round_even((proficiencia_media / 10) * 10, 0) / 10 AS taxa_alfabetizacao,
       'Não informado' AS vulnerabilidade_social
FROM ({YEARLY_GOLD_SQL})"""

DEFAULT_VIEW_SQL = f"""
SELECT * FROM ({SERVING_VIEW_SQL}) v
WHERE ano = (SELECT max(ano) FROM ({SERVING_VIEW_SQL})) AND sigla_uf IS NOT NULL AND status_alfabetizacao IS NOT NULL"""

SLICE_INDICATORS_SQL = f"""
SELECT * FROM ({SERVING_VIEW_SQL})
WHERE ano = 2024 AND sigla_uf IN (SELECT sg_uf FROM states WHERE co_uf < 30)
  AND status_alfabetizacao IN ('Meta Atingida (≥ 743 pts)', 'Atenção (< 743 pts)')"""

LATEST_PERIOD_SQL = f"""
SELECT * FROM ({SERVING_VIEW_SQL}) WHERE ano = (SELECT max(ano) FROM ({SERVING_VIEW_SQL}))"""

FILTER_CHOICES_SQL = f"""
WITH v AS ({SERVING_VIEW_SQL}),
f AS (
  SELECT DISTINCT 'ano' AS faceta, CAST(ano AS VARCHAR) AS valor, -ano AS num, NULL AS txt FROM v WHERE ano IS NOT NULL
  UNION SELECT DISTINCT 'sigla_uf', sigla_uf, NULL, sigla_uf FROM v WHERE sigla_uf IS NOT NULL
  UNION SELECT DISTINCT 'status_alfabetizacao', status_alfabetizacao, NULL, status_alfabetizacao FROM v
        WHERE status_alfabetizacao IS NOT NULL)
SELECT faceta, valor,
       CAST(row_number() OVER (PARTITION BY faceta ORDER BY num NULLS LAST, txt NULLS LAST) AS INTEGER) AS ordem
FROM f"""

KPI_SUMMARY_SQL = f"""
SELECT count(DISTINCT id_municipio) AS municipios, CAST(coalesce(sum(qtd_alunos_avaliados), 0) AS BIGINT) AS alunos,
       avg(taxa_alfabetizacao) AS taxa_media
FROM ({DEFAULT_VIEW_SQL})"""

KPI_CARDS_SQL = f"""
SELECT CAST(municipios AS VARCHAR) AS municipios_txt, replace(format('{{:,}}', alunos), ',', '.') AS alunos_txt,
       CASE WHEN taxa_media IS NULL THEN 'nan%' ELSE printf('%.1f', taxa_media) || '%' END AS taxa_txt,
       'Operacional 🟢' AS status_txt
FROM ({KPI_SUMMARY_SQL})"""

RATE_BY_STATE_SQL = f"""
SELECT sigla_uf, avg(taxa_alfabetizacao) AS taxa_media FROM ({DEFAULT_VIEW_SQL}) GROUP BY sigla_uf"""

RANK_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY taxa_media DESC NULLS LAST, sigla_uf) AS INTEGER) AS posicao,
       sigla_uf, taxa_media
FROM ({RATE_BY_STATE_SQL})"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT status_alfabetizacao AS status, count(*) AS contagem, count(*) / sum(count(*)) OVER () AS participacao
FROM ({DEFAULT_VIEW_SQL}) GROUP BY status_alfabetizacao"""

PERIOD_TREND_SQL = f"""
WITH t AS (
  SELECT ano, sum(CAST(round(proficiencia_media * 100) AS HUGEINT)) AS s, count(proficiencia_media) AS n
  FROM ({SERVING_VIEW_SQL}) WHERE ano IS NOT NULL GROUP BY ano),
q AS (SELECT ano, n, CAST(floor(s / n) AS HUGEINT) AS q, s - CAST(floor(s / n) AS HUGEINT) * n AS r FROM t WHERE n > 0)
SELECT t.ano, (q.q + CASE WHEN 2 * q.r > q.n OR (2 * q.r = q.n AND ((q.q % 2) + 2) % 2 = 1) THEN 1 ELSE 0 END) / 100.0
       AS media
FROM t LEFT JOIN q ON q.ano = t.ano"""

TOP_ENTITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY proficiencia_media DESC NULLS LAST, id_municipio, nome_municipio NULLS FIRST)
            AS INTEGER) AS posicao,
       id_municipio, nome_municipio, sigla_uf, proficiencia_media, status_alfabetizacao
FROM ({DEFAULT_VIEW_SQL})
ORDER BY proficiencia_media DESC NULLS LAST, id_municipio, nome_municipio NULLS FIRST LIMIT 15"""

DASHBOARD_PANEL_SQL = f"""
WITH k AS (
  SELECT municipios, alunos, taxa_media, CAST(municipios AS VARCHAR) AS municipios_txt,
         replace(format('{{:,}}', alunos), ',', '.') AS alunos_txt,
         CASE WHEN taxa_media IS NULL THEN 'nan%' ELSE printf('%.1f', taxa_media) || '%' END AS taxa_txt,
         'Operacional 🟢' AS status_txt
  FROM ({KPI_SUMMARY_SQL}))
SELECT 'kpi' AS painel, 1 AS posicao, 'municipios' AS rotulo, CAST(municipios AS DOUBLE) AS valor,
       CAST(NULL AS BIGINT) AS contagem, municipios_txt AS texto FROM k
UNION ALL SELECT 'kpi', 2, 'alunos', CAST(alunos AS DOUBLE), NULL, alunos_txt FROM k
UNION ALL SELECT 'kpi', 3, 'taxa_media', taxa_media, NULL, taxa_txt FROM k
UNION ALL SELECT 'kpi', 4, 'status', NULL, NULL, status_txt FROM k
UNION ALL SELECT 'estado', posicao, sigla_uf, taxa_media, NULL, NULL FROM ({RANK_STATES_SQL})
UNION ALL SELECT 'status', CAST(row_number() OVER (ORDER BY contagem DESC, status) AS INTEGER), status,
                 participacao, contagem, NULL FROM ({STATUS_DISTRIBUTION_SQL})
UNION ALL SELECT 'top', posicao, nome_municipio, proficiencia_media, NULL, status_alfabetizacao
          FROM ({TOP_ENTITIES_SQL})"""
