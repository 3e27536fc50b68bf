"""Silver and Gold jobs: the core literacy indicator.

``gold_computed`` is the flagship: which municipalities reach the 743-point
cutoff, from the mean score of their present students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.rules import classify_three_way, mean_score, round_half_even, valid_score
from litlake.operators import indicators as ind
from litlake.operators import students as student_ops
from litlake.operators.register import with_state
from litlake.operators.students import filter_present, with_state_code
from litlake.session import job_area
from litlake.sinks import write_layer
from litlake.sources.tables import Tables


def silver_integrate(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver (register rows with their students' mean and count) and return it."""
    t = Tables(spark, root)
    out = f"{job_area(spark, root, 'silver_integrate')}/silver/indicador_alfabetizacao_integrado"
    return write_layer(ind.silver(t.student_scores, t.municipalities), out)


def _official(spark: SparkSession, root: str, job: str, three_way: bool) -> DataFrame:
    t = Tables(spark, root)
    area = job_area(spark, root, job)
    silver_rows = ind.silver(t.student_scores, t.municipalities)
    return write_layer(ind.gold_official(silver_rows, three_way), f"{area}/gold/indicador_alfabetizacao")


def gold_official(spark: SparkSession, root: str) -> DataFrame:
    """Official Gold from the published mean (missing mean counts as below); written and returned."""
    return _official(spark, root, "gold_official", three_way=False)


def gold_official_three_way(spark: SparkSession, root: str) -> DataFrame:
    """Official Gold where a missing published mean is labelled as having no data."""
    return _official(spark, root, "gold_official_three_way", three_way=True)


def gold_computed(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: municipalities against the cutoff, from the computed mean (not written)."""
    t = Tables(spark, root)
    return ind.gold_computed(t.student_scores, t.municipalities)


def gold_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Yearly Gold for all years in one pass, written (overwriting) and returned."""
    t = Tables(spark, root)
    out = f"{job_area(spark, root, 'gold_by_period')}/gold/indicador_alfabetizacao_anual"
    return write_layer(ind.gold_by_period(t.student_scores, t.municipalities), out)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five official Gold rows with the smallest ids, numbered 1 to 5.

    ``orderBy().limit()`` is planned as a top-k (TakeOrderedAndProject):
    each task keeps its five best rows, no full sort.
    """
    t = Tables(spark, root)
    gold = ind.gold_official(ind.silver(t.student_scores, t.municipalities))
    top = gold.orderBy("id_municipio").limit(5)
    return top.select(
        F.row_number().over(Window.orderBy("id_municipio")).cast("int").alias("posicao"), *ind.OFFICIAL_COLUMNS
    )


def state_indicator(students: DataFrame, states: DataFrame) -> DataFrame:
    """Gold per state and year, weighted by students (not a mean of municipal means).

    Facts are aggregated straight to (state code, year), so at most 27 x
    years rows leave each task; the states register is joined afterwards.
    """
    per_state = (
        with_state_code(filter_present(students))
        .groupBy("uf_code", "ano")
        .agg(mean_score(valid_score("vl_proficiencia_lp")).alias("mean"), F.count("id_aluno").alias("students"))
    )
    st = F.broadcast(states.select(F.col("co_uf").alias("uf_code"), "sg_uf"))
    return per_state.join(st, "uf_code").select(
        "sg_uf", "ano",
        F.col("students").cast("bigint").alias("qtd_alunos_avaliados"),
        round_half_even("mean", 2).alias("proficiencia_media"),
        classify_three_way("mean").alias("status_alfabetizacao"),
    )


def gold_by_state(spark: SparkSession, root: str) -> DataFrame:
    """State Gold per year, weighted by students and classified against the cutoff."""
    t = Tables(spark, root)
    return state_indicator(t.student_scores, t.states)


def reconcile_published(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Published versus computed municipal mean, and whether they agree on the cutoff."""
    stats = student_ops.entity_stats(students).select("co_municipio", F.col("mean").alias("media_calculada"))
    pub = F.col("media_publicada")
    calc = F.col("media_calculada")
    both = pub.isNotNull() & calc.isNotNull()
    cut = F.lit(config.CUTOFF)
    return (
        municipalities.select("co_municipio", F.col("vl_media_lp").alias("media_publicada"))
        .join(stats, "co_municipio", "left")
        .select(
            "co_municipio", "media_publicada", "media_calculada",
            (calc - pub).alias("diferenca"),
            F.when(both, (calc >= cut) == (pub >= cut)).alias("concordam"),
        )
    )


def published_vs_computed(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile each register row's published mean with the mean of its students."""
    t = Tables(spark, root)
    return reconcile_published(t.student_scores, t.municipalities)


def share_met_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state and year: municipalities with a mean, those at or above the cutoff, and the share."""
    t = Tables(spark, root)
    per_code = (
        filter_present(t.student_scores)
        .groupBy("co_municipio", "ano")
        .agg(mean_score(valid_score("vl_proficiencia_lp")).alias("mean"))
        .filter(F.col("mean").isNotNull())
    )
    return (
        with_state(per_code, t.states)
        .groupBy(F.col("state_sg_uf").alias("sg_uf"), "ano")
        .agg(
            F.count(F.lit(1)).alias("municipios"),
            F.count_if(F.col("mean") >= F.lit(config.CUTOFF)).alias("municipios_meta"),
        )
        .withColumn("participacao", F.col("municipios_meta") / F.col("municipios"))
    )


# Equivalent DuckDB statements, over views named after the tables, stating what the jobs return.
SCORE_SQL = "CASE WHEN isnan(vl_proficiencia_lp) THEN NULL ELSE vl_proficiencia_lp END"
MEAN_SQL = f"743 + sum(CAST(round(({SCORE_SQL} - 743) * 1e9) AS HUGEINT)) / count({SCORE_SQL}) / 1e9"  # exact in any order
PRESENT_SQL = "in_presenca_lp = 1 AND co_municipio IS NOT NULL"
STATUS_SQL = (
    "CASE WHEN {v} IS NULL OR isnan({v}) THEN 'Sem Dados' WHEN {v} >= 743.0 THEN 'Meta Atingida (≥ 743 pts)' "
    "ELSE 'Atenção (< 743 pts)' END"
)
MUNICIPAL_STATS_SQL = f"""
  SELECT co_municipio, {MEAN_SQL} AS mean, count(id_aluno) AS n
  FROM student_scores WHERE {PRESENT_SQL} GROUP BY co_municipio"""

COMPUTED_GOLD_SQL = f"""
WITH stats AS ({MUNICIPAL_STATS_SQL})
SELECT m.co_municipio AS id_municipio, m.no_municipio AS nome_municipio, m.sg_uf AS sigla_uf,
       CAST(coalesce(s.n, 0) AS BIGINT) AS qtd_alunos_avaliados,
       round_even(s.mean * 100, 0) / 100 AS proficiencia_media,
       {STATUS_SQL.format(v='s.mean')} AS status_alfabetizacao
FROM municipalities m LEFT JOIN stats s ON m.co_municipio = s.co_municipio"""


def _official_sql(status: str, placeholder: str) -> str:
    return f"""
WITH stats AS ({MUNICIPAL_STATS_SQL}),
rows AS (
  SELECT m.co_municipio AS id_municipio, m.no_municipio AS nome_municipio, m.sg_uf AS sigla_uf,
         m.pc_aluno_alfabetizado AS taxa_alfabetizacao, CAST(coalesce(s.n, 0) AS BIGINT) AS qtd_alunos_avaliados,
         {status} AS status_alfabetizacao
  FROM municipalities m LEFT JOIN stats s ON m.co_municipio = s.co_municipio),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_municipio ORDER BY nome_municipio NULLS FIRST,
         sigla_uf NULLS FIRST, taxa_alfabetizacao NULLS FIRST, status_alfabetizacao NULLS FIRST,
         qtd_alunos_avaliados NULLS FIRST) AS rn
  FROM rows)
SELECT nome_municipio, id_municipio, sigla_uf, taxa_alfabetizacao, qtd_alunos_avaliados,
       status_alfabetizacao, '{placeholder}' AS vulnerabilidade_social
FROM ranked WHERE rn = 1"""


OFFICIAL_GOLD_SQL = _official_sql(
    "CASE WHEN m.vl_media_lp >= 743.0 AND NOT isnan(m.vl_media_lp) THEN 'Meta Atingida (≥ 743 pts SAEB)' "
    "ELSE 'Atenção (< 743 pts SAEB)' END",
    "Não Informado",
)
OFFICIAL_GOLD_THREE_WAY_SQL = _official_sql(
    "CASE WHEN m.vl_media_lp IS NULL OR isnan(m.vl_media_lp) THEN 'Sem Dados' "
    "WHEN m.vl_media_lp >= 743.0 THEN 'Meta Atingida (≥ 743 pts SAEB)' ELSE 'Atenção (< 743 pts SAEB)' END",
    "Não Informada",
)

PREVIEW_ROWS_SQL = f"""
WITH gold AS ({OFFICIAL_GOLD_SQL})
SELECT CAST(row_number() OVER (ORDER BY id_municipio) AS INTEGER) AS posicao, *
FROM gold ORDER BY id_municipio LIMIT 5"""

YEARLY_GOLD_SQL = f"""
WITH stats AS (
  SELECT co_municipio, ano, {MEAN_SQL} AS mean, count(id_aluno) AS n
  FROM student_scores WHERE {PRESENT_SQL} GROUP BY co_municipio, ano)
SELECT s.co_municipio AS id_municipio, m.no_municipio AS nome_municipio, m.sg_uf AS sigla_uf,
       CAST(s.n AS BIGINT) AS qtd_alunos_avaliados, round_even(s.mean * 100, 0) / 100 AS proficiencia_media,
       {STATUS_SQL.format(v='s.mean')} AS status_alfabetizacao, CAST(s.ano AS INTEGER) AS ano
FROM stats s LEFT JOIN municipalities m ON s.co_municipio = m.co_municipio"""

STATE_GOLD_SQL = f"""
WITH agg AS (
  SELECT CAST(floor(co_municipio / 100000) AS INTEGER) AS uf, ano, {MEAN_SQL} AS mean, count(id_aluno) AS n
  FROM student_scores WHERE {PRESENT_SQL} GROUP BY 1, 2)
SELECT st.sg_uf, a.ano, CAST(a.n AS BIGINT) AS qtd_alunos_avaliados,
       round_even(a.mean * 100, 0) / 100 AS proficiencia_media, {STATUS_SQL.format(v='a.mean')} AS status_alfabetizacao
FROM agg a JOIN states st ON st.co_uf = a.uf"""

PUBLISHED_VS_COMPUTED_SQL = f"""
WITH stats AS ({MUNICIPAL_STATS_SQL})
SELECT m.co_municipio, m.vl_media_lp AS media_publicada, s.mean AS media_calculada,
       s.mean - m.vl_media_lp AS diferenca,
       CASE WHEN m.vl_media_lp IS NOT NULL AND s.mean IS NOT NULL
            THEN (s.mean >= 743.0) = (m.vl_media_lp >= 743.0) END AS concordam
FROM municipalities m LEFT JOIN stats s ON m.co_municipio = s.co_municipio"""

SHARE_MET_BY_STATE_SQL = f"""
WITH per_code AS (
  SELECT co_municipio, ano, {MEAN_SQL} AS mean FROM student_scores WHERE {PRESENT_SQL} GROUP BY 1, 2)
SELECT st.sg_uf, p.ano, count(*) AS municipios, count(CASE WHEN p.mean >= 743.0 THEN 1 END) AS municipios_meta,
       count(CASE WHEN p.mean >= 743.0 THEN 1 END) / count(*) AS participacao
FROM per_code p JOIN states st ON st.co_uf = CAST(floor(p.co_municipio / 100000) AS INTEGER)
WHERE p.mean IS NOT NULL GROUP BY st.sg_uf, p.ano"""


def entity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality code: mean score, head count, scored rows, rows at the cutoff, all present rows."""
    t = Tables(spark, root)
    return student_ops.entity_stats(t.student_scores)


def entity_period_stats(spark: SparkSession, root: str) -> DataFrame:
    """The same statistics per municipality code and year."""
    t = Tables(spark, root)
    return student_ops.entity_period_stats(t.student_scores)


ENTITY_STATS_SQL = f"""
SELECT co_municipio, {MEAN_SQL} AS mean, count(id_aluno) AS students, count({SCORE_SQL}) AS scored,
       count(CASE WHEN {SCORE_SQL} >= 743.0 THEN 1 END) AS met, count(*) AS rows
FROM student_scores WHERE {PRESENT_SQL} GROUP BY co_municipio"""

ENTITY_PERIOD_STATS_SQL = f"""
SELECT co_municipio, ano, {MEAN_SQL} AS mean, count(id_aluno) AS students, count({SCORE_SQL}) AS scored,
       count(CASE WHEN {SCORE_SQL} >= 743.0 THEN 1 END) AS met, count(*) AS rows
FROM student_scores WHERE {PRESENT_SQL} GROUP BY co_municipio, ano"""
