"""Quality jobs: the Gold gate, range checks, gated publication and run monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from litlake import config
from litlake.operators import indicators as ind
from litlake.operators import quality as q
from litlake.operators.students import filter_present, score_aggregates
from litlake.plans.gold import COMPUTED_GOLD_SQL, PRESENT_SQL, YEARLY_GOLD_SQL
from litlake.session import job_area
from litlake.sinks import publish_from_staging
from litlake.sources.tables import Tables
from litlake.storage import remove_own_folder, staging_path


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The four Gold checks on computed Gold, with score and verdict."""
    t = Tables(spark, root)
    return q.gate(ind.gold_computed(t.student_scores, t.municipalities), q.gold_checks())


def quality_gate_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The Gold checks on yearly Gold; uniqueness is judged on municipality and year."""
    t = Tables(spark, root)
    return q.gate(ind.gold_by_period(t.student_scores, t.municipalities), q.gold_checks(("id_municipio", "ano")))


def score_range_checks(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Scores within 0-1000 (NaN fails), published means within 0-1000, rates within 0-100."""
    scores = q.run_checks(
        students, [("nota_na_faixa", q.out_of_range("vl_proficiencia_lp", config.SCORE_MIN, config.SCORE_MAX, True))]
    )
    register = q.run_checks(
        municipalities,
        [
            ("media_na_faixa", q.out_of_range("vl_media_lp", config.SCORE_MIN, config.SCORE_MAX)),
            ("taxa_na_faixa", q.out_of_range("pc_aluno_alfabetizado", config.RATE_MIN, config.RATE_MAX)),
        ],
    )
    return scores.unionByName(register)


def check_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Range checks on student scores and on the register's published figures."""
    t = Tables(spark, root)
    return score_range_checks(t.student_scores, t.municipalities)


GATE_SCHEMA = "teste string, violacoes bigint, status string, score double, aprovado boolean, publicado boolean"


def publish_if_approved(candidate: DataFrame, published: str, checks=None) -> DataFrame:
    """Publish ``candidate`` at ``published`` only if the gate approves it.

    The candidate is written in full to a staging folder and the gate runs
    on that staged copy, so the checked rows are exactly the rows that
    would be published.  On approval that copy takes the place of the
    published table; otherwise it is removed
    and the publication is left untouched (or absent).  Returns the gate
    rows with ``publicado``.
    """
    spark = candidate.sparkSession
    staged = staging_path(published)
    candidate.write.mode("overwrite").parquet(staged)
    staged_rows = spark.read.schema(candidate.schema).parquet(staged)
    report = q.gate(staged_rows, checks or q.gold_checks()).collect()
    approved = bool(report) and all(r.aprovado for r in report)
    if approved:
        publish_from_staging(spark, staged, published)
    else:
        remove_own_folder(spark, staged)
    rows = [(r.teste, r.violacoes, r.status, r.score, r.aprovado, approved) for r in report]
    return spark.createDataFrame(rows, GATE_SCHEMA)


def gated_publish(spark: SparkSession, root: str) -> DataFrame:
    """Build computed Gold, gate it and publish it to the serving location only if approved."""
    t = Tables(spark, root)
    published = f"{job_area(spark, root, 'gated_publish')}/gold/indicador_alfabetizacao"
    return publish_if_approved(ind.gold_computed(t.student_scores, t.municipalities), published)


STAGE_COUNTS_SCHEMA = "etapa string, linhas bigint"


def gold_with_stage_counts(students: DataFrame, municipalities: DataFrame, out: str) -> dict[str, int]:
    """Write computed Gold to ``out`` and count rows at each stage as it runs.

    Counts ride on the write through ``observe``: rows read, present rows,
    aggregated municipalities and Gold rows, with no extra pass.
    """
    seen = {name: Observation(name) for name in ("lidos", "presentes", "agregados", "gold")}
    one = F.count(F.lit(1)).alias("n")
    read = students.observe(seen["lidos"], one)
    present = filter_present(read).observe(seen["presentes"], one)
    stats = present.groupBy("co_municipio").agg(*score_aggregates()).observe(seen["agregados"], one)
    gold = ind.gold_from_stats(stats, municipalities).observe(seen["gold"], one)
    gold.write.mode("overwrite").parquet(out)
    return {name: int(obs.get["n"]) for name, obs in seen.items()}


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows passing each stage of the computed Gold flow."""
    t = Tables(spark, root)
    out = f"{job_area(spark, root, 'layer_row_counts')}/gold/indicador_alfabetizacao"
    counts = gold_with_stage_counts(t.student_scores, t.municipalities, out)
    return spark.createDataFrame(list(counts.items()), STAGE_COUNTS_SCHEMA)


# Equivalent DuckDB statements, over views named after the tables, stating what the jobs return.
def _gate_sql(source: str, keys: str, with_published: bool = False) -> str:
    names = [config.CHECK_UNIQUE, config.CHECK_NOT_NULL, config.CHECK_NON_NEGATIVE, config.CHECK_ACCEPTED]
    extra = ", passed = 4 AS publicado" if with_published else ""
    parts = [
        f"SELECT '{name}' AS teste, CAST(c{i} AS BIGINT) AS violacoes, "
        f"CASE WHEN c{i} = 0 THEN '{config.PASSED}' ELSE '{config.FAILED}' END AS status, "
        f"100.0 * passed / 4 AS score, passed = 4 AS aprovado{extra} FROM p"
        for i, name in enumerate(names)
    ]
    return f"""
WITH g AS ({source}),
c AS (
  SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM g)) AS c0,
         count(CASE WHEN status_alfabetizacao IS NULL THEN 1 END) AS c1,
         count(CASE WHEN NOT coalesce(qtd_alunos_avaliados >= 0, false) THEN 1 END) AS c2,
         count(CASE WHEN NOT coalesce(status_alfabetizacao IN ('{config.MET}', '{config.BELOW}', '{config.NO_DATA}'), false) THEN 1 END) AS c3
  FROM g),
p AS (SELECT *, (CASE WHEN c0 = 0 THEN 1 ELSE 0 END) + (CASE WHEN c1 = 0 THEN 1 ELSE 0 END)
              + (CASE WHEN c2 = 0 THEN 1 ELSE 0 END) + (CASE WHEN c3 = 0 THEN 1 ELSE 0 END) AS passed FROM c)
""" + "\nUNION ALL\n".join(parts)


QUALITY_GATE_SQL = _gate_sql(COMPUTED_GOLD_SQL, "id_municipio")
QUALITY_GATE_BY_PERIOD_SQL = _gate_sql(YEARLY_GOLD_SQL, "id_municipio, ano")
GATED_PUBLISH_SQL = _gate_sql(COMPUTED_GOLD_SQL, "id_municipio", with_published=True)

SCORE_RANGE_SQL = """
WITH c AS (
  SELECT 'nota_na_faixa' AS teste, count(CASE WHEN vl_proficiencia_lp IS NOT NULL AND (isnan(vl_proficiencia_lp)
         OR vl_proficiencia_lp < 0 OR vl_proficiencia_lp > 1000) THEN 1 END) AS v FROM student_scores
  UNION ALL
  SELECT 'media_na_faixa', count(CASE WHEN vl_media_lp IS NOT NULL AND (vl_media_lp < 0 OR vl_media_lp > 1000) THEN 1 END) FROM municipalities
  UNION ALL
  SELECT 'taxa_na_faixa', count(CASE WHEN pc_aluno_alfabetizado IS NOT NULL AND (pc_aluno_alfabetizado < 0
         OR pc_aluno_alfabetizado > 100) THEN 1 END) FROM municipalities)
SELECT teste, CAST(v AS BIGINT) AS violacoes, CASE WHEN v = 0 THEN '✅ PASSOU' ELSE '❌ FALHOU' END AS status FROM c"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'lidos' AS etapa, count(*) AS linhas FROM student_scores
UNION ALL SELECT 'presentes', count(*) FROM student_scores WHERE {PRESENT_SQL}
UNION ALL SELECT 'agregados', count(DISTINCT co_municipio) FROM student_scores WHERE {PRESENT_SQL}
UNION ALL SELECT 'gold', count(*) FROM ({COMPUTED_GOLD_SQL})"""
