"""Jobs that follow the indicator up: what later records changed, and which schools need help."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.rules import classify_three_way, mean_score, valid_score
from litlake.operators.register import clean_municipalities
from litlake.operators.students import clean_scores, latest_records, loaded_late, winning_record
from litlake.plans.curation import CLEAN_MUNICIPALITIES_SQL, CLEAN_STUDENTS_SQL, latest_sql
from litlake.plans.gold import MEAN_SQL, PRESENT_SQL, STATUS_SQL
from litlake.sources.tables import Tables


def revisions(students: DataFrame) -> DataFrame:
    """Each municipality-year's indicator at its first publication and today.

    The first publication knows the records loaded before the year had ended.
    One aggregation finds the record that counted then and the one that counts
    now for every student-year; a second counts both states side by side.
    """
    known = students.where("id_aluno is not null")
    records = known.groupBy("id_aluno", "ano").agg(
        F.max(F.when(~loaded_late(students), winning_record())).alias("inicial"), F.max(winning_record()).alias("atual"))
    states = records.select("ano", F.explode(F.array(
        F.struct(F.lit("inicial").alias("estado"), F.col("inicial").alias("r")),
        F.struct(F.lit("atual").alias("estado"), F.col("atual").alias("r")),
    )).alias("s")).select("ano", "s.estado", "s.r.co_municipio", "s.r.in_presenca_lp", "s.r.vl_proficiencia_lp")
    figures = []
    for state in ("inicial", "atual"):
        own = F.col("estado") == state
        figures.append(F.count_if(own).alias(f"alunos_{state}"))
        figures.append(mean_score(F.when(own, valid_score("vl_proficiencia_lp"))).alias(f"media_{state}"))
    counted = states.where("in_presenca_lp = 1 and co_municipio is not null").groupBy("co_municipio", "ano").agg(*figures)
    labelled = counted.withColumns({f"status_{s}": classify_three_way(f"media_{s}") for s in ("inicial", "atual")})
    return labelled.select(
        "co_municipio", "ano", "alunos_inicial", "alunos_atual", "media_inicial", "media_atual", "status_inicial",
        "status_atual", (F.col("status_inicial") != F.col("status_atual")).alias("revisto"))


def indicator_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How late and corrected records changed each municipality's yearly indicator after its first publication."""
    return revisions(Tables(spark, root).student_scores)


def assessed_in_latest_year(students: DataFrame) -> DataFrame:
    """Clean records of children with a school and a score in the newest year that any record has.

    Corrections stay within a year, so the other years are left out before the records are cleaned.
    """
    newest = students.select(F.max("ano")).scalar()
    clean = latest_records(clean_scores(students.where(F.col("ano") == newest)))
    return clean.where("in_presenca_lp = 1 and co_escola is not null and vl_proficiencia_lp is not null")


def weak_schools(assessed: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Schools whose mean score is below the cutoff, with the municipality most of their records name."""
    score = F.col("vl_proficiencia_lp")
    schools = assessed.groupBy("co_escola").agg(
        F.mode("co_municipio", True).alias("co_municipio"), F.count(F.lit(1)).alias("alunos"),
        F.count_if(score < config.CUTOFF).alias("abaixo"), mean_score(score).alias("media"),
    ).where(F.col("media") < config.CUTOFF)
    names = clean_municipalities(municipalities).select("co_municipio", F.col("no_municipio").alias("nome_municipio"))
    return schools.join(names, "co_municipio", "left").select(
        "co_escola", "co_municipio", "nome_municipio", "alunos", "abaixo", "media")


def schools_below_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Schools that need intervention: those whose mean score in the newest year is below the cutoff."""
    t = Tables(spark, root)
    return weak_schools(assessed_in_latest_year(t.student_scores), t.municipalities)


# Equivalent DuckDB statements, over views named after the tables, stating what the jobs return.
def _state_sql(name: str, rows: str) -> str:
    return f"""
  SELECT co_municipio, ano, count(*) AS alunos_{name}, {MEAN_SQL} AS media_{name}
  FROM ({latest_sql(rows)}) WHERE {PRESENT_SQL} GROUP BY co_municipio, ano"""


INDICATOR_REVISIONS_SQL = f"""
WITH a AS ({_state_sql('inicial', 'SELECT * FROM student_scores WHERE dt_carga < make_timestamp(ano + 1, 1, 1, 0, 0, 0)')}),
b AS ({_state_sql('atual', 'SELECT * FROM student_scores')}),
j AS (SELECT co_municipio, ano, coalesce(alunos_inicial, 0) AS alunos_inicial, coalesce(alunos_atual, 0) AS alunos_atual,
             media_inicial, media_atual, {STATUS_SQL.format(v='media_inicial')} AS status_inicial,
             {STATUS_SQL.format(v='media_atual')} AS status_atual
      FROM a FULL JOIN b USING (co_municipio, ano))
SELECT *, status_inicial <> status_atual AS revisto FROM j"""

_ASSESSED_SQL = f"""
SELECT * FROM ({CLEAN_STUDENTS_SQL})
WHERE ano = (SELECT max(ano) FROM student_scores) AND in_presenca_lp = 1 AND co_escola IS NOT NULL
  AND vl_proficiencia_lp IS NOT NULL"""

SCHOOLS_BELOW_CUTOFF_SQL = f"""
WITH r AS ({_ASSESSED_SQL}),
s AS (SELECT co_escola, count(*) AS alunos, count(CASE WHEN vl_proficiencia_lp < 743.0 THEN 1 END) AS abaixo,
             {MEAN_SQL} AS media FROM r GROUP BY co_escola),
c AS (SELECT co_escola, co_municipio,
             row_number() OVER (PARTITION BY co_escola ORDER BY count(*) DESC, co_municipio) AS rn
      FROM r GROUP BY co_escola, co_municipio)
SELECT s.co_escola, c.co_municipio, m.no_municipio AS nome_municipio, s.alunos, s.abaixo, s.media
FROM s JOIN c ON c.co_escola = s.co_escola AND c.rn = 1
LEFT JOIN ({CLEAN_MUNICIPALITIES_SQL}) m ON m.co_municipio = c.co_municipio
WHERE s.media < 743.0"""
