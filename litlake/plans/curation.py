"""Curation jobs: cleaning, merging, validating and profiling the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.operators import register as reg
from litlake.operators import students as st
from litlake.operators.merge import merge_students
from litlake.plans.gold import SCORE_SQL, STATUS_SQL
from litlake.session import job_area
from litlake.sinks import folders_kept_open, write_layer
from litlake.sources.tables import Tables
from litlake.storage import path_exists


def clean_students(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean student table: usable rows, valid scores, latest record per student-year."""
    t = Tables(spark, root)
    cleaned = st.latest_records(st.clean_scores(t.student_scores))
    return write_layer(cleaned, f"{job_area(spark, root, 'clean_students')}/silver/ts_aluno_limpo")


def mask_absent_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every student row, with the score blanked where the student was absent."""
    t = Tables(spark, root)
    return st.mask_absent(t.student_scores)


def classify_students(spark: SparkSession, root: str) -> DataFrame:
    """Each present child labelled against the cutoff."""
    t = Tables(spark, root)
    return st.classify_students(t.student_scores)


def upsert_students(spark: SparkSession, root: str, buckets: int | str = 16) -> DataFrame:
    """Merge all student records into the curated table keyed by student and year, in ``buckets`` id buckets a year."""
    t = Tables(spark, root)
    table = f"{job_area(spark, root, 'upsert_students')}/silver/ts_aluno_curado"
    return merge_students(t.student_scores, table, int(buckets))


def quarantine(students: DataFrame, municipalities: DataFrame, area: str) -> DataFrame:
    """Validate students in one pass; return the quarantine table.

    Rows are written once, partitioned by whether they break a rule:
    ``<area>/validacao/rejeitado=false`` is the accepted table and
    ``<area>/validacao/rejeitado=true`` the quarantine table with reasons.
    """
    spark = students.sparkSession
    checked = st.with_reasons(students, reg.known_codes(municipalities))
    schema = checked.schema
    out = f"{area}/validacao"
    with folders_kept_open(spark, 2):
        (
            checked.withColumn("rejeitado", F.size("motivos") > 0)
            .write.mode("overwrite")
            .partitionBy("rejeitado")
            .parquet(out)
        )
    return read_flagged(spark, f"{out}/rejeitado=true", schema)


def read_flagged(spark: SparkSession, path: str, schema) -> DataFrame:
    """One side of a validated table; empty (with its schema) when no row landed there."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def quarantine_students(spark: SparkSession, root: str) -> DataFrame:
    """Set aside every student row that breaks a validation rule, with its reasons."""
    t = Tables(spark, root)
    return quarantine(t.student_scores, t.municipalities, f"{job_area(spark, root, 'quarantine_students')}/silver")


def duplicate_student_report(spark: SparkSession, root: str) -> DataFrame:
    """Student-years recorded more than once, exact repeats told apart from corrections."""
    t = Tables(spark, root)
    return st.duplicate_report(t.student_scores)


def orphan_codes(students: DataFrame, municipalities: DataFrame, targets: DataFrame) -> DataFrame:
    """Codes used by students or targets that the register does not know.

    Each source is aggregated per code first (partial aggregation), then
    anti-joined to the distinct register codes.
    """
    known = reg.known_codes(municipalities)

    def profile(df: DataFrame, origin: str) -> DataFrame:
        return (
            df.filter(F.col("co_municipio").isNotNull())
            .groupBy("co_municipio")
            .agg(F.count(F.lit(1)).alias("linhas"), F.min("ano").alias("primeiro_ano"), F.max("ano").alias("ultimo_ano"))
            .join(known, "co_municipio", "left_anti")
            .select(F.lit(origin).alias("origem"), "co_municipio", "linhas", "primeiro_ano", "ultimo_ano")
        )

    return profile(students, "student_scores").unionByName(profile(targets, "municipal_targets"))


def orphan_municipality_codes(spark: SparkSession, root: str) -> DataFrame:
    """Municipality codes used by students or targets but missing from the register."""
    t = Tables(spark, root)
    return orphan_codes(t.student_scores, t.municipalities, t.municipal_targets)


def clean_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Write the standardised register, one row per municipality code."""
    t = Tables(spark, root)
    out = f"{job_area(spark, root, 'clean_municipalities')}/silver/ts_municipio_limpo"
    return write_layer(reg.clean_municipalities(t.municipalities), out)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per assessment year, records loaded after the year ended."""
    t = Tables(spark, root)
    return st.late_arrivals(t.student_scores)


def check_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Register rows whose state fields disagree with the state encoded in the code."""
    t = Tables(spark, root)
    return reg.state_code_issues(t.municipalities, t.states)


def latest_targets(spark: SparkSession, root: str) -> DataFrame:
    """The current target per municipality and year."""
    t = Tables(spark, root)
    return reg.latest_targets(t.municipal_targets)


# Equivalent DuckDB statements, over views named after the tables, stating what the jobs return.
STUDENT_COLUMNS_SQL = "id_aluno, co_municipio, co_escola, ano, in_presenca_lp, vl_proficiencia_lp, dt_carga, no_arquivo"
WINNER_ORDER_SQL = (
    f"dt_carga DESC, no_arquivo DESC, {SCORE_SQL} DESC NULLS LAST, coalesce(isnan(vl_proficiencia_lp), false) DESC, "
    "in_presenca_lp DESC NULLS LAST, co_municipio DESC NULLS LAST, co_escola DESC NULLS LAST"
)


def latest_sql(source: str) -> str:
    """The winning record of each student-year among the rows of ``source``."""
    return f"""
SELECT {STUDENT_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id_aluno, ano ORDER BY {WINNER_ORDER_SQL}) AS rn
  FROM ({source}) WHERE id_aluno IS NOT NULL) WHERE rn = 1"""


UPSERT_STUDENTS_SQL = latest_sql("SELECT * FROM student_scores")
CLEAN_STUDENTS_SQL = latest_sql(
    """SELECT id_aluno, co_municipio, co_escola, ano, in_presenca_lp,
       CASE WHEN isnan(vl_proficiencia_lp) OR vl_proficiencia_lp < 0 OR vl_proficiencia_lp > 1000 THEN NULL
            ELSE vl_proficiencia_lp END AS vl_proficiencia_lp, dt_carga, no_arquivo
FROM student_scores
WHERE id_aluno IS NOT NULL AND co_municipio IS NOT NULL AND in_presenca_lp IN (0, 1)"""
)

MASK_ABSENT_SQL = """
SELECT id_aluno, co_municipio, co_escola, ano, in_presenca_lp,
       CASE WHEN in_presenca_lp = 0 THEN NULL ELSE vl_proficiencia_lp END AS vl_proficiencia_lp, dt_carga, no_arquivo
FROM student_scores"""

CLASSIFY_STUDENTS_SQL = f"""
SELECT id_aluno, co_municipio, ano, {STATUS_SQL.format(v='vl_proficiencia_lp')} AS status_aluno
FROM student_scores WHERE in_presenca_lp = 1"""

QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {STUDENT_COLUMNS_SQL}, list_filter([
    CASE WHEN id_aluno IS NULL THEN 'id_aluno_nulo' END,
    CASE WHEN co_municipio IS NULL THEN 'municipio_nulo' END,
    CASE WHEN co_municipio IS NOT NULL AND co_municipio NOT IN (SELECT co_municipio FROM municipalities)
         THEN 'municipio_desconhecido' END,
    CASE WHEN in_presenca_lp IS NULL OR in_presenca_lp NOT IN (0, 1) THEN 'presenca_invalida' END,
    CASE WHEN isnan(vl_proficiencia_lp) OR (vl_proficiencia_lp IS NOT NULL
              AND (vl_proficiencia_lp < 0 OR vl_proficiencia_lp > 1000)) THEN 'nota_invalida' END
  ], lambda x: x IS NOT NULL) AS motivos
  FROM student_scores) WHERE len(motivos) > 0"""

DUPLICATE_REPORT_SQL = f"""
WITH v AS (
  SELECT id_aluno, ano, count(*) AS n FROM student_scores WHERE id_aluno IS NOT NULL
  GROUP BY {STUDENT_COLUMNS_SQL})
SELECT id_aluno, ano, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS versoes,
       CASE WHEN count(*) = 1 THEN 'repetida' ELSE 'corrigida' END AS tipo
FROM v GROUP BY id_aluno, ano HAVING sum(n) >= 2"""

ORPHAN_CODES_SQL = """
SELECT 'student_scores' AS origem, co_municipio, count(*) AS linhas, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM student_scores
WHERE co_municipio IS NOT NULL AND co_municipio NOT IN (SELECT co_municipio FROM municipalities)
GROUP BY co_municipio
UNION ALL
SELECT 'municipal_targets', co_municipio, count(*), min(ano), max(ano)
FROM municipal_targets
WHERE co_municipio IS NOT NULL AND co_municipio NOT IN (SELECT co_municipio FROM municipalities)
GROUP BY co_municipio"""

_TRIM_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _mode_sql(column: str) -> str:
    return f"""(SELECT co_municipio, {column} FROM (
    SELECT co_municipio, {column},
           row_number() OVER (PARTITION BY co_municipio ORDER BY count(*) DESC, {column}) AS rn
    FROM t WHERE {column} IS NOT NULL GROUP BY co_municipio, {column}) WHERE rn = 1)"""


CLEAN_MUNICIPALITIES_SQL = f"""
WITH t AS (
  SELECT co_municipio,
         regexp_replace({_TRIM_SQL.format(c='no_municipio')}, '\\s+', ' ', 'g') AS no_municipio,
         upper({_TRIM_SQL.format(c='sg_uf')}) AS sg_uf, co_uf, vl_media_lp, pc_aluno_alfabetizado
  FROM municipalities),
codes AS (SELECT DISTINCT co_municipio FROM t)
SELECT c.co_municipio, a.no_municipio, b.sg_uf, d.co_uf, e.vl_media_lp, f.pc_aluno_alfabetizado
FROM codes c
LEFT JOIN {_mode_sql('no_municipio')} a ON a.co_municipio = c.co_municipio
LEFT JOIN {_mode_sql('sg_uf')} b ON b.co_municipio = c.co_municipio
LEFT JOIN {_mode_sql('co_uf')} d ON d.co_municipio = c.co_municipio
LEFT JOIN {_mode_sql('vl_media_lp')} e ON e.co_municipio = c.co_municipio
LEFT JOIN {_mode_sql('pc_aluno_alfabetizado')} f ON f.co_municipio = c.co_municipio"""

LATE_ARRIVALS_SQL = """
SELECT ano, count(*) AS linhas, count(CASE WHEN dt_carga >= make_timestamp(ano + 1, 1, 1, 0, 0, 0) THEN 1 END) AS atrasadas,
       count(CASE WHEN dt_carga >= make_timestamp(ano + 1, 1, 1, 0, 0, 0) THEN 1 END) / count(*) AS participacao,
       max(dt_carga) AS ultima_carga
FROM student_scores GROUP BY ano"""

STATE_CODE_ISSUES_SQL = f"""
SELECT * FROM (
  SELECT m.co_municipio, m.co_uf, m.sg_uf, list_filter([
    CASE WHEN st.co_uf IS NULL THEN 'codigo_sem_uf' END,
    CASE WHEN m.co_uf IS NULL OR m.co_uf <> CAST(floor(m.co_municipio / 100000) AS INTEGER)
         THEN 'co_uf_divergente' END,
    CASE WHEN st.co_uf IS NOT NULL AND (m.sg_uf IS NULL OR upper({_TRIM_SQL.format(c='m.sg_uf')}) <> st.sg_uf)
         THEN 'sigla_divergente' END
  ], lambda x: x IS NOT NULL) AS motivos
  FROM municipalities m LEFT JOIN states st ON st.co_uf = CAST(floor(m.co_municipio / 100000) AS INTEGER))
WHERE len(motivos) > 0"""

LATEST_TARGETS_SQL = """
SELECT co_municipio, ano, versao, pc_meta_alfabetizacao, no_municipio FROM (
  SELECT *, row_number() OVER (PARTITION BY co_municipio, ano ORDER BY versao DESC) AS rn FROM municipal_targets)
WHERE rn = 1"""
