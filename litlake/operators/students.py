"""Operators over student assessment records.

The student table is the big fact table (billions of rows at full scale).
Every operator here is either narrow (no shuffle) or an aggregate that
Spark computes partially on the map side before shuffling, so a hot key,
such as a capital holding a tenth of all rows, collapses to one partial row
per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.rules import classify_three_way, mean_score, valid_score

STUDENT_COLUMNS = [
    "id_aluno", "co_municipio", "co_escola", "ano", "in_presenca_lp",
    "vl_proficiencia_lp", "dt_carga", "no_arquivo",
]


def filter_present(students: DataFrame, require_code: bool = True) -> DataFrame:
    """Keep students who sat the test (flag 1); 0 and missing flags are dropped.

    With ``require_code`` rows without a municipality code are dropped too,
    as a null key would otherwise form a group of its own.
    """
    cond = F.col("in_presenca_lp") == F.lit(1)
    if require_code:
        cond = cond & F.col("co_municipio").isNotNull()
    return students.filter(cond)


def mask_absent(students: DataFrame) -> DataFrame:
    """Blank the score of students marked absent; a missing flag keeps its score."""
    score = F.col("vl_proficiencia_lp")
    masked = F.when(F.col("in_presenca_lp") == F.lit(0), F.lit(None).cast("double")).otherwise(score)
    return students.withColumn("vl_proficiencia_lp", masked)


def score_aggregates(prefix: str = "") -> list[Column]:
    """Mean, head count and cutoff counters over present rows.

    * ``mean``: unrounded mean of scores that are neither null nor NaN.
    * ``students``: rows with a non-null student id (a student with no
      score still counts).
    * ``scored``: rows with a valid score; ``met``: of those, at or above
      the cutoff.
    * ``rows``: all rows.
    """
    s = valid_score("vl_proficiencia_lp")
    return [
        mean_score(s).alias(f"{prefix}mean"),
        F.count("id_aluno").alias(f"{prefix}students"),
        F.count(s).alias(f"{prefix}scored"),
        F.count_if(s >= F.lit(config.CUTOFF)).alias(f"{prefix}met"),
        F.count(F.lit(1)).alias(f"{prefix}rows"),
    ]


def entity_stats(students: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per municipality (and any extra keys): mean score, head count and counters.

    Input rows are filtered to present students with a code first.  The
    aggregate runs as partial then final hash aggregation.
    """
    keys = keys or ["co_municipio"]
    return filter_present(students).groupBy(*keys).agg(*score_aggregates())


def entity_period_stats(students: DataFrame) -> DataFrame:
    """Per municipality and year: mean score, head count and counters."""
    return entity_stats(students, ["co_municipio", "ano"])


def with_state_code(df: DataFrame, code_col: str = "co_municipio", out: str = "uf_code") -> DataFrame:
    """Add the two-digit state code embedded in a municipality code."""
    return df.withColumn(out, F.floor(F.col(code_col) / F.lit(config.STATE_CODE_DIVISOR)).cast("int"))


def classify_students(students: DataFrame) -> DataFrame:
    """Label each present child against the cutoff; sentinels are classified as numbers."""
    return filter_present(students, require_code=False).select(
        "id_aluno", "co_municipio", "ano",
        classify_three_way("vl_proficiencia_lp").alias("status_aluno"),
    )


def winning_record() -> Column:
    """Struct whose maximum is the winning record of a student-year.

    Order: latest load time, then greatest file name, then greatest score
    (null lowest, NaN next, below every number), then greatest flag,
    municipality and school (null lowest).  The raw score rides along so the winner is returned whole;
    id and year are the grouping keys.  Spark compares structs field by
    field with null lowest.
    """
    score = F.col("vl_proficiencia_lp")
    return F.struct(
        F.col("dt_carga").alias("dt_carga"),
        F.col("no_arquivo").alias("no_arquivo"),
        valid_score(score).alias("k_score"),
        F.isnan(score).alias("k_nan"),
        F.col("in_presenca_lp").alias("in_presenca_lp"),
        F.col("co_municipio").alias("co_municipio"),
        F.col("co_escola").alias("co_escola"),
        score.alias("vl_proficiencia_lp"),
    )


def latest_records(students: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (id_aluno, ano): the record that wins under the merge rule.

    Rows without a student id are not kept.  Resolved with ``max`` over a
    struct, a partial aggregate, so even a student-year repeated millions of
    times never gathers in one task; merging the result with any part of its
    input again gives the same rows (the rule is idempotent and order-free).
    """
    keys = ["id_aluno", "ano"] + list(extra_keys or [])
    winners = (
        students.filter(F.col("id_aluno").isNotNull())
        .groupBy(*keys)
        .agg(F.max(winning_record()).alias("w"))
    )
    extra = [F.col(k) for k in (extra_keys or [])]
    cols = [F.col(c) if c in ("id_aluno", "ano") else F.col(f"w.{c}").alias(c) for c in STUDENT_COLUMNS]
    return winners.select(*cols, *extra)


def clean_scores(students: DataFrame) -> DataFrame:
    """Drop unusable rows and null invalid scores.

    Rows need a student id, a municipality code and a flag of 0 or 1; a
    score that is NaN or outside the test's range becomes null.
    """
    score = F.col("vl_proficiencia_lp")
    bad = F.isnan(score) | (score < F.lit(config.SCORE_MIN)) | (score > F.lit(config.SCORE_MAX))
    return students.filter(
        F.col("id_aluno").isNotNull()
        & F.col("co_municipio").isNotNull()
        & F.col("in_presenca_lp").isin(0, 1)
    ).withColumn("vl_proficiencia_lp", F.when(bad, F.lit(None).cast("double")).otherwise(score))


QUARANTINE_REASONS = [
    "id_aluno_nulo",
    "municipio_nulo",
    "municipio_desconhecido",
    "presenca_invalida",
    "nota_invalida",
]


def with_reasons(students: DataFrame, register_codes: DataFrame) -> DataFrame:
    """Add ``motivos``: the validation rules each row breaks, in rule order.

    ``register_codes`` holds the known municipality codes (one column,
    ``co_municipio``).  It is reduced to distinct codes and joined to the
    facts; the register is bounded by the number of municipalities, so the
    planner broadcasts it and the fact side is never shuffled.
    """
    known = register_codes.select("co_municipio").distinct().withColumn("_known", F.lit(True))
    joined = students.join(known, "co_municipio", "left")
    code = F.col("co_municipio")
    flag = F.col("in_presenca_lp")
    score = F.col("vl_proficiencia_lp")
    checks = [
        F.col("id_aluno").isNull(),
        code.isNull(),
        code.isNotNull() & F.col("_known").isNull(),
        flag.isNull() | ~flag.isin(0, 1),
        F.isnan(score) | (score.isNotNull() & ((score < F.lit(config.SCORE_MIN)) | (score > F.lit(config.SCORE_MAX)))),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_REASONS)])
    )
    return joined.select(*STUDENT_COLUMNS, reasons.alias("motivos"))


def split_quarantine(students: DataFrame, register_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): rows breaking no rule, and rows breaking some, with reasons."""
    checked = with_reasons(students, register_codes)
    accepted = checked.filter(F.size("motivos") == 0).select(*STUDENT_COLUMNS)
    rejected = checked.filter(F.size("motivos") > 0)
    return accepted, rejected


def duplicate_report(students: DataFrame) -> DataFrame:
    """Student-years recorded more than once: exact repeats versus corrections.

    Two aggregations: the first counts each distinct full row (nulls equal,
    NaN equal, as Spark normalises NaN in grouping keys), the second counts
    rows and versions per student-year.  Both aggregate partially before
    their shuffle.
    """
    versions = (
        students.filter(F.col("id_aluno").isNotNull())
        .groupBy(*STUDENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("id_aluno", "ano")
        .agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("versoes"))
        .filter(F.col("linhas") >= 2)
        .select(
            "id_aluno", "ano", "linhas", "versoes",
            F.when(F.col("versoes") == 1, F.lit("repetida")).otherwise(F.lit("corrigida")).alias("tipo"),
        )
    )


def loaded_late(students: DataFrame) -> Column:
    """Whether a record was loaded after its assessment year had ended."""
    boundary = F.make_timestamp_ntz(
        F.col("ano") + F.lit(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.col("dt_carga") >= boundary.cast(students.schema["dt_carga"].dataType.simpleString())


def late_arrivals(students: DataFrame) -> DataFrame:
    """Per assessment year: rows, rows loaded after the year ended, share, latest load."""
    late = loaded_late(students)
    return (
        students.groupBy("ano")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(late).alias("atrasadas"),
            F.max("dt_carga").alias("ultima_carga"),
        )
        .select(
            "ano", "linhas", "atrasadas",
            (F.col("atrasadas") / F.col("linhas")).alias("participacao"),
            "ultima_carga",
        )
    )


def attendance(students: DataFrame) -> DataFrame:
    """Per municipality and year: records, present, absent, unrecorded and attendance rate."""
    flag = F.col("in_presenca_lp")
    return (
        students.filter(F.col("co_municipio").isNotNull())
        .groupBy("co_municipio", "ano")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.count_if(flag == 1).alias("presentes"),
            F.count_if(flag == 0).alias("ausentes"),
            F.count_if(flag.isNull()).alias("sem_registro"),
        )
        .withColumn("taxa_presenca", F.col("presentes") / F.col("registros"))
    )
