"""Indicator builders: Silver integration and the Gold variants.

Shape of every builder: filter the facts, aggregate per key (partial then
final aggregation, so the volume entering the shuffle is one row per key
per task), and only then join the small result to the register.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.rules import classify_three_way, classify_two_way, round_half_even
from litlake.operators.register import dedup_register
from litlake.operators.students import entity_period_stats, entity_stats


def _clock(clock: datetime | None) -> Column:
    """Load time of a run: one value for all rows (injectable for checks)."""
    return F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()


def silver(students: DataFrame, municipalities: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Silver: every register row with the mean score and head count of its present students.

    A left join keeps municipalities without students (null mean and
    count) and drops statistics of unknown codes.
    """
    stats = entity_stats(students).select(
        "co_municipio",
        F.col("mean").alias("proficiencia_media_alunos"),
        F.col("students").alias("qtd_alunos_avaliados"),
    )
    return municipalities.join(stats, "co_municipio", "left").select(
        "co_municipio", "no_municipio", "sg_uf", "co_uf", "vl_media_lp", "pc_aluno_alfabetizado",
        "proficiencia_media_alunos", "qtd_alunos_avaliados",
        _clock(clock).alias("_data_ingestao_silver"),
    )


def gold_computed(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Gold from the mean computed over present students, one row per register row.

    The status is taken from the unrounded mean and the mean is shown
    rounded half to even, so 742.996 shows 743.0 yet is below the cutoff.
    """
    return gold_from_stats(entity_stats(students), municipalities)


def gold_from_stats(stats: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Computed Gold from per-municipality statistics (``mean``, ``students``)."""
    return municipalities.join(stats, "co_municipio", "left").select(
        F.col("co_municipio").alias("id_municipio"),
        F.col("no_municipio").alias("nome_municipio"),
        F.col("sg_uf").alias("sigla_uf"),
        F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("qtd_alunos_avaliados"),
        round_half_even("mean", 2).alias("proficiencia_media"),
        classify_three_way("mean").alias("status_alfabetizacao"),
    )


def gold_computed_from_silver(silver_rows: DataFrame) -> DataFrame:
    """Computed Gold from Silver rows, which already carry each code's mean and head count.

    Equal to ``gold_computed`` over the facts Silver was built from, without
    scanning the student records again.
    """
    stats = silver_rows.select(
        "co_municipio", "no_municipio", "sg_uf",
        F.col("proficiencia_media_alunos").alias("mean"), F.col("qtd_alunos_avaliados").alias("students"),
    )
    return stats.select(
        F.col("co_municipio").alias("id_municipio"),
        F.col("no_municipio").alias("nome_municipio"),
        F.col("sg_uf").alias("sigla_uf"),
        F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("qtd_alunos_avaliados"),
        round_half_even("mean", 2).alias("proficiencia_media"),
        classify_three_way("mean").alias("status_alfabetizacao"),
    )


OFFICIAL_COLUMNS = [
    "nome_municipio", "id_municipio", "sigla_uf", "taxa_alfabetizacao",
    "qtd_alunos_avaliados", "status_alfabetizacao", "vulnerabilidade_social",
]


def gold_official(silver_rows: DataFrame, three_way: bool = False) -> DataFrame:
    """Official Gold from Silver: classify the published mean, one row per code.

    By default a missing published mean counts as below the cutoff; with
    ``three_way`` it is labelled as having no data.  Where the register
    repeats a code, name, state, rate and status come together from one of
    its rows.
    """
    if three_way:
        status = classify_three_way(
            "vl_media_lp", met=config.MET_OFFICIAL, below=config.BELOW_OFFICIAL
        )
        placeholder = config.NOT_INFORMED_THREE_WAY
    else:
        status = classify_two_way("vl_media_lp")
        placeholder = config.NOT_INFORMED_OFFICIAL
    rows = silver_rows.select(
        F.col("co_municipio").alias("id_municipio"),
        F.col("no_municipio").alias("nome_municipio"),
        F.col("sg_uf").alias("sigla_uf"),
        F.col("pc_aluno_alfabetizado").alias("taxa_alfabetizacao"),
        F.coalesce(F.col("qtd_alunos_avaliados"), F.lit(0)).cast("bigint").alias("qtd_alunos_avaliados"),
        status.alias("status_alfabetizacao"),
    )
    picked = dedup_register(
        rows, "id_municipio",
        ["nome_municipio", "sigla_uf", "taxa_alfabetizacao", "status_alfabetizacao", "qtd_alunos_avaliados"],
    )
    return picked.withColumn("vulnerabilidade_social", F.lit(placeholder)).select(*OFFICIAL_COLUMNS)


def gold_by_period(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Yearly Gold: one pass over all years, keeping statistics of unknown codes.

    Statistics per (code, year) are the preserved side; the register is
    joined to them (a right join in register terms), so an unknown code
    keeps a row with a null name and a municipality without present
    students that year gives none.
    """
    stats = entity_period_stats(students)
    reg = municipalities.select("co_municipio", "no_municipio", "sg_uf")
    return stats.join(reg, "co_municipio", "left").select(
        F.col("co_municipio").alias("id_municipio"),
        F.col("no_municipio").alias("nome_municipio"),
        F.col("sg_uf").alias("sigla_uf"),
        F.col("students").cast("bigint").alias("qtd_alunos_avaliados"),
        round_half_even("mean", 2).alias("proficiencia_media"),
        classify_three_way("mean").alias("status_alfabetizacao"),
        F.col("ano").cast("int").alias("ano"),
    )


def union_periods(frames: list[DataFrame]) -> DataFrame:
    """Stack yearly tables by column name, keeping duplicates and missing columns."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
