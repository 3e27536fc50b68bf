"""Operators over the registers: municipalities, states and targets.

The registers are bounded by the number of municipalities (a few
thousand codes) and states (27), whatever the volume of student records,
so joins against them are planned as broadcasts by Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.functions.text import tidy_spaces, trim_blanks
from litlake.operators.students import with_state_code

REGISTER_COLUMNS = ["co_municipio", "no_municipio", "sg_uf", "co_uf", "vl_media_lp", "pc_aluno_alfabetizado"]


def known_codes(municipalities: DataFrame) -> DataFrame:
    """Distinct municipality codes of the register."""
    return municipalities.select("co_municipio").where(F.col("co_municipio").isNotNull()).distinct()


def clean_municipalities(municipalities: DataFrame) -> DataFrame:
    """Standardise the register: tidy names and state codes, one row per code.

    Names lose outer white space and inner runs collapse to one space (case
    and accents kept); state codes are trimmed and upper-cased.  Each other
    column then takes its most frequent non-null value among the code's
    rows, ties going to the smallest value (``mode`` in deterministic mode).
    """
    tidied = municipalities.select(
        "co_municipio",
        tidy_spaces("no_municipio").alias("no_municipio"),
        F.upper(trim_blanks("sg_uf")).alias("sg_uf"),
        "co_uf", "vl_media_lp", "pc_aluno_alfabetizado",
    )
    others = [c for c in REGISTER_COLUMNS if c != "co_municipio"]
    return tidied.groupBy("co_municipio").agg(*[F.mode(c, True).alias(c) for c in others])


def dedup_register(gold: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``; the other columns come together from one of its rows.

    The row with the smallest values (in column order, nulls first) is
    kept, taken as the minimum of a struct: a hash-free aggregate that needs
    no window sort and is the same on every run.
    """
    picked = gold.groupBy(key).agg(F.min(F.struct(*columns)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def with_state(df: DataFrame, states: DataFrame, code_col: str = "co_municipio", how: str = "inner") -> DataFrame:
    """Attach ``sg_uf`` of the state whose code prefixes the municipality code.

    The states register is fixed at 27 rows, so it is broadcast explicitly.
    With ``how='inner'`` codes matching no state are dropped.
    """
    st = F.broadcast(states.select(F.col("co_uf").alias("uf_code"), F.col("sg_uf").alias("state_sg_uf")))
    return with_state_code(df, code_col).join(st, "uf_code", how)


def state_code_issues(municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Register rows whose state fields disagree with the state in the code."""
    joined = with_state(municipalities, states, how="left")
    st_known = F.col("state_sg_uf").isNotNull()
    reasons = F.array_compact(
        F.array(
            F.when(~st_known, F.lit("codigo_sem_uf")),
            F.when(F.col("co_uf").isNull() | (F.col("co_uf") != F.col("uf_code")), F.lit("co_uf_divergente")),
            F.when(
                st_known & (F.col("sg_uf").isNull() | (F.upper(trim_blanks("sg_uf")) != F.col("state_sg_uf"))),
                F.lit("sigla_divergente"),
            ),
        )
    )
    return (
        joined.select("co_municipio", "co_uf", "sg_uf", reasons.alias("motivos"))
        .filter(F.size("motivos") > 0)
    )


def latest_targets(targets: DataFrame) -> DataFrame:
    """The current target per municipality and year: the row with the highest version."""
    best = targets.groupBy("co_municipio", "ano").agg(
        F.max(F.struct("versao", "pc_meta_alfabetizacao", "no_municipio")).alias("_t")
    )
    return best.select(
        "co_municipio", "ano",
        F.col("_t.versao").alias("versao"),
        F.col("_t.pc_meta_alfabetizacao").alias("pc_meta_alfabetizacao"),
        F.col("_t.no_municipio").alias("no_municipio"),
    )
