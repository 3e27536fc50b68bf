"""Data-quality checks and the approval gate.

A check is a name and an aggregate expression that counts violations.
All checks of a gate run in a single aggregation over the table, so the
gate costs one scan however many checks it holds.  NULL counts as a
violation (a missing count or status fails), and an empty table passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake import config


def unique_violations(*keys: str) -> Column:
    """Rows minus distinct key values; two null keys are duplicates of each other."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def violations_where(failing: Column) -> Column:
    """Rows where ``failing`` is true or unknown."""
    return F.count_if(F.coalesce(failing, F.lit(True)))


def not_null_violations(column: str) -> Column:
    """Rows where ``column`` is null."""
    return F.count_if(F.col(column).isNull())


def non_negative_violations(column: str) -> Column:
    """Rows where ``column`` is negative or null."""
    return violations_where(~(F.col(column) >= F.lit(0)))


def accepted_values_violations(column: str, values: list[str]) -> Column:
    """Rows whose value is not exactly one of ``values`` (null included)."""
    return violations_where(~F.col(column).isin(list(values)))


def run_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per check: teste, violacoes, status."""
    counts = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias("teste"), F.col(f"c{i}").alias("violacoes")) for i, (name, _) in enumerate(checks)])
    )
    out = counts.select(rows.alias("r")).select("r.teste", "r.violacoes")
    return out.withColumn("status", F.when(F.col("violacoes") == 0, F.lit(config.PASSED)).otherwise(F.lit(config.FAILED)))


def gate(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Run the checks and score them: score = 100 x passed / total; approved when all pass."""
    counts = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    passed = sum((F.when(F.col(f"c{i}") == 0, 1).otherwise(0) for i in range(len(checks))), F.lit(0))
    scored = counts.select(
        "*",
        (F.lit(100.0) * passed / F.lit(float(len(checks)))).alias("score"),
        (passed == F.lit(len(checks))).alias("aprovado"),
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias("teste"), F.col(f"c{i}").alias("violacoes")) for i, (name, _) in enumerate(checks)])
    )
    return scored.select(rows.alias("r"), "score", "aprovado").select(
        "r.teste", "r.violacoes",
        F.when(F.col("r.violacoes") == 0, F.lit(config.PASSED)).otherwise(F.lit(config.FAILED)).alias("status"),
        "score", "aprovado",
    )


def gold_checks(keys: tuple[str, ...] = ("id_municipio",), labels: list[str] | None = None) -> list[tuple[str, Column]]:
    """The four Gold checks: unique keys, status present, count not negative, status in the label set."""
    labels = labels or [config.MET, config.BELOW, config.NO_DATA]
    return [
        (config.CHECK_UNIQUE, unique_violations(*keys)),
        (config.CHECK_NOT_NULL, not_null_violations("status_alfabetizacao")),
        (config.CHECK_NON_NEGATIVE, non_negative_violations("qtd_alunos_avaliados")),
        (config.CHECK_ACCEPTED, accepted_values_violations("status_alfabetizacao", labels)),
    ]


def out_of_range(column: str, low: float, high: float, nan_fails: bool = False) -> Column:
    """Rows whose non-null value lies outside [low, high] (NaN too, when ``nan_fails``)."""
    c = F.col(column)
    outside = (c < F.lit(low)) | (c > F.lit(high))
    if nan_fails:
        outside = outside | F.isnan(c)
    return F.count_if(c.isNotNull() & outside)
