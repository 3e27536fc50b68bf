"""Fold arriving student records into Silver with checkpointed running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litlake.functions.rules import mean_score, valid_score
from litlake.operators.students import filter_present
from litlake.plans.gold import MUNICIPAL_STATS_SQL
from litlake.session import run_area
from litlake.sources.tables import Tables
from litlake.storage import path_exists, stream_source
from litlake.streaming import read_stream, run_available

SILVER_COLUMNS = [
    "co_municipio", "no_municipio", "sg_uf", "co_uf", "vl_media_lp", "pc_aluno_alfabetizado",
    "proficiencia_media_alunos", "qtd_alunos_avaliados",
]


def running_stats(stream: DataFrame) -> DataFrame:
    """Running mean score and head count per municipality (streaming state)."""
    return filter_present(stream).groupBy("co_municipio").agg(
        mean_score(valid_score("vl_proficiencia_lp")).alias("_mean"), F.count("id_aluno").alias("_students")
    )


def silver_from_stats(stats: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Register rows with the current mean and head count; null for codes with no present rows."""
    return municipalities.join(stats, "co_municipio", "left").select(
        "co_municipio", "no_municipio", "sg_uf", "co_uf", "vl_media_lp", "pc_aluno_alfabetizado",
        F.col("_mean").alias("proficiencia_media_alunos"),
        F.col("_students").cast("bigint").alias("qtd_alunos_avaliados"),
    )


def fold_into_silver(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    municipalities: DataFrame,
    silver_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep Silver current as student files arrive; return Silver after all input is processed.

    The running aggregates live in the checkpointed state store, bounded
    by the number of municipality codes.  Each micro-batch emits the whole
    state (complete mode), joins it to the static register and rewrites
    Silver, so a replayed batch rewrites the same table and the result
    does not depend on how input was split into batches.
    """
    stream = read_stream(spark, source_dir, schema, glob, max_files_per_trigger)

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        silver_from_stats(batch, municipalities).write.mode("overwrite").parquet(silver_path)

    writer = (
        running_stats(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(rewrite)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    if not path_exists(spark, silver_path):
        empty = spark.createDataFrame([], "co_municipio bigint, _mean double, _students bigint")
        return silver_from_stats(empty, municipalities)
    return spark.read.parquet(silver_path).select(*SILVER_COLUMNS)


def stream_to_silver(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """Stream the student table into Silver with running per-municipality aggregates.

    A run that is given the ``area`` of an earlier one resumes it.
    """
    t = Tables(spark, root)
    area = area or run_area(spark, root, "stream_to_silver")
    source, glob = stream_source(spark, root, "student_scores")
    return fold_into_silver(
        spark, source, t.student_scores.schema, t.municipalities,
        f"{area}/silver/indicador_alfabetizacao_integrado", f"{area}/_checkpoint", glob,
    )


# Equivalent DuckDB statement: Silver as it stands once every student row has arrived.
STREAMED_SILVER_SQL = f"""
WITH stats AS ({MUNICIPAL_STATS_SQL})
SELECT m.co_municipio, m.no_municipio, m.sg_uf, m.co_uf, m.vl_media_lp, m.pc_aluno_alfabetizado,
       s.mean AS proficiencia_media_alunos, s.n AS qtd_alunos_avaliados
FROM municipalities m LEFT JOIN stats s ON m.co_municipio = s.co_municipio"""
