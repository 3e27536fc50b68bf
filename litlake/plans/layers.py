"""Layer maintenance jobs: partitioned yearly Gold, incremental refresh, document export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.operators import indicators as ind
from litlake.plans.gold import OFFICIAL_GOLD_SQL
from litlake.session import job_area
from litlake.sinks import read_partitioned, refresh_collection, to_documents, write_layer, write_partitioned
from litlake.sources.tables import Tables

YEARLY_SCHEMA = (
    "id_municipio bigint, nome_municipio string, sigla_uf string, qtd_alunos_avaliados bigint, "
    "proficiencia_media double, status_alfabetizacao string, ano int"
)

# Load time from which student records count as newly arrived in the incremental refresh.
REFRESH_CUT = datetime(2025, 6, 1, 0, 0, 0)


def write_partitioned_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store yearly Gold partitioned by year and return the stored table."""
    t = Tables(spark, root)
    table = f"{job_area(spark, root, 'write_partitioned_gold')}/gold/indicador_alfabetizacao_anual"
    return write_partitioned(ind.gold_by_period(t.student_scores, t.municipalities), table, ["ano"], whole=True)


def stack_periods(spark: SparkSession, tables: list[str], target: str) -> DataFrame:
    """Stack stored yearly Gold tables into one at ``target``; a column that a table lacks is null in its rows."""
    columns = spark.createDataFrame([], YEARLY_SCHEMA)
    return write_layer(ind.union_periods([columns, *[spark.read.parquet(path) for path in tables]]), target)


def refresh_years(students: DataFrame, municipalities: DataFrame, arrived: DataFrame, table: str) -> DataFrame:
    """Recompute yearly Gold only for the years that ``arrived`` rows touch.

    The touched years are a handful of values, which filter the scan of the
    student table.  Yearly Gold is rebuilt from all rows of these years, and
    dynamic partition overwrite replaces just their folders.  Other years'
    files are not rewritten.
    """
    touched = [r.ano for r in arrived.where(F.col("ano").isNotNull()).select("ano").distinct().collect()]
    rows = students.where(F.col("ano").isin(touched))
    return write_partitioned(ind.gold_by_period(rows, municipalities), table, ["ano"])


def incremental_refresh(students: DataFrame, municipalities: DataFrame, table: str, cut: datetime) -> DataFrame:
    """Initial build from rows loaded before ``cut``, then refresh of the years touched after it."""
    dt_type = students.schema["dt_carga"].dataType.simpleString()
    before = F.col("dt_carga") < F.lit(cut.isoformat(sep=" ")).cast(dt_type)
    write_partitioned(ind.gold_by_period(students.filter(before), municipalities), table, ["ano"], whole=True)
    refresh_years(students, municipalities, students.filter(~before), table)
    return read_partitioned(students.sparkSession, table, YEARLY_SCHEMA)


def incremental_year_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build yearly Gold from early loads, then rebuild only the years later loads touch."""
    t = Tables(spark, root)
    table = f"{job_area(spark, root, 'incremental_year_refresh')}/gold/indicador_alfabetizacao_anual"
    return incremental_refresh(t.student_scores, t.municipalities, table, REFRESH_CUT)


def refresh_documents(spark: SparkSession, root: str) -> DataFrame:
    """Replace the document collection with one JSON document per official Gold row."""
    t = Tables(spark, root)
    gold = ind.gold_official(ind.silver(t.student_scores, t.municipalities))
    collection = f"{job_area(spark, root, 'refresh_documents')}/documents/indicador_alfabetizacao"
    stored = refresh_collection(to_documents(gold, "id_municipio"), collection)
    return stored.select(
        F.get_json_object("documento", "$.id_municipio").cast("bigint").alias("id_municipio"), "documento"
    )


# Equivalent DuckDB statement, over views named after the tables, stating what the document refresh returns.
OFFICIAL_DOCUMENTS_SQL = f"""
SELECT id_municipio,
       CAST(to_json(struct_pack(nome_municipio, id_municipio, sigla_uf, taxa_alfabetizacao, qtd_alunos_avaliados,
                                status_alfabetizacao, vulnerabilidade_social)) AS VARCHAR) AS documento
FROM ({OFFICIAL_GOLD_SQL})"""
