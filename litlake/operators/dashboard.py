"""Dashboard operators over the serving view.

The serving view is yearly Gold: one row per municipality and year, a few
tens of thousands of rows even at national scale.  The operators still
avoid collecting rows: filters, facets, figures and rankings are Spark
aggregates whose results are a handful of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from litlake import config
from litlake.functions.rules import mean_rate, round_half_even, valid_score
from litlake.functions.text import format_rate_text, format_thousands
from litlake.session import shared_dir

SERVING_COLUMNS = [
    "id_municipio", "nome_municipio", "sigla_uf", "qtd_alunos_avaliados", "proficiencia_media",
    "status_alfabetizacao", "ano", "taxa_alfabetizacao", "vulnerabilidade_social",
]


def coerce_numeric(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parse the given columns as numbers where present; text that is not a number becomes null.

    ``columns`` maps a column name to its target type.  Text is trimmed and
    must be a plain decimal number (``try_cast`` alone would accept forms
    like '1d'); NaN becomes null.
    """
    out = df
    for name, target in columns.items():
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, StringType):
            text = F.trim(c)
            plain = text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
            parsed = F.when(plain, text.try_cast("double"))
            if target in ("bigint", "int"):
                parsed = F.when(plain & (parsed == F.floor(parsed)), parsed.cast(target))
            c = parsed
        elif isinstance(dtype, NumericType) and target == "double":
            c = valid_score(c.cast("double"))
        else:
            c = c.cast(target)
        out = out.withColumn(name, c)
    return out


def surrogate_ids(df: DataFrame, name: str = "id_municipio") -> DataFrame:
    """Number the rows of a stored table 0 to n-1, in the order of its files and of the rows in them.

    The numbers follow from the file names and the rows' places only, so every
    reading gives the same ones, however Spark splits the files.  One row per
    file is enough to know where each file's numbers start.  Rows that are not
    read from files are stored first.
    """
    if not df.inputFiles():
        spark = df.sparkSession
        path = f"{shared_dir(spark)}/litlake-numbered/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        df = spark.read.parquet(path)
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_file", F.coalesce(before, F.lit(0)).alias("_start"))
    return placed.join(starts, "_file").withColumn(name, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def conform_schema(df: DataFrame) -> DataFrame:
    """Bring any Gold variant to the one schema the dashboard queries.

    Present columns are kept (scores and counts coerced to numbers).
    Absent ones are added: the rate as a proxy from the mean score
    (score / 10 at one decimal), status and vulnerability as a
    placeholder, the name from ``municipio`` or a placeholder, the state
    as 'BR' and ids numbered from 0.  Existing nulls stay null.
    """
    out = coerce_numeric(
        df, {"proficiencia_media": "double", "qtd_alunos_avaliados": "bigint", "taxa_alfabetizacao": "double"}
    )
    cols = set(out.columns)
    if "taxa_alfabetizacao" not in cols:
        score = F.col("proficiencia_media") if "proficiencia_media" in cols else F.lit(None).cast("double")
        out = out.withColumn("taxa_alfabetizacao", round_half_even(score / F.lit(10.0), 1))
    if "status_alfabetizacao" not in cols:
        out = out.withColumn("status_alfabetizacao", F.lit(config.NOT_INFORMED_SERVING))
    if "vulnerabilidade_social" not in cols:
        out = out.withColumn("vulnerabilidade_social", F.lit(config.NOT_INFORMED_SERVING))
    if "nome_municipio" not in cols:
        name = F.col("municipio") if "municipio" in cols else F.lit(config.NOT_INFORMED_SERVING)
        out = out.withColumn("nome_municipio", name)
    if "sigla_uf" not in cols:
        out = out.withColumn("sigla_uf", F.lit(config.DEFAULT_STATE))
    if "id_municipio" not in cols:
        out = surrogate_ids(out)
    if "qtd_alunos_avaliados" not in cols:
        out = out.withColumn("qtd_alunos_avaliados", F.lit(None).cast("bigint"))
    if "proficiencia_media" not in cols:
        out = out.withColumn("proficiencia_media", F.lit(None).cast("double"))
    keep = [c for c in SERVING_COLUMNS if c in out.columns]
    return out.select(*keep)


def slice_rows(df: DataFrame, year=None, states: list[str] | None = None, statuses: list[str] | None = None) -> DataFrame:
    """Year equality and state and status membership; an empty or missing list means no filter.

    Matching is exact text; a null value never matches a non-empty list.
    """
    cond: Column = F.lit(True)
    if year is not None and "ano" in df.columns:
        cond = cond & (F.col("ano") == F.lit(year))
    if states:
        cond = cond & F.col("sigla_uf").isin(list(states))
    if statuses:
        cond = cond & F.col("status_alfabetizacao").isin(list(statuses))
    return df.filter(cond)


def latest_rows(df: DataFrame, period: str = "ano") -> DataFrame:
    """Rows of the newest period (a scalar subquery); all rows when there is no period column."""
    if period not in df.columns:
        return df
    newest = df.select(F.max(period)).scalar()
    return df.filter(F.col(period) == newest)


def with_labels(df: DataFrame) -> DataFrame:
    """Rows with a state and a status, as the dashboard preselects them."""
    return df.filter(F.col("sigla_uf").isNotNull() & F.col("status_alfabetizacao").isNotNull())


def default_view(df: DataFrame) -> DataFrame:
    """The dashboard's preselected view: newest year, rows with a state and a status."""
    return with_labels(latest_rows(df))


def filter_choices(df: DataFrame) -> DataFrame:
    """Distinct non-null values offered by each filter, numbered within the facet.

    Years run newest first; states and statuses ascending by code point.
    """
    def choice(name: str, number: Column) -> Column:
        return F.struct(F.lit(name).alias("faceta"), F.col(name).cast("string").alias("valor"), number.cast("bigint").alias("_num"))

    texts = [choice(name, F.lit(None)) for name in ("sigla_uf", "status_alfabetizacao")]
    values = df.select(F.inline(F.array(choice("ano", -F.col("ano")), *texts))).where(F.col("valor").isNotNull()).distinct()
    w = Window.partitionBy("faceta").orderBy(F.col("_num").asc_nulls_last(), F.col("valor"))
    return values.select("faceta", "valor", F.row_number().over(w).cast("int").alias("ordem"))


def kpi_summary(view: DataFrame) -> DataFrame:
    """Distinct municipalities, students assessed (0 when empty) and unweighted mean rate."""
    return view.agg(
        F.count_distinct("id_municipio").alias("municipios"),
        F.coalesce(F.sum("qtd_alunos_avaliados"), F.lit(0)).cast("bigint").alias("alunos"),
        mean_rate("taxa_alfabetizacao").alias("taxa_media"),
    )


def kpi_cards(summary: DataFrame) -> DataFrame:
    """The headline figures as display text in Brazilian number format."""
    return summary.select(
        F.col("municipios").cast("string").alias("municipios_txt"),
        format_thousands("alunos").alias("alunos_txt"),
        format_rate_text("taxa_media").alias("taxa_txt"),
        F.lit(config.SERVICE_STATUS).alias("status_txt"),
    )


def rate_by_state(view: DataFrame) -> DataFrame:
    """Unweighted mean rate per state over the view's rows."""
    return view.where(F.col("sigla_uf").isNotNull()).groupBy("sigla_uf").agg(
        mean_rate("taxa_alfabetizacao").alias("taxa_media")
    )


def rank_states(rates: DataFrame) -> DataFrame:
    """States by mean rate, highest first, missing last, ties by state code."""
    w = Window.orderBy(F.col("taxa_media").desc_nulls_last(), F.col("sigla_uf").asc())
    return rates.select(F.row_number().over(w).cast("int").alias("posicao"), "sigla_uf", "taxa_media")


def status_distribution(view: DataFrame) -> DataFrame:
    """Rows per status and each status's share of the view."""
    counts = view.where(F.col("status_alfabetizacao").isNotNull()).groupBy(
        F.col("status_alfabetizacao").alias("status")
    ).agg(F.count(F.lit(1)).alias("contagem"))
    total = F.sum("contagem").over(Window.partitionBy(F.lit(1)))
    return counts.select("status", "contagem", (F.col("contagem") / total).alias("participacao"))


def period_trend(df: DataFrame) -> DataFrame:
    """Per year, the mean of the (already rounded) municipal means, rounded half to even.

    The two-decimal means are summed exactly as integers of hundredths, so
    the result and its rounding do not depend on summation order.
    """
    from litlake.functions.rules import exact_mean_half_even

    cents = F.round(F.col("proficiencia_media") * F.lit(100.0)).cast("decimal(38,0)")
    return (
        df.where(F.col("ano").isNotNull())
        .groupBy("ano")
        .agg(F.sum(cents).alias("_s"), F.count("proficiencia_media").alias("_n"))
        .select("ano", exact_mean_half_even("_s", "_n", 2).alias("media"))
    )


def top_entities(view: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` rows with the highest mean score, numbered 1 to k (a top-k, not a full sort)."""
    order = [
        F.col("proficiencia_media").desc_nulls_last(),
        F.col("id_municipio").asc(),
        F.col("nome_municipio").asc_nulls_first(),
    ]
    top = view.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"),
        "id_municipio", "nome_municipio", "sigla_uf", "proficiencia_media", "status_alfabetizacao",
    )
