"""Ingestion jobs: landed files to Bronze, landing checks, lake inventory and the full refresh."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake import config
from litlake.operators import indicators as ind
from litlake.operators import quality as q
from litlake.plans.gold import MEAN_SQL, PRESENT_SQL, STATUS_SQL
from litlake.session import job_area
from litlake.sinks import write_layer
from litlake.sources import delimited, inventory, workbooks
from litlake.sources.tables import Tables
from litlake.storage import list_files, relative_key

log = logging.getLogger(__name__)

def bronze_table(path: Column, sources: list[tuple[str, str]] | None = None) -> Column:
    """Bronze table of a landed file, from its path prefix; null when unknown.  A blank in a path counts as ``_``."""
    sources = sources or config.BRONZE_SOURCES
    path = F.translate(path, " ", "_")
    out = F.lit(None).cast("string")
    for prefix, table in reversed(sources):
        out = F.when(path.startswith(prefix), F.lit(table)).otherwise(out)
    return out


def _csv_files(landing: DataFrame) -> DataFrame:
    return landing.filter(F.lower("path").endswith(".csv"))


def _xlsx_files(landing: DataFrame) -> DataFrame:
    return landing.filter(F.lower("path").endswith(".xlsx"))


def _bronze_value(c: Column) -> Column:
    """Bronze keeps text as landed, ``NA`` included; empty fields and the text ``nan`` become NULL."""
    return delimited.null_tokens(c, ["", "nan"])


def _decoded(uri: Column) -> Column:
    """The plain form of an input file's name, which Spark gives with special characters encoded."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _table_columns(parsed: DataFrame) -> dict[str, list[str]]:
    """Union of header names per Bronze table, in order of first appearance.

    Only the distinct headers (one per file at most) reach the driver.
    """
    headers = parsed.select("table", "path", "header").distinct().orderBy("table", "path").collect()
    columns: dict[str, list[str]] = {}
    for row in headers:
        names = columns.setdefault(row.table, [])
        for name in row.header or []:
            if name and name not in names:
                names.append(name)
    return columns


def write_tables(tables: dict[str, DataFrame], root: str, parallel: int = 4) -> None:
    """Write independent Bronze tables as concurrent Spark jobs (overwriting each).

    The writes share no data, so submitting them from a few driver threads
    lets the scheduler run their tasks side by side instead of leaving the
    cluster idle between small jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item) -> None:
        table, rows = item
        rows.write.mode("overwrite").parquet(f"{root}/{table}")
        log.info("bronze table %s written", table)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        list(pool.map(write, tables.items()))


def write_bronze(landing: DataFrame, bronze_root: str) -> DataFrame:
    """Convert every landed file to Bronze and return the per-file load report.

    CSV files are decoded and split with built-in expressions; workbooks
    are decoded per file on the executors.  Files of one source are united
    by header name into one table per source, written with overwrite; a source
    without data gets an empty table.  Each row keeps its file in ``_arquivo``,
    which also gives the report its row counts.  A
    file that is empty or unreadable is reported as 'error' and skipped;
    it never stops the others.
    """
    spark = landing.sparkSession
    csv = _csv_files(landing).select(
        "path", bronze_table(F.col("path")).alias("table"), delimited.header_names(F.col("content")).alias("header"), "content")
    headers = write_layer(csv.drop("content"), f"{bronze_root}/_headers")
    books = write_layer(workbooks.workbook_rows(_xlsx_files(landing)), f"{bronze_root}/_workbooks")
    book_rows = books.where("linha IS NOT NULL").select(
        "path", bronze_table(F.col("path")).alias("table"), F.col("cabecalho").alias("header"), F.col("valores").alias("fields"),
    ).where(F.col("table").isNotNull())

    def rows_of(table: str, names: list[str]) -> DataFrame:
        # Files are chosen before they are split into lines, so each is decoded for its own table only.
        lines = delimited.parse_files(csv.where(F.col("table") == table).select("path", "content"))
        rows = lines.select("path", "header", "fields").unionByName(
            book_rows.where(F.col("table") == table).select("path", "header", "fields"))
        return rows.select(*[_bronze_value(delimited.field(name)).alias(name) for name in names], F.col("path").alias("_arquivo"))

    known = headers.where(F.col("table").isNotNull()).unionByName(book_rows.select("path", "table", "header"))
    tables = {table: rows_of(table, names) for table, names in _table_columns(known).items() if names}
    for _, table in config.BRONZE_SOURCES:  # a source without data must not keep its old rows
        tables.setdefault(table, spark.createDataFrame([], "_arquivo string"))
    write_tables(tables, bronze_root)
    counts = ind.union_periods([spark.read.parquet(f"{bronze_root}/{table}").select("_arquivo") for table in tables])
    counts = counts.groupBy(F.col("_arquivo").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    status = F.when(F.size("header") > 0, F.lit("ok")).otherwise(F.lit("error"))
    # Files of no known source are in no table; their lines are counted where they lie.
    others = csv.where(F.col("table").isNull()).select("path", F.size(delimited.data_lines(F.col("content"))).alias("lines"))
    csv_report = headers.join(counts, "path", "left").join(others, "path", "left").select(
        F.col("path").alias("source"), status.alias("status"),
        F.when(status == "ok", F.coalesce("n", "lines", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"))
    book_report = books.groupBy(F.col("path").alias("source")).agg(
        F.when(F.bool_and("legivel"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.count("linha").cast("bigint").alias("rows"),
    )
    return write_layer(csv_report.unionByName(book_report), f"{bronze_root}/_load_report")


def write_bronze_from_folder(spark: SparkSession, landing_root: str, bronze_root: str) -> DataFrame:
    """Convert a landing folder to Bronze, reading CSV files in place; return the load report.

    The scalable counterpart of ``write_bronze`` for files on storage: CSV
    files are read by Spark's CSV source (large files split into blocks
    across tasks), grouped by header; workbooks are decoded per file.  Each
    Bronze row keeps its source file in ``_arquivo``, and the report's row
    counts come from the written tables, so CSV data is read once.  Empty
    CSV files and unreadable workbooks are reported as 'error'.  Report
    sources are keys relative to ``landing_root``.
    """
    listed = list_files(spark, landing_root)
    csv_by_table: dict[str, list[str]] = {}
    for key, full, size in listed:
        table = next((t for prefix, t in config.BRONZE_SOURCES if key.replace(" ", "_").startswith(prefix)), None)
        if key.lower().endswith(".csv") and table and size > 0:
            csv_by_table.setdefault(table, []).append(full)
    tables: dict[str, list[DataFrame]] = {}
    for table, paths in csv_by_table.items():
        raw = delimited.read_csv_files(spark, paths)
        values = [_bronze_value(F.col(f"`{c}`")).alias(c) for c in raw.columns if c != "_arquivo"]
        tables[table] = [raw.select(*values, relative_key(_decoded(F.col("_arquivo")), landing_root).alias("_arquivo"))]
    books = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
        .load(landing_root).select(relative_key(F.col("path"), landing_root).alias("path"), "content")
    )
    decoded = workbooks.workbook_rows(books).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        book_report = decoded.groupBy(F.col("path").alias("source")).agg(
            F.when(F.bool_and("legivel"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
            F.count("linha").cast("bigint").alias("rows"),
        )
        book_rows = decoded.where("linha IS NOT NULL").select(
            "path", bronze_table(F.col("path")).alias("table"),
            F.col("cabecalho").alias("header"), F.col("valores").alias("fields"),
        ).where(F.col("table").isNotNull())
        for table, names in _table_columns(book_rows).items():
            rows = book_rows.where(F.col("table") == table).select(
                *[_bronze_value(delimited.field(name)).alias(name) for name in names], F.col("path").alias("_arquivo")
            )
            tables.setdefault(table, []).append(rows)
        for _, table in config.BRONZE_SOURCES:  # a source without data must not keep its old rows
            tables.setdefault(table, [spark.createDataFrame([], "_arquivo string")])
        united = {}
        for table, frames in tables.items():
            out = frames[0]
            for frame in frames[1:]:
                out = out.unionByName(frame, allowMissingColumns=True)
            united[table] = out
        write_tables(united, bronze_root)
        counts = [
            spark.read.parquet(f"{bronze_root}/{table}").groupBy(F.col("_arquivo").alias("source")).count()
            for table in united
        ]
        book_report = write_layer(book_report, f"{bronze_root}/_workbook_report")
    finally:
        decoded.unpersist()
    landed = spark.createDataFrame(
        [(key, size) for key, _, size in listed if key.lower().endswith(".csv")], "source string, size_bytes bigint"
    )
    for c in counts:
        landed = landed.join(c.withColumnRenamed("count", f"n{len(landed.columns)}"), "source", "left")
    count_cols = [c for c in landed.columns if c.startswith("n")]
    rows = F.coalesce(*[F.col(c) for c in count_cols], F.lit(0)) if count_cols else F.lit(0)
    csv_report = landed.select(
        "source",
        F.when(F.col("size_bytes") > 0, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        rows.cast("bigint").alias("rows"),
    )
    return csv_report.unionByName(book_report)


def student_bronze_from_folder(spark: SparkSession, landing_root: str, bronze_root: str) -> DataFrame:
    """Convert a landing folder to Bronze and return its student rows as landed, with the file each came from."""
    write_bronze_from_folder(spark, landing_root, bronze_root)
    rows = spark.read.parquet(f"{bronze_root}/TS_ALUNO")
    columns = [*config.STUDENT_CSV_COLUMNS, config.STUDENT_CSV_NOTE]
    return rows.select(
        F.col("_arquivo").alias("arquivo"),
        *[(F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in columns],
    )


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Convert every landed raw file to Bronze and report per file status and rows."""
    t = Tables(spark, root)
    return write_bronze(t.landing_files, f"{job_area(spark, root, 'bronze_ingest')}/bronze")


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Typed student rows from the landed student CSV files."""
    t = Tables(spark, root)
    files = t.landing_files.filter(F.col("path").startswith("raw/ts_aluno/") & F.col("path").endswith(".csv"))
    return delimited.student_rows(files)


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first sheet of every readable landed workbook, cells as text."""
    t = Tables(spark, root)
    return workbooks.scan_rows(t.landing_files.filter(F.col("path").endswith(".xlsx")))


def landed_rows(spark: SparkSession, bronze_root: str, table: str, typed) -> DataFrame:
    """Typed rows of a Bronze table; ``typed(text_of)`` gives the columns, ``text_of(name)`` a field that may be absent."""
    rows = spark.read.parquet(f"{bronze_root}/{table}")
    return rows.select(*typed(lambda name: F.col(f"`{name}`") if name in rows.columns else F.lit(None).cast("string")))


def indicator_from_landing(landing: DataFrame, area: str) -> DataFrame:
    """Write Bronze, Silver and computed Gold from landed student and municipality files; return Gold.

    Each layer overwrites that of the last run and is built from the one before it.
    """
    spark = landing.sparkSession
    write_bronze(landing.where(F.col("path").startswith("raw/ts_aluno/") | F.col("path").startswith("raw/ts_municipio/")),
                 f"{area}/bronze")
    students = landed_rows(spark, f"{area}/bronze", "TS_ALUNO", delimited.typed_students)
    register = landed_rows(spark, f"{area}/bronze", "TS_MUNICIPIO", delimited.typed_municipalities)
    silver = ind.silver(students, register.where(F.col("co_municipio").isNotNull()))
    stored = write_layer(silver, f"{area}/silver/indicador_alfabetizacao_integrado")
    return write_layer(ind.gold_computed_from_silver(stored), f"{area}/gold/indicador_alfabetizacao_calculado")


def gold_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """From raw files to the indicator: landed student and municipality CSV files in, computed Gold out."""
    return indicator_from_landing(Tables(spark, root).landing_files, job_area(spark, root, "gold_from_landing"))


def landing_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Header of each landed CSV file against the columns its source should have."""
    t = Tables(spark, root)
    return delimited.schema_report(t.landing_files.filter(F.col("path").endswith(".csv")))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data files and their size in KB per lake layer."""
    t = Tables(spark, root)
    return inventory.lake_inventory(t.lake_objects)


STAGES_SCHEMA = "ordem int, etapa string, situacao string, linhas bigint"


def run_full_refresh(spark: SparkSession, root: str, area: str) -> list[tuple[int, str, str, int]]:
    """Run Bronze, Silver, official Gold, computed Gold and the gate in order.

    Every layer is written with overwrite, so a rerun or a restart after a
    stop replaces layers instead of duplicating them.  The student records
    are scanned once, for Silver; both Golds are built from Silver.  A failing stage is
    reported as 'falhou', and so are the stages after it, which do not run.
    """
    t = Tables(spark, root)
    report: list[tuple[int, str, str, int]] = []

    def stage(order: int, name: str, body) -> None:
        if any(done[2] == "falhou" for done in report):
            report.append((order, name, "falhou", 0))
            return
        try:
            rows = int(body())
            report.append((order, name, "ok", rows))
        except Exception:
            log.exception("stage %s failed", name)
            report.append((order, name, "falhou", 0))

    def bronze() -> int:
        loaded = write_bronze(t.landing_files, f"{area}/bronze")
        return loaded.where(F.col("status") == "ok").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    def silver() -> int:
        rows = write_layer(ind.silver(t.student_scores, t.municipalities), f"{area}/silver/indicador_alfabetizacao_integrado")
        return rows.count()

    def official() -> int:
        silver_rows = spark.read.parquet(f"{area}/silver/indicador_alfabetizacao_integrado")
        return write_layer(ind.gold_official(silver_rows), f"{area}/gold/indicador_alfabetizacao").count()

    def computed() -> int:
        silver_rows = spark.read.parquet(f"{area}/silver/indicador_alfabetizacao_integrado")
        gold = ind.gold_computed_from_silver(silver_rows)
        return write_layer(gold, f"{area}/gold/indicador_alfabetizacao_calculado").count()

    def gate() -> int:
        gold = spark.read.parquet(f"{area}/gold/indicador_alfabetizacao_calculado")
        return len(q.gate(gold, q.gold_checks()).collect())  # four check rows

    for order, (name, body) in enumerate(
        [("bronze", bronze), ("silver", silver), ("gold_official", official), ("gold_computed", computed), ("quality_gate", gate)],
        start=1,
    ):
        stage(order, name, body)
    return report


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch flow from landed files and tables and report each stage."""
    report = run_full_refresh(spark, root, job_area(spark, root, "full_refresh"))
    return spark.createDataFrame(report, STAGES_SCHEMA)


# Equivalent DuckDB statement, over a view named after the table, stating what the inventory returns.
LAKE_INVENTORY_SQL = """
SELECT split_part(object_key, '/', 1) AS camada, count(*) AS arquivos, sum(size_bytes) / 1024.0 AS tamanho_kb
FROM lake_objects
WHERE NOT ends_with(object_key, '/')
  AND NOT starts_with(string_split(object_key, '/')[-1], '_')
  AND NOT starts_with(string_split(object_key, '/')[-1], '.')
  AND NOT list_contains(string_split(object_key, '/'), '_temporary')
  AND size_bytes > 0
GROUP BY 1"""


# Equivalent DuckDB statements for the landed CSV readers.  Latin-1 maps each byte to the code point of
# the same value, so the text is rebuilt byte by byte from the file's hex digits.
_LATIN1_TEXT_SQL = (
    "array_to_string(list_transform(range(0, octet_length(content)), "
    "lambda i: chr(CAST(('0x' || substr(hex(content), i * 2 + 1, 2)) AS INTEGER))), '')"
)
_TRIM_SQL = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_BLANK_SQL = r"regexp_matches({x}, '^\s*$')"


def _csv_parts_sql(where: str) -> str:
    return f"""
  SELECT path,
         CASE WHEN {_BLANK_SQL.format(x='ls[1]')} THEN CAST([] AS VARCHAR[])
              ELSE list_transform(string_split(ls[1], ';'), lambda h: {_TRIM_SQL.format(x='h')}) END AS header,
         list_filter(ls[2:], lambda l: NOT {_BLANK_SQL.format(x='l')}) AS data
  FROM (SELECT path, list_transform(string_split({_LATIN1_TEXT_SQL}, chr(10)),
                                    lambda l: regexp_replace(l, '\\r$', '')) AS ls
        FROM landing_files WHERE {where})"""


def _field_sql(name: str) -> str:
    raw = f"CASE WHEN list_position(header, '{name}') > 0 THEN f[list_position(header, '{name}')] END"
    trimmed = _TRIM_SQL.format(x=raw)
    return f"CASE WHEN {trimmed} IN ('', 'NA', 'nan') THEN NULL ELSE {trimmed} END"


def _integer_sql(name: str, target: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({_field_sql(name)}, '^([+-]?\\d+)(\\.0*)?$', 1), '') AS {target})"


def _decimal_sql(name: str) -> str:
    value = _field_sql(name)
    return f"CASE WHEN regexp_matches({value}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') THEN TRY_CAST({value} AS DOUBLE) END"


STUDENT_CSV_SQL = f"""
WITH parts AS ({_csv_parts_sql("starts_with(path, 'raw/ts_aluno/') AND ends_with(path, '.csv')")}),
lines AS (SELECT path, header, string_split(unnest(data), ';') AS f FROM parts)
SELECT path, {_integer_sql('ID_ALUNO', 'BIGINT')} AS id_aluno, {_integer_sql('CO_MUNICIPIO', 'BIGINT')} AS co_municipio,
       {_integer_sql('IN_PRESENCA_LP', 'INTEGER')} AS in_presenca_lp, {_decimal_sql('VL_PROFICIENCIA_LP')} AS vl_proficiencia_lp,
       {_integer_sql('ANO', 'INTEGER')} AS ano
FROM lines"""


def _expected_sql() -> str:
    cases = " ".join(
        f"WHEN starts_with(path, '{prefix}') THEN [{', '.join(repr(n) for n in names)}]"
        for prefix, names in config.EXPECTED_CSV_HEADERS.items()
    )
    return f"CASE {cases} ELSE CAST([] AS VARCHAR[]) END"


LANDING_SCHEMA_SQL = f"""
WITH parts AS ({_csv_parts_sql("ends_with(path, '.csv')")}),
checked AS (SELECT path, header, data, {_expected_sql()} AS expected FROM parts)
SELECT path, header AS colunas,
       list_filter(expected, lambda n: NOT list_contains(header, n)) AS faltantes,
       list_filter(header, lambda n: NOT list_contains(expected, n)) AS extras,
       CAST(len(list_filter(data, lambda l: len(string_split(l, ';')) < len(header))) AS BIGINT) AS linhas_curtas
FROM checked"""


def _register_field_sql(name: str) -> str:
    return f"NULLIF(NULLIF(CASE WHEN list_position(header, '{name}') > 0 THEN f[list_position(header, '{name}')] END, ''), 'nan')"


GOLD_FROM_LANDING_SQL = f"""
WITH stats AS (
  SELECT co_municipio, {MEAN_SQL} AS mean, count(id_aluno) AS n
  FROM ({STUDENT_CSV_SQL}) WHERE {PRESENT_SQL} GROUP BY co_municipio),
parts AS ({_csv_parts_sql("starts_with(path, 'raw/ts_municipio/') AND ends_with(path, '.csv')")}),
register AS (
  SELECT {_integer_sql('CO_MUNICIPIO', 'BIGINT')} AS co_municipio, {_register_field_sql('NO_MUNICIPIO')} AS no_municipio,
         {_register_field_sql('SG_UF')} AS sg_uf
  FROM (SELECT header, string_split(unnest(data), ';') AS f FROM parts))
SELECT m.co_municipio AS id_municipio, m.no_municipio AS nome_municipio, m.sg_uf AS sigla_uf,
       CAST(coalesce(s.n, 0) AS BIGINT) AS qtd_alunos_avaliados, round_even(s.mean * 100, 0) / 100 AS proficiencia_media,
       {STATUS_SQL.format(v='s.mean')} AS status_alfabetizacao
FROM register m LEFT JOIN stats s ON m.co_municipio = s.co_municipio
WHERE m.co_municipio IS NOT NULL"""
