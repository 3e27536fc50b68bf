"""Landed delimited files: ';'-separated Latin-1 text with a header line.

Files arrive as rows of (path, content), the shape of Spark's
``binaryFile`` source.  Decoding, line splitting and field mapping are
built-in expressions: each file is decoded and exploded into lines inside
one narrow projection, so files are parsed in parallel with no shuffle and
no Python per row.  Fields are mapped by header name, which lets files
with different headers (an extra column, no year column) share one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.text import trim_blanks

CHARSET = "ISO-8859-1"  # Spark's name for Latin-1


def _lines(content: Column) -> Column:
    """Lines of the decoded text; LF or CRLF end a line."""
    return F.split(F.decode(content, CHARSET), "\n")


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _is_blank(line: Column) -> Column:
    return trim_blanks(line) == F.lit("")


def header_names(content: Column) -> Column:
    """Header field names, trimmed; empty for an empty file."""
    first = _strip_cr(F.element_at(_lines(content), 1))
    names = F.transform(F.split(first, ";", -1), lambda x: trim_blanks(x))
    return F.when(_is_blank(first), F.array().cast("array<string>")).otherwise(names)


def data_lines(content: Column) -> Column:
    """Non-blank lines after the header, carriage returns removed."""
    lines = _lines(content)
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.filter(F.transform(rest, _strip_cr), lambda x: ~_is_blank(x))


def parse_files(files: DataFrame) -> DataFrame:
    """One row per non-blank data line: path, line number, header names and raw fields."""
    with_parts = files.select(
        "path",
        header_names(F.col("content")).alias("header"),
        data_lines(F.col("content")).alias("lines"),
    )
    return with_parts.select(
        "path", "header", F.posexplode("lines").alias("line_no", "line")
    ).select("path", "header", (F.col("line_no") + 2).alias("line_no"), F.split("line", ";", -1).alias("fields"))


def field(name: str, header: str = "header", fields: str = "fields") -> Column:
    """The field under header ``name``; null when the header lacks it or the line is short."""
    pos = F.array_position(F.col(header), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col(fields), pos.cast("int")))


def null_tokens(c: Column, tokens: list[str] | None = None) -> Column:
    """Null where the text is one of the no-value tokens ('' , 'NA', 'nan')."""
    tokens = config.NULL_TOKENS if tokens is None else tokens
    return F.when(~c.isin(list(tokens)), c)


def parse_integer(c: Column, target: str = "bigint") -> Column:
    """Plain integer text (an all-zero fraction allowed) to ``target``; anything else null."""
    digits = F.regexp_extract(c, r"^([+-]?\d+)(\.0*)?$", 1)
    return F.when(digits != F.lit(""), digits.try_cast(target))


def parse_decimal(c: Column) -> Column:
    """Plain decimal text with '.' as the mark to double; '742,5', '1e3' and the like are null."""
    return F.when(c.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), c.try_cast("double"))


def _clean(c: Column) -> Column:
    return null_tokens(trim_blanks(c))


def typed_students(text_of) -> list[Column]:
    """Typed student columns from text fields; ``text_of(name)`` gives the field under a header name."""
    return [
        parse_integer(_clean(text_of("ID_ALUNO"))).alias("id_aluno"),
        parse_integer(_clean(text_of("CO_MUNICIPIO"))).alias("co_municipio"),
        parse_integer(_clean(text_of("IN_PRESENCA_LP")), "int").alias("in_presenca_lp"),
        parse_decimal(_clean(text_of("VL_PROFICIENCIA_LP"))).alias("vl_proficiencia_lp"),
        parse_integer(_clean(text_of("ANO")), "int").alias("ano"),
    ]


def typed_municipalities(text_of) -> list[Column]:
    """Typed register columns from text fields; names and state codes stay as landed."""
    return [
        parse_integer(_clean(text_of("CO_MUNICIPIO"))).alias("co_municipio"),
        text_of("NO_MUNICIPIO").alias("no_municipio"),
        text_of("SG_UF").alias("sg_uf"),
        parse_integer(_clean(text_of("CO_UF")), "int").alias("co_uf"),
        parse_decimal(_clean(text_of("VL_MEDIA_LP"))).alias("vl_media_lp"),
        parse_decimal(_clean(text_of("PC_ALUNO_ALFABETIZADO"))).alias("pc_aluno_alfabetizado"),
    ]


def student_rows(files: DataFrame) -> DataFrame:
    """Typed student rows from landed student CSV files (see ``parse_files``)."""
    return parse_files(files).select("path", *typed_students(field))


def schema_report(files: DataFrame, expected: dict[str, list[str]] | None = None) -> DataFrame:
    """Per CSV file: its header, expected names missing, unexpected names, short lines."""
    expected = expected or config.EXPECTED_CSV_HEADERS
    exp = F.array().cast("array<string>")
    for prefix in reversed(list(expected)):
        exp = F.when(F.col("path").startswith(prefix), F.array(*[F.lit(n) for n in expected[prefix]])).otherwise(exp)
    parts = files.select(
        "path",
        header_names(F.col("content")).alias("colunas"),
        exp.alias("expected"),
        data_lines(F.col("content")).alias("lines"),
    )
    return parts.select(
        "path",
        "colunas",
        F.filter("expected", lambda n: ~F.array_contains(F.col("colunas"), n)).alias("faltantes"),
        F.filter("colunas", lambda n: ~F.array_contains(F.col("expected"), n)).alias("extras"),
        F.size(
            F.filter("lines", lambda x: F.size(F.split(x, ";", -1)) < F.size(F.col("colunas")))
        ).cast("bigint").alias("linhas_curtas"),
    )


def _file_lines(spark, paths: list[str], charset: str, header: bool) -> DataFrame:
    """The lines of stored files with their file; with ``header`` without the first line of each file.

    Spark's CSV source splits large files across tasks.  Its separator is a
    character that the charset lacks, so every line comes whole.  Only a line
    feed ends a line; a carriage return before it is removed.
    """
    lines = (
        spark.read.schema("line string")
        .options(sep="\uffff", lineSep="\n", quote="\u0000", encoding=charset, header=header)
        .csv(paths)
    )
    return lines.withColumns({"line": _strip_cr(F.col("line")), "_arquivo": F.input_file_name()})


def read_csv_files(spark, paths: list[str], charset: str = CHARSET) -> DataFrame:
    """Read landed ';'-separated files in place, splitting large files across tasks.

    The tasks find each file's header, which is then joined to the file's
    lines, so files with different headers share one table; only the distinct
    headers reach Spark's driver.  An ``_arquivo`` column names the source file.
    Values are kept as landed (no trimming); empty fields and fields missing
    from a short line are null; blank lines are skipped.
    """
    if not paths:
        return spark.createDataFrame([], "_arquivo string")
    # The first line of a file is the first row of the task that reads its start.
    starts = _file_lines(spark, paths, charset, False).select(
        "_arquivo", "line", F.monotonically_increasing_id().alias("n"), F.col("_metadata.file_block_start").alias("start"))
    names = F.transform(F.split(F.min_by("line", "n"), ";", -1), lambda x: trim_blanks(x))
    headers = starts.where("start = 0").groupBy("_arquivo").agg(names.alias("header")).checkpoint()
    columns = {name: None for r in headers.select("header").distinct().orderBy("header").collect() for name in r.header if name}
    lines = _file_lines(spark, paths, charset, True).where(~_is_blank(F.col("line")))
    rows = lines.select("_arquivo", F.split("line", ";", -1).alias("fields")).join(headers, "_arquivo")
    return rows.select(*[null_tokens(field(name), [""]).alias(name) for name in columns], "_arquivo")


def student_rows_from_files(spark, paths: list[str], charset: str = CHARSET) -> DataFrame:
    """Typed student rows read in place from stored CSV files (see ``read_csv_files``).

    Same rules as ``student_rows``; ``path`` is the file's URI.
    """
    raw = read_csv_files(spark, paths, charset)

    def text_of(name: str) -> Column:
        return F.col(f"`{name}`") if name in raw.columns else F.lit(None).cast("string")

    return raw.select(F.col("_arquivo").alias("path"), *typed_students(text_of))
