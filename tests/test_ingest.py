"""Landed files: CSV decoding, workbook decoding, Bronze conversion and header checks.

All landed files here are made up for the tests: small Latin-1 CSV texts
with CRLF endings, blank and short lines, decimal commas and no-value
tokens, and workbooks assembled in memory, one of them corrupt.
"""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from litlake.plans.ingest import write_bronze
from litlake.sources import delimited, workbooks

LANDING_DDL = "path string, size_bytes bigint, modified timestamp_ntz, content binary"
NOW = datetime.datetime(2025, 1, 1)


def _file(path: str, data: bytes):
    return (path, len(data), NOW, bytearray(data))


def make_workbook(rows: list[list], shared: bool = False, second_sheet: bool = True) -> bytes:
    """An .xlsx with ``rows`` on its first sheet (text inline or shared, numbers as numbers)."""
    strings: list[str] = []

    def cell(ref: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, str):
            if shared:
                strings.append(value)
                return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row)) + "</row>"
        for i, row in enumerate(rows, start=1)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = '<sheet name="Dados" sheetId="1" r:id="rId1"/>' + ('<sheet name="Notas" sheetId="2" r:id="rId2"/>' if second_sheet else "")
    rels = '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>' + (
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>' if second_sheet else ""
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{sheets}</sheets></workbook>")
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        if second_sheet:
            zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>nota</t></is></c></row></sheetData></worksheet>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


STUDENTS_A = (
    "ID_ALUNO;CO_MUNICIPIO;IN_PRESENCA_LP;VL_PROFICIENCIA_LP;ANO\r\n"
    "1;3550308;1;750.5;2024\r\n"
    "\r\n"
    "2;3550308;1; 742,5 ;2024\r\n"
    "3;3550308;0;NA;2024\r\n"
    "4;3550308\r\n"
).encode("latin-1")
STUDENTS_B = (
    "ID_ALUNO;CO_MUNICIPIO;IN_PRESENCA_LP;VL_PROFICIENCIA_LP;TX_OBSERVACAO\n"
    "5;1100015;1;nan;obs\n"
    "6; 1100015 ;1; 700 ;\n"
).encode("latin-1")
REGISTER = "CO_MUNICIPIO;NO_MUNICIPIO;SG_UF\n3550308;São Paulo;SP\n1100015;Alta Floresta D'Oeste;RO\n".encode("latin-1")


@pytest.fixture(scope="module")
def landing(spark):
    rows = [
        _file("raw/ts_aluno/a.csv", STUDENTS_A),
        _file("raw/ts_aluno/b.csv", STUDENTS_B),
        _file("raw/ts_aluno/vazio.csv", b""),
        _file("raw/ts_municipio/TS_MUNICIPIO.csv", REGISTER),
        _file("raw/metas/metas_municipios.xlsx", make_workbook(
            [["Código", "Município", "Ano", "Meta (%)"], ["3550308", "São Paulo", 2024.0, 59.5], [None, None, None, None],
             ["1100015", None, 2024.0, 61.0]])),
        _file("raw/metas/metas_ufs.xlsx", make_workbook([["UF", "Ano", "Meta (%)"], ["SP", 2024.0, 70.25]], shared=True)),
        _file("raw/metas/metas_municipios_rev.xlsx", make_workbook([["a"], ["b"]])[:200]),
    ]
    return spark.createDataFrame(rows, LANDING_DDL)


def test_student_csv_rows(landing):
    files = landing.filter(F.col("path").startswith("raw/ts_aluno/"))
    got = sorted(tuple(r) for r in delimited.student_rows(files).collect())
    assert got == sorted([
        ("raw/ts_aluno/a.csv", 1, 3550308, 1, 750.5, 2024),
        ("raw/ts_aluno/a.csv", 2, 3550308, 1, None, 2024),
        ("raw/ts_aluno/a.csv", 3, 3550308, 0, None, 2024),
        ("raw/ts_aluno/a.csv", 4, 3550308, None, None, None),
        ("raw/ts_aluno/b.csv", 5, 1100015, 1, None, None),
        ("raw/ts_aluno/b.csv", 6, 1100015, 1, 700.0, None),
    ])


def test_workbook_rows(landing):
    rows = workbooks.scan_rows(landing.filter(F.col("path").endswith(".xlsx"))).collect()
    got = {(r.path, r.linha): (list(r.cabecalho), list(r.valores)) for r in rows}
    assert got[("raw/metas/metas_municipios.xlsx", 2)] == (["Código", "Município", "Ano", "Meta (%)"], ["3550308", "São Paulo", "2024", "59.5"])
    assert got[("raw/metas/metas_municipios.xlsx", 4)][1] == ["1100015", None, "2024", "61"]
    assert ("raw/metas/metas_municipios.xlsx", 3) not in got
    assert got[("raw/metas/metas_ufs.xlsx", 2)] == (["UF", "Ano", "Meta (%)"], ["SP", "2024", "70.25"])
    assert not any(p == "raw/metas/metas_municipios_rev.xlsx" for p, _ in got)


def test_bronze_report_and_tables(spark, landing, tmp_path):
    report = {r.source: (r.status, r.rows) for r in write_bronze(landing, str(tmp_path)).collect()}
    assert report == {
        "raw/ts_aluno/a.csv": ("ok", 4),
        "raw/ts_aluno/b.csv": ("ok", 2),
        "raw/ts_aluno/vazio.csv": ("error", 0),
        "raw/ts_municipio/TS_MUNICIPIO.csv": ("ok", 2),
        "raw/metas/metas_municipios.xlsx": ("ok", 2),
        "raw/metas/metas_ufs.xlsx": ("ok", 1),
        "raw/metas/metas_municipios_rev.xlsx": ("error", 0),
    }
    students = spark.read.parquet(f"{tmp_path}/TS_ALUNO")
    assert set(students.columns) == {"ID_ALUNO", "CO_MUNICIPIO", "IN_PRESENCA_LP", "VL_PROFICIENCIA_LP", "ANO", "TX_OBSERVACAO", "_arquivo"}
    assert students.count() == 6
    row6 = students.where("ID_ALUNO = '6'").first()
    assert row6.CO_MUNICIPIO == " 1100015 " and row6.TX_OBSERVACAO is None and row6.ANO is None
    names = {r.NO_MUNICIPIO for r in spark.read.parquet(f"{tmp_path}/TS_MUNICIPIO").collect()}
    assert names == {"São Paulo", "Alta Floresta D'Oeste"}
    targets = spark.read.parquet(f"{tmp_path}/metas_municipios")
    assert targets.count() == 2 and "Meta (%)" in targets.columns
    again = {r.source: (r.status, r.rows) for r in write_bronze(landing, str(tmp_path)).collect()}
    assert again == report
    assert spark.read.parquet(f"{tmp_path}/TS_ALUNO").count() == 6


def test_landing_schema_report(landing):
    rows = {r.path: r for r in delimited.schema_report(landing.filter(F.col("path").endswith(".csv"))).collect()}
    a, b, empty = rows["raw/ts_aluno/a.csv"], rows["raw/ts_aluno/b.csv"], rows["raw/ts_aluno/vazio.csv"]
    assert list(a.faltantes) == [] and list(a.extras) == [] and a.linhas_curtas == 1
    assert list(b.faltantes) == ["ANO"] and list(b.extras) == ["TX_OBSERVACAO"] and b.linhas_curtas == 0
    assert list(empty.colunas) == [] and len(empty.faltantes) == 5
    reg = rows["raw/ts_municipio/TS_MUNICIPIO.csv"]
    assert list(reg.faltantes) == ["VL_MEDIA_LP", "PC_ALUNO_ALFABETIZADO"]


def test_number_text():
    assert workbooks.number_text("2021.0") == "2021"
    assert workbooks.number_text("59.5") == "59.5"
    assert workbooks.number_text("0.1") == "0.1"


def test_files_read_in_place_match_content_decoding(spark, landing, tmp_path):
    """Landed files written to a folder and read with the CSV source give the same rows."""
    from pyspark.sql import functions as F

    folder = tmp_path / "raw"
    paths = []
    for row in landing.filter(F.col("path").startswith("raw/ts_aluno/")).collect():
        target = folder / row.path.split("/")[-1]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(row.content))
        paths.append(str(target))
    in_place = delimited.read_csv_files(spark, sorted(paths))
    names = ["ID_ALUNO", "CO_MUNICIPIO", "IN_PRESENCA_LP", "VL_PROFICIENCIA_LP", "ANO", "TX_OBSERVACAO"]
    got = sorted(tuple(r) for r in in_place.select(*names).collect())
    decoded = delimited.parse_files(landing.filter(F.col("path").startswith("raw/ts_aluno/")))
    want = sorted(tuple(r) for r in decoded.select(
        *[delimited.null_tokens(delimited.field(n), [""]).alias(n) for n in names]
    ).collect())
    assert got == want


def test_bronze_from_folder_matches_bronze_from_contents(spark, landing, tmp_path):
    """Landed files written to a folder give the same report and Bronze rows as the content table."""
    from litlake.plans.ingest import write_bronze_from_folder

    folder = tmp_path / "landing"
    for row in landing.collect():
        target = folder / row.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(row.content))
    from_contents = {r.source: (r.status, r.rows) for r in write_bronze(landing, str(tmp_path / "a")).collect()}
    from_folder = {r.source: (r.status, r.rows) for r in write_bronze_from_folder(spark, str(folder), str(tmp_path / "b")).collect()}
    assert from_folder == from_contents
    for table in ["TS_ALUNO", "TS_MUNICIPIO", "metas_municipios", "metas_ufs"]:
        a = spark.read.parquet(str(tmp_path / "a" / table)).drop("_arquivo")
        b = spark.read.parquet(str(tmp_path / "b" / table)).drop("_arquivo")
        assert sorted(map(tuple, a.select(*sorted(a.columns)).collect()), key=str) == sorted(
            map(tuple, b.select(*sorted(a.columns)).collect()), key=str
        )


def test_bronze_paths_agree_on_the_landed_table(spark, small, tmp_path):
    """The landed table written out as files gives the same Bronze through both paths."""
    from litlake.plans.ingest import write_bronze_from_folder
    from litlake.sources.tables import read_table

    landing = read_table(spark, small, "landing_files")
    folder = tmp_path / "landing"
    for row in landing.collect():
        target = folder / row.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(row.content))
    from_contents = {r.source: (r.status, r.rows) for r in write_bronze(landing, str(tmp_path / "a")).collect()}
    from_folder = {r.source: (r.status, r.rows) for r in write_bronze_from_folder(spark, str(folder), str(tmp_path / "b")).collect()}
    assert from_folder == from_contents
    a = spark.read.parquet(str(tmp_path / "a" / "TS_ALUNO")).drop("_arquivo")
    b = spark.read.parquet(str(tmp_path / "b" / "TS_ALUNO")).drop("_arquivo")
    assert a.exceptAll(b.select(*a.columns)).count() == 0 and b.count() == a.count()


def test_a_source_with_only_headers_leaves_an_empty_table(spark, tmp_path):
    """Made up: a student file with a row is landed first, later one with a header alone; names hold blanks."""
    from litlake.plans.ingest import student_bronze_from_folder

    header = b"ID_ALUNO;CO_MUNICIPIO;IN_PRESENCA_LP;VL_PROFICIENCIA_LP\n"
    for run, content in enumerate([header + b"1;NA; 1;7,5\n", header]):
        path, file = "raw/ts_aluno/um dois.csv", tmp_path / f"landing{run}"
        (file / path).parent.mkdir(parents=True)
        (file / path).write_bytes(content)
        rows = student_bronze_from_folder(spark, str(file), str(tmp_path / "folder")).collect()
        landing = spark.createDataFrame([(path, bytearray(content))], "path string, content binary")
        write_bronze(landing, str(tmp_path / "contents"))
        assert [tuple(r) for r in rows] == ([] if run else [(path, "1", "NA", " 1", "7,5", None, None)])
        assert spark.read.parquet(str(tmp_path / "contents/TS_ALUNO")).count() == 1 - run


def test_small_workbook_numbers_are_decimal():
    from litlake.sources.workbooks import number_text

    assert [number_text(x) for x in ("1e-05", "59.5", "2021.0")] == ["0.00001", "59.5", "2021"]
