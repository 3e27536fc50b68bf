"""Landed Excel workbooks (.xlsx), decoded on the executors.

Spark has no workbook source, so each workbook's bytes are opened with
``zipfile`` and its first sheet read with ``xml.etree`` inside
``mapInPandas``: one workbook per input row, decoded where it lives.  Only
cell values are read (shared strings, inline strings, numbers, booleans);
formulas, styles and dates are out of scope.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

WORKBOOK_ROWS_SCHEMA = "path string, linha int, cabecalho array<string>, valores array<string>, legivel boolean"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref.upper())
    idx = 0
    for ch in letters.group(0) if letters else "":
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def number_text(raw: str) -> str:
    """A numeric cell as text: shortest decimal form, no trailing '.0' (2021, 59.5)."""
    value = float(raw)
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return format(Decimal(repr(value)), "f")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def read_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(row number, cells by column) for every row of the first sheet that has a cell."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows = []
    for n, row in enumerate(sheet.iter(f"{{{NS['m']}}}row"), start=1):
        number = int(row.get("r") or n)
        cells: dict[int, str | None] = {}
        col = -1
        for c in row.findall("m:c", NS):
            ref = c.get("r")
            col = _column_index(ref) if ref else col + 1
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                is_node = c.find("m:is", NS)
                value = _text(is_node) if is_node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text.strip() == "1" else "FALSE"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = number_text(v.text)
            if value is not None:
                cells[col] = value
        if cells:
            width = max(cells) + 1
            rows.append((number, [cells.get(i) for i in range(width)]))
    return rows


def decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: rows of each workbook's first sheet; unreadable files give one flag row."""
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = read_first_sheet(bytes(content))
            except Exception:
                out.append((path, None, None, None, False))
                continue
            if not rows:
                out.append((path, None, [], None, True))
                continue
            header = rows[0][1]
            for number, cells in rows[1:]:
                width = max(len(header), len(cells))
                out.append((path, number, header, cells + [None] * (width - len(cells)), True))
            if len(rows) == 1:
                out.append((path, None, header, None, True))
        yield pd.DataFrame(out, columns=["path", "linha", "cabecalho", "valores", "legivel"])


def _ship_decoder() -> None:
    """Send this module's code with the job, so workers need not have the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def workbook_rows(files: DataFrame) -> DataFrame:
    """Decoded rows of the workbooks in ``files`` (path, content), spread over tasks by path.

    Adaptive execution sizes the spread: a few small workbooks share one
    task (one Python worker), many or large ones are split across tasks.

    Rows with a null ``linha`` only mark a file: unreadable (``legivel``
    false) or without data rows.
    """
    _ship_decoder()
    spread = files.select("path", "content").repartition("path")
    return spread.mapInPandas(decode_workbooks, WORKBOOK_ROWS_SCHEMA)


def scan_rows(files: DataFrame) -> DataFrame:
    """Data rows of every readable workbook: path, linha, cabecalho, valores."""
    return workbook_rows(files).where("linha IS NOT NULL").select("path", "linha", "cabecalho", "valores")
