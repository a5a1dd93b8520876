"""Spreadsheet (.xlsx) rows as a DataFrame, parsed on the executors.

Workbooks arrive through Spark's ``binaryFile`` source, so many workbooks are read
in parallel, one task per file. Each file is a zip of XML parts; the first sheet is
read with the standard library, the first row gives the column names, and cells
are matched to the declared schema by header name. Shared strings, inline strings,
numbers and booleans are supported; missing or empty cells are NULL, and every
value is cast to its declared type by Spark afterwards.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.sources.tables import DICTIONARY_COLUMNS, read_table

# Python functions of this module run inside tasks; ship them by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Plain text or formatted pieces, joined; phonetic hints are left out."""
    return "".join(t.text or "" for t in [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)])


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        if sheet is not None:
            rid = sheet.get(_REL_NS)
            for rel in rels:
                if rel.get("Id") == rid:
                    target = rel.get("Target").lstrip("/")
                    return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def sheet_rows(data: bytes) -> list[list[str | None]]:
    """All rows of the first sheet as text cells, aligned by column letter."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            elif kind == "inlineStr":
                node = c.find("m:is", _NS)
                value = _text(node) if node is not None else None
            elif kind == "b":
                value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                value = v.text if v is not None else None
                if value is not None and kind in (None, "n"):
                    value = _number_text(value)
            cells[col] = None if value == "" else value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _number_text(raw: str) -> str:
    """The digits of a number cell without exponent or trailing zeros; what is no number stays as it is."""
    try:
        number = Decimal(raw.strip())
    except InvalidOperation:
        return raw
    if not number.is_finite():
        return raw
    text = f"{number:f}"
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text in ("-0", "") else text


def read_workbook(spark: SparkSession, paths, schema: T.StructType | str) -> DataFrame:
    """Rows of the first sheet of each workbook file, typed by a declared schema."""
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return workbook_rows(files.select(F.col("path").alias("file_name"), "content"), schema).drop("file_name")


def workbook_rows(files: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Rows of the first sheet of each workbook in ``files`` (``file_name``, ``content``).

    Returns ``file_name`` and the columns of ``schema``. The first row of a sheet is its
    header; columns are matched by name, so the sheet's column order may differ from the
    schema's. Missing columns are NULL, others are ignored.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in ["file_name", *names]])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                rows = sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [None if h is None else str(h).strip() for h in rows[0]]
                index = {h: i for i, h in enumerate(header) if h}
                out = {
                    n: [r[index[n]] if n in index and index[n] < len(r) else None for r in rows[1:]] for n in names
                }
                out["file_name"] = [file_name] * (len(rows) - 1)
                yield pd.DataFrame(out, columns=["file_name", *names], dtype=object)

    text = files.select("file_name", "content").mapInPandas(parse, text_schema)
    return text.select("file_name", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_crop_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """All yearly crop code lists, read from their original workbooks into one dictionary table."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in DICTIONARY_COLUMNS])
    return workbook_rows(read_table(spark, root, "crop_workbooks"), schema)
