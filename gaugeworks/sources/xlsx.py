"""Parallel scan of Excel workbooks: first sheet, first row as header.

Spark has no workbook source, so the files are listed with the ``binaryFile``
source and each one is decoded on an executor with ``zipfile`` and
``xml.etree`` inside ``mapInPandas``: many workbooks spread over many tasks.
A single workbook cannot be split, so one file is one task's work.

Decoded cells: shared and inline strings, numbers, Booleans and cached
formula values; empty cells are missing. The first sheet is found through the
workbook's relationships, not by file name.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Written out, since a lookup through a table of prefixes takes several times as long for each cell.
_CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{_PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found in workbook relationships")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_value(c: ElementTree.Element, strings: list[str]) -> tuple[object, str]:
    """Value and kind (``n`` number, ``s`` string, ``b`` Boolean) of one cell; None when empty."""
    t = c.get("t", "n")
    if t == "inlineStr":
        node = c.find(_INLINE)
        text = "".join(x.text or "" for x in node.iter(_TEXT)) if node is not None else ""
        return text, "s"
    v = c.find(_VALUE)
    if v is None or v.text is None:
        return None, "n"
    if t == "s":
        return strings[int(v.text)], "s"
    if t == "b":
        return v.text == "1", "b"
    if t == "e":  # an error such as #DIV/0! has no value
        return None, "n"
    if t == "str":
        return v.text, "s"
    return float(v.text), "n"


def decode_first_sheet(content: bytes) -> tuple[list[str], list[tuple[int, dict[int, tuple[object, str]]]]]:
    """Header names and data rows of the first sheet; each row is (sheet row number, {column: (value, kind)})."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows, number = [], 0
    known: dict[str, int] = {}  # column by letters
    for r in sheet.iterfind("m:sheetData/m:row", _NS):
        cells, column = {}, -1
        for c in r.findall(_CELL):
            ref = c.get("r", "")
            letters = ref.rstrip("0123456789")
            if letters in known and letters != ref:
                column = known[letters]
            elif m := _CELL_REF.match(ref):
                column = known[letters] = _column_index(m.group(1))
            else:
                column += 1  # without a reference, cells follow each other
            val, kind = _cell_value(c, strings)
            if val is not None:
                cells[column] = (val, kind)
        number = int(r.get("r", number + 1))
        rows.append((number, cells))
    if not rows:
        return [], []
    header_cells = rows[0][1]
    width = max(header_cells) + 1 if header_cells else 0
    header = [str(header_cells[i][0]) if i in header_cells else f"column_{i + 1}" for i in range(width)]
    return header, rows[1:]


def infer_workbook_schema(files: DataFrame) -> StructType:
    """Column names and types over all workbooks: double when every cell is a number, Boolean likewise,
    else string. Columns keep their order of first appearance.

    Each task reports the (column, position, kind) triples of its workbooks;
    only the distinct triples, a few per column, reach the driver.
    """
    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = set()
            for content in pdf["content"]:
                header, rows = decode_first_sheet(bytes(content))
                seen = {(i, kind) for _, cells in rows for i, (_, kind) in cells.items()}
                out |= {(header[i], i, kind) for i, kind in seen if i < len(header)}
                for i, name in enumerate(header):
                    out.add((name, i, "none"))
            yield pd.DataFrame(sorted(out), columns=["column", "position", "kind"])

    found = files.select("content").mapInPandas(kinds, "column string, position long, kind string")
    cols = found.groupBy("column").agg(F.min("position").alias("position"),
                                       F.collect_set("kind").alias("kinds")).orderBy("position").collect()
    fields = []
    for row in cols:
        ks = set(row["kinds"]) - {"none"}
        t = DoubleType() if ks <= {"n"} else BooleanType() if ks == {"b"} else StringType()
        fields.append(StructField(row["column"], t, True))
    return StructType(fields)


def _convert(value: object, kind: str, dtype) -> object:
    if isinstance(dtype, DoubleType):
        if kind == "n":
            return value
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, IntegerType):
        try:
            return int(float(value))
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, BooleanType):
        return value if kind == "b" else None
    if kind == "n" and float(value).is_integer():
        return str(int(value))
    return str(value)


def read_workbooks(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows of the first sheet of every workbook under ``path`` (a folder or glob).

    Adds ``file_name`` and ``file_row`` (the row number in the file's sheet). Columns
    are matched by header name; a column absent from a workbook is null for
    its rows. Without ``schema`` the column types are inferred from the cells.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    schema = schema or infer_workbook_schema(files)
    out = StructType([StructField("file_name", StringType()), StructField("file_row", IntegerType())]
                     + list(schema.fields))
    names = [f.name for f in schema.fields]
    clash = {"file_name", "file_row"} & set(names)
    if clash:
        raise ValueError(f"workbook columns clash with the added columns: {sorted(clash)}")
    types = {f.name: f.dataType for f in schema.fields}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                header, rows = decode_first_sheet(bytes(content))
                index = {name: i for i, name in enumerate(header) if name in types}
                columns = {"file_name": file_path.rsplit("/", 1)[-1], "file_row": pd.array([n for n, _ in rows], "Int32")}
                for name in names:
                    found = [cells.get(index.get(name)) for _, cells in rows]
                    columns[name] = [_convert(*cell, types[name]) if cell else None for cell in found]
                yield pd.DataFrame(columns, index=range(len(rows)))

    return files.mapInPandas(decode, out)
