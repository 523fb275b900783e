"""Spreadsheet workbooks (.xlsx) as all-text tables, one per sheet name.

Spark has no workbook source, so the files are read with the ``binaryFile``
source and decoded on the executors by ``mapInPandas`` with the standard
library (an .xlsx file is a zip of XML parts).  Sheets are read row by row and
handed on in parts, so a task holds the compressed workbooks of one batch, the
shared strings of one of them and a few thousand rows, however long the sheets are.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.tables import Warehouse

ROWS = 5000  # decoded rows that are handed on together
CELL_SCHEMA = "path string, sheet string, row_number int, cells array<string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(part, name: str):
    """The elements ``name`` of an XML part, in order; what was read before is let go."""
    path = []
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start":
            path.append(node)
            continue
        path.pop()
        if node.tag == f"{{{_NS['m']}}}{name}":
            yield node
            if path:
                path[-1].clear()


def workbook_rows(path: str, content: bytes):
    """(path, sheet, row number, cell texts) for every row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        rels = {r.get("Id"): r.get("Target") for r in
                ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            target = rels[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            with z.open(part) as data:
                for row in _elements(data, "row"):
                    cells = {}
                    for c in row.findall("m:c", _NS):
                        kind = c.get("t")
                        v = c.find("m:v", _NS)
                        if kind == "s":
                            value = shared[int(v.text)]
                        elif kind == "inlineStr":
                            value = _text(c.find("m:is", _NS))
                        else:
                            value = None if v is None else v.text
                        cells[_column_index(c.get("r"))] = value
                    width = max(cells) + 1 if cells else 0
                    yield path, sheet.get("name"), int(row.get("r")), [cells.get(i) for i in range(width)]


def _decode(batches):
    for pdf in batches:
        rows = (r for path, content in zip(pdf["path"], pdf["content"]) for r in workbook_rows(path, content))
        while some := list(islice(rows, ROWS)):
            yield pd.DataFrame(some, columns=["path", "sheet", "row_number", "cells"])


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every sheet of the ``.xlsx`` files under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_decode, CELL_SCHEMA)


def column_name(header):
    """Staged name of a header cell: lower case, spaces as underscores."""
    return F.regexp_replace(F.lower(F.trim(header)), " ", "_")


def sheet_tables(cells: DataFrame) -> dict[str, DataFrame]:
    """One all-text DataFrame per sheet name.

    Row 1 of each sheet is its header; later rows are data, every data row
    kept.  Files may order or name their columns differently: values are
    matched to columns by header name, and a column a file lacks is null.
    Only the headers (a few names per file) are brought to the driver.
    """
    heads = (cells.where(F.col("row_number") == 1)
             .select("path", "sheet", F.transform("cells", column_name).alias("names")))
    layout = {}
    for r in heads.select("sheet", "names").distinct().collect():
        cols = layout.setdefault(r.sheet, [])
        cols += [n for n in r.names if n and n not in cols]
    data = (cells.where(F.col("row_number") > 1).join(heads, ["path", "sheet"])
            .withColumn("_m", F.map_from_arrays(
                F.slice("names", 1, F.least(F.size("names"), F.size("cells"))),
                F.slice("cells", 1, F.least(F.size("names"), F.size("cells"))))))
    out = {}
    for sheet, cols in layout.items():
        out[sheet] = (data.where(F.col("sheet") == sheet)
                      .select("path", "row_number",
                              *[F.try_element_at("_m", F.lit(c)).cast("string").alias(c) for c in cols]))
    return out


def ingest_workbooks(wh: Warehouse, folder: str, mode: str = "overwrite") -> dict[str, DataFrame]:
    """Load every sheet of the workbooks under ``folder`` into one all-text
    table per sheet name, replacing (``overwrite``) or appending to it."""
    cells = read_workbook_cells(wh.spark, folder)
    tables = {}
    for sheet, df in sheet_tables(cells).items():
        name = re.sub(r"\W+", "_", sheet.strip().lower()) or "sheet"
        if mode == "append" and wh.exists(name):
            wh.append(name, df)
        else:
            wh.replace(name, df)
        tables[name] = wh.table(name)
    return tables
