"""Workbook decoding and per-sheet tables."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from medlake.sources.workbooks import sheet_tables, workbook_rows
from medlake.tables import Warehouse
from medlake.sources import workbooks

_WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
       '<sheet name="Policies" sheetId="1" r:id="rId1"/></sheets></workbook>')
_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
         '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
_SHARED = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           '<si><t>Patient ID</t></si><si><t>Insurer</t></si><si><t>Acme</t></si></sst>')
_SHEET = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
          '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
          '<row r="2"><c r="A2" t="inlineStr"><is><t>P1</t></is></c><c r="B2" t="s"><v>2</v></c></row>'
          '<row r="3"><c r="A3"><v>7</v></c></row></sheetData></worksheet>')


def _book(sheet: str = _SHEET) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", _WB)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml", _SHARED)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_workbook_rows_decode_shared_inline_and_numbers():
    rows = list(workbook_rows("b.xlsx", _book()))
    assert rows == [("b.xlsx", "Policies", 1, ["Patient ID", "Insurer"]),
                    ("b.xlsx", "Policies", 2, ["P1", "Acme"]),
                    ("b.xlsx", "Policies", 3, ["7"])]


def test_sheet_with_header_and_two_rows_gives_two_rows(spark, tmp_path):
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "b.xlsx").write_bytes(_book())
    wh = Warehouse.fresh(spark, "wb")
    tables = workbooks.ingest_workbooks(wh, str(tmp_path / "books"))
    rows = sorted(tables["policies"].select("patient_id", "insurer").collect(), key=str)
    assert rows == sorted([("P1", "Acme"), ("7", None)], key=str)
    tables = workbooks.ingest_workbooks(wh, str(tmp_path / "books"), mode="append")
    assert tables["policies"].count() == 4


def test_sheet_tables_match_by_header_name(spark):
    cells = spark.createDataFrame([
        ("a", "S", 1, ["x", "y"]), ("a", "S", 2, ["1", "2"]),
        ("b", "S", 1, ["Y", "x", "z"]), ("b", "S", 2, ["3", "4", "5"]),
    ], "path string, sheet string, row_number int, cells array<string>")
    t = sheet_tables(cells)["S"]
    assert sorted(t.select("x", "y", "z").collect(), key=str) == sorted([("1", "2", None), ("4", "3", "5")], key=str)


def test_long_sheet_is_never_held_whole():
    row = '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>P{0}</t></is></c><c r="C{0}"><v>{0}</v></c></row>'
    start, end = _SHEET.split("<row", 1)[0], "</sheetData></worksheet>"
    content = _book(start + "".join(row.format(n) for n in range(1, 30_001)) + end)
    tracemalloc.start()
    try:
        for n, found in enumerate(workbook_rows("b.xlsx", content), 1):
            assert found == ("b.xlsx", "Policies", n, [f"P{n}", None, str(n)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 30_000 and peak < 2_000_000
