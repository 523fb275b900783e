"""Landed-file jobs against Python's csv module on the landed lines."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from medlake.plans import stations
from medlake.schemas import LANDED_HEADERS

TREATMENT = LANDED_HEADERS["hospitalTreatment"]


def _files(folder):
    files = defaultdict(dict)
    for r in pq.read_table(f"{folder}/feed_files.parquet").to_pylist():
        files[r["file_name"]][r["line_number"]] = r["line"]
    return files


def _cells(line):
    return next(csv.reader([line]))


def _money(text):
    try:
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 10 else None


def _accepted(files):
    for name, lines in files.items():
        if name.startswith("landing/hospitalTreatment/") and 1 in lines:
            if [c.strip().lower() for c in _cells(lines[1])] == TREATMENT:
                yield name, lines


def _data_lines(lines):
    return [(n, line) for n, line in lines.items() if n > 1 and line.strip() != ""]


def test_character_signatures_match_python(spark, medium):
    cities = {r["city"] for r in pq.read_table(f"{medium}/station.parquet").to_pylist() if r["city"] is not None}
    groups = defaultdict(list)
    for c in cities:
        groups["".join(dict.fromkeys(c))].append(c)
    expected = {k: (len(v), sorted(v, key=lambda s: s.encode("utf-32-be"))) for k, v in groups.items()}
    got = {r.signature: (r.n_cities, list(r.cities)) for r in stations.city_character_signatures(spark, medium).collect()}
    assert got == expected
