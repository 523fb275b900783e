"""CSV and text sources."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from medlake import schemas
from medlake.sources.files import scan_csv, scan_text

HEADER = "patient_id,treatment,treatment_cost,hospital,date_of_treatment,feed_date\n"


def test_scan_csv_reads_quoted_cells_and_nulls_bad_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + 'P1,"Lab, ""x""",12.50,H,2020-01-01,2020-01-02\n'
                                    "P2,X,$5,H,2020-01-01,2020-01-02\n")
    rows = {r.patient_id: r for r in scan_csv(spark, str(tmp_path), schemas.TREATMENT).collect()}
    assert rows["P1"].treatment == 'Lab, "x"' and float(rows["P1"].treatment_cost) == 12.5
    assert rows["P2"].treatment_cost is None


def test_scan_csv_refuses_a_header_without_a_declared_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("patient_id,treatment,treatment_cost,hospital,feed_date\nP1,X,1,H,2020-01-02\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_csv(spark, str(tmp_path), schemas.TREATMENT).collect()


def test_scan_text_gives_one_row_per_line(spark, tmp_path):
    (tmp_path / "t.txt").write_text("one line\n two  \n")
    assert [r.value for r in scan_text(spark, str(tmp_path)).collect()] == ["one line", " two  "]
