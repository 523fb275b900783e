"""Following payments: repeats, restarts and contacts; all messages and patients are made up."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from medlake import schemas
from medlake.streaming import payments
from medlake.tables import Warehouse
from tests.helpers import patient_row
from tests.test_messages_python import _parse

MESSAGES = "value binary, offset long"


def message(number, cost="10.0", status="Unprocessed", time="2024-03-01 10:00:00"):
    return f"{number},{cost},{status},{time}".encode()


@pytest.fixture
def landed(spark, tmp_path):
    """Adds a file of messages to a folder and streams what the folder holds."""
    wh, n = Warehouse.fresh(spark, "followup"), iter(range(99))

    def land(*values):
        spark.createDataFrame([(v, 0) for v in values], MESSAGES).coalesce(1).write.parquet(f"{tmp_path}/in/{next(n)}")
        stream = payments.read_message_stream(spark, "parquet", f"{tmp_path}/in/*", schema=MESSAGES)
        out = payments.collect_payments(wh, stream, f"{tmp_path}/checkpoint")
        return sorted((r.patient_number, r.treatment_cost, str(r.event_time)[:19]) for r in out.collect())

    land.warehouse = wh
    return land


def test_late_repeats_and_restarts_add_nothing(landed):
    one, two = message(1), message("0002", "5", time="2024-03-09T00:00:00.5")
    found = landed(one, one, message(3, status="Processed"), message("x"), b"", None)
    assert found == [(1, 10.0, "2024-03-01 10:00:00")]
    found = landed(two, message(1, "1e1"), message(1, time="2024-03-01 10:00:01"))
    assert [f[0] for f in found] == [1, 1, 2]
    assert landed(one, two) == found  # weeks later in event time
    assert landed() == found


def test_a_batch_that_runs_again_replaces_itself(spark, landed):
    landed(message(1))
    wh = landed.warehouse
    batch = spark.sql("SELECT 7L AS patient_number, 1D AS treatment_cost, timestamp'2024-01-01' AS event_time")
    for _ in range(2):
        payments.append_new_payments(wh, batch, 5)
    assert sorted(r.patient_number for r in wh.table("payments").collect()) == [1, 7]


def test_contacts(spark):
    rows = [(1, 1.0), (2, 1.0), (-1, 1.0), (10_000_000_001, 1.0)]
    paid = spark.createDataFrame(rows, "patient_number long, treatment_cost double").selectExpr("*", "timestamp'2024-01-01' AS event_time")
    patients = [patient_row("P0000000001", "old"), patient_row("P0000000001", "new", email=None, feed="2021-01-01"),
                patient_row("P0000000001", "newer", feed="2021-01-01"), patient_row("P1000000000", "other")]
    out = payments.with_contacts(paid, spark.createDataFrame(patients, schemas.PATIENT)).collect()
    assert {r.patient_number: r.name for r in out} == {1: "newer", 2: None, -1: None, 10_000_000_001: None}


def parsed_messages(data):
    for r in pq.read_table(f"{data}/transaction_messages.parquet").to_pylist():
        text, fields, values = _parse(r["value"])
        if text and len(fields) >= 4 and None not in values:
            yield values


def test_followup_job_lists_every_payment_once(spark, medium):
    out = payments.unprocessed_payment_followup(spark, medium).collect()
    want = {(p, c, t) for p, c, s, t in parsed_messages(medium) if s == "Unprocessed"}
    assert len(out) == len(want) and {(r.patient_number, r.treatment_cost, r.event_time.replace(tzinfo=None)) for r in out} == want
    assert any(r.name for r in out)


def test_daily_status_counts_once(spark, medium):
    days = defaultdict(list)
    for _, cost, status, time in {(p, c, s.strip().lower(), t) for p, c, s, t in parsed_messages(medium)}:
        days[time.date(), status].append(cost)
    out = {(r.event_day, r.status): (r.messages, round(r.total_cost, 4)) for r in payments.payment_status_daily(spark, medium).collect()}
    assert out == {k: (len(v), round(sum(v), 4)) for k, v in days.items()}
