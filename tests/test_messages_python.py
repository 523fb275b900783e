"""Payment-message parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq

from medlake.streaming import payments

_NUM = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def _parse(value):
    text = None if value is None else value.decode("utf-8", errors="replace")
    fields = None if text is None else text.split(",")
    f = (lambda i: fields[i] if fields is not None and i < len(fields) else None)
    pid = f(0)
    pid = int(pid) if pid is not None and re.fullmatch(r"[+-]?[0-9]+", pid) and abs(int(pid)) < 2**63 else None
    cost = f(1)
    cost = float(cost) if cost is not None and _NUM.match(cost) else None
    ts = f(3)
    when = None
    if ts is not None and _TS.match(ts):
        try:
            when = dt.datetime.fromisoformat(ts.replace("T", " "))
        except ValueError:
            when = None
    return text, fields, (pid, cost, f(2), when)


def test_parsing_and_quarantine_match_python(spark, medium):
    rows = pq.read_table(f"{medium}/transaction_messages.parquet").to_pylist()
    expected_kept, expected_bad = Counter(), {}
    for r in rows:
        text, fields, parsed = _parse(r["value"])
        if parsed[2] == "Unprocessed":
            expected_kept[parsed] += 1
        if not text:
            reason = "empty"
        elif len(fields) < 4:
            reason = "fields"
        else:
            names = ["patient_id", "treatment_cost", "treatment_status", "event_time"]
            reason = next((n for n, v in zip(names, parsed) if v is None), None)
        if reason:
            expected_bad[(r["topic"], r["partition"], r["offset"])] = (text, reason)
    msgs = spark.read.parquet(f"{medium}/transaction_messages.parquet")
    kept = payments.unprocessed(payments.parse_messages(msgs))
    got = Counter((r.patient_id, r.treatment_cost, r.treatment_status,
                   None if r.event_time is None else r.event_time.replace(tzinfo=None)) for r in kept.collect())
    assert got == expected_kept
    _, bad = payments.split_quarantine(msgs)
    assert {(r.topic, r.partition, r.offset): (r.value_text, r.reason) for r in bad.collect()} == expected_bad


def test_window_counts_over_the_whole_table_match_python(spark, medium):
    rows = pq.read_table(f"{medium}/transaction_messages.parquet").to_pylist()
    times = [p[3] for p in (_parse(r["value"])[2] for r in rows) if p[2] == "Unprocessed" and p[3] is not None]
    watermark = max(times) - dt.timedelta(minutes=10)
    counts = Counter()
    for t in times:
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        if start + dt.timedelta(minutes=10) <= watermark:
            counts[start] += 1
    got = payments.count_unprocessed_windows(spark, medium).collect()
    # The table arrives as one micro-batch, so no message is behind the
    # watermark when it is counted: every window holds all its messages.
    assert {r.window_start: r.unprocessed_count for r in got} == dict(counts)
