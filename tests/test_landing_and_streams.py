"""Landed CSV lines and the payment-message streams."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from medlake.streaming import payments

LINES = "file_name string, line_number int, line string"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES)


MESSAGES = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
            "timestamp_type int")


def _msg(offset, value, ts="2024-03-01 12:00:00"):
    v = None if value is None else value.encode("utf-8") if isinstance(value, str) else value
    return (None, v, "t", 0, offset, dt.datetime.fromisoformat(ts), 0)


def test_parse_never_fails(spark):
    # Made-up payment messages, some deliberately broken.
    msgs = spark.createDataFrame([
        _msg(1, "12,10.5,Unprocessed,2024-03-01 12:00:00"),
        _msg(2, "12,10.5"),
        _msg(3, "P12,n/a,Pending,2024-03-01T12:00:00.5,extra"),
        _msg(4, ""),
        _msg(5, None),
        _msg(6, b"\xff\xfe,1,Processed,2024-13-01 00:00:00"),
    ], MESSAGES)
    p = {r.offset: r for r in payments.parse_messages(msgs).collect()}
    assert (p[1].patient_id, p[1].treatment_cost, p[1].treatment_status) == (12, 10.5, "Unprocessed")
    assert p[2].treatment_status is None and p[2].event_time is None
    assert p[3].patient_id is None and p[3].treatment_cost is None and p[3].event_time is not None
    good, bad = payments.split_quarantine(msgs)
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {2: "fields", 3: "patient_id", 4: "empty", 5: "empty", 6: "patient_id"}
    assert "�" in [r.value_text for r in bad.collect() if r.offset == 6][0]
    assert [r.offset for r in good.collect()] == [1]


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/in/b{i}")


def _stream(spark, folder):
    schema = spark.createDataFrame([], MESSAGES).schema
    # One file per micro-batch, so arrivals are processed in order.
    return payments.read_message_stream(spark, "parquet", f"{folder}/in/*", schema=schema, max_per_trigger=1)


def test_unprocessed_stream_keeps_late_rows_and_survives_restart(spark, tmp_path):
    folder = str(tmp_path)
    _write_batches(spark, folder, [[_msg(1, "1,1.0,Unprocessed,2024-03-01 12:00:00")],
                                   [_msg(2, "2,1.0,Unprocessed,2024-03-01 12:30:00"),
                                    _msg(3, "3,1.0,Processed,2024-03-01 12:31:00")]])
    out = f"{folder}/out"
    payments.stream_to_parquet(payments.unprocessed(payments.parse_messages(_stream(spark, folder))),
                               f"{out}/rows", f"{out}/ck")
    _write_batches(spark, folder + "/late", [[_msg(4, "4,1.0,Unprocessed,2024-03-01 01:00:00")]])
    spark.read.parquet(f"{folder}/late/in/b0").write.parquet(f"{folder}/in/b2")
    payments.stream_to_parquet(payments.unprocessed(payments.parse_messages(_stream(spark, folder))),
                               f"{out}/rows", f"{out}/ck")
    payments.stream_to_parquet(payments.unprocessed(payments.parse_messages(_stream(spark, folder))),
                               f"{out}/rows", f"{out}/ck")
    ids = sorted(r.patient_id for r in spark.read.parquet(f"{out}/rows").collect())
    assert ids == [1, 2, 4]  # late row kept, restart adds nothing twice


def test_window_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    folder = str(tmp_path)
    _write_batches(spark, folder, [
        [_msg(1, "1,1.0,Unprocessed,2024-03-01 12:00:00")],
        [_msg(2, "2,1.0,Unprocessed,2024-03-01 12:30:00")],
        [_msg(3, "3,1.0,Unprocessed,2024-03-01 01:00:00")],
        [_msg(4, "4,1.0,Unprocessed,2024-03-01 13:00:00")],
    ])
    out = f"{folder}/out"
    counts = payments.count_unprocessed(payments.unprocessed(payments.parse_messages(_stream(spark, folder))))
    payments.stream_to_parquet(counts, f"{out}/w", f"{out}/ck")
    got = {r.window_start.strftime("%H:%M"): r.unprocessed_count for r in spark.read.parquet(f"{out}/w").collect()}
    assert got == {"12:00": 1, "12:30": 1}  # 01:00 is late; 13:00 is still open
    # A restart from the checkpoint with no new input emits nothing again.
    counts = payments.count_unprocessed(payments.unprocessed(payments.parse_messages(_stream(spark, folder))))
    payments.stream_to_parquet(counts, f"{out}/w", f"{out}/ck")
    assert spark.read.parquet(f"{out}/w").count() == 2
