"""Packing token sequences of fixed capacity: large items are matched first, small ones fill the gaps best-fit.

Documents longer than the capacity are cut into full pieces; only the last may
be shorter.  The plan is made from the counts of each piece length (at most as
many as the capacity has tokens, however many documents there are):

1. Pieces above half the capacity open a sequence each.
2. Pieces above a third of the capacity are matched greedily: each sequence
   takes the longest one that still fits, so such pieces share a sequence at
   most in twos.  Those without a partner pair up with each other.
3. Smaller pieces, longest first, go to the fullest sequences with room.

Pieces of one length are interchangeable, so the plan says only how many go
where; every piece then finds its place by its number within its length.

A null text is an empty text, which still has its end token.  Equal rows are
pieces of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.storage import running_start, stored_in_order
from medlake.llm.wordtable import in_slices, split_words, tokenizer_path, tokenizer_text, word_table
from medlake.sources.tables import read_table


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id",
                 text: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of every document: key, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    definition = tokenizer_text(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in in_slices(batch, "_words"):
                ids, starts = table.encode(part.column("_words"))
                coded = ids.astype("<u4").tobytes()
                row, first, length, crc, own = [], [], [], [], []
                for k, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                    data = coded[4 * a:4 * b] + end
                    for at in range(0, len(data), 4 * capacity):
                        piece = data[at:at + 4 * capacity]
                        row.append(k)
                        first.append(at // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        own.append(piece if with_ids else None)
                first = np.array(first, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(first // capacity, pa.int32()),
                     pa.array(first), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                     pa.array(own, pa.binary())],
                    names=["key", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col(key).alias("key"), split_words(F.col(text)).alias("_words"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    return (out if with_ids else out.drop("ids")).withColumnRenamed("key", key)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: rows (length, first number, end number, first sequence, offset).

    ``counts`` has the number of pieces by length.  Piece ``first + i`` of a
    length goes to sequence ``first sequence + i`` at ``offset``.
    """
    left = Counter({n: c for n, c in counts.items() if c > 0})
    if any(not 0 < n <= capacity for n in left):
        raise ValueError("a piece is empty or longer than the capacity")
    placed: Counter[int] = Counter()
    plan: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free room: (first sequence, how many)
    rooms: list[int] = []  # the keys of open_runs, ascending
    made = 0

    def put(length: int, count: int, sequence: int, room: int) -> None:
        plan.append((length, placed[length], placed[length] + count, sequence, capacity - room))
        placed[length] += count
        left[length] -= count

    def keep_open(room: int, sequence: int, count: int) -> None:
        if room and room not in open_runs:
            insort(rooms, room)
        if room:
            open_runs[room].append((sequence, count))

    def take_run(room: int) -> tuple[int, int]:
        run = open_runs[room].pop()
        if not open_runs[room]:
            del open_runs[room]
            del rooms[bisect_left(rooms, room)]
        return run

    large = sorted(n for n in left if 3 * n > capacity)
    halves = [n for n in large if 2 * n <= capacity]
    for length in sorted((n for n in large if 2 * n > capacity), reverse=True):
        while left[length]:
            partner = next((n for n in reversed(halves) if left[n] and n <= capacity - length), None)
            count = min(left[length], left[partner]) if partner else left[length]
            put(length, count, made, capacity)
            if partner:
                put(partner, count, made, capacity - length)
            keep_open(capacity - length - (partner or 0), made, count)
            made += count
    for length in reversed(halves):
        while left[length]:
            partner = next(n for n in reversed(halves) if left[n])
            count = left[length] // 2 if partner == length else min(left[length], left[partner])
            if not count:  # a single one: pair it with the next shorter length
                partner = next((n for n in reversed(halves) if left[n] and n < length), None)
                count = 1
            put(length, count, made, capacity)
            if partner:
                put(partner, count, made, capacity - length)
            keep_open(capacity - length - (partner or 0), made, count)
            made += count
    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            k = bisect_left(rooms, length)
            if k == len(rooms):  # no room anywhere: open sequences and fill them with this length
                each = capacity // length
                keep_open(capacity, made, max(1, left[length] // each))
                made += max(1, left[length] // each)
                continue
            room = rooms[k]
            sequence, count = take_run(room)
            used = min(count, left[length])
            put(length, used, sequence, room)
            if used < count:
                keep_open(room, sequence + used, count - used)
            keep_open(room - length, sequence, used)
    return plan


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have 1 to ``capacity`` tokens each."""
    spark = pieces.sparkSession
    rows = stored_in_order(pieces.drop("sequence_id", "offset"), "pieces")
    numbered = running_start(rows, [length], None, "_number")
    counts = {r[0]: r[1] for r in rows.groupBy(length).count().collect()}  # at most `capacity` rows
    by_length = defaultdict(list)
    for n, first, _, sequence, offset in packing_plan(counts, capacity):
        by_length[n].append((first, sequence, offset))
    places = {n: tuple(np.array(x) for x in zip(*rows)) for n, rows in by_length.items()}
    shared = spark.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy(zero_copy_only=False) for c in (length, "_number"))
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for n in np.unique(lengths):
                own = lengths == n
                first, run_start, at = shared.value[int(n)]
                k = np.searchsorted(first, numbers[own], "right") - 1
                sequence[own], offset[own] = run_start[k] + numbers[own] - first[k], at[k]
            rest = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sequence), pa.array(offset)],
                                             names=[*rest.schema.names, "sequence_id", "offset"])

    zero = F.lit(None).cast("long")
    schema = numbered.drop("_number").withColumns({"sequence_id": zero, "offset": zero}).schema
    return numbered.mapInArrow(run, schema)


def pack_documents(spark: SparkSession, data_dir: str, capacity: int = 2048, end_id: int = 0,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise every document and pack all pieces into sequences of at most ``capacity`` tokens."""
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer, capacity, end_id)
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
