"""Token ids on disk as compressed byte planes.

The ids of all documents, in order of their key and each document followed by an
end id, form one stream.  The stream is cut into blocks of a fixed number of
ids.  A block is transposed into byte planes (all lowest bytes, then all second
bytes, and so on) and each plane is compressed with Zstandard; high planes are
almost constant and take next to no room.

Blocks are the rows of a Parquet folder, so that Spark commits, lists and reads
them on any shared storage, and a repeated task replaces its own output.  The
chunk index stands beside the planes: ``part`` (parts follow the key order),
``block``, the ids of the part before it (``first``), ``n_ids``, and the
documents that lie in the block with the number of ids that each has there.  A reader that needs few documents
reads the index columns alone and then only those blocks.

A null text is an empty text, which still has its end id.  Rows with equal keys
follow each other in any order.  An empty table gives an empty folder.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.llm.wordtable import in_slices, split_words, tokenizer_path, tokenizer_text, word_table
from medlake.session import new_run_dir
from medlake.sources.tables import read_table
from medlake.tables import stored

BLOCK_IDS = 1 << 18
WIDTH = 4  # bytes of an id


def planes_of(ids: np.ndarray) -> np.ndarray:
    """The byte planes of ``ids``, one a row, lowest bytes first."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, WIDTH).T


def from_planes(planes: list[bytes], unpacker: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids whose byte planes are given."""
    rows = [np.frombuffer(unpacker.decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.array(rows).T).view("<u4").ravel()


def encoded(docs: DataFrame, tokenizer: str, end_id: int, key: str, text: str) -> DataFrame:
    """``key``, and ``planes``: the byte planes of each document's ids and end id, one behind the other."""
    definition = tokenizer_text(tokenizer)
    end = np.array([end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        for batch in batches:
            for some in in_slices(batch, "_words"):
                ids, starts = table.encode(some.column("_words"))
                # Each document's end id goes behind its last one.
                planes = planes_of(np.insert(ids, starts[1:], end))
                starts = starts + np.arange(len(starts))
                rows = [planes[:, a:b].tobytes() for a, b in zip(starts.tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([some.column("key"), pa.array(rows, pa.binary())], names=["key", "planes"])

    rows = docs.select(F.col(key).alias("key"), split_words(F.col(text)).alias("_words"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, planes binary")


def write_token_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str, key: str = "doc_id",
                    text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every document to the new folder ``path``.

    Documents are encoded where they lie.  Only their ids are sorted, so no task
    holds a table of words and a sort at once."""
    coded = stored(encoded(docs, tokenizer, end_id, key, text), "coded")
    schema = (f"part int, block int, first long, n_ids int, documents array<struct<key: {coded.schema['key'].dataType.simpleString()}, "
              "row: long, n_ids: int, whole: boolean>>, planes array<binary>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_words()
        packer = zstandard.ZstdCompressor(level=3)
        part, block, row, room = TaskContext.get().partitionId(), 0, 0, block_ids
        held: list[np.ndarray] = []
        inside: list[dict] = []
        out_schema = None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first": block * block_ids, "n_ids": block_ids - room, "documents": inside,
                "planes": [packer.compress(b"".join(planes)) for planes in zip(*held)]}], out_schema)

        for batch in batches:
            document = pa.struct([("key", batch.schema.field("key").type), ("row", pa.int64()),
                                  ("n_ids", pa.int32()), ("whole", pa.bool_())])
            out_schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()),
                                    ("n_ids", pa.int32()), ("documents", pa.list_(document)),
                                    ("planes", pa.list_(pa.binary()))])
            for name, planes in zip(batch.column("key").to_pylist(), batch.column("planes")):
                own = np.frombuffer(planes.as_buffer(), np.uint8).reshape(WIDTH, -1)
                whole = own.shape[1] <= room
                while own.shape[1]:
                    now, own = own[:, :room], own[:, room:]
                    held.append([plane.tobytes() for plane in now])
                    inside.append({"key": name, "row": row, "n_ids": now.shape[1], "whole": whole})
                    room -= now.shape[1]
                    if not room:
                        yield finished()
                        block, held, inside, room = block + 1, [], [], block_ids
                row += 1
        if held:
            yield finished()

    # The row number parts equal keys, so that a key with many rows fills many partitions.
    ordered = (coded.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange("key", "_row")
               .sortWithinPartitions("key", "_row").select("key", "planes"))
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def free_words() -> None:
    """Drop the table that encoding tasks left in this worker process: later steps need the room."""
    word_table.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Most of the table was small pieces, which the C library keeps for itself unless asked.
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _pieces(blocks: DataFrame, whole: bool) -> DataFrame:
    """The ids of the documents that lie in one block (``whole``), or the parts of the others."""
    schema = blocks.select("part", "first", "n_ids", F.explode("documents").alias("d")).select(
        "d.key", "part", "d.row", "first", "n_ids", F.lit(b"").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_words()
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for part, first, inside, planes in zip(*(batch.column(c) for c in ("part", "first", "documents", "planes"))):
                own = pa.RecordBatch.from_struct_array(inside.values)
                lengths = own.column("n_ids").to_numpy().astype(np.int64)
                ends = lengths.cumsum()
                wanted = np.flatnonzero(own.column("whole").to_numpy(zero_copy_only=False) == whole)
                if not len(wanted):
                    continue
                data = memoryview(from_planes(planes.as_py(), unpacker).tobytes())
                begins, ends, own = (ends - lengths)[wanted], ends[wanted], own.take(pa.array(wanted))
                yield pa.RecordBatch.from_arrays(
                    [own.column("key"), pa.array([part.as_py()] * len(wanted), pa.int32()), own.column("row"),
                     pa.array(begins + first.as_py()), own.column("n_ids"),
                     pa.array([data[WIDTH * a:WIDTH * b] for a, b in zip(begins, ends)], pa.binary())],
                    names=["key", "part", "row", "first", "n_ids", "ids"])

    return blocks.mapInArrow(run, schema)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the folder: ``key``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (4 bytes each, lowest first)."""
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written part
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    whole = _pieces(blocks, True).select("key", "part", "first", F.col("n_ids").cast("long").alias("n_tokens"), "ids")
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("first", "ids"))), F.lit(b""),
                         lambda done, piece: F.concat(done, piece.ids))
    cut = _pieces(blocks, False).groupBy("key", "part", "row").agg(
        F.min("first").alias("first"), F.sum("n_ids").alias("n_tokens"), joined.alias("ids"))
    return whole.unionByName(cut.drop("row")).join(F.broadcast(parts), "part").select(
        "key", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids")


def write_document_ids(spark: SparkSession, data_dir: str, end_id: int = 2,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents in order of ``doc_id`` and read each document's ids back from the files."""
    path = f"{new_run_dir(spark, 'token-ids')}/blocks"
    write_token_ids(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir),
                    end_id, path)
    return read_token_ids(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
