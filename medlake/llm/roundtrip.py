"""Encoding and decoding with a table of distinct words.

Texts are split into words in Spark; each distinct word of a batch is encoded
once and its ids are joined back by position.  Decoding joins ids to the pieces
of the vocabulary.

A null text is an empty text: no ids, and it decodes to an empty string.  Equal
rows give equal results; an empty table gives an empty one.  Other input
columns are kept; ``ids`` and ``decoded`` replace columns of the same name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.wordtable import (WordTable, in_slices, split_words, tokenizer_path, tokenizer_text,
                                   word_table)
from medlake.sources.tables import read_table


def piece_table(table: WordTable) -> pa.Array:
    """The piece of each token id; ids without one are null."""
    tokenizer = table.tokenizer
    ids = tokenizer.get_vocab(with_added_tokens=True).values()
    return pa.array([tokenizer.id_to_token(i) for i in range(max(ids, default=-1) + 1)], pa.string())


def decode(ids: np.ndarray, starts: np.ndarray, pieces: pa.Array) -> pa.Array:
    """One text per row: the pieces of its ids, separated by blanks."""
    return pc.binary_join(pa.ListArray.from_arrays(starts.astype(np.int32), pieces.take(pa.array(ids))), " ")


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with the token ids (``ids``) of ``text`` and the text that they decode to (``decoded``)."""
    definition = tokenizer_text(tokenizer)
    kept = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        pieces = piece_table(table)
        for batch in batches:
            for part in in_slices(batch, "_words"):
                ids, starts = table.encode(part.column("_words"))
                lists = pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(ids.astype(np.int32)))
                rest = part.drop_columns(["_words"])
                yield pa.RecordBatch.from_arrays([*rest.columns, lists, decode(ids, starts, pieces)],
                                                 names=[*rest.schema.names, "ids", "decoded"])

    rows = kept.withColumn("_words", split_words(F.col(text)))
    schema = kept.withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema
    return rows.mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the number of ids and the SHA-256 of the ids and of the decoded text.

    The digests are taken where the ids are made, so neither ids nor texts leave the task.
    """
    definition = tokenizer_text(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        pieces = piece_table(table)
        for batch in batches:
            for part in in_slices(batch, "_words"):
                ids, starts = table.encode(part.column("_words"))
                coded, texts = memoryview(ids.astype("<u4").tobytes()), decode(ids, starts, pieces)
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array(np.diff(starts)),
                    pa.array([hashlib.sha256(coded[4 * a:4 * b]).hexdigest() for a, b in zip(starts, starts[1:])],
                             pa.string()),
                    pa.array([hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in texts], pa.string()),
                ], names=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(key).alias("key"), split_words(F.col(text)).alias("_words"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole document and decode it again; digests of both."""
    return encoding_digests(read_table(spark, data_dir, "documents"),
                            tokenizer_path("word_bpe_49k.json", tokenizer_dir))
