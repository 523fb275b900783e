"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its word shingles.  Documents with equal sets are
joined into a class first.  Each class gets a MinHash signature, and the
signature is sorted in several orders, each beginning with other values.  In a
sorted order, classes that agree on a long prefix are neighbours.  Each class is
compared

* with its next neighbour, which shares its longest common prefix, so that the
  depth adapts to how dense the region is, and
* with the most typical classes of its region: those whose signatures agree most
  with what is common there.

So a region gives as many candidates as it has members, not as many as it has
pairs.  Candidates are confirmed on the full shingle sets, and links are followed
to connected components.

A null or empty text has no shingles and no links.  Equal rows belong together.
An empty table gives an empty result; other input columns are kept where rows
are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.components import components
from medlake.llm.storage import stored
from medlake.sources.tables import read_table

ORDERS = 20  # sorted orders of a signature
DEPTH = 3  # values that neighbours must share
LONGEST = 8  # values by which an order sorts
VALUES = ORDERS * DEPTH
TYPICAL = 8  # typical classes that a region's members are compared with
MARGIN = 0.22  # how far an estimate from the signature may fall short, over 4 standard deviations

_MIX = np.random.default_rng(20).integers(1 << 62, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles of ``size`` words (A-Z in lower case)."""
    split = [(t or "").encode().lower().split() for t in texts]
    flat = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    own = np.fromiter(map(xxhash.xxh64_intdigest, flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
    hashes = own[flat.indices.to_numpy(zero_copy_only=False)] if len(flat) else own
    sets, at = [], 0
    for words in split:
        n = len(words)
        span = min(size, n)
        own = np.full(max(0, n - span + 1) if n else 0, span, np.uint64)
        for k in range(span):
            own = (own ^ hashes[at + k:at + k + len(own)]) * np.uint64(0x9E3779B97F4A7C15)
            own ^= own >> np.uint64(29)
        sets.append(np.unique(own))
        at += n
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of MinHash values for each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), VALUES), np.uint32)
    for k, mix in enumerate(_MIX):
        out[:, k] = np.minimum.reduceat(flat * mix, starts) >> np.uint64(32)
    return out


def shingled(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``key``, the shingle count, a fingerprint of the set and the signature of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                sets = shingle_sets(part.column("text").to_pylist(), size)
                full = [s for s in sets if len(s)]
                rows = iter(signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays([
                    part.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["key", "n_shingles", "fingerprint", "signature"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_shingles long, fingerprint binary, signature binary")


def forest_candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of class ids that lie together in a sorted order, with their estimated similarity."""
    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, VALUES)
            sketch = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
            for tree in range(ORDERS):
                order = (np.arange(LONGEST) + tree * DEPTH) % VALUES
                keys = np.ascontiguousarray(values[:, order].astype(">u4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), tree, np.int8)), pa.array([k.tobytes() for k in keys], pa.binary()),
                     batch.column("id"), sketch], names=["tree", "place", "id", "sketch"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # of the region that the last batch ended in: its last and its typical members
        for batch in batches:
            ids = batch.column("id").to_numpy()
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, VALUES)
            tree = batch.column("tree").to_numpy()
            region = np.array([p[:4 * DEPTH] for p in batch.column("place").to_pylist()], f"V{4 * DEPTH}")
            if held and held[0] == tree[0] and held[1] == region[0]:
                ids, sketch = np.concatenate([held[2], ids]), np.concatenate([held[3], sketch])
                tree = np.concatenate([np.full(len(held[2]), held[0]), tree])
                region = np.concatenate([np.full(len(held[2]), held[1], region.dtype), region])
            starts = np.flatnonzero(np.r_[True, (tree[1:] != tree[:-1]) | (region[1:] != region[:-1])])
            left, right = [], []
            for a, b in zip(starts, np.r_[starts[1:], len(ids)]):
                typical = np.array([b - 1])
                if b - a > 1:
                    left.append(np.arange(a, b - 1))
                    right.append(np.arange(a + 1, b))
                if b - a > 2:
                    usual = [np.bincount(column).argmax() for column in sketch[a:b].T]
                    typical = a + np.argsort(-(sketch[a:b] == usual).sum(1), kind="stable")[:TYPICAL]
                    for one in typical:
                        left.append(np.full(b - a, one))
                        right.append(np.arange(a, b))
            last = np.unique(np.r_[typical, len(ids) - 1])
            held = (tree[-1], region[-1], ids[last], sketch[last])
            if left:
                x, y = np.concatenate(left), np.concatenate(right)
                alike = (sketch[x] == sketch[y]).mean(1)
                near = (alike >= similarity - MARGIN) & (ids[x] != ids[y])
                x, y, alike = ids[x[near]], ids[y[near]], alike[near]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(alike)], names=["a", "b", "alike"])

    placed = classes.select("id", "signature").mapInArrow(orders, "tree byte, place binary, id long, sketch binary")
    return (placed.repartitionByRange("tree", "place", "id").sortWithinPartitions("tree", "place", "id")
            .mapInArrow(neighbours, "a long, b long, alike double").groupBy("a", "b").agg(F.max("alike").alias("alike")))


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` per cent alike; ``texts`` has id and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                both = shingle_sets(part.column("one").to_pylist() + part.column("other").to_pylist(), size)
                keep = []
                for one, other in zip(both, both[part.num_rows:]):
                    shared = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    rows = (pairs.select("a", "b").hint("merge").join(texts.select(F.col("id").alias("a"), F.col("text").alias("one")), "a")
            .hint("merge").join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b"))
    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest key reachable by links) and ``kept`` for every document."""
    rows = stored(shingled(docs, key, text, size), "shingled")
    classes = stored(rows.where("fingerprint is not null and key is not null").groupBy("fingerprint").agg(
        F.min("key").alias("id"), F.first("signature").alias("signature")), "classes")
    pairs = stored(forest_candidates(classes, percent / 100), "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Candidates grow with the data, so they are merged with the texts and never broadcast.
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(ids.hint("merge"), "id", "left_semi")
    texts = stored(texts, "texts")

    # The likeliest candidate of each class goes first; pairs that this has joined already need no look.
    best = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"),
                        "alike").groupBy("p.a").agg(F.max_by("p.b", "alike").alias("b"))
    first = stored(confirmed(best, texts, size, percent), "links")
    joined = components(first)

    def now(side: str) -> DataFrame:
        return joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in"))

    apart = pairs.join(now("a"), "a", "left").join(now("b"), "b", "left").where(
        F.coalesce("a_in", "a") != F.coalesce("b_in", "b"))
    links = first.unionByName(confirmed(apart, texts, size, percent))
    found = components(links).select(F.col("node").alias("id"), "component")
    members = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return rows.join(members, "fingerprint", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("key")), F.lit(True)).alias("kept"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=2)
