"""Ranked lexical search over bit-sliced Bloom signatures, with exact results.

1. The index cuts the documents into blocks.  A document's signature is a Bloom
   filter of its terms, and of each term once more for every step of ``STEPS``
   that its count reaches.  A block keeps its signatures turned by 90 degrees: a
   slice is one bit position of all its documents, so a term is looked up for a
   whole block by joining a few slices.
2. A filter never misses a term, so the slices overestimate presence and counts,
   and their weighted sums are upper bounds of the scores.
3. For each query the documents with the highest bounds are scored exactly.  The
   last score among the best ``top`` excludes every document whose bound is lower.
4. All documents that are not excluded are scored exactly, on their whole texts.

Terms are runs of letters, digits and characters above ASCII; only A-Z are
lower-cased.  Null and empty texts have no terms and are never found, nor are
documents without a term of the query.  Rows without a key are left out; repeated
rows are ranked like others.  Equal scores are ordered by key.  Queries are read
in blocks of ``QUERIES_AT_ONCE``; what the driver holds grows with such a block
and not with the documents.  A text is never cut: very long ones get a block with
few others.  Empty tables give an empty result, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.llm.storage import stored
from medlake.sources.tables import read_table

TOP = 20
STEPS = (1, 2, 3, 4, 6, 10)  # counts of a term that have an entry of their own
BITS = 12  # of a signature for each entry
HASHES = 4  # bits that an entry sets
DOCS_AT_ONCE, BYTES_AT_ONCE = 2048, 16 << 20  # read together, then ordered by size and cut into blocks
BLOCK_DOCS, BLOCK_BYTES = 512, 4 << 20
QUERIES_AT_ONCE = 1000

# Bytes of terms; A-Z become a-z and all others blanks.
_TERM_BYTES = bytes(c if c > 127 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return (text or b"").translate(_TERM_BYTES).split()


def positions(terms: list[bytes]) -> np.ndarray:
    """For every term and step the hashes that choose the bits, in shape (terms, steps, hashes)."""
    own = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
    mix = np.random.default_rng(11).integers(1 << 62, 1 << 63, (len(STEPS), HASHES), np.uint64) * np.uint64(2) + np.uint64(1)
    return (own[:, None, None] * mix) >> np.uint64(24)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` cut between rows by number and bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = min(at + DOCS_AT_ONCE, max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right"))))
        yield batch.slice(at, end - at)
        at = end


def _counted(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms, and document number, term number and count of every pair that occurs."""
    split = pc.ascii_split_whitespace(pa.array([(t or b"").translate(_TERM_BYTES).strip() for t in texts], pa.binary()).view(pa.string()))
    words = split.flatten().dictionary_encode()
    terms = words.dictionary.cast(pa.binary()).to_pylist()
    doc = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    pair, count = np.unique(doc * max(1, len(terms)) + words.indices.to_numpy(), return_counts=True)
    doc, term = np.divmod(pair, max(1, len(terms)))
    real = np.array([t != b"" for t in terms], bool)[term] if len(term) else np.empty(0, bool)
    return terms, doc[real], term[real], count[real]


_INDEX = "keys array<long>, lengths array<long>, width long, slices binary, terms array<binary>, found array<long>"


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of documents: their keys, term counts and sliced signatures, and how many of them hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in _slices(batch)):
            terms, doc, term, count = _counted(part.column("text").to_pylist())
            chosen = positions(terms)
            lengths = np.bincount(doc, count, part.num_rows).astype(np.int64)
            reached = np.searchsorted(STEPS, count, "right")
            entries = np.bincount(doc, reached, part.num_rows).astype(np.int64)
            order = np.argsort(entries, kind="stable")
            order = order[np.searchsorted(entries[order], 1):]
            keys = part.column("key").to_numpy()
            place = np.empty(part.num_rows, np.int64)
            at = 0
            while at < len(order):
                end = min(at + BLOCK_DOCS, len(order))
                while end - at > 8 and BITS * entries[order[end - 1]] * (end - at) > 8 * BLOCK_BYTES:
                    end = at + (end - at) // 2
                rows, width = order[at:end], int(BITS * entries[order[end - 1]])
                place[:] = -1
                place[rows] = np.arange(len(rows))
                here = place[doc] >= 0
                bits = np.zeros((width, -(-len(rows) // 8) * 8), np.uint8)
                for step in range(len(STEPS)):
                    has = here & (reached > step)
                    bits[(chosen[term[has], step] % np.uint64(width)).astype(np.int64), place[doc[has], None]] = 1
                held = np.bincount(term[here], minlength=len(terms))
                some = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[rows]]), pa.array([lengths[rows]]), pa.array([width]), pa.array([np.packbits(bits, 1).tobytes()]),
                    pa.array([[terms[k] for k in some]], pa.list_(pa.binary())), pa.array([held[some]])],
                    names=["keys", "lengths", "width", "slices", "terms", "found"])
                at = end

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, _INDEX)


class Queries:
    """A block of queries with the weights of their terms, sent with the tasks that bound or score documents."""

    def __init__(self, queries: list[list[bytes]], found: dict[bytes, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms
        self.terms = sorted({t for q in queries for t in q if t in found})
        number = {t: k for k, t in enumerate(self.terms)}
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1))) for t in self.terms]
        self.parts = []  # of each query: its terms by number and their weights, times their repeats
        for q in queries:
            times = Counter(number[t] for t in q if t in number)
            self.parts.append((np.fromiter(times, np.int64, len(times)),
                               np.array([weight[k] * n for k, n in times.items()], np.int64)))

    def share(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term's weight is multiplied with, by its count and the document's number of terms."""
        m = 75 + 25 * length * self.n_docs // self.n_terms
        return 1_000_000_000 * count // (1000 * count + 12 * m)

    def bounds(self, block: dict, chosen: np.ndarray) -> Iterator[np.ndarray]:
        """Each query's upper bounds for the documents of an index block."""
        lengths = np.array(block["lengths"], np.int64)
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        at = (chosen % np.uint64(block["width"])).astype(np.int64)
        has = np.bitwise_and.reduce([slices[at[:, :, k]] for k in range(HASHES)])
        steps = np.zeros((len(self.terms), len(lengths)), np.uint8)
        for step in range(len(STEPS)):  # a step counts only if all lower ones are there
            if step:
                has[:, step] &= has[:, step - 1]
            steps += np.unpackbits(has[:, step], 1, len(lengths))
        most = [np.minimum(np.full(len(lengths), n - 1), lengths) for n in STEPS] + [lengths]
        shares = np.array([self.share(n, lengths) for n in most])
        table = shares[steps, np.arange(len(lengths))]
        for terms, weights in self.parts:
            yield weights @ table[terms]

    def scores(self, text: bytes, which: list[int]) -> list[int]:
        """The exact scores of one text for some of the queries."""
        words = terms_of(text)
        times = Counter(words)
        counts = np.fromiter((times.get(t, 0) for t in self.terms), np.int64, len(self.terms))
        shares = self.share(counts, np.int64(len(words)))
        return [int(self.parts[q][1] @ shares[self.parts[q][0]]) for q in which]


def _best_bounds(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """For each query (``q``) the ``top`` documents with the highest bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = positions(queries.terms)
        held = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.parts)
        for block in (b for batch in batches for k in range(batch.num_rows) for b in batch.slice(k, 1).to_pylist()):
            keys = np.array(block["keys"], np.int64)
            for q, bound in enumerate(queries.bounds(block, chosen)):
                some = np.flatnonzero(bound > (held[q][0][-1] - 1 if len(held[q][0]) == top else 0))
                if len(some):
                    both = np.r_[held[q][0], bound[some]], np.r_[held[q][1], keys[some]]
                    best = np.lexsort((both[1], -both[0]))[:top]
                    held[q] = both[0][best], both[1][best]
        for q, (bound, keys) in enumerate(held):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), q, np.int32)), pa.array(keys), pa.array(bound)],
                                             names=["q", "key", "bound"])

    found = index.select("keys", "lengths", "width", "slices").mapInArrow(run, "q int, key long, bound long")
    return _first(found, "bound", top).select("q", "key")


def _first(rows: DataFrame, score: str, top: int) -> DataFrame:
    """The ``top`` rows of each query by ``score``, then by key, with their ``rank``."""
    order = Window.partitionBy("q").orderBy(F.desc(score), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _not_excluded(index: DataFrame, queries: Queries, last: dict[int, tuple[int, int]]) -> DataFrame:
    """Every document with the queries ``qs`` whose ``last`` (score, key) its bound reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = positions(queries.terms)
        for block in (b for batch in batches for k in range(batch.num_rows) for b in batch.slice(k, 1).to_pylist()):
            keys = np.array(block["keys"], np.int64)
            which: dict[int, list[int]] = {}
            for q, bound in enumerate(queries.bounds(block, chosen)):
                score, key = last.get(q, (0, -1 << 63))
                for k in np.flatnonzero((bound > score) | (bound == score) & (keys <= key)):
                    which.setdefault(int(k), []).append(q)
            yield pa.RecordBatch.from_arrays([pa.array(keys[[*which]]), pa.array([*which.values()], pa.list_(pa.int32()))],
                                             names=["key", "qs"])

    # Rows may repeat a key; each of them is scored for the queries of all.
    return (index.select("keys", "lengths", "width", "slices").mapInArrow(run, "key long, qs array<int>")
            .groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("qs"))).alias("qs")))


def _scored(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """The exact score above 0 of every document in ``wanted`` (``key``, ``qs``) for its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            qs = batch.column("qs")
            scores = [queries.scores(text.as_py(), which) for text, which in zip(batch.column("text"), qs.to_pylist())]
            keys = batch.column("key").take(pc.list_parent_indices(qs))
            yield pa.RecordBatch.from_arrays([qs.flatten(), keys, pa.array([s for row in scores for s in row], pa.int64())],
                                             names=["q", "key", "score"])

    return docs.join(wanted, "key").select("key", "qs", "text").mapInArrow(run, "q int, key long, score long").where("score > 0")


def _frequencies(index: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of ``terms``; those that none holds are missing."""
    wanted = pa.array(sorted(terms), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = pa.RecordBatch.from_arrays([batch.column("terms").flatten(), batch.column("found").flatten()], names=["term", "n"])
            yield both.filter(pc.is_in(both.column("term"), wanted))

    found = index.select("terms", "found").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in found.toLocalIterator()}


def search(docs: DataFrame, queries: DataFrame, index: DataFrame | None = None, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: its key, ``rank`` (from 1), the document's key and ``score``.

    ``index`` is what :func:`build_index` gave for ``docs``; without one, it is
    built and stored.  Query rows that are equal count once.
    """
    spark = docs.sparkSession
    index = stored(build_index(docs, key, text), "index") if index is None else index
    held = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    total = index.select(F.size("keys").alias("docs"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms")).agg(
        F.sum("docs"), F.sum("terms")).first()
    kind = queries.schema[query_key].dataType.simpleString()
    nothing = spark.createDataFrame([], f"{query_key} {kind}, rank int, {key} long, score long")
    if not total[1]:
        return nothing
    asked = queries.select(F.col(query_key).alias("id"), F.col(query_text).cast("binary").alias("text")).distinct()

    def answer(block: list) -> DataFrame:
        split = [terms_of(r.text) for r in block]
        ready = Queries(split, _frequencies(index, {t for q in split for t in q}), *total)
        # At most ``top`` documents for each query of a block, so this side has a bound.
        first = F.broadcast(_best_bounds(index, ready, top).groupBy("key").agg(F.collect_set("q").alias("qs")))
        last = _first(_scored(held, first, ready), "score", top).where(F.col("rank") == top)
        rest = stored(_not_excluded(index, ready, {r.q: (r.score, r.key) for r in last.toLocalIterator()}), "candidates")
        names = spark.createDataFrame([(k, r.id) for k, r in enumerate(block)], f"q int, id {kind}")
        return _first(_scored(held, rest, ready), "score", top).join(F.broadcast(names), "q").select(
            F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score")

    rows = asked.toLocalIterator()
    blocks = iter(lambda: list(islice(rows, QUERIES_AT_ONCE)), [])
    return reduce(DataFrame.unionAll, map(answer, blocks), nothing)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
