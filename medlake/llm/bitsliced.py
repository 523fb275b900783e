"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to whole numbers.  For a block of vectors the index
holds one bitmap for each bit of each component.  A query adds the bitmaps of
all components, weighted by its own bits, with bitwise full adders; the sum is
again a stack of bitmaps, from which the best rows are read from the most
significant slice downward.  Rows that tie at the boundary are settled exactly:
the smaller id wins, and scores are computed from the whole numbers themselves.

Vectors that are null or hold null or non-finite components, and rows without an
id, take no part.  Vectors meet only vectors of their own length.  A query never
meets rows with its own id; a repeated query row counts once, repeated
candidates count each.  Quantised inner products must fit in 64 bits.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.sources.tables import read_table

ROWS = 16384  # vectors in a block of the index, about


def slices(values: np.ndarray) -> np.ndarray:
    """The bitmaps (component, bit, 64 rows) of ``values``, counted from the least value of each component."""
    above = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    above[:len(values)] = values - values.min(0)
    bits = int(above.max(initial=0)).bit_length()
    planes = np.zeros((values.shape[1], bits, len(above) // 8), np.uint8)
    for b in range(bits):
        planes[:, b] = np.packbits((above >> np.uint64(b) & np.uint64(1)).astype(np.uint8).T, axis=1)
    return planes.view(np.uint64)


def add_slices(index: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """The bitmaps of each row's weighted sum, least significant first, up to a constant for all rows."""
    # With a negative weight, the complement of a component adds up in its place.
    signed = index ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
    size = np.abs(query)
    levels: dict[int, list[np.ndarray]] = {}
    for j in range(int(size.max(initial=0)).bit_length()):
        used = signed[(size >> j & 1).astype(bool)]
        for b in range(index.shape[1]):
            levels.setdefault(j + b, []).append(used[:, b])
    total, level = [], 0
    while levels:
        maps = np.concatenate(levels.pop(level, [np.zeros((1, index.shape[2]), np.uint64)]))
        while len(maps) > 1:
            third = max(1, len(maps) // 3)
            a, b = maps[:third], maps[third:2 * third]
            c = maps[2 * third:3 * third] if len(maps) > 2 else np.zeros_like(a)
            half = a ^ b
            levels.setdefault(level + 1, []).append(a & b | half & c)
            maps = np.concatenate([half ^ c, maps[3 * third:]])
        total.append(maps[0] if len(maps) else np.zeros(index.shape[2], np.uint64))
        level += 1
    return total


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))


def best_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The rows of ``allowed`` with the ``k`` largest sums; of equal ones, the first."""
    sure, open_ = np.zeros_like(allowed), allowed
    for plane in reversed(total):
        more = open_ & plane
        count = int(np.bitwise_count(sure | more).sum())
        if count > k:
            open_ = more
        else:
            sure = sure | more
            open_ = open_ & ~plane
            if count == k:
                return _places(sure)
    rows = _places(sure)
    return np.concatenate([rows, _places(open_)[:k - len(rows)]])


def dealt(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates dealt to blocks by their id, each block followed by every query of its vectors' length.

    A row is a single vector in the smallest type that holds all components, so
    neither a shuffle nor a task ever meets a large row."""
    both = candidates.select("id", "values", F.lit(False).alias("asks")).unionAll(queries.select("id", "values", F.lit(True)))
    count, low, high = both.agg(F.count("*"), F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    kind = next(t for t, bits in (("smallint", 15), ("int", 31), ("bigint", 63))
                if bits == 63 or -(1 << bits) <= (low or 0) and (high or 0) < 1 << bits)
    blocks = -(-count // ROWS) or 1
    home = F.array(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    return (both.select(F.size("values").alias("width"), F.explode(F.when(F.col("asks"), every).otherwise(home)).alias("block"),
                        "asks", "id", F.col("values").cast(f"array<{kind}>").alias("values"))
            # More partitions than blocks, so that few blocks share one.
            .repartition(4 * blocks, "width", "block").sortWithinPartitions("width", "block", "asks", "id"))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of every query; both have ``id`` and whole-number ``values``.

    Returns query_id, rank (from 1), id and score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, planes = None, [], None
        for batch in batches:
            place = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("width", "block", "asks")], 1)
            cuts = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(1)) + 1), len(place)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                width, block, asks = place[start].tolist()
                if here != (width, block):
                    here, held, planes = (width, block), [], None
                some = batch.slice(start, end - start)
                own_ids = some.column("id").to_numpy()
                vectors = some.column("values").flatten().to_numpy().reshape(len(own_ids), width)
                if not asks:
                    held.append((own_ids, vectors))
                    continue
                if not held:
                    continue
                if planes is None:
                    ids, values = (np.concatenate(part) for part in zip(*held))
                    values = values.astype(np.int64)
                    planes = slices(values)
                    every = np.packbits(np.arange(planes.shape[2] * 64) < len(ids)).view(np.uint64)
                found = {"query_id": [], "query": [], "id": [], "score": []}
                for own, query in zip(own_ids, vectors.astype(np.int64)):
                    allowed = every.copy()
                    for same in range(*np.searchsorted(ids, [own, own + 1])):
                        allowed.view(np.uint8)[same // 8] &= ~(128 >> same % 8) & 255
                    best = best_rows(add_slices(planes, query), allowed, k)
                    found["query_id"] += [own] * len(best)
                    found["query"] += [hash(query.tobytes())] * len(best)
                    found["id"] += ids[best].tolist()
                    found["score"] += (values[best] @ query).tolist()
                yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in found.items()})

    found = dealt(queries.dropDuplicates(["id", "values"]), candidates).mapInArrow(
        run, "query_id long, query long, id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, data_dir: str, k: int = 5, scale: int = 256, every: int = 50) -> DataFrame:
    """The ``k`` nearest neighbours, by quantised inner product, of each vector whose id ``every`` divides."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("values")).where(
        F.col("id").isNotNull() & F.col("values").isNotNull()
        & F.forall("values", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    whole = vectors.withColumn("values", F.transform("values", lambda x: F.floor(x * scale).cast("long")))
    return top_matches(whole.where(F.col("id") % every == 0), whole, k).withColumnRenamed("id", "vec_id")
