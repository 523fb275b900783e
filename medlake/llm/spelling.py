"""Spelling variants: rare words grouped with the frequent word they are one edit away from.

1. Words are counted over all texts.  Short or rare ones take no part.
2. Two words that differ by one code point share at least half of the longer one,
   at its start or at its end.  So words are dealt to tiles by length and shared
   half.  A tile with more than ``TILE`` words is cut into blocks, and each two of
   its blocks make a tile of their own, so no common half fills one task.
3. The words of a tile form two padded code-point matrices, aligned at the start
   and at the end, which are compared diagonal by diagonal.  Two words are a
   single edit apart when common prefix and common suffix together reach the
   longer length minus one.
4. A word's form is its near word with the highest count, if that count is at
   least ``times`` as high; forms are followed to the last one by doubling steps.

A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are
lower-cased.  Null and empty texts have no words, repeated rows count again, very
long texts and words are taken whole, and ties go to the smaller word in
code-point order.  Without words the result is empty.  Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.storage import stored

MIN_LENGTH, MIN_COUNT, TIMES = 6, 5, 5
TILE = 1000  # words that are compared with each other at once
COMPARED_BYTES = 32 << 20  # of the two matrices, for a part of a diagonal
WORDS_HELD = 500_000  # distinct words that a task counts before it passes them on

# Letters in Latin-1; A-Z become a-z and all others blanks.
LETTERS = bytes(c if 97 <= c < 123 or c >= 0xC0 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1, in order, with repeats."""
    # Characters beyond Latin-1 become question marks, which are no letters.
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split(b" ")


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, for words that are long and frequent enough."""
    def some(found: Counter) -> pa.RecordBatch:
        long = [w for w in found if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in long], pa.string()),
                                           pa.array([found[w] for w in long], pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column("text"):
                found.update(words_of(value.as_py()))
                if len(found) > WORDS_HELD:
                    yield some(found)
                    found.clear()
        yield some(found)

    return (docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def tiles(words: DataFrame) -> DataFrame:
    """Every word in all its tiles: length ``size`` of the longer words there, ``end`` (0: shared start), shared ``half``, two blocks."""
    length = F.length("word")

    def places(more: int) -> list:
        half = F.floor((length + more) / 2).cast("int")
        return [F.struct((length + more).alias("size"), F.lit(0).alias("end"), F.substring("word", F.lit(1), half).alias("half")),
                F.struct((length + more).alias("size"), F.lit(1).alias("end"), F.substring("word", -half, half).alias("half"))]

    placed = words.select("word", "n", F.explode(F.array(*places(0), *places(1))).alias("p")).select("word", "n", "p.*")
    full = placed.groupBy("size", "end", "half").count().where(F.col("count") > TILE).select(
        "size", "end", "half", F.ceil(F.col("count") / TILE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda k: F.struct(F.least(k, own).alias("one"), F.greatest(k, own).alias("other"), own.alias("own")))
    alone = F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("other"), F.lit(0).alias("own")))
    return (placed.join(full, ["size", "end", "half"], "left")
            .withColumn("b", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(others)))
            .select("size", "end", "half", "b.*", "word", "n"))


def single_edits(words: list[bytes], size: int, end: int, tile: np.ndarray, block: np.ndarray,
                 crossed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are in one tile, one edit apart, and of which the longer word has ``size`` letters.

    Rows are sorted by tile.  Where ``crossed``, only words of different blocks
    are compared.  A pair that shares both its halves is left to the first.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(-1, size)
    ends = np.frombuffer(b"".join(w.rjust(size, b"\0") for w in words), np.uint8).reshape(-1, size)[:, ::-1]

    def common(side: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        differ = side[x] != side[y]
        return np.minimum(np.where(differ.any(1), differ.argmax(1), size), np.minimum(length[x], length[y]))

    left, right = [], []
    x, apart = np.arange(len(words)), 0
    while len(x):
        apart += 1
        x = x[x + apart < len(words)]
        x = x[tile[x] == tile[x + apart]]
        wanted = x[(np.maximum(length[x], length[x + apart]) == size) & (~crossed[x] | (block[x] != block[x + apart]))]
        for part in np.array_split(wanted, 1 + len(wanted) * size * 4 // COMPARED_BYTES):
            before = common(starts, part, part + apart)
            near = before + common(ends, part, part + apart) >= size - 1
            if end:
                near &= before < size // 2
            left.append(part[near])
            right.append(part[near] + apart)
    return np.concatenate([*left, x]), np.concatenate([*right, x])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and the count ``near_n`` for every word and each word one edit away from it."""
    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        size, end = (rows.column(c).to_numpy() for c in ("size", "end"))
        tile = numbered(rows)
        texts = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
        block, crossed = rows.column("own").to_numpy(), rows.column("one").to_numpy() != rows.column("other").to_numpy()
        cuts = np.flatnonzero(np.r_[True, (size[1:] != size[:-1]) | (end[1:] != end[:-1]), True])
        for a, b in zip(cuts, cuts[1:]):
            x, y = single_edits(texts[a:b], int(size[a]), int(end[a]), tile[a:b], block[a:b], crossed[a:b])
            one, other = pa.array(a + np.r_[x, y]), pa.array(a + np.r_[y, x])
            yield from pa.table([rows.column("word").take(one), rows.column("word").take(other), rows.column("n").take(other)],
                                names=["word", "near", "near_n"]).to_batches()

    def numbered(rows: pa.Table) -> np.ndarray:
        """The number of each row's tile; rows are sorted by tile."""
        half = rows.column("half").combine_chunks().dictionary_encode().indices.to_numpy()
        parts = np.stack([half, *(rows.column(c).to_numpy() for c in ("size", "end", "one", "other"))])
        return np.r_[0, (parts[:, 1:] != parts[:, :-1]).any(0).cumsum()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the rows of the last tile, which may go on in the next batch
        for batch in (b for b in batches if b.num_rows):
            rows = pa.concat_tables([held, pa.table(batch)] if held else [pa.table(batch)]).combine_chunks()
            tile = numbered(rows)
            last = int(np.searchsorted(tile, tile[-1]))
            if last:
                yield from compared(rows.slice(0, last))
            held = rows.slice(last)
        if held:
            yield from compared(held)

    keys = ["size", "end", "half", "one", "other"]
    return (tiles(words).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` at the end of its line of forms; ``forms`` (word, form) has no circles."""
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Every word that is long and frequent enough, with its ``form`` and ``root``.

    ``n`` is its count, ``n_near`` the number of words one edit away, and
    ``form_n`` the form's count.  A word without a form is its own root.
    """
    words = stored(word_counts(docs, text, min_length, min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    formed = (-F.col("best.n")) >= times * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.n")).alias("form_n")), "forms")
    return known.join(last_forms(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
