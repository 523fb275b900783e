"""A table of distinct words and their token ids, for tokenizers that never join text across white space.

Spark splits the texts into words.  Each batch of words becomes a dictionary of
distinct words and the positions that use them; only words not met before are
given to the tokenizer, and the ids are joined back by position.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# Words that a task holds at once, and distinct words that it remembers.
WORDS_AT_ONCE = 1_000_000
WORDS_REMEMBERED = 700_000
# Letters below this one have composed forms only and no further case rules.
LATIN_END = "\u02b0"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(path: str) -> str:
    """The definition in a tokenizer file, read once by the driver and sent with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def split_words(text: Column) -> Column:
    """The words of ``text`` between blanks, tabs and line ends (null: none)."""
    return F.split(F.coalesce(text, F.lit("")), r"[ \t\n\r]+")


class WordTable:
    """Token ids by distinct word.

    Most words are Latin letters with stops or commas behind them.  The split
    rule parts letters from punctuation, so both are looked up by themselves, in
    lower case; letters need neither normalising nor splitting any more.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = Tokenizer.from_str(definition)
        self.letters.no_truncation()
        self.letters.no_padding()
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def learn(self, tokenizer: Tokenizer, words: list[str]) -> None:
        for k in range(0, len(words), 10_000):
            some = words[k:k + 10_000]
            for word, coded in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = array("I", coded.ids).tobytes()

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Each word's ids as 32-bit integers."""
        bodies, ends = [], []
        for word in words:
            body = word.rstrip(".,")
            lower = body.lower()
            latin = lower.isalpha() and max(lower) < LATIN_END
            bodies.append(lower if latin else word)
            ends.append(word[len(body):] if latin else "")
        new = {*bodies, *ends} - self.known.keys()
        if len(self.known) + len(new) > WORDS_REMEMBERED:
            self.known.clear()
            new = {*bodies, *ends}
        latin = [w for w in new if w.isalpha() and max(w) < LATIN_END and w == w.lower()]
        self.learn(self.letters, latin)
        self.learn(self.tokenizer, [*new.difference(latin)])
        return [self.known[a] + self.known[b] if b else self.known[a] for a, b in zip(bodies, ends)]

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins (with the end of the last)."""
        coded = texts.flatten().dictionary_encode()
        rows = self.ids_of(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        ids = pa.array(np.frombuffer(b"".join(rows), "<u4"))
        table = pa.LargeListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]), ids)
        placed = table.take(coded.indices)
        ends = np.asarray(placed.offsets)
        starts = np.asarray(texts.offsets).astype(np.int64)
        return np.asarray(placed.flatten()), (ends - ends[0])[starts - starts[0]]


@lru_cache(maxsize=1)
def word_table(definition: str) -> WordTable:
    """The table of this worker process, which goes on from task to task."""
    return WordTable(definition)


def in_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` cut between rows so that a slice holds about ``WORDS_AT_ONCE`` words of ``column``."""
    offsets = np.asarray(batch.column(column).offsets)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + WORDS_AT_ONCE, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
