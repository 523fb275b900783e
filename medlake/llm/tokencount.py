"""Token counts by rank-synchronous merging of pre-token arrays.

A byte-pair encoder merges, within each pre-token, the adjacent pair of lowest
rank until none is left.  Here the pre-tokens of a batch lie in one ragged numpy
array of symbols; each step merges the lowest-ranked pair of every pre-token at
once.  What survives is counted; no ids are looked up.

Texts are cut in Spark into units of white space and the text after it, which
the split rule never joins, and equal units are merged once.  The special tokens
of the tokenizer count as one token each where their strings stand in a text.

A null text is an empty text with no tokens.  Equal rows give equal counts; an
empty table gives an empty result; other input columns are kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medlake.llm.wordtable import WORDS_REMEMBERED, in_slices, tokenizer_path, tokenizer_text
from medlake.sources.tables import read_table

# Unicode white space, as the tokenizer's split rule understands it.
_SPACE = r"\u0009-\u000D \u0085   -     　"


class PairMerger:
    """Counts the symbols that byte-pair merging leaves of each pre-token."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        vocabulary = model["vocab"]
        self.symbols = {piece: i for piece, i in vocabulary.items() if len(piece) == 1}
        self.size = max(vocabulary.values(), default=0) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs] or [0], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs] or [0], np.int64)
        self.none = len(self.keys)

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``none``."""
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], self.none)

    def count(self, pretokens: list[str]) -> np.ndarray:
        """How many symbols are left of each pre-token, given in the tokenizer's byte letters."""
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        counts = lengths.copy()
        own = self.symbols
        symbol = np.fromiter((own[c] for p in pretokens for c in p), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(pretokens)), lengths)
        while len(symbol) > 1:
            pairs = np.where(owner[1:] == owner[:-1], self.rank(symbol[:-1] * self.size + symbol[1:]), self.none)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[pairs, self.none], first)
            here = np.repeat(lowest, np.diff(np.r_[first, len(symbol)]))
            hit = np.r_[pairs, self.none] == np.where(here < self.none, here, -1)
            # In a run such as "aaa" only every second pair can merge, from the left.
            begin = np.flatnonzero(hit & ~np.r_[False, hit[:-1]])
            at = np.flatnonzero(hit)
            hit[at[(at - begin[np.searchsorted(begin, at, "right") - 1]) % 2 == 1]] = False
            symbol[hit] = self.merged[here[hit]]
            counts -= np.bincount(owner[hit], minlength=len(counts))
            keep = ~np.r_[False, hit[:-1]] & (here < self.none)
            symbol, owner = symbol[keep], owner[keep]
        return counts


class UnitCounter:
    """Token counts of text units, each distinct unit counted once."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.merger = PairMerger(definition)
        self.known: dict[str, int] = {}

    def counts(self, units: list[str]) -> np.ndarray:
        new = [u for u in units if u not in self.known]
        if len(self.known) + len(new) > WORDS_REMEMBERED:
            self.known.clear()
            new = units
        for k in range(0, len(new), 50_000):
            some = new[k:k + 50_000]
            pretokens, owner, total = [], [], np.zeros(len(some), np.int64)
            for i, unit in enumerate(some):
                parts = self.special.split(unit)
                total[i] = len(parts) - 1
                for part in parts:
                    for piece, _ in self.split(part):
                        pretokens.append(piece)
                        owner.append(i)
            if pretokens:
                total += np.bincount(owner, self.merger.count(pretokens), len(some)).astype(np.int64)
            self.known.update(zip(some, total.tolist()))
        return np.fromiter((self.known[u] for u in units), np.int64, len(units))


@lru_cache(maxsize=1)
def unit_counter(definition: str) -> UnitCounter:
    """The counter of this worker process, which goes on from task to task."""
    return UnitCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``, the number of tokens of the whole text, without begin or end tokens."""
    definition = tokenizer_text(tokenizer)
    kept = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unit_counter(definition)
        for batch in batches:
            for part in in_slices(batch, "_units"):
                units = part.column("_units")
                coded = units.flatten().dictionary_encode()
                each = counter.counts(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
                ends = np.r_[0, each.cumsum()]
                offsets = np.asarray(units.offsets).astype(np.int64)
                rest = part.drop_columns(["_units"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(np.diff(ends[offsets - offsets[0]]))],
                                                 names=[*rest.schema.names, name])

    units = F.split(F.coalesce(F.col(text), F.lit("")), f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
    schema = kept.withColumn(name, F.lit(None).cast("long")).schema
    return kept.withColumn("_units", units).mapInArrow(run, schema)


def count_document_tokens(spark: SparkSession, data_dir: str, limit: int = 512,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = read_table(spark, data_dir, "documents").select("doc_id", size.alias("n_bytes"), "text")
    slim = count_tokens(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return slim.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
