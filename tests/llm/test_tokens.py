"""Token operators against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from medlake.llm import packing, roundtrip, tokencount, tokenfile
from medlake.llm.wordtable import tokenizer_path
from tests.llm.samples import documents

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def encoded(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("extra", [False, True])
def test_counts_are_those_of_the_library(spark, extra):
    docs = documents(spark, extra)
    rows = tokencount.count_tokens(docs, tokenizer_path(BYTES)).collect()
    assert len(rows) == docs.count()
    assert [r.n_tokens for r in rows] == [len(encoded(BYTES, r.text)) for r in rows]


def test_counts_on_real_shaped_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for r in tokencount.count_tokens(docs, tokenizer_path(BYTES)).collect():
        assert r.n_tokens == len(encoded(BYTES, r.text))


@pytest.mark.parametrize("extra", [False, True])
def test_round_trip_is_that_of_the_library(spark, extra):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORDS))
    docs = documents(spark, extra)
    rows = roundtrip.encode_texts(docs, tokenizer_path(WORDS)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == encoded(WORDS, r.text)
        assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False)


def test_digests_match_the_ids_and_texts(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORDS))
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in roundtrip.encoding_digests(docs, tokenizer_path(WORDS)).collect():
        ids = encoded(WORDS, texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(as_bytes(ids)).hexdigest())
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_pieces_cover_each_document_and_sequences_have_no_gap(spark):
    capacity, docs = 64, documents(spark, extra=True)
    pieces = packing.token_pieces(docs, tokenizer_path(WORDS), capacity, 0, with_ids=True)
    rows = packing.pack(pieces, capacity).collect()
    found = defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length and r.start == r.piece * capacity
        found[r.doc_id].append((r.start, bytes(r.ids)))
    for key in {r.doc_id for r in docs.collect()}:
        own = [as_bytes(encoded(WORDS, r.text) + [0]) for r in docs.collect() if r.doc_id == key]
        assert sum(map(len, own)) == sum(len(b) for _, b in found[key])
        if len(own) == 1:
            assert b"".join(b for _, b in sorted(found[key])) == own[0]
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for items in by_sequence.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= capacity


def test_plan_places_every_piece_once_and_wastes_little():
    rng = np.random.default_rng(3)
    capacity = 2048
    for sizes in (rng.integers(1, capacity + 1, 5000), rng.integers(1, 400, 5000), np.full(999, 1000),
                  rng.integers(683, 1025, 3001), np.array([2048]), np.array([], int)):
        counts = Counter(sizes.tolist())
        plan = packing.packing_plan(counts, capacity)
        placed, filled = defaultdict(int), Counter()
        for length, first, end, sequence, offset in plan:
            assert first == placed[length] and end > first
            placed[length] = end
            for s in range(sequence, sequence + end - first):
                assert filled[s] == offset
                filled[s] += length
        assert placed == counts and max(filled.values(), default=0) <= capacity
        over_half = sum(c for n, c in counts.items() if 2 * n > capacity)
        least = max(over_half, -(-int(sizes.sum()) // capacity))
        assert len(filled) <= 1.12 * least + 1 or min(sizes) * 3 > capacity


@pytest.mark.parametrize("block_ids", [7, 1000, 1 << 18])
def test_ids_read_back_from_files(spark, tmp_path, block_ids):
    docs = documents(spark, extra=True)
    path = str(tmp_path / "ids")
    tokenfile.write_token_ids(docs.where("length(text) < 1000 or text is null"), tokenizer_path(WORDS), 2, path,
                              block_ids=block_ids)
    rows = sorted(tokenfile.read_token_ids(spark, path).collect(), key=lambda r: r.start)
    keys = [r.key for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    at = 0
    texts = defaultdict(set)
    for r in docs.collect():
        texts[r.doc_id].add(as_bytes(encoded(WORDS, r.text) + [2]))
    for r in rows:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens and bytes(r.ids) in texts[r.key]
        at += r.n_tokens


def test_empty_tables(spark, tmp_path):
    none = documents(spark).limit(0)
    assert tokencount.count_tokens(none, tokenizer_path(BYTES)).count() == 0
    assert roundtrip.encode_texts(none, tokenizer_path(WORDS)).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer_path(WORDS), 8, 0), 8).count() == 0
    tokenfile.write_token_ids(none, tokenizer_path(WORDS), 2, str(tmp_path / "none"))
    assert tokenfile.read_token_ids(spark, str(tmp_path / "none")).count() == 0
