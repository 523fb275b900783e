"""The whole way from documents to packed sequences, on a few rows with copies, nulls and personal data."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from medlake.llm.wordtable import tokenizer_path
from tests.helpers import write_tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, lines: int = 12) -> list[str]:
    """Made-up lines of made-up words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))
    return [" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(lines)]


def test_documents_become_sequences(spark, tmp_path):
    shared = prose(99, 1)
    texts = {1: prose(1), 2: prose(1), 3: prose(3) + shared, 4: prose(4) + shared, 5: None, 6: [], 7: ["Too short."],
             # A made-up address.
             8: prose(8) + ["Please write to ann.bell@example.org before the end of the month."], 9: prose(9, 300)}
    rows = [(k, None if t is None else "\n".join(t), None, "s", None) for k, t in texts.items()]
    data = write_tables(spark, tmp_path, documents=(rows + rows[2:3], SCHEMA))
    pieces = corpus_pipeline.run(spark, data).collect()
    assert {r.doc_id for r in pieces} == {1, 3, 4, 8, 9}
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    ids, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(memoryview(bytes(r.ids)).cast("I"))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    # Decoding parts the pieces of a word by blanks and marks its end.
    kept = {k: tokenizer.decode(v[:-1]).replace(" ", "").replace("</w>", " ") for k, v in ids.items()}
    first = shared[0].split()[0].lower()
    assert (first in kept[3]) + (first in kept[4]) == 1
    assert "bell" not in kept[8] and prose(8)[0].split()[0].lower() in kept[8]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_empty_table(spark, tmp_path):
    data = write_tables(spark, tmp_path, documents=([], SCHEMA))
    assert corpus_pipeline.run(spark, data).count() == 0
