"""Spelling variants against comparing every two words; all words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from medlake.llm import spelling
from tests.llm.samples import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b))) and len(b) == len(a) + 1


def expected(texts):
    lower = lambda w: re.sub("[A-Z]", lambda c: c[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-z\u00C0-\u00FF]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())


def found(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


@pytest.mark.parametrize("tile", [4, 1000])
def test_variants_and_roots(spark, tile, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(tile)
    words, n = {}, 2
    for start in ("abcabcabc", "aaaaaaaaa", "straße" * 2, "Wordword"):
        word, n = start, 3000
        while n >= 4:  # a line of variants, each a fifth as frequent as the one before
            for k in range(12):
                at = rng.randrange(len(word))
                other = word[:at] + rng.choice(["", "a", "é", "z"]) + word[at + rng.randint(0, 1):]
                words.setdefault(other, max(4, n // 5 - k % 3))
            words.setdefault(word, n)
            word, n = other, n // 5
    texts = [" ".join([w] * c) for w, c in words.items()] + ["x" * 3000 + " "] * 6 + ["x" * 2999 + "y, "] * 5
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    assert found(spelling.spelling_variants(df)) == expected(texts)


def test_odd_texts_and_columns(spark):
    docs = documents(spark, extra=True).selectExpr("*", "'mine' AS word", "1 AS n")
    docs = docs.unionAll(docs).unionAll(docs).unionAll(docs).unionAll(docs)
    assert found(spelling.spelling_variants(docs)) == expected([r.text for r in docs.collect()])


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
