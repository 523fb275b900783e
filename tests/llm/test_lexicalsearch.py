"""Ranked search against scoring every document; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from medlake.llm import lexicalsearch
from tests.llm.samples import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, queries, top=20):
    held = [(key, Counter(terms(text))) for key, text in docs if key is not None and terms(text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    found = Counter(t for _, c in held for t in c)
    out = []
    for query, text in set(queries):
        scores = []
        for key, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text))
            scores.append((-score, key))
        out += [(query, k + 1, key, -s) for k, (s, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:top])]
    return sorted(out)


def prose(rng, n):
    common = ["".join(rng.choices("abcdeÀ9", k=rng.randint(1, 3))) for _ in range(400)]
    return [" ".join(rng.choices(common, k=rng.choice((3, 40, 40, 300)))) for _ in range(n)]


@pytest.mark.parametrize("copies", [1, 60])
def test_best_documents_are_exact(spark, copies, monkeypatch):
    monkeypatch.setattr(lexicalsearch, "BLOCK_DOCS", 32)
    monkeypatch.setattr(lexicalsearch, "QUERIES_AT_ONCE", 7)
    rng = random.Random(copies)
    texts = prose(rng, 400) + prose(rng, 5) * copies
    queries = [(i, t[:200]) for i, t in enumerate(texts[-5:] + texts[:10])] + [(50, None), (51, "nowhere2"), (52, ""), (0, texts[-5][:200])]
    docs = [*enumerate(texts)]
    out = lexicalsearch.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, out.collect())) == expected(docs, queries)


def test_odd_texts_and_columns(spark):
    docs = documents(spark, extra=True)
    queries = [(1, "hello WORLD word x"), (2, "你好 CAFÉ café b")]
    out = lexicalsearch.search(docs, spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "1 AS q", "2 AS rank"))
    assert sorted(map(tuple, out.collect())) == expected([(r.doc_id, r.text) for r in docs.collect()], queries)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert all(lexicalsearch.search(a, b).count() == 0 for a, b in ((none, some), (some, none), (none, none)))
