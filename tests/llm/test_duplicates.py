"""Components, near-duplicate documents and near-equal lines against brute force; all texts are made up."""

from __future__ import annotations

import random

from medlake.llm import linededup, neardup
from medlake.llm.components import components
from tests.llm.samples import documents


def joined(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def alike(a, b):
    return 100 * len(a & b) >= 80 * len(a | b) and bool(a)


def near_copies(rng, groups, copies, length):
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    for _ in range(groups):
        base = rng.choices(vocabulary, k=length)
        for _ in range(copies):
            yield " ".join(w if rng.random() > 0.02 else rng.choice(vocabulary) for w in base)


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    links += [(500, i) for i in range(501, 700)] + [(5, 5), (7, 8), (8, 7)]
    found = components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == joined(nodes, links) and len(found) == len(nodes)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(spark):
    texts = [*near_copies(random.Random(3), 12, 7, 80), "One two", "one TWO", "one", "ONE", "", " \n"]
    rows = [*enumerate(texts), (900, None), (901, texts[0]), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS component_id", "1 AS id")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    want = joined(sets, [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b])])
    out = neardup.near_duplicates(docs, size=2).collect()
    assert sorted(r.doc_id for r in out) == sorted(i for i, _ in rows)
    for r in out:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_near_equal_lines(spark):
    rng = random.Random(4)
    lines = [*near_copies(rng, 15, 5, 25), "short", "", "a line of its own, long enough", "short", "short!", "他们今天不来。", "他们今天不来。"]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i::9])) for i in range(9)] + [(20, lines[0]), (21, None), (22, "")]
    out = linededup.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.line_no): r for r in out}
    texts = {(i, n): line for i, t in rows for n, line in enumerate((t or "").split("\n")) if line}
    assert set(found) == set(texts)
    sets = {k: {line[i:i + 5] for i in range(len(line) - 4)} for k, line in texts.items()}
    want = joined(sets, [(a, b) for a in sets for b in sets if a < b and (
        texts[a] == texts[b] or min(len(texts[a]), len(texts[b])) >= 20 and alike(sets[a], sets[b]))])
    for place, r in found.items():
        assert r.kept == (want[place] == place)
        assert r.component == found[want[place]].component


def test_lines_of_long_words_with_few_in_common(spark):
    rng = random.Random(6)
    links = ["https://example.org/" + "".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(8)]
    changed = [link[:-1] + "Z" if k < 6 else link for k, link in enumerate(links)]
    docs = spark.createDataFrame([(1, " ".join(links)), (2, " ".join(changed))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in linededup.duplicate_lines(docs).collect()} == {1: True, 2: False}


def test_links_hold_among_many_lines_with_the_same_phrase(spark):
    rng = random.Random(7)
    phrase = "this passage stands in each of the many lines of this table and is by far their longest part, "
    pairs = []
    for _ in range(150):
        own = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60))
        pairs += [f"{phrase}{own}.", f"{phrase}{own[:-9]}{own[-8:]}."]
    found = linededup.duplicate_lines(spark.createDataFrame([*enumerate(pairs)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in found} == {i: i % 2 == 0 for i in range(300)}


def test_two_near_equal_lines_in_a_crowd_that_shares_their_longest_part(spark):
    rng = random.Random(8)
    phrase = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=180)) + " "
    lines = [phrase + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=63)) + "." for _ in range(400)]
    # Changes so close together that outside the phrase no longer part is left in common.
    changed = "".join("#" if at - len(phrase) in (0, 15, 30, 45, 60) else c for at, c in enumerate(lines[250]))
    found = linededup.duplicate_lines(spark.createDataFrame([*enumerate([*lines, changed])], "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if not r.kept] == [400]


def test_lines_that_share_many_values_are_compared_once(spark):
    signed = spark.createDataFrame([(1, [*range(8)]), (2, [*range(8)]), (3, [0, 1, *range(20, 26)]), (4, [*range(30, 38)])],
                                   "id long, values array<long>")
    bands = linededup.shared_bands(signed).collect()
    assert sorted(r.id for r in bands) == [1, 1, 2, 2, 3]
    assert len({r.band for r in bands}) == 2


def test_changed_copies_of_one_line_need_few_pairs(spark, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(60)]
    lines = [" ".join([*words[:n], f"{n}-{k}"]) for n in range(40, 61) for k in range(15)]
    nearest, counted = linededup.nearest_pairs, []

    def counting(pairs):
        counted.append(pairs.count())
        return nearest(pairs)

    monkeypatch.setattr(linededup, "nearest_pairs", counting)
    found = linededup.duplicate_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.kept] == [0]
    assert len(counted) == 1 and counted[0] <= len(lines)


def test_documents_lose_repeated_lines_only(spark):
    one, two = "the first line is long enough", "and so is this second one here"
    rows = [(1, f"{one}\nx\n{two}"), (2, one), (3, f"x\n\n{two}\nanother line that nobody else has"), (4, None), (5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS id", "'mine' AS line")
    out = {r.doc_id: r.text for r in linededup.drop_duplicate_lines(docs).collect()}
    assert out == {1: f"{one}\nx\n{two}", 3: "\nanother line that nobody else has", 4: None}


def test_odd_and_empty_tables(spark):
    docs = documents(spark, extra=True)
    assert neardup.near_duplicates(docs).count() == docs.count()
    assert neardup.near_duplicates(docs.limit(0)).count() == 0
    assert linededup.drop_duplicate_lines(docs.limit(0)).count() == 0
