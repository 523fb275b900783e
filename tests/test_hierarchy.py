"""Levels and totals of hierarchies against a plain walk, circles and deep lines included."""

from __future__ import annotations

import random

import pytest

from medlake.operators import hierarchy as h


def walk(rows):
    parent = {i: p for i, p, _ in rows}
    parent = {i: p if p in parent else None for i, p in parent.items()}
    amount = {i: a or 0 for i, _, a in rows}
    above = {}
    for i in parent:
        line, at = [], parent[i]
        while at is not None and at not in line:
            line.append(at)
            at = parent[at]
        above[i] = line, at is None
    below = {i: [j for j in parent if j != i and i in above[j][0]] for i in parent}
    return {(i, len(line) if ends else None, ([i] + line)[-1] if ends else None, len(below[i]), sum(amount[j] for j in below[i]))
            for i, (line, ends) in above.items()}


def shapes():
    rng = random.Random(3)
    trees = [(i, rng.randrange(i) if i % 40 else None, rng.choice([None, 0, 10, 25])) for i in range(300)]
    circles = [(1000 + i, 1000 + (i + 1) % 7, i) for i in range(7)] + [(2000, 2000, 5), (2001, 2000, 6), (2002, 2001, None)]
    hanging = [(3000 + i, 1003 if i == 0 else 2999 + i, 1) for i in range(21)] + [(4000, 777777, 1), (4001, 4000, 2)]
    return {"all": trees + circles + hanging, "line": [(i, i + 1, 1) for i in range(130)], "two": [(1, 2, 1), (2, 1, 2)],
            "star": [(i, 0 if i else None, i) for i in range(200)], "none": []}


@pytest.mark.parametrize("shape", shapes())
def test_equals_a_plain_walk(spark, shape):
    rows = shapes()[shape]
    out = h.hierarchy(spark.createDataFrame(rows, "id long, parent long, amount decimal(10,2)")
                      if not rows else spark.createDataFrame(rows, "id long, parent long, amount int"))
    assert {(r.id, r.level, r.head, r.n_below, int(r.total_below)) for r in out.collect()} == walk(rows)
    assert out.count() == len(rows)


def test_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    written = []
    monkeypatch.setattr(h, "stored", lambda df, name, real=h.stored: written.append(name) or real(df, name))
    line = spark.range(1000).selectExpr("id", "nullif(id + 1, 1000) AS parent", "1 AS amount")
    assert h.tree_totals(line).selectExpr("max(level)").first()[0] == 999
    assert len(written) <= 12
