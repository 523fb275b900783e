"""Patient versions against a plain walk over the days, however the feed is cut into deliveries."""

from __future__ import annotations

import random
from itertools import groupby

from medlake import schemas
from medlake.plans.history import extend_patient_history
from medlake.tables import Warehouse
from tests.helpers import patient_row


def expected(rows):
    rank = lambda r: (sum(v is not None for v in r[1:5]), *((v is not None, v or "") for v in r[1:5]))
    out = []
    for key, own in groupby(sorted({r for r in rows if r[0]}, key=lambda r: (r[0], r[5])), lambda r: r[0]):
        days = [max(day, key=rank) for _, day in groupby(own, lambda r: r[5])]
        versions = [r for k, r in enumerate(days) if not k or r[1:5] != days[k - 1][1:5]]
        ends = [r[5] for r in versions[1:]] + [None]
        out += [(key, k + 1, *r[1:], end, end is None) for k, (r, end) in enumerate(zip(versions, ends))]
    return sorted(out, key=str)


def test_any_cut_gives_the_same_history(spark):
    rng = random.Random(6)
    pick = lambda *values: rng.choice(values)
    rows = [patient_row(pick("A", "B", "C", None), pick("x", "y"), pick("a", None), pick("1", None), "e", f"2020-01-{pick(*range(10, 22))}")
            for _ in range(90)] + [patient_row("D")] * 3
    frame = lambda some: spark.createDataFrame(some, schemas.PATIENT)
    by_day = sorted(rows, key=lambda r: r[5])
    shuffled = rng.sample(rows, len(rows))
    for parts in ([rows], [by_day[:30], by_day[30:]], [shuffled[:50], shuffled[40:], shuffled[:5]], [[], rows]):
        wh = Warehouse.fresh(spark, "history")
        for part in parts:
            out = extend_patient_history(wh, frame(part))
        assert sorted(map(tuple, out.collect()), key=str) == expected(rows)
