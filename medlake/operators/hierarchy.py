"""Levels, heads and totals of a hierarchy, in rounds that grow with the logarithm of its depth.

Every member points to its parent.  In each round a pointer of 2^k steps is
joined to the pointer at its end, which gives one of 2^(k+1) steps, so a line
of a million members needs about 20 rounds.

Parents may form circles.  These are found first: the ends of ever longer
pointers are fewer each time until only members of circles are left.  Circles
are then cut open, which leaves trees, and put together again at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.operators.skew import hot_keys, salted_join
from medlake.tables import stored


def _at_end(rows: DataFrame, ends: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with what ``ends`` says about the member that their pointer ``up`` leads to.

    Many pointers lead to few members near the top, so these are salted."""
    return salted_join(rows, ends, "up", hot_keys(rows, "up"), how=how)


def circle_members(parents: DataFrame) -> DataFrame:
    """The ids on circles of ``parents`` (id, parent); each parent is an id of its own or null."""
    lines = stored(parents.where("parent is not null").select("id", F.col("parent").alias("up")), "lines")
    ends = lines.select("up").distinct().count()
    while ends:
        longer = _at_end(lines, lines.select(F.col("id").alias("up"), F.col("up").alias("next")))
        lines = stored(longer.select("id", F.col("next").alias("up")), "lines")
        before, ends = ends, lines.select("up").distinct().count()
        if ends == before:
            break
    return lines.select(F.col("up").alias("id")).distinct()


def tree_totals(parents: DataFrame) -> DataFrame:
    """``id``, its ``top``, the ``level`` below it, and ``n`` and ``total`` of the member and all below it.

    ``parents`` (id, parent, amount) must be free of circles."""
    now = stored(parents.select("id", F.col("parent").alias("up"), F.col("id").alias("top"), F.lit(0).alias("level"),
                                F.lit(1).cast("long").alias("n"), F.col("amount").cast("decimal(22,2)").alias("total")), "tree")
    length = 1  # steps of a pointer
    while not now.where("up is not null").isEmpty():
        ends = now.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("top").alias("end_top"), F.col("level").alias("end_level"))
        below = now.where("up is not null").groupBy(F.col("up").alias("id")).agg(
            F.sum("n").alias("more_n"), F.sum("total").alias("more_total"))
        now = stored(_at_end(now, ends, "left").join(below, "id", "left").select(
            "id", F.col("next").alias("up"), F.coalesce("end_top", "top").alias("top"),
            F.coalesce(F.col("end_level") + length, "level").alias("level"),
            (F.col("n") + F.coalesce("more_n", F.lit(0))).alias("n"),
            (F.col("total") + F.coalesce("more_total", F.lit(0))).cast("decimal(22,2)").alias("total")), "tree")
        length *= 2
    return now.drop("up")


def circle_names(members: DataFrame) -> DataFrame:
    """``id`` and the smallest id of its circle, ``circle``; ``members`` (id, parent) are on circles."""
    now = stored(members.select("id", F.col("parent").alias("up"), F.col("id").alias("circle")), "circles")
    while True:
        ends = now.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("circle").alias("other"))
        after = stored(now.join(ends, "up").select("id", F.col("next").alias("up"), F.least("circle", "other").alias("circle"),
                                                   (F.col("other") < F.col("circle")).alias("changed")), "circles")
        now = after.drop("changed")
        if after.where("changed").isEmpty():
            return now.drop("up")


def hierarchy(members: DataFrame) -> DataFrame:
    """For every row of ``members`` (id, parent, amount): ``level``, ``head``, ``n_below`` and ``total_below``.

    A member without a parent among the ids is a head, on level 0.  In and below
    a circle there is no head: level and head are null, and each member of a
    circle has all others of it, and all below them, below itself once.
    """
    known = members.select(F.col("id").alias("up"))
    placed = salted_join(members.select("id", F.col("parent").alias("up"), F.coalesce("amount", F.lit(0)).alias("amount")),
                         known.withColumn("known", F.lit(True)), "up", hot_keys(members.select(F.col("parent").alias("up")), "up"), how="left")
    placed = stored(placed.select("id", F.when(F.col("known"), F.col("up")).alias("parent"), "amount"), "members")
    on_circle = stored(circle_members(placed), "on-circle").withColumn("on_circle", F.lit(True))
    cut = placed.join(on_circle, "id", "left")
    totals = tree_totals(cut.select("id", F.when(F.col("on_circle").isNull(), F.col("parent")).alias("parent"), "amount"))
    names = circle_names(placed.join(on_circle, "id", "left_semi"))
    circles = names.join(totals, "id").groupBy("circle").agg(F.sum("n").alias("circle_n"), F.sum("total").alias("circle_total"))
    ended = on_circle.select(F.col("id").alias("top"), F.col("on_circle").alias("no_head"))
    return (totals.join(placed.select("id", "amount"), "id")
            .join(names.join(circles, "circle"), "id", "left").join(ended, "top", "left").select(
                "id", F.when(F.col("no_head").isNull(), F.col("level")).alias("level"),
                F.when(F.col("no_head").isNull(), F.col("top")).alias("head"),
                (F.coalesce("circle_n", "n") - 1).alias("n_below"),
                (F.coalesce("circle_total", "total") - F.col("amount")).cast("decimal(22,2)").alias("total_below")))
