"""Row changes, upserts and snapshots expressed as DataFrame transforms.

File tables have no UPDATE, DELETE or MERGE, so each change computes the new
content of the table; :class:`medlake.tables.Warehouse` then swaps it in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConflictingRowsError(ValueError):
    """Different rows share a key and its latest version date."""


def latest_rows(df: DataFrame, key: str, version: str = "feed_date") -> DataFrame:
    """The distinct rows of every non-null key's latest ``version``: more than one where rows conflict.

    Exact repeats collapse first (a shuffle on all columns, which spreads a key
    with many rows); the latest version is then joined back on (key, version).
    """
    keyed = df.where(F.col(key).isNotNull()).distinct()
    newest = keyed.groupBy(key).agg(F.max(version).alias(version))
    return keyed.join(newest, [key, version]).select(*df.columns)


def fullest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the one with the most filled columns and, among
    equals, the greatest by its columns in order (by code points, nulls lowest)."""
    filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in df.columns])
    rank = F.struct(filled.alias("_filled"), *[c for c in df.columns if c not in keys])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), rank).alias("_row"))
    return best.select("_row.*")


def reject_conflicts(rows: DataFrame, key: str) -> None:
    """Raise :class:`ConflictingRowsError` if different rows share a key."""
    clash = rows.groupBy(key).count().where(F.col("count") > 1).select(key).limit(5).collect()
    if clash:
        raise ConflictingRowsError(f"different rows share the latest version of {key} {[r[0] for r in clash]}")


def latest_per_key(df: DataFrame, key: str, version: str = "feed_date",
                   on_conflict: str = "fail") -> DataFrame:
    """One row per non-null key: the row with the latest ``version``.

    Exact repeats collapse.  When different rows share a key and its latest
    version, ``on_conflict="fail"`` raises :class:`ConflictingRowsError`;
    ``"keep"`` takes the one that :func:`fullest_rows` prefers.
    """
    if on_conflict not in ("fail", "keep"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    top = latest_rows(df, key, version)
    if on_conflict == "fail":
        reject_conflicts(top, key)
        return top
    return fullest_rows(top, [key])


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Matched keys take the source row (nulls included), new keys are added,
    target-only keys stay."""
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source)


def patch_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 keep_unmatched: bool = True) -> DataFrame:
    """Column by column the source value wins unless it is null.

    ``keep_unmatched=False`` drops target-only keys (a left join from the
    source).
    """
    t = target.select(*[F.col(c).alias(f"_t_{c}") if c not in keys else F.col(c) for c in target.columns])
    s = source.select(*[F.col(c).alias(f"_s_{c}") if c not in keys else F.col(c) for c in source.columns])
    joined = s.join(t, keys, "full" if keep_unmatched else "left")
    cols = [F.col(c) if c in keys else F.coalesce(F.col(f"_s_{c}"), F.col(f"_t_{c}")).alias(c)
            for c in target.columns]
    return joined.select(*cols)


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows where ``cond`` is true take the new values; others are unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is true are removed; a null condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def stamp_changes(old: DataFrame, new: DataFrame, key: str, compare: list[str],
                  old_stamp: Column, change_time: Column) -> DataFrame:
    """Snapshot difference with last-change stamps and tombstones.

    Both snapshots hold one row per key.  Keys in both keep ``old_stamp``
    unless a compared column differs (null equals null); inserted, changed
    and deleted keys get ``change_time``; deleted keys keep their old values
    and ``deleted = true``.
    """
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    same = reduce(lambda a, b: a & b, [F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in compare])
    stamp = F.when(in_new & in_old & same, old_stamp.cast("timestamp")).otherwise(change_time.cast("timestamp"))
    return j.select(
        key,
        *[F.when(in_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in compare],
        stamp.alias("last_change"),
        (~in_new).alias("deleted"))


def surrogate_key(cols: list[str]) -> Column:
    """A stable key from natural-key columns: SHA-256 of their JSON form, which
    keeps null apart from empty text and from every value."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
