"""Joins that stay balanced when one key holds a large share of the rows.

A hash-partitioned join sends every row of a key to one task.  When one
patient holds a tenth (or a third) of the treatment rows, that task does a
tenth of the whole join.  :func:`hot_keys` finds such keys with one partial
aggregate and gives each a number of salt buckets in proportion to its share
of the rows, so every bucket is about half an average shuffle task whatever
the data size.  :func:`salted_join` spreads each hot key of the large side
over its buckets and copies the (few) matching rows of the other side to
each of them.  Cold keys keep one bucket, so they are neither copied nor
moved more than by a plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the salt buckets of one hot key.
MIN_BUCKETS = 2
MAX_BUCKETS = 4096


def hot_keys(df: DataFrame, key: str, max_keys: int = 1000, tasks: int | None = None) -> dict:
    """Keys holding at least ``1 / max_keys`` of the non-null keyed rows,
    mapped to their number of salt buckets.

    At most ``max_keys`` keys can pass that bar, so what reaches the driver
    is bounded whatever the size of ``df``.  A key with share ``s`` of the
    rows gets about ``2 * s * tasks`` buckets, ``tasks`` being the shuffle
    width (``spark.sql.shuffle.partitions`` by default).  One aggregation job.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_all"))
    hot = (counts.crossJoin(F.broadcast(total))
           .where(F.col("_n") * max_keys >= F.col("_all"))
           .select(key, "_n", "_all").limit(max_keys).collect())
    if tasks is None:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {r[0]: max(MIN_BUCKETS, min(MAX_BUCKETS, math.ceil(2 * tasks * r[1] / r[2]))) for r in hot}


def _buckets_of(key: str, key_type, hot: dict) -> Column:
    pairs = [x for k, n in sorted(hot.items()) for x in (F.lit(k).cast(key_type), F.lit(n))]
    return F.try_element_at(F.create_map(*pairs), F.col(key))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot, how: str = "inner",
                salt_buckets: int = 32) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``key``, splitting the hot keys.

    ``hot`` maps hot keys to their salt buckets (see :func:`hot_keys`); a
    plain list gives each ``salt_buckets``.  A hot row of ``big`` takes a
    salt from a hash of all its columns, so the salt is the same when a lost
    task is recomputed; the matching rows of ``small`` are copied once per
    bucket.  ``how`` is ``inner`` or ``left`` (``big`` on the left).  With no
    hot keys this is a plain join.
    """
    if not hot:
        return big.join(small, key, how)
    if not isinstance(hot, dict):
        hot = {k: salt_buckets for k in hot}
    n = _buckets_of(key, big.schema[key].dataType, hot)
    zero = F.lit(0).cast("bigint")
    hashed = F.xxhash64(*[F.col(c) for c in big.columns])
    # coalesce makes the salt visibly non-null, so the optimizer infers no
    # extra filter that would evaluate the hashed columns twice.
    salt = F.coalesce(F.pmod(hashed, n.cast("bigint")), zero)
    big_s = big.withColumn("_salt", F.when(n.isNotNull(), salt).otherwise(zero))
    salts = F.when(n.isNotNull(), F.sequence(zero, (n - 1).cast("bigint"))).otherwise(F.array(zero))
    small_s = small.withColumn("_salt", F.explode(salts))
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")
