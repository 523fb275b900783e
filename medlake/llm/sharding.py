"""Shards by jump consistent hashing.

A key's shard follows from the key and the shard count alone; there is no ring
table to keep.  When a shard is appended, a row either stays where it is or
moves to the new shard.

Nulls: a null key hashes like any other value.  Repeated rows and equal keys
share a shard and get slots of their own.  An empty table gives an empty
result.  All input columns are kept; the added columns replace columns of the
same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.storage import running_start, stored_in_order
from medlake.sources.tables import read_table

# A key jumps ln(shards) times on average; more than 64 jumps do not occur for
# any practical shard count, and a key that needed them would still only ever
# move to an appended shard.
_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``.

    Each jump draws a number in (0, 1] from the key and the present shard and
    goes to the next shard count at which the key would move.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.pmod(F.xxhash64(key, at.next), F.lit(1 << 31)) + 1) / F.lit(float(1 << 31))
        target = F.floor((at.next + 1) / draw)
        moved = F.struct(at.next.alias("shard"), F.least(target, F.lit(shards)).cast("long").alias("next"))
        return F.when(at.next < shards, moved).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(_JUMPS, shards)))
    return F.aggregate(steps, start, jump, lambda at: at.shard.cast("int"))


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, the shard with one more shard (``grown_shard``) and a gapless ``slot`` within the shard."""
    placed = df.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    return running_start(stored_in_order(placed.drop("slot"), "shards"), ["shard"], None, "slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text (null: empty)."""
    data = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return shard_rows(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
