"""Reading the warehouse's input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """The four patient feeds (or the named subset) keyed by table name."""
    names = names or ["patient", "medical_cost", "insurance", "treatment"]
    return {n: read_table(spark, data_dir, n) for n in names}


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's parallelism when its scan yields fewer
    partitions (a small table in one file and row group is read by one task).

    Used before expensive per-row work (text parsing, date cleaning).  A
    large table already scans in many partitions, so this adds no shuffle
    where the data is big.
    """
    try:
        want = df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # a session without a local context (Spark Connect)
        return df
    return df if have >= want else df.repartition(want)
