"""From raw documents to packed token sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read again before the next begins, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import linecleaning, linededup, neardup, packing, personaldata
from medlake.llm.storage import stored
from medlake.llm.wordtable import tokenizer_path
from medlake.sources.tables import read_table


def _sized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are short, repetitive or lose too much."""
    judged = linecleaning.clean_lines(docs).select(*docs.columns, F.col("clean_text").alias("_clean"), F.col("kept").alias("_kept"))
    # Stored first: a filter on the verdict would be pushed down and repeat the whole computation many times over.
    judged = stored(judged.drop("text").withColumnRenamed("_clean", "text"), "judged")
    return _sized(judged.where("_kept"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near-equal lines."""
    return _sized(linededup.drop_duplicate_lines(docs), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    kept = neardup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").distinct()


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _sized(personaldata.redact(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), 2048, 0, with_ids=True)
    return packing.pack(pieces, 2048)


STAGES = [("quality rules", quality), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("personal data", private_data), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
