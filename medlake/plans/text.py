"""Text jobs over documents and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.text import (count_chars_in, letter_words, lines_of, sorted_letters,
                                    space_tokens, words)
from medlake.sources.tables import read_table, spread

# The letters the vowel profile counts.
VOWEL_LETTERS = "aeiouAEIOU"


def _tokens(spark, data_dir):
    docs = spread(read_table(spark, data_dir, "documents").select("text").where(F.col("text").isNotNull()))
    lines = docs.select(F.explode(lines_of(F.col("text"))).alias("line"))
    return lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of single-space tokens, empty tokens included."""
    return _tokens(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased non-empty token counts, rarest first."""
    return (_tokens(spark, data_dir).where(F.col("word") != "")
            .groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count"))
            .select("count", "word").orderBy("count", "word"))


def vowel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of plain vowels in every document."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", count_chars_in(F.col("text"), VOWEL_LETTERS).alias("vowel_count"))


def longest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's longest words in text order, and their length."""
    docs = spread(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.coalesce(words(F.col("text")), F.array().cast("array<string>")).alias("_w"))
    sized = docs.select("doc_id", "_w", F.array_max(F.transform("_w", F.length)).alias("max_length"))
    return sized.select("doc_id", "max_length",
                        F.filter("_w", lambda w: F.length(w) == F.col("max_length")).alias("longest"))


def _vocabulary(spark, data_dir):
    docs = spread(read_table(spark, data_dir, "documents").select("text").where(F.col("text").isNotNull()))
    return docs.select(F.explode(letter_words(F.col("text"))).alias("word"))


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more distinct corpus words that are anagrams."""
    vocab = _vocabulary(spark, data_dir).distinct()
    return (vocab.withColumn("letters", sorted_letters(F.col("word")))
            .groupBy("letters")
            .agg(F.count(F.lit(1)).alias("n_words"), F.array_sort(F.collect_list("word")).alias("words"))
            .where(F.col("n_words") >= 2))


def palindrome_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus words equal to their reverse, with their counts."""
    return (_vocabulary(spark, data_dir).where(F.col("word") == F.reverse("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's texts joined in turn order with single spaces."""
    conv = read_table(spark, data_dir, "conversations")
    turns = F.array_sort(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("turn", "role", "text"))))
    return (conv.groupBy("conv_id")
            .agg(turns.alias("_t"), F.count(F.lit(1)).alias("n_turns"))
            .select("conv_id", F.array_join(F.col("_t.text"), " ").alias("transcript"), "n_turns"))


VOWEL_PROFILE_SQL = """SELECT doc_id, CAST(length(text) - length(regexp_replace(text, '[aeiouAEIOU]', '', 'g')) AS BIGINT)
  AS vowel_count FROM documents"""
