"""Line-first cleaning: drop bad lines, then documents that lost too much.

Every line with a word is judged by three rules:

* punctuation: a sentence line ends with closing punctuation, and symbols or
  exclamation marks do not crowd its words;
* navigation: bars, arrows or bullets between its words mark menus and link lists;
* boilerplate: notices about cookies, scripts, licences, rights and log-ins fill
  the line; a long line that only mentions one stays.

Lines that fail are removed, blank lines stay, and a document is rejected when
the lines left hold less than ``min_share`` of its characters.  Before that,
documents with few words or mostly repeated phrases are rejected.

A null text counts as empty and is rejected; its cleaned text is null.  Equal
rows get equal results; an empty table gives an empty one; the added columns
replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
NOTICES = ("cookie", "javascript", "privacy policy", "terms of use", "terms of service", "all rights reserved",
           "licensed under", "released under the", "log in to", "sign up", "subscribe to", "click here", "read more",
           "lorem ipsum", "powered by")
NOTICE_CHARS = 100  # a line is boilerplate if it has more than one notice for so many characters


def words(text: Column) -> Column:
    """The runs of characters between white space."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+"))


def bad_line(line: Column) -> Column:
    """Whether a line with a word fails one of the rules."""
    inner = F.btrim(line, F.lit(SPACE))
    gaps = F.regexp_count(inner, F.lit(r"[ \t]+"))
    marks = F.regexp_count(inner, F.lit(r"[#*$%&<>{}=_~^|]|!"))
    unfinished = ~inner.rlike(r"""[.!?…。！？:;)"'”’»\]]$""")
    crowded = marks * 4 > gaps + 1
    menu = F.regexp_count(inner, F.lit(r"[ \t][|»›>•·→/][ \t]")) * 5 > gaps + 1
    # By characters, as some scripts have no gaps between words.
    notice = F.regexp_count(F.lower(inner), F.lit("|".join(NOTICES))) * NOTICE_CHARS > F.length(inner)
    return unfinished & (gaps < 4) | crowded | menu | notice


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of the whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    # A window's hash keeps its upper bits; the lower ones hold its place, so that sorting brings equal windows together.
    windows = F.transform(F.slice("_hashes", 1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
                          lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)))
    place = F.expr("shiftleft(1L, length(bin(n_words))) - 1")
    keyed = F.sort_array(F.transform("_windows", lambda h, i: h.bitwiseAND(F.bitwise_not("_place")).bitwiseOR(i)))

    def same(a: Column, b: Column) -> Column:
        return (a.bitwiseXOR(b) < F.col("_place") + 1) & (a.bitwiseXOR(b) >= 0)

    def again(key: Column, i: Column) -> Column:
        return F.coalesce(same(key, F.get("_keyed", i + 1)), F.lit(False)) | F.coalesce(
            same(key, F.get("_keyed", i - 1)), F.lit(False))

    found = F.transform(F.filter("_keyed", again), lambda key: key.bitwiseAND(F.col("_place")))
    covered = F.array_distinct(F.concat("_found", F.transform("_found", lambda p: p + 1),
                                        F.transform("_found", lambda p: p + 2)))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return (docs.withColumns({"_words": words(whole), "_lines": lines})
            .withColumns({"n_words": F.size("_words").cast("long"), "_hashes": hashes})
            .withColumns({"_windows": windows, "_place": place})
            .withColumn("_keyed", keyed).withColumn("_found", found)
            .withColumns({
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(whole, f"[^{SYMBOLS[1:-1]}]+", "")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.size(covered).cast("long")})
            .drop("_words", "_lines", "_hashes", "_windows", "_place", "_keyed", "_found"))


def clean_lines(docs: DataFrame, text: str = "text", min_share: float = 0.5, min_words: int = 50,
                max_repeated_percent: int = 50) -> DataFrame:
    """Add the counts, ``base_failed``, the cleaned text (``clean_text``) and the verdict ``kept``."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line: (F.btrim(line, F.lit(SPACE)) == "") | ~bad_line(line)),
                        "\n")
    enough = F.length("clean_text") >= min_share * F.length(text)
    return (text_counts(docs, text).withColumns({"base_failed": failed, "clean_text": left})
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(enough, F.lit(False))))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    return clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
