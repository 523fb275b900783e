"""One line of each group of near-equal lines, across all documents.

1. Equal lines are one line from the start, named by a hash of the text; a second
   hash tells apart different lines that share a name.
2. Signature: of the character shingles that begin where a word or sign begins
   (or anywhere in very long words and in scripts without blanks), the least
   hashes.  Shingles are long enough for chance matches to be rare.
3. Banding: every two values of a signature are a band, so that a phrase which
   different lines share seldom brings them together.  Lines with very few values
   also have a band for each value.
4. Lines of a band are first compared with its most typical one.  This joins
   nearly all copies; those left apart are compared with a few lines of the
   band's largest component.  Then every two lines of a band that are still apart are
   compared once, however many lines it has and bands they share, the closest
   ones of each group first.
5. Bitmaps of the shingles rule out pairs that differ too much for certain; the
   others are confirmed by the exact Jaccard similarity of their character
   shingles, and links are followed by a distributed union-find.

Of each component the occurrence with the smallest document key and line number
stays.  Lines shorter than ``MIN_CHARS`` (without outer white space) have only
exact copies: they are too short to tell a changed copy from coincidence.  Blank
lines are left alone, and null and empty texts have no lines.  Very long texts and
lines are taken whole.  Rows that repeat a key with the same text are one document here.
An empty table gives an empty result; other columns are kept.

All of it is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.llm.components import components
from medlake.llm.storage import stored
from medlake.sources.tables import read_table

MIN_CHARS = 20  # of a line that is compared with others that are not equal to it
SIGNED = 16  # characters of a shingle in a signature
VALUES = 8  # least hashes of a signature
FEW = 4  # values up to which a single one makes a band
CHARS = 5  # of a shingle in the exact comparison
WORDS = 16  # 64-bit words of a shingle bitmap
TRIED = 8  # lines of a band's largest component that the others are compared with first
SPACE = " \t\n\x0b\f\r"
# A shingle and the letters and digits to the next one; other characters, as of scripts without blanks, stand alone.
LONG_SHINGLE = f"(?s)(?=(.{{{SIGNED // 2},{SIGNED}}}))(?:[0-9A-Za-z]{{1,{SIGNED}}}+ ?|.)"


def lines_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``line_no`` (from 0), ``line`` and its name ``id`` for every line that is not blank."""
    return (docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
            .withColumn("line", F.btrim("line", F.lit(SPACE))).where("line <> ''")
            .withColumn("id", F.xxhash64("line")))


def signature(line: Column) -> Column:
    """The ``VALUES`` least hashes of the line's long shingles."""
    shingles = F.regexp_extract_all(line, F.lit(LONG_SHINGLE), F.lit(1))
    return F.slice(F.sort_array(F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))), 1, VALUES)


def shared(rows: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose value in ``column`` another row has too, with the number ``n`` of such rows."""
    return rows.withColumn("n", F.count("*").over(Window.partitionBy(column))).where("n > 1")


def shared_bands(signed: DataFrame) -> DataFrame:
    """``id`` and ``band`` where different lines of ``signed`` (id, values) share a band, and how ``common`` the line's values are.

    Of bands with the same lines, one is kept."""
    # Most values belong to one line only and are left out before they are paired.
    values = shared(signed.select("id", F.size("values").alias("m"), F.explode("values").alias("value")), "value")
    kept = values.groupBy("id").agg(F.sort_array(F.collect_list("value")).alias("values"), F.first("m").alias("m"), F.sum("n").alias("common"))
    pairs = F.flatten(F.transform("values", lambda one, at: F.transform(
        F.slice("values", at + 2, VALUES), lambda other: F.xxhash64(one, other))))
    single = F.when(F.col("m") <= FEW, F.col("values")).otherwise(F.array().cast("array<bigint>"))
    bands = kept.select("id", "common", F.explode(F.concat(pairs, single)).alias("band"))
    bands = shared(bands.withColumn("members", F.bit_xor(F.xxhash64("id")).over(Window.partitionBy("band"))), "band")
    first = F.min("band").over(Window.partitionBy("members", "n"))
    return bands.withColumn("first", first).where("band = first").select("id", "common", "band")


def divided(bands: DataFrame, joined: DataFrame) -> DataFrame:
    """The ``bands`` whose lines are not all joined, with each line's ``component`` by ``joined`` and the band's ``largest`` one."""
    placed = bands.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("band").agg(F.max_by("component", "size").alias("largest"), F.count("*").alias("parts"))
    return placed.join(largest.where("parts > 1").select("band", "largest"), "band")


def chosen_pairs(bands: DataFrame) -> DataFrame:
    """Each line of a band (id, band, common) with the band's most typical one.

    Of many changed copies, the one with the most common values is close to all others."""
    chosen = bands.groupBy("band").agg(F.min(F.struct(-F.col("common"), F.col("id").alias("other"))).alias("c"))
    return (bands.join(chosen.select("band", "c.other"), "band").where("id <> other")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def likely_pairs(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that may be close by their bitmaps, ``known``."""
    return (pairs.join(known.alias("x"), F.col("a") == F.col("x.id")).join(known.alias("y"), F.col("b") == F.col("y.id"))
            .where(may_be_close(percent)).select("a", "b"))


def tried_pairs(apart: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Each line outside the largest component of its bands with the closest of ``TRIED`` lines of each, if it may be close.

    Rows are as many as the lines and bands.  A changed copy that is close to many of a large group is joined here,
    without a pair for each of them."""
    rows = apart.join(known, "id")
    line = F.struct(*known.columns)
    tried = rows.where("component = largest").groupBy("band").agg(*[
        F.min_by(line, F.xxhash64("id", "band", F.lit(k))).alias(f"y{k}") for k in range(TRIED)])
    closest = F.least(*[F.when(may_be_close(percent, f"y{k}"), F.struct(
        differing_bits(f"y{k}").alias("bits"), F.col(f"y{k}.id").alias("other"))) for k in range(TRIED)])
    found = rows.where("component <> largest").alias("x").join(tried, "band").select("x.id", closest.alias("closest"))
    return (found.where("closest is not null").groupBy("id").agg(F.min("closest").alias("closest"))
            .select(F.col("id").alias("a"), F.col("closest.other").alias("b")))


def remaining_pairs(apart: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Every two lines of a band that are not joined and may be close by their bitmaps, ``known``; ``apart`` is from :func:`divided`.

    With their components, ``one`` and ``two``, and how many ``bits`` differ."""
    lines = known.join(apart.groupBy("id").agg(F.collect_list("band").alias("bands")), "id")
    rows = apart.select("id", "band", "component", "largest").join(lines, "id")
    # Of two lines that are not joined, one at least is outside the band's largest component.
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    # Lines that share several bands are a pair in the first of them only.
    first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    return (rows.where("component <> largest").alias("x").join(rows.alias("y").hint("merge"), (F.col("x.band") == F.col("y.band"))
            & (F.col("x.component") != F.col("y.component")) & once & may_be_close(percent) & first)
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.component").alias("one"),
                    F.col("y.component").alias("two"), differing_bits().alias("bits")))


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """For each component, the closest of its ``pairs``."""
    ends = pairs.select(F.explode(F.array("one", "two")).alias("component"), F.struct("bits", "a", "b").alias("pair"))
    return ends.groupBy("component").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def still_apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The ``pairs`` whose lines are in different components of ``joined``."""
    for end in "ab":
        pairs = pairs.join(joined.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")), end, "left")
    return pairs.where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b")


def character_shingles(line: Column) -> Column:
    """The distinct shingles of ``CHARS`` characters, as 64-bit hashes."""
    # Four bytes a character, so that a shingle is found without reading what stands before it.
    def hashed(data: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.octet_length(data) - 4 * CHARS + 1, F.lit(4)),
                           lambda at: F.xxhash64(F.substring(data, at, F.lit(4 * CHARS))))

    # Held in an array, the bytes are made once for all shingles.
    return F.array_distinct(F.transform(F.array(F.encode(line, "utf-32")), hashed)[0])


def bitmaps(texts: DataFrame) -> DataFrame:
    """``id``, the number ``n`` of distinct character shingles and a bitmap of them, ``w0`` and so on: a bit is set by an odd number."""
    h = texts.select("id", F.explode(character_shingles(F.col("line"))).alias("h"))
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(h, 58) as int))")
    return h.groupBy("id").agg(F.count("*").alias("n"), *[
        F.bit_xor(F.when(F.pmod("h", F.lit(WORDS)) == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{k}") for k in range(WORDS)])


def differing_bits(y: str = "y") -> Column:
    """How many bits differ between the bitmaps of ``x`` and ``y``: each stands for a shingle that only one has."""
    return sum((F.bit_count(F.col(f"x.w{k}").bitwiseXOR(F.col(f"{y}.w{k}"))) for k in range(1, WORDS)),
               F.bit_count(F.col("x.w0").bitwiseXOR(F.col(f"{y}.w0"))))


def may_be_close(percent: int, y: str = "y") -> Column:
    """Whether the bitmaps of ``x`` and ``y`` allow the similarity."""
    return differing_bits(y) * (100 + percent) <= (100 - percent) * (F.col("x.n") + F.col(f"{y}.n"))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose character shingles are at least ``percent`` per cent alike; ``texts`` has each id's line."""
    rows = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("one")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("other")), "b"))
    # Held in an array, the shingles are made once for all three sizes.
    sets = F.struct(character_shingles(F.col("one")).alias("one"), character_shingles(F.col("other")).alias("other"))

    def close(s: Column) -> Column:
        shared = F.size(F.array_intersect(s.one, s.other))
        return shared * (100 + percent) >= percent * (F.size(s.one) + F.size(s.other))

    return rows.where(F.exists(F.array(sets), close)).select("a", "b")


def line_components(lines: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of the ``lines`` (id, line; with repeats) that are linked to others."""
    signed = lines.select("id", signature(F.col("line")).alias("values")).groupBy("id").agg(F.first("values").alias("values"))
    bands = stored(shared_bands(signed), "bands")
    # Of all texts, only those that share a band are kept.
    near = stored(lines.join(bands.select("id").distinct().hint("merge"), "id", "left_semi")
                  .groupBy("id").agg(F.first("line").alias("line")), "lines")
    known = stored(bitmaps(near), "bitmaps")

    def with_links(joined: DataFrame | None, pairs: DataFrame) -> DataFrame:
        links = confirmed(pairs, near, percent)
        return components(links if joined is None else links.unionAll(joined.select("node", "component")))

    joined = with_links(None, likely_pairs(chosen_pairs(bands), known, percent))
    # Most changed copies that the first comparison leaves apart are close to many others of their group.
    joined = with_links(joined, tried_pairs(stored(divided(bands, joined), "apart"), known, percent))
    apart = stored(divided(bands, joined), "apart")
    left = stored(remaining_pairs(apart, known, percent), "pairs")
    # The closest ones join most components, so that few of the other pairs need the exact comparison.
    joined = with_links(joined, nearest_pairs(left))
    joined = with_links(joined, still_apart(left, joined))
    return joined.select(F.col("node").alias("id"), "component")


def duplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Every line that is not blank: ``key``, ``line_no``, ``id``, ``component`` and whether it is ``kept``."""
    lines = lines_of(docs, key, text)
    found = line_components(lines.where(F.length("line") >= MIN_CHARS).select("id", "line"), percent)
    named = stored(lines.select("key", "line_no", "id", F.xxhash64(F.lit(1), "line").alias("check")), "named-lines")
    # The first place of each distinct line, then of each component: few rows have links, and only those are regrouped.
    places = named.groupBy("id").agg(F.min(F.struct("key", "line_no", "check")).alias("own"))
    linked = stored(found.join(places, "id"), "linked")
    first = linked.groupBy("component").agg(F.min("own").alias("first"))
    known = places.join(linked.join(first, "component").select("id", "component", "first"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), F.coalesce("first", "own").alias("first"), F.col("own.check").alias("named"))
    is_first = F.col("first.key").eqNullSafe(F.col("key")) & (F.col("first.line_no") == F.col("line_no"))
    return named.join(known, "id").select(
        F.col("key").alias(key), "line_no", "id", "component", (is_first | (F.col("check") != F.col("named"))).alias("kept"))


def drop_duplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` without the lines that are not kept, and without documents that have no other lines."""
    gone = duplicate_lines(docs, key, text, percent).where("not kept").groupBy(F.col(key).alias("_key")).agg(
        F.collect_set(F.struct("line_no", "id")).alias("_gone"))
    numbered = F.transform(F.split(text, "\n"), lambda line, n: F.struct(n.alias("n"), line.alias("line")))
    left = F.filter(numbered, lambda p: ~F.array_contains(
        "_gone", F.struct(p.n.alias("line_no"), F.xxhash64(F.btrim(p.line, F.lit(SPACE))).alias("id"))))
    rest = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(left.line, "\n"))
    return (docs.join(gone, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(text, rest)
            .where(F.col("_gone").isNull() | (F.btrim(text, F.lit(SPACE)) != "")).drop("_key", "_gone"))


def find_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents with its component of near-equal lines."""
    return duplicate_lines(read_table(spark, data_dir, "documents"))
