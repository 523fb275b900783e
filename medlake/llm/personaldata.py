"""Personal data in texts, also where it is disguised.

E-mail addresses, IP addresses, card numbers and phone numbers are searched for
in the text as it stands.  A transducer then undoes disguises: letters and
digits of other scripts that look like Latin ones, spelled-out digits, and "at"
and "dot" in place of their signs.  It keeps the source range of everything it
rewrites, so what is found in the rewritten text is reported at its place in the
source.  Positions count code points; ends are exclusive.

A null text is an empty text: no spans, and redaction leaves it null.  Very long
texts are searched whole, at a cost in proportion to their length.  Equal rows
get equal results; an empty table gives an empty one; other input columns are
kept.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek, full-width and mathematical characters that look like ASCII ones.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοαικνρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXIJSoaiknpuABEZHIKMNOPTYX"
) | {c: c - 0xFEE0 for c in range(0xFF01, 0xFF5F)} | {
    c: same for c in range(0x1D400, 0x1D800) if (same := normalize("NFKC", chr(c))).isascii()}
# Characters without width: soft hyphen, zero-width spaces and joiners, byte-order mark.
_HIDDEN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
# Whole ranges for the many: a class of single characters is searched far more slowly.
_LOOKALIKE = re.compile(f"[{''.join(chr(c) for c in LOOKALIKES if c < 0xFF00)}\uff01-\uff5e\U0001d400-\U0001d7ff]")

DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
          "eight": "8", "nine": "9", "plus": "+"}
_DIGIT = re.compile("plus[ -]?|" + "|".join(DIGITS))
_SPELLED = re.compile(rf"\b(?:plus[ -])?(?:{'|'.join(DIGITS)})(?:[ ,.-]{{1,2}}(?:{'|'.join(DIGITS)}|[0-9]+)){{3,}}\b")
_SIGN = re.compile(r"[\[({<] ?(at|@|dot|\.) ?[\])}>]|(?<= )(?:(at)(?= [a-z0-9-]+ dot [a-z])|(dot)(?= [a-z0-9]))")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_END.fullmatch(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_plain(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of what stands undisguised in ``text``, in order of start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        # Leading zeros go first: a part may have more digits than int() takes.
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """(start, end, replacement) of the disguised digits and signs in ``text``."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow in lower case; positions must not move
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    edits = []
    for m in _SIGN.finditer(lower):
        start, end = m.span()
        while start and text[start - 1] == " ":
            start -= 1
        while end < len(text) and text[end] == " ":
            end += 1
        edits.append((start, end, "@" if (m[1] or m[2]) in ("at", "@") else "."))
    for run in _SPELLED.finditer(lower):
        edits += [(m.start(), m.end(), DIGITS[m[0].rstrip(" -")]) for m in _DIGIT.finditer(lower, *run.span())]
    edits += [(*m.span(), "") for m in _HIDDEN.finditer(text)]
    return sorted(edits)


def find_disguised(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) in ``text`` of what shows once disguises are undone."""
    plain = text.translate(LOOKALIKES) if _LOOKALIKE.search(text) else text
    edits = _rewrites(plain)
    if plain is text and not edits:
        return []
    parts, begins, sources, at, length = [], [], [], 0, 0
    for start, end, new in [*edits, (len(plain), len(plain), "")]:
        if start < at:  # overlaps the rewrite before it
            continue
        for piece, a, b in ((plain[at:start], at, None), (new, start, end)):
            if piece:
                parts.append(piece)
                begins.append(length)
                sources.append((a, b))
                length += len(piece)
        at = end

    def source(position: int, last: bool) -> int:
        k = bisect_right(begins, position) - 1
        a, b = sources[k]
        return (b if last else a) if b is not None else a + position - begins[k] + last

    return [(source(a, False), kind, source(b - 1, True)) for a, kind, b in find_plain("".join(parts))]


def spans_of(text: str) -> list[dict]:
    """All spans of ``text``; a disguised one counts unless it lies within a plain one."""
    plain = find_plain(text)
    more = [s for s in find_disguised(text) if not any(a <= s[0] and s[2] <= b for a, _, b in plain)]
    order = {kind: k for k, kind in enumerate(KINDS)}
    return [{"kind": k, "start": a, "end": b, "disguised": d}
            for a, k, b, d in sorted([(*s, False) for s in plain] + [(*s, True) for s in more],
                                     key=lambda s: (s[0], order[s[1]], s[2]))]


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])


@F.arrow_udf(T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("disguised", T.BooleanType())])))
def personal_spans(texts: pa.Array) -> pa.Array:
    """The personal data in each text."""
    return pa.array([spans_of(t.as_py() or "") for t in texts], pa.list_(_SPAN))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in brackets, such as ``[email]``.

    A span that begins within another one goes with it.
    """
    # Pieces between spans are gathered with the position reached so far.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        piece = F.substring(F.col(text), (state.at + 1).cast("int"), (span.start - state.at).cast("int"))
        new = F.struct(F.concat(state.done, piece, F.lit("["), span.kind, F.lit("]")).alias("done"), span.end.alias("at"))
        later = F.struct(state.done.alias("done"), F.greatest(state.at, span.end).alias("at"))
        return F.when(span.start >= state.at, new).otherwise(later)

    clean = F.aggregate("_spans", start, step, lambda s: F.concat(
        s.done, F.substring(F.col(text), (s.at + 1).cast("int"), F.length(F.col(text)))))
    return (docs.withColumn("_spans", personal_spans(F.col(text)))
            .withColumn(text, F.when(F.size("_spans") > 0, clean).otherwise(F.col(text))).drop("_spans"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: plain spans by kind and digest, and all spans with the disguised ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", personal_spans("text").alias("found"))
    plain = F.filter("found", lambda s: ~s.disguised)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return docs.withColumn("plain", plain).select(
        "doc_id", *map(count, KINDS), F.sha2(written(F.col("plain")), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
