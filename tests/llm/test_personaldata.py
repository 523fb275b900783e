"""Plain and disguised personal data; all of it is made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medlake.llm import personaldata
from tests.llm.samples import documents


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        x = int(c) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(a, personaldata.KINDS[k], b) for a, k, b in sorted(found)]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(["1", "2", "12", ".", "@", "a", "b.c", "+", "-", " ", "x@y.z", "1.2.3.4", "_", "(",
                                 "4111 1111 1111 1111", "+44 20 7946 0123", "é"]), max_size=12).map("".join))
def test_plain_search_equals_the_patterns(text):
    assert personaldata.find_plain(text) == plain(text)


@pytest.mark.parametrize("text, kind, found", [
    ("write to ann [at] example (dot) org today", "email", "ann [at] example (dot) org"),
    ("İ: ann at mail dot example dot org", "email", "ann at mail dot example dot org"),
    ("аnn@exаmple.org", "email", "аnn@exаmple.org"),
    ("call plus four four two zero seven nine four six zero one two", "phone",
     "plus four four two zero seven nine four six zero one two"),
    ("host 10 [dot] 0 (dot) 0 [.] 7", "ip", "10 [dot] 0 (dot) 0 [.] 7"),
    ("４１１１ １１１１ １１１１ １１１１", "card", "４１１１ １１１１ １１１１ １１１１"),
    ("to a\u200bnn@exa\u00admple.org.", "email", "a\u200bnn@exa\u00admple.org"),
])
def test_disguises_map_back_to_the_source(text, kind, found):
    spans = personaldata.spans_of(text)
    assert [(s["kind"], text[s["start"]:s["end"]], s["disguised"]) for s in spans] == [(kind, found, True)]


def test_a_disguise_that_reaches_further_is_found_too():
    text = "to \U0001d41ann@example.org"
    assert [(s["start"], s["end"], s["disguised"]) for s in personaldata.spans_of(text)] == [(3, 18, True), (4, 18, False)]


def test_parts_of_an_address_may_have_many_zeros():
    text = "0" * 5000 + "1.1.1.1"
    assert personaldata.find_plain(text) == [(0, "ip", len(text))]
    assert personaldata.find_plain("0" * 5000 + "256.1.1.1") == []


@pytest.mark.parametrize("gap", ["", " "])
@pytest.mark.parametrize("brackets", ["[]", "()", "{}", "<>"])
def test_each_disguised_sign_is_found_alone(brackets, gap):
    for sign in ("at", "@", "dot", "."):
        hidden = gap.join([brackets[0], sign, brackets[1]])
        text, kind = (f"ann {hidden} example.org", "email") if sign in ("at", "@") else (hidden.join(["10", "0", "0", "7"]), "ip")
        assert personaldata.spans_of(text) == [{"kind": kind, "start": 0, "end": len(text), "disguised": True}]


def test_ordinary_words_are_left_alone():
    for text in ("We met at noon. One of two dot plots (at right) shows it.", "at example dot", "one two three", ""):
        assert personaldata.spans_of(text) == []


def test_redaction(spark):
    rows = [(1, "é a@b.org, +44 20 7946 0123 end"), (2, None), (3, "nothing"), (4, "ann [at] b (dot) org")]
    out = {r.doc_id: r.text for r in personaldata.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: "é [email], [phone] end", 2: None, 3: "nothing", 4: "[email]"}
    docs = documents(spark, extra=True)
    assert personaldata.redact(docs).count() == docs.count()
    assert personaldata.redact(docs.limit(0)).count() == 0


def test_job_counts_and_digests(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in personaldata.find_personal_data(spark, small).collect():
        found = plain(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for _, k, _ in found) for x in personaldata.KINDS]
        written = ",".join(f"{k}:{a}:{b}" for a, k, b in found)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "a." * 100_000 + "@", " " * 300_000, "+1 " * 50_000):
        personaldata.spans_of(run)
