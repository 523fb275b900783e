"""Text and array jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from medlake.plans import baskets, measures, text
from tests.helpers import write_tables


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _lines(docs):
    for doc in docs:
        if doc["text"] is not None:
            yield from doc["text"].split("\n")


def test_word_count_keeps_empty_tokens(spark, tmp_path):
    # One made-up line: 'a', two spaces, 'b', with a space at each end.
    data = write_tables(spark, tmp_path, documents=([(1, " a  b ", "en", "s", 6)],
                                                    "doc_id bigint, text string, lang string, source string, n_chars bigint"))
    got = {r.word: r["count"] for r in text.word_count(spark, data).collect()}
    assert got == {"a": 1, "b": 1, "": 3}


def test_word_jobs_match_python(spark, small):
    docs = _table(small, "documents")
    tokens = [t for line in _lines(docs) for t in line.split(" ")]
    assert {r.word: r["count"] for r in text.word_count(spark, small).collect()} == Counter(tokens)
    lowered = Counter(t.lower() for t in tokens if t)
    freq = text.word_frequency(spark, small).collect()
    assert {r.word: r["count"] for r in freq} == lowered
    assert [(r["count"], r.word.encode("utf-32-be")) for r in freq] == sorted(
        (r["count"], r.word.encode("utf-32-be")) for r in freq)


def test_document_jobs_match_python(spark, small):
    docs = {d["doc_id"]: d["text"] for d in _table(small, "documents")}
    vowels = {r.doc_id: r.vowel_count for r in text.vowel_profile(spark, small).collect()}
    assert vowels == {k: (None if t is None else sum(c in "aeiouAEIOU" for c in t)) for k, t in docs.items()}
    longest = {r.doc_id: (r.max_length, list(r.longest)) for r in text.longest_words(spark, small).collect()}
    for k, t in docs.items():
        words = regex.findall(r"[^\s]+", t or "", flags=regex.V1)
        top = max((len(w) for w in words), default=None)
        assert longest[k] == (top, [w for w in words if len(w) == top]), k


def test_vocabulary_jobs_match_python(spark, small):
    words = [w.lower() for d in _table(small, "documents") if d["text"]
             for w in regex.findall(r"\p{L}+", d["text"])]
    pal = {r.word: r.occurrences for r in text.palindrome_words(spark, small).collect()}
    assert pal == {w: n for w, n in Counter(words).items() if w == w[::-1]}
    groups = defaultdict(set)
    for w in set(words):
        groups["".join(sorted(w))].add(w)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.letters: list(r.words) for r in text.anagram_groups(spark, small).collect()}
    assert got == expected


def test_transcripts_match_python(spark, small):
    conv = defaultdict(list)
    for r in _table(small, "conversations"):
        conv[r["conv_id"]].append(r)
    got = {r.conv_id: (r.transcript, r.n_turns) for r in text.conversation_transcripts(spark, small).collect()}
    for cid, rows in conv.items():
        texts = sorted((r for r in rows if r["text"] is not None),
                       key=lambda r: (r["turn"] is not None, r["turn"] or 0, r["role"] is not None,
                                      r["role"] or "", r["text"]))
        assert got[cid] == (" ".join(r["text"] for r in texts), len(rows))


def _histories(rows, lo=None, hi=None):
    days = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["customer_id"] is None or r["order_date"] is None or r["product_id"] is None:
            continue
        if lo and not (lo <= r["order_date"] <= hi):
            continue
        days[r["customer_id"]][r["order_date"]].append(r["product_id"])
    return {c: [sorted(v) for _, v in sorted(b.items())] for c, b in days.items()}


def test_purchase_histories_match_python(spark, small):
    rows = _table(small, "purchases")
    hist = _histories(rows)
    flat = {c: [x for b in bs for x in b] for c, bs in hist.items()}
    assert {r.customer_id: list(r.item_history) for r in baskets.flatten_purchase_history(spark, small).collect()} == flat
    dedup = {c: list(dict.fromkeys(h)) for c, h in flat.items()}
    assert {r.customer_id: list(r.distinct_items)
            for r in baskets.distinct_purchase_history(spark, small).collect()} == dedup
    second = {c: [b[1] if len(b) > 1 else None for b in bs] for c, bs in hist.items()}
    assert {r.customer_id: list(r.second_items) for r in baskets.second_item_per_basket(spark, small).collect()} == second
    y1 = {c: [x for b in bs for x in b] for c, bs in
          _histories(rows, dt.date(2021, 1, 1), dt.date(2021, 12, 31)).items()}
    y2 = {c: [x for b in bs for x in b] for c, bs in
          _histories(rows, dt.date(2022, 1, 1), dt.date(2022, 12, 31)).items()}
    common = {c: [x for x in y1.get(c, []) if x in set(y2.get(c, []))] for c in set(y1) | set(y2)}
    assert {r.customer_id: list(r.common_items)
            for r in baskets.common_items_across_years(spark, small).collect()} == common


def test_monthly_counts_match_python(spark, small):
    counts = defaultdict(lambda: [0] * 24)
    for r in _table(small, "purchases"):
        if r["customer_id"] is None or r["product_id"] is None or r["order_date"] is None:
            continue
        m = (r["order_date"].year - 2021) * 12 + r["order_date"].month - 1
        if 0 <= m < 24:
            counts[r["customer_id"]][m] += 1
    expected = {c: [x for x in v if x] + [0] * v.count(0) for c, v in counts.items()}
    got = {r.customer_id: list(r.counts) for r in baskets.monthly_counts_zeros_last(spark, small).collect()}
    assert got == expected


def test_floor_quotient_and_zero_divisor(spark, tmp_path):
    from decimal import Decimal
    rows = [("A", "Acme", "N1", Decimal(a), Decimal(b), dt.date(2020, 1, 1))
            for a, b in [("-7.00", "2.00"), ("5.00", "0.00"), ("7.00", "-2.00"), ("7.50", "2.50")]]
    rows = [(chr(65 + i),) + r[1:] for i, r in enumerate(rows)]
    data = write_tables(spark, tmp_path, insurance=(rows, "patient_id string, insurance_company string, "
                        "policy_number string, coverage_amount decimal(12,2), insurance_cost decimal(12,2), "
                        "feed_date date"))
    got = {r.patient_id: (r.floor_quotient, r.quotient)
           for r in measures.derive_insurance_measures(spark, data).collect()}
    assert got == {"A": (-4, -3.5), "B": (None, None), "C": (-4, -3.5), "D": (3, 3.0)}
