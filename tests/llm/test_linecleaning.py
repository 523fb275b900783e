"""Line rules, text counts and verdicts."""

from __future__ import annotations

import re
from collections import Counter

from medlake.llm import linecleaning
from tests.llm.samples import documents

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    words = re.findall(WORD, text or "")
    threes = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def counts(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words


def test_counts_match_plain_python(spark, small):
    made_up = documents(spark, extra=True).unionByName(spark.createDataFrame(
        [(200, "a b c a b c\na b c\n\n a b c\na b c"), (201, "a a a a"), (202, "a b a b a b | <x> \x0b\x0c y")],
        "doc_id long, text string"), allowMissingColumns=True)
    rows = linecleaning.clean_lines(made_up).collect()
    rows += linecleaning.clean_lines(spark.read.parquet(f"{small}/documents.parquet")).collect()
    for r in rows:
        assert counts(r) == expected(r.text), r.text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_bad_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    body = "\n".join(" ".join(f"word{i}of{k}" for k in range(12)) + "." for i in range(8))
    menu, notice = "Home | News | Ward | Staff | About us", "This site uses cookies and more, see our privacy policy."
    rows = [(1, f"{menu}\n{body}\n\n{notice}"), (2, "\n".join([menu.replace("Home", str(i)) for i in range(40)])),
            (3, body), (4, f"{notice * 30}\n{body[:400]}"), (5, None), (6, "")]
    out = {r.doc_id: r for r in linecleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].kept and out[1].clean_text == f"{body}\n"
    assert out[3].kept and out[3].clean_text == body
    assert not any(out[i].kept for i in (2, 4, 5, 6))
    assert out[5].clean_text is None


def test_a_long_line_may_mention_a_notice(spark):
    article = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"{article} and JavaScript {article[::-1]}."), (2, f"{article}.\nPlease enable JavaScript to see this page.")]
    out = {r.doc_id: r for r in linecleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].kept and out[1].clean_text == rows[0][1]
    assert out[2].kept and out[2].clean_text == f"{article}."


def test_no_rows(spark):
    assert linecleaning.clean_lines(documents(spark).limit(0)).count() == 0
