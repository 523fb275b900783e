"""Texts made up for the tests: odd spacing, scripts, special strings, repeats and lengths."""

from __future__ import annotations

import random

TEXTS = [
    "", " ", "\n\n", "Hello, world! It's 2024 & we'll see.", "a  b\t\tc \n d   ", "  lead and trail  ",
    "x   y   z　", "aaaaaaaaaaaaaaa aaaa aaa", "café café ẞ İstanbul ΣΑΣ",
    "before <|endoftext|> after<|endoftext|><|startoftext|>x", "你好，世界 \U0001f600\U0001f468‍\U0001f469‍\U0001f467 ok",
    "\x1c\x1d a\x85b \x00 c", "1234567 3.14 ###!!! --- don't DON'T", "word " * 3000, "x" * 5000,
]


def documents(spark, extra: bool = False):
    """The texts as documents with a null text, a null key and a repeated row; ``extra`` adds clashing columns."""
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100, None), (None, "no key"), (3, TEXTS[3])]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    if extra:
        names = ("ids", "key", "length", "n_tokens", "shard", "slot", "component_id", "kept", "piece")
        df = df.selectExpr("*", *(f"'mine' AS {n}" for n in names))
    return df
