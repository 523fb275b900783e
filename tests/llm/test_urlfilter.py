"""URL rules against plain Python, and the model on hosts that it has not seen; all urls are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from medlake.llm import urlfilter

URLS = [None, "", "no host", "http://", "http://Example.COM", "http://example.com/", "https://example.com/en/1?a=b://c", "x://www.example.com/en/2",
        "x://m.www.example.com/en/", "http://notexample.com/en/", "http://a.net/es/3#://b", "http://net/fr/", "http://a.net/es", "http://com?/en/",
        "http://\n.example.com/en/", "http://É.org/ÀB?x=1&&y", "http://example.com./en/", "a/b://C.com/x", "http://a.org/" + "x" * 100_000, "http://a.org/1"]


def by_rule(url, rules):
    host, path = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url or "").groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def hosts(rng, n):
    for k in range(n):
        plain = "".join(rng.choices("ethnori", k=6))
        bad = rng.choice(["casino-win", "best-pills-4u", "free-bets", "spam-farm"]) if k % 12 == 0 else None
        yield k, f"http://{bad or plain}.example.{rng.choice(['org', 'net'])}/{rng.choice(['en', 'de'])}/{k}", int(bool(bad))


def test_rules_decide_first(spark):
    pages = spark.createDataFrame([*enumerate(URLS * 2)], "page_id long, url string").selectExpr("*", "'mine' AS host", "2 AS score", "1 AS features")
    model = urlfilter.UrlModel(spark.createDataFrame([(u, k % 2) for k, (_, u, _) in enumerate(hosts(random.Random(1), 40))], "url string, bad int"))
    rows = urlfilter.judge_urls(pages, model).collect()
    assert sorted(r.page_id for r in rows) == [*range(len(URLS) * 2)]
    for r in rows:
        host, path, rule = by_rule(r.url, urlfilter.RULES)
        assert (r.host, r.path, r.rule, r.features) == (host, path, rule, 1)
        assert r.verdict == (urlfilter.RULES[rule] if rule else "block" if r.score > 0.5 else "allow")


def test_model_knows_bad_hosts_it_has_not_seen(spark):
    rows = spark.createDataFrame([*hosts(random.Random(2), 1500)], "page_id long, url string, bad int")
    unseen = F.col("url").contains("casino") | (F.col("page_id") % 5 == 1)
    judged = urlfilter.UrlModel(rows.where(~unseen)).score(rows.where(unseen))
    right = judged.select(F.avg(((F.col("score") > 0.5).cast("int") == F.col("bad")).cast("int"))).first()[0]
    assert right >= 0.95


def test_nothing_to_learn_or_judge(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, "http://a.com/x")], "page_id long, url string")
    none = spark.createDataFrame([], "url string, bad int")
    for labelled in (none, spark.createDataFrame([("http://a.org", 1), (None, 0), ("http://b.org", None)], none.schema)):
        out = urlfilter.judge_urls(pages, urlfilter.UrlModel(labelled))
        assert [r.verdict for r in out.orderBy("page_id").collect()] == ["allow", "allow"]
        assert urlfilter.judge_urls(pages.limit(0), urlfilter.UrlModel(labelled)).count() == 0


def test_seed_labels(spark):
    urls = ["http://www.spam-farm.org/", "http://good.org/spam", "http://ads.org", "http://loads.org", None, "nothing"]
    out = urlfilter.seed_labels(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {(r.url, r.bad) for r in out} == {(urls[0], 1), (urls[1], 0), (urls[2], 1), (urls[3], 0)}
