"""URL filter: explicit rules first, then gradient-boosted trees on lexical features.

A rule is a host with a path, like ``example.com/en/``, and allows or blocks that
host and its subdomains where the url's path starts with the rule's; the longest
rule that fits decides.  Every other url is judged by a model that sees only how
the url is written: lengths, depth, digit ratio, character entropy of the host,
hyphens, parameters, and how often labelled urls of the same suffix are bad.

The model is trained on labelled urls, of each label at most ``FIT_ROWS``, chosen
by a hash; all urls are judged.  Labels can come from anywhere; ``seed_labels``
takes them from well-known words of a blocklist.  With labels of one kind only,
nothing can be learnt, and urls without a rule are allowed.

A url that is null or has no ``://`` has an empty host and path, and the model
judges it by its letters like any other.  Very long urls count whole, repeated
rows get equal verdicts, an empty table gives an empty result, and other columns
are kept unless a result takes their name.  No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.storage import stored
from medlake.sources.tables import read_table

FIT_ROWS = 10_000  # labelled urls of each label that the model is trained on
TREES, DEPTH = 20, 3
SMOOTHING = 10  # labelled urls of the average kind that every suffix starts with

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# Words in host names that blocklists name for adult, advertising, gambling, medicine and spam pages.
BAD_WORDS = ["adult", "ads", "bets", "casino", "pills", "spam"]

FEATURES = ["length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy", "hyphens", "parameters", "suffix_rate"]


def host_of(url: Column) -> Column:
    """The host of a url with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a url up to its query or fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))


def features(urls: DataFrame, url: str) -> DataFrame:
    """``urls`` with all lexical features but ``suffix_rate``, and with ``suffix``."""
    whole, host = F.coalesce(F.col(url), F.lit("")), host_of(F.col(url))
    query = F.regexp_extract(whole, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "suffix": F.substring_index(host, ".", -1),
        "length": F.length(whole).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_depth": F.regexp_count(host, F.lit(r"\.")).cast("double"),
        "path_depth": F.regexp_count(path_of(F.col(url)), F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(whole, F.lit("[0-9]")) / F.greatest(F.length(whole), F.lit(1)),
        "entropy": F.when(host == "", 0.0).otherwise(entropy(host)),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double")})


def seed_labels(urls: DataFrame, url: str = "url", words: list[str] | None = None) -> DataFrame:
    """``url`` and ``bad`` (1 or 0): whether a part of the host between dots and hyphens is one of ``words``."""
    parts = F.split(host_of(F.col(url)), "[.-]")
    bad = F.arrays_overlap(parts, F.array(*map(F.lit, words or BAD_WORDS)))
    return urls.where(host_of(F.col(url)) != "").select(F.col(url).alias("url"), bad.cast("int").alias("bad"))


class UrlModel:
    """Boosted trees and the suffix rates they were trained with."""

    def __init__(self, labelled: DataFrame):
        """``labelled`` has ``url`` and ``bad`` (1 or 0); rows with nulls and repeats are ignored."""
        known = labelled.where("url is not null and bad is not null").distinct()
        order = F.xxhash64("url")
        some = [known.where(F.col("bad") == k).orderBy(order, "url").limit(FIT_ROWS) for k in (0, 1)]
        sample = stored(features(some[0].unionAll(some[1]), "url"), "labelled-urls")
        n, n_bad = sample.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0))).first()
        self.model = None
        if 0 < n_bad < n:
            self.average = n_bad / n
            # As many rows as the sample at most.
            self.rates = stored(sample.groupBy("suffix").agg(
                ((F.sum("bad") + SMOOTHING * self.average) / (F.count("*") + SMOOTHING)).alias("suffix_rate")), "suffix-rates")
            # Both labels weigh the same, as bad urls are rare.
            weight = F.when(F.col("bad") == 1, F.lit(0.5 / n_bad)).otherwise(F.lit(0.5 / (n - n_bad))) * n
            ready = self.assembled(sample).withColumn("weight", weight).coalesce(1)
            self.model = GBTClassifier(labelCol="bad", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=12).fit(ready)

    def assembled(self, rows: DataFrame) -> DataFrame:
        rated = rows.join(F.broadcast(self.rates), "suffix", "left").fillna(self.average, "suffix_rate")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)

    def score(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """``urls`` with ``score``, the probability that the url is bad (0 if nothing was learnt)."""
        urls = urls.drop("score")
        if not self.model:
            return urls.withColumn("score", F.lit(0.0))
        # The features get a row of their own, so that no column of the input can clash with them.
        rows = features(urls.select(F.struct(*urls.columns).alias("row"), F.col(url).alias("url")), "url")
        scored = self.model.transform(self.assembled(rows))
        return scored.select("row.*", vector_to_array("probability")[1].alias("score"))


def judge_urls(urls: DataFrame, model: UrlModel, rules: dict[str, str] | None = None, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the deciding ``rule`` or null, the model's ``score`` and the ``verdict``."""
    rules = RULES if rules is None else rules
    judged = (model.score(urls, url).withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
              .withColumn("rule", rule_for(F.col("host"), F.col("path"), [*rules])))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") > 0.5, "block").otherwise("allow")))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url, by a model trained on hosts with well-known bad words."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, UrlModel(seed_labels(pages))).select("page_id", "host", "path", "rule", "verdict", "score")
