"""Filtering of URLs by listed rules and, where none fits, by boosted trees on how a URL is spelled.

The URLs that rules decide are the labelled examples: the trees learn from their
length, depth, digits, entropy, parameters and suffix, and judge all others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoupling.llm.scratch import written
from decoupling.workspace import bounded_broadcast

# Host and path that a rule covers, and its verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Labelled URLs that the trees are fitted on at most; which ones depends on the URLs' hashes alone.
TRAINING_URLS = 20_000

TREES = 10
DEPTH = 4

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame) -> DataFrame:
    """Add host (A-Z as a-z) and path; both are empty for a null url or one without ://."""
    part = lambda k: F.coalesce(F.regexp_extract("url", _PARTS, k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule whose host is the url's or above it, and whose path begins the url's; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of `url`, `host` and `path`."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    share = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda other: other == c)) / F.size(letters))
    return urls.withColumns(
        {
            "f_length": F.length(url).cast("double"),
            "f_host_length": F.length("host").cast("double"),
            "f_labels": F.regexp_count("host", F.lit("[.]")).cast("double"),
            "f_hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "f_depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "f_digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
            "f_entropy": F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
            "f_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        }
    )


_FEATURES = ["f_length", "f_host_length", "f_labels", "f_hyphens", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_suffix_pages"]


def _suffix_statistics(urls: DataFrame) -> DataFrame:
    """Per last host label how common it is, as the order of magnitude of its pages.

    Verdicts don't count here: the listed rules cover whole suffixes, so the share of blocked
    URLs, and any finer count, would name the rule instead of describing the URL.
    """
    return urls.groupBy("suffix").agg(F.floor(F.log10(F.count("*"))).cast("double").alias("f_suffix_pages"))


def _with_suffixes(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Attach the statistics; nearly all URLs share a few suffixes, so the statistics are sent to the URLs while they are few."""
    return urls.join(bounded_broadcast(suffixes), "suffix", "left").fillna({"f_suffix_pages": 0.0})


def judged_urls(pages: DataFrame, rules: dict[str, str] | None = None, training_urls: int = TRAINING_URLS) -> DataFrame:
    """A verdict for every url.

    `pages` needs page_id and url; other columns are ignored. One row per page:
    page_id, url, host, path, rule (null if none fits), p_block (null if a rule fits)
    and verdict, "allow" or "block". Where the rules don't show both verdicts, nothing
    can be learned and URLs without a rule are allowed. Repeated rows are judged alike.
    """
    rules = rules or RULES
    urls = with_parts(pages.select("page_id", "url")).withColumn("rule", fitting_rule(rules))
    verdicts = F.create_map(*(F.lit(part) for item in rules.items() for part in item))
    urls = urls.withColumns({"ruled": F.element_at(verdicts, F.col("rule")), "suffix": F.substring_index("host", ".", -1)})

    labelled = urls.where("rule is not null").select("url", "host", "path", "suffix", (F.col("ruled") == "block").cast("double").alias("label")).distinct()
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(training_urls)
    sample = with_features(sample).persist()
    if sample.select("label").distinct().count() < 2:
        sample.unpersist()
        p_block = F.lit(0.0)
        judged = urls
    else:
        # Only the trees' fit is bounded; every URL counts for its suffix.
        suffixes = written(_suffix_statistics(urls), "suffixes")
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7)
        model = trees.fit(assembler.transform(_with_suffixes(sample, suffixes)))
        sample.unpersist()
        judged = model.transform(assembler.transform(_with_suffixes(with_features(urls), suffixes)))
        p_block = vector_to_array("probability")[1]
    own = F.when(F.col("rule").isNull(), p_block)
    verdict = F.coalesce("ruled", F.when(own >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "url", "host", "path", "rule", own.alias("p_block"), verdict.alias("verdict"))
