"""URL filtering by rules, and by boosted trees where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from .boosted import bounded_sample, fit_trees
from .frames import landed

#: (host, path, verdict); a rule also covers subdomains and all paths that start with its path.
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = [
    "length", "host_length", "labels", "depth", "digit_share", "hyphens", "parameters", "entropy", "suffix_rate"
]


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))


def _longest_rule(rules) -> Column:
    """Text and verdict of the longest rule that fits; null if none does."""
    fitting = []
    for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        fitting.append(F.when(fits, F.struct(F.lit(host + path).alias("text"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<text:string,verdict:string>"))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _lexical(pages: DataFrame, url: str) -> DataFrame:
    """Features of the URL text; null URLs count as empty."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def surprise(character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / size
        return -share * F.log2(share)

    characters = F.array_distinct(F.split(text, ""))
    entropy = F.aggregate(
        F.filter(characters, lambda c: c != ""), F.lit(0.0), lambda total, c: total + surprise(c)
    )
    return pages.withColumns(
        {
            "length": F.length(text).cast("double"),
            "host_length": F.length("host").cast("double"),
            "labels": _count(F.col("host"), ".").cast("double"),
            "depth": _count(F.col("path"), "/").cast("double"),
            "digit_share": _count(text, "0123456789") / size,
            "hyphens": _count(text, "-").cast("double"),
            "parameters": _count(text, "=").cast("double"),
            "entropy": entropy,
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def filter_urls(
    pages: DataFrame,
    rules=DEFAULT_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    training_rows: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Allow or block every URL: id, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides. The URLs that rules decide are also the
    labelled examples from which boosted trees learn to judge the others by
    their text: length, depth, digits, entropy, parameters, and how often the
    labelled URLs of the same host suffix are blocked. ``score`` is the trees'
    estimate that a URL is to be blocked, and ``threshold`` turns it into a
    verdict. The trees learn from about ``training_rows`` labelled URLs at
    most, while the suffixes are counted over all of them.

    A null URL, or one without ``://``, has an empty host and path, fits no
    rule and is left to the trees. Without examples of both verdicts the trees
    answer like the examples there are, or allow. ``rules`` is a short list.
    """
    urls = pages.select(
        F.col(id_col),
        F.col(url_col).alias("_url"),
        F.translate(_part(url_col, 1), CAPITALS, CAPITALS.lower()).alias("host"),
        _part(url_col, 2).alias("path"),
    ).withColumn("_rule", _longest_rule(rules))
    known = _lexical(urls.where(F.col("_rule").isNotNull()), "_url").withColumn(
        "label", (F.col("_rule.verdict") == "block").cast("int")
    )
    examples = landed(bounded_sample(known, id_col, training_rows), "labelled-urls")
    # Smoothed by two rows of each verdict.
    suffixes = landed(
        known.groupBy("suffix").agg(((F.sum("label") + 2) / (F.count(F.lit(1)) + 4)).alias("suffix_rate")),
        "suffix-rates",
    )

    def with_rate(rows: DataFrame) -> DataFrame:
        return join_per_key(rows, suffixes, ["suffix"], "left").fillna(0.5, ["suffix_rate"])

    score = fit_trees(with_rate(examples), FEATURES)
    judged = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return score(with_rate(_lexical(urls, "_url"))).select(
        id_col, "host", "path", F.col("_rule.text").alias("rule"), F.coalesce("_rule.verdict", judged).alias("verdict"), "score"
    )
