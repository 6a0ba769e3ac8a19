"""Judge urls by rules and by the reputation of their host.

A host's share of good pages is estimated by empirical Bayes.  Every level
of the name - suffix, registered domain, host - has a beta prior centred on the
level above, whose weight is estimated from how much its members differ.  A
host with few labelled pages thus leans on its domain, and an unknown one on
its suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.session import saved

# Registries that sell names below a second-level suffix; jobs can be given a longer list.
TWO_PART_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp",
                     "co.kr", "co.in", "co.za", "com.br", "com.cn", "com.mx", "com.tr", "com.tw")

LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path: ``example.com/en/``."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.place.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column, two_part: Sequence[str] = TWO_PART_SUFFIXES) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*two_part), last_two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, two_part: Sequence[str] = TWO_PART_SUFFIXES) -> Column:
    """The name that was registered: one label more than the suffix."""
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*two_part), F.substring_index(host, ".", -3)).otherwise(last_two)


def _prior_weight(groups: DataFrame) -> float:
    """Pages that the prior of a level counts as, from the spread of its members.

    The correlation inside members comes from the variance between and within
    them (one-way analysis of variance); a beta prior of weight w has 1 / (w + 1).
    """
    n, good = F.col("pages"), F.col("good_pages")
    total = groups.agg(F.count(F.lit(1)).alias("k"), F.sum(n).alias("n"), F.sum(good).alias("good"),
                       F.sum(n * n).alias("nn"), F.sum(good * good / n).alias("gg")).first()
    if total["k"] < 2 or total["n"] <= total["k"]:
        return 10.0
    between = max(total["gg"] - total["good"] ** 2 / total["n"], 0.0) / (total["k"] - 1)
    within = (total["good"] - total["gg"]) / (total["n"] - total["k"])
    size = (total["n"] - total["nn"] / total["n"]) / (total["k"] - 1)
    spread = between + (size - 1) * within
    correlation = (between - within) / spread if spread > 0 else 0.0
    return 1 / min(max(correlation, 1e-3), 0.999) - 1


def reputations(pages: DataFrame, deviations: float = 1.645,
                two_part: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """One row per host: host, good_share (posterior mean) and good_at_most (upper bound).

    ``pages`` has host and good, which is 1.0 or 0.0 for a labelled page and null for
    others.  The bound lies ``deviations`` posterior standard deviations above the mean.
    ``two_part`` lists the suffixes of two labels below which names are registered.
    """
    hosts = pages.groupBy("host").agg(F.count("good").alias("pages"),
                                      F.coalesce(F.sum("good"), F.lit(0.0)).alias("good_pages")) \
        .withColumns({"suffix": suffix_of(F.col("host"), two_part), "domain": domain_of(F.col("host"), two_part)})
    hosts = saved(hosts, "host_counts")
    whole = hosts.agg(F.sum("pages").alias("n"), F.sum("good_pages").alias("good")).first()
    prior = F.lit((whole["good"] + 1) / (whole["n"] + 2) if whole["n"] else 1.0)
    for level in LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("pages").alias("pages"),
                                          F.sum("good_pages").alias("good_pages"))
        weight = _prior_weight(groups.where("pages > 0"))
        own = groups.select(level, F.col("pages").alias("__n"), F.col("good_pages").alias("__good"))
        hosts = hosts.join(own, level).withColumn(
            f"{level}_share", (F.col("__good") + weight * prior) / (F.col("__n") + weight)) \
            .withColumn("__weight", F.col("__n") + weight).drop("__n", "__good")
        prior = F.col(f"{level}_share")
    share = F.col("host_share")
    spread = F.sqrt(share * (1 - share) / (F.col("__weight") + 1))
    return hosts.select("host", share.alias("good_share"), (share + deviations * spread).alias("good_at_most"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], least_good: float = 0.5,
               two_part: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, good_share, good_at_most.

    ``pages`` has page_id, url and good (see :func:`reputations`); other columns are
    ignored.  The longest fitting rule decides.  Without one, a page is blocked if
    even the upper bound of its host's good share is below ``least_good``.  A null url
    or one without ``://`` has an empty host and path, judged like any other host.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"), "good")
    place, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        fits = rule.fits(F.col("host"), F.col("path"))
        place, verdict = F.when(fits, rule.place).otherwise(place), F.when(fits, rule.verdict).otherwise(verdict)
    # Read from a table, hosts meet pages in a join of their own, which Spark splits for a host with many pages.
    known = saved(reputations(placed, two_part=two_part), "host_reputations")
    by_host = F.when(F.col("good_at_most") < least_good, "block").otherwise("allow")
    return placed.join(known, "host").select(
        "page_id", "host", "path", place.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
        "good_share", "good_at_most")


def _text_key(text: Column) -> Column:
    """Hash of a text without its white space; null if nothing is left."""
    signs = F.regexp_replace(text, r"[\s\p{Z}\x1c-\x1f\x85]+", "")
    return F.when(signs != "", F.xxhash64(signs))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages with ``good``: how the labelled documents that they publish were rated.

    ``pages`` has page_id, url and text, the page's text below its heading.  A page publishes
    a document if both texts are equal but for white space.  ``good`` is 1.0 if most of
    those documents are of quality and not toxic, else 0.0, and null if none is labelled.  A toxic
    document needs no label of its quality.
    """
    rated = labels.where("toxic > 0 or (toxic is not null and quality is not null)").select(
        "doc_id", (F.coalesce(F.col("quality") > 0, F.lit(False)) & (F.col("toxic") == 0)).cast("double").alias("fine"))
    # Read from a table, ratings meet pages in a join that Spark splits for a text on many pages.
    ratings = saved(documents.select("doc_id", _text_key(F.col("text")).alias("text_key"))
                    .where("text_key is not null").join(rated, "doc_id")
                    .groupBy("text_key").agg((F.avg("fine") > 0.5).cast("double").alias("good")), "text_ratings")
    keyed = pages.select("page_id", "url", _text_key(F.col("text")).alias("text_key"))
    # Written once, as reputations and verdicts both read it.
    return saved(keyed.join(ratings, "text_key", "left").select("page_id", "url", "good"), "page_outcomes")
