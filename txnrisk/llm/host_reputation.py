"""URL filtering by rules and, where none applies, by the reputation of the host.

Pages of known outcome say how good a host is, but most hosts have few of them. Each host's
share of good pages is therefore shrunk towards that of its registered domain, the domain's
towards its suffix, and the suffix's towards all pages, by beta-binomial priors whose weight
is estimated from how much the shares differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import ascii_lower, read_table, stored

# Pages are blocked when even this many standard deviations above the estimate lie below half.
DEVIATIONS = 1.645


# Labels below which many countries sell domains.
COUNTRY_SECOND_LEVELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "nom", "or", "org")


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty for null or text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    filled = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(filled, pattern, 1)), F.regexp_extract(filled, pattern, 2)


def first_fitting(rules: tuple[UrlRule, ...], value: str) -> Column:
    """The attribute ``value`` of the longest rule that fits columns host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.text), len(rule.host))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def public_suffix(host: Column) -> Column:
    """The part of ``host`` under which anyone can register a domain: its last label, or the last two where a country
    sells names below a general label, as in co.uk."""
    country = F.substring_index(host, ".", -1).rlike("^[a-z]{2}$")
    two = F.substring_index(host, ".", -2)
    general = F.substring_index(two, ".", 1).isin(*COUNTRY_SECOND_LEVELS)
    return F.when(country & general, two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix of ``host`` and the label before it, or all of a shorter host."""
    return F.when(public_suffix(host).contains("."), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def reputations(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """For each row of ``hosts`` (column host): mean and deviation of its share of good pages.

    ``outcomes`` has a host and a boolean good per judged page. A level without any outcome
    passes its parent's estimate on; without outcomes at all the share is half, wide open.
    """
    counted = stored(outcomes.groupBy("host").agg(F.count("*").alias("n"), F.count(F.when(F.col("good"), 1)).alias("k")))
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("k"), F.lit(0)).alias("k")).first()
    known = hosts.select("host").union(counted.select("host")).distinct().select(
        "host", F.lit((total["k"] + 1) / (total["n"] + 2)).alias("mean"), F.lit(2.0).alias("weight"))
    for key in (public_suffix(F.col("host")), registered_domain(F.col("host")), F.col("host")):
        # All hosts of a group have the same parent, and so the same estimate up to here.
        groups = stored(known.join(counted, "host").groupBy(key.alias("key")).agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.first("mean").alias("parent")))
        weight = F.lit(_prior_weight(groups))
        n, k = F.coalesce("n", F.lit(0)), F.coalesce("k", F.lit(0))
        known = stored(known.withColumn("key", key).join(groups, "key", "left").select(
            "host", ((F.col("mean") * weight + k) / (weight + n)).alias("mean"), (weight + n).alias("weight")))
    return known.select("host", "mean", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1)).alias("deviation"))


def _prior_weight(groups: DataFrame) -> float:
    """How many pages a parent's estimate is worth: few when the groups' shares of good pages (k of n) lie further from
    their ``parent`` than chance explains. Between 1 and 1000, by the method of moments."""
    p = F.col("parent")
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - p, 2)).alias("seen"), F.sum(p * (1 - p)).alias("chance"),
        F.sum((F.col("n") - 1) * p * (1 - p)).alias("more")).first()
    if not spread["more"] or spread["seen"] <= spread["chance"]:
        return 1000.0 if spread["more"] else 2.0
    return min(1000.0, max(1.0, spread["more"] / (spread["seen"] - spread["chance"]) - 1))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, outcomes: DataFrame | None = None,
               deviations: float = DEVIATIONS) -> DataFrame:
    """For each row of ``pages`` (page_id, url): host, path, rule, verdict and the host's
    estimated share of good pages.

    The longest fitting rule decides. Elsewhere a page is blocked when its host's share of good
    pages is below half by ``deviations`` standard deviations. ``outcomes`` (host, good) are
    pages of known outcome; by default those that a rule decides. Urls without a host, null ones
    included, share the reputation of the empty host. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = stored(split.select("*", first_fitting(rules, "text").alias("rule"), first_fitting(rules, "verdict").alias("ruled")))
    if outcomes is None:
        outcomes = ruled.where("ruled IS NOT NULL").select("host", (F.col("ruled") == "allow").alias("good"))
    known = stored(reputations(outcomes, ruled))
    by_host = F.when(F.col("mean") + deviations * F.col("deviation") < 0.5, "block").otherwise("allow")
    return ruled.join(known, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), F.col("mean").alias("good_share"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
