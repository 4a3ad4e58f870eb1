"""Judge page URLs by hand-written rules and, where none fits, by the reputation of their host.

Reputation is learned from labelled pages by empirical Bayes. The share of bad pages under a host
is drawn toward that of its registered domain, the domain's toward its suffix and the suffix's
toward all pages. At each level the pull is a beta prior whose strength is estimated from how much
the shares differ between groups of one parent (method of moments for beta-binomial counts), so a host with two
labelled pages is judged mostly by its surroundings and one with thousands by itself. A host is
blocked when even the lower bound of its posterior share of bad pages passes that of all pages, so
what counts as bad follows the crawl at hand. Where hosts differ no more than by chance, none is blocked.

A URL that is null or has no ``://`` has an empty host and path. It belongs to no host group and is
allowed. Hosts without labelled pages take their domain's, suffix's or the overall posterior.
Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Second-level labels under which country registries sell names, as in co.uk.
REGISTRY_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]
BLOCK_ABOVE = 1.0  # times the share of bad pages among all labelled ones
BOUND_DEVIATIONS = 1.645  # one-sided 95 %


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str


HOUSE_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        told = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, told).otherwise(found)
    return found


def host_suffix(host: Column) -> Column:
    """``com`` or ``co.uk``."""
    labels = F.split(host, r"\.")
    last, second = F.element_at(labels, -1), F.try_element_at(labels, F.lit(-2))
    country = (F.length(last) == 2) & second.isin(REGISTRY_LABELS) & (F.size(labels) > 2)
    return F.when(country, F.concat_ws(".", second, last)).otherwise(last)


def registered_domain(host: Column) -> Column:
    """The suffix and one label more."""
    two = host_suffix(host).contains(".")
    return F.when(two, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _strength(groups: DataFrame, parent: Column) -> float:
    """The prior's strength in pages, from how much (bad, n) groups differ from others of their parent."""
    families = groups.groupBy(parent.alias("parent")).agg(
        F.sum("bad").alias("bad"),
        F.sum("n").alias("n"),
        F.count("*").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
    )
    share = F.col("bad") / F.col("n")
    by_chance, freedom = share * (1 - share), F.col("k") - 1
    total = families.agg(
        F.sum(F.col("squares") - F.col("bad") * share - by_chance * freedom).alias("excess"),
        F.sum(by_chance * (F.col("n") - F.col("nn") / F.col("n") - freedom)).alias("room"),
    ).first()
    if not total.room or total.room <= 0:
        return 100.0
    correlation = max(total.excess / total.room, 1e-6)
    return min(max(1 / correlation - 1, 1.0), 1000.0)


def host_reputation(labelled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Posterior per host, per domain and per suffix from rows (host, is_bad), and the overall share.

    The posterior is a beta distribution, given by its two parameters ``a`` and ``b``.
    """
    hosts = labelled.where("host <> ''").groupBy("host").agg(F.sum(F.col("is_bad").cast("long")).alias("bad"), F.count("*").alias("n"))
    hosts = materialize(hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}))
    total = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    suffixes = domains.groupBy("suffix").agg(*total)

    def shrunk(groups: DataFrame, prior: Column, strength: float) -> DataFrame:
        return groups.withColumns(
            {"a": F.col("bad") + prior * strength, "b": F.col("n") - F.col("bad") + (1 - prior) * strength}
        )

    def share(name: str) -> Column:
        return (F.col("a") / (F.col("a") + F.col("b"))).alias(name)

    seen = suffixes.agg(*total).first()
    overall = seen.bad / seen.n if seen.n else 0.0
    suffixes = shrunk(suffixes, F.lit(overall), _strength(suffixes, F.lit("all")))
    domains = domains.join(suffixes.select("suffix", share("prior")), "suffix")
    domains = shrunk(domains, F.col("prior"), _strength(domains, F.col("suffix")))
    hosts = hosts.join(domains.select("domain", share("prior")), "domain")
    hosts = shrunk(hosts, F.col("prior"), _strength(hosts, F.col("domain")))
    return hosts.select("host", "a", "b"), domains.select("domain", "a", "b"), suffixes.select("suffix", "a", "b"), overall


def lower_bound(a: Column, b: Column, deviations: float = BOUND_DEVIATIONS) -> Column:
    """The share that a beta distribution exceeds with high probability."""
    mean = a / (a + b)
    return mean - deviations * F.sqrt(mean * (1 - mean) / (a + b + 1))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = BLOCK_ABOVE) -> DataFrame:
    """Judge (page_id, url) rows; outcomes holds (page_id, is_bad) of the labelled ones."""
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = placed.join(outcomes.where("is_bad IS NOT NULL").select("page_id", "is_bad"), "page_id")
    hosts, domains, suffixes, overall = host_reputation(labelled)
    # Every distinct host is judged once. Hosts without labelled pages take the next level's share.
    known = placed.where("host <> ''").select("host").distinct()
    known = known.withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))})
    for groups, key in ((hosts, "host"), (domains, "domain"), (suffixes, "suffix")):
        known = known.join(groups.select(key, lower_bound(F.col("a"), F.col("b")).alias(f"{key}_bound")), key, "left")
    bound = F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(0.0))
    judged = placed.join(known.select("host", bound.alias("bound")), "host", "left")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bound") > limit * overall, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], learned).alias("verdict"),
        F.coalesce("bound", F.lit(0.0)).alias("bad_share_bound"),
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL. A page shows the document that its path numbers, whose label counts."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    shown = F.regexp_extract(url_path(F.col("url")), r"^/[a-z]+/(\d{1,18})(?!\d)", 1)
    shown = F.when(shown != "", shown.cast("long"))
    outcomes = pages.select("page_id", shown.alias("doc_id")).join(
        labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")), "doc_id"
    )
    return judge_urls(pages, outcomes, HOUSE_RULES)
