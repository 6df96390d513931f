"""URL filters: explicit rules first, then the reputation of the host.

Labelled page outcomes give each host a rate of bad pages. The rate of all pages
is the prior of each suffix, a suffix's posterior the prior of its registered
domains, and a domain's posterior the prior of its hosts (beta-binomial at each
step), so little-known hosts are judged by their surroundings. A host is blocked
where even the lower bound of its posterior is high. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from silvertide.llm.rates import beta_prior, shrunk
from silvertide.llm.state import checkpointed

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "gov.uk",
                 "org.au", "org.uk")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    long = "|".join(s.replace(".", r"\.") for s in LONG_SUFFIXES)
    return F.regexp_extract(host, rf"(?s)(?:\A|\.)({long}|[^.]*)\z", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: one label more than the suffix."""
    long = "|".join(s.replace(".", r"\.") for s in LONG_SUFFIXES)
    return F.regexp_extract(host, rf"(?s)(?:[^.]+\.)?(?:{long}|[^.]*)\z", 0)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (host and path prefix) that fits the host or a parent domain
    of it; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """For each row of ``hosts`` (column host): the lower bound of its rate of bad
    pages. ``outcomes`` are labelled pages (url, and bad as a boolean)."""
    counts = checkpointed(outcomes.filter("bad IS NOT NULL").groupBy(host_of(F.col("url")).alias("host")).agg(
        F.count("*").alias("rows"), F.count_if("bad").alias("bad")))
    levels = {"suffix": suffix_of, "domain": domain_of, "host": lambda host: host}
    known = hosts.select("host").distinct().select(
        "host", *(of(F.col("host")).alias(name) for name, of in levels.items() if name != "host"))
    rate: Column | float = beta_prior(counts)[0]
    for name, of in levels.items():
        level = counts.groupBy(of(F.col("host")).alias(name)).agg(
            F.sum("rows").alias(f"{name}_rows"), F.sum("bad").alias(f"{name}_bad"))
        _, strength = beta_prior(level, f"{name}_bad", f"{name}_rows")
        known = known.join(level, name, "left").withColumn(
            f"{name}_rate", shrunk(F.col(f"{name}_bad"), F.col(f"{name}_rows"), rate, strength))
        rate = F.col(f"{name}_rate")
    weight = F.coalesce("host_rows", F.lit(0)) + strength + 1
    return known.select("host", "host_rate", (rate - z * F.sqrt(rate * (1 - rate) / weight)).alias("bad_rate_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str] = RULES, max_bad_rate: float = 0.5) -> DataFrame:
    """page_id, host, path, the ``rule`` that fits (else null), bad_rate_bound, and
    the verdict, allow or block: the rule's, else block where the host's bound is
    above ``max_bad_rate``.

    Null urls and ones without ``://`` have an empty host and path and are judged
    like one host. Repeated pages come back as often as they occur.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.join(host_reputation(parts, outcomes), "host").withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_rate_bound")
