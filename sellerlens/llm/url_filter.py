"""Judge URLs by rules and, where no rule fits, by the reputation of their host.

The pages of every host that a rule names are the outcomes. A rule for one path
blocks its pages only; the host's other pages count as not blocked, so a rule for
part of a site doesn't condemn all of it. The share of blocked pages of a host is shrunk towards that of its registered domain, which is
shrunk towards that of its suffix, each as a beta-binomial with a strength fitted
to how much the shares differ at that level. A page is blocked only when the
lower bound of its host's share lies above one half.
"""

from __future__ import annotations

import functools
import operator
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored

# (verdict, host, path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
BLOCK_ABOVE = 0.5
# Standard deviations between the posterior mean and its bound: about 95 %, one-sided.
BOUND = 1.645


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for NULL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``, as a struct; else NULL."""
    found = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                    F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)]
    return F.coalesce(*found)


def under_rules(host: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Whether any rule names ``host`` or a parent of it, for whatever path."""
    return functools.reduce(operator.or_, [(host == name) | host.endswith(f".{name}") for name in sorted({r[1] for r in rules})], F.lit(False))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host`` and ``lower_bound`` of its share of blocked pages.

    ``outcomes`` has a row per host with ``judged`` and ``blocked`` pages; hosts
    with none get the share of their domain or suffix. A suffix without any
    judged page is taken to be even, which never suffices to block.
    """
    levels = {"all": F.lit(""), "suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2), "host": F.col("host")}
    table = outcomes.select("judged", "blocked", *[c.alias(k) for k, c in levels.items()])
    known, above = table.select("all").distinct().withColumn("mean", F.lit(0.5)), "all"
    for level in ("suffix", "domain", "host"):
        counts = table.groupBy(above, level).agg(F.sum("judged").alias("n"), F.sum("blocked").alias("x"))
        counts = stored(counts.join(known.select(above, F.col("mean").alias("prior")), above))
        spread = F.col("prior") * (1 - F.col("prior"))
        excess, room = counts.where("n > 0").agg(
            F.sum(F.pow(F.col("x") - F.col("n") * F.col("prior"), 2) / F.col("n") - spread), F.sum((F.col("n") - 1) * spread)).first()
        # The level above counts for at least two pages, so that a single one never settles a host.
        alike = min(max((excess or 0) / room, 0.001), 1 / 3) if room else 1 / 3
        strength = 1 / alike - 1
        a, b = F.col("prior") * strength + F.col("x"), (1 - F.col("prior")) * strength + F.col("n") - F.col("x")
        deviation = F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1)))
        known, above = counts.select(level, (a / (a + b)).alias("mean"), (a / (a + b) - BOUND * deviation).alias("lower_bound")), level
    return known.select("host", "lower_bound")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict`` of every page."""
    host, path = url_parts(F.col("url"))
    parts = stored(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules)))
    outcomes = parts.groupBy("host").agg(F.count_if(under_rules(F.col("host"), rules)).alias("judged"), F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    judged = parts.join(host_reputation(stored(outcomes)), "host", "left")
    own = F.when(F.col("lower_bound") > BLOCK_ABOVE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", own).alias("verdict"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
