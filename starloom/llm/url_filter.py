"""URL verdicts from listed rules and, where none fits, from a tree of path templates.

Each host's paths form a tree of segments. Segments that vary (they hold digits, or their
parent has very many different ones) become a wildcard. A template whose share of blocked
URLs does not differ clearly from that of its parent is merged into it. The share, smoothed
towards the parent's, decides: templates that are mostly blocked reject their other URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.sources.shared import run_folder
from starloom.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A verdict (allow or block) for a host with its subdomains and the paths that start so."""

    verdict: str
    host: str
    path: str = ""


#: Hosts and paths judged by hand.
LISTED_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

#: Different segments under one parent before all become a wildcard.
MAX_BRANCHES = 20
#: Labelled URLs that the parent's share counts for; the share from which a template is rejected; the z value of a clear difference.
PRIOR_URLS = 5.0
REJECT_SHARE = 0.5
CLEAR_Z = 1.96

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _first_fitting(rules: Sequence[Rule], value) -> Column:
    """value(rule) of the longest rule that fits, NULL if none does. The rules are a short list."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        result = F.when(fits, F.lit(value(rule))).otherwise(result)
    return result


def path_templates(urls: DataFrame, folder: str, max_branches: int = MAX_BRANCHES) -> DataFrame:
    """Share of blocked URLs per template: host, segments, share.

    urls has host, segments (array) and label (1 blocked, 0 allowed, NULL unknown). A template grows by a
    segment as long as it holds both blocked and allowed URLs and any of them goes on: below others
    there is nothing to tell apart. Each step works on counts per template, so a host with many URLs is no larger
    than its tree. Steps are written to the folder.
    """
    tree = urls.groupBy("host", "segments").agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked"))
    tree = stored(tree.withColumn("template", F.array().cast("array<string>")), f"{folder}/depth=0")
    depth = 0
    while True:
        segment = F.try_element_at("segments", F.lit(depth + 1))
        mixed = (F.sum("blocked") > 0) & (F.sum("blocked") < F.sum("n")) & F.bool_or(segment.isNotNull())
        parents = tree.groupBy("host", "template").agg(
            (F.approx_count_distinct(segment) > max_branches).alias("varies"), mixed.alias("grows")).filter("grows")
        if parents.isEmpty():
            break
        depth += 1
        longer = F.concat("template", F.array(F.when(F.col("varies"), "*").otherwise(segment)))
        tree = stored(tree.join(parents, ["host", "template"], "left").withColumn(
            "template", F.when(segment.isNull() | F.col("grows").isNull(), F.col("template")).otherwise(longer)).drop("varies", "grows"),
            f"{folder}/depth={depth}")

    blocked, labelled = tree.agg(F.sum("blocked"), F.sum("n")).first()
    level = tree.select("host", "segments", "template", F.lit((blocked or 0) / (labelled or 1)).alias("above"))
    for depth in range(depth + 1):
        counted = tree.groupBy("host", F.slice("template", 1, depth).alias("branch")).agg(
            F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        level = level.withColumn("branch", F.slice("template", 1, depth)).join(counted, ["host", "branch"])
        spread = F.sqrt(F.greatest(F.col("above") * (1 - F.col("above")), F.lit(0.01)) / F.greatest("n", F.lit(1)))
        differs = F.abs(F.try_divide("blocked", "n") - F.col("above")) > CLEAR_Z * spread
        smoothed = (F.col("blocked") + PRIOR_URLS * F.col("above")) / (F.col("n") + PRIOR_URLS)
        level = level.withColumn("above", F.when(differs, smoothed).otherwise(F.col("above"))).drop("branch", "n", "blocked")
    return level.select("host", "segments", F.col("above").alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = LISTED_RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule (host and path of the rule used, or NULL), verdict.

    URLs that a rule judges are the labels from which templates learn. A NULL URL, or one
    without ://, has an empty host and path, fits no rule and is judged like an unknown host.
    """
    url = F.col(url_column)
    parsed = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    parsed = parsed.withColumn("rule", _first_fitting(rules, lambda r: r.host + r.path)) \
        .withColumn("ruled", _first_fitting(rules, lambda r: r.verdict))
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    parsed = parsed.withColumn("segments", segments)
    shares = path_templates(parsed.select("host", "segments", (F.col("ruled") == "block").cast("int").alias("label")),
                            run_folder(pages.sparkSession, "url_templates"))
    verdict = F.coalesce("ruled", F.when(F.col("share") >= REJECT_SHARE, "block").otherwise("allow"))
    return parsed.join(shares, ["host", "segments"], "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the URLs of all pages of a dataset folder."""
    return judge_urls(read_table(spark, folder, "pages"))
