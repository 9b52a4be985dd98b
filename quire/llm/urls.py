"""URL filtering by rules and, where none fits, by path templates learned from the ruled URLs.

The paths of each host form a tree of segments. From the top down, a segment keeps
its own branch when it is a fixed part of the site, which many URLs share and none of
which has a label, or when its labels differ from those of its siblings, however rare it
is. All other siblings are values that vary, such as numbers and names, and merge into a
wildcard. A template is rejected when the share of blocked URLs among its labelled ones,
smoothed towards none, is high; so it also speaks for URLs that no rule covers.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import save_table

# Segments beyond this depth share one wildcard.
LEVELS = 4

# A segment is fixed when it begins this share of its siblings' URLs, and at least so many.
FIXED_SHARE = 0.02
FIXED_URLS = 5

# Standard errors by which two branches' rates of blocked URLs differ.
DIFFERENT = 1.96

# URLs counted as allowed beside the labelled ones, and the share of blocked ones that rejects a template.
SMOOTHING = 2.0
REJECTED = 0.5

BLOCK, ALLOW = "block", "allow"


def url_part(url: Column | str, part: int) -> Column:
    """The host (1) or path (2) of a URL; empty for NULL and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def url_host(url: Column | str) -> Column:
    return F.translate(url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers a host, or a domain above it, and the path's start; NULL if none does."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


SUMS = ["urls", "labelled", "blocked"]


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in SUMS]


def learn_templates(urls: DataFrame) -> DataFrame:
    """(host, path, template, purity) of the distinct (host, path) in ``urls``, whose ``label`` is block, allow or NULL."""
    label = F.col("label")
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("urls"), F.count("label").alias("labelled"), F.count_if(label == BLOCK).alias("blocked"))
    paths = save_table(paths.withColumns({"segments": F.split(F.ltrim("path", F.lit("/")), "/"), "template": F.lit("")}), "paths")
    for level in range(LEVELS):
        here = paths.withColumn("segment", F.get("segments", F.lit(level)))
        children = here.where("segment is not null").groupBy("host", "template", "segment").agg(*_sums())
        parents = children.groupBy("host", "template").agg(*_sums()).select(
            "host", "template", *(F.col(c).alias(f"all_{c}") for c in SUMS))
        others = F.col("all_labelled") - F.col("labelled")
        rate = F.col("all_blocked") / F.col("all_labelled")
        error = F.sqrt(rate * (1 - rate) * (1 / F.col("labelled") + 1 / others))
        apart = F.abs(F.col("blocked") / F.col("labelled") - (F.col("all_blocked") - F.col("blocked")) / others)
        fixed = (F.col("urls") >= FIXED_URLS) & (F.col("urls") >= F.col("all_urls") * FIXED_SHARE)
        own = F.when(F.col("labelled") == 0, fixed).when(others == 0, True).otherwise(apart > DIFFERENT * error)
        branches = children.join(parents, ["host", "template"]).where(own).select(
            "host", "template", "segment", F.lit(True).alias("own"))
        step = F.when(F.col("segment").isNull(), "").when(F.col("own"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        paths = save_table(here.join(branches, ["host", "template", "segment"], "left")
                           .withColumn("template", F.concat("template", step)).drop("segment", "own"), "paths")
    paths = paths.withColumn("template", F.concat("template", F.when(F.size("segments") > LEVELS, "/**").otherwise("")))
    purity = paths.groupBy("host", "template").agg(*_sums()).select(
        "host", "template", (F.col("blocked") / (F.col("labelled") + SMOOTHING)).alias("purity"))
    return paths.select("host", "path", "template").join(purity, ["host", "template"])


def judge_urls(rows: DataFrame, url: str, rules: dict[str, str]) -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``, replacing columns of these names.

    The rule's verdict counts where one fits, else the template's. Every row stays, repeated ones too.
    """
    judged = rows.withColumns({"host": url_host(url), "path": url_part(url, 2)})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).drop("verdict", "template", "purity")
    ruled = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    templates = learn_templates(judged.select("host", "path", ruled.alias("label")))
    own = F.when(F.col("purity") >= REJECTED, BLOCK).otherwise(ALLOW)
    return judged.join(templates, ["host", "path"]).withColumn("verdict", F.coalesce(ruled, own))
