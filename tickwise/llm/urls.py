"""Allow or block pages by rules and by what labelled pages tell about URL templates.

Each host has a tree of path segments. Segments that vary from page to page
(numbers, and positions where a host's segments hardly ever repeat) become
wildcards, so that a path turns into a template such as ``/en/*.html``. A page's
label is what its own text tells, or else the verdict of its rule. Labelled pages
are counted at every node of the tree. Going down from the host,

* a branch whose share of blocked pages doesn't differ significantly from what is
  known above it is merged with its parent: it keeps the parent's share;
* a branch that differs gets its own share, smoothed towards the parent's;
* an inner node speaks for branches without labels only when several of its
  labelled branches contribute.

A template is blocked when its share reaches a threshold. Everything is counted
and joined with DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Levels of a path that have nodes of their own; deeper segments share one wildcard.
DEPTH = 8

Rule = tuple[str, str, str]

#: Verdict, host and path; a rule also holds for subdomains and for longer paths.
RULES: list[Rule] = [(BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``size``, ``rule`` and ``verdict``, or null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _segments(path: Column) -> Column:
    """Path segments with numbers as wildcards; what lies below the last level is one wildcard."""
    parts = F.split(F.regexp_replace(path, r"[^/.]*[0-9][^/.]*", "*"), "/")
    return F.when(F.size(parts) > DEPTH + 1, F.concat(F.slice(parts, 1, DEPTH + 1), F.array(F.lit("**")))).otherwise(parts)


def with_template(pages: DataFrame, min_pages: int = 20, max_repeats: float = 2.0) -> DataFrame:
    """``pages`` (host, path, ...) with ``segments``, the path's template as an array.

    A position below a host is variable when at least ``min_pages`` pages have it
    and a segment there stands on fewer than ``max_repeats`` pages on average.
    """
    pages = pages.withColumn("segments", _segments(F.col("path")))
    seen = (pages.groupBy("host", "segments").count().select("host", "count", F.posexplode("segments").alias("at", "segment"))
            .filter(~F.col("segment").contains("*") & (F.col("segment") != ""))
            .groupBy("host", "at", "segment").agg(F.sum("count").alias("n")).groupBy("host", "at").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")))
    variable = (seen.filter((F.col("n") >= min_pages) & (F.col("n") < max_repeats * F.col("kinds")))
                .groupBy("host").agg(F.collect_set("at").alias("_variable")))
    wild = F.transform("segments", lambda s, i: F.when(F.array_contains("_variable", i) & (s != ""), F.lit("*")).otherwise(s))
    return pages.join(variable, "host", "left").withColumn("segments", F.when(F.col("_variable").isNull(), F.col("segments")).otherwise(wild)).drop("_variable")


def blocked_share(templates: DataFrame, prior: float, weight: float = 2.0, z: float = 2.0, min_branches: int = 3) -> DataFrame:
    """Share of blocked pages expected for each template (host, segments, n, blocked)."""
    paths = F.transform(F.sequence(F.lit(0), F.size("segments")), lambda k: F.struct(
        k.alias("level"), F.array_join(F.slice("segments", 1, k), "/").alias("node"), F.get("segments", k).alias("branch")))
    places = templates.select("*", F.inline(paths))
    nodes = (places.groupBy("host", "level", "node", "branch").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
             .groupBy("host", "level", "node").agg(F.sum("n").alias("of_n"), F.sum("blocked").alias("of_blocked"), F.count_if(F.col("n") > 0).alias("branches")))
    known = (places.join(nodes, ["host", "level", "node"])
             .groupBy("host", "segments").agg(F.array_sort(F.collect_list(F.struct("level", "of_n", "of_blocked", "branches"))).alias("nodes")))

    def down(share: Column, node: Column) -> Column:
        n, leaf = node["of_n"], node["level"] == F.size("segments")
        differs = F.abs(node["of_blocked"] / n - share) > z * F.sqrt(share * (1 - share) / n)
        own = (node["of_blocked"] + weight * share) / (n + weight)
        return F.when((n > 0) & (leaf | (node["branches"] >= min_branches)) & differs, own).otherwise(share)

    return known.select("host", "segments", F.aggregate("nodes", F.lit(float(prior)), down).alias("share"))


def judge_pages(pages: DataFrame, rules: list[Rule] = RULES, threshold: float = 0.8) -> DataFrame:
    """Host, path, the rule that fits and the verdict for every page.

    Pages under a rule get its verdict. All others are judged by the labelled pages
    of their template: labels come from the boolean column ``bad`` where there is
    one and it is not null, and from the rules elsewhere. A page without URL, or
    without ``://``, has an empty host and path. Repeated rows stay.
    """
    host, path = url_parts(F.col("url"))
    bad = F.col("bad") if "bad" in pages.columns else F.lit(None).cast("boolean")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), bad.alias("bad")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = with_template(rows.withColumn("bad", F.coalesce("bad", F.col("found.verdict") == BLOCK)))
    counts = F.count("bad").alias("n"), F.count_if("bad").alias("blocked")
    templates = rows.groupBy("host", "segments").agg(*counts)
    total = rows.agg(*counts).first()
    shares = blocked_share(templates, (total.blocked + 1) / (total.n + 2))
    judged = rows.join(shares, ["host", "segments"], "left")
    verdict = F.coalesce("found.verdict", F.when(F.col("share") >= threshold, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
