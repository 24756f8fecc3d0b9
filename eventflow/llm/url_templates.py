"""Judge urls by rules and, where none fits, by templates learned from labelled urls.

For each host the paths form a tree.  Numbers and long hexadecimal runs become wildcards at once; a
position with many children of about equal weight becomes a wildcard as well.  Sibling branches
whose share of bad labels doesn't differ significantly from their parent's are merged, and so are
those that lie above it and those that lie below it.  A template's purity is its share of bad
labels, smoothed level by level towards the branch above, and at the top towards the same template
over all hosts.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import ascii_lower, materialise

_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
_VARIABLE = r"[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}|[0-9]+"
#: Segments of every template; a shorter path has empty ones at its end, and a longer one keeps the rest as one.
LEAST_LEVELS, MOST_LEVELS = 3, 12


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next /, ? or #, with A-Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From after the host to the next ? or #; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    ``rules`` holds pairs of verdict and rule, such as ``("block", "example.org/ads/")``.  A rule
    fits its host and the subdomains, where the path starts with the rule's path.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda x: -len(x[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _generalised(shapes: DataFrame, level: int, least_children: int) -> DataFrame:
    """Extend ``branch`` by the segment at ``level``, or by * where the position is variable."""
    parent = ["host", "branch"]
    shapes = shapes.withColumn("__segment", F.coalesce(F.get("__shape", F.lit(level - 1)), F.lit("")))
    children = shapes.groupBy(*parent, "__segment").agg(F.sum("pages").alias("__own"))
    totals = children.groupBy(*parent).agg(F.count(F.lit(1)).alias("__kinds"), F.sum("__own").alias("__all"))
    variable = (F.col("__kinds") >= least_children) & (F.col("__own") * F.col("__kinds") <= 2 * F.col("__all"))
    named = (children.join(totals, parent)
             .select(*parent, "__segment", F.when(variable, "*").otherwise(F.col("__segment")).alias("__name")))
    return materialise(shapes.join(named, [*parent, "__segment"])
                       .withColumn("branch", F.concat("branch", F.array("__name"))).drop("__segment", "__name"))


def _tree(shapes: DataFrame, least_children: int) -> tuple[DataFrame, int]:
    """Add ``branch`` and ``levels``, the number of levels down to where it no longer divides.

    Also returns the largest number of levels.
    """
    shapes = shapes.withColumn("branch", F.array().cast("array<string>"))
    ended, level = [], 0
    while True:
        level += 1
        shapes = _generalised(shapes, level, least_children)
        if level < LEAST_LEVELS:
            continue
        divides = (F.count(F.lit(1)) > 1) & (F.max(F.size("__shape")) > level)
        shapes = materialise(shapes.join(shapes.groupBy("host", "branch").agg(divides.alias("__on")), ["host", "branch"]))
        rest = F.slice("__shape", F.lit(level + 1), F.greatest(F.size("__shape") - level, F.lit(0)))
        ended.append(shapes.where(~F.col("__on")).drop("__on")
                     .withColumn("branch", F.concat("branch", rest)).withColumn("levels", F.lit(level)))
        shapes = shapes.where("__on").drop("__on")
        if shapes.isEmpty():
            return reduce(DataFrame.unionByName, ended), level


def _smoothed(shapes: DataFrame, level: int, weight: float) -> DataFrame:
    """Replace ``purity`` (of the branch above) by that of the merged branch at ``level``."""
    parent, node = ["host", "__above"], ["host", "__above", "__node"]
    shapes = (shapes.withColumn("__above", F.slice("branch", 1, level - 1))
              .withColumn("__node", F.get("branch", F.lit(level - 1))))
    siblings = Window.partitionBy(*parent)
    nodes = shapes.groupBy(*node).agg(F.sum("labelled").alias("__n"), F.sum("bad").alias("__bad"))
    share = F.sum("__bad").over(siblings) / F.sum("__n").over(siblings)
    spread = F.sqrt(share * (1 - share) / F.col("__n"))
    apart = (F.col("__bad") / F.col("__n") - share) / spread
    side = F.when((F.col("__n") > 0) & (spread > 0) & (F.abs(apart) > 2), F.signum(apart)).otherwise(0.0)
    merged = Window.partitionBy(*parent, "__side")
    nodes = (nodes.withColumn("__side", side)
             .select(*node, F.sum("__n").over(merged).alias("__n"), F.sum("__bad").over(merged).alias("__bad")))
    purity = (F.col("__bad") + weight * F.col("purity")) / (F.col("__n") + weight)
    return shapes.join(nodes, node).withColumn("purity", purity).drop("__n", "__bad", "__above", "__node")


def judge_templates(urls: DataFrame, least_children: int = 20, weight: float = 5.0) -> DataFrame:
    """Add ``template`` and ``purity`` to rows of (host, path, bad).

    ``bad`` is true, false or, where unlabelled, null.  The tree follows the segments of the paths
    as far down as they differ; what follows the first segments of a very deep path counts as one.
    ``purity`` is the smoothed share of bad labels (0 to 1); without any label it is 0.5.  Columns of the two result names are replaced; others pass through.
    """
    segments = F.split(F.coalesce("path", F.lit("")), "/")
    shape = F.transform(F.slice(segments, F.lit(2), F.size(segments)), lambda x: F.regexp_replace(x, _VARIABLE, "*"))
    shape = F.concat(shape, F.array_repeat(F.lit(""), F.lit(LEAST_LEVELS + 1) - F.size(segments)))
    rest = F.array_join(F.slice(shape, F.lit(MOST_LEVELS), F.size(shape)), "/")
    shape = F.when(F.size(shape) > MOST_LEVELS, F.concat(F.slice(shape, 1, MOST_LEVELS - 1), F.array(rest))).otherwise(shape)
    urls = urls.drop("template", "purity").withColumn("__shape", shape)
    shapes = materialise(urls.groupBy("host", "__shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"),
        F.count_if(F.col("bad")).alias("bad")))
    shapes, deepest = _tree(shapes, least_children)

    whole = shapes.agg(((F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("share")).first()["share"]
    everywhere = shapes.groupBy("branch").agg(
        ((F.sum("bad") + weight * F.lit(whole)) / (F.sum("labelled") + weight)).alias("purity"))
    shapes, ended = shapes.join(everywhere, "branch"), []
    for level in range(1, deepest + 1):
        shapes = materialise(_smoothed(shapes, level, weight))
        if level >= LEAST_LEVELS:
            ended.append(shapes.where(F.col("levels") == level))
            shapes = shapes.where(F.col("levels") > level)
    judged = reduce(DataFrame.unionByName, ended).select(
        F.col("host").alias("__host"), F.col("__shape").alias("__judged"),
        F.concat_ws("/", "host", "branch").alias("template"), "purity")
    return (urls.join(judged, (F.col("host") == F.col("__host")) & (F.col("__shape") == F.col("__judged")))
            .drop("__host", "__judged", "__shape"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], reject: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict (allow or block), template and purity to rows with a ``url``.

    The longest rule that fits decides.  The urls that rules decide also label the template tree,
    which judges all others: a template with a purity above ``reject`` is blocked, so one without
    any evidence is allowed.  A url that
    is null or has no ``://`` has an empty host and path.  Columns of the result names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "bad")
    parsed = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    ruled = parsed.withColumn("__rule", matched_rule(F.col("host"), F.col("path"), rules))
    judged = judge_templates(ruled.withColumn("bad", F.col("__rule.verdict") == "block"))
    learned = F.when(F.col("purity") > reject, "block").otherwise("allow")
    return (judged.withColumn("rule", F.col("__rule.rule"))
            .withColumn("verdict", F.coalesce("__rule.verdict", learned)).drop("__rule", "bad"))
