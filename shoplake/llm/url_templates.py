"""URL filtering by rules and, where no rule fits, by templates learnt from labelled URLs.

Per host, paths form a tree of segments. Segments that a single path has are
variable and become a wildcard. Sibling branches whose labelled
URLs don't differ significantly are merged, and a branch is blocked if its
share of allowed URLs, smoothed towards that of the branches above, is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Paths that make a segment a fixed part of its site; one with fewer is an id, a title or a date.
LEAST_URLS = 2


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add host (ASCII lower case) and path; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_column(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host and path on end) that fits the row, as a struct of rule and verdict."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        at = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(at & F.col("path").startswith(slash + path), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_templates(urls: DataFrame) -> DataFrame:
    """Add ``template``: the path with variable segments as ``*``.

    The tree is built level by level, each from the paths that still have
    segments to place. Every path counts once, however often a crawl lists it.
    A path that is alone in its branch has only variable segments left, so a
    long one by itself adds no levels.
    """
    paths = urls.select("host", "path").distinct()
    ahead = stored(paths.withColumn("segments", F.slice(F.split("path", "/"), F.lit(2), F.size(F.split("path", "/")))).withColumn("template", F.lit("")), "url_levels")
    level, placed = 0, []
    while True:
        more = F.size("segments") > level
        placed.append(ahead.where(~more))
        ahead = ahead.where(more)
        if ahead.isEmpty():
            break
        ahead = ahead.withColumn("segment", F.get("segments", F.lit(level)))
        children = ahead.groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        fixed = F.col("n") >= LEAST_URLS
        variable = children.where(~fixed).groupBy("host", "template").agg(F.sum("n").alias("n"), F.min("segment").alias("segment")).where("n = 1")
        known = children.where(fixed).unionByName(variable).select("host", "template", "segment", fixed.alias("fixed"))
        rest = F.array_join(F.array_repeat(F.lit("/*"), F.size("segments") - level), "")
        step = F.when(F.col("fixed"), F.concat(F.lit("/"), "segment")).when(~F.col("fixed"), rest).otherwise("/*")
        ahead = stored(ahead.join(known, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step))
                       .withColumn("segments", F.when(~F.col("fixed"), F.array().cast("array<string>")).otherwise(F.col("segments")))
                       .select("host", "path", "segments", "template"), "url_levels")
        level += 1
    return urls.join(reduce(DataFrame.unionByName, placed).drop("segments"), ["host", "path"])


def template_verdicts(urls: DataFrame, prior_weight: float = 10.0, least_purity: float = 0.5, z: float = 2.58) -> DataFrame:
    """What labelled URLs (``allowed`` 1 or 0, else null) say of every host and template of ``urls``, as ``learnt``.

    A template's share of allowed URLs is smoothed towards its parent's, that
    towards the next one's and so on up to the host's and the overall share.
    Every label counts once, at the nearest level that it belongs to.
    """
    leaves = urls.groupBy("host", "template").agg(F.count("allowed").alias("n"), F.coalesce(F.sum("allowed"), F.lit(0)).alias("good"))
    overall = leaves.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).first()
    # Every node of a template's branch, from the host (depth 0) down.
    parts, siblings = F.split("template", "/"), ["host", "depth", "parent"]
    branch = (leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)))
              .withColumn("parent", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
              .withColumn("node", F.array_join(F.slice(parts, F.lit(1), F.col("depth") + 1), "/")))
    nodes = branch.groupBy(*siblings, "node").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).where("n > 0")
    pool = nodes.groupBy(*siblings).agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    share = F.col("all_good") / F.col("all_n")
    apart = F.abs(F.col("good") - F.col("n") * share) > z * F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    split = nodes.join(pool, siblings).withColumn("apart", apart)
    # What isn't significantly different from its siblings shares their counts, and so do siblings without labels.
    merged = split.where(~F.col("apart")).groupBy(*siblings).agg(F.sum("n").alias("merged_n"), F.sum("good").alias("merged_good"))
    own = split.where("apart").select(*siblings, "node", F.col("n").alias("own_n"), F.col("good").alias("own_good"))
    counts = F.struct("depth", F.coalesce("own_n", "merged_n", F.lit(0)).cast("double").alias("n"),
                      F.coalesce("own_good", "merged_good", F.lit(0)).cast("double").alias("good"))
    levels = (branch.drop("n", "good").join(merged, siblings, "left").join(own, [*siblings, "node"], "left")
              .groupBy("host", "template").agg(F.array_sort(F.collect_list(counts)).alias("levels")))

    def smoothed(good: Column, n: Column, prior: Column) -> Column:
        return (good + prior_weight * prior) / (n + prior_weight)

    # The prior of a level comes from the labels above it that aren't its own.
    start = F.struct(F.lit(float(overall.n)).alias("n"), F.lit(float(overall.good)).alias("good"), F.lit(1.0).alias("prior"))
    purity = F.aggregate("levels", start, lambda up, own: F.struct(
        own["n"].alias("n"), own["good"].alias("good"), smoothed(up["good"] - own["good"], up["n"] - own["n"], up["prior"]).alias("prior")),
        lambda last: smoothed(last["good"], last["n"], last["prior"]))
    return levels.select("host", "template", F.when(purity < least_purity, "block").otherwise("allow").alias("learnt"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits, else by its template.

    ``rules`` holds pairs of verdict (allow or block) and host with path, such
    as ``("allow", "org/")``; a rule fits its host and all subdomains where
    the path starts with the rule's. URLs that rules decide are the labelled
    examples for templates. Returns page_id, host, path, rule, verdict,
    template. A null URL has an empty host and path and is judged like others.
    Rows with a null or repeated page_id are judged each on its own; other
    columns are ignored.
    """
    rows = with_host_and_path(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))).drop("url")
    rows = rows.withColumn("fit", rule_column(rules)).withColumn("allowed", (F.col("fit.verdict") == "allow").cast("int"))
    urls = stored(with_templates(rows), "url_templates")
    return (urls.join(template_verdicts(urls), ["host", "template"], "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "learnt").alias("verdict"), "template"))
