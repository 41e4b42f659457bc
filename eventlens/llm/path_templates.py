"""URL filters: host and path rules, and a tree of path templates judged by labelled purity.

The template tree has one root per host. Going down from branching to branching to the end of
every path, segments that look like ids become the wildcard ``*``, and so do those that all paths share. Named branches whose labels do not
differ statistically from the rest of their node are merged into the wildcard too, however many
or few branches the node has. A template's share of blocked labels is smoothed towards its host's, and
that towards the share of all labels; above one half the template is rejected.

Everything is column expressions, grouping and equality joins. Groups are counted before any
shuffle, so a host with a third of all pages costs no more than others. A null address, or one
without ``://``, has an empty host and path; it belongs to the template of the empty host.
Without any labels nothing is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sources.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labels' worth of weight that the share of the level above has.
SMOOTHING = 4.0
#: A branch stays apart if its share of blocked labels is so many standard errors off.
APART = 2.0


def host_of(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits; null if none does. A rule is ``host/path`` and holds for the
    host with all its subdomains and every path that starts with its own."""
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        out = out.when(fits, F.lit(rule))
    return out


def _shape(path: Column) -> Column:
    """``path`` without empty segments, those with a digit as ``*``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.concat_ws("/", F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s)))


def _to_next_branching(tree: DataFrame) -> DataFrame:
    """``tree`` (node, rest) with every node moved past the segments that all its paths begin with.

    These tell no labels apart, so each becomes ``*``, and a long shared path takes one round."""
    ends = tree.groupBy("node").agg(F.min("rest").alias("low"), F.max("rest").alias("high"))
    differs = F.array_position(F.zip_with("low", "high", lambda x, y: ~x.eqNullSafe(y)), True)
    ends = ends.select("node", F.when(differs == 0, F.size("low")).otherwise(differs - 1).cast("int").alias("shared"))
    return tree.join(ends, "node").select(
        *(c for c in tree.columns if c not in ("node", "rest")),
        F.concat("node", F.repeat(F.lit("/*"), F.col("shared"))).alias("node"),
        F.slice("rest", F.col("shared") + 1, F.size("rest")).alias("rest"))


def _templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, _t_shape, known, bad) plus ``template``.

    Each round goes down to the next branching. It leaves out nodes where no branch can stand apart any
    more: those with one path only, or with labels of one kind; all that is below them is ``*``."""
    tree = paths.select("*", F.col("host").alias("node"),
                        F.filter(F.split("_t_shape", "/"), lambda s: s != "").alias("rest"))
    done = []
    while True:
        tree = _to_next_branching(tree).withColumn("step", F.get("rest", F.lit(0)))
        branches = tree.groupBy("node", "step").agg(
            F.count(F.lit(1)).alias("paths"), F.sum("known").alias("k"), F.sum("bad").alias("b"))
        nodes = branches.groupBy("node").agg(
            F.sum("paths").alias("all_paths"), F.sum("k").alias("nk"), F.sum("b").alias("nb"))
        share = (F.col("nb") + 1) / (F.col("nk") + 2)
        error = F.sqrt(share * (1 - share) / F.greatest(F.col("k"), F.lit(1)))
        apart = (F.col("k") > 0) & (F.abs(F.col("b") / F.nullif(F.col("k"), F.lit(0)) - share) > APART * error)
        named = branches.where("step IS NOT NULL").join(nodes, "node").select(
            "node", "step", F.when(apart, F.col("step")).otherwise(F.lit("*")).alias("name"),
            F.expr("all_paths > 1 AND nb > 0 AND nb < nk").alias("mixed"))
        below = F.when(F.col("mixed"), F.lit("")).otherwise(F.repeat(F.lit("/*"), F.size("rest") - 1))
        tree = stored(tree.join(named, ["node", "step"], "left").select(
            *paths.columns,
            F.when(F.col("name").isNull(), F.col("node"))  # the path ends here
            .otherwise(F.concat("node", F.lit("/"), "name", below)).alias("node"),
            F.when(F.col("mixed"), F.slice("rest", F.lit(2), F.size("rest"))).alias("rest")), "url_templates")
        done.append(tree.where("rest IS NULL"))
        tree = tree.where("rest IS NOT NULL")
        if tree.where(F.size("rest") > 0).isEmpty():
            break
    for some in done:
        tree = tree.union(some)
    template = F.when(F.col("node") == F.col("host"), F.concat("host", F.lit("/"))).otherwise(F.col("node"))
    return tree.select(*paths.columns, template.alias("template"))


def judge(pages: DataFrame, blocked: Column) -> DataFrame:
    """``pages`` (with host and path) plus ``template`` and ``rejected``.

    ``blocked`` is true or false where a page is labelled, null elsewhere. Earlier columns named
    ``template`` and ``rejected`` are replaced; those that begin with ``_t_`` are reserved for the work."""
    pages = pages.select("*", _shape(F.col("path")).alias("_t_shape"), blocked.alias("_t_blocked")).drop("template", "rejected")
    counted = stored(pages.groupBy("host", "_t_shape").agg(
        F.count("_t_blocked").alias("known"), F.count_if("_t_blocked").alias("bad")), "url_paths")
    total = counted.agg(F.sum("bad").alias("all_bad"), F.sum("known").alias("all_known"))
    prior = F.coalesce(F.col("all_bad") / F.nullif(F.col("all_known"), F.lit(0)), F.lit(0.0))
    by_host = counted.groupBy("host").agg(F.sum("bad").alias("hb"), F.sum("known").alias("hk"))
    by_host = by_host.join(F.broadcast(total)).select(  # one row of totals
        "host", ((F.col("hb") + SMOOTHING * prior) / (F.col("hk") + SMOOTHING)).alias("host_share"))
    tree = _templates(counted)
    purity = (tree.groupBy("host", "template").agg(F.sum("bad").alias("tb"), F.sum("known").alias("tk"))
              .join(by_host, "host")
              .select("template", ((F.col("tb") + SMOOTHING * F.col("host_share")) / (F.col("tk") + SMOOTHING) > 0.5)
                      .alias("rejected")))
    verdicts = tree.join(purity, "template").select("host", "_t_shape", "template", "rejected")
    return pages.join(verdicts, ["host", "_t_shape"], "left").select(
        *(c for c in pages.columns if not c.startswith("_t_")), "template", "rejected")
