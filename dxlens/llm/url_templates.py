"""URL filters learnt from labelled pages, as a tree of path templates per host.

Paths become templates level by level.  A segment whose share of bad pages
differs from the level's in a significance test is a branch of its own, however
many siblings it has.  The others are tested again with their runs of digits
written as ``*``, and what still does not differ merges into one branch ``*``.  A
template grows as long as its labelled pages could still hold a branch that
differs; all that lies below it is one last ``*``.  A template is rejected when its labelled pages are mostly bad; the share is
smoothed towards that of all pages, so a few labels don't decide.  Explicit
rules override templates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxlens.llm.tables import stored

# Standard errors between a branch and its level that keep it apart.
DIFFERENT = 3.0
# Labelled pages that the overall share counts for, and the least share of good pages.
PRIOR_PAGES = 10.0
MIN_PURITY = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"^(?s).*?://([^/?#]*)([^?#]*)"


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` in lower case and ``path``; both are empty for a null ``url``
    or one without ``://``.  Columns of the same names are replaced."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER),
        "path": F.regexp_extract(url, _ADDRESS, 2)})


def segments(path: Column) -> Column:
    """The parts of a path; an empty path has none."""
    return F.when(path != "", F.split(F.substr(path, F.lit(2)), "/")).otherwise(F.array().cast("array<string>"))


def _keys(a: str, b: str, names: Sequence[str]) -> Column:
    condition = F.lit(True)
    for n in names:
        condition = condition & (F.col(f"{a}.{n}") == F.col(f"{b}.{n}"))
    return condition


def _branches(tree: DataFrame, single: bool) -> DataFrame:
    """``host, template, part`` of the parts that differ from their level; with
    ``single``, also of those without siblings.

    The likelihood ratio holds for parts with few labels too.  The bound rises
    with the number of siblings, so that chance separates no more of many.
    """
    parts = tree.where("part is not null").groupBy("host", "template", "part").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    levels = parts.groupBy("host", "template").agg(
        F.count("*").alias("values"), F.sum("labelled").alias("all"), F.sum("bad").alias("all_bad"))
    share = (F.col("l.all_bad") + 1) / (F.col("l.all") + 2)
    n, bad = F.col("p.labelled"), F.col("p.bad")

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    differs = 2 * (surprise(bad, n * share) + surprise(n - bad, n * (1 - share))) >= (
        DIFFERENT ** 2 + 2 * F.log("l.values"))
    return parts.alias("p").join(levels.alias("l"), _keys("p", "l", ("host", "template"))).where(
        differs | (F.col("l.values") == 1) & F.lit(single)).select("p.host", "p.template", "p.part")


def _named(tree: DataFrame, branches: DataFrame, other: Column) -> DataFrame:
    """``tree`` with ``other`` for each part that is no branch."""
    found = branches.withColumn("own", F.lit(True))
    return tree.join(found, ["host", "template", "part"], "left").withColumn(
        "part", F.when(F.col("part").isNull() | F.col("own"), F.col("part")).otherwise(other)).drop("own")


def _opened(tree: DataFrame) -> DataFrame:
    """``tree`` with ``part``, the next segment of paths whose template may branch.

    The most that a part can differ is to hold all bad pages and no other, or
    the reverse.  Where even that would not count, the template is complete.
    """
    below = F.size("rest") > 0
    share = (F.col("bad") + 1) / (F.col("labelled") + 2)
    most = F.greatest(-F.col("bad") * F.log(share), -(F.col("labelled") - F.col("bad")) * F.log(1 - share))
    grows = tree.where(below).groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).select(
        "host", "template", (2 * most >= DIFFERENT ** 2).alias("grows"))
    return tree.join(grows, ["host", "template"], "left").withColumns({
        "template": F.when(below & ~F.col("grows"), F.concat("template", F.lit("/*"))).otherwise(F.col("template")),
        "part": F.when(F.col("grows"), F.get("rest", F.lit(0))),
        "rest": F.when(below & F.col("grows"), F.slice("rest", F.lit(2), F.size("rest"))).otherwise(
            F.array().cast("array<string>"))}).drop("grows")


def learn_templates(labelled: DataFrame) -> DataFrame:
    """``host, segments, template, labelled, purity, rejected`` for each shape of
    path in ``labelled`` (``host, path, bad``; ``bad`` is null without a label)."""
    shapes = stored(labelled.groupBy("host", segments(F.col("path")).alias("segments")).agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"),
        F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad")), "url-shapes")
    tree = stored(_opened(shapes.withColumn("template", F.lit("")).withColumn("rest", F.col("segments"))), "url-tree")
    while tree.where("part is not null").take(1):
        tree = stored(_named(tree, _branches(tree, False), F.regexp_replace(
            "part", r"[^/]*[0-9][^/.]*", "*")), "url-tree")
        tree = stored(_named(tree, _branches(tree, True), F.lit("*")).withColumn(
            "template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "part"), F.lit("")))), "url-tree")
        tree = stored(_opened(tree.drop("part")), "url-tree")
    overall = shapes.agg(((F.sum("labelled") - F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("good"))
    judged = tree.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).join(F.broadcast(overall))
    purity = (F.col("labelled") - F.col("bad") + PRIOR_PAGES * F.col("good")) / (
        F.col("labelled") + PRIOR_PAGES)
    judged = judged.select("host", "template", "labelled", purity.alias("purity"),
                           (purity < MIN_PURITY).alias("rejected"))
    return tree.select("host", "segments", "template").join(judged, ["host", "template"]).select(
        "host", "segments", "template", "labelled", "purity", "rejected")


def fitting_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule for ``host`` and ``path``, and its verdict; null if none fits.

    A rule is ``(verdict, "host/path")``; it holds for the host, its subdomains
    and all paths that begin with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col(
            "path").startswith(f"/{path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``pages`` with ``host, path, rule, template, purity, verdict``.

    ``labels`` has one row per labelled url: ``url, bad``.  Repeated urls count
    as often as they occur.  Columns of ``pages`` with the added names are replaced.
    """
    # Pages without a label give the tree their paths.
    learnt = learn_templates(with_address(labels).select("host", "path", "bad").union(
        with_address(pages).select("host", "path", F.lit(None).cast("boolean"))))
    rule, verdict = fitting_rule(rules)
    added = ("host", "path", "rule", "template", "purity", "verdict")
    page = F.struct(*[c for c in pages.columns if c not in added]).alias("page")
    return with_address(pages.select("url", page)).withColumn("segments", segments(F.col("path"))).join(
        learnt, ["host", "segments"], "left").select(
        "page.*", "host", "path", rule.alias("rule"), "template", "purity", F.coalesce(verdict, F.when(
            F.col("rejected"), "block").otherwise("allow")).alias("verdict"))
