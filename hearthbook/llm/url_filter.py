"""Judging URLs by rules and by a tree of path templates, with DataFrame functions only.

The tree has a branch for every host and below it one for every path segment. Segments that
hold digits are variable and become ``*`` at once. Level by level, segments also
become ``*`` where a branch has more children than ``MAX_CHILDREN`` with few pages each, and
where the share of bad pages below a segment does not differ from that of its parent beyond
chance; so branches that behave alike are merged. What is left are templates such as
``example.org/en/*``. A template is rejected when the smoothed share of bad pages among its
labelled ones reaches ``BLOCK_FROM``; the fewer it has, the more its host's share counts.

Defined results: a null URL, or one without ``://``, has an empty host and path, fits no rule
and is allowed; a template without labelled pages is judged by its host, and allowed if that has none; repeated rows get a row each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.session import ensure_checkpoint_dir

LEVELS = 4  # deeper segments belong to the last level together
MAX_CHILDREN, FEW_PAGES = 50, 5
SAME_BELOW = 2.5  # standard errors between shares that count as equal
PRIOR_PAGES, PRIOR_SHARE, BLOCK_FROM = 5.0, 0.1, 0.5

Rule = tuple[str, str, str]  # verdict, host, path


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url"))).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^?#]*)", 1)
    host = F.regexp_extract(rest, "^([^/]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.substr(rest, F.length(host) + 1)


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Verdict and text of the longest rule that fits; a rule fits subdomains as well."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(chosen)
    return chosen


def _segments(path: Column) -> list[Column]:
    parts = F.filter(F.split(path, "/", LEVELS + 1), lambda s: s != "")
    return [F.when(F.get(parts, F.lit(i)).rlike("[0-9]"), "*").otherwise(F.coalesce(F.get(parts, F.lit(i)), F.lit(""))) for i in range(LEVELS)]


def _generalise(leaves: DataFrame, level: int) -> DataFrame:
    """Turn the segments of one level into ``*`` where they are variable or behave alike."""
    parent, segment = ["host", *(f"s{i}" for i in range(level))], f"s{level}"
    sums = lambda: [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
    nodes = leaves.groupBy(*parent, segment).agg(*sums())
    above = nodes.groupBy(*parent).agg(*(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "bad")), F.count(F.lit(1)).alias("children"))
    share = (F.col("all_bad") + 0.5) / (F.col("all_labelled") + 1)
    apart = F.abs(F.col("bad") - F.col("labelled") * share) / F.sqrt(F.greatest(F.col("labelled"), F.lit(1)) * share * (1 - share))
    crowded = (F.col("children") > MAX_CHILDREN) & (F.col("pages") <= FEW_PAGES)
    wild = (F.col(segment) != "") & (crowded | (apart < SAME_BELOW))
    decided = nodes.join(above, parent).select(*parent, segment, F.when(wild, "*").otherwise(F.col(segment)).alias("general"))
    return (leaves.join(decided, [*parent, segment]).drop(segment).withColumnRenamed("general", segment).checkpoint())


def judge_templates(pages: DataFrame) -> DataFrame:
    """``host, p0, p1, ..., template, rejected`` for every generalised path of ``pages``
    (``host, path, bad``, null where a page has no label)."""
    segments = [s.alias(f"p{i}") for i, s in enumerate(_segments(F.col("path")))]
    keys = [f"p{i}" for i in range(LEVELS)]
    leaves = pages.select("host", "bad", *segments).groupBy("host", *keys).agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    ensure_checkpoint_dir(pages.sparkSession)
    leaves = leaves.select("*", *(F.col(k).alias(f"s{i}") for i, k in enumerate(keys))).checkpoint()
    leaves = reduce(_generalise, range(LEVELS), leaves)
    named = leaves.withColumn("template", F.concat_ws("/", "host", F.array_remove(F.array(*(f"s{i}" for i in range(LEVELS))), "")))
    smoothed = lambda prior, pages: (F.sum("bad") + pages * prior) / (F.sum("labelled") + pages)
    hosts = named.groupBy("host").agg(smoothed(F.lit(PRIOR_SHARE), 1).alias("host_share"))
    verdicts = (named.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).join(hosts, "host")
                .groupBy("template").agg((smoothed(F.first("host_share"), PRIOR_PAGES) >= BLOCK_FROM).alias("rejected")))
    return named.select("host", *keys, "template").join(verdicts, "template")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host, path, rule, template`` and ``verdict`` to ``pages`` (``url``, ``bad``: whether
    a page is known to be bad, null if unknown). A fitting rule decides, else the tree."""
    host, path = host_and_path(F.col("url"))
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "template", "verdict", "bad")]
    placed = pages.select(*names, "bad", host.alias("host"), path.alias("path"))
    segments = [s.alias(f"p{i}") for i, s in enumerate(_segments(F.col("path")))]
    keys = ["host", *(f"p{i}" for i in range(LEVELS))]
    judged = placed.select("*", *segments).join(judge_templates(placed), keys, "left")
    rule = fitting_rule(rules, F.col("host"), F.col("path"))
    return judged.withColumn("fit", rule).select(
        *names, "host", "path", F.col("fit.rule").alias("rule"), "template",
        F.coalesce("fit.verdict", F.when(F.col("rejected") & (F.col("host") != ""), "block").otherwise("allow")).alias("verdict"))
