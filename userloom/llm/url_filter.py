"""Verdicts on web addresses, by rules and by the path templates of each host.

Rules name a host and the beginning of a path. Where none fits, the host's template
tree decides: segments that vary, such as numbers and rare names, become wildcards,
and branches whose labelled addresses were blocked at a similar rate are merged. A
template is rejected when enough of its labelled addresses were blocked, smoothed
towards a neutral share, so that a template without labels is allowed.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userloom.llm.batches import written

ALLOW, BLOCK = "allow", "block"
# Segments below this depth count as one wildcard.
DEPTH = 3
# A segment is a branch of its own from this share of its siblings' addresses on.
BRANCH_SHARE, BRANCH_ROWS = 0.02, 3
# Branches are similar while their blocked shares differ by fewer standard errors.
SIMILAR = 1.96
# Labels that the neutral share counts for, and the smoothed share that rejects a template.
NEUTRAL_SHARE, NEUTRAL_LABELS, REJECT = 0.5, 2.0, 0.8
ANY, DEEPER = "*", "**"


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def rule(text: str) -> Rule:
    """A rule from text such as ``block example.com/en/``."""
    verdict, place = text.split(" ", 1)
    host, slash, path = place.partition("/")
    return Rule(verdict, host, slash + path)


def host_of(url: Column) -> Column:
    """The lower-case host; '' without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path before a query or fragment; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as (rule, verdict), else null."""
    host, path = F.col("host"), F.col("path")
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def path_segments(path: Column) -> Column:
    """The first ``DEPTH`` segments, numbers and long codes as wildcards, the rest as one."""
    coded = r"\A(?=.*\d)[\p{L}\d]*\d[\d_.-]*(\.\w{1,5})?\z|\A[0-9a-fA-F-]{16,}\z"
    segments = F.split(F.substring(path, 2, 1 << 30), "/")
    named = F.transform(F.slice(segments, 1, DEPTH), lambda s: F.when(s.rlike(coded), ANY).otherwise(s))
    return F.when(F.size(segments) > DEPTH, F.concat(named, F.array(F.lit(DEEPER)))).otherwise(named)


def _branches(level: DataFrame) -> DataFrame:
    """``branch`` for each segment of each node that is frequent enough; others are wildcards.

    A node has at most ``1 / BRANCH_SHARE`` of them. In order of their blocked share, a new
    branch begins where the share differs from that of the neighbour before; segments
    without labels are one branch.
    """
    totals = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    segments = level.where(F.col("segment") != ANY).groupBy("host", "node", "segment").agg(*totals)
    nodes = level.groupBy("host", "node").agg(F.sum("n").alias("node_n"))
    frequent = segments.join(nodes, ["host", "node"]).where(
        (F.col("n") >= BRANCH_ROWS) & (F.col("n") >= BRANCH_SHARE * F.col("node_n")))
    labelled = F.col("labelled") > 0
    share = F.coalesce(F.try_divide("blocked", "labelled"), F.lit(0.0))
    order = Window.partitionBy("host", "node", labelled).orderBy("share", "segment")
    before = {c: F.lag(c).over(order) for c in ("labelled", "blocked", "share")}
    pooled = (F.col("blocked") + before["blocked"] + 1) / (F.col("labelled") + before["labelled"] + 2)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("labelled")) + F.try_divide(F.lit(1), before["labelled"])))
    differs = F.coalesce((F.col("share") - before["share"] > SIMILAR * error).cast("int"), F.lit(0))
    members = Window.partitionBy("host", "node", "has_labels", "group")
    return (frequent.withColumn("has_labels", labelled)
            .withColumn("share", share)
            .withColumn("differs", differs).withColumn("group", F.sum("differs").over(order))
            .withColumn("branch", F.array_join(F.sort_array(F.collect_set("segment").over(members)), "|"))
            .select("host", "node", "segment", "branch"))


def fit_templates(urls: DataFrame) -> DataFrame:
    """Templates of each host's paths and how pure their labels are.

    ``urls`` has ``host``, ``path`` and ``verdict`` (``allow``, ``block`` or null for no
    label). Returns for each ``host`` and list of path ``segments`` (see
    ``path_segments``): ``template``, ``labelled``, ``purity`` (smoothed share of blocked
    ones) and ``verdict``. A node's addresses are summed before they are shuffled.
    """
    level = written(
        urls.select("host", path_segments(F.col("path")).alias("segments"), "verdict").groupBy("host", "segments")
        .agg(F.count("*").alias("n"), F.count("verdict").alias("labelled"),
             F.count_if(F.col("verdict") == BLOCK).alias("blocked"))
        .withColumn("node", F.lit("")), "url-paths")
    for depth in range(DEPTH):
        level = level.withColumn("segment", F.get("segments", F.lit(depth)))
        inner = level.where(F.col("segment").isNotNull())
        level = level.join(_branches(inner), ["host", "node", "segment"], "left").withColumn(
            "node", F.when(F.col("segment").isNull(), F.col("node"))
            .otherwise(F.concat("node", F.lit("/"), F.coalesce("branch", F.lit(ANY))))).drop("segment", "branch")
    level = level.withColumn("template", F.when(F.size("segments") > DEPTH, F.concat("node", F.lit("/" + DEEPER)))
                             .otherwise(F.col("node")))
    purity = (F.sum("blocked") + NEUTRAL_SHARE * NEUTRAL_LABELS) / (F.sum("labelled") + NEUTRAL_LABELS)
    templates = level.groupBy("host", "template").agg(F.sum("labelled").alias("labels"), purity.alias("purity"))
    return (level.join(templates, ["host", "template"])
            .select("host", "segments", "template", F.col("labels").alias("labelled"), "purity",
                    F.when(F.col("purity") >= REJECT, BLOCK).otherwise(ALLOW).alias("verdict")))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``template``, ``verdict`` of each page's ``url``.

    The longest rule that fits decides; its verdicts are the labels from which the
    templates of the other addresses are judged. A null ``url``, or one without ``://``,
    has an empty host and path. Rows are judged one by one; other columns are left out.
    """
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = found.withColumn("found", first_rule(rules)).select(
        "page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"))
    templates = fit_templates(found.select("host", "path", F.col("ruled").alias("verdict")))
    return (found.withColumn("segments", path_segments(F.col("path")))
            .join(templates.select("host", "segments", "template", "verdict"), ["host", "segments"], "left")
            .select("page_id", "host", "path", "rule", "template",
                    F.coalesce("ruled", "verdict", F.lit(ALLOW)).alias("verdict")))
