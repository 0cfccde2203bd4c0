"""Allow or block pages by their URL.

Fixed rules judge what they cover. The rest is judged by a tree of path
templates for each host: segments that vary within a branch become wildcards,
sibling branches with like verdicts are merged, and a template is blocked when
the smoothed share of blocked pages among those that the rules judged is high.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.llm.storage import stored

#: (verdict, host and path start); a rule also covers the host's subdomains.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

BRANCHES = "map<string, struct<branch: string, judged: long, blocked: long>>"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, max_values: int = 16, smoothing: float = 4.0,
               max_blocked: float = 0.5, depth: int = 4, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the template behind it.

    A segment is a wildcard where it holds a digit or its branch splits into more
    than ``max_values`` values. What follows the first ``depth`` - 1 segments counts as one.
    ``blocked_share`` is smoothed by ``smoothing`` pages with the share expected
    in the parent branch. Other hosts have no say: where a host gives no
    evidence, its pages are allowed, as are null and malformed URLs, whose host
    and path are empty. Repeated rows are judged alike, and count as often as
    they occur.
    """
    host, path = url_parts(F.col(url))
    parsed = (pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
              .withColumn("found", rule_for(F.col("host"), F.col("path"), rules)))

    # Pre-aggregated per host and path: a busy host brings few rows.
    plain = F.transform(F.slice(F.split("path", "/"), 2, 1 << 30), lambda s: F.when(s.rlike(r"\d"), "*").otherwise(s))
    rest = F.slice(plain, depth, 1 << 30)
    plain = F.concat(F.slice(plain, 1, depth - 1), F.when(F.size(rest) > 0, F.array(F.array_join(rest, "/"))).otherwise(F.slice(rest, 1, 0)))
    tree = (parsed.select("host", plain.alias("segments"), "found.verdict").groupBy("host", "segments")
            .agg(F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked"))
            .withColumns({"template": F.lit(""), "share": F.lit(0.0)}))
    tree = stored(tree, "url-paths")
    for place in range(depth):
        tree = stored(_descend(tree, place, max_values, smoothing), "url-branches")
    return (parsed.withColumn("segments", plain).alias("p")
            .join(tree.alias("t"), F.expr("p.host = t.host and p.segments <=> t.segments"), "left")
            .select("page_id", "p.host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("share") > max_blocked, "block").otherwise("allow"))
                    .alias("verdict"),
                    "template", F.col("share").alias("blocked_share")))


def _descend(tree: DataFrame, place: int, max_values: int, smoothing: float) -> DataFrame:
    """Lengthen each path's template by the branch that its segment at ``place`` belongs to."""
    value, parent = F.get("segments", F.lit(place)), ["host", "template"]
    values = (tree.where(value.isNotNull()).groupBy(*parent, value.alias("value"))
              .agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"), F.max("share").alias("above")))
    parents = values.groupBy(*parent).agg(
        F.count("*").alias("n_values"), F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked"),
        ((F.sum("blocked") + smoothing * F.max("above")) / (F.sum("judged") + smoothing)).alias("expected"))
    narrow = parents.where(F.col("n_values") <= max_values).select(*parent)
    siblings = (values.join(narrow, parent, "left_semi").groupBy(*parent)
                .agg(F.collect_list(F.struct("value", "judged", "blocked")).alias("siblings"))
                .select(*parent, F.udf(lambda siblings: merge_siblings(siblings), BRANCHES)("siblings").alias("branches")))
    wildcard = F.struct(F.lit("*").alias("branch"), F.col("all_judged").alias("judged"), F.col("all_blocked").alias("blocked"))
    found = F.coalesce(F.element_at("branches", value), wildcard)
    longer = found["branch"] if place == 0 else F.concat_ws("/", "template", found["branch"])
    share = (found["blocked"] + smoothing * F.col("expected")) / (found["judged"] + smoothing)
    return (tree.join(parents.join(siblings, parent, "left"), parent, "left")
            .select("host", "segments", "judged", "blocked",
                    F.when(value.isNull(), F.col("template")).otherwise(longer).alias("template"),
                    F.when(value.isNull(), F.col("share")).otherwise(share).alias("share")))


def merge_siblings(siblings: list) -> dict[str, tuple[str, int, int]]:
    """The branch of each (value, judged, blocked), with the branch's counts.

    Siblings become one branch when their counts are likelier under one common
    blocked share than under one each; those without judged pages stay apart.
    """
    def evidence(judged: int, blocked: int) -> float:
        """Log likelihood of the counts when every share is equally likely beforehand."""
        return math.lgamma(blocked + 1) + math.lgamma(judged - blocked + 1) - math.lgamma(judged + 2)

    groups: list[tuple[list[str], int, int]] = []
    for value, judged, blocked in sorted(siblings, key=lambda s: (s[2] / s[1] if s[1] else -1, s[0])):
        if groups and groups[-1][1] and judged:
            values, n, b = groups[-1]
            if evidence(n + judged, b + blocked) > evidence(n, b) + evidence(judged, blocked):
                groups[-1] = [*values, value], n + judged, b + blocked
                continue
        groups.append(([value], judged, blocked))
    return {value: ("|".join(values), n, b) for values, n, b in groups for value in values}
