"""Secrets in every version of every text, scanning each distinct content only once.

Versions are addressed by the SHA-256 of their text. A ledger on shared storage
holds what each content was scanned for and what was found, so a later scan
reads only contents or rules that are new, and findings are joined back to all
versions that share a content. Everything runs on built-in functions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.sources.store import committed_versions, write_version


class Rule(NamedTuple):
    """Matches of ``pattern`` (Java syntax), leftmost first, whose ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A rule that changes in any way is a new version, for which all contents are scanned again."""
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:8]}"


#: Published forms of credentials; spans that start together are listed in this order.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("github", r"(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{50,})"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("key_block", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("url_login", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+,;=-]+@"),
)


def find_secrets(versions: DataFrame, ledger: str, key: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (``text`` and columns ``key`` that tell versions apart) with ``blob`` and ``spans`` instead of the text.

    ``spans`` lists kind, start and end (code points from 0, end exclusive) by
    start, then in the order of ``rules``. ``ledger`` is a folder on shared
    storage, kept between calls; each call adds one part to it. A null text
    counts as empty and has no spans; repeated rows stay, each with its spans.
    """
    spark = versions.sparkSession
    blobs = versions.select(*key, F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    wanted = F.array(*[F.lit(r.version) for r in rules])
    one = blobs.groupBy("blob").agg(F.min(F.struct(*key)).alias("one"))
    known = read_ledger(spark, ledger)
    missing = one.withColumn("missing", wanted)
    if known is not None:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        missing = one.join(seen, "blob", "left").withColumn(
            "missing", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))).drop("seen")
    missing = missing.where("size(missing) > 0")
    # Joined on the version as well, so that the copies of a common text do not meet in one task.
    unseen = blobs.withColumn("one", F.struct(*key)).join(missing, ["blob", "one"]).select("blob", "text", "missing")
    hits = _spans(unseen, rules)
    write_version(missing.select("blob", F.col("missing").alias("rules")).join(hits, "blob", "left"), ledger)

    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = F.filter(F.flatten(F.collect_list("found")), lambda s: F.array_contains(wanted, s["rule"]))
    ordered = F.array_sort(F.transform(current, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(wanted, s["rule"]).cast("int").alias("place"), s["end"].alias("end"))))
    spans = F.transform(ordered, lambda s: F.struct(
        F.element_at(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = read_ledger(spark, ledger).where("found is not null").groupBy("blob").agg(spans.alias("spans"))
    none = F.array().cast(found.schema["spans"].dataType)
    return blobs.drop("text").join(found, "blob", "left").withColumn("spans", F.coalesce("spans", none))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """All parts of the ledger: blob, rules it was scanned for, and what was found (null if nothing)."""
    parts = committed_versions(spark, ledger)
    return spark.read.parquet(*[f"{ledger}/{p}" for p in parts]) if parts else None


def _spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per blob with a secret: ``found``, its spans by rule version.

    Spark's functions return matches, not where they are. The text between the
    matches has the missing lengths, so a running sum gives the places.
    """
    matches = texts.withColumns({f"m{i}": F.when(F.array_contains("missing", F.lit(r.version)), F.regexp_extract_all(
        "text", F.lit(r.pattern), F.lit(0))) for i, r in enumerate(rules)})
    parts = F.array(*[_pieces(r, F.col(f"m{i}")) for i, r in enumerate(rules)])
    pieces = (matches.select("blob", F.explode(F.filter(parts, lambda p: p.isNotNull())).alias("p"))
              .select("blob", "p.rule", "p.least", F.posexplode("p.pieces").alias("place", "piece"))
              .where("piece.match is not null")
              .select("blob", "rule", "least", "place", F.length("piece.gap").alias("gap"),
                      F.length("piece.match").alias("size"), F.length("piece.value").alias("value")))
    # A repeated row scans its content twice; one result is enough.
    pieces = pieces.repartition("blob").dropDuplicates(["blob", "rule", "place"])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "rule").orderBy("place"))
    return (pieces.withColumn("end", end).where("value >= least").groupBy("blob").agg(F.collect_list(F.struct(
        "rule", (F.col("end") - F.col("size")).cast("int").alias("start"), F.col("end").cast("int").alias("end"))).alias("found")))


def _pieces(rule: Rule, matches: Column) -> Column:
    """The text cut at its matches: the gap before each one, the match and the value in it."""
    values = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    pieces = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    return F.when(F.exists(matches, lambda m: F.length(m) >= rule.least), F.struct(
        F.lit(rule.version).alias("rule"), F.lit(rule.least).alias("least"), pieces.alias("pieces")))
