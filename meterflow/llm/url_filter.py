"""Judge URLs by fixed rules and, where none fits, by the template their site uses.

The rules label the URLs they fit.  Paths form a tree per host, which grows only where
labels tell its branches apart: a segment that many pages share and whose labels differ
from its siblings' keeps a branch of its own; variable segments and branches with similar
labels merge into a wildcard.  A template is allowed while its smoothed share of allowed
labels stays high enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

# (host and path, verdict): fits the host and its subdomains where the path starts so.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, both empty for a null or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.regexp_extract(url, PARTS, 2)


def _longest_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, decision in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _grow(shapes: DataFrame, owner: list[str], branch: str, min_share: float, deviations: float) -> DataFrame:
    """Add ``branch``: the template of the branch that each shape ends in, in a tree for each ``owner``.

    Each round splits every branch at its first segment where some value stands on
    ``min_share`` of the branch's pages and has a share of allowed labels that differs from
    the other values' by more than ``deviations`` standard deviations.  A split thus needs
    more than ``deviations ** 2`` labels, and a round costs the same at any depth.
    """
    growing = shapes.withColumn(branch, F.lit("")).withColumn("at", F.lit(0))
    node, ended = [*owner, branch], []
    while True:
        sums = [F.sum(c).alias(c) for c in ("n", "allow", "labels")]
        whole = (growing.groupBy(*node).agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "allow", "labels")])
                 .where((F.col("all_allow") > 0) & (F.col("all_allow") < F.col("all_labels")) & (F.col("all_labels") > deviations ** 2)))
        values = (growing.select(*node, "at", "n", "allow", "labels", F.posexplode("segments").alias("place", "value"))
                  .where("place >= at").groupBy(*node, "place", "value").agg(*sums))
        others = F.col("all_labels") - F.col("labels")
        share = F.col("all_allow") / F.col("all_labels")
        gap = F.try_divide("allow", "labels") - F.try_divide(F.col("all_allow") - F.col("allow"), others)
        chance = share * (1 - share) * (F.try_divide(F.lit(1), "labels") + F.try_divide(F.lit(1), others))
        # At most 1 / min_share values of a place are kept apart.
        splits = stored(values.join(whole, node)
                        .where((F.col("n") >= min_share * F.col("all_n")) & (gap * gap > deviations ** 2 * chance))
                        .groupBy(*node, "place").agg(F.collect_set("value").alias("kept"))
                        .groupBy(*node).agg(F.min(F.struct("place", "kept")).alias("split")))
        if splits.isEmpty():
            break
        value = F.get("segments", F.col("split.place"))
        token = F.when(F.array_contains("split.kept", value), value).otherwise("*")
        grown = F.concat(branch, F.repeat(F.lit("/*"), F.col("split.place") - F.col("at")), F.lit("/"), token)
        step = stored(growing.join(splits, node, "left"))
        ended.append(step.where("split is null").drop("split", "at"))
        growing = step.where("split is not null").withColumns({branch: grown, "at": F.col("split.place") + 1}).drop("split")
    return reduce(DataFrame.unionByName, ended, growing.drop("at"))


def filter_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: list[tuple[str, str]] | None = None,
                min_share: float = 0.01, deviations: float = 2.0, prior: float = 4.0, min_purity: float = 0.5) -> DataFrame:
    """Verdict on every URL: ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``rule`` is the longest fitting one, else null.  Without a rule, ``verdict``
    is ``allow`` where the template's ``purity`` is at least ``min_purity``.
    Purity is the share of allowed labels under the template on its host,
    smoothed by ``prior`` labels at the share of the branch that the path takes in
    one tree over all hosts, which is smoothed likewise by the overall share.
    Digits in a path are alike; ``/**`` ends every template.  A null url has an
    empty host and path and is judged like any other.  Each repeated row counts,
    and an empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    host, path = split_url(F.col(url))
    name, decision = _longest_rule(rules)
    judged = (pages.select(F.col(key), host.alias("host"), path.alias("path"))
              .select(key, "host", "path", name.alias("rule"), decision.alias("decision"),
                      F.regexp_replace("path", "[0-9]+", "#").alias("shape")))

    # From here on a row is a distinct shape of a host, not a page.
    shapes = stored(judged.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count_if(F.col("decision") == "allow").alias("allow"), F.count("decision").alias("labels"))
        .withColumn("segments", F.split(F.regexp_replace("shape", "^/", ""), "/")))
    grown = stored(_grow(_grow(shapes, ["host"], "template", min_share, deviations), [], "anywhere", min_share, deviations))

    def labels(owner: str) -> list[Column]:
        return [F.sum("allow").alias(f"{owner}_allow"), F.sum("labels").alias(f"{owner}_labels")]

    overall = grown.agg(*labels("all")).first()
    base = ((overall.all_allow or 0) + 1) / ((overall.all_labels or 0) + 2)
    shared = (F.col("any_allow") + prior * base) / (F.col("any_labels") + prior)
    purity = (F.col("own_allow") + prior * shared) / (F.col("own_labels") + prior)
    verdicts = (grown.join(grown.groupBy("host", "template").agg(*labels("own")), ["host", "template"])
                .join(grown.groupBy("anywhere").agg(*labels("any")), "anywhere")
                .select("host", "shape", F.concat("template", F.lit("/**")).alias("template"), purity.alias("purity")))
    return judged.join(verdicts, ["host", "shape"], "left").select(
        key, "host", "path", "rule",
        F.coalesce("decision", F.when(F.col("purity") >= min_purity, "allow").otherwise("block")).alias("verdict"),
        "template", "purity")
