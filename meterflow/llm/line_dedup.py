"""Remove boilerplate lines: those that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_boilerplate_lines(docs: DataFrame, site: str = "source", key: str = "doc_id", text: str = "text",
                           max_ratio: float = 0.01, prior: float = 100.0) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``lines_dropped``.

    A line is boilerplate where its repeats, the pages of a site that hold it but
    one, make up more than the share ``max_ratio`` of the site's pages.  The share
    is smoothed by ``prior`` further pages without the line, so that a small site
    needs a few repeats.  The page with the smallest key keeps it, so that its
    content is never lost altogether.  Lines are compared without surrounding
    blanks; blank lines always stay.  Every row is returned: a page that held
    nothing else keeps an empty text.  A null text stays null, null sites form one
    site, and each repeated row counts as a page.  A column of ``docs`` named
    ``lines_dropped`` is replaced.
    """
    # The shuffled rows are 64-bit hashes of lines.  Texts move once, to meet their own list of positions.
    site_key, same_text = F.coalesce(F.col(site).cast("string"), F.lit("")), F.xxhash64(text)
    line_hash = F.transform(_lines(F.col(text)), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
    hashed = docs.select(F.col(key).alias("page"), same_text.alias("same"), site_key.alias("site"), line_hash.alias("hashes"))
    totals = docs.groupBy(site_key.alias("site")).agg(F.count("*").alias("pages"))
    shared = (hashed.select("site", "page", F.explode(F.array_distinct("hashes")).alias("line")).where("line is not null")
              .groupBy("site", "line").agg(F.count("*").alias("found"), F.min("page").alias("keeper"))
              .where(F.col("found") - 1 > max_ratio * prior))
    boilerplate = (shared.join(totals, "site").where(F.col("found") - 1 > max_ratio * (F.col("pages") + prior))
                   .select("site", "line", "keeper"))
    positions = (hashed.select("site", "page", "same", F.posexplode("hashes").alias("at", "line"))
                 .join(boilerplate, ["site", "line"]).where(~F.col("page").eqNullSafe(F.col("keeper")))
                 .groupBy("page", "same").agg(F.collect_set("at").alias("dropped")))
    whole = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), same_text.alias("text_hash"))
    found = whole.join(positions, F.col("id").eqNullSafe(F.col("page")) & F.col("text_hash").eqNullSafe(F.col("same")), "left")
    lines = _lines(F.col("row")[text])
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    cleaned = F.when(F.col("dropped").isNull(), F.col("row")[text]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return found.select(*[(cleaned if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_dropped"],
                        F.coalesce(F.size("dropped"), F.lit(0)).alias("lines_dropped"))
