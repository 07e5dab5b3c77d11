"""Removal of boilerplate lines that many sites share.

The spread of a line is the number of distinct sites that have it.  One
HyperLogLog sketch for each line estimates the spread of all lines in a single
aggregation.  Only lines whose estimate is near the threshold get an exact
distinct count, so most lines cost one small sketch and the decision is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.workspace import cut_lineage

#: Sketches of 2**12 registers err by about 1.6%; six such errors count as near.
SKETCH_LG = 12
SKETCH_MARGIN = 0.1


def site_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """Every non-blank line with its document ``doc``, a hash ``version`` of the whole text,
    ``site``, ``place`` in the text (from 0) and a 128-bit hash ``h1``, ``h2`` of its trimmed text."""
    lines = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(site_col).cast("string").alias("site"),
                        F.posexplode(F.split(F.col(text_col), "\n")).alias("place", "text"))
    text = F.trim("text")
    return (lines.where(text != "")
            .select("doc", "version", "site", "place", F.xxhash64(text).alias("h1"), F.xxhash64(text, F.lit(1)).alias("h2")))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines (``h1``, ``h2``) on at least ``min_sites`` distinct sites, each with
    ``keeper``, the document, place and version that has it first."""
    near = min_sites * SKETCH_MARGIN
    # Most lines occur too rarely to be on so many sites; they need no sketch.
    often = cut_lineage(lines.groupBy("h1", "h2").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites)
                        .select("h1", "h2"))
    spread = cut_lineage(
        lines.join(often, ["h1", "h2"], "left_semi").groupBy("h1", "h2")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG))).alias("estimate"),
             F.min(F.struct("doc", "place", "version")).alias("keeper"))
        .where(F.col("estimate") >= min_sites - near))
    unsure = spread.where(F.col("estimate") <= min_sites + near).select("h1", "h2")
    exact = (lines.join(unsure, ["h1", "h2"], "left_semi").select("h1", "h2", "site").distinct()
             .groupBy("h1", "h2").agg(F.count("site").alias("exact")))
    return (spread.join(exact, ["h1", "h2"], "left")
            .where(F.coalesce("exact", "estimate") >= min_sites).select("h1", "h2", "keeper"))


def remove_site_boilerplate(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                            site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with the lines removed that occur on ``min_sites`` or more distinct
    sites, and the number of ``removed_lines``.

    The first document (by id, then place) that has such a line keeps it, so no
    content disappears from the corpus.  Lines are equal if they are without outer
    spaces; blank lines stay.  No document is dropped; one made of boilerplate
    alone ends up with an empty text.  A null text stays null; a null site does
    not count as a site, and its lines are cleaned like others.  Rows that repeat
    an id and its text lose the same lines; with different texts, each loses its own.
    Rows without an id are returned unchanged.
    """
    lines = cut_lineage(site_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, site_col))
    boilerplate = cut_lineage(widespread_lines(lines, min_sites))
    # The documents to clean grow with the corpus, so they are never broadcast.
    cleaned = (lines.join(boilerplate, ["h1", "h2"]).where(F.struct("doc", "place", "version") != F.col("keeper"))
               .groupBy("doc", "version").agg(F.collect_set("place").alias("places"))).hint("merge")
    text, places = docs[text_col], cleaned["places"]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, place: ~F.array_contains(places, place)), "\n")
    columns = [F.when(places.isNull(), text).otherwise(kept).alias(text_col) if name == text_col else docs[name]
               for name in docs.columns if name != "removed_lines"]
    removed = F.when(places.isNull(), 0).otherwise(F.size(places)).alias("removed_lines")
    return docs.join(cleaned, (docs[id_col] == cleaned["doc"]) & (F.xxhash64(text) == cleaned["version"]), "left").select(*columns, removed)
