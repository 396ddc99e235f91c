"""Removal of boilerplate: lines that appear on many sites.

How many sites a line is on is estimated by HyperLogLog sketches, which merge while lines are
aggregated. Only lines whose estimate is near the threshold have their sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line on so many sites is boilerplate.
LEAST_SITES = 10
#: 2 ** SKETCH_BITS registers; the estimates' standard error is below 2 %.
SKETCH_BITS = 12
#: Share of the threshold within which estimates are checked, over five standard errors.
NEAR = 0.1


def line_key(line: Column) -> Column:
    """Hash of a line without outer blanks and without regard to case; null for a blank line."""
    plain = F.lower(F.btrim(line, F.lit(" \t\r\x0b\f")))
    return F.when(plain != "", F.xxhash64(plain))


def boilerplate_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The keys of lines (key, site) that are on at least ``least_sites`` different sites.

    Null sites count as no site. Rows without a key are not looked at.
    """
    known = lines.where("key IS NOT NULL AND site IS NOT NULL")
    # A line needs as many rows as sites; all others are out before any sketch is built.
    often = known.groupBy("key").count().where(F.col("count") >= least_sites).select("key")
    spread = (known.join(often, "key", "left_semi").groupBy("key")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
              .where(F.col("sites") >= least_sites * (1 - NEAR)).checkpoint())
    sure = F.col("sites") > least_sites * (1 + NEAR)
    exact = (known.join(spread.where(~sure), "key", "left_semi").select("key", "site").distinct()
             .groupBy("key").count().where(F.col("count") >= least_sites).select("key"))
    return spread.where(sure).select("key").unionByName(exact)


def remove_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES, site: str = "source") -> DataFrame:
    """(doc_id, text, n_lines, n_removed): every document without lines that many sites share.

    Other lines stay as they are and in order, blank ones too. A null text stays null with no
    lines. Documents that repeat an id lose the same lines. Other columns are not looked at.
    """
    parts = F.split("text", "\n")
    keys = docs.select("doc_id", F.col(site).alias("site"), F.explode(F.transform(parts, line_key)).alias("key"))
    shared = boilerplate_lines(keys.select("key", "site"), least_sites)
    found = keys.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("shared"))
    rows = docs.select("doc_id", "text").join(found, "doc_id", "left").withColumn("lines", parts)
    kept = F.when(F.col("shared").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.coalesce(F.array_contains("shared", line_key(x)), F.lit(False))))
    return rows.withColumn("kept", kept).select(
        "doc_id", F.array_join("kept", "\n").alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"))
