"""Mixing sources to target weights by capped water-filling and seeded repetition.

Every source gets words in proportion to its weight, but never more than a maximum number of
passes over its documents; what such a source cannot take is shared among the others by
weight. A target is met by whole passes over a source and one partial pass over documents
drawn in the order of a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 17


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(doc_id: Column | str, seed: int = SEED) -> Column:
    """A document's place in the seeded order in which partial passes draw."""
    return F.xxhash64(doc_id, F.lit(seed))


def water_fill(sources: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (source_size, weight); the targets sum up to all sizes.

    Sources are clamped in the order in which rising water reaches their caps. The level that
    remains is the highest one that the next source can still take.
    """
    cap = epochs * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "source")
    clamped, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(clamped), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(clamped), F.lit(0))))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= cap / F.col("weight"), F.col("level"))).over(every))
            .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight"))).drop("level"))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """One row per source: source_size, target, and which documents it repeats how often.

    ``sizes`` has (source, size, place) per document. All documents of a source are taken
    ``passes`` times; those whose place is at most ``last_place``, and the one at
    ``extra_place``, once more. Weights are dealt to the sources in the order of their names,
    null last. The place that ends a partial pass is found in a histogram of places first, so
    only one bin of each source is sorted.
    """
    weight = F.array(*map(F.lit, weights))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(weight, ((rank - 1) % len(weights) + 1).cast("int"))))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    sources = (water_fill(sources, epochs).withColumn("passes", passes)
               .withColumn("wanted", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))))

    def of(table: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        return table.join(other.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")), how).drop("own")

    wanted = sources.select("source", "wanted")
    binned = sizes.withColumn("bin", F.shiftright("place", 54))
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    edge = (of(bins.withColumn("upto", upto), wanted).where("wanted > 0 AND upto >= wanted").groupBy("source")
            .agg(F.min("bin").alias("edge"), F.min_by(F.col("upto") - F.col("words"), "bin").alias("below"),
                 F.first("wanted").alias("wanted")))
    running = F.col("below") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    inside = of(binned, edge).where("bin = edge").withColumn("upto", running)
    last = (inside.where("upto <= wanted").groupBy("source")
            .agg(F.max("place").alias("place"), F.max("upto").alias("taken")))
    last = (of(edge, last, "left")
            .select("source", F.coalesce("place", F.shiftleft("edge", 54) - 1).alias("last_place"),
                    (F.col("wanted") - F.coalesce("taken", "below")).alias("gap")))
    # One more document comes closest to filling what is left.
    miss = F.abs(F.col("size") - F.col("gap"))
    extra = (of(sizes, last).where((F.col("place") > F.col("last_place")) & (miss < F.col("gap"))).groupBy("source")
             .agg(F.min_by("place", F.struct(miss, "place")).alias("extra_place")))
    return (of(of(sources, last.drop("gap"), "left"), extra, "left")
            .select("source", "source_size", "target", "passes", "last_place", "extra_place"))


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows (source, place, ...) with their source's plan and ``copies``, the times they are taken."""
    once_more = F.coalesce((F.col("place") <= F.col("last_place")) | (F.col("place") == F.col("extra_place")),
                           F.col("place") <= F.col("last_place"), F.lit(False))
    return (rows.join(plan.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned")))
            .withColumn("copies", (F.col("passes") + once_more.cast("int")).cast("int")))


def document_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, place) of each document, stored so that texts are read once."""
    return docs.select("doc_id", "source", word_count("text").alias("size"), draw("doc_id", seed).alias("place")).checkpoint()


def mixture(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document the mix takes.

    A null source is a source, a null text has no words. Documents that repeat an id share
    its draw. The same seed gives the same mix.
    """
    sizes = document_sizes(docs, seed)
    return _planned(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    plan = mixing_plan(document_sizes(docs, seed))
    rows = docs.select(F.struct("*").alias("doc"), "source", draw("doc_id", seed).alias("place"))
    return (_planned(rows, plan).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))
