"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``size`` smallest distinct 64-bit shingle hashes of a text in
ascending order, or all of them if there are fewer. The fingerprint of a whole is the merge
of those of its parts, so parts can be fingerprinted anywhere and merged later. Two
fingerprints estimate how alike their texts are, how much of one is in the other, and how
many distinct shingles a text has; while a text has fewer than ``size`` shingles these are exact.

Null and blank texts have an empty fingerprint. Two empty ones are alike (1.0); an empty one
and another are not (0.0).
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.words import SHINGLE_WORDS, shingle_hashes, slices

SIZE = 128
#: Documents in a block of neighbours, about, and most blocks of a table; beyond that, blocks grow.
BLOCK_DOCUMENTS, MOST_BLOCKS = 4096, 10_000


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes, ascending."""
    if len(hashes) > 4 * size:
        # Even hashes have about 2 * size below this limit; repeats may leave too few.
        low = _distinct(hashes[hashes < np.uint64(2 * size * 2.0 ** 64 / len(hashes))])
        if len(low) >= size:
            return low[:size]
    return _distinct(hashes)[:size]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of both texts that both have."""
    union = np.union1d(a, b)[:size]
    return np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean() if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    own = a[np.isin(a, np.union1d(a, b)[:size])]
    return float(np.isin(own, b).mean()) if len(own) else float(not len(a))


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[size - 1]) / 2.0 ** 64)


def _hashes(value: bytes | None) -> np.ndarray:
    return np.frombuffer(value or b"", "<u8")


def _sketches(texts: pa.Array, size: int, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    for part in slices(texts):
        hashes, stops = shingle_hashes(part, width)
        for own in np.split(hashes, stops[:-1]):
            yield smallest(own, size).astype("<u8")


def fingerprint(text: Column | str, size: int = SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as binary: little-endian 64-bit hashes, ascending."""

    @F.arrow_udf("binary")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in _sketches(texts, size, width)], pa.binary())

    return sketch(text)


def _compared(measure, a: Column | str, b: Column | str, size: int) -> Column:
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([float(measure(_hashes(x), _hashes(y), size)) for x, y in pairs], pa.float64())

    return compare(a, b)


def likeness(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """Estimated resemblance (0 to 1) of the texts behind two fingerprint columns."""
    return _compared(resemblance, a, b, size)


def contained(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """Estimated share of the first column's shingles that the second column's text has."""
    return _compared(containment, a, b, size)


def shingle_count(a: Column | str, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles behind a fingerprint column."""

    @F.arrow_udf("double")
    def count(values: pa.Array) -> pa.Array:
        return pa.array([distinct_shingles(_hashes(x), size) for x in values.to_pylist()], pa.float64())

    return count(a)


def merge_fingerprints(parts: DataFrame, key: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint per key over all its rows, as (key, column).

    Each task first merges the rows that it has, so a key takes one fingerprint per task
    through the shuffle, however many rows it has. Null fingerprints count as empty; a null
    key is a key. Other columns are dropped.
    """
    narrow = parts.select(F.col(key).alias("key"), F.col(column).alias("part"))

    def combine(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[object, np.ndarray] = {}
        for batch in batches:
            for k, rows in batch.groupby("key", dropna=False, sort=False)["part"]:
                k = None if pd.isna(k) else k
                own = [_hashes(x) for x in rows]
                kept[k] = smallest(np.concatenate([kept.get(k, _hashes(None)), *own]), size)
        yield pd.DataFrame({"key": pd.Series(list(kept), dtype=object),
                            "part": [x.astype("<u8").tobytes() for x in kept.values()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return next(combine([rows]))

    merged = narrow.mapInPandas(combine, narrow.schema).groupBy("key").applyInPandas(merge, narrow.schema)
    return merged.select(F.col("key").alias(key), F.col("part").alias(column))


def with_blocks(rows: DataFrame) -> DataFrame:
    """Rows with the number of their block: runs of about equally many rows by ascending doc_id.

    Blocks begin at quantiles of the ids, so gaps between ids do not matter. Rows without an id
    are in block -1.
    """
    number = min(MOST_BLOCKS, rows.count() // BLOCK_DOCUMENTS + 1)
    quantiles = F.percentile_approx("doc_id", [i / number for i in range(number)], max(10_000, 10 * number))
    starts = sorted(set(rows.agg(quantiles).first()[0] or [0]))
    table = F.array(*map(F.lit, starts))
    # Binary search for the number of starts that are not above an id.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))))
    block = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    return rows.withColumn("block", F.when(F.col("doc_id").isNull(), -1).otherwise(block))


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, next_text) with the text of the document that has the next higher id.

    The last document is followed by the first. Neighbours meet in blocks of ids; the first
    document of each block is also sent to the block before. There are at most MOST_BLOCKS
    blocks, so the list of their first documents is small enough for every task, and the texts
    are shuffled once. Rows without an id come first.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = with_blocks(rows)
    order = Window.orderBy("block")
    blocks = rows.groupBy("block").agg(F.min("doc_id").alias("head"))
    before = blocks.select(
        "head", F.coalesce(F.lag("block").over(order),
                           F.max("block").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                           ).alias("before"))
    heads = (rows.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("head")))
             .select("doc_id", "text", F.col("before").alias("block"), F.lit(True).alias("guest")))
    met = rows.withColumn("guest", F.lit(False)).unionByName(heads)
    nearest = Window.partitionBy("block").orderBy("guest", "doc_id")
    return (met.withColumn("next_text", F.lead("text").over(nearest))
            .where(~F.col("guest")).select("doc_id", "text", "next_text"))


def edit_sensitivity(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """How fingerprints react to edits: each text against a half-rewritten one and its neighbour.

    The edited text keeps the first half of a text and goes on with the beginning of the next
    document's, by ascending id. Fingerprints are returned in base64. Null texts count as
    empty; columns other than doc_id and text are not looked at; an empty table gives no rows.
    """
    # One function for all columns, so that a task holds its texts in one Python process.
    @F.arrow_udf("fingerprint string, edited_fingerprint string, near_edited double, near_next double, "
                 "distinct_shingles double")
    def compare(texts: pa.Array, edited: pa.Array, following: pa.Array) -> pa.Array:
        found = [(base64.b64encode(own).decode(), base64.b64encode(other).decode(), float(resemblance(own, other, size)),
                  float(resemblance(own, after, size)), distinct_shingles(own, size))
                 for own, other, after in zip(*(_sketches(x, size) for x in (texts, edited, following)), strict=True)]
        kinds = {"fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(),
                 "near_next": pa.float64(), "distinct_shingles": pa.float64()}
        columns = zip(*found, strict=True) if found else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)],
                                          names=list(kinds))

    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = (with_next_text(docs)
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce("next_text", F.lit("")).alias("next_text"))
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", F.concat(F.col("text").substr(F.lit(1), (F.col("n_chars") - half).cast("int")),
                                           F.col("next_text").substr(F.lit(1), half)))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    compare("text", "edited", "next_text").alias("found")))
    return rows.select("doc_id", "n_chars", "edited_sha256", "found.*")
