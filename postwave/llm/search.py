"""Ranked search of all documents for many queries at once, one query term after another.

A term is a run of ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z.
Each document scores by the weights of the query's terms it has, damped by how long it is.

Documents are split over tasks. A task goes through a query's terms from the rarest to the
most common and adds up scores per document. Once the terms that are left cannot lift a new
document to the task's worst result, only documents that have a score already are continued,
exactly. The best of all tasks are the best of all documents.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, LongType, StructField, StructType

from postwave.llm.words import places, slices, word_hashes
from postwave.session import stored

RESULTS = 10
#: Length damping: a document as long as the average has the norm 100, and this much of it follows the length.
LENGTH_SHARE = 90
#: Queries are sent to all tasks in blocks of about so many pairs of query and term, one pass over the postings each.
BLOCK_TERMS = 1_000_000

_BYTES = np.arange(256)
_TERM_BYTES = ((_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 65) & (_BYTES <= 90)
               | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128))


def term_hashes(text: Column | str) -> Column:
    """The distinct terms of a text as hashes; none for null."""

    @F.arrow_udf("array<long>")
    def distinct(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            hashes, ends = word_hashes(part, _TERM_BYTES)
            found += [np.unique(own.view(np.int64)) for own in np.split(hashes, ends[:-1])]
        return pa.array(found, pa.list_(pa.int64()))

    return distinct(text)


def postings(docs: DataFrame, doc_id: str, text: str, terms: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of every document: its length and which of ``terms``, given in
    ascending order, it has how often, by their places."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                hashes, ends = word_hashes(part, _TERM_BYTES)
                place, hit = places(known.value, hashes)
                owner = np.repeat(np.arange(len(part)), np.diff(ends, prepend=0))[hit]
                pairs, counts = np.unique(owner * len(known.value) + place[hit], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(known.value)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32()))
                         for values in (pairs % max(1, len(known.value)), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(np.diff(ends, prepend=0), pa.int64()), *lists],
                    ["doc_id", "n_terms", "terms", "counts"])
                at += len(part)

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return own.mapInArrow(find, f"doc_id {own.schema[0].dataType.simpleString()}, n_terms long, "
                                "terms array<int>, counts array<int>")


def document_frequencies(found: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            sums += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], ["term", "n"])

    sums = np.zeros(size, np.int64)
    rows = found.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    sums[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return sums


@dataclass
class Queries:
    """Queries with their terms from the rarest to the most common, and what scores depend on."""

    names: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    all_terms: int


def term_gains(counts: np.ndarray, owner: np.ndarray, lengths: list[int], queries: Queries) -> np.ndarray:
    """What each posting adds to its document's score for a term of weight 1."""
    # Whole numbers of any size: length times number of documents can pass 64 bits.
    norms = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * queries.documents // max(1, queries.all_terms)
                      for n in lengths], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms[owner])


def add_up(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, worst: int, most: int) -> np.ndarray:
    """Scores of all documents that can reach the ``most`` best or the score ``worst``; others may have less or 0.

    ``lists`` has the documents of each term, without repeats, and what the term adds to them.
    """
    scores = np.zeros(documents, np.int64)
    left = np.cumsum([gains.max() for _, gains in lists][::-1])[::-1]
    growing = True
    for (owners, gains), reach in zip(lists, left, strict=True):
        growing = growing and reach >= worst
        if growing:
            scores[owners] += gains
            if documents > most:
                worst = max(worst, int(np.partition(scores, documents - most)[documents - most]))
        else:
            begun = scores[owners] > 0
            scores[owners[begun]] += gains[begun]
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores above 0; equal ones by ascending id, missing ids last."""
    if len(scores) > most:
        likely = np.flatnonzero((scores > 0) & (scores >= np.partition(scores, len(scores) - most)[len(scores) - most]))
    else:
        likely = np.flatnonzero(scores > 0)
    return likely[np.lexsort((ids[likely], unnamed[likely], -scores[likely]))[:most]]


def _ranked(found: DataFrame, queries: Queries, name: str, query_type: DataType, most: int) -> DataFrame:
    """The best documents of each task for each query."""
    shared = found.sparkSession.sparkContext.broadcast(queries)
    id_type = to_arrow_type(found.schema["doc_id"].dataType)

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        none = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
        heads = [none] * len(asked.terms)
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy()
            unnamed = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            terms = batch.column(2).flatten().to_numpy()
            gains = term_gains(batch.column(3).flatten().to_numpy().astype(np.int64), owner, batch.column(1).to_pylist(), asked)
            order = np.argsort(terms, kind="stable")
            owner, gains = owner[order], gains[order] * asked.weights[terms[order]]
            bounds = np.searchsorted(terms[order], np.arange(len(asked.weights) + 1))
            for query, own in enumerate(asked.terms):
                lists = [(owner[bounds[t]:bounds[t + 1]], gains[bounds[t]:bounds[t + 1]])
                         for t in own if bounds[t] < bounds[t + 1]]
                scores, names, nameless = heads[query]
                found = add_up(lists, len(batch), int(scores[-1]) if len(scores) == most else 0, most)
                new = _best(found, ids, unnamed, most)
                merged = (np.append(scores, found[new]), np.append(names, ids[new]), np.append(nameless, unnamed[new]))
                kept = _best(*merged, most)
                heads[query] = tuple(part[kept] for part in merged)
        query = np.repeat(np.arange(len(heads)), [len(scores) for scores, _, _ in heads])
        scores, names, nameless = (np.concatenate([none[i], *(head[i] for head in heads)]) for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [asked.names.take(pa.array(query)), pa.array(names, id_type, mask=nameless), pa.array(scores)], [name, "doc_id", "score"])

    return found.mapInArrow(rank, StructType([StructField(name, query_type), found.schema["doc_id"], StructField("score", LongType())]))


def search(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", doc_id: str = "doc_id",
           text: str = "text", most: int = RESULTS) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``most`` best documents of each query, scores above 0 only.

    Equal scores are ranked by ascending integer doc_id, documents without one last. Every
    row of ``docs`` is a document of its own, repeated ones too. Rows of ``queries`` with the
    same id, or without one, are one query with the terms of all of them. A query without
    terms, or whose terms no document has, has no results. Null and empty texts have no
    terms. Other columns are not looked at.
    """
    pairs = stored(queries.select(F.col(query_id).alias(query_id), F.explode(term_hashes(text)).alias("term")).distinct(),
                   "search_terms")
    blocks = -(-pairs.count() // BLOCK_TERMS)
    results = []
    for block in range(max(1, blocks)):
        own = pairs.where(F.pmod(F.xxhash64(query_id), F.lit(max(1, blocks))) == block)
        asked = own.groupBy(query_id).agg(F.collect_list("term").alias("terms")).toArrow().combine_chunks()
        lists = [np.array(x, np.int64).view(np.uint64) for x in asked["terms"].to_pylist()]
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *lists]))
        found = stored(postings(docs, doc_id, text, terms), "search_postings")
        total = found.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("all")).first()
        holding = document_frequencies(found, len(terms))
        weights = np.array([math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        places = [np.searchsorted(terms, x) for x in lists]
        names = asked[query_id].combine_chunks() if len(asked) else pa.array([], asked.schema.field(0).type)
        results.append(_ranked(found, Queries(names, [x[np.argsort(holding[x], kind="stable")] for x in places],
                                              weights, total["n"], total["all"]),
                               query_id, pairs.schema[query_id].dataType, most))
    best = results[0]
    for more in results[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy(query_id).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(query_id, "rank", "doc_id", "score"))
