"""Benchmark decontamination: passages of benchmark items found in documents.

Words are runs of digits, letters and all characters beyond ASCII, with A-Z as a-z. Each
window of 13 consecutive words of an item, or the whole of a shorter item, is a pattern. One
Aho-Corasick automaton over all patterns scans every text once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Characters of benchmark text behind one automaton; a larger benchmark is scanned for in parts.
PART_CHARS = 4_000_000

_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES)
_IS_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128)
_NORMAL = bytes(np.where(_IS_WORD, _LOWER, 32).astype(np.uint8))

HITS = "array<struct<item_id:string,first_word:int,last_word:int,start:int,end:int>>"


def normalised(text: str | None) -> str:
    """The words of a text between single spaces, one character per UTF-8 byte."""
    words = (text or "").encode("utf-8", "replace").translate(_NORMAL).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


def automaton(items: Iterable[tuple[str, str | None]], window: int = WINDOW) -> ahocorasick.Automaton:
    """Automaton whose matches carry the number of words and the ids of the items they are in."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalised(text).split(" ")[1:-1]
        for at in range(max(1, len(words) - window + 1) if words else 0):
            own = words[at:at + window]
            patterns.setdefault(f" {' '.join(own)} ", (len(own), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for pattern, (length, ids) in patterns.items():
        found.add_word(pattern, (length, sorted(ids)))
    found.make_automaton()
    return found


def passages(text: str | None, patterns: ahocorasick.Automaton) -> tuple[int, list[dict]]:
    """Number of words of a text, and the passages it shares with items.

    Overlapping windows of one item are one passage: its first and last word, and where it
    starts and ends in the original text.
    """
    plain = normalised(text)
    spans: dict[str, list[list[int]]] = {}
    spaces = None
    for end, (length, items) in patterns.iter(plain) if len(patterns) and plain else ():
        if spaces is None:
            spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
        last = int(np.searchsorted(spaces, end)) - 1
        for item in items:
            own = spans.setdefault(item, [])
            if own and last - length + 1 <= own[-1][1] + 1:
                own[-1] = [min(own[-1][0], last - length + 1), last]
            else:
                own.append([last - length + 1, last])
    if not spans:
        return max(0, plain.count(" ") - 1), []
    original = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    solid = np.append(_IS_WORD[_LOWER[original]], False)
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    # UTF-8 continuation bytes do not begin a character.
    chars = np.append(0, np.cumsum((original & 0xC0) != 0x80))
    return len(edges) // 2, [
        {"item_id": item, "first_word": a, "last_word": b, "start": int(chars[edges[2 * a]]),
         "end": int(chars[edges[2 * b + 1]])} for item, own in spans.items() for a, b in own]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, n_words, hits) per document, hits being the passages shared with benchmark items.

    The benchmark is read in parts of bounded size, each with an automaton of its own. Null
    texts have no words. Items without an id are named by an empty string.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(item_text))
    parts, part, size = [], [], 0
    for item, value in items.toLocalIterator():
        part.append((item, value))
        size += len(value or "")
        if size > PART_CHARS:
            parts, part, size = [*parts, part], [], 0
    shared = [spark.sparkContext.broadcast(x) for x in [*parts, part]]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [automaton(x.value, window) for x in shared] if len(shared) == 1 else None
        for batch in batches:
            texts = batch.column("text")
            words, hits = [0] * len(texts), [[] for _ in texts]
            for patterns in automata or (automaton(x.value, window) for x in shared):
                for at, value in enumerate(texts):
                    words[at], own = passages(value.as_py(), patterns)
                    hits[at] += own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(hits, _HITS_TYPE)],
                ["doc_id", "n_words", "hits"])

    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, hits {HITS}")


_HITS_TYPE = pa.list_(pa.struct([("item_id", pa.string()), *((x, pa.int32()) for x in ("first_word", "last_word", "start", "end"))]))


def covered_words(hits: Column | str) -> Column:
    """Number of words inside passages; a word counts once, however many passages it is in."""
    spans = F.array_sort(F.transform(hits, lambda x: F.struct(x["first_word"].cast("long"), x["last_word"].cast("long"))))

    def add(done: Column, span: Column) -> Column:
        new = span["col2"] - F.greatest(span["col1"] - 1, done["reach"])
        return F.struct((done["total"] + F.greatest(new, F.lit(0))).alias("total"), F.greatest(done["reach"], span["col2"]).alias("reach"))

    none = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-1).cast("long").alias("reach"))
    return F.aggregate(spans, none, add, lambda done: done["total"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document consists of benchmark passages.

    Returns doc_id, n_words, n_hit (words inside passages), n_items and items_sha256 (the
    items found), contaminated (at least a twentieth of the words is hit) and the hits.
    A document without words is not contaminated.
    """
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda x: x["item_id"])))
    found = find_passages(docs, benchmark).withColumn("n_hit", covered_words("hits")).withColumn("items", items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "hits")
