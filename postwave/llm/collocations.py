"""Phrases whose words keep company: candidates in tries, counted in whole corpora.

Texts are cut at punctuation and line ends into pieces and those at spaces and tabs into words;
A-Z count as a-z. Every language is counted for itself. A phrase of two to five words is a
candidate if it occurs often enough. It scores by how much more often it occurs than its two
parts would meet by chance, at the cut where that is least.

Frequent words get numbers, and texts become arrays of these. A phrase can only be frequent if
the phrases one word shorter in it are, so these are laid out as tries in arrays, which are
broadcast. In each task all text positions step through a trie together, one word further at a
time. The state that a position reaches and the word after it stand for a longer phrase. Tasks
send how often they met each as arrays, dealt out by phrase, and the sums tell which are frequent.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.words import mix, places, slices, span_hashes, text_bytes, word_spans
from postwave.session import stored

LONGEST = 5
LEAST = 100
RESULTS = 2000
UNKNOWN_LANGUAGE = "und"
#: Most words or phrases that are broadcast at once; more are taken in several passes.
BLOCK_WORDS = BLOCK_PHRASES = 4_000_000
#: Words handled at once in a task.
STRETCH = 1 << 19
#: Different phrases that a task gathers before it sends their counts.
GATHERED = 1 << 21
#: Words of the corpus for each part into which phrases are dealt.
PART_WORDS = 1 << 20

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BREAKS = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORD_BYTES = ~_BREAKS & ~np.isin(_BYTES, list(b" \t"))
#: Word hashes have this bit until a number takes their place; numbers are smaller.
_HASH_BIT = np.uint64(1 << 63)
_WORD_BITS = np.uint64(32)
#: Multiplied by an odd number, phrases are spread evenly; its inverse leads back.
_SPREAD = 0x9E3779B97F4A7C15
_BACK = pow(_SPREAD, -1, 1 << 64)

Batches = Iterable[pa.RecordBatch]


def _language_salts(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    codes = langs.dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(str(x).encode(), digest_size=8).digest()) for x in codes.dictionary.to_pylist()]
    return np.array(salts, np.uint64)[codes.indices.to_numpy()] if len(langs) else np.empty(0, np.uint64)


def _keys(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """One hash for a word in a language."""
    return mix(hashes ^ salts) | _HASH_BIT


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) of the words of (lang, text), summed over slices of texts."""
    for batch in batches:
        at = 0
        for texts in slices(batch.column(1), 8 << 20):
            langs = batch.column(0).slice(at, len(texts))
            at += len(texts)
            data, bounds = text_bytes(texts)
            solid = _WORD_BYTES[data]
            starts, stops = word_spans(data, bounds, solid)
            owner = np.searchsorted(bounds, starts, "right") - 1
            keys = _keys(span_hashes(data, solid, starts, stops), _language_salts(langs)[owner])
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            lower = _LOWER[data].tobytes()
            words = pa.array([lower[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(owner[first])), words.cast(pa.string()), pa.array(counts)],
                                             ["lang", "word", "n"])


def _hashed(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The words of each text of (lang, text) as hashes, with a 0 after each piece."""
    for batch in batches:
        at = 0
        for texts in slices(batch.column(1)):
            data, bounds = text_bytes(texts)
            solid = _WORD_BYTES[data]
            starts, stops = word_spans(data, bounds, solid)
            owner = np.searchsorted(bounds, starts, "right") - 1
            salts = _language_salts(batch.column(0).slice(at, len(texts)))
            at += len(texts)
            keys = _keys(span_hashes(data, solid, starts, stops), salts[owner])
            breaks = np.cumsum(_BREAKS[data])[starts]
            cut = np.flatnonzero(np.append((np.diff(breaks) > 0) | (np.diff(owner) > 0), True)[:len(keys)]) + 1
            ends = np.searchsorted(starts, bounds[1:])
            yield _packed(np.insert(keys, cut, 0), ends + np.searchsorted(cut, ends, "right"))


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One binary value per text of its 64-bit numbers."""
    offsets = pa.py_buffer(np.append(0, ends * 8).astype(np.int64))
    packed = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])
    return pa.RecordBatch.from_arrays([packed.cast(pa.binary())], ["words"])


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of successive texts of (words), and where each text ends."""
    column = batch.column(0).cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 8
    if not len(column) or bounds[0] == bounds[-1]:
        return
    words = np.frombuffer(column.buffers()[2], np.uint64, count=bounds[-1])
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + STRETCH, "right")) - 1)
        yield words[bounds[at]:bounds[to]], bounds[at + 1:to + 1] - bounds[at]
        at = to


def _named(keys: np.ndarray, numbers: np.ndarray, last: bool) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Put numbers in place of the given word hashes, and at last 0 for all hashes that are left."""

    def replace(words: np.ndarray) -> np.ndarray:
        place, known = places(keys, words)
        replaced = np.where(words < _HASH_BIT, words, 0) if last else words.copy()
        replaced[known] = numbers[place[known]]
        return replaced

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, ends in _stretches(batch):
                yield _packed(replace(words), ends)

    return apply


def _phrases(numbers: np.ndarray) -> pa.Array:
    """Rows of word numbers as binary values of four bytes a word."""
    rows, width = numbers.shape
    data = pa.py_buffer(np.ascontiguousarray(numbers.astype(">u4")))
    offsets = pa.py_buffer((np.arange(rows + 1) * 4 * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), rows, [None, offsets, data])


@dataclass
class Trie:
    """Phrases as numbered states: a state follows from another one by a word.

    The first state is 0. ``owner`` has the edge to each state, the state before it and the word
    in one number; ``slots`` is a hash table of the states by these edges. ``ends`` has the state
    at which each phrase ends. All phrases that begin with one of the ``first_words``, from the
    first to before the second number, are in it.
    """

    owner: np.ndarray
    slots: np.ndarray
    ends: np.ndarray
    first_words: tuple[int, int]

    def follow(self, edges: np.ndarray) -> np.ndarray:
        """The states that edges lead to, 0 for edges that do not exist."""
        slots = _first_slots(edges, len(self.slots))
        states = self.slots[slots]
        going = np.flatnonzero((states > 0) & (self.owner[states] != edges))
        while len(going):
            slots[going] = (slots[going] + 1) % len(self.slots)
            states[going] = self.slots[slots[going]]
            going = going[(states[going] > 0) & (self.owner[states[going]] != edges[going])]
        return states

    def steps(self, words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the positions at which so many words of a phrase stand, and the states after them."""
        positions, states = np.arange(len(words)), np.zeros(len(words), np.int64)
        padded = np.append(words, np.zeros(longest, np.uint64))
        for step in range(longest):
            following = padded[positions + step]
            going = following > 0
            positions = positions[going]
            states = self.follow(_edges(states[going], following[going]))
            positions, states = positions[states > 0], states[states > 0]
            yield positions, states

    def spell(self, edges: np.ndarray, length: int) -> np.ndarray:
        """The word numbers of phrases of ``length`` words, given the edges with which they end."""
        words = np.empty((len(edges), length), np.uint64)
        for place in reversed(range(length)):
            words[:, place] = edges & np.uint64(0xFFFFFFFF)
            edges = self.owner[edges >> _WORD_BITS]
        return words


def _edges(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.uint64) << _WORD_BITS | words


def _first_slots(edges: np.ndarray, size: int) -> np.ndarray:
    """Where to look first for edges in a hash table whose size is a power of two."""
    return (edges * np.uint64(_SPREAD) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def build_trie(phrases: pa.Array, first_words: tuple[int, int] = (0, 1 << 32)) -> Trie:
    """Lay phrases, binary values of four bytes a word, out as a trie."""
    bounds = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset:phrases.offset + len(phrases) + 1] // 4
    sizes, numbers = np.diff(bounds), np.frombuffer(phrases.buffers()[2] or b"", ">u4")
    ends, owner, states = np.zeros(len(phrases), np.int64), [np.zeros(1, np.uint64)], 1
    for place in range(max(sizes, default=0)):
        longer = np.flatnonzero(sizes > place)
        edges, which = np.unique(_edges(ends[longer], numbers[bounds[longer] + place].astype(np.uint64)), return_inverse=True)
        ends[longer] = states + which
        owner.append(edges)
        states += len(edges)
    owner = np.concatenate(owner)
    slots = np.zeros(1 << (2 * states).bit_length(), np.int32)
    waiting = np.arange(1, states, dtype=np.int32)
    at = _first_slots(owner[1:], len(slots))
    while len(waiting):
        free = slots[at] == 0
        slots[at[free]] = waiting[free]
        left = slots[at] != waiting
        waiting, at = waiting[left], (at[left] + 1) % len(slots)
    return Trie(owner, slots, ends, first_words)


def _tries(phrases: DataFrame) -> Iterator[Trie]:
    """All phrases of (phrase) as tries of bounded size, by their first words."""
    first = F.conv(F.hex(F.substring("phrase", 1, 4)), 16, 10).cast("long")
    blocks = max(1, -(-phrases.count() // BLOCK_PHRASES))
    cuts = phrases.agg(F.percentile_approx(first, [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0] if blocks > 1 else []
    bounds = [0, *sorted(set(cuts) - {0}), 1 << 32]
    for low, high in zip(bounds, bounds[1:]):
        own = phrases.where((first >= low) & (first < high)).select("phrase").toArrow()["phrase"]
        yield build_trie(pa.concat_arrays([x.cast(pa.binary()) for x in own.chunks]) if len(own) else pa.array([], pa.binary()), (low, high))


def _summed(edges: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different edges in ascending order, and the sums of their counts."""
    order = np.argsort(edges)
    edges, counts = edges[order], counts[order]
    first = np.flatnonzero(np.append(True, edges[1:] != edges[:-1])[:len(edges)])
    return edges[first], np.add.reduceat(counts, first) if len(first) else counts


def _sent_counts(texts: DataFrame, find: Callable[[np.ndarray], np.ndarray], parts: int) -> DataFrame:
    """(part, edges, counts): how often tasks met each edge that ``find`` gives for a stretch of words."""
    cuts = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)

    def send(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        edges, counts = _summed(*map(np.concatenate, zip(*found, strict=True)))
        bounds = [0, *np.searchsorted(edges, cuts).tolist(), len(edges)]
        rows = [(part, edges[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
                for part, (a, b) in enumerate(itertools.pairwise(bounds)) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                          ["part", "edges", "counts"])

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for words, _ in _stretches(batch):
                edges, counts = np.unique(find(words) * np.uint64(_SPREAD), return_counts=True)
                if len(edges):
                    found.append((edges, counts))
                    size += len(edges)
                if size >= GATHERED:
                    yield send(found)
                    found, size = [], 0
        if found:
            yield send(found)

    return texts.mapInArrow(count, "part long, edges binary, counts binary")


def _frequent(texts: DataFrame, find: Callable[[np.ndarray], np.ndarray], spell: Callable[[np.ndarray], np.ndarray],
              least: int, parts: int) -> DataFrame:
    """(phrase, n) of phrases that occur ``least`` times.

    ``find`` gives an edge for each phrase in a stretch of words, and ``spell`` the words of edges.
    """

    def add(rows: pa.Table) -> pa.Table:
        edges, counts = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[name]])
                         for name, kind in (("edges", np.uint64), ("counts", np.uint32)))
        edges, counts = _summed(edges, counts.astype(np.int64))
        often = counts >= least
        return pa.table({"phrase": _phrases(spell(edges[often] * np.uint64(_BACK))), "n": counts[often]})

    return _sent_counts(texts, find, parts).groupBy("part").applyInArrow(add, "phrase binary, n long")


def _neighbours(words: np.ndarray) -> np.ndarray:
    both = (words[:-1] > 0) & (words[1:] > 0)
    return _edges(words[:-1][both], words[1:][both])


def _pairs(texts: DataFrame, least: int, parts: int) -> DataFrame:
    """(phrase, n) of frequent pairs of neighbouring words."""

    def spell(edges: np.ndarray) -> np.ndarray:
        return np.stack([edges >> _WORD_BITS, edges & np.uint64(0xFFFFFFFF)], 1)

    return _frequent(texts, _neighbours, spell, least, parts)


def _extended(texts: DataFrame, trie: Trie, length: int, least: int, parts: int) -> DataFrame:
    """(phrase, n) of frequent phrases of ``length`` words that begin with a phrase of the trie."""
    shared = texts.sparkSession.sparkContext.broadcast(trie)

    def find(words: np.ndarray) -> np.ndarray:
        low, high = shared.value.first_words
        *_, (positions, states) = shared.value.steps(words, length - 1)
        # Phrases that begin with words of other tries are not known here and may be frequent.
        begun = np.append((words > 0) & ((words < low) | (words >= high)), False)
        begun[positions] = True
        last = np.append(words, np.zeros(length, np.uint64))[positions + length - 1]
        going = begun[positions + 1] & (last > 0)
        return _edges(states[going], last[going])

    return _frequent(texts, find, lambda edges: shared.value.spell(edges, length), least, parts)


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first


def _numbered(docs: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts as numbers of their frequent words, and (phrase, lang, word, n) with each such word as a phrase."""
    spark = docs.sparkSession
    blocks = max(1, -(-frequent.count() // BLOCK_WORDS))
    texts, known, first = docs, [], 1
    for block in range(blocks):
        own = frequent.where(F.pmod(F.xxhash64("lang", "word"), F.lit(blocks)) == block).orderBy(F.desc("n")).toArrow()
        # The most common words get the smallest numbers, which keeps the arrays of tries short.
        numbers = np.arange(first, first + len(own), dtype=np.uint64)
        first += len(own)
        data, bounds = text_bytes(own["word"].combine_chunks() if len(own) else pa.array([], pa.string()))
        hashes = span_hashes(data, np.ones(len(data), bool), bounds[:-1], bounds[1:])
        keys = _keys(hashes, _language_salts(own["lang"].combine_chunks() if len(own) else pa.array([], pa.string())))
        order = np.argsort(keys)
        shared = spark.sparkContext.broadcast((keys[order], numbers[order]))

        def name(batches: Batches, shared=shared, begins=block == 0, last=block == blocks - 1) -> Iterator[pa.RecordBatch]:
            return _named(*shared.value, last)(_hashed(batches) if begins else batches)

        texts = stored(texts.mapInArrow(name, "words binary"), "collocation_texts")
        table = own.append_column("phrase", _phrases(numbers[:, None]))
        known.append(stored(spark.createDataFrame(table), "collocation_words"))
    return texts, _union(known)


def _scored(counts: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of candidates, at the cut with the lowest score."""
    size = F.length("phrase") / 4
    parts = counts.unionByName(words.select("phrase", "n"))
    cuts = counts.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size.cast("int") - 1)).alias("cut"))
    cuts = cuts.select("*", F.expr("substring(phrase, 1, 4 * cut)").alias("left"), F.expr("substring(phrase, 4 * cut + 1)").alias("right"),
                       F.substring("phrase", 1, 4).alias("word"))
    cuts = (cuts.join(parts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
            .join(parts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
            .join(words.select(F.col("phrase").alias("word"), "lang"), "word").join(totals, "lang"))
    # Decimals are exact beyond 64 bits; div rounds down.
    score = F.expr("(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    best = F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("best")
    return cuts.groupBy("lang", "phrase").agg(best).select("lang", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 most: int = RESULTS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of each language.

    a is how often the phrase occurs, l and r how often its parts do, n the number of words
    of the language; score is 1000 * a * n / (l * r) rounded down, for the cut where that is
    lowest. Phrases that only occur inside a longer one are left out. Phrases rank by score,
    then a, both descending, then by their bytes.

    Repeated rows count again. Documents without a language are one language, 'und'. Null and
    empty texts have no words. Where no phrase occurs ``least`` times there are no rows.
    Other columns are not looked at.
    """
    own = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counted = stored(own.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
                     "collocation_counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    parts = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // PART_WORDS
    texts, words = _numbered(own, counted.where(F.col("n") >= least))
    candidates = [stored(_pairs(texts, least, parts), "collocation_pairs")]
    for length in range(3, longest + 1):
        longer = [_extended(texts, trie, length, least, parts) for trie in _tries(candidates[-1])]
        candidates.append(stored(_union(longer), "collocation_phrases"))
    counts = _union(candidates)
    # A phrase that a longer one always contains also has such a one with just one more word.
    around = counts.where(F.length("phrase") > 8)
    inner = [around.select(F.expr(part).alias("phrase"), "n") for part in ("substring(phrase, 5)", "substring(phrase, 1, length(phrase) - 4)")]
    scored = _scored(counts, words, totals).join(_union(inner).withColumnRenamed("n", "a"), ["phrase", "a"], "left_anti")
    spelled = (scored.select("phrase", F.posexplode(F.expr("transform(sequence(0, length(phrase) div 4 - 1), i -> substring(phrase, 4 * i + 1, 4))"))
                             .alias("place", "word_phrase"))
               .join(words.select(F.col("phrase").alias("word_phrase"), "word"), "word_phrase").groupBy("phrase")
               .agg(F.expr("array_join(transform(array_sort(collect_list(struct(place, word))), x -> x.word), ' ')").alias("words")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "words")
    return (scored.join(spelled, "phrase").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score"))
