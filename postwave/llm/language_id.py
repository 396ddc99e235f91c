"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities with one row per n-gram bucket and one column per
language. Its size is fixed by the number of buckets and languages, so it is broadcast. Texts are
scored in batches, as sparse rows of n-gram counts. The model is fitted on a bounded number of labelled documents per language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.words import mix

UNDETERMINED = "und"
NGRAMS = (1, 2, 3)
BUCKETS = 1 << 15
#: Labelled documents per language that a model is fitted on, about.
FIT_DOCUMENTS = 2000
#: Characters whose n-grams are counted at once.
BLOCK = 1 << 18
_PLACES = mix(np.arange(max(NGRAMS))) | np.uint64(1)
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def _pieces(texts: Iterable[str]) -> Iterator[tuple[int, str, int]]:
    """(row, piece, starts) of lower-cased texts in which other runs than letters are one space.

    N-grams begin at the first ``starts`` characters of a piece; those after them belong to the next one.
    """
    for row, text in enumerate(texts):
        words = f" {_BETWEEN_WORDS.sub(' ', text.lower()).strip()} "
        for at in range(0, len(words), BLOCK):
            yield row, words[at:at + BLOCK + max(NGRAMS) - 1], min(BLOCK, len(words) - at)


def ngram_counts(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """How often the n-grams of each text fall into each bucket: (row, bucket, count), sorted, for batches of texts.

    A long text can have counts in several batches.
    """
    batch, size = [], 0
    for piece in _pieces(texts):
        batch.append(piece)
        size += len(piece[1])
        if size >= BLOCK:
            yield _counted(batch)
            batch, size = [], 0
    if batch:
        yield _counted(batch)


def _counted(pieces: list[tuple[int, str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, parts, starts = zip(*pieces, strict=True)
    codes = mix(np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32))
    sizes = np.array([len(x) for x in parts])
    ends = np.cumsum(sizes)
    positions = np.arange(len(codes))
    begins = positions < np.repeat(ends - sizes + starts, sizes)
    left = np.repeat(ends, sizes) - positions
    first_keys = np.repeat(np.array(rows, np.int64) * BUCKETS, sizes)
    total, keys = np.zeros(len(codes), np.uint64), []
    for n in range(max(NGRAMS)):
        total[:len(codes) - n] += codes[n:] * _PLACES[n]
        if n + 1 in NGRAMS:
            whole = begins & (left > n)
            keys.append(first_keys[whole] + (mix(total[whole]) % np.uint64(BUCKETS)).astype(np.int64))
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    return found // BUCKETS, found % BUCKETS, counts


@dataclass(frozen=True)
class LanguageModel:
    """Language names and log-probabilities, buckets by languages, with the prior at the end."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """The likeliest language of each text (lang) and its probability (score); ``und`` and 0.0 without letters."""
        texts = [x if x and self.languages and any(map(str.isalpha, x)) else "" for x in texts]
        found = pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        known = np.flatnonzero([bool(x) for x in texts])
        totals = np.tile(self.weights[-1].astype(float), (len(known), 1))
        for rows, buckets, counts in ngram_counts(texts[x] for x in known):
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            totals[rows[first]] += np.add.reduceat(self.weights[buckets] * counts[:, None], first)
        if len(known):
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            found.loc[known, "lang"] = np.array(self.languages, object)[totals.argmax(axis=1)]
            found.loc[known, "score"] = odds.max(axis=1) / odds.sum(axis=1)
        return found


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                  documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit a model on about ``documents`` documents of each language, chosen by a hash of their ids
    (of their texts where they have none).

    Rows without a text or a language are not used. Without labelled rows the model knows no
    language and predicts ``und``.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = dict(rows.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents / n))])
    key = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
    chosen = rows.where(F.pmod(key, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, buckets, times in ngram_counts(texts):
                    np.add.at(own, buckets, times)
        yield pd.DataFrame({"lang": list(counts), "counts": [x.tobytes() for x in counts.values()]})

    languages = sorted(sizes)
    totals = np.full((BUCKETS, len(languages)), 0.5)
    # A fixed number of tasks, so what reaches the driver is bounded by the languages.
    for name, part in chosen.select("lang", "text").repartition(8).mapInPandas(count, "lang string, counts binary").collect():
        totals[:, languages.index(name)] += np.frombuffer(part, np.int64)
    prior = np.log(np.array([sizes[x] for x in languages]) / sum(sizes.values()))
    return LanguageModel(languages, np.vstack([np.log(totals / totals.sum(axis=0)), prior]).astype(np.float32))


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of the predicted language (lang) and its probability (score) of a text column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    # Spark would predict once more for a filter on the result if it took the function for a deterministic one.
    return predict.asNondeterministic()(text)


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for all documents, fitted on those not held out.

    A quarter of the documents, by a checksum of their ids, is held out to measure accuracy.
    Null texts and texts without letters are ``und`` with score 0; other columns than
    doc_id, text and lang are not looked at, and lang only for fitting.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
