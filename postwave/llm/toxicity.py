"""Toxic passages by maximum-scoring segments of token log-odds.

A token is the beginning of a word, so one entry stands for all forms of an insult. Its score
is the log-odds of meeting it in toxic rather than clean documents, smoothed by a Dirichlet
prior that follows its overall frequency. Tokens that say little share one slightly negative
score. The passages of a text are its maximal segments by summed score. Best segments of clean
texts follow an extreme-value distribution, which turns a text's best score into a p-value and,
with the share of toxic documents, into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEM = 5
#: Labelled documents per class that a model is fitted on, about, and tokens that it keeps.
FIT_DOCUMENTS, LEXICON = 10_000, 5_000
PRIOR_DOCUMENTS = 2.0
#: What a token needs to have a score of its own: how sure and how large its log-odds are.
LEAST_Z, LEAST_SCORE = 3.0, 2.0
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def tokens(text: str | None) -> list[str]:
    """Beginnings of the words of a text, in lower case."""
    return [x[:STEM] for x in _WORD.findall((text or "").lower())]


def segments(scores: Sequence[tuple[int, float]], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), given the positions with scores of their own.

    ``rest`` is the score of every other position, below zero. Each position with a positive
    score opens a segment, which joins earlier ones while that raises the score; links to the
    nearest segment that starts lower make this linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for at, score in scores:
        total += rest * (at - before - 1)
        low, total, first, before = total, total + score, at, at
        if score <= 0:
            continue
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= low:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                break
            first, low = found[link][0], found[link][2]
            del found[link:]
            link = len(found) - 1
        found.append((first, at, low, total, link))
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the score of all other tokens, and the constants of the calibration."""

    scores: dict[str, float]
    rest: float
    decay: float = 1.0
    scale: float = 1.0
    odds: float = 0.1

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and the toxic passages of a text, by word numbers."""
        found = tokens(text)
        own = [(at, self.scores[x]) for at, x in enumerate(found) if x in self.scores]
        return len(found), segments(own, self.rest) if own else []

    def p_value(self, words: int, best: float) -> float:
        """Chance that the best segment of a clean text of so many words scores as high."""
        return -math.expm1(-self.scale * words * math.exp(-self.decay * best)) if words else 1.0

    def probability(self, p: float) -> float:
        """Probability that a text with this p-value is toxic, by the usual bound on its evidence."""
        p = max(p, 1e-12)
        odds = self.odds * (1 / (-math.e * p * math.log(p)) if p < 1 / math.e else 1.0)
        return odds / (1 + odds)


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit a model on docs (doc_id, text) with labels (doc_id, toxic), about ``documents`` of each class.

    The documents are chosen by a hash of their ids before their texts are looked up, so no
    text is shuffled. Rows without a text or a label are not used. Without both classes
    nothing is toxic.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    rows = texts.select("doc_id").join(marks, "doc_id")
    sizes = dict(rows.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel({}, 0.0, odds=0.0)
    share = F.when(F.col("toxic") == 1, min(1.0, documents / sizes[1])).otherwise(min(1.0, documents / sizes[0]))
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    chosen = texts.join(F.broadcast(picked), "doc_id").select("toxic", "text").checkpoint()

    @F.pandas_udf("array<string>")
    def distinct_tokens(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: sorted(set(tokens(x))))

    seen = chosen.select("toxic", F.explode(distinct_tokens("text")).alias("token"))
    counts = seen.groupBy("token").agg(F.count(F.when(F.col("toxic") == 1, 1)).cast("double").alias("bad"),
                                       F.count(F.when(F.col("toxic") == 0, 1)).cast("double").alias("good")).checkpoint()
    all_bad, all_good = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not all_bad or not all_good:
        return ToxicityModel({}, 0.0, odds=0.0)
    prior = PRIOR_DOCUMENTS * (F.col("bad") + F.col("good")) / (F.col("bad") + F.col("good") + 1)
    share_bad = (F.col("bad") + prior * all_bad / (all_bad + all_good)) / all_bad
    share_good = (F.col("good") + prior * all_good / (all_bad + all_good)) / all_good
    score = F.log(share_bad / share_good)
    deviation = F.sqrt(1 / (share_bad * all_bad) + 1 / (share_good * all_good))
    lexicon = (counts.select("token", score.alias("score"), (score / deviation).alias("z"),
                             share_bad.alias("bad"), share_good.alias("good"))
               .where((F.col("z") >= LEAST_Z) & (F.col("score") >= LEAST_SCORE)).orderBy(F.desc("z"), "token").limit(LEXICON).collect())
    if not lexicon:
        return ToxicityModel({}, 0.0, odds=0.0)
    rest = math.log((1 - min(0.9, sum(x.bad for x in lexicon))) / (1 - min(0.9, sum(x.good for x in lexicon))))
    # The scores are log-ratios of the two token distributions, for which the decay is 1.
    model = ToxicityModel({x.token: x.score for x in lexicon}, min(rest, -1e-4), odds=sizes[1] / sizes[0])

    @F.pandas_udf("double")
    def tail(texts: pd.Series) -> pd.Series:
        found = texts.map(model.passages)
        return found.map(lambda x: x[0] * math.exp(-max((s for _, _, s in x[1]), default=0.0)))

    number, total = chosen.where("toxic = 0").agg(F.count("*"), F.sum(tail("text"))).first()
    return ToxicityModel(model.scores, model.rest, scale=number / max(total or 0.0, 1e-9), odds=model.odds)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Struct of a text's toxicity (score, 0 to 1) and its significant passages, by word numbers."""

    @F.pandas_udf("score double, passages array<struct<first_word:int,last_word:int,score:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words, own = model.passages(text)
            chances = [(model.probability(model.p_value(words, x[2])), x) for x in own]
            found.append((max((c for c, _ in chances), default=model.probability(1.0)),
                          [{"first_word": a, "last_word": b, "score": s} for c, (a, b, s) in chances if c >= THRESHOLD]))
        return pd.DataFrame(found, columns=["score", "passages"])

    return judge(text)


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted, passages) for all documents.

    A third of the documents, by a checksum of their ids, is held out from fitting to measure
    accuracy. Null and empty texts score as a text without toxic tokens. Only the columns
    doc_id, text and toxic are looked at.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), labels)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
                    "found.passages"))
