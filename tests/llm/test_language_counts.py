"""N-gram counts and language scores against a plain count of every n-gram."""

import re
from collections import Counter

import numpy as np
import pytest

from postwave.llm import language_id
from postwave.llm.language_id import BUCKETS, LanguageModel, ngram_counts

TEXTS = ["Ab, c!", "", "x", "Ein  l\u00e4ngerer Text, 12 mal_geteilt. " * 9, "\u4f60\u597d \U0001f600 \u4e16\u754c", "ab c"]


def _bucket(gram: str) -> int:
    """The only n-gram of a text made to be one, as the library numbers it."""
    codes = language_id.mix(np.array([ord(x) for x in gram], np.uint32))
    return int(language_id.mix(np.array([(codes * language_id._PLACES[:len(gram)]).sum()]))[0] % np.uint64(BUCKETS))


def _plain_counts(text: str) -> Counter:
    words = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return Counter(_bucket(words[at:at + n]) for n in (1, 2, 3) for at in range(len(words) - n + 1))


@pytest.mark.parametrize("block", [5, 64, 1 << 18])
def test_counts_hold_every_ngram_however_texts_are_cut(monkeypatch, block):
    monkeypatch.setattr(language_id, "BLOCK", block)
    found = [Counter() for _ in TEXTS]
    for rows, buckets, counts in ngram_counts(TEXTS):
        for row, bucket, count in zip(rows.tolist(), buckets.tolist(), counts.tolist()):
            found[row][bucket] += count
    for text, counts in zip(TEXTS, found):
        if any(map(str.isalpha, text)):
            assert counts == _plain_counts(text)


def test_scores_equal_those_of_single_texts():
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(BUCKETS + 1), 3).T).astype(np.float32)
    found = LanguageModel(["a", "b", "c"], weights).predict([*TEXTS, None, "\u00bd 7"])
    for text, lang, score in zip(TEXTS, found["lang"], found["score"]):
        if text:
            totals = weights[-1] + sum(np.float64(n) * weights[bucket] for bucket, n in _plain_counts(text).items())
            assert lang == "abc"[totals.argmax()]
            assert score == pytest.approx(1 / np.exp(totals - totals.max()).sum(), rel=1e-3)
    assert found["lang"].tolist()[1] == "und" and found.iloc[-2:].values.tolist() == [["und", 0.0]] * 2
