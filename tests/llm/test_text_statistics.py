"""Quality rules, ranked search and collocations against brute-force versions.

All texts and queries are made up for these tests.
"""

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from postwave.llm import collocations, quality, search

WORDS = "Amber birch cedar delta ember fjord 7th Éire grove a of the".split()
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def sentences(seed, size, words=WORDS):
    rng = random.Random(seed)
    return "".join(rng.choice(words) + rng.choice([" "] * 8 + [", ", ".\n", "\t", "; "]) for _ in range(size))


def odd_texts():
    return [None, "", " \n\t ", "one", "é 123!", "a b a b", "ab " * 3000, sentences(1, 5000), sentences(2, 200), sentences(2, 200),
            "x\x0by\x0cz\r\nx", *(sentences(i, 60) for i in range(3, 40))]


def table(spark, texts, schema="doc_id long, text string, lang string"):
    rows = [(i if i % 11 else None, text, (None, "en", "und", "de")[i % 4]) for i, text in enumerate(texts)]
    # Columns that clash with names used inside.
    return spark.createDataFrame(rows, schema).selectExpr("*", "1 AS n", "2 AS words", "'x' AS phrase", "3 AS terms", "4 AS score", "5 AS windows")


def test_quality_measures_equal_those_counted_by_hand(spark):
    texts = [*odd_texts(), "same line here\n" * 40, "##% " * 90]
    found = quality.judge_quality(table(spark, texts).drop("doc_id").selectExpr("*", "n AS doc_id")).drop("doc_id").collect()
    want = []
    for text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        want.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                     len(words) < 50 or 2 * len(repeated) > len(words)))
    assert Counter(tuple(row)[:6] for row in found) == Counter(want)
    assert not any(row.kept for row in found if row.base_failed)


def test_quality_rules_keep_prose_and_reject_junk(spark):
    prose = " ".join(f"{word.lower()}{i % 97}x" for i, word in enumerate(WORDS * 20))
    junk = [prose.upper(), prose.replace(" ", " | "), prose.replace(" ", "!! "), re.sub("[a-z]", "1", prose.replace("x", "ö"))]
    docs = spark.createDataFrame(list(enumerate([prose, *junk[:3]])), "doc_id long, text string")
    assert {row.doc_id for row in quality.judge_quality(docs).where("kept").collect()} == {0}


def test_quality_rules_are_ordered_by_rejection_per_cost_without_effect_on_the_result(spark):
    docs = quality.measured(table(spark, [sentences(i, 60) for i in range(50)])).cache()
    rules = [quality.Rule("none", "regexp_count(text, '(a|b)*c') < 0"), quality.Rule("unknown", "CAST(NULL AS BOOLEAN)"),
             quality.Rule("all", "n_words > 0"), quality.Rule("half", "n_words > 0 AND word_chars % 2 = 0")]
    order = quality.best_order(docs, rules)
    assert set(order) == set(rules) and order[0].name in ("all", "half")
    texts = table(spark, odd_texts())
    kept = [quality.judge_quality(texts, rules[:2][::step]).where("kept").count() for step in (1, -1)]
    assert kept[0] == kept[1] > 0
    assert quality.judge_quality(texts.limit(0)).count() == 0


def ranked(docs, queries, most=10):
    """Every document scored for every query."""
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    docs = [(doc_id, terms(text)) for doc_id, text in docs]
    number, total = sum(1 for _, own in docs if own), sum(sum(own.values()) for _, own in docs)
    holding = Counter(term for _, own in docs for term in own)
    asked = defaultdict(set)
    for name, text in queries:
        asked[name] |= set(terms(text))
    rows = []
    for name, own in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) for t in own}
        scores = []
        for doc_id, counts in docs:
            norm = 8 * (10 + 90 * sum(counts.values()) * number // max(1, total))
            score = sum(weights[t] * (10 ** 9 * counts[t] // (1000 * counts[t] + norm)) for t in own if t in counts)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(name, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:most])]
    return rows


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    texts = odd_texts() * 2
    queries = [(1, "amber, the FJORD?"), (1, "éire Éire"), (2, "nothing here"), (3, None), (None, "a of the"), (4, sentences(5, 9)), (4, sentences(5, 9))]
    docs, asked = table(spark, texts), spark.createDataFrame(queries, "item_id long, text string")
    want = Counter(ranked([(row.doc_id, row.text) for row in docs.collect()], queries))
    assert Counter(map(tuple, search.search(docs, asked).collect())) == want
    monkeypatch.setattr(search, "BLOCK_TERMS", 4)  # Several passes.
    assert Counter(map(tuple, search.search(docs, asked).collect())) == want
    assert search.search(docs.limit(0), asked).count() == search.search(docs, asked.limit(0)).count() == 0


def test_no_accumulator_is_begun_that_cannot_reach_the_results():
    lists = [(np.array([0, 1]), np.array([90, 80])), (np.array([1, 2, 3]), np.array([5, 4, 3]))]
    assert search.add_up(lists, 4, 0, 2).tolist() == [90, 85, 0, 0]
    assert search.add_up(lists, 4, 0, 4).tolist() == [90, 85, 4, 3]


def mined(docs, least, most=2000, longest=5):
    """All phrases of all lengths counted, then judged."""
    often, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                often[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, counts in often.items():
        found = {phrase: a for phrase, a in counts.items() if a >= least and len(phrase) > 1}
        inner = {phrase[i:j] for phrase, a in found.items() for i in range(len(phrase)) for j in range(i + 1, len(phrase) + 1)
                 if j - i < len(phrase) and 100 * a >= 100 * counts[phrase[i:j]]}
        scored = []
        for phrase in set(found) - inner:
            parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * found[phrase] * total[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
            scored.append((-score, -found[phrase], " ".join(phrase).encode(), *parts[k]))
        rows += [(lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most])]
    return rows


def test_collocations_equal_those_of_counting_every_phrase(spark, monkeypatch):
    docs = table(spark, odd_texts())
    want = Counter(mined([(row.lang, row.text) for row in docs.collect()], 7))
    assert len(want) > 100
    assert Counter(map(tuple, collocations.collocations(docs, least=7).collect())) == want
    # Several blocks of words and of phrases, and texts in short stretches.
    for name, value in (("BLOCK_WORDS", 9), ("BLOCK_PHRASES", 600), ("STRETCH", 100)):
        monkeypatch.setattr(collocations, name, value)
    assert Counter(map(tuple, collocations.collocations(docs, least=7).collect())) == want
    assert collocations.collocations(docs.limit(0)).count() == collocations.collocations(docs.limit(3)).count() == 0


def test_trie_counts_exactly_its_phrases():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 12, 4000).astype(np.uint64)
    found = {tuple(text[i:i + size].tolist()) for size in (1, 2, 3) for i in range(0, 3000, 7) if text[i:i + size].all()}
    phrases = sorted(found)
    trie = collocations.build_trie(pa.array([np.array(p, ">u4").tobytes() for p in phrases], pa.binary()))
    sums = sum(np.bincount(states, minlength=len(trie.owner)) for _, states in trie.steps(text, 3))
    counts = [sum(tuple(text[i:i + len(p)].tolist()) == p for i in range(len(text))) for p in phrases]
    assert sums[trie.ends].tolist() == counts


def test_tries_of_many_phrases_are_laid_out_in_little_time():
    words = np.random.default_rng(4).zipf(1.15, (600_000, 2)).clip(max=300_000)
    phrases = np.unique(words, axis=0).astype(">u4")
    began = time.process_time()
    trie = collocations.build_trie(pa.array([x.tobytes() for x in phrases], pa.binary()))
    assert time.process_time() - began < 5
    assert len(np.unique(trie.ends)) == len(phrases) > 200_000
    assert trie.spell(trie.owner[trie.ends], 2).tolist() == phrases.tolist()


def test_tasks_send_counts_of_many_phrases_in_few_rows(spark):
    texts = [np.random.default_rng(seed).integers(0, 60, 3000).astype(np.uint64) for seed in range(6)]
    table = spark.createDataFrame([(x.tobytes(),) for x in texts], "words binary").repartition(3)
    # Texts end with a 0, so that no pair crosses two of them.
    table = table.selectExpr("words || X'0000000000000000' AS words")
    want = Counter(pair for x in texts for pair in zip(x[:-1].tolist(), x[1:].tolist()) if all(pair))
    found = collocations._pairs(table, 5, 4).collect()
    assert {tuple(np.frombuffer(x.phrase, ">u4").tolist()): x.n for x in found} == {k: n for k, n in want.items() if n >= 5}
    sent = collocations._sent_counts(table, collocations._neighbours, 4)
    assert sent.count() <= 3 * 4 < len(want)
