"""Quality rules for texts, applied in the order that rejects most for the least work.

Each text is measured once. A text that is too short or mostly repeats itself fails at once. The
others go through rules of which one is enough to reject, so a rule is only evaluated for texts
that all rules before it let pass. What each rule costs and rejects is estimated on a sample,
and the next rule is always the one that rejects most of what is left per second. The order
changes how long a run takes, never its result.

Everything is made of SQL expressions.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.evaluation import once
from postwave.session import stored

#: Shorter texts fail, and those of which repeated three-word windows cover a greater share.
FEWEST_WORDS, MOST_REPEATED = 50, 0.5
#: Documents in the sample on which rules are timed, about.
SAMPLE = 2000
_SPACES = "[\\x20\\x09-\\x0D]+"


class Rule(NamedTuple):
    """A reason to reject a text: an SQL condition on ``text`` and the measures of :func:`measured`."""

    name: str
    fails: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("word length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    Rule("shouting", "regexp_count(text, '\\\\p{Lu}{2,}') > 0.5 * n_words"),
    Rule("exclamations", "regexp_count(text, '!') > 0.2 * n_words"),
    Rule("words without letters", "regexp_count(text, '\\\\p{L}[^\\\\x20\\\\x09-\\\\x0D]*') < 0.7 * n_words"),
    Rule("bullet points", "regexp_count(text, '(?m)^[ \\\\t]*[-*\\\\u2022]') > 0.9 * n_lines"),
    Rule("broken-off lines", "regexp_count(text, '(?m)(\\\\.\\\\.\\\\.|\\\\u2026)[ \\\\t]*$') > 0.3 * n_lines"),
)


def _given(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(hashes: Column) -> Column:
    """A hash of each three neighbours of a list of three or more."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.zip_with(F.slice(pairs, 1, F.size(hashes) - 2), F.slice(hashes, 3, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column) -> Column:
    """How many words are in three-word windows, given as hashes, that occur twice or more in the text."""
    placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("i"))))

    def count(placed: Column) -> Column:
        repeated = F.filter(placed, lambda x, at: (x["window"] == F.get(placed, at - 1)["window"])
                            | (x["window"] == F.get(placed, at + 1)["window"]))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_given(placed, count)).cast("long")


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, base_failed) of each text.

    Only lines with a word count. A missing text is measured as an empty one. Three-word
    windows are compared by 64-bit hashes.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.array_remove(F.split("text", _SPACES), "")
    own = own.select("doc_id", "text", once(F.struct(words.alias("words"), lines.alias("lines"))).alias("of"))
    own = own.select("*", once(F.transform("of.words", lambda word: F.xxhash64(word))).alias("hashes"))
    own = own.select("*", once(F.when(F.size("hashes") < 3, F.array().cast("array<long>")).otherwise(_windows(F.col("hashes")))).alias("windows"))
    measures = F.struct(
        F.size("of.words").cast("long").alias("n_words"),
        F.char_length(F.array_join("of.words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("of.lines").cast("long").alias("n_lines"),
        (F.size("of.lines") - F.size(F.array_distinct("of.lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"))
    own = own.select("doc_id", "text", once(measures).alias("of")).select("doc_id", "text", "of.*")
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return own.withColumn("base_failed", failed)


def _fails(rule: Rule) -> Column:
    return F.coalesce(F.expr(rule.fails), F.lit(False))


def best_order(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules, each time the one next that rejects most of the documents left per second.

    ``docs`` are documents as :func:`measured` returns them, a table small enough to go
    through once for each rule.
    """

    def seconds(condition: Column) -> float:
        begun = time.perf_counter()
        docs.agg(F.count_if(condition)).collect()
        return time.perf_counter() - begun

    seconds(F.lit(False))
    idle = seconds(F.col("text").isNull())
    costs = {rule: max(seconds(_fails(rule)) - idle, 0.001) for rule in rules}
    # Documents with the same failures behave alike, so counting each combination is enough.
    patterns = docs.groupBy(F.array(*[_fails(rule) for rule in rules]).alias("failed")).count().collect()
    left, order = [(dict(zip(rules, row["failed"], strict=True)), row["count"]) for row in patterns], []
    while len(order) < len(rules):
        order.append(max((rule for rule in rules if rule not in order),
                         key=lambda rule: sum(n for failed, n in left if failed[rule]) / costs[rule]))
        left = [(failed, n) for failed, n in left if not failed[order[-1]]]
    return order


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of each document.

    kept is true if neither the measures nor a rule reject the text. Null and empty texts have
    no words and are not kept. Every row is judged for itself, with or without an id, repeated
    or not. A rule without an answer (null) does not reject. Other columns are not looked at.
    """
    share = min(1.0, SAMPLE / max(1, docs.count()))
    sample = measured(docs.select(doc_id, text).sample(share, seed=1), doc_id, text)
    verdict = F.when(F.col("base_failed"), False)
    for rule in best_order(stored(sample.where(~F.col("base_failed")), "quality_sample"), rules):
        verdict = verdict.when(_fails(rule), False)
    return measured(docs, doc_id, text).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                               "base_failed", verdict.otherwise(True).alias("kept"))
