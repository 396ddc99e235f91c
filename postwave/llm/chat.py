"""Chat formatting: role sequences repaired at minimum cost, then rendered.

A legal conversation may open with a system turn, goes on with a user turn, alternates between
user and assistant, and ends with the assistant. Dynamic programming over these states finds
the cheapest repair, in which a turn keeps its role, takes another one, is merged into the turn
before, or has an empty turn put before it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
#: Turn numbers in a block; longer conversations are repaired and rendered in several.
BLOCK_TURNS = 1024


@functools.cache
def _moves(role: str | None) -> dict[tuple[str, str], tuple[float, tuple[str, ...]]]:
    """Cheapest way from one state to another over a turn: its cost, and the turns it opens.

    No opened turn means that the text is merged into the turn before; of two, the first is empty.
    """
    found: dict[tuple[str, str], tuple[float, tuple[str, ...]]] = {}

    def offer(pair: tuple[str, str], cost: float, opened: tuple[str, ...]) -> None:
        if cost < found.get(pair, (float("inf"),))[0]:
            found[pair] = (cost, opened)

    for state in STATES:
        if state != START:
            offer((state, state), MERGE + RELABEL * (state != role), ())
        for first in FOLLOWS[state]:
            offer((state, first), RELABEL * (first != role), (first,))
            for second in FOLLOWS[first]:
                offer((state, second), INSERT + RELABEL * (second != role), (first, second))
    return found


@functools.lru_cache(100_000)
def repair(roles: tuple[str | None, ...], start: str = START) -> dict[str, tuple[float, tuple[tuple[str, tuple[str, ...]], ...]]]:
    """For each state that a run of turns can end in, the least cost and, for each turn, the state before and what it opens."""
    reached: list[dict[str, tuple[float, str, tuple[str, ...]]]] = [{start: (0.0, start, ())}]
    for role in roles:
        step: dict[str, tuple[float, str, tuple[str, ...]]] = {}
        for (old, new), (cost, opened) in _moves(role).items():
            if old in reached[-1] and reached[-1][old][0] + cost < step.get(new, (float("inf"),))[0]:
                step[new] = (reached[-1][old][0] + cost, old, opened)
        reached.append(step)
    found = {}
    for end, (cost, _, _) in reached[-1].items():
        path, state = [], end
        for step in reversed(reached[1:]):
            _, state, opened = step[state] if state in step else (0.0, state, ())
            path.append((state, opened))
        found[end] = (cost, tuple(reversed(path)))
    return found


def closing(state: str) -> tuple[float, tuple[str, ...]]:
    """Cost and empty turns that lead from a state to a legal end."""
    needed = {ASSISTANT: (), START: (), USER: (ASSISTANT,), SYSTEM: (USER, ASSISTANT)}[state]
    return INSERT * len(needed), needed


def render(turns: Iterable[tuple[str | None, str]], continued: bool = False) -> str:
    """Turns (role, text) as marked-up text.

    Text without a role belongs to the turn before; a last turn that is continued is left open.
    """
    text = "".join((f"<|{role}|>\n" if role else "") + f"{text}\n<|end|>\n" for role, text in turns)
    return text.removesuffix("<|end|>\n") if continued else text


def _runs(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Consecutive rows with equal (conv_id, block), also across batches."""
    key, rows = None, []
    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            if row[:2] != key and rows:
                yield key, rows
                rows = []
            key = row[:2]
            rows.append(row[2:])
    if rows:
        yield key, rows


def format_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(conv_id, part, rendered, roles, cost) from rows (conv_id, turn, role, text).

    A conversation whose turn numbers lie in one block is one row; a longer one has a row per
    block, whose texts follow each other. The blocks of a long conversation are first solved
    apart for every state they can be entered in, then joined by these costs, so no task needs
    a whole conversation. Together they are what the undivided conversation would be: a turn may
    go on in the next block, whose text then starts without a role mark and whose ``roles`` leave
    it out. ``cost`` is that of the block's repairs, 0 for a legal conversation.

    Turns are ordered by number, null first, then role and text; repeated rows count once. Null
    and unknown roles take another role at the cost of a relabel; a null text is empty. A null
    conv_id is one conversation. Other columns are not looked at.
    """
    rows = turns.select("conv_id", "turn", F.lower(F.btrim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.distinct().withColumn("part", F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(0)).cast("long"))
    rows = rows.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("name"), "part", "conv_id", "role", "text", "turn")
    order = ["name", "part", "turn", "role", "text"]
    several = rows.groupBy("name").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    long_rows = rows.join(several, "name", "left_semi")

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (name, part), own in _runs(batches):
            roles = tuple(x[1] for x in own)
            ways = [(start, end, cost, path) for start in STATES
                    for end, (cost, path) in repair.__wrapped__(roles, start).items()]
            # Of equally cheap ways, the first is the one taken in an undivided conversation.
            ways.sort(key=lambda way: [STATES.index(state) for state, _ in reversed(way[3])])
            yield pd.DataFrame([(name, part, place, start, end, cost, not path[0][1])
                                for place, (start, end, cost, path) in enumerate(ways)],
                               columns=["name", "part", "place", "start", "end", "cost", "merged"])

    def join(table: pd.DataFrame) -> pd.DataFrame:
        best, back = {START: 0.0}, []
        for part, ways in table.sort_values(["part", "place"]).groupby("part"):
            step: dict[str, tuple[float, str, bool]] = {}
            for start, end, cost, merged in zip(ways["start"], ways["end"], ways["cost"], ways["merged"], strict=True):
                if start in best and best[start] + cost < step.get(end, (float("inf"),))[0]:
                    step[end] = (best[start] + cost, start, merged)
            best = {end: cost for end, (cost, _, _) in step.items()}
            back.append((part, step))
        state, continued, found = min(best, key=lambda x: (best[x] + closing(x)[0], x)), False, []
        for part, step in reversed(back):
            _, start, merged = step[state]
            found.append((table["name"].iloc[0], part, start, state, not found, continued))
            state, continued = start, merged
        return pd.DataFrame(found, columns=["name", "part", "start", "end", "last", "continued"])

    keys = ["name", "part"]
    solved = (long_rows.repartition(*keys).sortWithinPartitions(*order)
              .mapInPandas(solve, "name string, part long, place int, start string, end string, cost double, merged boolean"))
    ways = solved.groupBy("name").applyInPandas(
        join, "name string, part long, start string, end string, last boolean, continued boolean")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for (_, part), own in _runs(batches):
            start, end, last, continued = own[0][-4:] if isinstance(own[0][-4], str) else (START, None, True, False)
            ways = repair(tuple(x[1] for x in own), start)
            end = end or min(ways, key=lambda x: (ways[x][0] + closing(x)[0], x))
            cost, path = ways[end]
            extra, needed = closing(end) if last else (0.0, ())
            made: list[tuple[str | None, list[str]]] = [] if path[0][1] else [(None, [])]
            for (_, _, text, *_), (_, opened) in zip(own, path, strict=True):
                made += [(role, []) for role in opened]
                made[-1][1].append(text)
            made += [(role, []) for role in needed]
            joined = [(role, "\n".join(texts)) for role, texts in made]
            found.append((own[0][0], part, render(joined, continued), [role for role, _ in joined if role], cost + extra))
            size += len(found[-1][2])
            if size > 4 << 20:
                yield pd.DataFrame(found, columns=["conv_id", "part", "rendered", "roles", "cost"])
                found, size = [], 0
        yield pd.DataFrame(found, columns=["conv_id", "part", "rendered", "roles", "cost"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (rows.join(ways, keys, "left").repartition(*keys).sortWithinPartitions(*order)
            .mapInPandas(write, f"conv_id {kind}, part long, rendered string, roles array<string>, cost double"))
