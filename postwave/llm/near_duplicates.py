"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Texts are compared by their five-word shingles, weighted by how often each occurs. The
measure is probability Jaccard: the chance that both texts pick the same shingle when each
picks by weight from one shared random order. It does not change when a text is repeated
as a whole, and for texts without repeated shingles it is the plain Jaccard index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import mix, shingle_hashes, slices
from postwave.session import settings

SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Texts in a bucket of which all pairs are compared without a look at their rarest shingles.
SMALL_BUCKET = 16
#: Shingles are counted in a table of 2 ** COUNT_BITS sums, whatever their number.
COUNT_BITS = 18
#: Rows that Python workers get at once. Spark's usual 10,000 pairs of long texts take hundreds of megabytes.
BATCH_ROWS = 1000


def weighted_shingles(hashes: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order: text number, shingle and count."""
    texts = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=0))
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1]))[:len(hashes)]
    starts = np.flatnonzero(new)
    return texts[starts], hashes[starts], np.diff(starts, append=len(hashes))


def signatures(texts: pa.Array, registers: int) -> np.ndarray:
    """ProbMinHash signature of each text, a row of ``registers`` shingle hashes.

    Each shingle arrives again and again as a Poisson process whose rate is its weight, every
    time at a random register, and a register keeps the shingle that arrived first. A shingle
    is done once its next arrival is later than the last first arrival of its text's
    registers. Texts without shingles have zeros.
    """
    owner, shingle, weight = weighted_shingles(*shingle_hashes(texts))
    earliest = np.full(len(texts) * registers, np.inf)
    winner = np.zeros(len(texts) * registers, np.uint64)
    state, time = shingle, np.zeros(len(shingle))
    while len(owner):
        state = mix(state)
        # The upper bits give the waiting time, the lower ones the register.
        time = time - np.log(((state >> np.uint64(20)) + np.uint64(1)) * 2.0 ** -44) / weight
        slot = owner * registers + ((state & np.uint64(0xFFFFF)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        winner[slot[won]] = shingle[won]
        going = time < earliest.reshape(-1, registers).max(axis=1)[owner]
        owner, shingle, weight, state, time = owner[going], shingle[going], weight[going], state[going], time[going]
    return winner.reshape(-1, registers)


def band_keys(text: Column | str, bands: int = BANDS, rows: int = ROWS) -> Column:
    """One hash per band of a text's signature; null for texts without words."""

    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            signed = signatures(part, bands * rows).reshape(-1, bands, rows)
            mixed = np.zeros(signed.shape[:2], np.uint64)
            for row in range(rows):
                mixed = mix(mixed ^ signed[:, :, row])
            found += [x if y else None for x, y in zip(mixed.view(np.int64), signed.any(axis=(1, 2)), strict=True)]
        return pa.array(found, pa.list_(pa.int64()))

    return keys(text)


def sorted_shingles(text: Column | str) -> Column:
    """All shingle hashes of a text in ascending order, repeats included, as binary."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            hashes, stops = shingle_hashes(part)
            found += [np.sort(x).tobytes() for x in np.split(hashes, stops[:-1])]
        return pa.array(found, pa.binary())

    return pack(text)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact probability Jaccard of two texts, given all their shingle hashes."""
    (x, of_x), (y, of_y) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    order = np.argsort(of_x[i] / of_y[j], kind="stable")
    p, q = of_x[i][order], of_y[j][order]
    # A shared shingle wins in both texts against those that weigh relatively more in the
    # first text by its weight there, and against all others by its weight in the second.
    above = np.cumsum(p[::-1])[::-1] + len(a) - p.sum()
    below = np.cumsum(q) - q + len(b) - q.sum()
    return float((1.0 / (above / p + below / q)).sum())


def _similar(a: Column | str, b: Column | str, least: float) -> Column:
    @F.arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        return pa.array([probability_jaccard(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair)) >= least
                         for pair in pairs], pa.bool_())

    return check(a, b)


def components(edges: DataFrame) -> DataFrame:
    """(id, label) of every node of the edges (a, b): the smallest id that links lead to.

    Labels spread along links and are then replaced by their own labels, until none changes.
    """
    links = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = links.distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"))
    labels = labels.select("id", F.least("id", "label").alias("label")).checkpoint()
    while True:
        near = (links.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        spread = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        above = labels.select(F.col("id").alias("label"), F.col("label").alias("above"))
        spread = spread.join(above, "label").select("id", "old", F.least("label", "above").alias("label")).checkpoint()
        labels = spread.select("id", "label")
        if spread.where("old <> label").isEmpty():
            return labels


def shingle_counts(shingles: DataFrame) -> np.ndarray:
    """In how many texts shingles occur, in a table of 2 ** COUNT_BITS sums by their upper bits."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for value in batch.column("shingles"):
                np.add.at(sums, _slot(np.unique(np.frombuffer(value.as_buffer(), np.uint64))), 1)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["slot", "texts"])

    sums = np.zeros(1 << COUNT_BITS, np.int64)
    found = (shingles.select("shingles").mapInArrow(count, "slot long, texts long")
             .groupBy("slot").agg(F.sum("texts").alias("texts")).toPandas())
    sums[found["slot"].to_numpy(np.int64)] = found["texts"]
    return sums


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a text and, for each, the weight of still rarer ones by that of all others.

    If a shingle is the rarest that two texts share, these odds a and b belong to parts that
    only one text has, and probability Jaccard is at most 1 / (1 + a + b). Shingles with
    which it cannot reach ``least`` are left out.
    """
    distinct, weight = np.unique(shingles, return_counts=True)
    order = np.lexsort((distinct, counts[_slot(distinct)]))
    rarer = np.cumsum(weight[order]) - weight[order]
    odds = rarer / (len(shingles) - rarer)
    enough = np.searchsorted(odds, _most_odds(least), "right")
    return distinct[order][:enough], odds[:enough]


def _most_odds(least: float) -> float:
    return 1 / least - 1 + 1e-9


def _can_be_similar(a: str, b: str, least: float) -> Column:
    """Whether two texts can reach ``least`` if the rarest shingle they share gives them the profiles a and b.

    A profile has the odds of the text's rarer shingles, the number of its distinct shingles
    that are not rarer (kept), of all distinct ones and of all with repeats (total). No more
    can be shared than either text keeps, so the longer text has a part of its own too.
    """
    shared = F.least(f"{a}.kept", f"{b}.kept")

    def odds(text: str) -> Column:
        own = F.col(f"{text}.distinct") - shared
        return F.greatest(F.col(f"{text}.odds"), own / (F.col(f"{text}.total") - own))

    return odds(a) + odds(b) <= _most_odds(least)


def _rare_members(shingles: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """Members (band, key, profile, id, label) of buckets of texts that share one of their rarest shingles."""
    counts = shingles.sparkSession.sparkContext.broadcast(shingle_counts(shingles))

    @F.arrow_udf("array<struct<key:long,odds:double,kept:long,distinct:long,total:long>>")
    def rarest(values: pa.Array) -> pa.Array:
        columns, sizes = [[np.empty(0, kind)] for kind in (np.int64, float, np.int64, np.int64, np.int64)], [0]
        for value in values:
            shingles = np.frombuffer(value.as_buffer(), np.uint64)
            keys, odds = rarest_shingles(shingles, counts.value, least)
            distinct = np.full(len(keys), np.count_nonzero(np.diff(shingles)) + 1)
            found = keys.view(np.int64), odds, distinct - np.arange(len(keys)), distinct, np.full(len(keys), len(shingles))
            for column, part in zip(columns, found, strict=True):
                column.append(part)
            sizes.append(len(keys))
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in columns],
                                          ["key", "odds", "kept", "distinct", "total"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), rows)

    keys = (shingles.select(F.col("doc_id").alias("id"), F.inline(rarest("shingles")))
            .select("id", "key", F.struct("odds", "kept", "distinct", "total").alias("profile")).checkpoint())
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    return (keys.join(shared, "key").join(labels, "id")
            .select(F.lit(0).alias("band"), "key", "profile", "id", "label").checkpoint())


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """(band, key, head, size) of the buckets whose members differ in label."""
    return (members.groupBy("band", "key")
            .agg(F.min_by(F.struct("id", "label", "profile"), "id").alias("head"), F.count("*").alias("size"),
                 (F.min("label") != F.max("label")).alias("mixed")).where("mixed").drop("mixed"))


def _led(members: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of each member with the first one of its bucket, unless their labels agree."""
    return (members.join(_mixed_buckets(members), ["band", "key"])
            .where((F.col("label") != F.col("head.label")) & _can_be_similar("profile", "head.profile", least))
            .select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct())


def _paired(members: DataFrame, buckets: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of members within the given buckets that differ in label and can be similar.

    Profiles are paired before members are. A bucket has far fewer of them, and most members
    of a large one have a profile that goes with none of another label.
    """
    few = members.join(buckets.select("band", "key"), ["band", "key"])
    profiles = few.groupBy("band", "key", "profile").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    matches = (profiles.join(profiles.toDF("band", "key", "partner", "lower", "higher"), ["band", "key"])
               .where((F.least("low", "lower") != F.greatest("high", "higher")) & _can_be_similar("profile", "partner", least))
               .select("band", "key", "profile", "partner"))
    other = few.select("band", "key", F.col("profile").alias("partner"), F.col("id").alias("b"), F.col("label").alias("other"))
    return (few.join(matches, ["band", "key", "profile"]).join(other, ["band", "key", "partner"])
            .where((F.col("id") < F.col("b")) & (F.col("label") != F.col("other")))
            .select(F.col("id").alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, group_id, keep) for every document; a group is named by its smallest doc_id.

    Documents are in one group if a chain of similar pairs links them. Equal texts are
    collapsed first, so copies cost nothing later. Texts that share a band of their signatures
    are compared exactly: first everyone with one leader per bucket, which joins most groups,
    then all pairs that are still apart. In buckets of more than SMALL_BUCKET texts, which
    share a frequent passage as a rule, only pairs that also share one of their rarest
    shingles, and enough others for their lengths, are compared; no similar pair lacks them.

    keep is true for the document that names its group. Null and blank texts are alone in
    their groups. Rows without an id are not compared and are kept unless they copy another
    document. Rows that repeat an id share its decision. Other columns are not looked at.
    """
    blank = F.col(text).isNull() | (F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r")) == "")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn(
        "copy_key", F.when(blank, F.col("doc_id").cast("string").cast("binary"))
        .otherwise(F.unhex(F.md5(F.col("text").cast("binary")))))
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}):
        texts, labels = _labelled(rows, least)
    groups = (texts.select("copy_key", "id").join(labels, "id", "left")
              .select("copy_key", F.coalesce("label", "id").alias("group_id")))
    return (rows.select("doc_id", "copy_key").join(groups, "copy_key", "left")
            .select("doc_id", "group_id", F.coalesce(F.col("doc_id") == F.col("group_id"), F.col("group_id").isNull())
                    .alias("keep")))


def _labelled(rows: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Different texts (copy_key, id, keys) of rows (doc_id, text, copy_key), and the group (id, label) of those compared."""
    texts = (rows.select("doc_id", "copy_key", band_keys("text").alias("keys")).groupBy("copy_key")
             .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")))
    texts = texts.checkpoint()
    banded = texts.select("id", F.posexplode("keys").alias("band", "key")).where("id IS NOT NULL")
    shared = banded.groupBy("band", "key").count().where("count > 1").drop("count")
    # Nothing is known yet of the shingles that members of a band's bucket share.
    unknown = F.expr("named_struct('odds', 0D, 'kept', 0L, 'distinct', 0L, 'total', 1L)")
    members = (banded.join(shared, ["band", "key"])
               .select("band", "key", unknown.alias("profile"), "id", F.col("id").alias("label")).checkpoint())
    asked = members.select(F.col("id").alias("doc_id")).distinct()
    shingles = (rows.join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                .select("doc_id", sorted_shingles("text").alias("shingles")).checkpoint())

    def merge(pairs: DataFrame, labels: DataFrame, *tables: DataFrame) -> list[DataFrame]:
        """Join the groups that similar pairs link, in (id, label) and other tables with labels."""
        found = (pairs.join(shingles.toDF("a", "left"), "a").join(shingles.toDF("b", "right"), "b")
                 .where(_similar("left", "right", least)).select("a", "b").checkpoint())
        named = labels.toDF("a", "x")
        renamed = components(found.join(named, "a").join(named.toDF("b", "y"), "b")
                             .select(F.col("x").alias("a"), F.col("y").alias("b"))).toDF("label", "new")
        return [table.join(renamed, "label", "left").withColumn("label", F.coalesce("new", "label"))
                .select(table.columns).checkpoint() for table in (labels, *tables)]

    labels = asked.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("label"))
    labels, members = merge(_led(members, least), labels, members)
    buckets = _mixed_buckets(members).checkpoint()
    pairs = _paired(members, buckets.where(F.col("size") <= SMALL_BUCKET), least)
    crowded = members.join(buckets.where(F.col("size") > SMALL_BUCKET), ["band", "key"], "left_semi")
    rest = shingles.join(crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint()
    if rest.isEmpty():
        labels, = merge(pairs, labels)
    else:
        rare = _rare_members(rest, labels, least)
        labels, rare = merge(pairs.unionByName(_led(rare, least)).distinct(), labels, rare)
        labels, = merge(_paired(rare, _mixed_buckets(rare), least), labels)
    return texts, labels
