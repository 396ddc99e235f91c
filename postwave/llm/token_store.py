"""Documents as token ids in a compressed binary store with access to single documents.

A store is a folder of three tables that any store Spark writes to can hold:

``blocks``      rows of about a megabyte. ``frames`` holds one zstandard frame per document, each
                compressed on its own; ``ends`` says where each frame ends, ``doc_ids`` and
                ``lengths`` whose it is and how many ids it has. Ids are little-endian unsigned
                32-bit integers, each document's followed by the end id.
``shards``      for each run of blocks the number of ids before it.
``dictionary``  the compression dictionary shared by all frames, and its SHA-256, which every
                block repeats.

Blocks are in ascending doc_id order, so that ids count through the whole store.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postwave.llm.words import slices

END_ID = 2
BLOCK_BYTES = 1 << 20
#: The dictionary is trained on about so many documents, on at most so many ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 4096, 64 << 10
#: Runs of letters or punctuation that the tokenizer is given at once.
JOINED_RUNS = 1000
#: Bytes of text of which each distinct word is encoded once.
SLICE_BYTES = 8 << 20

#: White space that Arrow splits at and the tokenizer's patterns do not.
_SEPARATORS = r"[\x1c-\x1f]"
#: Letters and the ASCII punctuation behind them are separate runs to the tokenizer.
_RUNS = r"^(?P<letters>\pL*)(?P<marks>[!-/:-@\[-`{-~]*)$"
#: Letters of which normalising makes a letter and a mark, and marks belong to the punctuation behind them.
_MARKED = (r"[\x{130}\x{958}-\x{95F}\x{9DC}\x{9DD}\x{9DF}\x{A33}\x{A36}\x{A59}-\x{A5B}\x{A5E}\x{B5C}\x{B5D}"
           r"\x{F43}\x{F4D}\x{F52}\x{F57}\x{F5C}\x{F69}\x{FB1D}-\x{FB4E}]")


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and never looks across it.

    Each distinct word of a slice of texts is encoded once. Runs of letters or punctuation are
    encoded many at a time; the tokenizer marks where each ends by a suffix of its last token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.last[[i for x, i in self.tokenizer.get_vocab().items() if suffix and x.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_runs(self, runs: list[str]) -> pa.Array:
        """Ids of runs of letters or punctuation, as binary."""
        found, sizes = [np.empty(0, "<u4")], [np.zeros(1, np.int64)]
        for at in range(0, len(runs), JOINED_RUNS):
            some = runs[at:at + JOINED_RUNS]
            ids, = self._encode([" ".join(some)])
            stops = np.flatnonzero(self.last[ids]) + 1
            if len(stops) != len(some):
                # The tokenizer takes some of them apart, or it marks no ends.
                own = self._encode(some)
                ids, stops = np.concatenate(own), np.cumsum([len(x) for x in own])
            found.append(ids)
            sizes.append(np.diff(stops, prepend=0))
        stops = 4 * np.cumsum(np.concatenate(sizes))
        return pa.Array.from_buffers(pa.large_binary(), len(runs), [None, pa.py_buffer(stops), pa.py_buffer(np.concatenate(found))])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, as binary."""
        parts = pc.extract_regex(words, _RUNS)
        others = pc.or_(parts.is_null(), pc.match_substring_regex(words, _MARKED))
        # The tokenizer ignores case, of which only that of A-Z is safe to change here.
        letters, marks = pc.ascii_lower(pc.struct_field(parts, "letters")), pc.struct_field(parts, "marks")
        runs = pa.concat_arrays([pc.if_else(pc.or_(others, pc.equal(x, "")), None, x) for x in (letters, marks)]).dictionary_encode()
        none = pa.scalar(b"", pa.large_binary())
        ids = self._encode_runs(runs.dictionary.to_pylist()).take(runs.indices).fill_null(none)
        joined = pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], none)
        own = pa.array([x.tobytes() for x in self._encode(words.filter(others).to_pylist())], pa.large_binary())
        return pc.replace_with_mask(joined, others, own)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """All ids of each text of a column, as little-endian unsigned 32-bit integers."""
        for part in slices(texts, SLICE_BYTES):
            words = pc.utf8_split_whitespace(part.cast(pa.large_string()))
            places = words.flatten().dictionary_encode()
            ids = self._encode_words(places.dictionary).take(places.indices)
            _, stops, data = ids.buffers()
            stops = np.frombuffer(stops, np.int64)[np.cumsum([0, *pc.list_value_length(words).to_pylist()])].tolist()
            whole = pc.match_substring_regex(part, _SEPARATORS).to_pylist()
            data = memoryview(data)
            for at, (start, stop) in enumerate(itertools.pairwise(stops)):
                yield self._encode([part[at].as_py()])[0].tobytes() if whole[at] else bytes(data[start:stop])


@functools.cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized ids; too few samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) or bytes(8))[-DICTIONARY_BYTES:]


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode all documents (doc_id, text) and write them as a new store at ``path``.

    Null and empty texts have only the end id. Documents without an id come first; those that
    repeat an id follow each other by text. An empty table gives an empty store. Other
    columns are not looked at.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    @F.arrow_udf("binary")
    def sample(texts: pa.Array) -> pa.Array:
        found = _tokenizer(definition.value).encode(texts)
        return pa.array([(x + end)[:4 * SAMPLE_IDS] for x in found], pa.binary())

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    # Texts are hashed too, as ids may be missing or repeated; copies of a row count once.
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    dictionary = train_dictionary(sorted(bytes(x[0]) for x in chosen.select(sample("text")).collect()))
    digest = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast(dictionary)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(definition.value).encode
        press = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(shared.value))
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        ids, lengths, frames, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first_token": first, "n_tokens": sum(lengths), "dictionary": digest,
                "doc_ids": ids, "lengths": lengths, "ends": np.cumsum([len(x) for x in frames]).tolist(),
                "frames": b"".join(frames)}], _BLOCK)

        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")), strict=True):
                own = found + end
                ids.append(doc_id)
                lengths.append(len(own) // 4)
                frames.append(press.compress(own))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield row()
                    block, first = block + 1, first + sum(lengths)
                    ids, lengths, frames, size = [], [], [], 0
        if ids:
            yield row()
        # The worker lives on and may run other jobs, which need the memory.
        pa.default_memory_pool().release_unused()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    shards = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.select("shard", "n_tokens", before.alias("start")).write.parquet(f"{path}/shards")
    spark.createDataFrame(pd.DataFrame({"sha256": [digest], "dictionary": [dictionary]}),
                          "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")


BLOCK_SCHEMA = ("shard int, block int, first_token long, n_tokens long, dictionary string, doc_ids array<long>, "
                "lengths array<int>, ends array<int>, frames binary")
_BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                    ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                    ("ends", pa.list_(pa.int32())), ("frames", pa.binary())])


def read_token_store(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents of a store, or of one.

    ``start`` is the number of ids of all documents before; ``ids`` is binary. One document is
    found by the offsets of its block, and only its own frame is decompressed.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").select("sha256", "dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} is damaged")
    shared = spark.sparkContext.broadcast(bytes(dictionary))
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/shards").select("shard", "start"), "shard")
    if doc_id is not None:
        blocks = blocks.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for at in range(batch.num_rows):
                start, digests, ids, lengths, ends = (batch.column(x)[at].as_py() for x in (
                    "start", "dictionary", "doc_ids", "lengths", "ends"))
                if digests != digest:
                    raise ValueError("a block was compressed with another dictionary")
                frames = memoryview(batch.column("frames")[at].as_buffer())
                starts = start + batch.column("first_token")[at].as_py() + np.cumsum([0, *lengths[:-1]])
                wanted = [x for x in range(len(ids)) if doc_id is None or ids[x] == doc_id]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[x] for x in wanted], pa.int64()), pa.array(starts[wanted], pa.int64()),
                     pa.array([lengths[x] for x in wanted], pa.int64()),
                     pa.array([press.decompress(frames[ends[x - 1] if x else 0:ends[x]]) for x in wanted], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
