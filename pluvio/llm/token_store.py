"""Token ids on disk with constant-time access by document.

A shard is two files. `NAME.ids` holds the ids of its documents one after another as raw
little-endian integers. `NAME.index` holds a minimal perfect hash of the document keys:
each key maps to a slot of its own without keys being stored, and the slot gives a
fingerprint (to refuse unknown keys), the first id and the number of ids.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.encoding import ChunkEncoder
from pluvio.llm.files import locate
from pluvio.llm.shingles import mix
from pluvio.session import scratch_dir, stored

# Bits per key in each level of the hash; more make fewer levels.
SPREAD = 2
READ_IDS = 1 << 21

WRITTEN = "shard int, path string, doc_id bigint, nth int"
READ = "shard int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint"


def document_keys(doc_ids: np.ndarray, missing: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """64-bit keys of documents. `nth` tells rows with the same identifier apart."""
    return mix(mix(doc_ids.astype(np.uint64) + np.uint64(1)) + (nth.astype(np.uint64) << np.uint64(1)) + missing.astype(np.uint64))


class PerfectHash:
    """Maps n known keys to 0..n-1, one each; unknown keys map anywhere.

    Every level hashes the keys it gets into a bit array. Keys alone on their bit keep it,
    the others go on to the next level. A key's value is the number of set bits before its
    own.
    """

    def __init__(self, levels: list[int], words: np.ndarray) -> None:
        self.levels, self.words = levels, words
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @staticmethod
    def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """`keys` must be distinct."""
        levels, words = [], []
        while len(keys):
            size = -(-len(keys) * SPREAD // 64) * 64
            bits = cls._bits(keys, len(levels), size)
            taken = np.bincount(bits, minlength=size)
            words.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
            levels.append(size)
            keys = keys[taken[bits] > 1]
        return cls(levels, np.concatenate(words) if words else np.zeros(0, "<u8"))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for keys that certainly are unknown."""
        out = np.full(len(keys), -1, np.int64)
        open_keys, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            bits = base + self._bits(keys[open_keys], level, size)
            words, bit = self.words[bits >> 6], (bits & 63).astype(np.uint64)
            hit = (words >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(words & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_keys[hit]] = (self.before[bits >> 6] + below)[hit]
            open_keys, base = open_keys[~hit], base + size
        return out


class ShardWriter:
    """Writes one shard document by document; `close` adds the index."""

    def __init__(self, uri: str, dtype: str) -> None:
        self.uri, self.dtype = uri, np.dtype(dtype)
        store, path = locate(uri)
        self.out = store.open_output_stream(path + ".ids", compression=None)
        self.keys: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []

    def add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.out.write(ids.astype(self.dtype).tobytes())
        self.keys.append(keys)
        self.sizes.append(sizes)

    def close(self) -> None:
        self.out.close()
        keys, sizes = np.concatenate(self.keys), np.concatenate(self.sizes)
        table = PerfectHash.build(keys)
        slots = table(keys)
        entries = np.zeros(len(keys), [("mark", "<u4"), ("size", "<u4"), ("first", "<u8")])
        entries["mark"][slots] = keys >> np.uint64(32)
        entries["size"][slots] = sizes
        entries["first"][slots] = np.cumsum(sizes) - sizes
        head = json.dumps({"dtype": self.dtype.str, "levels": table.levels, "keys": len(keys)}).encode()
        store, path = locate(self.uri)
        with store.open_output_stream(path + ".index", compression=None) as out:
            out.write(len(head).to_bytes(4, "little") + head + table.words.tobytes() + entries.tobytes())


class ShardReader:
    """Keyed access to a shard. The index is held in memory, ids are read on demand."""

    def __init__(self, uri: str) -> None:
        store, path = locate(uri)
        with store.open_input_stream(path + ".index", compression=None) as stream:
            raw = stream.read()
        size = int.from_bytes(raw[:4], "little")
        head = json.loads(raw[4 : 4 + size])
        words = sum(head["levels"]) // 64
        self.dtype = np.dtype(head["dtype"])
        self.table = PerfectHash(head["levels"], np.frombuffer(raw, "<u8", words, 4 + size))
        self.entries = np.frombuffer(raw, [("mark", "<u4"), ("size", "<u4"), ("first", "<u8")], head["keys"], 4 + size + 8 * words)
        self.data = store.open_input_file(path + ".ids")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each key. Unknown keys raise KeyError."""
        slots = self.table(keys)
        if (slots < 0).any() or (self.entries["mark"][slots] != keys >> np.uint64(32)).any():
            raise KeyError("the shard doesn't hold all of these documents")
        return self.entries["first"][slots].astype(np.int64), self.entries["size"][slots].astype(np.int64)

    def ids(self, first: int, size: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self.data.read_at(size * width, first * width), self.dtype)


def _order_of_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted batches with filled identifiers, which of them are null, and repeat numbers."""
    last, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column("doc_id")
        missing = column.is_null().to_numpy(zero_copy_only=False)
        ids = column.fill_null(0).to_numpy(zero_copy_only=False)
        new = np.ones(len(ids), bool)
        new[0] = last != (ids[0], missing[0])
        new[1:] = (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])
        at = np.arange(len(ids))
        nth = at - np.maximum.accumulate(np.where(new, at, -count))
        last, count = (ids[-1], missing[-1]), int(nth[-1]) + 1
        yield batch, ids, missing, nth


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """One shard for each task, in a file of random name, so that repeated tasks don't meet."""
    encoder, out, shard = None, None, TaskContext.get().partitionId()
    uri = f"{folder}/{uuid4().hex}"
    for batch, ids, missing, nth in _order_of_repeats(batches):
        if out is None:
            encoder = ChunkEncoder(tokenizer)
            out = ShardWriter(uri, "<u2" if len(encoder.width) <= 1 << 16 else "<u4")
        keys, at = document_keys(ids, missing, nth), 0
        for tokens, sizes in encoder.encode(batch.column("text"), end):
            out.add(keys[at : at + len(sizes)], tokens, sizes)
            at += len(sizes)
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, shard, np.int32)), pa.array([uri] * n, pa.string()), batch.column("doc_id"), pa.array(nth.astype(np.int32))],
            ["shard", "path", "doc_id", "nth"],
        )
    if out:
        out.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = 0) -> DataFrame:
    """Encode documents (doc_id, text) in ascending doc_id order into shards under `folder`.

    `end` is appended to the ids of every document. Returns the list of documents: shard,
    path, doc_id and nth, which numbers rows that share an identifier. A null text is
    empty. Null identifiers come first. An empty table writes no shard.
    """
    store, path = locate(folder)
    store.create_dir(path)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = rows.sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer, end=end), WRITTEN), "token-list")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, opened = None, None
    for batch in batches:
        paths = batch.column("path").to_pylist()
        missing = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        doc_ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
        keys = document_keys(doc_ids, missing, batch.column("nth").to_numpy())
        first, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        crc, lo = np.zeros(len(keys), np.int64), 0
        while lo < len(keys):
            if paths[lo] != opened:
                opened = paths[lo]
                reader = ShardReader(opened)
            hi = next((k for k in range(lo, len(keys)) if paths[k] != opened), len(keys))
            first[lo:hi], size[lo:hi] = reader.find(keys[lo:hi])
            for k in range(lo, hi):
                code = 0
                for at in range(0, size[k], READ_IDS):
                    ids = reader.ids(int(first[k]) + at, min(READ_IDS, int(size[k]) - at))
                    code = zlib.crc32(ids.astype("<u4").tobytes(), code)
                crc[k] = code
            lo = hi
        yield pa.RecordBatch.from_arrays(
            [batch.column("shard"), batch.column("doc_id"), pa.array(first), pa.array(size), pa.array(crc)],
            ["shard", "doc_id", "first", "n_tokens", "ids_crc32"],
        )


def read_tokens(written: DataFrame) -> DataFrame:
    """Look every listed document up in its shard: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it, over all shards.
    """
    rows = stored(written.mapInArrow(_read, READ), "tokens-read")
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each shard: small enough to order in one place and to broadcast.
    bases, base = [], 0
    for shard, n in sorted(map(tuple, shards.collect())):
        bases.append((shard, base))
        base += n
    bases = rows.sparkSession.createDataFrame(bases, "shard int, base bigint")
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "shard"
    )


def encode_and_read(docs: DataFrame, tokenizer: str, end: int = 0) -> DataFrame:
    """Write token shards in the session's shared folder and read every document back."""
    return read_tokens(write_tokens(docs, scratch_dir(docs.sparkSession, "tokens"), tokenizer, end))
