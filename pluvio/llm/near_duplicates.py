"""Near-duplicate documents by b-bit MinHash.

Minima of the shingle hashes are banded to find candidates. Only two bits of each minimum
are kept; packed into words, the bits that differ between two documents give, corrected
for chance collisions, an estimate of their similarity. Candidates that pass are compared
on their full shingle sets.

Documents with equal sets are merged first. Within a bucket of candidates all documents
are compared with one central document, not with each other. What stays apart is then
compared with the rest of its group in blocks: first by packed signatures alone, and only
documents with a likely partner in another component are compared on their texts. So no
link between two components is missed, and pages that merely share boilerplate cost a few
bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.components import components
from pluvio.llm.shingles import WordHasher, mix, shingle_sets
from pluvio.session import stored

# 25 bands of 5 minima miss a pair of similarity 0.8 with probability 5e-5. Documents of
# similarity 0.05 meet with probability 8e-6.
BANDS, BAND_ROWS = 25, 5
MINIMA = 128
KEPT_BITS = 2
# The estimate's standard deviation is at most 0.05; candidates pass up to four of them low.
MARGIN = 0.2
# Blocks of texts are small, as a task keeps the shingles of one; signatures take 32 bytes.
QUERY_BLOCK, TARGET_BLOCK = 64, 1000
SIGNATURE_QUERIES, SIGNATURE_TARGETS = 4096, 16384
HUB_SALTS = 16

PRINT_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, bits array<bigint>"


def _factors() -> np.ndarray:
    return mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at : at + 512, None] * factors).min(axis=0), out=least)
    return least


def _prints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    hasher, factors = WordHasher(), _factors()
    lanes = np.arange(32, dtype=np.uint64) * np.uint64(KEPT_BITS)
    salts = mix(np.arange(BANDS, dtype=np.uint64))
    for batch in batches:
        sizes, keys, least = [], [], np.zeros((batch.num_rows, MINIMA), np.uint64)
        for i, shingles in enumerate(shingle_sets(hasher, batch.column("text"), words)):
            sizes.append(len(shingles))
            keys.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            if len(shingles):
                least[i] = minima(shingles, factors)
        least = mix(least)
        bands = np.repeat(salts[None, :], batch.num_rows, axis=0)
        for r in range(BAND_ROWS):
            bands = mix(bands * np.uint64(31) + least[:, r : BANDS * BAND_ROWS : BAND_ROWS])
        low = (least & np.uint64((1 << KEPT_BITS) - 1)).reshape(batch.num_rows, -1, 32)
        bits = (low << lanes).sum(axis=2, dtype=np.uint64)

        def lists(x: np.ndarray) -> pa.Array:
            ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, x.reshape(-1).view(np.int64))

        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists(bands), lists(bits)],
            ["doc_id", "n_shingles", "set_key", "bands", "bits"],
        )


def estimate(a: str, b: str) -> Column:
    """Similarity from two packed signatures: the share of equal bit pairs, less chance."""
    low = F.lit(0x5555555555555555)

    def unequal(x: Column, y: Column) -> Column:
        diff = x.bitwiseXOR(y)
        return F.bit_count(diff.bitwiseOR(F.shiftright(diff, 1)).bitwiseAND(low)).cast("double")

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0.0), lambda total, n: total + n)
    chance = 1 / (1 << KEPT_BITS)
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _alike(x: set, y: set, percent: int) -> bool:
    small, large = sorted((len(x), len(y)))
    if 100 * small < percent * large:
        return False
    shared = len(x & y)
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose full sets are similar; rows hold both texts."""
    hasher, last, other = WordHasher(), None, set()
    for batch in batches:
        kept = []
        sets = shingle_sets(hasher, batch.column("b_text"), words)
        texts = batch.column("a_text")
        for i, shingles in enumerate(sets):
            a = texts[i].as_py()
            if a != last:
                last, other = a, set(next(shingle_sets(hasher, pa.array([a], pa.string()), words)).tolist())
            if _alike(other, set(shingles.tolist()), percent):
                kept.append(i)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _signatures(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(column), -1)


def _probable(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """For each signature of x (rows) and y (columns): may their similarity reach `percent`?"""
    diff = x[:, None, :] ^ y[None, :, :]
    differing = np.bitwise_count((diff | diff >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=2, dtype=np.int64)
    return differing <= MINIMA * (1 - 1 / (1 << KEPT_BITS)) * (1 - percent / 100 + MARGIN)


BLOCK = ["hub", "query_block", "target_block", "is_target"]
MEETING_SCHEMA = "hub bigint, query_block bigint, target_block bigint, is_target boolean, id bigint, component bigint"


def _meetings(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Documents with a probable partner in another component, and the block of texts where both meet.

    Rows come by block of signatures, its queries first.
    """
    names = ("hub", "signature_queries", "signature_targets", "is_target", "id", "component", "own_query", "own_target")
    block, queries = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        hub, sq, st, is_target, i, component, q, t = (batch.column(n).to_numpy(zero_copy_only=False) for n in names)
        bits = _signatures(batch.column("bits"))
        key = np.stack([hub, sq, st, is_target.astype(np.int64)])
        cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        out = [np.zeros((6, 0), np.int64)]
        for lo, hi in zip(cuts, cuts[1:]):
            if block != tuple(key[:3, lo]):
                block, queries = tuple(key[:3, lo]), []
            if not is_target[lo]:
                queries.append((bits[lo:hi], i[lo:hi], component[lo:hi], q[lo:hi]))
                continue
            if not queries:
                continue
            queries = [tuple(np.concatenate(x) for x in zip(*queries))]
            their_bits, ids, parts, blocks = queries[0]
            for at in range(lo, hi, 256):
                end = min(at + 256, hi)
                near = _probable(their_bits, bits[at:end], percent) & (parts[:, None] != component[None, at:end])
                a, b = np.nonzero(near)
                if len(a):
                    b += at
                    same = np.full(len(a), hub[lo])
                    sides = ((0, ids[a], parts[a]), (1, i[b], component[b]))
                    out += [np.unique(np.stack([same, blocks[a], t[b], np.full(len(a), side), x, c]), axis=1) for side, x, c in sides]
        columns = list(np.concatenate(out, axis=1))
        columns[3] = columns[3].astype(bool)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*BLOCK, "id", "component"])


def _across(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components in blocks: each block's queries come first, then its targets."""
    hasher, block, queries, linked = WordHasher(), None, [], set()
    for batch in batches:
        found = []
        rows = zip(*(batch.column(n).to_pylist() for n in (*BLOCK, "id", "component")), shingle_sets(hasher, batch.column("text"), words))
        for hub, query_block, target_block, is_target, i, component, shingles in rows:
            if block != (hub, query_block, target_block):
                block, queries, linked = (hub, query_block, target_block), [], set()
            shingles = set(shingles.tolist())
            if not is_target:
                queries.append((i, component, shingles))
                continue
            for j, other, theirs in queries:
                if other != component and (j, component) not in linked and _alike(shingles, theirs, percent):
                    linked.add((j, component))
                    found.append((other, component))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose `id` may be in `ids`, by a bitmap of hashed ids (at most 2 MB, broadcast).

    It lets false ones through, never drops a true one, and saves shuffling most texts.
    """
    word = F.shiftright(F.xxhash64("id"), 64 - 17).alias("word")
    bit = F.expr("shiftleft(1L, cast(xxhash64(id) & 63 as int))")
    bitmap = ids.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    marked = rows.withColumn("word", word).join(F.broadcast(bitmap), "word")
    return marked.where(bit.bitwiseAND(F.col("bits")) != 0).drop("word", "bits")


def _stars(merged: DataFrame) -> DataFrame:
    """(hub, id): every document of a shared bucket with the bucket's most connected one."""
    buckets = merged.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "bucket"), "bucket-members")
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    central = members.join(reach, "id").groupBy("bucket").agg(F.max(F.struct("reach", "id")).alias("best"))
    hubs = central.select("bucket", F.col("best.id").alias("hub"))
    return stored(members.join(hubs, "bucket").select("hub", "id").distinct(), "stars")


def probable_meetings(stars: DataFrame, labels: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Documents of a hub whose signature resembles one of another component, with their blocks of texts."""
    members = stars.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = members.groupBy("hub", "component").agg(F.count("*").alias("n"))
    outside = F.col("size") - F.col("main.n")
    groups = (
        parts.groupBy("hub")
        .agg(F.sum("n").alias("size"), F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("main"))
        .where("parts > 1 and size > 2")
        .select(
            "hub",
            F.col("main.component").alias("main"),
            F.ceil(outside / QUERY_BLOCK).alias("query_blocks"),
            F.ceil(F.col("size") / TARGET_BLOCK).alias("target_blocks"),
            F.ceil(outside / SIGNATURE_QUERIES).alias("wide_queries"),
            F.ceil(F.col("size") / SIGNATURE_TARGETS).alias("wide_targets"),
            F.explode(F.sequence(F.lit(0), F.lit(HUB_SALTS - 1))).alias("salt"),
        )
    )
    # A hub can hold a large share of all documents, so its members are spread over salts.
    salted = members.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(HUB_SALTS)).cast("int"))
    open_members = salted.join(groups, ["hub", "salt"]).join(bits, "id")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(1)), F.col(blocks))

    def every(blocks: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)

    shared = ["hub", "id", "component", "bits", own("query_blocks").alias("own_query"), own("target_blocks").alias("own_target")]
    queries = open_members.where("component <> main").select(
        *shared, F.lit(False).alias("is_target"), F.array(own("wide_queries")).alias("q"), every("wide_targets").alias("t")
    )
    targets = open_members.select(
        *shared, F.lit(True).alias("is_target"), every("wide_queries").alias("q"), F.array(own("wide_targets")).alias("t")
    )
    key = ["hub", "signature_queries", "signature_targets"]
    blocks = (
        queries.unionByName(targets)
        .withColumn("signature_queries", F.explode("q"))
        .withColumn("signature_targets", F.explode("t"))
        .drop("q", "t")
        .repartition(*key)
        .sortWithinPartitions(*key, "is_target")
    )
    return blocks.mapInArrow(partial(_meetings, percent=percent), MEETING_SCHEMA).distinct()


def _remaining_links(meetings: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components that share a hub, confirmed on the texts that meet in a block."""
    blocks = meetings.join(texts, "id").repartition(*BLOCK[:3]).sortWithinPartitions(*BLOCK)
    return blocks.mapInArrow(partial(_across, words=words, percent=percent), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct `words`-word shingles share at
    least `percent` % of their union. component_id is the smallest identifier reachable
    over links, and that document is kept. Documents without words (null or empty texts)
    are linked with nothing. Rows that repeat an identifier count as one document. A row
    without an identifier is kept and has no component. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    prints = stored(docs.mapInArrow(partial(_prints, words=words), PRINT_SCHEMA), "shingle-prints")
    merged = stored(
        prints.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "bands", "bits")).alias("x"))
        .select("set_key", F.col("x.doc_id").alias("id"), "x.bands", "x.bits"),
        "distinct-sets",
    )
    stars = _stars(merged)
    bits = merged.select("id", "bits")
    pairs = (
        stars.where("hub <> id").select(F.col("hub").alias("a"), F.col("id").alias("b"))
        .join(bits.select(F.col("id").alias("a"), F.col("bits").alias("a_bits")), "a")
        .join(bits.select(F.col("id").alias("b"), F.col("bits").alias("b_bits")), "b")
        .where(estimate("a_bits", "b_bits") >= percent / 100 - MARGIN)
        .select("a", "b")
    )
    candidates = stars.select("id").distinct()
    # Texts that the bitmap lets through by chance do no harm: the joins below drop them.
    texts = stored(_likely(docs.select(F.col("doc_id").alias("id"), "text"), candidates), "candidate-texts")
    with_texts = (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
        .select("a", "b", "a_text", "b_text")
    )
    labels = components(with_texts.mapInArrow(partial(_confirm, words=words, percent=percent), "a bigint, b bigint"))
    meetings = stored(probable_meetings(stars, labels, bits, percent), "meetings")
    joined = components(_remaining_links(meetings, texts, words, percent))

    final = (
        merged.select("set_key", "id").join(labels, "id", "left")
        .withColumn("part", F.coalesce("component", "id")).drop("component")
        .join(joined.withColumnRenamed("id", "part"), "part", "left")
        .select("set_key", F.coalesce("component", "part").alias("component_id"))
    )
    return prints.join(final, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
