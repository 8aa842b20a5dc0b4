"""Exact duplicates by sorting contents.

Texts are lower-cased (A-Z only). Sampled splitters deal them out by ranges of their first
bytes, digest and identifier, Spark's external sort places equal texts side by side, and
each text is compared in full with its neighbour. A large group of copies may span several
ranges; its parts are joined again through the digest of the runs at the range edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from pluvio.session import stored

HEAD_BYTES = 16


def _normalised(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary())


def _with_digest(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content = _normalised(batch.column(text))
        digest = pa.array([sha256(x.as_buffer()).digest() for x in content], pa.binary())
        head = pc.binary_slice(content, 0, HEAD_BYTES)
        yield pa.RecordBatch.from_arrays([*batch.columns, head, digest], [*batch.schema.names, "_head", "_digest"])


def _sorted_by_content(docs: DataFrame, doc_id: str, text: str, keep: str) -> DataFrame:
    """Rows with `_head` and `_digest`, equal texts adjacent, the row to keep first."""
    schema = StructType([*docs.schema.fields, StructField("_head", BinaryType()), StructField("_digest", BinaryType())])
    digested = docs.mapInArrow(partial(_with_digest, text=text), schema)
    best_first = F.col(doc_id).desc_nulls_last() if keep == "largest" else F.col(doc_id).asc_nulls_last()
    order = [F.col("_head"), F.col("_digest"), best_first]
    return digested.repartitionByRange(*order).sortWithinPartitions(*order)


def _starts(content: pa.Array, last: bytes | None) -> np.ndarray:
    """Rows whose text differs from the one before; `last` precedes the batch."""
    new = np.ones(len(content), bool)
    if len(content):
        new[0] = last is None or content[0].as_py() != last
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _runs(batches: Iterator[pa.RecordBatch], doc_id: str, text: str) -> Iterator[pa.RecordBatch]:
    """Per row: identifier, digest, the run's first identifier and length, whether the row
    leads the run, and whether the run touches an edge of the range.

    Only identifiers of the current run are held, never its texts.
    """
    names = ["doc_id", "_digest", "keep_id", "group_size", "_leads", "_edge"]

    def out(ids: pa.Array, digests: pa.Array, firsts: np.ndarray, edge: bool) -> pa.RecordBatch:
        sizes = np.diff(np.append(firsts, len(ids)))
        leads = np.zeros(len(ids), bool)
        leads[firsts] = True
        owner = pa.array(np.repeat(firsts, sizes))
        columns = [ids, digests, ids.take(owner), pa.array(np.repeat(sizes, sizes)), pa.array(leads), pa.array(np.full(len(ids), edge))]
        return pa.RecordBatch.from_arrays(columns, names)

    def flush(edge: bool) -> Iterator[pa.RecordBatch]:
        if held:
            ids = pa.concat_arrays(held)
            whole = out(ids, pa.array([digest], pa.binary()).take(pa.array(np.zeros(len(ids), np.int64))), np.array([0]), edge)
            for at in range(0, len(ids), 100_000):
                yield whole.slice(at, 100_000)

    held, digest, last, first_run = [], None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, digests, content = batch.column(doc_id), batch.column("_digest"), _normalised(batch.column(text))
        starts = _starts(content, last)
        last = content[len(content) - 1].as_py()
        if not len(starts):
            held.append(ids)
            continue
        if starts[0] > 0:
            held.append(ids[: starts[0]])
        if held:
            yield from flush(first_run)
            first_run = False
        lo, hi = int(starts[0]), int(starts[-1])
        if first_run and hi > lo:  # the range's first run ends inside its first batch
            yield out(ids[lo : int(starts[1])], digests[lo : int(starts[1])], np.array([0]), True)
            starts, lo, first_run = starts[1:], int(starts[1]), False
        if hi > lo:
            yield out(ids[lo:hi], digests[lo:hi], starts[:-1] - lo, False)
        held, digest = [ids[hi:]], digests[hi].as_py()
    yield from flush(True)


def _leaders(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The first row of each run, whole."""
    last = None
    for batch in batches:
        if batch.num_rows:
            content = _normalised(batch.column(text))
            starts = _starts(content, last)
            last = content[len(content) - 1].as_py()
            yield batch.take(pa.array(starts))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of
    equal texts the row with the smallest (or `largest`) identifier is kept. Exactly one
    row of a group is kept, also when rows repeat whole; a null identifier is kept only
    if no other row of the group has one. Other columns are not read.
    """
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([
        StructField("doc_id", LongType()), StructField("_digest", BinaryType()), StructField("keep_id", LongType()),
        StructField("group_size", LongType()), StructField("_leads", BooleanType()), StructField("_edge", BooleanType()),
    ])
    ordered = _sorted_by_content(narrow, "doc_id", "text", keep)
    rows = stored(ordered.mapInArrow(partial(_runs, doc_id="doc_id", text="text"), schema), "copy-runs")
    best = F.max if keep == "largest" else F.min
    # At most two runs of each range touch its edges, so this table stays small.
    edges = (
        rows.where("_edge and _leads").groupBy("_digest")
        .agg(best("keep_id").alias("_keep"), F.sum("group_size").alias("_size"))
    )
    inner = rows.where("not _edge").select("doc_id", "keep_id", "group_size", "_leads", "_digest")
    outer = rows.where("_edge").join(F.broadcast(edges), "_digest").select(
        "doc_id", F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_leads") & F.col("doc_id").eqNullSafe(F.col("_keep"))).alias("_leads"), "_digest",
    )
    return inner.unionByName(outer).select(
        "doc_id", "keep_id", "group_size", F.col("_leads").alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256")
    )


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of `docs` that `copy_groups` keeps, with all their columns."""
    ordered = _sorted_by_content(docs, doc_id, text, keep)
    find: Callable = partial(_leaders, text=text)
    leaders = stored(
        ordered.mapInArrow(find, ordered.schema).drop("_head").withColumn("_range", F.spark_partition_id()), "copy-leaders"
    )
    # A group that spans ranges has a leader in each of them; the best one stays. The others
    # are at most one for each range.
    spread = leaders.groupBy("_digest").agg(F.count("*").alias("_n"), F.min("_range").alias("_first")).where("_n > 1")
    extra = leaders.select("_digest", "_range").join(spread, "_digest").where("_range > _first").select("_digest", "_range")
    return leaders.join(F.broadcast(extra), ["_digest", "_range"], "left_anti").select(*docs.columns)
