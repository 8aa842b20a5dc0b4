"""Ranks all documents for each query by exact integer term scores.

A document is a vector of term impacts, a query a vector of term weights, and a score their
product. Documents are ordered by the length of their vectors and cut into buckets. For each
query, the Cauchy-Schwarz inequality rules out whole buckets: no product exceeds the product
of the lengths. A bucket is an Arrow batch, so memory follows its size. Inside a bucket, the products of a query's heaviest terms are summed exactly
and only the rest is bounded by lengths. What may still reach the query's best documents so
far is scored in full, in integers.

Queries are the small side: they are read in blocks, and all documents are scanned for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.shingles import WordHasher, text_slices
from pluvio.session import stored

# Words are runs of ASCII letters and digits and of everything beyond ASCII.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Words of all queries in a block. A block's weights are held by every task.
BLOCK_WORDS = 2_000_000
# Terms are summed exactly until the rest of a query is this short, compared with all of it.
REST = 0.02
# Lengths are rounded doubles, so bounds are raised by more than their error.
SLACK = 1 + 1e-9

COUNTS = "doc_id bigint, n bigint, terms array<int>, times array<int>"
VECTORS = "doc_id bigint, terms array<int>, impacts array<bigint>, length double"
RANKED = "item_id bigint, doc_id bigint, score bigint"


def _lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(values))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    borders = column.offsets.to_numpy()
    return column.flatten().to_numpy(), borders - borders[0]


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words of each text, and how often it holds the words of the vocabulary (sorted hashes)."""
    hasher = WordHasher(GAPS)
    for batch in batches:
        at = 0
        for part in text_slices(batch.column("text")):
            hashes, firsts = hasher(part)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == hashes)
            row = np.searchsorted(firsts, known, "right") - 1
            keys, times = np.unique(row * len(vocabulary) + place[known], return_counts=True)
            rows, terms = np.divmod(keys, len(vocabulary))
            borders = np.searchsorted(rows, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[at : at + len(part)],
                    pa.array(np.diff(firsts)),
                    _lists(terms.astype(np.int32), borders),
                    _lists(times.astype(np.int32), borders),
                ],
                ["doc_id", "n", "terms", "times"],
            )
            at += len(part)


def _impacts(batches: Iterator[pa.RecordBatch], documents: int, words: int) -> Iterator[pa.RecordBatch]:
    """Term impacts of each document, which grow with a term's share of it, and their length."""
    for batch in batches:
        times, borders = _flat(batch.column("times"))
        norm = 10 + 90 * batch.column("n").to_numpy() * documents // words
        times = times.astype(np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, np.diff(borders)))
        squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])
        length = np.sqrt(np.maximum(squares[borders[1:]] - squares[borders[:-1]], 0.0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("terms"), _lists(impacts, borders), pa.array(length)],
            ["doc_id", "terms", "impacts", "length"],
        )


class Query:
    """A query's terms, heaviest first, and the length of its weights behind each of them."""

    def __init__(self, item_id: int, terms: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(-weights, kind="stable")
        self.item_id, self.terms, self.weights = item_id, terms[order], weights[order]
        rest = np.sqrt(np.cumsum(self.weights[::-1].astype(float) ** 2)[::-1])
        self.length = rest[0]
        self.heavy = int(np.searchsorted(-rest, -REST * self.length))
        self.rest = rest[self.heavy] if self.heavy < len(rest) else 0.0
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self, best: int) -> int:
        """The score that a document must reach to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == best else 1

    def add(self, docs: np.ndarray, scores: np.ndarray, best: int) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[:best]
        order = order[scores[order] > 0]
        self.scores, self.docs = scores[order], docs[order]


class Bucket:
    """Documents whose vectors are about equally long, by term and by document."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int) -> None:
        self.docs, self.lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.terms, self.borders = _flat(batch.column("terms"))
        self.impacts, _ = _flat(batch.column("impacts"))
        order = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.docs)), np.diff(self.borders))[order]
        self.by_term = self.impacts[order]
        self.first = np.searchsorted(self.terms[order], np.arange(n_terms + 1))

    def survivors(self, query: Query, least: int, best: int) -> np.ndarray:
        """Documents whose heaviest terms, with a bound on the rest, may place them among the best.

        They must reach `least`, and the `best`-largest sum of heavy terms in this bucket.
        """
        total, squares = np.zeros(len(self.docs), np.int64), np.zeros(len(self.docs))
        for term, weight in zip(query.terms[: query.heavy].tolist(), query.weights.tolist()):
            own = slice(self.first[term], self.first[term + 1])
            total[self.rows[own]] += weight * self.by_term[own]
            squares[self.rows[own]] += self.by_term[own].astype(float) ** 2
        if len(total) > best:
            least = max(least, int(np.partition(total, -best)[-best]))
        # The squares left may lose their last digits, so they are taken a little too large.
        left = np.sqrt(np.maximum(self.lengths**2 * SLACK - squares, 0.0))
        return np.flatnonzero((total + query.rest * left) * SLACK >= least)

    def score(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        sizes = self.borders[rows + 1] - self.borders[rows]
        ends = np.cumsum(sizes)
        where = np.repeat(self.borders[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[where]] * self.impacts[where])])
        return sums[ends] - sums[ends - sizes]


def _ranked(
    batches: Iterator[pa.RecordBatch], items: list[tuple[int, np.ndarray]], weights: np.ndarray, best: int
) -> Iterator[pa.RecordBatch]:
    """Each query's best documents among the rows of a partition, longest vectors first."""
    queries = [Query(item_id, terms, weights[terms]) for item_id, terms in items if len(terms)]
    own = np.zeros(len(weights), np.int64)
    for batch in batches:
        longest, bucket = batch.column("length")[0].as_py(), None
        for query in queries:
            least = query.least(best)
            if query.length * longest * SLACK < least:
                continue
            bucket = bucket or Bucket(batch, len(weights))
            rows = bucket.survivors(query, least, best)
            own[query.terms] = query.weights
            query.add(bucket.docs[rows], bucket.score(rows, own), best)
            own[query.terms] = 0
    for query in queries:
        found = [np.full(len(query.docs), query.item_id, np.int64), query.docs, query.scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["item_id", "doc_id", "score"])


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Queries as (id, sorted distinct word hashes), in blocks of at most BLOCK_WORDS words."""
    hasher, block, size = WordHasher(GAPS), [], 0
    for item_id, text in items.toLocalIterator():
        hashes = np.unique(hasher(pa.array([text], pa.string()))[0])
        if block and size + len(hashes) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, hashes))
        size += len(hashes)
    yield block


def _search(docs: DataFrame, block: list[tuple[int, np.ndarray]], best: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(hashes for _, hashes in block)]))
    counts = stored(docs.mapInArrow(partial(_counted, vocabulary=vocabulary), COUNTS), "query-term-counts")
    documents, words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary))
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    items = [(item_id, np.searchsorted(vocabulary, hashes)) for item_id, hashes in block]
    vectors = counts.where("size(terms) > 0 and doc_id is not null").mapInArrow(partial(_impacts, documents=documents, words=words), VECTORS)
    ordered = vectors.sortWithinPartitions(F.desc("length"))
    return ordered.mapInArrow(partial(_ranked, items=items, weights=weights, best=best), RANKED)


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The `best` documents (item_id, rank, doc_id, score) for each query, ranked from 1.

    A term's weight is floor(1000 ln((2 N + 2) / (2 df + 1))), its impact on a document
    10^9 tf div (1000 tf + 8 m) with m = 10 + 90 n N div L, where n counts the document's words
    and L / N is the mean. The score sums their products over the query's distinct words.
    Equal scores are ranked by doc_id; documents with score 0 are left out. A null text has no
    words. Repeated rows are ranked each. Rows without doc_id are counted, but not ranked.
    Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null")
    found = None
    for block in _blocks(items):
        part = _search(docs, block, best)
        found = part if found is None else found.unionByName(part)
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
