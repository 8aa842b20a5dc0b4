"""Benchmark passages inside training documents.

Documents are aligned with test items word by word (Smith-Waterman), so that edited and
paraphrased copies count as well as exact ones.

Only places that can reach the wanted score are aligned. For each item, a set of its words
serves as seeds, and the score tells how many of them any such alignment must match, and
within how many words. Word frequencies decide which words are seeds: this changes how many
places are tried in vain, but never what is found.

Test items are a query set: they are sent to the documents in blocks of bounded size, and
no document leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.shingles import SPACE, WordHasher, text_slices

LEAST_WORDS = 3
BLOCK_WORDS = 500_000
FLAG_BITS = 22
MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0
# Estimated cost of a seed found in a document, and of comparing two words in an alignment.
HIT_COST, CELL_COST = 150.0, 10.0
ALIGNED_WORDS = 100_000

GAPS = SPACE.copy()
GAPS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

FOUND = "doc_id bigint, item_id bigint, score double, first_word bigint, end_word bigint"


@dataclass
class Items:
    """A block of test items."""

    ids: list[int | None]
    words: list[np.ndarray]


@dataclass
class Seeds:
    """The seed words of a block, and what an alignment with each item must hold."""

    words: np.ndarray  # sorted hashes
    item: np.ndarray  # the item of each seed
    least: np.ndarray  # seeds that an alignment matches at least, for each item
    span: np.ndarray  # document words that it covers at most


def _flags(words: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << FLAG_BITS, bool)
    out[words >> np.uint64(64 - FLAG_BITS)] = True
    return out


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """Test items in blocks of at most BLOCK_WORDS words (or one longer item)."""
    hasher = WordHasher(GAPS)
    ids, words, size = [], [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        own, _ = hasher(pa.array([row["text"]]))
        if len(own) < LEAST_WORDS:
            continue
        if words and size + len(own) > BLOCK_WORDS:
            yield Items(ids, words)
            ids, words, size = [], [], 0
        ids.append(row["item_id"])
        words.append(own)
        size += len(own)
    if words:
        yield Items(ids, words)


def _document_words(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in text_slices(texts):
        yield hasher(part)


def _count(batches: Iterator[pa.RecordBatch], distinct: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often the documents hold each of the words, and after these, the number of all words."""
    hasher, flags = WordHasher(GAPS), _flags(distinct)
    counts = np.zeros(len(distinct) + 1, np.int64)
    for batch in batches:
        for words, _ in _document_words(batch.column("text"), hasher):
            counts[-1] += len(words)
            words = words[flags[words >> np.uint64(64 - FLAG_BITS)]]
            where = np.minimum(np.searchsorted(distinct, words), len(distinct) - 1)
            counts[:-1] += np.bincount(where[distinct[where] == words], minlength=len(distinct))
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["word", "n"])


def least_seeds(seed: np.ndarray, least: float) -> int:
    """How many seeds an alignment of at least this score matches, given which words are seeds.

    Of a stretch of n words with u unmatched ones, the score is at most 2n - 3u. All words
    that are no seeds may match, so c seeds leave c - u matched ones.
    """
    need = MATCH * least * len(seed)
    shortest = max(0, int(np.ceil(need / MATCH - 1e-9)))
    lost = MATCH - max(MISMATCH, GAP)
    total = np.concatenate([[0.0], np.cumsum(lost * seed - MATCH)])
    stretches = total[shortest:] - np.maximum.accumulate(total)[: len(total) - shortest]
    return int(np.ceil((stretches.min() + need) / lost - 1e-9))


def choose_seeds(docs: DataFrame, items: Items, least: float) -> Seeds:
    """For each item, leave out as many of its most common words as makes the search cheapest."""
    distinct = np.unique(np.concatenate(items.words))
    counted = docs.select("text").mapInArrow(partial(_count, distinct=distinct), "word bigint, n bigint")
    counts = np.zeros(len(distinct) + 1)
    for word, n in counted.groupBy("word").agg(F.sum("n")).collect():  # at most BLOCK_WORDS rows
        counts[word] = n
    share = counts[:-1] / max(counts[-1], 1)
    words, numbers, spans = [], [], []
    for own in items.words:
        kinds, kind = np.unique(np.searchsorted(distinct, own), return_inverse=True)
        order = np.argsort(-share[kinds], kind="stable")
        rank = np.argsort(order)[kind]
        # An alignment has at most one unmatched word for each point that its matches exceed `need` by.
        span = int(len(own) * (1 + MATCH - MATCH * least)) + 1
        best = None
        for cut in np.unique(np.linspace(0, len(kinds) - 1, 40).astype(int)):
            number = least_seeds(rank >= cut, least)
            if number < 1:
                break
            rate = share[kinds[order[cut:]]].sum()
            expected = max(rate * span, 1e-12)
            chance = np.exp(min(0.0, number - expected + number * np.log(expected / number))) if number > expected else 1.0
            cost = HIT_COST * rate + CELL_COST * len(own) * chance
            if best is None or cost < best[0]:
                best = cost, number, distinct[kinds[order[cut:]]]
        if best is None:
            raise ValueError("the least score must be above 0")
        words.append(best[2])
        numbers.append(best[1])
        spans.append(span)
    item = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
    flat = np.concatenate(words)
    order = np.argsort(flat, kind="stable")
    return Seeds(flat[order], item[order], np.array(numbers), np.array(spans))


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: score (1 for a whole exact copy), first word, end word."""
    steps = np.arange(len(words) + 1) * -GAP
    row, best, end = np.zeros(len(words) + 1), 0.0, (0, 0)
    rows = [row]
    for i, word in enumerate(item):
        diagonal = row[:-1] + np.where(words == word, MATCH, MISMATCH)
        reached = np.concatenate([[0.0], np.maximum(np.maximum(diagonal, row[1:] + GAP), 0.0)])
        row = np.maximum.accumulate(reached + steps) - steps
        rows.append(row)
        if (top := row.max()) > best:
            best, end = float(top), (i + 1, int(row.argmax()))
    i, j = end
    while i and j and rows[i][j] > 0:
        if rows[i][j] == rows[i - 1][j - 1] + (MATCH if item[i - 1] == words[j - 1] else MISMATCH):
            i, j = i - 1, j - 1
        elif rows[i][j] == rows[i - 1][j] + GAP:
            i -= 1
        else:
            j -= 1
    return best / (MATCH * len(item)), j, end[1]


def _places(words: np.ndarray, firsts: np.ndarray, seeds: Seeds, flags: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of words that hold enough seeds of an item: document, item, first word, end word."""
    at = np.flatnonzero(flags[words >> np.uint64(64 - FLAG_BITS)])
    lo, hi = (np.searchsorted(seeds.words, words[at], side) for side in ("left", "right"))
    n = hi - lo
    hits = np.repeat(at, n)
    item = seeds.item[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
    order = np.argsort(item, kind="stable")
    hits, item = hits[order], item[order]
    last = np.arange(len(hits)) + seeds.least[item] - 1
    some = np.flatnonzero(last < len(hits))
    last = last[some]
    some, last = (x[(item[last] == item[some]) & (hits[last] - hits[some] < seeds.span[item[some]])] for x in (some, last))
    doc = np.searchsorted(firsts, hits[some], "right") - 1
    inside = hits[last] < firsts[doc + 1]
    some, last, doc = some[inside], last[inside], doc[inside]
    item = item[some]
    first = np.maximum(hits[last] - seeds.span[item] + 1, firsts[doc])
    end = np.minimum(hits[some] + seeds.span[item], firsts[doc + 1])
    new = np.ones(len(some), bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (first[1:] >= end[:-1])
    return doc[new], item[new], first[new], end[np.roll(new, -1)]


def best_scores(words: np.ndarray, first: np.ndarray, end: np.ndarray, items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of words and its item: the best local alignment's score, and its end word.

    All stretches lie in one row, with a column between them that no alignment can cross.
    """
    sizes = end - first + 1
    begin = np.cumsum(sizes) - sizes
    row_words = words[np.maximum(np.repeat(first - 1 - begin, sizes) + np.arange(sizes.sum()), 0)]
    wall = 4 * max(len(x) for x in items)
    steps = np.arange(len(row_words), dtype=np.int64)
    steps += np.repeat(np.arange(1, len(sizes) + 1) * wall, sizes)
    miss = np.full(len(row_words), int(MISMATCH), np.int64)
    miss[begin] = -wall
    row, top = np.zeros(len(row_words), np.int64), np.zeros(len(row_words), np.int64)
    for i in range(max(len(x) for x in items)):
        there = np.array([i < len(x) for x in items])
        word = np.array([x[i] if i < len(x) else 0 for x in items], np.uint64)
        same = (row_words == np.repeat(word, sizes)) & np.repeat(there, sizes)
        same[begin] = False
        reached = np.where(same, int(MATCH), miss)
        reached[1:] += row[:-1]
        np.maximum(reached, row + int(GAP), out=reached)
        np.maximum(reached, 0, out=reached)
        reached += steps
        row = np.maximum.accumulate(reached) - steps
        np.maximum(top, row, out=top)
    best = np.maximum.reduceat(top, begin)
    hit = np.flatnonzero(top == np.repeat(best, sizes))
    where = hit[np.searchsorted(hit, begin)]
    return best / (MATCH * np.array([len(x) for x in items])), first + where - begin


def _matches(words: np.ndarray, firsts: np.ndarray, items: Items, seeds: Seeds, flags: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int, int]]:
    """Document, item, score, first word and end word of the best alignment of each pair that reaches `least`."""
    doc, item, first, end = _places(words, firsts, seeds, flags)
    if not len(doc):
        return
    order = np.argsort([len(items.words[i]) for i in item], kind="stable")
    part = np.cumsum((end - first)[order]) // ALIGNED_WORDS
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for group in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        scores, ends = best_scores(words, first[group], end[group], [items.words[i] for i in item[group]])
        for k in np.flatnonzero(scores >= least):
            pair = int(doc[group[k]]), int(item[group[k]])
            if scores[k] > best.get(pair, (0.0,))[0]:
                best[pair] = float(scores[k]), int(ends[k])
    for (d, i), (_, stop) in sorted(best.items()):
        lo = max(int(firsts[d]), stop - int(seeds.span[i]))
        score, begin, stop = align(items.words[i], words[lo:stop])
        yield d, i, score, lo + begin - int(firsts[d]), lo + stop - int(firsts[d])


def _search(batches: Iterator[pa.RecordBatch], items: Items, seeds: Seeds, least: float, clean: bool) -> Iterator[pa.RecordBatch]:
    """Matches of each document; or, with `clean`, the rows of documents without any."""
    hasher, flags = WordHasher(GAPS), _flags(seeds.words)
    for batch in batches:
        found, dirty, row = [], np.zeros(batch.num_rows, bool), 0
        for words, firsts in _document_words(batch.column("text"), hasher):
            for d, i, score, first, end in _matches(words, firsts, items, seeds, flags, least):
                dirty[row + d] = True
                found.append((row + d, items.ids[i], score, first, end))
            row += len(firsts) - 1
        if clean:
            yield batch.filter(pa.array(~dirty))
        else:
            doc_ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
            kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            columns = [pa.array([f[k + 1] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([doc_ids, *columns], [c.split()[0] for c in FOUND.split(", ")])


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """One row for each document (doc_id, text) and test item (item_id, text) that match.

    `score` is 1 for a whole exact copy and falls with missing, changed and added words;
    matches under `least` are left out. first_word and end_word count the document's words.
    Letter case of A-Z and ASCII punctuation don't matter. Null or empty texts match
    nothing, nor do items of fewer than three words. Repeated documents and items match
    each for itself. Without items or documents the result is empty.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in item_blocks(items):
        search = partial(_search, items=block, seeds=choose_seeds(docs, block, least), least=least, clean=False)
        found = found.unionByName(rows.mapInArrow(search, FOUND))
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """The rows of `docs` that match no test item, with all their columns."""
    left = docs
    for block in item_blocks(items):
        search = partial(_search, items=block, seeds=choose_seeds(docs, block, least), least=least, clean=True)
        left = left.mapInArrow(search, docs.schema)
    return left
