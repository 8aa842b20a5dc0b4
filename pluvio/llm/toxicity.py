"""Toxic documents by a bidirectional gated recurrent network.

Each word enters the network with an embedding of its own and one made of its characters.
The network reads windows of words in both directions, attention pools each window to a
score, and a document scores as its most toxic window. Windows overlap by half and cover
every word. The network is trained here with numpy on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.decontaminate import GAPS
from pluvio.llm.shingles import WordHasher, text_slices

WINDOW, STRIDE = 32, 16
WORD_SIZE, CHAR_SIZE = 8, 8
# Bytes of the character runs that describe a word; its borders count as one each.
GRAM_BYTES = 6
# Words and character runs of fewer training documents, or a smaller share, have no embedding, so that the
# network can't learn documents by their rare words.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.01
HIDDEN = 8
WINDOWS_AT_ONCE = 8192
# The most labelled documents of each class that training reads.
SAMPLE_OF_CLASS = 2500
# The first steps learn from random windows of each document, the others from the highest.
# Alone, the highest windows of an untrained network would teach it accidents.
WEAK_STEPS, STEPS, BATCH_DOCUMENTS, RATE = 300, 600, 32, 0.01
WEAK_WINDOWS = 8
# The weight of toxic documents in training; the rest is that of the others.
TOXIC_WEIGHT = 0.2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sum_rows(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the values that share a row number, for rows 0 to n - 1."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1).astype(values.dtype)


class WindowReader:
    """Turns texts into distinct words with their features, and windows of word numbers."""

    def __init__(self) -> None:
        self.hasher = WordHasher(GAPS)

    def __call__(self, texts: pa.Array) -> tuple[tuple, np.ndarray, np.ndarray]:
        """(word hashes, hashes of their character runs, the runs' borders), windows, and the
        document of each window.

        Windows hold numbers of distinct words, -1 after the text's end. A text without
        words has no window.
        """
        data, start, stop, firsts = self.hasher.spans(texts)
        distinct, example, which = np.unique(self.hasher.hashes(data, start, stop), return_index=True, return_inverse=True)
        size = (stop - start)[example] + 2
        ends = np.cumsum(size)
        borders = ends - size
        letters = np.append(data, 0)[np.repeat(start[example] - 1 - borders, size) + np.arange(ends[-1] if len(ends) else 0)].astype(np.uint64)
        letters[borders] = letters[ends - 1] = 1
        left = np.repeat(ends, size) - np.arange(len(letters))
        grams = np.zeros(len(letters), np.uint64)
        for k in range(GRAM_BYTES):
            grams = grams * np.uint64(257) + np.where(left > k, np.roll(letters, -k), np.uint64(0))

        lengths = np.diff(firsts)
        n = np.where(lengths > 0, np.maximum(0, -(-(lengths - WINDOW) // STRIDE)) + 1, 0)
        doc = np.repeat(np.arange(len(lengths)), n)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
        places = (firsts[doc] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        inside = places < firsts[doc + 1][:, None]
        windows = np.where(inside, which[np.minimum(places, max(len(which) - 1, 0))] if len(which) else -1, -1)
        return (distinct, grams, borders), windows, doc


def _frequent(hashes: list[np.ndarray]) -> np.ndarray:
    """Hashes that LEAST_DOCUMENTS and LEAST_SHARE of the documents hold at least, sorted."""
    values, counts = np.unique(np.concatenate([np.unique(h) for h in hashes] or [np.zeros(0, np.uint64)]), return_counts=True)
    return values[counts >= max(LEAST_DOCUMENTS, LEAST_SHARE * len(hashes))]


def _known(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The embedding row of each hash; row 0 is that of everything unknown."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


class ToxicityNetwork:
    """The network's parameters, its scores, and its gradients."""

    def __init__(self, words: np.ndarray, grams: np.ndarray, seed: int = 0) -> None:
        """`words` and `grams` are the sorted hashes that get an embedding."""
        self.vocabulary = words, grams
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        wide = WORD_SIZE + CHAR_SIZE
        self.p = {
            "words": normal(len(words) + 1, WORD_SIZE, scale=0.1),
            "chars": normal(len(grams) + 1, CHAR_SIZE, scale=0.1),
            "input": normal(2, wide, 3 * HIDDEN, scale=wide**-0.5),
            "state": normal(2, HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
            "offset": np.zeros((2, 3 * HIDDEN), np.float32),
            "attention": normal(2 * HIDDEN, scale=0.5),
            "output": normal(2 * HIDDEN, scale=0.5),
            "bias": np.full(1, -1.0, np.float32),
        }
        self.p["words"][0] = self.p["chars"][0] = 0

    def rows(self, words: np.ndarray, grams: np.ndarray, borders: np.ndarray) -> tuple:
        """Embedding rows of words and character runs, and the runs' borders."""
        return _known(self.vocabulary[0], words), _known(self.vocabulary[1], grams), borders

    def features(self, words: np.ndarray, chars: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """One row for each distinct word, and a last one of zeros for places after the end."""
        out = np.zeros((len(words) + 1, WORD_SIZE + CHAR_SIZE), np.float32)
        if len(words):
            counts = np.diff(np.append(borders, len(chars)))[:, None] ** 0.5
            out[:-1, :WORD_SIZE] = self.p["words"][words]
            out[:-1, WORD_SIZE:] = np.add.reduceat(self.p["chars"][chars], borders, axis=0) / counts.astype(np.float32)
        return out

    def forward(self, features: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The logit of each window. `trace` gets what the gradient needs."""
        p, n = self.p, len(windows)
        real = (windows >= 0).T[:, :, None]
        states = np.empty((WINDOW, n, 2 * HIDDEN), np.float32)
        for way in (0, 1):
            inputs = features @ p["input"][way] + p["offset"][way]
            h = np.zeros((n, HIDDEN), np.float32)
            for t in range(WINDOW)[:: -1 if way else 1]:
                x, g = inputs[windows[:, t]], h @ p["state"][way]
                gates = _sigmoid(x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
                keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + reset * g[:, 2 * HIDDEN :])
                if trace is not None:
                    trace.append((way, t, h, keep, reset, new, g[:, 2 * HIDDEN :]))
                h = np.where(real[t], new + keep * (h - new), h)
                states[t, :, way * HIDDEN : (way + 1) * HIDDEN] = h
        weight = np.where(real[:, :, 0], states @ p["attention"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if trace is not None:
            trace.append((states, weight, pooled))
        return pooled @ p["output"] + p["bias"][0]

    def gradient(self, inputs: tuple, features: np.ndarray, windows: np.ndarray, trace: list, slope: np.ndarray) -> dict:
        """Gradients of all parameters for the loss's `slope` at each window's logit."""
        p, (words, chars, borders) = self.p, inputs
        g = {k: np.zeros_like(v) for k, v in p.items()}
        states, weight, pooled = trace.pop()
        g["output"], g["bias"][0] = slope @ pooled, slope.sum()
        to_pool = slope[:, None] * p["output"]
        share = np.einsum("tnh,nh->tn", states, to_pool)
        to_weight = weight * (share - (weight * share).sum(axis=0))
        g["attention"] = np.einsum("tn,tnh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pool + to_weight[:, :, None] * p["attention"]
        to_inputs = np.empty((2, *windows.shape, 3 * HIDDEN), features.dtype)
        real, back = (windows >= 0).T[:, :, None], None
        for way, t, h, keep, reset, new, inner in reversed(trace):
            if back is None or way != last_way:
                back, last_way = np.zeros_like(h), way
            back = back + to_states[t, :, way * HIDDEN : (way + 1) * HIDDEN]
            active = np.where(real[t], back, 0)
            to_new = active * (1 - keep) * (1 - new**2)
            to_keep = active * (h - new) * keep * (1 - keep)
            to_reset = to_new * inner * reset * (1 - reset)
            to_state = np.hstack([to_keep, to_reset, to_new * reset])
            to_inputs[way, :, t] = np.hstack([to_keep, to_reset, to_new])
            g["state"][way] += h.T @ to_state
            back = np.where(real[t], active * keep + to_state @ p["state"][way].T, back)
        to_features, places = np.zeros_like(features), windows.ravel() % len(features)
        for way in (0, 1):
            summed = _sum_rows(places, to_inputs[way].reshape(-1, 3 * HIDDEN), len(features))
            g["input"][way] = features.T @ summed
            g["offset"][way] = summed.sum(axis=0)
            to_features += summed @ p["input"][way].T
        counts = np.diff(np.append(borders, len(chars)))
        of_chars = np.repeat(to_features[:-1, WORD_SIZE:] / counts[:, None].astype(features.dtype) ** 0.5, counts, axis=0)
        g["words"] = _sum_rows(words, to_features[:-1, :WORD_SIZE], len(p["words"]))
        g["chars"] = _sum_rows(chars, of_chars, len(p["chars"]))
        g["words"][0] = g["chars"][0] = 0
        return g

    def score(self, texts: pa.Array, reader: WindowReader) -> np.ndarray:
        """The highest window probability of each text, 0 for texts without words."""
        inputs, windows, doc = reader(texts)
        features = self.features(*self.rows(*inputs))
        out = np.zeros(len(texts))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            logits = self.forward(features, windows[at : at + WINDOWS_AT_ONCE])
            np.maximum.at(out, doc[at : at + WINDOWS_AT_ONCE], _sigmoid(logits.astype(np.float64)))
        return out


def fit_network(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> ToxicityNetwork:
    """Train on whole documents with Adam; each class has a fixed weight."""
    reader, rng = WindowReader(), np.random.default_rng(seed)
    alone = [reader(pa.array([t], pa.string()))[0] for t in texts]
    network = ToxicityNetwork(_frequent([a[0] for a in alone]), _frequent([a[1] for a in alone]), seed)
    share = labels.mean() if len(labels) else 0.5
    weights = np.where(labels == 1, TOXIC_WEIGHT / max(share, 1e-9), (1 - TOXIC_WEIGHT) / max(1 - share, 1e-9))
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    order, batches = rng.permutation(len(texts)), []
    for at in range(0, len(order), BATCH_DOCUMENTS):
        batch = order[at : at + BATCH_DOCUMENTS]
        words, windows, doc = reader(pa.array([texts[i] for i in batch], pa.string()))
        if len(windows):
            batches.append((network.rows(*words), windows, doc, batch))
    for step in range(1, STEPS + 1 if batches else 0):
        if (step - 1) % len(batches) == 0:
            turns = rng.permutation(len(batches))
        inputs, windows, doc, batch = batches[turns[(step - 1) % len(batches)]]
        features = network.features(*inputs)
        if step <= WEAK_STEPS:
            rank, most = rng.random(len(windows)), WEAK_WINDOWS
        else:
            parts = range(0, len(windows), WINDOWS_AT_ONCE)
            rank, most = -np.concatenate([network.forward(features, windows[k : k + WINDOWS_AT_ONCE]) for k in parts]), 1
        order = np.lexsort((rank, doc))
        nth = np.arange(len(order)) - np.searchsorted(doc, doc[order])
        top = order[nth < most]
        trace: list = []
        logits = network.forward(features, windows[top], trace)
        own = batch[doc[top]]
        slope = ((_sigmoid(logits) - labels[own]) * weights[own] / len(own)).astype(np.float32)
        gradient = network.gradient(inputs, features, windows[top], trace, slope)
        for k, g in gradient.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            network.p[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-6)
    return network


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_OF_CLASS) -> ToxicityNetwork:
    """Fit on at most `sample` documents of each class, chosen by a hash of their identifier.

    `labels` has doc_id and toxic (0 or 1). Rows with nulls are ignored; an identifier that
    is labelled twice counts as toxic if one of its rows does. Without labels the network
    stays untrained.
    """
    clear = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        clear.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)
    ]
    picked = chosen[0].unionByName(chosen[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit_network([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.float32))


def _score(batches: Iterator[pa.RecordBatch], network: ToxicityNetwork, name: str) -> Iterator[pa.RecordBatch]:
    reader = WindowReader()
    for batch in batches:
        scores = [network.score(texts, reader) for texts in text_slices(batch.column("text"))]
        column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def with_toxicity(docs: DataFrame, network: ToxicityNetwork, name: str = "score") -> DataFrame:
    """Add each document's score from 0 to 1; `name` must be a free column name.

    Only the text is read. A text without words (null, empty) scores 0. Rows stay where
    they are.
    """
    schema = docs.withColumn(name, F.lit(0.0)).schema
    return docs.mapInArrow(partial(_score, network=network, name=name), schema)
