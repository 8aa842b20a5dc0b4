"""Sampled SentencePiece segmentations over the lattice of pieces.

All ways to spell a text with pieces form a lattice. Forward filtering sums the weight of
all spellings that reach each byte; backward sampling then walks from the end to the
beginning and picks each piece with its exact share. Random numbers come from the row's
key, so a row gets the same segmentation on every run and any layout of the data.

Pieces never hold a space except in front. Texts are therefore cut before each space, and
the lattice of each distinct chunk is built once for many texts, for all chunks at once. The
passes over it follow the longest chunk, so a text without spaces takes time and memory in
proportion to its length, about 100 bytes for each of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pluvio.llm.shingles import BASE, INVERSE, powers, mix, text_slices

SPACE_MARK = "▁"
# Weight of a single byte, for characters that no piece spells.
BYTE_WEIGHT = -15.0
FLAG_BITS = 22
# Larger slices share more chunks, but their arrays cost more in fresh memory than that saves.
SLICE_BYTES = 500_000

ENCODED = "doc_id bigint, pieces array<int>, restored boolean"


class PieceLattice:
    """Encodes and decodes with the pieces of a SentencePiece model.

    A piece's weight falls with its rank (Zipf's law), as models trained by merging have
    ranks in place of probabilities. `smoothing` under 1 evens the weights out.
    """

    def __init__(self, model: str, smoothing: float = 1.0) -> None:
        pieces = SentencePieceProcessor(model_file=model)
        n = pieces.get_piece_size()
        spelled: list[bytes] = [b""] * n
        self.weight = np.full(n, -np.inf)
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(n):
            name = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                value = int(name[3:5], 16)
                self.byte_ids[value], spelled[i], self.weight[i] = i, bytes([value]), BYTE_WEIGHT
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)) and SPACE_MARK not in name[1:]:
                spelled[i] = name.replace(SPACE_MARK, " ").encode()
                self.weight[i] = -smoothing * np.log(2 + max(0.0, -pieces.get_score(i)))
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)

        whole = np.array([i for i in range(n) if spelled[i] and not pieces.is_byte(i)])
        up = powers(BASE, int(self.sizes.max()) + 1)
        numbers = (np.frombuffer(spelled[i], np.uint8).astype(np.uint64) + np.uint64(1) for i in whole)
        hashes = np.array([(x * up[: len(x)]).sum(dtype=np.uint64) for x in numbers])
        hashes = mix(hashes + self.sizes[whole].astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], whole[order]
        self.flags = np.zeros(1 << FLAG_BITS, bool)
        self.flags[self.hashes >> np.uint64(64 - FLAG_BITS)] = True
        self.lengths = np.unique(self.sizes[whole])
        self._up = self._down = np.ones(1, np.uint64)

    def _edges(self, data: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the text by their last byte, then size: last bytes, sizes and ids."""
        n = len(data)
        if n + 1 > len(self._up):
            self._up, self._down = powers(BASE, n + 1), powers(INVERSE, n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=total[1:])
        width = int(self.lengths.max())
        found = np.zeros(n * width, np.uint16)
        ends = np.arange(1, n + 1)
        for size in self.lengths.tolist():
            ends = ends[depth[ends - 1] >= size]
            begins = ends - size
            hashes = mix((total[ends] - total[begins]) * self._down[begins] + np.uint64(size))
            maybe = np.flatnonzero(self.flags[hashes >> np.uint64(64 - FLAG_BITS)])
            hashes = hashes[maybe]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[at] == hashes
            found[(ends[maybe[same]] - 1) * width + size - 1] = self.ids[at[same]]
        lone = np.flatnonzero(found[::width] == 0)
        found[lone * width] = self.byte_ids[data[lone]]
        flat = np.flatnonzero(found != 0)
        end = flat // width
        return end, flat - end * width + 1, found[flat].astype(np.int32)

    def _filter(self, data: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each byte, where its edges begin; for each edge, its piece and summed share."""
        end, size, pieces = self._edges(data, depth)
        # Bytes at one depth depend only on bytes at lower depths, so each depth is one step.
        depths = depth[end]
        # Short numbers are sorted faster.
        order = np.argsort(depths.astype(np.uint16) if depths.max() < 1 << 16 else depths, kind="stable")
        ends, sizes, weights = end[order], size[order], self.weight[pieces[order]]
        depths = depth[ends]
        groups = np.flatnonzero(np.diff(ends, prepend=-1))
        steps = np.arange(1, int(depths[-1]) + 2)
        edge_at, group_at = np.searchsorted(depths, steps), np.searchsorted(depths[groups], steps)
        reach = np.zeros(len(data))  # log weight of all spellings up to and with each byte
        for k, level in enumerate(steps[:-1]):
            edges = slice(edge_at[k], edge_at[k + 1])
            own = groups[group_at[k] : group_at[k + 1]]
            weights[edges] += np.where(sizes[edges] < level, reach[ends[edges] - sizes[edges]], 0.0)
            reach[ends[own]] = np.logaddexp.reduceat(weights[edges], own - edge_at[k])
        share = np.empty(len(end))
        share[order] = np.exp(weights - reach[ends])
        first = np.searchsorted(end, np.arange(len(data) + 1))
        upto = np.cumsum(share)
        base = np.concatenate([[0.0], upto])[first[:-1]]
        return first, pieces, upto - base[end]

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts in a row, and where each text's ids begin.

        `keys` are 64-bit row keys. Null texts count as empty.
        """
        parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
        borders = parts.offsets.to_numpy()
        borders = borders - borders[0]
        chunks = parts.flatten()
        leads = np.zeros(len(chunks), bool)
        leads[borders[:-1]] = True
        spaced = pc.binary_join_element_wise("", chunks, " ")
        distinct = pc.if_else(pa.array(leads), chunks, spaced).dictionary_encode()
        which = distinct.indices.to_numpy()
        raw = distinct.dictionary.cast(pa.large_binary())
        ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        depth = (np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))) + 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        first, pieces, share = self._filter(data, depth)

        row = np.repeat(np.arange(len(texts)), np.diff(borders))
        seeds = mix(keys[row] + (np.arange(len(chunks)) - borders[row]).astype(np.uint64))
        begin, at = ends[which], ends[which + 1]
        alive = np.flatnonzero(at > begin)
        counts, steps, picked = np.zeros(len(chunks), np.int64), 0, []
        while len(alive):
            steps += 1
            draw = (mix(seeds[alive] + np.uint64(steps)) >> np.uint64(11)) * 2.0**-53
            byte = at[alive] - 1
            edge, last = first[byte], first[byte + 1] - 1
            late = np.flatnonzero((share[edge] <= draw) & (edge < last))
            while len(late):
                edge[late] += 1
                late = late[(share[edge[late]] <= draw[late]) & (edge[late] < last[late])]
            piece = pieces[edge]
            picked.append((alive, piece))
            counts[alive] = steps
            at[alive] -= self.sizes[piece]
            alive = alive[at[alive] > begin[alive]]
        reached = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(reached[-1], np.int32)
        for step, (chunk, piece) in enumerate(picked):
            out[reached[chunk + 1] - 1 - step] = piece
        return out, reached[borders]

    def decode(self, pieces: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the pieces, and where the bytes of each text begin."""
        sizes = self.sizes[pieces]
        reached = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(self.starts[pieces] - reached[:-1], sizes) + np.arange(reached[-1])
        return self.letters[where], reached[borders]


def _encode(batches: Iterator[pa.RecordBatch], model: str, smoothing: float, seed: int) -> Iterator[pa.RecordBatch]:
    lattice = None
    for batch in batches:
        lattice = lattice or PieceLattice(model, smoothing)
        keys, at = batch.column("key").to_numpy().view(np.uint64), 0
        for texts in text_slices(batch.column("text"), SLICE_BYTES):
            n = len(texts)
            pieces, borders = lattice.encode(texts, mix(keys[at : at + n] + np.uint64(seed)))
            letters, ends = lattice.decode(pieces, borders)
            back = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
            same = pc.equal(back, pc.fill_null(texts, "").cast(pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[at : at + n], pa.ListArray.from_arrays(borders.astype(np.int32), pieces), same],
                ["doc_id", "pieces", "restored"],
            )
            at += n


def sampled_pieces(
    docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", smoothing: float = 1.0, seed: int = 0
) -> DataFrame:
    """One row per document: doc_id, pieces (sampled ids) and restored.

    `restored` says whether decoding the ids gives the very text back, which holds for
    every text. A null or empty text has no pieces. Rows are seeded by their identifier;
    rows that repeat one are split alike if their texts are equal. No row moves between
    tasks. Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("key"))
    return rows.mapInArrow(partial(_encode, model=model, smoothing=smoothing, seed=seed), ENCODED)


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    lattice = None
    for batch in batches:
        lattice = lattice or PieceLattice(model)
        lists = pc.fill_null(batch.column("pieces"), [])
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
        letters, ends = lattice.decode(lists.flatten().to_numpy(), borders)
        text = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text.cast(pa.binary()).cast(pa.string())], ["doc_id", "text"])


def decoded_texts(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces). Null or empty pieces give an empty text."""
    return encoded.select("doc_id", "pieces").mapInArrow(partial(_decode, model=model), "doc_id bigint, text string")
