"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves at places that no token crosses. A segment tree over the
leaves sums their characters and tokens. An edit finds its leaves by descending the tree;
only these, with the characters next to the edit, are encoded again, and the sums above
them are updated. A text that holds an added token, before or after its edits, is a single
leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.encoding import BORDER, ChunkEncoder
from pluvio.llm.shingles import text_slices

LEAF_CHARS = 256
# Whether a leaf may begin somewhere depends on its first two characters.
CONTEXT = 2

COUNTED = (
    "doc_id bigint, tokens_before bigint, tokens_after bigint, encoded_chars bigint, leaf_chars array<int>, leaf_tokens array<int>"
)


def cut_leaves(text: str) -> list[str]:
    """Pieces of at least LEAF_CHARS characters, each but the first beginning with a space and a visible character."""
    cuts = [0]
    while (m := BORDER.search(text, cuts[-1] + LEAF_CHARS)) is not None:
        cuts.append(m.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class SegmentTree:
    """Sums of characters and tokens over leaves; node k has the children 2k and 2k + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        empty = [0] * (self.size - len(chars))
        self.chars = [0] * self.size + chars + empty
        self.tokens = [0] * self.size + tokens + empty
        for k in range(self.size - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        k, begin = 1, 0
        while k < self.size:
            k *= 2
            if place - begin >= self.chars[k]:
                begin += self.chars[k]
                k += 1
        return k - self.size, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        k = leaf + self.size
        self.chars[k], self.tokens[k] = chars, tokens
        while k > 1:
            k //= 2
            self._add_up(k)


class EditedText:
    """A text in leaves with its tree; edits mark leaves that need encoding."""

    def __init__(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves, self.stale = list(leaves), set()
        self.tree = SegmentTree([len(x) for x in leaves], tokens)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace characters start to end (exclusive), cut to the text's length."""
        length = self.tree.chars[1]
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, begin = self.tree.leaf_at(max(0, min(start - CONTEXT, length - 1)))
        last, _ = self.tree.leaf_at(max(0, min(end + CONTEXT, length - 1)))
        region = "".join(self.leaves[first : last + 1])
        self.leaves[first] = region[: start - begin] + new + region[end - begin :]
        self.tree.put(first, len(self.leaves[first]), 0)
        self.stale.add(first)
        for leaf in range(first + 1, last + 1):
            self.leaves[leaf] = ""
            self.tree.put(leaf, 0, 0)
            self.stale.discard(leaf)

    def join(self) -> None:
        """Make the text a single leaf that needs encoding."""
        self.leaves, self.stale = ["".join(self.leaves)], {0}
        self.tree = SegmentTree([len(self.leaves[0])], [0])


def _leaf_tokens(encoder: ChunkEncoder, leaves: list[str]) -> list[int]:
    counts = [n for _, n in encoder.encode(pa.array(leaves, pa.string()))]
    return np.concatenate(counts).tolist() if counts else []


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = None
    names = [c.split()[0] for c in COUNTED.split(", ")]
    for batch in batches:
        encoder, at = encoder or ChunkEncoder(tokenizer), 0
        for part in text_slices(batch.column("text")):
            leaves = [[t] if whole else cut_leaves(t or "") for t, whole in zip(part.to_pylist(), encoder.holds_added(part))]
            counts, done, texts = _leaf_tokens(encoder, [x for own in leaves for x in own]), 0, []
            for own in leaves:
                texts.append(EditedText(own, counts[done : done + len(own)]))
                done += len(own)
            before = [t.tree.tokens[1] for t in texts]
            for text, edits in zip(texts, batch.column("edits")[at : at + len(part)].to_pylist()):
                for e in edits or []:
                    text.edit(e["start"] or 0, e["end"] or 0, e["new"] or "")
            edited = [t for t in texts if t.stale]
            for text, whole in zip(edited, encoder.holds_added(pa.array(["".join(t.leaves) for t in edited], pa.large_string()))):
                if whole:
                    text.join()
            stale = [(t, leaf) for t in texts for leaf in sorted(t.stale)]
            again = [t.leaves[leaf] for t, leaf in stale]
            for (text, leaf), tokens in zip(stale, _leaf_tokens(encoder, again)):
                text.tree.put(leaf, len(text.leaves[leaf]), tokens)
            encoded = [0] * len(texts)
            order = {id(t): k for k, t in enumerate(texts)}
            for text, leaf in stale:
                encoded[order[id(text)]] += len(text.leaves[leaf])
            trees = [(t.tree.chars[t.tree.size :], t.tree.tokens[t.tree.size :]) for t in texts]
            columns = [before, [t.tree.tokens[1] for t in texts], encoded]
            lists = [pa.array([tree[k] for tree in trees], pa.list_(pa.int32())) for k in (0, 1)]
            doc_ids = batch.column("doc_id")[at : at + len(part)]
            yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array(c, pa.int64()) for c in columns), *lists], names)
            at += len(part)


def edited_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts before and after each document's edits.

    `docs` has doc_id, text and edits, an array of (start, end, new) in characters that
    apply one after another. Also returns how many characters were encoded again, and the
    tree's leaves. Nulls count as empty texts, no edits, or 0; places outside the text are
    moved to its ends. Rows that repeat an identifier are counted each by itself.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "edits")
    return rows.mapInArrow(partial(_count, tokenizer=tokenizer), COUNTED)
