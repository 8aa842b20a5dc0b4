"""Byte-pair encoding of whole Arrow columns with a bounded cache of chunks.

A pre-token never crosses the border before a space that a visible character follows. Texts
are therefore cut there, and each distinct chunk is encoded once while the cache holds it.
Texts that hold an added token such as <|endoftext|> are encoded whole, since these tokens
change where the text around them may be cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pluvio.llm.shingles import text_slices

BORDER = re.compile(r" (?=\S)")
# A space before other white space, or at the end, is no border.
FALSE_BORDER = r" ([\s\v\x{1c}-\x{1f}\x{85}\pZ]|\z)"
CACHED_CHUNKS = 600_000
JOINED_CHUNKS = 50_000
SLICE_BYTES = 8_000_000


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: visible ones as themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ChunkEncoder:
    """Token ids of texts as the `tokenizers` library gives them, with none added around a text."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        # Chunks are joined to be encoded, which must not make up a special token.
        self.tokenizer.encode_special_tokens = True
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added))
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        vocabulary = self.tokenizer.get_vocab()
        self.marks = {mark: [vocabulary[mark]] for mark in ",." if mark in vocabulary}
        # Byte-level tokens are spelled with one character for each byte.
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.width[i] = len(token)
        self.slots: dict[str, int] = {}
        self.starts = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int32)
        self.hits = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the chunks that more than one slice has asked for since the last time."""
        kept = np.flatnonzero(self.hits > 1)
        if len(kept) > CACHED_CHUNKS // 2:
            kept = kept[:0]
        names = list(self.slots)
        self.slots = {names[k]: i for i, k in enumerate(kept.tolist())}
        starts, counts = self.starts[kept], self.counts[kept]
        reached = np.cumsum(counts, dtype=np.int32)
        self.ids = self.ids[np.repeat(starts - reached + counts, counts) + np.arange(reached[-1] if len(kept) else 0)]
        self.starts, self.counts, self.hits = reached - counts, counts, np.ones(len(kept), np.int32)

    def _word(self, word: str) -> list[int]:
        """Ids of a space and a run of letters, which is a single pre-token."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenize(self.letters[0x20] + spelled)]

    def _joined(self, chunks: list[str]) -> list[list[int]]:
        """Ids of any chunks: encoded in one string, cut at the chunks' last bytes."""
        found = []
        for lo in range(0, len(chunks), JOINED_CHUNKS):
            part = chunks[lo : lo + JOINED_CHUNKS]
            ids = self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids
            ends = np.cumsum([1 + len(c.encode()) for c in part])
            reached = np.cumsum(self.width[ids])
            last = np.searchsorted(reached, ends)
            if not np.array_equal(reached[last], ends):
                raise ValueError("a token crosses the border between two chunks")
            cuts = [0, *(last + 1).tolist()]
            found += [ids[a:b] for a, b in pairwise(cuts)]
        return found

    def _learn(self, chunks: list[str]) -> None:
        found, rest = [], []
        for k, chunk in enumerate(chunks):
            if chunk.isalpha():
                found.append(self._word(chunk))
            elif chunk[:-1].isalpha() and (mark := self.marks.get(chunk[-1])):
                found.append(self._word(chunk[:-1]) + mark)
            else:
                rest.append(k)
                found.append(())
        for k, ids in zip(rest, self._joined([chunks[k] for k in rest])):
            found[k] = ids
        counts = np.fromiter(map(len, found), np.int32, len(found))
        self.slots.update(zip(chunks, range(len(self.slots), len(self.slots) + len(chunks))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts, dtype=np.int32) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.hits = np.concatenate([self.hits, np.zeros(len(chunks), np.int32)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))])

    def _lookup(self, chunks: list[str]) -> np.ndarray:
        """Cache slots of distinct chunks."""
        if len(self.slots) > CACHED_CHUNKS:
            self._forget()
        if new := [c for c in chunks if c not in self.slots]:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, chunks), np.int32, len(chunks))
        self.hits[slots] += 1
        return slots

    def holds_added(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold an added token."""
        if not self.added:
            return np.zeros(len(texts), bool)
        return pc.fill_null(pc.match_substring_regex(texts, self.added), False).to_numpy(zero_copy_only=False)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        self.tokenizer.encode_special_tokens = False
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self.tokenizer.encode_special_tokens = True
        return [t.ids for t in found]

    def encode(self, texts: pa.Array, end: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of the column: all ids in a row, and the number of ids of each text.

        Null texts count as empty. `end` is appended to every text if given.
        """
        for part in text_slices(texts, SLICE_BYTES):
            part = pc.fill_null(part, "")
            whole = self.holds_added(part)
            if not whole.any():
                yield self._encode(part, end)
                continue
            ids, counts = self._encode(pc.if_else(pa.array(whole), pa.scalar("", part.type), part), end)
            found = self._whole(part.filter(pa.array(whole)).to_pylist())
            sizes = np.array([len(x) for x in found])
            places = (np.cumsum(counts) - counts)[whole]
            ids = np.insert(ids, np.repeat(places, sizes), np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))
            counts[whole] += sizes
            yield ids, counts

    def _encode(self, texts: pa.Array, end: int | None) -> tuple[np.ndarray, np.ndarray]:
        odd = pc.match_substring_regex(texts, FALSE_BORDER)
        pieces = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        if pc.any(odd).as_py():
            cut = pa.array([BORDER.split(t) for t in texts.filter(odd).to_pylist()], pieces.type)
            odd = odd.to_numpy(zero_copy_only=False)
            order = np.where(odd, len(pieces) + np.cumsum(odd) - 1, np.cumsum(~odd) - 1)
            pieces = pa.concat_arrays([pieces, cut]).take(pa.array(order))
        borders = pieces.offsets.to_numpy()
        borders = borders - borders[0]
        chunks = pieces.flatten()
        leads = np.zeros(len(chunks), bool)
        leads[borders[:-1]] = True
        # First chunks have no space before them, so they are encoded by themselves.
        first = chunks.filter(pa.array(leads))
        filled = pc.not_equal(first, "").to_numpy(zero_copy_only=False)
        found = self.tokenizer.encode_batch_fast(first.filter(pa.array(filled)).to_pylist(), add_special_tokens=False)
        heads = [np.array(h.ids, np.uint32) for h in found]
        others = chunks.filter(pa.array(~leads)).dictionary_encode()
        slots = self._lookup(others.dictionary.to_pylist())[others.indices.to_numpy()] if len(others) else np.zeros(0, np.int32)

        head_counts = np.zeros(len(first), np.int32)
        head_counts[filled] = [len(h) for h in heads]
        tail = np.array([] if end is None else [end], np.uint32)
        source = np.concatenate([self.ids, *heads, tail])
        starts = np.empty(len(chunks), np.int32)
        counts = np.empty(len(chunks), np.int32)
        starts[leads] = len(self.ids) + np.cumsum(head_counts) - head_counts
        counts[leads] = head_counts
        starts[~leads], counts[~leads] = self.starts[slots], self.counts[slots]
        if end is not None:
            starts = np.insert(starts, borders[1:], len(source) - 1)
            counts = np.insert(counts, borders[1:], 1)
            borders = borders + np.arange(len(borders))
        reached = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        where = np.repeat(starts - reached[:-1], counts)
        where += np.arange(reached[-1], dtype=np.int32)
        return source[where], np.diff(reached[borders]).astype(np.int64)
