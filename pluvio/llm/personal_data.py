"""Personal data in texts: patterns, and a skip-chain conditional random field on top.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The field then labels
every token with a digit, an @ or a spelled-out @ in its document. Neighbouring tokens share
potentials, and so do distant ones that repeat or resemble each other; loopy message passing
makes their labels agree. Tokens that it is sure of become further spans.

To find what the patterns miss, the field learns from their matches written in other ways
(phone numbers without a +, other separators, masked dots and @) and from dates, versions,
prices and order numbers put in the same places.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Tokens that the field labels: anything between white space with a digit, an @ or [at].
MARK = r"[0-9@]|[\[(]at[\])]"
TOKEN = re.compile(rf"(?<!\S)(?:(?!{MARK})\S)*+(?:{MARK})\S*")
OPENING, CLOSING = "\"'<[{,;:", ".,;:!?\"'>]}"

FEATURE_BUCKETS = 1 << 12
LABELS = len(KINDS) + 1
FEATURES = 8
EDGE_KINDS = 3  # next to each other, same token again, same shape again
ROUNDS = 10
TRAINING_STEPS, RATE = 200, 0.05
SAMPLE_DOCUMENTS = 1000
SURE = 0.9
# Other spellings and look-alikes made of each known span, and the text kept around them.
SPELLINGS, AROUND = 6, 60
# Neighbouring tokens join into one span up to so many digits.
MOST_DIGITS = (64, 12, 19, 15)

Span = tuple[int, int, int]  # start, kind, end
FOUND = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns; per kind the leftmost that don't overlap. Failed checks drop a match."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(spans)


def format_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def other_spelling(kind: int, value: str, rng: random.Random) -> str:
    """A match of a pattern, written so that the pattern no longer finds it."""
    digits = "".join(c for c in value if "0" <= c <= "9")
    if kind == 0:
        return value.replace("@", rng.choice(("[at]", "(at)", "[@]", "(@)")))
    if kind == 1:
        return value.replace(".", rng.choice(("[.]", "(.)", "[dot]")))
    if kind == 2:
        return rng.choice("./_").join(digits[k : k + 4] for k in range(0, len(digits), 4))
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    forms = ("{}-{}-{}", "({}) {}-{}", "({}){}-{}", "{}.{}.{}", "{} {} {}", "{}/{}-{}", "001 {} {} {}", "1-{}-{}-{}")
    return rng.choice(forms).format(area, office, line)


def look_alike(rng: random.Random) -> str:
    """A number that is no personal data of the four kinds."""
    year, month, day = rng.randint(1900, 2099), rng.randint(1, 12), rng.randint(1, 31)
    a, b, c = (rng.randint(0, 10 ** rng.randint(1, 4)) for _ in range(3))
    forms = (
        f"{year}-{month:02}-{day:02}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{year + day}", f"{month}:{day:02}",
        f"{month:02}:{day:02}:{day:02}", f"v{month}.{day}.{a}", f"{month}.{day}.{a}", f"#{a}{b}{c}", f"${a},{100 + day}.{month:02}",
        f"{year}{month:02}{day:02}", f"{100 + day}-{10 + month}-{year}", f"978-{month}-{10 + day}-{year}{10 + day}-{month % 10}",
        f"{a} {b} {c}", f"{a}-{b}", f"{a}.{b}", f"{rng.randrange(10 ** rng.randint(1, 16))}", f"{a}%", f"@{chr(97 + month)}{chr(97 + day % 26)}{a}",
    )
    return rng.choice(forms)


def varied_copies(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The surroundings of each span with another spelling of it, then with a look-alike in its place."""
    rng = random.Random(crc32(text.encode()))
    for start, kind, end in spans:
        before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
        for _ in range(SPELLINGS):
            value = other_spelling(kind, text[start:end], rng)
            yield before + value + after, [(len(before), kind, len(before) + len(value))]
            yield before + look_alike(rng) + after, []


def _shape(token: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", token))[:40]


def _digits(token: str) -> str:
    return "".join(c for c in token if "0" <= c <= "9")


class TokenGraph:
    """Labelled tokens of several documents and the edges between them."""

    def __init__(self, texts: list[str], known: list[list[Span]]) -> None:
        self.document, self.start, self.end, self.label, self.size = [], [], [], [], []
        features, edges = [], []
        for d, (text, spans) in enumerate(zip(texts, known)):
            last: dict[str, int] = {}
            at, first = 0, len(self.start)
            runs: list[list[str]] = []  # tokens of numbers written in several parts, one list for each token
            for m in TOKEN.finditer(text):
                i = len(self.start)
                token = m[0].rstrip(CLOSING) or m[0]
                end = m.start() + len(token)
                token = token.lstrip(OPENING) or token
                start, shape = end - len(token), _shape(token)
                while at < len(spans) and spans[at][2] <= start:
                    at += 1
                inside = at < len(spans) and spans[at][0] < end
                follows = i > first and start - self.end[-1] == 1 and "a" not in shape and "a" not in _shape(runs[-1][-1])
                if i > first and start - self.end[-1] <= 1:
                    edges.append((0, i - 1, i))
                runs.append(runs[-1] if follows and len(runs[-1]) < 8 else [])
                runs[-1].append(token)
                self.document.append(d)
                self.start.append(start)
                self.end.append(end)
                self.label.append(spans[at][1] + 1 if inside else 0)
                self.size.append(len(_digits(token)))
                near = text[max(0, start - 2) : start]
                signs = "".join(sorted(set(re.sub(r"[^\W_]", "", token))))[:8]
                # The token's shape, also with one sign for each run of digits; its size, signs and what stands before it.
                coarse = re.sub("9+", "9", shape)
                features.append(["", f"s{shape}", f"c{coarse}", f"m{signs}", f"n{min(self.size[-1], 20)}", f"b{_shape(near)}{shape[:3]}"])
                # Each token is tied to the last one like it, which links all repeats in a row.
                for kind, key in ((1, "t" + token), (2, "s" + shape)):
                    if key in last and (kind == 1 or last[key] != last.get("t" + token)):
                        edges.append((kind, last[key], i))
                last["t" + token] = last["s" + shape] = i
            for own, run in zip(features[first:], runs):
                digits = _digits("".join(run))
                valid = 14 <= len(digits) <= 19 and _luhn(digits)
                own += [f"r{_shape(' '.join(run))}", f"d{min(len(digits), 20)}{valid}"]
        hashed = [[crc32(f.encode()) % FEATURE_BUCKETS for f in own] for own in features]
        self.features = np.array(hashed, np.int64).reshape(-1, FEATURES)
        self.edges = np.array(edges, np.int64).reshape(-1, 3)


class SkipChainField:
    """Weights of tokens' features and of the labels at both ends of each kind of edge."""

    def __init__(self) -> None:
        self.unary = np.zeros((FEATURE_BUCKETS, LABELS))
        self.pair = np.zeros((EDGE_KINDS, LABELS, LABELS))

    def fit(self, graph: TokenGraph) -> SkipChainField:
        """Maximise the pseudo-likelihood: each token given the labels around it (Adam)."""
        label, (kind, a, b) = np.array(graph.label, np.int64), graph.edges.T
        if not len(label):
            return self
        truth = np.eye(LABELS)[label]
        mean, square = [np.zeros_like(self.unary), np.zeros_like(self.pair)], [np.zeros_like(self.unary), np.zeros_like(self.pair)]
        for step in range(1, TRAINING_STEPS + 1):
            logits = self.unary[graph.features].sum(axis=1)
            np.add.at(logits, a, self.pair[kind, :, label[b]])
            np.add.at(logits, b, self.pair[kind, label[a]])
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = (p / p.sum(axis=1, keepdims=True) - truth) / len(label)
            unary, pair = 1e-5 * self.unary, 1e-5 * self.pair
            np.add.at(unary, graph.features.ravel(), np.repeat(slope, graph.features.shape[1], axis=0))
            np.add.at(pair.transpose(0, 2, 1), (kind, label[b]), slope[a])
            np.add.at(pair, (kind, label[a]), slope[b])
            for k, (weight, g) in enumerate(((self.unary, unary), (self.pair, pair))):
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                weight -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def beliefs(self, graph: TokenGraph) -> np.ndarray:
        """Label probabilities by loopy message passing; patterns' labels are given."""
        label = np.array(graph.label, np.int64)
        local = self.unary[graph.features].sum(axis=1)
        local[label > 0] += 50 * np.eye(LABELS)[label[label > 0]]
        kind, a, b = graph.edges.T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        pair = np.concatenate([self.pair[kind], self.pair[kind].transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        messages = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS if len(source) else 0):
            total = local.copy()
            np.add.at(total, target, messages)
            sent = total[source] - messages[back]
            new = np.logaddexp.reduce(sent[:, :, None] + pair, axis=1)
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(local, target, messages)
        p = np.exp(local - local.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def further_spans(graph: TokenGraph, beliefs: np.ndarray) -> list[tuple[int, Span]]:
    """(document, span) for tokens outside all patterns whose label is sure; parts of one number are joined."""
    best = beliefs.argmax(axis=1)
    sure = np.flatnonzero((best > 0) & (np.array(graph.label) == 0) & (beliefs.max(axis=1) >= SURE))
    found: list[tuple[int, Span]] = []
    last, digits = -2, 0
    for i in sure.tolist():
        kind = int(best[i]) - 1
        joins = i == last + 1 and found[-1][0] == graph.document[i] and found[-1][1][1] == kind and graph.start[i] - graph.end[last] == 1
        if joins and digits + graph.size[i] <= MOST_DIGITS[kind]:
            found[-1] = (graph.document[i], (found[-1][1][0], kind, graph.end[i]))
            digits += graph.size[i]
        else:
            found.append((graph.document[i], (graph.start[i], kind, graph.end[i])))
            digits = graph.size[i]
        last = i
    return found


def learn(texts: list[str]) -> SkipChainField:
    """Train on texts, with the patterns' spans as labels, and on varied copies of those spans."""
    rows = [(text, pattern_spans(text)) for text in texts]
    rows += [copy for text, spans in rows for copy in varied_copies(text, spans)]
    return SkipChainField().fit(TokenGraph([text for text, _ in rows], [spans for _, spans in rows]))


def fit_field(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Train on at most `sample` documents with digits or @, chosen by a hash of their identifier.

    The patterns' spans and varied copies of them are the labels.
    """
    with_tokens = docs.where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    chosen = with_tokens.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = [r["text"] for r in docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect() if r["text"]]
    texts.sort()
    return learn(texts)


def _find(batches: Iterator[pa.RecordBatch], field: SkipChainField) -> Iterator[pa.RecordBatch]:
    empty = sha256(b"").hexdigest()
    for batch in batches:
        column = pc.fill_null(batch.column("text"), "")
        rows = np.flatnonzero(pc.match_substring_regex(column, MARK).to_numpy(zero_copy_only=False))
        counts = np.zeros((batch.num_rows, len(KINDS)), np.int64)
        digests, written = [empty] * batch.num_rows, [""] * batch.num_rows
        for lo in range(0, len(rows), 256):
            part = rows[lo : lo + 256]
            texts = column.take(pa.array(part)).to_pylist()
            spans = [pattern_spans(t) for t in texts]
            graph = TokenGraph(texts, spans)
            whole = [list(s) for s in spans]
            for d, span in further_spans(graph, field.beliefs(graph)):
                whole[d].append(span)
            for row, own, more in zip(part.tolist(), spans, whole):
                for kind, n in Counter(kind for _, kind, _ in own).items():
                    counts[row, kind] = n
                digests[row] = sha256(format_spans(own).encode()).hexdigest()
                written[row] = format_spans(sorted(more))
        columns = [batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(digests, pa.string()), pa.array(written, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FOUND.split(", ")])


def personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """One row per document: numbers of pattern spans of each kind, the SHA-256 of their list, and all spans.

    Spans are written kind:start:end, in characters, end exclusive, ordered by start. A null
    or empty text has none. Rows stay where they are; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(partial(_find, field=field), FOUND)
