"""The corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import io
import os
import random
import zlib
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pluvio.llm import personal_data as pii
from pluvio.llm import near_duplicates, toxicity, warc
from pluvio.llm.content_sort import copy_groups, without_copies
from pluvio.llm.decontaminate import GAPS, align, benchmark_matches, without_benchmark
from pluvio.llm.edited_counts import cut_leaves, edited_token_counts
from pluvio.llm.near_duplicates import near_duplicate_groups
from pluvio.llm.piece_lattice import PieceLattice, decoded_texts, sampled_pieces
from pluvio.llm.ring import ring_shards
from pluvio.llm.shingles import WordHasher
from pluvio.llm.token_store import PerfectHash, encode_and_read


@pytest.fixture(scope="module")
def bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _words(rng, n):
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, other string")


def test_ring_sizes_differ_by_one_and_slots_have_no_gap(spark):
    rows = spark.range(1003).select(F.when(F.col("id") != 5, F.col("id") % 900).alias("doc_id"), (F.col("id") % 7).alias("size"))
    got = ring_shards(rows, "doc_id", ["size"], shards=8).toPandas()
    assert sorted(got.groupby("shard").size()) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert (got["shard"] != got["ring_shard"]).mean() < 0.2
    assert ring_shards(rows.limit(0), "doc_id", ["size"]).count() == 0


def test_copies_match_grouping(spark):
    rows = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "long " * 30_000), (7, "long " * 30_000), (None, "")]
    rows += [(100 + i, "hot") for i in range(500)]
    got = copy_groups(_docs(spark, rows), keep="largest").toPandas()
    kept = {(r.keep_id, r.group_size) for r in got[got.kept].itertuples()}
    assert kept == {(2, 2), (4, 3), (5, 1), (6, 1), (7, 2), (599, 500)}
    assert len(got) == len(rows)
    assert got.set_index("doc_id").text_sha256[1] == sha256(b"same text").hexdigest()
    left = without_copies(_docs(spark, rows))
    assert left.columns == ["doc_id", "text", "other"]
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3, 5, 6, 7, 100]
    assert copy_groups(_docs(spark, []).limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows, base = [], _words(rng, 60)
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(60)] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    rows += [(200 + i, " ".join(_words(rng, rng.randrange(1, 40)))) for i in range(100)]
    rows += [(900, None), (901, " \n"), (902, "One"), (903, "one"), (0, rows[0][1]), (None, "one")]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = frozenset(zip(words, words[1:])) or frozenset([tuple(words)] if words else [])
    group = {i: i for i in sets if i is not None}
    for _ in range(10):
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicate_groups(_docs(spark, rows), words=2).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == group.get(r["doc_id"])
        assert r["kept"] == (r["doc_id"] is None or r["doc_id"] == group[r["doc_id"]])


def test_leaks_are_found_whole_and_edited(spark):
    rng = random.Random(5)
    item = _words(rng, 40)
    edited = [w if k % 7 else "changed" for k, w in enumerate(item)]
    fill = lambda: " ".join(f"f{rng.random()}" for _ in range(50))  # noise that shares nothing
    rows = [(1, f"{fill()} {' '.join(item).upper()}, {fill()}"), (2, f"{fill()} {' '.join(edited)}"), (3, fill()), (4, None), (5, "")]
    docs = _docs(spark, rows)
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_matches(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7]["score"] == 1 and 0.5 < found[2, 7]["score"] < 1
    assert found[1, 7]["end_word"] - found[1, 7]["first_word"] == 40
    assert sorted(r["doc_id"] for r in without_benchmark(docs, items).collect()) == [3, 4, 5]
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_every_edited_copy_that_scores_enough_is_found(spark):
    rng = random.Random(8)
    items = {i: _words(rng, n) for i, n in enumerate([3, 12, 25, 40, 40, 60])}
    texts = [" ".join(_words(rng, 300)) for _ in range(20)]
    for item in items.values():
        texts.append(" ".join(item))
        for every in (6, 3):
            texts.append(" ".join([*_words(rng, 30), *(w if k % every else f"new{k}" for k, w in enumerate(item)), *_words(rng, 30)]))
        texts.append(" ".join(f"{w} more" for w in item))
        for share in (0.2, 0.25, 0.35, 0.45):
            texts.append(" ".join([*_words(rng, 9), *(w if rng.random() > share else rng.choice(["", "x", "y z"]) for w in item)]))
    docs = _docs(spark, list(enumerate(texts)))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id bigint, text string")
    hashes = lambda text: WordHasher(GAPS)(pa.array([text]))[0]
    expected = {(d, i): align(hashes(" ".join(w)), hashes(t))[0] for d, t in enumerate(texts) for i, w in items.items()}
    expected = {pair: score for pair, score in expected.items() if score >= 0.4}
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_matches(docs, table).collect()} == expected
    assert {r["doc_id"] for r in without_benchmark(docs, table).collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_archives_round_trip_and_refuse_damage(spark):
    big = "é" * 600
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", "x"), (4, "http://d", "x"), (5, "http://e", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_and_read(pages).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in got.items()} == {
        1: ("revisit", 2, 1200), 2: ("response", None, 1200), 3: ("response", None, 1), 4: ("response", None, 1), 5: ("response", None, 0)
    }
    record = warc.format_record({"WARC-Type": "metadata", "WARC-Record-ID": "<urn:a>"}, b"block")
    assert [r.block for r in warc.read_records(io.BytesIO(record + record))] == [b"block", b"block"]
    assert list(warc.read_records(io.BytesIO(b""))) == []
    with pytest.raises(ValueError, match="ends inside a record"):
        list(warc.read_records(io.BytesIO(record[:-12])))
    damaged = zlib.compress(zlib.decompress(record, 31).replace(b"block\r", b"clock\r"), wbits=31)
    with pytest.raises(ValueError, match="block digest differs"):
        list(warc.read_records(io.BytesIO(damaged)))


ODD_TEXTS = [None, "", " ", "a  b", "tab\t x", "end ", "don't", "\n \n x", "<|endoftext|>", "x  <|endoftext|> y", "日本 語", "▁ ▁x", "\x00", "x" * 3000, "The cat, the dog."]


def test_token_store_matches_the_tokenizer(spark, bpe):
    rows = [(3 * k, t) for k, t in enumerate(ODD_TEXTS)] + [(3, "again"), (None, "no id")]
    got = sorted(encode_and_read(_docs(spark, rows), bpe).collect(), key=lambda r: r["start"])
    encoder = Tokenizer.from_file(bpe)
    expected = [(i, np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 0], "<u4")) for i, t in rows]
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["ids_crc32"]) for r in got) == sorted((i or -1, len(x), zlib.crc32(x.tobytes())) for i, x in expected)
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(5000))


def test_segmentations_decode_to_their_text_and_repeat(spark, pieces):
    docs = _docs(spark, list(enumerate(ODD_TEXTS)))
    encoded = sampled_pieces(docs, pieces)
    rows = encoded.collect()
    assert all(r["restored"] for r in rows)
    assert {r["doc_id"]: r["text"] for r in decoded_texts(encoded, pieces).collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert sorted(rows) == sorted(sampled_pieces(docs.repartition(3), pieces).collect())


def test_segmentations_follow_their_weights(pieces):
    lattice = PieceLattice(pieces)
    known = {lattice.letters[a : a + n].tobytes(): i for i, (a, n) in enumerate(zip(lattice.starts, lattice.sizes)) if lattice.weight[i] > -14.9}

    def spellings(rest):
        if not rest:
            yield (), 0.0
        for k in range(1, len(rest) + 1):
            if (i := known.get(rest[:k])) is not None:
                for ids, weight in spellings(rest[k:]):
                    yield (i, *ids), weight + lattice.weight[i]

    weights = dict(spellings(b"then"))
    total = np.logaddexp.reduce(list(weights.values()))
    ids, borders = lattice.encode(pa.array(["then"] * 40_000), np.arange(40_000, dtype=np.uint64))
    seen = [tuple(ids[a:b].tolist()) for a, b in zip(borders, borders[1:])]
    for spelling, weight in weights.items():
        assert abs(seen.count(spelling) / len(seen) - np.exp(weight - total)) < 0.01


def test_edited_counts_equal_a_full_encoding(spark, bpe):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["one", "two,", "don't", "  ", "\n", "é"]) for _ in range(400)), "short", None]
    texts += ["word " * 99 + " <|endoftext|>" + " word" * 99, "word " * 99 + " <|endof|>" + "  word" * 99]
    edits = [[(rng.randrange(1200), rng.randrange(1200), rng.choice(["", " new", "x"])) for _ in range(6)], [(2, 99, "p e")], None, [(3, 4, "k")], [(503, 503, "text")]]
    rows = [(i, t, e) for i, (t, e) in enumerate(zip(texts, edits))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, edits array<struct<start:int,end:int,new:string>>")
    encoder = Tokenizer.from_file(bpe)
    for r in edited_token_counts(docs, bpe).collect():
        text = texts[r["doc_id"]] or ""
        assert r["tokens_before"] == len(encoder.encode(text).ids)
        for start, end, new in edits[r["doc_id"]] or []:
            start = min(start, len(text))
            text = text[:start] + new + text[max(start, end) :]
        assert r["tokens_after"] == len(encoder.encode(text).ids)
    assert "".join(cut_leaves(texts[0])) == texts[0]


def test_network_learns_words_and_ignores_the_rest():
    rng = random.Random(2)
    labels = np.array([k % 3 == 0 for k in range(1100)], np.float32)

    def filler():  # a few common words among many rare ones
        return [rng.choice(["the", "of", "and", f"w{rng.random()}"]) for _ in range(60)]

    texts = [" ".join([*filler(), *(["nasty"] if y else []), *filler()]) for y in labels]
    network, reader = toxicity.fit_network(texts[:900], labels[:900]), toxicity.WindowReader()
    scores = network.score(pa.array([*texts[900:], None, "..."]), reader)
    assert ((scores[:200] >= 0.3) == labels[900:]).mean() > 0.95
    assert scores[200:].tolist() == [0, 0]


def test_patterns_and_field(spark):
    text = "Mail a.b@c.de or x@y, call +1 (017) 555-7713; 1.2.3.4 not 1.2.3.400, card 4111 1111 1111 1111."
    kinds = [(pii.KINDS[k], text[a:b]) for a, k, b in pii.pattern_spans(text)]
    assert kinds == [("email", "a.b@c.de"), ("phone", "+1 (017) 555-7713"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")]
    docs = _docs(spark, [(1, text), (2, None), (3, "9" * 50_000), (4, "a" * 50_000 + "@")])
    rows = {r["doc_id"]: r for r in pii.personal_data(docs, pii.fit_field(docs)).collect()}
    spans = pii.format_spans(pii.pattern_spans(text))
    assert rows[1]["base_sha256"] == sha256(spans.encode()).hexdigest() and set(spans.split(",")) <= set(rows[1]["spans"].split(","))
    assert rows[2]["spans"] == "" and rows[2]["n_email"] == 0


def test_field_finds_other_spellings_and_leaves_look_alikes():
    def texts(seed, n):
        # Made-up personal data among invented words.
        rng = random.Random(seed)
        part = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
        values = (
            lambda: f"user{part(2)}@mail{part(1)}.example.com",
            lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            lambda: rng.choice(("4111 1111 1111 1111", "5500-0000-0000-0004")),
            lambda: f"+1 {part(3)} 555 {part(4)}",
        )
        return [" ".join([*_words(rng, 9), values[i % 4](), "then", pii.look_alike(rng), "and", *_words(rng, 9)]) for i in range(n)]

    field = pii.learn(texts(1, 160))
    rows = [copy for text in texts(2, 80) for copy in pii.varied_copies(text, pii.pattern_spans(text))]
    graph = pii.TokenGraph([t for t, _ in rows], [pii.pattern_spans(t) for t, _ in rows])
    found = set(pii.further_spans(graph, field.beliefs(graph)))
    # A look-alike may match a pattern by chance; such spans are not the field's to find.
    known = {(d, s) for d, (t, spans) in enumerate(rows) for s in spans if s not in pii.pattern_spans(t)}
    assert len(found & known) >= 0.9 * len(known) and len(found & known) >= 0.9 * len(found)
    plain = pii.TokenGraph(["on 2024-05-17 at 12:30, v1.2.3"], [[]])
    assert pii.further_spans(plain, field.beliefs(plain)) == []


def test_repeated_tokens_share_their_label():
    graph = pii.TokenGraph(["id 77-1 then 77-1 again"], [[(3, 3, 7)]])
    field = pii.SkipChainField()
    field.pair[1] = 8 * np.eye(pii.LABELS)
    assert field.beliefs(graph).argmax(axis=1).tolist() == [4, 4]


def test_word_borders():
    words, firsts = WordHasher()(pa.array(["A b\x0bC", None, " a b "]))
    assert firsts.tolist() == [0, 3, 3, 4] and len(set(words.tolist())) == 4


def test_long_texts_without_spaces_have_no_forced_borders(pieces):
    lattice = PieceLattice(pieces)
    rng = random.Random(6)
    text = "".join(rng.choice("日本語の文は空白を持たないので長い") for _ in range(1800))
    keys = np.arange(40, dtype=np.uint64) * np.uint64(7919)
    ids, borders = lattice.encode(pa.array([text] * 40), keys)
    letters, ends = lattice.decode(ids, borders)
    assert bytes(letters[: ends[1]]).decode() == text
    cuts = np.zeros(len(text.encode()) + 1, int)
    for first, last in zip(borders, borders[1:]):
        cuts[np.cumsum(lattice.sizes[ids[first:last]])] += 1
    inside = np.setdiff1d(np.arange(len(cuts)), np.cumsum([0] + [len(c.encode()) for c in text]))
    assert cuts[inside].max() < 10


def test_shared_boilerplate_sends_few_texts(spark):
    rng = random.Random(12)
    shared = _words(rng, 60)
    texts = [" ".join([*shared, *(f"own{i}x{k}" for k in range(60))]) for i in range(400)]
    docs = _docs(spark, list(enumerate(texts)))
    prints = docs.mapInArrow(partial(near_duplicates._prints, words=2), near_duplicates.PRINT_SCHEMA).withColumnRenamed("doc_id", "id")
    hub = spark.range(400).selectExpr("0L as hub", "id")
    alone = spark.createDataFrame([], "id bigint, component bigint")
    assert near_duplicates.probable_meetings(hub, alone, prints.select("id", "bits"), 80).count() < 40
    near = docs.unionByName(_docs(spark, [(1000 + i, texts[i] + " more") for i in range(400)]))
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(near, words=2).collect()}
    assert groups == {i: i % 1000 for i in groups}


def test_members_of_a_hub_meet_across_components(spark):
    rng = random.Random(13)
    texts = {i: _words(rng, 80) for i in range(50)}
    docs = _docs(spark, [(i, " ".join(w)) for i, w in texts.items()] + [(100 + i, " ".join([*w, "end"])) for i, w in texts.items()])
    prints = docs.mapInArrow(partial(near_duplicates._prints, words=2), near_duplicates.PRINT_SCHEMA).withColumnRenamed("doc_id", "id")
    hub, alone = docs.selectExpr("0L as hub", "doc_id as id"), spark.createDataFrame([], "id bigint, component bigint")
    meetings = near_duplicates.probable_meetings(hub, alone, prints.select("id", "bits"), 80)
    links = near_duplicates._remaining_links(meetings, docs.withColumnRenamed("doc_id", "id"), 2, 80).collect()
    assert {frozenset(r) for r in links} == {frozenset((i, 100 + i)) for i in texts}
