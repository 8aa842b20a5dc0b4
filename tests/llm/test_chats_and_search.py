"""Conversation repair, chat formatting and lexical search against plain computations.

All texts and records are made up for the tests.
"""

import json
import math
import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pluvio.llm.chat_format import Layouts, canonical_turns, chat_digests, formatted_chats, read_turns, turns_of, write_turn
from pluvio.llm.chat_repair import BlockTables, repair_edits, repair_report
from pluvio.llm.lexical_search import ranked_documents

TURNS = "conv_id bigint, turn bigint, role string, text string, edits string, faults string"
RECORDS = "conv_id bigint, turn bigint, record string, role string, layout string"


def cheapest(rows):
    """The cheapest edits by trying all of them: (cost, letters)."""

    @cache
    def finish(at, last, inserts):
        found = [(0, "")] if at == len(rows) and last in ("", "a") else []
        steps = []
        if at < len(rows):
            gone, role, cut = rows[at]
            steps.append(("D", 2, at + 1, last))
            if not gone:
                if (role == "s" and last == "") or (role == "u" and last != "u") or (role == "a" and last == "u"):
                    steps.append(("K", 5 * cut, at + 1, role))
                steps.append(("R", 1 + 5 * cut, at + 1, "a" if last == "u" else "u"))
        if inserts < 3:
            steps.append(("I", 5, at, "a" if last == "u" else "u"))
        for letter, cost, to, role in steps:
            rest = finish(to, role, inserts + 1 if letter == "I" else 0)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found) if found else None

    return finish(0, "", 0)


@given(st.lists(st.tuples(st.booleans(), st.sampled_from("suat"), st.booleans()), max_size=13))
def test_block_tables_find_the_cheapest_edits_first_in_order(rows):
    symbols = bytes(0 if gone else 1 + 2 * "suat".index(role) + cut for gone, role, cut in rows)
    assert TABLES.edits(symbols) == cheapest(tuple(rows))[1]


TABLES = BlockTables()


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, None, "user", "One."), (2, 3, "user", "One."), (2, 5, "assistant", "cut off"), (2, 9, None, "What?"), (2, 10, "assistant", "It."),
        (3, 4, "assistant", " \n"), (3, 4, None, None),
        (None, 0, "user", "Alone!"),
    ]
    rows += [(4, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3001)]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS)
    edits = repair_edits(turns)
    found = {r["conv_id"]: r for r in repair_report(edits).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1]["audit"], found[1]["cost"], found[1]["gaps"]) == ("KKK", 0, 0)
    assert found[1]["repaired_sha256"] == sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello.").hexdigest()
    two = found[2]
    assert (two["duplicate"], two["truncated"], two["blank"], two["gaps"]) == (1, 1, 0, 4)
    seen = ((False, "u", False), (True, "u", False), (False, "a", True), (False, "t", False), (False, "a", False))
    assert (two["cost"], two["audit"]) == cheapest(seen)
    assert (found[3]["blank"], found[3]["audit"]) == (2, "DD")
    assert found[4]["audit"] == "K" * 3000 + "D"
    assert found[None]["audit"] == "D"
    order = [(r["edit"], r["role"]) for r in edits.where("conv_id = 1").collect()]
    assert order == [("K", "system"), ("K", "user"), ("K", "assistant")]
    assert repair_report(repair_edits(turns.limit(0))).count() == 0


def test_layouts_are_told_apart_by_their_fields():
    layouts = Layouts()

    def turns(record):
        return [turn[:2] for turn in turns_of(json.dumps(record), layouts)]

    pair = [("user", "Q"), ("assistant", "A")]
    assert turns({"messages": [{"role": "user", "content": "Q"}, {"content": "A", "role": "assistant"}], "id": 3, "prompt": "Q"}) == pair
    assert turns({"conversations": [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]}) == pair
    assert turns({"instruction": "Q", "input": "", "output": "A"}) == pair
    assert turns({"instruction": "Q", "input": "more", "output": None}) == [("user", "Q\n\nmore"), ("assistant", "")]
    assert turns({"prompt": "Q", "completion": "A", "source": {"role": "x"}}) == pair
    assert turns({"role": "tool", "content": None}) == [("tool", "")]
    assert turns({"messages": []}) == []
    for odd in ({"other": 1}, {"messages": "text"}, {"messages": [1, {"role": "user", "content": "Q"}]}, [1], 5, None):
        assert list(turns_of(json.dumps(odd), layouts)) == [(None, json.dumps(odd), None)]
    assert list(turns_of("{broken", layouts)) == [(None, "{broken", None)]


PIECES = st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "<<ROLE ", "\\", "<", "[", " ", "\n", "x", "é"])
TEXTS = st.lists(PIECES, max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a >b"]), TEXTS), max_size=5))
def test_formatted_turns_are_read_back(turns):
    written = [write_turn(role, text) for role, text in turns]
    assert list(read_turns("".join(text for text, _, _ in written))) == turns


def test_chats_of_mixed_layouts_are_read_back(spark):
    rows = [
        (1, 1, json.dumps({"prompt": "</s>[INST] ok", "completion": "yes [/INST]"})), (1, None, json.dumps({"role": "system", "content": "first"})),
        (2, 0, json.dumps({"messages": [{"role": "user", "content": "é" * 100_000}]})), (3, 0, None), (None, 0, "{}"),
    ]
    records = spark.createDataFrame([(*row, "x", "y") for row in rows], RECORDS)
    found = {r["conv_id"]: r for r in chat_digests(formatted_chats(canonical_turns(records))).collect()}
    assert found[1]["turns_sha256"] == sha256(b"system\nfirst\nuser\n</s>[INST] ok\nassistant\nyes [/INST]\n").hexdigest()
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (11, sha256(b"yes [/INST]").hexdigest())
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["formatted_chars"]) == (1, 0, 100_000 + len("[INST]  [/INST]"))
    assert set(found) == {1, 2, 3, None}
    assert chat_digests(formatted_chats(canonical_turns(records.limit(0)))).count() == 0


@pytest.mark.parametrize("bucket", [7, 10_000])
def test_search_matches_scoring_every_document(spark, bucket):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["É", "naïve"]
    docs = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(62)], k=rng.randrange(1, 80)))) for i in range(300)]
    docs += [(400, docs[0][1]), (401, docs[0][1].upper()), (402, None), (403, "?!"), (404, "w1 " * 50_000)]
    items = [(i, " ".join(rng.sample(words, 12))) for i in range(8)] + [(8, "unknown"), (9, None), (10, "w1-w1, W1")]
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    counts = {i: Counter(split.findall((text or "").translate(lower))) for i, text in docs}
    n_docs, n_words = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    held = Counter(word for c in counts.values() for word in c)
    expected = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in set(split.findall((text or "").translate(lower)))
            )
            scores += [(-score, i)] if score else []
        expected |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10])}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", bucket)
    try:
        documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, n int")
        queries = spark.createDataFrame(items, "item_id bigint, text string")
        assert {tuple(r) for r in ranked_documents(documents, queries).collect()} == expected
        assert ranked_documents(documents.limit(0), queries).count() == 0
        assert ranked_documents(documents, queries.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
