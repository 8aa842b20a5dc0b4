"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Rows are kept, given another role or deleted, and empty turns inserted. The
cost of finishing a conversation from each of four states forms a vector. Less its minimum,
it takes few values, so tables hold what every block of BLOCK rows does to every vector. A
conversation is worked off from its end by one lookup a block; then each block is expanded
backwards from the vector at its border, and the edits are read off in order. Of equally
cheap repairs this finds the one whose letters come first in ASCII order.

Only one byte a row is held for a conversation. Texts stream past the finished edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.streams import ddl, packed, rows_of

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
EDIT_COST = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}
BLOCK = 4

# What has been written so far. After START, SYSTEM and ASSISTANT a user turn comes next.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
# Symbol 0 is a row that must go; others are 1 + 2 * role + truncated.
ROLES = "sua"
SYMBOLS = 1 + 2 * (len(ROLES) + 1)

EDITS = {
    "conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "turn": pa.int64(),
    "old_role": pa.string(), "fault": pa.string(), "role": pa.string(), "text": pa.string(),
}
PLAN = {"conv_id": pa.int64(), "edits": pa.string(), "faults": pa.string()}
COUNTS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()}


@cache
def _moves(state: int, symbol: int) -> dict[str, tuple[int, int]]:
    """The edits that use up a row: cost and next state by letter."""
    moves = {"D": (DELETE, state)}
    if symbol:
        role, late = divmod(symbol - 1, 2)
        after = (SYSTEM if state == START else None, USER if state != USER else None, ASSISTANT if state == USER else None, None)[role]
        if after is not None:
            moves["K"] = (late * TRUNCATED, after)
        moves["R"] = (late * TRUNCATED + REROLE, FOLLOWS[state])
    return moves


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):  # a third insertion in a row never pays
        costs = [min(c, INSERT + costs[FOLLOWS[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(1 << 10)
def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost from each state in front of a row, given the costs behind it."""
    return _with_inserts([min(cost + after[to] for cost, to in _moves(state, symbol).values()) for state in range(4)])


END = _with_inserts([0, 2 * INSERT, INSERT, 0])


class BlockTables:
    """For every vector and every block of rows: the vector in front of it and the cost added."""

    def __init__(self) -> None:
        self.vectors = [tuple(c - min(END) for c in END)]
        number, single = {self.vectors[0]: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((number[costs], least))
            single.append(row)
        self.single = self.table = single
        for _ in range(BLOCK - 1):  # put one more row in front of every block
            self.table = [
                [(single[v][s][0], added + single[v][s][1]) for s in range(SYMBOLS) for v, added in row] for row in self.table
            ]
        self.expand = lru_cache(1 << 16)(self._expand)

    def _expand(self, state: int, block: bytes, border: int) -> tuple[str, int]:
        """The edits of a block entered in `state`, and the state behind it."""
        costs = [self.vectors[border]]
        for symbol in reversed(block):
            costs.append(_before(symbol, costs[-1]))
        edits = []
        for symbol in block:
            here = costs.pop()[state]
            behind = costs[-1]
            while True:
                moves = {e: (cost + behind[to], to) for e, (cost, to) in _moves(state, symbol).items()}
                # Inserting stays in front of the row, so it is compared with the costs there.
                inserted = FOLLOWS[state]
                moves["I"] = (INSERT + _before(symbol, behind)[inserted], inserted)
                edit = min(e for e, (cost, _) in moves.items() if cost == here)
                edits.append(edit)
                state = moves[edit][1]
                if edit != "I":
                    break
                here -= INSERT
        return "".join(edits), state

    def edits(self, rows: bytes) -> str:
        """The cheapest edits of a whole conversation, the first in ASCII order among equals."""
        first = len(rows) % BLOCK
        border, borders = 0, []
        for at in range(len(rows) - BLOCK, first - 1, -BLOCK):
            borders.append(border)
            code = 0
            for symbol in rows[at : at + BLOCK]:
                code = code * SYMBOLS + symbol
            border = self.table[border][code][0]
        out, state = [], START
        if first:
            part, state = self.expand(state, rows[:first], border)
            out.append(part)
        for at in range(first, len(rows), BLOCK):
            part, state = self.expand(state, rows[at : at + BLOCK], borders.pop())
            out.append(part)
        while state in (SYSTEM, USER):
            out.append("I")
            state = FOLLOWS[state]
        return "".join(out)


def _plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation: its edits and its rows' faults, a letter each."""
    tables = BlockTables()
    for conv_id, group in groupby(rows, itemgetter(0)):
        symbols, faults = bytearray(), []
        for _, fault, initial in group:
            faults.append(fault)
            role = ROLES.find(initial) if initial else -1
            symbols.append(0 if fault in "bd" else 1 + 2 * (role if role >= 0 else len(ROLES)) + (fault == "t"))
        yield conv_id, tables.edits(bytes(symbols)), "".join(faults)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Walks through each conversation's rows, which follow the row that holds its edits."""
    kinds = {"b": "blank", "d": "duplicate", "t": "truncated"}
    for conv_id, group in groupby(rows, itemgetter(0)):
        _, edits, faults, *_ = next(group)
        marks, last = iter(faults), ""
        for place, edit in enumerate(edits):
            new = "assistant" if last == "u" else "user"
            if edit == "I":
                out = (None, None, None, new, "")
            else:
                *_, turn, old_role, text = next(group)
                out = (turn, old_role, kinds.get(next(marks)), new if edit == "R" else old_role, text)
            if edit != "D":
                last = out[3][0]
            yield conv_id, place, edit, *out


def repair_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair conversations, one row each, from rows of conv_id, turn, role, text.

    `edit` is K (kept), R (given another role), D (deleted) or I (an empty turn inserted).
    `role` and `text` are the repaired ones, `old_role` and `turn` the given ones. `fault` is
    the first that holds: blank (no visible character), duplicate (role and text seen earlier
    in the conversation) or truncated (doesn't end with . ! or ?). Blank and duplicate rows
    are always deleted.

    Rows are taken by turn, null first, then by role and text. A null role or text counts as
    one space; a role is known by its first letter. Rows without conv_id form one
    conversation. Other columns are not read. Partitions hold whole conversations, in order.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text")))
    order = ["conv_id", "turn", "role", "digest"]

    seen = F.rtrim("text", F.lit(BLANKS))
    marks = rows.select(*order, (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(*SENTENCE_ENDS)).alias("cut"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(F.col("cut"), "t").otherwise("-").alias("fault")
    ranked = marks.withColumn("copy", F.row_number().over(copies)).repartition("conv_id").sortWithinPartitions(*order, "copy")
    plans = ranked.select("conv_id", fault, F.left("role", F.lit(1))).mapInArrow(lambda b: packed(_plans(rows_of(b)), PLAN), ddl(PLAN))

    both = plans.unionByName(rows, allowMissingColumns=True)
    first = F.col("edits").isNull().alias("later")
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", first, *order[1:])
    return ordered.select("conv_id", "edits", "faults", "turn", "role", "text").mapInArrow(
        lambda b: packed(_edited(rows_of(b)), EDITS), ddl(EDITS)
    )


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(edits, itemgetter(0)):
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        audit, digest, joint = [], sha256(), ""
        cost = illegal = distinct = 0
        first = last = before = None
        for _, _, edit, turn, old_role, fault, role, text in group:
            audit.append(edit)
            cost += EDIT_COST[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            if edit == "I":
                continue
            if fault:
                counts[fault] += 1
            illegal += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
            before = old_role
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from `repair_edits`, whose order within partitions it relies on.

    conv_id; gaps (turn numbers missing between the smallest and the largest); blank,
    duplicate, truncated (rows by fault); illegal (neighbouring roles that may not follow each
    other); cost; audit (the edits' letters); repaired_sha256 (of the repaired turns as
    `role:text`, joined by line feeds).
    """
    return edits.mapInArrow(lambda b: packed(_reports(rows_of(b)), REPORT), ddl(REPORT))
