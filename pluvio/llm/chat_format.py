"""Formats conversations of any known layout as training text with a loss mask.

Records come as JSON in many layouts: lists of messages, instruction and output, prompt and
completion, single messages. The set of a record's nested field paths is hashed; the hash
selects a declarative mapping that names where roles and texts lie. A template then marks the
turns. Control strings inside texts are escaped, so that the text can be read back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import combinations, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.streams import ddl, packed, rows_of


class Turn(NamedTuple):
    """Where a turn's text lies: the fields are joined by an empty line. `role` is the role
    itself, or the field that holds it if `named`."""

    role: str
    texts: tuple[str, ...]
    named: bool = False


class Layout(NamedTuple):
    """How records of one kind become turns. With `each`, the turns lie in a list of that name.

    A record fits if it has all `required` paths and any of the `optional` ones.
    """

    name: str
    turns: tuple[Turn, ...]
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    each: str | None = None


MESSAGE = (Turn("role", ("content",), named=True),)
SHARED = (Turn("from", ("value",), named=True),)
LAYOUTS = (
    Layout("message", MESSAGE, ("role", "content")),
    Layout("messages", MESSAGE, ("messages[].role", "messages[].content"), ("prompt",), "messages"),
    Layout("no messages", MESSAGE, ("messages[]",), ("prompt",), "messages"),
    Layout("shared conversation", SHARED, ("conversations[].from", "conversations[].value"), (), "conversations"),
    Layout(
        "instruction",
        (Turn("system", ("system",)), Turn("user", ("instruction", "input")), Turn("assistant", ("output",))),
        ("instruction",),
        ("system", "input", "output"),
    ),
    Layout("prompt", (Turn("user", ("prompt",)), Turn("assistant", ("completion",))), ("prompt",), ("completion",)),
    Layout("completion", (Turn("assistant", ("completion",)),), ("completion",)),
    Layout("question", (Turn("user", ("question",)), Turn("assistant", ("answer",))), ("question", "answer")),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURNS = {"conv_id": pa.int64(), "turn": pa.int64(), "part": pa.int64(), "role": pa.string(), "text": pa.string(), "layout": pa.string()}
CHATS = {"conv_id": pa.int64(), "turn": pa.int64(), "part": pa.int64(), "formatted": pa.string(), "loss_start": pa.int64(), "loss_end": pa.int64()}
DIGESTS = {
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
    "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
}


def fingerprint(paths: set[str]) -> bytes:
    """A hash of field paths, whatever their order."""
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).digest()


class Layouts:
    """Finds the mapping of a record by its fingerprint. Fields that no layout names don't count."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS) -> None:
        self.by_print, self.known = {}, set()
        for layout in layouts:
            self.known |= {re.split(r"[.\[]", path)[0] for path in layout.required + layout.optional}
            for n in range(len(layout.optional) + 1):
                for some in combinations(layout.optional, n):
                    self.by_print.setdefault(fingerprint({*layout.required, *some}), layout)
        self.inner = {path for layout in layouts for path in layout.required + layout.optional}

    def _paths(self, value: object, at: str) -> Iterator[str]:
        """Field paths of a value; list items that aren't records end in a dot, which no layout has."""
        if at in self.inner and at[-1] != "]":
            yield at
        elif isinstance(value, dict):
            for name, inner in value.items():
                yield from self._paths(inner, f"{at}.{name}")
        elif isinstance(value, list) and value:
            for inner in value:
                yield from self._paths(inner, f"{at}[]")
        else:
            yield f"{at}[]" if isinstance(value, list) else f"{at}."

    def select(self, record: object) -> Layout | None:
        if not isinstance(record, dict):
            return None
        paths = {path for name in self.known & record.keys() for path in self._paths(record[name], name)}
        return self.by_print.get(fingerprint({path for path in paths if path in self.inner or path[-1] == "."}))


def _text(value: object) -> str:
    if value is None:
        return ""
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def turns_of(record: str | None, layouts: Layouts) -> Iterator[tuple[str | None, str, str | None]]:
    """(role, text, layout) of a JSON record's turns; one without role and layout if none fits."""
    try:
        data = json.loads(record or "")
    except ValueError:
        data = None
    layout = layouts.select(data)
    if layout is None:
        yield None, record or "", None
        return
    for item in data[layout.each] if layout.each else [data]:
        for turn in layout.turns:
            if layout.each or turn.named or any(name in item for name in turn.texts):
                role = _text(item.get(turn.role)) if turn.named else turn.role
                texts = [_text(item.get(name)) for name in turn.texts if item.get(name) not in (None, "")]
                yield ROLES.get(role, role), "\n\n".join(texts), layout.name


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, part, role, text, layout) from rows of conv_id, turn, record.

    `record` is JSON; `part` counts the turns within it. A null text or role counts as empty.
    A record that is no JSON or fits no layout stays whole, as the text of a turn without role
    and layout. No row moves between tasks. Other columns are not read.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts = Layouts()
        found = (
            (conv_id, turn, part, *canonical)
            for conv_id, turn, record in rows_of(batches)
            for part, canonical in enumerate(turns_of(record, layouts))
        )
        return packed(found, TURNS)

    return records.selectExpr("cast(conv_id as bigint)", "cast(turn as bigint)", "record").mapInArrow(convert, ddl(TURNS))


# A user turn is [INST] text [/INST], an assistant turn text</s>, a system turn stands between
# <<SYS>> lines, and any other role between lines that name it.
CONTROL = r"/?INST\]|/?s>|</?SYS>>|</?ROLE[ >]"
BARE = re.compile(rf"([\[<])(\\*)(?={CONTROL})")
ESCAPED = re.compile(rf"([\[<])\\(\\*)(?={CONTROL})")
WRITTEN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>\n(?P<system>.*?)\n<</SYS>>\n"
    r"|<<ROLE (?P<role>[^ >]*)>>\n(?P<other>.*?)\n<</ROLE>>\n|(?P<assistant>.*?)</s>",
    re.DOTALL,
)


def write_turn(role: str, text: str) -> tuple[str, int | None, int | None]:
    """The marked turn, and where in it the text to learn starts and ends (for the assistant)."""
    text = BARE.sub(r"\1\\\2", text)
    if role == "assistant":
        return f"{text}</s>", 0, len(text)
    if role == "user":
        return f"[INST] {text} [/INST]", None, None
    if role == "system":
        return f"<<SYS>>\n{text}\n<</SYS>>\n", None, None
    return f"<<ROLE {quote(role, safe='')}>>\n{text}\n<</ROLE>>\n", None, None


def plain(text: str) -> str:
    """The text as it was before its control strings were escaped."""
    return ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of all turns in a formatted text."""
    at = 0
    while at < len(formatted):
        found = WRITTEN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        at, kind = found.end(), found.lastgroup
        yield (unquote(found["role"]) if kind == "other" else kind), plain(found[kind])


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Formatted text (conv_id, turn, part, formatted, loss_start, loss_end), a row for each turn.

    A conversation's text is its rows' `formatted` in order; partitions hold whole
    conversations, in order of turn (null first), part, role and text. So a conversation of
    any length needs no more memory than a batch. The mask gives code points in `formatted`.
    """
    order = ["conv_id", "turn", "part", "role", "text"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*key, *write_turn(role or "", text or "")) for *key, role, text in rows_of(batches))
        return packed(rows, CHATS)

    return turns.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(write, ddl(CHATS))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from `formatted_chats`, a row for each conversation.

    conv_id; n_turns; turns_sha256 (of role, line feed, text, line feed for every turn);
    loss_chars and loss_sha256 (of all text under the mask, as it was before formatting);
    formatted_chars. It relies on the order of rows within partitions.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
            n = learned = size = 0
            turns, loss = sha256(), sha256()
            for *_, formatted, start, end in rows:
                size += len(formatted)
                for role, text in read_turns(formatted):
                    n += 1
                    turns.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    text = plain(formatted[start:end])
                    learned += len(text)
                    loss.update(text.encode())
            yield conv_id, n, turns.hexdigest(), learned, loss.hexdigest(), size

    return chats.mapInArrow(lambda batches: packed(digest(batches), DIGESTS), ddl(DIGESTS))
