"""Turns conversations of any known layout into training text with a loss mask.

Sources store conversations in different ways: a list of messages, a prompt and
its completion, an instruction with an input, or one row per turn. The nested
field paths of a record are hashed to a fingerprint, and the fingerprint selects
a declarative mapping that yields the turns in one canonical form.

A turn is rendered as `<turn ROLE>TEXT</turn>` and a line break. Text that looks
like a marker is escaped, so turns can always be read back exactly. What
assistants say is under the loss mask.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


@dataclass(frozen=True)
class Layout:
    """How the turns of a record are found.

    `parts` lists roles and the fields that make up what they say; a `role` may
    be a field itself, written with a leading dot. With `each`, parts are
    fields of every item of that list, after those of `before`. Records with or
    without any of the `optional` fields have the same layout.
    """

    name: str
    parts: tuple[tuple[str, tuple[str, ...]], ...]
    each: str | None = None
    before: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """All field paths that the mapping reads."""
        inner = {field for role, fields in self.parts for field in (*fields, role[1:]) if field and (role[0] == "." or field in fields)}
        outer = {field for _, fields in self.before for field in fields}
        return {f"{self.each}[].{field}" for field in inner} | outer if self.each else inner | outer


LAYOUTS = (
    Layout("turn", ((".role", ("text",)),)),
    Layout("messages", ((".role", ("content",)),), "messages", (("system", ("system",)),), ("system", "prompt")),
    Layout("dialogue", ((".from", ("value",)),), "conversations", (("system", ("system",)),), ("system",)),
    Layout(
        "instruction",
        (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
        optional=("system", "input"),
    ),
    Layout("completion", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout("response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("answer", (("user", ("question",)), ("assistant", ("answer",)))),
)

#: Other names of roles in dialogues.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields without fields of their own, as in `messages[].role`."""
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from field_paths(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    elif path:
        yield path


def fingerprint(paths: set[str]) -> str:
    """A hash of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


class Mappings:
    """Finds the layout of records by their fingerprints."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS) -> None:
        self.known = set().union(*(layout.paths() | set(layout.optional) for layout in layouts))
        self.by_fingerprint: dict[str, Layout] = {}
        for layout in layouts:
            always = layout.paths() - set(layout.optional)
            for n in range(len(layout.optional) + 1):
                for some in combinations(layout.optional, n):
                    self.by_fingerprint.setdefault(fingerprint(always | set(some)), layout)

    def turns(self, record: str | None) -> dict | None:
        """A record's layout and turns, or NULL if no mapping fits.

        Fields that no mapping reads, such as ids and sources, are passed over.
        """
        try:
            value = json.loads(record or "null")
        except ValueError:
            return None
        layout = self.by_fingerprint.get(fingerprint(self.known.intersection(field_paths(value))))
        if layout is None:
            return None
        turns = [*_said(value, layout.before)]
        for item in value[layout.each] if layout.each else [value]:
            turns += _said(item, layout.parts)
        return {"layout": layout.name, "turns": turns}


def _said(item: dict, parts: tuple) -> Iterator[dict]:
    for role, fields in parts:
        texts = [item[field] for field in fields if field in item]
        if texts:
            name = str(item.get(role[1:]) or "") if role[0] == "." else role
            name = ROLE_NAMES.get(name, name) if role == ".from" else name
            yield {"role": name, "text": "\n\n".join(str(text) for text in texts if text not in (None, ""))}


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Layout and turns of a JSON record; NULL for an unknown layout or broken JSON."""
    kind = pa.struct(
        [("layout", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    )

    @arrow_udf("struct<layout: string, turns: array<struct<role: string, text: string>>>")
    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mappings = Mappings(layouts)
        for records in batches:
            yield pa.array([mappings.turns(record.as_py()) for record in records], kind)

    return mapped(record)


def escaped(text: Column) -> Column:
    """A text in which no marker stands; every backslash is followed by the character it protects."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.regexp_replace(doubled, r"<(?=/?turn)", r"<\\"), ">", r"\\>")


def rendered(role: Column, text: Column) -> dict[str, Column]:
    """A turn's training text and the part of it under the loss mask.

    `loss_start` and `loss_end` count characters from the start of the turn and
    are NULL unless an assistant speaks.
    """
    opening = F.concat(F.lit("<turn "), escaped(role), F.lit(">"))
    said = escaped(text)
    start = F.when(role == "assistant", F.char_length(opening))
    return {
        "rendered": F.concat(opening, said, F.lit("</turn>\n")),
        "loss_start": start,
        "loss_end": start + F.char_length(said),
    }


def format_conversations(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Training text of conversations, one row per turn, from (conv_id, turn, record).

    `record` is JSON of any known layout: a whole conversation, or a part of it,
    placed by `turn`. Columns: conv_id, turn, place (of the turn within its
    record), layout, rendered, loss_start, loss_end. A conversation's text is the
    rendered turns in order, joined by nothing. A record of unknown layout keeps
    one row with NULLs.
    """
    turns = records.select("conv_id", "turn", canonical_turns(F.col("record"), layouts).alias("found"))
    turns = turns.select("conv_id", "turn", "found.layout", F.posexplode_outer("found.turns").alias("place", "said"))
    return turns.select("conv_id", "turn", "place", "layout", F.col("said.role").alias("role"), F.col("said.text").alias("text")).withColumns(
        rendered(F.col("role"), F.col("text"))
    ).drop("role", "text")


_RENDERED = re.compile(r"<turn ((?:[^\\>]|\\.)*)>(.*)</turn>\n", re.DOTALL)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def read_turn(text: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, said = _RENDERED.fullmatch(text).groups()
    return _ESCAPE.sub(r"\1", role), _ESCAPE.sub(r"\1", said)


def read_back(formatted: DataFrame) -> DataFrame:
    """Checksums per conversation of what its training text says.

    Columns: conv_id; n_turns; turns_sha256 over role, line break, text, line
    break per turn; loss_chars and loss_sha256 of the text under the loss mask;
    formatted_chars. Turns are read in order and one at a time, so a
    conversation may be longer than a task's memory. Of turns with the same
    place the smaller rendered text comes first.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def row() -> pa.RecordBatch:
            conv_id, n_turns, turns, loss_chars, loss, chars = current
            return pa.RecordBatch.from_pydict(
                {
                    "conv_id": pa.array([conv_id], pa.int64()),
                    "n_turns": pa.array([n_turns], pa.int64()),
                    "turns_sha256": [turns.hexdigest()],
                    "loss_chars": pa.array([loss_chars], pa.int64()),
                    "loss_sha256": [loss.hexdigest()],
                    "formatted_chars": pa.array([chars], pa.int64()),
                }
            )

        for batch in batches:
            for conv_id, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current[0] != conv_id:
                    if current is not None:
                        yield row()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                if text is None:
                    continue
                current[1] += 1
                current[2].update("{}\n{}\n".format(*read_turn(text)).encode())
                if start is not None:
                    learned = _ESCAPE.sub(r"\1", text[start:end])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
        if current is not None:
            yield row()

    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place", "rendered")
    return in_order.select("conv_id", "rendered", "loss_start", "loss_end").mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
