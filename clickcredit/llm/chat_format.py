"""Turn chat records of different layouts into marked-up training text.

A record's layout is told by its *fingerprint*: a hash of its nested field paths. A
table of declarative mappings says for each known layout where the turns are. The
turns become one text with turn markers, and a loss mask over what the model is to
learn. Nothing is lost: the turns can be read back from the text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; texts never hold one of them bare.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are.

    ``fields`` are (role, field path) pairs, one turn each, in this order. With
    ``turns``, the path of a list, its items are the turns, and ``role`` and ``text``
    name their fields. Fields in ``optional`` may be missing. ``roles`` renames roles."""

    fields: tuple[Turn, ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()
    roles: tuple[Turn, ...] = ()

    def paths(self) -> set[str]:
        listed = {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} if self.turns else set()
        return listed | {path for _, path in self.fields}


LAYOUTS = (
    Layout(turns="messages", role="role", text="content", fields=(("system", "system"),), optional=("system",)),
    Layout(turns="messages", role="role", text="text", fields=(("system", "system"),), optional=("system",)),
    Layout(turns="conversations", role="from", text="value", fields=(("system", "system"),), optional=("system",), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
    Layout(fields=(("system", "context"), ("user", "question"), ("assistant", "answer")), optional=("context",)),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Nested paths of a record's fields; ``[]`` stands for any item of a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items())) if value else {at}
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) if value else {f"{at}[]"}
    return {at}


def fingerprint(paths: set[str]) -> str:
    """16 hex digits for a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def known_layouts(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[str, Layout]:
    """Layouts by fingerprint, with and without their optional fields."""
    known = {}
    for layout in layouts:
        for count in range(len(layout.optional) + 1):
            for missing in combinations(layout.optional, count):
                known.setdefault(fingerprint(layout.paths() - set(missing)), layout)
    return known


def field_text(value: object) -> str:
    """A field as text: null is empty, numbers, booleans and empty objects are their JSON
    text. Half of a character's surrogate pair becomes the replacement character."""
    if value is None:
        return ""
    if not isinstance(value, str):
        return json.dumps(value)
    return value if value.isascii() else value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def canonical_turns(record: dict, layout: Layout) -> list[Turn]:
    """The record's (role, text) turns, as ``field_text`` reads them."""
    names = dict(layout.roles)
    turns = [(role, field_text(record[path])) for role, path in layout.fields if path in record]
    for item in record[layout.turns] if layout.turns else ():
        role = field_text(item.get(layout.role))
        turns.append((names.get(role, role), field_text(item.get(layout.text))))
    return turns


# A control string, or one with backslashes after its first character, whose number
# tells how often it was escaped.
_CONTROL = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROL_STRINGS))


def escape(text: str) -> str:
    """Adds a backslash after the first character of every control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and its loss mask: [start, end) of each assistant text."""
    parts, mask, size = [], [], 0
    for role, text in turns:
        head = f"{TURN_START}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            mask.append((size + len(head), size + len(head) + len(body)))
        parts += (head, body, TURN_END, "\n")
        size += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a marked-up text."""
    turns = []
    for part in formatted.split(TURN_START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((json.loads(f'"{unescape(role)}"'), unescape(text[: -len(TURN_END) - 1])))
    return turns


def format_records(records: DataFrame, record: str = "record", key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Formats JSON records of any known layout.

    Returns ``key``, ``layout`` (the fingerprint), ``formatted`` and ``loss_mask``
    (array of start and end, in code points). A record that is null, is not a JSON
    object, or has an unknown layout gives a null ``formatted`` and an empty mask,
    so that its fingerprint can be looked up and a mapping added. A layout with an
    empty list of turns is unknown too. Nothing is shuffled.
    """
    chosen = records.select(F.col(key).alias("key"), F.col(record).alias("record"))
    kind = chosen.schema["key"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_layouts(layouts)
        for batch in batches:
            prints, texts, masks = [], [], []
            for line in batch.column("record").to_pylist():
                try:
                    value = json.loads(line) if line is not None else None
                except ValueError:
                    value = None
                found = fingerprint(field_paths(value)) if isinstance(value, dict) else None
                text, mask = format_turns(canonical_turns(value, known[found])) if found in known else (None, [])
                prints.append(found)
                texts.append(text)
                masks.append([{"start": a, "end": b} for a, b in mask])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(prints, pa.string()), pa.array(texts, pa.string()), pa.array(masks, spans)],
                ["key", "layout", "formatted", "loss_mask"],
            )

    found = chosen.mapInArrow(convert, f"key {kind}, layout string, formatted string, loss_mask array<struct<start: long, end: long>>")
    return found.withColumnRenamed("key", key)


def conversation_records(conversations: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows of (conv_id, turn, role, text).

    Turns stand in the order of ``turn`` (null first); rows that share a turn follow
    by role and text. Null roles and texts are empty. A conversation is one training
    text, so its rows come together in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy("conv_id").agg(F.to_json(F.struct(ordered.alias("messages"))).alias("record"))


def formatted_summary(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, read back from their text and mask:
    number of turns, hash of all turns, and length and hash of what is learned."""
    chosen = formatted.select(F.col(key).alias("key"), "formatted", "loss_mask").where("formatted is not null")
    kind = chosen.schema["key"].dataType.simpleString()
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, mask in zip(batch.column("formatted").to_pylist(), batch.column("loss_mask").to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in mask)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    found = chosen.mapInArrow(digest, f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumnRenamed("key", key)
