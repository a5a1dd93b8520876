"""Format conversations with any chat template and find each turn in the result.

The template is a black box that turns a list of turns into text. It is rendered for one turn, then
two, and so on; what each step adds is the turn's span. A template whose output does not
continue the one before rewrites history: its spans would be wrong, so none are given.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
#: Private-use characters. One that the turn's role lacks stands for its text while the place is looked up.
PROBES = range(0xE000, 0xF900)

_CONTROL = r"(/?(?:INST|s|ROLE|TURN)[\]>])"
_OPEN = r"([\[<]<?)(\\*)"


def escape(text: str) -> str:
    """Put a backslash into every control string, so that it is none; more backslashes if there are some."""
    return re.sub(_OPEN + _CONTROL, r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(_OPEN + r"\\" + _CONTROL, r"\1\2\3", text)


def instruct_turn(role: str, text: str) -> str:
    """One turn of :func:`instruct`."""
    if role == "user":
        return f"[INST] {escape(text)} [/INST]"
    if role == "assistant":
        return f" {escape(text)}</s>"
    return f"<<ROLE>>{escape(role)}<</ROLE>>{escape(text)}<</TURN>>"


class Instruct:
    """Template with instruction marks around user turns and an end mark after assistant turns.

    It remembers the text of all but the last turn. A conversation that continues these turns only
    costs its new ones, however long it has become.
    """

    def __init__(self) -> None:
        self.known: list[Turn] = []
        self.text = "<s>"

    def __call__(self, turns: list[Turn]) -> str:
        if turns[: len(self.known)] != self.known:
            self.known, self.text = [], "<s>"
        self.text += "".join([instruct_turn(*turn) for turn in turns[len(self.known) : -1]])
        self.known = turns[: max(len(turns) - 1, len(self.known))]
        return self.text + "".join([instruct_turn(*turn) for turn in turns[len(self.known) :]])


instruct = Instruct()


def instruct_role(header: str) -> str:
    """The role that the characters before a turn's text stand for."""
    named = re.search(r"<<ROLE>>(.*)<</ROLE>>$", header, re.DOTALL)
    return unescape(named[1]) if named else "user" if header.endswith("[INST] ") else "assistant"


@dataclass
class Formatted:
    """A rendered conversation; spans are ``(turn start, text start, text end, turn end)``."""

    text: str
    spans: list[tuple[int, int, int, int]] | None


def render(turns: list[Turn], template: Callable[[list[Turn]], str]) -> Formatted:
    """Render growing prefixes of a conversation and locate every turn and its text."""
    before, spans, prefix = None, [], []
    for role, text in turns:
        stand_in = next(c for c in map(chr, PROBES) if c not in role)
        probe = template([*prefix, (role, stand_in)])
        prefix.append((role, text))
        whole = template(prefix)
        if before is None:
            before = probe[:0]
        head, mark, tail = probe[len(before) :].partition(stand_in)
        end = len(whole) - len(tail)
        start = len(before) + len(head)
        continues = whole.startswith(before) and probe.startswith(before) and mark
        if not continues or end < start or not whole.startswith(head, len(before)) or not whole.endswith(tail):
            return Formatted(template(turns), None)
        spans.append((len(before), start, end, len(whole)))
        before = whole
    return Formatted(before if before is not None else template([]), spans)


def formatted(turns: DataFrame, template: Callable[[list[Turn]], str] = instruct) -> DataFrame:
    """Format every conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, ``formatted``, ``spans`` (for each turn: its start, its text's start and end, its end, in
    code points) and ``loss``, the text spans of assistant turns. Turns come in the order of ``turn``, ties by role and text; null
    roles and texts are empty, rows without ``conv_id`` form one conversation. ``spans`` and ``loss`` are null if
    the template rewrites history. Other columns are ignored.
    """
    empty = F.lit("")
    one = F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    span = "struct<turn_start:long,text_start:long,text_end:long,turn_end:long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["turn_start", "text_start", "text_end", "turn_end"]
        spans_type = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts, spans, loss = [], [], []
                for rows in part.column("turns").to_pylist():
                    found = render([(r["role"], r["text"]) for r in rows], template)
                    texts.append(found.text)
                    places = found.spans and [dict(zip(names, s)) for s in found.spans]
                    spans.append(places)
                    loss.append(places and [p for p, r in zip(places, rows) if r["role"] == "assistant"])
                columns = [part.column("conv_id"), pa.array(texts), pa.array(spans, spans_type), pa.array(loss, spans_type)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "spans", "loss"])

    return conversations.mapInArrow(run, f"conv_id long, formatted string, spans array<{span}>, loss array<{span}>")


def read_back(conversations: DataFrame, role_of: Callable[[str], str] = instruct_role) -> DataFrame:
    """Check formatted conversations by reading turns and loss text back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line feed, text, line feed of every turn),
    ``loss_chars`` and ``loss_sha256`` of the text that counts for the loss, and ``formatted_chars``. The digests
    are null where spans are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    rows.append((row["conv_id"], *digests(row["formatted"], row["spans"], row["loss"], role_of), len(row["formatted"])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return conversations.mapInArrow(run, schema)


def digests(text: str, spans: list[dict] | None, loss: list[dict] | None, role_of: Callable[[str], str]) -> tuple:
    """Number of turns, digest of the turns, and length and digest of the loss text."""
    if spans is None:
        return None, None, None, None
    turns = hashlib.sha256()
    for s in spans:
        role, said = role_of(text[s["turn_start"] : s["text_start"]]), unescape(text[s["text_start"] : s["text_end"]])
        turns.update(f"{role}\n{said}\n".encode())
    learned = "".join(unescape(text[s["text_start"] : s["text_end"]]) for s in loss)
    return len(spans), turns.hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()
