"""Repair the structure of conversations: who speaks in which order, empty, repeated and cut-off turns.

A sound conversation may begin with a system turn and then alternates between user and assistant,
ending with the assistant. The cheapest edits that lead there are a shortest path through a lattice of
``(turns read, role written last)``. Two searches meet in it, one from each end; every meeting
point of the least cost counts, and of all paths through them the one with the least audit is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.storage import stored

#: Costs of the edits, and what a cut-off turn adds unless it is deleted.
KEEP, INSERT, REROLE, DELETE, CUT_OFF = 0, 2, 2, 3, 1
#: What may follow the role written last: ``""`` is the beginning.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

SOUND, BLANK, DUPLICATE, TRUNCATED = ".", "b", "d", "t"

Node = tuple[int, str]


def edits_from(node: Node, turns: str) -> Iterator[tuple[str, int, Node]]:
    """Edits possible at a node as ``(initial, cost, next node)``, in the order of their initials.

    ``turns`` has two characters for each turn: the initial of its role and its fault.
    """
    read, last = node
    spoken = "a" if last == "u" else "u"
    if 2 * read < len(turns):
        initial, fault = turns[2 * read : 2 * read + 2]
        yield "D", DELETE, (read + 1, last)
    yield "I", INSERT, (read, spoken)
    if 2 * read < len(turns) and fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if initial in NEXT[last]:
            yield "K", KEEP + extra, (read + 1, initial)
        yield "R", REROLE + extra, (read + 1, spoken)


def edits_to(node: Node, turns: str) -> Iterator[tuple[int, Node]]:
    """Costs and starts of the edits that lead to a node."""
    read, last = node
    for before in {(read, b) for b in ("", "s", "u", "a")} | {(read - 1, b) for b in ("", "s", "u", "a") if read}:
        for _, cost, after in edits_from(before, turns):
            if after == node:
                yield cost, before


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the initials of its edits; of equal ones the first in order."""
    count, start = len(turns) // 2, (0, "")
    ahead, back = {start: 0}, {(count, ""): 0, (count, "a"): 0}
    # Free edits read one turn, so among equal costs the heaps go by the turns read.
    forward, reverse = [(0, 0, start)], [(0, 0, node) for node in back]
    settled, met = [], float("inf")
    while forward and reverse and forward[0][0] + reverse[0][0] <= met:
        if forward[0][0] <= reverse[0][0]:
            cost, _, node = heappop(forward)
            if cost > ahead[node]:
                continue
            settled.append(node)
            met = min(met, cost + back.get(node, met))
            for _, step, after in edits_from(node, turns):
                if cost + step < ahead.get(after, met + 1):
                    ahead[after] = cost + step
                    heappush(forward, (cost + step, after[0], after))
        else:
            cost, _, node = heappop(reverse)
            if cost > back[node]:
                continue
            met = min(met, cost + ahead.get(node, met))
            for step, before in edits_to(node, turns):
                if cost + step < back.get(before, met + 1):
                    back[before] = cost + step
                    heappush(reverse, (cost + step, -before[0], before))
    return met, least_audit(turns, met, ahead, back, settled)


def least_audit(turns: str, met: int, ahead: dict[Node, int], back: dict[Node, int], settled: list[Node]) -> str:
    """The first in order of all edit sequences of cost ``met`` through any meeting point."""
    onward: dict[Node, tuple[str, int, Node]] = {}
    for node in reversed(settled):
        for initial, cost, after in edits_from(node, turns):
            meets = ahead[node] + cost + back.get(after, met + 1) == met
            if meets or (after in onward and ahead[node] + cost == ahead[after]):
                onward[node] = initial, cost, after
                break
    node, audit, left = (0, ""), [], met
    while left or node[0] * 2 < len(turns):
        # Beyond the meeting points the search from the end knows what is left to pay.
        step = onward.get(node) or next(e for e in edits_from(node, turns) if e[1] + back.get(e[2], met + 1) == left)
        audit.append(step[0])
        left, node = left - step[1], step[2]
    return "".join(audit)


#: Most conversations are short and look alike: their edits are searched once in each worker.
edits_of_short = lru_cache(maxsize=1 << 14)(cheapest_edits)

PLAN = (
    "conv_id long, place long, edit string, role string, turn long, spoken string, mark binary,"
    " gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_FIELDS = [(name, _TYPES[kind]) for name, kind in (field.split() for field in PLAN.split(", "))]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def planned(conv_id: int | None, turns: list[tuple[int | None, str, str, bytes]]) -> Iterator[tuple]:
    """Rows of :data:`PLAN` for one conversation, whose turns are ``(turn, role, fault, mark)``: first its counts, then one row for each turn it will have."""
    seen, code = set(), []
    for _, role, fault, mark in turns:
        if fault != BLANK and (role, mark) in seen:
            fault = DUPLICATE
        seen.add((role, mark))
        code.append((role[:1] or " ") + fault)
    whole = "".join(code)
    cost, audit = (edits_of_short if len(whole) <= 64 else cheapest_edits)(whole)
    numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(code, code[1:]))
    faults = [sum(c[1] == fault for c in code) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    yield (conv_id, *[None] * 6, gaps, *faults, illegal, cost, audit)
    rest, last, place = iter(turns), "", 0
    for edit in audit:
        turn, role, _, mark = (None, None, None, None) if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = role[0] if edit == "K" else "a" if last == "u" else "u"
        yield (conv_id, place, edit, role if edit == "K" else ROLES[last], turn, role, mark, *[None] * 7)
        place += 1


def with_marks(turns: DataFrame) -> DataFrame:
    """Turns without nulls in ``role`` and ``text``, and a digest of the text as ``mark``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return rows.withColumn("mark", F.unhex(F.sha2("text", 256)))


def fault_of(text: Column) -> Column:
    """What is wrong with a text by itself: nothing visible in it, or no closing mark at its end."""
    end = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def edit_plan(turns: DataFrame) -> DataFrame:
    """Search the cheapest edits of every conversation; rows of :data:`PLAN`, written to shared storage.

    Only digests of the texts are moved. One task handles a conversation, with some 300 bytes for each of its turns.
    """
    rows = with_marks(turns).select("conv_id", "turn", "role", fault_of(F.col("text")).alias("fault"), "mark")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, said, ready = None, [], []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if said and conv_id != current:
                    ready += planned(current, said)
                    said = []
                current = conv_id
                said.append(turn)
            if ready:
                yield table(ready)
                ready = []
        if said:
            yield table(planned(current, said))

    def table(found) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*found), _FIELDS)], [n for n, _ in _FIELDS])

    return stored(ordered.mapInArrow(run, PLAN), "edits")


def repaired(turns: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """The turns of every conversation after the cheapest edits: ``conv_id, place, edit, role, text``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns come in the order of ``turn``, nulls
    first, ties by role and then by a digest of the text. Null roles and texts are empty, and rows without ``conv_id``
    form one conversation. ``edit`` is K for a turn as it was, R for one whose role has changed, I for an inserted one
    without text. Turns that say nothing, or what the same role said before, are deleted.
    """
    plan = plan or edit_plan(turns)
    # Of a turn, only one among equal rows is left, so copies are merged before they are moved.
    texts = with_marks(turns).groupBy("conv_id", "turn", F.col("role").alias("spoken"), "mark").agg(F.min("text").alias("text"))
    edits, said = plan.where("edit <> 'I'").alias("e"), texts.alias("t")
    same = F.expr("e.conv_id <=> t.conv_id and e.turn <=> t.turn and e.spoken = t.spoken and e.mark = t.mark")
    columns = ["e.conv_id", "e.place", "e.edit", "e.role"]
    added = plan.where("edit = 'I'").select("conv_id", "place", "edit", "role", F.lit("").alias("text"))
    return edits.join(said, same).select(*columns, "t.text").union(added)


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in the order of ``place``, read as a stream."""
    ordered = turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield table(done)
        if digest:
            yield table([(current, digest.hexdigest())])

    def table(found: list) -> pa.RecordBatch:
        ids, digests = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    return ordered.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: what was wrong, the edits and their cost, and a digest of the repaired turns.

    ``gaps`` counts missing numbers of turns; ``blank``, ``duplicate`` and ``truncated`` turns are counted by their
    first fault; ``illegal`` counts neighbours whose roles don't follow each other. A conversation without turns
    has zeros, an empty audit and the digest of an empty text.
    """
    plan = edit_plan(turns)
    counts = plan.where("place is null").select("conv_id", *COUNTS, "audit").alias("p")
    after = digests(repaired(turns, plan)).alias("r")
    every = conversations.select(F.col("conv_id").cast("long")).distinct().alias("c")
    joined = every.join(counts, F.expr("c.conv_id <=> p.conv_id"), "left").join(after, F.expr("c.conv_id <=> r.conv_id"), "left")
    nothing = hashlib.sha256().hexdigest()
    return joined.select(
        "c.conv_id",
        *[F.coalesce(F.col(f"p.{name}"), F.lit(0)).alias(name) for name in COUNTS],
        F.coalesce("p.audit", F.lit("")).alias("audit"),
        F.coalesce("r.repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
