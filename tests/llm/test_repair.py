"""Repair of conversations: all edit sequences tried out, and hand-worked tables. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from terroir.llm import repair

TURNS = st.lists(st.sampled_from([role + fault for role in "suax" for fault in "..tbd"]), max_size=4).map("".join)


def every_repair(turns: str, limit: int) -> list[tuple[int, str]]:
    """Cost and audit of every edit sequence up to a cost that gives a sound order of roles."""
    found = []

    def go(read: int, roles: str, cost: int, audit: str) -> None:
        if cost > limit:
            return
        if 2 * read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(read, roles + role, cost + 2, audit + "I")
        if 2 * read < len(turns):
            role, fault = turns[2 * read : 2 * read + 2]
            go(read + 1, roles, cost + 3, audit + "D")
            if fault not in "bd":
                cut_off = fault == "t"
                go(read + 1, roles + role, cost + cut_off, audit + "K")
                for new in "ua":
                    go(read + 1, roles + new, cost + 2 + cut_off, audit + "R")

    go(0, "", 0, "")
    return found


@settings(max_examples=150, deadline=None)
@given(TURNS)
def test_cheapest_and_first_of_all_edits(turns):
    cost, audit = repair.cheapest_edits(turns)
    assert min(every_repair(turns, cost)) == (cost, audit)


def test_twenty_thousand_turns():
    rng = random.Random(1)
    turns = "".join(rng.choice("sua") + rng.choice("..tbd") for _ in range(20_000))
    cost, audit = repair.cheapest_edits(turns)
    assert len(audit) - audit.count("I") == 20_000
    prices = {"K": 0, "I": 2, "R": 2, "D": 3}
    read, paid = 0, 0
    for edit in audit:
        paid += prices[edit]
        if edit != "I":
            paid += edit != "D" and turns[2 * read + 1] == "t"
            read += 1
    assert paid == cost


def sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_table(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
        (2, 3, "user", "A."), (2, 5, "user", "A."), (2, 6, "assistant", " \t"), (2, 9, "assistant", "open"),
        (3, None, "assistant", None), (None, 1, None, "Said."), (5, 1, "user", "q." * 50_000),
    ]
    rows += [(6, 4, "user", "Same."), (6, 4, "user", "Same."), (6, 4, "assistant", "Same.")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, None, 5, 6, 7)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Yes?")),
        2: (3, 1, 1, 1, 2, 7, "KDDK", sha("user:A.", "assistant:open")),
        3: (0, 1, 0, 0, 0, 3, "D", sha("")),
        None: (0, 0, 0, 0, 0, 3, "D", sha("")),
        5: (0, 0, 0, 0, 0, 2, "KI", sha("user:" + "q." * 50_000, "assistant:")),
        # Turns of one number come by role, so the assistant speaks first here.
        6: (0, 0, 1, 0, 1, 7, "IKKDI", sha("user:", "assistant:Same.", "user:Same.", "assistant:")),
        7: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be short."), (1, 1, "system", "Then."), (1, 2, "assistant", "Good."), (1, 3, "assistant", "More.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(repair.repaired(turns).collect(), key=lambda r: r.place)
    assert [(r.edit, r.role, r.text) for r in found] == [
        ("K", "system", "Be short."), ("R", "user", "Then."), ("K", "assistant", "Good."), ("I", "user", ""), ("K", "assistant", "More."),
    ]
