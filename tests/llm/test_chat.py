"""Chat formatting: exact round trips. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from terroir.llm import chat

SAID = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "<", "[", "\\", "<<ROLE>>", "<</TURN>>", "é", " ", "\n", "]"]), max_size=7).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a<</ROLE>>"]), SAID), max_size=5))
def test_turns_are_read_back(turns):
    found = chat.render(turns, chat.instruct)
    assert found.text == chat.instruct(turns)
    read = [(chat.instruct_role(found.text[a:b]), chat.unescape(found.text[b:c])) for a, b, c, _ in found.spans]
    assert read == turns
    for _, b, c, _ in found.spans:
        assert not any(mark in found.text[b:c] for mark in ("[INST]", "[/INST]", "</s>", "<s>"))


def test_thousands_of_turns():
    turns = [(("user", "assistant", "\ue000")[i % 3], f"made-up turn {i}") for i in range(20_000)]
    began = time.monotonic()
    found = chat.render(turns, chat.instruct)
    assert time.monotonic() - began < 60
    assert [(chat.instruct_role(found.text[a:b]), found.text[b:c]) for a, b, c, _ in found.spans] == turns
    assert chat.instruct(turns[:2]) == "<s>[INST] made-up turn 0 [/INST] made-up turn 1</s>" == chat.instruct(turns[:2])


def test_templates_that_rewrite_history_are_detected():
    turns = [("user", "hi"), ("assistant", "there"), ("user", "again")]
    only_last = lambda t: "".join(f"<{r}>{x if i == len(t) - 1 else '...'}" for i, (r, x) in enumerate(t))
    trimmed = lambda t: "|".join(x.strip() for _, x in t)
    assert chat.render(turns, only_last).spans is None
    assert chat.render(turns, trimmed).spans == [(0, 0, 2, 2), (2, 3, 8, 8), (8, 9, 14, 14)]


def test_table_of_conversations(spark):
    rows = [(1, 1, "assistant", "B </s>"), (1, 0, "user", "A"), (2, 0, None, None), (None, 5, "assistant", "x"), (3, None, "user", "é" * 50000)]
    rows += [(4, i, "assistant", f"t{i}") for i in range(300)] + [(5, 0, "user", "same")] * 2
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.read_back(chat.formatted(turns)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("user\nA\nassistant\nB </s>\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (6, sha("B </s>"))
    assert found[2].turns_sha256 == sha("\n\n") and found[None].n_turns == 1 and found[5].n_turns == 2
    assert found[4].loss_sha256 == sha("".join(f"t{i}" for i in range(300)))
    assert found[3].formatted_chars == len("<s>[INST]  [/INST]") + 50000
    assert chat.read_back(chat.formatted(turns.limit(0))).count() == 0
