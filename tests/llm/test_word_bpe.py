"""Word BPE: the ids and texts of the tokenizers library, for made-up texts of all kinds."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terroir.llm import word_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "b", "the", "ing", "oo", "ß", "Σ", "İ", "é", "é", "12", "'s", "'", "!!", "...", " ", "  ", "\n", "\x1c", "\xa0", "中", "😀", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "Z"]


with open(FILE, encoding="utf-8") as file:
    CONTENT = file.read()


@pytest.fixture(scope="module")
def encoder():
    return word_bpe.WordBpe(CONTENT)


@settings(max_examples=1000, deadline=None)
@given(st.one_of(st.text(max_size=30), st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text("aeth", max_size=40)))
def test_same_ids_and_text_as_the_library(encoder, text):
    expected = encoder.library.encode(text, add_special_tokens=False).ids
    ids = encoder.encode([text])[0]
    assert ids.tolist() == expected
    assert word_bpe.decode(ids, word_bpe.token_strings(CONTENT)) == encoder.library.decode(expected, skip_special_tokens=False)


def test_shared_beginnings_are_walked_once(encoder):
    walked = []
    plain = word_bpe.WordBpe.last_token
    counted = type("Counted", (), {"__getattr__": lambda self, name: getattr(encoder, name)})()
    counted.last_token = lambda text, last, symbols: (walked.append(text), plain(encoder, text, last, symbols))[1]
    found = word_bpe.WordBpe.encode_words(counted, {"walking", "walked", "walk"})
    assert len(found) == 3 and len(walked) == len(set(walked))
    # The inner beginnings w, wa, wal, walk, walki, walkin, walke, and the three ends.
    assert len(walked) == 10


def test_full_stores_start_anew(encoder, monkeypatch):
    monkeypatch.setattr(word_bpe, "KEPT", 3)
    texts = ["one two three four", "four five", None, ""]
    assert [i.tolist() for i in encoder.encode(texts)] == [encoder.library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_table(spark, encoder):
    long = "a long text, with Énough words " * 100_000
    texts = [(1, "Same text."), (1, "Same text."), (2, None), (3, ""), (None, "no id"), (4, long), (5, "x" * 3000)]
    table = spark.createDataFrame([(*r, "y") for r in texts], "doc_id long, text string, ids string")
    found = sorted(word_bpe.encoding_digests(table, FILE).collect(), key=str)
    expected = []
    for doc_id, text in texts:
        ids = encoder.library.encode(text or "", add_special_tokens=False).ids
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), encoder.library.decode(ids, skip_special_tokens=False))]
        expected.append((doc_id, len(ids), *sha))
    assert [tuple(r) for r in found] == [tuple(r) for r in sorted((spark.createDataFrame(expected, found[0].__fields__)).collect(), key=str)]
    assert word_bpe.encoding_digests(table.limit(0), FILE).count() == 0
