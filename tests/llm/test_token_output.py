"""Token files: exact round trips against plain encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terroir.llm.elias_fano import EliasFano
from terroir.llm.token_output import WordEncoder, token_output

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(FILE)
ENCODER = WordEncoder(open(FILE, encoding="utf-8").read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab C.,'s\n\t  　\x1c9é€<|endoftext|>")), max_size=4))
def test_cached_words_give_the_same_ids(texts):
    expected = [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u2").tolist() for x in ENCODER.encode(texts)] == expected


@given(st.lists(st.integers(0, 10**7), max_size=300))
def test_elias_fano_returns_every_value(values):
    values = sorted(values)
    code = EliasFano.of(np.array(values, dtype=np.int64))
    assert code.values().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_files_hold_every_document_in_order(spark):
    texts = ["b a", None, "", "  two  spaces \n\n x ", "it's <|endoftext|> fine", "word " * 30000, "b a", "É" * 70 + " end"]
    rows = [(i * 7 % 50, t, 1) for i, t in enumerate(texts * 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    found = sorted(token_output(documents, FILE).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    start = 0
    by_id = dict((r[0], r[1]) for r in rows)
    for row in found:
        ids = PLAIN.encode(by_id[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_output(documents.limit(0), FILE).count() == 0


def test_equal_beginnings_are_encoded_once():
    """Made-up texts, some with white space that keeps them from being cut at every space."""
    encoder = WordEncoder(PLAIN.to_str())
    texts = ["same start", "same end", "same  gap", " same", "same ", "same\n start", "same \tstart", "", None]
    whole = [encoder.plain(t or "") for t in texts]
    asked, plain = [], encoder.plain
    encoder.plain = lambda text: asked.append(text) or plain(text)
    assert encoder.encode(texts) == whole == encoder.encode(texts)
    assert len(asked) == len(set(asked)) and asked.count("same") == 1


def test_marks_are_cut_from_new_words():
    """Made-up texts in which one word stands beside different marks."""
    encoder = WordEncoder(PLAIN.to_str())
    texts = ["x größer größer, größer. größer\nGrößer;; größer12 (größer)", "x größer's größer\n\nx <|endoftext|>größer größer中, 1²."]
    asked, tokenize = [], encoder.tokenize
    encoder.tokenize = lambda part: asked.append(part) or tokenize(part)
    assert encoder.encode(texts) == [encoder.plain(t) for t in texts]
    assert len(asked) == len(set(asked)) and "ĠgrÃ¶ÃŁer" in asked
