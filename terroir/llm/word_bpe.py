"""Encode and decode texts with a BPE vocabulary that marks the ends of words.

The tokenizer file names the merges; its own normaliser and splitter cut a text into words. The ids of
a word follow from those of its beginnings: the last token of a beginning must be one that BPE leaves
beside the token before it, and just one token is. New words are put into a trie, and a walk
through it finds the last token at each node once, however many words share that beginning.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terroir.llm.words import slices

#: Ids of so many pieces of text, and so many tested pairs of tokens, are kept by each worker.
KEPT = 700_000
#: Characters of a text that are handled at once.
BLOCK = 1 << 20
#: Key of a word's end among the children of a trie node.
END = ""

_NEVER = float("inf")


class WordBpe:
    """Encoder of one tokenizer file."""

    _kept: dict[str, WordBpe] = {}

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library, model = Tokenizer.from_str(content), json.loads(content)["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.rank, parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            parts[self.vocabulary[left + right]] = rank, self.vocabulary[left], self.vocabulary[right]
            self.rank[self.vocabulary[left], self.vocabulary[right]] = rank
        self.first_edges = {i: self.edge(i, parts, 1) for i in self.vocabulary.values()}
        self.last_edges = {i: self.edge(i, parts, 2) for i in self.vocabulary.values()}
        special = self.library.get_added_tokens_decoder()
        self.special = {token.content: i for i, token in special.items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if special else None
        self.plain_case = all(self.normal(chr(c)) in (chr(c).lower(), " ") for c in range(0x300))
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    @classmethod
    def shared(cls, content: str) -> WordBpe:
        """One encoder for all tasks of a worker process; full stores start anew."""
        encoder = cls._kept.get(content) or cls._kept.setdefault(content, cls(content))
        for store in (encoder.pairs, encoder.pieces):
            if len(store) >= KEPT:
                store.clear()
        return encoder

    @staticmethod
    def edge(token: int, parts: dict, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged, with the merge that ended each."""
        found, until = [(token, _NEVER)], _NEVER
        while token in parts:
            until, token = parts[token][0], parts[token][side]
            found.append((token, until))
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves two tokens side by side: no merge across their border comes before those that
        built them. Of equal merges the one further left comes first."""
        known = self.pairs.get(left << 32 | right)
        if known is None:
            rank = self.rank
            known = not any(
                (across := rank.get((a, b))) is not None and across < a_until and across <= b_until
                for a, a_until in self.last_edges[left]
                for b, b_until in self.first_edges[right]
            )
            self.pairs[left << 32 | right] = known
        return known

    def normal(self, text: str) -> str:
        """The text as the tokenizer's normaliser returns it."""
        return self.library.normalizer.normalize_str(text) if self.library.normalizer else text

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Ids of words, from one walk through the trie of all of them."""
        trie: dict = {}
        for word in words:
            node = trie
            for symbol in word:
                node = node.setdefault(symbol, {})
            node[END] = word
        found, path = {}, ""
        # For each beginning of the path: its last token, and the length of what stands before that token.
        last: list[tuple[int, int]] = [(-1, 0)]
        walk = [(0, symbol, child) for symbol, child in trie.items()]
        while walk:
            depth, symbol, node = walk.pop()
            path = path[:depth] + symbol
            del last[depth + 1 :]
            if END in node:
                # The last symbol of a word carries the end mark.
                ids, (token, start) = [], self.last_token(path + self.suffix, last, len(path))
                while token >= 0:
                    ids.append(token)
                    token, start = last[start]
                found[node.pop(END)] = ids[::-1]
            if node:
                last.append(self.last_token(path, last, len(path)))
                walk += [(depth + 1, s, child) for s, child in node.items()]
        return found

    def last_token(self, text: str, last: list[tuple[int, int]], symbols: int) -> tuple[int, int]:
        """The one token at the end of ``text`` that fits what stands before it, and where it starts."""
        for start in range(max(0, symbols - self.longest), symbols):
            token = self.vocabulary.get(text[start:])
            if token is not None and (start == 0 or self.stay_apart(last[start][0], token)):
                return token, start
        raise ValueError(f"the vocabulary has no tokens for {text!r}")

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces of normalised text without spaces, as little-endian 32-bit integers."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        cut = {piece: [word for word, _ in split(piece)] for piece in pieces}
        ids = self.encode_words({word for words in cut.values() for word in words})
        return {piece: np.array([i for word in words for i in ids[word]], "<i4").tobytes() for piece, words in cut.items()}

    def cut(self, text: str) -> Iterator[list[str] | int]:
        """A text as lists of pieces between spaces, and the ids of special tokens among them."""
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                yield self.special[part]
                continue
            while part:
                end = part.find(" ", BLOCK) if len(part) > BLOCK else -1
                block, part = (part, "") if end < 0 else (part[:end], part[end:])
                plain = self.plain_case and (block.isascii() or max(block) < "\u0300")
                yield (block.lower() if plain else self.normal(block)).split(" ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of every text; a null text is an empty one."""
        cut = [list(self.cut(text or "")) for text in texts]
        known = self.pieces
        new = {piece for parts in cut for part in parts if isinstance(part, list) for piece in part if piece not in known}
        if len(known) + len(new) > KEPT:
            known = self.pieces = {}
            new = {piece for parts in cut for part in parts if isinstance(part, list) for piece in part}
        known |= self.learn(new)
        whole = [b"".join([b"".join([known[p] for p in part]) if isinstance(part, list) else np.array(part, "<i4").tobytes() for part in parts]) for parts in cut]
        return [np.frombuffer(ids, "<i4") for ids in whole]


@lru_cache(maxsize=4)
def token_strings(content: str) -> np.ndarray:
    """The token of every id."""
    file = json.loads(content)
    ids = file["model"]["vocab"] | {token["content"]: token["id"] for token in file["added_tokens"]}
    tokens = np.full(max(ids.values()) + 1, "", object)
    tokens[list(ids.values())] = list(ids)
    return tokens


def decode(ids: np.ndarray, tokens: np.ndarray) -> str:
    """The tokens of a text joined by spaces, as a tokenizer file without a decoder asks for."""
    return " ".join([" ".join(tokens[ids[i : i + BLOCK]].tolist()) for i in range(0, len(ids), BLOCK)])


def tokenizer_text(spark: SparkSession, tokenizer_file: str):
    """The content of a tokenizer file (a few megabytes) for every task."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids``. A null text has none; other columns are ignored, repeated rows stay.

    The strings of special tokens in a text become these tokens. None are added.
    """
    content = tokenizer_text(documents.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordBpe.shared(content.value)
        for batch in batches:
            for part in slices(batch, limit=BLOCK):
                ids = encoder.encode(part.column("text").to_pylist())
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded(encoded_texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts of token ids, special tokens included: ``doc_id``, ``ids``, ``decoded``. Null ids give an empty text."""
    content = tokenizer_text(encoded_texts.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_strings(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [decode(ids.values.to_numpy(), tokens) if ids.is_valid else "" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded_texts.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, and SHA-256 of the ids (decimal, joined by a space) and of the decoded text."""
    both = decoded(encoded(documents, tokenizer_file), tokenizer_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the whole ``documents`` table, with the vocabulary file in ``$TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(spark.read.parquet(f"{root}/documents.parquet"), file)
