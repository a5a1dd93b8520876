"""Score texts with a language model learned from the corpus itself.

The model predicts subword ids from left to right. A small causal self-attention layer gives the class
of the next id from the ids in its window, starting from what follows the id before it in the corpus; which
id of the class it is follows from corpus-wide counts of id pairs. Overlapping windows score each id once.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.attention import OVERLAP, WINDOW, Attention, windows
from terroir.llm.storage import stored
from terroir.llm.words import slices, spans_hash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids with a place of their own in the attention layer (all others share the last), and classes: the most
#: frequent ids are classes by themselves, the others are grouped by the ids they follow.
COMMON = 1024
SINGLE = 64
GROUPS = 32
#: Weight of the corpus-wide shares against the counts after one id.
SMOOTH = 5
#: Rounds of training. Each takes its share of the texts, and the tasks' weights are averaged after it.
ROUNDS = 8
#: A corpus with fewer windows than this is gone over repeatedly.
LEAST_WINDOWS = 120_000
#: Counts of at most so many frequent words, and id pairs, go to every task; those of the others are joined.
FREQUENT = 1 << 20

_ENCODINGS: dict[bytes, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, made once in each process."""
    if ranks not in _ENCODINGS:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[ranks] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _ENCODINGS[ranks]


def encode(encoder: tiktoken.Encoding, spaced: np.ndarray, text: bytes | None) -> np.ndarray:
    """Ids of a text's words, each with a space before it and A-Z as a-z, then the end id."""
    words = (text or b"").lower().split()
    ids = encoder.encode_to_numpy((b" " + b" ".join(words)).decode()) if words else np.zeros(0, np.uint32)
    if spaced[ids].sum() != len(words):
        ids = np.concatenate([encoder.encode_to_numpy(" " + w.decode()) for w in words])
    return np.append(ids, len(spaced) - 1)


def tokenised(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Ids of every text as 16-bit integers: ``row`` (a key of its own), ``doc_id``, ``held_out``, ``ids``."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, row = encoding(shared.value), TaskContext.get().partitionId() << 40
        spaced = starts_word(encoder)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                ids = [encode(encoder, spaced, t).astype("<u2").tobytes() for t in texts]
                held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in part.column("doc_id").to_pylist()]
                columns = [pa.array(np.arange(row, row + len(ids))), part.column("doc_id"), pa.array(held), pa.array(ids, pa.binary())]
                row += len(ids)
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, held_out boolean, ids binary")


def starts_word(encoder: tiktoken.Encoding) -> np.ndarray:
    """Which ids start a word; the last place is the end id, which starts none."""
    return np.array([*(encoder.decode_single_token_bytes(i)[:1] == b" " for i in range(encoder.n_vocab)), False])


def texts_of(batch: pa.RecordBatch, limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of texts with their ids one after the other and where each text starts."""
    for part in slices(batch, "ids", limit):
        raw = part.column("ids").to_pylist()
        yield part, np.frombuffer(b"".join(raw), "<u2"), np.concatenate([[0], np.cumsum([len(r) // 2 for r in raw])])


def word_hashes(ids: np.ndarray, spaced: np.ndarray) -> np.ndarray:
    """Hash of every word, and of every end mark, from the ids it consists of."""
    starts = np.flatnonzero(spaced[ids] | (ids == len(spaced) - 1))
    return spans_hash(ids.astype(np.uint64) + np.uint64(1), starts, np.append(starts[1:], len(ids)))


def tallied(table: DataFrame, keys, schema: str = "key long, n long") -> DataFrame:
    """Count what ``keys(ids, first)`` returns over all training texts; each batch is counted before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [keys(ids, first) for _, ids, first in texts_of(batch)]
            key, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    return table.where("not held_out").select("ids").mapInArrow(run, schema).groupBy("key").agg(F.sum("n").alias("n"))


def dense(counts: DataFrame, size: int) -> np.ndarray:
    """Counts by key as an array of a fixed size."""
    rows, result = counts.toArrow(), np.zeros(size)
    result[rows["key"].to_numpy()] = rows["n"].to_numpy()
    return result


def recounted(counts: DataFrame, keys) -> DataFrame:
    """Add up counts whose keys become the same by ``keys(key)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, at = np.unique(keys(batch.column("key").to_numpy()), return_inverse=True)
            n = np.bincount(at, weights=batch.column("n").to_numpy(), minlength=len(key)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    return counts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def before(ids: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The id before every id; the end id stands before a text."""
    result = np.append(end, ids[:-1])[: len(ids)].astype(np.int64)
    result[first[:-1]] = end
    return result


def classes(single: np.ndarray, place: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class of every id, from the counts of pairs of places."""
    class_of = np.arange(COMMON)
    profile = np.log1p(pairs.T[SINGLE:])
    profile /= np.linalg.norm(profile, axis=1, keepdims=True) + 1e-9
    centres = profile[:GROUPS]
    for _ in range(10):
        group = (profile @ centres.T).argmax(axis=1)
        centres = np.array([profile[group == g].sum(axis=0) for g in range(GROUPS)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    class_of[SINGLE:] = SINGLE + group
    return class_of[place]


@dataclass
class LanguageModel:
    """Attention over classes, which starts from the counts of classes after every id.

    ``follow`` holds these counts, ``prior`` the logs of their smoothed shares. ``plus`` is what smoothing adds to the
    count of a pair that ends in an id.
    """

    place: np.ndarray
    class_of: np.ndarray
    follow: np.ndarray
    prior: np.ndarray
    share: np.ndarray
    plus: np.ndarray
    attention: Attention

    @classmethod
    def of(cls, single: np.ndarray, place: np.ndarray, class_of: np.ndarray, follow: np.ndarray) -> LanguageModel:
        """Derive the tables from the counts of ids and of classes after ids."""
        sizes = np.bincount(class_of, weights=single + 0.5, minlength=SINGLE + GROUPS)
        share = ((sizes + 0.5) / (sizes + 0.5).sum() * SMOOTH).astype(np.float32)
        follow = follow.astype(np.float32)
        prior = np.log((follow + share) / (follow.sum(axis=1, keepdims=True) + SMOOTH))
        plus = SMOOTH * (single + 0.5) / sizes[class_of]
        return cls(place.astype(np.uint16), class_of.astype(np.uint16), follow, prior, share, plus, Attention(COMMON, SINGLE + GROUPS))

    def inputs(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class of every id, the id before it, and the places of that id and of the one before that."""
        end = len(self.place) - 1
        now = before(ids, first, end)
        return self.class_of[ids], now, self.place[now], self.place[before(now, first, end)]

    def learn(self, ids: np.ndarray, first: np.ndarray, rate: float, again: int = 1) -> int:
        """Train the attention weights on every window, ``again`` times; returns how many windows there were."""
        group, before, now, last = self.inputs(ids, first)
        places, counted = windows(ids, first)
        count, share = self.follow[before, group], self.share[group]
        less = np.log((np.maximum(count - 1, 0) + share) / (count + share))

        def prior(rows: np.ndarray) -> np.ndarray:
            """Without the pair to be predicted, which the counts hold too."""
            at = places[rows][counted[rows]]
            result = self.prior.take(before[at], axis=0)
            result[np.arange(len(at)), group[at]] += less[at]
            return result

        if len(places):
            self.attention.train(now[places], last[places], group[places], counted, prior, -(-len(places) * again // 64), rate=rate)
        return len(places)

    def scores(self, ids: np.ndarray, first: np.ndarray, batch: int = 64) -> np.ndarray:
        """Natural log probability of every text, without the logs of its pairs' counts (each with ``plus`` of its second id)."""
        group, before, now, last = self.inputs(ids, first)
        total = -np.log(self.follow[before, group] + np.float32(SMOOTH))
        places, counted = windows(ids, first)
        for start in range(0, len(places), batch):
            rows, used = places[start : start + batch], counted[start : start + batch]
            at = rows[used]
            total[at] += self.attention.log_chance(now[rows], last[rows], group[rows], used, self.prior.take(before[at], axis=0))
        return np.add.reduceat(total, first[:-1], dtype=np.float64) if len(total) else np.zeros(0)


def pair_keys(ids: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """Each id together with the one before it, as one number."""
    return before(ids, first, end) << 16 | ids


def learn_model(table: DataFrame, pairs: DataFrame, ids: int) -> LanguageModel:
    """Learn from all texts that are not held out; ``pairs`` counts their pairs of ids.

    Pair counts cover every text, and every window of every text teaches the attention weights.
    """
    single = dense(recounted(pairs, lambda key: key & 0xFFFF), ids)
    place = np.full(ids, COMMON - 1)
    frequent = np.argsort(-single, kind="stable")[: COMMON - 1]
    place[frequent] = np.arange(COMMON - 1)
    common = dense(recounted(pairs, lambda key: place[key >> 16] * COMMON + place[key & 0xFFFF]), COMMON * COMMON)
    class_of, every = classes(single, place, common.reshape(COMMON, COMMON)), SINGLE + GROUPS
    follow = dense(recounted(pairs, lambda key: (key >> 16) * every + class_of[key & 0xFFFF]), ids * every)
    model = LanguageModel.of(single, place, class_of, follow.reshape(ids, every))
    shared = table.sparkSession.sparkContext.broadcast(model)
    again = -(-LEAST_WINDOWS * (WINDOW - OVERLAP) // max(int(single.sum()), 1))
    for turn in range(ROUNDS if single.any() else 0):
        share = table.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn)
        teach(share, model, shared, 4e-3 * (1 - turn / ROUNDS), again)
    return model


def teach(table: DataFrame, model: LanguageModel, shared, rate: float, again: int = 1) -> int:
    """Train the attention weights on all texts of a table that are not held out.

    Each task starts from the model's weights and goes over its own texts; the results are averaged by the
    number of windows, first in groups of tasks. ``shared`` is the broadcast model, whose weights may be older.
    Returns the number of windows.
    """
    weights = model.attention.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model, seen = shared.value, 0
        model.attention.weights = {k: v.copy() for k, v in weights.items()}
        for batch in batches:
            for _, ids, first in texts_of(batch, 1 << 22):
                seen += model.learn(ids, first, rate, again)
        flat = np.concatenate([v.ravel() for v in model.attention.weights.values()]).astype(np.float64) * seen
        columns = [pa.array([TaskContext.get().partitionId() % 16]), pa.array([seen]), pa.array([flat.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "seen", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in rows["sums"])
        return pa.table({"seen": [sum(rows["seen"].to_pylist())], "sums": pa.array([total.tobytes()], pa.binary())})

    taught = table.where("not held_out").select("ids").mapInArrow(run, "part long, seen long, sums binary")
    parts = taught.groupBy("part").applyInArrow(add, "seen long, sums binary").collect()
    seen = sum(p.seen for p in parts)
    if seen:
        flat, start = sum(np.frombuffer(p.sums) for p in parts) / seen, 0
        model.attention.weights = {}
        for name, old in weights.items():
            model.attention.weights[name] = flat[start : start + old.size].reshape(old.shape).astype(np.float32)
            start += old.size
    return seen


def looked_up(text: np.ndarray, key: np.ndarray, plus: np.ndarray, keys: np.ndarray, n: np.ndarray, rows: int) -> tuple:
    """Look keys up in sorted counts: for each text how many are found and the sum of ``log10(count + plus)``.

    Those not found come last, as text, key, how often the text has it, and ``plus``.
    """
    at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
    known = keys[at] == key if len(keys) else np.zeros(len(key), bool)
    chance = np.bincount(text[known], weights=np.log10(n[at[known]] + plus[known]), minlength=rows)
    count = np.bincount(text[known], minlength=rows)
    text, key, plus = text[~known], key[~known], plus[~known]
    order = np.lexsort((key, text))
    text, key, plus = text[order], key[order], plus[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(key) != 0))[: len(key)])
    return count, chance, (text[new], key[new], np.diff(np.append(new, len(key))), plus[new])


def scored(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Log10 probability of every text under the learned model, and under single words for comparison.

    Returns ``doc_id``, ``held_out`` (a fifth of the documents by a checksum of their id, from which nothing
    is learned), ``n_tokens`` (words and one end), ``n_known`` (those found in training texts), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score``; one row for each row of ``documents``. Null texts
    are empty: they consist of the end alone. Rows without ``doc_id`` are not held out.
    """
    context = documents.sparkSession.sparkContext
    table = stored(tokenised(documents, ranks), "ids")
    spaced = starts_word(encoding(ranks))
    counts = stored(tallied(table, lambda ids, first: word_hashes(ids, spaced).view(np.int64)), "words")
    tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most FREQUENT words can be this frequent, whatever the corpus.
    often = counts.where(F.col("n") > tokens / FREQUENT).toArrow().sort_by("key")
    end = len(spaced) - 1
    pairs = stored(tallied(table, lambda ids, first: pair_keys(ids, first, end)), "pairs")
    total_pairs, different_pairs = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = total_pairs / FREQUENT if different_pairs > FREQUENT else 0
    often_pairs = pairs.where(F.col("n") > least).toArrow().sort_by("key")
    model = learn_model(table, pairs, len(spaced))
    shared = context.broadcast((model, spaced, *(t[c].to_numpy() for t in (often, often_pairs) for c in ("key", "n"))))
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, part double, score double, pair boolean, hash long, times long, plus double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, spaced, keys, n, pair_of, pair_n = shared.value
        for batch in batches:
            for part, ids, first in texts_of(batch):
                rows = part.num_rows
                words = word_hashes(ids, spaced).view(np.int64)
                text = np.searchsorted(first, np.flatnonzero(spaced[ids] | (ids == end)), side="right") - 1
                known, chance, rare_words = looked_up(text, words, np.full(len(words), 0.5), keys, n, rows)
                owner = np.repeat(np.arange(rows), np.diff(first))
                _, likely, rare_pairs = looked_up(owner, pair_keys(ids, first, end), model.plus[ids], pair_of, pair_n, rows)
                score = model.scores(ids, first) / np.log(10) + likely
                columns = [part.column("row"), part.column("doc_id"), part.column("held_out"), pa.array(np.bincount(text, minlength=rows))]
                columns += [pa.array(known), pa.array(chance), pa.array(score), pa.array(np.zeros(rows, bool))]
                # The row's key spreads these rows over the tasks of the join, where they find no word.
                yield pa.RecordBatch.from_arrays([*columns, part.column("row"), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.float64())], schema_names)
                for pair, (text, key, times, plus) in enumerate((rare_words, rare_pairs)):
                    empty = [pa.nulls(len(key), t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                    rest = [pa.array(np.full(len(key), bool(pair))), pa.array(key), pa.array(times), pa.array(plus)]
                    yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(text)), *empty, *rest], schema_names)

    schema_names = [c.split()[0] for c in schema.split(", ")]
    rare = counts.where(F.col("n") <= tokens / FREQUENT).select(F.lit(False).alias("pair"), F.col("key").alias("hash"), "n")
    rare = rare.union(pairs.where(F.col("n") <= least).select(F.lit(True), "key", "n"))
    joined = table.select("row", "doc_id", "held_out", "ids").mapInArrow(run, schema).join(rare, ["pair", "hash"], "left")
    found, own = F.coalesce("n", F.lit(0)), F.col("times").isNull()
    chance = F.col("times") * F.log10(found + F.col("plus"))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.when(own, F.col("n_known")).when(~F.col("pair") & (found > 0), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.when(own, F.col("part")).when(~F.col("pair"), chance).otherwise(0)).alias("part"),
        F.sum(F.when(own, F.col("score")).when(F.col("pair"), chance).otherwise(0)).alias("score"),
    )
    total = float(np.log10(tokens + 0.5 * (different + 1)))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("part") - F.col("n_tokens") * F.lit(total)).alias("base_score"), "score",
    )


def scored_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole ``documents`` table, on the subwords of the rank file in ``$TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return scored(spark.read.parquet(f"{root}/documents.parquet"), file.read())
