"""Find the phrases of each language whose words belong together, by best-first growth.

A phrase of two to four words scores by how rarely its parts occur without each other. A longer phrase is
never more frequent than its beginning, so the count of a beginning bounds the scores of all phrases that
start with it. Only beginnings that can still reach a language's limit are grown; the limit is
lowered until enough phrases above it have survived, which settles them whatever lies below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.llm.key_filter import KeyFilter, key_filter, may_hold
from terroir.llm.storage import stored
from terroir.llm.words import mixed, slices, spans_hash

#: A phrase is kept from this count on.
LEAST_COUNT = 30
#: Phrases of each language in the result.
BEST = 2000
#: Score of a phrase whose two parts never occur without each other.
FULL_SCORE = 1_000_000
#: A limit that left too few phrases is divided by this.
LOWERED = 16
#: Bytes of text, and words, that are handled at once.
BLOCK_BYTES = 1 << 19
BLOCK_WORDS = 1 << 18
#: Words in a row of the stored runs, or a few more: a batch of rows stays small.
ROW_WORDS = 256

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_APART = _BREAK.copy()
_APART[[*b" \t"]] = True
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_CUT = re.compile(rb"[ \t.,;:!?\n\x0b\x0c\r]")
_STEP = np.uint64(0xD1342543DE82EF95)


class Block:
    """Words of a block of text: ``keys`` has a hash for each word, and 0 where a piece ends."""

    def __init__(self, raw: bytes, lang: int):
        self.data = np.frombuffer(raw, np.uint8)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_APART[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        breaks = np.cumsum(_BREAK[self.data])
        piece = np.concatenate([[0], breaks[self.starts], breaks[-1:]])
        # Where each word stands when every end of a piece takes one place.
        self.place = np.arange(len(self.starts)) + np.cumsum(np.diff(piece[:-1]) > 0)
        self.keys = np.zeros(len(self.starts) + int((np.diff(piece) > 0).sum()), np.uint64)
        hashes = spans_hash(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)
        self.keys[self.place] = mixed(hashes ^ np.uint64(lang)) | np.uint64(1)


def blocks(batch: pa.RecordBatch, overlap: bool = False) -> Iterator[tuple[str, Block]]:
    """The texts of a batch by language, in blocks that are cut between words.

    With ``overlap``, a block begins with the last three words of the one before, so every phrase lies whole in a block.
    """
    langs = np.array(batch.column("lang").to_pylist(), object)
    for lang, seed in dict(zip(langs, batch.column("seed").to_pylist())).items():
        texts = batch.column("text").filter(pa.array(langs == lang)).cast(pa.large_binary())
        waiting, size = [], 0
        for i, text in enumerate(texts, 1):
            waiting.append(text.as_py())
            size += len(waiting[-1]) + 1
            if size < BLOCK_BYTES and i < len(texts):
                continue
            raw, start, end = b"\n".join([*waiting, b""]).translate(_LOWER), 0, 0
            waiting, size = [], 0
            while end < len(raw):
                cut = _CUT.search(raw, end + BLOCK_BYTES)
                end = cut.start() if cut else len(raw)
                block = Block(raw[start:end], seed & (1 << 64) - 1)
                yield lang, block
                start = start + int(block.starts[-3:][0]) if overlap and len(block.starts) else end


def grams(words: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of all phrases up to ``size`` words by where they start, and which starts have ``size`` words before a piece ends."""
    keys, whole = [words], words != 0
    for n in range(1, size):
        keys.append(mixed(keys[-1][:-1] * _STEP + words[n:]))
        whole = whole[:-1] & (words[n:] != 0)
    return keys, whole


def by_language(documents: DataFrame) -> DataFrame:
    """Texts with their language (null: ``und``) and its hash; a null text is an empty one."""
    lang = F.coalesce("lang", F.lit("und"))
    return documents.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.coalesce("text", F.lit("")).alias("text"))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in its language: ``lang, key, f``. The key 0 stands for all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block in blocks(batch):
                key, n = np.unique(np.append(block.keys[block.place], np.uint64(0)), return_counts=True)
                n[0] = len(block.place)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key)), pa.array(key.view(np.int64)), pa.array(n)], ["lang", "key", "f"])

    return texts.mapInArrow(run, "lang string, key long, f long").groupBy("lang", "key").agg(F.sum("f").alias("f"))


def frequent_runs(texts: DataFrame, words: DataFrame) -> DataFrame:
    """The corpus as runs of frequent words (``keys``: their hashes, 0 before each run); single words are left out."""
    frequent = texts.sparkSession.sparkContext.broadcast(key_filter(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size = [], 0
            for _, block in blocks(batch):
                waiting.append(np.where(may_hold(frequent.value, block.keys), block.keys, np.uint64(0)))
                size += len(waiting[-1])
                # A run may go on in the next block, unless this one ends with a piece.
                if size >= BLOCK_WORDS // 4 and not waiting[-1][-1:].any():
                    yield packed(waiting)
                    waiting, size = [], 0
            yield packed(waiting)

    def packed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate([np.zeros(2, np.uint64), *waiting, np.zeros(1, np.uint64)])
        used = keys != 0
        beside = used[1:-1] & (used[:-2] | used[2:])
        kept = beside | np.append(beside[1:] & ~beside[:-1], False) if len(beside) else beside
        runs = np.where(beside, keys[1:-1], np.uint64(0))[kept]
        gaps = np.flatnonzero(runs == 0)
        cuts = np.unique(gaps[np.searchsorted(gaps, np.arange(0, gaps[-1] + 1, ROW_WORDS))]) if len(gaps) else gaps
        ends = pa.py_buffer((np.append(cuts, len(runs)) * 8).astype(np.int32))
        rows = pa.Array.from_buffers(pa.binary(), len(cuts), [None, ends, pa.py_buffer(runs)])
        return pa.RecordBatch.from_arrays([rows], ["keys"])

    return stored(texts.mapInArrow(run, "keys binary"), "runs")


def counted(runs: DataFrame, size: int, pairs: KeyFilter | None = None, **chosen: KeyFilter) -> DataFrame:
    """Count phrases of ``size`` words: ``key, start_key, rest_key`` (all words but the last, but the first) ``, f``.

    Phrases with a pair of words outside the filter ``pairs`` are left out. ``chosen`` are filters of which one must hold the
    phrase itself (``whole``), its beginning (``start``) or its rest (``rest``).
    """
    shared = runs.sparkSession.sparkContext.broadcast((pairs, chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "keys", 8 * BLOCK_WORDS):
                # Every row begins with a 0, so the rows can be read as one.
                words = np.frombuffer(b"".join(part.column("keys").to_pylist()), np.uint64)
                if len(words) >= size:
                    yield table(words)

    def table(words: np.ndarray) -> pa.RecordBatch:
        pairs, chosen = shared.value
        keys, alive = grams(words, size)
        if pairs is not None:
            common = may_hold(pairs, keys[1])
            for n in range(size - 1):
                alive &= common[n : n + len(alive)]
        places = np.flatnonzero(alive)
        parts = {"whole": keys[-1][places], "start": keys[-2][places], "rest": keys[-2][places + 1]}
        if chosen:
            open_places = np.logical_or.reduce([may_hold(bits, parts[name]) for name, bits in chosen.items()])
            parts = {name: part[open_places] for name, part in parts.items()}
        _, first, n = np.unique(parts["whole"], return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(part[first].view(np.int64)) for part in parts.values()), pa.array(n)], ["key", "start_key", "rest_key", "f"])

    found = runs.mapInArrow(run, "key long, start_key long, rest_key long, f long")
    return found.groupBy("key", "start_key", "rest_key").agg(F.sum("f").alias("f")).where(f"f >= {LEAST_COUNT}")


def score(left: str, right: str) -> Column:
    """``floor(2 * FULL_SCORE * f / (left + right))`` in exact arithmetic."""
    return F.expr(f"cast({2 * FULL_SCORE} as decimal(8, 0)) * cast(f as decimal(19, 0)) div (cast({left} as decimal(19, 0)) + {right})")


def with_scores(phrases: DataFrame, cuts: list[tuple[str, str]]) -> DataFrame:
    """Add the lowest score over all cuts with its two counts ``l`` and ``r`` (of equal ones the first cut), and the
    ``bound`` that no phrase beginning with this one exceeds."""
    scored = F.array(*[F.struct(score(a, b).alias("score"), F.lit(i).alias("cut"), F.col(a).alias("l"), F.col(b).alias("r")) for i, (a, b) in enumerate(cuts)])
    least = F.array_min(scored)
    return phrases.withColumn("least", least).select("*", "least.score", "least.l", "least.r", score("first", "f").alias("bound")).drop("least")


#: Columns of counted phrases: counts of the phrase, its first and last word, its beginning and its rest.
COLUMNS = ["lang", "key", "start_key", "rest_key", "f", "first", "last", "start", "rest", "score", "l", "r", "bound"]


def joined(longer: DataFrame, starts: DataFrame, rests: DataFrame, how: str = "inner") -> DataFrame:
    """Counted phrases with what is known of their beginnings and their rests."""
    start = starts.select("lang", F.col("key").alias("start_key"), F.col("f").alias("start"), "first", F.col("start").alias("start2"))
    rest = rests.select(F.col("key").alias("rest_key"), F.col("f").alias("rest"), "last", F.col("rest").alias("rest2"))
    return longer.join(start, "start_key").join(rest, "rest_key", how)


def above(phrases: DataFrame, limits: DataFrame, column: str) -> DataFrame:
    """Phrases of the open languages whose ``column`` reaches the limit."""
    return phrases.join(limits, "lang").where(F.col(column) >= F.col("limit"))


def grown(runs: DataFrame, pairs: DataFrame, pairs_filter: KeyFilter, limits: DataFrame) -> DataFrame:
    """All surviving phrases that reach the limit of their language.

    Grown are the beginnings whose bound reaches it, and phrases that reach it are also looked up with a word before
    them: a longer phrase that is nearly as frequent drops them, whatever its own score.
    """

    def next_level(shorter: DataFrame, size: int) -> DataFrame:
        chosen = {"start": key_filter(above(shorter, limits, "bound")), "rest": key_filter(above(shorter, limits, "score"))}
        return stored(counted(runs, size, pairs_filter, **chosen), "phrases")

    def triples(found: DataFrame) -> DataFrame:
        return stored(with_scores(joined(found, pairs, pairs), [("first", "rest"), ("start", "last")]).select(COLUMNS), "phrases")

    three = triples(next_level(pairs, 3))
    found = next_level(three, 4)
    # Rests that were not grown themselves are counted for the phrases that need them.
    unknown = found.join(above(three, limits, "bound").select(F.col("key").alias("start_key")), "start_key", "left_semi")
    unknown = unknown.select(F.col("rest_key").alias("key")).join(three, "key", "left_anti")
    others = triples(counted(runs, 3, pairs_filter, whole=key_filter(unknown)).join(three.select("key"), "key", "left_anti"))
    four = with_scores(joined(found, three, three.union(others)), [("first", "rest"), ("start2", "rest2"), ("start", "last")]).select(COLUMNS)
    longer = three.select("start_key", "rest_key", "f").union(found.select("start_key", "rest_key", "f"))
    kept = above(pairs.union(three).union(four), limits, "score").drop("limit")
    most = longer.select(F.explode(F.array("start_key", "rest_key")).alias("key"), F.col("f").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    return stored(kept.join(most, "key", "left").where("longer is null or 100 * longer < 80 * f").drop("longer"), "phrases")


def texts_of(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The words of phrases, joined by a space: ``key, phrase``."""
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(phrases))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch, overlap=True):
                for size in (2, 3, 4):
                    keys, whole = grams(block.keys, size)
                    if not whole.any():
                        continue
                    places = np.flatnonzero(whole & may_hold(wanted.value, keys[-1]))
                    key, first = np.unique(keys[-1][places], return_index=True)
                    word = np.searchsorted(block.place, places[first])
                    spans = zip(block.starts[word].tolist(), block.ends[word + size - 1].tolist())
                    found = [b" ".join(block.data[a:b].tobytes().split()).decode() for a, b in spans]
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(found, pa.string())], ["key", "phrase"])

    found = texts.mapInArrow(run, "key long, phrase string").join(phrases.select("key"), "key", "left_semi")
    return found.groupBy("key").agg(F.min("phrase").alias("phrase"))


def collocations(documents: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored. A-Z count as a-z; phrases lie
    between the marks ``.,;:!?`` and line ends. ``a`` is a phrase's count, ``l`` and ``r`` those of the parts at its weakest cut, ``n``
    counts all words of the language. Phrases are counted by 64-bit hashes. Equal scores come by count, then by phrase.
    """
    texts = by_language(documents)
    words = stored(word_counts(texts).where(f"f >= {LEAST_COUNT} or key = 0"), "words")
    frequent = words.where("key <> 0")
    runs = frequent_runs(texts, frequent)
    single = frequent.select("lang", "key", "f", *[F.col("f").alias(c) for c in ("first", "last", "start", "rest")])
    pairs = stored(with_scores(joined(counted(runs, 2), single, single), [("first", "last")]).select(COLUMNS), "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"))
    first = pairs.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= best).groupBy("lang")
    limits = first.agg(F.when(F.count("*") < best, 0).otherwise(F.floor(F.min("score") / 2)).cast("long").alias("limit"))
    limits, done, pairs_filter = stored(limits, "limits"), None, key_filter(pairs)
    while True:
        kept = grown(runs, pairs, pairs_filter, limits)
        left = limits.join(kept.groupBy("lang").count(), "lang", "left").withColumn("settled", F.expr(f"limit = 0 or count >= {best}"))
        left = stored(left.select("lang", "limit", F.coalesce("settled", F.lit(False)).alias("settled")), "limits")
        kept = kept.join(left.where("settled").select("lang"), "lang", "left_semi")
        done = kept if done is None else done.union(kept)
        limits = left.where("not settled").select("lang", F.floor(F.col("limit") / LOWERED).alias("limit"))
        if limits.isEmpty():
            break
    # All phrases that tie with the last one are still in; their words decide.
    tied = stored(done.withColumn("nth", F.rank().over(order)).where(F.col("nth") <= best).drop("nth"), "phrases")
    named = tied.join(texts_of(texts, tied), "key")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase"))
    total = words.where("key = 0").select("lang", F.col("f").alias("n"))
    result = named.withColumn("rank", rank).where(F.col("rank") <= best).join(total, "lang")
    return result.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
