"""Remove word sequences that occur earlier in the corpus, found by level-wise doubling.

A sequence of 20 words can only repeat if the shorter ones inside it do. The search starts with
short windows and doubles their length: each window of the final length names one shorter window
inside it, the one with the smallest hash, so equal windows name equal ones. Final windows whose
named window is found once only are dropped; the others go on to twice the length, until the
full length is reached or no candidate survives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.llm.words import Words, mixed, powers, slices

WINDOW = 20
#: Length of the first, shortest windows.
FIRST = 5
#: Bits of the filter of repeated windows that each level hands to the next: 32 MB whatever the
#: size of the corpus. A fuller filter lets more candidates through to the exact last level.
FILTER_BITS = 28

_STEP = 0xD1342543DE82EF95


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(_STEP, len(words))[: len(words)], out=total[1:])
    starts = max(len(words) - length + 1, 0)
    inverse = powers(pow(_STEP, -1, 1 << 64), len(words))[:starts]
    return mixed((total[length : length + starts] - total[:starts]) * inverse)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours, in a logarithmic number of steps."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def digest(words: list[bytes]) -> str:
    """SHA-256 of the words joined by one space."""
    return hashlib.sha256(b" ".join(words)).hexdigest()


class Candidates:
    """The windows of a slice of texts that may repeat, after the levels in ``filters``."""

    def __init__(self, texts: pa.Array, window: int, filters: dict[int, np.ndarray]):
        self.words, self.window = Words.of(texts), window
        self.hashes = self.words.hashes()
        count = max(len(self.hashes) - window + 1, 0)
        text = self.words.text_of
        self.alive = text[:count] == text[len(text) - count :]
        for length, bits in filters.items():
            named = sliding(window_hashes(self.hashes, length), window - length + 1, np.minimum)
            place = named >> np.uint64(64 - FILTER_BITS)
            self.alive &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def named(self, length: int) -> np.ndarray:
        """Hashes of the windows of ``length`` words that surviving windows name, at each place once."""
        if not self.alive.any():
            return np.zeros(0, np.uint64)
        inner, width = window_hashes(self.hashes, length), self.window - length + 1
        least = np.where(self.alive, sliding(inner, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, np.uint64)
        return inner[inner == sliding(np.concatenate([edge, least, edge]), width, np.maximum)]


def repeated(documents: DataFrame, window: int, length: int, filters) -> np.ndarray | None:
    """Filter of the named windows of ``length`` words that occur more than once; None if none does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Candidates(part.column("text"), window, filters.value).named(length)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    seen = documents.select("text").mapInArrow(run, "hash long").groupBy("hash").count().where("count > 1")
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    chunks = seen.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = chunks.toArrow()
    if not table.num_rows:
        return None
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for chunk, part in zip(table["chunk"].to_pylist(), table["bits"]):  # chunks count from 1
        bits[(chunk - 1) * 4096 : chunk * 4096] = np.frombuffer(part.as_buffer(), np.uint8)
    return bits


def covered(starts: np.ndarray, words: int, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    change = np.zeros(words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + window, words), -1)
    return np.cumsum(change[:-1]) > 0


def repeats_within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which windows have an equal one before them in the same text."""
    order = np.lexsort((hashes, text))
    same = (np.diff(hashes[order]) == 0) & (np.diff(text[order]) == 0)
    later = np.zeros(len(hashes), dtype=bool)
    later[order[1:][same]] = True
    return later


def surviving_windows(documents: DataFrame, window: int, filters) -> DataFrame:
    """Full-length windows left after all levels, the first of its kind in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Candidates(part.column("text"), window, filters.value)
                place = np.flatnonzero(found.alive)
                hashes, text = window_hashes(found.hashes, window)[place], found.words.text_of[place]
                first = ~repeats_within(hashes, text)
                place, hashes, text = place[first], hashes[first], text[first]
                # 32 more bits from another hash of the same words tell apart what one hash mixes up.
                check = window_hashes(mixed(found.hashes + np.uint64(1)), window)[place] >> np.uint64(32)
                start = (place - found.words.first[text]).astype(np.int32)
                row = pa.array(text)
                columns = [pa.array(hashes.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)), part.column("doc_id").take(row), part.column("version").take(row), pa.array(start)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "check", "doc_id", "version", "start"])

    return documents.mapInArrow(run, "hash long, check int, doc_id long, version int, start int")


def marked_texts(documents: DataFrame, window: int, filters) -> DataFrame:
    """One row for each document: its final result if nothing in it can repeat, else its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Candidates(part.column("text"), window, filters.value) if filters else None
                open_texts = set(found.words.text_of[np.flatnonzero(found.alive)].tolist()) if found else set()
                raw = part.column("text").cast(pa.binary()).to_pylist()
                words = [(text or b"").split() for text in raw]
                kept = [None if i in open_texts else digest(w) for i, w in enumerate(words)]
                left = [text if i in open_texts else None for i, text in enumerate(raw)]
                columns = [part.column("doc_id"), part.column("version"), pa.array([len(w) for w in words], pa.int64()), pa.array(kept, pa.string()), pa.array(left, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "n_words", "kept_sha256", "left"])

    return documents.mapInArrow(run, "doc_id long, version int, n_words long, kept_sha256 string, left binary")


def without_repeats(documents: DataFrame, window: int = WINDOW, first: int = FIRST) -> DataFrame:
    """Remove every word that lies in a window of words found earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same document; a null
    ``doc_id`` comes last. Windows are judged on the input. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_text`` (the kept words joined by one space; null if nothing was removed)
    and its ``kept_sha256``; one row for each row of ``documents``. Null texts have no words, texts
    shorter than a window lose none, and rows that repeat a document whole are not earlier than
    each other. ``window`` must be ``first`` times a power of two.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select("doc_id", "text", F.hash("text").alias("version"))
    length, filters, shared = first, {}, context.broadcast({})
    while length < window:
        bits = repeated(rows, window, length, shared)
        if bits is None:
            shared = None
            break
        filters = filters | {length: bits}
        shared = context.broadcast(filters)
        length *= 2
    if shared is None:
        later = documents.sparkSession.createDataFrame([], "id long, nth int, starts array<int>")
    else:
        order = Window.partitionBy("hash", "check").orderBy(F.col("doc_id").asc_nulls_last(), "start")
        later = surviving_windows(rows, window, shared).withColumn("rank", F.rank().over(order)).where("rank > 1")
        later = later.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("nth")).agg(F.collect_list("start").alias("starts"))
    texts = marked_texts(rows, window, shared)
    joined = texts.join(later, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("nth")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, texts = [], [], []
            for row in zip(*(batch.column(c) for c in ("left", "starts", "kept_sha256"))):
                left, starts, done = (x.as_py() if i != 1 else x for i, x in enumerate(row))
                if left is None:
                    removed.append(0)
                    kept.append(done)
                    texts.append(None)
                    continue
                words = left.split()
                hashes = window_hashes(Words.of(pa.array([left])).hashes(), window)
                again = np.flatnonzero(repeats_within(hashes, np.zeros(len(hashes), np.int8)))
                if starts.is_valid:
                    again = np.concatenate([again, starts.values.to_numpy()])
                gone = covered(again, len(words), window)
                removed.append(int(gone.sum()))
                words = [w for w, g in zip(words, gone.tolist()) if not g]
                kept.append(digest(words))
                texts.append(b" ".join(words).decode() if gone.any() else None)
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return joined.select("doc_id", "n_words", "kept_sha256", "left", "starts").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


def without_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages of 20 words or more from the whole ``documents`` table."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("kept_text")
