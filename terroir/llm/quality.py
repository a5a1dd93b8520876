"""Quality selection by importance resampling against a target text distribution."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.storage import stored
from terroir.llm.words import Words, mixed, slices

#: Hash buckets of each generative model, as a power of two.
BUCKET_BITS = 16
#: Target documents used at most; a fixed pseudorandom choice of the labelled ones.
TARGET_ROWS = 20_000
#: Neutral n-grams added to every text, so that one or two words are too little evidence to reject it for a small difference.
NEUTRAL = 6
#: How strongly a text's mean log ratio weighs in the sampling, and how often a text as likely under both models is
#: drawn on average. Noise of the draws spans about 0.1 in the ratio.
SHARPNESS = 12.0
DRAWS = 150.0
#: Kinds of characters in a word: lower case, upper case, digits, sentence marks, other marks, non-ASCII.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[33:127] = 16
_KINDS[[ord(c) for c in ".,;:'-"]] = 8
_KINDS[ord("0") : ord("9") + 1] = 4
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[128:] = 32


def ngrams(texts: pa.Array, bits: int = BUCKET_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every text: the position of the text and the bucket of each n-gram.

    N-grams are single words, pairs of words, and runs of three word shapes. A shape tells which
    kinds of characters a word holds and whether it repeats the word before.
    """
    words = Words.of(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, text = words.hashes(), words.text_of
    follows = np.concatenate([[False], text[1:] == text[:-1]])
    before = np.where(follows, np.roll(hashes, 1), np.uint64(0))
    pairs = mixed(before * np.uint64(3) + hashes)
    shape = np.bitwise_or.reduceat(_KINDS[words.data], words.starts).astype(np.uint64)
    shape |= np.where(before == hashes, np.uint64(64), np.uint64(0))
    second = np.where(follows, np.roll(shape, 1), np.uint64(128))
    third = np.where(follows, np.roll(second, 1), np.uint64(128))
    runs = mixed(shape | second << np.uint64(8) | third << np.uint64(16) | np.uint64(1 << 24))
    buckets = np.concatenate([hashes, pairs, runs]) >> np.uint64(64 - bits)
    return np.tile(text, 3), buckets.astype(np.int64)


def ngram_counts(documents: DataFrame, bits: int = BUCKET_BITS) -> np.ndarray:
    """Counts of every bucket over all rows and over those with ``target`` true: two rows of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << bits), dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                text, buckets = ngrams(part.column("text"), bits)
                target = part.column("target").to_numpy(zero_copy_only=False).astype(bool)
                counts[0] += np.bincount(buckets, minlength=1 << bits)
                counts[1] += np.bincount(buckets[target[text]], minlength=1 << bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(1 << bits)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "every", "chosen"]
        )

    rows = documents.select("text", "target").mapInArrow(run, "bucket long, every long, chosen long")
    table = rows.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("chosen").alias("chosen")).toArrow()
    counts = np.zeros((2, 1 << bits))
    counts[:, table["bucket"].to_numpy()] = [table["every"].to_numpy(), table["chosen"].to_numpy()]
    return counts


def log_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of target over raw probability of every bucket.

    The raw counts are scaled to the target's total before smoothing, so rare n-grams tell nothing
    either way.
    """
    every, chosen = counts
    return np.log(chosen + smoothing) - np.log(every * (chosen.sum() / max(every.sum(), 1)) + smoothing)


def gumbel(ids: np.ndarray, seed: int) -> np.ndarray:
    """Standard Gumbel noise that depends on the id and the seed only, so reruns agree."""
    spread = mixed(ids.astype(np.int64).view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    return -np.log(-np.log(((spread >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)))


def importance(documents: DataFrame, weights: np.ndarray, sharpness: float, seed: int) -> DataFrame:
    """Add ``ngrams``, ``log_ratio`` (mean over the text's n-grams and ``NEUTRAL`` more) and ``key`` to the documents' ids.

    ``key`` is the tempered log importance weight plus Gumbel noise: the k largest keys are a
    sample of k documents without replacement in proportion to ``exp(sharpness * log_ratio)``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    bits = len(weights).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, buckets = ngrams(part.column("text"), bits)
                count = np.bincount(text, minlength=part.num_rows)
                total = np.bincount(text, weights=shared.value[buckets], minlength=part.num_rows)
                mean = total / (count + NEUTRAL)
                ids = part.column("doc_id")
                key = sharpness * mean + gumbel(ids.fill_null(-1).to_numpy(zero_copy_only=False), seed)
                columns = [ids, pa.array(count), pa.array(mean), pa.array(key)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ngrams", "log_ratio", "key"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ngrams long, log_ratio double, key double"
    )


def kth_largest(keys: DataFrame, column: str, k: int, bins: int = 1024) -> float:
    """The exact k-th largest value of a column, found by counting values in ever narrower bins."""
    value = F.col(column)
    low, high = keys.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((value - low) / width), F.lit(bins - 1)) if width else F.lit(0)
        inside = keys.where((value >= low) & (value <= high)).groupBy(place.alias("bin"))
        rows = inside.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for row in sorted(rows, key=lambda r: -r.high):
            if row.n >= k:
                break
            k -= row.n
        if len(rows) == 1 and (row.low, row.high) == (low, high):
            return high
        low, high = row.low, row.high
    return high


def sampled(scored: DataFrame, sharpness: float = SHARPNESS, draws: float = DRAWS) -> DataFrame:
    """Draw documents in proportion to their importance: the rows of ``scored`` with the k largest keys.

    Keys of :func:`importance` put documents in the order in which drawing with replacement meets them
    first. Drawing goes on until a document with ratio zero has come up ``draws`` times on average; k is the number of
    different documents that this is expected to reach.
    """
    missed = F.exp(-draws * F.exp(sharpness * F.col("log_ratio")))
    k = round(scored.agg(F.sum(1 - missed)).first()[0] or 0)
    return scored.where(F.col("key") >= kth_largest(scored, "key", k)) if k else scored.where("false")


def resample(
    documents: DataFrame,
    labels: DataFrame,
    sharpness: float = SHARPNESS,
    draws: float = DRAWS,
    target_rows: int = TARGET_ROWS,
    seed: int = 7,
) -> DataFrame:
    """Keep the documents that resemble texts labelled as good: ``(doc_id, log_ratio, key)``.

    Two hashed n-gram models are counted: one over all documents, one over the target, which is
    the documents labelled ``quality = 1`` (at most ``target_rows`` of them, chosen by a hash of
    their id). A document's importance is the mean log ratio of the two over its n-grams. Gumbel
    top-k then samples by importance (:func:`sampled`). With the given settings texts like the target are
    practically always drawn, unlike ones hardly ever, and those in between by chance.

    Texts that are null or have no words are never kept. Repeated rows get equal keys and are
    kept or dropped together. Without target documents or without documents the result is empty.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    target = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows).withColumn("target", F.lit(True))
    marked = documents.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left")
    counts = ngram_counts(marked.select("text", F.coalesce("target", F.lit(False)).alias("target")))
    scored = stored(importance(documents, log_ratios(counts), sharpness, seed), "importance").where("ngrams > 0")
    return sampled(scored if counts[1].any() else scored.where("false"), sharpness, draws).select("doc_id", "log_ratio", "key")


def resample_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents worth keeping, from the whole ``documents`` and ``labels`` tables."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
