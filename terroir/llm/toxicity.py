"""Toxicity grades by cumulative-link ordinal regression on sparse text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.words import Words, mixed, slices

#: Hashed word features, as a power of two.
FEATURE_BITS = 18
#: Labelled documents used for training at most; a fixed pseudorandom choice.
TRAINING_ROWS = 10_000


def features(texts: pa.Array, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different words and word stems of each text as hashed features: text position, feature, log(1 + count).

    A-Z count as a-z, and marks around a word are no part of it. A stem is a word's first four or
    five bytes; it catches inflected and compounded forms of one insult.
    """
    words = Words.of(texts, lower=True)
    starts, ends = words.starts.copy(), words.ends.copy()
    marks = np.zeros(256, dtype=bool)
    marks[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
    for _ in range(3):
        starts += (ends - starts > 1) & marks[words.data[starts]] if len(starts) else 0
        ends -= (ends - starts > 1) & marks[words.data[ends - 1]] if len(ends) else 0
    forms = [ends, np.minimum(ends, starts + 4), np.minimum(ends, starts + 5)]
    hashes = np.concatenate([mixed(Words(words.data, starts, e, words.first).hashes() + np.uint64(k)) for k, e in enumerate(forms)])
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    both, count = np.unique(np.tile(words.text_of, 3) << bits | buckets, return_counts=True)
    return both >> bits, both & ((1 << bits) - 1), np.log1p(count)


@dataclass
class SeverityModel:
    """Weights shared by all grades, and one ordered threshold between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, strength: np.ndarray) -> np.ndarray:
        """Probability that the grade exceeds each threshold: one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - strength[:, None], -50, 50)))


def fit(
    text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, size: int, rounds: int = 200, decay: float = 1e-3
) -> SeverityModel:
    """Fit the cumulative-link model by AdaGrad with soft-thresholded weights.

    For grade y and strength s = w.x, P(y > k) = sigmoid(s - t_k). The thresholds are kept in order
    by fitting their positive gaps. Weights that the data do not hold up stay exactly zero.
    """
    levels = int(grade.max()) if len(grade) else 0
    share = np.array([(grade > k).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    thresholds, weights = np.log(1 / share - 1), np.zeros(size)
    seen, slope_sum = np.full(size, 1e-8), np.full(levels, 1e-8)
    for _ in range(rounds):
        strength = np.bincount(text, weights=weights[feature] * value, minlength=len(grade))
        above = 1 / (1 + np.exp(np.clip(thresholds - strength[:, None], -50, 50)))
        padded = np.hstack([np.ones((len(grade), 1)), above, np.zeros((len(grade), 1))])
        rows = np.arange(len(grade))
        # d log P(y) / d s for P(y) = P(y > y-1) - P(y > y)
        pull = 1 - padded[rows, grade] - padded[rows, grade + 1]
        slope = np.bincount(feature, weights=pull[text] * value, minlength=size) / len(grade)
        seen += slope**2
        rate = 0.5 / np.sqrt(seen)
        weights += rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * decay, 0)
        chance = np.maximum(padded[rows, grade] - padded[rows, grade + 1], 1e-9)
        bend = above * (1 - above)
        moved = np.zeros(levels)
        for k in range(levels):
            moved[k] = ((grade == k) * bend[:, k] / chance - (grade == k + 1) * bend[:, k] / chance).mean()
        slope_sum += moved**2
        thresholds = np.maximum.accumulate(thresholds + 0.1 * moved / np.sqrt(slope_sum) + 1e-6 * np.arange(levels))
    return SeverityModel(weights, thresholds)


def grades(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, size: int, levels: int = 3) -> np.ndarray:
    """Severity grades 0 to ``levels`` from yes/no labels.

    Harmless texts have grade 0. Toxic ones are split by how many marker words they hold: words
    found in at least 2% of the toxic texts and 10 times as often there as in harmless ones.
    """
    bad = np.bincount(feature[toxic[text]], minlength=size) / max(toxic.sum(), 1)
    good = np.bincount(feature[~toxic[text]], minlength=size) / max((~toxic).sum(), 1)
    marker = (bad >= 0.02) & (bad >= 10 * good)
    found = np.bincount(text, weights=marker[feature], minlength=len(toxic))
    cuts = np.quantile(found[toxic], np.arange(1, levels) / levels) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, found, side="left"), 0)


def training_rows(documents: DataFrame, labels: DataFrame, rows: int, bits: int) -> pa.Table:
    """Features of at most ``rows`` labelled documents, made on the executors."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, feature, value = features(part.column("text"), bits)
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (feature.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), *lists], ["toxic", "feature", "value"])

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.expr("toxic > 0").alias("toxic"))
    return found.mapInArrow(run, "toxic boolean, feature array<int>, value array<float>").toArrow()


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, bits: int = FEATURE_BITS) -> SeverityModel:
    """Learn severity grades from the ``toxic`` labels of at most ``rows`` documents.

    Only features found in several toxic texts, and more often there than in harmless ones, take part.
    """
    table, size = training_rows(documents, labels, rows, bits).combine_chunks(), 1 << bits
    toxic = table["toxic"].to_numpy().astype(bool)
    if not toxic.any():
        return SeverityModel(np.zeros(size), np.array([np.inf]))
    lists = table["feature"].combine_chunks()
    text = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    feature, value = lists.flatten().to_numpy(), table["value"].combine_chunks().flatten().to_numpy()
    grade = grades(text, feature, toxic, size)
    bad = np.bincount(feature[toxic[text]], minlength=size)
    good = np.bincount(feature[~toxic[text]], minlength=size) / max((~toxic).sum(), 1)
    used = ((bad >= 3) & (bad / toxic.sum() > 1.5 * good))[feature]
    return fit(text[used], feature[used], value[used], grade, size)


def severity(documents: DataFrame, model: SeverityModel, alarm: float = 0.3) -> DataFrame:
    """Grade every document: ``doc_id``, ``expected_severity`` and ``is_toxic``.

    The expected severity is the sum of the chances to exceed each grade; ``is_toxic`` tells
    whether the chance of any toxicity is above ``alarm``. Null and empty texts have no features and
    get the severity of a text without any sign of toxicity. Repeated rows are graded alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    bits = len(model.weights).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                text, feature, value = features(part.column("text"), bits)
                above = model.above(np.bincount(text, weights=model.weights[feature] * value, minlength=part.num_rows))
                columns = [part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0] > alarm)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_severity", "is_toxic"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, expected_severity double, is_toxic boolean")


def severity_job(spark: SparkSession, root: str) -> DataFrame:
    """Severity of the whole ``documents`` table, learned from the ``labels`` table."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return severity(documents, train(documents, spark.read.parquet(f"{root}/labels.parquet")))
