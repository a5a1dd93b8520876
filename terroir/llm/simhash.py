"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.components import components
from terroir.llm.storage import stored

#: Seed of XXH64; a fingerprint bit needs more than half of the shingles' hash bits.
SEED = 42
#: Fingerprints compared at once in a block; larger blocks are split and compared part by part.
PART_ROWS = 200_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, A-Z taken as a-z; 0 for a text without words.

    A text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fp)`` of every row of ``documents``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            fp = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), fp], ["doc_id", "fp"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def blocks_of(max_bits: int) -> list[int]:
    """Masks such that fingerprints at ``max_bits`` or fewer differing bits agree under one.

    The 64 bits are cut into ``max_bits + 2`` pieces; differing bits touch all but two pieces
    at most, so the pair agrees on two whole pieces. Each mask holds two pieces.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    pieces = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    return [p | q for p, q in combinations(pieces, 2)]


def chain_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would.

    Searches breadth-first from each fingerprint not yet reached and compares only with those
    not yet reached, so a tight group costs one comparison each, and n values give below n links.
    """
    links, left = [], prints
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count(left ^ todo[-1]) <= max_bits
            at = todo.pop()
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                todo += list(found)
                left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = 4, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has one row for each different fingerprint ``fp``. Every fingerprint goes to its
    blocks; within a block the Hamming distance is checked. A block of over ``part_rows``
    fingerprints is dealt into parts, and every pair of parts is compared in a task of its own,
    so no task holds more than two parts.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in blocks_of(max_bits)]
    keyed = prints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "block")
    )
    sizes = keyed.groupBy("mask", "block").count().where("count > 1")
    parts = F.ceil(F.col("count") / part_rows).cast("int")
    dealt = keyed.join(sizes, ["mask", "block"]).select(
        "mask", "block", "fp", parts.alias("parts"), F.pmod(F.xxhash64("fp"), parts).cast("int").alias("part")
    )
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("mask", "block", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "fp"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            values = batch.column("fp").to_numpy().view(np.uint64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(tasks)) + 1, [len(tasks)]])
            links = []
            for start, end in zip(cuts.tolist(), cuts[1:].tolist()):
                if start == end:
                    continue
                if tasks[start] != task:
                    if held:
                        links += chain_links(np.concatenate(held), max_bits)
                    task, held = tasks[start], []
                held.append(values[start:end])
            yield rows_of(links)
        if held:
            yield rows_of(chain_links(np.concatenate(held), max_bits))

    def rows_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])

    return pairs.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked.

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of ``max_bits`` or fewer
    differing bits. Texts without words have fingerprint zero and are linked like any other;
    equal texts share a fingerprint and so a group. Rows with a null ``doc_id`` are kept and
    take the group's smallest known id (null if it has none). Other columns are ignored, an
    empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(near_links(distinct.select("fp"), max_bits))
    named = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    named = stored(named, "fingerprints")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
