"""Benchmark texts inside documents, found by counting q-grams on diagonals and aligning."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.words import mixed, slices

#: Characters of a q-gram, and edits allowed as a share of a benchmark text's length.
Q = 8
EDITS = 0.06
#: Benchmark characters searched for in one pass over the documents; bounds what each task holds.
PASS_CHARS = 4_000_000

_TABLE_BITS = 22
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Characters:
    """Texts as one array of code points: lower case, and each run of white space as one space.

    Text t is ``codes[first[t]:first[t + 1]]``; ``place`` is each character's place in its own text
    before white space was joined.
    """

    codes: np.ndarray
    first: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Characters:
        low = pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), ""))
        first = np.concatenate([[0], np.cumsum(pc.utf8_length(low).to_numpy(zero_copy_only=False), dtype=np.int64)])
        codes = np.frombuffer("".join(low.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        blank = (codes <= 32) | (codes == 0xA0)
        again = np.zeros(len(codes), dtype=bool)
        again[1:] = blank[1:] & blank[:-1]
        again[first[:-1][first[:-1] < len(codes)]] = False
        kept = np.flatnonzero(~again)
        places = kept - np.repeat(first[:-1], np.diff(np.searchsorted(kept, first)))
        return cls(np.where(blank, np.uint32(32), codes)[kept], np.searchsorted(kept, first), places)

    def qgrams(self) -> np.ndarray:
        """Hash of the ``Q`` characters from each position on; those at a text's end reach over it."""
        h, step = np.concatenate([self.codes, np.zeros(Q, np.uint32)]).astype(np.uint64), 1
        factor = _BASE
        while step < Q:
            h[:-step] = h[:-step] * np.uint64(factor) + h[step:]
            factor, step = factor * factor % (1 << 64), 2 * step
        return mixed(h[: len(self.codes)])


def counting(times: np.ndarray) -> np.ndarray:
    """0 to ``n - 1`` for each n of ``times``, one after the other."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)


def runs(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where runs begin in ``place``: equal keys at most ``Q`` places apart form one run.

    Ordinary text does not repeat a q-gram so soon, but rules of dashes and other short patterns do it all along.
    """
    return np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(place) > Q)])[: len(key)])


class Benchmark:
    """Q-gram index of benchmark texts, with each text's edit budget."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        chars = Characters.of(pa.array(texts, pa.string()))
        self.texts = [chars.codes[a:b] for a, b in zip(chars.first, chars.first[1:])]
        length = np.array([len(t) for t in self.texts])
        self.length = length
        # Each edit destroys Q q-grams at most: what is left of length - Q + 1 must stay above zero.
        self.budget = np.minimum((EDITS * length).astype(int), np.maximum(length // Q - 1, 0))
        self.least = length - Q + 1 - Q * self.budget
        self.step = int(self.budget.max(initial=0)) + 1
        start = np.concatenate([np.arange(a, max(a, b - Q + 1)) for a, b in zip(chars.first, chars.first[1:])] or [np.zeros(0, int)]).astype(int)
        text = np.searchsorted(chars.first, start, side="right") - 1
        hashes = chars.qgrams()[start] if len(start) else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        values, kind = np.unique(hashes[order], return_inverse=True)
        # Runs of one q-gram in one text: its first offset, how far it reaches and how many q-grams it holds.
        first = runs(kind * len(texts) + text[order], start[order])
        last = np.append(first[1:], len(order))[: len(first)] - 1
        self.text, self.offset = text[order][first], (start - chars.first[text])[order][first] if len(start) else start
        self.reach, self.held = start[order][last] - start[order][first] + 1, last - first + 1
        self.hashes, (self.begin, self.times) = values, np.unique(kind[first], return_index=True, return_counts=True)[1:]
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def regions(self, chars: Characters) -> np.ndarray:
        """Candidate regions ``(document, text, first diagonal)`` that share enough q-grams.

        An alignment within the budget stays within budget + 1 neighbouring diagonals, so it lies
        whole in one of the bands, which are twice as wide as their distance. A band can cross many
        short documents; each counts only the q-grams that start in it. Runs of one q-gram are counted
        as a whole, and each q-gram of the text once for a run, not once for every place of the run.
        """
        if not len(self.hashes) or not len(chars.codes):
            return np.zeros((0, 3), np.int64)
        grams = chars.qgrams()
        place = np.flatnonzero(self.table[grams >> np.uint64(64 - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, grams[place]), len(self.hashes) - 1)
        hit = self.hashes[at] == grams[place]
        place, at = place[hit], at[hit]
        document = np.searchsorted(chars.first, place, side="right") - 1
        order = np.argsort(at, kind="stable")
        place, at, document = place[order], at[order], document[order]
        first = runs(at * len(chars.first) + document, place)
        reach = place[np.append(first[1:], len(place))[: len(first)] - 1] - place[first] + 1
        place, at, document = place[first], at[first], document[first]

        times = self.times[at]
        entry = np.repeat(self.begin[at], times) + counting(times)
        document, reach, text = np.repeat(document, times), np.repeat(reach, times), self.text[entry]
        # Diagonals count over all documents of the slice; the shift keeps them positive.
        shift, step = int(self.length.max()), self.step
        diagonal = np.repeat(place, times) - self.offset[entry] + shift
        low, high = (diagonal - self.reach[entry] + 1) // step, (diagonal + reach - 1) // step
        times = high - low + 2
        band = np.repeat(low - 1, times) + counting(times)
        pair = np.repeat(np.arange(len(times)), times)
        ahead = diagonal[pair] - band * step
        inside = np.minimum(self.reach[entry][pair], ahead + reach[pair]) - np.maximum(ahead - 2 * step + 1, 0)
        bands = int(band.max(initial=0)) + 2
        key = (document[pair] * bands + band + 1) * len(self.texts) + text[pair]
        key, which = np.unique(key, return_inverse=True)
        count = np.bincount(which, np.minimum(inside, self.held[entry][pair]), len(key))
        text, key = key % len(self.texts), key // len(self.texts)
        enough = count >= self.least[text]
        document, band, text = key[enough] // bands, key[enough] % bands - 1, text[enough]
        return np.stack([document, text, band * step - shift], axis=1)

    def stretch(self, chars: Characters, document: int, text: int, start: int) -> tuple[np.ndarray, int, int]:
        """What an alignment in the band sees: the document's characters from ``start`` on (-1 outside of it), and
        where the document begins and ends, counted from ``start``."""
        low, high = int(chars.first[document]), int(chars.first[document + 1])
        codes = np.full(len(self.texts[text]) + 2 * self.step + 1, -1, dtype=np.int64)
        a, b = max(start, low), min(start + len(codes), high)
        codes[a - start : max(b, a) - start] = chars.codes[a : max(b, a)]
        return codes, max(low - start, 0), min(high - start, len(codes))

    def align(self, text: int, codes: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
        """Fewest edits that turn the text into a part of a :meth:`stretch`.

        Returns the edits and the part (from, to). Row i of the table holds the costs of the first i
        characters against parts that end on each diagonal of the band.
        """
        pattern, width, far = self.texts[text], 2 * self.step + 1, 1 << 20
        exact = np.lib.stride_tricks.sliding_window_view(codes[: len(pattern) + width - 1], len(pattern))
        whole = np.flatnonzero((exact == pattern).all(axis=1))
        if len(whole):
            return 0, int(whole[0]), int(whole[0]) + len(pattern)
        lanes = np.arange(width)
        cost = np.where((lanes >= low) & (lanes <= high), 0, far)
        begin = lanes.copy()
        for i, code in enumerate(pattern):
            same = codes[i : i + width]
            diagonal = cost + np.where(same == code, 0, np.where(same < 0, far, 1))
            skip, skip_begin = np.append(cost[1:] + 1, far), np.append(begin[1:], 0)
            best, begin = np.minimum(diagonal, skip), np.where(skip < diagonal, skip_begin, begin)
            # An added document character moves one diagonal up at the cost of one edit.
            level = (best - lanes) * width + lanes
            source = np.minimum.accumulate(level) % width
            cost, begin = best[source] + lanes - source, begin[source]
        end = int(np.argmin(cost))
        return int(cost[end]), int(begin[end]), min(end + len(pattern), high)

    def matches(self, texts: pa.Array) -> list[tuple[int, object, int, int, int]]:
        """``(document, item id, edits, from, to)`` of every text found, once for each document.

        Bands that see the same characters, as inside a long rule, are aligned once.
        """
        chars, best, aligned = Characters.of(texts), {}, {}
        for document, text, start in self.regions(chars).tolist():
            if best.get((document, text), (1,))[0] == 0:
                continue
            codes, low, high = self.stretch(chars, document, text, start)
            seen = text, low, high, hashlib.sha256(codes).digest()
            if seen not in aligned:
                aligned[seen] = self.align(text, codes, low, high)
            edits, a, b = aligned[seen]
            if edits <= self.budget[text]:
                found = edits, start + a, start + b
                best[document, text] = min(found, best.get((document, text), found))
        return [
            (d, self.ids[t], edits, int(chars.place[a]), int(chars.place[b - 1]) + 1)
            for (d, t), (edits, a, b) in best.items()
        ]


def passes(benchmark: DataFrame, limit: int) -> Iterator[Benchmark]:
    """Read the benchmark in parts of about ``limit`` characters, one after the other."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") >= Q).distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= limit:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Benchmark(ids, texts)


def contaminated(documents: DataFrame, benchmark: DataFrame, pass_chars: int = PASS_CHARS) -> DataFrame:
    """Documents that contain a benchmark text with few edits.

    Returns ``doc_id``, ``item_id``, ``edits`` and the stretch of the document's lower-case text (``from_char``,
    ``to_char``), one row for each document row and item. Case and runs of white space are ignored;
    up to ``EDITS`` of an item's characters may be changed, added or missing. By the q-gram lemma, an
    item of m characters with k edits still shares m - Q + 1 - kQ q-grams with the stretch, on
    neighbouring diagonals; only such bands are aligned. Items that are null or shorter than ``Q``
    characters are left out, null and empty documents contain nothing. The benchmark is searched in
    parts of bounded size, one pass over the documents each.
    """
    schema = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int, from_char long, to_char long"
    rows = documents.select("doc_id", "text")
    found = documents.sparkSession.createDataFrame([], schema)
    for part in passes(benchmark, pass_chars):
        found = found.union(rows.mapInArrow(searcher(documents.sparkSession.sparkContext.broadcast(part)), schema))
    return found


def searcher(shared):
    """The task that looks for one part of the benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = shared.value.matches(part.column("text"))
                if found:
                    document, item, edits, start, end = zip(*found)
                    columns = [part.column("doc_id").take(pa.array(document)), pa.array(item), pa.array(edits, pa.int32()), pa.array(start), pa.array(end)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "from_char", "to_char"])

    return run


def contaminated_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark texts in the whole ``documents`` table."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
