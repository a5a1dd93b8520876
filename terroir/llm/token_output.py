"""Token-id output: concatenated id arrays with Elias-Fano coded document boundaries.

The files are Parquet, one row for each block of about ``BLOCK_TOKENS`` ids:

* ``part``, ``block``: the order of the blocks; documents lie in ascending ``doc_id`` order;
* ``doc_ids``: the documents of the block; none is split over blocks;
* ``ids``: their token ids one after the other, little-endian, ``width`` bytes each;
* ``count``, ``low_bits``, ``low``, ``high``, ``samples``: the end of each document within ``ids``
  as an Elias-Fano code (:mod:`terroir.llm.elias_fano`), so any document is found without a table
  of offsets.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from terroir.llm.elias_fano import EliasFano
from terroir.llm.words import slices
from terroir.session import fresh_dir

BLOCK_TOKENS = 1 << 20
#: A space beside another white character. It begins with a plain character, which is searched for fast.
BESIDE_WHITE = re.compile(r" (?:\s|(?<=\s ))")
#: Runs of letters, digits and marks, and single line ends, are always cut from each other. Apostrophes, more white
#: characters and rarer letters follow other rules, and added tokens hold a "<": words with one of these are left whole.
PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]++|[0-9]++|[!-&(-/:;=-@\[-`{-~]++|\n")
SIMPLE = re.compile(r"[!-&(-;=-~\nÀ-ÖØ-öø-ɏ]+")
#: The characters by which byte-level vocabularies show bytes.
HIDDEN = [*range(33), *range(127, 161), 173]
SHOWN = {b: b for b in range(256)} | {b: 256 + n for n, b in enumerate(HIDDEN)}
#: Ids of so many different words are kept by each worker.
KEPT_WORDS = 1_000_000

BLOCKS = (
    "part int, block int, doc_ids array<long>, tokens long, width int, ids binary,"
    " count int, low_bits int, low binary, high binary, samples binary"
)


class KeptIds(dict):
    """Ids by text, worked out when first asked for and kept while there is room."""

    def __init__(self, ids_of: Callable[[str], bytes]):
        super().__init__()
        self.ids_of, self.missed = ids_of, 0

    def __missing__(self, text: str) -> bytes:
        ids = self.ids_of(text)
        if len(self) < KEPT_WORDS and len(text) <= 64:
            self[text] = ids
        else:
            self.missed += 1
        return ids

    def renew(self) -> None:
        """Start anew if as many texts were missing as there is room for."""
        if self.missed >= KEPT_WORDS:
            self.clear()
            self.missed = 0


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word once.

    Such a tokenizer never joins characters across a single space between two visible
    characters, so texts can be cut there and the ids of each piece be reused. New words are
    cut further by the tokenizer's own rule: a word with a comma has the ids of the word and of the comma.
    """

    _kept: dict[str, WordEncoder] = {}

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(content)
        rule, size = self.tokenizer.pre_tokenizer, self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.tokenize, self.raw = self.tokenizer.model.tokenize, [i.to_bytes(self.dtype.itemsize, "little") for i in range(size)]
        self.by_parts = isinstance(rule, ByteLevel) and rule.use_regex and self.tokenizer.normalizer is None
        self.by_parts &= all("<" in t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.words, self.parts, self.beginnings = KeptIds(self.word), KeptIds(self.part), KeptIds(lambda text: self.plain(text))

    @classmethod
    def shared(cls, content: str) -> WordEncoder:
        """One encoder for all tasks of a worker process."""
        encoder = cls._kept.setdefault(content, None) or cls(content)
        cls._kept[content] = encoder
        for kept in (encoder.words, encoder.parts, encoder.beginnings):
            kept.renew()
        return encoder

    def plain(self, text: str) -> bytes:
        """Ids of a text, encoded as a whole."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def part(self, part: str) -> bytes:
        """Ids of a part that the tokenizer's rule cuts no further."""
        return self.joined(part.encode().decode("latin-1").translate(SHOWN))

    def joined(self, shown: str) -> bytes:
        """Ids of a part in the characters of the vocabulary."""
        raw = self.raw
        return b"".join([raw[t.id] for t in self.tokenize(shown)])

    def word(self, word: str) -> bytes:
        """Ids of a word that follows a space."""
        if self.by_parts:
            if word.isascii() and word.isalpha():
                return self.joined("Ġ" + word)
            if SIMPLE.fullmatch(word) and "\n\n" not in word:
                first, *rest = PARTS.findall(word)
                return self.words[first] + b"".join([self.parts[p] for p in rest]) if rest else self.part(" " + word)
        return self.plain(" " + word)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text, as bytes; a null text is an empty one."""
        found, known = [], self.words.__getitem__
        for text in texts:
            text = text or ""
            if BESIDE_WHITE.search(text) or text[:1].isspace() or text[-1:].isspace():
                first, *rest = re.split(r"(?<=\S) (?=\S)", text)
            else:
                first, *rest = text.split(" ")
            found.append(self.beginnings[first] + b"".join(map(known, rest)))
        return found


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` to each document and write the blocks below ``path``.

    Rows are dealt over the tasks by ranges of ``doc_id``, so each task writes a consecutive part.
    Rows with a null ``doc_id`` come first; repeated rows are written each time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, block = WordEncoder.shared(content.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.dtype).tobytes()
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for rows in slices(batch):
                for doc_id, raw in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(raw + end)
                    size += len(ids[-1])
                    if size >= BLOCK_TOKENS * encoder.dtype.itemsize:
                        yield packed(part, block, doc_ids, ids, encoder.dtype)
                        doc_ids, ids, size, block = [], [], 0, block + 1
        if ids:
            yield packed(part, block, doc_ids, ids, encoder.dtype)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "zstd").parquet(path)


def packed(part: int, block: int, doc_ids: list, ids: list[bytes], dtype: np.dtype) -> pa.RecordBatch:
    """One block as a row of the file format."""
    ends = np.cumsum([len(x) // dtype.itemsize for x in ids])
    code = EliasFano.of(ends)
    row = {"part": part, "block": block, "doc_ids": doc_ids, "tokens": int(ends[-1]), "width": dtype.itemsize}
    row |= {"ids": b"".join(ids), **vars(code)}
    types = {"doc_ids": pa.list_(pa.int64()), "tokens": pa.int64()} | dict.fromkeys(["ids", "low", "high", "samples"], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.int32())) for k, v in row.items()], list(row))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the blocks back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                code = EliasFano(*(row[k] for k in ("count", "low_bits", "low", "high", "samples")))
                ends = code.values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = memoryview(np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                fixed = [pa.array(np.full(len(ends), row[k], np.int32)) for k in ("part", "block")]
                columns = [*fixed, pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(run, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("part", "block", "tokens")
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("all"))
    earlier = F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.withColumn("before", before).join(parts.select("part", earlier.alias("earlier")), "part")
    return found.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("earlier") + F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_output(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' token ids to a new folder on shared storage and index what was written."""
    path = fresh_dir(documents.sparkSession, "tokens")
    write_tokens(documents, tokenizer_file, path)
    return read_tokens(documents.sparkSession, path)


def token_output_job(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the whole ``documents`` table, with the vocabulary file in ``$TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_output(spark.read.parquet(f"{root}/documents.parquet"), file)
