"""Prepare a text corpus for training: select, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents``; the last returns the index of the token files it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from terroir.llm import contamination, mixing, quality, simhash, token_output
from terroir.llm.storage import stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good. Rows without a ``doc_id`` go."""
    kept = quality.resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text."""
    found = contamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token-id files and return their index."""
    return token_output.token_output(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", select_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
