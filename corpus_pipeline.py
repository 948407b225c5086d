"""From raw documents to token files: quality, near-duplicates, benchmark passages, source mix, encoding.

Each stage is a function of (spark, docs, data_dir) and works on what the stages
before it kept; its result is written before the next one starts. Labels and
benchmark items come from ``data_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vecframe.llm import decontamination, minhash_dedup, quality, source_mix, token_files
from vecframe.runtime import saved, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs, table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash_dedup.drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the mix of sources, repeated as often as they are taken."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, as read back: one row per document taken."""
    return token_files.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", keep_clean_of_benchmarks),
    ("mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
