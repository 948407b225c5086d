"""Corpus jobs over the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm import (decontamination, minhash_dedup, ngram_join, quality, source_mix, substring_dedup, token_alignment, token_counts,
                          token_files, url_filter)
from vecframe.runtime import table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token ids in binary files, checked by reading them back."""
    return token_files.encoded_documents(table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by listed rules and rules mined from the quality of the pages' texts."""
    pages = table(spark, data_dir, "pages")
    weights = quality.train_quality_model(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    texts = pages.where("html is not null").select("url", url_filter.page_text(F.col("html")).alias("text"))
    judged = quality.judge_quality(texts, weights).select("row.url", F.when(F.col("kept"), "allow").otherwise("block").alias("verdict"))
    return url_filter.judge_urls(pages, judged)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words."""
    return decontamination.contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that also occur elsewhere."""
    return substring_dedup.passage_dedup_digest(table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return source_mix.mixture_report(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    vocabulary = token_counts.ranked_vocabulary(_tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document and which one is kept."""
    return minhash_dedup.near_duplicate_groups(table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual the links between them are."""
    return token_alignment.alignment_report(table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir),
                                            _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by shared 3-word shingles, found by an exact join."""
    return ngram_join.similar_documents(table(spark, data_dir, "documents"))
