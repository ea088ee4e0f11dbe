"""Corpus jobs over the tables of a folder: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import (
    bpe,
    language_model,
    lexical_search,
    licences,
    mixing,
    near_duplicates,
    order_minhash,
    personal_data,
    quality_model,
    quality_rules,
    repeated_text,
    tokenizer_alignment,
    warc,
)
from tripflow.plans.store import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return repeated_text.remove_repeated_text(_table(spark, tables_dir, "documents")).drop("kept")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encode_texts(_table(spark, tables_dir, "documents"), word_vocabulary(), with_ids=False)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model.fit_quality_model(docs, _table(spark, tables_dir, "labels"))
    return quality_model.score_quality(docs, model)


def licence_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are, or hold as a line, a known licence text."""
    return licences.scan_licences(_table(spark, tables_dir, "documents"), licences.known_licences(spark))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they are."""
    return order_minhash.fingerprint_edits(_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by word counts and by the language model."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item, by its words."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages, written to archives and read back."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/warc").write.parquet(f"{folder}/list")
    return warc.read_archives(spark.read.parquet(f"{folder}/list"), f"{folder}/warc")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their token pairs are."""
    return tokenizer_alignment.align_tokenizers(_table(spark, tables_dir, "documents"), *tokenizer_alignment.vocabulary_files())
