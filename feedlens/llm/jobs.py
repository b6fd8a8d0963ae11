"""Corpus jobs over the tables of a folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import filter_audit, fingerprints, licenses, line_dedup, mixing, near_dedup, packing, quality_model, quality_rules, substring_dedup, token_files, word_codec
from feedlens.storage import checkpoint_dir

#: Weights dealt to the sources by name, over and over.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes of each document."""
    rows = mixing.fair_schedule(documents(spark, data_dir), mixing.repeating_weights(SOURCE_WEIGHTS), share=1.5, max_epochs=2)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "virtual_finish")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that learned from four fifths of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = quality_model.train_quality_model(docs, labels)
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", quality_model.held_out_row(F.col("doc_id")).alias("held_out"), "score", "predicted")


def tokenized_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tokenized corpus and read every document's place and checksum back from the files."""
    out_dir = out_dir or f"{checkpoint_dir(spark)}/token_files/{uuid.uuid4().hex}"
    written = token_files.write_token_files(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), out_dir, end_id=1)
    return token_files.read_token_files(written)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return quality_rules.judge(documents(spark, data_dir))


def passage_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the multi-line passages that other documents hold as well."""
    return line_dedup.remove_repeated_passages(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and verdict of every document, by 4-word shingles at a similarity of 0.8."""
    return near_dedup.near_duplicates(documents(spark, data_dir), n_words=4, threshold=0.8)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every text and how it moves when a quarter of the text is replaced."""
    return fingerprints.fingerprint_stability(documents(spark, data_dir))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or whose notices it holds."""
    return licenses.scan_licenses(documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 20-word passages that occur earlier."""
    return substring_dedup.remove_repeated_substrings(documents(spark, data_dir), window=20)


def recoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's ids and of the text decoded from them."""
    coded = word_codec.recode_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five corpus filters remove from each source in every order, and the labelled documents lost."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return filter_audit.audit_filters(documents(spark, data_dir), labels)
