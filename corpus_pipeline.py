"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir), where docs are the documents its predecessor kept, and
returns the documents it keeps; the last returns where each piece of them is packed. ``run`` writes
each stage's result as Parquet under the shared checkpoint folder and reads it again for the next, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import jobs, line_dedup, mixing, near_dedup, packing, quality_model
from feedlens.llm.common import SPACES
from feedlens.storage import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = quality_model.train_quality_model(docs, labels)
    return quality_model.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without multi-line passages that occur before; those that held nothing else go."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    something = F.coalesce(F.btrim("text", F.lit(SPACES)) != "", F.lit(False))
    kept = cleaned.where((F.col("n_removed_lines") == 0) | something)
    changed = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed.cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    groups = near_dedup.near_duplicates(docs, n_words=5, threshold=0.8)
    gone = groups.where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: sources by weight, documents up to twice, in the order of the mix."""
    return mixing.mix_sources(docs, mixing.repeating_weights(jobs.SOURCE_WEIGHTS), share=1.5, max_epochs=2)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents of the mix, packed into sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_passages),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = jobs.documents(spark, data_dir)
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
