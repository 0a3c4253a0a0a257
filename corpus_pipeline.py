"""Turns raw documents into token ids for training, in five steps.

Toxic documents go; passages that repeat across documents are cut; one document
of each group of near duplicates stays; documents that hold benchmark passages
go; the rest is encoded with two sampled segmentations each. Every step but the
last returns the columns of 'documents'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import contamination, near_duplicates, passages, queries, segmentation, toxicity
from recordflow.llm.texts import quoted
from recordflow.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    scored = toxicity.score_toxicity(docs, queries.learn_toxicity(spark, sf_dir), "__toxicity")
    return scored.where("__toxicity < 0.5").drop("__toxicity")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; 'n_chars' follows the text."""
    cut = passages.remove_repeated_passages(docs)
    length = F.when(F.col("removed_bytes") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).drop("removed_bytes")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints differ in at most 4 bits."""
    return near_duplicates.keep_one(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than one word in twenty inside a benchmark window."""
    found = contamination.find_contamination(docs, queries.table(spark, sf_dir, "benchmark"))
    return found.where(~contamination.is_contaminated()).select(*quoted(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct sampled lists of piece ids per document, checked by decoding."""
    return segmentation.sample_segmentations(docs, queries.vocabulary_file(), samples=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of 'sf_dir'; each result is written before the next step reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = materialize(step(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
