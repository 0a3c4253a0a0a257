"""The text operators applied to the stored tables, with production parameters.

Each function takes a session and the folder of the tables and returns a lazy
result over every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import alignment, contamination, language_model, main_text, near_duplicates, passages, quality, segmentation, toxicity, vector_codes, vector_search


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(parts: int) -> Column:
    """True for the share of documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def vocabulary_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file in 'folder', by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def learn_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    docs = table(spark, folder, "documents")
    marked = docs.where(~held_out(5)).join(table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    return toxicity.fit(docs, marked)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out, its toxicity from 0 to 1, and the decision at one half."""
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), learn_toxicity(spark, folder), "score", ["doc_id"])
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with passages that an earlier document holds already cut from its text."""
    return passages.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: SimHash fingerprint of its 4-word shingles and its group of near duplicates."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the benchmark items they come from."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"),
    )


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: two distinct sampled segmentations of its text into vocabulary pieces."""
    return segmentation.sample_segmentations(table(spark, folder, "documents"), vocabulary_file(), samples=2)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    return vector_search.best_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5).select("query_id", "rank", "vec_id", "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log10 probability of its text under the class-based model and a unigram model."""
    scored = language_model.score_texts(table(spark, folder, "documents"), ~held_out(10))
    return scored.withColumn("held_out", held_out(10)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out, its quality from 0 to 1, and whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    marked = docs.where(~held_out(5)).join(table(spark, folder, "labels").select("doc_id", F.col("quality")), "doc_id")
    scored = quality.score_quality(docs, quality.fit(docs, marked), "score", ["doc_id"])
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how its tokens in a byte-level and a SentencePiece vocabulary match."""
    return alignment.align_tokens(table(spark, folder, "documents"), vocabulary_file(name="byte_bpe_50k.json"), vocabulary_file())


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four code bytes, with its error and that of its label."""
    return vector_codes.compress_vectors(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
