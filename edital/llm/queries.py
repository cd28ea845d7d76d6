"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edital.llm.benchmark_leaks import find_leaks
from edital.llm.class_language_model import score_texts
from edital.llm.html_extraction import extract_main_text
from edital.llm.jaccard_join import jaccard_components
from edital.llm.lexical_search import search_documents
from edital.llm.mixing import mix_sources
from edital.llm.repeated_passages import remove_repeated_passages
from edital.llm.sequence_packing import pack_documents
from edital.llm.toxicity import score_toxicity
from edital.llm.vector_duplicates import near_duplicate_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of nearly equal embeddings."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that sources meet their target shares."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat an earlier one, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are nearly the same."""
    return jaccard_components(_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of toxicity of each document."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document under a class-based language model of the corpus."""
    return score_texts(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
