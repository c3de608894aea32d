"""Each operator applied to the whole tables of a folder, with production settings.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet.
The vocabulary file comes from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.llm.contamination import contamination_report
from seawake.llm.edit_counts import counts_after_masking
from seawake.llm.importance import quality_sample
from seawake.llm.language import languages_by_fold
from seawake.llm.packing import pack_documents
from seawake.llm.pair_merges import encoding_digests
from seawake.llm.privacy import personal_data_report
from seawake.llm.source_divergence import audit_sources
from seawake.llm.tables import load
from seawake.llm.target_sampling import draw_towards
from seawake.llm.text_links import near_duplicate_texts
from seawake.llm.token_files import store_and_index
from seawake.llm.vector_links import near_duplicate_vectors


def sample_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by their likeness to texts labelled good."""
    return quality_sample(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and terms that reveal it."""
    return personal_data_report(load(spark, tables_dir, "documents"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return near_duplicate_texts(load(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return languages_by_fold(load(spark, tables_dir, "documents"))


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, written to ORC files and indexed from them."""
    return store_and_index(load(spark, tables_dir, "documents"))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences."""
    return pack_documents(load(spark, tables_dir, "documents"))


def count_masked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts before and after emails and addresses are masked."""
    return counts_after_masking(load(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point the same way."""
    return near_duplicate_vectors(load(spark, tables_dir, "embeddings"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return audit_sources(load(spark, tables_dir, "documents"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding_digests(load(spark, tables_dir, "documents"))


def sample_towards_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's wording, and the tenth of them drawn by it."""
    return draw_towards(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
