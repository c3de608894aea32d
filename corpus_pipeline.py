"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its result is written
as Parquet and read again as the next stage's documents. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm.contamination import find_contamination
from seawake.llm.importance import resample
from seawake.llm.packing import pack_documents
from seawake.llm.privacy import sanitise
from seawake.llm.tables import load, written
from seawake.llm.text_links import link_texts


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents by importance; abusive and broken texts go."""
    return resample(docs, load(spark, tables_dir, "labels")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates."""
    spare = link_texts(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    That is ten words in a row, or short items that make up half of the document. A short item
    inside a longer text is common wording and no leak.
    """
    found = find_contamination(docs, load(spark, tables_dir, "benchmark"))
    in_a_row = F.expr("exists(transform(hit_words, (word, i) -> get(hit_words, i + 9) = word + 9), full -> full)")
    half = (F.size("hit_words") > 0) & (2 * F.size("hit_words") >= F.col("n_words"))
    return docs.join(found.where(in_a_row | half).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it; lengths follow the new texts."""
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
