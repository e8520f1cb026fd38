"""A training corpus from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
stored and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    language_id,
    sequence_packing,
    simhash_dedup,
    substring_dedup,
)
from starmart.llm.queries import read
from starmart.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    return language_id.keep_identified(docs, docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=4, distance=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document has; emptied documents go."""
    cut = substring_dedup.remove_repeats(docs)
    return cut.where("n_removed = 0 OR n_removed < n_words").withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in sequences of 1,024 tokens."""
    return sequence_packing.pack(sequence_packing.tokenize_pieces(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("substring deduplication", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to the stored documents, storing the result of each."""
    docs, folder = read(spark, source_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
