"""Jobs over stored tables: each applies one operator to its whole table.

Every job takes a Spark session and the folder that holds the tables as Parquet
files (``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    byte_model,
    decontamination,
    html_text,
    language_id,
    phrases,
    quality_model,
    sequence_packing,
    shard_ring,
    simhash_dedup,
    substring_dedup,
    toxicity_model,
    vector_search,
)
from starmart.session import table_path


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One stored table."""
    return spark.read.parquet(table_path(source_dir, f"{name}.parquet"))


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``: splits rows into stable folds."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(divisor))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages of ten words in each document: words hit and items found."""
    documents = read(spark, source_dir, "documents")
    found = decontamination.contamination(read(spark, source_dir, "benchmark"), documents["text"])
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"),
                      lambda total, span: total + span["end"] - span["start"])
    return documents.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", hit.alias("n_hit"),
        F.size("found.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.item_ids"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = read(spark, source_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_main_text(pages["html"]).alias(
        "text")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out of training."""
    documents = read(spark, source_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    models = language_id.train_language_models(documents.where(~held_out))
    found = language_id.identify_language(documents["text"], models, spark)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return substring_dedup.remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicate_groups(read(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 1,024 tokens."""
    pieces = sequence_packing.tokenize_pieces(read(spark, source_dir, "documents"), keep_ids=False)
    return sequence_packing.pack(pieces.drop("ids"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = shard_ring.assign_shards(rows, [F.col("doc_id"), F.col("text_crc32")], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    rows = read(spark, source_dir, "embeddings")
    return vector_search.nearest_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0), k=5)


def _labelled(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of about ``rows`` label rows, chosen by a hash of the document id.

    The choice is made before any text is read, so the texts need no shuffle.  An id
    with several texts gives the smallest.
    """
    known = labels.select("doc_id", label).dropna()
    share = min(rows / max(known.count(), 1), 1.0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(place < share).distinct()
    return documents.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", label).agg(
        F.min("text").alias("text"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    documents = read(spark, source_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    labelled = _labelled(documents, read(spark, source_dir, "labels").where(~held_out), "quality",
                         quality_model.TRAINING_ROWS)
    model = quality_model.train_quality_model(labelled)
    score = quality_model.quality_score(documents["text"], model, spark)
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    labelled = _labelled(documents, read(spark, source_dir, "labels").where(~held_out), "toxic",
                         toxicity_model.TRAINING_ROWS)
    model = toxicity_model.train_toxicity_model(labelled)
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the ids is held out of training."""
    documents = read(spark, source_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = byte_model.score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose parts most belong together."""
    return phrases.collocations(read(spark, source_dir, "documents"))
