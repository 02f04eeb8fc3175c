"""The operators applied to the tables of a folder, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.llm import (
    decontamination,
    fingerprints,
    language,
    licences,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    sharding,
    toxicity,
    vector_codes,
    whitening,
)
from courtlens.plans.store import cut_lineage

N_SHARDS = 40
TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _fold(n: int):
    """Which of ``n`` folds a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 equally long shards, in a reproducible random order."""
    placed = sharding.shard_rows(_read(spark, data_dir, "documents"), N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, with its word edits."""
    return decontamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 2 of 4 are held out of training."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    model = toxicity.train_toxicity_model(docs, labels=labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 1 of 3 is held out of training."""
    docs = _read(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(_fold(3) != 1))
    return language.identify_languages(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every tokenised document."""
    return packing.pack_documents(_read(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to passages that occurred before."""
    return repeated_passages.summarise_removal(_read(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near an edited copy and the next document are."""
    return fingerprints.compare_with_next(_read(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of a document that states a licence."""
    return licences.find_licences(_read(spark, data_dir, "documents"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, with its error and that of all vectors with its label."""
    codes, books = vector_codes.compress_vectors(_read(spark, data_dir, "embeddings"))
    coded = cut_lineage(codes)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry.cast("long")), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.concat_ws("", digits).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of fold 0 of 5 are held out of training."""
    described = cut_lineage(quality.describe_texts(_read(spark, data_dir, "documents")))
    labels = _read(spark, data_dir, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    model = quality.fit_quality(described.join(labels, "doc_id"))
    return quality.score_quality(described, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitening.whiten(_read(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long")
    )
