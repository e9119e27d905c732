"""The document operators applied to stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.llm import (collocations, divergence, exact_dedup, mixing, packing, phrase_dedup, pieces, sharding,
                           simhash, suffix_dedup, token_counts, topk, toxicity)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies together."""
    return sharding.shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its copies."""
    return exact_dedup.copy_groups(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mixing.mix_sources(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.token_counts(documents(spark, folder))


def held_out(id_col: str) -> Column:
    """A fixed quarter of all documents, from which no label is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.train(documents(spark, folder), labels, ~held_out("doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, by a model that learned from the others' labels."""
    docs = documents(spark, folder)
    score = toxicity.toxicity("text", toxicity_model(spark, folder))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that 50-byte strings of earlier documents cover, and a digest of the rest."""
    return suffix_dedup.remove_repeated_bytes(documents(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed",
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that 13-word windows of earlier documents cover, and a digest of the rest."""
    return phrase_dedup.remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text that they give back."""
    docs = documents(spark, folder)
    tokenizer = pieces.load(docs)
    return pieces.encode(docs, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pieces.decode("ids", tokenizer).cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source differs from the others of its language, and the terms that set it apart."""
    return divergence.source_divergence(documents(spark, folder))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.phrases(documents(spark, folder))
