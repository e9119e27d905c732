"""Prepare a document collection for training: clean, deduplicate, mix and pack it.

``STAGES`` are applied in order.  Each takes ``(spark, docs, folder)``, where
``folder`` also holds the table ``labels``, and gets all that the stage before
it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.llm import exact_dedup, mixing, packing, simhash, toxicity
from rivergrid.llm.common import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(docs, labels, F.lit(True))
    return docs.where(toxicity.toxicity("text", model) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.remove_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources repeated or thinned out to their target sizes."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
