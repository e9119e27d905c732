"""The corpus pipeline stage by stage, on stored documents with odd rows among them."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rivergrid.llm.common import stage


def test_stages_keep_what_they_should(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    long = " ".join(f"plain{i}" for i in range(9_000))
    # Made-up rows: no text, no words, very long, copies, and ids that are missing or repeated.
    odd = [(10**9, None), (10**9 + 1, ""), (10**9 + 2, long), (10**9 + 3, long), (None, "a short note about rivers"),
           (10**9 + 4, "one more note on lakes"), (10**9 + 4, "another text with the same id")]
    docs = stored.unionByName(spark.createDataFrame(odd, "doc_id long, text string").withColumn(
        "doc_id", F.col("doc_id").cast(stored.schema["doc_id"].dataType)), allowMissingColumns=True)
    sizes = []
    for name, apply in corpus_pipeline.STAGES:
        before, docs = docs, stage(apply(spark, docs, folder), "tested")
        sizes.append(docs.count())
        if name != "packing":
            assert docs.columns == stored.columns
        if name == "exact deduplication":
            assert docs.where(F.col("text") == long).count() == 1
            assert docs.where("text like '%note%' or text like '%same id%'").count() >= 3
    assert all(sizes) and sizes[2] <= sizes[1] < sizes[0]
    assert docs.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
