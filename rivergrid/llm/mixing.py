"""Mix sources to target weights by capped water-filling.

Every source gets a share of the total size in proportion to its weight, but
no source is repeated more than ``max_epochs`` times: what exceeds that is
shared again among the others by weight.  A source's target is then met with
whole repetitions of all its documents, one more repetition of documents drawn
in a seeded order, and a part of the one document at which the target is
reached, so that the words taken equal the rounded target.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.llm.common import stage, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
# Rows of a source that are ordered together where its target is reached.
ROWS_PER_BUCKET = 5_000


def water_fill(sizes: Sequence[float], weights: Sequence[float], total: float,
               max_epochs: float = MAX_EPOCHS) -> list[float]:
    """Targets that sum to ``total``, none above ``max_epochs`` times its size.

    Empty sources get 0.  If all sources reach their limit the targets stop
    there and sum to less than ``total``.
    """
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0}
    left = float(total)
    while free:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * share > max_epochs * sizes[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        free -= full
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_epochs: float = MAX_EPOCHS, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", keep_rows: bool = False) -> DataFrame:
    """How many words the mix takes of each document.

    Sources in the order of their names' code points, null last, have
    ``weights``, repeated as often as needed.  Sizes are words; a null text
    has none.  One row per source is held by the driver.  Returns ``doc_id``,
    ``size``, ``source_size``, ``target`` (of the source) and ``taken``, and with
    ``keep_rows`` also ``row``, the document itself.  The same rows and seed
    always give the same result.  Ids may be null or repeated: each row counts.
    """
    spark = docs.sparkSession
    kept = ["row"] if keep_rows else []
    # Rows without an id are drawn by their text.
    drawn_by = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), F.col(text_col))).otherwise(
        F.xxhash64(F.lit(seed), F.col(id_col)))
    sized = stage(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(text_col).alias("size"), drawn_by.alias("draw"), *(F.struct("*").alias(c) for c in kept),
    ), "document-sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    sources = sorted(sums.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = water_fill([r["size"] for r in sources],
                         [weights[i % len(weights)] for i in range(len(sources))],
                         sum(r["size"] for r in sources), max_epochs)
    plan = []
    for row, target in zip(sources, targets):
        whole = int(target // row["size"]) if row["size"] else 0
        plan.append((row["source"], row["size"], target, whole,
                     round(target) - whole * row["size"]))
    plan = spark.createDataFrame(
        plan, "name string, source_size long, target double, whole long, extra long")

    most = max([r["n"] for r in sources], default=0)
    bucket = F.pmod(F.col("draw"), F.lit(most // ROWS_PER_BUCKET + 256))
    sized = sized.withColumn("bucket", bucket)
    # The bucket of each source in which the extra words run out.
    upto = Window.partitionBy("source").orderBy("bucket")
    cut = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
           .withColumn("before", F.sum("words").over(upto) - F.col("words"))
           .join(plan, F.col("source").eqNullSafe(F.col("name")))
           .where("before <= extra")
           .groupBy("name", "source_size", "target", "whole", "extra")
           .agg(F.max("bucket").alias("last"), F.max("before").alias("before")))
    rows = sized.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("name")))
    drawn = Window.partitionBy("source").orderBy("draw", "doc_id", "size")
    last = (rows.where("bucket = last")
            .withColumn("before", F.col("before") + F.sum("size").over(drawn) - F.col("size"))
            .withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("extra") - F.col("before")))))
    others = rows.where("bucket <> last").withColumn(
        "more", F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(0))
    return others.unionByName(last).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("more")).alias("taken"), *kept)


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as :func:`mix_sources` takes it.

    Keeps the columns of ``docs``.  A document taken in part appears with its
    first words.  ``options`` are those of :func:`mix_sources`.  A text without
    words takes no part.
    """
    text_col = options.get("text_col", "text")

    @F.arrow_udf("string")
    def first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([b" ".join(t.split()[:n]).decode() for t, n in
                         zip(texts.to_pylist(), counts.to_pylist())], pa.string())

    rows = mix_sources(docs, keep_rows=True, **options).where("taken > 0")
    text = F.col("row").getField(text_col)
    whole = rows.where("taken >= size").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.expr("taken div size")))).select("row.*")
    part = rows.where("taken % size > 0").select(
        F.col("row").withField(text_col, first_words(
            text.cast("binary"), F.expr("taken % size"))).alias("row")).select("row.*")
    return whole.unionByName(part)
