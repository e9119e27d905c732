"""How far the sources of a language differ in their choice of words.

The terms of a language are those that enough of its documents have.  Each
source gives each of them a smoothed share of its words.  The divergence of two
sources sums, over all terms, the squared difference of the shares over their sum.

The pairs of sources and the terms span a cube for each language.  A task owns a
cell: two blocks of sources and one block of terms.  It gets the two slices of
counts, and gives the partial divergences of all pairs in it.  These are summed
along the terms.  All numbers are whole, so the sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.llm.common import stage, utf8

LEAST_DOCUMENTS = 10
SCALE = 1_000_000_000
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 8_192
ROWS_AT_ONCE = 2_000

# Terms are runs of letters: A-Z in lower case, a-z, and all that is not ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and the number of ``docs`` that have it, counted batch by batch.

    ``docs`` has ``lang``, ``source`` and ``text`` (binary), none of them null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                texts = [t.translate(TERM_BYTES).decode() for t in part.column(2).to_pylist()]
                words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
                terms = words.flatten().dictionary_encode()
                group = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
                number = {g: i for i, g in enumerate(dict.fromkeys(group))}
                doc = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
                size = max(1, len(terms.dictionary))
                # Splitting leaves empty words beside outer blanks.
                some = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)[terms.indices]
                # Once for each document, then for each group.
                key, times = np.unique((doc * size + terms.indices.to_numpy())[some], return_counts=True)
                row, term = key // size, key % size
                key = np.array([number[g] for g in group], np.int64)[row] * size + term
                order = np.argsort(key, kind="stable")
                at = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(key)])
                term = terms.dictionary.take(pa.array(key[order][at] % size))
                lang, source = (pa.array(c, pa.string()).take(pa.array(key[order][at] // size)) for c in zip(*number))
                yield pa.RecordBatch.from_arrays(
                    [lang, source, term.cast(pa.string()),
                     pa.array(np.add.reduceat(times[order], at) if len(at) else [], pa.int64()),
                     pa.array(np.diff(np.append(at, len(key))), pa.int64())],
                    names=["lang", "source", "term", "count", "docs"])

    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exact for counts of any size."""
    wide = "decimal(38,0)"
    product = (count.cast("decimal(20,0)") + F.lit(2).cast("decimal(1,0)")).cast("decimal(27,0)") \
        * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", product.cast(wide), (total + 2 * terms).cast(wide)) + F.lit(1)


def _floor_divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _cells(slices: DataFrame) -> DataFrame:
    """Partial divergences ``a``, ``b`` (numbers of sources) and ``value`` of each cell."""

    def dense(table: pa.Table) -> np.ndarray:
        """Shares by source and term; sources without a term have their smallest share."""
        rows = table.num_rows
        share = np.repeat(table["none"].to_numpy()[:, None], table["size"][0].as_py(), axis=1)
        places, shares = (table[c].combine_chunks() for c in ("places", "shares"))
        row = np.repeat(np.arange(rows), pc.list_value_length(places).to_numpy())
        share[row, places.flatten().to_numpy()] = shares.flatten().to_numpy()
        return share

    def cell(table: pa.Table) -> pa.Table:
        low, high = table["first_block"][0].as_py(), table["second_block"][0].as_py()
        left = table.filter(pc.equal(table["block"], low))
        right = table.filter(pc.equal(table["block"], high))
        a, b = left["number"].to_numpy(), right["number"].to_numpy()
        p, q = dense(left), dense(right)
        out = []
        for number, shares in zip(a, p):
            later = b > number
            out.append((np.full(later.sum(), number), b[later],
                        ((q[later] - shares) ** 2 // (q[later] + shares)).sum(axis=1)))
        first, second, value = (np.concatenate(c) for c in zip(*out))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(first), pa.string()),
                         "a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64()),
                         "value": pa.array(value, pa.int64())})

    # A slice goes to the cells that its block of sources shares with every other block.
    block = F.floor(F.col("number") / SOURCES_PER_BLOCK)
    others = F.sequence(F.lit(0).cast("long"), F.floor((F.col("sources") - 1) / SOURCES_PER_BLOCK))
    cells = (slices.withColumn("block", block).withColumn("other", F.explode(others))
             .withColumn("first_block", F.least("block", "other")).withColumn("second_block", F.greatest("block", "other")))
    return (cells.groupBy("lang", "first_block", "second_block", "term_block")
            .applyInArrow(cell, "lang string, a long, b long, value long"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = 10,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of a language.

    Part ``pair`` lists all other sources of the language by divergence, the
    greatest first; part ``term`` up to ``top`` terms that the source uses more than
    its language does, by their part in the divergence.  Ties go by ``item``.  Nulls
    count as empty text; sources without any term are compared like the others.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       utf8(text_col).alias("text"))
    counts = stage(term_counts(docs), "term-counts")
    kept = stage(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
                 .where(F.col("docs") >= least_documents).select("lang", "term", "lang_count"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    # Terms are numbered within blocks of about TERMS_PER_BLOCK.
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS_PER_BLOCK))
    within = Window.partitionBy("lang", "term_block")
    kept = (kept.join(langs, "lang").withColumn("term_block", block).repartition("lang", "term_block")
            .withColumn("place", F.row_number().over(within.orderBy("term")) - 1)
            .withColumn("size", F.count("*").over(within)))
    found = stage(counts.select("lang", "source", "term", "count").join(kept, ["lang", "term"]), "source-terms")
    totals = found.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    by_name = Window.partitionBy("lang")
    sources = stage(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("total", "terms")])
        .withColumn("number", F.row_number().over(by_name.orderBy("source")).cast("long") - 1)
        .withColumn("sources", F.count("*").over(by_name)), "sources")

    shares = found.join(sources.drop("terms"), ["lang", "source"]).withColumn(
        "p", share(F.col("count"), F.col("total"), F.col("terms")))
    entries = F.collect_list(F.struct("place", "p"))
    filled = (shares.groupBy("lang", "number", "term_block").agg(entries.alias("e")))
    # Every source has a slice of every block, also one without entries.
    blocks = kept.select("lang", "term_block", "size").distinct()
    slices = (sources.join(blocks, "lang").join(filled, ["lang", "number", "term_block"], "left")
              .select("lang", "number", "sources", "term_block", "size",
                      share(F.lit(0), F.col("total"), F.col("terms")).alias("none"),
                      F.coalesce(F.col("e.place"), F.array().cast("array<int>")).alias("places"),
                      F.coalesce(F.col("e.p"), F.array().cast("array<long>")).alias("shares")))
    sums = _cells(slices).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    # Languages without terms have all their pairs, with no divergence.
    one = sources.select("lang", "source", F.col("number").alias("a"), "sources")
    pairs = one.select("lang", "source", "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sources") - 1)).alias("b"))
    names = sources.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    pairs = (pairs.where("a <> b").join(names, ["lang", "b"]).join(both, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    q = share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    terms = (shares.withColumn("q", q).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _floor_divergence(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))
