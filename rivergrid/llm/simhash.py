"""Near duplicates by SimHash and BK-trees.

A text's 64-bit fingerprint has a bit for each majority among its shingles'
hashes.  Fingerprints that differ in at most ``radius`` bits are linked.  Two
such fingerprints are equal in at least one of ``radius`` + 1 bands of bits,
so only fingerprints that share a band are compared: they form a BK-tree,
whose children are keyed by their distance to the parent, and a search follows
only the keys within the radius.

A tree reports a link only if it joins two groups, so that dense groups give
no more links than they have members.  Bands shared by very many fingerprints
are cut into shards, and every pair of shards gets a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import stage, utf8
from rivergrid.llm.components import connected_components

SHINGLE = 3
RADIUS = 2
SEED = 42
BITS = 64
# Fingerprints of a shard where many share a band; a tree holds two shards at most.
SHARD = 4_096
HASHES_AT_ONCE = 100_000


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text; 0 if it has no words, one shingle if it has few."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = [s - 1 for s in starts[min(shingle, len(words)):]]
    count = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in
                  zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])]
        count += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * count > len(ends)).view("<u8")[0])


def fingerprint(text_col: str, shingle: int = SHINGLE) -> Column:
    """:func:`simhash` of a column as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return of(utf8(text_col))


def tree_links(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all unsigned ``fingerprints`` within ``radius`` bits, without circles."""
    group = {f: f for f in fingerprints}

    def root(f: int) -> int:
        while group[f] != f:
            group[f] = f = group[group[f]]
        return f

    children: dict[int, dict[int, int]] = {}
    links, top = [], None
    for f in group:
        children[f] = {}
        if top is None:
            top = f
            continue
        search, place = [top], top
        while search:
            node = search.pop()
            distance = (node ^ f).bit_count()
            if distance <= radius and (a := root(node)) != (b := root(f)):
                group[a] = b
                links.append((node, f))
            keyed = children[node]
            search += [keyed[d] for d in range(distance - radius, distance + radius + 1) if d in keyed]
        while (d := (place ^ f).bit_count()) in children[place]:
            place = children[place][d]
        children[place][d] = f
    return links


def linked(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` (long) within ``radius`` bits."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    bands = [F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(F.shiftleft("fp", BITS - hi), BITS - hi + lo)
                      .alias("part")) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    rows = fingerprints.select("fp", F.explode(F.array(*bands)).alias("b")).select("fp", "b.*")
    many = stage(rows.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > SHARD), "large-bands")
    shards = F.coalesce(F.ceil(F.col("n") / SHARD), F.lit(1)).cast("int")
    other = F.explode(F.sequence(F.lit(0), shards - 1))
    trees = (rows.join(many, ["band", "part"], "left")
             .withColumn("shard", F.pmod(F.xxhash64("fp"), shards).cast("int")).withColumn("other", other)
             .groupBy("band", "part", F.least("shard", "other").alias("low"),
                      F.greatest("shard", "other").alias("high"))
             .agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1).select("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for members in batch.column(0) for link in tree_links(
                members.values.to_numpy().view(np.uint64).tolist(), radius)]
            if found:
                ends = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return trees.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``.

    Documents belong together if a chain of links connects them; the component
    is named by its smallest id.  Texts without words have fingerprint 0 and
    are linked like any other.  One row for each input row.
    """
    rows = stage(docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col, shingle).alias("fp")),
                 "fingerprints")
    distinct = stage(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    group = connected_components(stage(linked(distinct.select("fp"), radius), "near-links"))
    named = stage(distinct.join(group, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")), "grouped")
    names = stage(named.groupBy("component").agg(F.min("first").alias("component_id")), "group-names")
    named = stage(named.join(names, "component").select("fp", "component_id"), "named")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def remove_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates, and all columns.

    Ids must be unique; rows with a null id stay.
    """
    dropped = near_duplicates(docs, shingle, radius, id_col, text_col).where(
        "doc_id <> component_id").select(F.col("doc_id").alias("dropped"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key"))
    return rows.join(dropped, F.col("key") == F.col("dropped"), "left_anti").select("row.*")
