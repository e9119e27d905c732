"""Exact deduplication with a two-pass Bloom filter.

The first pass counts text hashes in a Bloom filter whose cells stop at two.
A hash that occurs twice finds two in each of its cells, so the second pass
shuffles only rows that do, and lets all others straight through.  A false
alarm costs one shuffled row and never changes the result: shuffled rows are
compared by SHA-256.

Texts are equal if they are identical without white space; null is empty.  Of
equal texts the one with the most characters stays, then the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import WHITESPACE, stage

HASHES = 3
CELLS_PER_ROW = 16
# The filter is broadcast with one bit a cell: 32 MB at most.  Beyond 17
# million rows false alarms grow, and with them the shuffle.
MAX_CELLS = 1 << 28
SLICE = 1 << 16


def text_digest(text_col: str) -> Column:
    """SHA-256 of the text without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.unhex(F.sha2(F.translate(text, WHITESPACE, ""), 256))


def _cells(hashes: pa.Array, cells: int) -> np.ndarray:
    h = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    each = [(h + step * np.uint64(i)) & np.uint64(cells - 1) for i in range(HASHES)]
    return np.stack(each, axis=1).astype(np.int64)


def repeated_hashes(hashes: DataFrame) -> Column:
    """A test for column ``hash``: false only where no other row has that hash.

    ``hashes`` has the one column ``hash`` (long) and is read twice.
    """
    spark = hashes.sparkSession
    rows = hashes.count()
    cells = min(MAX_CELLS, max(SLICE, 1 << (CELLS_PER_ROW * rows).bit_length()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_cells(b.column(0), cells).ravel() for b in batches]
        if not found:
            return
        at, count = np.unique(np.concatenate(found), return_counts=True)
        slices, starts = np.unique(at // SLICE, return_index=True)
        for part, lo, hi in zip(slices, starts, [*starts[1:], len(at)]):
            once, twice = np.zeros((2, SLICE), bool)
            once[at[lo:hi] % SLICE] = True
            twice[at[lo:hi] % SLICE] = count[lo:hi] > 1
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int64()),
                "once": [np.packbits(once).tobytes()],
                "twice": [np.packbits(twice).tobytes()],
            })

    def merged(table: pa.Table) -> pa.Table:
        once, twice = np.zeros((2, SLICE // 8), np.uint8)
        for a, b in zip(table["once"], table["twice"]):
            more = np.frombuffer(a.as_py(), np.uint8)
            twice |= np.frombuffer(b.as_py(), np.uint8) | (once & more)
            once |= more
        return pa.table({"part": table["part"][:1], "twice": [twice.tobytes()]})

    slices = (hashes.mapInArrow(counted, "part long, once binary, twice binary")
              .groupBy("part").applyInArrow(merged, "part long, twice binary").collect())
    bits = np.zeros(cells // 8, np.uint8)
    for part, twice in slices:
        bits[part * SLICE // 8:(part + 1) * SLICE // 8] = np.frombuffer(twice, np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def repeated(column: pa.Array) -> pa.Array:
        at = _cells(column, cells)
        hit = (shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
        return pa.array(hit.all(axis=1))

    return repeated(F.col("hash"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the one that stays for its text.

    Returns one row for each input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.  Rows that repeat both text
    and id are all marked ``kept``; :func:`remove_copies` keeps one of them.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(docs.select(
        F.col(id_col).alias("doc_id"), F.char_length(text).alias("chars"),
        text_digest(text_col).alias("digest")).withColumn("hash", F.xxhash64("digest")), "digests")
    rows = rows.withColumn("again", repeated_hashes(rows.select("hash")))
    again = rows.where("again")
    # Staged, so that the join may split the rows of a text with very many copies.
    best = stage(again.groupBy("digest").agg(
        F.min_by("doc_id", F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id"))
        .alias("keep_id"),
        F.count(F.lit(1)).alias("group_size")), "copy-groups")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return rows.where("not again").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest,
    ).unionByName(again.join(best, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), digest))


def remove_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text and all of its columns.

    Only rows whose text may occur again are shuffled, and of those each task
    sends one for each text.
    """
    rows = docs.select(
        F.struct("*").alias("row"), text_digest(text_col).alias("digest"),
        F.struct(-F.char_length(F.coalesce(F.col(text_col), F.lit(""))),
                 F.col(id_col).isNull(), F.col(id_col)).alias("rank"),
    ).withColumn("hash", F.xxhash64("digest"))
    rows = rows.withColumn("again", repeated_hashes(stage(rows.select("hash"), "text-hashes")))
    best = rows.where("again").groupBy("digest").agg(F.min_by("row", "rank").alias("row"))
    return rows.where("not again").select("row.*").unionByName(best.select("row.*"))
