"""Minimax sharding: cut ordered groups so that the largest shard is smallest.

Equal texts form a group that is never split.  Groups are ordered by the hash
of their text.  The smallest capacity with which all groups fit into the
shards is found by binary search, each time filling one shard after another.

The driver does not see every group: it starts with the sums of ranges of
hashes and asks for finer sums only where a cut can fall, until no range with
more than one group is left there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.llm.common import stage, utf8

SHARDS = 16
# Leading bits that the hashes of a range share, at first and more in each finer one.
FIRST_DEPTH = 14
MORE_DEPTH = 10
ROWS_PER_CELL = 500_000


@dataclass
class Ranges:
    """Ranges of hashes in order: first hash, total size, and if it is one group."""

    first: np.ndarray
    size: np.ndarray
    single: np.ndarray

    def cuts(self, capacity: int, shards: int, split: bool) -> np.ndarray | None:
        """Where each shard ends, as a sum of sizes, or None if the shards overflow.

        ``split``: ranges of several groups may be cut anywhere.
        """
        ends = np.cumsum(self.size)
        out, at = [], 0
        for _ in range(shards):
            k = int(np.searchsorted(ends, at + capacity, "right"))  # ranges that fit whole
            if k == len(ends):
                out += [int(ends[-1])] * (shards - len(out))
                return np.array(out)
            at = at + capacity if split and not self.single[k] else int(ends[k] - self.size[k])
            out.append(at)
        return None

    def capacity(self, shards: int, split: bool) -> int:
        """The smallest capacity that is enough."""
        low, high = -(-int(self.size.sum()) // shards), int(self.size.sum())
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, split) is None:
                low = middle + 1
            else:
                high = middle
        return low


def _sums(groups: DataFrame, depth: int) -> np.ndarray:
    """First hash, total size, if it is one group, and depth of each range in ``groups``."""
    rows = (groups.groupBy(_start(depth).alias("first"))
            .agg(F.sum("size"), (F.count(F.lit(1)) == 1).cast("long"), F.lit(depth)).collect())
    return np.array([tuple(r) for r in rows], np.int64).reshape(-1, 4)


def _start(depth: int) -> Column:
    """First hash of the range that holds ``key``; a range shares ``depth`` bits."""
    return F.shiftleft(F.shiftright("key", 64 - depth), 64 - depth)


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First keys of shards 1, 2, ...: ``groups`` has a distinct ``key`` and a ``size`` (longs)."""
    rows = _sums(groups, FIRST_DEPTH)
    while len(rows):
        rows = rows[np.argsort(rows[:, 0])]
        ranges = Ranges(rows[:, 0], rows[:, 1], rows[:, 2] > 0)
        high = ranges.capacity(shards, False)
        # First find the groups that are large by themselves, then look near the cuts.
        open_ = ~ranges.single & (ranges.size > ranges.size.sum() / (64 * shards))
        if not open_.any():
            open_ = ~ranges.single & _near_cuts(ranges, shards, high)
        if not open_.any():
            ends = np.cumsum(ranges.size)
            cuts = ranges.cuts(high, shards, False)[:-1]
            return [int(ranges.first[np.searchsorted(ends, c, "right")]) for c in cuts if c < ends[-1]]
        finer = [rows[~open_]]
        for depth in np.unique(rows[open_, 3]).tolist():
            within = rows[open_ & (rows[:, 3] == depth), 0].tolist()
            finer.append(_sums(groups.where(_start(depth).isin(within)), min(64, depth + MORE_DEPTH)))
        rows = np.concatenate(finer)
    return []


def _near_cuts(ranges: Ranges, shards: int, high: int) -> np.ndarray:
    """Ranges in which a shard can end, whatever their groups are."""
    ends = np.cumsum(ranges.size)
    low = ranges.capacity(shards, True)
    near = np.zeros(len(ends), bool)
    if low < high:
        least = most = 0
        for _ in range(shards):
            whole = int(np.searchsorted(ends, least + low, "right"))
            least = int(ends[whole - 1]) if whole else 0
            most = min(most + high, int(ends[-1]))
            near |= (ends > least) & (ends - ranges.size < most)
    return near


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The shard of every document and its place there.

    A document's size is the UTF-8 bytes of its text, none for null, plus 1.
    Copies of a text share a shard.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, which counts each shard's rows from 0.
    """
    rows = stage(docs.select(
        F.col(id_col).alias("doc_id"), (F.length(utf8(text_col)) + 1).cast("long").alias("size"),
        F.crc32(utf8(text_col)).alias("text_crc32"),
        F.xxhash64(utf8(text_col)).alias("key")), "shard-sizes")
    groups = stage(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    shard = F.lit(0)
    for first in minimax_cuts(groups, shards):
        shard = shard + (F.col("key") >= first).cast("int")
    # Slots are counted in cells that no text and no shard can make large.
    cells = rows.count() // ROWS_PER_CELL + 64
    rows = rows.withColumn("shard", shard).withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell")
    starts = rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "cell", (F.sum("n").over(before) - F.col("n")).alias("first_slot"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(starts, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("place") - 1).alias("slot")))
