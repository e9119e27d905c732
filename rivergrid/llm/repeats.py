"""Find passages that documents share with earlier ones.

A window is a fixed number of consecutive units of one document: bytes or
words.  A window is repeated if a document with a smaller id has it too.

No single task sees all text.  Each window is assigned to its anchor: the first
gram (a short run of units) with the smallest hash, which equal windows have in
common.  Consecutive windows with the same anchor form a segment, and some
neighbouring segments form a block; hashes decide where it ends, so that copies
of a passage have the same blocks.

1. Blocks that an earlier document has are found by their digests.  Only the
   first copy of each goes on, so groups of copies cost little more than one.
2. Anchors that occur in different blocks are found from the hashes alone.  Equal
   blocks are settled, so their anchors alone give no reason to look again.
3. Segments with such an anchor are cut out of their documents.  Equal segments
   are merged, and keep the smallest id.
4. Segments with the same anchor meet in one task, where a matcher finds the
   first document of each of their windows.  An anchor that occurs in very many
   different segments does not go to one task: its single windows are compared
   by their digests, as blocks are.
5. The answers return to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import stage, utf8

BASE = 0xD1342543DE82EF95
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Units of a document, and bytes of several documents, that are hashed at once; more do not fit a processor's cache.
SLICE = 1 << 20
BUFFER = 1 << 18
# Text that the tasks of each step receive.
KEYS_PER_BUCKET = 2_000_000
KEYS_AT_ONCE = 500_000
TEXT_PER_PART = 16_000_000
BYTES_PER_TASK = 8_000_000
MATCH_BYTES = 1 << 20
SEGMENTS_PER_BLOCK = 8
# Different segments with one anchor that meet in one task, about; one of COUNTED is counted.
SEGMENTS_PER_ANCHOR = 10_000
COUNTED = 64
PLACE = np.uint64((1 << 22) - 1)  # more than the units of a buffer


@dataclass(frozen=True)
class Units:
    """Windows of ``window`` bytes or words and their grams of ``gram`` of them."""

    window: int
    gram: int
    words: bool

    def count(self, segment: bytes) -> int:
        """Number of its windows."""
        return (segment.count(b" ") + 1 if self.words else len(segment)) - self.window + 1

    def single(self, segment: bytes) -> list[bytes]:
        """Its windows."""
        units = segment.split(b" ") if self.words else segment
        parts = [units[i:i + self.window] for i in range(len(units) - self.window + 1)]
        return [b" ".join(p) for p in parts] if self.words else parts

    def slices(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """The text in overlapping parts that together have all of its windows."""
        units = text.split() if self.words else text
        for at in range(0, max(1, len(units) - self.window + 1), SLICE):
            part = units[at:at + SLICE + self.window - 1]
            if len(part) >= self.window:
                yield at, b" ".join(part) if self.words else part


@dataclass
class Segments:
    """Arrays with one entry per segment of a buffer."""

    row: np.ndarray  # of the document in its batch
    first: np.ndarray  # unit at which the first window starts
    windows: np.ndarray  # how many there are
    key: np.ndarray  # hash of the anchor
    anchor: np.ndarray  # byte of the segment at which it starts
    start: np.ndarray  # bytes of the buffer
    end: np.ndarray
    buffer: bytes


def segments(units: Units, texts: Iterable[bytes]) -> Iterator[Segments]:
    """All windows of ``texts`` in segments, a buffer of documents at a time."""
    parts, size = [], 0
    for row, text in enumerate(texts):
        for base, part in units.slices(text):
            parts.append((row, base, part))
            size += len(part)
            if size > BUFFER:
                yield _segments(units, parts)
                parts, size = [], 0
    if parts:
        yield _segments(units, parts)


def _segments(units: Units, parts: list[tuple[int, int, bytes]]) -> Segments:
    buffer = (b" " if units.words else b"").join(p for _, _, p in parts)
    data = np.frombuffer(buffer, np.uint8)
    sizes = np.array([len(p) for _, _, p in parts])
    if units.words:
        space = np.flatnonzero(data == 32)
        start, end = np.append(0, space + 1), np.append(space, len(data))
        first_unit = np.searchsorted(start, np.cumsum(sizes + 1) - sizes - 1)
        gram = start[:len(start) - units.gram + 1], end[units.gram - 1:]
    else:
        start = np.arange(len(data))
        end = start + 1
        first_unit = np.cumsum(sizes) - sizes
        gram = slice(0, len(data) - units.gram + 1), slice(units.gram, None)
    # Hashes of byte ranges by prefix sums of a polynomial.
    power = np.cumprod(np.full(len(data), BASE, np.uint64))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power, dtype=np.uint64)])
    inverse = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    grams = (prefix[gram[1]] - prefix[gram[0]]) * inverse[gram[0]]
    del prefix, inverse, power
    grams ^= grams >> np.uint64(31)
    grams *= SPREAD
    grams ^= grams >> np.uint64(32)
    # The smallest hash of each window and its first place, by ranges of doubling length.
    wide, span = units.window - units.gram + 1, 1
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    count = len(grams) - wide + 1
    least = np.minimum(least[:count], least[wide - span:wide - span + count])
    # A segment ends where the anchor changes; windows across two parts are left out.
    last_unit = np.append(first_unit[1:], len(start))
    begins = np.append(True, least[1:] != least[:-1])
    begins[first_unit] = True
    begins[last_unit[:-1] - units.window + 1] = True
    low = np.flatnonzero(begins)
    high = np.append(low[1:], count) - 1
    part = np.searchsorted(first_unit, low, "right") - 1
    whole = low + units.window <= last_unit[part]
    low, high, part = low[whole], high[whole], part[whole]
    anchor = (least[low] & PLACE).astype(np.int64)
    rows, bases = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
    return Segments(rows[part], low - first_unit[part] + bases[part], high - low + 1,
                    grams[anchor].view(np.int64), start[anchor] - start[low], start[low], end[high + units.window - 1], buffer)


def _block_ranges(s: Segments) -> tuple[np.ndarray, np.ndarray]:
    """First segment of each block, and the byte at which the block ends."""
    ends_before = np.append(True, s.key[:-1] % SEGMENTS_PER_BLOCK == 0)
    at = np.flatnonzero(ends_before | (s.first % SLICE == 0))
    return at, s.end[np.append(at[1:], len(s.key)) - 1]


def _repeated_blocks(docs: DataFrame, units: Units) -> DataFrame:
    """``doc``, ``first``, ``windows`` and ``least``: blocks that the earlier document ``least`` has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for s in segments(units, batch.column(1).to_pylist()):
                at, end = _block_ranges(s)
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array([xxhash.xxh3_128_digest(s.buffer[a:b]) for a, b in zip(s.start[at], end)],
                                       pa.binary()),
                    "doc": ids[s.row[at]], "first": s.first[at], "windows": np.add.reduceat(s.windows, at)})

    blocks = docs.select("doc", "text").mapInArrow(find, "digest binary, doc long, first long, windows long")
    return stage(_with_earlier(stage(blocks, "blocks")), "repeated-blocks", free_shuffles=True)


def _with_earlier(parts: DataFrame) -> DataFrame:
    """Those of ``parts`` whose ``digest`` an earlier document has, with the first such document as ``least``."""
    several = (parts.groupBy("digest").agg(F.min("doc").alias("least"), F.max("doc").alias("last"))
               .where("least < last").select("digest", "least"))
    return parts.join(several, "digest").where("least < doc").select("doc", "first", "windows", "least")


def _repeated_single_windows(cuts: DataFrame, units: Units) -> DataFrame:
    """Like :func:`_repeated_blocks`, for each window of the segments ``cuts``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = [units.single(s) for s in batch.column(2).to_pylist()]
            count = np.array([len(w) for w in windows], np.int64)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_pydict({
                "digest": pa.array([xxhash.xxh3_128_digest(w) for ws in windows for w in ws], pa.binary()),
                "doc": np.repeat(batch.column(0).to_numpy(), count),
                "first": np.repeat(batch.column(1).to_numpy(), count) + place,
                "windows": np.ones(len(place), np.int64)})

    windows = cuts.select("doc", "first", "segment").mapInArrow(
        find, "digest binary, doc long, first long, windows long")
    return _with_earlier(stage(windows, "single-windows", free_shuffles=True))


def _short(keys: np.ndarray) -> np.ndarray:
    """Half of each hash's bits; that some hashes get equal only costs time."""
    return ((keys.view(np.uint64) * SPREAD) >> np.uint64(32)).astype(np.uint32)


def _in_row(row: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """One number for a row of a batch and a number below 2^40, in the order of both."""
    return (row.astype(np.int64) << 40) + value


def _several(key: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Which entries have a key that occurs in different blocks; keys are in order."""
    if not len(key):
        return np.zeros(0, bool)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    return np.repeat(np.logical_or.reduceat(block != np.repeat(block[starts], sizes), starts), sizes)


def _by_number(number: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """Each number once, with the entries of ``columns`` that have it as bytes."""
    order = np.argsort(number, kind="stable")
    number = number[order]
    starts = np.flatnonzero(np.append(True, number[1:] != number[:-1])) if len(number) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(number))
    parts = {name: column[order] for name, column in columns.items()}
    return {"number": pa.array(number[starts].astype(np.int64)),
            **{name: pa.array([column[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
               for name, column in parts.items()}}


def _shared_keys(docs: DataFrame, units: Units) -> DataFrame:
    """``doc`` and ``keys``: its hashes that different blocks have, shortened.

    Of equal blocks, only that of the smallest document counts, as the others are known to be repeated.
    Hashes meet in buckets, and return to their documents in parts of the collection: a row for each
    bucket and document would make ever more rows of a document as the collection grows.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = size // (KEYS_PER_BUCKET * (6 if units.words else 12)) + 1
    doc_parts = size // TEXT_PER_PART + 1

    def bundle(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc, key, block = (np.concatenate(column) for column in zip(*held))
        order = np.lexsort((doc, block, key))
        key, block, doc = key[order], block[order], doc[order]
        once = np.append(True, (key[1:] != key[:-1]) | (block[1:] != block[:-1]))
        key, block, doc = key[once], block[once], doc[once]
        # Two of its blocks are enough to compare a key with those of other texts.
        known = np.zeros(len(key), bool)
        known[2:] = key[2:] == key[:-2]
        return pa.RecordBatch.from_pydict(_by_number(
            key.view(np.uint64) % np.uint64(buckets), {"docs": doc, "keys": _short(key), "blocks": block, "known": known}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for s in segments(units, batch.column(1).to_pylist()):
                at, end = _block_ranges(s)
                block = np.array([xxhash.xxh3_64_intdigest(s.buffer[a:b]) & 0xFFFFFFFF for a, b in zip(s.start[at], end)],
                                 np.uint32)
                held.append((ids[s.row], s.key, np.repeat(block, np.diff(np.append(at, len(s.key))))))
                count += len(s.key)
                if count > KEYS_AT_ONCE:
                    yield bundle(held)
                    held, count = [], 0
        if held:
            yield bundle(held)

    def compare(table: pa.Table) -> pa.Table:
        doc, key, block, known = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (
            ("docs", np.int64), ("keys", np.uint32), ("blocks", np.uint32), ("known", bool)))
        order = np.argsort(key[~known], kind="stable")
        shared = order[_several(key[~known][order], block[~known][order])]
        doc, key = np.append(doc[known], doc[~known][shared]), np.append(key[known], key[~known][shared])
        return pa.table(_by_number((doc.view(np.uint64) * SPREAD >> np.uint64(32)) % np.uint64(doc_parts), {"docs": doc, "keys": key}))

    def of_documents(table: pa.Table) -> pa.Table:
        doc, key = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("docs", np.int64), ("keys", np.uint32)))
        return pa.table(_by_number(doc, {"keys": key}))

    return (docs.select("doc", "text")
            .mapInArrow(find, "number long, docs binary, keys binary, blocks binary, known binary")
            .groupBy("number").applyInArrow(compare, "number long, docs binary, keys binary")
            .groupBy("number").applyInArrow(of_documents, "number long, keys binary").withColumnRenamed("number", "doc"))


def _packed(docs: DataFrame) -> DataFrame:
    """The texts compressed, for a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([press.compress(t) for t in b.column(1).to_pylist()], pa.binary())],
                names=["doc", "packed"])

    return docs.select("doc", "text").mapInArrow(pack, "doc long, packed binary")


Matcher = Callable[[list[bytes], np.ndarray, np.ndarray, int], list[np.ndarray]]


def repeated_windows(docs: DataFrame, units: Units, match: Matcher) -> DataFrame:
    """``doc`` and ``found``: for each segment with repeated windows ``first``, ``windows`` and ``runs``.

    ``docs`` has a unique ``doc`` (long) and a ``text`` (binary).  ``match``
    gets segments, the places of their anchors, their smallest ids in ascending
    order and the window length, and returns the smallest id for each window of each segment.  ``runs`` holds
    pairs: the offset of a window in its segment, and the first document of the
    windows from there on.
    """
    blocks = _repeated_blocks(docs, units)
    known = blocks.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "windows"))).alias("known"))
    shared = _shared_keys(docs, units)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            keys = [np.frombuffer(k, np.uint32) for k in batch.column(2).to_pylist()]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            wanted = np.sort(_in_row(row, np.concatenate([*keys, np.zeros(0, np.uint32)])))
            known = batch.column(3)
            blocks = known.flatten()
            row = np.repeat(np.arange(len(ids)), known.value_lengths().fill_null(0).to_numpy())
            # An empty block before all others.
            low = np.append(-1, _in_row(row, blocks.field(0).to_numpy()))
            high = np.append(-1, low[1:] + blocks.field(1).to_numpy())
            for s in segments(units, (press.decompress(t.as_py()) for t in batch.column(1))):
                place = _in_row(s.row, s.first)
                near = wanted[slice(*np.searchsorted(wanted, _in_row(s.row[[0, -1]] + [0, 1], 0)))]
                key = _in_row(s.row, _short(s.key))
                found = np.append(near, -1)[np.searchsorted(near, key)] == key
                at = np.flatnonzero(found & (place >= high[np.searchsorted(low, place, "right") - 1]))
                yield pa.RecordBatch.from_pydict({
                    "doc": pa.array(ids[s.row[at]]),
                    "first": pa.array(s.first[at], pa.int64()), "key": pa.array(s.key[at]),
                    "anchor": pa.array(s.anchor[at], pa.int64()),
                    "segment": pa.array([s.buffer[a:b] for a, b in zip(s.start[at], s.end[at])], pa.binary())})

    cuts = stage(_packed(docs).join(shared.join(known, "doc", "left"), "doc")
                 .select("doc", "packed", "keys", "known")
                 .mapInArrow(cut, "doc long, first long, key long, anchor long, segment binary")
                 .withColumn("id", F.xxhash64("segment")), "segments", free_shuffles=True)
    distinct = stage(cuts.groupBy("key", "id").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last"), F.first("anchor").alias("anchor"),
        F.first("segment").alias("segment")), "distinct-segments", free_shuffles=True)
    # Both ways give the same answers, so an estimate of the number of segments is enough to choose one.
    frequent = stage(distinct.where(F.pmod("id", F.lit(COUNTED)) == 0).groupBy("key").count()
                     .where(F.col("count") > SEGMENTS_PER_ANCHOR // COUNTED).select("key"), "frequent-anchors")
    if not frequent.isEmpty():
        single = _repeated_single_windows(cuts.join(F.broadcast(frequent), "key"), units)
        blocks = blocks.unionByName(single)
        distinct = distinct.join(F.broadcast(frequent), "key", "left_anti")
    size = distinct.agg(F.sum(F.length("segment"))).first()[0] or 0

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            key = batch.column(0).to_numpy()
            for lo, hi in _groups(key):
                part = batch.slice(lo, hi - lo)
                if total > MATCH_BYTES and held[-1].column(0)[-1].as_py() != key[lo]:
                    yield _answers(held, units, match)
                    held, total = [], 0
                held.append(part)
                total += part.column(5).nbytes
        if held:
            yield _answers(held, units, match)

    answers = stage(distinct.select("key", "id", "doc", "last", "anchor", "segment").repartition(size // BYTES_PER_TASK + 1, "key")
                    .sortWithinPartitions("key").mapInArrow(answer, "key long, id long, least long, windows long, runs array<long>"),
                    "answers", free_shuffles=True)
    found = cuts.select("doc", "first", "key", "id").join(answers, ["key", "id"]).where("least < doc")
    return (found.select("doc", "first", "windows", "runs")
            .unionByName(blocks.select("doc", "first", "windows", F.array(F.lit(0).cast("long"), "least").alias("runs")))
            .groupBy("doc").agg(F.collect_list(F.struct("first", "windows", "runs")).alias("found")))


def _groups(key: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of some thousand rows that end where a key ends."""
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
    ends = ends[np.append(ends[1:] // 2_000 != ends[:-1] // 2_000, True)]
    return zip(np.append(0, ends[:-1]), ends)


def _answers(held: list[pa.RecordBatch], units: Units, match: Matcher) -> pa.RecordBatch:
    table = pa.Table.from_batches(held)
    key = table["key"].to_numpy()
    same = key[1:] == key[:-1]
    several = np.append(same, False) | np.append(False, same)
    # Alone with its anchor, a segment has no windows in common with others: only its copies need an answer.
    alone = table.filter(pa.array(~several & (table["last"].to_numpy() > table["doc"].to_numpy())))
    table = table.filter(pa.array(several)).sort_by("doc")
    firsts = [np.full(units.count(s), d) for s, d in zip(alone["segment"].to_pylist(), alone["doc"].to_pylist())]
    if table.num_rows:
        firsts += match(table["segment"].to_pylist(), table["anchor"].to_numpy(), table["doc"].to_numpy(), units.window)
    runs, least, windows = [], [], []
    for first in firsts:
        at = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        runs.append(np.stack([at, first[at]], axis=1).ravel())
        least.append(first.min())
        windows.append(len(first))
    names = pa.concat_tables([alone, table]).select(["key", "id"]).combine_chunks().to_pydict()
    return pa.RecordBatch.from_pydict(
        {**names, "least": least, "windows": windows, "runs": runs},
        pa.schema([(c, pa.int64()) for c in ("key", "id", "least", "windows")] + [("runs", pa.list_(pa.int64()))]))


def _repeated_units(ids: np.ndarray, found: pa.ListArray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first units and ends of what earlier documents have, in the order of rows."""
    segment = found.flatten()
    first, windows = (segment.field(c).to_numpy() for c in (0, 1))
    row = np.repeat(np.arange(len(ids)), found.value_lengths().fill_null(0).to_numpy())
    count = segment.field(2).value_lengths().to_numpy() // 2
    start, least = segment.field(2).flatten().to_numpy().reshape(-1, 2).T
    end = np.append(start[1:], 0)[:len(start)]
    end[np.cumsum(count) - 1] = windows  # of each segment's last run
    row, first = np.repeat(row, count), np.repeat(first, count)
    old = least < ids[row]
    return row[old], (first + start)[old], (first + end)[old] + window - 1


def remove_repeats(docs: DataFrame, units: Units, match: Matcher, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document without the units that a repeated window covers.

    Returns ``doc_id``, ``n_units``, ``n_removed``, ``spans`` (start and end of each
    removed run, in units) and ``kept``, the remaining text as bytes.  A null text is
    empty.  Ids are whole numbers and unique; rows without one stay whole.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), utf8(text_col).alias("text"))
    found = repeated_windows(docs.where("doc is not null"), units, match)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            out = {"doc_id": [], "n_units": [], "n_removed": [], "spans": [], "kept": []}
            row, low, high = _repeated_units(batch.column(0).fill_null(0).to_numpy(), batch.column(2), units.window)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for doc, packed, a, b in zip(batch.column(0).to_pylist(), batch.column(1), bounds, bounds[1:]):
                text = press.decompress(packed.as_py())
                text = text.split() if units.words else text
                change = np.bincount(low[a:b], minlength=len(text) + 1) - np.bincount(high[a:b], minlength=len(text) + 1)
                gone = np.append(np.cumsum(change[:-1]) > 0, False)
                edge = np.flatnonzero(np.diff(np.append(False, gone).astype(np.int8)))
                spans = edge.reshape(-1, 2).tolist()
                stay = [text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)])]
                out["doc_id"].append(doc)
                out["n_units"].append(len(text))
                out["n_removed"].append(int(gone.sum()))
                out["spans"].append(spans)
                out["kept"].append(b" ".join(w for part in stay for w in part) if units.words else b"".join(stay))
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("doc_id", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()),
                ("spans", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary())]))

    return (_packed(docs).join(found, "doc", "left").select("doc", "packed", "found").mapInArrow(
        remove, "doc_id long, n_units long, n_removed long, spans array<array<long>>, kept binary"))
