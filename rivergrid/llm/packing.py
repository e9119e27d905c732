"""Pack tokenised documents into sequences by hierarchical best fit.

Documents are packed in tasks of bounded size by best fit, largest first.
Nearly full sequences are final.  The others become items of the next round,
in which fewer tasks pack them together, until one task has packed the rest or
nothing more fits.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import stage, utf8

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE = 2_048
END_OF_TEXT = 0
ITEMS_PER_TASK = 50_000
# Sequences with at most this many free places are final in any round.
SLACK = 8
CACHED_WORDS = 1_000_000
ROWS_AT_ONCE = 1_000
TOKENIZER_FILE = "word_bpe_49k.json"


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts and checksums of each document's pieces of ``length`` ids.

    A document is its ids and one ``END_OF_TEXT``; a null text is empty.  Only
    longer documents have more than one piece.  Returns ``doc_id``, ``piece``,
    ``length`` and ``ids_crc32`` of the little-endian 32-bit ids.
    ``tokenizer_file`` is read here and must ignore case, split at white space and
    keep ASCII letters together.
    """
    from tokenizers import Tokenizer

    id_type = docs.schema[id_col].dataType
    # A Python worker keeps a broadcast value, and so the words it has seen, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(tokenizer_file), {}))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on each core; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            found = {"row": [], "piece": [], "length": [], "ids_crc32": []}
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                for row, ids in enumerate(token_ids(batch.column(1).slice(first, ROWS_AT_ONCE), *shared.value), first):
                    ids += END_OF_TEXT.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at:at + 4 * length]
                        found["row"].append(row)
                        found["piece"].append(piece)
                        found["length"].append(len(part) // 4)
                        found["ids_crc32"].append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found["row"], pa.int64())),
                 pa.array(found["piece"], pa.int32()), pa.array(found["length"], pa.int64()),
                 pa.array(found["ids_crc32"], pa.int64())],
                names=["doc_id", "piece", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).cast("string").alias("text")).mapInArrow(
        tokenise, f"doc_id {id_type.simpleString()}, piece int, length long, ids_crc32 long")


def token_ids(texts: pa.Array, tokenizer: Tokenizer, known: dict[str, bytes]) -> Iterator[bytes]:
    """The ids of each text, as little-endian 32-bit numbers.

    Each distinct word is looked up once.  ``known`` gets new words until it is full.
    """
    words = pc.ascii_split_whitespace(texts)
    places = words.flatten().dictionary_encode()
    distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = list(map(known.get, distinct))
    new = [i for i, code in enumerate(codes) if code is None]
    # Letters and the marks behind them are separate units.  The model takes letters directly.
    model, others, marks = tokenizer.model, [], {"": b""}
    for i in new:
        word = distinct[i]
        letters = word.rstrip(string.punctuation)
        if letters.isascii() and letters.isalpha():
            end = word[len(letters):]
            if end not in marks:
                marks[end] = _packed_ids(tokenizer.encode(end, add_special_tokens=False).ids)
            codes[i] = _packed_ids([token.id for token in model.tokenize(letters.lower())]) + marks[end]
        else:
            others.append(i)
    for i, coded in zip(others, tokenizer.encode_batch_fast([distinct[i] for i in others], add_special_tokens=False)):
        codes[i] = _packed_ids(coded.ids)
    if len(known) < CACHED_WORDS:
        known.update((distinct[i], codes[i]) for i in new)
    at = places.indices.to_numpy().tolist()
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    for low, high in zip(ends, ends[1:]):
        yield b"".join(map(codes.__getitem__, at[low:high]))


def _packed_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, goes where least room is left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has r places left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _pack(items: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """One row for each bin: its members, moved behind each other, and its size."""
    sizes = items["size"].to_numpy()
    bins = best_fit(sizes, capacity)
    order = np.array([i for b in bins for i in b], np.int64)
    counts = np.array([len(b) for b in bins])
    ends = np.cumsum(sizes[order])
    totals = np.add.reduceat(sizes[order], np.cumsum(counts) - counts)
    base = ends - sizes[order] - np.repeat(np.cumsum(totals) - totals, counts)
    lists = items["members"].combine_chunks().take(pa.array(order))
    lengths = lists.value_lengths().to_numpy()
    members = lists.flatten()
    fields = {members.type[i].name: column for i, column in enumerate(members.flatten())}
    fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(base, lengths))
    per_bin = np.add.reduceat(lengths, np.cumsum(counts) - counts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(per_bin)]), pa.int32())
    return pa.table({
        "sequence_id": pa.array(first_id + np.arange(len(bins)), pa.int64()),
        "size": pa.array(totals, pa.int64()),
        "members": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), names=list(fields))),
    })


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    ``pieces`` has a column ``length`` between 1 and ``capacity``; its other
    columns are kept.  No sequence is longer than ``capacity``.
    """
    columns = [c for c in pieces.columns if c != "offset"]
    items = stage(pieces.select(
        F.col("length").cast("long").alias("size"),
        F.array(F.struct(*columns, F.lit(0).cast("long").alias("offset"))).alias("members"),
        F.xxhash64(*columns).alias("deal")), "pieces")
    schema = f"sequence_id long, size long, members {items.schema['members'].dataType.simpleString()}"
    final, level, count = [], 0, items.count()
    while count:
        tasks = -(-count // ITEMS_PER_TASK)

        def pack(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if any(b.num_rows for b in batches):
                first = (level << 56) + (TaskContext.get().partitionId() << 32)
                yield from _pack(pa.Table.from_batches(batches), capacity, first).to_batches(2_000)

        packed = stage(items.repartition(tasks, "deal").select("size", "members")
                       .mapInArrow(pack, schema), "packed")
        room = packed.where(F.col("size") < capacity - SLACK)
        left = room.count()
        if tasks == 1 or left > 0.9 * count:
            final.append(packed)
            break
        final.append(packed.where(F.col("size") >= capacity - SLACK))
        items = room.select("size", "members", F.xxhash64("sequence_id").alias("deal"))
        level, count = level + 1, left
    if not final:
        final = [pieces.sparkSession.createDataFrame([], schema)]
    out = final[0]
    for more in final[1:]:
        out = out.unionByName(more)
    return out.select("sequence_id", F.explode("members").alias("m")).select("m.*", "sequence_id")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents in sequences of at most ``length`` tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, tokenizer_file, length, id_col, text_col)
    return pack_pieces(pieces, length).select(
        "doc_id", "piece", (F.col("piece").cast("long") * length).alias("start"), "length",
        "ids_crc32", "sequence_id", "offset")
