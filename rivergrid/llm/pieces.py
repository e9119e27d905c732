"""Encode texts to the tokens of a SentencePiece byte pair model and decode them.

Characters of many words lie in one flat array of symbols.  Each round finds the
pair of the best rank in every word, joins its occurrences from the left, and
closes the gaps; words without a pair leave the array.  A join that opens a pair
of the same or a better rank ends the round for its word, because that pair is
then next.  The result equals joining one pair at a time.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import utf8

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_TEXT = " ⁇ "
# What a worker remembers of the words it has seen.  Words of a script without blanks can be as long as a text.
CACHED_WORDS = 300_000
CACHED_TOKENS = 2_000_000
# Some arrays need dozens of bytes for each character.
CHARACTERS_AT_ONCE = 500_000
NO_PAIR = np.int32(2 ** 31 - 1)

# The kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Every byte that is no UTF-8 becomes a replacement character of its own.
codecs.register_error("replace_each", lambda e: ("�" * (e.end - e.start), e.end))


def slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of the slices of an array that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceTokenizer:
    """The tables of a model, and the words that were encoded already."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        kinds = [p.type for p in model.pieces]
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only byte pair models with byte fallback that leave the text unchanged are supported")
        self.size = len(kinds)
        names = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        _, rank = np.unique([-model.pieces[i].score for i in names.values()], return_inverse=True)
        # A character outside the vocabulary is the symbol after the last piece plus its code.
        self.characters = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        pairs, self.neighbours = {}, set()

        def symbol(part: str) -> int | None:
            return names.get(part, self.size + ord(part) if len(part) == 1 else None)

        for (name, i), r in zip(names.items(), rank):
            if len(name) == 1:
                self.characters[ord(name)] = i
            self.neighbours.update((ord(a) << 21) + ord(b) for a, b in zip(name, name[1:]))
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    pairs[(left << 21) + right] = (r, i)
        self.neighbours = np.array(sorted(self.neighbours), np.int64)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks, self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int32).T
        self.bytes = np.zeros(256, np.int32)
        surfaces = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                surfaces.append(bytes([int(p.piece[3:5], 16)]))
            else:
                surfaces.append({NORMAL: p.piece.replace(BLANK, " "), UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}[p.type].encode())
        self.surface_sizes = np.array([len(s) for s in surfaces])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.blank_first = np.array([p.piece.startswith(BLANK) and p.type == NORMAL for p in model.pieces])
        self.forget()
        self.word = re.compile(self._word_pattern(names))

    def _word_pattern(self, names: dict[str, int]) -> str:
        """Words with the blanks before them; no piece has a blank after another character.

        A long row of blanks is cut into pieces of the greatest length, if the rounds do so too.
        """
        if any(BLANK in name.lstrip(BLANK) for name in names):
            raise ValueError("pieces that go beyond a word are not supported")
        most = max((len(n) for n in names if not n.strip(BLANK)), default=0)
        row = [self.encode_words([BLANK * n])[0].tolist() for n in range(1, 5 * most)]
        if most > 1 and all(row[n + most] == row[most - 1] + row[n] for n in range(most, 4 * most - 1)):
            return f" {{{most}}}(?= {{{2 * most}}})| +[^ ]*"
        return " +[^ ]*"

    def forget(self) -> None:
        """Start without known words."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the piece that it makes."""
        key = (left.astype(np.int64) << 21) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_PAIR), self.joined[at]

    def _next_pairs(self, symbol: np.ndarray, part: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`_pair` of the symbols ``at`` and those after them in the same part of a word."""
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, joined = self._pair(symbol[at], symbol[after])
        return np.where((after > at) & (part[after] == part[at]), rank, NO_PAIR), joined

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, and the number of tokens of each."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # Characters that no piece has side by side never meet, so a word may be divided between them.
        near = (code[:-1] << 21) + code[1:]
        found = np.minimum(np.searchsorted(self.neighbours, near), len(self.neighbours) - 1)
        apart = (self.neighbours[found] != near) | (word[1:] != word[:-1])
        part = np.append(0, np.cumsum(apart)) if len(code) else np.zeros(0, np.int64)
        symbol, place = self.characters[code], np.arange(len(code))
        # Of each symbol and the next one: the rank of the pair and the piece that it makes.
        rank, joined = self._next_pairs(symbol, part, place)
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(part))))
            rest = best != NO_PAIR
            done.append((place[~rest], symbol[~rest]))
            symbol, place, part, rank, joined, best = (a[rest] for a in (symbol, place, part, rank, joined, best))
            if not len(symbol):
                break
            # Of pairs that overlap, every second one from the left.
            hit = rank == best
            row = np.arange(len(hit))
            row_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), row, 0))
            at = np.flatnonzero(hit & ((row - row_start) % 2 == 0))
            made, limit = joined[at], best[at]
            before = np.where(np.append(False, at[1:] == at[:-1] + 2), np.append(0, made[:-1]), symbol[at - 1])
            after = np.minimum(at + 2, len(symbol) - 1)
            opens = ((at > 0) & (part[at - 1] == part[at]) & (self._pair(before, made)[0] <= limit)
                     | (at + 2 < len(symbol)) & (part[after] == part[at]) & (self._pair(made, symbol[after])[0] <= limit))
            # Only joins up to the first that opens such a pair.
            opened = np.cumsum(opens) - opens
            first = np.flatnonzero(np.append(True, part[at[1:]] != part[at[:-1]]))
            now = at[opened == np.repeat(opened[first], np.diff(np.append(first, len(at))))]
            symbol[now] = joined[now]
            keep = np.ones(len(symbol), bool)
            keep[now + 1] = False
            symbol, place, part, rank, joined = (a[keep] for a in (symbol, place, part, rank, joined))
            changed = now - np.arange(len(now))
            changed = np.append(changed, np.maximum(changed - 1, 0))
            rank[changed], joined[changed] = self._next_pairs(symbol, part, changed)
        place, symbol = (np.concatenate(a) for a in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, np.int32))
        order = np.argsort(place, kind="stable")
        word, symbol = word[place[order]], symbol[order]
        unknown = np.flatnonzero(symbol >= self.size)
        if len(unknown):
            utf = [self.bytes[list(chr(c).encode())] for c in (symbol[unknown] - self.size).tolist()]
            sizes = np.ones(len(symbol), np.int64)
            sizes[unknown] = [len(u) for u in utf]
            word, symbol = np.repeat(word, sizes), np.repeat(symbol, sizes)
            symbol[symbol >= self.size] = np.concatenate(utf)
        return symbol, np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, and the number of tokens of each."""
        if len(self.known) > CACHED_WORDS or len(self.ids) > CACHED_TOKENS:
            self.forget()
        words = [self.word.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        new = list({w for ws in words for w in ws if w not in self.known})
        if new:
            ids, sizes = self.encode_words([w.replace(" ", BLANK) for w in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.append(self.starts, np.cumsum(sizes) - sizes + len(self.ids))
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        count = np.array([len(ws) for ws in words])
        index = np.fromiter((self.known[w] for ws in words for w in ws), np.int64, count.sum())
        sizes = self.sizes[index]
        before = np.append(0, np.cumsum(sizes))
        ends = np.cumsum(count)
        return self.ids[slices(self.starts[index], sizes)], before[ends] - before[ends - count]

    def decode(self, ids: np.ndarray, count: np.ndarray) -> list[str]:
        """Texts of ``count`` tokens each.  The blank that encoding puts before a text is left out."""
        sizes = self.surface_sizes[ids]
        text = self.surfaces[slices(self.surface_starts[ids], sizes)].tobytes()
        before = np.append(0, np.cumsum(sizes))
        ends = np.cumsum(count)
        low, high = before[ends - count], before[ends]
        some = np.flatnonzero(high > low)
        # The first piece that is not empty.
        first = np.searchsorted(before, low[some], "right") - 1
        low[some] += self.blank_first[ids[first]]
        return [text[a:b].decode("utf-8", "replace_each") for a, b in zip(low.tolist(), high.tolist())]


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Rows in groups of about CHARACTERS_AT_ONCE."""
    ends = np.flatnonzero(np.diff(np.append(np.cumsum(sizes) // CHARACTERS_AT_ONCE, -1))) + 1
    return (slice(a, b) for a, b in zip([0, *ends.tolist()], ends.tolist()))


def load(docs: DataFrame, model_file: str | None = None):
    """The tables of a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``, for all tasks."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return docs.sparkSession.sparkContext.broadcast(vars(PieceTokenizer(path)))


def _with_tables(tables) -> PieceTokenizer:
    """The tokenizer in a task.

    A Python worker keeps a broadcast value, and so the words it has seen, from task to task.
    """
    tokenizer = object.__new__(PieceTokenizer)
    tokenizer.__dict__ = tables.value
    return tokenizer


def encode(docs: DataFrame, tokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the tokens ``ids`` of every row; none for a null or empty text."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _with_tables(tokenizer)
        for batch in batches:
            size = np.diff(np.frombuffer(batch.column(1).buffers()[1], np.int32)[batch.column(1).offset:][:batch.num_rows + 1])
            for part in _parts(size):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, count = pieces.encode(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(ids, count)], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).cast("string").alias("text")).mapInArrow(
        encoded, f"doc_id {id_type}, ids array<int>")


def _lists(ids: np.ndarray, count: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(ids, pa.int32()))


def decode(ids: str | Column, tokenizer) -> Column:
    """The text of a column of tokens; null tokens give an empty text."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        count = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        tokens = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(count)
        texts, pieces = [], _with_tables(tokenizer)
        for part in _parts(count):
            low, high = ends[part.start] - count[part.start], ends[part.stop - 1]
            texts += pieces.decode(tokens[low:high], count[part])
        return pa.array(texts, pa.string())

    return decoded(ids)
