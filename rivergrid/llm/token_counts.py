"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a word.
Dynamic programming over the ends of these matches carries the best score and
its number of pieces only.  Equal scores are decided as tokenizers decide
them: the piece that starts first wins.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import utf8

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000
ROWS_AT_ONCE = 1_000
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities of a SentencePiece file.

    A unigram file holds log probabilities.  A file of another kind ranks its
    pieces by frequency; Zipf's law then gives them: log(1 / rank).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))
              and WORD_START not in model.id_to_piece(i)[1:]]
    scores = [model.get_score(i) for i in usable]
    ranked = all(s == int(s) for s in scores)
    return [(model.id_to_piece(i), -math.log(2 - s) if ranked else s) for i, s in zip(usable, scores)]


class PieceCounter:
    """Number of pieces of the best segmentation of a word.

    Characters outside the vocabulary count as their UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __call__(self, word: str) -> int:
        text = WORD_START + word
        matches = self.matches.iter(text)  # by end, the longest first
        match = next(matches, None)
        scores, counts = [0.0], [0]
        for end in range(1, len(text) + 1):
            best, count, known = -math.inf, 0, False
            while match and match[0] == end - 1:
                length, piece = match[1]
                if (total := scores[end - length] + piece) > best:
                    best, count = total, counts[end - length] + 1
                known |= length == 1
                match = next(matches, None)
            if not known and (total := scores[end - 1] + self.unknown) > best:
                best, count = total, counts[end - 1] + len(text[end - 1].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]] | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document.

    Words are separated by ASCII white space and tokenised one by one, as
    tokenizers do that mark the start of each word.  ``vocabulary`` defaults to
    the pieces of ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.  A null or empty
    text has 0 tokens.
    """
    vocabulary = vocabulary or read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    # A Python worker keeps a broadcast value, and so the words it has seen, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, {"": 0}))
    id_type = docs.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = shared.value
        counter = PieceCounter(pieces)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(text_tokens(part.column(1), counter, known))],
                                                 names=["doc_id", "n_tokens"])

    return docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).cast("string").alias("text")).mapInArrow(
        counted, f"doc_id {id_type}, n_tokens long")


def text_tokens(texts: pa.Array, counter: PieceCounter, known: dict[str, int]) -> np.ndarray:
    """Token count of each text.

    Each distinct word is looked up once.  ``known`` gets new words until it is full.
    """
    words = pc.ascii_split_whitespace(texts)
    places = words.flatten().dictionary_encode()
    distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
    counts = list(map(known.get, distinct))
    new = [i for i, count in enumerate(counts) if count is None]
    for i in new:
        counts[i] = counter(distinct[i])
    if len(known) < CACHED_WORDS:
        known.update((distinct[i], counts[i]) for i in new)
    before = np.append(0, np.cumsum(np.array(counts, np.int64)[places.indices.to_numpy()]))
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    return before[ends[1:]] - before[ends[:-1]]
