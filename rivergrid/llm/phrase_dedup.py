"""Remove repeated passages of words by relative Lempel-Ziv parsing.

Each segment of text is factored greedily against a reference block: the
segments of earlier documents.  A factor is the longest run of words from its
start that also follows the place found in the reference.  Factors of at least
a window's length are repeats.  Windows that cross the end of a factor are
looked up by themselves, so none is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rivergrid.llm.repeats import Units, remove_repeats

WORDS = Units(window=13, gram=4, words=True)


def first_documents(texts: list[bytes], _anchors: np.ndarray, docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text the smallest of ``docs`` (ascending) that has each of its windows."""
    places: dict[tuple[bytes, ...], tuple[int, int]] = {}
    parsed: list[tuple[list[bytes], np.ndarray]] = []
    for text, doc in zip(texts, docs.tolist()):
        words = text.split()
        first = np.full(len(words) - window + 1, doc)
        own = len(parsed)
        parsed.append((words, first))
        at = 0
        while at < len(first):
            ref, start = places.setdefault(tuple(words[at:at + window]), (own, at))
            if (ref, start) == (own, at):
                at += 1
                continue
            source, known = parsed[ref]
            length = window
            while (at + length < len(words) and start + length < len(source)
                   and words[at + length] == source[start + length]):
                length += 1
            count = length - window + 1
            if ref != own:
                first[at:at + count] = known[start:start + count]
            at += count
    return [first for _, first in parsed]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of 13-word windows that an earlier document has.

    Words are separated by ASCII white space and compared unchanged.  See
    :func:`~rivergrid.llm.repeats.remove_repeats` for the result.
    """
    return remove_repeats(docs, WORDS, first_documents, id_col, text_col)
