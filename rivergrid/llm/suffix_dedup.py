"""Remove repeated byte strings with suffix arrays.

The suffix array of a block of segments is built in linear time by grouping.
Suffixes start in one group for each first byte.  From the greatest group to
the smallest, each suffix finds the nearest earlier one in a smaller group, its
previous smaller suffix; suffixes found this way move up within their group by
how often they were found.  In the end each group shares a Lyndon prefix, and
one pass from the smallest suffix on gives the order within all groups.

Equal windows are then neighbours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rivergrid.llm.repeats import Units, remove_repeats

BYTES = Units(window=50, gram=28, words=False)
WIDE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` in order; a shorter one precedes its extensions."""
    n = len(symbols) + 1  # with an end that is smaller than any symbol
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if n > 1 else np.zeros(0, int)
    # A group is named by the place of its first suffix in the result.
    group = np.zeros(n, np.int64)
    group[order] = np.repeat(starts, np.diff(np.append(starts, n - 1))) + 1
    group = group.tolist()
    members: list[list[int] | None] = [None] * n
    size, begin = [0] * n, [0] * (n + 1)  # begin: of the group that ends before a place
    members[0], size[0] = [n - 1], 1
    for start, suffixes in zip((starts + 1).tolist(), np.split(order, starts[1:])):
        members[start], size[start] = suffixes.tolist(), len(suffixes)
        begin[start + len(suffixes)] = start
    previous = [-1] * n

    place = n
    while place:
        place = begin[place]
        suffixes = members[place]
        members[place] = None
        if len(suffixes) > 1:  # without those that have moved up
            suffixes = [s for s in suffixes if group[s] == place]
        if len(suffixes) == 1:
            suffix = suffixes[0]
            near = suffix - 1
            while near >= 0 and group[near] >= place:
                near = previous[near]
            previous[suffix] = near
            if near >= 0 and size[old := group[near]] > 1:
                size[old] -= 1
                new = old + size[old]
                begin[new + 1], begin[new] = new, old
                size[new], members[new], group[near] = 1, [near], new
            continue
        suffixes.sort()
        times: dict[int, int] = {}
        for suffix in suffixes:
            near = suffix - 1
            while near >= 0 and group[near] >= place:
                near = previous[near]
            previous[suffix] = near
            times[near] = times.get(near, 0) + 1
        times.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for near, count in times.items():
            moved.setdefault((-count, group[near]), []).append(near)
        for (_, old), found in sorted(moved.items()) if len(moved) > 1 else moved.items():
            rest = size[old] - len(found)
            if rest:
                new = old + rest
                begin[new + len(found)], begin[new] = new, old
                size[old], size[new], members[new] = rest, len(found), found
                for suffix in found:
                    group[suffix] = new

    result = [-1] * n
    result[0] = n - 1
    free = list(range(n))  # next free place of each group
    placed = bytearray(n)
    placed[n - 1] = 1
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            placed[suffix] = 1
            own = group[suffix]
            result[free[own]] = suffix
            free[own] += 1
            suffix = previous[suffix]
    return np.array(result[1:], np.int64)


def first_documents(texts: list[bytes], anchors: np.ndarray, docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text the smallest of ``docs`` that has each of its windows.

    Windows start up to the anchor, so bytes from there on are taken ``WIDE`` at
    a time: the suffix array gets shorter, and equal windows stay neighbours.
    """
    data = np.frombuffer(b"".join(texts) + bytes(window), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    counts = anchors - (anchors - sizes) // WIDE
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    wide = place >= anchors[text]
    offset = np.where(wide, anchors[text] + WIDE * (place - anchors[text]), place)
    start, symbols = begins[text] + offset, data[begins[text] + offset].astype(np.int64)
    block = np.zeros(int(wide.sum()), np.uint64)
    for i in range(WIDE):
        inside = offset[wide] + i < sizes[text[wide]]
        block = (block << np.uint64(8)) | np.where(inside, data[start[wide] + i], 0).astype(np.uint64)
    symbols[wide] = 256 + np.unique(block, return_inverse=True)[1]

    order = suffix_array(symbols)
    order = order[offset[order] + window <= sizes[text[order]]]
    text, start = text[order], start[order]
    same = np.ones(len(order) - 1, bool)
    for i in range(window):
        column = data[start + i]
        same &= column[1:] == column[:-1]
    runs = np.flatnonzero(np.append(True, ~same))
    first = np.zeros(len(data), np.int64)
    first[start] = np.repeat(np.minimum.reduceat(docs[text], runs), np.diff(np.append(runs, len(order))))
    return [first[b:b + n - window + 1] for b, n in zip(begins, sizes)]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of 50-byte strings that an earlier document has.

    See :func:`~rivergrid.llm.repeats.remove_repeats` for the result.
    """
    return remove_repeats(docs, BYTES, first_documents, id_col, text_col)
