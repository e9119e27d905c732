"""Phrases whose words occur together far more often than apart.

A phrase is counted where the text from each of its words on, its suffix, meets
all suffixes that begin alike.  Suffixes are routed by their leading words up to
the first that is not frequent, so no route gets more of them than such a word
occurs.  Phrases of frequent words only are counted in parts, which are summed.

In a task the pointers to the suffixes are sorted by a three-way quicksort that
goes on to the next word inside equal partitions.  Their sizes are the counts.
Partitions too small for a phrase are abandoned, and with them all longer phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.llm.common import stage, utf8

LONGEST = 4
LEAST_COUNT = 30
CONTAINED_PERCENT = 80
TOP = 2_000
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"
# Suffixes of one bucket, and of one route, about.
SUFFIXES_PER_BUCKET = 1_000_000
SUFFIXES_PER_ROUTE = 1_000_000
# Frequent words are sent to all tasks; there are at most so many of them.
MOST_FREQUENT_WORDS = 200_000
BYTES_AT_ONCE = 2_000_000

# A-Z in lower case; a tab separates words like a space; marks and line ends separate pieces.
TEXT_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b
                   for b in range(256))
PIECE_END = "\n"


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[str]]]:
    """Distinct words, the number of each word of the text, and its row, with the languages of the rows.

    Word 0 is empty, and word 1 stands between pieces.
    """
    for batch in batches:
        texts = batch.column(1).to_pylist()
        size = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
        ends = np.flatnonzero(np.diff(np.append(size, -1))) + 1
        for low, high in zip([0, *ends.tolist()], ends.tolist()):
            clean = [t.translate(TEXT_BYTES).replace(b"\n", b" \n ").decode() + " \n" for t in texts[low:high]]
            found = pc.split_pattern(pa.array(clean, pa.large_string()), " ")
            row = np.repeat(np.arange(high - low), found.value_lengths().to_numpy())
            words = pa.chunked_array([pa.array(["", PIECE_END], pa.large_string()), found.flatten()]).combine_chunks()
            words = words.dictionary_encode()
            code = words.indices.to_numpy()[2:]
            yield words.dictionary, code[code > 0], row[code > 0], batch.column(0).slice(low, high - low).to_pylist()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and its ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, code, row, lang in _words(batches):
            names = {name: i for i, name in enumerate(dict.fromkeys(lang))}
            group = np.array([names[name] for name in lang])[row]
            key, times = np.unique((group * len(words) + code)[code > 1], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(names), pa.string()).take(pa.array(key // len(words))),
                 words.take(pa.array(key % len(words))).cast(pa.string()), pa.array(times)],
                names=["lang", "phrase", "count"])

    return (docs.mapInArrow(count, "lang string, phrase string, count long")
            .groupBy("lang", "phrase").agg(F.sum("count").alias("count")))


def _numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each different combination of the columns, and the number of that of each row."""
    group = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        _, first, group = np.unique(group * (int(column.max(initial=0)) + 1) + column, return_index=True, return_inverse=True)
    return first, group


def _suffixes(docs: DataFrame, frequent, buckets: int) -> DataFrame:
    """Suffixes of at least two words, packed by ``bucket``.

    ``langs`` and ``words`` are the languages and distinct words of a pack.  ``codes``
    has rows of numbers: the places of each suffix's language and words there, how
    many suffixes it stands for, and the place of its first word that is not frequent.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for words, code, row, lang in _words(batches):
            names = {name: i for i, name in enumerate(dict.fromkeys(lang))}
            common = pc.is_in(words, pa.array(frequent.value, words.type)).to_numpy(zero_copy_only=False)
            strings = words.to_numpy(zero_copy_only=False)
            lang_digest, digest = (np.array([xxhash.xxh3_64_intdigest(w) for w in all_], np.uint64)
                                   for all_ in (names, strings))
            at = np.flatnonzero(code > 1)
            suffix = [np.array([names[name] for name in lang], np.int32)[row[at]], code[at]]
            inside = np.ones(len(at), bool)
            for k in range(1, LONGEST):
                after = code[np.minimum(at + k, len(code) - 1)]
                inside &= after > 1
                suffix.append(np.where(inside, after, 0))
            depth = np.full(len(at), LONGEST + 1, np.int32)
            for k in range(LONGEST, 0, -1):
                depth[~common[suffix[k]] & (suffix[k] > 0)] = k
            table = np.stack([*suffix, np.ones(len(at), np.int32), depth]).astype(np.int32)[:, suffix[2] > 0]
            # Equal suffixes of frequent words have one route, so they become one.
            alike = table[-1] > LONGEST
            first, group = _numbered(*table[:LONGEST + 1, alike])
            merged = table[:, alike][:, first]
            merged[-2] = np.bincount(group, minlength=len(first))
            table = np.concatenate([table[:, ~alike], merged], axis=1)
            route = lang_digest[table[0]]
            for k in range(1, LONGEST + 1):
                mixed = (route ^ (route >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + digest[table[k]]
                route = np.where(k <= table[-1], mixed, route)
            bucket = ((route ^ (route >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            table, bucket = table[:, order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            out = {"bucket": bucket[starts], "langs": [list(names)] * len(starts), "words": [], "codes": []}
            for part in np.split(table, starts[1:], axis=1) if len(starts) else ():
                used, place = np.unique(part[1:-2], return_inverse=True)
                out["words"].append(" ".join(strings[used]))
                rows = np.concatenate([part[:1], place.reshape(LONGEST, -1), part[-2:]])
                out["codes"].append(press.compress(rows.astype("<u4" if rows.max() >> 16 else "<u2").tobytes()
                                                   + (b"\4" if rows.max() >> 16 else b"\2")))
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("bucket", pa.int64()), ("langs", pa.list_(pa.string())), ("words", pa.string()), ("codes", pa.binary())]))

    return docs.mapInArrow(pack, "bucket long, langs array<string>, words string, codes binary")


def equal_partitions(group: np.ndarray, word: np.ndarray, worth: np.ndarray, least: int) -> list[np.ndarray]:
    """Pointers with the same ``group`` and ``word``, one partition after the other, and the number of each one's.

    All groups are divided at once: into the pointers whose word is less than,
    equal to and greater than that in the middle of the group.  Equal ones are
    done, the others go on.  Partitions worth less than ``least`` are left out.
    """
    pointer, done, count = np.arange(len(group)), [], 0
    while len(pointer):
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(np.append(starts, len(group)))
        pivot = np.repeat(word[pointer[starts + sizes // 2]], sizes)
        side = np.sign(word[pointer] - pivot) + 1
        side += 3 * np.repeat(np.arange(len(starts)), sizes)
        keep = np.bincount(side, worth[pointer])[side] >= least
        pointer, side = pointer[keep], side[keep]
        order = np.argsort(side, kind="stable")
        pointer, group = pointer[order], side[order]
        equal = group % 3 == 1
        done.append((pointer[equal], group[equal] // 3 + count))
        count += len(starts)
        pointer, group = pointer[~equal], group[~equal]
    return [np.concatenate(c) for c in zip(*done)] if done else [np.zeros(0, np.int64)] * 2


def _count_phrases(table: pa.Table, least: int) -> pa.Table:
    """``lang``, ``phrase`` and ``count`` of the suffixes in one bucket."""
    press, parts, base, lang_base = zstandard.ZstdDecompressor(), [], 0, 0
    langs = table["langs"].combine_chunks()
    lists = pc.split_pattern(table["words"].combine_chunks().cast(pa.large_string()), " ")
    for packed, size, lang_size in zip(table["codes"].to_pylist(), lists.value_lengths().to_pylist(),
                                       langs.value_lengths().to_pylist()):
        raw = press.decompress(packed)
        rows = np.frombuffer(raw[:-1], f"<u{raw[-1]}").reshape(LONGEST + 3, -1).astype(np.int32)
        rows[0] += lang_base
        rows[1:-2] += base
        parts.append(rows)
        base, lang_base = base + size, lang_base + lang_size
    langs, words = langs.flatten().dictionary_encode(), lists.flatten().dictionary_encode()
    rows = np.concatenate(parts, axis=1)
    parts.clear()
    rows[0], rows[1:-2] = langs.indices.to_numpy()[rows[0]], words.indices.to_numpy()[rows[1:-2]]
    words, empty = words.dictionary, pc.index(words.dictionary, "").as_py()
    suffix, times, depth = rows[:-2], rows[-2], rows[-1]
    out = []
    # The leading words are sorted at once, all others inside their partitions.
    _, group = _numbered(suffix[0], suffix[1], suffix[2])
    pointer = np.argsort(group, kind="stable")
    group = group[pointer]
    for length in range(2, LONGEST + 1):
        worth = np.where(depth > length, least, times)
        if length > 2:
            going = suffix[length][pointer] != empty
            pointer, group = pointer[going], group[going]
            inner, group = equal_partitions(group, suffix[length][pointer], worth[pointer], least)
            pointer = pointer[inner]
            order = np.argsort(group, kind="stable")
            pointer, group = pointer[order], group[order]
        elif len(group):
            keep = np.bincount(group, worth[pointer])[group] >= least
            pointer, group = pointer[keep], group[keep]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        if not len(starts):
            break
        texts = [words.take(pa.array(suffix[k][pointer[starts]])) for k in range(1, length + 1)]
        out.append(pa.table({"lang": langs.dictionary.take(pa.array(suffix[0][pointer[starts]])),
                             "phrase": pc.binary_join_element_wise(*texts, pa.scalar(" ", words.type)).cast(pa.string()),
                             "count": pa.array(np.add.reduceat(times[pointer], starts, dtype=np.int64), pa.int64())}))
    return pa.concat_tables(out) if out else pa.table(
        {"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "count": pa.array([], pa.int64())})


def phrase_counts(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of phrases of two words and more that occur ``least`` times.

    ``docs`` has ``lang`` and ``text`` (binary), ``words`` the counts of its words.
    """
    total = words.agg(F.sum("count")).first()[0] or 0
    often = max(SUFFIXES_PER_ROUTE, total // MOST_FREQUENT_WORDS)
    frequent = [r["phrase"] for r in words.groupBy("phrase").agg(F.sum("count").alias("count"))
                .where(F.col("count") > often).select("phrase").collect()]
    frequent = docs.sparkSession.sparkContext.broadcast(frequent)
    suffixes = _suffixes(docs, frequent, total // SUFFIXES_PER_BUCKET + 1)
    counted = suffixes.groupBy("bucket").applyInArrow(
        lambda table: _count_phrases(table, least), "lang string, phrase string, count long")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _part(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of every language by ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts do
    that score lowest, and ``n`` the number of words of the language.  A phrase that
    mostly occurs inside a longer one is left out.  Rows without a language are one
    language, ``und``; a null text is empty.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                       utf8(text_col).alias("text"))
    words = stage(word_counts(docs), "word-counts")
    found = stage(phrase_counts(docs, words, least), "phrase-counts")
    counts = found.unionByName(words.where(F.col("count") >= least))
    split, cut = F.split("phrase", " "), F.col("k")
    size = F.size(split)
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k", _part(split, F.lit(1), cut).alias("first"),
        _part(split, cut + 1, size - cut).alias("rest"))
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(SCORE_SCALE).cast("decimal(10,0)"),
                            (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c")))
    # The most frequent longer phrase around each phrase.
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda first: _part(split, first, n)))))
    around = (found.where(size > 2).select("lang", inner.alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    own = (F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * CONTAINED_PERCENT)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(around, ["lang", "phrase"], "left").where(own)
            .select("lang", "phrase", "a", "c.l", "c.r", "c.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top))
    return best.join(words.groupBy("lang").agg(F.sum("count").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
