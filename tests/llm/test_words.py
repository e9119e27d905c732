"""Operators on the words of documents against brute-force versions on small tables with odd rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivergrid.llm import collocations, divergence, pieces

SCHEMA = "doc_id long, text string, lang string, source string, count long, value long, ids string"


def rows():
    """Made-up texts of several sources and languages, with odd ones."""
    draw = random.Random(7)
    words = ["the", "The", "of", "été", "x1y", "don't", "a-b", "漢字", "end.", "stop!", "ÉTÉ", "\x7f", "river", "  "]
    texts = [None, "", " ", "\n\n", "1 2 3", "the", "The the THE", "a" * 5000, " " * 70, "▁", "x\0y", "the of " * 3000]
    texts += [draw.choice([" ", "  ", "\t", "\n"]).join(draw.choices(words, range(1, 15), k=draw.randint(0, 60)))
              for _ in range(300)]
    return [(i, t, draw.choice(["en", "en", "fr", None, ""]), draw.choice(["s1", "s2", "s10", None, "é", ""]), 1, 2, "x")
            for i, t in enumerate(texts + texts[:20])] + [(None, "the of", "xx", "only", 1, 2, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_equal_those_of_the_library(docs, none):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    tokenizer = pieces.load(docs)
    encoded = pieces.encode(docs, tokenizer)
    got = encoded.select("doc_id", "ids", pieces.decode("ids", tokenizer).alias("text")).collect()
    want = [(i, model.encode(t or "")) for i, t, *_ in rows()]
    assert sorted(map(tuple, got), key=str) == sorted(((i, ids, model.decode(ids)) for i, ids in want), key=str)
    assert pieces.encode(none, tokenizer).count() == 0
    assert none.select(pieces.decode(F.array().cast("array<int>"), tokenizer)).count() == 0


def test_long_words_are_not_remembered_for_ever():
    tokenizer = pieces.PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    draw = random.Random(3)
    for _ in range(60):
        text = "".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(20_000))  # made up, without blanks
        ids, _ = tokenizer.encode([text])
        assert tokenizer.decode(ids, np.array([len(ids)])) == [text]
    assert len(tokenizer.ids) <= 2_100_000


def test_pieces_of_random_texts():
    """Rows of blanks and of equal letters, and mixed scripts, made up for the test."""
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model, tokenizer, draw = SentencePieceProcessor(model_file=path), pieces.PieceTokenizer(path), random.Random(2)
    texts = [" " * n + c for n in range(150) for c in ("", "z")] + [c * n for c in "a=é-" for n in range(1, 99, 7)]
    texts += ["".join(draw.choice(draw.choice(["ab ", "ABé ▁ ", "the and ing ", "\n\t=-_.", "0 a", "漢字😀 é"]))
                      for _ in range(draw.randint(0, 60))) for _ in range(5_000)]
    ids, count = tokenizer.encode(texts)
    end, decoded = count.cumsum(), tokenizer.decode(ids, count)
    for text, a, b, back in zip(texts, end - count, end, decoded):
        assert (ids[a:b].tolist(), back) == ((want := model.encode(text)), model.decode(want))


@pytest.mark.parametrize("sources, terms", [(32, 8_192), (2, 3)])
def test_divergence(docs, none, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    having, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows():
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        having[lang or ""].update(set(found))
        used[lang or "", source or ""].update(found)
    want = set()
    for lang in having:
        kept = sorted(t for t, n in having[lang].items() if n >= 10)
        groups = {s: c for (other, s), c in used.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        parts = lambda p, q: [(a - b) ** 2 // (a + b) for a, b in zip(p, q)]
        overall = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            own = shares(count)
            pairs = [(-sum(parts(own, shares(c))), s.encode(), s) for s, c in groups.items() if s != source]
            top = [(-v, t.encode(), t) for t, v, a, b in zip(kept, parts(own, overall), own, overall)
                   if count[t] and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(top)[:10])):
                want |= {(lang, source, part, t, -v, rank) for rank, (v, _, t) in enumerate(items, 1)}
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == want
    assert divergence.source_divergence(none).count() == 0


@pytest.mark.parametrize("suffixes", [4_000_000, 300])
def test_phrases(docs, none, monkeypatch, suffixes):
    monkeypatch.setattr(collocations, "SUFFIXES_PER_BUCKET", suffixes)
    monkeypatch.setattr(collocations, "SUFFIXES_PER_ROUTE", suffixes)
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows():
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {p: a for p, a in count.items() if a >= 5 and len(p) > 2}
    scored = defaultdict(list)
    for (lang, *words), a in found.items():
        inside = any(100 * b >= 80 * a and len(other) > len(words) + 1 and other[0] == lang
                     and any(list(other[i:i + len(words)]) == words for i in range(1, len(other) - len(words) + 1))
                     for other, b in found.items())
        if not inside:
            parts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(parts))
            scored[lang].append((-score, -a, " ".join(words).encode(), l, r))
    want = {(lang, rank, p.decode(), -a, l, r, total[lang], -score) for lang, all_ in scored.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(all_)[:40], 1)}
    assert len(want) > 20
    assert {tuple(r) for r in collocations.phrases(docs, 5, 40).collect()} == want
    assert collocations.phrases(none).count() == 0
