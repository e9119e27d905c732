"""The document operators against brute-force versions on small tables with odd rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivergrid.llm import (exact_dedup, mixing, packing, phrase_dedup, repeats, sharding, simhash, suffix_dedup,
                           token_counts, topk, toxicity)
from rivergrid.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, shard int, kept boolean, hash string"


def texts():
    """Made-up texts: passages that recur, copies, near copies, and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    passage = " ".join(word() for _ in range(40))
    out = [None, "", " \t\n", "one", "One", "two words", "a" * 300, "a" * 300 + "b", " x y", "x\0y"]
    for i in range(60):
        words = [word() for _ in range(draw.randint(1, 90))]
        if i % 3 == 0:
            words[draw.randint(0, len(words)):0] = passage.split()[draw.randint(0, 15):draw.randint(20, 40)]
        out.append(draw.choice([" ", "  ", "\n"]).join(words))
    out += [out[12], out[12] + " ", out[15].replace(" ", "\n"), out[20] + " more", " ".join(passage.split() * 900)]
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, None, [None, "b", "a"][i % 3] if i % 7 else "a", i, None, "x") for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copies(docs, none, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.copy_groups(docs).collect()} == expected
    left = exact_dedup.remove_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(e[0] for e in expected if e[3])
    assert exact_dedup.copy_groups(none).count() == exact_dedup.remove_copies(none).count() == 0


def test_repeated_rows_leave_one(docs, rows):
    assert exact_dedup.remove_copies(docs.union(docs)).count() == exact_dedup.remove_copies(docs).count()


def edited_copies():
    """Random texts and copies of them in which some words differ, made up for the test."""
    draw, rows = random.Random(5), []
    for group in range(6):
        words = [f"{draw.randrange(4_000):x}" for _ in range(700)]
        for copy in range(8):
            text = [f"new{draw.random()}" if draw.random() < 0.002 * copy else w for w in words[draw.randrange(60):]]
            rows.append((8 * group + copy, " ".join(text)))
    ids = [i for i, _ in rows]
    draw.shuffle(ids)
    return [(i, text) for i, (_, text) in zip(ids, rows)]


REPEATS = [(suffix_dedup.remove_repeated_bytes, 50, False), (phrase_dedup.remove_repeated_passages, 13, True)]


@pytest.mark.parametrize("apply, window, words", REPEATS)
def test_repeats_of_edited_copies(spark, none, apply, window, words):
    rows = sorted(edited_copies())
    test_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), none, rows,
                 apply, window, words)


@pytest.mark.parametrize("apply, window, words", REPEATS)
def test_repeats(docs, none, rows, apply, window, words):
    seen, expected = {}, {}
    for i, text, *_ in rows:
        units = (text or "").encode()
        units = units.split() if words else [units[k:k + 1] for k in range(len(units))]
        gone = [False] * len(units)
        for k in range(len(units) - window + 1):
            if seen.setdefault(tuple(units[k:k + window]), i) != i:
                gone[k:k + window] = [True] * window
        kept = (b" " if words else b"").join(u for u, g in zip(units, gone) if not g)
        expected[i] = (len(units), sum(gone), kept)
    got = apply(docs).collect()
    assert {r["doc_id"]: (r["n_units"], r["n_removed"], bytes(r["kept"])) for r in got} == expected
    assert all(r["n_removed"] == sum(b - a for a, b in r["spans"]) for r in got)
    assert apply(none).count() == 0


@pytest.mark.parametrize("module, units", [(suffix_dedup, suffix_dedup.BYTES), (phrase_dedup, phrase_dedup.WORDS)])
def test_a_frequent_line_in_different_text_is_spread(spark, none, monkeypatch, module, units):
    """Made-up texts that share one line; no task may get all segments with one of its anchors."""
    monkeypatch.setattr(repeats, "SEGMENTS_PER_ANCHOR", 20, raising=False)
    monkeypatch.setattr(repeats, "COUNTED", 1, raising=False)
    draw = random.Random(3)
    words = lambda: " ".join(f"{draw.randrange(10 ** 6):x}" for _ in range(20))
    line = " ".join(f"line{i}" for i in range(15))
    rows = [(i, f"{words()} {line} {words()}") for i in range(120)]
    match = module.first_documents

    def few(texts, anchors, docs, window):
        grams = [t[a:].split()[:units.gram] if units.words else t[a:a + units.gram] for t, a in zip(texts, anchors)]
        assert max(map(grams.count, grams)) <= 20
        return match(texts, anchors, docs, window)

    monkeypatch.setattr(module, "first_documents", few)
    apply = {suffix_dedup: suffix_dedup.remove_repeated_bytes, phrase_dedup: phrase_dedup.remove_repeated_passages}
    test_repeats(spark.createDataFrame(rows, "doc_id long, text string"), none, rows,
                 apply[module], units.window, units.words)


@pytest.mark.parametrize("units", [suffix_dedup.BYTES, phrase_dedup.WORDS])
def test_shared_hashes_make_one_row_per_document(spark, monkeypatch, units):
    """However many buckets compare the hashes of a larger collection."""
    monkeypatch.setattr(repeats, "KEYS_PER_BUCKET", 500)
    docs = spark.createDataFrame(edited_copies(), "doc long, text string").withColumn("text", F.encode("text", "utf-8"))
    found = [r["doc"] for r in repeats._shared_keys(docs, units).collect()]
    assert found and len(found) == len(set(found))


def test_rows_without_id_stay_whole(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, text)], "doc_id long, text string")
    got = phrase_dedup.remove_repeated_passages(docs).select("doc_id", "n_removed", F.decode("kept", "utf-8")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 0, text), (2, 100, ""), (None, 0, text), (None, 0, text)]


def test_suffix_array_equals_sorting():
    draw = random.Random(1)
    for _ in range(500):
        text = bytes(draw.choice(b"abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(0, 40)))
        order = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_duplicates(docs, none, rows):
    prints = {i: simhash.simhash((text or "").encode()) for i, text, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    left = simhash.remove_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == set(group.values())
    assert simhash.near_duplicates(none).count() == 0


def test_large_bands_are_cut_into_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 8)
    prints = [(1 << i) | (1 << j) for i in range(12) for j in range(i)]  # chains of distance 2
    links = simhash.linked(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert {r["component"] for r in connected_components(links).collect()} == {min(prints)}


def test_components_of_a_long_path(spark):
    path = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(path).collect()} == {(i, 0) for i in range(201)}


def test_token_counts_equal_the_tokenizer(docs, none, rows):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    pieces = [("<unk>", 0.0), *token_counts.read_vocabulary(path), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    whole = Tokenizer(models.Unigram(pieces, 0, True))
    whole.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex("[ \\t-\\r]+"), "removed"),
        pre_tokenizers.Metaspace(prepend_scheme="always", split=True)])
    expected = {i: len(whole.encode(text or "").ids) for i, text, *_ in rows}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(docs).collect()} == expected
    assert token_counts.token_counts(none).count() == 0


def test_equal_scores_take_the_piece_that_starts_first():
    # "▁a" + "bc" and "▁a" + "b" + "c" score the same; the longer last piece starts first.
    count = token_counts.PieceCounter([("▁", -1.0), ("▁a", -2.0), ("bc", -2.0), ("b", -1.0), ("c", -1.0)])
    assert count("abc") == 2


def test_shards(docs, none, rows):
    got = sharding.shard_documents(docs, 4).collect()
    places, homes = defaultdict(list), defaultdict(set)
    text_of = {i: text or "" for i, text, *_ in rows}
    for r in got:
        places[r["shard"]].append(r["slot"])
        homes[text_of[r["doc_id"]]].add(r["shard"])
        assert r["size"] == len(text_of[r["doc_id"]].encode()) + 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert all(len(h) == 1 for h in homes.values()) and len(got) == len(rows)
    assert sharding.shard_documents(none).count() == 0


def test_cuts_have_the_least_capacity(spark):
    draw = random.Random(3)
    groups = sorted((draw.getrandbits(64) - (1 << 63), draw.choice([1, 5, 400])) for _ in range(300))
    cuts = sharding.minimax_cuts(spark.createDataFrame(groups, "key long, size long"), 5)
    loads = [sum(s for k, s in groups if a <= k < b) for a, b in zip([-(1 << 63), *cuts], [*cuts, 1 << 63])]

    def shards(capacity):
        count, load = 1, 0
        for _, size in groups:
            count, load = (count, load + size) if load + size <= capacity else (count + 1, size)
        return count

    assert max(loads) == next(c for c in range(400, sum(s for _, s in groups)) if shards(c) <= 5)


def test_mix(docs, none, rows):
    got = mixing.mix_sources(docs).collect()
    by = defaultdict(list)
    for r, source in ((r, {i: s for i, _, _, s, *_ in rows}[r["doc_id"]]) for r in got):
        assert 0 <= r["taken"] <= 3 * r["size"]
        by[source].append(r)
    for group in by.values():
        assert sum(r["taken"] for r in group) == round(group[0]["target"])
        assert sum(r["size"] for r in group) == group[0]["source_size"]
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].encode().split()) for r in mixed.collect()) == sum(r["taken"] for r in got)
    assert mixing.mix_sources(none).count() == 0


def test_water_fill_shares_what_small_sources_cannot_take():
    assert mixing.water_fill([10, 100, 90], [5, 2, 1], 200) == [30.0, pytest.approx(340 / 3), pytest.approx(170 / 3)]
    assert mixing.water_fill([0, 5], [1, 1], 5) == [0.0, 5.0]


def test_top_k(spark):
    draw = random.Random(2)
    vectors = [(i, [draw.choice([-1.5, 0.25, 2.0]) for _ in range(4)]) for i in range(120)]
    odd = [(500, None), (600, [1.0, None, 0.0, 0.0]), (700, [float("nan")] * 4), (None, [1.0] * 4), (800, [1.0])]
    got = topk.top_k(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"),
                     F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors}
    expected = []
    for q in range(0, 120, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == expected
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_packing(docs, none, rows):
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    special = [(10_000, "It's <|endoftext|>X... A<|endoftext|>, don't! Ünï-code…. 3rd"), (10_001, "x" * 9)]
    expected = set()
    for i, text in [(r[0], r[1]) for r in rows] + special:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected |= {(i, at // 100, at, len(ids[at:at + 100]), zlib.crc32(ids[at:at + 100].tobytes()))
                     for at in range(0, len(ids), 100)}
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(special, "doc_id long, text string"))
    got = packing.pack_documents(more, length=100).collect()
    assert {tuple(r)[:5] for r in got} == expected and len(got) == len(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert packing.pack_documents(none).count() == 0


def test_toxicity_on_held_out_texts(spark):
    """Made-up wording stands for toxic text."""
    draw = random.Random(4)
    plain = ["".join(draw.choice(["re", "on", "ti", "an"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]

    def text(toxic):
        words = draw.choices(plain, k=draw.randint(20, 200))
        for _ in range(3 * toxic):
            words.insert(draw.randint(0, len(words)), draw.choice(["grumblewort", "snarkfish", "blorbhead"]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 400)
    got = dict(docs.select("doc_id", toxicity.toxicity("text", model)).collect())
    found = [(got[i] >= toxicity.THRESHOLD) == bool(y) for i, _, y in rows[400:]]
    assert np.mean(found) > 0.97 and got[900] == got[901] < toxicity.THRESHOLD
    nothing = toxicity.train(docs, labels, F.lit(False))
    assert max(nothing.scores([b"", b"some text"])) < 0.01


def test_toxic_stems_of_a_small_language():
    """Made-up syllables stand for two languages; toxic words of the smaller one share only their stem."""
    draw = random.Random(8)

    def text(small, toxic):
        syllables = ["mu", "ko", "wa", "zi", "ju"] if small else ["re", "on", "ti", "an"]
        word = lambda n: "".join(draw.choices(syllables, k=n))
        words = [word(draw.randint(1, 5)) for _ in range(80)]
        for _ in range(4 * toxic):
            words.insert(draw.randrange(80), "grolvek" + word(4) if small else draw.choice(["snarkfish", "blorbhead"]))
        return " ".join(words).encode()

    model = toxicity.ToxicityModel([text(i < 15, True) for i in range(500)], [text(i < 150, False) for i in range(1_500)])
    found = [model.scores([text(True, toxic) for _ in range(100)]) >= toxicity.THRESHOLD for toxic in (True, False)]
    assert found[0].mean() > 0.9 and found[1].mean() < 0.1


def test_ordinary_dictionary_learns_from_all_ids(spark, monkeypatch):
    """Made-up texts in which the words change with the ids."""
    seen = []
    monkeypatch.setattr(toxicity, "ToxicityModel", lambda toxic, ordinary: seen.extend(ordinary))
    docs = spark.createDataFrame([(i, "early" if i < 200 else "late") for i in range(400)], "doc_id long, text string")
    toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")), F.lit(True))
    assert len(seen) == 400 and 60 < seen[:200].count(b"late") < 140


def test_mix_takes_rows_without_id_and_with_the_same_id(spark):
    rows = [(None if i % 3 == 0 else i // 4, " ".join([f"w{i}"] * (i % 9)), "ab"[i % 5 == 0]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    taken, texts = defaultdict(int), {(r[0], r[2], r[1].split(" ")[0]) for r in rows}
    for doc, text, source in mixed.collect():
        taken[source] += len(text.split())
        assert (doc, source, text.split(" ")[0]) in texts
    sizes = [sum(len(r[1].split()) for r in rows if r[2] == s) for s in "ab"]
    assert [taken[s] for s in "ab"] == [round(t) for t in mixing.water_fill(sizes, mixing.WEIGHTS, sum(sizes))]
