"""Classify toxic text by compression distance.

Two zstandard dictionaries are trained on labelled documents: one on ordinary
text, and one on the stems of words that set toxic text apart.  A window of
text that gets shorter with both than with the first alone is written as toxic
text is.  How many bytes a document's windows save is turned into a
probability by a logistic model fitted to the same labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import utf8

WINDOW = 32
# Levels below 5 look up too few places of a dictionary.
LEVEL = 5
# zstandard starts no match in the last bytes of its input, so windows get a common end.
END = bytes(12)
ORDINARY_BYTES = 8_192
FEATURES = 5
# Labelled documents to learn from: so many at most, and none of them longer.
MAX_SAMPLE = 12_000
MAX_SAMPLE_BYTES = 50_000
# Ordinary texts of the sample from which the ordinary dictionary is trained.
MAX_DICTIONARY_TEXTS = 2_000
# Stems of toxic text have so many bytes, are in so many toxic documents, and are so many times as
# frequent there as elsewhere.  By chance one is that frequent with a probability of about exp(-MIN_EVIDENCE).
STEM_BYTES = range(4, 13)
MIN_DOCUMENTS = 3
MIN_RATIO = 4.0
MIN_EVIDENCE = 16.0
THRESHOLD = 0.3


def windows(text: bytes) -> list[bytes]:
    """The whole text in pieces of at most ``WINDOW`` bytes, cut at spaces where it has any."""
    text, out, at = b" " + b" ".join(text.lower().split()) + b" ", [], 0
    while at < len(text) - 1:
        end = at + WINDOW
        if end < len(text) and (space := text.rfind(b" ", at + 1, end)) > 0:
            end = space + 1
        out.append(text[at:end])
        at = end - 1 if text[end - 1:end] == b" " else end
    return out


class ToxicityModel:
    """Dictionaries and weights; :meth:`scores` gives probabilities."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        stems = toxic_stems(toxic, ordinary)
        self.wording = toxic_dictionary(stems)
        self.ordinary = ordinary_dictionary(ordinary, stems)
        features = self.features(toxic + ordinary)
        labels = np.arange(len(features)) < len(toxic)
        self.weights = fit_logistic(features, labels) if toxic else np.array([-30.0, *[0] * (FEATURES - 1)])

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text 1, the most bytes that a window saves, the next most, the sum over clear ones, the length."""
        plain, toxic = (_compressor(d) for d in (self.ordinary, self.wording + self.ordinary))
        out = np.zeros((len(texts), FEATURES))
        out[:, 0] = 1
        for row, text in zip(out, texts):
            saved = sorted(len(plain.compress(w + END)) - len(toxic.compress(w + END)) for w in windows(text))
            row[1] = max(0, saved[-1]) if saved else 0
            row[2] = max(0, saved[-2]) if len(saved) > 1 else 0
            row[3] = np.log1p(sum(s for s in saved if s > 1))
            row[4] = np.log1p(len(saved))
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def toxic_stems(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Beginnings of words that set toxic documents apart, the clearest first.

    What counts is how many different words have them, compared with ordinary
    documents, so a language with few toxic documents has its own stems too.
    """
    often, documents, else_, sizes = Counter(), Counter(), Counter(), [0, 0]
    for text in set(toxic):
        words = set(text.lower().split())
        stems = Counter(w[:n] for w in words for n in STEM_BYTES if n <= len(w))
        often.update(stems)
        documents.update(stems.keys())
        sizes[0] += len(words)
    often = {s: n for s, n in often.items() if documents[s] >= MIN_DOCUMENTS}
    for text in set(ordinary):
        words = set(text.lower().split())
        else_.update(s for w in words for n in STEM_BYTES if n <= len(w) and (s := w[:n]) in often)
        sizes[1] += len(words)
    evidence = {}
    for stem, n in often.items():
        expected = (else_[stem] + 0.5) * sizes[0] / max(1, sizes[1])
        if n > MIN_RATIO * expected and (clear := n * np.log(n / expected) - n + expected) > MIN_EVIDENCE:
            evidence[stem] = clear
    chosen: list[bytes] = []
    for stem in sorted(evidence, key=lambda s: (-evidence[s], -len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def toxic_dictionary(stems: list[bytes]) -> bytes:
    """Trained on the stems of toxic text, each as often as any other."""
    samples = [b" " + s for s in stems]
    size = 1_024 + 2 * sum(map(len, samples))
    try:
        trained = zstandard.train_dictionary(size, samples * 40).as_bytes()
    except zstandard.ZstdError:  # too few to choose from
        trained = b""
    # Training may leave some out.
    return trained + b"".join(s for s in reversed(samples) if s not in trained) + b" "


def ordinary_dictionary(texts: list[bytes], stems: list[bytes]) -> bytes:
    """Trained on windows without the stems of toxic text, which would save nothing if it had them too."""
    toxic = re.compile(b"|".join(map(re.escape, stems)) or b"(?!)")
    samples = [w for t in texts[:MAX_DICTIONARY_TEXTS] for w in windows(t) if not toxic.search(w)]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(samples)[:ORDINARY_BYTES]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30 if len(features) else 0):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``MAX_SAMPLE`` labelled documents for which ``may_learn`` holds.

    ``may_learn`` and the columns are those of ``labels``, except for the text.
    Which documents are taken depends on their ids only.  They are in the order of
    the ids' hashes, so that the first ones are a sample of all.
    """
    known = labels.where(may_learn).select(F.col(id_col).alias("known"), F.col(label_col).alias("label"))
    rows = (docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
            .where(F.length("text").between(1, MAX_SAMPLE_BYTES)))

    few = known.where("label is not null").orderBy(F.xxhash64("known"), "known").limit(MAX_SAMPLE)
    sample = (rows.join(F.broadcast(few), F.col("id") == F.col("known"))
              .orderBy(F.xxhash64("known"), "known")
              .select("text", "label").collect())
    return ToxicityModel([bytes(r["text"]) for r in sample if r["label"] == 1],
                         [bytes(r["text"]) for r in sample if r["label"] != 1])


def toxicity(text_col: str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))

    return score(utf8(text_col))
