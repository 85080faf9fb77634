"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on the passages that mark toxic text, one
on ordinary text. A window of text that compresses better with the toxic dictionary
added than without it resembles toxic text. What a document saves over its windows is
turned into a probability calibrated on labelled documents that the dictionaries have
not seen.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscrub.llm.words import Words, blocks

WINDOW_BYTES = 64
LEVEL = 9


def windows(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Cut whole texts between words into windows of WINDOW_BYTES or a little more, and name each one's text."""
    w = Words(texts)
    if not len(w.start):
        return [], np.empty(0, np.int64)
    before = np.r_[0, w.text_end[:-1]]
    # A window starts with the first word in each stretch of WINDOW_BYTES of its text.
    stretch = (w.start - before[w.doc]) // WINDOW_BYTES
    first = np.flatnonzero(np.r_[True, (stretch[1:] != stretch[:-1]) | (w.doc[1:] != w.doc[:-1])])
    last = np.r_[first[1:], len(w.start)] - 1
    data = w.data.tobytes()
    return [b" %b " % data[a:b] for a, b in zip(w.start[first].tolist(), w.end[last].tolist(), strict=True)], w.doc[first]


@dataclass
class Model:
    """The dictionaries' contents and the weights of a document's savings."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def savings(self, texts: list[bytes]) -> np.ndarray:
        """Per text: what its windows save with the toxic dictionary in all, at most, and per window."""
        toxic, ordinary = (compressor(d).compress for d in (self.toxic, self.ordinary))
        parts, doc = windows(texts)
        saved = np.array([len(ordinary(p)) - len(toxic(p)) for p in parts], np.int64)
        saved = np.maximum(saved - 1, 0)  # a byte more or less is chance
        total, most = np.bincount(doc, saved, len(texts)), np.zeros(len(texts))
        np.maximum.at(most, doc, saved)
        count = np.bincount(doc, minlength=len(texts))
        return np.column_stack([np.ones(len(texts)), np.log1p(total), np.log1p(most), np.sqrt(total / np.maximum(count, 1))])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.savings(texts) @ self.weights))


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


def contexts(texts: list[str]) -> Counter[str]:
    """For each word, in how many different pairs of neighbours it stands; copies of a text add nothing."""
    met = defaultdict(set)
    for text in texts:
        words = ["", *text.split(), ""]
        for before, word, after in zip(words[:-2], words[1:-1], words[2:], strict=True):
            met[word].add(hash((before, after)))
    return Counter({word: len(pairs) for word, pairs in met.items()})


def trained(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most `size` bytes; the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def marking_words(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Words four times as frequent in toxic text, in more contexts than chance would give any word."""
    a, b = contexts(toxic), contexts(ordinary)
    share, doubt = a.total() / max(1, b.total()), math.log(len(a) + 1)
    expected = {word: (b[word] + 1) * share for word in a}
    return {w for w, n in a.items() if n > 4 * expected[w] and n * math.log(n / expected[w]) - n + expected[w] > doubt}


def train_dictionaries(toxic: list[str], ordinary: list[str], common: int = 6000) -> tuple[bytes, bytes]:
    """Dictionaries for toxic and ordinary text.

    Most of a toxic text is ordinary, so the toxic dictionary is trained on what marks
    it, and both end with what was learned from ordinary text: a dictionary trained on
    its windows and its commonest words. References to the end are shortest, so
    windows without marks compress alike.
    """
    marks = marking_words(toxic, ordinary)
    own = trained([f" {word} ".encode() for text in toxic for word in text.split() if word in marks], 1 << 13)
    words = contexts(ordinary)
    shared = sorted(sorted(w for w, _ in words.most_common(common)), key=words.__getitem__)
    tail = trained(windows([text.encode() for text in ordinary])[0], 1 << 15) + f" {' '.join(shared)} ".encode()
    return own + tail, bytes(len(own)) + tail


def fit(toxic: list[str], ordinary: list[str]) -> Model:
    """Train the dictionaries, and calibrate on texts that the dictionaries used for it have not seen."""
    model = Model(*train_dictionaries(toxic, ordinary), np.zeros(4))
    x, y = [np.empty((0, 4))], [np.empty(0)]
    for half in (0, 1):
        other = Model(*train_dictionaries(toxic[half::2], ordinary[half::2]), model.weights)
        for texts, label in ((toxic[1 - half::2], 1.0), (ordinary[1 - half::2], 0.0)):
            x.append(other.savings([t.encode() for t in texts]))
            y.append(np.full(len(texts), label))
    x, y = np.concatenate(x), np.concatenate(y)
    for _ in range(50):  # Newton's method for logistic regression, with a light penalty
        p = 1 / (1 + np.exp(-x @ model.weights))
        slope = x.T @ (y - p) - 0.01 * model.weights
        model.weights = model.weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(4), slope)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int, rows: int, longest: int = 1 << 15) -> list[str]:
    """At most `rows` labelled texts of up to `longest` bytes, picked by a hash of their ids."""
    ids = labels.filter(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.join(F.broadcast(ids), "doc_id").filter(F.octet_length("text") <= longest)
    return [r[0] for r in found.select("text").orderBy(F.xxhash64("doc_id")).collect()]


def score(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1500, ordinary_rows: int = 3000) -> DataFrame:
    """Add each document's toxicity, 0 to 1, as `score`: (doc_id, score).

    `labels` (doc_id, toxic 1 or 0) names the texts to learn from, of which a
    bounded sample is used: texts of at most 32 KiB, `toxic_rows` and `ordinary_rows`
    of them. Every whole text is scored by its content alone.
    Texts without words get the lowest score; without labels all scores are 0.5.
    """
    toxic, ordinary = labelled_sample(docs, labels, 1, toxic_rows), labelled_sample(docs, labels, 0, ordinary_rows)
    model = fit(toxic, ordinary)
    # The sample may hold the classes in other shares than the labels do.
    counts = dict(labels.filter("toxic IN (0, 1)").groupBy("toxic").count().collect())
    if toxic and ordinary:
        model.weights[0] += math.log(counts[1] / counts[0] * len(ordinary) / len(toxic))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(held.value.score(texts))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
