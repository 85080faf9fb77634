"""Quality rules with an isolation forest over their statistics.

Plain rules reject texts that are too short or mostly repetition. Of the rest, the
forest rejects those whose statistics are unlike good text: random splits part
an unusual text from all good ones after few steps, so its mean path through the
trees is short. As only good texts lengthen a path, much junk of one kind doesn't
pass for usual. The trees are grown, and the shortest path allowed is chosen, on
all labelled documents: Spark gathers the value ranges of every node, one level of
all trees at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from connscrub.llm.retain import text_key
from connscrub.llm.words import Words, blocks
from connscrub.session import materialise, new_run_dir

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CAPITALS = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
# The forest also sees capitals. Repetition is left to the plain rules: good texts repeat a line now and then.
ALL_COUNTS = [*COUNTS, "n_capitals"]
N_FEATURES = 3


def statistics(texts: list[bytes]) -> list[np.ndarray]:
    """ALL_COUNTS of each text."""
    w, docs = Words(texts), len(texts)
    before = np.r_[0, w.text_end[:-1]]

    def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, docs).astype(np.int64)

    def bytes_in(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, before, dtype=np.int64) if docs else np.zeros(0, np.int64)

    # Code points are bytes that don't continue a character.
    leads = np.r_[0, np.cumsum((w.data & 0xC0) != 0x80)]
    points = per_text(w.doc, leads[w.end] - leads[w.start])

    runs, at = w.windows(3)
    order = np.lexsort((runs, w.doc[at]))
    runs, at = runs[order], at[order]
    same = (runs[1:] == runs[:-1]) & (w.doc[at[1:]] == w.doc[at[:-1]])
    twice = at[np.r_[same, False][:len(at)] | np.r_[False, same][:len(at)]]
    covered = np.zeros(len(w.doc), bool)
    for i in range(3):
        covered[twice + i] = True

    line_end = np.flatnonzero(w.data == 0x0A)
    line_start = np.r_[0, line_end[:-1] + 1]
    worded = np.searchsorted(w.start, line_start) < np.searchsorted(w.start, line_end)
    line_start, line_end = line_start[worded], line_end[worded]
    of, line = np.searchsorted(w.text_end, line_start, "right"), w.hashes(line_start, line_end)
    order = np.lexsort((line, of))
    again = (line[order][1:] == line[order][:-1]) & (of[order][1:] == of[order][:-1])
    return [w.count.astype(np.int64), points, bytes_in(SYMBOLS[w.data]), per_text(of[order][1:][again]), per_text(w.doc[covered]),
            bytes_in(CAPITALS[w.data])]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text: doc_id, text_key and ALL_COUNTS. Null texts count as empty."""
    names = ["doc_id", "text_key", *ALL_COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), *map(pa.array, statistics(texts))], names=names)

    return docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        run, ", ".join(f"{n} long" for n in names))


def features(counts: np.ndarray, average: np.ndarray) -> np.ndarray:
    """What the forest sees, from rows of ALL_COUNTS: rates that don't depend on a text's length.

    Every text is taken together with `average`, the counts of some average text,
    so that a short one doesn't stand out by chance.
    """
    words, points, symbols, _, _, capitals = (counts + average).T
    return np.column_stack([points / words, symbols / words, capitals / points])


def average_text(totals: np.ndarray, words: int = 50) -> np.ndarray:
    """The counts of `words` words of average text, from the sums of ALL_COUNTS over many texts."""
    return words * totals / totals[0]


@dataclass
class Forest:
    """Isolation trees as arrays: the feature, cut and two children of every node; leaves hold path lengths."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    path: np.ndarray
    roots: np.ndarray
    depth: int

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Tree by tree, the leaf that each row reaches."""
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = self.child[node, (x[rows, self.feature[node]] >= self.cut[node]).astype(int)]
            yield node

    def paths(self, x: np.ndarray) -> np.ndarray:
        """The mean path length of each row, in thousandths of a step."""
        total = np.zeros(len(x))
        for leaf in self.leaves(x):
            total += self.path[leaf]
        return np.rint(1000 * total / len(self.roots)).astype(np.int64)


def mean_path(n: int) -> float:
    """The mean depth at which a search tree of n rows isolates one."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def counts_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(n) for n in ALL_COUNTS])


def leaf_ranges(stats: DataFrame, forest: Forest, average: np.ndarray) -> DataFrame:
    """Per leaf that rows of `stats` reach: the number of good ones, and the least (lo) and greatest (hi) value of each feature."""
    ranges = [f"{end}{i}" for end in ("lo", "hi") for i in range(N_FEATURES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = len(forest.path)
        met, good = np.zeros(nodes, bool), np.zeros(nodes, np.int64)
        lo, hi = np.full((N_FEATURES, nodes), np.inf), np.full((N_FEATURES, nodes), -np.inf)
        for batch in batches:
            x, is_good = features(counts_of(batch), average), np.array(batch.column("good"), dtype=bool)
            for leaf in forest.leaves(x):
                met[leaf] = True
                good += np.bincount(leaf[is_good], minlength=nodes)
                for i in range(N_FEATURES):
                    np.minimum.at(lo[i], leaf, x[:, i])
                    np.maximum.at(hi[i], leaf, x[:, i])
        yield pa.RecordBatch.from_arrays([pa.array(c[met]) for c in (np.arange(nodes), good, *lo, *hi)], names=["leaf", "good", *ranges])

    parts = stats.mapInArrow(run, ", ".join(["leaf long", "good long", *(f"{r} double" for r in ranges)]))
    return parts.groupBy("leaf").agg(F.sum("good").alias("good"), *((F.min if r[:2] == "lo" else F.max)(r).alias(r) for r in ranges))


def grow(stats: DataFrame, average: np.ndarray, trees: int = 100, depth: int = 6, seed: int = 0) -> Forest:
    """Fit isolation trees on all rows of `stats`: each node with good texts is cut at random within the range of a random feature."""
    random = np.random.default_rng(seed)
    nodes: list[list[float]] = [[0, 0.0, i, i, 0.0] for i in range(trees)]  # feature, cut, left, right, path
    first = 0  # of the nodes of this level
    for level in range(depth + 1):
        table = np.array(nodes)
        forest = Forest(table[:, 0].astype(int), table[:, 1], table[:, 2:4].astype(int), table[:, 4], np.arange(trees), level)
        found = sorted(leaf_ranges(stats, forest, average).filter(F.col("leaf") >= first).collect())
        first = len(nodes)
        for leaf, good, *ends in found:
            nodes[leaf][4] = forest.path[leaf] = level + mean_path(good)
            lo, hi = ends[:N_FEATURES], ends[N_FEATURES:]
            vary = [i for i in range(N_FEATURES) if lo[i] < hi[i]]
            if good and vary and level < depth:
                i, left = int(random.choice(vary)), len(nodes)
                nodes[leaf][:4] = [i, random.uniform(lo[i], hi[i]), left, left + 1]
                nodes += [[0, 0.0, left, left, 0.0], [0, 0.0, left + 1, left + 1, 0.0]]
    return forest


def calibrate(paths: list[tuple[int, int, int]], spare: float) -> int:
    """The path length below which a text is rejected, from rows of a path length and its numbers of good and bad texts.

    It rejects at most the share `spare` of good texts, and within that keeps
    the balance between bad texts rejected and good ones lost.
    """
    length, good, bad = np.array(sorted([(0, 0, 0), *paths])).T
    lost, caught = (np.cumsum(n) - n for n in (good, bad))  # with shorter paths
    gain = caught / bad.sum() - 10 * lost / good.sum()
    return int(length[np.argmax(np.where(lost <= spare * good.sum(), gain, -np.inf))])


def judge(docs: DataFrame, labels: DataFrame, spare: float = 0.005) -> DataFrame:
    """One row per document: its statistics, base_failed and kept.

    base_failed: fewer than 50 words, or more than half of the words in repeated
    three-word runs. kept: not base_failed and not rejected by the forest, which
    is fitted and calibrated on all labelled documents that pass the plain rules
    (`labels`: doc_id, quality 1 or 0). Without good and bad labels the forest
    rejects nothing.
    """
    spark = docs.sparkSession
    stats = materialise(text_statistics(docs), new_run_dir(spark, "text-statistics"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stats.withColumn("base_failed", base)
    rated = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    known = materialise(stats.filter("NOT base_failed").join(rated, "doc_id").select("good", *ALL_COUNTS), new_run_dir(spark, "rated-statistics"))
    totals = {r.good: np.array(r[1:], dtype=float) for r in known.groupBy("good").agg(*map(F.sum, ALL_COUNTS)).collect()}
    forest, average, least = None, None, 0
    if len(totals) == 2:
        average = average_text(totals[True])
        forest = grow(known, average)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = forest.paths(features(counts_of(batch), average))
                yield pa.RecordBatch.from_arrays([pa.array(paths), batch.column("good")], names=["path", "good"])

        # However many texts there are, their paths have few different lengths.
        lengths = known.mapInArrow(measure, "path long, good boolean").groupBy("path").agg(F.count_if("good"), F.count_if(~F.col("good")))
        least = calibrate(lengths.collect(), spare)
    schema = StructType([*stats.schema.fields, StructField("kept", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = ~np.array(batch.column("base_failed"), dtype=bool)
            if forest is not None and len(kept):
                kept &= forest.paths(features(counts_of(batch), average)) >= least
            yield batch.append_column("kept", pa.array(kept))

    return stats.mapInArrow(run, schema)
