"""Compress vectors into short codes: one codebook entry for each part of a vector.

The codebooks are learned by Lloyd's algorithm. Each round assigns every part to
its nearest entry and moves the entries to the means of their parts. Both the
parts and the entries are held in trees of boxes. Distances between boxes rule out
most pairs of nodes; where one entry is left for a whole node, its cached sum is
assigned at once. Only the leaves that stay uncertain compare single parts with
single entries. All numbers are integers, so results don't depend on the order of
rows or tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Beyond this size squared distances might not fit 64 bits.
LARGEST = 1 << 26
LEAF = 12


class Forest:
    """One tree of boxes for each part position: `points` is (positions, points, components)."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.positions, self.size, width = points.shape
        self.depth = max(0, (self.size // leaf).bit_length() - 1)
        self.order = np.arange(self.positions * self.size)
        flat = points.reshape(-1, width)
        self.bounds, self.low, self.high = [], [], []
        for level in range(self.depth + 1):
            # A node is a range of points in order; its two children are the halves of that range.
            within = np.arange((1 << level) + 1) * self.size >> level
            starts = (np.arange(self.positions)[:, None] * self.size + within[:-1]).ravel()
            ends = np.r_[starts[1:], len(flat)]
            held = flat[self.order]
            low, high = np.minimum.reduceat(held, starts), np.maximum.reduceat(held, starts)
            self.bounds.append((starts, ends))
            self.low.append(low)
            self.high.append(high)
            if level < self.depth:
                node = np.repeat(np.arange(len(starts)), ends - starts)
                value = held[np.arange(len(held)), (high - low).argmax(1)[node]]
                self.order = self.order[np.argsort(node * (int(np.ptp(value)) + 1) + value)]
        self.points = flat[self.order]
        self.sums = np.r_[np.zeros((1, width), np.int64), np.cumsum(self.points, 0)]


def children(nodes: np.ndarray) -> np.ndarray:
    return np.stack([2 * nodes, 2 * nodes + 1], 1)


def nearest(parts: Forest, entries: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign every part to its nearest entry, the lowest one of several.

    Returns ranges of parts, in the order of their tree: where each starts and
    ends, and its entry's number in `entries.points` before sorting. The ranges
    cover all parts.
    """
    a = b = np.arange(parts.positions)
    found = []
    for level in range(max(parts.depth, entries.depth) + 1):
        at, of = min(level, parts.depth), min(level, entries.depth)
        if level:  # both trees go down a level, as far as they have one
            if level <= entries.depth:
                a, b = np.repeat(a, 2), children(b).ravel()
            if level <= parts.depth:
                left = np.argsort(np.r_[2 * a, 2 * a + 1], kind="stable")
                a, b = np.r_[2 * a, 2 * a + 1][left], np.r_[b, b][left]
        low, high, entry_low, entry_high = parts.low[at][a], parts.high[at][a], entries.low[of][b], entries.high[of][b]
        least = (np.maximum(np.maximum(entry_low - high, low - entry_high), 0) ** 2).sum(1)
        most = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        bound = np.repeat(np.minimum.reduceat(most, starts), np.diff(np.r_[starts, len(a)]))
        near = least <= bound
        first, last = entries.bounds[of]
        if of == entries.depth and (last - first == 1).all():
            near = near & ~farther(a, low, high, entry_low, most == bound)
        a, b = a[near], b[near]
        # Where a single entry is left, the whole node is assigned.
        alone = (np.bincount(a)[a] == 1) & (last[b] - first[b] == 1)
        start, end = parts.bounds[at]
        found.append((start[a[alone]], end[a[alone]], entries.order[first[b[alone]]]))
        a, b = a[~alone], b[~alone]
        if not len(a):
            break
    else:
        found.append(compare(parts, entries, a, b))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def farther(a: np.ndarray, low: np.ndarray, high: np.ndarray, entry: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Which entries are farther than their node's best one from every point of the node's box.

    The corner that lies most towards the entry decides.
    """
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    chosen = np.flatnonzero(best)
    rival = entry[np.repeat(chosen[np.searchsorted(chosen, starts)], np.diff(np.r_[starts, len(a)]))]
    corner = np.where(entry > rival, high, low)
    return ((corner - entry) ** 2).sum(1) > ((corner - rival) ** 2).sum(1)


def compare(parts: Forest, entries: Forest, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entries of the single parts in leaves `a`, each with the entries in the leaves `b` beside it."""
    first, last = (bound[b] for bound in entries.bounds[-1])
    a, entry = np.repeat(a, last - first), ranges(first, last)
    start, end = (bound[a] for bound in parts.bounds[-1])
    longest = int((end - start).max())
    row = np.minimum(start[:, None] + np.arange(longest), end[:, None] - 1)  # short leaves repeat their last part
    distance = ((parts.points[row] - entries.points[entry][:, None]) ** 2).sum(2)
    leaf = np.flatnonzero(np.diff(a, prepend=-1))
    least = np.minimum.reduceat(distance, leaf)
    number = np.where(distance == np.repeat(least, np.diff(np.r_[leaf, len(a)]), 0), entries.order[entry][:, None], len(entries.order))
    chosen = np.minimum.reduceat(number, leaf)
    real = start[leaf][:, None] + np.arange(longest) < end[leaf][:, None]
    row = row[leaf][real]
    return row, row + 1, chosen[real]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end."""
    sizes = ends - starts
    return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())


def integers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """The components times `scale`, rounded down, as (positions, vectors, components)."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"a component times {scale} exceeds {LARGEST}; use a smaller scale")
    return np.ascontiguousarray(values.astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2))


@dataclass
class Codes:
    rows: DataFrame
    codebooks: np.ndarray  # (positions, entries, components)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def move(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """Assign every part to its nearest entry and return the entries' means, rounded down; unused entries stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    positions, size, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, total = Forest(shared.value, 1), np.zeros((positions * size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                forest = Forest(integers(batch.column(0), positions, scale), LEAF)
                start, end, entry = nearest(forest, tree)
                np.add.at(total, entry, np.c_[end - start, forest.sums[end] - forest.sums[start]])
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["entry", "totals"])

    totals = vectors.mapInArrow(sums, "entry long, totals array<long>").select("entry", F.posexplode("totals").alias("column", "total"))
    moved = books.copy().reshape(-1, width)
    found = np.zeros((len(moved), width + 1), np.int64)
    for entry, column, total in totals.groupBy("entry", "column").agg(F.sum("total")).collect():  # at most one row per number in `books`
        found[entry, column] = total
    used = found[:, 0] > 0
    moved[used] = found[used, 1:] // found[used, :1]
    return moved.reshape(books.shape)


def encode(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64,
           rounds: int = 2, scale: int = 256) -> Codes:
    """Give every usable vector a `code` (two hex digits for each part) and its `error`.

    Components are multiplied by `scale` and rounded down. The codebooks start as
    the parts of the `entries` vectors (256 at most) with the smallest keys, or of
    all if there are fewer, and are moved `rounds` times; entries without parts
    stay. `error` is the squared distance between the vector and what its code
    stands for. Vectors must be equally long, in a multiple of `parts`. The vector
    column is replaced by the two; all others are kept, but for existing columns
    `code` and `error`. Without usable vectors the result is empty.

    What reaches the driver, and is sent back to all tasks, is the codebooks and
    one sum per entry and component, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    held = usable(vectors, vector).drop("code", "error")
    first = held.orderBy(key, vector).select(vector).limit(entries).toArrow().column(0).combine_chunks()
    others = [f for f in held.schema.fields if f.name != vector]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "code string", "error long"])
    if not len(first):
        return Codes(spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64))
    books = integers(first, parts, scale)

    for _ in range(rounds):
        books = move(held.select(vector), books, scale)

    shared = spark.sparkContext.broadcast(books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Forest(shared.value, 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.schema.get_field_index(vector)
            points = integers(batch.column(at), parts, scale)
            forest = Forest(points, LEAF)
            start, end, entry = nearest(forest, tree)
            code = np.empty(parts * batch.num_rows, np.int64)
            code[forest.order[ranges(start, end)]] = np.repeat(entry, end - start)
            error = ((points.reshape(len(code), -1) - shared.value.reshape(-1, points.shape[2])[code]) ** 2).sum(1)
            digits = (code.reshape(parts, -1) % shared.value.shape[1]).astype(np.uint8).T.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [*(c for i, c in enumerate(batch.columns) if i != at),
                 pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]),
                 pa.array(error.reshape(parts, -1).sum(0))],
                names=[*(n for i, n in enumerate(batch.schema.names) if i != at), "code", "error"])

    return Codes(held.mapInArrow(coded, schema), books)
