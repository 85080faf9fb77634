"""Near-duplicate classes by DartMinHash signatures.

A document is a weighted set of shingles. Hashed darts fall on the plane of
elements and ranks: each unit of an element's weight is hit at random ranks,
the same for every document that holds it. A document's darts are dealt to the
coordinates of its signature, and each coordinate keeps its earliest dart. Few
darts per document suffice, however long it is, and two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Documents that agree in a whole band of coordinates are candidates; candidates
are compared exactly. Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscrub.llm.components import connected
from connscrub.llm.retain import text_key
from connscrub.llm.skew import lookup
from connscrub.llm.words import Words, blocks, mix
from connscrub.session import materialise, new_run_dir

BANDS, ROWS = 30, 5  # at a similarity of 0.8 two documents miss each other in all bands once in 150,000 times
COORDINATES = BANDS * ROWS
# Longs that describe a document in comparisons: a bit of each coordinate, then the parity of its shingles in 1024 cells.
COORDINATE_LONGS, PARITY_LONGS = 3, 16
DART = np.uint64(0x9E3779B97F4A7C15)
UNIT = np.uint64(0xD6E8FEB86659FD93)

# Members of larger buckets are compared through their rarest shingles instead of directly; either way finds the same links.
LARGE_BUCKET = 1000
# Shingles are counted in this many places, whatever the size of the corpus. Two that share one only seem less rare.
COUNTERS = 1 << 20


def elements(texts: list[bytes], width: int, weighted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash and weight (occurrences, or 1), in order."""
    runs, doc = Words(texts).shingles(width)
    order = np.lexsort((runs, doc))
    runs, doc = runs[order], doc[order]
    first = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])][:len(runs)])
    weight = np.diff(np.r_[first, len(runs)]) if weighted else np.ones(len(first), np.int64)
    return doc[first], runs[first], weight


def units(run: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit cells of weighted elements: which element each belongs to, and its own hash."""
    of = np.repeat(np.arange(len(run)), weight)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(weight) - weight, weight)
    return of, mix(run[of] + nth.astype(np.uint64) * UNIT)


def earliest_darts(doc: np.ndarray, cell: np.ndarray, docs: int) -> np.ndarray:
    """Signatures (docs x COORDINATES) of texts given as unit cells of weight; 0 for texts without any."""
    total = np.bincount(doc, minlength=docs)
    # With this many darts in all, one text in eight leaves a coordinate empty; it then throws twice as many.
    limit = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(total, 1)
    rank = np.full(docs * COORDINATES, np.inf)
    dart = np.zeros(docs * COORDINATES, np.uint64)
    while len(doc):
        at, reached, thrown = np.arange(len(doc)), np.zeros(len(doc)), np.zeros(len(doc), np.uint64)
        while len(at):
            # Ranks of a cell's darts are the times of a Poisson process: exponential gaps, drawn from hashes.
            wide = np.ceil(limit[doc[at]] - reached).astype(np.int64).clip(1, 64)
            own = np.repeat(np.arange(len(at)), wide)
            begin = np.cumsum(wide) - wide
            nth = thrown[own] + (np.arange(len(own)) - begin[own]).astype(np.uint64)
            hit = mix(cell[at][own] + nth * DART)
            gap = -np.log(((hit >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            time = np.cumsum(gap)
            time += (reached - time[begin] + gap[begin])[own]
            early = time <= limit[doc[at]][own]
            hit, when = mix(hit[early] + UNIT), time[early]
            place = doc[at][own[early]] * COORDINATES + (hit % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(rank, place, when)
            best = when == rank[place]
            dart[place[best]] = hit[best]
            last = begin + wide - 1
            reached, thrown = time[last], thrown + wide.astype(np.uint64)
            going = early[last]
            at, reached, thrown = at[going], reached[going], thrown[going]
        holes = np.isinf(rank.reshape(docs, COORDINATES)).any(axis=1) & (total > 0)
        limit = np.where(holes, 2 * limit, limit)
        doc, cell = doc[holes[doc]], cell[holes[doc]]
    return dart.reshape(docs, COORDINATES)


def sketch(texts: list[bytes], width: int, weighted: bool) -> dict[str, np.ndarray]:
    """Per text: size and digest of its weighted shingle set, band hashes, and bits to compare it by."""
    doc, run, weight = elements(texts, width, weighted)
    of, cell = units(run, weight)
    darts = earliest_darts(doc[of], cell, len(texts))
    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS)).copy()
    for r in range(ROWS):
        band = mix(band * DART + darts[:, r * BANDS:(r + 1) * BANDS])
    bits = np.zeros((len(texts), 64 * COORDINATE_LONGS), np.uint8)
    bits[:, :COORDINATES] = (darts >> np.uint64(17)) & np.uint64(1)
    cells = 64 * PARITY_LONGS
    parity = np.bincount(doc[of] * cells + (cell % np.uint64(cells)).astype(np.int64), minlength=cells * len(texts)) & 1
    bits = np.hstack([bits, parity.reshape(-1, cells).astype(np.uint8)])
    digest = np.zeros((2, len(texts)), np.uint64)
    for i in range(2):
        np.add.at(digest[i], doc[of], mix(cell + np.uint64(i)))
    return {"size": np.bincount(doc[of], minlength=len(texts)), "digest": digest.view(np.int64), "band": band.view(np.int64),
            "bits": np.packbits(bits, axis=1).view(np.int64)}


def lists(table: np.ndarray) -> pa.ListArray:
    """A column of lists, one for each row of a table."""
    rows, width = table.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32), pa.array(table.ravel()))


def sketches(docs: DataFrame, width: int, weighted: bool) -> DataFrame:
    """One row per document: row, doc_id, text_key, size, a, b (digest), bands, bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            s = sketch(texts, width, weighted)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("text_key"), pa.array(s["size"]),
                 *map(pa.array, s["digest"]), lists(s["band"]), lists(s["bits"])],
                names=["row", "doc_id", "text_key", "size", "a", "b", "bands", "bits"])

    held = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return held.mapInArrow(run, "row long, doc_id long, text_key long, size long, a long, b long, bands array<long>, bits array<long>")


def shingle_sets(docs: DataFrame, width: int, weighted: bool) -> DataFrame:
    """The hashed weighted shingles of documents with a column `node`: (node, cells)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            doc, run_, weight = elements(texts, width, weighted)
            of, cell = units(run_, weight)
            ends = np.r_[0, np.cumsum(np.bincount(doc[of], minlength=len(texts)))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.ListArray.from_arrays(ends, pa.array(cell.view(np.int64)))], names=["node", "cells"])

    return docs.select("node", "text").mapInArrow(run, "node long, cells array<long>")


def near_groups(docs: DataFrame, similarity: float = 0.8, width: int = 5, weighted: bool = False) -> DataFrame:
    """One row per document with its class of near duplicates.

    Two texts are linked when the Jaccard similarity of their shingles of
    `width` words reaches `similarity`; with `weighted`, a shingle counts as
    often as it occurs. A class is a connected component of links. A text with
    fewer words is one shingle; texts without words, null ones too, equal each
    other. Returns doc_id, class_id (the smallest doc_id of the class), class_size, kept (true
    for exactly one row of a class: that with the smallest doc_id) and text_key.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicates")
    sketched = materialise(sketches(docs, width, weighted), f"{path}/sketches")

    # Equal shingle sets are one node from here on, so copies are never compared.
    equal = sketched.groupBy("a", "b", "size").agg(F.min("row").alias("node"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    rows = lookup(sketched, equal, ["a", "b", "size"], salts=4).withColumn("node", F.coalesce("node", "row"))
    member = materialise(rows.select("row", "doc_id", "text_key", "node", "size",
                                     *(F.when(F.col("row") == F.col("node"), F.col(c)).alias(c) for c in ("bands", "bits"))), f"{path}/members")
    nodes = member.filter("row = node AND size > 0")

    # Buckets that several nodes share. Who meets most others in all its buckets leads them.
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    met = materialise(banded.join(shared, "bucket"), f"{path}/buckets")
    claims = met.groupBy("node").agg(F.sum("members").alias("claim"))
    about = materialise(nodes.join(claims, "node").select("node", "doc_id", "text_key", "size", "bits", "claim"), f"{path}/nodes")
    met = materialise(met.join(about.drop("doc_id", "text_key"), "node"), f"{path}/met")

    leaders = met.groupBy("bucket").agg(F.max(F.struct("claim", "node", "size", "bits")).alias("leader"))
    first = met.join(leaders, "bucket").filter(F.col("node") != F.col("leader.node")).filter(alike("", "leader.", similarity))
    pairs = first.select(F.col("node").alias("p"), F.col("leader.node").alias("q")).distinct()
    links = materialise(linked(docs, about, pairs, similarity, width, weighted, f"{path}/first"), f"{path}/links")

    # What is still apart within a bucket is compared on; links inside a component would change nothing.
    roots = connected(links.select(F.col("p").alias("a"), F.col("q").alias("b")), f"{path}/components")
    placed = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("bucket")
    placed = materialise(placed.join(apart, "bucket"), f"{path}/apart")
    crowded = placed.filter(F.col("members") > LARGE_BUCKET).select("node", "root", "size", "bits").dropDuplicates(["node"])
    pairs = meeting(placed.filter(F.col("members") <= LARGE_BUCKET).withColumn("short", F.lit(True)), "bucket", similarity)
    if not crowded.isEmpty():
        cells = shingles_of(docs, about, crowded.select("node"), width, weighted, f"{path}/crowded")
        rare = rarest(cells, similarity).join(crowded.drop("bits"), "node")
        shared = rare.groupBy("cell").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("short").alias("short"))
        shared = shared.filter("low < high AND short").select("cell")
        rare = materialise(rare.join(shared, "cell").join(crowded.select("node", "bits"), "node"), f"{path}/rare")
        pairs = pairs.union(meeting(rare, "cell", similarity)).distinct()
    more = linked(docs, about, pairs, similarity, width, weighted, f"{path}/second")
    links = materialise(links.unionByName(more), f"{path}/all-links")
    roots = connected(links.select(F.col("p").alias("a"), F.col("q").alias("b")), f"{path}/classes")

    classed = lookup(member.select("row", "doc_id", "text_key", "node"), roots, ["node"], salts=4)
    classed = classed.withColumn("root", F.coalesce("root", "node"))
    classes = classed.groupBy("root").agg(
        F.count("*").alias("class_size"), F.min(F.struct(F.col("doc_id").isNull().alias("a"), "doc_id", "row")).alias("best"))
    many = classes.filter("class_size > 1").select("root", "class_size", F.col("best.doc_id").alias("class_id"), F.col("best.row").alias("best"))
    alone = F.col("best").isNull()
    return lookup(classed, many, ["root"], salts=8).select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        (alone | (F.col("row") == F.col("best"))).alias("kept"), "text_key")


def alike(one: str, two: str, similarity: float) -> Column:
    """Whether sizes and bits allow the similarity; wrongly denied once in a million pairs at most."""
    def apart(first: int, count: int) -> Column:
        return sum((F.bit_count(F.col(f"{one}bits")[i].bitwiseXOR(F.col(f"{two}bits")[i])) for i in range(first, first + count)), F.lit(0))

    a, b = F.col(f"{one}size"), F.col(f"{two}size")
    agree = (1 + similarity) / 2
    most = COORDINATES * (1 - agree) + 5 * (COORDINATES * agree * (1 - agree)) ** 0.5
    # Each shingle that only one of the two has turns one parity, so at least as many differ as parities do.
    differ = (1 - similarity) / (1 + similarity) * (a + b)
    return ((F.least(a, b) + 1e-9 >= similarity * F.greatest(a, b)) & (apart(0, COORDINATE_LONGS) <= most)
            & (apart(COORDINATE_LONGS, PARITY_LONGS) <= differ + 1e-9))


def meeting(placed: DataFrame, group: str, similarity: float) -> DataFrame:
    """Pairs (p < q) of nodes that share a group but no root, and look alike; the smaller one is in the group as `short`.

    The members of a group's largest component aren't compared with each other, so
    many near copies and a few others cost their product, not the square of the group.
    """
    largest = placed.groupBy(group, "root").agg(F.count("*").alias("n")).groupBy(group).agg(F.max(F.struct("n", "root")).alias("largest"))
    held = placed.join(largest.select(group, F.col("largest.root").alias("largest")), group)
    few, many = held.filter("root != largest"), held.filter("root = largest")

    def between(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        one, two = smaller.filter("short").alias("one"), larger.alias("two")
        same = F.col(f"one.{group}") == F.col(f"two.{group}")
        return one.join(two, same & F.expr("one.root != two.root AND one.size <= two.size") & alike("one.", "two.", similarity)).select(
            F.least("one.node", "two.node").alias("p"), F.greatest("one.node", "two.node").alias("q"))

    return between(few, held).union(between(many, few)).distinct()


def rarest(cells: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of every node: (node, cell, short).

    Two nodes of that similarity share at least one of them, and in the smaller node
    it is even among the fewer ones marked `short`: as similar sets of equal size have
    more in common than a share `similarity` of each. Any order of all shingles has this property, as long as it is the same for all
    nodes. Rare ones come first so that what many texts share brings none together.
    """
    def place(values: np.ndarray) -> np.ndarray:
        return (mix(values) % np.uint64(COUNTERS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(place(batch.column("cells").flatten().to_numpy().view(np.uint64)), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])

    counted = cells.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted.column("place").to_numpy()] = counted.column("n").to_numpy()
    shared = cells.sparkSession.sparkContext.broadcast(frequency)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("cells").value_lengths().to_numpy()
            values = batch.column("cells").flatten().to_numpy().view(np.uint64)
            own = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((values, shared.value[place(values)], own))
            nth = np.arange(len(own)) - (np.cumsum(size) - size)[own]
            chosen = nth <= (size - np.ceil(similarity * size - 1e-9))[own]
            short = nth <= (size - np.ceil(2 * similarity / (1 + similarity) * size - 1e-9))[own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(own[chosen])), pa.array(values[order][chosen].view(np.int64)), pa.array(short[chosen])],
                names=["node", "cell", "short"])

    return cells.mapInArrow(first, "node long, cell long, short boolean")


def shingles_of(docs: DataFrame, about: DataFrame, wanted: DataFrame, width: int, weighted: bool, path: str) -> DataFrame:
    """The shingles (node, cells) of the nodes in `wanted`, read from their texts."""
    named = about.join(wanted, "node").select("node", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & text_key().eqNullSafe(F.col("_key"))
    return materialise(shingle_sets(docs.select("doc_id", "text").join(named, same), width, weighted), f"{path}/cells")


def linked(docs: DataFrame, about: DataFrame, pairs: DataFrame, similarity: float, width: int, weighted: bool, path: str) -> DataFrame:
    """The pairs of nodes (p, q) whose exact similarity is high enough."""
    pairs = materialise(pairs, f"{path}/pairs")
    wanted = pairs.select(F.col("p").alias("node")).union(pairs.select("q")).distinct()
    cells = shingles_of(docs, about, wanted, width, weighted, path)
    both = pairs.join(cells.withColumnsRenamed({"node": "p", "cells": "one"}), "p").join(cells.withColumnsRenamed({"node": "q", "cells": "two"}), "q")
    shared = F.size(F.array_intersect("one", "two"))
    return both.filter(shared + 1e-9 >= similarity * (F.size("one") + F.size("two") - shared)).select("p", "q").distinct()
