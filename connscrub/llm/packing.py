"""Pack documents into as few fixed-length token sequences as possible.

Which pieces share a sequence depends on their lengths alone, so the plan is made
on the counts of each length: at most as many numbers as a sequence has tokens,
however large the corpus. The plan comes from bin completion, a branch-and-bound
search: the largest piece opens a sequence, its undominated fillings are tried
in turn, and branches that waste too much to beat the best plan so far are left.
Spark then hands every piece its place in the plan.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from connscrub.llm.skew import deal, numbered
from connscrub.llm.words import blocks
from connscrub.session import new_run_dir

# The split pattern of the vocabulary's byte-level pre-tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE `tokenizer.json`: the same ids as its own library gives, several times faster."""
    spec = json.loads(vocabulary)
    # A vocabulary writes bytes as printable characters: those that print stand for themselves, the rest follow from U+0100.
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in prints} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(prints)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces of at most `capacity` tokens: (doc_id, piece, start, length, ids).

    A document is its text's token ids and `end_id`. Only longer ones are cut,
    into full pieces; the first piece may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for part, texts in blocks(batches):
            rows, tokens = [], []
            for i, text in enumerate(texts):
                ids = np.append(encode(text.decode()), end_id).astype(np.int32)
                tokens.append(ids)
                start, length = 0, len(ids) % capacity or min(capacity, len(ids))
                while start < len(ids):
                    rows.append((i, start, length))
                    start, length = start + length, capacity
            of, start, length = map(np.array, zip(*rows, strict=True))
            nth = np.arange(len(of)) - np.searchsorted(of, of)
            ids = pa.ListArray.from_arrays(np.r_[0, np.cumsum(length)].astype(np.int32), np.concatenate(tokens))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(of)), *map(pa.array, (nth.astype(np.int32), start, length)), ids],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids array<int>")


def encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.

    The fast encoder gives up on texts with a run of about a million white-space
    characters. The vocabulary's own library, loaded for the first of them, encodes these.
    """
    fast, own = load_encoding(vocabulary), cache(lambda: Tokenizer.from_buffer(vocabulary))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(own().encode(text, add_special_tokens=False).ids)

    return encode


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on the counts of each length: ((lengths of a sequence), times) in all."""
    left, plan = counts.copy(), []
    while left.any():
        lengths, room = [], capacity
        used = np.zeros_like(left)
        while room:
            fits = np.flatnonzero(left[1:room + 1] > used[1:room + 1])
            if not len(fits):
                break
            lengths.append(int(fits[-1]) + 1)
            used[lengths[-1]] += 1
            room -= lengths[-1]
        times = int(min(left[n] // used[n] for n in set(lengths)))
        left -= used * times
        plan.append((tuple(lengths), times))
    return plan


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces of more than half a sequence never share one. For every length a,
    those that leave less than a are full; the rest must hold the pieces from a
    to half a sequence, or else these need sequences of their own.
    """
    tokens = counts * np.arange(len(counts))
    half = capacity // 2
    number, total = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(tokens)]
    a = np.arange(half + 1)
    shared = number[capacity - a + 1] - number[half + 1]
    room = shared * capacity - (total[capacity - a + 1] - total[half + 1])
    over = np.maximum(total[half + 1] - total[a] - room, 0)
    return int((number[-1] - number[half + 1] + -(-over // capacity)).max())


def dominated(filling: tuple[int, ...], waste: int, free: np.ndarray) -> bool:
    """Whether a free length could join a filling, or take the place of one or two of its lengths, at no more waste."""
    below = np.r_[0, np.cumsum(free)]
    lengths = sorted(set(filling))
    pairs = {a + b for a in lengths for b in lengths if a < b or filling.count(a) > 1}

    def any_free(first: int, last: int) -> bool:
        return first <= last and first < len(free) and below[min(last, len(free) - 1) + 1] > below[first]

    return any_free(1, waste) or any(any_free(n + 1, n + waste) for n in lengths) or any(any_free(n, n + waste) for n in pairs)


def fillings(left: np.ndarray, capacity: int, spare: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated fillings around the largest length left, longest pieces first; None for a step without one.

    No filling wastes more than `spare`; branches too short of pieces for that are cut off.
    """
    largest = int(np.flatnonzero(left)[-1])
    left = left.copy()
    left[largest] -= 1
    within = np.cumsum(left * np.arange(len(left)))
    stack: list[tuple[tuple[int, ...], int, int]] = [((), capacity - largest, largest)]
    while stack:
        chosen, room, limit = stack.pop()
        limit = min(limit, room)
        if room - within[limit] > spare:
            yield None
            continue
        usable = np.flatnonzero(left[:limit + 1])
        n = int(usable[-1]) if len(usable) else 0
        if n and left[n] <= chosen.count(n):
            stack.append((chosen, room, n - 1))
        elif n:
            stack += [(chosen, room, n - 1), ((*chosen, n), room - n, n)]
        elif room <= spare:
            free = left > 0
            for used in set(chosen):
                free[used] = left[used] > chosen.count(used)
            if not dominated(chosen, room, free):
                yield (largest, *chosen)
                continue
        yield None


def complete_bins(counts: np.ndarray, capacity: int, steps: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Pack by bin completion: ((lengths of a sequence), times) for as few sequences as the search finds.

    Best fit gives the first incumbent. The search then branches over the
    fillings around the largest length left, repeats each as often as the counts
    allow, and leaves a branch once its least number of sequences is no better
    than the incumbent's. It ends when the incumbent is proven best, or after
    `steps` steps; every piece has its place in either case.
    """
    best = best_fit(counts, capacity)
    fewest, least = sum(times for _, times in best), least_sequences(counts, capacity)
    left, used, plan = counts.copy(), 0, []

    def branches() -> Iterator[tuple[int, ...] | None]:
        spare = (fewest - 1 - used) * capacity - int((left * np.arange(len(left))).sum())
        return fillings(left, capacity, spare)

    levels = [branches()] if fewest > least else []
    while levels and steps and fewest > least:
        steps -= 1
        if len(plan) == len(levels):  # take back what this level chose before
            lengths, times = plan.pop()
            used -= times
            np.add.at(left, list(lengths), times)
        lengths = next(levels[-1], ())
        if lengths is None:
            continue
        if not lengths:
            levels.pop()
            continue
        times = int(min(left[n] // lengths.count(n) for n in set(lengths)))
        np.subtract.at(left, list(lengths), times)
        plan.append((lengths, times))
        used += times
        if not left.any():
            if used < fewest:
                best, fewest = plan.copy(), used
        elif used + least_sequences(left, capacity) < fewest:
            levels.append(branches())
    return best


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For pieces `first` to `until` of a length: (length, first, until, per sequence, first sequence, first offset)."""
    out, given, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n in sorted(set(lengths), reverse=True):
            each, first = lengths.count(n), given.get(n, 0)
            given[n] = first + each * times
            out.append((n, first, given[n], each, sequence, offset))
            offset += each * n
        sequence += times
    return out


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = 2048) -> DataFrame:
    """Give every document's tokens a place in sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece (0, 1, ...), start and length (in
    the document's ids), ids (the piece's token ids), sequence_id and offset (the
    place in the sequence, without gaps). A sequence is the ids of its pieces by offset. Null texts are empty: such a document is its end
    token alone. Rows that repeat are packed like any others.
    """
    spark = docs.sparkSession
    cut = deal(pieces(docs, vocabulary, capacity), new_run_dir(spark, "pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    full, rest = cut.filter(F.col("length") == capacity), cut.filter(F.col("length") < capacity)
    for n, rows in rest.groupBy("length").count().collect():  # one row per length
        counts[n] = rows
    plan = spark.createDataFrame(places(complete_bins(counts, capacity)),
                                 "_length long, _first long, _until long, _each long, _sequence long, _offset long")
    mine = (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_until") - 1)
    nth = F.col("_number") - F.col("_first")
    piece = ["doc_id", "piece", "start", "length", "ids"]
    placed = numbered(rest, "length", "_number").join(F.broadcast(plan), mine).select(
        *piece, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"))
    # A full piece is a sequence by itself and stays where it is.
    alone = full.select(*piece, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(alone)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> bytes:
    """The tokenizer file `name` of `folder`, by default that in the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
