"""Pack documents into token sequences with little padding, without moving them between tasks.

A piece of a document belongs to class k when k such pieces, and no more, fit a
sequence. Every sequence takes k pieces of one class. Each task fills the
sequences of all classes on its own and holds no more than one unfinished
sequence per class, so the work grows evenly with the data and needs no shuffle.

Documents may be cut anywhere. They are cut where the pieces nearly fill their
class's share of a sequence, at the price of few cuts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscrub.llm.packing import best_fit, encoder
from connscrub.llm.words import blocks

SCHEMA = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"

# A piece: doc_id, tokens of its document, place in it, token ids.
Piece = tuple[int | None, int, int, np.ndarray]


def first_cuts(capacity: int, cut_price: float) -> list[int]:
    """For a rest of 0, 1, ... `capacity` tokens, the length of the piece to take from it next.

    A piece costs its share of the padding of a full sequence of its class, and
    every cut costs `cut_price` tokens. The cheapest way to cut each length
    follows from those of the shorter ones.
    """
    lengths = np.arange(1, capacity + 1)
    padding = np.r_[0.0, (capacity % lengths) / (capacity // lengths)]
    cost, first = padding.copy(), list(range(capacity + 1))
    for rest in range(2, capacity + 1):
        parted = padding[1:rest] + cut_price + cost[rest - 1:0:-1]
        best = int(parted.argmin())
        if parted[best] < cost[rest]:
            cost[rest], first[rest] = parted[best], best + 1
    return first


def close(unfinished: list[Piece], capacity: int) -> list[list[Piece]]:
    """Sequences for the pieces that were left when a task had met all its documents, by best fit."""
    by_length = defaultdict(list)
    for piece in unfinished:
        by_length[len(piece[3])].append(piece)
    counts = np.zeros(capacity + 1, np.int64)
    for length, held in by_length.items():
        counts[length] = len(held)
    return [[by_length[n].pop() for n in lengths] for lengths, times in best_fit(counts, capacity) for _ in range(times)]


def rows(sequences: list[list[Piece]], numbers: Iterator[int]) -> pa.RecordBatch:
    """The pieces of whole sequences as rows, each sequence under the next number."""
    columns, tokens = [[] for _ in range(6)], []
    for sequence, number in zip(sequences, numbers):
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            for column, value in zip(columns, (doc_id, start, len(ids), doc_tokens, number, offset), strict=True):
                column.append(value)
            tokens.append(ids)
            offset += len(ids)
    doc_id, start, length, doc_tokens, number, offset = (pa.array(c, pa.int64()) for c in columns)
    ends = np.r_[0, np.cumsum([len(ids) for ids in tokens], dtype=np.int64)].astype(np.int32)
    ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *tokens]))
    return pa.RecordBatch.from_arrays([doc_id, start, length, ids, doc_tokens, number, offset],
                                      names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = 1024, end_id: int = 0, cut_price: float = 0.5) -> DataFrame:
    """Give every document's tokens a place in sequences of at most `capacity` tokens.

    A document is its text's token ids and `end_id`. Returns one row per piece:
    doc_id, start and length (in the document's ids), ids (the piece's token
    ids), doc_tokens (the document's length), sequence_id and offset (the place
    in the sequence, without gaps). Every token lies in exactly one piece. The
    pieces of a sequence come from one partition of `docs` and follow each other
    in the result. At the end of a partition the unfinished sequences are merged,
    so up to about one sequence per partition has more padding than the others.

    A null text is empty: such a document is its end token alone. Rows that
    repeat are packed like any others; an empty table gives an empty result.
    Other columns of `docs` are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    first = first_cuts(capacity, cut_price)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        numbers = count(TaskContext.get().partitionId() << 40)
        unfinished: dict[int, list[Piece]] = defaultdict(list)
        for part, texts in blocks(batches):
            whole = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                ids = np.append(encode(text.decode()), end_id).astype(np.int32)
                start = 0
                while start < len(ids):
                    length = first[min(capacity, len(ids) - start)]
                    per_sequence = capacity // length
                    held = unfinished[per_sequence]
                    held.append((doc_id, len(ids), start, ids[start:start + length].copy()))
                    start += length
                    if len(held) == per_sequence:
                        whole.append(unfinished.pop(per_sequence))
            yield rows(whole, numbers)
        yield rows(close([piece for held in unfinished.values() for piece in held], capacity), numbers)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
