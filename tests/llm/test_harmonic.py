"""Token sequences filled class by class: exact round trips, few cuts, little padding."""

from collections import defaultdict
from itertools import count

import numpy as np

from connscrub.llm import harmonic, packing
from tests.llm.odd import documents, prose, texts


def check(rows, docs, capacity, vocabulary):
    """Every document's tokens lie once, in order, in sequences without gaps; returns each sequence's length."""
    encode = packing.encoder(vocabulary)
    whole = sorted(([*encode(text or "").tolist(), 0] for _, text in docs), key=lambda ids: (len(ids), ids))
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
    got = []
    for pieces in by_doc.values():  # rows that repeat an id are told apart by their lengths and places
        pieces.sort(key=lambda r: (r.doc_tokens, r.start))
        while pieces:
            ids, n = [], pieces[0].doc_tokens
            while len(ids) < n:
                at = next(i for i, r in enumerate(pieces) if r.doc_tokens == n and r.start == len(ids))
                ids += pieces.pop(at).ids
            got.append(ids)
    assert sorted(got, key=lambda ids: (len(ids), ids)) == whole
    lengths = [sum(n for _, n in places) for places in sequences.values()]
    assert max(lengths) <= capacity
    return lengths


def test_odd_documents_come_back_whole(spark):
    vocabulary = packing.read_vocabulary()
    for parts in (1, 5):
        got = harmonic.pack(documents(spark).repartition(parts), vocabulary, capacity=256).collect()
        check(got, texts(), 256, vocabulary)
    assert harmonic.pack(documents(spark, []), vocabulary).isEmpty()


def test_sequences_are_almost_full(spark):
    vocabulary = packing.read_vocabulary()
    docs = [(i, prose(i, 5 + i * 37 % 900)) for i in range(600)]
    got = harmonic.pack(documents(spark, docs).repartition(2), vocabulary).collect()
    lengths = check(got, docs, 1024, vocabulary)
    assert len(lengths) * 1024 <= sum(lengths) * 1.005 + 2 * 1024
    assert len(got) < 4 * len(docs) + sum(lengths) // 1024


def test_cuts_are_the_cheapest():
    capacity, price = 24, 0.5

    def cheapest(rest, longest):
        whole = capacity % rest / (capacity // rest) if rest <= longest else float("inf")
        return min([whole, *(cheapest(n, n) + price + cheapest(rest - n, n) for n in range((rest + 1) // 2, min(rest, longest + 1)))])

    first = harmonic.first_cuts(capacity, price)
    for rest in range(1, capacity + 1):
        pieces, left = [], rest
        while left:
            pieces.append(first[left])
            left -= first[left]
        cost = sum(capacity % n / (capacity // n) for n in pieces) + price * (len(pieces) - 1)
        assert abs(cost - cheapest(rest, rest)) < 1e-9, rest


def test_unfinished_sequences_are_merged():
    pieces = [(i, n, 0, np.zeros(n, np.int32)) for i, n in enumerate([60, 50, 40, 40, 10])]
    merged = harmonic.close(pieces, 100)
    assert sorted(sum(len(p[3]) for p in s) for s in merged) == [100, 100]
    batch = harmonic.rows(merged, count(7))
    assert set(batch.column("sequence_id").to_pylist()) == {7, 8} and batch.num_rows == 5
