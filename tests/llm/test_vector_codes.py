"""Vector codes against brute force."""

import hashlib

import numpy as np
import pytest

from connscrub.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error string"


def brute(vectors, parts, size, rounds, scale=256):
    """(codes, errors, codebooks) of (key, vector) rows in order of key."""
    points = np.floor(np.array([v for _, v in vectors], np.float64) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:size].transpose(1, 0, 2).copy()

    def assign():
        distance = ((points[:, :, None] - books[None]) ** 2).sum(3)
        return distance.argmin(2), distance.min(2).sum(1)

    for _ in range(rounds):
        code = assign()[0]
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = points[code[:, p] == e, p]
                if len(mine):
                    books[p, e] = [int(c) // len(mine) for c in mine.sum(0)]
    code, error = assign()
    return ["".join(f"{e:02x}" for e in row) for row in code], error.tolist(), books


@pytest.mark.parametrize("kind", ["spread", "clusters", "copies", "few"])
def test_codes_equal_brute_force(spark, scratch, kind):
    r = np.random.default_rng(5)
    rows = {"spread": r.normal(size=(3000, 64)) / 8,
            "clusters": np.repeat(r.normal(size=(30, 64)), 60, 0) + r.normal(size=(1800, 64)) / 500,
            "copies": np.repeat(r.integers(-2, 3, (150, 64)) / 256, 8, 0),
            "few": r.normal(size=(7, 64))}[kind].astype(np.float32)
    keyed = [(int(k), v.tolist()) for k, v in zip(r.permutation(len(rows)) * 3 - 50, rows, strict=True)]
    bad = [(-60, None), (-59, [None] + [0.0] * 63), (-58, [float("nan")] * 64), (-57, [0.5] * 63 + [float("-inf")])]
    labelled = [(k, v, None if k % 3 == 0 else k % 2, 1, "clash") for k, v in keyed + bad]
    spark.createDataFrame(labelled, SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    keyed.sort()
    codes, errors, books = brute(keyed, 16, 64, 2)
    by_label, label = {}, {k: lab for k, _, lab, _, _ in labelled}
    for (k, _), error in zip(keyed, errors, strict=True):
        by_label[label[k]] = by_label.get(label[k], 0) + error
    digest = hashlib.sha256(",".join(str(c) for p in books for e in p for c in e).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in jobs.compress_vectors(spark, scratch).collect()}
    assert got == {k: (c, e, by_label[label[k]], digest) for (k, _), c, e in zip(keyed, codes, errors, strict=True)}


def test_whole_nodes_are_assigned_in_clusters():
    r = np.random.default_rng(6)
    centres = r.integers(-10_000, 10_000, (2, 16, 3))
    points = np.repeat(centres, 100, 1) + r.integers(-3, 4, (2, 1600, 3))
    start, end, _ = vector_codes.nearest(vector_codes.Forest(points, 12), vector_codes.Forest(centres, 1))
    assert (end - start).sum() == 3200 and len(start) < 800


def test_other_columns_stay_and_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0], 3, 9, "clash"), (1, [0.0, 1.0], 3, 9, "clash"), (2, [], None, 9, "clash")], SCHEMA)
    codes = vector_codes.encode(table, parts=2, entries=4)
    assert [tuple(r) for r in codes.rows.collect()] == [(1, 3, "0000", 0)] * 2
    assert vector_codes.encode(table.filter("vec_id = 2"), parts=2).rows.isEmpty()
    with pytest.raises(ValueError, match="smaller scale"):
        vector_codes.integers(table.toArrow().column("embedding").combine_chunks().slice(0, 2), 2, 1 << 30)
