"""The Merkle tree and its proofs against a plain Python version."""

import hashlib
import zlib

from pyspark.sql import functions as F

from connscrub.llm import jobs, merkle
from tests.llm.odd import documents, texts


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root of some digests, and each one's siblings as (before, after) by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for proof, i in zip(proofs, at, strict=True):
            run, k = runs[i // fanout], i % fanout
            proof.append(("".join(run[:k]), "".join(run[k + 1:])))
        at, level = [i // fanout for i in at], [sha(*run) for run in runs]
    return level[0], proofs


def expected(rows, fanout):
    """(digest, subroot, root, proof) of (group, order, digest) rows; groups and digests in order, null first."""
    groups = {}
    for group, order, digest in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(group, []).append(digest)
    inner = [tree(digests, fanout) for digests in groups.values()]
    root, outer = tree([subroot for subroot, _ in inner], fanout)
    return sorted((digest, subroot, root, proof + above)
                  for digests, (subroot, proofs), above in zip(groups.values(), inner, outer, strict=True)
                  for digest, proof in zip(digests, proofs, strict=True))


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "Z": 2, "a": 200, "b": 64, "é": 9, "🙂": 1, **{f"g{i}": 1 for i in range(20)}}
    rows = [(g, i * 7 % n, sha(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, "clash", 5) for r in rows], "lang string, doc_id long, digest string, root string, tree long")
    for fanout, some in ((8, rows), (2, rows), (8, rows[:3]), (8, rows[3:4])):
        held = table.join(spark.createDataFrame([(r[2],) for r in some], "digest string"), "digest", "left_semi")
        got = merkle.prove(held.repartition(7), "lang", ["doc_id"], fanout=fanout).withColumn("folded", merkle.fold("digest")).collect()
        assert len(got) == len(some) and {r.tree for r in got} == {5}
        assert sorted((r.digest, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == expected(some, fanout)
        assert all(r.folded == r.root for r in got)
    assert merkle.prove(table.filter("false"), "lang", ["doc_id"]).isEmpty()


def test_odd_documents_and_changed_texts(spark, scratch):
    docs = documents(spark).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("l"), F.col("doc_id") % 3)))
    checked = [i for i in range(20, 60) if zlib.crc32(str(i).encode()) % 3 == 0]
    more = list(zip(checked, ["Ünder É A", "éa É", "B", "b", None, "Σ X", "C", "D"]))
    docs = docs.unionByName(documents(spark, more))
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = jobs.prove_documents(spark, scratch).collect()
    given = spark.read.parquet(f"{scratch}/documents.parquet").collect()
    assert len(got) == len(given) == len(texts()) + len(more)

    def leaf(r):
        values = (r.doc_id, r.source, r.lang, r.n_chars, r.text)
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    want = expected([(r.lang, -1 if r.doc_id is None else r.doc_id, leaf(r)) for r in given], 8)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == sorted(
        (digest, subroot, root, sha(*(a + b for a, b in proof))) for digest, subroot, root, proof in want)
    changed = {leaf(r) for r in given if r.doc_id in checked and any("A" <= c <= "Z" for c in r.text or "")}
    assert len(changed) > 3
    for r in got:
        assert r.verified == (r.folded_root == r.root) == (r.leaf not in changed)
