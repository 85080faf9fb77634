"""The document operators against plain Python versions, on small tables with odd rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from connscrub.llm import exact_dedup, mixing, near_dedup, quality, sharding, toxicity
from connscrub.llm.components import connected
from connscrub.llm.retain import retain
from tests.llm.odd import documents, prose, texts

SPACE = r"[\x20\x09-\x0D]"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Sharding

def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = sharding.assign_shards(documents(spark), ["doc_id"], 5).select("shard", "slot").collect()
    by = defaultdict(list)
    for shard, slot in rows:
        by[shard].append(slot)
    assert len(rows) == len(texts()) and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())


def test_a_hot_key_overflows_clockwise_and_an_empty_table_stays_empty(spark):
    hot = spark.range(900).selectExpr("id", "if(id % 3 = 0, 'hot', string(id)) AS key")
    counts = Counter(r[0] for r in sharding.assign_shards(hot, ["key"], 8).select("shard").collect())
    assert sorted(counts.values()) == [112] * 4 + [113] * 4
    assert sharding.assign_shards(hot.limit(0), ["key"], 8).count() == 0


def test_with_headroom_another_shard_moves_few_keys(spark):
    keys = spark.range(4000)
    at = [dict(sharding.assign_shards(keys, ["id"], n, headroom=0.25).select("id", "shard").collect()) for n in (10, 11)]
    assert max(Counter(at[0].values()).values()) <= 500
    assert sum(at[0][k] != at[1][k] for k in at[0]) < 0.25 * len(at[0])


# Exact duplicates

def exact_truth(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return Counter((i, min(g)[3], len(g)) for g in groups.values() for _, _, _, i in g)


SHORT = [(1, "aa"), (2, "b"), (3, "c c"), (4, "cc"), (5, "d"), (6, "e"), (7, "f"), (8, "g")]


@pytest.mark.parametrize("rows, bits", [(texts(), 64), (SHORT, 2)])  # of 16 identifiers, some clash until a seed fits
def test_exact_groups_match_plain_python(spark, rows, bits):
    got = exact_dedup.exact_groups(documents(spark, rows), bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == exact_truth(rows)
    assert sum(r.kept for r in got) == len({re.sub(SPACE, "", t or "") for _, t in rows})


def test_chunks_cover_the_whole_text(spark):
    docs = documents(spark)
    assert exact_dedup.chunked(docs).filter("array_join(_chunks, '') <> _plain").isEmpty()
    assert exact_dedup.exact_groups(docs.limit(0)).isEmpty()


def test_retain_keeps_one_of_several_equal_rows(spark):
    docs = documents(spark)
    kept = retain(docs, exact_dedup.exact_groups(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(SPACE, "", t or "") for _, t in texts()})


# Near duplicates

def near_truth(rows, weighted=False):
    sets = []
    for _, text in rows:
        w = words(text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)] if len(w) >= 5 else [tuple(w)] if w else []
        seen = Counter()
        cells = set()
        for run in runs:
            cells.add((run, seen[run] if weighted else 0))
            seen[run] += 1
        sets.append(cells)
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a == sets[j] or len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return Counter(Counter(root).values())


@pytest.mark.parametrize("weighted", [False, True])
def test_near_classes_match_all_pairs(spark, weighted):
    rows = texts()
    base = prose(9, 300).split(" ")
    for k in range(40):  # copies with ever more changes, so that similarities lie on both sides of the limit
        rows.append((100 + k, " ".join(f"new{k}" if i < 6 * (k % 8) and i % 6 == 0 else w for i, w in enumerate(base))))
    got = near_dedup.near_groups(documents(spark, rows), weighted=weighted).collect()
    classes = Counter(r.class_id for r in got if r.class_size > 1)
    assert len(got) == len(rows)
    assert Counter(r.class_size for r in got) == Counter({n: n * c for n, c in near_truth(rows, weighted).items()})
    assert all(r.class_size == classes[r.class_id] for r in got if r.class_size > 1)
    assert near_dedup.near_groups(documents(spark, [])).isEmpty()


def templated(count, own, seed=0):
    """Texts that share most of their words, each with `own` words of its own at the end; every tenth is nearly its neighbour."""
    shared, rows = prose(seed + 50, 200), []
    for i in range(count):
        end = prose(1000 + seed + i - (i % 10 == 1), own).split(" ")
        rows.append((i, f"{shared} {' '.join(end[:-1])} {'x' if i % 10 == 1 else 'y'}"))
    return rows


def test_large_buckets_lose_no_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LARGE_BUCKET", 4)
    rows = templated(120, 40) + [(1000 + i, t) for i, t in templated(60, 20, seed=7000)]
    got = near_dedup.near_groups(documents(spark, rows)).collect()
    want = Counter({n: n * c for n, c in near_truth(rows).items()})
    assert Counter(r.class_size for r in got) == want and {1, 2, 60} <= want.keys()


def test_signatures_agree_as_often_as_sets_are_similar():
    base = prose(5, 4000).split(" ")
    texts_ = [" ".join(base).encode(), " ".join(["other", *base[400:]]).encode()]
    doc, run, weight = near_dedup.elements(texts_, 5, True)
    of, cell = near_dedup.units(run, weight)
    a, b = (set(cell[doc[of] == i].tolist()) for i in (0, 1))
    darts = near_dedup.earliest_darts(doc[of], cell, 2)
    assert abs((darts[0] == darts[1]).mean() - len(a & b) / len(a | b)) < 0.12


def test_components_of_a_chain_a_star_and_a_pair(spark, scratch):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(500, 499), (7, 7)]
    got = dict(connected(spark.createDataFrame(links, "a long, b long"), scratch).collect())
    assert got == {**{i: 0 for i in range(1, 21)}, **{100 + i: 100 for i in range(1, 30)}, 500: 499}


# Mixing

def test_rates_reach_target_shares_and_counts_are_poisson(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "string(id) AS text", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) AS source", "1 AS copy")
    rates = mixing.repetition_rates(docs, targets={"a": 3.0, "b": 1.0})
    assert {r.source: r.rate for r in rates.collect()} == pytest.approx({"a": 2.25, "b": 0.75, None: 0.0}, abs=0.01)
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == ["doc_id", "text", "source", "copy", "mix_order"]
    times = Counter(r.doc_id for r in mixed.collect() if r.source == "a")
    counts = Counter(times.values())
    for k in range(1, 5):
        expected = 2000 * math.exp(-2.25) * 2.25 ** k / math.factorial(k)
        assert abs(counts[k] - expected) < 5 * expected ** 0.5
    assert Counter(r.doc_id for r in mixing.mix(docs.repartition(7), rates).collect() if r.source == "a") == times


def test_large_rates_and_odd_rows_mix(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "'t' AS text", "'a' AS source")
    many = mixing.mix(docs, spark.createDataFrame([("a", 2000.0)], "source string, rate double")).count()
    assert 1700 < many < 2300
    odd = documents(spark)
    assert set(mixing.mix(odd, mixing.repetition_rates(odd)).columns) >= set(odd.columns)
    assert mixing.mix(odd.limit(0), mixing.repetition_rates(odd.limit(0))).isEmpty()


# Quality

def statistics_truth(text):
    w, seen, dup, covered = words(text), set(), 0, set()
    runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    for i in range(len(w) - 2):
        if runs[tuple(w[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if words(line):
            dup += line in seen
            seen.add(line)
    return [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)]


def test_statistics_match_plain_python(spark):
    rows = [*texts(), (20, "a\nb\na\n a\nb"), (21, "# *a* <b>|&%$ # *a* <b>|&%$"), (22, "y" * 2_500_000 + " z")]
    rows = [(i, t) for i, (_, t) in enumerate(rows)]
    got = {r.doc_id: [r[c] for c in quality.COUNTS] for r in quality.text_statistics(documents(spark, rows)).collect()}
    assert got == {i: statistics_truth(t) for i, t in rows}


def test_forest_rejects_junk_and_keeps_good_text(spark):
    good = [(i, prose(i, 120)) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(i, 120).split())) for i in range(30)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in (good + junk)[::2]], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(documents(spark, good + junk), labels).collect()}
    assert sum(not kept[i] for i, _ in good) <= 3 and not any(kept[i] for i, _ in junk)
    odd = quality.judge(documents(spark), labels.limit(0)).collect()
    assert len(odd) == len(texts()) and all(r.kept != r.base_failed for r in odd)


def test_forest_learns_from_every_labelled_document(spark):
    # Few of the many labelled texts are junk, and a part of the table may hold none of them.
    words = "transform(sequence(1, 60), i -> concat(substr(sha2(string(100 * id + i), 256), 1, 3 + (id + i * i) % 7), {}))"
    ids = spark.range(20_500).selectExpr("id", "row_number() OVER (ORDER BY xxhash64(id) DESC) <= 100 AS junk")
    docs = ids.selectExpr("id AS doc_id", f"concat_ws(' ', IF(junk, {words.format(repr('###'))}, {words.format(repr(''))})) AS text", "junk")
    labels = ids.selectExpr("id AS doc_id", "IF(junk, 0, 1) AS quality")
    got = quality.judge(docs, labels).join(ids.withColumnRenamed("id", "doc_id"), "doc_id")
    lost = {r.junk: r.n for r in got.groupBy("junk").agg(F.count_if(~F.col("kept")).alias("n")).collect()}
    assert lost[True] == 100 and lost[False] <= 102


# Toxicity

def test_scores_find_held_out_toxic_text(spark):
    insults = ["grobnak", "vilespit", "dunderoof", "muckwit"]  # made-up words that stand for insults

    def text(i):
        w = prose(i, 150).split()
        if i % 4 == 0:
            for k in range(0, 150, 15):
                w[(k + i) % 150] = insults[(i + k) % 4]
        return " ".join(w)

    rows = [(i, text(i)) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(documents(spark, [*rows, (900, None), (901, "")]), labels).collect()}
    right = [(got[i] >= 0.3) == (i % 4 == 0) for i in range(600, 800)]
    assert np.mean(right) > 0.97 and max(got[900], got[901]) < 0.3 and all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in toxicity.score(documents(spark), labels.limit(0)).collect()} == {0.5}
