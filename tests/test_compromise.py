"""Traces of a compromise against a plain-Python sweep over time."""

import datetime as dt
import random

import pytest

from connscrub.plans import activity, compromise, jobs
from tests.conftest import data_dir
from tests.test_activity import FLOWS

EPOCH = dt.datetime(1970, 1, 1)


def plain_trace(rows, start):
    """Go through all instants in order; hosts reached at an instant spread only after it."""
    rows = [r for r in rows if r[5] is not None]
    attacks = [r[5] for r in rows if r[6] and r[3] == start]
    if not attacks:
        return []
    begun = min(attacks)
    reached = {start: (begun, None, 0)}
    for at in sorted({r[5] for r in rows if r[5] >= begun}):
        hits = {}
        for _, _, _, src, dest, when, _, unanswered in rows:
            if when == at and not unanswered and src in reached and dest not in reached:
                hits[dest] = min(hits.get(dest, src), src)
        reached.update({dest: (at, src, reached[src][2] + 1) for dest, src in hits.items()})
    return sorted((h, EPOCH + dt.timedelta(microseconds=at), by, hops) for h, (at, by, hops) in reached.items())


def collected(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_traces(spark, seed):
    r = random.Random(seed)
    rows = [("f", i, "u", f"h{r.randrange(40)}", f"h{r.randrange(40)}", r.randrange(60), r.random() < 0.3, r.random() < 0.5) for i in range(250)]
    rows += [("f", 0, "u", f"c{i}", f"c{i + 1}", 10 + i, i == 0, False) for i in range(9)]  # one long chain
    flows = spark.createDataFrame(rows, FLOWS).repartition(4)
    counts = {h: sum(x[6] for x in rows if x[3] == h) for h in {x[3] for x in rows}}
    busiest = min(counts, key=lambda h: (-counts[h], h))
    got = collected(compromise.trace(flows))
    assert got == plain_trace(rows, busiest) and len(got) > 5
    assert collected(compromise.trace(flows, "c0"))[-1][3] == 9
    assert compromise.trace(flows, "c3").isEmpty() and compromise.trace(flows.filter("false")).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_traces_of_the_tables(spark, scale):
    folder = data_dir(scale)
    flows = activity.connections(jobs.kept_rows(spark, folder))
    rows = [tuple(r) for r in flows.collect()]
    assert collected(compromise.compromise_trace(spark, folder)) == plain_trace(rows, compromise.busiest_attacker(flows.filter("at IS NOT NULL")))
