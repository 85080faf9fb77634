"""Recent activity, near attacks, even intervals and silences against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from connscrub.operators.coerce import null_tokens, parse_datetime
from connscrub.operators.quantiles import exact_medians
from connscrub.plans import activity, jobs
from connscrub.sources.tables import read_table
from tests.conftest import data_dir

FLOWS = "file_name string, line_no long, uid string, src_ip string, dest_ip string, at long, attack boolean, unanswered boolean"
SECOND = 1_000_000


def made_up_flows():
    """One source with half of all rows, many ties, times before 1970 and rows without a time."""
    r = random.Random(5)
    rows = []
    for i in range(1500):
        src = "busy" if r.random() < 0.5 else f"h{r.randrange(8)}"
        at = None if r.random() < 0.03 else r.randrange(-20_000, 20_000) * SECOND // 2 if r.random() < 0.5 else r.randrange(-30, 30) * 300 * SECOND
        rows.append(("f", i, f"u{i}", src, f"h{r.randrange(8)}", at, r.random() < 0.1, r.random() < 0.4))
    return rows


def plain_context(rows, span):
    out = []
    for f, line, uid, src, dest, at, *_ in rows:
        if at is None:
            out.append((f, line, uid, *[None] * 5))
            continue
        recent = [r for r in rows if r[5] is not None and at - span <= r[5] <= at]
        ours, theirs = [r for r in recent if r[3] == src], [r for r in recent if r[4] == dest]
        out.append((f, line, uid, len(ours), len({r[4] for r in ours}), sum(bool(r[7]) for r in ours), len(theirs), len({r[3] for r in theirs})))
    return sorted(out)


def plain_doubtful(rows, span):
    attacks, out = defaultdict(list), []
    for r in rows:
        if r[6] and r[5] is not None:
            attacks[r[3]].append(r)
    for f, line, uid, src, dest, at, attack, _ in rows:
        near = [a for a in attacks[src] if not attack and at is not None and abs(a[5] - at) <= span]
        if near:
            out.append((f, line, uid, len(near), sum(a[4] == dest for a in near), min(abs(a[5] - at) for a in near) / 1e6))
    return sorted(out)


def plain_beacons(rows, least):
    times, out = defaultdict(set), []
    for r in rows:
        if r[5] is not None:
            times[r[3], r[4]].add(r[5])
    for pair, held in times.items():
        held = sorted(held)
        if len(held) >= least:
            gaps = [b - a for a, b in zip(held, held[1:])]
            out.append((*pair, len(held), median(gaps) / 1e6, median(abs(g - median(gaps)) for g in gaps) / 1e6))
    return sorted(out)


def collected(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("minutes", [10, 100])
def test_made_up_flows(spark, minutes):
    rows, window = made_up_flows(), dt.timedelta(minutes=minutes)
    flows, span = spark.createDataFrame(rows, FLOWS).repartition(5), minutes * 60 * SECOND
    assert collected(activity.context(flows, window)) == plain_context(rows, span)
    got = collected(activity.doubtful(flows, window))
    assert got == plain_doubtful(rows, span) and got
    got = collected(activity.beacons(flows, minutes // 2))
    assert got == plain_beacons(rows, minutes // 2) and got


def test_no_flows(spark):
    nothing = spark.createDataFrame([], FLOWS)
    assert all(f(nothing).isEmpty() for f in (activity.context, activity.doubtful, activity.beacons))
    assert activity.silences(spark.createDataFrame([], "dt timestamp")).isEmpty()


def test_even_contacts_have_no_spread(spark):
    rows = [("f", i, "u", "a", "b", i * 60 * SECOND, False, False) for i in range(9)]
    assert collected(activity.beacons(spark.createDataFrame(rows + rows, FLOWS))) == [("a", "b", 9, 60.0, 0.0)]


def test_medians_of_a_key_spread_over_partitions(spark):
    df = spark.range(20_001).selectExpr("'hot' AS k", "id AS v").union(spark.sql("SELECT 'two', 1L UNION ALL SELECT 'two', 4L UNION ALL SELECT 'two', NULL"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep small partitions apart
    try:
        assert collected(exact_medians(df, ["k"], "v")) == [("hot", 10_000, 10_000), ("two", 1, 4)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_exactly_the_least_gap_is_none(spark):
    start = dt.datetime(1969, 12, 31, 23, 50)
    times = [start + dt.timedelta(minutes=m, microseconds=u) for m, u in ((0, 0), (15, 0), (30, 1), (31, 0), (90, 0))]
    got = collected(activity.silences(spark.createDataFrame([(t,) for t in [*times, *times, None]], "dt timestamp")))
    assert got == [(times[1], times[2], 900.000001), (times[3], times[4], 3540.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in activity.connections(jobs.kept_rows(spark, folder)).collect()]
    assert rows
    assert collected(activity.flow_context(spark, folder)) == plain_context(rows, 600 * SECOND)
    assert collected(activity.doubtful_benign_labels(spark, folder)) == plain_doubtful(rows, 600 * SECOND)
    assert collected(activity.beacon_pairs(spark, folder)) == plain_beacons(rows, 5)
    times = sorted({r.dt for r in parse_datetime(null_tokens(read_table(spark, folder, "conn_records")), out="dt").select("dt").collect()} - {None})
    want = [(a, b, (b - a).total_seconds()) for a, b in zip(times, times[1:]) if b - a > dt.timedelta(minutes=15)]
    assert collected(activity.capture_gaps(spark, folder)) == want
