"""Attack episodes, pivot hosts and reconciled exports against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from connscrub.operators.coerce import null_tokens
from connscrub.plans import incidents, jobs, reconcile
from connscrub.sources.tables import read_table
from tests.conftest import data_dir

ATTACK = "src_ip string, dest_ip string, at timestamp, tactic string"
START = dt.datetime(2025, 4, 7)


def made_up_attacks():
    """One source with half of all attacks, ties, quiet times of exactly the gap, and hosts that attack themselves."""
    r = random.Random(3)
    rows = [("scanner", f"h{r.randrange(40)}", START + dt.timedelta(seconds=r.randrange(40_000)), r.choice(["scan", "none", "", None])) for _ in range(800)]
    rows += [(f"h{r.randrange(12)}", f"h{r.randrange(12)}", START + dt.timedelta(minutes=10 * r.randrange(300)), r.choice(["exfil", "scan"])) for _ in range(800)]
    rows += [("edge", "x", START + dt.timedelta(minutes=30 * i, microseconds=i // 3), "scan") for i in range(7)]
    return rows + rows[:50] + [("old", "x", dt.datetime(1969, 12, 31, 23, 50), "é"), ("old", "x", dt.datetime(1970, 1, 1, 0, 20), "z")]


def plain_episodes(rows, gap):
    by_source, out = defaultdict(list), []
    for src, dest, at, tactic in rows:
        by_source[src].append((at, dest, tactic))
    for src, held in by_source.items():
        held.sort(key=lambda h: h[0])
        groups = [[held[0]]]
        for a, b in zip(held, held[1:]):
            if b[0] - a[0] > gap:
                groups.append([])
            groups[-1].append(b)
        out += [(src, g[0][0], g[-1][0], len(g), len({d for _, d, _ in g}), sorted({t for *_, t in g} - {None, "none", ""}, key=str.encode)) for g in groups]
    return sorted(out)


def plain_pivots(rows):
    rows = [r for r in rows if r[0] != r[1]]
    first = {}
    for src, dest, at, _ in rows:
        first[dest] = min(first.get(dest, (at, src)), (at, src))
    out = []
    for host, (at, by) in first.items():
        later = [(when, dest) for src, dest, when, _ in rows if src == host and when > at]
        if later:
            out.append((host, at, by, min(later)[0], len(later), len({d for _, d in later})))
    return sorted(out)


@pytest.mark.parametrize("minutes", [30, 7])
def test_episodes_and_pivots_of_made_up_attacks(spark, minutes):
    rows, gap = made_up_attacks(), dt.timedelta(minutes=minutes)
    attacks = spark.createDataFrame(rows, ATTACK).repartition(5)
    assert sorted(tuple(r) for r in incidents.episodes(attacks, gap).collect()) == plain_episodes(rows, gap)
    got = sorted(tuple(r) for r in incidents.pivots(attacks).collect())
    assert got == plain_pivots(rows) and got
    nothing = attacks.filter("false")
    assert incidents.episodes(nothing).isEmpty() and incidents.pivots(nothing).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_episodes_and_pivots_of_the_tables(spark, scale):
    folder = data_dir(scale)
    kept = jobs.kept_rows(spark, folder).filter("label_binary AND datetime IS NOT NULL")
    rows = [(r.src_ip_zeek.strip(), r.dest_ip_zeek.strip(), r.datetime, r.label_tactic.strip().lower())
            for r in kept.select("src_ip_zeek", "dest_ip_zeek", "datetime", "label_tactic").collect()]
    assert sorted(tuple(r) for r in incidents.attack_episodes(spark, folder).collect()) == plain_episodes(rows, dt.timedelta(minutes=30))
    assert sorted(tuple(r) for r in incidents.pivot_hosts(spark, folder).collect()) == plain_pivots(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciled_exports(spark, scale):
    folder = data_dir(scale)
    columns = [c for c in read_table(spark, folder, "conn_partial").columns if c not in ("uid", "file_name", "line_no", "received_at")]
    assert len(columns) == 23
    sides = []
    for table in ("conn_records", "conn_partial"):
        values = null_tokens(read_table(spark, folder, table)).filter("uid IS NOT NULL")
        typed = values.select("uid", "file_name", "line_no", *[reconcile.comparable(c).alias(c) for c in columns])
        first = {}
        for r in sorted(typed.collect(), key=lambda r: (r.file_name, r.line_no)):
            first.setdefault(r.uid, r)
        sides.append(first)
    a, b = sides
    want = {}
    for uid in a.keys() | b.keys():
        differing = sorted(c for c in columns if uid in a and uid in b and a[uid][c] != b[uid][c])
        status = "only_partial" if uid not in a else "only_records" if uid not in b else "different" if differing else "equal"
        want[uid] = (status, differing)
    got = reconcile.reconcile_exports(spark, folder).collect()
    assert len(got) == len(want) and {r.uid: (r.status, r.differing_columns) for r in got} == want


def test_spellings_of_one_value_are_equal(spark):
    # Made-up rows of two exports.
    schema = "uid string, file_name string, line_no long, proto string, history string, ts string, label_binary string, local_orig string, datetime string"
    one = [("A", "f", 2, " TCP", "Sh", "1e3", "yes", "True", "2025-04-08 13:05:01"), ("A", "f", 3, "udp", "x", "1", "no", "T", None),
           ("B", "f", 4, "tcp", "Sh", "1", None, "T", None), ("C", "f", 5, None, None, None, None, None, None), ("None", "f", 6, "", "", "", "", "", "")]
    two = [("A", "g", 9, "tcp ", "Sh ", " 1000.0 ", "ATTACK", "true", "2025-04-08T15:05:01+02:00"), ("B", "g", 8, "tcp", "sH", "-", "benign", "x", ""),
           ("D", "g", 7, None, None, None, None, None, None)]
    got = reconcile.reconcile(spark.createDataFrame(one, schema), spark.createDataFrame(two, schema), ("left", "right"), schema.replace(" string", "").split(", ")[3:])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", "equal", []), ("B", "different", ["history", "ts"]), ("C", "only_left", []), ("D", "only_right", [])]
