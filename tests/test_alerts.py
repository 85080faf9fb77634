"""Scan alerts of a stream against plain Python: one batch, many, and a restart give the same alerts."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from connscrub.operators.coerce import null_tokens, parse_datetime
from connscrub.sources.tables import read_table
from connscrub.streaming import jobs
from connscrub.streaming.alerts import scan_alerts, stream_scan_alerts
from connscrub.streaming.jobs import StreamPaths
from connscrub.streaming.sources import stream_parquet
from tests.conftest import data_dir
from tests.test_lateness import plain_late

SCHEMA = ("file_name string, line_no long, received_at timestamp, dt timestamp, "
          "src_ip_zeek string, dest_ip_zeek string, proto string, conn_state string")
START = dt.datetime(2025, 4, 7, 20)
STATES = {"S0", "REJ", "RSTOS0", "SH"}


def plain_alerts(rows, threshold):
    """`rows` hold file, line, received_at, dt, source, target, state and whether the row is valid."""
    late = {(f, n) for f, n, *_ in plain_late([r[:4] for r in rows], dt.timedelta(hours=1))}
    first = defaultdict(dict)
    for f, n, received, at, src, dest, state, valid in rows:
        if valid and at and (f, n) not in late and state and state.strip().upper() in STATES:
            tried = first[src.strip(), at.date()]
            tried[dest.strip()] = min(tried.get(dest.strip(), received), received)
    return sorted((*key, sorted(t.values())[threshold - 1], len(t)) for key, t in first.items() if len(t) >= threshold)


def collected(df):
    return sorted(tuple(r) for r in df.select("src_ip", "day", "alerted_at", "n_targets").collect())


def test_any_cut_of_the_stream_gives_the_same_alerts(spark, scratch):
    r, rows = random.Random(6), []
    for i in range(900):
        received = START + dt.timedelta(minutes=i // 3)
        behind = r.choice([0, 0, 0, 59, 61, 500])
        src = "10.0.0.1" if r.random() < 0.5 else f" 10.0.0.{r.randrange(2, 5)}"
        rows.append(("f", i, received, None if r.random() < 0.05 else received - dt.timedelta(minutes=behind), src,
                     f"10.1.0.{r.randrange(60)}" if r.random() < 0.95 else "no address", "tcp", r.choice(["S0", " rej", "SF", None, "SH"])))
    want = plain_alerts([(*x[:6], x[7], x[5] != "no address") for x in rows], 20)
    assert len(want) > 2

    def land(folder, start, end):
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    whole = f"{scratch}/whole"
    land(whole, 0, 900)
    assert collected(scan_alerts(spark, stream_parquet(spark, whole), StreamPaths(f"{scratch}/one"))) == want

    parts, paths = f"{scratch}/parts", StreamPaths(f"{scratch}/many")
    for start, end in ((0, 2), (2, 400), (400, 401), (401, 900)):
        land(parts, start, end)
        got = scan_alerts(spark, stream_parquet(spark, parts), paths)  # each run resumes the last one's checkpoint
    assert collected(got) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_of_the_tables(spark, scale):
    folder = data_dir(scale)
    timed = parse_datetime(null_tokens(read_table(spark, folder, "conn_records")), out="dt")
    typed = jobs.typed_stream(timed)
    rows = [tuple(r) for r in typed.select("file_name", "line_no", "received_at", "dt", "src_ip_zeek", "dest_ip_zeek", "conn_state",
                                           F.isnull(jobs.failed_rule(typed))).collect()]
    assert collected(stream_scan_alerts(spark, folder, 3)) == plain_alerts(rows, 3)
