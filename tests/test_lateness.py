"""Late rows of a stream against plain Python: one batch, many, and a restart give the same rows."""

import datetime as dt
import random
from itertools import groupby

from connscrub.streaming.jobs import StreamPaths
from connscrub.streaming.lateness import route_late, stream_late_rows
from connscrub.streaming.sources import stream_parquet
from tests.compare import row_multiset
from tests.conftest import data_dir

SCHEMA = "file_name string, line_no long, received_at timestamp, dt timestamp"
START = dt.datetime(2025, 4, 7)


def plain_late(rows, delay):
    """(file_name, line_no, dt, received_at, watermark) of the rows behind the latest dt received before them."""
    out, latest = [], None
    for received, together in groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2]):
        together = list(together)
        if latest:
            out += [(f, n, t, received, latest - delay) for f, n, _, t in together if t and t < latest - delay]
        latest = max([t for *_, t in together if t] + ([latest] if latest else []), default=None)
    return row_multiset(out)


def made_up_rows():
    """Rows in order of arrival, many at the same instant, some without a time, some hours late."""
    r = random.Random(4)
    rows = []
    for i in range(600):
        received = START + dt.timedelta(minutes=i // 4 * 3)
        behind = r.choice([0, 0, 0, 59, 60, 61, 500, -30])
        rows.append(("f", i, received, None if r.random() < 0.1 or i < 9 else received - dt.timedelta(minutes=behind)))
    return rows


def late(df):
    return row_multiset(df.select("file_name", "line_no", "dt", "received_at", "watermark").collect())


def test_any_cut_of_the_stream_gives_the_same_late_rows(spark, scratch):
    rows, delay = made_up_rows(), dt.timedelta(hours=1)
    want = plain_late(rows, delay)
    assert want

    def land(folder, start, end):
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    whole = f"{scratch}/whole"
    land(whole, 0, 600)
    assert late(route_late(spark, stream_parquet(spark, whole), StreamPaths(f"{scratch}/one"))) == want

    parts, paths = f"{scratch}/parts", StreamPaths(f"{scratch}/many")
    for start, end in ((0, 5), (5, 202), (202, 203), (203, 600)):  # cuts between rows received together
        land(parts, start, end)
        got = route_late(spark, stream_parquet(spark, parts), paths)  # each run resumes the last one's checkpoint
    assert late(got) == want
    on_time = spark.read.parquet(paths.table("on_time"))
    assert on_time.count() + got.count() == len(rows)


def test_late_rows_of_the_tables(spark):
    from connscrub.operators.coerce import null_tokens, parse_datetime
    from connscrub.sources.tables import read_table

    for scale in ("sf0.01", "odd"):
        timed = parse_datetime(null_tokens(read_table(spark, data_dir(scale), "conn_records")), out="dt")
        rows = [tuple(r) for r in timed.select("file_name", "line_no", "received_at", "dt").collect()]
        assert late(stream_late_rows(spark, data_dir(scale))) == plain_late(rows, dt.timedelta(hours=1))
