"""Streaming jobs agree with batch results, also across a stop and restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from connscrub.config import LOGGED_COLUMNS
from connscrub.plans import jobs, landing as landing_jobs
from connscrub.plans.cleaning import run_cleaning
from connscrub.sources import landing
from connscrub.sources.folder import read_folder_lines
from connscrub.sources.tables import read_table
from connscrub.streaming import jobs as sj
from connscrub.streaming.sources import number_lines, stream_folder_lines, stream_parquet
from tests.compare import row_multiset
from tests.conftest import data_dir


def split_by_arrival(spark, scratch, parts=3):
    """conn_records cut into `parts` Parquet folders by received_at, in arrival order."""
    raw = read_table(spark, data_dir("sf0.01"), "conn_records")
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "file_name", "line_no")))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(scratch, "staged", f"part{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return raw, out


def move_in(paths, landing_dir):
    os.makedirs(landing_dir, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing_dir, f"{os.path.basename(p)}-{f}"))


def test_dedup_uid_survives_restart(spark, scratch):
    raw, parts = split_by_arrival(spark, scratch)
    incoming = os.path.join(scratch, "incoming")
    paths = sj.StreamPaths(os.path.join(scratch, "job"))
    move_in(parts[:1], incoming)
    sj.dedup_uid_stream(spark, stream_parquet(spark, incoming, max_files_per_trigger=1), paths)
    move_in(parts[1:], incoming)
    got = sj.dedup_uid_stream(spark, stream_parquet(spark, incoming, max_files_per_trigger=1), paths)
    w = Window.partitionBy("uid").orderBy("received_at", "file_name", "line_no")
    want = raw.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("uid", "file_name", "line_no", "received_at")
    assert row_multiset(got.select(*want.columns).collect()) == row_multiset(want.collect())


def test_hourly_counts_match_batch(spark):
    folder = data_dir("sf0.01")
    got = sj.stream_hourly_attack_counts(spark, folder)
    typed = jobs.typed_records(spark, folder).filter("datetime IS NOT NULL")
    hour = F.timestamp_micros(F.floor(F.unix_micros("datetime") / 3_600_000_000) * 3_600_000_000)
    want = typed.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("n_flows"),
                                                       F.count_if("label_binary").alias("n_attacks"))
    assert row_multiset(got.select(*want.columns).collect()) == row_multiset(want.collect())


def test_quarantine_names_the_first_failed_rule(spark, scratch):
    # Made-up records, each with the rule it should fail; the last two fail two rules.
    good = dict.fromkeys(LOGGED_COLUMNS) | {
        "uid": "C", "src_ip_zeek": "10.0.0.1", "dest_ip_zeek": "fe80::1", "proto": "tcp", "src_port_zeek": "0", "dest_port_zeek": "65535.0"}
    cases = [({}, None), ({"proto": "N/A"}, "critical"), ({"src_ip_zeek": "999.4.0.7"}, "source_ip"), ({"dest_ip_zeek": "10.0.0.1/32"}, "dest_ip"),
             ({"src_port_zeek": "65536"}, "port"), ({"dest_port_zeek": "-"}, "port"), ({"resp_pkts": "-1"}, "counter"), ({"resp_pkts": "-"}, None),
             ({"src_ip_zeek": "host", "src_port_zeek": "-1"}, "source_ip"), ({"dest_port_zeek": "70000", "orig_bytes": "-5"}, "port")]
    rows = [("f", i, *(good | changed).values()) for i, (changed, _) in enumerate(cases)]
    schema = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in good)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in")
    clean, quarantine = sj.route_stream(spark, stream_parquet(spark, f"{scratch}/in"), sj.StreamPaths(f"{scratch}/out"))
    assert {r.line_no: r.reason for r in quarantine.collect()} == {i: reason for i, (_, reason) in enumerate(cases) if reason}
    assert {r.line_no for r in clean.collect()} == {i for i, (_, reason) in enumerate(cases) if not reason}


def test_stream_clean_matches_batch_clean(spark):
    folder = data_dir("sf0.01")
    got = sj.stream_clean_flows(spark, folder).select("file_name", "line_no")
    want = run_cleaning(read_table(spark, folder, "conn_records")).kept.select("file_name", "line_no")
    assert row_multiset(got.collect()) == row_multiset(want.collect())


def test_folder_ingest_each_file_once_across_restart(spark, scratch):
    lines, listing = landing_jobs.folder_tables(spark, data_dir("sf0.01"))
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    names = sorted(n for n in by_file if "/" not in n)

    def land(batch):
        for n in batch:
            with open(os.path.join(folder, n), "w", encoding="utf-8", newline="") as fh:
                fh.write("".join(line + "\n" for _, line in sorted(by_file[n])))

    paths = sj.StreamPaths(os.path.join(scratch, "job"))
    land(names[: len(names) // 2])
    sj.ingest_folder(spark, folder, paths)
    land(names[len(names) // 2:])
    got = sj.ingest_folder(spark, folder, paths)
    want = landing.scan(landing.open_folder(lines, listing))
    assert row_multiset(got.select(*want.columns).collect()) == row_multiset(want.collect())


def test_folder_lines_stream_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("a,b\r\n1,2\r\n\r\n3,4\r\n")
    out = []
    q = (stream_folder_lines(spark, folder).writeStream.foreachBatch(lambda df, _: out.extend(number_lines(df).collect()))
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert [(r["line_no"], r["line"]) for r in sorted(out, key=lambda r: r["line_no"])] == [
        (1, "a,b\r"), (2, "1,2\r"), (3, "\r"), (4, "3,4\r")]


def test_either_output_of_a_stream_may_be_empty(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "conn_records")
    typed = sj.typed_stream(raw)
    good = typed.filter(sj.failed_rule(typed).isNull()).select("file_name", "line_no").distinct()
    for name, how in (("valid", "left_semi"), ("invalid", "left_anti")):
        rows = raw.join(good, ["file_name", "line_no"], how).select(*raw.columns)
        rows.write.parquet(os.path.join(scratch, name))
        clean, quarantine = sj.route_stream(spark, stream_parquet(spark, os.path.join(scratch, name)),
                                            sj.StreamPaths(os.path.join(scratch, f"{name}-job")))
        counts = (rows.count(), 0) if name == "valid" else (0, rows.count())
        assert (clean.count(), quarantine.count()) == counts and max(counts) > 0
        assert "proto" in clean.columns and "reason" in quarantine.columns


def connection(uid, src="10.0.0.1", port="80", flow=""):
    return f"{uid},{flow},{src},10.0.1.1,tcp,1000,{port}\n"


# Connections made up for the test: one without a uid, a first record that fails, a port that is no number.
ARRIVALS = {
    "a b+1%é.csv": connection("U1") + connection("U2", src="999.1.1.1") + connection("", flow="F1") + connection(""),
    "b.csv": connection("U1") + connection("U2") + connection("", flow="F1") + connection("") + connection("U3", port="abc"),
    "c.csv": connection("U3") + connection("U4"),
    "d.csv": "\"open," + connection("U5") + "\"again," + connection("U6"),
}


def test_new_files_give_the_same_rows_one_by_one_or_together(spark, scratch):
    def land(folder, names):
        os.makedirs(folder, exist_ok=True)
        for n in names:
            with open(os.path.join(folder, n), "w", encoding="utf-8", newline="") as fh:
                fh.write("uid,community_id,src_ip_zeek,dest_ip_zeek,proto,src_port_zeek,dest_port_zeek\n" + ARRIVALS[n])

    one, all_ = os.path.join(scratch, "one"), os.path.join(scratch, "all")
    for name in ("d.csv", *sorted(ARRIVALS)[:3]):
        land(one, [name])
        got = sj.clean_new_files(spark, one, sj.StreamPaths(os.path.join(scratch, "one-job")))
        assert name != "d.csv" or (got.count() == 0 and "proto" in got.columns)
    land(all_, ARRIVALS)
    together = sj.clean_new_files(spark, all_, sj.StreamPaths(os.path.join(scratch, "all-job")))
    assert row_multiset(got.collect()) == row_multiset(together.select(*got.columns).collect())
    rows = {(r.file_name, r.line_no) for r in got.collect()}
    assert {(f, n) for f, n in rows if f != "b.csv"} == {("a b+1%é.csv", 2), ("a b+1%é.csv", 4), ("a b+1%é.csv", 5), ("c.csv", 3)}


def test_large_files_keep_their_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "large")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"{i}\n" for i in range(1, 20_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_folder_lines(spark, folder)
        assert lines.filter("line_no = int(line)").count() == lines.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
