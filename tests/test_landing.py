"""Landing-folder scan against a brute-force reading with Python's csv module."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from connscrub.config import LOGGED_COLUMNS, NULL_TOKENS
from connscrub.operators import profile
from connscrub.plans import landing as landing_jobs
from connscrub.sources import landing
from connscrub.sources.csv_sink import write_csv
from connscrub.sources.folder import read_folder
from tests.compare import row_multiset
from tests.conftest import data_dir


def brute_force(lines_rows, listing_rows):
    """Per file: status, reason, header and parsed data rows, by plain Python."""
    files = {}
    for r in lines_rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = {}
    for f in listing_rows:
        name, size = f["file_name"], f["size_bytes"]
        body = [line for _, line in sorted(files.get(name, []))]
        text = [line[:-1] if line.endswith("\r") else line for line in body]
        if text:
            text[0] = text[0].lstrip("\ufeff")
        reason = None
        if body:
            if any(line.count('"') % 2 for line in text):
                reason = "unclosed_quote"
            else:
                widths = [len(next(csv.reader(io.StringIO(line)))) if line else 1 for line in text]
                if any(w > widths[0] for w in widths[1:]):
                    reason = "too_many_fields"
        if "/" in name:
            status = "nested"
        elif not name.endswith(".csv"):
            status = "not_csv"
        elif name.startswith("_"):
            status = "hidden"
        elif size == 0:
            status = "empty"
        elif reason:
            status = "error"
        else:
            status = "loaded"
        rows = []
        header = None
        if status == "loaded":
            header = text[0].split(",")
            for no, line in enumerate(text[1:], start=2):
                if line == "":
                    continue
                fields = next(csv.reader(io.StringIO(line)))
                rec = dict(zip(header, fields))
                vals = [rec.get(c) for c in LOGGED_COLUMNS]
                vals = [None if v is None or v in NULL_TOKENS else v for v in vals]
                rows.append((name, no, *vals))
        out[name] = dict(status=status, reason=reason, header=header, rows=rows)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark):
    lines, listing = landing_jobs.folder_tables(spark, data_dir(request.param))
    expected = brute_force(lines.collect(), listing.collect())
    return lines, listing, expected


def test_scan_rows(folder):
    lines, listing, expected = folder
    got = landing.scan(landing.open_folder(lines, listing)).collect()
    want = [r for f in expected.values() for r in f["rows"]]
    assert row_multiset(got) == row_multiset(want)


def test_manifest_and_bad_files(folder):
    lines, listing, expected = folder
    manifest = {r["file_name"]: r for r in landing.load_manifest(landing.open_folder(lines, listing)).collect()}
    assert set(manifest) == set(expected)
    for name, e in expected.items():
        assert manifest[name]["status"] == e["status"], name
        assert manifest[name]["n_rows"] == len(e["rows"]), name
        assert manifest[name]["n_columns"] == (len(e["header"]) if e["header"] else None), name
    bad = {r["file_name"]: r["reason"] for r in landing.bad_files(landing.open_folder(lines, listing)).collect()}
    assert bad == {n: e["reason"] for n, e in expected.items() if e["status"] == "error"}


def test_header_variants_and_drift(folder):
    lines, listing, expected = folder
    variants = {r["header"]: r["n_files"] for r in landing.header_variants(landing.open_folder(lines, listing)).collect()}
    want = {}
    for e in expected.values():
        if e["header"]:
            key = ",".join(e["header"])
            want[key] = want.get(key, 0) + 1
    assert variants == want
    drift = {(r["file_name"], r["missing_column"]) for r in landing.schema_drift(landing.open_folder(lines, listing)).collect()}
    want_drift = {(n, c) for n, e in expected.items() if e["header"] for c in LOGGED_COLUMNS if c not in e["header"]}
    assert drift == want_drift


GOLDEN = {
    "a.csv": (
        "uid,community_id,datetime,src_ip_zeek,dest_ip_zeek,src_port_zeek,dest_port_zeek,proto,service,conn_state,"
        "duration,orig_bytes,local_orig,label_tactic,label_binary,vlan,src_ip\n"
        "C01,k1,2024-03-01 23:00:00,10.0.0.1,10.0.1.1,1000,80,TCP,HTTP,sf,1.5,100,True,Reconnaissance,True,,10.0.0.1\n"
        "C01,k1,2024-03-01 23:00:01,10.0.0.1,10.0.1.1,1000,80,tcp,http,SF,9,900,True,None,False,,10.0.0.1\n"
        "C02,k2,2024-03-02 00:00:00,None,10.0.1.1,1001,80,tcp,http,SF,1,1,True,None,False,,\n"
        "C03,k3,2024-03-02 01:00:00,999.0.0.1,10.0.1.1,1002,80,tcp,http,SF,1,1,True,None,False,,\n"
        "C04,k4,2024-03-02 02:00:00,10.0.0.4,::ffff:10.0.1.1,1003,80,tcp,http,SF,1,1,True,None,False,,\n"
        "C05,k5,2024-03-02 03:00:00,10.0.0.5,10.0.1.1,65536,80,tcp,http,SF,1,1,True,None,False,,\n"
        "C06,k6,2024-03-02 04:00:00,10.0.0.6,10.0.1.1,1005,,tcp,http,SF,1,1,True,None,False,,\n"
        "C07,k7,2024-03-02 05:00:00,10.0.0.7,10.0.1.1,1006,80,tcp,http,SF,1,-1,True,None,False,,\n"
        "C08,k1,not-a-date,fe80::1,:::,0,65535, UDP ,,,-2,-,T,,Duplicate,,10.9.9.9\n"
    ),
    "b.csv": (
        "proto,uid,community_id,datetime,src_ip_zeek,dest_ip_zeek,src_port_zeek,dest_port_zeek,service,conn_state,"
        "duration,orig_bytes,local_orig,label_tactic,label_binary,history\n"
        "tcp,C03,k3,2024-03-02 07:00:00,10.0.0.3,10.0.1.1,1002,80,http,SF,1,1,True,None,False,S\n"
        "icmp,C09,,2024-03-03 01:00:00,010.0.0.9,10.0.1.2,8,0,NA,OTH,0.5,300,FALSE,Discovery,malicious,\n"
        "tcp,C10,,2024-03-02 12:00:00,10.0.0.10,10.0.1.1,1010,443,ssl,S0,3,40,false,Reconnaissance,,ShAD\n"
    ),
    "c.csv": "uid,src_ip_zeek,dest_ip_zeek,proto\nC11,10.0.0.11,10.0.1.1,tcp\nC12,10.0.0.12,10.0.1.1,tcp,surplus\n",
    "d.csv": "",
}


def test_golden_folder_end_to_end(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, text in GOLDEN.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines, listing = read_folder(spark, folder)
    status = {r["file_name"]: r["status"] for r in landing.load_manifest(landing.open_folder(lines, listing)).collect()}
    assert status == {"a.csv": "loaded", "b.csv": "loaded", "c.csv": "error", "d.csv": "empty"}
    run = landing_jobs.clean_folder(lines, listing, os.path.join(scratch, "out")).cleaning
    kept = {r["uid"]: r for r in run.kept.collect()}
    assert set(kept) == {"C01", "C08", "C09", "C10"}
    assert kept["C01"]["proto"] == "tcp" and kept["C01"]["service"] == "http" and kept["C01"]["label_binary"]
    c08 = kept["C08"]
    assert (c08["proto"], c08["service"], c08["conn_state"]) == ("udp", "unknown", "UNKNOWN")
    assert c08["duration"] == -2.0 and c08["orig_bytes"] == 0.0 and c08["datetime"] is None
    assert c08["local_orig"] is None and c08["label_binary"] is False
    assert kept["C09"]["label_binary"] and kept["C09"]["service"] == "unknown"
    assert kept["C10"]["label_binary"] is False
    stages = {r["stage"]: r["rows_removed"] for r in run.stage_drop_counts().collect()}
    assert stages == {"critical": 1, "duplicate": 2, "ip": 2, "outlier": 3}
    assert "vlan" in run.dropped_columns
    summary = {r["column_name"]: r for r in profile.numeric_summary(run.kept, ["orig_bytes"]).collect()}
    ob = summary["orig_bytes"]
    assert (ob["count"], ob["mean"], ob["min"], ob["q25"], ob["q50"], ob["q75"], ob["max"]) == (4, 110, 0, 30, 70, 150, 300)
    assert abs(ob["std"] - 133.1666) < 1e-3


def read_back(spark, folder, columns):
    return landing.scan(landing.open_folder(*read_folder(spark, folder)), columns)


def test_written_csv_with_line_breaks_loads_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "BLOCK_LINES", 3)
    values = ["plain", "two\nlines", 'a "quoted",\r\n\n\nword', "\n", "x" * 20_000 + "\n" + '"' * 500, "-5", None, "last\n", "a,b"]
    rows = [(f"C{i}", values[i % 9], values[i * 5 % 9], "end") for i in range(200)]
    write_csv(spark.createDataFrame(rows, "uid string, history string, service string, proto string").repartition(3), f"{scratch}/csv")
    columns = ["uid", "history", "service", "proto"]
    got = read_back(spark, f"{scratch}/csv", columns)
    assert sorted(tuple(r)[2:] for r in got.collect()) == sorted(rows)
    starts = {(r.file_name, r.line_no) for r in got.collect()}
    assert len(starts) == len(rows)


def test_quoted_headers_name_the_same_columns(spark, scratch):
    body = 'C1,10.0.0.1,"tcp"\r\n"C2","10.0.0.2",udp\r\n'
    headers = {"plain": "uid,src_ip_zeek,proto", "quoted": '"uid","src_ip_zeek","proto"', "mark": '\ufeff"uid",src_ip_zeek,"proto"',
               "odd": '"uid","src_ip_zeek","proto","a ""b"", c","two\nlines"'}
    for name, header in headers.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(header + "\r\n" + body)
    folder = landing.open_folder(*read_folder(spark, scratch))
    got = landing.scan(folder, ["uid", "src_ip_zeek", "proto"]).collect()
    for name in headers:
        assert sorted(tuple(r)[2:] for r in got if r.file_name == f"{name}.csv") == [("C1", "10.0.0.1", "tcp"), ("C2", "10.0.0.2", "udp")]
    variants = {r.header: (r.n_columns, r.n_files) for r in landing.header_variants(folder).collect()}
    assert variants == {"uid,src_ip_zeek,proto": (3, 3), 'uid,src_ip_zeek,proto,a "b", c,two\nlines': (5, 1)}
    assert {r.n_rows for r in landing.load_manifest(folder).collect()} == {2}


def test_real_folder_matches_line_tables(spark, scratch):
    lines, listing = landing_jobs.folder_tables(spark, data_dir("sf0.01"))
    folder = os.path.join(scratch, "landing")
    for r in listing.collect():
        path = os.path.join(folder, r["file_name"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        body = [x["line"] for x in lines.filter(F.col("file_name") == r["file_name"]).orderBy("line_no").collect()]
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in body))
    got_lines, got_listing = read_folder(spark, folder)
    assert row_multiset(landing.scan(landing.open_folder(got_lines, got_listing)).collect()) == row_multiset(landing.scan(landing.open_folder(lines, listing)).collect())
    sizes = {r["file_name"]: r["size_bytes"] for r in got_listing.collect()}
    assert sizes == {r["file_name"]: r["size_bytes"] for r in listing.collect()}
