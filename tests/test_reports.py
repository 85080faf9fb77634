"""Approximate reports against exact answers, the CSV round trip, and clean_flows against its rules."""

import math

import pytest
from pyspark.sql import functions as F

from connscrub.config import NUMERIC_COLUMNS
from connscrub.functions.text import strip_ws
from connscrub.operators import coerce, missing
from connscrub.plans import jobs, reports
from connscrub.plans.cleaning import clean_again, run_cleaning
from connscrub.sources.csv_sink import read_csv_text, write_csv
from connscrub.sources.tables import read_table
from tests.compare import row_multiset
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_quartiles_are_within_one_percent_of_rank(spark, folder):
    approx = {r["column_name"]: r for r in jobs.approx_numeric_quartiles(spark, folder).collect()}
    df = jobs.numeric_summary(spark, folder)
    exact_counts = {r["column_name"]: r["count"] for r in df.collect()}
    values_df = missing.fill_numeric(coerce.coerce_numeric(coerce.coerce_epoch(jobs.tokenised(spark, folder))))
    for c in ["ts", "duration", "orig_bytes", "src_port_zeek"]:
        vals = sorted(v[0] for v in values_df.select(c).collect() if v[0] is not None)
        n = len(vals)
        assert approx[c]["count"] == exact_counts[c] == n
        for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            q = approx[c][key]
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks, (c, key)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n or ranks[0] <= target <= ranks[-1], (c, key)


def test_approx_distinct_sources_within_five_percent(spark, folder):
    got = jobs.approx_distinct_sources(spark, folder).first()
    valid = jobs.filter_valid_ips(spark, folder)
    n_src = valid.select(strip_ws("src_ip_zeek")).distinct().count()
    n_dest = valid.select(strip_ws("dest_ip_zeek")).distinct().count()
    assert abs(got["n_src"] - n_src) <= 0.05 * n_src
    assert abs(got["n_dest"] - n_dest) <= 0.05 * n_dest


def test_heavy_sources_are_all_found(spark, folder):
    got = {r["src_ip"]: r["n"] for r in jobs.approx_top_sources(spark, folder).collect()}
    df = jobs.tokenised(spark, folder)
    total = df.count()
    exact = {r[0]: r[1] for r in df.select(strip_ws("src_ip_zeek").alias("s")).filter("s IS NOT NULL")
             .groupBy("s").count().collect()}
    for ip, n in exact.items():
        if n >= 0.01 * total:
            assert ip in got
    for ip, n in got.items():
        assert exact[ip] >= 0.005 * total
        assert abs(n - exact[ip]) <= 0.001 * total


def test_csv_round_trip_keeps_values(spark, folder):
    back = reports.csv_sink(spark, folder)
    raw = read_table(spark, folder, "conn_records")
    text_cols = [c for c, t in raw.dtypes if t == "string"]
    want = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in text_cols],
                      F.col("line_no").cast("string").alias("line_no"),
                      F.unix_micros("received_at").alias("received_at"))
    got = back.select(*text_cols, "line_no",
                      F.unix_micros(F.to_timestamp("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")).alias("received_at"))
    assert row_multiset(got.collect()) == row_multiset(want.collect())


def test_clean_flows_values_come_from_the_single_rules(spark, folder):
    clean = jobs.clean_flows(spark, folder)
    num = jobs.fill_numeric(spark, folder).dropDuplicates(["file_name", "line_no"])
    epoch = jobs.coerce_epoch(spark, folder).dropDuplicates(["file_name", "line_no"])
    labels = (jobs.normalize_label(spark, folder).dropDuplicates(["file_name", "line_no"])
              .select("file_name", "line_no", F.col("is_attack").alias("want_label")))
    joined = (clean.join(num.select("file_name", "line_no", F.col("orig_bytes").alias("want_ob")), ["file_name", "line_no"])
              .join(epoch.select("file_name", "line_no", F.col("ts_num").alias("want_ts")), ["file_name", "line_no"])
              .join(labels, ["file_name", "line_no"]))
    bad = joined.filter(~F.col("orig_bytes").eqNullSafe(F.col("want_ob")) | ~F.col("ts").eqNullSafe(F.col("want_ts"))
                        | ~F.col("label_binary").eqNullSafe(F.col("want_label")))
    assert bad.count() == 0
    assert joined.select("file_name", "line_no").distinct().count() == clean.count()


def test_schema_profile_types(spark, folder):
    types = {r["column_name"]: r["data_type"] for r in jobs.schema_profile(spark, folder).collect()}
    assert types["datetime"] == "timestamp" and types["received_at"] == "timestamp"
    assert all(types[c] == "double" for c in ("ts", *NUMERIC_COLUMNS, "src_port", "dest_port"))
    assert types["local_orig"] == types["label_binary"] == "boolean"
    assert types["line_no"] == "bigint" and types["uid"] == "string"


def test_cleaning_report_and_fixpoint(spark, folder):
    rep = reports.cleaning_report(spark, folder)
    kinds = {r[0] for r in rep.select("report").distinct().collect()}
    assert {"retention", "stage_drops", "nulls_raw", "numeric_summary", "time_coverage", "dedup_key"} <= kinds
    cleaned, rounds = reports.clean_until_stable(read_table(spark, folder, "conn_records"))
    again = reports.run_cleaning(cleaned)
    assert again.clean.count() == cleaned.count() and again.clean.columns == cleaned.columns
    assert rounds >= 1 and not math.isnan(rounds)


def test_cleaning_until_stable_takes_one_file_of_one_protocol(spark, folder):
    raw = read_table(spark, folder, "conn_records")
    name = raw.agg(F.min("file_name")).first()[0]
    cleaned, passes = reports.clean_until_stable(raw.filter((F.col("file_name") == name) & (F.col("proto") == "tcp")))
    assert passes >= 2 and cleaned.count() > 0
    assert not {"file_name", "proto"} & set(cleaned.columns)  # constant, so dropped, but only at the end


FLOW = "uid string, file_name string, line_no long, community_id string, src_ip_zeek string, dest_ip_zeek string, proto string, service string"


def test_a_later_pass_judges_rows_where_they_lie(spark):
    rows = [("a", "f", 1, "x", "10.0.0.1", "10.0.0.2", "tcp", "null "), ("b", "f", 2, "x", "10.0.0.1", "10.0.0.2", "null ", "dns"),
            ("c", "f", 3, "y", "10.0.0.1", "10.0.0.2", "tcp", "dns"), ("c", "f", 4, "y", "10.0.0.1", "10.0.0.2", "tcp", "dns")]
    kept = run_cleaning(spark.createDataFrame(rows, FLOW)).kept
    again = clean_again(kept)
    assert "Exchange" not in again._jdf.queryExecution().executedPlan().toString()
    assert row_multiset(again.collect()) == row_multiset(run_cleaning(kept).kept.select(*again.columns).collect())
    assert sorted((r.line_no, r.service) for r in again.collect()) == [(1, "unknown"), (3, "dns")]
    cleaned, passes = reports.clean_until_stable(spark.createDataFrame(rows, FLOW))
    assert passes == 3 and sorted(r.service for r in cleaned.collect()) == ["dns", "unknown"]


def test_a_later_pass_drops_repeats_of_a_key_that_has_become_usable(spark):
    # The row without uid makes the first pass compare flow hashes; it is dropped for its address.
    rows = [("a", "f", 1, "x", "10.0.0.1", "10.0.0.2", "tcp", "dns"), ("a", "f", 2, "y", "10.0.0.1", "10.0.0.2", "tcp", "dns"),
            (None, "f", 3, "z", "nowhere", "10.0.0.2", "tcp", "dns"), ("b", "f", 4, "w", "10.0.0.1", "10.0.0.2", "tcp", "dns")]
    cleaned, passes = reports.clean_until_stable(spark.createDataFrame(rows, FLOW))
    assert passes == 3 and sorted(r.line_no for r in cleaned.collect()) == [1, 4]


def test_reports_read_only_the_columns_they_need(spark, folder):
    plan = jobs.file_quality(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "history" not in plan and "label_technique" not in plan


def test_one_surviving_row_can_be_written_as_csv(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "conn_records")
    run = run_cleaning(raw)
    first = run.kept.select("file_name", "line_no").orderBy("file_name", "line_no").limit(1)
    single = run_cleaning(raw.join(first, ["file_name", "line_no"], "left_semi").select(*raw.columns))
    assert single.clean.columns == []
    write_csv(single.storable, f"{scratch}/out")
    assert read_csv_text(spark, f"{scratch}/out").count() == 1


def test_report_names_types_states_and_invalid_addresses(spark, folder):
    report = reports.cleaning_report(spark, folder).collect()
    items = {(r.report, r.item, r.metric): r.value for r in report}
    assert items["types_raw", "orig_bytes", "string"] == items["types_clean", "orig_bytes", "double"] == 1
    clean = jobs.clean_flows(spark, folder)
    states = {r[0]: r[1] for r in clean.groupBy("conn_state").count().collect()}
    assert {r.item: r.value for r in report if r.report == "connection_states"} == states
    bad = jobs.rejection_reasons(spark, folder).filter("outcome = 'source_ip'").count()
    assert 0 < sum(r.value for r in report if (r.report, r.metric) == ("invalid_source_ip", "n")) <= bad
