"""Properties of the cleaning pipeline on the connection tables and on rows built here."""

import pytest
from pyspark.sql import functions as F

from connscrub.config import LOGGED_COLUMNS
from connscrub.operators import dedup
from connscrub.operators.coerce import null_tokens
from connscrub.plans import exports, jobs
from connscrub.plans.cleaning import OUTCOMES, run_cleaning
from connscrub.sources.tables import read_table
from tests.compare import row_multiset
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark):
    raw = read_table(spark, data_dir(request.param), "conn_records")
    return raw, run_cleaning(raw)


def test_every_row_gets_one_outcome(run):
    raw, r = run
    assert r.rows.count() == raw.count()
    assert {x[0] for x in r.rows.select("outcome").distinct().collect()} <= set(OUTCOMES)
    stages = {x["stage"]: x["rows_removed"] for x in r.stage_drop_counts().collect()}
    assert sum(stages.values()) + r.clean.count() == raw.count()


def test_kept_rows_are_the_clean_table(run):
    _, r = run
    kept = r.rows.filter(F.col("outcome") == "kept").select("file_name", "line_no").collect()
    assert row_multiset(kept) == row_multiset(r.clean.select("file_name", "line_no").collect())


def test_clean_keys_are_unique_and_valid(run):
    _, r = run
    key = r.dedup_key
    assert r.clean.groupBy(key).count().filter("count > 1").count() == 0
    for c in ("src_ip_zeek", "dest_ip_zeek", "proto"):
        assert r.clean.filter(F.col(c).isNull()).count() == 0
    assert r.clean.filter(~F.col("src_port_zeek").between(0, 65535)).count() == 0


def test_no_padded_or_mixed_case_protocols_remain(run):
    _, r = run
    protos = {x[0] for x in r.kept.select("proto").distinct().collect()}
    assert all(p == p.strip().lower() for p in protos)
    states = {x[0] for x in r.kept.select("conn_state").distinct().collect()}
    assert all(s == s.strip().upper() for s in states)


def test_result_does_not_depend_on_partitioning(spark):
    raw = read_table(spark, data_dir("sf0.01"), "conn_records")
    a = run_cleaning(raw).rows.select("file_name", "line_no", "outcome").collect()
    b = run_cleaning(raw.repartition(13, "proto")).rows.select("file_name", "line_no", "outcome").collect()
    assert row_multiset(a) == row_multiset(b)


def test_first_row_wins_and_exact_copies_count_once(spark):
    # Made-up rows: one connection logged twice, one line delivered twice, one row lacking its protocol.
    base = {c: None for c in LOGGED_COLUMNS}
    base.update(src_ip_zeek="10.0.0.1", dest_ip_zeek="10.0.0.2", proto="tcp", src_port_zeek="1", dest_port_zeek="2")

    def row(uid, f, n, **kw):
        d = dict(base, uid=uid, **kw)
        return (f, n, *[d[c] for c in LOGGED_COLUMNS])

    schema = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in LOGGED_COLUMNS)
    rows = [row("A", "f2", 2, label_binary="no"), row("A", "f1", 9, label_binary="yes"),
            row("B", "f1", 3), row("B", "f1", 3), row("C", "f1", 4, proto=None), row("C", "f1", 5)]
    r = run_cleaning(spark.createDataFrame(rows, schema))
    out = {(x["file_name"], x["line_no"], x["outcome"]) for x in r.rows.collect()}
    assert ("f1", 9, "kept") in out and ("f2", 2, "duplicate") in out
    assert ("f1", 4, "critical") in out and ("f1", 5, "kept") in out
    copies = [x["outcome"] for x in r.rows.filter("line_no = 3").collect()]
    assert sorted(copies) == ["duplicate", "kept"]
    assert r.kept.filter("uid = 'A'").first()["label_binary"] is True


def test_one_null_uid_switches_the_key(spark):
    raw = read_table(spark, data_dir("sf0.01"), "conn_records")
    line = F.struct("file_name", "line_no")
    complete = null_tokens(raw).na.drop(subset=["src_ip_zeek", "dest_ip_zeek", "proto"])
    one = complete.agg(F.min(line)).first()[0]
    chosen = (F.col("file_name") == one.file_name) & (F.col("line_no") == one.line_no)
    without_uid = raw.withColumn("uid", F.when(~chosen, F.col("uid")))
    assert run_cleaning(raw).dedup_key == "uid"
    assert run_cleaning(without_uid).dedup_key == "community_id"
    # A row that is rejected for another missing field doesn't count.
    assert run_cleaning(without_uid.withColumn("proto", F.when(~chosen, F.col("proto")))).dedup_key == "uid"


def test_dedup_full_row_uses_logged_fields_only(spark):
    df = jobs.tokenised(spark, data_dir("odd"))
    kept = dedup.keep_first(df, list(LOGGED_COLUMNS), ["file_name", "line_no"])
    assert kept.count() == df.select(*LOGGED_COLUMNS).distinct().count()


def test_upsert_is_idempotent(spark, scratch):
    folder = data_dir("sf0.01")
    target = f"{scratch}/target"
    exports.write_version(read_table(spark, folder, "conn_records"), target)
    updates = read_table(spark, folder, "conn_partial")
    once = row_multiset(exports.merge_by_uid(spark, target, updates).collect())
    twice = row_multiset(exports.merge_by_uid(spark, target, updates).collect())
    assert once == twice
    merged = exports.read_current(spark, target)
    assert merged.filter("uid IS NOT NULL").groupBy("uid").count().filter("count > 1").count() == 0


def test_a_broken_write_leaves_the_table_as_it_was(spark, scratch):
    target = f"{scratch}/target"
    exports.write_version(spark.range(5), target)
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken off"))).alias("id"))
    with pytest.raises(Exception, match="broken off"):
        exports.write_version(failing, target)
    assert exports.read_current(spark, target).count() == 5
    assert exports.write_version(spark.range(7), target).count() == 7


def test_cleaning_plan_shuffles_full_rows_once(spark):
    from connscrub.plans.cleaning import label_outcomes
    raw = read_table(spark, data_dir("sf0.001"), "conn_records")
    labelled, _ = label_outcomes(raw)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = labelled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning(file_name") <= 2


def test_numbering_copies_needs_no_further_shuffle(spark):
    from connscrub.plans.cleaning import label_outcomes
    raw = spark.createDataFrame(
        [("a", "f", 1, "10.0.0.1", "10.0.0.2", "tcp")],
        "uid string, file_name string, line_no long, src_ip_zeek string, dest_ip_zeek string, proto string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = label_outcomes(raw)[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning(file_name") == 2  # the rows, and the positions of first rows


def test_dropped_columns_are_the_constant_ones(run):
    from connscrub.operators.profile import constant_column_names
    _, r = run
    assert r.dropped_columns == constant_column_names(r.kept)


def test_quarantine_holds_exactly_the_rejected_rows(spark):
    folder = data_dir("odd")
    q = jobs.quarantine_rows(spark, folder)
    reasons = jobs.rejection_reasons(spark, folder)
    want = reasons.filter("outcome != 'kept'").select("file_name", "line_no", "outcome").collect()
    assert row_multiset(q.select("file_name", "line_no", "outcome").collect()) == row_multiset(want)
    assert "src_ip_zeek" in q.columns and dict(q.dtypes)["orig_bytes"] == "double"
