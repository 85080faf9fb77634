"""Whole cleaning runs, value by value, against the rules in plain Python."""

import os

import pytest

from connscrub.plans import exports, jobs, reports
from connscrub.sources.tables import read_table
from tests.compare import row_multiset
from tests.conftest import data_dir
from tests.plain_cleaning import clean


def same(got, rows):
    columns = list(got.columns)
    assert set(columns) == set(rows[0])
    want = row_multiset([row[c] for c in columns] for row in rows)
    assert row_multiset(got.collect()) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_export(spark, scale):
    rows, key = clean([r.asDict() for r in read_table(spark, data_dir(scale), "conn_records").collect()])
    assert key == "uid"
    same(jobs.clean_flows(spark, data_dir(scale)), rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_an_export_that_lacks_columns(spark, scale):
    partial = read_table(spark, data_dir(scale), "conn_partial")
    assert not {"history", "vlan", "src_port"} & set(partial.columns)
    same(exports.clean_partial_export(spark, data_dir(scale)), clean([r.asDict() for r in partial.collect()])[0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_both_exports_together(spark, scale):
    records, partial = (read_table(spark, data_dir(scale), name) for name in ("conn_records", "conn_partial"))
    stacked = [dict.fromkeys(records.columns) | r.asDict() for df in (records, partial) for r in df.collect()]
    rows, key = clean(stacked)
    same(exports.clean_union_exports(spark, data_dir(scale)), [row | {"key_value": row[key]} for row in rows])


def test_the_size_audit_counts_the_files_it_wrote(spark):
    audit = reports.sink_size_audit(spark, data_dir("sf0.01")).first()
    folder = audit.path.removeprefix("file:")
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".csv")]
    assert (audit.n_files, audit.size_bytes, audit.size_mib) == (len(sizes), sum(sizes), sum(sizes) / 2**20)
    assert audit.size_bytes > 0
