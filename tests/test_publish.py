"""Pseudonyms keep shared prefixes, and the CSV form of the cleaned table reads back as the same values."""

import random
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from connscrub.functions.pseudonyms import parse_address, pseudonym, pseudonymiser
from connscrub.plans import jobs, publish
from connscrub.sources.csv_sink import shortest_text
from tests.conftest import data_dir


def shared_bits(a, b):
    return a.max_prefixlen - (int(a) ^ int(b)).bit_length()


def test_shared_prefixes_stay():
    r, of, other = random.Random(1), pseudonymiser("one"), pseudonymiser("two")
    v4 = [f"10.{r.randrange(3)}.{r.randrange(3)}.{r.randrange(256)}" for _ in range(40)] + ["192.168.1.1", "0.0.0.0", "255.255.255.255"]
    v6 = [f"2001:db8::{r.randrange(3)}:{r.randrange(65536):x}" for _ in range(30)] + ["::", "::1", "fe80::1"]
    for texts in (v4, v6):
        pairs = [(ip_address(t), ip_address(of(t))) for t in texts]
        assert all(shared_bits(a, b) == shared_bits(x, y) for a, x in pairs for b, y in pairs)
        assert sum(of(t) == other(t) for t in texts) == 0


def test_spellings_of_one_address(spark):
    rows = [(t,) for t in ("10.0.0.1", " 010.000.0.01 ", "2001:DB8:0:0:0:0:0:1", "2001:db8::1", ":::", "aa:bb:cc:dd:ee:ff", "", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").coalesce(1).select(pseudonym("a", "k")).collect()]
    of = pseudonymiser("k")
    assert got == [of("10.0.0.1")] * 2 + [of("2001:db8::1")] * 2 + [None] * 4 and None not in got[:4]
    assert got[0] != "10.0.0.1" and spark.createDataFrame([(None,)], "a string").select(pseudonym("a", "k")).first()[0] is None


def significant(number):
    """How many significant digits a number's text has."""
    return len(number.lower().lstrip("-").split("e")[0].replace(".", "").strip("0"))


def test_numbers_have_the_fewest_digits(spark):
    r = random.Random(4)
    numbers = [r.choice((-1, 1)) * r.random() * 10.0 ** r.randrange(-300, 300) for _ in range(20_000)]
    numbers += [0.0, -0.5, 80.0, 2.5e-4, 0.001, 9999999.0, 1e7, 1744100000.123456, 2e23, 1.0000000000000002e18]
    rows = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", shortest_text("n").alias("t")).collect()
    assert all(float(r.t) == r.n for r in rows)
    assert [r.t for r in rows if significant(r.t) != significant(repr(r.n))] == []
    assert [r.t for r in rows[-10:-2]] == ["0.0", "-0.5", "80.0", "2.5E-4", "0.001", "9999999.0", "1.0E7", "1.744100000123456E9"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_table(spark, scale):
    folder, of = data_dir(scale), pseudonymiser("k")
    kept = {(r.file_name, r.line_no): r for r in jobs.kept_rows(spark, folder).collect()}
    rows = publish.anonymised_flows(spark, folder, "k").collect()
    assert len(rows) == len(kept)
    for r in rows:
        was = kept[r.file_name, r.line_no]
        assert (r.src_ip, r.dest_ip) == tuple(of(t) if parse_address(t) else None for t in (was.src_ip_zeek.strip(), was.dest_ip_zeek.strip()))
        assert all(r[c] == was[c] for c in r.asDict() if c not in ("src_ip", "dest_ip"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_text_reads_back(spark, scale):
    folder = data_dir(scale)
    clean, text = jobs.clean_flows(spark, folder), publish.clean_flows_csv(spark, folder)
    assert text.columns == clean.columns and {t for _, t in text.dtypes} == {"string"}
    typed = text.select(*[F.col(c).cast(t).alias(c) for c, t in clean.dtypes])
    blank = clean.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else c for c, t in clean.dtypes])
    assert typed.exceptAll(blank).isEmpty() and blank.exceptAll(typed).isEmpty()
    for column, kind in clean.dtypes:
        values = {r[0] for r in text.select(column).distinct().collect()} - {None}
        if kind == "boolean":
            assert values <= {"true", "false"}
        if kind == "timestamp":
            assert all(len(v) == 32 and v.endswith("+00:00") for v in values)
        if kind == "double":
            finite = [v for v in values if not v.endswith("Infinity")]
            assert [significant(v) for v in finite] == [significant(repr(float(v))) for v in finite]
