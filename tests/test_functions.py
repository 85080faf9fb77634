"""Truth tables for the Column builders, on small rows built here (odd ones included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from connscrub.functions import (
    is_attack_label, is_known_label, is_valid_ip, null_if_token, parse_boolean, parse_double,
    parse_utc_timestamp, strip_ws,
)


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


VALID_IPS = ["10.0.0.1", "0.0.0.0", "255.255.255.255", "010.001.000.001", " 10.0.0.1 ", " 10.0.0.1",
             "::", "::1", "2001:db8:0:0:0:0:0:1", ":::", "1::2::3", "12:34:56", "aa:bb:cc:dd:ee:ff"]
INVALID_IPS = ["256.0.0.1", "1.2.3", "1.2.3.4.5", "0001.2.3.4", "10.0.0.0/8", "", None, "999.4.0.7",
               "::ffff:1.2.3.4", "fe80::1%eth0", "1:2:3:4:5:6:7::", "1:2", "12345::1", "host-1",
               "１０.0.0.1", "10.1.2.3/32"]


def test_ip_shape(spark):
    assert evaluate(spark, VALID_IPS, is_valid_ip) == [True] * len(VALID_IPS)
    assert evaluate(spark, INVALID_IPS, is_valid_ip) == [False] * len(INVALID_IPS)


def test_labels(spark):
    attack = ["True", "1", " YES ", "attack", "Malicious", "MALICIOUS", " true"]
    benign = ["False", "0", "no", "Benign", "normal", None, "Duplicate", "1.0", "T", "unknown", "", "攻撃"]
    assert evaluate(spark, attack, is_attack_label) == [True] * len(attack)
    assert evaluate(spark, benign, is_attack_label) == [False] * len(benign)
    known = evaluate(spark, ["NORMAL", " YES ", "Duplicate", "1.0", None], is_known_label)
    assert known == [True, True, False, False, None]


def test_booleans(spark):
    got = evaluate(spark, ["True", "TRUE", "false", "FALSE", "T", "F", "1", "yes", " true", None], parse_boolean)
    assert got == [True, True, False, False, None, None, None, None, None, None]


def test_numbers(spark):
    good = evaluate(spark, ["80", "80.0", "80.5", "1e3", "+5", ".5", "-1", "-0.5", "1E+3", "443."], parse_double)
    assert good == [80.0, 80.0, 80.5, 1000.0, 5.0, 0.5, -1.0, -0.5, 1000.0, 443.0]
    bad = evaluate(spark, ["-", "abc", "1,000", "1,024", "1d", "12d", "0x1p3", "0x50", "NaN", "nan", "", None, "5e"],
                   parse_double)
    assert bad == [None] * 13
    inf = evaluate(spark, ["inf", "-Infinity", "INF", "+infinity"], parse_double)
    assert inf == [float("inf"), float("-inf"), float("inf"), float("inf")]


def test_datetimes_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = evaluate(spark, ["2024-03-01T10:00:00-05:00", "2024-03-01 10:00:00", "2025-04-08T13:05:01.123456Z",
                               "not-a-date", "2024-02-30 00:00:00", "08/04/2025 13:05", "13:05:01",
                               "2025-04-31 12:00:00", "2025-04-08 13:05:01.1234567", None],
                       lambda c: F.unix_micros(parse_utc_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    micros = lambda *a: int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got[0] == micros(2024, 3, 1, 15)
    assert got[1] == micros(2024, 3, 1, 10)
    assert got[2] == micros(2025, 4, 8, 13, 5, 1) + 123456
    assert got[3:] == [None] * 7


def test_null_tokens_are_whole_cell_and_case_sensitive(spark):
    got = evaluate(spark, ["None", "", "NA", "#N/A N/A", "-1.#QNAN", "none", " None", "NONE", "-", "  "],
                   null_if_token)
    assert got == [None] * 5 + ["none", " None", "NONE", "-", "  "]


def test_strip_removes_unicode_space(spark):
    got = evaluate(spark, [" udp", " TCP ", "　x ", "a b"], strip_ws)
    assert got == ["udp", "TCP", "x", "a b"]


@pytest.mark.parametrize("expr", [is_valid_ip, is_attack_label, parse_double, parse_boolean, parse_utc_timestamp])
def test_builders_stay_in_the_jvm(spark, expr):
    df = spark.createDataFrame([("1",)], "v string").select(expr(F.col("v")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
