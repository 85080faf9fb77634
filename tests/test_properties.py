"""Column builders against plain-Python statements of the same grammars, on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from connscrub.config import ATTACK_WORDS, IPV4_PATTERN, IPV6_PATTERN
from connscrub.functions import is_attack_label, is_valid_ip, parse_double, parse_utc_timestamp

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INFINITY = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")


def py_double(s):
    if s is None or not (NUMBER.fullmatch(s) or INFINITY.fullmatch(s)):
        return None
    return float(s)


def py_ip(s):
    if s is None:
        return False
    t = s.strip()
    return bool(re.match(IPV4_PATTERN, t, re.ASCII) or re.match(IPV6_PATTERN, t, re.ASCII))


def py_attack(s):
    return s is not None and s.strip().lower() in ATTACK_WORDS


def py_micros(s):
    if s is None or not ISO.fullmatch(s):
        return None
    text = s[:-1] + "+00:00" if s.endswith("Z") else s
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


number_text = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{0,3})?\Z"),
    st.sampled_from(["inf", "-Infinity", "NaN", "1d", "0x50", "1,024", "12d", " 7", "", "-", "1e", ".", "+.5e-2"]),
    st.text(alphabet="0123456789.eE+-xXdfnai, ", max_size=8),
)
ip_text = st.one_of(
    st.from_regex(r"\A\s?[0-9]{1,4}(\.[0-9]{1,4}){2,4}\s?\Z"),
    st.from_regex(r"\A[0-9a-fA-F:]{0,20}\Z"),
    st.text(alphabet="0123456789abcdefABCDEF:./%  　１", max_size=20),
)
label_text = st.one_of(
    st.sampled_from(["True", " YES ", "attack", "MALICIOUS", "1", "benign", "1.0", "T", "unknown", " yes", None]),
    st.text(alphabet="TRUEtrueyesnoattck10  \t", max_size=8),
)
time_text = st.one_of(
    st.from_regex(r"\A20[0-9]{2}-[01][0-9]-[0-3][0-9][ T][0-2][0-9]:[0-5][0-9]:[0-6][0-9](\.[0-9]{1,7})?(Z|[+-][01][0-9]:[0-5][0-9])?\Z"),
    st.sampled_from(["08/04/2025 13:05", "13:05:01", "not-a-date", "2025-04-31 12:00:00", "2024-02-29 23:59:59"]),
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(number_text, min_size=50, max_size=200))
def test_parse_double_matches_the_number_grammar(spark, values):
    assert spark_values(spark, values, parse_double) == [py_double(v) for v in values]


@SETTINGS
@given(st.lists(ip_text, min_size=50, max_size=200))
def test_ip_shape_matches_python_patterns(spark, values):
    assert spark_values(spark, values, is_valid_ip) == [py_ip(v) for v in values]


@SETTINGS
@given(st.lists(label_text, min_size=20, max_size=100))
def test_attack_flag_matches_vocabulary(spark, values):
    assert spark_values(spark, values, is_attack_label) == [py_attack(v) for v in values]


@SETTINGS
@given(st.lists(time_text, min_size=50, max_size=200))
def test_datetime_parse_matches_iso_grammar(spark, values):
    got = spark_values(spark, values, lambda c: F.unix_micros(parse_utc_timestamp(c)))
    assert got == [py_micros(v) for v in values]
