"""Validation rules: address shape, port range, non-negative counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, CleaningRules
from connscrub.functions.network import is_valid_ip
from connscrub.operators.coerce import present


def with_ip_flags(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add src_valid and dest_valid, never null."""
    src, dest = rules.ip_columns
    return df.withColumns({"src_valid": is_valid_ip(src), "dest_valid": is_valid_ip(dest)})


def ips_valid(rules: CleaningRules = DEFAULT_RULES) -> Column:
    src, dest = rules.ip_columns
    return is_valid_ip(src) & is_valid_ip(dest)


def filter_valid_ips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows whose source and destination both look like addresses."""
    if not all(c in df.columns for c in rules.ip_columns):
        return df
    return df.filter(ips_valid(rules))


def invalid_ip_rows(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows rejected for an address, with the failing side and its text.

    Destinations are tested only where the source passed, so a row bad on both
    sides is reported once, as source.
    """
    src, dest = rules.ip_columns
    src_ok, dest_ok = is_valid_ip(src), is_valid_ip(dest)
    return (
        df.filter(~(src_ok & dest_ok))
        .withColumn("side", F.when(~src_ok, F.lit("source")).otherwise(F.lit("destination")))
        .withColumn("value", F.when(~src_ok, F.col(src)).otherwise(F.col(dest)))
    )


def ports_in_range(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    lo, hi = rules.port_range
    out = F.lit(True)
    for c in present(df, rules.port_columns):
        out = out & F.coalesce(F.col(c).between(lo, hi), F.lit(False))
    return out


def filter_port_range(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows whose ports are non-null and within 0..65535; fractional ports pass."""
    return df.filter(ports_in_range(df, rules))


def counters_non_negative(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    out = F.lit(True)
    for c in present(df, rules.counter_columns):
        out = out & F.coalesce(F.col(c) >= 0, F.lit(False))
    return out


def filter_non_negative(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows whose byte and packet counters are all at least 0."""
    return df.filter(counters_non_negative(df, rules))
