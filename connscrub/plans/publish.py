"""The cleaned table in forms that leave the house: with pseudonyms for addresses, and as CSV text."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from connscrub.functions.pseudonyms import pseudonym
from connscrub.plans.jobs import ROW_ID, cleaning_run, kept_rows
from connscrub.sources.csv_sink import read_csv_text, write_csv

# What a published table holds besides the row's id and the pseudonyms. The flow hash and
# the second collector's columns are left out: they give addresses away.
BEFORE_SOURCE, AFTER_SOURCE = ("uid", "datetime"), ("src_port_zeek",)
AFTER_TARGET = ("dest_port_zeek", "proto", "service", "duration", "orig_bytes", "resp_bytes", "conn_state", "orig_pkts", "resp_pkts",
                "label_tactic", "label_technique", "label_binary")


def anonymise(kept: DataFrame, key: str) -> DataFrame:
    """Cleaned rows with pseudonyms under `key` for both addresses, without columns that give addresses away."""
    return kept.select(
        *ROW_ID, *BEFORE_SOURCE, pseudonym("src_ip_zeek", key).alias("src_ip"), *AFTER_SOURCE,
        pseudonym("dest_ip_zeek", key).alias("dest_ip"), *AFTER_TARGET)


def anonymised_flows(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The cleaned connections with pseudonyms for addresses, fit for publishing.

    Runs with the same `key` give the same pseudonyms. Without one, a new random key is
    drawn and forgotten, so nobody can trace the addresses back or link two tables.
    """
    return anonymise(kept_rows(spark, tables_dir), key or secrets.token_hex(32))


def clean_flows_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean conn_records, write the cleaned table as a CSV folder with headers, and read that back as text."""
    run = cleaning_run(spark, tables_dir)
    path = f"{run.path}/csv"
    write_csv(run.storable, path)
    return read_csv_text(spark, path, run.storable.columns)
