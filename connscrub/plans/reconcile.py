"""Compare two exports of the same connections, id by id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, CleaningRules
from connscrub.functions.labels import is_attack_label
from connscrub.functions.parse import parse_boolean, parse_double, parse_utc_timestamp
from connscrub.functions.text import strip_ws
from connscrub.operators.coerce import null_tokens
from connscrub.sources.tables import CONN_PARTIAL, CONN_RECORDS, read_table

# Columns whose case says nothing.
FOLDED = ("proto", "service", "conn_state")


def comparable(name: str, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """A logged column by its meaning, so that spellings of one value are equal."""
    if name == rules.datetime_column:
        return parse_utc_timestamp(name)
    if name == rules.epoch_column or name in rules.numeric_columns:
        return parse_double(strip_ws(name))
    if name in rules.boolean_columns:
        return parse_boolean(name)
    if name == rules.label_column:
        return is_attack_label(name)
    return F.lower(strip_ws(name)) if name in FOLDED else strip_ws(name)


def reconcile(first: DataFrame, second: DataFrame, names: tuple[str, str], columns: Sequence[str]) -> DataFrame:
    """One row per uid of either export: uid, status and differing_columns.

    `status` is only_NAME for a uid that one export alone has, else equal or
    different. A uid stands for its first row by file and line; rows without one
    are left out. Both exports meet in a single shuffle, after each task has kept
    the first row of every uid.
    """
    columns = sorted(columns)

    def side(df: DataFrame, own: int) -> DataFrame:
        row = F.struct(*DEFAULT_RULES.order_columns, *[comparable(c).alias(c) for c in columns])
        return null_tokens(df).filter("uid IS NOT NULL").select("uid", *[F.when(F.lit(i == own), row).alias(f"row_{i}") for i in (0, 1)])

    rows = side(first, 0).unionByName(side(second, 1)).groupBy("uid").agg(F.min("row_0").alias("a"), F.min("row_1").alias("b"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    return rows.withColumn("differing_columns", F.when(both, differing).otherwise(F.array().cast("array<string>"))).select(
        "uid",
        F.when(F.col("b").isNull(), f"only_{names[0]}").when(F.col("a").isNull(), f"only_{names[1]}")
        .when(F.size("differing_columns") == 0, "equal").otherwise("different").alias("status"),
        "differing_columns")


def reconcile_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which connections each of the two exports lacks, and which fields disagree where both have one."""
    records, partial = read_table(spark, tables_dir, CONN_RECORDS), read_table(spark, tables_dir, CONN_PARTIAL)
    skipped = {"uid", *DEFAULT_RULES.order_columns, *DEFAULT_RULES.non_logged_columns}
    return reconcile(records, partial, ("records", "partial"), [c for c in partial.columns if c not in skipped])
