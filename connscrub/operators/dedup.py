"""Keep-first deduplication by uid, by flow hash, or by the whole row.

"First" is by the frame's row order columns (file, then line). Two plans are
offered:

* `keep_first` keeps whole rows with `row_number() == 1` over the key. Spark
  plans this as a partial WindowGroupLimit before the shuffle, so a hot key
  (for instance all rows without a flow hash) is cut to one row per map task
  before it is exchanged.
* `first_positions` aggregates only (key, position) pairs with a partial
  `min`, giving the winning (file, line) of every key. Joining that back on the
  near-unique (file, line) pair labels every row without ever putting a hot key
  into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, CleaningRules

FULL_ROW = "full_row"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key value (null being one value): the first in row order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row-order position (order columns) of the first row of every key value."""
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*[F.col(f"_first.{c}").alias(c) for c in order])


def logged_columns(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> list[str]:
    """The columns that take part in a whole-row comparison (not file, line or arrival)."""
    skip = set(rules.non_logged_columns) | set(rules.order_columns)
    return [c for c in df.columns if c not in skip and not c.startswith("_")]


def choose_key(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> str:
    """Pick the dedup key once for the whole table.

    The first preferred key is used when the column exists and no row has it
    null; else the next key that exists (nulls then form one group); else the
    whole row. Runs one cheap job that stops at the first null key it finds.
    """
    primary, *fallbacks = rules.key_preference
    if primary in df.columns and df.filter(F.col(primary).isNull()).select(primary).isEmpty():
        return primary
    for k in fallbacks:
        if k in df.columns:
            return k
    return FULL_ROW


def key_columns(df: DataFrame, key: str, rules: CleaningRules = DEFAULT_RULES) -> list[str]:
    return logged_columns(df, rules) if key == FULL_ROW else [key]


def dedup_by_uid(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return keep_first(df, ["uid"], rules.order_columns)


def dedup_by_community_id(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return keep_first(df, ["community_id"], rules.order_columns)


def dedup_full_row(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """First row of each set of rows equal in all logged columns (null equals null)."""
    return keep_first(df, logged_columns(df, rules), rules.order_columns)


def dedup_adaptive(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> tuple[DataFrame, str]:
    """Deduplicate with the best key the data allows; returns the rows and the key used."""
    key = choose_key(df, rules)
    return keep_first(df, key_columns(df, key, rules), rules.order_columns), key
