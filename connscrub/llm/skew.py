"""Joins and numbering that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscrub.session import materialise


def lookup(rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left", salts: int = 16) -> DataFrame:
    """Join `rows` with `table`, which holds at most one row per key; null keys match null keys.

    Spark broadcasts the table when its measured size allows. Otherwise both
    sides shuffle, and a hot key's rows are dealt over `salts` tasks, each with
    its own copy of the table's row. Any salt finds the same row, so a retried
    task may deal its rows differently without changing the result.
    """
    keys = {c: f"_lookup_{c}" for c in on}
    copies = table.withColumnsRenamed(keys).withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    same = F.col("_salt") == F.col("_lookup_salt")
    for c, held in keys.items():
        same = same & F.col(c).eqNullSafe(F.col(held))
    return dealt.join(copies, same, how).drop("_salt", "_lookup_salt", *keys.values())


def deal(rows: DataFrame, path: str, parts: int = 256) -> DataFrame:
    """Write `rows` to `path`, each with a number of its own (`_row`) and dealt to one of `parts` parts (`_part`).

    Writing fixes both, which must not change when a lost task is repeated.
    """
    own = F.monotonically_increasing_id()
    return materialise(rows.withColumns({"_row": own, "_part": F.pmod(own, F.lit(parts)).cast("int")}), path)


def numbered(dealt: DataFrame, group: str, name: str) -> DataFrame:
    """Number the dealt rows of each group 0, 1, 2, ... without gaps, in an order that never changes.

    Each part of a group is numbered on its own and then shifted by the rows of
    the parts before it, so no task sorts a whole group.
    """
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row"))
    return (
        dealt.withColumn("_within", within).join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_row", "_part", "_within", "_start")
    )
