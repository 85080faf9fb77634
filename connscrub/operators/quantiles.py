"""Exact quantiles of columns of any size.

Equal values are counted first. The counts are then laid out in order of value over
many partitions, and the rows in each partition are summed. These few sums tell in
which partition each wanted rank lies, so only those partitions are searched: no
task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscrub.session import materialise, new_run_dir


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """One row per column with any value: column_name and `quantiles`, an array in the order of `shares`.

    A quantile lies at position share x (values - 1) among the sorted non-null
    values, and is interpolated between its two neighbours. NaN sorts last.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(cells)).filter("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    laid_out = counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id())
    held = materialise(laid_out, new_run_dir(df.sparkSession, "quantiles"))

    column = Window.partitionBy("column_name")
    earlier = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = held.groupBy("column_name", "part").agg(F.sum("n").alias("here")).select(
        "column_name", "part", "here", F.sum("here").over(column).alias("all"), F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    position = F.col("share") * (F.col("all") - 1)
    wanted = (
        parts.select("*", F.posexplode(F.array(*map(F.lit, shares))).alias("nth", "share"))
        .select("*", position.alias("position"), F.explode(F.array_distinct(F.array(F.floor(position), F.ceil(position)))).alias("rank"))
        .filter("rank >= before AND rank < before + here")
        .groupBy("column_name", "part", "before").agg(F.collect_list(F.struct("nth", "position", "rank")).alias("ranks"))
    )
    # At most two rows per column and share.
    searched = held.join(F.broadcast(wanted), ["column_name", "part"])
    until = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("value"))
    found = searched.withColumn("until", until).select("column_name", "value", F.inline(
        F.expr("filter(ranks, r -> r.rank >= until - n AND r.rank < until)")))
    low, high, place = F.min("value"), F.max("value"), F.first("position")
    between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
    each = found.groupBy("column_name", "nth").agg(F.when(low == high, low).otherwise(between).alias("quantile"))
    return each.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("nth", "quantile"))), lambda q: q.quantile).alias("quantiles"))


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The two middle values of each key, as `low` and `high`; with an odd number of values both are the same.

    Works like `exact_quantiles`, so one key may hold most values. Rows with a null value don't count.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    laid_out = counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id())
    held = materialise(laid_out, new_run_dir(df.sparkSession, "medians"))

    key = Window.partitionBy(*keys)
    earlier = key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = held.groupBy(*keys, "part").agg(F.sum("n").alias("here")).select(
        *keys, "part", "here", F.sum("here").over(key).alias("all"), F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    ranks = parts.withColumn("low_rank", F.expr("(all - 1) DIV 2")).withColumn("high_rank", F.expr("all DIV 2"))
    wanted = ranks.filter("low_rank < before + here AND high_rank >= before").drop("all", "here")
    until = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy(value))
    return (
        held.join(wanted, [*keys, "part"]).withColumn("until", until)
        .filter("low_rank < until AND high_rank >= until - n")
        .groupBy(*keys).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    )
