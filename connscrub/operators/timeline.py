"""Running totals and maxima over time, for keys of any size.

A key's rows are put in order within slots of time only. What each slot adds up to is
carried to the later ones, so one task orders a busy key's slots, never all its rows.
Times are whole microseconds in a column `at`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscrub.session import materialise, new_run_dir

# For each kind of aggregate, how a slot's own value and that of the slots before it combine.
COMBINE = {
    "sum": (F.sum, lambda here, before: F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))),
    "max": (F.max, lambda here, before: F.greatest(here, before)),
}


def micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def slot_of(at: str, width: int) -> Column:
    """The number of the slot of `width` microseconds that holds `at`, also before 1970."""
    size = max(width, 1)
    return F.expr(f"({at} - pmod({at}, {size}L)) DIV {size}L")


def running(events: DataFrame, keys: Sequence[str], columns: Mapping[str, str], width: timedelta, itself: bool = True) -> DataFrame:
    """`events` with running_NAME for every column NAME: its sum or max over the key's rows up to this one.

    `events` has one row per key and `at`; no key may be null. With `itself` false only
    earlier rows count. `width` sets the slots and has no influence on the result.
    """
    held = materialise(events.withColumn("slot", slot_of("at", micros(width))), new_run_dir(events.sparkSession, "running"))
    here = Window.partitionBy(*keys, "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    before = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = held.groupBy(*keys, "slot").agg(*[COMBINE[kind][0](c).alias(c) for c, kind in columns.items()]).select(
        *keys, "slot", *[COMBINE[kind][0](c).over(before).alias(f"before_{c}") for c, kind in columns.items()])
    totals = [COMBINE[kind][1](COMBINE[kind][0](c).over(here), F.col(f"before_{c}")).alias(f"running_{c}") for c, kind in columns.items()]
    return held.join(slots, [*keys, "slot"]).select(*events.columns, *totals)
