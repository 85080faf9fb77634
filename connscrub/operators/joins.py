"""Joins against per-file or per-key lookup tables of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side up to this many rows is broadcast; beyond it both sides shuffle.
MAX_BROADCAST_ROWS = 200_000


def join_counted_lookup(big: DataFrame, lookup: DataFrame, lookup_rows: int, on, how: str = "inner",
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join `big` with `lookup`, broadcasting the lookup only when its counted rows are few.

    The caller counts the lookup side (often in a job it runs anyway); a lookup
    that grows with the data, such as one row per file of a huge folder, falls
    back to a shuffle join.
    """
    return big.join(F.broadcast(lookup) if lookup_rows <= max_broadcast_rows else lookup, on, how)
