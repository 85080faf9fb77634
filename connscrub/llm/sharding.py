"""Consistent-hash sharding with bounded loads.

Every shard owns many points on a hash ring. A key belongs to the first point
clockwise of its own position; when that shard is full, the key continues
clockwise to the next shard with room. Balance is thus guaranteed, while a change
in the number of shards moves few keys.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscrub.llm.skew import deal, numbered
from connscrub.session import new_run_dir

# The ring has 2**16 positions, so its table of key counts never grows with the data.
POSITION_BITS = 16


def capacities(rows: int, shards: int, headroom: float) -> list[int]:
    """The most rows each shard takes. Without headroom the sum is exactly `rows`, one apart at most."""
    if headroom:
        return [-int(-rows * (1 + headroom) // shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def clockwise(shards: int, points: int) -> list[list[int]]:
    """For each position of the ring, the shards in the order in which its keys meet them."""
    size = 1 << POSITION_BITS
    owner: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            owner.setdefault(int.from_bytes(digest, "big") % size, shard)
    places = sorted(owner)
    orders = []
    for i in range(len(places)):
        met: dict[int, None] = {}
        for j in range(len(places)):
            met[owner[places[(i + j) % len(places)]]] = None
            if len(met) == shards:
                break
        orders.append(list(met) + [s for s in range(shards) if s not in met])
    return [orders[bisect_left(places, position) % len(places)] for position in range(size)]


def place(counts: dict[int, int], shards: int, points: int, headroom: float) -> list[tuple[int, int, int, int, int]]:
    """Deal the keys counted at each ring position to shards.

    Returns (position, first, until, shard, slot): keys number `first` to
    `until` of the position fill the shard's places from `slot` on.
    """
    room = capacities(sum(counts.values()), shards, headroom)
    taken = [0] * shards
    order = clockwise(shards, points)
    dealt = dict.fromkeys(counts, 0)
    out = []
    waiting = sorted(counts)
    for step in range(shards):
        for position in waiting:
            shard = order[position][step]
            n = min(counts[position] - dealt[position], room[shard] - taken[shard])
            if n > 0:
                out.append((position, dealt[position], dealt[position] + n, shard, taken[shard]))
                dealt[position] += n
                taken[shard] += n
        waiting = [p for p in waiting if dealt[p] < counts[p]]
    return out


def assign_shards(rows: DataFrame, key: Sequence[str], shards: int, points: int = 64, headroom: float = 0.0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, 2, ... within its shard) to every row.

    `key` names the columns that place a row on the ring. `headroom` is the
    share by which a shard may exceed the mean; at 0 all shards hold the same
    number of rows, one apart at most. Rows with equal or null keys share a
    position and are told apart by number, so a key with a third of all rows
    fills its shard and overflows to the next ones. Existing columns `shard` and
    `slot` are replaced; an empty table stays empty.
    """
    spark = rows.sparkSession
    position = F.shiftrightunsigned(F.xxhash64(*key), 64 - POSITION_BITS).cast("int")
    held = deal(rows.drop("shard", "slot").withColumn("_position", position), new_run_dir(spark, "shards"))
    counts = {r[0]: r[1] for r in held.groupBy("_position").count().collect()}
    plan = spark.createDataFrame(place(counts, shards, points, headroom),
                                 "_at int, _first long, _until long, shard int, _slot long")
    # The plan has one row per ring position and a few for overflowing ones, whatever the size of the data.
    mine = (F.col("_position") == F.col("_at")) & F.col("_number").between(F.col("_first"), F.col("_until") - 1)
    return (
        numbered(held, "_position", "_number").join(F.broadcast(plan), mine)
        .withColumn("slot", F.col("_slot") + F.col("_number") - F.col("_first"))
        .drop("_position", "_number", "_at", "_first", "_until", "_slot")
    )
