"""Attacks seen over time: episodes of each source, and attacked hosts that attack in turn.

Both start from the cleaned connections that are labelled as attacks and have a
time. One scanner may hold most of them, so rows are pre-aggregated before they move
and no step sorts all attacks of a source.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connscrub.functions.text import strip_ws
from connscrub.operators.joins import join_counted_lookup
from connscrub.operators.timeline import micros, slot_of
from connscrub.plans.jobs import kept_rows
from connscrub.session import materialise, new_run_dir


def attacks_of(kept: DataFrame) -> DataFrame:
    """(src_ip, dest_ip, at, tactic) of the cleaned connections that are attacks and have a time."""
    return kept.filter("label_binary AND datetime IS NOT NULL").select(
        strip_ws("src_ip_zeek").alias("src_ip"), strip_ws("dest_ip_zeek").alias("dest_ip"), F.col("datetime").alias("at"),
        F.lower(strip_ws("label_tactic")).alias("tactic"))


def episodes(attacks: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Group each source's attacks into episodes: a new one begins after more than `gap` without an attack.

    Attacks in the same slot of length `gap` always share an episode. They are first
    summed up per slot and target; only the slots of a source, at most one per `gap`
    of recorded time, are then put in order.
    """
    hits = materialise(
        attacks.groupBy("src_ip", "dest_ip", slot_of("unix_micros(at)", micros(gap)).alias("slot")).agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.collect_set("tactic").alias("tactics")),
        new_run_dir(attacks.sparkSession, "episodes"))
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = (
        hits.groupBy("src_ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("begins", F.when(quiet.isNull() | (quiet > micros(gap)), F.col("first")))
        .select("src_ip", "slot", F.max("begins").over(in_order).alias("started_at"))
    )
    targets = hits.join(slots, ["src_ip", "slot"]).groupBy("src_ip", "started_at", "dest_ip").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.flatten(F.collect_set("tactics")).alias("tactics"))
    named = F.filter(F.array_distinct(F.flatten(F.collect_set("tactics"))), lambda t: ~t.isin("none", ""))
    return targets.groupBy("src_ip", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_flows"), F.count("*").alias("n_targets"), F.array_sort(named).alias("tactics"))


def pivots(attacks: DataFrame) -> DataFrame:
    """Hosts that were attacked and later attacked others: who reached them first, and whom they reached.

    The first attack on every host is found by one aggregate. Each attack is then
    compared with that of its own source only, never with other attacks.
    """
    between = materialise(attacks.filter("src_ip != dest_ip").select("src_ip", "dest_ip", "at"), new_run_dir(attacks.sparkSession, "pivots"))
    reached = between.groupBy(F.col("dest_ip").alias("host")).agg(F.min(F.struct("at", "src_ip")).alias("hit"))
    sources = between.groupBy(F.col("src_ip").alias("host")).agg(F.max("at").alias("latest"))
    both = materialise(
        reached.join(sources, "host").filter("latest > hit.at").select("host", F.col("hit.at").alias("attacked_at"), F.col("hit.src_ip").alias("attacked_by")),
        new_run_dir(attacks.sparkSession, "pivots"))
    later = join_counted_lookup(between.withColumnRenamed("src_ip", "host"), both, both.count(), "host").filter("at > attacked_at")
    return later.groupBy("host", "attacked_at", "attacked_by").agg(
        F.min("at").alias("first_attack_at"), F.count("*").alias("n_attacks"), F.count_distinct("dest_ip").alias("n_targets"))


def attack_episodes(spark: SparkSession, tables_dir: str, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each source's attacks in episodes separated by quiet time, with their duration, targets and tactics."""
    return episodes(attacks_of(kept_rows(spark, tables_dir)), gap)


def pivot_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacked hosts that later attacked others, a sign of lateral movement."""
    return pivots(attacks_of(kept_rows(spark, tables_dir)))
