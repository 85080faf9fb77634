"""Trace which hosts one compromised host could have compromised in turn, when, and through whom.

The earliest time at which a host can be reached is found in rounds. In each, only the
hosts reached, or reached earlier, in the round before pass the compromise on. Every
round writes its table of hosts, so a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscrub.operators.joins import join_counted_lookup
from connscrub.plans.activity import connections
from connscrub.plans.jobs import kept_rows
from connscrub.session import materialise, new_run_dir

TRACE = "host string, reached_at timestamp, reached_from string, hops int"


def busiest_attacker(flows: DataFrame) -> str | None:
    """The source with the most attacks; of equal ones the lower address."""
    top = flows.filter("attack").groupBy("src_ip").count().orderBy(F.desc("count"), "src_ip").first()
    return top and top["src_ip"]


def count_hops(reached: DataFrame) -> DataFrame:
    """(host, hops) from (host, reached_from): the steps back to the host that nobody reached.

    Each round doubles the distance a host looks back, so a chain of a million hosts takes twenty.
    """
    spark = reached.sparkSession
    steps = reached.select("host", F.col("reached_from").alias("back"), F.when(F.col("reached_from").isNull(), 0).otherwise(1).alias("hops"))
    while True:
        steps = materialise(steps, new_run_dir(spark, "hops"))
        if steps.filter("back IS NOT NULL").isEmpty():
            return steps.select("host", "hops")
        further = steps.select(F.col("host").alias("back"), F.col("back").alias("next"), F.col("hops").alias("more"))
        steps = steps.join(further, "back", "left").select(
            "host", F.col("next").alias("back"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))


def trace(flows: DataFrame, start: str | None = None) -> DataFrame:
    """One row per host that `start` could have compromised: host, reached_at, reached_from and hops.

    `flows` is as `plans.activity.connections` returns it. `start` (by default the
    busiest attacker) is compromised from its first attack on. Any other host is
    compromised by the earliest answered connection from a host compromised before.
    The result is empty when `start` never attacked.
    """
    spark = flows.sparkSession
    flows = materialise(flows.filter("at IS NOT NULL").select("src_ip", "dest_ip", "at", "attack", "unanswered"), new_run_dir(spark, "trace"))
    start = start or busiest_attacker(flows)
    begun = flows.filter(F.col("attack") & (F.col("src_ip") == start)).agg(F.min("at")).first()[0] if start else None
    if begun is None:
        return spark.createDataFrame([], TRACE)
    contacts = materialise(
        flows.filter(~F.col("unanswered") & (F.col("at") >= begun) & (F.col("dest_ip") != start) & (F.col("src_ip") != F.col("dest_ip")))
        .select("src_ip", "dest_ip", "at").distinct(), new_run_dir(spark, "trace"))

    # `active_from` is the first instant at which a host can pass the compromise on.
    first = spark.createDataFrame([(start, begun, None, begun, 0)], "host string, at long, by string, active_from long, round int")
    reached, n = materialise(first, new_run_dir(spark, "trace")), 0
    while n_new := (new := reached.filter(F.col("round") == n)).count():
        n += 1
        spreading = new.select(F.col("host").alias("src_ip"), "active_from")
        found = join_counted_lookup(contacts, spreading, n_new, "src_ip").filter("at >= active_from").groupBy(F.col("dest_ip").alias("host")).agg(
            F.min(F.struct("at", F.col("src_ip").alias("by"))).alias("hit")).select("host", "hit.*")
        both = reached.unionByName(found.withColumn("active_from", F.col("at") + 1).withColumn("round", F.lit(n)))
        # Of a host's rows the earliest stays. It spreads again only if it is earlier than before.
        reached = materialise(
            both.groupBy("host").agg(F.min(F.struct("at", "by")).alias("hit"), F.min(F.struct("at", "round", "active_from")).alias("active"))
            .select("host", "hit.*", "active.active_from", "active.round"), new_run_dir(spark, "trace"))
    hops = count_hops(reached.select("host", F.col("by").alias("reached_from")))
    return reached.join(hops, "host").select("host", F.timestamp_micros("at").alias("reached_at"), F.col("by").alias("reached_from"), "hops")


def compromise_trace(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """The hosts that `start`, by default the busiest attacker, could have compromised, directly or through others."""
    return trace(connections(kept_rows(spark, tables_dir)), start)
