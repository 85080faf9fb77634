"""What surrounds a connection in time: recent activity, near attacks, even intervals and silence.

All counts over a stretch of time are running totals of changes: a connection adds one
when it enters the stretch and takes it away when it leaves. So the work grows with the
connections, not with the pairs of connections that are close in time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connscrub.functions.text import strip_ws
from connscrub.operators.coerce import parse_datetime
from connscrub.operators.quantiles import exact_medians
from connscrub.operators.timeline import micros, running, slot_of
from connscrub.plans.jobs import ROW_ID, kept_rows, tokenised
from connscrub.session import materialise, new_run_dir

HOUR = timedelta(hours=1)


def connections(kept: DataFrame) -> DataFrame:
    """(file_name, line_no, uid, src_ip, dest_ip, at, attack, unanswered) of cleaned rows; `at` in microseconds or null."""
    return kept.select(
        *ROW_ID, "uid", strip_ws("src_ip_zeek").alias("src_ip"), strip_ws("dest_ip_zeek").alias("dest_ip"),
        F.unix_micros("datetime").alias("at"), F.col("label_binary").alias("attack"), (F.col("resp_pkts") == 0).alias("unanswered"))


def _changes(*rows: tuple[Column | str | int, ...], names: tuple[str, ...]) -> Column:
    """One output row per tuple, for use in a select."""
    return F.inline(F.array(*[
        F.struct(*[(F.col(v) if isinstance(v, str) else F.lit(v).cast("long") if isinstance(v, int) else v).alias(n) for v, n in zip(row, names, strict=True)])
        for row in rows]))


def context(flows: DataFrame, window: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Give every connection counts of its source's and its target's connections in the `window` up to it.

    `flows` is as `connections` returns it. Connections at the same instant and those
    exactly `window` earlier count. A connection without a time has null counts. A
    partner counts once while any of its contacts lies in the window: each contact
    prolongs the stretch in which it counts from where the one before left it.
    """
    flows = materialise(flows, new_run_dir(flows.sparkSession, "context"))
    span = micros(window) + 1
    contacts = flows.filter("at IS NOT NULL").groupBy("src_ip", "dest_ip", "at").agg(
        F.count("*").alias("n"), F.count_if("unanswered").alias("unanswered"))
    timed = running(contacts.withColumn("last", F.col("at")), ["src_ip", "dest_ip"], {"last": "max"}, HOUR, itself=False)
    leaves, joins = F.col("at") + span, F.greatest(F.col("at"), F.col("running_last") + span)
    changes = timed.select(_changes(*[
        row for side, host in (("source", "src_ip"), ("target", "dest_ip")) for row in (
            (F.lit(side), host, "at", "n", "unanswered", 0),
            (F.lit(side), host, joins, 0, 0, 1),
            (F.lit(side), host, leaves, -F.col("n"), -F.col("unanswered"), -1))
    ], names=("side", "host", "at", "flows", "unanswered", "partners")))
    sums = ("flows", "unanswered", "partners")
    totals = materialise(
        running(changes.groupBy("side", "host", "at").agg(*[F.sum(c).alias(c) for c in sums]), ["side", "host"], dict.fromkeys(sums, "sum"), window),
        new_run_dir(flows.sparkSession, "context"))
    source = totals.filter("side = 'source'").select(
        F.col("host").alias("src_ip"), "at", F.col("running_flows").alias("src_flows"), F.col("running_partners").alias("src_targets"),
        F.col("running_unanswered").alias("src_unanswered"))
    target = totals.filter("side = 'target'").select(
        F.col("host").alias("dest_ip"), "at", F.col("running_flows").alias("dest_flows"), F.col("running_partners").alias("dest_sources"))
    return flows.join(source, ["src_ip", "at"], "left").join(target, ["dest_ip", "at"], "left").select(
        *ROW_ID, "uid", "src_flows", "src_targets", "src_unanswered", "dest_flows", "dest_sources")


def doubtful(flows: DataFrame, margin: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Benign connections whose source attacked within `margin` before or after them, with those attacks counted.

    `flows` is as `connections` returns it; rows without a time are left out. Only
    connections in or beside a stretch of time with an attack of their source are looked at.
    """
    spark, span = flows.sparkSession, micros(margin)
    flows = materialise(flows.filter("at IS NOT NULL").withColumn("near", slot_of("at", span)), new_run_dir(spark, "doubtful"))
    attacks = flows.filter("attack").groupBy("src_ip", "dest_ip", "at", "near").agg(F.count("*").alias("n"))
    beside = attacks.select("src_ip", F.explode(F.array(*[F.col("near") + i for i in (-1, 0, 1)])).alias("near")).distinct()
    benign = materialise(flows.filter("NOT attack").join(beside, ["src_ip", "near"], "left_semi"), new_run_dir(spark, "doubtful"))

    # Attacks near an instant: of the source as a whole (no target named), and on one target.
    names = ("src_ip", "own", "target", "at", "n")
    scopes = ((F.lit(False), F.lit("")), (F.lit(True), "dest_ip"))
    changes = attacks.select(_changes(*[
        ("src_ip", *scope, at, n) for scope in scopes for at, n in ((F.col("at") - span, F.col("n")), (F.col("at") + span + 1, -F.col("n")))
    ], names=names)).unionByName(benign.select(_changes(*[("src_ip", *scope, "at", 0) for scope in scopes], names=names)))
    keys = ["src_ip", "own", "target"]
    near = materialise(running(changes.groupBy(*keys, "at").agg(F.sum("n").alias("n")), keys, {"n": "sum"}, HOUR), new_run_dir(spark, "doubtful"))
    of_source = near.filter("NOT own").select("src_ip", "at", F.col("running_n").alias("attacks_near"))
    on_target = near.filter("own").select("src_ip", F.col("target").alias("dest_ip"), "at", F.col("running_n").alias("attacks_same_target"))

    # The last attack before an instant; with time turned round, the next one after it.
    def closest(sign: int, name: str) -> DataFrame:
        at = (F.col("at") * sign).alias("at")
        seen = attacks.select("src_ip", at, at.alias("hit")).unionByName(benign.select("src_ip", at, F.lit(None).cast("long").alias("hit")))
        found = running(seen.groupBy("src_ip", "at").agg(F.max("hit").alias("hit")), ["src_ip"], {"hit": "max"}, HOUR)
        return found.select("src_ip", at, (F.col("at") - F.col("running_hit")).alias(name))

    return (
        benign.join(of_source, ["src_ip", "at"]).filter("attacks_near > 0")
        .join(on_target, ["src_ip", "dest_ip", "at"]).join(closest(1, "since"), ["src_ip", "at"]).join(closest(-1, "until"), ["src_ip", "at"])
        .select(*ROW_ID, "uid", "attacks_near", "attacks_same_target", (F.least("since", "until") / 1e6).alias("nearest_seconds"))
    )


def beacons(flows: DataFrame, min_contacts: int = 5) -> DataFrame:
    """How evenly each source contacts each target: the median gap between contacts, and the median distance from it.

    `flows` has src_ip, dest_ip and `at` in microseconds. Connections at one instant
    are one contact. Pairs with fewer than `min_contacts` are left out.
    """
    pair = ["src_ip", "dest_ip"]
    contacts = materialise(flows.filter("at IS NOT NULL").select(*pair, "at").distinct(), new_run_dir(flows.sparkSession, "beacons"))
    regular = contacts.groupBy(*pair).agg(F.count("*").alias("n_contacts")).filter(F.col("n_contacts") >= min_contacts)
    timed = running(contacts.join(regular, pair, "left_semi").withColumn("last", F.col("at")), pair, {"last": "max"}, HOUR, itself=False)
    gaps = materialise(timed.select(*pair, (F.col("at") - F.col("running_last")).alias("gap")).filter("gap IS NOT NULL"),
                       new_run_dir(flows.sparkSession, "beacons"))
    # Twice the median is a whole number, so distances from it are exact as well.
    middle = materialise(exact_medians(gaps, pair, "gap").select(*pair, (F.col("low") + F.col("high")).alias("twice")),
                         new_run_dir(flows.sparkSession, "beacons"))
    away = gaps.join(middle, pair).select(*pair, F.abs(2 * F.col("gap") - F.col("twice")).alias("away"))
    spread = exact_medians(away, pair, "away").select(*pair, ((F.col("low") + F.col("high")) / 4e6).alias("spread_seconds"))
    return regular.join(middle, pair, "left").join(spread, pair, "left").select(
        *pair, "n_contacts", (F.col("twice") / 2e6).alias("median_gap_seconds"), "spread_seconds")


def silences(times: DataFrame, min_gap: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Stretches of more than `min_gap` in which no row of `times` has its instant `dt`.

    Instants in one slot of length `min_gap` never have such a gap between them, so
    only the first and last of each slot are put in order: a few rows per recorded hour.
    """
    spans = times.filter("dt IS NOT NULL").select(F.unix_micros("dt").alias("at")).groupBy(slot_of("at", micros(min_gap)).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    gaps = spans.select(F.lag("last").over(Window.orderBy("slot")).alias("start"), F.col("first").alias("end"))
    return gaps.filter(F.col("end") - F.col("start") > micros(min_gap)).select(
        F.timestamp_micros("start").alias("gap_start"), F.timestamp_micros("end").alias("gap_end"), ((F.col("end") - F.col("start")) / 1e6).alias("gap_seconds"))


def flow_context(spark: SparkSession, tables_dir: str, window: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Every cleaned connection with the recent activity of its source and its target."""
    return context(connections(kept_rows(spark, tables_dir)), window)


def doubtful_benign_labels(spark: SparkSession, tables_dir: str, margin: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Connections labelled benign although their source was attacking at that time, for review."""
    return doubtful(connections(kept_rows(spark, tables_dir)), margin)


def beacon_pairs(spark: SparkSession, tables_dir: str, min_contacts: int = 5) -> DataFrame:
    """How regularly each source contacts each target; malware that calls home does so at even intervals."""
    return beacons(connections(kept_rows(spark, tables_dir)), min_contacts)


def capture_gaps(spark: SparkSession, tables_dir: str, min_gap: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Stretches of time in which no connection was logged: sensor outages or missing files."""
    return silences(parse_datetime(tokenised(spark, tables_dir), out="dt"), min_gap)
