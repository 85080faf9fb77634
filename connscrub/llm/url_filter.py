"""Filter web captures by lists that change over time.

A list is a log of dated entries: from then on a host or an address is listed, or
no longer. Entries become validity intervals, and every capture is judged by what
was listed at the moment it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscrub.llm.skew import lookup


def intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals per listed key, as one row per key with its intervals in order of time.

    `entries` has list_name, key (a host, or a host and path), listed (boolean) and
    listed_at. An entry holds until the next one of its list and key; of entries
    of the same moment, a listing wins. Case doesn't matter in keys. Entries with a null list, key, state or time are ignored.
    """
    turn = Window.partitionBy("list_name", "key").orderBy("listed_at")
    named = entries.withColumn("key", F.lower("key")).dropna(subset=["list_name", "key", "listed", "listed_at"])
    dated = named.groupBy("list_name", "key", "listed_at").agg(F.max("listed").alias("listed"))
    held = dated.withColumn("until", F.lead("listed_at").over(turn)).filter("listed")
    span = F.struct("list_name", F.col("listed_at").alias("since"), "until")
    return held.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def capture_keys(url: Column) -> Column:
    """What a list may name of an address: its host, every parent domain, and host with every leading part of the path."""
    parts = F.regexp_extract_all(F.lower(url), F.lit(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"), F.lit(1))
    host = F.coalesce(F.get(parts, F.lit(0)), F.lit(""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.split(F.regexp_extract(F.lower(url), r"^[^:]*://[^/?#]*/([^?#]*)", 1), "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(path)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 1, i), "/")))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, folders)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to every capture (url, fetched_at) the lists that named it when it was fetched.

    Adds `lists` (their sorted names) and `blocked` (whether there are any),
    in place of existing columns of these names.
    Captures without an address or time match nothing.
    """
    numbered = captures.drop("lists", "blocked").withColumn("_keys", F.coalesce(capture_keys(F.col("url")), F.array().cast("array<string>")))
    addressed = numbered.select("url", "fetched_at", "_keys").distinct()
    hits = lookup(addressed.withColumn("key", F.explode("_keys")), intervals(entries), ["key"], how="inner")
    active = F.filter("spans", lambda s: (s.since <= F.col("fetched_at")) & (s.until.isNull() | (F.col("fetched_at") < s.until)))
    named = (
        hits.select("url", "fetched_at", F.explode(F.transform(active, lambda s: s.list_name)).alias("name"))
        .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("name")).alias("lists"))
    )
    return lookup(numbered.drop("_keys"), named, ["url", "fetched_at"], salts=4).withColumn(
        "lists", F.coalesce("lists", F.array().cast("array<string>"))).withColumn("blocked", F.size("lists") > 0)
