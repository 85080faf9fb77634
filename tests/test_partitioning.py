"""Size-dependent physical choices: spreading narrow scans and broadcasting only small lookups."""

from pyspark.sql import functions as F

from connscrub.operators.joins import join_counted_lookup
from connscrub.sources.tables import spread


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_widens_only_narrow_inputs(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).withColumn("file_name", F.lit("f")).withColumn("line_no", F.col("id")).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == target
    wide = spark.range(0, 1000, 1, target + 3)
    assert spread(wide).rdd.getNumPartitions() == target + 3


def test_lookup_is_broadcast_only_under_the_bound(spark):
    big = spark.range(10_000).withColumn("k", F.col("id") % 50)
    small = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in executed(join_counted_lookup(big, small, 50, "k"))
        plan = executed(join_counted_lookup(big, small, 50, "k", max_broadcast_rows=10))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
