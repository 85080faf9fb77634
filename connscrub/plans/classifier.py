"""Learn the attack flag of cleaned connections from how they went, and score every connection.

The model is a logistic regression trained by Spark over all learning rows. It sees
the traffic measures (as logarithms), protocol, service, connection state, the history's
events and the target port. It sees neither addresses nor any label column: those name
the attackers of this capture or give the answer away.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscrub.plans.jobs import kept_rows
from connscrub.session import materialise, new_run_dir

MEASURES = ("duration", "orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts", "orig_ip_bytes", "resp_ip_bytes")
CATEGORIES = ("proto", "service", "conn_state", "events", "dest_port", "port_kind")
# Ports from here on are given to clients at random and say nothing one by one.
FIRST_CLIENT_PORT = 32_768


def held_out(key: str = "uid") -> Column:
    """A fifth of all connections, chosen by a hash of their id, that the model never learns from."""
    return F.coalesce(F.crc32(key) % 5 == 0, F.lit(False))


def features(kept: DataFrame) -> DataFrame:
    """The cleaned rows' ids, label and inputs: measures as logarithms (at most that of 1e15), and categories."""
    port, size = F.col("dest_port_zeek"), F.lit(1e15)
    named = port < FIRST_CLIENT_PORT
    return kept.select(
        "file_name", "line_no", "uid", F.coalesce("label_binary", F.lit(False)).cast("double").alias("is_attack"),
        held_out().alias("held_out"),
        *[F.log1p(F.least(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)), size)).alias(c) for c in MEASURES],
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("proto", "service", "conn_state")],
        # Which events took place, not how often: S, h, A, D, ... in order of their letters.
        F.array_join(F.array_sort(F.array_distinct(F.split(F.coalesce("history", F.lit("")), ""))), "").alias("events"),
        F.when(named, port.cast("long").cast("string")).otherwise("client").alias("dest_port"),
        F.when(port < 1024, "system").when(named, "registered").otherwise("client").alias("port_kind"))


def train(learning: DataFrame) -> PipelineModel:
    """Fit the model on rows of `features`; both classes weigh the same."""
    totals = learning.agg(F.count("*"), F.sum("is_attack")).first()
    n, attacks = totals[0], totals[1] or 0.0
    weight = F.when(F.col("is_attack") == 1, n / max(2 * attacks, 1)).otherwise(n / max(2 * (n - attacks), 1))
    stages = [
        VectorAssembler(inputCols=list(MEASURES), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="scaled", withMean=True),
        FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=1 << 14),
        VectorAssembler(inputCols=["scaled", "categories"], outputCol="features"),
        LogisticRegression(labelCol="is_attack", weightCol="weight", regParam=1e-4, maxIter=60, standardization=False),
    ]
    return Pipeline(stages=stages).fit(learning.withColumn("weight", weight))


def score(kept: DataFrame) -> DataFrame:
    """Train on the rows that aren't held out and score all: score (0 to 1) and predicted (score of 0.5 or more).

    Without learning rows there is nothing to learn, and every score is 0.
    """
    rows = materialise(features(kept), new_run_dir(kept.sparkSession, "classifier"))
    learning = rows.filter("NOT held_out")
    columns = ["file_name", "line_no", "uid", (F.col("is_attack") == 1).alias("is_attack"), "held_out"]
    if learning.isEmpty():
        scored = rows.select(*columns, F.lit(0.0).alias("score"))
    else:
        scored = train(learning).transform(rows).select(*columns, vector_to_array("probability")[1].alias("score"))
    return scored.withColumn("predicted", F.col("score") >= 0.5)


def attack_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned connection with its attack flag and the model's score; a fifth is held out to measure it on."""
    return score(kept_rows(spark, tables_dir))
