"""Mix sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mix over its share of
the corpus. A document appears as often as a Poisson variable with that mean,
drawn by inverting the distribution at a number hashed from the document, so the
same document always gets the same count. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscrub.llm.skew import lookup
from connscrub.session import materialise, new_run_dir

# ln(k!): exact where it fits a long, else Stirling's series, whose error is below 1e-11 from there on.
LOG_FACTORIAL = """CASE WHEN k <= 20 THEN ln(factorial(cast(k AS int)))
    ELSE k * ln(k) - k + 0.5 * ln(2 * pi() * k) + 1 / (12 * k) - 1 / (360 * k * k * k) END"""


def repetition_rates(docs: DataFrame, source: str = "source", size: Column | None = None, exponent: float = 0.5,
                     epochs: float = 1.0, targets: dict[str | None, float] | None = None) -> DataFrame:
    """One row per source: its rows, its size and the mean number of times a document is repeated.

    The target weight of a source is given in `targets` (a source that is not
    named there gets none of the mix) or else its size to the power `exponent`:
    1 keeps the corpus as it is, 0 gives all sources the same share. The mix is
    `epochs` times as large as the corpus. Null is a source of its own.
    """
    spark = docs.sparkSession
    size = F.octet_length("text") if size is None else size
    totals = docs.groupBy(F.col(source).alias("source")).agg(
        F.count("*").alias("documents"), F.coalesce(F.sum(size), F.lit(0)).cast("double").alias("size"))
    if targets is None:
        totals = totals.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = spark.createDataFrame(list(targets.items()), "source string, weight double")
        totals = lookup(totals, given, ["source"], salts=1).fillna(0.0, ["weight"])
    totals = materialise(totals, new_run_dir(spark, "mix-sources"))
    whole = totals.filter("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    if not whole[1]:
        return totals.withColumn("rate", F.lit(0.0))
    rate = F.lit(epochs * whole[0] / whole[1]) * F.col("weight") / F.col("size")
    return totals.withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))


def mix(docs: DataFrame, rates: DataFrame, source: str = "source", seed: int = 0) -> DataFrame:
    """Repeat each document at its source's rate and shuffle the copies.

    Adds `copy` (0, 1, ...) and `mix_order`, a random number: rows are dealt to
    random partitions and ordered by it within them. Documents whose count is 0
    leave the mix. Rows that repeat an id and text get the same count, and
    sources without any text leave. Existing columns of those names are replaced.
    """
    # The probabilities of 0, 1, 2, ... repetitions, as far as a double can tell them from nothing.
    chances = rates.filter("rate > 0").select(F.col("source").alias("_source"), F.expr(
        f"transform(sequence(0L, ceil(rate + 12 * sqrt(rate) + 16)), k -> exp(k * ln(rate) - rate - {LOG_FACTORIAL}))"
    ).alias("_chances"))
    docs = docs.drop("copy", "mix_order")
    held = docs.withColumns({
        "_source": F.col(source),
        "_seed": F.xxhash64("doc_id", "text", F.lit(seed)),
    }).withColumn("_draw", F.shiftrightunsigned("_seed", 11) / F.lit(float(1 << 53)))
    counted = lookup(held, chances, ["_source"], how="inner").withColumn("_repeats", F.expr(
        """aggregate(_chances, struct(0D AS below, 0 AS n),
                     (a, p) -> struct(a.below + p AS below, a.n + int(_draw >= a.below + p) AS n), a -> a.n)"""
    ))
    copies = (
        counted.filter("_repeats > 0")
        .withColumn("copy", F.explode(F.expr("sequence(0, _repeats - 1)")))
        .withColumn("mix_order", F.xxhash64("_seed", "copy", F.lit("order")))
        .select(*docs.columns, "copy", "mix_order")
    )
    return copies.repartition("mix_order").sortWithinPartitions("mix_order")
