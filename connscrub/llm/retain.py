"""Keep the rows of a table that a decision table names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key() -> Column:
    """A hash of the text by which a decision finds its row again; null for null."""
    return F.when(F.col("text").isNotNull(), F.xxhash64("text"))


def retain(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of `docs` whose decision (doc_id, text_key, kept) is to keep them.

    Rows that repeat an id and text cannot be told apart by their decisions: if
    all of them are kept, all stay; if only some are, one of them stays.
    """
    named = (
        decisions.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.max("kept").alias("_any"), F.min("kept").alias("_all")).filter("_any")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_text_key").eqNullSafe(F.col("_key"))
    keyed = docs.withColumn("_text_key", text_key())
    whole = keyed.join(named.filter("_all"), same, "left_semi")
    one = keyed.join(named.filter("NOT _all"), same, "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return whole.unionByName(one).select(*docs.columns)
