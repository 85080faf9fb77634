"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so, and every chunk gets an identifier.
Two texts are equal if and only if their ordered identifier lists, the recipes,
are equal. Long texts are thus compared by short lists and never moved; the chunks
themselves move once, to verify that no identifier names two different chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscrub.llm.skew import lookup
from connscrub.session import materialise, new_run_dir

# A chunk ends at the first sentence mark after 512 characters, or after 8192.
CHUNK = r"(?s).{512,8191}?[.!?;:。！？]|.{1,8192}"


def without_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in " \n\r\t\x0b\x0c":
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def identifiers(seed: int, bits: int) -> str:
    """SQL of a chunk's identifier: two hashes, of which `bits` bits each are kept."""
    one = "shiftrightunsigned(xxhash64({}, chunk), {})"
    return f"array({one.format(2 * seed, 64 - bits)}, {one.format(2 * seed + 1, 64 - bits)})"


def chunked(docs: DataFrame) -> DataFrame:
    plain = docs.select("doc_id", "text", without_space(F.col("text")).alias("_plain"))
    return plain.withColumn("_chunks", F.regexp_extract_all("_plain", F.lit(CHUNK), F.lit(0)))


def verified_seed(chunks: DataFrame, bits: int = 64) -> int:
    """The first seed under which no identifier names two different chunks.

    Every distinct chunk is moved once at most per map task. With all 128 bits a
    clash is not expected in any corpus; if there is one, the next seed is tried.
    """
    seed = 0
    while True:
        named = chunks.select(F.explode("_chunks").alias("chunk")).selectExpr(f"{identifiers(seed, bits)} AS id", "chunk").distinct()
        if named.groupBy("id").count().filter("count > 1").isEmpty():
            return seed
        seed += 1


def exact_groups(docs: DataFrame, bits: int = 64) -> DataFrame:
    """One row per document: the document of its group of equal texts that stays.

    Texts are equal when identical without white space. The row whose original
    text has the most code points stays, then the smallest doc_id (a null id
    comes last); of rows that agree in all of that exactly one stays. Null texts
    count as empty, and empty texts equal each other. Returns doc_id, keep_id,
    group_size, kept, text_sha256 and text_key (a hash of the original text,
    null for null).
    """
    spark = docs.sparkSession
    chunks = chunked(docs)
    seed = verified_seed(chunks, bits)
    recipes = materialise(chunks.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"),
        F.sha2("_plain", 256).alias("text_sha256"),
        F.expr(f"flatten(transform(_chunks, chunk -> {identifiers(seed, bits)}))").alias("recipe"),
    ), new_run_dir(spark, "chunk-recipes"))
    best = F.min(F.struct((-F.col("points")).alias("a"), F.col("doc_id").isNull().alias("b"), "doc_id", "row"))
    groups = (
        recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), best.alias("best"))
        .filter("group_size > 1")
        .select("recipe", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    )
    alone = F.col("keep_row").isNull()
    return lookup(recipes, groups, ["recipe"], salts=8).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256", "text_key",
    )
