"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept as a DataFrame with the columns of the
documents table (doc_id, text, lang, source, n_chars). `run` writes every stage as
Parquet into the session's shared folder and reads it again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connscrub.llm import exact_dedup, mixing, near_dedup, packing, quality
from connscrub.llm.retain import retain
from connscrub.session import materialise, new_run_dir
from connscrub.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that plain rules or the isolation forest reject."""
    return retain(docs, quality.judge(docs, read_table(spark, tables_dir, "labels")))


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return retain(docs, exact_dedup.exact_groups(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return retain(docs, near_dedup.near_groups(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that the sources' shares are flatter than in the corpus, and shuffle them."""
    return mixing.mix(docs, mixing.repetition_rates(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in token sequences; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
