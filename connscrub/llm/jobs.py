"""The corpus operators over a folder of tables (documents, pages, labels), one function (spark, tables_dir) each."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscrub.llm import exact_dedup, extraction, harmonic, merkle, mixing, near_dedup, packing, quality, sharding, toxicity, vector_codes, warc
from connscrub.llm.skew import lookup
from connscrub.session import materialise, new_run_dir
from connscrub.sources.tables import read_table

SHARDS = 40


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it; all shards hold the same number of rows, one apart at most.

    `size` is the text's bytes plus 16. Moving to another number of shards
    changes more than the new shard, so `grown_shard` is null.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), ["doc_id"], SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and whether it stays."""
    return near_dedup.near_groups(read_table(spark, tables_dir, "documents")).drop("text_key")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated towards flatter source shares (by the square root of their size), shuffled."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that are equal without white space, and whether it stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents")).drop("text_key")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document. A quarter of all ids is held out from learning, to measure the scores on."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return toxicity.score(docs, labels.filter(remainder != 2)).select(
        "doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics of every document, and whether plain rules and isolation forest keep it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return quality.judge(docs, labels).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extraction.extract_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "path")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to WARC archives and read them back: a row per record."""
    folder = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    number = r"<urn:page:(-?\d+)>"
    return warc.read_archives(spark, folder).select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"), "problem")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace token `ids` by `ids_crc32`, their checksum as little-endian 32-bit numbers."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            tokens, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            crc = [zlib.crc32(tokens[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "ids_crc32", pa.array(crc, pa.int64()))

    schema = ", ".join("ids_crc32 long" if name == "ids" else f"{name} {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(checksums, schema)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in token sequences of 2048; the tokenizer lies in `tokenizer_dir` or else in TOKENIZER_DIR."""
    return with_checksums(packing.pack(read_table(spark, tables_dir, "documents"), packing.read_vocabulary(tokenizer_dir)))


def pack_with_cuts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in token sequences of 1024, cut where that saves padding; the tokenizer as for `pack_documents`."""
    return with_checksums(harmonic.pack(read_table(spark, tables_dir, "documents"), packing.read_vocabulary(tokenizer_dir)))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree over all languages, and whether its proof finds a change.

    A third of the documents is checked with the capitals A to Z of its text made
    small; those that hold any then fail against the root.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    docs = read_table(spark, tables_dir, "documents")
    # lower() is much faster than translate(), and the same where all characters are ASCII.
    ascii_only = F.octet_length("text") == F.char_length("text")
    small = F.when(ascii_only, F.lower("text")).otherwise(F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    changed = merkle.row_digest({c: small if c == "text" else F.col(c) for c in fields})
    leaf = merkle.row_digest(fields)
    held = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed).otherwise(leaf)
    proved = merkle.prove(docs.select("doc_id", "lang", leaf.alias("leaf"), held.alias("held")), "lang", ["doc_id"], "leaf")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"), merkle.fold("held").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 entries for every embedding, its error, the error of all embeddings with its label, and the codebooks' digest."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    codes = vector_codes.encode(vectors)
    rows = materialise(codes.rows, new_run_dir(spark, "codes"))
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    return lookup(rows, by_label, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
