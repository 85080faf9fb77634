"""A landing folder of CSV exports, held as two tables.

* `lines`: one row per line of every file: file_name (path relative to the
  folder), line_no (1-based) and line (the text without its newline);
* `listing`: one row per file: file_name, size_bytes, modified_at.

`connscrub.sources.folder` produces both from a real folder. Everything here is
Spark work over those tables: headers, field counts and quotes are per-line
expressions aggregated per file into one small table, and data is split with
`from_csv`, then mapped to column names through its file's header.

A record is one line, or several where a quoted field holds line breaks. Only the
files that have such records are joined again from their lines; in blocks, so that
a file of any size is read by many tasks.

A file is loaded when it sits at the top level, ends in .csv, does not start
with '_', is not empty, its last quote is closed and no record has more fields
than its header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscrub.config import LOGGED_COLUMNS, NULL_TOKENS
from connscrub.functions.text import null_if_token
from connscrub.operators.joins import join_counted_lookup
from connscrub.session import materialise, new_run_dir

# Text between two quotes. A field with doubled quotes is several such runs side by side.
QUOTED = '"[^"]*"'

# Lines of a file that are searched together for records that span lines.
BLOCK_LINES = 10_000


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark before the first line."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def field_count(line: Column) -> Column:
    """Fields on a line: one more than the commas outside quoted fields."""
    unquoted = F.regexp_replace(line, QUOTED, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def field_names(header: Column) -> Column:
    """The column names of a header, without quotes."""
    def name(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(header, F.lit(",")), F.lit(f"((?:{QUOTED})+|[^,]*),"), F.lit(1)), name)


def cleaned_text(lines: DataFrame) -> DataFrame:
    """Lines or records with line endings and byte-order marks removed."""
    return lines.select("file_name", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("line"))


def check_files(records: DataFrame) -> DataFrame:
    """Per file: header, its field count, the widest record, the number of records, and how quotes balance.

    `split_quotes` tells that a quote is open at the end of some line, `open_quote`
    that one is open at the end of the file. One partial aggregate.
    """
    line, data = F.col("line"), F.col("line_no") > 1
    return records.groupBy("file_name").agg(
        F.max(F.when(~data, line)).alias("header"),
        F.max(F.when(~data, field_count(line))).alias("header_fields"),
        F.max(F.when(data, field_count(line))).alias("max_fields"),
        F.count_if(data & (line != "")).alias("data_rows"),
        F.coalesce(F.max(quote_count(line) % 2 == 1), F.lit(False)).alias("split_quotes"),
        (F.sum(quote_count(line)) % 2 == 1).alias("open_quote"),
    )


def join_lines(lines: DataFrame) -> DataFrame:
    """One row per record: (file_name, line_no of its first line, line: its lines with the breaks between them).

    A line continues a record when an odd number of quotes comes before it. That
    number, and the line on which a record began, are carried over the blocks of a file.
    """
    block = ["file_name", "block"]
    earlier_blocks = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy(*block).orderBy("line_no")
    quotes = lines.select("file_name", "line_no", "line", F.expr(f"line_no DIV {BLOCK_LINES}").alias("block"),
                          quote_count(F.col("line")).alias("quotes"))
    before = quotes.groupBy(*block).agg(F.sum("quotes").alias("n")).select(
        *block, F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("before"))
    open_quotes = F.col("before") + F.sum("quotes").over(here) - F.col("quotes")
    begun = quotes.join(before, block).withColumn("first", F.when(open_quotes % 2 == 0, F.col("line_no")))
    carried = begun.groupBy(*block).agg(F.max("first").alias("last")).select(*block, F.max("last").over(earlier_blocks).alias("carried"))
    placed = begun.join(carried, block).withColumn("first", F.coalesce(F.max("first").over(here), "carried"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return placed.groupBy("file_name", F.col("first").alias("at")).agg(parts.alias("parts")).select(
        "file_name", F.col("at").alias("line_no"), F.array_join(F.transform("parts", lambda p: p.line), "\n").alias("line"))


def _status(name: Column, size: Column, reason: Column) -> Column:
    return (
        F.when(F.instr(name, "/") > 0, F.lit("nested"))
        .when(~name.endswith(".csv"), F.lit("not_csv"))
        .when(name.startswith("_"), F.lit("hidden"))
        .when(size == 0, F.lit("empty"))
        .when(reason.isNotNull(), F.lit("error"))
        .otherwise(F.lit("loaded"))
    )


@dataclass
class Folder:
    """The records of a landing folder, and one row per listed file: file_name, status, reason, names, n_rows and n_columns."""

    records: DataFrame
    files: DataFrame


def open_folder(lines: DataFrame, listing: DataFrame) -> Folder:
    """Find the records of all files and check every file once.

    The small table of checks is written, so that later steps read it instead of all lines.
    """
    path = new_run_dir(lines.sparkSession, "folder")
    records = cleaned_text(lines)
    checks = materialise(check_files(records), f"{path}/checks")
    spanning = checks.filter("split_quotes AND NOT open_quote").select("file_name")
    if not spanning.isEmpty():
        joined = materialise(cleaned_text(join_lines(lines.join(spanning, "file_name", "left_semi"))), f"{path}/records")
        records = records.join(spanning, "file_name", "left_anti").unionByName(joined)
        checks = checks.join(spanning, "file_name", "left_anti").unionByName(check_files(joined))
    reason = (
        F.when(F.col("open_quote"), F.lit("unclosed_quote"))
        .when(F.col("max_fields") > F.col("header_fields"), F.lit("too_many_fields"))
    )
    status = _status(F.col("file_name"), F.col("size_bytes"), F.col("reason"))
    loaded = F.col("status") == "loaded"
    files = listing.select("file_name", "size_bytes").join(checks.withColumn("reason", reason), "file_name", "left").withColumn(
        "status", status).select(
        "file_name", "status", F.when(F.col("status") == "error", F.col("reason")).alias("reason"),
        F.when(loaded, field_names(F.col("header"))).alias("names"),
        F.when(loaded, F.coalesce("data_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(loaded, F.col("header_fields")).cast("int").alias("n_columns"))
    return Folder(records, materialise(files, f"{path}/files"))


def load_manifest(folder: Folder) -> DataFrame:
    """Every listed file with status, data rows read and header width (when loaded)."""
    return folder.files.select("file_name", "status", "n_rows", "n_columns")


def bad_files(folder: Folder) -> DataFrame:
    """Top-level, visible, non-empty .csv files that fail to parse, with the reason."""
    return folder.files.filter("status = 'error'").select("file_name", "reason")


def header_variants(folder: Folder) -> DataFrame:
    """Distinct ordered header layouts of loaded files, their width and file count."""
    return folder.files.filter("names IS NOT NULL").groupBy("names").agg(F.count("*").alias("n_files")).select(
        F.array_join("names", ",").alias("header"), F.size("names").alias("n_columns"), "n_files")


def schema_drift(folder: Folder, columns: Sequence[str] = LOGGED_COLUMNS) -> DataFrame:
    """(file_name, missing_column) for each named column a loaded file's header lacks."""
    wanted = F.array(*[F.lit(c) for c in columns])
    return folder.files.filter("names IS NOT NULL").select(
        "file_name", F.explode(F.array_except(wanted, F.col("names"))).alias("missing_column"))


def scan(folder: Folder, columns: Sequence[str] = LOGGED_COLUMNS, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Records of every loaded file as (file_name, line_no, *columns), all text.

    Fields are split by `from_csv` (commas outside quotes, doubled quotes undone)
    into positional fields, then each named column takes the field at its
    position in the file's own header; columns a file lacks, and fields a short
    record lacks, are null, as are empty fields and null tokens.
    """
    loaded = folder.files.filter("names IS NOT NULL")
    # One small job sizes both the positional schema and the lookup join.
    n_files, width = loaded.agg(F.count(F.lit(1)), F.max("n_columns")).first()
    width = width or 1
    info = loaded.select(
        "file_name", *[F.array_position("names", c).cast("int").alias(f"_p_{i}") for i, c in enumerate(columns)]
    )
    data = folder.records.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    data = join_counted_lookup(data, info, n_files, "file_name")
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    parsed = F.from_csv(F.col("line"), schema, {"escape": '"', "mode": "PERMISSIVE", "inputBufferSize": "4096"})
    fields = F.array(*[parsed[f"_c{i}"] for i in range(width)])
    data = data.withColumn("_f", fields)
    positional = [
        F.when(F.col(f"_p_{i}") > 0, F.element_at("_f", F.greatest(F.col(f"_p_{i}"), F.lit(1)))).alias(c)
        for i, c in enumerate(columns)
    ]
    named = data.select("file_name", "line_no", *positional)
    return named.select("file_name", "line_no", *[null_if_token(c, null_tokens).alias(c) for c in columns])
