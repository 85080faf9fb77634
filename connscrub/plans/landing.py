"""Landing-folder jobs over a folder holding `csv_lines` and `log_files` tables.

`csv_lines` is the text of every file of a landing folder, one row per line;
`log_files` is the folder listing. See `connscrub.sources.landing`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from connscrub.plans.cleaning import CleaningRun, run_cleaning
from connscrub.session import materialise, new_run_dir
from connscrub.sources import landing
from connscrub.sources.csv_sink import write_csv
from connscrub.sources.tables import CSV_LINES, LOG_FILES, read_table


def open_tables(spark: SparkSession, tables_dir: str) -> landing.Folder:
    """The records and checked files of the landing folder."""
    return landing.open_folder(*folder_tables(spark, tables_dir))


def folder_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lines and listing tables of the landing folder."""
    return read_table(spark, tables_dir, CSV_LINES), read_table(spark, tables_dir, LOG_FILES)


def csv_dir_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every loadable file, as text under the named columns."""
    return landing.scan(open_tables(spark, tables_dir))


def csv_skip_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable-looking CSV files that fail to parse, with the reason."""
    return landing.bad_files(open_tables(spark, tables_dir))


def csv_load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file with its load status, data rows and header width."""
    return landing.load_manifest(open_tables(spark, tables_dir))


def csv_header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts of the loaded files and how many files use each."""
    return landing.header_variants(open_tables(spark, tables_dir))


def csv_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each loaded file, the named columns its header lacks."""
    return landing.schema_drift(open_tables(spark, tables_dir))


@dataclass
class LandingRun:
    manifest: DataFrame
    cleaning: CleaningRun
    output_path: str


def clean_folder(lines: DataFrame, listing: DataFrame, path: str) -> LandingRun:
    """Load a landing folder, clean it, and write the manifest and the cleaned CSV folder.

    Writes `path/manifest` (Parquet), `path/raw` (the parsed rows, all text),
    `path/rows` (every row with its outcome) and `path/cleaned` (CSV parts
    with a header).
    """
    folder = landing.open_folder(lines, listing)
    manifest = materialise(landing.load_manifest(folder), f"{path}/manifest")
    scanned = landing.scan(folder)
    # Lay the rows out as connection records are: uid, then where they came from.
    lead = ["uid", "file_name", "line_no"]
    scanned = scanned.select(*lead, *[c for c in scanned.columns if c not in lead])
    raw = materialise(scanned, f"{path}/raw")
    run = run_cleaning(raw, path=path)
    write_csv(run.storable, f"{path}/cleaned")
    return LandingRun(manifest, run, f"{path}/cleaned")


def landing_run(spark: SparkSession, tables_dir: str) -> LandingRun:
    """Clean the landing folder into a fresh run folder."""
    lines, listing = folder_tables(spark, tables_dir)
    return clean_folder(lines, listing, new_run_dir(spark, "landing"))


def clean_landing_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned rows of the landing folder (also written as CSV)."""
    return landing_run(spark, tables_dir).cleaning.clean
