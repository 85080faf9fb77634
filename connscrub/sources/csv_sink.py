"""CSV output folders: write with a header in every part, read back as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Writer options that keep values exactly: no trimming, doubled-quote escaping,
# empty strings written as empty fields, instants with microseconds and offset.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def shortest_text(number: str) -> Column:
    """A double column as text with the fewest digits that read back as the same number.

    Older Java versions write one or two digits too many for some very large or very
    small numbers; only such long texts are rounded and tried again.
    """
    text = F.col(number).cast("string")
    digits, exponent = F.split_part(text, F.lit("E"), F.lit(1)), F.regexp_extract(text, "E.*", 0)
    tried = [F.concat(F.rtrim(F.round(digits.cast("decimal(38,20)"), places).cast("string"), F.lit("0")), exponent) for places in (15, 16)]
    shorter = F.coalesce(*[F.when(t.cast("double") == F.col(number), t) for t in tried])
    return F.when((F.length(digits) > 17) & (exponent != ""), F.coalesce(shorter, text)).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a folder of CSV parts, each with the header, replacing the folder."""
    df = df.select(*[shortest_text(c).alias(c) if kind == "double" else c for c, kind in df.dtypes])
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV folder with a header, every column as text.

    Null and empty fields both read back as null. With `columns` the header is
    still required but the schema is fixed to those names.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if columns:
        reader = reader.schema(", ".join(f"`{c}` STRING" for c in columns))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def output_size_mib(spark: SparkSession, path: str) -> DataFrame:
    """Total size of the data files in a written folder, in MiB (one row).

    binaryFile lists the parts without reading their content when only the
    length is selected; Spark leaves out its own _SUCCESS and checksum files.
    """
    files = spark.read.format("binaryFile").load(path).select("length")
    return files.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_bytes"),
    ).withColumn("size_mib", F.col("size_bytes") / F.lit(1024.0 * 1024.0))
