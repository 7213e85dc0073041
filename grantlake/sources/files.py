"""Readers and writers for landed export files.

CSV exports are read with a header, an optional UTF-8 byte-order mark,
RFC 4180 quoting and quoted newlines; every cell stays text and only an
empty cell is NULL ('NA' is a country code, not a missing value).  A
multi-line CSV file cannot be split, so each file is read by one task; many
files are read in parallel.

Tables are written as Parquet, CSV or JSON Lines folders of part files and
read back with their declared schema.  The CSV and JSON options are chosen
so that text round-trips unchanged: no trimming, NULL as an empty unquoted
field, the empty string as a quoted empty field.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

FORMATS = ("csv", "json", "parquet")
BOM = "\ufeff"
# Stands for a quoted empty CSV field while reading; never occurs in text.
EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_csv_exports(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headed CSV files under ``path`` as text columns plus ``_source_path``."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df.withColumn("_source_path", F.col("_metadata.file_path"))


def write_table(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` as a folder of part files in ``fmt`` (csv, json or parquet)."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "true").json(path)
    else:
        writer.parquet(path)
    if fmt != "parquet":
        _write_schema(df, path)


def _write_schema(df: DataFrame, path: str) -> None:
    """Keep the schema next to text tables, so even an empty table reads back whole."""
    spark = df.sparkSession
    spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.mode(
        "errorifexists"
    ).text(os.path.join(path, "_schema"))


def read_table_folder(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_table`` back with the declared schema."""
    if fmt == "csv":
        # A quoted empty field is the empty string, an unquoted one is NULL;
        # the reader reports both as NULL unless the quoted one is marked.
        df = (
            spark.read.options(**CSV_READ_OPTIONS)
            .option("emptyValue", EMPTY_MARK)
            .option("pathGlobFilter", "*.csv")
            .schema(schema)
            .csv(path)
        )
        return df.select(
            *[
                F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, StringType)
                else F.col(f.name)
                for f in schema.fields
            ]
        )
    if fmt == "json":
        return spark.read.schema(schema).option("pathGlobFilter", "*.json").json(path)
    return spark.read.schema(schema).parquet(path)
