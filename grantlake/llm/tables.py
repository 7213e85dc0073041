"""Intermediate tables in the shared folder, so that a lost executor repeats one step and not the whole job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.session import work_dir


def saved(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back."""
    folder = work_dir(spark, name)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def row_name() -> Column:
    """128 bits that tell rows of documents apart by id and text, nulls included; only repeated rows share them."""
    return F.concat_ws(":", F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id"))


def documents_named(documents: DataFrame, rows: DataFrame, once: bool = False) -> DataFrame:
    """The documents whose ``row_name`` is listed in ``rows`` (row), with all their columns, whatever these are called.

    With ``once``, one of repeated rows stays.
    """
    whole = F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document")
    kept = documents.select(whole, row_name().alias("row")).join(rows, "row", "left_semi")
    kept = kept.dropDuplicates(["row"]) if once else kept
    return kept.select(*(F.col(f"document.`{name}`") for name in documents.columns))
