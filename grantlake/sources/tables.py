"""Reading the landed tables.

Every landed table is a Parquet dataset named after the table inside one
folder.  Reads are lazy: Catalyst prunes columns and pushes filters into the
scan, so a reader never asks for more than the plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROJECT_EXPORT = "project_export"
GRANT_DUMP = "grant_dump"
PROJECT_RECORDS = "project_records"
ARCHIVE_MEMBERS = "archive_members"
WORKBOOK_ROWS = "workbook_rows"
SEARCH_REQUESTS = "search_requests"
LOAD_HISTORY = "load_history"
INSTITUTION_MARKERS = "institution_markers"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one landed table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_ordered(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with ``_row_order``: (file path, row index in that file).

    Used only for small rule lists whose written order carries meaning; the
    order then does not depend on how Spark splits the files.
    """
    df = read_table(spark, base_dir, name)
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.select("*", order.alias("_row_order"))
