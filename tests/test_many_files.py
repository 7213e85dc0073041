"""Loads of many small files: each job writes its tables once, however many files there are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from grantlake.operators.conform import EXPORT_TEXT_HEADERS, GRANT_COLUMNS
from grantlake.plans import loads
from grantlake.sources.tables import GRANT_DUMP, INSTITUTION_MARKERS, LOAD_HISTORY, PROJECT_EXPORT, table_path

FILES, DUMPS = 9, 4


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up files: each brings ten projects or grants, five of them known from the file before."""
    base = str(tmp_path_factory.mktemp("landed"))
    rows = lambda files: spark.range(files * 10).select((F.col("id") / 10).cast("bigint").alias("n"), (F.col("id") % 10).alias("row_no"))
    key = F.col("n") * 5 + F.col("row_no")
    texts = {x: F.lit(None).cast("string") for x in EXPORT_TEXT_HEADERS} | {"totalCost": F.concat("n", F.lit(".1"))}
    export = rows(FILES).select(
        F.format_string("export_%02d.csv", "n").alias("source_file"), F.col("n").alias("batch_no"), "row_no", key.alias("id"),
        *(c.alias(x) for x, c in texts.items()),
    )
    grants = {x: F.lit(None).cast("string") for x, _, _ in GRANT_COLUMNS} | {"project_number": key}
    dump = rows(DUMPS).select(F.format_string("dump_%02d.csv", "n").alias("dump_file"), "row_no", *(c.alias(x) for x, c in grants.items()))
    markers = spark.createDataFrame([("KUN", "view", "Example")], "institution string, list_name string, marker string")
    history = spark.createDataFrame([(7, None, "export_00.csv", "projects", 10, 10, 0, None, None, None)], loads.AUDIT_SCHEMA)
    for name, df in {PROJECT_EXPORT: export, GRANT_DUMP: dump, INSTITUTION_MARKERS: markers, LOAD_HISTORY: history}.items():
        df.coalesce(1).write.parquet(table_path(base, name))
    return base


def test_the_table_can_be_read_as_every_file_left_it(spark, landed, tmp_path):
    export = spark.read.parquet(table_path(landed, PROJECT_EXPORT))
    files = [x for x, _ in loads.landed_files(export)]
    applied = loads.apply_project_files(spark, loads.Warehouse(str(tmp_path), keys_per_range=20), export, files, None, "delta")
    assert [(x.counts["rows_inserted"], x.counts["rows_updated"]) for x in applied] == [(10, 0)] + [(5, 5)] * (FILES - 1)
    for n in (0, 3, FILES - 1):
        want = {k: min(k // 5, n) + 0.1 for k in range(5 * n + 10)}
        assert dict(map(tuple, applied[n].table.read(spark).select("id", "total_cost").collect())) == want
