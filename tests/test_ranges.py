"""Stored tables in key ranges: loads rewrite only the ranges that their file touches."""

from __future__ import annotations

import os

import pytest

from grantlake.operators.conform import current_projects
from grantlake.plans import loads
from grantlake.sources.ranges import read_ranges, upsert_ranges, write_ranges
from grantlake.sources.tables import PROJECT_EXPORT, read_table


def _files(root):
    return {os.path.join(d, x) for d, _, names in os.walk(root) for x in names if x.endswith(".parquet")}


def test_upsert_leaves_untouched_ranges_as_they_are(spark, tmp_path):
    root = str(tmp_path)
    table = write_ranges(spark.createDataFrame([(x, "old") for x in range(-15, 40)], "k long, v string"), root, "v1", "k", 10)
    assert sorted(table.folders) == [-1, 0, 1, 2, 3]
    before = _files(root)
    batch = spark.createDataFrame([(12, "new"), (19, None), (205, "new")], "k long, v string")
    touched = table.ranges_of(batch)
    assert touched == {1, 20}
    upsert_ranges(batch, "v2", table, touched)
    assert before < _files(root)
    after = read_ranges(spark, root, "v2")
    assert {x for x in table.folders if after.folders[x] != table.folders[x]} == {1}
    want = {x: "old" for x in range(-15, 40)} | {12: "new", 19: None, 205: "new"}
    assert dict(map(tuple, after.read(spark).collect())) == want
    # The earlier version still reads as it was.
    assert read_ranges(spark, root, "v1").read(spark).where("v = 'old'").count() == 55


def test_empty_tables_and_batches_without_keys(spark, tmp_path):
    root, empty = str(tmp_path), spark.createDataFrame([], "k long, v string")
    write_ranges(empty, root, "v1", "k")
    table = read_ranges(spark, root, "v1")
    assert table.read(spark).columns == ["k", "v"] and table.read(spark).count() == 0
    nothing = spark.createDataFrame([(None, "x")], "k long, v string")
    assert table.ranges_of(nothing) == set()
    assert upsert_ranges(empty, "v2", table, set()).read(spark).count() == 0


def test_delta_loads_give_the_same_table_for_any_range_width(spark, odd, tmp_path):
    wh = loads.Warehouse(str(tmp_path), keys_per_range=200)
    export = read_table(spark, odd, PROJECT_EXPORT)
    files = [x for x, _ in loads.landed_files(export)]
    *_, last = loads.apply_project_files(spark, wh, export, files, None, "delta")
    assert len(last.table.folders) > 3
    rows = lambda df: sorted(map(repr, df.select("id", "source_file", "title", "total_cost").collect()))
    assert rows(loads.current_table(spark, wh, "projects")) == rows(current_projects(export))
    # A file applied again updates its keys and changes nothing.
    (again,) = loads.apply_project_files(spark, wh, export, files[-1:], last.table, "delta")
    assert again.counts["rows_inserted"] == 0 and again.counts["rows_updated"] > 0
    assert rows(again.table.read(spark)) == rows(current_projects(export))
