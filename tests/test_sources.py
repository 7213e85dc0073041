"""Archive members, workbooks and exported folders built here, read back."""

from __future__ import annotations

import os
import tempfile
from grantlake.sources.files import read_table_folder, write_table
from grantlake.sources.workbooks import joined_sheets, workbook_cells

MEMBERS = "archive string, member string, member_no int, payload string"


def _sheet_rows(spark):
    rows = [
        ("w.xlsx", "Info", 0, 0, ["about"]),
        ("w.xlsx", "Info", 0, 1, ["made up for the test"]),
        ("w.xlsx", "project", 1, 0, ["projectID", "title"]),
        ("w.xlsx", "project", 1, 1, ["1", "First"]),
        ("w.xlsx", "project", 1, 2, ["2", "Second"]),
        ("w.xlsx", "topics", 2, 0, ["projectID", "title", "topic"]),
        ("w.xlsx", "topics", 2, 1, ["1", "ignored", "T1"]),
        ("w.xlsx", "topics", 2, 2, ["1", "ignored", "T2"]),
        ("w.xlsx", "notes", 3, 0, ["text"]),
        ("w.xlsx", "notes", 3, 1, ["keyless"]),
    ]
    return spark.createDataFrame(rows, "workbook string, sheet string, sheet_no int, row_no int, cells array<string>")


def test_workbook_cells_pair_headers(spark):
    cells = workbook_cells(_sheet_rows(spark), "all")
    got = sorted((r["sheet"], r["row_no"], r["header"], r["value"]) for r in cells.collect())
    assert ("project", 2, "title", "Second") in got
    assert ("topics", 2, "topic", "T2") in got
    assert len(got) == 1 + 4 + 6 + 1
    first = workbook_cells(_sheet_rows(spark), "first").collect()
    assert {r["sheet"] for r in first} == {"Info"}


def test_sheet_join_multiplies_and_keeps_main_columns(spark):
    joined = joined_sheets(_sheet_rows(spark)).collect()
    rows: dict[str, dict[str, str]] = {}
    for r in joined:
        rows.setdefault(r["row_id"], {})[r["header"]] = r["value"]
    assert {r["main_sheet"] for r in joined} == {"project"}
    assert sorted((v["projectID"], v["title"], v.get("topic")) for v in rows.values()) == [
        ("1", "First", "T1"),
        ("1", "First", "T2"),
        ("2", "Second", None),
    ]


def test_table_folders_round_trip(spark):
    data = [
        (1, "A,B", 'quote " inside', 1.5),
        (2, None, "line\nbreak", None),
        (3, "", "  padded  ", -0.25),
        (4, "Ä ö ß", "tab\there", 1e20),
    ]
    schema = "id bigint, acronym string, title string, total_cost double"
    df = spark.createDataFrame(data, schema)
    base = tempfile.mkdtemp(prefix="roundtrip-")
    for fmt in ("csv", "json", "parquet"):
        path = os.path.join(base, fmt)
        write_table(df, path, fmt)
        back = read_table_folder(spark, path, fmt, df.schema)
        assert sorted(tuple(r) for r in back.collect()) == sorted(data), fmt
        empty_path = os.path.join(base, fmt + "_empty")
        write_table(df.limit(0), empty_path, fmt)
        assert read_table_folder(spark, empty_path, fmt, df.schema).count() == 0
