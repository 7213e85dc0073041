"""Landed workbooks: long-form cells and the sheet join.

A landed workbook arrives as one row per sheet row: the cell texts in column
order, row 0 being the header.  ``workbook_cells`` pairs every data cell with
its header in the JVM (``arrays_zip`` + ``posexplode``).  ``joined_sheets``
rebuilds the single table a workbook export stands for: it finds the key
column and the main sheet from the headers alone, gathers the rows of all
other keyed sheets by key, and joins them to the main rows at once: the number
of shuffles does not depend on the number of sheets.  A sheet has about a
million rows at most, which bounds what one key can gather.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.text import clean_text

# Key column names tried in order.
KEY_CANDIDATES = ("projectID", "id", "projectId", "project_id", "rcn")
# Sheet names (any case) that mark the main sheet, tried in workbook order.
MAIN_SHEET_NAMES = ("project", "projects", "data", "results", "extraction", "export")


def sheet_headers(rows: DataFrame) -> DataFrame:
    """(workbook, sheet, sheet_no, pos, header) of every named header cell."""
    head = rows.where(F.col("row_no") == 0)
    cells = head.select("workbook", "sheet", "sheet_no", F.posexplode("cells").alias("pos", "header"))
    return cells.where(clean_text("header").isNotNull())


def workbook_cells(rows: DataFrame, sheets: str = "all") -> DataFrame:
    """One row per data row and named header: (workbook, sheet, row_no, header, value)."""
    if sheets not in ("all", "first"):
        raise ValueError("sheets must be 'all' or 'first'")
    if sheets == "first":
        rows = rows.where(F.col("sheet_no") == 0)
    headers = rows.where(F.col("row_no") == 0).select(
        "workbook", "sheet_no", F.col("cells").alias("_header_cells")
    )
    data = rows.where(F.col("row_no") >= 1)
    paired = data.join(headers, ["workbook", "sheet_no"], "inner")
    zipped = paired.select(
        "workbook",
        "sheet",
        "sheet_no",
        "row_no",
        F.posexplode(F.arrays_zip(F.col("_header_cells").alias("h"), F.col("cells").alias("v"))).alias(
            "pos", "hv"
        ),
    )
    named = zipped.where(F.col("hv.h").isNotNull() & clean_text(F.col("hv.h")).isNotNull())
    return named.select(
        "workbook", "sheet", "sheet_no", "row_no", F.col("pos"),
        F.col("hv.h").alias("header"), F.col("hv.v").alias("value"),
    )


def _choose_layout(headers: DataFrame) -> DataFrame:
    """Per workbook: key column and main sheet, decided from headers only.

    The key is the first candidate present in every sheet, else the first
    present in the widest sheet.  The main sheet is the first (in workbook
    order) with a main-sheet name in any case, else the widest.
    """
    sheets = headers.groupBy("workbook", "sheet", "sheet_no").agg(F.count(F.lit(1)).alias("ncols"))
    n_sheets = sheets.groupBy("workbook").agg(F.count(F.lit(1)).alias("n_sheets"))
    by_ncols = Window.partitionBy("workbook").orderBy(F.col("ncols").desc(), F.col("sheet_no").asc())
    widest = sheets.withColumn("_r", F.row_number().over(by_ncols)).where(F.col("_r") == 1).select(
        "workbook", F.col("sheet_no").alias("widest_no"), F.col("sheet").alias("widest")
    )
    cand_rank = F.array_position(F.array(*[F.lit(c) for c in KEY_CANDIDATES]), F.col("header"))
    cands = headers.where(F.col("header").isin(list(KEY_CANDIDATES))).select(
        "workbook", "sheet_no", "header", cand_rank.alias("cand")
    )
    everywhere = (
        cands.groupBy("workbook", "header", "cand")
        .agg(F.countDistinct("sheet_no").alias("n"))
        .join(n_sheets, "workbook")
        .where(F.col("n") == F.col("n_sheets"))
        .groupBy("workbook")
        .agg(F.min_by("header", "cand").alias("key_all"))
    )
    in_widest = (
        cands.join(widest, "workbook")
        .where(F.col("sheet_no") == F.col("widest_no"))
        .groupBy("workbook")
        .agg(F.min_by("header", "cand").alias("key_widest"))
    )
    named = (
        sheets.where(F.lower("sheet").isin(list(MAIN_SHEET_NAMES)))
        .groupBy("workbook")
        .agg(F.min_by(F.struct("sheet", "sheet_no"), "sheet_no").alias("named"))
    )
    return (
        widest.join(everywhere, "workbook", "left")
        .join(in_widest, "workbook", "left")
        .join(named, "workbook", "left")
        .select(
            "workbook",
            F.coalesce("key_all", "key_widest").alias("key"),
            F.coalesce(F.col("named.sheet_no"), F.col("widest_no")).alias("main_no"),
            F.coalesce(F.col("named.sheet"), F.col("widest")).alias("main_sheet"),
        )
    )


def _row_maps(cells: DataFrame) -> DataFrame:
    """One row per sheet row with its cells as a header -> value map."""
    return cells.groupBy("workbook", "sheet_no", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("header", "value"))).alias("cells")
    )


def _with_sheets(row_id: Column, cells: Column, n_sheets: Column, found: Column) -> Column:
    """A main row combined with the ``found`` rows of every other sheet, as a left join per sheet would."""
    none = F.array(F.struct(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("int").alias("row_no"),
                            F.create_map().cast("map<string,string>").alias("cells")))

    def add_sheet(combined: Column, rank: Column) -> Column:
        rows = F.filter(found, lambda x: x["rank"] == rank)
        rows = F.when(F.size(rows) > 0, rows).otherwise(none)

        def joined(left: Column, right: Column) -> Column:
            place = F.coalesce(right["row_no"].cast("string"), F.lit("-"))
            return F.struct(F.concat_ws("|", left["row_id"], place).alias("row_id"),
                            F.map_concat(left["cells"], right["cells"]).alias("cells"))

        return F.flatten(F.transform(combined, lambda left: F.transform(rows, lambda right: joined(left, right))))

    ranks = F.when(n_sheets > 0, F.sequence(F.lit(1), n_sheets)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(ranks, F.array(F.struct(row_id.alias("row_id"), cells.alias("cells"))), add_sheet)


def joined_rows(rows: DataFrame) -> DataFrame:
    """Each workbook's main rows with other sheets joined: workbook, main_sheet, key, row_id and cells (a map).

    ``row_id`` is the main row's number, then the joined row of each other
    sheet or '-' when none.  A sheet holding several rows for one key
    multiplies the main row, as a left join does; NULL keys never match.
    """
    headers = sheet_headers(rows)
    layout = _choose_layout(headers)
    first_pos = headers.groupBy("workbook", "sheet_no", "header").agg(F.min("pos").alias("pos"))
    cells = workbook_cells(rows, "all").join(first_pos, ["workbook", "sheet_no", "header", "pos"], "left_semi")

    key_ok = layout.where(F.col("key").isNotNull())
    keyed_headers = headers.join(key_ok, "workbook")
    has_key = keyed_headers.where(F.col("header") == F.col("key")).select("workbook", "sheet_no").distinct()
    main_has_key = has_key.join(key_ok, "workbook").where(F.col("sheet_no") == F.col("main_no")).select("workbook")
    others = (
        has_key.join(main_has_key, "workbook", "left_semi")
        .join(key_ok, "workbook")
        .where(F.col("sheet_no") != F.col("main_no"))
        .withColumn("rank", F.dense_rank().over(Window.partitionBy("workbook").orderBy("sheet_no")))
        .select("workbook", "sheet_no", "rank", "key")
    )
    # A column comes from the first sheet that has it, the main sheet before all.
    ranked = keyed_headers.join(others.drop("key"), ["workbook", "sheet_no"], "left").withColumn(
        "rank", F.when(F.col("sheet_no") == F.col("main_no"), F.lit(0)).otherwise(F.col("rank"))
    )
    new = ranked.groupBy("workbook", "header").agg(F.min("rank").alias("from_rank"))

    other_cells = cells.join(others, ["workbook", "sheet_no"]).join(new, ["workbook", "header"])
    is_new = F.col("rank") == F.col("from_rank")
    other_rows = other_cells.groupBy("workbook", "rank", "row_no").agg(
        F.max(F.when(F.col("header") == F.col("key"), F.col("value"))).alias("key_value"),
        F.map_from_entries(F.collect_list(F.when(is_new, F.struct("header", "value")))).alias("cells"),
    )
    by_key = other_rows.where(F.col("key_value").isNotNull()).groupBy("workbook", "key_value").agg(
        F.collect_list(F.struct("rank", "row_no", "cells")).alias("found")
    )
    n_sheets = others.groupBy("workbook").agg(F.max("rank").alias("n_sheets"))

    main = _row_maps(cells).join(layout, "workbook").where(F.col("sheet_no") == F.col("main_no"))
    probe = main.withColumn("key_value", F.element_at("cells", F.col("key"))).join(n_sheets, "workbook", "left")
    combined = _with_sheets(F.col("row_no").cast("string"), F.col("cells"), F.col("n_sheets"), F.col("found"))
    return probe.join(by_key, ["workbook", "key_value"], "left").select(
        "workbook", "main_sheet", "key", F.inline(combined)
    )


def joined_sheets(rows: DataFrame) -> DataFrame:
    """``joined_rows`` in long form: workbook, main_sheet, key, row_id, header, value."""
    return joined_rows(rows).select("workbook", "main_sheet", "key", "row_id", F.explode("cells").alias("header", "value"))
