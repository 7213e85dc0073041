"""What jobs write beside the rows they return, and jobs over tables of many part files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from grantlake.plans import classify, loads, search, stored
from grantlake.sources.tables import GRANT_DUMP, INSTITUTION_MARKERS, PROJECT_EXPORT, SEARCH_REQUESTS, read_table, table_path
from grantlake.streaming import jobs
from grantlake.streaming.tables import landed_stream, run_keyed_stream


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_alerts_are_the_difference_of_two_searches(spark, odd, tmp_path):
    export = read_table(spark, odd, PROJECT_EXPORT)
    newest = export.orderBy(F.col("batch_no").desc()).first()["source_file"]
    before = str(tmp_path)
    export.where(F.col("source_file") != newest).write.parquet(table_path(before, PROJECT_EXPORT))
    for name in (GRANT_DUMP, INSTITUTION_MARKERS, SEARCH_REQUESTS):
        read_table(spark, odd, name).coalesce(1).write.parquet(table_path(before, name))
    searches = {r[0] for r in read_table(spark, odd, SEARCH_REQUESTS).where("kind = 'search'").select("request_id").collect()}
    new, old = ({tuple(r) for r in search.combined_filter(spark, x).collect() if r[0] in searches} for x in (odd, before))
    want = {(*x, "new") for x in new - old} | {(*x, "gone") for x in old - new}
    got = search.search_alerts(spark, odd).collect()
    assert want and len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_totals_keyed_rows_and_empty_exports_are_written(spark, odd, tmp_path):
    totals = str(tmp_path / "totals")
    search.search_batch(spark, odd, totals)
    searches = read_table(spark, odd, SEARCH_REQUESTS).where("kind = 'search'").select("request_id")
    assert _rows(spark.read.parquet(totals)) == _rows(search.result_count(spark, odd).join(searches, "request_id", "left_semi"))

    keyed = str(tmp_path / "keyed")
    kept = {r["source"]: r["rows_kept"] for r in classify.drop_null_keys(spark, odd, keyed).collect()}
    assert {x: read_table(spark, keyed, x).count() for x in kept} == kept

    exports = str(tmp_path / "exports")
    view = search.build_enriched(spark, odd).limit(2).withColumn("position", F.lit(1)).withColumn("request_id", F.lit(1))
    asked = spark.createDataFrame([(1,), (2,)], "request_id int")
    search.write_exports(view, asked, ["id", "title"], exports)
    empty = spark.read.parquet(os.path.join(exports, "request_id=2"))
    assert (empty.count(), empty.columns) == (0, ["position", "id", "title"])
    assert spark.read.parquet(os.path.join(exports, "request_id=1")).count() == 2


def test_filtered_pages_join_up_to_the_filtered_order(spark, odd, tmp_path):
    warehouse = str(tmp_path)
    loads.full_build(spark, odd, warehouse)
    want = [r["id"] for r in search.sorted_result(spark, odd, erc_only=True).orderBy("position").collect()]
    size = len(want) // 2 + 1
    pages = [stored.stored_search(spark, odd, warehouse, page=x, page_size=size, year_from=None) for x in (1, 2, 3)]
    found = [r for page in pages for r in page.orderBy("position").collect()]
    assert [r["id"] for r in found] == want
    assert {(r["total"], r["pages"]) for r in found} == {(len(want), 2)}
    first = search.result_page(spark, odd, page_size=size, erc_only=True).orderBy("position")
    assert [r["id"] for r in first.collect()] == want[:size]


def test_streams_merge_folders_of_part_files_over_batches(spark, odd, tmp_path):
    landed, work = str(tmp_path / "landed"), str(tmp_path / "work")
    read_table(spark, odd, PROJECT_EXPORT).repartition(3).write.parquet(table_path(landed, PROJECT_EXPORT))
    stream = landed_stream(spark, landed, PROJECT_EXPORT, max_files_per_trigger=2)
    jobs._run(run_keyed_stream(stream, os.path.join(work, "projects"), os.path.join(work, "checkpoint"), "id",
                               ["batch_no", "last_row_no"], jobs.project_rows))
    want = _rows(jobs.stream_project_upsert(spark, odd))
    assert len(os.listdir(os.path.join(work, "projects"))) == 2
    assert _rows(jobs.stream_project_upsert(spark, landed, work)) == want
