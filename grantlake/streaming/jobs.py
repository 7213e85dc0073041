"""Streaming loads: current projects, current grants, late enrichment, archives.

Each job reads a landed table as a file stream, runs it until the files
present have been processed (``availableNow``; a long-running deployment
uses a processing-time trigger instead) and returns the current table.
Folders default to new ones inside the shared checkpoint folder; passing
the same ``work`` folder again resumes from the checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.dates import LOAD_FORMATS, lenient_date
from grantlake.functions.numbers import to_number
from grantlake.functions.text import clean_text
from grantlake.plans import duck
from grantlake.plans.sources import JSON_RECORDS_SQL
from grantlake.session import work_dir
from grantlake.sources.archives import json_record_rows, json_rejects, parsed_json_members, record_text
from grantlake.sources.tables import ARCHIVE_MEMBERS, GRANT_DUMP, PROJECT_EXPORT
from grantlake.streaming.tables import complete_versions, landed_stream, read_current, run_keyed_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def project_rows(batch: DataFrame) -> DataFrame:
    """Export rows reduced to the current-project columns plus their order."""
    return batch.select(
        "id",
        clean_text("title").alias("title"),
        clean_text("status").alias("status"),
        to_number("totalCost").alias("total_cost"),
        lenient_date("startDate", LOAD_FORMATS).alias("start_date"),
        F.col("source_file").alias("last_source_file"),
        F.col("row_no").alias("last_row_no"),
        "batch_no",
    )


PROJECT_COLUMNS = ["id", "title", "status", "total_cost", "start_date", "last_source_file", "last_row_no"]


def stream_project_upsert(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Keep the projects table current from export rows read as a stream."""
    work = work or work_dir(spark, "stream_projects")
    table = os.path.join(work, "projects")
    stream = landed_stream(spark, base_dir, PROJECT_EXPORT)
    _run(run_keyed_stream(stream, table, os.path.join(work, "checkpoint"), "id",
                          ["batch_no", "last_row_no"], project_rows))
    current = read_current(spark, table)
    if current is None:
        return project_rows(spark.read.parquet(os.path.join(base_dir, f"{PROJECT_EXPORT}.parquet")).limit(0)).select(
            *PROJECT_COLUMNS
        )
    return current.select(*PROJECT_COLUMNS)


def grant_rows(batch: DataFrame) -> DataFrame:
    """Dump rows reduced to the current-grant columns plus their order."""
    return batch.select(
        "project_number",
        clean_text("acronym").alias("acronym"),
        clean_text("grant_type").alias("grant_type"),
        clean_text("call").alias("call"),
        F.col("dump_file").alias("last_dump_file"),
        F.col("row_no").alias("last_row_no"),
    )


GRANT_COLUMNS = ["project_number", "acronym", "grant_type", "last_dump_file", "last_row_no"]


def stream_grant_upsert(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Keep the grants table current from dump rows read as a stream."""
    work = work or work_dir(spark, "stream_grants")
    table = os.path.join(work, "grants")
    stream = landed_stream(spark, base_dir, GRANT_DUMP)
    _run(run_keyed_stream(stream, table, os.path.join(work, "checkpoint"), "project_number",
                          ["last_dump_file", "last_row_no"], grant_rows))
    current = read_current(spark, table)
    if current is None:
        return grant_rows(spark.read.parquet(os.path.join(base_dir, f"{GRANT_DUMP}.parquet")).limit(0)).select(
            *GRANT_COLUMNS
        )
    return current.select(*GRANT_COLUMNS)


def stream_late_enrichment(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Join streamed projects and grants so a late grant still enriches its project.

    Each stream keeps its own keyed table (the state of keys not matched
    yet); the enrichment joins the two current tables whenever it is read,
    so the order in which the streams arrive does not change the result.
    """
    work = work or work_dir(spark, "stream_enrichment")
    p_table, g_table = os.path.join(work, "projects"), os.path.join(work, "grants")
    queries = [
        run_keyed_stream(landed_stream(spark, base_dir, GRANT_DUMP), g_table,
                         os.path.join(work, "checkpoint_grants"), "project_number",
                         ["last_dump_file", "last_row_no"], grant_rows),
        run_keyed_stream(landed_stream(spark, base_dir, PROJECT_EXPORT), p_table,
                         os.path.join(work, "checkpoint_projects"), "id",
                         ["batch_no", "last_row_no"], project_rows),
    ]
    for q in queries:
        _run(q)
    projects = read_current(spark, p_table)
    if projects is None:
        return spark.createDataFrame([], "id bigint, is_erc int, erc_call string")
    return late_enrichment(projects, read_current(spark, g_table))


def late_enrichment(projects: DataFrame, grants: DataFrame | None) -> DataFrame:
    """One row per project: whether a grant exists and the current grant's call."""
    keys = projects.select("id")
    if grants is None:
        return keys.select("id", F.lit(0).alias("is_erc"), F.lit(None).cast("string").alias("erc_call"))
    g = grants.select(F.col("project_number").alias("id"), F.col("call").alias("erc_call"), F.lit(1).alias("_hit"))
    return keys.join(g, "id", "left").select(
        "id", F.coalesce("_hit", F.lit(0)).cast("int").alias("is_erc"), "erc_call"
    )


ARCHIVE_KEY = ["archive", "member_no", "record_no"]


def _archive_batch(batch: DataFrame, batch_id: int, records_dir: str, rejects_dir: str) -> None:
    stamp = f"batch={batch_id:012d}"
    spark = batch.sparkSession
    if any(os.path.basename(v).split(".")[0] == stamp for v in complete_versions(spark, records_dir)):
        return
    parsed = parsed_json_members(batch)
    suffix = f"{stamp}.{uuid.uuid4().hex[:12]}"
    json_rejects(parsed).write.mode("errorifexists").parquet(os.path.join(rejects_dir, suffix))
    rows = json_record_rows(parsed).select(
        "archive", "member", F.col("member_no").cast("int"), "record_no",
        record_text(F.col("record"), "id").alias("id"),
    )
    rows.write.mode("errorifexists").parquet(os.path.join(records_dir, suffix))


def streamed_rejects(spark: SparkSession, work: str) -> DataFrame | None:
    """Rejects of the batches that finished; those of an interrupted try are left out."""
    done = [os.path.basename(v) for v in complete_versions(spark, os.path.join(work, "records"))]
    return spark.read.parquet(*[os.path.join(work, "rejects", v) for v in done]) if done else None


def stream_archive_records(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Parse archive members into project records and rejects as they land.

    Records are appended per micro-batch; reading them back keeps each
    (archive, member_no, record_no) once, so a member delivered twice is
    not counted twice.
    """
    work = work or work_dir(spark, "stream_archives")
    records_dir, rejects_dir = os.path.join(work, "records"), os.path.join(work, "rejects")
    stream = landed_stream(spark, base_dir, ARCHIVE_MEMBERS)
    query = (
        stream.writeStream.foreachBatch(lambda df, i: _archive_batch(df, i, records_dir, rejects_dir))
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    versions = complete_versions(spark, records_dir)
    if not versions:
        return spark.createDataFrame(
            [], "archive string, member string, member_no int, record_no int, id string"
        )
    return spark.read.parquet(*versions).dropDuplicates(ARCHIVE_KEY)


# ------------------------------------------------------------ reference SQL

STREAM_PROJECT_UPSERT_SQL = f"""
SELECT id, {duck.clean('title')} AS title, {duck.clean('status')} AS status, {duck.number('totalCost')} AS total_cost,
  {duck.date('startDate')} AS start_date, source_file AS last_source_file, row_no AS last_row_no
FROM {duck.CURRENT_PROJECTS}
"""

STREAM_GRANT_UPSERT_SQL = f"""
SELECT project_number, {duck.clean('acronym')} AS acronym, {duck.clean('grant_type')} AS grant_type,
  dump_file AS last_dump_file, row_no AS last_row_no
FROM {duck.CURRENT_GRANTS}
"""

STREAM_LATE_ENRICHMENT_SQL = f"""
SELECT p.id, CAST(g.project_number IS NOT NULL AS INTEGER) AS is_erc, {duck.clean('g.call')} AS erc_call
FROM (SELECT DISTINCT id FROM project_export WHERE id IS NOT NULL) p
LEFT JOIN {duck.CURRENT_GRANTS} g ON p.id = g.project_number
"""

STREAM_ARCHIVE_RECORDS_SQL = (
    "SELECT archive, member, member_no, record_no, id FROM ("
    + JSON_RECORDS_SQL
    + ")"
)
