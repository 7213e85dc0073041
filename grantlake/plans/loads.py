"""Loads: full build, file-by-file delta loads, resume, and change counts.

Tables live as Parquet folders under a warehouse folder, cut into ranges of
their key (``sources/ranges.py``).  A load never overwrites the table it
reads: it writes a new version of the ranges that its file touches, and the
audit log is an append-only Parquet table written after the data.  A full
build that "starts empty" starts a new log; earlier versions are left in
place.

Delta loads take all their files together: these are conformed and staged in
one pass and then written to the ranges that their keys fall into, once, with
the place of each file in the order of arrival.  So the table can be read as
every file left it, and many small files cost no more than a few large ones.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from grantlake.functions.institutions import MarkerRules, read_markers
from grantlake.operators.conform import (
    EXPORT_TEXT_HEADERS,
    conform_grants_all,
    conform_projects,
    current_grants,
    current_projects,
)
from grantlake.operators.dedupe import last_per_key
from grantlake.operators.enrich import join_view, view_columns
from grantlake.operators.upsert import count_staged, upsert
from grantlake.plans import duck
from grantlake.plans.classify import load_quality
from grantlake.plans.search import coverage
from grantlake.session import work_dir
from grantlake.sources.ranges import KEYS_PER_RANGE, LOADED, RangedTable, read_ranges, upsert_ranges, write_ranges
from grantlake.sources.tables import (
    GRANT_DUMP,
    INSTITUTION_MARKERS,
    LOAD_HISTORY,
    PROJECT_EXPORT,
    read_ordered,
    read_table,
)

AUDIT_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("run_timestamp", TimestampNTZType()),
        StructField("source_file", StringType()),
        StructField("table_name", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_inserted", LongType()),
        StructField("rows_updated", LongType()),
        StructField("note", StringType()),
        StructField("rows_dropped", LongType()),
        StructField("version", StringType()),
    ]
)


@dataclass
class Warehouse:
    """Folder layout of the tables that builds, delta loads and searches share.

    Every write is a new version.  A table's current version is the one that
    its newest audit row names, so a version that a stopped run left behind is
    never read.  A full build starts a new log; the older one then has no say.
    """

    root: str
    log_name: str | None = None
    keys_per_range: int = KEYS_PER_RANGE

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def new_version(self, table: str) -> str:
        return self.path(table, f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _audit_path(spark: SparkSession, wh: Warehouse) -> str:
    """The log in use: one this run started, else the newest that has rows."""
    if wh.log_name is None:
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(wh.path("audit_log"))
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [x.getPath() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        complete = sorted(x.getName() for x in names if fs.exists(jvm.org.apache.hadoop.fs.Path(x, "_SUCCESS")))
        if not complete:
            return ""
        wh.log_name = complete[-1]
    return wh.path("audit_log", wh.log_name)


def read_audit(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The audit log of a warehouse; empty when nothing was logged yet."""
    path = _audit_path(spark, wh)
    return spark.read.schema(AUDIT_SCHEMA).parquet(path) if path else spark.createDataFrame([], AUDIT_SCHEMA)


def stored_table(spark: SparkSession, wh: Warehouse, table_name: str) -> RangedTable | None:
    """The current version of ``projects`` or ``grants``, if any was logged."""
    logged = read_audit(spark, wh).where((F.col("table_name") == table_name) & F.col("version").isNotNull())
    newest = logged.orderBy(F.col("log_id").desc()).first()
    return read_ranges(spark, wh.path(table_name), newest["version"]) if newest else None


def current_table(spark: SparkSession, wh: Warehouse, table_name: str) -> DataFrame | None:
    """The rows of a table's current version, if any was logged."""
    table = stored_table(spark, wh, table_name)
    return table.read(spark) if table else None


TABLE_KEYS = {"projects": "id", "grants": "project_number"}


def write_version(wh: Warehouse, table_name: str, rows: DataFrame) -> tuple[RangedTable, str]:
    """Write a whole table as a new version, which a log row then makes current."""
    version = os.path.basename(wh.new_version(table_name))
    return write_ranges(rows, wh.path(table_name), version, TABLE_KEYS[table_name], wh.keys_per_range), version


@dataclass
class Logged:
    """What one load reports: its counts and the table version it is in."""

    counts: Row
    source_file: str
    table_name: str
    version: str


def last_log_id(spark: SparkSession, wh: Warehouse) -> int:
    return read_audit(spark, wh).agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]


def append_audit(spark: SparkSession, wh: Warehouse, loads: list[Logged], note: str | None, restart: bool = False) -> None:
    """Log loads together, after their data is written; one writer per warehouse is assumed.

    With ``restart``, a new log begins with these loads.
    """
    last = 0 if restart else last_log_id(spark, wh)
    if restart or wh.log_name is None:
        wh.log_name = os.path.basename(wh.new_version("audit_log"))
    now = _now()
    rows = [
        (last + at, now, x.source_file, x.table_name, *(x.counts[c] for c in ("rows_read", "rows_inserted", "rows_updated")),
         note, x.counts["rows_dropped"], x.version)
        for at, x in enumerate(loads, 1)
    ]
    log = spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1)
    log.write.mode("append").parquet(wh.path("audit_log", wh.log_name))


def seed_audit(wh: Warehouse, history: DataFrame) -> None:
    """Begin a new log with the rows of an earlier one; they name no stored version."""
    columns = [F.col(x.name) if x.name in history.columns else F.lit(None) for x in AUDIT_SCHEMA]
    rows = history.select(*(c.cast(x.dataType).alias(x.name) for c, x in zip(columns, AUDIT_SCHEMA)))
    wh.log_name = os.path.basename(wh.new_version("audit_log"))
    rows.coalesce(1).write.mode("append").parquet(wh.path("audit_log", wh.log_name))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _markers(spark: SparkSession, base_dir: str) -> MarkerRules:
    return read_markers(read_ordered(spark, base_dir, INSTITUTION_MARKERS), "view")


def publish_view(projects: DataFrame, grants: DataFrame, columns: list[Column]) -> DataFrame:
    """Register the enriched view over freshly read tables as ``enriched``."""
    view = join_view(projects, grants, columns)
    view.createOrReplaceTempView("enriched")
    return view


def refresh_view(spark: SparkSession, wh: Warehouse, base_dir: str, rules: MarkerRules) -> DataFrame:
    """Publish the view over the warehouse's current tables; a table not loaded yet comes from the landed rows."""
    projects, grants = (current_table(spark, wh, x) for x in ("projects", "grants"))
    if projects is None:
        projects = current_projects(read_table(spark, base_dir, PROJECT_EXPORT))
    if grants is None:
        grants = current_grants(read_table(spark, base_dir, GRANT_DUMP))
    return publish_view(projects, grants, view_columns(rules))


# ------------------------------------------------------------------ full build


def build_tables(
    spark: SparkSession, wh: Warehouse, export: DataFrame, dump: DataFrame, sources: tuple[str, str], rules: MarkerRules
) -> DataFrame:
    """Build both tables from empty out of the given rows and start a new audit log.

    The log gets one row per table, with the names in ``sources``.  Publishes
    and returns the enriched view and writes the enrichment coverage.
    """
    projects, projects_version = write_version(wh, "projects", current_projects(export))
    grants, grants_version = write_version(wh, "grants", current_grants(dump))

    per_id = export.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("id").isNotNull()
    p_counts = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
        F.count_if(keyed).alias("rows_inserted"),
        (F.coalesce(F.sum(F.when(keyed, F.col("n"))), F.lit(0)) - F.count_if(keyed)).alias("rows_updated"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("rows_dropped"),
    )
    per_key = dump.groupBy("project_number").agg(F.count(F.lit(1)).alias("n"))
    gkeyed = F.col("project_number").isNotNull()
    g_counts = per_key.agg(
        F.count_if(gkeyed).alias("rows_read"),
        F.count_if(gkeyed).alias("rows_inserted"),
        F.lit(0).alias("rows_updated"),
        F.coalesce(F.sum(F.when(~gkeyed, F.col("n"))), F.lit(0)).alias("rows_dropped"),
    )
    # The new log, written last and at once, makes both tables current.
    loads = [
        Logged(p_counts.first(), sources[0], "projects", projects_version),
        Logged(g_counts.first(), sources[1], "grants", grants_version),
    ]
    append_audit(spark, wh, loads, "full build", restart=True)
    _write(coverage(projects.read(spark), grants.read(spark)), wh.new_version("coverage"))
    return publish_view(projects.read(spark), grants.read(spark), view_columns(rules))


def full_build(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build projects and grants from empty out of every export and dump row.

    Writes both tables, starts a new audit log with one row per table,
    publishes the enriched view and writes the enrichment coverage.  Returns
    the two audit rows.
    """
    wh = Warehouse(warehouse or work_dir(spark, "full_build"))
    names = (PROJECT_EXPORT, GRANT_DUMP)
    export, dump = (read_table(spark, base_dir, x) for x in names)
    build_tables(spark, wh, export, dump, tuple(os.path.join(base_dir, x) for x in names), _markers(spark, base_dir))
    return read_audit(spark, wh).select(
        "table_name", "rows_read", "rows_inserted", "rows_updated", "rows_dropped"
    )


FULL_BUILD_SQL = """
SELECT 'projects' AS table_name, count(*)::BIGINT AS rows_read, count(DISTINCT id)::BIGINT AS rows_inserted,
       (count(id) - count(DISTINCT id))::BIGINT AS rows_updated, (count(*) - count(id))::BIGINT AS rows_dropped
FROM project_export
UNION ALL
SELECT 'grants', count(DISTINCT project_number), count(DISTINCT project_number), 0,
       count(*) - count(project_number)
FROM grant_dump
"""

# --------------------------------------------------------- project delta load


def landed_files(export: DataFrame) -> list[tuple[str, int]]:
    """(source_file, batch_no) of every landed export file, in arrival order."""
    rows = export.select("source_file", "batch_no").distinct().orderBy("batch_no", "source_file").collect()
    return [(r["source_file"], r["batch_no"]) for r in rows]


@dataclass
class Applied:
    """One applied file: its counts, its number in the log, and the table as the file left it."""

    source_file: str
    counts: Row
    log_id: int
    table: RangedTable


def _numbered(spark: SparkSession, wh: Warehouse, rows: DataFrame, name: str, files: list[str]) -> DataFrame:
    """The rows of ``files`` with the number that each file will have in the log; ``name`` is the column with the file."""
    numbers = spark.createDataFrame(list(enumerate(files, last_log_id(spark, wh) + 1)), f"{LOADED} bigint, _file string")
    return rows.join(F.broadcast(numbers), F.col(name) == F.col("_file")).drop("_file")


def _apply(
    spark: SparkSession, wh: Warehouse, name: str, staged: DataFrame, batches: DataFrame, table: RangedTable | None,
    files: list[str], note: str,
) -> list[Applied]:
    """Upsert ``batches``, one row per file and key, into a table and log the counts of their ``staged`` rows by file."""
    key, first = TABLE_KEYS[name], last_log_id(spark, wh) + 1
    if table is None:
        table = RangedTable(wh.path(name), key, wh.keys_per_range, batches.drop(LOADED).schema, {})
    touched = table.ranges_of(staged)
    counted = count_staged(staged.select(LOADED, key), table.read(spark, touched), key, LOADED)
    counts = {x[LOADED]: x for x in counted.collect()}
    nothing = Row(rows_read=0, rows_dropped=0, rows_inserted=0, rows_updated=0)
    version = os.path.basename(wh.new_version(name))
    table = upsert_ranges(batches, version, table, touched)
    loads = [Applied(x, counts.get(at, nothing), at, table.at(at)) for at, x in enumerate(files, first)]
    append_audit(spark, wh, [Logged(x.counts, x.source_file, name, version) for x in loads], note)
    return loads


def apply_project_files(
    spark: SparkSession, wh: Warehouse, export: DataFrame, files: list[str], table: RangedTable | None, note: str
) -> list[Applied]:
    """Upsert export files into the projects table, in the given order.

    All files are staged first, repeats included, and their quality counts
    written.  Counts follow the staged rule against the keys of the table
    before the file; the file's last row per id overwrites the stored row.
    """
    if not files:
        return []
    rows = export.where(F.col("source_file").isin(files))
    _write(load_quality(rows), wh.new_version("load_quality"))
    staged = _write(_numbered(spark, wh, conform_projects(rows), "source_file", files), wh.new_version("staging"))
    return _apply(spark, wh, "projects", staged, last_per_key(staged, [LOADED, "id"], ["row_no"]), table, files, note)


def apply_grant_files(
    spark: SparkSession, wh: Warehouse, dump: DataFrame, files: list[str], table: RangedTable | None, note: str,
    ids: DataFrame | None = None,
) -> list[Applied]:
    """Upsert dump files into the grants table, in the given order.

    Each file gives its last row per key, and counts are of these rows.  With
    ``ids``, only grants of these projects are loaded.
    """
    if not files:
        return []
    rows = _numbered(spark, wh, conform_grants_all(dump), "dump_file", files)
    batches = last_per_key(rows, [LOADED, "project_number"], ["row_no"])
    if ids is not None:
        batches = batches.join(ids.select(F.col("id").alias("project_number")), "project_number", "left_semi")
    staged = _write(batches, wh.new_version("staging_grants"))
    return _apply(spark, wh, "grants", staged, staged, table, files, note)


def known_since(table: RangedTable, spark: SparkSession) -> DataFrame:
    """Every key of a table with the load that brought it first, 0 for keys that were there before."""
    return table.history(spark).groupBy(table.key).agg(F.min(F.coalesce(LOADED, F.lit(0))).alias("since"))


def running_totals(changes: DataFrame, loads: list[int]) -> list[list]:
    """Sums of the columns of ``changes`` (first the load, then numbers) up to and with each of the ``loads``."""
    load, *numbers = changes.columns
    rows = changes.groupBy(load).agg(*(F.sum(x).alias(x) for x in numbers)).orderBy(load).collect()
    totals, at, found = [0] * len(numbers), 0, []
    for x in loads:
        while at < len(rows) and rows[at][0] <= x:
            totals = [a + (b or 0) for a, b in zip(totals, rows[at][1:])]
            at += 1
        found.append(totals)
    return found


def _apply_files(
    spark: SparkSession,
    wh: Warehouse,
    export: DataFrame,
    files: list[tuple[str, int]],
    table: RangedTable | None,
    note: str,
    base_dir: str,
) -> DataFrame:
    loads = apply_project_files(spark, wh, export, [x for x, _ in files], table, note)
    counts = [
        (x.source_file, batch_no, x.counts["rows_read"], x.counts["rows_inserted"], x.counts["rows_updated"])
        for (_, batch_no), x in zip(files, loads)
    ]
    refresh_view(spark, wh, base_dir, _markers(spark, base_dir))
    schema = "source_file string, batch_no bigint, rows_read bigint, rows_inserted bigint, rows_updated bigint"
    return spark.createDataFrame(counts, schema)


def delta_projects(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Apply every landed export file in arrival order as a staged upsert.

    Files are merged into the warehouse's current projects, if it has any.
    """
    wh = Warehouse(warehouse or work_dir(spark, "delta_projects"))
    export = read_table(spark, base_dir, PROJECT_EXPORT)
    return _apply_files(spark, wh, export, landed_files(export), stored_table(spark, wh, "projects"), "delta", base_dir)


DELTA_PROJECTS_SQL = """
WITH pk AS (SELECT source_file, batch_no, id, count(*) AS n FROM project_export GROUP BY ALL),
first_seen AS (SELECT id, min(batch_no) AS first_batch FROM project_export WHERE id IS NOT NULL GROUP BY id)
SELECT pk.source_file, pk.batch_no, sum(n)::BIGINT AS rows_read,
  coalesce(sum(n) FILTER (WHERE pk.id IS NOT NULL AND f.first_batch >= pk.batch_no), 0)::BIGINT AS rows_inserted,
  coalesce(sum(n) FILTER (WHERE pk.id IS NOT NULL AND f.first_batch < pk.batch_no), 0)::BIGINT AS rows_updated
FROM pk LEFT JOIN first_seen f ON pk.id = f.id
GROUP BY pk.source_file, pk.batch_no
"""


def resume_delta_load(
    spark: SparkSession, base_dir: str, warehouse: str | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Restart the project delta load: skip files the audit log shows as done.

    A file is done when the landed load history, or this warehouse's own
    audit log, has a 'projects' row for it with a known inserted count.  The
    table before resuming is rebuilt from the done files; pending files are
    then applied in arrival order.
    """
    wh = Warehouse(warehouse or work_dir(spark, "resume_delta_load"))
    export = read_table(spark, base_dir, PROJECT_EXPORT)
    landed = history if history is not None else read_table(spark, base_dir, LOAD_HISTORY)
    log = landed.select("source_file", "table_name", "rows_inserted").unionByName(
        read_audit(spark, wh).select("source_file", "table_name", "rows_inserted")
    )
    done = {
        r["source_file"]
        for r in log.where((F.col("table_name") == "projects") & F.col("rows_inserted").isNotNull())
        .select("source_file")
        .distinct()
        .collect()
    }
    files = landed_files(export)
    pending = [f for f in files if f[0] not in done]
    current = stored_table(spark, wh, "projects")
    if current is None and done:
        current, _ = write_version(wh, "projects", current_projects(export.where(F.col("source_file").isin(sorted(done)))))
    return _apply_files(spark, wh, export, pending, current, "resume", base_dir)


RESUME_DELTA_LOAD_SQL = """
WITH done AS (SELECT DISTINCT source_file FROM load_history WHERE table_name = 'projects' AND rows_inserted IS NOT NULL),
pk AS (SELECT source_file, batch_no, id, count(*) AS n FROM project_export GROUP BY ALL),
first_seen AS (
  SELECT id, min(CASE WHEN source_file IN (SELECT source_file FROM done) THEN -1 ELSE batch_no END) AS first_batch
  FROM project_export WHERE id IS NOT NULL GROUP BY id)
SELECT pk.source_file, pk.batch_no, sum(n)::BIGINT AS rows_read,
  coalesce(sum(n) FILTER (WHERE pk.id IS NOT NULL AND f.first_batch >= pk.batch_no), 0)::BIGINT AS rows_inserted,
  coalesce(sum(n) FILTER (WHERE pk.id IS NOT NULL AND f.first_batch < pk.batch_no), 0)::BIGINT AS rows_updated
FROM pk LEFT JOIN first_seen f ON pk.id = f.id
WHERE pk.source_file NOT IN (SELECT source_file FROM done)
GROUP BY pk.source_file, pk.batch_no
"""

# ----------------------------------------------------------- grant delta load


def dump_files(dump: DataFrame) -> list[str]:
    """Every landed dump file, in order."""
    return [r["dump_file"] for r in dump.select("dump_file").distinct().orderBy("dump_file").collect()]


def delta_grants(
    spark: SparkSession, base_dir: str, warehouse: str | None = None, restrict: bool = False
) -> DataFrame:
    """Apply every grant dump file in order as an upsert, logging coverage.

    The distinct project ids are taken from the export once, and the coverage
    after every file comes from one pass over the keys of the stored grants.
    """
    wh = Warehouse(warehouse or work_dir(spark, "delta_grants"))
    dump = read_table(spark, base_dir, GRANT_DUMP)
    ids = _write(
        read_table(spark, base_dir, PROJECT_EXPORT).select("id").where(F.col("id").isNotNull()).distinct(),
        wh.new_version("project_ids"),
    )
    table = stored_table(spark, wh, "grants")
    loads = apply_grant_files(spark, wh, dump, dump_files(dump), table, "delta", ids if restrict else None)
    out_rows = []
    if loads:
        projects = ids.count()
        since = known_since(loads[-1].table, spark).join(ids, F.col("project_number") == F.col("id"))
        matched = running_totals(since.select("since", F.lit(1).alias("matched")), [x.log_id for x in loads])
        out_rows = [
            (x.source_file, x.counts["rows_read"], x.counts["rows_inserted"], x.counts["rows_updated"], projects, found)
            for x, (found,) in zip(loads, matched)
        ]
    refresh_view(spark, wh, base_dir, _markers(spark, base_dir))
    schema = ("dump_file string, rows_read bigint, rows_inserted bigint, rows_updated bigint, "
              "projects bigint, matched bigint")
    return spark.createDataFrame(out_rows, schema)


DELTA_GRANTS_SQL = """
WITH kept AS (
  SELECT dump_file, project_number FROM grant_dump WHERE project_number IS NOT NULL
  GROUP BY dump_file, project_number
), firsts AS (SELECT project_number, min(dump_file) AS first_file FROM kept GROUP BY project_number),
ids AS (SELECT DISTINCT id FROM project_export WHERE id IS NOT NULL),
files AS (SELECT DISTINCT dump_file FROM grant_dump)
SELECT fl.dump_file,
  (SELECT count(*) FROM kept k WHERE k.dump_file = fl.dump_file)::BIGINT AS rows_read,
  (SELECT count(*) FROM kept k JOIN firsts f USING (project_number)
     WHERE k.dump_file = fl.dump_file AND f.first_file = fl.dump_file)::BIGINT AS rows_inserted,
  (SELECT count(*) FROM kept k JOIN firsts f USING (project_number)
     WHERE k.dump_file = fl.dump_file AND f.first_file < fl.dump_file)::BIGINT AS rows_updated,
  (SELECT count(*) FROM ids)::BIGINT AS projects,
  (SELECT count(*) FROM ids WHERE id IN (SELECT project_number FROM firsts WHERE first_file <= fl.dump_file))::BIGINT
    AS matched
FROM files fl
"""

# ------------------------------------------------------- split and changes


def upsert_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: staged, keyless, new and known rows against earlier files."""
    export = read_table(spark, base_dir, PROJECT_EXPORT)
    per_file_key = export.groupBy("source_file", "batch_no", "id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("batch_no").over(Window.partitionBy("id"))
    flagged = per_file_key.withColumn("_first", F.when(F.col("id").isNotNull(), first))
    keyed = F.col("id").isNotNull()
    return flagged.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("staged"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("keyless"),
        F.coalesce(F.sum(F.when(keyed & (F.col("_first") >= F.col("batch_no")), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("new_rows"),
        F.coalesce(F.sum(F.when(keyed & (F.col("_first") < F.col("batch_no")), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("known_rows"),
    )


UPSERT_SPLIT_SQL = """
WITH pk AS (SELECT source_file, batch_no, id, count(*) AS n FROM project_export GROUP BY ALL),
first_seen AS (SELECT id, min(batch_no) AS first_batch FROM project_export WHERE id IS NOT NULL GROUP BY id)
SELECT pk.source_file, sum(n)::BIGINT AS staged,
  coalesce(sum(n) FILTER (WHERE pk.id IS NULL), 0)::BIGINT AS keyless,
  coalesce(sum(n) FILTER (WHERE pk.id IS NOT NULL AND f.first_batch >= pk.batch_no), 0)::BIGINT AS new_rows,
  coalesce(sum(n) FILTER (WHERE pk.id IS NOT NULL AND f.first_batch < pk.batch_no), 0)::BIGINT AS known_rows
FROM pk LEFT JOIN first_seen f ON pk.id = f.id GROUP BY pk.source_file
"""


def changed_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: ids new to the table, and known ids changed or re-sent.

    Each file's last row per id is compared with the stored row before the
    file, which is the previous file's last row for that id; the window runs
    over one id's files only, never over one id's raw rows.
    """
    export = read_table(spark, base_dir, PROJECT_EXPORT).where(F.col("id").isNotNull())
    per_file = last_per_key(export, ["id", "source_file"], ["row_no"])
    w = Window.partitionBy("id").orderBy("batch_no")
    prev = {c: F.lag(F.col(c)).over(w) for c in EXPORT_TEXT_HEADERS}
    with_prev = per_file.select(
        "source_file",
        "id",
        (F.lag("batch_no").over(w).isNotNull()).alias("_stored"),
        *[prev[c].alias(f"_prev_{c}") for c in EXPORT_TEXT_HEADERS],
        *EXPORT_TEXT_HEADERS,
    )
    differs = None
    for c in EXPORT_TEXT_HEADERS:
        term = ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        differs = term if differs is None else (differs | term)
    files = read_table(spark, base_dir, PROJECT_EXPORT).select("source_file").distinct()
    counts = with_prev.groupBy("source_file").agg(
        F.count_if(~F.col("_stored")).cast("bigint").alias("new"),
        F.count_if(F.col("_stored") & differs).cast("bigint").alias("changed"),
        F.count_if(F.col("_stored") & ~differs).cast("bigint").alias("unchanged"),
    )
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "source_file", "left").select(
        "source_file",
        F.coalesce("new", zero).alias("new"),
        F.coalesce("changed", zero).alias("changed"),
        F.coalesce("unchanged", zero).alias("unchanged"),
    )


_DIFF_SQL = " OR ".join(f'cur."{c}" IS DISTINCT FROM prev."{c}"' for c in EXPORT_TEXT_HEADERS)

CHANGED_PROJECTS_SQL = f"""
WITH lastrow AS (
  SELECT * FROM project_export WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, source_file ORDER BY row_no DESC) = 1
), seq AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_no) AS k FROM lastrow
), cmp AS (
  SELECT cur.source_file, prev.id IS NOT NULL AS stored, ({_DIFF_SQL}) AS differs
  FROM seq cur LEFT JOIN seq prev ON cur.id = prev.id AND prev.k = cur.k - 1
), files AS (SELECT DISTINCT source_file FROM project_export)
SELECT files.source_file,
  coalesce(count(*) FILTER (WHERE NOT stored), 0)::BIGINT AS new,
  coalesce(count(*) FILTER (WHERE stored AND differs), 0)::BIGINT AS changed,
  coalesce(count(*) FILTER (WHERE stored AND NOT differs), 0)::BIGINT AS unchanged
FROM files LEFT JOIN cmp USING (source_file) GROUP BY files.source_file
"""

# ------------------------------------------------------------------ upsert


def upsert_grants_into_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert current grant rows into current project keys, tagging each key."""
    export = read_table(spark, base_dir, PROJECT_EXPORT)
    target = last_per_key(export, "id", ["batch_no", "row_no"]).select(F.col("id").alias("key"), "acronym")
    dump = read_table(spark, base_dir, GRANT_DUMP)
    batch = last_per_key(dump, "project_number", ["dump_file", "row_no"]).select(
        F.col("project_number").alias("key"), "acronym"
    )
    return upsert(target, batch, "key", origin="origin").select("key", "acronym", "origin")


UPSERT_SQL = f"""
WITH t AS (SELECT id AS key, acronym FROM {duck.CURRENT_PROJECTS}),
b AS (SELECT project_number AS key, acronym FROM {duck.CURRENT_GRANTS})
SELECT coalesce(b.key, t.key) AS key, CASE WHEN b.key IS NOT NULL THEN b.acronym ELSE t.acronym END AS acronym,
  CASE WHEN b.key IS NULL THEN 'kept' WHEN t.key IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM t FULL OUTER JOIN b ON t.key = b.key
"""


def semi_restrict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant rows whose key is a known project id, each row once.

    The known ids are made distinct first (partial aggregation map-side), so
    an id repeated across many export rows costs one row per task.
    """
    ids = (
        read_table(spark, base_dir, PROJECT_EXPORT)
        .select(F.col("id").alias("project_number"))
        .where(F.col("project_number").isNotNull())
        .distinct()
    )
    dump = read_table(spark, base_dir, GRANT_DUMP)
    return dump.join(ids, "project_number", "left_semi").select("dump_file", "row_no", "project_number")


SEMI_RESTRICT_SQL = """
SELECT dump_file, row_no, project_number FROM grant_dump
WHERE project_number IN (SELECT id FROM project_export WHERE id IS NOT NULL)
"""


# ------------------------------------------------------ staged upsert, audit


def staged_upsert(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage the newest landed export file and upsert it onto the earlier files.

    The table before the upsert holds, per id, the last row of every earlier
    file; the newest file is staged whole (repeats included) and its last
    row per id replaces the stored row.  Returns every key with the file and
    line of its row and whether the file inserted, updated or kept it.
    """
    wh = Warehouse(warehouse or work_dir(spark, "staged_upsert"))
    export = read_table(spark, base_dir, PROJECT_EXPORT)
    files = landed_files(export)
    if not files:
        return spark.createDataFrame([], "id bigint, source_file string, row_no bigint, origin string")
    newest, _ = files[-1]
    earlier = [f for f, _ in files[:-1]]
    target = current_projects(export.where(F.col("source_file").isin(earlier))) if earlier else None
    staged = _write(conform_projects(export.where(F.col("source_file") == newest)), wh.new_version("staging"))
    batch = last_per_key(staged, "id", ["row_no"])
    if target is None:
        result = batch.withColumn("origin", F.lit("inserted"))
    else:
        result = upsert(target.select(*batch.columns), batch, "id", origin="origin")
    return result.select("id", "source_file", F.col("row_no").cast("bigint"), "origin")


STAGED_UPSERT_SQL = """
WITH newest AS (SELECT source_file FROM project_export ORDER BY batch_no DESC, source_file DESC LIMIT 1),
t AS (
  SELECT * FROM project_export WHERE id IS NOT NULL AND source_file NOT IN (SELECT source_file FROM newest)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, row_no DESC) = 1
), b AS (
  SELECT * FROM project_export WHERE id IS NOT NULL AND source_file IN (SELECT source_file FROM newest)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
)
SELECT coalesce(b.id, t.id) AS id,
  CASE WHEN b.id IS NOT NULL THEN b.source_file ELSE t.source_file END AS source_file,
  CASE WHEN b.id IS NOT NULL THEN b.row_no ELSE t.row_no END AS row_no,
  CASE WHEN b.id IS NULL THEN 'kept' WHEN t.id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM t FULL OUTER JOIN b ON t.id = b.id
"""


def audit_log(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Apply every landed export file and dump file as deltas; return the audit log.

    One append-only log row per applied file, written after the file's data:
    run time, source file, table, rows read, inserted and updated, dropped
    keyless rows and a note.
    """
    root = warehouse or work_dir(spark, "audit_log")
    delta_projects(spark, base_dir, warehouse=root).collect()
    delta_grants(spark, base_dir, warehouse=root).collect()
    return read_audit(spark, Warehouse(root))
