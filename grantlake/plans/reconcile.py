"""Consolidation of grant and project records of selected institutions.

Each source is reduced to its current rows and filtered by its own marker
list *before* the join (the position of the filter changes the result: a
one-sided tag can mean the partner row was filtered out).  The full outer
join then tags every key by provenance, gaps are filled from the other
side, and the table is written with its per-tag counts logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.institutions import matches_any_marker, read_markers
from grantlake.operators.dedupe import last_per_key
from grantlake.operators.enrich import DEFAULT_BASE_URL, project_url
from grantlake.functions.dates import READ_FORMATS, lenient_timestamp
from grantlake.functions.numbers import to_number
from grantlake.functions.text import clean_text
from grantlake.operators.reconcile import outer_reconcile, prefer, prefer_raw, provenance_counts
from grantlake.plans import duck
from grantlake.plans.classify import _GRANT_TYPE_CASE, grant_type_from_topic
from grantlake.session import work_dir
from grantlake.sources.tables import GRANT_DUMP, INSTITUTION_MARKERS, PROJECT_EXPORT, read_ordered, read_table


CONSOLIDATED_COLUMNS = [
    "project_id", "source", "acronym", "title", "call", "start_date", "end_date",
    "eu_contribution", "grant_type",
]


# Columns that only one source has: name in the table, landed column.
GRANT_ONLY = {
    "principal_investigator": "researcher",
    "host_institutions": "host_institution",
    "call_year": "call_year",
    "country_name": "country",
    "region": "region",
    "domain": "domain",
    "panel": "panel",
}
PROJECT_ONLY = {
    "rcn": "rcn",
    "grant_doi": "grantDoi",
    "status": "status",
    "duration": "duration",
    "total_cost": "totalCost",
    "coordinator_name": "coordinator_name",
    "coordinator_short_name": "coordinator_shortName",
    "country_code": "coordinator_country",
    "coordinator_ec_contribution": "coordinator_ecContribution",
    "coordinator_activity_type": "coordinator_activityType",
    "nuts_code": "coordinator_nutsCode",
    "nuts_name": "coordinator_nutsName",
    "org_names": "org_names",
    "org_countries": "org_countries",
    "programme_code": "programme_code",
    "topic_code": "topic_code",
    "topic_title": "topic_title",
    "call_title": "call_title",
    "keywords": "keywords",
    "ec_signature_date": "ecSignatureDate",
    "termination_date": "terminationDate",
}


def _current_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    grants = last_per_key(read_table(spark, base_dir, GRANT_DUMP), "project_number", ["dump_file", "row_no"])
    projects = last_per_key(read_table(spark, base_dir, PROJECT_EXPORT), "id", ["batch_no", "row_no"])
    return grants, projects


def outer_reconcile_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current grant and project key, tagged by the sides it appears on."""
    grants, projects = _current_sides(spark, base_dir)
    return outer_reconcile(
        grants.select("project_number"), projects.select("id"), "project_number", "id"
    ).select("project_id", "source")


OUTER_RECONCILE_SQL = f"""
SELECT coalesce(g.project_number, p.id) AS project_id,
  CASE WHEN g.project_number IS NOT NULL AND p.id IS NOT NULL THEN 'both'
       WHEN g.project_number IS NOT NULL THEN 'grant_only' ELSE 'project_only' END AS source
FROM {duck.CURRENT_GRANTS} g FULL OUTER JOIN {duck.CURRENT_PROJECTS} p ON g.project_number = p.id
"""


def consolidated(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The reconciled table of the institutions named in the marker lists."""
    markers = read_ordered(spark, base_dir, INSTITUTION_MARKERS)
    grant_rules = read_markers(markers, "grant_filter")
    project_rules = read_markers(markers, "project_filter")
    grants, projects = _current_sides(spark, base_dir)
    grants = grants.where(matches_any_marker("host_institution", grant_rules))
    projects = projects.where(matches_any_marker("org_names", project_rules))
    rec = outer_reconcile(grants, projects, "project_number", "id")
    g, p = F.col, F.col
    chosen = rec.select(
        "project_id",
        "source",
        prefer(g("g_acronym"), p("p_acronym")).alias("acronym"),
        prefer(p("p_title"), g("g_project_title")).alias("title"),
        prefer(g("g_call"), p("p_call_identifier")).alias("call"),
        clean_text(prefer_raw(p("p_startDate"), g("g_start_date"))).alias("_start"),
        clean_text(prefer_raw(p("p_endDate"), g("g_end_date"))).alias("_end"),
        clean_text(prefer_raw(p("p_ecMaxContribution"), g("g_eu_contribution"))).alias("_eu"),
        clean_text(g("g_grant_type")).alias("_grant_type"),
        p("p_topic_title").alias("_topic"),
        prefer(p("p_objective"), g("g_abstract")).alias("objective"),
        prefer(p("p_frameworkProgramme"), g("g_programme")).alias("framework_programme"),
        *[clean_text(g(f"g_{landed}")).alias(name) for name, landed in GRANT_ONLY.items()],
        *[clean_text(p(f"p_{landed}")).alias(name) for name, landed in PROJECT_ONLY.items()],
        F.when(clean_text(g("g_project_link")).isNotNull(), g("g_project_link")).alias("_link"),
    )
    return chosen.select(
        "project_id",
        "source",
        "acronym",
        "title",
        "call",
        lenient_timestamp(F.col("_start"), READ_FORMATS, cleaned=True).alias("start_date"),
        lenient_timestamp(F.col("_end"), READ_FORMATS, cleaned=True).alias("end_date"),
        to_number(F.col("_eu"), cleaned=True).alias("eu_contribution"),
        grant_type_from_topic(F.col("_grant_type"), F.col("_topic")).alias("grant_type"),
        "objective",
        "framework_programme",
        *GRANT_ONLY,
        *PROJECT_ONLY,
        F.coalesce(F.col("_link"), project_url(F.col("project_id"), base_url)).alias("project_url"),
    )


def consolidate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile, write the table, print its rows per source tag, and return it."""
    table = consolidated(spark, base_dir)
    target = out_dir or work_dir(spark, "consolidated")
    table.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    counts = provenance_counts(written).collect()
    for row in counts:
        print(f"{row['tag']}: {row['n']} rows")
    return written.select(*CONSOLIDATED_COLUMNS)


def _prefer_sql(a: str, b: str) -> str:
    return f"coalesce({duck.clean(a)}, {duck.clean(b)})"


def _prefer_raw_sql(a: str, b: str) -> str:
    return f"(CASE WHEN {duck.clean(a)} IS NOT NULL THEN {a} ELSE {b} END)"


CONSOLIDATE_CTE = f"""
WITH g AS (
  SELECT * FROM {duck.CURRENT_GRANTS} x
  WHERE EXISTS (SELECT 1 FROM institution_markers m WHERE m.list_name = 'grant_filter'
                AND contains(x.host_institution, m.marker))
), p AS (
  SELECT * FROM {duck.CURRENT_PROJECTS} y
  WHERE EXISTS (SELECT 1 FROM institution_markers m WHERE m.list_name = 'project_filter'
                AND contains(y.org_names, m.marker))
), rec AS (
  SELECT coalesce(g.project_number, p.id) AS project_id,
    CASE WHEN g.project_number IS NOT NULL AND p.id IS NOT NULL THEN 'both'
         WHEN g.project_number IS NOT NULL THEN 'grant_only' ELSE 'project_only' END AS source,
    {_prefer_sql('g.acronym', 'p.acronym')} AS acronym,
    {_prefer_sql('p.title', 'g.project_title')} AS title,
    {_prefer_sql('g.call', 'p.call_identifier')} AS call,
    {duck.timestamp(_prefer_raw_sql('p.startDate', 'g.start_date'))} AS start_date,
    {duck.timestamp(_prefer_raw_sql('p.endDate', 'g.end_date'))} AS end_date,
    {duck.number(_prefer_raw_sql('p.ecMaxContribution', 'g.eu_contribution'))} AS eu_contribution,
    coalesce({duck.clean('g.grant_type')}, {_GRANT_TYPE_CASE}) AS grant_type
  FROM g FULL OUTER JOIN p ON g.project_number = p.id
)"""

CONSOLIDATE_SQL = CONSOLIDATE_CTE + f"\nSELECT {', '.join(CONSOLIDATED_COLUMNS)} FROM rec"


def provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciled rows per source tag, zero counts included, and the total."""
    return provenance_counts(consolidated(spark, base_dir))


PROVENANCE_COUNTS_SQL = (
    CONSOLIDATE_CTE
    + """
SELECT t.tag, (CASE WHEN t.tag = 'total' THEN (SELECT count(*) FROM rec)
                    ELSE (SELECT count(*) FROM rec WHERE source = t.tag) END)::BIGINT AS n
FROM (VALUES ('both'), ('grant_only'), ('project_only'), ('total')) t(tag)
"""
)


# ------------------------------------------------- the consolidation, in steps

# Column order of the consolidated table: identity, people and type, dates and
# money, programme, text, institutions, link.
# The consolidated table in reading order.
RESHAPED_COLUMNS = [
    "project_id", "acronym", "principal_investigator", "title", "grant_type", "start_date", "end_date",
    "call_year", "call", "call_title", "domain", "panel",
    "host_institutions", "org_names", "org_countries", "coordinator_name", "coordinator_short_name",
    "objective", "status", "duration", "eu_contribution", "total_cost",
    "framework_programme", "programme_code", "topic_code", "topic_title", "keywords",
    "country_name", "country_code", "region", "nuts_code", "nuts_name",
    "coordinator_ec_contribution", "coordinator_activity_type",
    "ec_signature_date", "termination_date",
    "source", "rcn", "grant_doi", "project_url",
]


def _filtered_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    markers = read_ordered(spark, base_dir, INSTITUTION_MARKERS)
    grants, projects = _current_sides(spark, base_dir)
    grants = grants.where(matches_any_marker("host_institution", read_markers(markers, "grant_filter")))
    projects = projects.where(matches_any_marker("org_names", read_markers(markers, "project_filter")))
    return grants, projects


def prefix_and_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both filtered sources side by side on the numeric key, columns prefixed.

    Grant columns carry ``g_`` and project columns ``p_``, so equally named
    columns (acronym, title, call year) stay apart until they are coalesced.
    """
    grants, projects = _filtered_sides(spark, base_dir)
    return outer_reconcile(grants, projects, "project_number", "id")


def coalesce_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight preferred/fallback column pairs, chosen before any parsing."""
    rec = prefix_and_key(spark, base_dir)
    g = p = F.col
    return rec.select(
        "project_id",
        "source",
        prefer(g("g_acronym"), p("p_acronym")).alias("acronym"),
        prefer(p("p_title"), g("g_project_title")).alias("title"),
        prefer(p("p_objective"), g("g_abstract")).alias("objective"),
        prefer(p("p_startDate"), g("g_start_date")).alias("start_date"),
        prefer(p("p_endDate"), g("g_end_date")).alias("end_date"),
        prefer(p("p_ecMaxContribution"), g("g_eu_contribution")).alias("eu_contribution"),
        prefer(p("p_frameworkProgramme"), g("g_programme")).alias("framework_programme"),
        prefer(g("g_call"), p("p_call_identifier")).alias("call"),
    )


def reshape_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consolidated table with its columns named and ordered for reading."""
    return consolidated(spark, base_dir).select(*RESHAPED_COLUMNS)


_FILTERED_CTE = CONSOLIDATE_CTE[: CONSOLIDATE_CTE.index(", rec AS (")]

COALESCE_SOURCES_SQL = (
    _FILTERED_CTE
    + f"""
SELECT coalesce(g.project_number, p.id) AS project_id,
  CASE WHEN g.project_number IS NOT NULL AND p.id IS NOT NULL THEN 'both'
       WHEN g.project_number IS NOT NULL THEN 'grant_only' ELSE 'project_only' END AS source,
  {_prefer_sql('g.acronym', 'p.acronym')} AS acronym,
  {_prefer_sql('p.title', 'g.project_title')} AS title,
  {_prefer_sql('p.objective', 'g.abstract')} AS objective,
  {_prefer_sql('p.startDate', 'g.start_date')} AS start_date,
  {_prefer_sql('p.endDate', 'g.end_date')} AS end_date,
  {_prefer_sql('p.ecMaxContribution', 'g.eu_contribution')} AS eu_contribution,
  {_prefer_sql('p.frameworkProgramme', 'g.programme')} AS framework_programme,
  {_prefer_sql('g.call', 'p.call_identifier')} AS call
FROM g FULL OUTER JOIN p ON g.project_number = p.id
"""
)

RESHAPE_COLUMNS_SQL = (
    _FILTERED_CTE
    + f"""
SELECT {', '.join(RESHAPED_COLUMNS)} FROM (SELECT coalesce(g.project_number, p.id) AS project_id,
  CASE WHEN g.project_number IS NOT NULL AND p.id IS NOT NULL THEN 'both'
       WHEN g.project_number IS NOT NULL THEN 'grant_only' ELSE 'project_only' END AS source,
  {_prefer_sql('g.acronym', 'p.acronym')} AS acronym,
  {', '.join(f"{duck.clean('g.' + landed)} AS {name}" for name, landed in GRANT_ONLY.items())},
  {', '.join(f"{duck.clean('p.' + landed)} AS {name}" for name, landed in PROJECT_ONLY.items())},
  {_prefer_sql('p.title', 'g.project_title')} AS title,
  coalesce({duck.clean('g.grant_type')}, {_GRANT_TYPE_CASE}) AS grant_type,
  {duck.timestamp(_prefer_raw_sql('p.startDate', 'g.start_date'))} AS start_date,
  {duck.timestamp(_prefer_raw_sql('p.endDate', 'g.end_date'))} AS end_date,
  {duck.number(_prefer_raw_sql('p.ecMaxContribution', 'g.eu_contribution'))} AS eu_contribution,
  {_prefer_sql('g.call', 'p.call_identifier')} AS call,
  {_prefer_sql('p.frameworkProgramme', 'g.programme')} AS framework_programme,
  {_prefer_sql('p.objective', 'g.abstract')} AS objective,
  CASE WHEN {duck.clean('g.project_link')} IS NOT NULL THEN g.project_link
       ELSE '{DEFAULT_BASE_URL}' || CAST(coalesce(g.project_number, p.id) AS VARCHAR) END AS project_url
FROM g FULL OUTER JOIN p ON g.project_number = p.id)
"""
)
