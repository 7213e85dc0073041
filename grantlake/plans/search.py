"""Search, paging, lookup, facets and export over the enriched view.

The enriched view is built from the landed tables on every call (projects and
grants reduced to their current rows, joined once), and registered as the
temporary view ``enriched`` so SQL users see the latest load.

Saved requests are answered together, not one by one: parsed requests are a
small table that every task gets, and each of their distinct conditions is
tested once on every row, so the view is scanned once for all of them.  Pages and exports are numbered with the distributed ``positions``
ranking, so a request that matches the whole view is still spread over many
tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.institutions import read_markers
from grantlake.operators.conform import current_grants, current_projects
from grantlake.operators.enrich import DEFAULT_BASE_URL, FACETS, SORTABLE, enriched_view
from grantlake.operators.filters import folded_needle, search
from grantlake.operators.matching import first_places, map_matches, pairs, totals
from grantlake.operators.ranking import first_positions, positions
from grantlake.operators.requests import MAX_PAGE_SIZE, REQUEST_COLUMNS, parse_requests
from grantlake.plans import duck
from grantlake.plans.classify import _ERC_CASE, _FAMILY_SQL, _MSCA_CASE
from grantlake.session import work_dir
from grantlake.sources.tables import (
    GRANT_DUMP,
    INSTITUTION_MARKERS,
    PROJECT_EXPORT,
    SEARCH_REQUESTS,
    read_ordered,
    read_table,
)

REAL_SORT = {"ec_max_contribution", "total_cost"}
NUMERIC_SORT = REAL_SORT | {"id", "is_erc", "start_year", "end_year", "call_year"}


def build_enriched(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The enriched view of the landed tables, registered as ``enriched``."""
    view = enriched_export(spark, base_dir, read_table(spark, base_dir, PROJECT_EXPORT), base_url)
    view.createOrReplaceTempView("enriched")
    return view


def enriched_export(
    spark: SparkSession, base_dir: str, export: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """The enriched view of some export rows with all landed grants."""
    grants = current_grants(read_table(spark, base_dir, GRANT_DUMP))
    rules = read_markers(read_ordered(spark, base_dir, INSTITUTION_MARKERS), "view")
    return enriched_view(current_projects(export), grants, rules, base_url)


ENRICHED_COLUMNS = [
    "id", "start_year", "call_year", "is_erc", "erc_pi", "erc_panel",
    "erc_grant_type", "institution", "project_url",
]


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current project with grant columns, match flag and label."""
    return build_enriched(spark, base_dir).select(*ENRICHED_COLUMNS)


# ------------------------------------------------------------ reference SQL

_LABEL_OF_P = f"CASE ({_FAMILY_SQL}) WHEN 'ERC' THEN ({_ERC_CASE}) WHEN 'MSCA' THEN ({_MSCA_CASE}) ELSE ({_FAMILY_SQL}) END"

ENRICHED_CTE = f"""
WITH m AS (
  SELECT institution, marker, row_number() OVER () AS pos
  FROM institution_markers WHERE list_name = 'view'
), firsts AS (SELECT institution, min(pos) AS first_pos FROM m GROUP BY institution),
cp AS (
  SELECT id, {duck.clean('acronym')} AS acronym, {duck.clean('title')} AS title,
    {duck.clean('objective')} AS objective, {duck.clean('keywords')} AS keywords,
    {duck.clean('status')} AS status, {duck.number('totalCost')} AS total_cost,
    {duck.number('ecMaxContribution')} AS ec_max_contribution,
    {duck.date('startDate')} AS start_date,
    year({duck.date('startDate')})::BIGINT AS start_year,
    year({duck.date('endDate')})::BIGINT AS end_year,
    {duck.clean('org_names')} AS org_names,
    {duck.clean('programme_code')} AS programme_code,
    {duck.clean('frameworkProgramme')} AS framework_programme,
    {duck.clean('call_identifier')} AS call_identifier
  FROM {duck.CURRENT_PROJECTS}
), cpl AS (
  SELECT p.*, {_LABEL_OF_P} AS programme_label,
    coalesce(try_cast(nullif(regexp_extract(p.call_identifier, '(20[0-9]{{2}})', 1), '') AS BIGINT), p.start_year) AS p_call_year
  FROM cp AS p
), hits AS (
  SELECT DISTINCT cpl.id, m.institution FROM cpl JOIN m
    ON contains({duck.fold('cpl.org_names')}, {duck.fold('m.marker')})
), inst AS (
  SELECT h.id, string_agg(h.institution, '+' ORDER BY f.first_pos) AS institution
  FROM hits h JOIN firsts f USING (institution) GROUP BY h.id
), cg AS (
  SELECT project_number, {duck.clean('researcher')} AS erc_pi, {duck.clean('panel')} AS erc_panel,
    {duck.clean('domain')} AS erc_domain, {duck.clean('grant_type')} AS erc_grant_type,
    {duck.integer('call_year')} AS erc_call_year
  FROM {duck.CURRENT_GRANTS}
), enriched AS (
  SELECT cpl.id, cpl.acronym, cpl.title, cpl.objective, cpl.keywords, cpl.status, cpl.total_cost,
    cpl.ec_max_contribution, cpl.start_year, cpl.end_year, cpl.programme_code, cpl.framework_programme,
    cpl.call_identifier, cpl.programme_label,
    coalesce(cpl.p_call_year, cg.erc_call_year) AS call_year,
    inst.institution,
    CAST(cg.project_number IS NOT NULL AS INTEGER) AS is_erc,
    cg.erc_pi, cg.erc_panel, cg.erc_domain, cg.erc_grant_type,
    '{DEFAULT_BASE_URL}' || CAST(cpl.id AS VARCHAR) AS project_url
  FROM cpl LEFT JOIN cg ON cpl.id = cg.project_number LEFT JOIN inst ON cpl.id = inst.id
)"""

ENRICHED_VIEW_SQL = ENRICHED_CTE + f"\nSELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched"

_INT_SQL = "'[+-]?[0-9]+'"


def _req_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({duck.clean(x)}, {_INT_SQL}) THEN try_cast({duck.clean(x)} AS BIGINT) END)"


_SORTABLE_SQL = ", ".join(f"'{c}'" for c in SORTABLE)

REQUESTS_CTE = f"""
, rq0 AS (
  SELECT request_id, kind, {duck.clean('q')} AS q, {_req_int('year_from')} AS year_from,
    {_req_int('year_to')} AS year_to,
    CASE WHEN {duck.clean('year_field')} = 'call_year' THEN 'call_year' ELSE 'start_year' END AS year_field,
    coalesce(list_filter(list_transform(programme_labels, lambda x: {duck.clean('x')}), lambda x: x IS NOT NULL),
             []::VARCHAR[]) AS labels,
    {duck.clean('programme')} AS programme, {duck.clean('institution')} AS institution,
    {duck.clean('status')} AS status, {duck.clean('pi')} AS pi, {duck.clean('panel')} AS panel,
    coalesce(lower(erc_only) IN ('1', 'true', 'yes', 'on'), false) AS erc_only,
    {duck.clean('page')} AS page_txt, {_req_int('page')} AS page_int,
    {duck.clean('page_size')} AS size_txt, {_req_int('page_size')} AS size_int,
    CASE WHEN sort IN ({_SORTABLE_SQL}) THEN sort ELSE 'start_year' END AS sort,
    CASE WHEN lower(direction) = 'asc' THEN 'ASC' ELSE 'DESC' END AS direction,
    {_req_int('project_id')} AS project_id
  FROM search_requests
), rq1 AS (
  SELECT *, (page_txt IS NULL OR coalesce(page_int >= 1, false))
        AND (size_txt IS NULL OR coalesce(size_int BETWEEN 1 AND {MAX_PAGE_SIZE}, false)) AS valid
  FROM rq0
), req AS (
  SELECT *, CASE WHEN valid THEN coalesce(page_int, 1) END AS page,
         CASE WHEN valid THEN coalesce(size_int, 25) END AS page_size
  FROM rq1
)"""


def _like(col: str, needle: str) -> str:
    return f"{duck.fold(col)} LIKE '%' || {duck.fold(needle)} || '%'"


MATCHES_CTE = f"""
, matches AS (
  SELECT r.request_id, e.* FROM req r JOIN enriched e ON
    (r.q IS NULL OR {_like('e.title', 'r.q')} OR {_like('e.acronym', 'r.q')}
       OR {_like('e.keywords', 'r.q')} OR {_like('e.objective', 'r.q')})
    AND (r.year_from IS NULL OR (CASE WHEN r.year_field = 'call_year' THEN e.call_year ELSE e.start_year END) >= r.year_from)
    AND (r.year_to IS NULL OR (CASE WHEN r.year_field = 'call_year' THEN e.call_year ELSE e.start_year END) <= r.year_to)
    AND (len(r.labels) = 0 OR list_contains(r.labels, e.programme_label))
    AND (r.programme IS NULL OR {_like('e.programme_label', 'r.programme')} OR {_like('e.programme_code', 'r.programme')}
       OR {_like('e.framework_programme', 'r.programme')} OR {_like('e.call_identifier', 'r.programme')})
    AND (r.institution IS NULL OR e.institution = r.institution)
    AND (r.status IS NULL OR e.status = r.status)
    AND (r.pi IS NULL OR {_like('e.erc_pi', 'r.pi')})
    AND (r.panel IS NULL OR {_like('e.erc_panel', 'r.panel')})
    AND (NOT r.erc_only OR e.is_erc = 1)
)"""

# ------------------------------------------------------------ single filters


def _ids(spark: SparkSession, base_dir: str, **constraints) -> DataFrame:
    return search(build_enriched(spark, base_dir), **constraints).select("id")


def text_search(spark: SparkSession, base_dir: str, q: str | None = None) -> DataFrame:
    """Projects whose title, acronym, keywords or objective contain ``q``."""
    return _ids(spark, base_dir, q=q)


def year_range(
    spark: SparkSession,
    base_dir: str,
    year_from: int | None = None,
    year_to: int | None = None,
    year_field: str = "start_year",
) -> DataFrame:
    """Projects whose start (or call) year lies within optional inclusive bounds."""
    return _ids(spark, base_dir, year_from=year_from, year_to=year_to, year_field=year_field)


def label_in(spark: SparkSession, base_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Projects whose programme label is one of ``labels``; empty keeps all."""
    return _ids(spark, base_dir, labels=labels)


def programme_search(spark: SparkSession, base_dir: str, programme: str | None = None) -> DataFrame:
    """Projects whose label, code, framework or call contain ``programme``."""
    return _ids(spark, base_dir, programme=programme)


def grant_search(spark: SparkSession, base_dir: str, pi: str | None = None, panel: str | None = None) -> DataFrame:
    """Projects whose grant researcher and panel contain the given texts."""
    return _ids(spark, base_dir, pi=pi, panel=panel)


def equality_filter(
    spark: SparkSession, base_dir: str, institution: str | None = None, status: str | None = None
) -> DataFrame:
    """Projects with exactly the given institution label and status."""
    return _ids(spark, base_dir, institution=institution, status=status)


def matched_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects that have a matching grant, whatever their label says."""
    return _ids(spark, base_dir, erc_only=True)


ALL_IDS_SQL = ENRICHED_CTE + "\nSELECT id FROM enriched"
MATCHED_ONLY_SQL = ENRICHED_CTE + "\nSELECT id FROM enriched WHERE is_erc = 1"

# ------------------------------------------------------------ saved requests


def parsed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, base_dir, SEARCH_REQUESTS))


def request_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed filter, page and sort specification of every saved request."""
    return parsed_requests(spark, base_dir).select(*REQUEST_COLUMNS)


REQUEST_PARSE_SQL = (
    "WITH x AS (SELECT 1)"
    + REQUESTS_CTE
    + f"\nSELECT {', '.join(REQUEST_COLUMNS)} FROM req"
)


def _prepared(requests: DataFrame) -> DataFrame:
    """Parsed requests with their search texts folded once, ready to join."""
    return requests.select(
        "request_id",
        "kind",
        "q",
        *folded_needle(F.col("q"), "q"),
        "year_from",
        "year_to",
        "year_field",
        "labels",
        "programme",
        *folded_needle(F.col("programme"), "programme"),
        F.col("institution").alias("r_institution"),
        F.col("status").alias("r_status"),
        "pi",
        *folded_needle(F.col("pi"), "pi"),
        "panel",
        *folded_needle(F.col("panel"), "panel"),
        "erc_only",
        "page",
        "page_size",
        "valid",
        "sort",
        "direction",
    )


FILTER_INPUTS = [
    "title", "acronym", "keywords", "objective", "programme_label", "programme_code",
    "framework_programme", "call_identifier", "erc_pi", "erc_panel", "institution",
    "status", "is_erc", "call_year", "start_year",
]


def _id_type(requests: DataFrame) -> str:
    return requests.schema["request_id"].dataType.simpleString()


def match_requests(view: DataFrame, requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(request, view row) pairs that satisfy each request's combined filter.

    They carry ``request_id`` and the view columns named in ``keep``, ``id``
    always; wide rows are fetched afterwards by id.  The view is read once for
    all requests, which are a parameter table.
    """
    keep = list(dict.fromkeys(["id"] + (keep or [])))
    narrow = view.select(*dict.fromkeys(keep + FILTER_INPUTS))
    kept = ", ".join(f"{x} {narrow.schema[x].dataType.simpleString()}" for x in keep)
    return map_matches(narrow, _prepared(requests), pairs(keep), f"request_id {_id_type(requests)}, {kept}")


def combined_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, id) for every saved request of any kind and every match."""
    view = build_enriched(spark, base_dir)
    return match_requests(view, parsed_requests(spark, base_dir)).select("request_id", "id")


COMBINED_FILTER_SQL = ENRICHED_CTE + REQUESTS_CTE + MATCHES_CTE + "\nSELECT request_id, id FROM matches"


def result_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching rows and pages of every valid saved request."""
    view = build_enriched(spark, base_dir)
    reqs = parsed_requests(spark, base_dir).where(F.col("valid"))
    narrow = view.select("id", *FILTER_INPUTS)
    counts = map_matches(narrow, _prepared(reqs), totals, f"request_id {_id_type(reqs)}, total bigint")
    return page_totals(reqs, counts.groupBy("request_id").agg(F.sum("total").alias("total")))


def page_totals(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Matches and pages of every request, those without matches included."""
    out = requests.select("request_id", "page_size").join(counts, "request_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    pages = F.ceil(total / F.col("page_size")).cast("bigint")
    return out.select("request_id", total.alias("total"), "page_size", pages.alias("pages"))


RESULT_COUNT_SQL = (
    ENRICHED_CTE
    + REQUESTS_CTE
    + MATCHES_CTE
    + """
SELECT r.request_id, coalesce(c.total, 0)::BIGINT AS total, r.page_size,
       ceil(coalesce(c.total, 0) / r.page_size)::BIGINT AS pages
FROM req r LEFT JOIN (SELECT request_id, count(*) AS total FROM matches GROUP BY request_id) c
  ON r.request_id = c.request_id
WHERE r.valid
"""
)


def with_sort_keys(df: DataFrame, sort: Column) -> DataFrame:
    """Project a per-request sort column into a whole, a real and a text key.

    Only one of them is set per request; projecting them once keeps the sort
    expressions small.  Whole numbers keep all their digits.
    """
    def key(names: list[str], dtype: str) -> Column:
        return F.coalesce(*[F.when(sort == c, F.col(c).cast(dtype)) for c in names])

    return df.withColumns({
        "_int_key": key([c for c in SORTABLE if c in NUMERIC_SORT - REAL_SORT], "bigint"),
        "_real_key": key([c for c in SORTABLE if c in REAL_SORT], "double"),
        "_text_key": key([c for c in SORTABLE if c not in NUMERIC_SORT], "string"),
    })


SORT_KEYS = ["_int_key", "_real_key", "_text_key"]


def _sort_keys(direction: Column) -> list[Column]:
    """Order for ``with_sort_keys`` rows: the direction picks the active keys.

    One sort serves requests with different orders; NULLs are lowest; ties go
    to the higher id.
    """
    asc = direction == "ASC"
    return [
        *[F.when(asc, F.col(c)).asc_nulls_first() for c in SORT_KEYS],
        *[F.when(~asc, F.col(c)).desc_nulls_last() for c in SORT_KEYS],
        F.col("id").desc(),
    ]


def search_batch(spark: SparkSession, base_dir: str, totals_dir: str | None = None) -> DataFrame:
    """Ordered project ids of the requested page of every valid search request.

    The matches and pages of every request are written to ``totals_dir``.
    """
    view = build_enriched(spark, base_dir)
    reqs = parsed_requests(spark, base_dir).where((F.col("kind") == "search") & F.col("valid"))
    # No table has so many rows that a page beyond this number could have any.
    page = F.least("page", F.lit(1 << 50))
    ends = ((page - 1) * F.col("page_size")).alias("first"), (page * F.col("page_size")).alias("last")
    asked = _prepared(reqs).select("*", F.concat_ws(" ", "sort", "direction").alias("place_column"), *ends)
    placed = with_places(view, reqs.select("sort", "direction").distinct())
    schema = f"request_id {_id_type(reqs)}, id bigint, place bigint, total bigint"
    ranked = positions(map_matches(placed, asked, first_places, schema), ["request_id"], [F.col("place")])
    counts = ranked.groupBy("request_id").agg(F.sum("total").alias("total"))
    page_totals(reqs, counts).write.mode("errorifexists").parquet(totals_dir or work_dir(spark, "search_totals"))
    shown = ranked.join(F.broadcast(asked.select("request_id", "first", "last")), "request_id")
    shown = shown.where((F.col("position") > F.col("first")) & (F.col("position") <= F.col("last")))
    return shown.select("request_id", "position", "id")


def with_places(view: DataFrame, orders: DataFrame) -> DataFrame:
    """What requests are matched by, and each row's place in every order of ``orders`` (sort, direction).

    There are at most two orders for each sortable column.
    """
    keyed = with_sort_keys(view.select(*SORTABLE).crossJoin(F.broadcast(orders)), F.col("sort"))
    order = F.concat_ws(" ", "sort", "direction")
    ranked = positions(keyed.select(order.alias("order"), "direction", *SORT_KEYS, "id"), ["order"], _sort_keys(F.col("direction")))
    names = [x[0] for x in orders.select(order).collect()]
    places = ranked.groupBy("id").agg(F.lit(0).alias("_none"), *(F.max(F.when(F.col("order") == x, F.col("position"))).alias(x) for x in names))
    return view.select("id", *FILTER_INPUTS).join(places.drop("_none"), "id")


_SQL_NUM = "CASE r_sort " + " ".join(
    f"WHEN '{c}' THEN CAST({c} AS DOUBLE)" for c in SORTABLE if c in NUMERIC_SORT
) + " END"
_SQL_TXT = "CASE r_sort " + " ".join(f"WHEN '{c}' THEN {c}" for c in SORTABLE if c not in NUMERIC_SORT) + " END"

_MATCHES_WITH_SORT = """
, ms AS (
  SELECT m.*, r.sort AS r_sort, r.direction AS r_dir, r.page AS r_page, r.page_size AS r_size, r.kind AS r_kind,
         r.valid AS r_valid
  FROM matches m JOIN req r USING (request_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY
      CASE WHEN r_dir = 'ASC' THEN {num} END ASC NULLS FIRST,
      CASE WHEN r_dir = 'ASC' THEN {txt} END ASC NULLS FIRST,
      CASE WHEN r_dir = 'DESC' THEN {num} END DESC NULLS LAST,
      CASE WHEN r_dir = 'DESC' THEN {txt} END DESC NULLS LAST,
      id DESC) AS position
  FROM ms WHERE r_kind = 'search' AND r_valid
)""".format(num=_SQL_NUM, txt=_SQL_TXT)

SEARCH_BATCH_SQL = (
    ENRICHED_CTE
    + REQUESTS_CTE
    + MATCHES_CTE
    + _MATCHES_WITH_SORT
    + """
SELECT request_id, position::BIGINT AS position, id FROM ranked
WHERE position > (r_page - 1) * r_size AND position <= r_page * r_size
"""
)


def point_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched row of each saved lookup request's project id, or nothing."""
    view = build_enriched(spark, base_dir)
    reqs = parsed_requests(spark, base_dir).where(
        (F.col("kind") == "lookup") & F.col("project_id").isNotNull()
    )
    hit = reqs.select("request_id", "project_id").join(
        view.select("id", "acronym", "title", "is_erc"), F.col("project_id") == F.col("id"), "inner"
    )
    return hit.select("request_id", "id", "acronym", "title", "is_erc")


POINT_LOOKUP_SQL = (
    ENRICHED_CTE
    + REQUESTS_CTE
    + """
SELECT r.request_id, e.id, e.acronym, e.title, e.is_erc
FROM req r JOIN enriched e ON r.project_id = e.id WHERE r.kind = 'lookup'
"""
)

# ------------------------------------------------------------ pages and order


def numbered(rows: DataFrame, sort: str = "start_year", direction: str = "desc") -> DataFrame:
    """Rows with their ``position`` by a sortable column (else start year): NULLs lowest, ties by id descending."""
    key = F.col(sort if sort in SORTABLE else "start_year")
    first = key.asc_nulls_first() if str(direction).lower() == "asc" else key.desc_nulls_last()
    return positions(rows, [], [first, F.col("id").desc()])


def page_bounds(page: int, page_size: int) -> tuple[int, int]:
    """First and last position of a page; a size outside 1 to ``MAX_PAGE_SIZE`` is brought inside."""
    size = max(1, min(int(page_size), MAX_PAGE_SIZE))
    last = max(1, int(page)) * size
    return last - size + 1, last


def result_page(
    spark: SparkSession,
    base_dir: str,
    page: int = 1,
    page_size: int = 25,
    sort: str = "start_year",
    direction: str = "desc",
    **constraints,
) -> DataFrame:
    """One page of the projects that match a search (see ``filters.search``), sorted by an allowed column."""
    sort = sort if sort in SORTABLE else "start_year"
    hits = search(build_enriched(spark, base_dir), **constraints)
    ranked = numbered(hits.select(*dict.fromkeys(["id", sort])), sort, direction)
    chosen = ranked.where(F.col("position").between(*page_bounds(page, page_size)))
    return chosen.select("position", "id", F.col(sort).cast("string").alias("sort_value"))


RESULT_PAGE_SQL = (
    ENRICHED_CTE
    + """
SELECT position, id, sort_value FROM (
  SELECT row_number() OVER (ORDER BY start_year DESC NULLS LAST, id DESC)::BIGINT AS position, id,
         CAST(start_year AS VARCHAR) AS sort_value
  FROM enriched) WHERE position <= 25
"""
)


def sorted_result(spark: SparkSession, base_dir: str, **constraints) -> DataFrame:
    """Every project that matches a search, newest start year first, ties by id descending, numbered."""
    hits = search(build_enriched(spark, base_dir), **constraints)
    return numbered(hits.select("id", "start_year")).select("position", "id", "start_year")


SORTED_RESULT_SQL = (
    ENRICHED_CTE
    + """
SELECT row_number() OVER (ORDER BY start_year DESC NULLS LAST, id DESC)::BIGINT AS position, id, start_year
FROM enriched
"""
)


def filtered_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every enriched column of each saved export request's matches.

    Each request gets its own folder ``request_id=<n>`` of Parquet part
    files, rows in newest-start-year-first order; a request without matches
    gets an empty folder that still carries the full schema.  Returns the
    (request_id, position, id) numbering of the written rows.
    """
    view = build_enriched(spark, base_dir)
    reqs = parsed_requests(spark, base_dir).where(F.col("kind") == "export")
    matches = match_requests(view, reqs, ["start_year"]).select("request_id", "id", "start_year")
    ranked = positions(matches, ["request_id"], [F.col("start_year").desc_nulls_last(), F.col("id").desc()])
    target = out_dir or work_dir(spark, "filtered_export")
    rows = ranked.select("request_id", "position", "id").join(view, "id", "inner")
    write_exports(rows, reqs.select("request_id"), view.columns, target)
    return ranked.select("request_id", "position", "id")


def write_exports(rows: DataFrame, requests: DataFrame, columns: list[str], target: str) -> None:
    """One folder per request in a new folder; ordered rows; empty requests keep the schema.

    Rows are range-partitioned by (request, position), so a request that
    matches most of the view is written by many tasks, and part files follow
    the export order.  An empty table is written once and copied to the
    requests without matches.
    """
    spark = rows.sparkSession
    (
        rows.repartitionByRange("request_id", "position")
        .sortWithinPartitions("request_id", "position")
        .select("request_id", "position", *columns)
        .write.mode("errorifexists")
        .partitionBy("request_id")
        .parquet(target)
    )
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    empty = work_dir(spark, "empty_export")
    spark.createDataFrame([], rows.select("position", *columns).schema).write.parquet(empty)
    source = hadoop.Path(empty)
    unanswered = requests.join(rows.select("request_id").distinct(), "request_id", "left_anti")
    for row in unanswered.toLocalIterator():
        copy = hadoop.Path(target, f"request_id={row['request_id']}")
        hadoop.FileUtil.copy(source.getFileSystem(conf), source, copy.getFileSystem(conf), copy, False, conf)


FILTERED_EXPORT_SQL = (
    ENRICHED_CTE
    + REQUESTS_CTE
    + MATCHES_CTE
    + """
SELECT m.request_id, row_number() OVER (PARTITION BY m.request_id ORDER BY m.start_year DESC NULLS LAST, m.id DESC)::BIGINT
       AS position, m.id
FROM matches m JOIN req r USING (request_id) WHERE r.kind = 'export'
"""
)

# ------------------------------------------------------------------ alerts


def search_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects that began or ceased to match a saved search with the newest export file.

    Only projects in that file can change sides, so only they are matched,
    with and without its rows.
    """
    export = read_table(spark, base_dir, PROJECT_EXPORT)
    newest = export.agg(F.max_by("source_file", "batch_no")).first()[0]
    fresh = F.col("source_file") == F.lit(newest)
    touched = export.join(export.where(fresh).select("id").distinct(), "id", "left_semi")
    requests = parsed_requests(spark, base_dir).where(F.col("kind") == "search")

    def matches(rows: DataFrame, after: bool) -> DataFrame:
        found = match_requests(enriched_export(spark, base_dir, rows), requests)
        return found.select("request_id", "id", F.lit(after).alias("after"))

    sides = matches(touched, True).unionByName(matches(touched.where(~fresh), False))
    changed = sides.groupBy("request_id", "id").agg(F.every("after").alias("always"), F.some("after").alias("ever"))
    return changed.where(F.col("always") == F.col("ever")).select(
        "request_id", "id", F.when(F.col("always"), "new").otherwise("gone").alias("change")
    )


# ------------------------------------------------------------------ facets


def facet_table(view: DataFrame, facets: list[str] = FACETS) -> DataFrame:
    """Distinct non-empty (facet, value) pairs of the view, one scan, ranked."""
    unknown = [f for f in facets if f not in FACETS]
    if unknown:
        raise ValueError(f"not a facet column: {unknown}")
    long = view.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets])
        ).alias("kv")
    ).select("kv.facet", "kv.value")
    distinct = long.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return positions(distinct, ["facet"], [F.col("value").asc()], name="rank")


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct non-empty values of the eight facet columns."""
    return facet_table(build_enriched(spark, base_dir)).select("facet", "value", "rank")


FACET_VALUES_SQL = (
    ENRICHED_CTE
    + """
, longf AS (
  SELECT DISTINCT facet, value FROM (
    SELECT 'institution' AS facet, institution AS value FROM enriched
    UNION ALL SELECT 'status', status FROM enriched
    UNION ALL SELECT 'programme_label', programme_label FROM enriched
    UNION ALL SELECT 'programme_code', programme_code FROM enriched
    UNION ALL SELECT 'framework_programme', framework_programme FROM enriched
    UNION ALL SELECT 'erc_panel', erc_panel FROM enriched
    UNION ALL SELECT 'erc_domain', erc_domain FROM enriched
    UNION ALL SELECT 'erc_grant_type', erc_grant_type FROM enriched)
  WHERE value IS NOT NULL AND value <> '')
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value)::BIGINT AS rank FROM longf
"""
)


def label_groups(labels: DataFrame, text: str = "") -> DataFrame:
    """Group labels as ERC, MSCA or Other; keep those containing ``text``."""
    lab = F.col("label")
    group = (
        F.when((lab == "ERC") | lab.startswith("ERC "), F.lit("ERC"))
        .when((lab == "MSCA") | lab.startswith("MSCA "), F.lit("MSCA"))
        .otherwise(F.lit("Other"))
    )
    display = F.when(F.length(lab) > 55, F.concat(F.substring(lab, 1, 52), F.lit("…"))).otherwise(lab)
    out = labels.select(lab, group.alias("group_name"), display.alias("display"))
    if text:
        out = out.where(F.lower(lab).contains(text.lower()))
    return out


def facet_groups(spark: SparkSession, base_dir: str, f: str = "") -> DataFrame:
    """Distinct programme labels of current projects, grouped and narrowed."""
    cur = current_projects(read_table(spark, base_dir, PROJECT_EXPORT))
    labels = cur.select(F.col("programme_label").alias("label")).where(
        F.col("label").isNotNull() & (F.col("label") != "")
    ).distinct()
    return label_groups(labels, f)


FACET_GROUPS_SQL = (
    ENRICHED_CTE
    + """
SELECT label,
  CASE WHEN label = 'ERC' OR starts_with(label, 'ERC ') THEN 'ERC'
       WHEN label = 'MSCA' OR starts_with(label, 'MSCA ') THEN 'MSCA' ELSE 'Other' END AS group_name,
  CASE WHEN length(label) > 55 THEN substring(label, 1, 52) || '…' ELSE label END AS display
FROM (SELECT DISTINCT programme_label AS label FROM enriched WHERE programme_label IS NOT NULL AND programme_label <> '')
"""
)

# ---------------------------------------------------------------- coverage


def coverage(projects_keys: DataFrame, grant_keys: DataFrame) -> DataFrame:
    """One row: distinct project ids, how many have a grant, and the rate."""
    ids = projects_keys.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
    keys = grant_keys.select(F.col("project_number").alias("id")).where(F.col("id").isNotNull()).distinct()
    flagged = ids.join(keys.withColumn("_hit", F.lit(1)), "id", "left")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("projects"), F.count(F.col("_hit")).alias("matched")
    )
    rate = F.when(F.col("projects") > 0, F.col("matched") / F.col("projects"))
    return agg.select(
        F.col("projects").cast("bigint"), F.col("matched").cast("bigint"), rate.cast("double").alias("rate")
    )


def enrichment_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current projects there are and how many have a grant."""
    return coverage(read_table(spark, base_dir, PROJECT_EXPORT), read_table(spark, base_dir, GRANT_DUMP))


ENRICHMENT_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM project_export WHERE id IS NOT NULL),
keys AS (SELECT DISTINCT project_number FROM grant_dump WHERE project_number IS NOT NULL)
SELECT count(*)::BIGINT AS projects, count(k.project_number)::BIGINT AS matched,
       CASE WHEN count(*) > 0 THEN count(k.project_number) / count(*) END::DOUBLE AS rate
FROM ids LEFT JOIN keys k ON ids.id = k.project_number
"""

# ---------------------------------------------------------------- preview


def table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten export rows by (batch, line), first eight columns as text."""
    exp = read_table(spark, base_dir, PROJECT_EXPORT)
    cols = exp.columns[:8]
    order = [F.col("batch_no").asc(), F.col("row_no").asc()]
    top = first_positions(exp.select(*cols), order, 10, name="line")

    def text(c: str) -> Column:
        dtype = dict(exp.dtypes)[c]
        if dtype.startswith("timestamp"):
            v = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        else:
            v = F.col(c).cast("string")
        return F.coalesce(v, F.lit("")).alias(c)

    return top.select(F.col("line").cast("int").alias("line"), *[text(c) for c in cols])


TABLE_PREVIEW_SQL = """
SELECT line::INTEGER AS line, coalesce(source_file, '') AS source_file, coalesce(CAST(batch_no AS VARCHAR), '') AS batch_no,
  coalesce(CAST(row_no AS VARCHAR), '') AS row_no, coalesce(strftime(exported_at, '%Y-%m-%d %H:%M:%S'), '') AS exported_at,
  coalesce(CAST(id AS VARCHAR), '') AS id, coalesce(rcn, '') AS rcn, coalesce(contenttype, '') AS contenttype,
  coalesce(language, '') AS language
FROM (SELECT *, row_number() OVER (ORDER BY batch_no, row_no) AS line FROM project_export) WHERE line <= 10
"""


# ---------------------------------------------------------------- flagship


def matched_recent_at(
    spark: SparkSession, base_dir: str, institution: str = "KUN", since_year: int = 2024
) -> DataFrame:
    """Projects with a grant, starting in ``since_year`` or later, at one institution.

    The everyday question of the search page, answered over the whole view
    and numbered newest first.
    """
    hits = search(build_enriched(spark, base_dir), erc_only=True, year_from=since_year, institution=institution).select(
        "id", "acronym", "title", "start_year", "institution", "erc_pi", "erc_panel"
    )
    ranked = positions(hits, [], [F.col("start_year").desc_nulls_last(), F.col("id").desc()])
    return ranked.select("position", "id", "acronym", "title", "start_year", "institution", "erc_pi", "erc_panel")


MATCHED_RECENT_AT_SQL = (
    ENRICHED_CTE
    + """
SELECT row_number() OVER (ORDER BY start_year DESC NULLS LAST, id DESC)::BIGINT AS position,
       id, acronym, title, start_year, institution, erc_pi, erc_panel
FROM enriched WHERE is_erc = 1 AND start_year >= 2024 AND institution = 'KUN'
"""
)
