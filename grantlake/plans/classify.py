"""Classification and cleaning jobs over the landed export and dump tables.

Each job reads the landed tables from a folder, applies one rule of the
conform step to the whole table and returns the result.  The rules are the
Column expressions of ``grantlake.functions``; the jobs only choose inputs
(distinct raw values, or current rows) and name the outputs.  Each job that
can state its result in SQL keeps that SQL next to it, as a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.dates import LOAD_FORMATS, READ_FORMATS, lenient_date, lenient_timestamp, year_of
from grantlake.functions.institutions import institution_label, matches_any_marker, read_markers
from grantlake.functions.numbers import DECIMAL_PATTERN, is_integer_text, to_integer, to_number
from grantlake.functions.programme import (
    CALL_KEYWORDS,
    ERC_GRANT_TOKENS,
    MSCA_DN_TOKENS,
    MSCA_PF_TOKENS,
    PROGRAMME_PREFIXES,
    call_token_list,
    call_tokens as call_tokens_expr,
    call_year as call_year_expr,
    call_year_boundary as call_year_boundary_expr,
    erc_sublabel as erc_sublabel_expr,
    msca_sublabel as msca_sublabel_expr,
    programme_family as programme_family_expr,
    programme_label as programme_label_expr,
)
from grantlake.functions.text import clean_text
from grantlake.operators.conform import conform_projects as conform_rows
from grantlake.operators.conform import current_grants, current_projects
from grantlake.operators.dedupe import drop_null_keys as keep_keyed
from grantlake.operators.dedupe import last_per_key
from grantlake.operators.enrich import DEFAULT_BASE_URL
from grantlake.plans import duck
from grantlake.session import work_dir
from grantlake.sources.tables import (
    GRANT_DUMP,
    INSTITUTION_MARKERS,
    PROJECT_EXPORT,
    read_ordered,
    read_table,
    table_path,
)

# ---------------------------------------------------------------- call tokens


def call_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted set of upper-case alphanumeric tokens of every distinct call."""
    calls = read_table(spark, base_dir, PROJECT_EXPORT).select(
        clean_text("call_identifier").alias("call_identifier")
    ).distinct()
    return calls.select("call_identifier", call_tokens_expr("call_identifier").alias("tokens"))


_DISTINCT_CALLS = f"(SELECT DISTINCT {duck.clean('call_identifier')} AS call_identifier FROM project_export)"

CALL_TOKENS_SQL = f"""
SELECT call_identifier, list_sort(list_distinct({duck.tokens_list('call_identifier')})) AS tokens
FROM {_DISTINCT_CALLS}
"""

# ----------------------------------------------------------- programme family

_PAIRS_SQL = (
    f"(SELECT DISTINCT {duck.clean('programme_code')} AS programme_code, "
    f"{duck.clean('call_identifier')} AS call_identifier FROM project_export)"
)


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_PREFIX_VALUES = ", ".join(f"({_sql_str(k)}, {_sql_str(v)})" for k, v in PROGRAMME_PREFIXES.items())
_KEYWORD_VALUES = ", ".join(
    f"({i}, {_sql_str(k)}, {_sql_str(v)})" for i, (k, v) in enumerate(CALL_KEYWORDS)
)

_FAMILY_SQL = f"""
coalesce(
  (SELECT label FROM (VALUES {_PREFIX_VALUES}) AS px(prefix, label)
   WHERE starts_with(rtrim(p.programme_code, '.'), px.prefix)
   ORDER BY length(px.prefix) DESC LIMIT 1),
  (SELECT label FROM (VALUES {_KEYWORD_VALUES}) AS kw(pos, keyword, label)
   WHERE contains(upper(p.call_identifier), kw.keyword)
   ORDER BY kw.pos LIMIT 1),
  nullif(regexp_extract(p.programme_code, '^([^.-]*)', 1), '')
)"""

_ERC_CASE = (
    "CASE "
    + " ".join(
        f"WHEN list_contains({duck.tokens_list('p.call_identifier')}, {_sql_str(t)}) THEN {_sql_str(lbl)}"
        for t, lbl in ERC_GRANT_TOKENS
    )
    + " ELSE 'ERC' END"
)
_MSCA_CASE = (
    f"CASE WHEN list_has_any({duck.tokens_list('p.call_identifier')}, "
    f"[{', '.join(_sql_str(t) for t in MSCA_DN_TOKENS)}]) THEN 'MSCA DN' "
    f"WHEN list_has_any({duck.tokens_list('p.call_identifier')}, "
    f"[{', '.join(_sql_str(t) for t in MSCA_PF_TOKENS)}]) THEN 'MSCA PF' ELSE 'MSCA' END"
)


def _distinct_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROJECT_EXPORT).select(
        clean_text("programme_code").alias("programme_code"),
        clean_text("call_identifier").alias("call_identifier"),
    ).distinct()


def programme_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coarse funding family of every distinct (programme code, call) pair."""
    pairs = _distinct_pairs(spark, base_dir)
    return pairs.select(
        "programme_code",
        "call_identifier",
        programme_family_expr("programme_code", "call_identifier").alias("family"),
    )


PROGRAMME_FAMILY_SQL = f"""
SELECT p.programme_code, p.call_identifier, {_FAMILY_SQL} AS family
FROM {_PAIRS_SQL} AS p
"""


def erc_sublabel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frontier-research grant type of every distinct call, from whole tokens."""
    calls = read_table(spark, base_dir, PROJECT_EXPORT).select(
        clean_text("call_identifier").alias("call_identifier")
    ).distinct()
    return calls.select(
        "call_identifier", erc_sublabel_expr(call_token_list("call_identifier")).alias("sublabel")
    )


ERC_SUBLABEL_SQL = f"SELECT p.call_identifier, {_ERC_CASE} AS sublabel FROM {_DISTINCT_CALLS} AS p"


def msca_sublabel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fellowship action type of every distinct call, from whole tokens."""
    calls = read_table(spark, base_dir, PROJECT_EXPORT).select(
        clean_text("call_identifier").alias("call_identifier")
    ).distinct()
    return calls.select(
        "call_identifier", msca_sublabel_expr(call_token_list("call_identifier")).alias("sublabel")
    )


MSCA_SUBLABEL_SQL = f"SELECT p.call_identifier, {_MSCA_CASE} AS sublabel FROM {_DISTINCT_CALLS} AS p"


def programme_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme label of every distinct (code, call) pair: family, refined."""
    pairs = _distinct_pairs(spark, base_dir)
    return pairs.select(
        "programme_code",
        "call_identifier",
        programme_label_expr("programme_code", "call_identifier").alias("programme_label"),
    )


PROGRAMME_LABEL_SQL = f"""
SELECT programme_code, call_identifier,
  CASE family WHEN 'ERC' THEN erc WHEN 'MSCA' THEN msca ELSE family END AS programme_label
FROM (SELECT p.programme_code, p.call_identifier, {_FAMILY_SQL} AS family,
             {_ERC_CASE} AS erc, {_MSCA_CASE} AS msca
      FROM {_PAIRS_SQL} AS p)
"""

# ------------------------------------------------------------------ call year


def _current_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_per_key(read_table(spark, base_dir, PROJECT_EXPORT), "id", ["batch_no", "row_no"])


def call_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call year of every current project: first '20dd' in the call, else start year."""
    cur = _current_export(spark, base_dir)
    call = clean_text("call_identifier")
    start_year = year_of("startDate", LOAD_FORMATS)
    return cur.select("id", call.alias("call_identifier"), call_year_expr(call, start_year).alias("call_year"))


_START_YEAR_SQL = f"year({duck.timestamp('startDate', with_t=False)})"

CALL_YEAR_SQL = f"""
SELECT id, {duck.clean('call_identifier')} AS call_identifier,
  coalesce(try_cast(nullif(regexp_extract({duck.clean('call_identifier')}, '(20[0-9]{{2}})', 1), '') AS BIGINT),
           {_START_YEAR_SQL}) AS call_year
FROM {duck.CURRENT_PROJECTS}
"""


def call_year_boundary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call year of every current project from the first token that is a year."""
    cur = _current_export(spark, base_dir)
    call = clean_text("call_identifier")
    start_year = year_of("startDate", LOAD_FORMATS)
    return cur.select(
        "id", call.alias("call_identifier"), call_year_boundary_expr(call, start_year).alias("call_year")
    )


CALL_YEAR_BOUNDARY_SQL = f"""
SELECT id, {duck.clean('call_identifier')} AS call_identifier,
  coalesce(try_cast(list_filter({duck.tokens_list(duck.clean('call_identifier'))},
                                lambda t: regexp_full_match(t, '20[0-9]{{2}}'))[1] AS BIGINT),
           {_START_YEAR_SQL}) AS call_year
FROM {duck.CURRENT_PROJECTS}
"""

# ---------------------------------------------------------- institution label


def institution_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker institutions found in each current project's organisation names."""
    rules = read_markers(read_ordered(spark, base_dir, INSTITUTION_MARKERS), "view")
    cur = _current_export(spark, base_dir)
    return cur.select("id", institution_label(clean_text("org_names"), rules).alias("institution"))


INSTITUTION_CLASS_SQL = f"""
WITH m AS (
  SELECT institution, marker, row_number() OVER () AS pos
  FROM institution_markers WHERE list_name = 'view'
), firsts AS (
  SELECT institution, min(pos) AS first_pos FROM m GROUP BY institution
), cur AS (SELECT id, {duck.clean('org_names')} AS org_names FROM {duck.CURRENT_PROJECTS}),
hits AS (
  SELECT DISTINCT cur.id, m.institution
  FROM cur JOIN m ON contains({duck.fold('cur.org_names')}, {duck.fold('m.marker')})
), labels AS (
  SELECT h.id, string_agg(h.institution, '+' ORDER BY f.first_pos) AS institution
  FROM hits h JOIN firsts f USING (institution) GROUP BY h.id
)
SELECT cur.id, labels.institution FROM cur LEFT JOIN labels USING (id)
"""

# ------------------------------------------------------------- grant type fill

# Keywords tried case-insensitively in a topic title, in order, and the grant
# type each gives when the grant itself names none.
GRANT_TYPE_KEYWORDS: list[tuple[str, str]] = [
    ("Proof of Concept", "Proof of Concept"),
    ("Synergy", "Synergy Grants"),
    ("Consolidator", "Consolidator Grants"),
    ("Advanced", "Advanced Grants"),
    ("Starting", "Starting Grants"),
]


def grant_type_from_topic(grant_type, topic_title):
    """The grant type when present, else the first keyword found in the topic."""
    lowered = F.lower(topic_title)
    inferred = None
    for keyword, label in GRANT_TYPE_KEYWORDS:
        cond = lowered.contains(F.lit(keyword.lower()))
        inferred = F.when(cond, F.lit(label)) if inferred is None else inferred.when(cond, F.lit(label))
    return F.coalesce(grant_type, inferred)


def grant_type_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant type of every current project, filled from its topic title."""
    cur = _current_export(spark, base_dir).select("id", "topic_title")
    grants = last_per_key(
        read_table(spark, base_dir, GRANT_DUMP), "project_number", ["dump_file", "row_no"]
    ).select("project_number", clean_text("grant_type").alias("grant_type"))
    joined = cur.join(grants, cur["id"] == grants["project_number"], "left")
    return joined.select("id", grant_type_from_topic(F.col("grant_type"), F.col("topic_title")).alias("grant_type"))


_GRANT_TYPE_CASE = (
    "CASE "
    + " ".join(
        f"WHEN contains(lower(p.topic_title), {_sql_str(k.lower())}) THEN {_sql_str(v)}"
        for k, v in GRANT_TYPE_KEYWORDS
    )
    + " END"
)

GRANT_TYPE_FILL_SQL = f"""
SELECT p.id, coalesce({duck.clean('g.grant_type')}, {_GRANT_TYPE_CASE}) AS grant_type
FROM {duck.CURRENT_PROJECTS} AS p LEFT JOIN {duck.CURRENT_GRANTS} AS g ON p.id = g.project_number
"""

# ------------------------------------------------------------------- dates


def lenient_date_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw date text of the export, read as a date and a timestamp."""
    exp = read_table(spark, base_dir, PROJECT_EXPORT)
    raw = (
        exp.select(F.col("startDate").alias("raw"))
        .union(exp.select(F.col("endDate").alias("raw")))
        .union(exp.select(F.col("contentUpdateDate").alias("raw")))
        .distinct()
    )
    return raw.select(
        "raw",
        lenient_date("raw", READ_FORMATS).alias("as_date"),
        lenient_timestamp("raw", READ_FORMATS).alias("as_timestamp"),
    )


LENIENT_DATE_SQL = f"""
SELECT raw, {duck.date('raw', with_t=True)} AS as_date, {duck.timestamp('raw', with_t=True)} AS as_timestamp
FROM (SELECT startDate AS raw FROM project_export UNION SELECT endDate FROM project_export
      UNION SELECT contentUpdateDate FROM project_export)
"""


def year_of_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year of every distinct raw start date."""
    raw = read_table(spark, base_dir, PROJECT_EXPORT).select(F.col("startDate").alias("raw")).distinct()
    return raw.select("raw", year_of("raw", READ_FORMATS).alias("year"))


YEAR_OF_SQL = f"""
SELECT raw, year({duck.timestamp('raw', with_t=True)})::BIGINT AS year
FROM (SELECT DISTINCT startDate AS raw FROM project_export)
"""

# ------------------------------------------------------------ scalar cleaning


def clean_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned text and integer reading of every distinct duration and status cell."""
    exp = read_table(spark, base_dir, PROJECT_EXPORT)
    raw = (
        exp.select(F.lit("duration").alias("column_name"), F.col("duration").alias("raw"))
        .union(exp.select(F.lit("status"), F.col("status")))
        .distinct()
    )
    return raw.select(
        "column_name",
        "raw",
        clean_text("raw").alias("clean_text"),
        to_integer("raw").alias("as_integer"),
    )


CLEAN_SCALAR_SQL = f"""
SELECT column_name, raw, {duck.clean('raw')} AS clean_text, {duck.integer('raw')} AS as_integer
FROM (SELECT DISTINCT 'duration' AS column_name, duration AS raw FROM project_export
      UNION SELECT DISTINCT 'status', status FROM project_export)
"""


def to_number_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw money text of grants and projects, read as a number."""
    g = read_table(spark, base_dir, GRANT_DUMP).select(F.col("eu_contribution").alias("raw"))
    p = read_table(spark, base_dir, PROJECT_EXPORT).select(F.col("totalCost").alias("raw"))
    raw = g.union(p).distinct()
    return raw.select("raw", to_number("raw").alias("value"))


TO_NUMBER_SQL = f"""
SELECT raw, {duck.number('raw')} AS value
FROM (SELECT eu_contribution AS raw FROM grant_dump UNION SELECT totalCost FROM project_export)
"""

# ------------------------------------------------------------------- links


def grant_project_url(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Project URL of every current grant: its own link, or one built from the key."""
    cur = last_per_key(read_table(spark, base_dir, GRANT_DUMP), "project_number", ["dump_file", "row_no"])
    built = F.concat(F.lit(base_url), F.col("project_number").cast("string"))
    own = F.when(clean_text("project_link").isNotNull(), F.col("project_link"))
    return cur.select("project_number", F.coalesce(own, built).alias("url"))


PROJECT_URL_SQL = f"""
SELECT project_number,
  CASE WHEN {duck.clean('project_link')} IS NOT NULL THEN project_link
       ELSE '{DEFAULT_BASE_URL}' || CAST(project_number AS VARCHAR) END AS url
FROM {duck.CURRENT_GRANTS}
"""

# ---------------------------------------------------------------- keyless rows


def drop_null_keys(spark: SparkSession, base_dir: str, keyed_dir: str | None = None) -> DataFrame:
    """Rows each source loses to a missing key.

    The kept rows are written under ``keyed_dir`` as landed tables, which
    loads can read.
    """
    keyed_dir = keyed_dir or work_dir(spark, "keyed")
    out = None
    for source, key in ((PROJECT_EXPORT, "id"), (GRANT_DUMP, "project_number")):
        df = read_table(spark, base_dir, source)
        keep_keyed(df, key).write.mode("errorifexists").parquet(table_path(keyed_dir, source))
        counts = df.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count(F.col(key)).alias("rows_kept"),
        ).select(
            F.lit(source).alias("source"),
            "rows_in",
            "rows_kept",
            (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


DROP_NULL_KEYS_SQL = """
SELECT 'project_export' AS source, count(*) AS rows_in, count(id) AS rows_kept,
       count(*) - count(id) AS rows_dropped FROM project_export
UNION ALL
SELECT 'grant_dump', count(*), count(project_number), count(*) - count(project_number) FROM grant_dump
"""

# ------------------------------------------------------------------ last row


def dedupe_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole last row per grant key in (dump file, line) order."""
    cur = last_per_key(read_table(spark, base_dir, GRANT_DUMP), "project_number", ["dump_file", "row_no"])
    return cur.select("project_number", "dump_file", "row_no", "acronym")


DEDUPE_LAST_SQL = f"SELECT project_number, dump_file, row_no, acronym FROM {duck.CURRENT_GRANTS}"

# -------------------------------------------------------------- load quality


def load_quality(export: DataFrame) -> DataFrame:
    """Per export file: rows, keyless rows and unreadable number and date cells."""
    def bad(present, ok):
        return F.count_if(present & ~ok)

    start = clean_text("startDate")
    cost = clean_text("totalCost")
    dur = clean_text("duration")
    return export.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        bad(cost.isNotNull(), F.coalesce(cost.rlike(DECIMAL_PATTERN), F.lit(False))).alias("bad_total_cost"),
        bad(start.isNotNull(), lenient_timestamp(start, READ_FORMATS).isNotNull()).alias("bad_start_date"),
        bad(dur.isNotNull(), is_integer_text(dur)).alias("bad_duration"),
    )


def load_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every landed export file."""
    return load_quality(read_table(spark, base_dir, PROJECT_EXPORT))


LOAD_QUALITY_COUNTS_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id,
  count(*) FILTER (WHERE {duck.clean('totalCost')} IS NOT NULL AND {duck.number('totalCost')} IS NULL) AS bad_total_cost,
  count(*) FILTER (WHERE {duck.clean('startDate')} IS NOT NULL AND {duck.timestamp('startDate', with_t=True)} IS NULL) AS bad_start_date,
  count(*) FILTER (WHERE {duck.clean('duration')} IS NOT NULL AND NOT regexp_full_match({duck.clean('duration')}, '[+-]?([0-9]+|[0-9]+\\.[0-9]*|\\.[0-9]+)')) AS bad_duration
FROM project_export GROUP BY source_file
"""

# -------------------------------------------------------------- contains any


def contains_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant rows whose host institution contains any grant-filter marker."""
    rules = read_markers(read_ordered(spark, base_dir, INSTITUTION_MARKERS), "grant_filter")
    dump = read_table(spark, base_dir, GRANT_DUMP)
    return dump.where(matches_any_marker("host_institution", rules)).select("dump_file", "row_no", "project_number")


CONTAINS_ANY_SQL = """
SELECT g.dump_file, g.row_no, g.project_number FROM grant_dump g
WHERE EXISTS (SELECT 1 FROM institution_markers m
              WHERE m.list_name = 'grant_filter' AND contains(g.host_institution, m.marker))
"""


# ------------------------------------------------------------------ conform

CONFORM_PROJECT_COLUMNS = [
    "source_file", "row_no", "id", "title", "status", "total_cost", "ec_max_contribution",
    "duration", "start_date", "end_date", "start_year", "end_year", "programme_label", "call_year",
]


def conform_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row cleaned, typed and labelled; no row dropped."""
    return conform_rows(read_table(spark, base_dir, PROJECT_EXPORT)).select(*CONFORM_PROJECT_COLUMNS)


_LABEL_SQL = f"CASE ({_FAMILY_SQL}) WHEN 'ERC' THEN ({_ERC_CASE}) WHEN 'MSCA' THEN ({_MSCA_CASE}) ELSE ({_FAMILY_SQL}) END"

CONFORM_PROJECTS_SQL = f"""
WITH p AS (
  SELECT source_file, row_no, id, {duck.clean('title')} AS title, {duck.clean('status')} AS status,
    {duck.number('totalCost')} AS total_cost, {duck.number('ecMaxContribution')} AS ec_max_contribution,
    {duck.integer('duration')} AS duration, {duck.date('startDate')} AS start_date, {duck.date('endDate')} AS end_date,
    {duck.clean('programme_code')} AS programme_code, {duck.clean('call_identifier')} AS call_identifier
  FROM project_export
)
SELECT source_file, row_no, id, title, status, total_cost, ec_max_contribution, duration, start_date, end_date,
  year(start_date)::BIGINT AS start_year, year(end_date)::BIGINT AS end_year, {_LABEL_SQL} AS programme_label,
  coalesce(try_cast(nullif(regexp_extract(p.call_identifier, '(20[0-9]{{2}})', 1), '') AS BIGINT),
           year(start_date)) AS call_year
FROM p
"""

CONFORM_GRANT_COLUMNS = [
    "project_number", "call", "call_year", "researcher", "host_institution", "panel",
    "grant_type", "eu_contribution", "start_date", "end_date",
]


def conform_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current grants cleaned and typed: keyless rows dropped, last row per key."""
    return current_grants(read_table(spark, base_dir, GRANT_DUMP)).select(*CONFORM_GRANT_COLUMNS)


CONFORM_GRANTS_SQL = f"""
SELECT project_number, {duck.clean('call')} AS call, {duck.integer('call_year')} AS call_year,
  {duck.clean('researcher')} AS researcher, {duck.clean('host_institution')} AS host_institution,
  {duck.clean('panel')} AS panel, {duck.clean('grant_type')} AS grant_type,
  {duck.number('eu_contribution')} AS eu_contribution, {duck.date('start_date')} AS start_date,
  {duck.date('end_date')} AS end_date
FROM {duck.CURRENT_GRANTS}
"""
