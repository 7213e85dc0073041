"""Conform landed export and dump rows to the stored project and grant tables.

One column spec per table drives everything: the stored name, the header(s)
it is read from and its kind.  Text is stripped of Unicode white space with
empty turned into NULL; integers, reals and dates are read leniently with bad
input becoming NULL; headers missing from a file become NULL columns, so the
stored schema is always complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from grantlake.functions.dates import LOAD_FORMATS, lenient_date
from grantlake.functions.numbers import to_integer, to_number
from grantlake.functions.programme import call_year, programme_label
from grantlake.functions.text import clean_text
from grantlake.operators.dedupe import last_per_key

# Kinds and their Spark types.
KIND_TYPES = {"int": "bigint", "real": "double", "date": "date", "text": "string"}

# Stored project columns: (stored name, export header, kind).
PROJECT_COLUMNS: list[tuple[str, str, str]] = [
    ("id", "id", "int"),
    ("rcn", "rcn", "int"),
    ("contenttype", "contenttype", "text"),
    ("language", "language", "text"),
    ("available_languages", "availableLanguages", "text"),
    ("acronym", "acronym", "text"),
    ("title", "title", "text"),
    ("teaser", "teaser", "text"),
    ("objective", "objective", "text"),
    ("description", "description", "text"),
    ("total_cost", "totalCost", "real"),
    ("ec_max_contribution", "ecMaxContribution", "real"),
    ("start_date", "startDate", "date"),
    ("end_date", "endDate", "date"),
    ("duration", "duration", "int"),
    ("status", "status", "text"),
    ("grant_doi", "grantDoi", "text"),
    ("coordinator_name", "coordinator_name", "text"),
    ("coordinator_short_name", "coordinator_shortName", "text"),
    ("coordinator_country", "coordinator_country", "text"),
    ("coordinator_ec_contribution", "coordinator_ecContribution", "real"),
    ("coordinator_activity_type", "coordinator_activityType", "text"),
    ("coordinator_nuts_code", "coordinator_nutsCode", "text"),
    ("coordinator_nuts_name", "coordinator_nutsName", "text"),
    ("org_names", "org_names", "text"),
    ("org_countries", "org_countries", "text"),
    ("programme_code", "programme_code", "text"),
    ("programme_title", "programme_title", "text"),
    ("framework_programme", "frameworkProgramme", "text"),
    ("topic_code", "topic_code", "text"),
    ("topic_title", "topic_title", "text"),
    ("call_identifier", "call_identifier", "text"),
    ("call_title", "call_title", "text"),
    ("keywords", "keywords", "text"),
    ("ec_signature_date", "ecSignatureDate", "text"),
    ("content_creation_date", "contentCreationDate", "text"),
    ("content_update_date", "contentUpdateDate", "text"),
    ("last_update_date", "lastUpdateDate", "text"),
    ("source_update_date", "sourceUpdateDate", "text"),
    ("archived_date", "archivedDate", "text"),
    ("termination_date", "terminationDate", "text"),
    ("model_version", "modelVersion", "text"),
    ("ica_version", "icaVersion", "text"),
]

# The 41 text headers of a project export, in file order (change detection
# compares exactly these).
EXPORT_TEXT_HEADERS: list[str] = [
    "rcn", "contenttype", "language", "availableLanguages", "acronym", "title",
    "teaser", "objective", "totalCost", "ecMaxContribution", "startDate",
    "endDate", "duration", "status", "grantDoi", "coordinator_name",
    "coordinator_shortName", "coordinator_country", "coordinator_ecContribution",
    "coordinator_activityType", "coordinator_nutsCode", "coordinator_nutsName",
    "org_names", "org_countries", "programme_code", "programme_title",
    "frameworkProgramme", "topic_code", "topic_title", "call_identifier",
    "call_title", "keywords", "ecSignatureDate", "contentCreationDate",
    "contentUpdateDate", "lastUpdateDate", "sourceUpdateDate", "archivedDate",
    "terminationDate", "modelVersion", "icaVersion",
]

# Derived project columns, appended after the stored ones.
PROJECT_DERIVED = ["start_year", "end_year", "programme_label", "call_year"]

# Stored grant columns: (stored name, accepted headers, kind).
GRANT_COLUMNS: list[tuple[str, tuple[str, ...], str]] = [
    ("project_number", ("project_number", "Project Number"), "int"),
    ("programme", ("programme", "Programme"), "text"),
    ("acronym", ("acronym", "Acronym"), "text"),
    ("project_title", ("project_title", "Project Title"), "text"),
    ("abstract", ("abstract", "Abstract"), "text"),
    ("researcher", ("researcher", "Researcher(s)"), "text"),
    ("host_institution", ("host_institution", "Host Institution(s)"), "text"),
    ("country", ("country", "Country"), "text"),
    ("region", ("region", "Region"), "text"),
    ("call", ("call", "Call"), "text"),
    ("grant_type", ("grant_type", "Grant Type"), "text"),
    ("domain", ("domain", "Domain"), "text"),
    ("panel", ("panel", "Panel"), "text"),
    ("call_year", ("call_year", "Call Year"), "int"),
    ("start_date", ("start_date", "Start Date"), "date"),
    ("end_date", ("end_date", "End Date"), "date"),
    ("eu_contribution", ("eu_contribution", "EU contribution"), "real"),
    ("project_link", ("project_link",), "text"),
]

PROJECT_LINEAGE = ["source_file", "batch_no", "row_no"]
GRANT_LINEAGE = ["dump_file", "row_no"]


def _convert(df: DataFrame, header: str | None, kind: str) -> Column:
    """One stored column from a raw header (single-step form)."""
    if header is None:
        return F.lit(None).cast(KIND_TYPES[kind])
    field = df.schema[header]
    src = F.col(f"`{header}`")
    if isinstance(field.dataType, NumericType) and kind in ("int", "real"):
        return src.cast(KIND_TYPES[kind])
    if kind == "int":
        return to_integer(src)
    if kind == "real":
        return to_number(src)
    if kind == "date":
        return lenient_date(src, LOAD_FORMATS)
    return clean_text(src)


def _two_step(df: DataFrame, specs: list[tuple[str, str | None, str]]) -> tuple[list[Column], list[Column]]:
    """Stored columns in two projections: clean every cell, then type it.

    Splitting keeps each generated function small, and every typed reading
    reuses the cleaned text instead of stripping the raw cell again.
    """
    first: list[Column] = []
    second: list[Column] = []
    for name, header, kind in specs:
        if header is None:
            second.append(F.lit(None).cast(KIND_TYPES[kind]).alias(name))
            continue
        src = F.col(f"`{header}`")
        if isinstance(df.schema[header].dataType, NumericType):
            first.append(src.cast(KIND_TYPES[kind] if kind in ("int", "real") else "string").alias(name))
            second.append(F.col(name))
            continue
        first.append(clean_text(src).alias(name))
        if kind == "int":
            second.append(to_integer(F.col(name), cleaned=True).alias(name))
        elif kind == "real":
            second.append(to_number(F.col(name), cleaned=True).alias(name))
        elif kind == "date":
            second.append(lenient_date(F.col(name), LOAD_FORMATS, cleaned=True).alias(name))
        else:
            second.append(F.col(name))
    return first, second


def _present(df: DataFrame, headers: Sequence[str]) -> str | None:
    names = set(df.columns)
    for h in headers:
        if h in names:
            return h
    return None


def _project_specs(df: DataFrame) -> list[tuple[str, str | None, str]]:
    return [(name, _present(df, [header]), kind) for name, header, kind in PROJECT_COLUMNS]


def with_project_derived(df: DataFrame) -> DataFrame:
    """Add start and end year, programme label and call year to stored columns."""
    start_year = F.year("start_date").cast("bigint")
    return df.select(
        "*",
        start_year.alias("start_year"),
        F.year("end_date").cast("bigint").alias("end_year"),
        programme_label(F.col("programme_code"), F.col("call_identifier")).alias("programme_label"),
        call_year(F.col("call_identifier"), start_year).alias("call_year"),
    )


def conform_projects(export: DataFrame) -> DataFrame:
    """Every export row in stored types plus derived columns; none dropped.

    Lineage columns present in the input (source file, batch, line) are kept
    in front so a later step can order and audit the rows.
    """
    lineage = [c for c in PROJECT_LINEAGE if c in export.columns]
    first, second = _two_step(export, _project_specs(export))
    cleaned = export.select(*lineage, *first)
    return with_project_derived(cleaned.select(*lineage, *second))


def current_projects(export: DataFrame) -> DataFrame:
    """Conformed current projects: the last row per non-null id by (batch, line).

    The last row is chosen on raw rows, so only the winners pay for cleaning.
    """
    keyed = export.withColumn("_key", _convert(export, _present(export, ["id"]), "int"))
    order = [c for c in ("batch_no", "row_no") if c in export.columns]
    winners = last_per_key(keyed, "_key", order).drop("_key")
    return conform_projects(winners)


def _grant_specs(df: DataFrame) -> list[tuple[str, str | None, str]]:
    return [(name, _present(df, headers), kind) for name, headers, kind in GRANT_COLUMNS]


def _conform_grant_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    first, second = _two_step(df, _grant_specs(df))
    return df.select(*keep, *first).select(*keep, *second)


def conform_grants_all(dump: DataFrame) -> DataFrame:
    """Every dump row in stored types, lineage kept; nothing dropped."""
    lineage = [c for c in GRANT_LINEAGE if c in dump.columns]
    return _conform_grant_rows(dump, lineage)


def current_grants(dump: DataFrame) -> DataFrame:
    """Conformed current grants: keyless rows dropped, last row per key wins.

    The key is conformed first and the last row is chosen on raw rows, so
    only the winning rows pay for cleaning the other columns.
    """
    key_header = _present(dump, GRANT_COLUMNS[0][1])
    keyed = dump.withColumn("_key", _convert(dump, key_header, "int"))
    order = [c for c in GRANT_LINEAGE if c in dump.columns]
    winners = last_per_key(keyed, "_key", order)
    return _conform_grant_rows(winners, order)
