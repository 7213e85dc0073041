"""The enriched view: current projects left-joined to current grants.

One row per project.  Grant columns appear under ``erc_*`` names and are NULL
without a match; ``is_erc`` says whether the join matched; ``institution``
labels the project from marker rules; ``project_url`` is built from the id.
Both inputs are unique on the join key (they come out of the last-row
dedupe), so the join cannot fan out and carries no skew; Spark and adaptive
execution choose between a broadcast and a sort-merge join at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.institutions import MarkerRules, institution_label

DEFAULT_BASE_URL = "https://projects.example.org/project/id/"

# Columns of the search result list; these and total_cost are sortable.
LIST_COLUMNS = [
    "id", "acronym", "title", "institution", "is_erc", "status", "start_year",
    "end_year", "programme_label", "programme_code", "framework_programme",
    "call_identifier", "call_year", "erc_pi", "erc_panel", "erc_domain",
    "erc_grant_type", "ec_max_contribution",
]
SORTABLE = LIST_COLUMNS + ["total_cost"]

# Facet columns offered for drop-down filters.
FACETS = [
    "institution", "status", "programme_label", "programme_code",
    "framework_programme", "erc_panel", "erc_domain", "erc_grant_type",
]

_PROJECT_VIEW_COLUMNS = [
    "id", "rcn", "acronym", "title", "teaser", "objective", "status",
    "total_cost", "ec_max_contribution", "start_date", "end_date", "start_year",
    "end_year", "duration", "grant_doi", "coordinator_name",
    "coordinator_short_name", "coordinator_country", "org_names",
    "org_countries", "programme_code", "programme_title", "programme_label",
    "framework_programme", "topic_code", "topic_title", "call_identifier",
    "call_title",
]

_GRANT_VIEW_COLUMNS = [
    ("project_number", "erc_project_number"),
    ("researcher", "erc_pi"),
    ("panel", "erc_panel"),
    ("domain", "erc_domain"),
    ("grant_type", "erc_grant_type"),
    ("call", "erc_call"),
    ("call_year", "erc_call_year"),
    ("programme", "erc_programme"),
    ("host_institution", "erc_host_institution"),
    ("country", "erc_country"),
    ("region", "erc_region"),
    ("eu_contribution", "erc_eu_contribution"),
    ("project_link", "erc_project_link"),
]


def project_url(key_col, base_url: str = DEFAULT_BASE_URL):
    """``base_url`` followed by the key in decimal; NULL key gives NULL."""
    return F.concat(F.lit(base_url), key_col.cast("string"))


def view_columns(rules: MarkerRules, base_url: str = DEFAULT_BASE_URL) -> list[Column]:
    """The columns of the view, out of projects ``p`` and grants ``g``."""
    return [
        *[F.col(f"p.{c}") for c in _PROJECT_VIEW_COLUMNS],
        F.coalesce(F.col("p.call_year"), F.col("g.call_year")).alias("call_year"),
        F.col("p.keywords").alias("keywords"),
        institution_label(F.col("p.org_names"), rules).alias("institution"),
        F.col("g.project_number").isNotNull().cast("int").alias("is_erc"),
        *[F.col(f"g.{src}").alias(dst) for src, dst in _GRANT_VIEW_COLUMNS],
        project_url(F.col("p.id"), base_url).alias("project_url"),
    ]


def join_view(projects: DataFrame, grants: DataFrame, columns: list[Column]) -> DataFrame:
    """Join current projects to current grants, one row per project, with the ``view_columns``.

    Making the columns takes longer than the rest, so views of many states share them.
    """
    joined = projects.alias("p").join(grants.alias("g"), F.col("p.id") == F.col("g.project_number"), "left")
    return joined.select(*columns)


def enriched_view(
    projects: DataFrame,
    grants: DataFrame,
    rules: MarkerRules,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Join current projects to current grants, one row per project."""
    return join_view(projects, grants, view_columns(rules, base_url))
