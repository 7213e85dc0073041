"""Search filters over the enriched view.

A search is a row of optional constraints, and its matches satisfy all that
are set (none keeps every row).  One rule serves saved searches, joined to the
view in bulk, and a single search, whose constraints are constants that the
optimizer folds away or pushes into the scan.

Text matching is SQL LIKE '%t%' with only A-Z case-folded; '%' and '_' in the
user's text stay wildcards.  The view's searchable text is folded once per
row (``with_folded_text``) rather than once per (request, row) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import fold_ascii

TEXT_COLUMNS = ["title", "acronym", "keywords", "objective"]
PROGRAMME_COLUMNS = ["programme_label", "programme_code", "framework_programme", "call_identifier"]
FOLDED = {c: f"_fold_{c}" for c in TEXT_COLUMNS + PROGRAMME_COLUMNS + ["erc_pi", "erc_panel"]}



def with_folded_text(view: DataFrame) -> DataFrame:
    """Add A-Z-folded copies of the searchable text columns, once per row."""
    return view.select("*", *[fold_ascii(F.col(c)).alias(f) for c, f in FOLDED.items()])


def folded_needle(text: Column, prefix: str) -> list[Column]:
    """Per-request search text prepared once: folded text, wildcard flag, pattern."""
    folded = fold_ascii(text)
    return [
        folded.alias(f"{prefix}_fold"),
        (folded.contains("%") | folded.contains("_")).alias(f"{prefix}_wild"),
        F.concat(F.lit("%"), F.replace(folded, F.lit("\\"), F.lit("\\\\")), F.lit("%")).alias(
            f"{prefix}_pattern"
        ),
    ]


def _needle_match(folded_col: str, prefix: str) -> Column:
    hay = F.col(folded_col)
    hit = F.when(
        F.col(f"{prefix}_wild"), F.like(hay, F.col(f"{prefix}_pattern"))
    ).otherwise(hay.contains(F.col(f"{prefix}_fold")))
    return F.coalesce(hit, F.lit(False))


def request_predicate() -> Column:
    """Per-row predicate of a view row joined to a parsed, prepared request.

    Cheap equality and range tests come first so the AND short-circuits
    before any text search.
    """
    def unset_or(col: str, cond: Column) -> Column:
        return F.col(col).isNull() | cond

    year = F.when(F.col("year_field") == "call_year", F.col("call_year")).otherwise(F.col("start_year"))
    terms = [
        ~F.col("erc_only") | (F.col("is_erc") == 1),
        unset_or("r_institution", F.coalesce(F.col("institution") == F.col("r_institution"), F.lit(False))),
        unset_or("r_status", F.coalesce(F.col("status") == F.col("r_status"), F.lit(False))),
        (F.size("labels") == 0)
        | F.coalesce(F.array_contains(F.col("labels"), F.col("programme_label")), F.lit(False)),
        unset_or("year_from", F.coalesce(year >= F.col("year_from"), F.lit(False))),
        unset_or("year_to", F.coalesce(year <= F.col("year_to"), F.lit(False))),
        unset_or("pi", _needle_match(FOLDED["erc_pi"], "pi")),
        unset_or("panel", _needle_match(FOLDED["erc_panel"], "panel")),
    ]
    q_any = None
    for c in TEXT_COLUMNS:
        m = _needle_match(FOLDED[c], "q")
        q_any = m if q_any is None else (q_any | m)
    terms.append(unset_or("q", q_any))
    p_any = None
    for c in PROGRAMME_COLUMNS:
        m = _needle_match(FOLDED[c], "programme")
        p_any = m if p_any is None else (p_any | m)
    terms.append(unset_or("programme", p_any))
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out


def search(
    view: DataFrame,
    *,
    year_from: int | None = None,
    year_to: int | None = None,
    year_field: str = "start_year",
    labels: list[str] | None = None,
    erc_only: bool = False,
    **texts: str | None,
) -> DataFrame:
    """Rows of the view that match one search; blank texts and unset values don't constrain.

    Labels are compared as they are, blanks included; an empty list doesn't constrain.

    ``texts`` may hold q, programme, pi, panel, institution and status.
    """
    given = {name: (texts.pop(name, None) or "").strip() or None for name in ("q", "programme", "pi", "panel", "institution", "status")}
    if texts:
        raise TypeError(f"unknown search fields: {sorted(texts)}")
    text = {name: F.lit(value).cast("string") for name, value in given.items()}
    wanted = [x for x in labels or [] if x is not None]
    request = [
        F.lit(year_from).cast("bigint").alias("year_from"),
        F.lit(year_to).cast("bigint").alias("year_to"),
        F.lit(year_field).alias("year_field"),
        F.array(*map(F.lit, wanted)).cast("array<string>").alias("labels"),
        F.lit(erc_only).alias("erc_only"),
        text["institution"].alias("r_institution"),
        text["status"].alias("r_status"),
    ]
    for name in ("q", "programme", "pi", "panel"):
        request += [text[name].alias(name), *folded_needle(text[name], name)]
    return with_folded_text(view).select("*", *request).where(request_predicate()).select(*view.columns)
