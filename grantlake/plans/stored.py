"""Searches over the tables that loads stored in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.institutions import read_markers
from grantlake.operators.enrich import LIST_COLUMNS
from grantlake.operators.filters import search
from grantlake.plans.loads import Warehouse, full_build, refresh_view
from grantlake.plans.search import (
    ENRICHED_CTE,
    numbered,
    page_bounds,
)
from grantlake.session import work_dir
from grantlake.sources.tables import INSTITUTION_MARKERS, read_ordered


def stored_search(
    spark: SparkSession,
    base_dir: str,
    warehouse: str | None = None,
    page: int = 1,
    page_size: int = 25,
    sort: str = "start_year",
    direction: str = "desc",
    year_from: int | None = 2014,
    erc_only: bool = True,
    labels: list[str] | None = None,
    **constraints,
) -> DataFrame:
    """One page of a filtered, sorted search, with the number of matches and pages.

    Reads the current tables of ``warehouse``; without one, a new warehouse is
    built first.  The totals are also printed, as a page past the end has no
    rows to carry them.
    """
    if warehouse is None:
        warehouse = work_dir(spark, "stored_search")
        full_build(spark, base_dir, warehouse)
    rules = read_markers(read_ordered(spark, base_dir, INSTITUTION_MARKERS), "view")
    view = refresh_view(spark, Warehouse(warehouse), base_dir, rules)
    wanted = [x.strip() for x in labels or [] if x and x.strip()]
    hits = search(view, year_from=year_from, erc_only=erc_only, labels=wanted, **constraints)
    ranked = numbered(hits.select(*LIST_COLUMNS, "total_cost"), sort, direction)
    first, last = page_bounds(page, page_size)
    total = ranked.count()
    pages = -(-total // (last - first + 1))
    print(f"{total} matches on {pages} pages")
    return ranked.where(F.col("position").between(first, last)).select(
        "position", F.lit(total).cast("bigint").alias("total"), F.lit(pages).cast("bigint").alias("pages"), *LIST_COLUMNS
    )


STORED_SEARCH_SQL = (
    ENRICHED_CTE
    + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY start_year DESC NULLS LAST, id DESC)::BIGINT AS position,
    count(*) OVER ()::BIGINT AS total, ceil(count(*) OVER () / 25)::BIGINT AS pages, {', '.join(LIST_COLUMNS)}
  FROM enriched WHERE is_erc = 1 AND start_year >= 2014
) WHERE position <= 25
"""
)
