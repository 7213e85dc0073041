"""Reconciling grants and projects into one table tagged by provenance.

Both sides are reduced to one row per key before the join, so the full
outer join cannot multiply rows, and NULL keys never match each other (they
are dropped by the last-row step).  Presence on a side is decided by a
marker column, never by NULL data columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import clean_text

TAGS = ["both", "grant_only", "project_only"]


def outer_reconcile(grants: DataFrame, projects: DataFrame, grant_key: str, project_key: str) -> DataFrame:
    """Full outer join on the shared key with ``project_id`` and ``source``.

    Columns of each side keep their names under the prefixes ``g_`` and
    ``p_`` so that equally named columns (acronym, title) stay apart.
    """
    g = grants.select(
        F.col(grant_key).alias("_gk"), F.lit(True).alias("_in_g"),
        *[F.col(f"`{c}`").alias(f"g_{c}") for c in grants.columns],
    )
    p = projects.select(
        F.col(project_key).alias("_pk"), F.lit(True).alias("_in_p"),
        *[F.col(f"`{c}`").alias(f"p_{c}") for c in projects.columns],
    )
    joined = g.join(p, F.col("_gk") == F.col("_pk"), "full_outer")
    source = (
        F.when(F.col("_in_g") & F.col("_in_p"), F.lit("both"))
        .when(F.col("_in_g"), F.lit("grant_only"))
        .otherwise(F.lit("project_only"))
    )
    return joined.select(
        F.coalesce(F.col("_gk"), F.col("_pk")).alias("project_id"),
        source.alias("source"),
        *[c for c in joined.columns if c.startswith(("g_", "p_"))],
    )


def prefer(first: Column, second: Column) -> Column:
    """``first`` unless it is NULL or blank, else ``second`` (stripped text)."""
    return F.coalesce(clean_text(first), clean_text(second))


def prefer_raw(first: Column, second: Column) -> Column:
    """The raw ``first`` unless it is NULL or blank, else the raw ``second``."""
    return F.when(clean_text(first).isNotNull(), first).otherwise(second)


def provenance_counts(reconciled: DataFrame) -> DataFrame:
    """Rows per source tag (zeros included) and the total, in one aggregate."""
    agg = reconciled.agg(
        *[F.count_if(F.col("source") == t).cast("bigint").alias(t) for t in TAGS],
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).alias("n")) for t in TAGS + ["total"]])
        ).alias("kv")
    ).select("kv.tag", "kv.n")
