"""Institution markers: small rule lists that label or select records.

A marker list is a fixed-size rule table (institution code, list name,
marker text).  It is read with Spark and turned into
one Column expression, so labelling a project is a projection with no join
and no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import _col, contains_any_literal, fold_ascii


@dataclass(frozen=True)
class MarkerRules:
    """Institution markers of one list, in the order they were written."""

    pairs: tuple[tuple[str, str], ...]

    @property
    def institutions(self) -> list[str]:
        seen: list[str] = []
        for inst, _ in self.pairs:
            if inst not in seen:
                seen.append(inst)
        return seen

    def markers_of(self, institution: str) -> list[str]:
        return [m for inst, m in self.pairs if inst == institution]

    @property
    def markers(self) -> list[str]:
        return [m for _, m in self.pairs]


def read_markers(markers: DataFrame, list_name: str) -> MarkerRules:
    """Collect one marker list, keeping the order of the rows as written.

    The order is the position in the source file (``_metadata.row_index`` for
    Parquet), so the label order does not depend on partitioning.  The
    lists are kept by hand.
    """
    cols = markers.columns
    order = []
    if "_row_order" in cols:
        order = ["_row_order"]
    rows = (
        markers.where(F.col("list_name") == list_name)
        .select("institution", "marker", *order)
        .collect()
    )
    if order:
        rows = sorted(rows, key=lambda r: (r["_row_order"]["file"], r["_row_order"]["row"]))
    return MarkerRules(tuple((r["institution"], r["marker"]) for r in rows))


def institution_label(org_names: Column | str, rules: MarkerRules) -> Column:
    """Join with '+' the institutions whose markers occur in ``org_names``.

    ASCII letters compare case-insensitively, other characters exactly;
    markers inside longer words match.  No match, or NULL names, gives NULL.
    """
    folded = fold_ascii(_col(org_names))
    parts = []
    for inst in rules.institutions:
        hit = None
        for m in rules.markers_of(inst):
            term = folded.contains(fold_ascii(F.lit(m)))
            hit = term if hit is None else (hit | term)
        parts.append(F.when(F.coalesce(hit, F.lit(False)), F.lit(inst)))
    if not parts:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws("+", *parts), F.lit(""))


def matches_any_marker(c: Column | str, rules: MarkerRules) -> Column:
    """Case-sensitive literal substring test against every marker of a list."""
    return contains_any_literal(c, rules.markers)
