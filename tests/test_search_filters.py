"""Single-search filters against a brute-force evaluation in Python."""

from __future__ import annotations

import re

import pytest

from grantlake.operators.filters import search
from grantlake.plans.search import build_enriched


def _fold(s: str) -> str:
    return s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _like(value, text) -> bool:
    if value is None:
        return False
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in _fold(text))
    return re.fullmatch(".*" + pattern + ".*", _fold(value), re.S) is not None


def _keep(row, spec: dict) -> bool:
    text = {k: v.strip() for k, v in spec.items() if isinstance(v, str) and v.strip()}
    inside = {"q": ("title", "acronym", "keywords", "objective"), "pi": ("erc_pi",), "panel": ("erc_panel",)}
    inside["programme"] = ("programme_label", "programme_code", "framework_programme", "call_identifier")
    year = row[spec.get("year_field", "start_year")]
    low, high = spec.get("year_from"), spec.get("year_to")
    return (
        all(any(_like(row[c], text[k]) for c in columns) for k, columns in inside.items() if k in text)
        and all(row[k] == text[k] for k in ("institution", "status") if k in text)
        and (low is None or year is not None and year >= low)
        and (high is None or year is not None and year <= high)
        and (not spec.get("labels") or row["programme_label"] in spec["labels"])
        and (not spec.get("erc_only") or row["is_erc"] == 1)
    )


SPECS = [
    dict(q="sin"),
    dict(q="a_o"),
    dict(q=" 100% "),
    dict(year_from=2018, year_to=2022),
    dict(year_from=2021, year_field="call_year"),
    dict(labels=["ERC StG", "Health", " MSCA DN "]),
    dict(programme="horizon"),
    dict(programme="erc-2"),
    dict(institution="KUN"),
    dict(institution="KUN+KUH", status="SIGNED"),
    dict(status="closed"),
    dict(pi="a", panel="LS"),
    dict(erc_only=True, year_from=2015),
    dict(q="   ", programme=""),
]


@pytest.fixture(scope="module")
def view(spark, odd):
    v = build_enriched(spark, odd).cache()
    rows = v.collect()
    return v, rows


@pytest.mark.parametrize("spec", SPECS, ids=[repr(s) for s in SPECS])
def test_filter_matches_brute_force(view, spec):
    df, rows = view
    got = sorted(r["id"] for r in search(df, **spec).select("id").collect())
    want = sorted(r["id"] for r in rows if _keep(r, spec))
    assert got == want
