"""Saved requests find the same rows through keys as by comparing every pair."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantlake.operators import text_index
from grantlake.operators.filters import request_predicate, with_folded_text
from grantlake.operators.text_index import candidates
from grantlake.plans import search

REQUEST = "request_id string, q string, programme string, pi string, panel string, institution string, status string, year_from string, programme_labels array<string>"


def requests(spark):
    texts = ["sin", "SINg", "si", "a_o", "100%", "é t", "zz top", "project", "\\", "the ", " an", "x\ny"]
    rows = [(f"q{k}", x, None, None, None, None, None, None, None) for k, x in enumerate(texts)]
    rows += [(f"p{k}", None, x, None, None, None, None, None, None) for k, x in enumerate(["horizon", "ERC-2", "h", "msca dn"])]
    rows += [("r1", None, None, "mar", None, None, None, None, None), ("r2", "pro", None, None, "pe1", None, "SIGNED", None, None)]
    rows += [("i1", None, None, None, None, "KUN", None, None, None), ("i2", None, None, None, None, "KUN", "SIGNED", "2018", None)]
    rows += [("s1", None, None, None, None, None, "CLOSED", None, None), ("n1", *[None] * 8), ("n2", *[None] * 6, "2020", ["ERC StG"])]
    raw = spark.createDataFrame(rows, REQUEST)
    missing = ["kind", "year_to", "year_field", "erc_only", "page", "page_size", "sort", "direction", "project_id"]
    return raw.select("*", *(F.lit(None).cast("string").alias(x) for x in missing))


def test_keys_lose_no_match(spark, odd, sf001, monkeypatch):
    for folder, few in ((odd, 0), (sf001, 200)):
        monkeypatch.setattr(text_index, "FEW_PIECES", few)
        view = search.build_enriched(spark, folder)
        parsed = search.parse_requests(requests(spark))
        found = sorted(map(tuple, search.match_requests(view, parsed).select("request_id", "id").collect()))
        every = with_folded_text(view).crossJoin(search._prepared(parsed)).where(request_predicate())
        assert found == sorted(map(tuple, every.select("request_id", "id").collect()))
        assert len({x for x, _ in found}) > 10


def test_candidates_are_few_and_need_no_nested_loop(spark, sf001):
    view = with_folded_text(search.build_enriched(spark, sf001))
    one = search._prepared(search.parse_requests(requests(spark)).where("request_id = 'q6'"))
    joined = candidates(view, one)
    assert joined.count() < view.count() / 4
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
