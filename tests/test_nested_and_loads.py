"""Nested records built here, and restart and rerun behaviour of the loads."""

from __future__ import annotations

import os
from grantlake.plans import loads
from grantlake.session import work_dir
from grantlake.streaming import jobs as streams
from grantlake.streaming.tables import complete_versions

RECORD = """{
 "id": "9", "startDate": "2015-02-01", "extra": "kept",
 "identifiers": {"grantDoi": null},
 "relations": {"associations": [
   {"contenttype": "organization", "attributes": {"type": "participant"}, "legalName": "", "name": "Alpha",
    "address": {"country": "DE"}},
   {"contenttype": "organization", "attributes": {"type": "coordinator", "ecContribution": "10"},
    "legalName": "KUN", "shortName": "K", "address": {"country": "DE"},
    "relations": {"categories": [{"attributes": {"type": "other"}, "title": "x"},
                                 {"attributes": {"type": "relatedOrganizationActivityType"}, "title": "HES"}],
                  "regions": [{"attributes": {"type": "relatedNutsCode"}, "nutsCode": "DE1", "name": "R"}]}},
   {"contenttype": "organization", "attributes": {"type": "coordinator"}, "legalName": "Second"},
   {"contenttype": "call", "attributes": {"type": "relatedSubCall"}, "identifier": "SUB-1"},
   {"contenttype": "call", "attributes": {"type": "relatedMasterCall"}, "identifier": "", "id": "ERC-2015-STG"},
   {"contenttype": "programme", "attributes": {"type": "relatedLegalBasis"}, "code": "H2020-EU.1.1.", "title": null}
 ]},
 "categories": [
   {"attributes": {"type": "isInFieldOfScience", "classification": "euroSciVoc"}, "displayCode": "", "title": "/a/b"},
   {"attributes": {"type": "relatedProjectFundingSchemeCategory"}, "title": "ERC-STG"}
 ]}"""


def test_resume_twice_applies_nothing_the_second_time(spark, odd):
    wh = work_dir(spark, "resume_test")
    first = loads.resume_delta_load(spark, odd, warehouse=wh)
    assert first.count() > 0
    second = loads.resume_delta_load(spark, odd, warehouse=wh)
    assert second.count() == 0


def test_loads_share_one_warehouse(spark, odd):
    root = work_dir(spark, "shared_test")
    matched = lambda: spark.table("enriched").where("is_erc = 1").count()
    built = sorted(loads.full_build(spark, odd, warehouse=root).collect())
    wanted = matched()
    assert wanted > 0
    assert sorted(loads.full_build(spark, odd, warehouse=root).collect()) == built
    again = loads.delta_projects(spark, odd, warehouse=root).collect()
    assert sum(r["rows_inserted"] for r in again) == 0 and matched() == wanted
    loads.delta_grants(spark, odd, warehouse=root)
    assert matched() == wanted
    # A version that a stopped run wrote without logging it is never read.
    wh = loads.Warehouse(root)
    before = loads.current_table(spark, wh, "projects").count()
    spark.range(3).write.parquet(wh.new_version("projects"))
    assert loads.current_table(spark, loads.Warehouse(root), "projects").count() == before
    assert loads.resume_delta_load(spark, odd, warehouse=root).count() == 0 and matched() == wanted


def test_streaming_restart_gives_the_same_table(spark, odd):
    work = work_dir(spark, "stream_test")
    first = sorted(tuple(r) for r in streams.stream_grant_upsert(spark, odd, work=work).collect())
    again = sorted(tuple(r) for r in streams.stream_grant_upsert(spark, odd, work=work).collect())
    assert first == again
    assert len(complete_versions(spark, os.path.join(work, "grants"))) == 1


def test_audit_log_has_one_row_per_applied_file(spark, odd):
    log = loads.audit_log(spark, odd, warehouse=work_dir(spark, "audit_test")).collect()
    assert sorted(r["log_id"] for r in log) == list(range(1, len(log) + 1))
    assert {r["table_name"] for r in log} == {"projects", "grants"}
    assert all(r["rows_inserted"] + r["rows_updated"] + (r["rows_dropped"] or 0) >= 0 for r in log)
    projects = [r for r in log if r["table_name"] == "projects"]
    first = min(projects, key=lambda r: r["log_id"])
    assert first["rows_updated"] == 0
