"""Operators on small rows built here: upserts, ranking, reconciliation."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from grantlake.operators.dedupe import last_per_key
from grantlake.operators.ranking import first_positions, positions
from grantlake.operators.reconcile import outer_reconcile, provenance_counts
from grantlake.operators.upsert import count_direct, count_staged, upsert


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_overwrites_whole_rows_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    batch = spark.createDataFrame(
        [(2, None, 1), (3, "c", 2), (3, "d", 3), (None, "e", 4)], "k bigint, v string, seq int"
    )
    last = last_per_key(batch, "k", ["seq"]).drop("seq")
    out = upsert(target, last, "k", origin="origin")
    assert _rows(out, "k", "v", "origin") == [(1, "a", "kept"), (2, None, "updated"), (3, "d", "inserted")]
    again = upsert(out.drop("origin"), last, "k", origin="origin")
    assert _rows(again, "k", "v") == _rows(out, "k", "v")
    assert {r["origin"] for r in again.where(F.col("k") != 1).collect()} == {"updated"}


def test_staged_and_direct_counting_rules(spark):
    target = spark.createDataFrame([(1,), (2,)], "k bigint")
    staged = spark.createDataFrame([(2,), (3,), (3,), (None,)], "k bigint")
    c = count_staged(staged, target, "k").first()
    assert (c["rows_read"], c["rows_dropped"], c["rows_inserted"], c["rows_updated"]) == (4, 1, 2, 1)
    merged_keys = spark.createDataFrame([(1,), (2,), (3,)], "k bigint")
    c2 = count_staged(staged, merged_keys, "k").first()
    assert (c2["rows_inserted"], c2["rows_updated"]) == (0, 3)
    d = count_direct(staged, "k").first()
    assert (d["rows_inserted"], d["rows_updated"]) == (2, 1)


def test_last_per_key_survives_a_hot_key(spark):
    rows = [(7 if i % 3 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint").repartition(8)
    out = {r["k"]: r["seq"] for r in last_per_key(df, "k", ["seq"]).collect()}
    expected: dict[int, int] = {}
    for k, s in rows:
        expected[k] = max(expected.get(k, -1), s)
    assert out == expected


def test_positions_match_a_brute_force_ranking(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, 1, 2, 3]), i) for i in range(2000)]
    df = spark.createDataFrame(data, "g int, s int, id int").repartition(5)
    order = [F.col("s").desc_nulls_last(), F.col("id").desc()]
    got = {(r["g"], r["id"]): r["position"] for r in positions(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r["g"], r["id"]): r["p"] for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want
    flat = {r["id"]: r["position"] for r in positions(df, [], order).collect()}
    assert sorted(flat.values()) == list(range(1, len(data) + 1))


def test_pages_concatenate_to_the_full_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "s int, id int")
    order = [F.col("s").asc_nulls_first(), F.col("id").desc()]
    top = [r["id"] for r in first_positions(df, order, 40).orderBy("position").collect()]
    full = [r["id"] for r in positions(df, [], order).orderBy("position").collect()]
    assert top == full[:40]


def test_outer_reconcile_tags_and_counts(spark):
    grants = spark.createDataFrame([(1, "G1"), (2, "G2")], "project_number bigint, acronym string")
    projects = spark.createDataFrame([(2, "P2"), (3, "P3")], "id bigint, acronym string")
    rec = outer_reconcile(grants, projects, "project_number", "id")
    assert _rows(rec, "project_id", "source", "g_acronym", "p_acronym") == [
        (1, "grant_only", "G1", None),
        (2, "both", "G2", "P2"),
        (3, "project_only", None, "P3"),
    ]
    counts = {r["tag"]: r["n"] for r in provenance_counts(rec).collect()}
    assert counts == {"both": 1, "grant_only": 1, "project_only": 1, "total": 3}
    empty = provenance_counts(rec.where(F.lit(False)))
    assert {r["tag"]: r["n"] for r in empty.collect()} == {"both": 0, "grant_only": 0, "project_only": 0, "total": 0}
