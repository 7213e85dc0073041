"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantlake.functions.dates import LOAD_FORMATS, READ_FORMATS, lenient_date, lenient_timestamp
from grantlake.functions.institutions import MarkerRules, institution_label
from grantlake.functions.numbers import to_integer, to_number
from grantlake.functions.programme import (
    call_token_list,
    call_tokens,
    call_year,
    call_year_boundary,
    programme_label,
)
from grantlake.functions.text import WHITE_SPACE, clean_text, like_contains

START = dt.date(2021, 3, 1)

# (programme_code, call_identifier, label, call year, boundary year)
LABEL_CASES = [
    ("HORIZON.1.1", "ERC-2025-COG", "ERC CoG", 2025, 2025),
    ("H2020-EU.1.1.", "ERC-2016-StG", "ERC StG", 2016, 2016),
    ("HORIZON.1.1", "ERC-2022-POC2", "ERC", 2022, 2022),
    ("HORIZON.1.2", "HORIZON-MSCA-2025-DN-01", "MSCA DN", 2025, 2025),
    ("H2020-EU.1.3.", "H2020-MSCA-ITN-2014", "MSCA DN", 2020, 2014),
    ("FP7-PEOPLE", "FP7-PEOPLE-2013-IEF", "MSCA PF", 2013, 2013),
    ("H2020-EU.3.1.", "H2020-PHC-2014-2015", "Health", 2020, 2014),
    ("H2020-EU.3.", None, "Societal Challenges", 2021, 2021),
    (None, "horizon-infra-2023", "Research Infrastructures", 2023, 2023),
    (None, "COMMERCE-2019", "ERC", 2019, 2019),
    ("H2020-EU.4.b.", "TWINNING", "H2020", 2021, 2021),
    ("HORIZON.1.2", "HORIZON-MSCA-2022-COFUND-01", "MSCA", 2022, 2022),
    (None, None, None, 2021, 2021),
    ("HORIZON.1.10", None, "ERC", 2021, 2021),
]


def test_programme_labels_and_call_years(spark):
    df = spark.createDataFrame(
        [(c, k) for c, k, *_ in LABEL_CASES], "code string, call string"
    ).withColumn("start_year", F.lit(START.year).cast("bigint"))
    out = df.select(
        programme_label("code", "call").alias("label"),
        call_year("call", F.col("start_year")).alias("year"),
        call_year_boundary("call", F.col("start_year")).alias("boundary"),
    ).collect()
    got = [(r["label"], r["year"], r["boundary"]) for r in out]
    assert got == [(lbl, y, b) for _, _, lbl, y, b in LABEL_CASES]


def test_tokens_are_sorted_sets_and_case_blind(spark):
    df = spark.createDataFrame([("erc-2020-stg-STG",), ("Ärc–2020",), (None,)], "c string")
    rows = df.select(call_tokens("c").alias("t"), call_tokens(F.upper("c")).alias("u")).collect()
    assert rows[0]["t"] == ["2020", "ERC", "STG"]
    assert rows[1]["t"] == ["2020", "RC"]
    assert rows[2]["t"] == []
    assert all(r["t"] == r["u"] for r in rows)


def test_token_list_keeps_order(spark):
    df = spark.createDataFrame([("H2020-MSCA-ITN-2014",)], "c string")
    assert df.select(call_token_list("c")).first()[0] == ["H2020", "MSCA", "ITN", "2014"]


@pytest.mark.parametrize(
    "raw, text, integer, number",
    [
        (" 12 ", "12", 12, 12.0),
        ("12.9", "12.9", 12, 12.9),
        ("-12.9", "-12.9", -12, -12.9),
        ("36.0", "36.0", 36, 36.0),
        ("x", "x", None, None),
        ("1e3", "1e3", None, 1000.0),
        ("1.2e+06", "1.2e+06", None, 1200000.0),
        ("1,5", "1,5", None, None),
        ("1d", "1d", None, None),
        ("NaN", "NaN", None, None),
        ("Infinity", "Infinity", None, None),
        ("\ta\n", "a", None, None),
        ("  ", None, None, None),
        ("  ", None, None, None),
        (None, None, None, None),
    ],
)
def test_cleaning(spark, raw, text, integer, number):
    row = spark.createDataFrame([(raw,)], "r string").select(
        clean_text("r").alias("t"), to_integer("r").alias("i"), to_number("r").alias("n")
    ).first()
    assert (row["t"], row["i"], row["n"]) == (text, integer, number)


def test_every_white_space_is_stripped_at_both_ends(spark):
    rows = [(f"{x}a{x}b{x}", f"a{x}b") for x in WHITE_SPACE] + [(WHITE_SPACE, None), ("é", "é"), (f"\u200b{WHITE_SPACE}", "\u200b")]
    assert len(set(WHITE_SPACE)) == 25
    found = spark.createDataFrame(rows, "r string, want string").select(clean_text("r"), "want").collect()
    assert [x[0] for x in found] == [x.want for x in found]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2026-02-01 00:00:00", dt.date(2026, 2, 1)),
        ("03/04/2020", dt.date(2020, 3, 4)),
        ("13/04/2020", dt.date(2020, 4, 13)),
        ("2026-02-30", None),
        ("20200101", None),
        (" 2021-06-01 ", dt.date(2021, 6, 1)),
        ("2021-06-01T10:00:00", None),
        ("0000-01-01", None),
        ("", None),
        (None, None),
    ],
)
def test_load_dates(spark, raw, expected):
    row = spark.createDataFrame([(raw,)], "r string").select(lenient_date("r", LOAD_FORMATS)).first()
    assert row[0] == expected


def test_read_timestamps_keep_time(spark):
    df = spark.createDataFrame([("2021-06-01T10:11:12",), ("2021-06-01 23:59:60",)], "r string")
    got = [r[0] for r in df.select(lenient_timestamp("r", READ_FORMATS)).collect()]
    assert got == [dt.datetime(2021, 6, 1, 10, 11, 12), None]


@pytest.mark.parametrize(
    "value, needle, hit",
    [
        ("quantum physics", "QUANT", True),
        ("abc", "a_c", True),
        ("a%c", "a%c", True),
        ("Äpfel", "ä", False),
        ("Äpfel", "Ä", True),
        ("back\\slash", "k\\s", True),
        ("100%", "100%", True),
        (None, "x", None),
    ],
)
def test_like_contains(spark, value, needle, hit):
    df = spark.createDataFrame([(value, needle)], "v string, n string")
    lit = df.select(like_contains("v", needle)).first()[0]
    per_row = df.select(like_contains(F.col("v"), F.col("n"))).first()[0]
    assert lit == hit and per_row == hit


def test_institution_label_order_and_exact_names(spark):
    rules = MarkerRules((("KUN", "KESTRELBURG UNIVERSITAET"), ("KUN", "KUN"), ("KUH", "KUH")))
    df = spark.createDataFrame(
        [("kestrelburg universitaet | KUH",), ("SKUNK WORKS",), ("other",), (None,)], "o string"
    )
    got = [r[0] for r in df.select(institution_label("o", rules)).collect()]
    assert got == ["KUN+KUH", "KUN", None, None]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\u00a0\u2003ab-1", max_size=8), min_size=1, max_size=40))
def test_clean_text_is_idempotent(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "r string").select(
        "r", clean_text("r").alias("a")
    ).select("r", "a", clean_text("a").alias("b")).collect()
    for row in rows:
        assert row["a"] == row["b"]
        assert row["a"] == (row["r"].strip() or None)
