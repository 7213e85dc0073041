"""Find the rows that a saved request can match without comparing it with every row.

A text that contains another contains all of its three-letter pieces.  Each
request therefore names one key that its matches must have: the rarest-looking
piece of one of its search texts, or else its institution or status.  Rows
list the keys that requests ask for, and an ordinary equi-join brings both
together; the full filter is checked on these candidates alone.  Requests
without any such key (short texts, wildcards, years or labels only) meet every
row under one empty key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.operators.filters import FOLDED, PROGRAMME_COLUMNS, TEXT_COLUMNS

#: Search texts in the order in which they give a key, with the columns that they are looked up in.
SEARCHED = {"pi": ["erc_pi"], "panel": ["erc_panel"], "programme": PROGRAMME_COLUMNS, "q": TEXT_COLUMNS}
#: Letters from the most frequent to the rarest; other signs count as rarer still.
LETTERS = " etaoinsrhldcumfpgwybvkxjqz"
#: Up to so many pieces are quicker looked up one by one than by listing all pieces of a row.
FEW_PIECES = 200
KEY = "struct<field: string, value: string>"


def pieces(text: Column) -> Column:
    """All overlapping three-letter pieces of a text."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1))


def rarity(piece: Column) -> Column:
    letters = F.transform(F.split(piece, ""), lambda x: F.call_function("instr", F.lit(LETTERS), x))
    return F.aggregate(letters, F.lit(0), lambda total, at: total + F.when(at == 0, len(LETTERS) + 1).otherwise(at))


def key(field: str, value: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), value.alias("value")).cast(KEY)


def request_key() -> Column:
    """The key of a prepared request."""
    found = []
    for field in SEARCHED:
        text = F.col(f"{field}_fold")
        rarest = F.array_max(F.transform(pieces(text), lambda x: F.struct(rarity(x).alias("rarity"), x.alias("piece"))))["piece"]
        found.append(F.when(~F.col(f"{field}_wild") & (F.length(text) >= 3), key(field, rarest)))
    for field in ("institution", "status"):
        found.append(F.when(F.col(f"r_{field}").isNotNull(), key(field, F.col(f"r_{field}"))))
    return F.coalesce(*found, key("", F.lit("")))


def row_keys(wanted: dict[str, list[str]]) -> Column:
    """The wanted keys that a row with folded texts has, each once."""
    found = [F.array(key("", F.lit("")), key("institution", F.col("institution")), key("status", F.col("status")))]
    for field, columns in SEARCHED.items():
        if wanted.get(field):
            text = F.concat_ws("\n", *(FOLDED[x] for x in columns))
            asked = F.array(*map(F.lit, wanted[field]))
            few = len(wanted[field]) <= FEW_PIECES
            held = F.filter(asked, partial(F.contains, text)) if few else F.array_intersect(pieces(text), asked)
            found.append(F.transform(held, partial(key, field)))
    return F.concat(*found)


def candidates(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Pairs of a row and a request that share the request's key.

    ``requests`` is a table small enough to be sent to all tasks.
    """
    keyed = requests.withColumn("_key", request_key())
    wanted: dict[str, list[str]] = {}
    for row in keyed.select("_key.*").distinct().collect():
        wanted.setdefault(row.field, []).append(row.value)
    return view.withColumn("_key", F.explode(row_keys(wanted))).join(F.broadcast(keyed), "_key").drop("_key")
