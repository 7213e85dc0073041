"""Exact URL rules from a cascade of Bloom filters, without joining pages to rules.

The first filter holds the listed keys.  Against every key that the pages
can ask about, it lets some unlisted ones through; the second filter holds
those, the third the listed keys that the second lets through, and so on until
none is left.  For all keys of these pages, the first filter that a key is
not in tells exactly whether it is listed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.words import byte_set, mixed, split_words
from grantlake.sources.tables import read_table

PAGES = "pages"
#: Host and beginning of the path.  The longest rule that fits a URL decides.
BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")

#: A rule file of this many characters is the largest that one process keeps in memory; filters are smaller still.
LARGEST_RULES = 256 << 20


class Filter:
    """A Bloom filter over 64-bit hashes."""

    def __init__(self, hashes: np.ndarray, error: float, salt: int) -> None:
        self.salt = np.uint64(salt)
        self.rounds = max(1, round(-np.log2(error)))
        self.size = np.uint64(max(64, int(len(hashes) * self.rounds / np.log(2)) + 1))
        self.bits = np.zeros(int(self.size) // 8 + 1, dtype=np.uint8)
        for places in self.places(hashes):
            np.bitwise_or.at(self.bits, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))

    def places(self, hashes: np.ndarray):
        first, second = mixed(hashes + self.salt), mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)
        for k in range(self.rounds):
            yield (mixed(first + np.uint64(k) * second) % self.size).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for places in self.places(hashes):
            found &= (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
        return found


@dataclass
class Cascade:
    filters: list[Filter]

    def lists(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for keys that the cascade was built against."""
        listed = np.full(len(hashes), len(self.filters) % 2 == 1)
        open_ = np.arange(len(hashes))
        for level, one in enumerate(self.filters):
            inside = one.has(hashes[open_])
            listed[open_[~inside]] = level % 2 == 1
            open_ = open_[inside]
        return listed


def key_hashes(keys: pa.Array) -> np.ndarray:
    """One hash for each string: the string is taken as a single word."""
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(whole(x) for x in split_words(keys, byte_set()))])


def whole(words) -> np.ndarray:
    hashes = np.zeros(len(words.rows), dtype=np.uint64)
    hashes[words.counts() > 0] = words.hashes
    return hashes


def build_cascade(spark: SparkSession, listed: list[str], keys: DataFrame) -> Cascade:
    """A cascade for ``listed``, exact for every string in the one column of ``keys``.

    Only keys that pass the first filter leave the executors.  Its error is
    set so that about as many unlisted keys pass as there are listed ones.
    """
    (column,) = keys.columns
    own = np.unique(key_hashes(pa.array(listed, pa.string())))
    if not len(own):
        return Cascade([])
    total = keys.agg(F.approx_count_distinct(column)).first()[0]
    first = Filter(own, min(0.5, len(own) / max(total, 1)), 1)
    shared = spark.sparkContext.broadcast(first)

    @F.arrow_udf("boolean")
    def passes(values: pa.Array) -> pa.Array:
        return pa.array(shared.value.has(key_hashes(values)))

    passed = keys.where(passes(column)).distinct().toArrow().column(0).combine_chunks()
    wrong = np.setdiff1d(key_hashes(passed), own)
    filters, inside, outside = [first], wrong, own
    while len(inside):
        filters.append(Filter(inside, 0.5, len(filters) + 1))
        inside, outside = outside[filters[-1].has(outside)], inside
    return Cascade(filters)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z in lower case, and path; both empty for null and for URLs without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Every string that a rule fitting this URL could be, longest first.

    A rule is an end of the host and a beginning of the path, so only the
    label counts and path lengths that occur among the rules are tried.
    """
    shapes = sorted({(x.partition("/")[0].count(".") + 1, len(x) - x.index("/")) for x in rules})
    keys = [F.when(F.length(path) >= length, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))) for labels, length in shapes]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*keys))), lambda a, b: F.length(b) - F.length(a))


def judge_urls(spark: SparkSession, pages: DataFrame, blocked: list[str], allowed: list[str]) -> DataFrame:
    """Add host, path, rule and verdict to the pages; columns of these names are replaced.

    Rules are written host/path.  A rule fits its host and all hosts below
    it, if the path begins with the rule's.  The longest fitting rule
    decides, and a rule on both lists blocks.  URLs that no rule fits are
    allowed, null and malformed ones too.
    """
    rules = sorted({*blocked, *allowed})
    if sum(map(len, rules)) > LARGEST_RULES:
        raise ValueError("the rules are too large to be sent to every executor")
    host, path = host_and_path(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = rule_keys(F.col("host"), F.col("path"), rules)
    universe = split.select(F.explode(keys).alias("key"))
    shared = spark.sparkContext.broadcast([build_cascade(spark, x, universe) for x in (blocked, allowed)])

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def decide(candidates: pa.Array) -> pa.Array:
        hashes = key_hashes(candidates.flatten())
        block, allow = (x.lists(hashes) for x in shared.value)
        hit = np.flatnonzero(block | allow)
        rows = np.repeat(np.arange(len(candidates)), candidates.value_lengths().to_numpy(zero_copy_only=False))
        found, at = np.unique(rows[hit], return_index=True)
        place = np.full(len(candidates), -1)
        place[found] = hit[at]
        rule = candidates.flatten().take(pa.array(place, mask=place < 0))
        verdict = np.where((place >= 0) & block[place] if len(block) else np.zeros(len(place), dtype=bool), "block", "allow")
        return pa.StructArray.from_arrays([rule, pa.array(verdict.tolist(), pa.string())], names=["rule", "verdict"])

    judged = split.withColumn("rule", decide(keys))
    return judged.withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule that fits its URL best."""
    pages = read_table(spark, base_dir, PAGES).select("page_id", "url")
    return judge_urls(spark, pages, list(BLOCKED), list(ALLOWED)).drop("url")
