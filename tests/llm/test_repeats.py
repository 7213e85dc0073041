"""Near duplicates, repeated passages and benchmark passages against brute force on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from grantlake.llm import blocks, contamination, near_duplicates, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, block string, key int"


@pytest.fixture(scope="module")
def rows():
    """Texts of several lengths with altered and exact copies, shared passages, a repeated row, nulls and empty texts."""
    draw = random.Random(2)
    shared = [f"p{k}" for k in range(45)]
    found = []
    for length in (3, 8, 40, 120, 300):
        base = [f"w{draw.randint(0, 4000)}" for _ in range(length)]
        for _ in range(40):
            words = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
                words[draw.randrange(length)] = f"X{draw.randint(0, 50)}"
            if draw.random() < 0.2:
                words[length // 2 : length // 2] = shared[draw.randint(0, 20) :]
            found.append((len(found), " ".join(words)))
    found += [(9000, None), (9001, ""), (9002, "a"), (9003, "A"), (None, "a"), (None, " ".join(shared)), (9004, " \n "), found[7], (9005, "b " * 70)]
    return found


@pytest.fixture
def documents(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 14)
    return spark.createDataFrame([(*x, "extra", 1) for x in rows], SCHEMA)


def components(rows):
    sets, having = [], defaultdict(list)
    for at, (_, text) in enumerate(rows):
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
        for x in sets[-1]:
            having[x].append(at)
    home = list(range(len(rows)))
    for (a, b), n in Counter(pair for x in having.values() for pair in combinations(x, 2)).items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n) and home[a] != home[b]:
            old, new = home[a], home[b]
            home = [new if x == old else x for x in home]
    least = {h: min((rows[k][0] for k in range(len(rows)) if home[k] == h and rows[k][0] is not None), default=None) for h in set(home)}
    return sorted((str(rows[k][0]), len(sets[k]), str(least[home[k]] if sets[k] else rows[k][0])) for k in range(len(rows)))


def test_near_duplicates(spark, rows, documents):
    found = near_duplicates.near_duplicate_groups(spark, documents).collect()
    assert sorted((str(x.doc_id), x.n_shingles, str(x.component_id)) for x in found) == components(rows)


def test_main_group_has_the_most_sets(spark):
    rows = [(key, bytes([home])) for key in range(20) for home in (1, 2, 3, 3, 3, 4, 5)] + [(20, b"b"), (20, b"a"), (21, b"a"), (21, b"a")]
    found = near_duplicates.main_groups(spark.createDataFrame(rows, "key long, home binary")).collect()
    assert {x.key: bytes(x.main) for x in found} == {key: b"\x03" for key in range(20)} | {20: b"a"}


def test_one_of_each_group_stays(spark, rows, documents):
    kept = near_duplicates.without_near_duplicates(spark, documents)
    assert kept.columns == documents.columns
    assert sorted(str(x.doc_id) for x in kept.collect()) == sorted({x[2] for x in components(rows)})


def test_repeated_passages(spark, rows, documents):
    order = lambda doc, at: (doc is not None, doc or 0, at)
    first: dict[tuple, tuple] = {}
    split = [(doc, WORD.findall(text or "")) for doc, text in rows]
    for doc, words in split:
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            first[window] = min(first.get(window, order(doc, at)), order(doc, at))
    want = []
    for doc, words in split:
        gone = {at + k for at in range(len(words) - 19) if first[tuple(words[at : at + 20])] < order(doc, at) for k in range(20)}
        want.append((str(doc), len(words), len(gone), " ".join(x for at, x in enumerate(words) if at not in gone)))
    found = passages.remove_repeated_passages(spark, documents).collect()
    assert sorted((str(x.doc_id), x.n_words, x.n_removed, x.text) for x in found) == sorted(want)
    assert sum(x[2] for x in want) > 1000


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicate_groups(spark, none).count() == 0
    assert passages.remove_repeated_passages(spark, none).count() == 0


@pytest.mark.parametrize("block_chars", [8 << 20, 3])
def test_benchmark_passages(spark, monkeypatch, block_chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    texts = spark.createDataFrame([(1, "a b c d e f"), (2, "c d"), (3, None), (4, ""), (5, "x C, D! y A b"), (6, "q")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "c d"), (8, "b c d e"), (None, "q"), (9, ""), (7, "a b"), (10, None)], "item_id long, text string")
    found = texts.select("doc_id", contamination.benchmark_overlap(spark, "text", items, 3).alias("x")).orderBy("doc_id").collect()
    assert [(x.x.n_words, x.x.hits, x.x["items"]) for x in found] == [
        (6, [0, 1, 2, 3, 4], ["7", "8"]), (2, [0, 1], ["7"]), (0, [], []), (0, [], []), (6, [1, 2, 4, 5], ["7"]), (1, [0], []),
    ]
    assert texts.select(contamination.benchmark_overlap(spark, "text", items.limit(0)).alias("x")).where("size(x.hits) > 0").count() == 0
