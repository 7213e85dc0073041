"""Conversation trees, manifests and shards on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from grantlake.llm import conversation_tree, manifest, shards


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    found, totals = set(), {}
    for node in sorted(members, key=len, reverse=True):
        inner = [totals[x] for x in below[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(x[0] for x in inner) or 1, sum(x[1] for x in inner) + saved
        ends = ",".join(str(x) for x in sorted(members[node]) if len(conversations[x]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(inner), *totals[node], sha(ends)))
    return found


def test_conversation_tree_agrees_with_a_plain_one(spark):
    # Made-up chat turns.
    draw = random.Random(5)
    conversations = {k: [(draw.choice(("user", "bot")), draw.choice(("yes", "nö", ""))) for _ in range(draw.randint(0, 6))] for k in range(150)}
    conversations |= {k: [("user", "yes")] * 3 for k in range(150, 70_000, 3_001)}
    conversations[7] = [("user", "yes")] * 60
    rows = [(k, n or None, role or None, text or None, n) for k, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, partition int")
    turns = table.select("conv_id", "turn", conversation_tree.turn_code().alias("code"))
    everyone = spark.createDataFrame([(k,) for k in [*conversations, None]], "conv_id long")
    for piece_turns in (3, 1_000):
        found = conversation_tree.beginning_nodes(spark, turns, everyone, piece_turns).collect()
        assert len(found) == len(set(found))
        assert {tuple(x) for x in found} == plain_tree(conversations)
    with_turns = {k: turns for k, turns in conversations.items() if turns}
    assert {tuple(x) for x in conversation_tree.shared_beginnings(spark, table).collect()} == plain_tree(with_turns)
    assert conversation_tree.shared_beginnings(spark, table.limit(0)).count() == 0


def test_manifest_proves_documents(spark):
    sizes = {None: 1, "": 16, "a": 17, "é": 300}
    rows = [(n % 290 if n > 3 else None, source, "en", None, f"Text {n % 290}", "x") for source, size in sizes.items() for n in range(size)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree string")
    leaves = documents.select("*", manifest.leaf_hash().alias("leaf"))
    found = manifest.with_proofs(spark, leaves).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert Counter((x.doc_id, x.source, x.text, x.tree) for x in found) == Counter((x[0], x[1], x[4], x[5]) for x in rows)

    subroots = []
    for source in sizes:
        own = sorted((x for x in found if x.source == source), key=lambda x: (x.doc_id is not None, x.doc_id or 0, x.leaf))
        level = [x.leaf for x in own]
        while len(level) > 1:
            level = [sha("".join(level[k : k + 16])) for k in range(0, len(level), 16)]
        assert {x.subroot for x in own} == set(level)
        subroots += level
    assert {x.root for x in found} == {x.folded for x in found} == {sha("".join(subroots))}
    assert next(x.leaf for x in found if x.doc_id == 9 and x.source == "é") == sha("1:92:é2:en-6:Text 9")

    changed = F.coalesce(manifest.folded(F.sha2("leaf", 256), F.col("path")) == F.col("root"), F.lit(True))
    assert manifest.document_manifest(spark, documents).where(changed).count() == 0
    assert manifest.document_manifest(spark, documents.limit(0)).count() == 0


def test_shards_are_exact_and_keep_all_columns(spark):
    rows = [(k % 40 or None, None if k % 7 == 0 else "x" * k, k) for k in range(101)]
    table = spark.createDataFrame(rows, "doc_id long, row string, shard int").repartition(5).withColumn("start", F.lit(1))
    found = shards.shuffled(spark, table, shards=4, bin_rows=10).collect()
    assert Counter((x.doc_id, x.row) for x in found) == Counter(x[:2] for x in rows)
    places = defaultdict(list)
    for x in found:
        places[x.shard].append(x.slot)
    assert {k: sorted(v) for k, v in places.items()} == {0: list(range(26))} | {k: list(range(25)) for k in (1, 2, 3)}
    assert shards.shuffled(spark, table.limit(0)).count() == 0


def test_counts_between_partitions_and_bins_follow_their_law():
    sizes, bins = np.array([5, 0, 12, 3]), np.array([7, 7, 6])
    bounds = np.cumsum([0, *sizes])
    matrices = np.array([[shards.partition_places(seed, bounds, k, bins) for k in range(4)] for seed in range(4_000)])
    assert (matrices.sum(axis=2) == sizes).all() and (matrices.sum(axis=1) == bins).all()
    # A hypergeometric count has this mean and variance.
    share, total = bins / 20, 20
    assert np.abs(matrices.mean(axis=0) - np.outer(sizes, share)).max() < 0.1
    expected = np.outer(sizes * (total - sizes) / (total - 1), share * (1 - share))
    assert np.abs(matrices.var(axis=0) - expected).max() < 0.15


def test_large_draws_follow_the_same_law():
    draw = np.random.default_rng(3)
    found = np.array([shards.large_draw(draw, 600, 400, 300) for _ in range(6_000)])
    variance = 300 * 0.6 * 0.4 * 700 / 999
    assert abs(found.mean() - 180) < 0.5 and abs(found.var() / variance - 1) < 0.1
    huge = shards.places_taken(draw, np.full(3, 4 * 10**9), 9 * 10**9)
    assert huge.sum() == 9 * 10**9 and np.abs(huge / 3e9 - 1).max() < 1e-3
