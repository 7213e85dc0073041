"""Near-duplicate documents by an exact similarity join on word n-grams.

1. Screen.  Most documents share too few n-grams with any other to have a
   near duplicate.  A consistent sample of each document's n-grams proves it.
2. Prefix filter.  The n-grams of the remaining sets are ordered rare first.
   Two similar sets share an n-gram within the first fifth of that order.
3. Candidates share a prefix n-gram and pass the length, positional and suffix
   filters.  Each set is first compared with the most central member it
   meets.  Then only pairs in different groups are left to compare.
4. Every remaining pair is verified once, on whole n-gram sets.

Documents with equal sets count as one throughout, so copies never pair up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.blocks import KEYS, block_count, key_rows, member, shared_keys
from grantlake.llm.tables import documents_named, row_name, saved
from grantlake.llm.tokens import DOCUMENTS
from grantlake.llm.words import WHITE_SPACE, Words, mixed, sequence_hashes, split_words
from grantlake.sources.tables import read_table

NGRAM = 5
#: Share of all n-grams, by hash, that the screen looks at.
SAMPLED = 0.35
SAMPLE_BELOW = np.uint64(int(SAMPLED * 2**64))
#: Rounds that compare each set with one central member; the last step compares all that is left.
ROUNDS = 3

SETS = "doc_id long, row string, block int, n int, set_id binary, ngrams array<long>"
PREFIXES = "key long, set_id binary, n int, place int, low int, rare int"


def least_overlap(size: int) -> int:
    """N-grams that a set of this size shares with any similar set: a union is never smaller than the set."""
    return -(-4 * size // 5)


def ngram_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text in order of their hashes; a shorter text is one n-gram, without words it has none."""
    at, hashes = words.ngrams(NGRAM)
    bounds = np.searchsorted(at, words.first)
    for row, count in enumerate(words.counts().tolist()):
        if count >= NGRAM:
            found = np.sort(hashes[bounds[row] : bounds[row + 1]])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif count:
            yield sequence_hashes(words.hashes[words.first[row] : words.first[row + 1]], count)
        else:
            yield np.zeros(0, dtype=np.uint64)


def set_id(ngrams: np.ndarray) -> bytes:
    """128 bits that equal sets have in common."""
    return np.array([mixed(ngrams).sum(dtype=np.uint64), mixed(ngrams ^ np.uint64(0x5DEECE66D1234567)).sum(dtype=np.uint64) + np.uint64(len(ngrams))]).tobytes()


def sample(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[: np.searchsorted(ngrams, SAMPLE_BELOW)] >> np.uint64(16)


def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sampled n-grams for each block.  Texts with equal sets in one piece count once."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for words in split_words(batch.column("text"), WHITE_SPACE, lower=True):
            sets = {(set_id(x), blocks[row]): sample(x) for row, x in zip(words.rows, ngram_sets(words), strict=True)}
            owners = np.repeat(np.array([block for _, block in sets], dtype=np.int64), [len(x) for x in sets.values()])
            yield key_rows(np.concatenate([np.zeros(0, dtype=np.uint64), *sets.values()]), owners)


def screened_sets(key: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
    """All documents of a block; n-grams only for sets that may have a similar one, and once for each set."""
    known, seen = np.sort(shared["key"].to_numpy()), set()
    sizes, names, kept = [], [], []
    for words in split_words(texts["text"].combine_chunks(), WHITE_SPACE, lower=True):
        for ngrams in ngram_sets(words):
            name, chosen = set_id(ngrams), sample(ngrams)
            absent = len(chosen) - int(member(chosen.view(np.int64), known).sum())
            possible = len(ngrams) > 0 and absent <= len(ngrams) - least_overlap(len(ngrams)) and name not in seen
            if possible:
                seen.add(name)
            sizes.append(len(ngrams))
            names.append(name)
            kept.append(ngrams.view(np.int64) if possible else None)
    columns = [texts["doc_id"], texts["row"], pa.array([key[0].as_py()] * len(sizes), pa.int32()), pa.array(sizes, pa.int32()), pa.array(names, pa.binary()), pa.array(kept, pa.list_(pa.int64()))]
    return pa.Table.from_arrays(columns, names=["doc_id", "row", "block", "n", "set_id", "ngrams"])


def set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All n-grams of the screened sets for each block, to count in how many sets each occurs."""
    for batch in batches:
        lengths = batch.column("ngrams").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        yield key_rows(batch.column("ngrams").flatten().to_numpy().view(np.uint64), np.repeat(batch.column("block").to_numpy(), lengths))


def prefixes(key: tuple, sets: pa.Table, counts: pa.Table) -> pa.Table:
    """Each set's first n-grams in the order rare first, without those of no other set.

    ``place`` is the place in that order, ``low`` how many of the set's
    n-grams have a negative hash, and ``rare`` how many no other set has.
    """
    order = np.argsort(counts["key"].to_numpy())
    known, totals = counts["key"].to_numpy()[order], counts["total"].to_numpy()[order]
    rows = []
    for name, ngrams in zip(sets["set_id"].to_pylist(), sets["ngrams"], strict=True):
        ngrams = ngrams.values.to_numpy()
        size = len(ngrams)
        found = ngrams[member(ngrams, known)]
        found = found[np.lexsort((found, totals[np.searchsorted(known, found)]))]
        rare = size - len(found)
        chosen = found[: max(0, size - least_overlap(size) + 1 - rare)]
        rows.append((chosen, name, size, rare + np.arange(len(chosen)), int((ngrams < 0).sum()), rare))
    lengths = [len(x[0]) for x in rows]
    spread = lambda k, kind: pa.array([x[k] for x in rows], kind).take(pa.array(np.repeat(np.arange(len(rows)), lengths)))
    joined = lambda k: np.concatenate([np.zeros(0, dtype=np.int64), *(x[k] for x in rows)])
    columns = [pa.array(joined(0)), spread(1, pa.binary()), spread(2, pa.int32()), pa.array(joined(3), pa.int32()), spread(4, pa.int32()), spread(5, pa.int32())]
    return pa.Table.from_arrays(columns, names=[x.split()[0] for x in PREFIXES.split(", ")])


def similar(overlap: Column, one: Column, other: Column) -> Column:
    """100 * intersection >= 80 * union, for sets of sizes ``one`` and ``other``."""
    return 9 * overlap >= 4 * (one + other)


def may_be_similar(a: str, b: str) -> Column:
    """Length, positional and suffix filter for two sets that share an n-gram.

    After their first common n-gram, sets share at most what is left of the
    shorter rest.  Below and above a fixed hash, they share at most the
    smaller part.
    """
    one, other = F.col(f"{a}.n"), F.col(f"{b}.n")
    length = 5 * F.least(one, other) >= 4 * F.greatest(one, other)
    rest = F.least(one - F.col(f"{a}.place"), other - F.col(f"{b}.place"))
    parts = F.least(f"{a}.low", f"{b}.low") + F.least(one - F.col(f"{a}.low"), other - F.col(f"{b}.low"))
    return length & similar(rest, one, other) & similar(parts, one, other)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct pairs (a, b) whose whole sets are similar."""
    own = lambda name: sets.select(F.col("set_id").alias(name), F.col("ngrams").alias(f"{name}_ngrams"))
    joined = pairs.join(own("a"), "a").join(own("b"), "b")
    overlap = F.size(F.array_intersect("a_ngrams", "b_ngrams"))
    return joined.where(similar(overlap, F.size("a_ngrams"), F.size("b_ngrams"))).select("a", "b")


def grouped(spark: SparkSession, groups: DataFrame, links: DataFrame) -> DataFrame:
    """Join groups (set_id, home) along links until none connects two homes.

    Every home moves to the smallest home it is linked with, and moves are
    followed to their end before the next look at the links.
    """
    while True:
        homes = lambda name: groups.select(F.col("set_id").alias(name), F.col("home").alias(f"{name}_home"))
        ends = links.join(homes("a"), "a").join(homes("b"), "b").where("a_home <> b_home")
        moves = ends.select(F.greatest("a_home", "b_home").alias("home"), F.least("a_home", "b_home").alias("to"))
        moves = saved(spark, moves.groupBy("home").agg(F.min("to").alias("to")), "moves")
        if moves.isEmpty():
            return groups
        while True:
            onward = moves.select(F.col("home").alias("to"), F.col("to").alias("next"))
            followed = saved(spark, moves.join(onward, "to", "left").select("home", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "moves")
            moves = followed.select("home", "to")
            if followed.where("moved").isEmpty():
                break
        groups = saved(spark, groups.join(moves, "home", "left").select("set_id", F.coalesce("to", "home").alias("home")), "groups")


def central_pairs(prefixes: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """At most one pair for each set: with a member of another group that it shares a prefix n-gram with.

    Each n-gram names one member for all sets that have it: first the one
    with the fewest n-grams of its own, which the others were likely made
    from, later another in each turn.
    """
    known = prefixes.join(groups, "set_id")
    order = F.struct(F.col("rare") / F.col("n") if turn == 0 else F.xxhash64("home", F.lit(turn)), F.xxhash64("set_id", F.lit(turn)), *("set_id", "n", "place", "low", "home"))
    leaders = known.groupBy("key").agg(F.min(order).alias("leader")).select("key", "leader.*")
    met = known.alias("a").join(leaders.alias("b"), "key").where((F.col("a.home") != F.col("b.home")) & may_be_similar("a", "b"))
    counted = met.groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).count()
    best = counted.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def main_groups(known: DataFrame) -> DataFrame:
    """For each n-gram whose sets lie in several groups, the group with the most of them; of equals, the smallest.

    Groups are counted by their names in hexadecimal, as ``mode`` tells equal byte arrays apart.
    """
    main = F.unhex(F.mode(F.hex("home"), deterministic=True)).alias("main")
    found = known.groupBy("key").agg(F.min("home").alias("low_home"), F.max("home").alias("high_home"), main)
    return found.where("low_home <> high_home").select("key", "main")


def remaining_pairs(spark: SparkSession, prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """All candidate pairs between different groups.

    N-grams whose sets all lie in one group are left out first.  For the
    others, sets of the largest group by name only meet sets outside it.
    """
    known = prefixes.join(groups, "set_id")
    open_ = known.join(saved(spark, main_groups(known), "main-groups"), "key")
    outside = open_.where("home <> main")
    met = outside.alias("a").join(open_.alias("b"), "key")
    once = (F.col("b.home") == F.col("b.main")) | (F.col("a.set_id") < F.col("b.set_id"))
    met = met.where((F.col("a.home") != F.col("b.home")) & once & may_be_similar("a", "b"))
    return met.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()


def near_duplicate_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    ``home`` names the component and ``row`` the document, for joins.

    Words are lower-cased from A to Z and split at white space.  Two documents
    link if their sets of five-word n-grams have a Jaccard similarity of 0.8
    or more.  Null texts and texts without words link with nothing.  Rows with
    one id and different texts are judged apart.  A document without an id
    takes part; its component is null only if no member has an id.
    """
    count = block_count(documents)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    blocks = documents.select(F.col("doc_id").cast("long"), "text", row_name().alias("row"), block.alias("block"))
    shared = shared_keys(blocks.select("text", "block").mapInArrow(sample_keys, KEYS)).select("block", "key").distinct()
    sets = saved(spark, blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(screened_sets, SETS), "ngram-sets")

    whole = saved(spark, sets.where("ngrams is not null").select("set_id", "block", "ngrams").dropDuplicates(["set_id"]), "screened-sets")
    totals = shared_keys(whole.select("block", "ngrams").mapInArrow(set_keys, KEYS)).groupBy("block", "key").agg(F.max("total").alias("total"))
    found = saved(spark, whole.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(prefixes, PREFIXES), "prefixes")

    groups = saved(spark, found.select("set_id", F.col("set_id").alias("home")).distinct(), "groups")
    for turn in range(ROUNDS):
        groups = grouped(spark, groups, saved(spark, verified(central_pairs(found, groups, turn), whole), "links"))
    groups = grouped(spark, groups, saved(spark, verified(remaining_pairs(spark, found, groups), whole), "links"))

    # Members of one set meet as partial minima first, so a set with many copies fills no task.
    smallest = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    homes = smallest.join(groups, "set_id", "left").withColumn("home", F.coalesce("home", "set_id"))
    components = homes.groupBy("home").agg(F.min("first").alias("component_id"))
    result = sets.join(homes.join(components, "home").select("set_id", "home", "component_id"), "set_id", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"), "home", "row")


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Documents without words stay.  Of repeated rows, one stays.
    """
    groups = near_duplicate_groups(spark, documents)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))).alias("first")
    kept = groups.where("n_shingles > 0").groupBy("home").agg(first).select("first.row")
    kept = kept.unionByName(groups.where("n_shingles = 0").select("row")).distinct()
    return documents_named(documents, kept, once=True)


def duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark, read_table(spark, base_dir, DOCUMENTS)).drop("home", "row")
