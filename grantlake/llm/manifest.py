"""A manifest of hashes that proves which documents a dataset holds.

The documents of each source are the leaves of a tree whose nodes hash up to
16 nodes below them; the sources' roots are the leaves of one more tree.  A
node is labelled with the interval of leaf ranks that it covers.  An ancestor
is a node whose interval contains another's, found in the one bucket of its
level where it can lie, and the siblings of a node are what its parent covers
outside the node's own interval.

A proof (``path``) lists for each level the hashes left and right of the node
on the way to the root, so one document can be checked without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.tables import saved
from grantlake.operators.ranking import positions

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document: every field with its length in bytes, or ``-`` if it is null."""

    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(changed.get(name, F.col(name))) for name in FIELDS)), 256)


def joined_hashes(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["hash"]), "")


def is_only_node(below: Column) -> Column:
    """Whether a tree has no more than this node, which then needs no parent."""
    return (F.size(below) == 1) & (below[0]["first"] == 0)


def parents(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of a level, with the up to 16 nodes below each; trees of one node keep it as it is."""
    node = F.struct("first", *(name for name in nodes.columns if name not in ("tree", "first")))
    grouped = nodes.groupBy("tree", bucket("first", level).alias("bucket")).agg(F.sort_array(F.collect_list(node)).alias("below"))
    own = F.when(is_only_node(F.col("below")), F.col("below")[0]["hash"]).otherwise(F.sha2(joined_hashes(F.col("below")), 256))
    return grouped.select("tree", F.col("below")[0]["first"].alias("first"), F.element_at("below", -1)["last"].alias("last"), own.alias("hash"), "below")


def bucket(first: str, level: int) -> Column:
    """Where in its level a node can lie that covers this rank."""
    return F.expr(f"{first} div {FAN_OUT**level}")


def path_from(first: Column, last: Column, covered: Column, above: Column) -> Column:
    """A node's path: the nodes that its parent covers outside the node's interval, then the parent's path."""
    left = joined_hashes(F.filter(covered, lambda x: x["last"] <= first))
    right = joined_hashes(F.filter(covered, lambda x: x["first"] >= last))
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return F.when(is_only_node(covered), above).otherwise(F.concat(step, above))


def tree_levels(spark: SparkSession, leaves: DataFrame, height: int) -> list[DataFrame]:
    """All levels above the leaves, the lowest first; the highest has one node for each tree."""
    levels = [saved(spark, parents(leaves, 1), "tree-level")]
    for level in range(2, height + 1):
        levels.append(saved(spark, parents(levels[-1].drop("below"), level), "tree-level"))
    return levels


def height_for(leaves: int) -> int:
    height = 1
    while FAN_OUT**height < leaves:
        height += 1
    return height


def leaf_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Give every leaf its path.  ``tops`` is the highest level with ``path`` and columns to hand down."""
    handed = [name for name in tops.columns if name not in levels[-1].columns and name != "path"]
    known = tops
    for level in range(len(levels) - 1, 0, -1):
        above = known.select("tree", bucket("first", level + 1).alias("bucket"), F.col("first").alias("from"), F.col("last").alias("to"), F.col("below").alias("covered"), F.col("path").alias("above"), *handed)
        nodes = levels[level - 1].withColumn("bucket", bucket("first", level + 1))
        held = nodes.join(above, ["tree", "bucket"]).where("from <= first and last <= to")
        path = path_from(F.col("first"), F.col("last"), F.col("covered"), F.col("above"))
        known = held.select(*levels[level - 1].columns, path.alias("path"), *handed)
    leaf = known.select("*", F.explode("below").alias("leaf"))
    return leaf.select("leaf", path_from(F.col("leaf.first"), F.col("leaf.last"), F.col("below"), F.col("path")).alias("path"), *handed)


def with_proofs(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` (of the source), ``root`` (of everything) and ``path`` to ``leaves``.

    ``leaves`` has the columns source, doc_id and leaf (a hash), and others
    that are kept.  Documents of a source are ordered by id, null first, then
    by hash, so repeated rows are leaves of their own and swapping them
    changes nothing.  Sources are ordered by bytes, null first.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    row = F.struct(*leaves.columns)
    slim = saved(spark, leaves.select(tree.alias("tree"), row.alias("row")), "leaves")
    sizes = slim.groupBy("tree").count().agg(F.max("count"), F.count("*")).first()
    largest, sources = sizes[0] or 0, sizes[1]

    ranked = positions(slim, ["tree"], [F.col("row.doc_id").asc_nulls_first(), F.col("row.leaf")], "last")
    nodes = ranked.select("tree", (F.col("last") - 1).alias("first"), "last", F.col("row.leaf").alias("hash"), "row")
    levels = tree_levels(spark, nodes, height_for(largest))

    subroots = positions(levels[-1].select("tree", "hash"), [], [F.col("tree")], "last")
    nodes = subroots.select(F.lit("").alias("tree"), (F.col("last") - 1).alias("first"), "last", "hash", F.col("tree").alias("source_tree"))
    upper = tree_levels(spark, nodes, height_for(sources))
    upper_paths = leaf_paths(upper, upper[-1].select("*", F.col("hash").alias("root"), F.array().cast(PATH).alias("path")))

    above = upper_paths.select(F.col("leaf.source_tree").alias("tree"), F.col("leaf.hash").alias("subroot"), "root", "path")
    found = leaf_paths(levels, levels[-1].join(above, "tree"))
    added = ["subroot", "root", "path"]
    return found.select(*(F.col(f"leaf.row.{name}") for name in leaves.columns if name not in added), *added)


def document_manifest(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The leaf, subroot, root and path of every document."""
    return with_proofs(spark, documents.select("source", "doc_id", leaf_hash().alias("leaf")))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it differs from the true one if the document was changed."""
    return F.aggregate(path, leaf, lambda found, step: F.sha2(F.concat(step["left"], found, step["right"]), 256))


def path_hash(path: Column) -> Column:
    """The hash of all siblings of a path, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)
