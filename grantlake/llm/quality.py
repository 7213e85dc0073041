"""Quality rules for documents: fixed limits, then robust outliers for each language and source.

Every document has a vector of statistics: mean word length, and the shares
of symbols, repeated lines and repeated phrases.  For each language and
source, the centre and covariance are those of the three quarters of the
documents that lie closest together (the minimum covariance determinant,
reached by repeated concentration).  The fewer documents a source has, the
more its estimates are drawn towards those of its language.  A document far
from the centre, measured in that covariance, is rejected.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.tables import documents_named, let, row_name, saved
from grantlake.llm.tokens import DOCUMENTS
from grantlake.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
#: Percent of a document's words that may lie in phrases it repeats.
MOST_REPEATED = 50

STATISTICS = ("word_length", "symbols", "dup_lines", "repeats")
#: The least standard deviation of each statistic, so that a group of spotless documents doesn't reject a small blemish.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.05, "dup_lines": 0.1, "repeats": 0.1}
#: Share of each group that the estimates rest on, and what its covariance is multiplied by to match normal data of four dimensions.
CENTRAL_SHARE, CONSISTENCY = 0.75, 1.49
#: Concentration steps; the determinant hardly falls after the third.
STEPS = 3
#: The estimates of a language count as much as so many documents of the source.
LANGUAGE_WEIGHT = 200
#: Squared distance beyond which a document is rejected; of normal data, one in a hundred thousand lies further out.
FARTHEST = 28.5


def repeated_words(words: Column) -> Column:
    """Words that lie in three-word windows found at least twice in ``words``.

    Each window becomes one number, its hash with the low bits replaced by
    its position, so that sorting puts equal windows side by side.
    """

    def count(hashes: Column, low: Column) -> Column:
        high = F.bitwise_not(low)
        keys = F.sort_array(F.transform(hashes, lambda x, at: x.bitwiseAND(high).bitwiseOR(at.cast("long"))))
        same = lambda a, b: F.when(a.bitwiseAND(high) == b.bitwiseAND(high), F.array(a.bitwiseAND(low), b.bitwiseAND(low)))
        found = let(keys, lambda keys: F.filter(F.zip_with(keys, F.slice(keys, 2, F.size(keys)), same), lambda x: x.isNotNull()))
        starts = F.array_sort(F.array_distinct(F.flatten(found)))
        state = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(starts, state, lambda s, x: F.struct(x.alias("last"), (s["total"] + F.least(F.lit(3), x - s["last"])).alias("total")))["total"]

    none = F.lit(0).cast("long")
    windows = F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))
    low = lambda hashes: F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long") - 1
    repeated = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(let(low(hashes), lambda mask: count(hashes, mask)))
    return F.when(F.size(words) < 3, none).otherwise(let(F.slice(windows, 1, F.size(words) - 2), repeated))


def text_statistics(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda words, lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
    )
    return let(F.array_remove(F.split(text, WHITE_SPACE), ""), lambda words: let(lines, lambda lines: counts(words, lines)))


def statistic_vector() -> dict[str, Column]:
    """The transformed statistics; logarithms and square roots keep a long tail from widening the estimates."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log((F.col("word_chars") + 1) / words),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "dup_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
    }


def distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution with the group's Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"mean_{i}")
        solved.append(reduce(lambda total, j: total - F.col(f"root_{i}{j}") * solved[j], range(i), rest) / F.col(f"root_{i}{i}"))
    return reduce(lambda a, b: a + b, (x * x for x in solved))


def pairs() -> list[tuple[int, int]]:
    """Places in the lower half of a covariance matrix, row by row."""
    return [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]


def moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance for each group."""
    means = [F.avg(x).alias(f"mean_{i}") for i, x in enumerate(STATISTICS)]
    return rows.groupBy("group").agg(*means, *(F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"cov_{i}{j}") for i, j in pairs()))


def factored(found: DataFrame) -> DataFrame:
    """Replace each covariance by its Cholesky factor, with the least spreads added."""
    for i, j in pairs():
        value = F.col(f"cov_{i}{j}") * CONSISTENCY
        value = value + LEAST_SPREAD[STATISTICS[i]] ** 2 if i == j else value
        value = reduce(lambda total, k: total - F.col(f"root_{i}{k}") * F.col(f"root_{j}{k}"), range(j), value)
        found = found.withColumn(f"root_{i}{j}", F.sqrt(value) if i == j else value / F.col(f"root_{j}{j}"))
    return found.drop(*(f"cov_{i}{j}" for i, j in pairs()))


def central_moments(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Mean and covariance of the closest three quarters of each group.

    The first centre is the median of every statistic, with the least
    spreads as its scale.  Each step keeps the closest three quarters of a
    group and estimates anew.  A group's rows meet only as partial sums and
    sketches, so a group that holds most rows is spread over all tasks.
    """
    medians = [F.percentile_approx(x, 0.5).alias(f"mean_{i}") for i, x in enumerate(STATISTICS)]
    scales = {f"root_{i}{j}": F.lit(LEAST_SPREAD[STATISTICS[i]] if i == j else 0.0) for i, j in pairs()}
    centres = rows.groupBy("group").agg(*medians).withColumns(scales)
    for _ in range(STEPS):
        measured = rows.join(centres, "group").select("group", *STATISTICS, distance().alias("far"))
        limits = measured.groupBy("group").agg(F.percentile_approx("far", CENTRAL_SHARE).alias("limit"))
        found = saved(spark, moments(measured.join(limits, "group").where("far <= limit")), "estimates")
        centres = factored(found)
    return found


def drawn_to_language(sources: DataFrame, languages: DataFrame) -> DataFrame:
    """The moments of each source (group, language, size) mixed with those of its language, by size.

    The covariance is that of the mixture, so it covers the way between both centres.
    """
    own = F.col("size") / (F.col("size") + LANGUAGE_WEIGHT)
    mixed = lambda name: own * F.col(f"s.{name}") + (1 - own) * F.col(f"l.{name}")
    apart = lambda i: F.col(f"s.mean_{i}") - F.col(f"l.mean_{i}")
    means = [mixed(f"mean_{i}").alias(f"mean_{i}") for i in range(len(STATISTICS))]
    covariances = [(mixed(f"cov_{i}{j}") + own * (1 - own) * apart(i) * apart(j)).alias(f"cov_{i}{j}") for i, j in pairs()]
    return sources.alias("s").join(languages.alias("l"), F.col("s.language") == F.col("l.group")).select("s.group", *means, *covariances)


def with_distance(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Add ``far``, the squared distance of each row from the robust centre of its source (``origin``) in its ``language``."""
    levels = rows.select(F.explode(F.array("origin", "language")).alias("group"), *STATISTICS)
    found = central_moments(spark, levels)
    sizes = rows.groupBy(F.col("origin").alias("group"), "language").agg(F.count("*").alias("size"))
    centres = saved(spark, factored(drawn_to_language(found.join(sizes, "group"), found)), "centres")
    return rows.join(centres, F.col("origin") == F.col("group")).withColumn("far", distance())


def judge_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, row (its name), the base statistics, ``base_failed``, ``far`` and ``kept``.

    Documents with too few words or too many repeated phrases fail.  They
    don't take part in the estimates.  A null language or source is a group
    like any other.  ``far`` is null for documents that fail.
    """
    names = [F.to_json(F.array("lang", "source")).alias("origin"), F.to_json(F.array("lang")).alias("language")]
    text = documents.select("doc_id", row_name().alias("row"), *names, text_statistics(F.col("text")).alias("found"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = saved(spark, text.select("doc_id", "row", "origin", "language", "found.*").withColumns({"base_failed": failed, **statistic_vector()}), "statistics")
    measured = with_distance(spark, rows.where(~F.col("base_failed")))
    columns = ["doc_id", "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = measured.select(*columns, "far", (F.col("far") <= FARTHEST).alias("kept"))
    return judged.unionByName(rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("far"), F.lit(False).alias("kept")))


def good_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Null and empty texts fail.  Repeated rows are kept or rejected together,
    and an empty table stays empty.
    """
    kept = judge_documents(spark, documents).where("kept").select("row").distinct()
    return documents_named(documents, kept)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_documents(spark, read_table(spark, base_dir, DOCUMENTS)).drop("row")
