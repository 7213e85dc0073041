"""Prepare a document corpus for training: clean, deduplicate, decontaminate, mask and encode it.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of the documents; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.contamination import BENCHMARK, benchmark_overlap
from grantlake.llm.near_duplicates import without_near_duplicates
from grantlake.llm.privacy import without_personal_data
from grantlake.llm.quality import good_documents
from grantlake.llm.tables import saved
from grantlake.llm.tokens import DOCUMENTS, decode, encode, tokenizer_path
from grantlake.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fail the quality rules."""
    return good_documents(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    overlap = benchmark_overlap(spark, "text", read_table(spark, sf_dir, BENCHMARK))
    return docs.withColumn("_overlap", overlap).where(F.size("_overlap.hits") == 0).drop("_overlap")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal whose it was, by their kinds."""
    return without_personal_data(spark, docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids and by what these decode to."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    encoded = docs.withColumn("ids", encode(spark, "text", tokenizer))
    return encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "text": decode(spark, "ids", tokenizer)})


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
