"""Token ids, token counts and decoded texts of whole documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.bpe import encoder, read_specification, text_groups
from grantlake.sources.tables import read_table

DOCUMENTS = "documents"
#: Documents with more tokens than this don't fit the context of a small model.
CONTEXT_TOKENS = 512
#: Ids are decoded in groups of about this many, to bound memory; a longer sequence is a group.
DECODED_AT_ONCE = 1 << 20


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Token ids (array of int) of a text column; a null or empty text has none.

    ``tokenizer`` is the path of a tokenizers file with a byte-level
    byte-pair vocabulary.  Special tokens inside a text are recognised, none
    are added, and nothing is cut off.
    """
    specification = spark.sparkContext.broadcast(read_specification(spark, tokenizer))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [encoder(specification.value).encode(x) for x in text_groups(texts)]
        first = np.concatenate([[0], *(np.diff(x.first) for x in parts)]).cumsum()
        values = np.concatenate([np.zeros(0, dtype=np.int32), *(x.ids for x in parts)])
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))

    return ids(text)


def decode(spark: SparkSession, ids: Column | str, tokenizer: str) -> Column:
    """The text that token ids stand for, special tokens included; null or no ids give an empty text.

    Vocabularies without a decoder give their token strings joined by
    blanks, as the tokenizers library does; others are refused.
    """
    specification = spark.sparkContext.broadcast(read_specification(spark, tokenizer))

    @F.arrow_udf("string")
    def texts(sequences: pa.Array) -> pa.Array:
        known = encoder(specification.value)
        if known.decoder is not None:
            raise ValueError("only vocabularies without a decoder can be decoded")
        lengths = np.nan_to_num(sequences.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        first = np.concatenate([[0], lengths.cumsum()])
        values, parts, begin = sequences.flatten().to_numpy(zero_copy_only=False), [], 0
        while begin < len(sequences):
            end = max(begin + 1, int(np.searchsorted(first, first[begin] + DECODED_AT_ONCE, side="right")) - 1)
            parts.append(known.decode(values[first[begin] : first[end]], first[begin : end + 1] - first[begin]).cast(pa.string()))
            begin = end
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return texts(ids)


def count_tokens(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """How many tokens a text column has; a null or empty text has none.

    Before the first text, each worker encodes every vocabulary string alone
    and keeps those that prove to be one token.  Pieces equal to one of them
    count as one; only the other pieces are merged.
    """
    specification = spark.sparkContext.broadcast(read_specification(spark, tokenizer))

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *(encoder(specification.value).count(x) for x in text_groups(texts))]))

    return counts(text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``.

    Rows are kept as they are: repeated documents and null ids each give a row.
    """
    documents = read_table(spark, base_dir, DOCUMENTS)
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(spark, "text", tokenizer or tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_round_trip(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    encoded = read_table(spark, base_dir, DOCUMENTS).select("doc_id", encode(spark, "text", tokenizer).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(spark, "ids", tokenizer), 256).alias("decoded_sha256"),
    )
