"""Remove passages that occur earlier in the corpus.

Every passage of 20 words counts.  Comparing all of them would move every word
of the corpus, so shorter anchors come first: windows at the positions of a
difference cover, a set of residues such that any two positions reach it
together within one period.  Two equal passages therefore always share an
anchor at positions of the cover.  Only passages around anchors that occur
twice are then extended to their full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.blocks import KEYS, block_count, key_rows, member, shared_keys
from grantlake.llm.bpe import ragged
from grantlake.llm.tokens import DOCUMENTS
from grantlake.llm.words import WHITE_SPACE, Words, split_words
from grantlake.sources.tables import read_table

PASSAGE = 20
#: Every difference modulo 13 is one between two of these residues.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = PASSAGE - PERIOD + 1

KEPT = "doc_id long, text string, n_words long, n_removed long"


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions, texts and hashes of the anchors of texts long enough for a passage."""
    at, hashes = words.ngrams(ANCHOR)
    texts = np.repeat(np.arange(len(words.rows)), words.counts())[at]
    covered = np.isin(np.arange(PERIOD), COVER)
    chosen = covered[(at - words.first[texts]) % PERIOD] & (words.counts()[texts] >= PASSAGE)
    return at[chosen], texts[chosen], hashes[chosen] >> np.uint64(16)


def near_anchors(words: Words, known: np.ndarray) -> np.ndarray:
    """Hashes of the passages that hold an anchor which occurs twice."""
    at, _, hashes = anchors(words)
    at = at[member(hashes.view(np.int64), known)]
    marks = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(marks, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(marks, at + 1, -1)
    start, passages = words.ngrams(PASSAGE)
    return passages[marks.cumsum()[start] > 0]


def repeated_passages(pieces: list[Words], ids: np.ndarray, earlier: np.ndarray) -> list[np.ndarray]:
    """For each piece, the first words of passages found in an earlier block, or earlier among these texts.

    Texts are in order of their ids.  Passages at one place of texts with one
    id are equally early.
    """
    found = [piece.ngrams(PASSAGE) for piece in pieces]
    hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *(x for _, x in found)])
    places = []
    for piece, (at, _) in zip(pieces, found, strict=True):
        texts = np.repeat(np.arange(len(piece.rows)), piece.counts())[at]
        places.append(np.stack([ids[texts + piece.rows.start], at - piece.first[texts]]))
    place = np.concatenate([np.zeros((2, 0), dtype=np.int64), *places], axis=1)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    begins = np.concatenate([np.ones(min(1, len(order)), dtype=bool), ordered[1:] != ordered[:-1]])
    # Texts with one id may come in any order, so the earliest place is looked for within the id.
    first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
    later = np.zeros(len(hashes), dtype=bool)
    later[order] = (place[:, order] != place[:, first]).any(axis=0)
    later |= member(hashes.view(np.int64), earlier)
    return [at[x] for (at, _), x in zip(found, np.split(later, np.cumsum([len(x) for x, _ in found])[:-1]), strict=True)] if found else []


def kept_text(words: Words, repeated: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words outside repeated passages, joined by one blank, and how many were removed from each text."""
    marks = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(marks, repeated, 1)
    np.add.at(marks, repeated + PASSAGE, -1)
    keep = marks.cumsum()[:-1] == 0
    before = np.concatenate([[0], keep.cumsum()])[words.first]
    lengths = (words.ends - words.starts + 1)[keep]
    data = ragged(words.data, words.starts[keep], lengths)
    ends = np.concatenate([[0], lengths.cumsum()])
    data[ends[1:] - 1] = 0x20
    some = np.diff(before) > 0
    data = np.delete(data, ends[before[1:][some]] - 1)
    offsets = ends[before] - np.concatenate([[0], some.cumsum()])
    return pa.LargeStringArray.from_buffers(len(some), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)), words.counts() - np.diff(before)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text without passages that start earlier, n_words and n_removed.

    Earlier means in a document with a smaller id, or further up in the same
    one; documents without an id come first.  What repeats is judged on the
    input, so a passage is removed even where its earlier copy goes too.
    Repeated rows with one id and text are kept alike.  Null texts have no words.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    count = block_count(documents)
    shares = [k / count for k in range(1, count)]
    cuts = np.unique(np.array(documents.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * count))).first()[0] or [], dtype=np.int64)) if shares else np.zeros(0, dtype=np.int64)

    def block_of(ids: pa.Array) -> np.ndarray:
        return np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, np.searchsorted(cuts, pc.fill_null(ids, 0).to_numpy(zero_copy_only=False), side="right"))

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array(block_of(ids), pa.int32())

    def anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = block_of(batch.column(0))
            for words in split_words(batch.column(1), WHITE_SPACE):
                _, texts, hashes = anchors(words)
                yield key_rows(hashes, blocks[words.rows.start :][texts])

    def passage_keys(key: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = np.sort(shared["key"].to_numpy())
        found = [near_anchors(words, known) for words in split_words(texts["text"].combine_chunks(), WHITE_SPACE)]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *found])
        return pa.Table.from_batches([key_rows(hashes, np.full(len(hashes), key[0].as_py()))]).select(["key", "block"])

    def kept(key: tuple, texts: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = texts.take(pc.sort_indices(texts, sort_keys=[("doc_id", "ascending")], null_placement="at_start"))
        ids = pc.fill_null(texts["doc_id"], np.iinfo(np.int64).min).to_numpy()
        pieces = list(split_words(texts["text"].combine_chunks(), WHITE_SPACE))
        parts = [kept_text(words, at) for words, at in zip(pieces, repeated_passages(pieces, ids, np.sort(earlier["key"].to_numpy())), strict=True)]
        counts = np.concatenate([np.zeros(0, dtype=np.int64), *(x.counts() for x in pieces)])
        removed = np.concatenate([np.zeros(0, dtype=np.int64), *(x for _, x in parts)])
        columns = [texts["doc_id"], pa.chunked_array([x.cast(pa.string()) for x, _ in parts], pa.string()), pa.array(counts), pa.array(removed)]
        return pa.Table.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    blocks = documents.withColumn("block", block("doc_id"))
    shared = shared_keys(documents.mapInArrow(anchor_keys, KEYS)).select("block", "key").distinct()
    passages = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(passage_keys, "key long, block int")
    first = F.min("block").over(Window.partitionBy("key"))
    earlier = passages.withColumn("first", first).where("first < block").select("block", "key")
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(kept, KEPT)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    kept = remove_repeated_passages(spark, read_table(spark, base_dir, DOCUMENTS))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
