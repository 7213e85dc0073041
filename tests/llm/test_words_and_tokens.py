"""Word hashing and byte-pair encoding against plain Python and the tokenizers library."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantlake.llm import records, tokens
from grantlake.llm.bpe import Encoder
from grantlake.llm.words import WHITE_SPACE, split_words

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
#: Made-up texts: special tokens, contractions, odd white space, marks that combine, and very long pieces.
ODD = ["", None, "   ", "it's I'LL 'sit ''s 's's x'  're'ven", "<|endoftext|>a<|endoftext|><|startoftext|> b  <", "İ ΑΣ é ﬁ", "a\n\n b \n\tc   d  e", "x" * 3000, "ab" * 900 + "'s", "１２ ½ ² 12345", "👍🏽 ok\x1c\x85a", "!!!!"]


def random_texts(seed: int, count: int) -> list[str]:
    draw, letters = random.Random(seed), "ab s't'relvmd  \n\t é1٣漢😀.,!ÀẞΣſ́<|>"
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(count)]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_library(name):
    path = tokens.tokenizer_path(name)
    library, own = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read())
    texts = ODD + random_texts(1, 1500)
    for _ in range(2):
        found = own.encode(texts)
        got = [found.ids[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        assert got == [library.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert own.count(texts).tolist() == [len(x) for x in got]


def test_encoder_starts_afresh_when_full(monkeypatch):
    monkeypatch.setattr("grantlake.llm.bpe.REMEMBERED", 256)
    path = tokens.tokenizer_path(FILES[0])
    library, own = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read())
    for text in random_texts(2, 400):
        assert own.encode([text]).ids.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_one_text_with_more_pieces_than_are_remembered(name, monkeypatch):
    monkeypatch.setattr("grantlake.llm.bpe.REMEMBERED", 256)
    path = tokens.tokenizer_path(name)
    library, own = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read())
    draw = random.Random(3)
    text = " ".join("".join(draw.choice("abcdefgh") for _ in range(9)) for _ in range(2000))
    want = library.encode(text, add_special_tokens=False).ids
    found = own.encode(["a", text, None, "b"])
    assert found.ids[found.first[1] : found.first[2]].tolist() == want
    assert own.count(["a", text, None, "b"]).tolist() == [1, len(want), 0, 1]


def test_words_and_ngrams():
    texts = pa.array(["a b  c\td é", "", None, "x y\nz", "abcdefghijkl a b"])
    (words,) = split_words(texts, WHITE_SPACE)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends, strict=True)]
    assert found == [x for t in texts.to_pylist() for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    at, hashes = words.ngrams(2)
    assert at.tolist() == [0, 1, 2, 3, 5, 6, 8, 9]
    assert hashes[0] == hashes[-1] and len(set(hashes.tolist())) == 7


def test_round_trip_columns(spark):
    path = tokens.tokenizer_path(FILES[0])
    library = Tokenizer.from_file(path)
    # The column named like the result is made up and gives way to it.
    rows = spark.createDataFrame([(k, x, "old") for k, x in enumerate(ODD)], "doc_id long, text string, IDS string")
    encoded = rows.withColumn("ids", tokens.encode(spark, "text", path)).withColumn("back", tokens.decode(spark, "ids", path))
    for row in encoded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == library.decode(ids, skip_special_tokens=False)
    assert rows.limit(0).withColumn("n", tokens.count_tokens(spark, "text", path)).collect() == []


def test_records_read_back_in_any_order(spark, tmp_path):
    path = tokens.tokenizer_path(FILES[0])
    library = Tokenizer.from_file(path)
    rows = [(k * 7 % 12, x) for k, x in enumerate(ODD)] + [(None, "no id"), (3, "again"), (3, "again")]
    folder = str(tmp_path / "records")
    records.write_records(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder, path)
    found = sorted(records.read_records(spark, folder).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in found] == sorted((x for x, _ in rows), key=lambda x: (x is not None, x or 0))
    assert [x.start for x in found] == np.cumsum([0, *(x.n_tokens for x in found)])[:-1].tolist()
    want = sorted((str(k), [*library.encode(x or "", add_special_tokens=False).ids, 1]) for k, x in rows)
    assert sorted((str(x.doc_id), np.frombuffer(x.ids, dtype="<u4").tolist()) for x in found) == want
    some = records.read_index(spark, folder).where("doc_id % 2 = 0").orderBy(F.rand(1))
    assert {x.doc_id for x in records.read_records(spark, folder, some).collect()} == {x for x, _ in rows if x is not None and x % 2 == 0}
    empty = str(tmp_path / "empty")
    records.write_records(spark, spark.createDataFrame([], "doc_id long, text string"), empty, path)
    assert records.read_records(spark, empty).count() == 0


def test_damaged_record_is_an_error():
    record = records.frame(b"abcd")
    assert bytes(records.unframe(memoryview(record))) == b"abcd"
    for at in range(len(record)):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises((ValueError, zlib.error)):
            records.unframe(memoryview(bytes(damaged)))
