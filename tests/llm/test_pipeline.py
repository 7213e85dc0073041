"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_all_columns(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    text = lambda: " ".join(draw.choice(words) for _ in range(120))
    clean = [text() for _ in range(60)]
    item = text()
    # Invented person and address.
    private = f"{text()} Quillonia q@x.org {text()}"
    texts = [*clean, clean[0] + " end", item + " " + text(), private, None, "", "too short", clean[1]]
    rows = [(k, x, "en", None, len(x or ""), k, "mine", "x") for k, x in enumerate(texts)]
    rows += [rows[2], (None, text(), None, "web", 0, 0, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row int, spans string, _row string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns

    masked = {x.doc_id: x for x in docs.collect()}
    assert "<TERM> <EMAIL>" in masked[62].text and all(masked[k].text == clean[k] for k in range(60))
    assert all(masked[k].row == k and masked[k].spans == "mine" for k in range(60))

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(x.doc_id for x in found) == Counter([*range(60), 62, None])
    assert all(len(x.ids) == x.n_tokens > 0 for x in found)
