"""Quality rules, personal data, toxicity and URL rules on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from grantlake.llm import privacy, quality, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str | None) -> tuple[int, ...]:
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 9)))
    texts = [" ".join(word() for _ in range(draw.randint(60, 200))) for _ in range(300)]
    junk = [re.sub(" ", "### ", x) for x in texts[:6]]
    odd = [None, "", " ", "a b c a b c a b c", "x\nx\n\nx y\n", "one two " * 40]
    rows = [(k, x, "en", None, 5) for k, x in enumerate(texts + junk + odd)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    found = {x.doc_id: x for x in quality.judge_documents(spark, documents).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {k: tuple(found[k][x] for x in names) for k in found} == {k: statistics(x) for k, x, *_ in rows}
    assert [k for k, *_ in rows if not found[k].kept] == list(range(300, 312))
    assert quality.good_documents(spark, documents).columns == documents.columns
    assert quality.judge_documents(spark, documents.limit(0)).count() == 0


def test_rare_languages_are_judged_by_themselves(spark):
    draw = random.Random(7)
    text = lambda least, most, count: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(least, most))) for _ in range(count))
    # Made-up languages: a common one of short words, and rare ones of long words, as in scripts without blanks.
    rows = [(text(2, 9, draw.randint(60, 200)), "en", "web") for _ in range(150)]
    rows += [(text(10, 40, draw.randint(60, 200)), "th", f"source {k % 3}") for k in range(30)] + [(text(30, 60, 80), None, None)]
    junk = [(text(2, 9, 80).replace(" ", " ### "), "th", "source 1")]
    documents = spark.createDataFrame([(k, *x) for k, x in enumerate(rows + junk)], "doc_id long, text string, lang string, source string")
    assert [x.doc_id for x in quality.judge_documents(spark, documents).where("not kept").collect()] == [len(rows)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(x) for x in value if x in "0123456789"]
    if kind == "card":
        doubled = [x * (1 + k % 2) for k, x in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    return kind == "email" or (all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else 9 <= len(digits) <= 15)


def test_pattern_spans(spark):
    draw = random.Random(5)
    # Made-up fragments of addresses and numbers; the card number is a well-known test number.
    parts = ["a", "b@", "@", ".", "c.d", "_", "-", "+1", "+49 ", "12", "3", "4111 1111 1111 1111", "é", "😀", " ", "(", "192.168.0.1", "255.", "x@y.zz", "%"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(1500)]
    texts += [None, "", "1" * 50_000, "a" * 50_000, "1 " * 20_000]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "doc_id long, text string").repartition(8)
    for row in rows.select("text", privacy.listed(privacy.pattern_spans(F.col("text"))).alias("spans")).collect():
        want = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, x) in enumerate(PATTERNS.items()) for m in re.finditer(x, row.text or "") if valid(kind, m.group())]
        assert row.spans == ",".join(x for *_, x in sorted(want))


def test_revealing_terms_are_masked(spark):
    # An invented person; other words near the address are common in the corpus.
    texts = ["Contact Zorbula at a@b.com today", "my friend zorbula writes from a@b.com often", "mail a@b.com or ask Zorbula again", "Zorbula was seen", None]
    texts += [f"the words of text number {k} today my friend contact writes mail from or at often ask again" for k in range(50)]
    documents = spark.createDataFrame([(k, x, "mine") for k, x in enumerate(texts)], "doc_id long, text string, spans string")
    found = privacy.find_personal_data(spark, documents)
    masked = [x[0] for x in found.orderBy("doc_id").select(privacy.masked_text(F.col("text"), F.col("spans"))).collect()]
    assert masked[:5] == ["Contact <TERM> at <EMAIL> today", "my friend <TERM> writes from <EMAIL> often", "mail <EMAIL> or ask <TERM> again", "<TERM> was seen", None]
    assert masked[5:] == texts[5:]
    copies = spark.createDataFrame([(k, texts[0]) for k in range(20)], "doc_id long, text string")
    assert privacy.term_places(spark, copies).count() == 0


def test_names_of_rare_entities_are_masked(spark):
    # Invented people and addresses: one address occurs once, one under a footer that all its texts share, one beside a name of two letters.
    common = "the words of a text today with some more words that all of the other texts have too"
    texts = [f"Quillon {common} {common} x@b.com {common}", f"{common} 王伟 +49 170 1234567 {common}"]
    texts += [f"{common} {animal} Regards Vandermoor y@b.com of the words" for animal in ("other", "today", "more", "some")]
    texts += [f"{common} regards {'more ' * k}" for k in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.find_personal_data(spark, documents).select(F.explode("spans").alias("span")).where("span.kind = 'term'").collect()
    assert {x.span.value for x in found} == {"Quillon", "王伟", "Vandermoor"}
    without_id = documents.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    spans = privacy.find_personal_data(spark, without_id).where("doc_id is null").select("spans").collect()
    assert [[x.kind for x in row.spans] for row in spans] == [["term", "email"]]


def test_revealing_terms_agree_with_plain_counts(spark):
    # Made-up words and addresses; some addresses come with the same words again and again.
    draw = random.Random(8)
    texts = []
    for k in range(400):
        words = [draw.choice("ab") * draw.randint(1, 9) + "cdefgh"[draw.randrange(6)] * draw.randint(0, 3) for _ in range(draw.randint(1, 12))]
        if k % 4 == 0:
            words[draw.randrange(len(words))] = f"u{draw.randrange(25)}@x.org"
        texts.append(" ".join(words))
    texts += texts[:40] + [x.upper() for x in texts[40:60]]
    email = re.compile(PATTERNS["email"])
    # Copies count once if they hold an address.
    different = {re.sub("[^a-z0-9]+", " ", x.lower()) + ("" if "@" in x else str(k)): x.lower() for k, x in enumerate(texts)}
    entities = {name: {m.group() for m in email.finditer(x)} for name, x in different.items()}
    terms = {name: set(re.findall("[a-z]+", email.sub(" ", x))) for name, x in different.items()}
    with_term, with_entity = Counter(t for x in terms.values() for t in x), Counter(e for x in entities.values() for e in x)
    together = Counter((t, e) for name in different for t in terms[name] for e in entities[name])
    reveals = {t for (t, e), n in together.items() if n / with_term[t] >= 0.5 and n / with_term[t] * len(different) / with_entity[e] >= 8}
    want = {(k, m.start()) for k, x in enumerate(texts) for m in re.finditer("[a-z]+", x.lower()) if m.group() in reveals}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.find_personal_data(spark, documents).select("doc_id", F.explode("spans").alias("span")).where("span.kind = 'term'").collect()
    # A revealing word may also stand inside an address, which is masked anyway.
    assert len(reveals) > 5 and {(x.doc_id, x.span.start) for x in found} == want


def test_long_texts_and_clashing_columns_are_masked(spark):
    # One invented text of many names and addresses.
    plain = "some words that all of these texts have in common"
    long = " ".join(f"Name{chr(97 + k % 26) * (k // 26 + 1)} n{k}@x.org {plain}" for k in range(700))
    rows = [(1, long, 7, "mine"), (None, None, None, None), (2, "", 0, ""), (2, "", 0, "")] + [(k, f"{plain} {k}", 1, "x") for k in range(3, 60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string").withColumn("name", F.lit(1)).withColumn("row", F.lit(2)).withColumn("document", F.lit(3))
    masked = privacy.without_personal_data(spark, documents)
    want = " ".join([f"<TERM> <EMAIL> {plain}"] * 700)
    changed = [(1, want, len(want), "mine"), *rows[1:4], *((k, x, len(x), s) for k, x, _, s in rows[4:])]
    assert masked.columns == documents.columns
    assert Counter(tuple(x)[:4] for x in masked.collect()) == Counter(changed)
    assert privacy.without_personal_data(spark, documents.limit(0)).count() == 0


def test_url_rules(spark):
    pages = ["http://A.example.NET/en/x?q", "http://net/", "http://net", "ftp://xnet/", "https://example.com/de/1", "http://example.com/en/", None, "no scheme", "a://b.org/fr/#x", "http://net:80/", ""]
    found = urls.judge_urls(spark, spark.createDataFrame([(x, 1) for x in pages], "url string, rule int"), list(urls.BLOCKED), list(urls.ALLOWED)).collect()
    assert {x.url: (x.rule, x.verdict) for x in found} == dict(zip(pages, [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), ("example.com/de/", "block"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"),
    ], strict=True))


def test_cascade_is_exact_for_all_keys(spark):
    keys = [f"h{k}.com/" for k in range(20_000)]
    cascade = urls.build_cascade(spark, keys[:500], spark.createDataFrame([(x,) for x in keys], "key string"))
    assert cascade.lists(urls.key_hashes(pa.array(keys))).tolist() == [k < 500 for k in range(20_000)]
