"""Find and mask personal data: patterns, and words that give away whose data it was.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each different value is a protected entity.  Words that seldom occur in texts
without an entity reveal it even where it is masked: knowing the word leaves
little uncertainty about the entity.  These words are found from co-occurrence
in whole texts over the whole corpus and masked too.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.tables import let, saved
from grantlake.llm.tokens import DOCUMENTS
from grantlake.sources.tables import read_table

# Possessive repeats and the look-behind keep the search linear on long runs of one kind of character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"

#: A word reveals an entity if at least this share of the texts with the word hold the entity,
LEAST_SHARE = 0.5
#: and the word tells at least so many bits about the entity.
LEAST_BITS = 3.0
TERM = r"\p{L}++"

#: So many of the most frequent words are sent to all tasks.
COMMON_TERMS = 100_000

#: Long arrays are worked on in groups of at most so many values.
GROUP = 256


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a card number match its check digit."""
    doubled = lambda x, at: x.cast("int") * (1 + at % 2)
    terms = F.transform(F.split(F.reverse(digits(value)), ""), lambda x, at: doubled(x, at) - F.when(doubled(x, at) > 9, 9).otherwise(0))
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


#: Kinds in their order for spans that start together: a character that every match has, pattern, and what a match must satisfy.
KINDS = {
    "email": ("@", EMAIL, lambda x: F.lit(True)),
    "ip": (".", IP, lambda x: F.forall(F.split(x, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))),
    "card": ("", CARD, lambda x: F.when(F.length(digits(x)).between(12, 19), passes_luhn(x)).otherwise(False)),
    "phone": ("+", PHONE, lambda x: F.length(digits(x)).between(9, 15)),
}


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each number merged with all before it.  Work goes in groups, so that long arrays take little more than linear time."""
    fold = lambda part: F.aggregate(part, F.lit(0), merge)

    def inside(part: Column, before: Column) -> Column:
        return F.transform(part, lambda _, at: merge(before, fold(F.slice(part, 1, at + 1))))

    def over(groups: Column) -> Column:
        whole = lambda sums: F.transform(groups, lambda part, k: let(fold(F.slice(sums, 1, k)), lambda before: inside(part, before)))
        return F.flatten(let(F.transform(groups, fold), whole))

    return let(values, lambda known: let(grouped(known), over))


def group_size(values: Column) -> Column:
    """Short arrays have short groups: the square root of their size."""
    return F.least(F.lit(GROUP), F.ceil(F.sqrt(F.size(values))).cast("int"))


def grouped(values: Column) -> Column:
    """A non-empty array in parts."""
    parts = lambda size: F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")), lambda k: F.slice(values, k * size + 1, size))
    return let(group_size(values), parts)


def placed(text: Column, pattern: str, kind: str, rank: int, chosen: Column | None = None) -> Column:
    """Matches of a pattern with their places in characters, from the lengths of the text between them.

    ``chosen`` holds, in order, which matches are wanted (0 for the first); otherwise all are.
    """
    plus = lambda a, b: a + b
    span = lambda value, end: F.struct((end - F.length(value)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))

    def choose(found: Column, sizes: Column) -> Column:
        after = lambda k: F.when(k == 0, 0).otherwise(F.get(chosen, k - 1) + 1)
        steps = F.transform(chosen, lambda at, k: F.aggregate(F.slice(sizes, after(k) + 1, at + 1 - after(k)), F.lit(0), plus))
        return F.zip_with(F.transform(chosen, lambda at: F.get(found, at)), running(steps, plus), span)

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, F.lit(pattern), -1), 1, F.size(found))
        sizes = F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value))
        return F.zip_with(found, running(sizes, plus), span) if chosen is None else let(sizes, lambda known: choose(found, known))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(SPANS)))


def pattern_spans(text: Column) -> Column:
    """Personal data found by pattern, by start and kind; none in null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    valid = lambda spans, test: F.filter(spans, lambda x: test(x["value"]))
    found = []
    for rank, (kind, (sign, pattern, test)) in enumerate(KINDS.items()):
        spans = valid(placed(text, pattern, kind, rank), test)
        found.append(F.when(F.contains(text, F.lit(sign)), spans).otherwise(F.array().cast(SPANS)))
    return F.sort_array(F.concat(*found))


def text_name() -> Column:
    """The same for texts that differ only in case, signs and white space."""
    return F.xxhash64(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]++", " ")).alias("name")


def row_hash() -> Column:
    """Tells rows of one ``text_name`` apart, unless they repeat id and text."""
    return F.xxhash64("doc_id", "text").alias("row")


def words_of(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower)


def texts_with_entities(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Different texts that hold entities: name, entities, and terms, which are their words outside the entities."""
    found = documents.select(text_name(), "text", pattern_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    entities = F.array_distinct(F.transform("spans", lambda x: F.lower(x["value"])))
    terms = F.array_distinct(words_of(masked_text(F.col("text"), F.col("spans"), lambda span: F.lit(" "))))
    return saved(spark, found.select("name", entities.alias("entities"), terms.alias("terms")).dropDuplicates(["name"]), "texts-with-entities")


def rare_entities(texts: DataFrame, total: int) -> DataFrame:
    """Entities that a word can reveal, by text: name, entity, with_entity (number of texts).

    Of entities that occur in exactly the same texts, the first stands for
    all, so a long list of addresses isn't paired with each of its words.
    """
    held = texts.select("name", F.explode("entities").alias("entity"))
    places = held.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor("name").alias("one"), F.bit_xor(F.xxhash64("name")).alias("other"))
    first = places.groupBy("with_entity", "one", "other").agg(F.min("entity").alias("entity"))
    return held.join(first.where(F.col("with_entity") * 2**LEAST_BITS <= total).select("entity", "with_entity"), "entity")


def term_counts(spark: SparkSession, documents: DataFrame, texts: DataFrame) -> DataFrame:
    """How many texts hold each word: with_term, and beside an entity: beside.

    Copies of a text with entities count once.  A word that stands without
    any entity is known without it in every copy, so these all count.
    """
    others = documents.where("text is not null").where(F.size(pattern_spans(F.col("text"))) == 0)
    words = others.select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"), F.lit(None).cast("int").alias("one"))
    words = words.unionByName(texts.select(F.explode("terms").alias("term"), F.lit(1).alias("one")))
    return saved(spark, words.groupBy("term").agg(F.count("*").alias("with_term"), F.count("one").alias("beside")), "term-counts")


def revealing_terms(texts: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Words that reveal an entity: term.

    A word reveals an entity if at least ``LEAST_SHARE`` of the texts with
    the word hold the entity, and if this tells ``LEAST_BITS`` or more about
    it: log2(P(entity | word) / P(entity)).
    """
    # An entity has at least the texts that it shares with a word, so a word of many texts tells little.
    possible = (F.col("beside") >= LEAST_SHARE * F.col("with_term")) & (F.col("with_term") * 2**LEAST_BITS <= total)
    beside = texts.select("name", F.explode("terms").alias("term")).join(counts.where(possible), "term")
    tied = beside.join(rare_entities(texts, total), "name").groupBy("term", "entity", "with_term", "with_entity").agg(F.count("*").alias("together"))
    share = F.col("together") / F.col("with_term")
    reveals = (share >= LEAST_SHARE) & (F.log2(share * F.lit(total) / F.col("with_entity")) >= LEAST_BITS)
    return tied.where(reveals).select("term").distinct()


def term_places(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Which words of which documents reveal an entity: name, row and places (0 for a text's first word)."""
    documents = documents.where("text is not null")
    texts = texts_with_entities(spark, documents)
    counts = term_counts(spark, documents, texts)
    total = texts.count() + documents.where(F.size(pattern_spans(F.col("text"))) == 0).count()
    terms = saved(spark, revealing_terms(texts, counts, total), "revealing-terms")

    # Most words of a text are common ones.  Leaving these out where they stand spares moving them.
    common = counts.orderBy(F.desc("with_term"), "term").limit(COMMON_TERMS).select("term").join(terms, "term", "left_anti")
    named = documents.select(text_name(), row_hash(), words_of(F.col("text")).alias("words"))
    words = named.select("name", "row", F.posexplode("words").alias("place", "term"))
    found = words.join(F.broadcast(common), "term", "left_anti").join(terms, "term")
    return saved(spark, found.groupBy("name", "row").agg(F.sort_array(F.collect_set("place")).alias("places")), "term-places")


def located(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each row as ``document``, with its ``base_spans`` and ``spans``."""
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    found = documents.select(row.alias("document"), text_name(), row_hash())
    joined = found.join(term_places(spark, documents), ["name", "row"], "left").withColumn("base_spans", pattern_spans(F.col("document.text")))
    terms = placed(F.col("document.text"), TERM, "term", len(KINDS), F.col("places"))
    spans = F.when(F.col("places").isNull(), F.col("base_spans")).otherwise(F.sort_array(F.concat("base_spans", terms)))
    return joined.select("document", "base_spans", spans.alias("spans"))


def find_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Add ``base_spans`` (by pattern) and ``spans`` (with revealing words, kind ``term``) to all columns of the documents.

    Places count characters from 0, ends excluded.  Null and empty texts
    have no spans, repeated rows have the same ones, ids may be null, and an
    empty table stays empty.  Columns of these two names are replaced.
    """
    kept = [F.col(f"document.`{name}`") for name in documents.columns if name not in ("base_spans", "spans")]
    return located(spark, documents).select(*kept, "base_spans", "spans")


def without_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with personal data and revealing words replaced by their kinds.

    All columns and rows stay, null and empty texts too; ``n_chars``, if there, is counted again.
    """
    masked = located(spark, documents).select("document", masked_text(F.col("document.text"), F.col("spans")).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*(changed.get(name, F.col(f"document.`{name}`")).alias(name) for name in documents.columns))


def kind_mark(span: Column) -> Column:
    return F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))


def masked_text(text: Column, spans: Column, mark: Callable[[Column], Column] = kind_mark) -> Column:
    """The text with every span replaced by its mark, its kind in angle brackets; of overlapping spans, the first is named.

    The text is cut into sections of some spans each, and these at the spans.
    """

    def section(part: Column, begin: Column, ends: Column) -> Column:
        end = lambda at: F.when(at == 0, 0).otherwise(F.get(ends, at - 1))

        def cut(piece: Column, first: Column) -> Column:
            def one(span: Column, at: Column) -> Column:
                last = end(begin + at)
                gap = F.substring(piece, last - first + 1, span["start"] - last)
                return F.when(span["start"] >= last, F.concat(gap, mark(span))).otherwise("")

            return F.array_join(F.transform(part, one), "")

        size = end(begin + F.size(part)) - end(begin)
        return let(F.substring(text, end(begin) + 1, size), lambda piece: cut(piece, end(begin)))

    def whole(ends: Column) -> Column:
        sections = F.transform(grouped(spans), lambda part, k: section(part, k * group_size(spans), ends))
        return F.concat(F.array_join(sections, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    ends = running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) == 0, text).otherwise(let(ends, whole))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark, read_table(spark, base_dir, DOCUMENTS).select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
