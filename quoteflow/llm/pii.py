"""Find and generalise personal data, in DataFrame functions only.

Patterns find the protected values: e-mail and IP addresses, card and phone numbers.
Other words of a document can give a value away as well, when they hardly ever occur
without it. How much a word reveals is estimated from the whole corpus: its
pointwise mutual information with the value, against the value's own
information content. Words that reveal too much are generalised too, wherever they
stand in a document that holds the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.linking import saved

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Written so that no match is tried twice from within one run of characters;
# possessive quantifiers keep very long runs from exhausting the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"
# Share of a value's information that a word may reveal, and in how many
# documents the two must occur together for the estimate to count.
MOST_DISCLOSED = 0.8
LEAST_TOGETHER = 3


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of 10."""
    size = F.length(digits)

    def add(total, i):
        digit = F.substring(digits, size - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        def small(part):
            value = F.regexp_replace(part, "^0+(?=.)", "")
            return (F.length(value) <= 3) & (F.lpad(value, 3, "0") <= "255")
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running_sums(numbers: Column) -> Column:
    """Sums of the first 0, 1, 2, ... numbers of an array that is not empty.

    Appending to an array copies it. So sums are appended to a short block, and whole blocks to the result.
    """
    def last(sums):
        return F.element_at(sums, -1)

    def fold(all_numbers):
        width = F.ceil(F.sqrt(F.size(all_numbers))).cast("int")

        def add_block(sums, at):
            block = F.aggregate(F.slice(all_numbers, at, width), F.array(last(sums)),
                                lambda done, x: F.concat(done, F.array(last(done) + x)))
            return F.concat(sums, F.slice(block, 2, width))

        return F.aggregate(F.sequence(F.lit(1), F.size(all_numbers), width), F.array(F.lit(0)), add_block)
    return _let(numbers, fold)


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their place: array of (start, end, value), in code points, end exclusive.

    What lies between the matches gives the distances from one to the next.
    """
    def place(found):
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = _running_sums(F.zip_with(found, gaps, lambda value, gap: F.length(gap) + F.length(value)))
        placed = F.zip_with(found, F.slice(ends, 2, F.size(found)), lambda value, end: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))
        return F.when(F.size(found) > 0, placed).otherwise(
            F.array().cast("array<struct<start:int,end:int,value:string>>"))
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def protected_spans(text: Column) -> Column:
    """Protected values of a text: array of (start, rank, end, kind, value), sorted by start, then kind."""
    def of(rank: int, kind: str) -> Column:
        found = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
            m["value"].alias("value")))
    return F.array_sort(F.concat(*[of(i, k) for i, k in enumerate(KINDS)]))


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _outside(words: DataFrame, spans: DataFrame) -> DataFrame:
    """The words (key, start, end) that overlap none of the spans (key, start, end) of their text."""
    both = words.select("key", "start", "end", (F.col("end") - 1).alias("at"), F.lit(None).cast("int").alias("taken")) \
        .unionByName(spans.select("key", "start", "end", F.col("start").alias("at"), F.col("end").alias("taken")))
    so_far = Window.partitionBy("key").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return both.withColumn("reach", F.max("taken").over(so_far)) \
        .where("taken is null and (reach is null or reach <= start)").select("key", "start", "end")


def revealing_terms(texts: DataFrame, found: DataFrame, most_disclosed: float = MOST_DISCLOSED,
                    least_together: int = LEAST_TOGETHER) -> DataFrame:
    """Places of words that reveal a protected value of their document.

    Comes in: texts (text), one row per document, and found (key, text, spans), the
    documents with protected values, `key` naming the text. A word t discloses a
    value v when PMI(t, v) reaches `most_disclosed` times -log2 p(v), with
    probabilities counted in documents over the whole corpus.
    Returns key, start, end; words inside protected values are left out.
    """
    total = float(texts.count())
    values = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], s["value"])))
    holding = saved(found.select("key", F.explode(values).alias("value")).groupBy("key", "value")
                    .agg(F.count("*").alias("copies")), "pii")
    # Values held by the same texts have the same counts with every word: they are weighed as one.
    kinds = holding.groupBy("value").agg(F.sum("copies").alias("with_value"),
                                         F.bit_xor(F.xxhash64("key")).alias("holders")) \
        .where((F.col("with_value") >= least_together) & (F.col("with_value") < total))
    held = saved(holding.join(kinds, "value").select("key", "holders", "with_value", "copies").distinct(), "pii")

    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM_PATTERN), F.lit(0)), _term))
    with_term = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("with_term")) \
        .where(F.col("with_term") >= least_together)
    terms = found.join(held.select("key").distinct(), "key", "left_semi") \
        .select("key", F.explode(words).alias("term")).distinct()
    # A word never reveals more than its own information content: commoner words need no counting.
    needed = most_disclosed * F.log2(total / F.col("with_value"))
    pairs = saved(terms.join(with_term, "term").join(held, "key")
                  .where(F.log2(total / F.col("with_term")) >= needed - 1e-9), "pii")
    revealed = pairs.groupBy("holders", "with_value", "term", "with_term").agg(F.sum("copies").alias("together")) \
        .where(F.col("together") >= least_together) \
        .where(F.log2(total * F.col("together") / F.col("with_value") / F.col("with_term")) >= needed)
    hidden = saved(pairs.join(revealed.select("holders", "with_value", "term"), ["holders", "with_value", "term"])
                   .select("key", "term").distinct(), "pii")

    affected = found.join(hidden.select("key").distinct(), "key", "left_semi")
    places = affected.select("key", F.explode(_matches(F.col("text"), TERM_PATTERN)).alias("word")) \
        .select("key", _term(F.col("word.value")).alias("term"), "word.start", "word.end") \
        .join(hidden, ["key", "term"], "left_semi").select("key", "start", "end").distinct()
    return _outside(places, affected.select("key", F.explode("spans").alias("s")).select("key", "s.start", "s.end"))


def _plain(spans: Column) -> Column:
    """Spans without their value, as it is not to be handed on."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                                 s["end"].alias("end"), s["kind"].alias("kind")))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")


def _search(docs: DataFrame, most_disclosed: float, least_together: int) -> tuple[DataFrame, DataFrame]:
    """Protected values of each document (doc_id, key, spans), and revealing words of each text (key, terms)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(texts.select("doc_id", "text", protected_spans(F.col("text")).alias("spans")).select(
        "doc_id", F.sha2("text", 256).alias("key"), "spans", F.when(F.size("spans") > 0, F.col("text")).alias("text")),
        "pii")
    terms = revealing_terms(texts.select("text"), found.where("text is not null"), most_disclosed, least_together)
    return found, terms.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.lit(len(KINDS)).alias("rank"), "end", F.lit(TERM).alias("kind")))).alias("terms"))


def find_personal_data(docs: DataFrame, most_disclosed: float = MOST_DISCLOSED,
                       least_together: int = LEAST_TOGETHER) -> DataFrame:
    """Personal data of every document: doc_id, base (protected values) and terms (revealing words).

    Both are arrays of (start, rank, end, kind) sorted by start. Every row gives one row, also where doc_id is null or
    repeats. Null texts count as empty. Other columns are ignored; an empty table gives an empty result.
    """
    found, terms = _search(docs, most_disclosed, least_together)
    return found.join(terms, "key", "left").select(
        "doc_id", _plain(F.col("spans")).alias("base"), F.coalesce("terms", _no_spans()).alias("terms"))


def sanitise(docs: DataFrame, most_disclosed: float = MOST_DISCLOSED,
             least_together: int = LEAST_TOGETHER) -> DataFrame:
    """The documents with personal data generalised to its kind, such as [EMAIL]; all rows and columns kept.

    Where spans overlap, the first one stands for all that it overlaps.
    """
    _, terms = _search(docs, most_disclosed, least_together)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    text = F.col("text")

    def replace(done, s):
        mark = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["),
                        F.upper(s["kind"]), F.lit("]"))
        return F.when(s["start"] >= done["at"], F.struct(mark.alias("text"), s["end"].alias("at"))) \
            .otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))

    base = _plain(protected_spans(text))
    spans = F.array_sort(F.concat(base, F.coalesce("_terms", _no_spans())))
    clean = F.aggregate(spans, start, replace,
                        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return docs.join(terms.select(F.col("key").alias("_key"), F.col("terms").alias("_terms")),
                     F.sha2(text, 256) == F.col("_key"), "left") \
        .withColumn("text", clean).select(*[F.col(f"`{c}`") for c in docs.columns])
