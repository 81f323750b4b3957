"""Reject documents whose characters and common words are distributed unlike their language.

Each text is counted into two histograms: classes of characters, and frequent
function words of several languages. The references are the median histograms
of each language's documents. A document is judged by the Jensen-Shannon
distance to the nearest reference, but only where it has enough characters or
words for its histogram to mean anything; shorter texts pass, and the limit for
short ones is wider. Two plain rules
come first: too few words, and too large a share of repeated word windows.

A document whose language is named but has too few documents for a reference
has nothing fair to be compared with, and only the plain rules apply to it.

Everything runs in Spark's own expressions. Null and empty texts have no words
and fail the first rule. Equal texts get equal verdicts. If no language has
enough documents for a reference, only the plain rules apply.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.llm.common import kept, row_key

#: Frequent function words: English, French, German, Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to",
    "la", "le", "et", "des",
    "der", "die", "und", "den",
    "el", "los", "que", "y",
)
SPACES = r"[\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Upper-case letters, digits, white space but for blanks, symbols, punctuation and the like. Combining
#: marks, which many scripts write their vowels with, count as letters.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", SPACES, SYMBOLS, r"[^\p{L}\p{M}\p{N}\x09-\x0D #*$%&|<>]")

MIN_WORDS = 20
MAX_REPEATED = 30
REPEAT_WINDOW = 8
MIN_CHARACTERS = 60
MIN_COMMON_WORDS = 60
MIN_REFERENCE_DOCS = 20
MAX_CHARACTER_DISTANCE = 0.13
#: Added to the limit, divided by the root of the number of characters: short texts vary more.
SHORT_TEXT_ALLOWANCE = 1.0
MAX_WORD_DISTANCE = 0.25


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, length: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``length`` words (a power of two) that occur twice or more, the first included."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

        def places(sorted_: Column) -> Column:
            count = F.size(sorted_)
            after = F.concat(F.slice(sorted_, F.lit(2), count), F.slice(sorted_, F.lit(1), F.lit(1)))
            before = F.concat(F.slice(sorted_, count, F.lit(1)), F.slice(sorted_, F.lit(1), count - 1))
            pairs = F.arrays_zip(sorted_.alias("own"), after.alias("after"), before.alias("before"))
            return F.transform(
                F.filter(pairs, lambda x: (x["own"]["value"] == x["after"]["value"])
                         | (x["own"]["value"] == x["before"]["value"])), lambda x: x["own"]["at"])

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(_let(ranked, places)), start,
            lambda so_far, at: F.struct((at + length).alias("end"),
                                        (so_far["words"] + at + length - F.greatest(at, so_far["end"])).alias("words")),
            lambda total: total["words"])

    def paired(step: int) -> Callable[[Column], Column]:
        """Hashes of runs twice as long: each run of ``step`` words with the next one."""

        def join(hashes: Column) -> Column:
            runs = F.size(hashes) - step
            return F.zip_with(F.slice(hashes, F.lit(1), runs), F.slice(hashes, F.lit(step + 1), runs),
                              lambda first, second: F.xxhash64(first, second))

        return join

    hashes, step = F.transform(words, lambda word: F.xxhash64(word)), 1
    while step < length:
        hashes, step = _let(hashes, paired(step)), step * 2
    return F.when(F.size(words) < length, F.lit(0)).otherwise(_let(hashes, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)))).cast("long")


def _occurrences(text: Column, word: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)).cast("int")


def text_statistics(docs: DataFrame) -> DataFrame:
    """The counts behind the rules: doc_id, lang, key (``row_key`` of doc_id and text), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, and the histograms ``characters`` and ``common``."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    in_words = _let(words, lambda found: F.struct(
        F.size(found).cast("long").alias("total"), repeated_words(found).alias("repeated")))
    # Lower-case letters and blanks make up most of a text. Without them, counting the rest is cheap.
    classes = _let(F.regexp_replace(text, r"[\p{Ll} ]+", ""), lambda rest: F.array(
        *[F.regexp_count(rest, F.lit(pattern)) for pattern in CHARACTER_CLASSES]))
    # The common words have at most three letters; counting them is cheap once longer words are gone.
    occurrences = _let(F.regexp_replace(text, r"[^\x20\x09-\x0D]{4,}", ""), lambda rest: F.array(
        *[_occurrences(rest, word) for word in COMMON_WORDS]))
    named = docs.select(
        "doc_id", "lang", row_key("doc_id", "text").alias("key"), F.length(text).alias("n_chars"), in_words.alias("in_words"), classes.alias("classes"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).alias("blanks"),
        _let(lines, lambda filled: F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        occurrences.alias("occurrences"))
    total = lambda column: F.aggregate(column, F.lit(0), lambda so_far, value: so_far + value)
    spaces = F.col("blanks") + F.col("classes")[CHARACTER_CLASSES.index(SPACES)]
    return named.select(
        "doc_id", "lang", "key", F.col("in_words.total").alias("n_words"),
        (F.col("n_chars") - spaces).cast("long").alias("word_chars"),
        F.col("classes")[CHARACTER_CLASSES.index(SYMBOLS)].cast("long").alias("n_symbols"), "n_dup_lines",
        F.col("in_words.repeated").alias("n_repeat_words"),
        F.concat("classes", F.array("blanks", F.col("n_chars") - F.col("blanks") - total("classes"))).alias("characters"),
        F.concat("occurrences", F.array(
            F.greatest(F.col("in_words.total").cast("int") - total("occurrences"), F.lit(0)))).alias("common"))


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda so_far, value: so_far + value)
    return _let(total, lambda whole: F.transform(
        histogram, lambda value: F.when(whole > 0, value / whole).otherwise(0.0)))


def language_references(statistics: DataFrame, min_docs: int = MIN_REFERENCE_DOCS) -> tuple[list[str], dict[str, list[list[float]]]]:
    """The languages that have ``min_docs`` documents that pass the plain rules, and their usual histograms.

    Each share is the median over the documents, which a minority of unusual ones doesn't move."""
    sizes = {"characters": len(CHARACTER_CLASSES) + 2, "common": len(COMMON_WORDS) + 1}
    normal = statistics.where(F.col("lang").isNotNull() & ~_plain_failure()).select(
        "lang", *[_shares(F.col(name)).alias(name) for name in sizes])
    usual = normal.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"), *[
        F.array(*[F.percentile_approx(F.col(name)[at], 0.5, 1000) for at in range(size)]).alias(name)
        for name, size in sizes.items()])
    rows = usual.where(F.col("docs") >= min_docs).orderBy("lang").collect()
    return [row["lang"] for row in rows], {
        name: [[share / sum(row[name]) for share in row[name]] for row in rows] for name in sizes}


def divergence(histogram: Column, references: list[list[float]]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram to the nearest reference."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(shares: Column, reference: list[float]) -> Column:
        terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda so_far, term: so_far + term) / 2, F.lit(0.0)))

    return _let(_shares(histogram), lambda shares: F.array_min(F.array(*[distance(shares, r) for r in references])))


def _plain_failure() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED)


def judge(docs: DataFrame) -> DataFrame:
    """Every document's counts with ``base_failed`` (plain rules), ``character_distance``,
    ``word_distance`` and the verdict ``kept``."""
    statistics = kept(text_statistics(docs))
    languages, references = language_references(statistics)
    distances = {
        name: divergence(F.col(column), references[column]) if references[column] else F.lit(0.0)
        for name, column in (("character_distance", "characters"), ("word_distance", "common"))}
    limit = MAX_CHARACTER_DISTANCE + SHORT_TEXT_ALLOWANCE / F.sqrt(F.greatest(F.col("word_chars"), F.lit(1)))
    normal = (((F.col("word_chars") < MIN_CHARACTERS) | (F.col("character_distance") <= limit))
              & ((F.col("n_words") < MIN_COMMON_WORDS) | (F.col("word_distance") <= MAX_WORD_DISTANCE)))
    comparable = F.col("lang").isNull() | F.col("lang").isin(languages)
    return (statistics.withColumns(distances).withColumn("base_failed", _plain_failure())
            .withColumn("kept", ~F.col("base_failed") & (normal | ~comparable)).drop("characters", "common", "lang"))


def without_rejected(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    rejected = judge(docs).where("NOT kept").select(F.col("key").alias("_rejected_key")).distinct()
    return docs.join(rejected, row_key("doc_id", "text") == F.col("_rejected_key"), "left_anti")
