"""Quality rules for documents as one Spark projection.

Each rule of ``RULES`` bounds one measure of the text.  All measures are built
from DataFrame functions, so a document is judged where it is read, without a
shuffle or a Python process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# measure, lowest and highest value of a text worth keeping.
RULES = (
    ("n_words", 20, None),
    ("repeat_ratio", None, 0.30),       # words in repeated 8-word windows / words
    ("mean_word_length", 2, 14),        # code points
    ("symbol_ratio", None, 0.10),       # symbols / words
    ("stop_word_ratio", 0.04, None),
    ("duplicate_line_ratio", None, 0.30),
    ("upper_ratio", None, 0.50),        # capital letters / letters of words
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by", "this", "are", "or", "at",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "dans", "pour", "sur", "par", "avec",
    "el", "los", "las", "y", "en", "que", "del", "se", "con", "para", "por", "una", "su", "al", "lo",
)


def words_of(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.filter(F.split(F.btrim(text, F.lit(WORD_BREAKS)), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def measured(docs: DataFrame) -> DataFrame:
    """Measures of every document's ``text``: ``row`` (a struct of the document's own columns) and ``quality``.

    A null or empty text has no words; ratios over nothing are 0.  Arrays that
    several measures share stand in projections of their own, so that each is
    computed once for each document.
    """
    body = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    has_word = lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != ""
    parts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        "row", words_of(body).alias("words"), F.filter(F.split(body, "\n"), has_word).alias("lines"),
        (F.size(F.split(body, f"[{SYMBOLS}]")) - 1).alias("n_symbols"))
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    counts = parts.select(
        "row", "n_symbols", F.size("words").alias("n_words"), F.array_join("words", "").alias("joined"), windows.alias("windows"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"))
    # Window hashes in order, with their places, only where some hash comes twice.
    twice = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counts.select(
        "row", "n_words", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", F.length("joined").alias("word_chars"),
        F.length(F.regexp_replace("joined", r"[^\p{Lu}]+", "")).alias("n_upper"), F.when(twice, places).alias("places"))
    alike = lambda x, k: (F.get("places", k - 1)["h"] == x["h"]) | (F.get("places", k + 1)["h"] == x["h"])
    starts = F.array_sort(F.transform(F.filter("places", alike), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    long = lambda c: F.col(c).cast("long").alias(c)
    flat = ordered.select(
        "row", *map(long, ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_upper")),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return flat.select("row", F.struct(
        *flat.columns[1:], share("n_repeat_words", "n_words").alias("repeat_ratio"), share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbol_ratio"), share("n_stop_words", "n_words").alias("stop_word_ratio"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_ratio"), share("n_upper", "word_chars").alias("upper_ratio")).alias("quality"))


def keeps(rules=RULES) -> Column:
    """True when the ``quality`` column is within every bound of the rule table."""
    verdict = F.lit(True)
    for name, low, high in rules:
        value = F.col(f"quality.{name}")
        if low is not None:
            verdict = verdict & (value >= low)
        if high is not None:
            verdict = verdict & (value <= high)
    return verdict


def filter_documents(docs: DataFrame, rules=RULES) -> DataFrame:
    """Documents within every bound, with their own columns.

    A filter on plain expressions would move below the projections and take
    their shared arrays apart again.  The number of the task can't move.
    """
    judged = measured(docs).select("row", keeps(rules).alias("kept"), F.spark_partition_id().alias("task"))
    return judged.where(F.col("kept") & (F.col("task") >= 0)).select("row.*")
