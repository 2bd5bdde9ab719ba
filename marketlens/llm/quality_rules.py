"""Quality rules: a threshold table compiled into one projection.

Each rule names a measure of the text and the range it must lie in.  Measures
and rules are built-in Spark expressions, so scoring a corpus is one scan
without shuffles or user functions, and every text is measured whole.

NULL and blank texts have no words and fail the word-count rule.  Rules never
drop rows by themselves: :func:`score_documents` marks them, and
:func:`keep_good` filters on the mark.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "for", "with", "was",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf",
    "le", "la", "les", "des", "et", "en", "un", "une", "que", "dans",
    "el", "los", "de", "y", "por", "con", "para", "se", "una", "del",
)


class Rule(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


# A text without natural prose breaks at least one of these.
RULES = (
    Rule("too_short", "n_words", 10, None),
    Rule("repeats_itself", "repeat_share", None, 0.2),
    Rule("odd_word_length", "mean_word_chars", 2, 20),
    Rule("many_symbols", "symbols_per_word", None, 0.1),
    Rule("many_capitals", "capital_share", None, 0.3),
    Rule("no_function_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.3),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column) -> Column:
    """Number of words in the windows that begin at the given ascending places."""
    own = F.transform(
        starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1), at + WINDOW) - at)
    )
    return F.aggregate(own, F.lit(0), lambda total, x: total + x)


def _repeated_starts(hashes: Column) -> Column:
    """Places, ascending, whose value occurs more than once in an array."""
    ordered = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

    def repeated(pairs: Column) -> Column:
        same = F.filter(
            pairs,
            lambda x, k: F.coalesce(F.get(pairs, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(pairs, k + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.array_sort(F.transform(same, lambda x: x["k"]))

    return _let(ordered, repeated)


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in the array."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )

    def count(hashes: Column) -> Column:
        # Most texts repeat nothing; only the others are sorted.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(_repeated_starts(hashes), _covered)
        )

    return F.when(F.size(words) > WINDOW, _let(windows, count)).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    removed = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, F.lit("")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.array_contains(stop, F.lower(w)))).cast("long").alias("n_stop_words"),
    )
    of_words = _let(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)), counts)
    of_lines = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        of_words.alias("words"),
        of_lines.alias("lines"),
        (F.length(text) - removed(f"[{SPACE}]+")).cast("long").alias("word_chars"),
        removed(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        removed(r"\p{Lu}+").cast("long").alias("n_capitals"),
    )


def judge(m: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """``base_failed`` and the names of the rules that fail, from :func:`text_measures`."""
    words, lines = m["words"], m["lines"]
    n_words = words["n_words"]

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    measures = {
        "n_words": n_words,
        "repeat_share": share(words["n_repeat_words"], n_words),
        "mean_word_chars": share(m["word_chars"], n_words),
        "symbols_per_word": share(m["n_symbols"], n_words),
        "capital_share": share(m["n_capitals"], m["word_chars"]),
        # One more than counted, so that a few words without any still pass.
        "stop_word_share": share(words["n_stop_words"] + 1, n_words),
        "repeated_line_share": share(lines["n_dup_lines"], lines["n_lines"]),
    }
    broken = []
    for rule in rules:
        value = measures[rule.measure]
        fails = F.lit(False)
        if rule.least is not None:
            fails = fails | (value < F.lit(rule.least))
        if rule.most is not None:
            fails = fails | (value > F.lit(rule.most))
        broken.append(F.when(fails, F.lit(rule.name)))
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return (n_words < 10) | (100 * words["n_repeat_words"] > 20 * n_words), failed


def score_documents(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text"
) -> DataFrame:
    """Documents with their counts, ``base_failed``, ``kept`` and ``failed_rules``.

    ``base_failed`` marks texts with under ten words or with over a fifth of
    their words in repeated five-word windows.  ``kept`` is true when that is
    false and every rule holds.  ``failed_rules`` lists the names of the rules
    that fail.  Columns of the same names are replaced.
    """
    m = F.col("_measures")
    base_failed, failed = judge(m, rules)
    return (
        documents.withColumn("_measures", text_measures(F.col(text_column)))
        .withColumns(
            {
                "n_words": m["words"]["n_words"],
                "word_chars": m["word_chars"],
                "n_symbols": m["n_symbols"],
                "n_dup_lines": m["lines"]["n_dup_lines"],
                "n_repeat_words": m["words"]["n_repeat_words"],
                "base_failed": base_failed,
                "failed_rules": failed,
            }
        )
        .drop("_measures")
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """Documents that pass, with their own columns only."""

    def passes(m: Column) -> Column:
        base_failed, failed = judge(m, rules)
        return ~base_failed & (F.size(failed) == 0)

    # A filter on columns would measure the text again for each rule.
    return documents.where(_let(text_measures(F.col(text_column)), passes))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )
