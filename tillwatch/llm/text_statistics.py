"""Text quality counts and ratios, computed per document with built-in Spark expressions."""

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.columns import NON_WHITESPACE_PATTERN, evaluate_once, has_word

REPEAT_WINDOW = 5
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_sentence_ends",
)
# Character class for each count. Java regex matches an explicit list much faster than ranges.
_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_sentence_ends": ".!?",
}


def _count_covered_words(ngram_hashes: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                [get(sorted_entries, i + step)["hash"] for step in (-1, 1)]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def sum_coverage(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        ngram_hashes, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    return evaluate_once(
        evaluate_once(sort_array(entries), find_duplicate_starts), sum_coverage
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words in repeated n-grams, skipping the sort for texts without repeats."""
    start_hashes = F.slice(
        hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
    )

    def hash_ngram(start_hash: Column, i: Column) -> Column:
        return xxhash64(
            start_hash, *(hashes[i + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def count_repeats(ngram_hashes: Column) -> Column:
        has_repeats = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
        return when(has_repeats, _count_covered_words(ngram_hashes)).otherwise(0)

    return evaluate_once(transform(start_hashes, hash_ngram), count_repeats)


def _build_counts_struct(parts: Column) -> Column:
    words, lines = parts["words"], parts["lines"]

    def compute_counts(hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(hashes),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(hashes)),
        }
        for name, characters in _CHARACTER_COUNTS.items():
            counts[name] = regexp_count(parts["text"], lit(f"[{characters}]"))
        return struct(*(counts[name].cast("long").alias(name) for name in COUNT_FIELDS))

    return evaluate_once(transform(words, lambda word: xxhash64(word)), compute_counts)


def with_counts(docs_df: DataFrame, name: str) -> DataFrame:
    """Add a struct column `name` with the `COUNT_FIELDS` of each full `text`, all 0 for nulls.

    Words are split on ASCII whitespace, and lines without a word are ignored. `word_chars` is
    measured in code points. `n_dup_lines` counts lines that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any occurrence of a repeated word 5-gram.
    """
    text = coalesce("text", lit(""))
    parts = struct(
        regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0).alias("words"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
        text.alias("text"),
    )
    # Use a generator to avoid recomputation: Spark inlines a plain projection into each filter.
    return docs_df.withColumn(
        name, explode(transform(array(parts), _build_counts_struct))
    )


def derive_statistics(counts: Column) -> dict[str, Column]:
    """Return the word count and length-independent ratios for quality rules, all non-null."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    # Use Herdan's C because the type-token ratio drops with length, even for high-quality text.
    richness = try_divide(log(counts["n_distinct_words"]), log(counts["n_words"]))
    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "duplicate_line_share": safe_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "vocabulary_richness": coalesce(richness, lit(1.0)),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "sentence_ends_per_word": safe_divide("n_sentence_ends", "n_words"),
    }
