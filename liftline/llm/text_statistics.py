"""Text statistics computed as a single column expression of built-in functions, with no explode or shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 5
_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlining it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have none, which a cheap check for distinct hashes confirms. Otherwise the n-grams themselves are
    sorted so that duplicates are adjacent.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda pos, i: F.least(
                pos - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            _let(_let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _compute_statistics(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word).between(2, 3))
        ),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_capitals": _count_matches(text, r"\p{Lu}"),
        "n_marks": _count_matches(text, r"\p{Punct}"),
        "n_sentence_ends": _count_matches(
            text, rf"[.!?](?<=\p{{Ll}}.)(?:{_SPACE}+\p{{Lu}}|{_SPACE}*\z)"
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all zero for a null or blank text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate
    an earlier one. ``n_repeat_words`` counts words in repeated 5-grams, including the first occurrence.
    ``n_stutters`` counts words equal to the previous word, and ``n_marks`` counts ASCII punctuation.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    return _let(
        words,
        lambda words: _let(
            lines, lambda lines: _compute_statistics(text, words, lines)
        ),
    )
