"""Document-level text statistics, computed with built-in DataFrame functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import prevent_filter_pushdown, let, named

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
PUNCTUATION = r"[\p{P}\p{S}]"
CAPITAL = r"\p{Lu}"
DIGIT = r"[0-9]"
SENTENCE_ENDS = tuple(".!?\"'。")
REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Model features other than the word count, as ratio name -> (numerator, denominator).
RATIOS = {
    "punctuation_share": ("n_punctuation", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "finished_line_share": ("n_finished_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the start positions of duplicate windows, given a sorted array of (window, start) pairs."""

    def is_repeated(pair: Column, index: Column) -> Column:
        prev_pair = F.get(ordered, index - 1)
        next_pair = F.get(ordered, index + 1)
        return pair["window"].eqNullSafe(prev_pair["window"]) | pair[
            "window"
        ].eqNullSafe(next_pair["window"])

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window (n-gram) that occurs more than once in the text.

    Most texts have no repeats, which a cheap check for distinct hashes confirms. Only the remaining texts need
    their windows sorted as strings.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(*(words[start + i] for i in range(REPEAT_WINDOW))),
    )
    all_distinct = (F.size(words) <= REPEAT_WINDOW) | (
        F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW
    )

    def build_window(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(text.alias("window"), start.alias("start"))

    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window)), _find_repeated_window_starts
    )
    return F.when(all_distinct, 0).otherwise(let(repeated_starts, _count_covered_words))


def _count_expressions(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    terminated_lines = F.filter(
        lines,
        lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(
            *SENTENCE_ENDS
        ),
    )
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_punctuation": F.regexp_count(text, F.lit(PUNCTUATION)),
        "n_capitals": F.regexp_count(text, F.lit(CAPITAL)),
        "n_digits": F.regexp_count(text, F.lit(DIGIT)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(terminated_lines),
    }


def text_statistics(documents: DataFrame, passthrough: Column) -> DataFrame:
    """Compute the COUNTS and FEATURES of each row's text, and include `passthrough` as the ``carried`` column.

    Words are split on ASCII whitespace, and blank lines are ignored. n_dup_lines counts lines that duplicate an
    earlier line. n_repeat_words counts the words in repeated five-word windows, including the first occurrence.
    Null text is treated as empty, and a ratio with a zero denominator is 0. Unused statistics are not computed.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = _count_expressions(text, F.col("words"), F.col("lines"))
    return (
        documents.select(passthrough.alias("carried"), "text")
        .withColumn("lines", prevent_filter_pushdown(lines))
        .withColumn(
            "words", prevent_filter_pushdown(F.regexp_extract_all(text, F.lit(WORD), 0))
        )
        .select(
            "carried",
            *named({name: count.cast("long") for name, count in counts.items()}),
        )
        .withColumns(
            {
                name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
                for name, operands in RATIOS.items()
            }
        )
    )


def filter_by_statistics(documents: DataFrame, predicate: Column) -> DataFrame:
    """Filter documents by a `predicate` on their `text_statistics`, preserving all input columns regardless of name."""
    flagged = text_statistics(documents, F.struct("*")).select(
        "carried", prevent_filter_pushdown(predicate).alias("kept")
    )
    return flagged.where("kept").select("carried.*")
