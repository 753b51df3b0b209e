"""Column expressions for parsing nested quotes in messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import let

QUOTE_MARKS = r"^[ \t>]*> ?"
# Matches an attribution line such as "On Monday, Kim wrote:" directly before a quote.
ATTRIBUTION = r"(?im)^.*(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]*\n(?=\s*>)"
CODE_FENCE = r"\n(?=```)"
SENTENCE_BREAK = r"(?<=[.!?])\s|\n[ \t]*\n"
OUTER_WHITESPACE = r"\A\s*\n|(?<!\s)\s++\z"
# Shorter passages, such as "Thanks!", are ambiguous unless they match the full text of exactly one message.
MIN_PASSAGE_CHARS = 12


def parse_quote_levels(text: Column) -> Column:
    """Parse each line into a (level, body) struct, where level is the number of leading '>' markers.

    Attribution lines are dropped, and lines in fenced code blocks are never treated as quotes.
    """

    def parse_section(section: Column, index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            prefix = F.when(
                index % 2 == 0, F.regexp_extract(line, QUOTE_MARKS, 0)
            ).otherwise("")
            body = F.substr(line, F.length(prefix) + 1)
            return F.struct(
                F.length(F.translate(prefix, " \t", "")).alias("level"),
                body.alias("body"),
            )

        return F.transform(F.split(section, "\n"), parse_line)

    cleaned = F.regexp_replace(
        F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n")),
        ATTRIBUTION,
        "",
    )
    return F.flatten(
        F.transform(F.split(F.concat(F.lit("\n"), cleaned), CODE_FENCE), parse_section)
    )


def extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines from `parse_quote_levels`, stripping leading and trailing blank lines."""
    unquoted = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
    )
    return F.regexp_replace(unquoted, OUTER_WHITESPACE, "")


def extract_passages(lines: Column, level: Column) -> Column:
    """Extract the distinct sentences, lines and full text at a quote level as lowercase, single-spaced words.

    Sentences match quotes that were rewrapped, and lines match quotes that were trimmed mid-sentence.
    The full text is exempt from the minimum length, so a message made of short lines still matches when fully quoted.
    """

    def normalize(passage: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{M}\p{N}]+", " "))

    def split_passages(text: Column) -> Column:
        passages = F.transform(
            F.array_union(F.split(text, SENTENCE_BREAK), F.split(text, "\n")), normalize
        )
        full_text = F.array_remove(F.array(normalize(text)), "")
        return F.array_union(
            F.filter(passages, lambda passage: F.length(passage) >= MIN_PASSAGE_CHARS),
            full_text,
        )

    lines_at_level = F.transform(
        lines, lambda line: F.when(line["level"] == level, line["body"]).otherwise("")
    )
    return let(F.array_join(lines_at_level, "\n"), split_passages)
