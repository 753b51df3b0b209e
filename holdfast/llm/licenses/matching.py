"""Match legal passages to license templates by TF-IDF cosine similarity, using an inverted index of template terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import constant_array, let, stack_rows

Templates = Mapping[str, Sequence[str]]

# Keywords used to locate notices. Any passage that contains one is treated as legal text.
LEGAL_WORDS = r"(?i)licen[cs]|copyright|rights\W+reserved|redistribut|warrant|public\W+domain|creative\W+commons"
# A line break followed by a line that is blank or contains only comment markers.
PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*\n"
# A sentence boundary, excluding the period after "v" in "v. 2.0".
SENTENCE_BREAK = r"""(?<=[.!?])(?<!\bv\.)["')\]]*\s+|[。！？]"""
# Text that varies between copies of the same notice: URLs and copyright holder statements.
VARIABLE_PARTS = r"https?://\S+|copyright[ \t]*(?:\(c\)|©|\d{4})[^\n]*?(?=all rights|licen[cs]|released|\n|$)"
WORD = r"\p{L}+|\d+(?:\.\d+)?"
# Broadcast the index up to this total template size. Above it, Spark chooses the join strategy.
MAX_BROADCAST_CHARS = 4 * 2**20
# Sentinel template id used to compute a passage's squared norm in the same aggregation as its template dot products.
OWN_LENGTH = -1


def _filter_legal_text(parts: Column) -> Column:
    return F.filter(parts, lambda part: part.rlike(LEGAL_WORDS))


def _with_sentences(parts: Column) -> Column:
    return F.concat(
        parts,
        _filter_legal_text(
            F.flatten(F.transform(parts, lambda part: F.split(part, SENTENCE_BREAK)))
        ),
    )


def _extract_notices(paragraphs: Column) -> Column:
    """Return each notice, all notices concatenated, and the full span from the first legal paragraph to the last.

    A notice starts and ends with a legal paragraph and may bridge one-paragraph gaps with no legal keyword. This
    separates a header from the code below it, which the full span includes if a keyword appears later in the file.
    """

    def join_span(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(paragraphs, start + 1, end - start + 1), "\n")

    def build_notices(positions: Column) -> Column:
        starts = F.filter(
            positions,
            lambda pos, i: F.coalesce(pos - F.get(positions, i - 1) > 2, F.lit(True)),
        )
        ends = F.filter(
            positions,
            lambda pos, i: F.coalesce(F.get(positions, i + 1) - pos > 2, F.lit(True)),
        )
        full_span = join_span(F.array_min(positions), F.array_max(positions))
        notices = F.zip_with(starts, ends, join_span)
        return let(
            notices,
            lambda texts: F.concat(
                texts, F.array(F.array_join(texts, "\n"), full_span)
            ),
        )

    positions = F.transform(
        paragraphs, lambda paragraph, pos: F.when(paragraph.rlike(LEGAL_WORDS), pos)
    )
    return let(F.array_compact(positions), build_notices)


def extract_legal_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate passages for template matching from anywhere in the text.

    Candidates are all legal sentences, lines and paragraphs, plus the output of `_extract_notices`. For license
    files, the full text is also included.
    """

    def build_passages(paragraphs: Column) -> Column:
        parts = let(
            F.array_union(
                _filter_legal_text(paragraphs), _filter_legal_text(F.split(text, "\n"))
            ),
            _with_sentences,
        )
        full_text = F.array(F.when(is_license_file, text))
        return F.array_compact(
            F.array_distinct(F.concat(parts, _extract_notices(paragraphs), full_text))
        )

    return F.when(
        is_license_file | text.rlike(LEGAL_WORDS),
        let(F.split(text, PARAGRAPH_BREAK), build_passages),
    )


def _compute_term_frequencies(df: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """Return each text's unigrams and bigrams as ``term``, with the sublinear frequency ``tf`` = 1 + log(count)."""

    def with_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(F.get(words, i - 1), F.lit(" "), word)
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized = F.replace(
        F.regexp_replace(F.lower(text_col), VARIABLE_PARTS, " "),
        F.lit("licenc"),
        F.lit("licens"),
    )
    terms = df.select(
        *keys,
        F.explode(
            let(F.regexp_extract_all(normalized, F.lit(WORD), 0), with_bigrams)
        ).alias("term"),
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_inverted_index(
    spark: SparkSession, template_texts: Sequence[str]
) -> DataFrame:
    """Map each term to its IDF across templates and its L2-normalized weight in each template that contains it."""
    templates_df = spark.range(1, numPartitions=1).select(
        stack_rows(["template", "wording"], enumerate(template_texts))
    )
    idf = 1 + F.log(
        (1 + len(template_texts)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    weight = F.col("tf") * F.col("idf")
    index = (
        _compute_term_frequencies(templates_df, "wording", "template")
        .withColumn("idf", idf)
        .withColumn(
            "weight",
            weight
            / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("template", "weight")).alias("postings"))
    )
    return (
        F.broadcast(index)
        if sum(map(len, template_texts)) <= MAX_BROADCAST_CHARS
        else index
    )


def match_templates(passages: DataFrame, templates: Templates) -> DataFrame:
    """Return the license with the highest cosine ``similarity`` for each (digest, passage) row, breaking ties by name.

    Digests must be unique. ``evidence`` is the scalar projection of the passage vector onto the template vector, so
    it grows with the amount of matching text. IDF is computed from the templates only, so a file's result does not
    depend on other files. Terms that appear in no template get the minimum IDF of 1.
    """
    names, template_texts = zip(
        *((name, text) for name in sorted(templates) for text in templates[name])
    )
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    template = F.col("template")
    total = F.col("total")
    self_posting = F.array(
        F.struct(F.lit(OWN_LENGTH).alias("template"), weight.alias("weight"))
    )
    best = F.max(
        F.when(
            template != OWN_LENGTH,
            F.struct(F.round(total, 9).alias("total"), (-template).alias("rank")),
        )
    )
    return (
        _compute_term_frequencies(passages, "passage", "digest")
        .join(
            _build_inverted_index(passages.sparkSession, template_texts), "term", "left"
        )
        .select(
            "digest",
            weight.alias("own_weight"),
            F.inline(F.coalesce(F.concat(self_posting, "postings"), self_posting)),
        )
        .groupBy("digest", "template")
        .agg(F.sum(F.col("own_weight") * F.col("weight")).alias("total"))
        .groupBy("digest")
        .agg(
            F.get(constant_array(names, "string"), -best["rank"]).alias("license"),
            F.round(
                best["total"] / F.sqrt(F.max(F.when(template == OWN_LENGTH, total))), 6
            ).alias("similarity"),
            best["total"].alias("evidence"),
        )
    )
