"""Link quotations to their source messages and format conversation threads with the quotations removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chat.quotes import (
    MIN_PASSAGE_CHARS,
    parse_quote_levels,
    extract_unquoted_text,
    extract_passages,
)
from holdfast.llm.chat.reply_order import ORDER_COLUMNS, compute_reply_positions
from holdfast.operators.skew import salted_join
from holdfast.session import materialize, releases_scratch

MESSAGE_FORMAT = "<|%s|>\n%s\n"
UNKNOWN_ROLE = "unknown"
MAX_PART_MESSAGES = 256


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotations from each message and compute the length and hash of its passages at every quote level."""

    def build_level_metadata(level: Column) -> Column:
        def build_passage_metadata(passage: Column) -> Column:
            return F.struct(
                level.alias("level"),
                F.length(passage).alias("chars"),
                F.xxhash64(passage).alias("hash"),
            )

        return F.transform(
            extract_passages(F.col("lines"), level), build_passage_metadata
        )

    return messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        parse_quote_levels(F.col("text")).alias("lines"),
    ).select(
        "conv_id",
        "turn",
        "role",
        extract_unquoted_text(F.col("lines")).alias("text"),
        F.col("turn").isNull().alias("is_undated"),
        F.xxhash64("role", "text").alias("content_hash"),
        F.monotonically_increasing_id().alias("message_no"),
        F.flatten(
            F.transform(F.array_distinct("lines.level"), build_level_metadata)
        ).alias("passages"),
    )


def _parents(parsed: DataFrame) -> DataFrame:
    """Find each reply's ``parent``: the earlier message it quotes most at its outermost matched quote level."""
    # Wrap conv_id in a struct to make the join null-safe.
    passages = parsed.select(
        *ORDER_COLUMNS, F.struct("conv_id").alias("conversation"), F.inline("passages")
    )
    sort_key = F.struct(*ORDER_COLUMNS)
    join_keys = ["conversation", "hash"]
    earliest = F.min(sort_key)
    latest = F.max(sort_key)
    is_unique = earliest.dropFields("message_no") == latest.dropFields("message_no")
    source_passages = (
        passages.where("level = 0")
        .groupBy(join_keys)
        .agg(
            F.when(is_unique | (F.min("chars") >= MIN_PASSAGE_CHARS), earliest).alias(
                "original"
            )
        )
    )
    return (
        salted_join(
            passages.where("level > 0"), source_passages, join_keys, "message_no"
        )
        .where(F.col("original") < sort_key)
        .groupBy("message_no", "level", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message_no")
        .agg(
            F.max(F.struct(-F.col("level"), "chars", "original"))["original"].alias(
                "parent"
            )
        )
    )


@releases_scratch
def link_quotations(messages: DataFrame) -> DataFrame:
    """Assign reply-order positions to (conv_id, turn, role, text) rows and strip their quotations.

    Each quoted passage is matched to the earliest preceding message in the same conversation that contains it as an
    unquoted passage. Returns conv_id, position, turn, role, text, is_reply and reply_to (the parent message's turn).
    Replies follow their parent in depth-first order; root messages and sibling replies are ordered by turn.

    A short quotation such as "Thanks!" is linked if it matches the entire unquoted text of exactly one message in
    the conversation.

    Identical rows are deduplicated. Null turns sort last, and ties on turn are broken by content hash. If two
    messages are quoted equally, the later one is the parent. Rows with a null conv_id form a single conversation.
    Null, empty and quotation-only messages are kept with empty text. Other columns are ignored.
    Long messages are parsed without truncation, and empty input returns no rows.
    """
    parsed = materialize(_parse_messages(messages))
    dedup_columns = parsed.drop("message_no", "passages").columns
    deduplicated = parsed.groupBy(dedup_columns).agg(
        F.min("message_no").alias("message_no")
    )
    parents = _parents(parsed).withColumn("parent_no", F.col("parent.message_no"))
    linked = materialize(deduplicated.join(parents, "message_no", "left"))
    return linked.join(compute_reply_positions(linked), "message_no").select(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        F.col("parent_no").isNotNull().alias("is_reply"),
        F.col("parent.turn").alias("reply_to"),
    )


def format_conversations(
    linked: DataFrame,
    message_format: str = MESSAGE_FORMAT,
    max_part_messages: int = MAX_PART_MESSAGES,
) -> DataFrame:
    """Concatenate `link_quotations` output into training texts, applying `message_format` to each role and text.

    To bound row size, conversations with more than `max_part_messages` messages are split into multiple rows with a
    zero-based ``part`` index. Returns conv_id, part, n_messages, n_replies, turns (in reply order) and text. Null
    roles are rendered as 'unknown', and empty input returns no rows.
    """
    formatted = F.format_string(
        message_format, F.coalesce("role", F.lit(UNKNOWN_ROLE)), "text"
    ).alias("written")
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "turn", formatted))
    )
    return linked.groupBy(
        "conv_id", F.floor(F.col("position") / max_part_messages).alias("part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if("is_reply").alias("n_replies"),
        sorted_messages["turn"].alias("turns"),
        F.array_join(sorted_messages["written"], "").alias("text"),
    )
