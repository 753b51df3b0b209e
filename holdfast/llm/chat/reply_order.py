"""Distributed depth-first numbering of messages, without collecting a conversation into a single partition.

An Euler tour of a reply tree enters and exits each message once, and each step's predecessor depends only on the
message's parent, previous sibling and last reply (Tarjan and Vishkin, 1985). Pointer doubling then counts the
messages entered before each step, in log2(n) iterations for a longest conversation of n messages. All joins are
one-to-one, and short conversations are excluded from later iterations as soon as they finish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import stack_rows
from holdfast.operators.keys import with_previous
from holdfast.session import materialize

# Columns that sort a conversation's messages chronologically. The last is a unique, non-negative long.
ORDER_COLUMNS = ["is_undated", "turn", "content_hash", "message_no"]
# The tour step, its pointer to an earlier step, and the number of messages entered in the tour segment (before, step].
STEP_COLUMNS = ["step", "before", "entered"]
# Step 2n enters message n, and step 2n + 1 exits it.
IS_ENTRY_STEP = "step % 2 = 0"


def _entry_step(id_col: str) -> Column:
    return 2 * F.col(id_col)


def _exit_step(id_col: str) -> Column:
    return 2 * F.col(id_col) + 1


def _build_euler_tour(messages_df: DataFrame) -> DataFrame:
    siblings_df = messages_df.select(
        *ORDER_COLUMNS, F.struct("conv_id", "parent_no").alias("family")
    )
    last_replies_df = (
        messages_df.where("parent_no IS NOT NULL")
        .groupBy(F.col("parent_no").alias("message_no"))
        .agg(F.max(F.struct(*ORDER_COLUMNS))["message_no"].alias("last_reply"))
    )
    entry_row = (
        _entry_step("message_no"),
        F.coalesce(_exit_step("previous.message_no"), _entry_step("family.parent_no")),
        1,
    )
    exit_row = (
        _exit_step("message_no"),
        F.coalesce(_exit_step("last_reply"), _entry_step("message_no")),
        0,
    )
    return (
        with_previous(siblings_df, "family", ORDER_COLUMNS, ["message_no"])
        .join(last_replies_df, "message_no", "left")
        .select(stack_rows(STEP_COLUMNS, [entry_row, exit_row]))
        .withColumn("entered", F.col("entered").cast("long"))
    )


def _jump_pointers(steps_df: DataFrame) -> DataFrame:
    """Run one round of pointer doubling. A step is ``done`` once it has reached the start and nothing points to it."""
    successors_df = steps_df.where("before IS NOT NULL").toDF(
        "follower", "step", "follower_entered"
    )
    successor = F.col("follower")
    predecessor = F.col("before")
    entry_count = F.col("entered")
    jumped_row = (
        successor,
        predecessor,
        entry_count + F.col("follower_entered"),
        False,
    )
    resolved_row = (
        F.when(predecessor.isNull(), F.col("step")),
        predecessor,
        entry_count,
        successor.isNull(),
    )
    stacked_df = steps_df.join(successors_df, "step", "left").select(
        stack_rows([*STEP_COLUMNS, "done"], [jumped_row, resolved_row])
    )
    return stacked_df.where("step IS NOT NULL")


def compute_reply_positions(messages_df: DataFrame) -> DataFrame:
    """Compute the zero-based preorder ``position`` of each message_no, with sibling replies in chronological order.

    `messages_df` must contain `ORDER_COLUMNS`, conv_id and ``parent_no`` (null or an earlier message's message_no).
    """
    steps_df = materialize(_build_euler_tour(messages_df))
    finished_dfs = []
    while not steps_df.where(f"{IS_ENTRY_STEP} AND before IS NOT NULL").isEmpty():
        jumped_df = materialize(_jump_pointers(steps_df))
        finished_dfs.append(jumped_df.where("done").drop("done"))
        steps_df = jumped_df.where("NOT done").drop("done")
    entries_df = reduce(DataFrame.union, finished_dfs, steps_df).where(IS_ENTRY_STEP)
    return entries_df.select(
        F.shiftright("step", 1).alias("message_no"),
        (F.col("entered") - 1).alias("position"),
    )
