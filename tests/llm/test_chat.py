"""All messages in these tests are synthetic."""

import random
import re
import textwrap

from holdfast.llm.chat.conversations import format_conversations, link_quotations
from holdfast.session import small_frame
from tests.llm.corpus import generate_text, with_clashing_columns


def run_link_quotations(spark, rows):
    messages = small_frame(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    return link_quotations(with_clashing_columns(messages))


def quote_text(text):
    return textwrap.indent(text, "> ", lambda line: True)


def depth_first(parents, parent=None):
    for turn in (turn for turn, reply_to in enumerate(parents) if reply_to == parent):
        yield turn
        yield from depth_first(parents, turn)


def test_linked_thread_matches_hand_computed_result(spark, plans_behind):
    texts = [
        "How do I sort a list in place?\nAnd how do I copy a dictionary?",
        "Is anyone coming to lunch today?",
        "On Monday, Kim wrote:\r\n> HOW do I sort\r\n> a list in place?\r\n\r\n"
        "Call its sort method:\r\n```\n>>> a.sort()\n```",
        "> > How do I sort a list in place? And how do I copy a dictionary?\n>Call its sort method:\n\nThanks!",
        "> And how do I copy a dictionary?\nUse dict(d).\n> Thanks!\nGladly.",
        "> Thanks!\n> This sentence comes only later on.\nToo short and too early.",
        "This sentence comes only later on.",
    ]
    other_thread_row = (
        2,
        0,
        "user",
        "> Is anyone coming to lunch today?\nWrong thread.",
    )
    linked_df = run_link_quotations(
        spark,
        [
            *((1, turn, "user", text) for turn, text in enumerate(texts)),
            other_thread_row,
        ],
    )
    assert [
        (row.position, row.turn, row.reply_to, row.text)
        for row in sorted(linked_df.collect())
    ] == [
        (0, 0, None, texts[0]),
        (1, 2, 0, "Call its sort method:\n```\n>>> a.sort()\n```"),
        (2, 3, 2, "Thanks!"),
        (3, 4, 0, "Use dict(d).\nGladly."),
        (4, 1, None, texts[1]),
        (5, 5, None, "Too short and too early."),
        (6, 6, None, texts[6]),
        (0, 0, None, "Wrong thread."),
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        plans_behind(format_conversations(linked_df)),
    )


def test_links_message_with_short_lines_when_quoted_in_full(spark):
    answer = f"{quote_text('Which day suits you best?')}\nNot Monday.\nTry Friday."
    thread = [
        ("Which day suits you best?", None),
        (answer, 0),
        (f"{quote_text(answer)}\nAt noon?", 1),
        ("> Not Monday. Try\n> Friday.\nFine.", 1),
        ("> At noon?\nFine.", 2),
        ("> Fine.\nTwo of you said that.", None),
        ("...", None),
        ("> ?!\nThat has no words.", None),
    ]
    rows = [(1, turn, "user", text) for turn, (text, _) in enumerate(thread)]
    actual = sorted(
        run_link_quotations(spark, [*rows, rows[2]])
        .select("turn", "reply_to")
        .collect()
    )
    assert [row.reply_to for row in actual] == [parent for _, parent in thread]


def test_recovers_random_reply_trees_from_nested_quotations(spark):
    rng, rows, expected = random.Random(1), [], []
    trees = [[None, *range(19)], [None, *[0] * 29], *([None] for _ in range(12))]
    for size, parents in enumerate(trees[2:]):
        parents += [rng.choice([None, *range(turn)]) for turn in range(1, 2 * size)]
    for conv_id, parents in enumerate(trees):
        bodies, full_texts = [
            generate_text(1000 * conv_id + turn, 12) for turn in range(len(parents))
        ], []
        for text, parent in zip(bodies, parents):
            full_texts.append(
                text
                if parent is None
                else f"{text}\n\n{quote_text(full_texts[parent])}"
            )
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(full_texts)]
        expected += [
            (conv_id, position, turn, parents[turn], bodies[turn])
            for position, turn in enumerate(depth_first(parents))
        ]
    linked_df = run_link_quotations(spark, rng.sample(rows, len(rows))).select(
        "conv_id", "position", "turn", "reply_to", "text"
    )
    assert sorted(linked_df.collect()) == expected


def test_formats_edge_case_rows_in_bounded_chunks(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        *(
            (1, None, "user", "undated"),
            (1, 0, "system", None),
            (1, 1, None, ""),
            *[(1, 2, "user", long_text)] * 3,
        ),
        *(
            (1, 3, "assistant", quote_text(long_text)),
            (None, 5, "user", "tie a"),
            (None, 5, "user", "tie b"),
        ),
    ]
    actual = {
        row[:2]: row[2:]
        for row in format_conversations(
            run_link_quotations(spark, rows), "%s: %s|", 3
        ).collect()
    }
    assert actual.pop((None, 0)) in [
        (2, 0, [5, 5], f"user: tie {first}|user: tie {second}|")
        for first, second in ("ab", "ba")
    ]
    assert actual == {
        (1, 0): (3, 0, [0, 1, 2], f"system: |unknown: |user: {long_text}|"),
        (1, 1): (2, 1, [3, None], "assistant: |user: undated|"),
    }


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(run_link_quotations(spark, [])).collect() == []
