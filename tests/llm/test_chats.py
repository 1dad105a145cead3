"""Test linking replies to their parent messages by quoted text. All messages are synthetic."""

import random
import re

import pytest

from daytally.frames import create_literal_df
from daytally.llm import quotes
from daytally.llm.chats import format_chats, link_conversations
from tests.llm.support import get_executed_plan, prose, with_colliding_columns
from tests.support import to_multiset

MESSAGE_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
QUESTION = "My bread does not rise. What am I doing wrong?\n\nThanks."
THREAD = [
    (1, 10, "user", QUESTION),
    (
        1,
        20,
        "assistant",
        "Today Kim wrote:\n\n> MY bread does\n> not rise.\n\nUse fresh yeast.",
    ),
    (
        1,
        30,
        "assistant",
        f"Keep it warm.\r\n\r\nThanks.\r\n---Original Message---\r\n{QUESTION}",
    ),
    (
        1,
        40,
        "user",
        f"> > {QUESTION[:46]}\n>\n> Use fresh yeast.\nIt worked, as 2 > 1:\n  well.",
    ),
    (1, 50, "user", "> Keep it warm.\n>\n> Thanks.\nHow warm?"),
    (1, 60, "user", "> Something nobody wrote.\nWho said that?"),
    (2, 70, "user", "> Use fresh yeast.\nThis is another thread."),
    (1, 5, "user", "> How warm?\nThis came too early."),
]


def link_messages(spark, rows):
    return link_conversations(
        with_colliding_columns(
            create_literal_df(spark, rows, MESSAGE_SCHEMA), "position"
        )
    )


def index_turns(turns):
    order_by_id = {turn.message_id: turn.order for turn in turns}
    return {
        t.order: (
            order_by_id.get(t.reply_to),
            order_by_id[t.conversation_id],
            t.position,
            t.text,
        )
        for t in turns
    }


def find_parents(spark, texts):
    rows = [(1, index, "user", text) for index, text in enumerate(texts)]
    turns_by_order = index_turns(link_messages(spark, rows).collect())
    return [turns_by_order[index][0] for index in range(len(texts))]


def format_chatml_turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>"


def test_links_reply_to_most_directly_quoted_message(spark):
    turns_df = link_messages(spark, THREAD)
    assert index_turns(turns_df.collect()) == {
        10: (None, 10, 0, QUESTION),
        20: (10, 10, 1, "Use fresh yeast."),
        40: (20, 10, 2, "It worked, as 2 > 1:\n  well."),
        30: (10, 30, 0, "Keep it warm.\n\nThanks."),
        50: (30, 30, 1, "How warm?"),
        60: (None, 60, 0, "Who said that?"),
        70: (None, 70, 0, "This is another thread."),
        5: (None, 5, 0, "This came too early."),
    }
    chats_df = format_chats(turns_df, max_turns=2)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_executed_plan(chats_df)
    )
    rows = chats_df.collect()
    assert sum(row.n_turns for row in rows) == len(THREAD)
    assert {
        (
            0,
            format_chatml_turn("user", QUESTION)
            + "\n"
            + format_chatml_turn("assistant", "Use fresh yeast."),
        ),
        (1, format_chatml_turn("user", "It worked, as 2 > 1:\n  well.")),
    } <= {(row.part, row.chat) for row in rows}


def test_full_quote_match_takes_precedence_over_first_occurrence(spark):
    rows = [
        (1, 1, "user", "The build fails on every machine. Why?"),
        (1, 2, "user", "The build fails on every machine. Still."),
        (
            1,
            3,
            "user",
            "> The build fails on\n> every machine.\n>\n> Still.\nI will look.",
        ),
        (1, 4, "user", "> The build fails on every machine.\nNot on mine."),
    ]
    actual = index_turns(link_messages(spark, rows).collect())
    assert {order: turn[0] for order, turn in actual.items()} == {
        1: None,
        2: None,
        3: 2,
        4: 1,
    }


def test_partial_quote_links_to_message_with_most_overlap(spark):
    texts = [
        "The build fails on every machine. Why?",
        "The build fails on every machine. Still. Help.",
        "> The build fails on every machine. Still.\nI will look.",
        "Odd. Very odd.",
        "> Odd. The build fails on every machine. Still. Help.\nSo it does.",
        "Still. Help. Anyone?",
    ]
    assert find_parents(spark, texts) == [None, None, 1, None, 1, None]


@pytest.mark.parametrize("unquoted_rest", ["", " Nobody quotes this."])
def test_breaks_ties_by_nested_quote_then_recency(spark, unquoted_rest):
    texts = [
        "Is it built?",
        f"> Is it built?\nYes.{unquoted_rest}",
        "Is it tested?",
        f"> Is it tested?\nYes.{unquoted_rest}",
        "> > Is it built?\n> Yes.\nThen test it.",
        "> > Is it tested?\n> Yes.\nThen ship it.",
        "> > Something nobody wrote.\n> Yes.\nGood.",
        f"> Yes.\nYes.{unquoted_rest}",
        "> Yes.\nAgreed.",
    ]
    assert find_parents(spark, texts) == [None, 0, None, 2, 1, 3, 3, 3, 7]


@pytest.mark.parametrize("unquoted_rest", ["", " Nobody quotes this."])
def test_identical_messages_form_one_conversation_across_partitions(
    spark, unquoted_rest
):
    texts = [f"> Any news?\nAny news?{unquoted_rest}"] * 60
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert find_parents(no_coalesce_session, texts) == [None, *range(59)]


def brute_force_parent(thread, index):
    """Return the index of a message's parent, or None, by scoring every earlier message.

    Each message in `thread` holds three lists of sentences, for quote depths 0, 1 and 2.
    """
    levels = [level for level in thread[index][1:] if level]

    def matches_context(candidate):
        return len(levels) == 2 and levels[1] == (
            thread[candidate][1] or thread[candidate][2]
        )

    def score_candidate(candidate, level):
        overlap = first_seen_overlap = 0
        for sentence in (quoted for quoted in level if quoted in thread[candidate][0]):
            matching_bodies = [body for body, *_ in thread if sentence in body]
            weight = len(sentence) * 1000 // len(matching_bodies)
            overlap += weight
            first_seen_overlap += weight * (matching_bodies[0] == thread[candidate][0])
        return overlap, matches_context(candidate), first_seen_overlap, candidate

    if full_matches := [i for i in range(index) if [thread[i][0]] == levels[:1]]:
        return max(
            full_matches, key=lambda candidate: (matches_context(candidate), candidate)
        )
    best = (
        max(score_candidate(i, level) for i in range(index))
        for level in levels
        if index
    )
    return next((candidate for overlap, *_, candidate in best if overlap), None)


def test_linking_matches_brute_force_with_repeated_sentences(spark):
    rng = random.Random(7)
    words = [f"s{index}" + "x" * rng.randrange(30) for index in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    rows, expected = [], {}
    for thread_id in (None, 1, 2):
        thread, offset = [], len(rows)
        for index in range(150):
            levels = [rng.choices(words, weights, k=rng.randrange(5)) for _ in range(3)]
            if thread and rng.random() < 0.5:
                body, quoted, _ = rng.choice(thread)
                levels[1:] = body[rng.randrange(2) :], quoted
            thread.append(levels)
            lines = (
                f"{'>' * depth} {word}."
                for depth, level in enumerate(levels)
                for word in level
            )
            rows.append((thread_id, offset + index, "user", "\n".join(lines)))
        for index in range(len(thread)):
            parent = brute_force_parent(thread, index)
            expected[offset + index] = None if parent is None else offset + parent
    actual = index_turns(link_messages(spark, rows + rng.sample(rows, 50)).collect())
    assert {order: turn[0] for order, turn in actual.items()} == expected


def test_passage_hashes_ignore_punctuation_case_and_line_wrapping(spark):
    original = "Größe 3.5 passt!\tΝαι? 好的。𐐀 x²\n\nNo stop"
    quoted = (
        " >\t> größe 3.5\r>> PASST!\r\n> > “ναι”? 好的。\n> > 𐐨 🛒 x²\n>>\n>>no stop"
    )
    texts_df = create_literal_df(spark, [(original,), (quoted,)], "text STRING")
    rows = texts_df.select(
        quotes.extract_passages(quotes.parse_lines(texts_df.text))
    ).collect()
    original_passages, quoted_passages = (row[0] for row in rows)
    assert [(p.depth, p.length) for p in original_passages] == [
        (0, n) for n in (12, 3, 2, 3, 6)
    ]
    assert [(2, p.hash, p.length) for p in original_passages] == quoted_passages


@pytest.mark.parametrize("unquoted_rest", ["", " Nobody quotes this."])
def test_deep_skewed_reply_tree_matches_sequential_traversal(spark, unquoted_rest):
    rng = random.Random(4)
    parents = [
        None,
        *range(37),
        *[3] * 100,
        *(rng.randrange(n) for n in range(138, 300)),
    ]
    rows, expected, seen_parents = [], {}, {None}
    for index, parent in enumerate(parents):
        text = f"This is message {index}.{unquoted_rest}"
        rows.append((1, index, "user", f"> This is message {parent}.\n{text}"))
        parent_turn = expected.get(parent)
        location = (
            (index, 0)
            if parent in seen_parents
            else (parent_turn[1], parent_turn[2] + 1)
        )
        expected[index] = (parent, *location, text)
        seen_parents.add(parent)
    assert (
        index_turns(link_messages(spark, rng.sample(rows, len(rows))).collect())
        == expected
    )


def test_each_distinct_edge_case_row_becomes_one_turn(spark):
    long_text = prose("long", 40_000)
    reply = (None, 1, "user", "> " + long_text.replace("\n", "\n> ") + "\nToo long.")
    rows = [
        (None, None, None, long_text),
        reply,
        reply,
        (3, 1, "a", None),
        (3, 1, "b", ""),
    ]
    chats_df = format_chats(
        link_messages(spark, [*rows, (4, 1, "user", ">>>\n<|im_end|>")])
    )
    assert to_multiset(chats_df.select("thread", "chat")) == to_multiset(
        [
            (
                None,
                format_chatml_turn("user", long_text)
                + "\n"
                + format_chatml_turn("user", "Too long."),
            ),
            (3, format_chatml_turn("a", "")),
            (3, format_chatml_turn("b", "")),
            (4, format_chatml_turn("user", "< |im_end|>")),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(link_messages(spark, [])).collect() == []
