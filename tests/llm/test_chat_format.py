"""Round-trip tests for chat formatting, using synthetic adversarial conversations."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from gavelworks.llm.chat_format import (
    format_conversations,
    summarise_formatted_conversations,
)
from gavelworks.llm.chat_template import ChatTemplate
from tests.llm.support import frame, generate_prose, with_clashing_columns
from tests.support import records, rows

PIPE_TEMPLATE = ChatTemplate(
    "<|begin|>",
    {"user": ("<|user|>\n", "<|end|>\n"), "assistant": ("<|bot|>\n", "<|end|>\n")},
    ("<|role|>", "<|says|>\n", "<|end|>\n"),
)


def summary(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


def read(formatted_df, template=ChatTemplate()):
    summaries = rows(summarise_formatted_conversations(formatted_df, template))
    assert all(round_trip for *_, round_trip in summaries)
    return [row[:5] for row in summaries]


def test_turns_are_minimally_escaped(spark):
    turns = [
        ("system", r"a\b [x]"),
        ("user", "é</s>"),
        ("assistant", r"😀[\INST] <s>"),
        ("tool", ""),
    ]
    turns_df = frame(
        spark, "conversations", [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    )
    (formatted,) = records(format_conversations(turns_df))
    assert formatted["text"] == (
        r"<s>[SYSTEM]a\b [x][/SYSTEM][INST]é<\/s>[/INST][ASSISTANT]😀[\\INST] <\s></s>"
        "[ROLE]tool[SAYS][/ROLE]"
    )
    (span,) = formatted["loss_mask"]
    loss_text = formatted["text"][span["start"] : span["end"]]
    assert loss_text == r"😀[\\INST] <\s>"
    assert (
        formatted["text"].encode()[span["byte_start"] : span["byte_end"]]
        == loss_text.encode()
    )
    assert formatted["escaped_turns"] == 2


@pytest.mark.parametrize(
    "template", [ChatTemplate(), PIPE_TEMPLATE], ids=["brackets", "pipes"]
)
def test_random_markers_and_escapes_round_trip(spark, template):
    markers = [template.begin, *template.other_roles, *sum(template.roles.values(), ())]
    fragments = [
        *markers,
        *(m[0] for m in markers),
        *(m[1:] for m in markers),
        *"\\\\\\\\\n$é ",
    ]
    rng = Random(1)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    turns = [
        (n, i, *turn)
        for n, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    formatted_df = format_conversations(frame(spark, "conversations", turns), template)
    assert read(formatted_df, template) == list(map(summary, range(300), conversations))


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 100_000)
    ordered_turns = [
        (0, None, None),
        (1, "assistant", long_text),
        *[(1, "user", "a")] * 2,
        (None, "user", ""),
    ]
    edge_cases = [
        *((7, *turn) for turn in reversed(ordered_turns)),
        (None, 0, "assistant", None),
    ]
    turns_df = with_clashing_columns(frame(spark, "conversations", edge_cases))
    for turns_per_row in (2, 100):
        assert read(format_conversations(turns_df, turns_per_row=turns_per_row)) == [
            summary(None, [("assistant", "")]),
            summary(7, [(role or "", text or "") for _, role, text in ordered_turns]),
        ]
    assert format_conversations(turns_df.limit(0)).isEmpty()


def test_long_conversation_is_split_into_parts_without_python_udfs(spark):
    turns_df = frame(
        spark, "conversations", [(1, 7 * turn, "user", "a") for turn in range(5000)]
    )
    parts_df = format_conversations(turns_df, turns_per_row=100)
    plan = parts_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
    expected_text = "<s>" + "[INST]a[/INST]" * 100
    assert rows(parts_df, "part", "text") == [
        (part, expected_text) for part in range(50)
    ]


@pytest.mark.parametrize(
    "numbers",
    [[*range(999), 2**62], [3] * 1000, [None] * 1000],
    ids=["an outlier", "all tied", "all null"],
)
def test_part_size_is_bounded_for_any_turn_numbering(spark, at_scale, numbers):
    texts = sorted(f"{max(i, 700):04}" for i in range(1000))
    turns = [
        (conv, *turn)
        for conv in (None, 1)
        for turn in zip(numbers, ["user"] * 1000, texts)
    ]
    turns_df = frame(spark, "conversations", [*turns, (2, 0, "user", "a")]).repartition(
        5
    )
    formatted_df = format_conversations(turns_df, turns_per_row=300)
    parts = [
        "<s>" + "".join(f"[INST]{text}[/INST]" for text in texts[start : start + 300])
        for start in range(0, 1000, 300)
    ]
    assert rows(formatted_df, "conv_id", "part", "text", "is_whole") == [
        *(
            (conv, part, text, False)
            for conv in (None, 1)
            for part, text in enumerate(parts)
        ),
        (2, 0, "<s>[INST]a[/INST]", True),
    ]


@pytest.mark.parametrize("turns_per_row", [1, 100])
def test_tied_turns_are_ordered_by_unescaped_text(spark, turns_per_row):
    ordered_turns = [("user", "[INST]"), ("user", "[Z")]
    turns_df = frame(
        spark, "conversations", [(1, 0, *turn) for turn in reversed(ordered_turns)]
    )
    formatted_df = format_conversations(turns_df, turns_per_row=turns_per_row)
    assert read(formatted_df) == [summary(1, ordered_turns)]


@pytest.mark.parametrize(
    "roles",
    [
        {"user": ("<<u>>", "</u>")},
        {"user": ("<u>", "<u>!")},
        {"a": ("<u>", "</a>"), "b": ("<u>", "</b>")},
    ],
)
def test_rejects_ambiguous_template(roles):
    with pytest.raises(ValueError, match="marker|opener"):
        ChatTemplate(roles=roles)
