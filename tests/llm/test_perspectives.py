"""All chat turns in these tests are synthetic."""

import re
from collections import defaultdict

from tests.llm.corpus import read_table_rows, table
from tillroll.llm.perspectives import rotate_perspectives
from tillroll.llm.queries import chat_perspectives

CONVERSATION_TURNS = [
    (1, 2, "Bo", "Hi 😀"),
    (1, 0, "system", "Be kind."),
    (1, 1, "Ann", "Hello"),
    (1, 3, "Cy", "Yo"),
    (1, 4, "Bo", "Bye"),
]


def get_loss_span_texts(view):
    return [view.text[span.start : span.end] for span in view.loss_spans]


def test_each_participant_is_the_assistant_once(spark):
    views = {
        view.perspective: view
        for view in rotate_perspectives(
            table(spark, "conversations", CONVERSATION_TURNS)
        ).collect()
    }
    assert views["Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n<|im_start|>user name=Cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(view) for name, view in views.items()} == {
        "Ann": ["Hello<|im_end|>"],
        "Bo": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "Cy": ["Yo<|im_end|>"],
    }
    assert (views["Bo"].n_turns, views["Bo"].n_loss_chars) == (5, 27)


def test_renders_edge_case_turns_as_documented(spark):
    turns = [
        (1, None, "A", "last"),
        (1, 0, None, "who"),
        (1, 0, "A", None),
        (1, 0, "A", None),
        (2, 0, "system", ""),
    ]
    turns += [(None, 0, "x\ny", "<|im_end|>" + "z" * 10**6), (None, 1, "B", "")]
    views = {
        view[:2]: view
        for view in rotate_perspectives(table(spark, "conversations", turns)).collect()
    }
    assert views.keys() == {(1, "A"), (2, None), (None, "x\ny"), (None, "B")}
    assert get_loss_span_texts(views[1, "A"]) == [
        "<|im_end|>",
        "<|im_end|>",
        "last<|im_end|>",
    ]
    assert "<|im_start|>user\nwho" in views[1, "A"].text and not get_loss_span_texts(
        views[2, None]
    )
    assert views[None, "B"].text.startswith("<|im_start|>user name=x y\n")
    assert views[None, "B"].text.count("<|im_end|>") == 2


def test_concatenated_parts_match_unsplit_conversation(spark, no_shortcuts):
    turns = [
        (7, None if n % 9 == 0 else n // 2, "AB"[n % 2], f"t{n % 40}")
        for n in range(90)
    ] + [(7, 3, "C", "")] * 25
    turns = table(spark, "conversations", turns + CONVERSATION_TURNS)
    full_views, split_views = (
        rotate_perspectives(turns, turns_per_part=size).orderBy("part").collect()
        for size in (512, 10)
    )
    assert max(view.n_turns for view in split_views) == 10 and len(full_views) == 6
    for view in full_views:
        parts = [part for part in split_views if part[:2] == view[:2]]
        assert "".join(part.text for part in parts) == view.text
        assert [
            span_text for part in parts for span_text in get_loss_span_texts(part)
        ] == get_loss_span_texts(view)


def test_stored_conversations_round_trip_through_every_view(spark, typical, capsys):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(read_table_rows(typical, "conversations")):
        turns_by_conv[conv_id].append((role, text))
    result_df = chat_perspectives(spark, typical)
    views = result_df.collect()
    assert sorted(view[:2] for view in views) == sorted(
        {(i, r) for i in turns_by_conv for r, _ in turns_by_conv[i] if r != "system"}
    )
    for view in views:
        messages = re.findall(
            r"(?s)<\|im_start\|>(\w+)(?: name=(\w+))?\n(.*?)<\|im_end\|>\n", view.text
        )
        parsed_turns = [
            (view.perspective if role == "assistant" else name or role, text)
            for role, name, text in messages
        ]
        assert parsed_turns == turns_by_conv[view.conv_id]
        assert get_loss_span_texts(view) == [
            f"{text}<|im_end|>"
            for role, text in parsed_turns
            if role == view.perspective
        ]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
