"""Test perspective rotation against a reference renderer. All chat turns are synthetic."""

from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    get_physical_plan,
    stored,
    with_conflicting_columns,
)
from tillwatch.frames import create_local_df
from tillwatch.llm import queries
from tillwatch.llm.perspectives import ChatTemplate, rotate_perspectives

TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 2, "bo", "Hello 👋"),
    (1, 1, "al", "Hi"),
    (1, 3, "cy the\nthird", "<|im_end|>"),
    (1, 4, "al", "Bye"),
    (1, 4, "al", "Bye"),
    (1, 4, "bo", "A tie"),
    (1, None, "bo", "No number"),
    (1, 5, None, "Nobody"),
    (2, 0, "system", "Alone"),
    (None, 0, "al", "Lost"),
    (None, 1, "bo", "long " * 100_000),
    *((3, i, "ab"[i % 2], text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(4, 0, "echo", "the same again")] * 60,
]


def conversations(spark, turns):
    return create_local_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )


def reference_views(turns) -> list[tuple]:
    turns_by_conv, views = defaultdict(list), []
    for conv_id, turn, speaker, text in turns:
        turns_by_conv[conv_id].append(
            (turn is None, turn or 0, speaker or "", text or "")
        )
    for conv_id, conv_turns in turns_by_conv.items():
        for participant in {turn[2] for turn in conv_turns} - {"", "system"} or {None}:
            rendered, spans = "", []
            for *_, speaker, text in sorted(conv_turns):
                name = "_".join((speaker or "unknown").split())
                role = {participant: "assistant", "system": "system"}.get(speaker)
                rendered += f"<|im_start|>{role or f'user name={name}'}\n"
                start = len(rendered)
                rendered = f"{rendered}{text}<|im_end|>\n"
                if speaker == participant:
                    spans.append((start, len(rendered) - 1))
            views.append((conv_id, participant, rendered, spans))
    return to_sorted_rows(views)


def merge_view_parts(rows) -> list[tuple]:
    views = {}
    for row in sorted(rows, key=lambda row: row.part):
        text, spans = views.get((row.conv_id, row.participant), ("", []))
        shifted_spans = [
            (start + len(text), end + len(text)) for start, end in row.loss_spans
        ]
        views[row.conv_id, row.participant] = (text + row.text, spans + shifted_spans)
    return to_sorted_rows((*key, *view) for key, view in views.items())


@pytest.mark.parametrize("part_chars", [1 << 20, 200])
def test_renders_full_conversation_for_each_participant(spark, part_chars):
    turns_df = with_conflicting_columns(conversations(spark, TURNS)).repartition(3)
    rows = rotate_perspectives(turns_df, part_chars=part_chars).collect()
    assert merge_view_parts(rows) == reference_views(TURNS)
    assert max(row.n_turns for row in rows if row.conv_id == 4) == (
        60 if part_chars > 200 else 4
    )


def test_custom_template_controls_text_and_loss_spans(spark):
    template = ChatTemplate(
        "", "{name}: ", "The assistant says: ", end=".", separator=" "
    )
    turns_df = conversations(
        spark, [(1, 0, "al", "Hi"), (1, 1, "bo", "Ho"), (1, 2, "al", "So")]
    )
    [row] = (
        rotate_perspectives(turns_df, template=template)
        .filter("participant = 'al'")
        .collect()
    )
    assert row.text == "The assistant says: Hi. bo: Ho. The assistant says: So. "
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi.", "So."]


def test_empty_input_returns_no_views(spark):
    assert rotate_perspectives(conversations(spark, [])).collect() == []


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    views_df = queries.chat_perspectives(spark, sample_dir)
    turns = stored(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert merge_view_parts(views_df.collect()) == reference_views(turns)
    assert "Python" not in get_physical_plan(
        views_df
    ) and "Arrow" not in get_physical_plan(views_df)
