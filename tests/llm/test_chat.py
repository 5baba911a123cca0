"""Test that chat formatting round-trips exactly. All turns and attachments defined here are synthetic."""

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from joulebook.llm import chat
from joulebook.llm.chat_template import (
    CONTROL_STRINGS,
    ChatSettings,
    ChatFormatter,
    escape,
    parse_turns,
    unescape,
)
from joulebook.llm.tables import CORPUS_SCHEMAS
from tests.llm.samples import EDGE_CASE_TEXTS, make_df_with_extra_columns
from tests.support import assert_same_rows, make_df, collect_rows, read_table_rows

CONVERSATIONS_SCHEMA = CORPUS_SCHEMAS["conversations"]
FRAGMENTS = [
    *CONTROL_STRINGS,
    "<|end|>",
    "<|image_1|>",
    "<",
    "|",
    ">",
    "s>",
    "[",
    "\\",
    "\n",
    "é🙂",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def reference_digests(rows):
    turns_by_conversation = defaultdict(list)
    for row in rows:
        turns_by_conversation[row["conv_id"]].append(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
        )
    for conv_id, turns in turns_by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }


def assert_round_trip(segments, rows):
    expected = list(reference_digests(rows))
    assert_same_rows(
        chat.compute_conversation_digests(segments).select(*expected[0]), expected
    )


def test_conversations_with_edge_case_rows_round_trip(spark, tiny_dir):
    edge_case_rows = [
        {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
        for conv_id in (-1, None)
        for turn, role in [
            (0, "user"),
            (0, "assistant"),
            (None, "assistant"),
            (-5, None),
            (2, "<|says|>"),
        ]
        for text in [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]<|end|>\\"] * 2
    ]
    rows = read_table_rows(tiny_dir, "conversations") + edge_case_rows
    turns = make_df_with_extra_columns(
        spark, rows, ["parts", "section", "formatted", "a.b"], CONVERSATIONS_SCHEMA
    )
    assert_round_trip(chat.format_conversations(turns), rows)


def test_splits_long_conversation_into_bounded_segments(spark, tiny_batches):
    texts = ["x" * 700_000 if turn < 5 else f"turn {turn}" for turn in range(3_000)]
    rows = [
        dict(conv_id=1, turn=n, role=("user", "assistant")[n % 2], text=text)
        for n, text in enumerate(texts)
    ]
    segments = chat.format_conversations(
        make_df(spark, rows[::-1], CONVERSATIONS_SCHEMA)
    )
    actual = collect_rows(segments)
    assert sorted((row["section"], row["segment"]) for row in actual) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (2, 0),
    ]
    assert max(len(row["formatted"]) for row in actual) < 2 * chat.SEGMENT_CHARS
    assert_round_trip(segments, rows)


def test_splits_many_unnumbered_tied_or_duplicate_turns_into_bounded_segments(spark):
    rows = [
        dict(conv_id=1, turn=None, role="assistant", text=f"turn {n}")
        for n in range(2_500)
    ]
    rows += [
        dict(conv_id=None, turn=n % 2, role="assistant", text="again")
        for n in range(3_000)
    ]
    rows += [
        dict(conv_id=1, turn=0, role="user", text="first"),
        dict(conv_id=2, turn=0, role="user", text="alone"),
    ]
    turns = make_df(spark, rows, CONVERSATIONS_SCHEMA)
    segments = chat.format_conversations(turns)
    assert sorted(row["n_turns"] for row in collect_rows(segments)) == [
        1,
        1,
        452,
        952,
        *[chat.TURNS_PER_SECTION] * 4,
    ]
    assert_round_trip(segments, rows)
    assert_same_rows(
        chat.format_conversations(turns.repartition(5)), collect_rows(segments)
    )


def test_typed_parts_become_ordered_placeholders_with_expanded_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "look at "},
        {"type": "image", "uri": "cat.png", "width": 28, "height": 15},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        None,
        {"type": "document", "uri": "care.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "a <"},
        {"text": "|end|> cat"},
        {"type": "video"},
        {"type": "audio", "seconds": float("nan")},
    ]
    assistant_parts.append({"type": "text", "text": "done"})
    messages = [("user", user_parts), ("assistant", assistant_parts), ("user", None)]
    rows = [
        dict(conv_id=1, turn=turn, role=role, content=parts)
        for turn, (role, parts) in enumerate(messages)
    ]
    turns = make_df(
        spark,
        rows,
        f"conv_id long, turn long, role string, content array<{chat.PART_SCHEMA}>",
    )
    (segment,) = collect_rows(
        chat.format_conversations(turns, ChatSettings(default_tokens=9), "content")
    )

    text = segment["formatted"]
    assert text == (
        "<|turn|>user<|says|>look at <|image_1|><|audio_2|><|document_3|><|end|>"
        "<|turn|>assistant<|says|>a <\\|end|> cat<|file_4|><|audio_5|>done<|end|><|turn|>user<|says|><|end|>"
    )
    assert [
        (part["turn"], part["type"], part["uri"], part["n_tokens"])
        for part in segment["attachments"]
    ] == [
        (0, "image", "cat.png", 4),
        (0, "audio", "purr.wav", 38),
        (0, "document", "care.pdf", 512),
        (1, "file", None, 9),
        (1, "audio", None, 9),
    ]
    assert all(
        text.startswith(part["placeholder"], part["start"])
        for part in segment["attachments"]
    )
    assert [
        unescape(text[span["start"] : span["end"]]) for span in segment["loss_spans"]
    ] == ["a <|end|> cat", "done"]
    assert segment["n_tokens"] == 3 * 4 + 6 + (4 + 38 + 512 + 9 + 9)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(adversarial_texts, st.lists(adversarial_texts, max_size=3)),
        max_size=4,
    )
)
def test_escaping_prevents_control_token_injection(turns):
    formatter = ChatFormatter(ChatSettings())
    for role, texts in turns:
        formatter.add_turn(None, role, [{"text": text} for text in texts])
        assert not any(control in escape(role) for control in CONTROL_STRINGS)
    assert list(parse_turns(formatter.formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            chat.compute_conversation_digests(
                chat.format_conversations(make_df(spark, [], CONVERSATIONS_SCHEMA))
            )
        )
        == []
    )
