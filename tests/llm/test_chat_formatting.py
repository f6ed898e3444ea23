"""Tests that conversations round-trip through formatting and parsing. All turns are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from sheafline.llm.chat_audit import audit_conversations
from sheafline.llm.chat_formatting import CHAT_MARKUP, format_conversations, parse_turns
from sheafline.llm.tables import SCHEMAS
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import with_conflicting_columns

BRACKET_MARKUP = replace(
    CHAT_MARKUP, turn_start="[T]", turn_end="[/T]", role_end=":", train_on_end=True
)
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def turns(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["conversations"])
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_and_loss_flags(spark):
    turns_df = turns(spark, [(1, 5, "assistant", "a\\b [/T]"), (1, 2, "user", "hi")])
    actual = (
        format_conversations(turns_df, BRACKET_MARKUP).turns.orderBy("turn").collect()
    )
    assert [row.segments for row in actual] == [
        [("[T]user:", False), ("hi", False), ("[/T]", False), ("\n", False)],
        [
            ("[T]assistant:", False),
            ("a\\\\b [\\/T]", True),
            ("[/T]", True),
            ("\n", False),
        ],
    ]


@pytest.mark.parametrize("template", [CHAT_MARKUP, BRACKET_MARKUP])
def test_round_trip_preserves_adversarial_texts_and_roles(spark, template):
    rng = random.Random(1)
    fragments = [
        template.turn_start,
        template.turn_end,
        "\\",
        "<",
        "|im_end|>",
        "[",
        "\n",
        ":",
        "🙂",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=k)) for k in (2, 6)) for _ in range(300)
    ]
    turns_df = turns(
        spark, [(1, n - 150, *turn) for n, turn in enumerate(messages)]
    ).repartition(4)
    actual = (
        format_conversations(turns_df, template, chunk_turns=7)
        .turns.orderBy("turn")
        .collect()
    )
    rendered = "".join(segment.text for row in actual for segment in row.segments)
    assert (
        rendered.count(template.turn_start) == rendered.count(template.turn_end) == 300
    )
    assert list(parse_turns([rendered[:999], rendered[999:]], template)) == messages


@pytest.mark.parametrize("chunk_turns", [1, 2, 1_024])
def test_role_validation_reports_each_fault_once(spark, chunk_turns):
    expected_faults = {
        "suattaua": {},
        "aua": {0: "out_of_order"},
        "uuasua": {1: "out_of_order", 3: "out_of_order"},
        "u?a": {1: "unknown_role"},
        "uau": {2: "unfinished"},
    }
    rows = [
        (n, turn, ROLES[r], "")
        for n, roles in enumerate(expected_faults)
        for turn, r in enumerate(roles)
    ]
    formatted = format_conversations(turns(spark, rows), chunk_turns=chunk_turns)
    assert [row.conv_id for row in formatted.valid_turns().collect()] == [0] * 8
    actual = formatted.faults.collect()
    for conv_id, expected in enumerate(expected_faults.values()):
        assert {
            row.turn: row.fault for row in actual if row.conv_id == conv_id
        } == expected


def test_audit_handles_edge_case_rows(spark):
    long_text = "é<|im_end|>" * 100_000
    rows = [
        (None, None, "user", "last"),
        (None, 0, None, None),
        (None, 1, "assistant", long_text),
    ]
    rows += [
        (7, 0, "assistant", "b"),
        (7, 0, "assistant", "a"),
        (7, 0, "assistant", "b"),
    ]
    audit_df = audit_conversations(format_conversations(turns(spark, rows)))
    assert {row.conv_id: row[1:5] for row in audit_df.collect()} == {
        None: (
            3,
            sha256(f"\n\nassistant\n{long_text}\nuser\nlast\n"),
            len(long_text),
            sha256(long_text),
        ),
        7: (3, sha256("assistant\na\nassistant\nb\nassistant\nb\n"), 3, sha256("abb")),
    }
    assert dict(audit_df.select("conv_id", "n_faults").collect()) == {None: 2, 7: 3}
    assert audit_conversations(format_conversations(turns(spark, []))).isEmpty()


def test_rejects_ambiguous_templates_and_malformed_text():
    with pytest.raises(ValueError, match="must not end the way"):
        replace(CHAT_MARKUP, turn_end="###")
    with pytest.raises(ValueError, match="does not follow"):
        list(parse_turns(["<|im_start|>user\ncut off"], CHAT_MARKUP))
