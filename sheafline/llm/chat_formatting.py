"""Render conversations for fine-tuning as text segments with a loss mask.

A template defines a finite-state machine over roles and the markers that delimit a turn. A turn's
output depends only on its own role, so text is rendered without a shuffle. Only the roles are
shuffled to validate transitions, in chunks so that long conversations are split across tasks.
"""

import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lag,
    lead,
    lit,
    replace,
    struct,
    when,
)

from sheafline.llm.frames import sanitize_text

# Range of turn numbers per chunk. Each chunk is processed by a single task.
CHUNK_TURNS = 1_024

_ESCAPE = "\\"


@dataclass(frozen=True)
class State:
    """The state after a role's turn: the allowed next roles and whether the conversation may end.

    ``trained`` includes the role's text in the training loss.
    """

    followed_by: tuple[str, ...]
    final: bool = False
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each marker. Roles also escape the ``role_end``
    character. ``train_on_end`` includes the end marker of trained turns in the loss.
    """

    first_roles: tuple[str, ...]
    states: Mapping[str, State]
    turn_start: str
    turn_end: str
    role_end: str = "\n"
    separator: str = "\n"
    train_on_end: bool = False

    def __post_init__(self) -> None:
        markers = self.turn_start, self.turn_end
        if min(map(len, markers)) < 2 or len(self.role_end) != 1:
            raise ValueError(
                "markers need two characters or more, and role_end exactly one"
            )
        if {_ESCAPE, self.role_end} & set("".join(markers)) or self.role_end == _ESCAPE:
            raise ValueError("markers must hold neither a backslash nor role_end")
        for left, right in itertools.product(markers, repeat=2):
            if any(right.startswith(left[offset:]) for offset in range(1, len(left))):
                raise ValueError("a marker must not end the way one begins")


CHAT_MARKUP = ChatTemplate(
    first_roles=("system", "user"),
    states={
        "system": State(followed_by=("user",)),
        "user": State(followed_by=("assistant",)),
        "assistant": State(followed_by=("user", "tool"), final=True, trained=True),
        "tool": State(followed_by=("assistant", "tool")),
    },
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
)


class FormattedConversations(NamedTuple):
    """Rendered turns ``(conv_id, turn, segments)`` and their faults ``(conv_id, turn, fault)``."""

    turns: DataFrame
    faults: DataFrame

    def valid_turns(self) -> DataFrame:
        """Return the turns of conversations that passed validation."""
        invalid_ids = self.faults.select(col("conv_id").alias("faulty")).distinct()
        return self.turns.join(invalid_ids, expr("conv_id <=> faulty"), "left_anti")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT_MARKUP,
    chunk_turns: int = CHUNK_TURNS,
) -> FormattedConversations:
    """Render and validate ``(conv_id, turn, role, text)`` rows using the chat template.

    Each turn is rendered as ``segments``, an array of ``(text, loss)``. A ``fault`` is
    ``unknown_role``, ``out_of_order``, or ``unfinished`` if the last turn does not reach a final
    state. Validation resumes from an invalid turn's role, so each error is reported only once. Any
    role may follow an unknown role.

    A null text or role is treated as empty, and unknown roles are excluded from the loss. Null turn
    numbers sort last, and ties are broken by role and then text. Duplicate rows are kept, rows with
    a null ``conv_id`` form one conversation, and other columns are ignored. Empty input produces
    empty output.
    """
    turns = turns.select(
        "conv_id", "turn", *(sanitize_text(c).alias(c) for c in ("role", "text"))
    )
    validated = _with_states(turns.drop("text"), chunk_turns).withColumn(
        "fault", _validate_turn(template)
    )
    return FormattedConversations(
        turns.select("conv_id", "turn", _render_segments(template).alias("segments")),
        validated.select("conv_id", "turn", "fault").filter("fault IS NOT NULL"),
    )


def parse_turns(
    rendered: Iterable[str], template: ChatTemplate
) -> Iterator[tuple[str, str]]:
    """Parse ``(role, text)`` pairs from rendered text, which may arrive in chunks of any size."""
    role_end = re.escape(template.role_end)
    turn_pattern = re.compile(
        f"{re.escape(template.turn_start)}((?:[^\\\\{role_end}]|\\\\.)*+){role_end}"
        f"(.*?){re.escape(template.turn_end + template.separator)}",
        re.DOTALL,
    )
    buffer = ""
    for chunk in rendered:
        buffer, offset = buffer + chunk, 0
        while match := turn_pattern.match(buffer, offset):
            yield unescape_text(match[1]), unescape_text(match[2])
            offset = match.end()
        buffer = buffer[offset:]
    if buffer:
        raise ValueError("the text does not follow the template")


def unescape_text(text: str) -> str:
    """Reverse the escaping applied to a role or text during rendering."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _with_states(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Add ``state`` (the previous turn's role) and an ``is_last`` flag to each turn.

    The conversation-level window reads only one row per chunk to derive each chunk's initial state.
    """
    chunk_index = coalesce(expr(f"turn div {chunk_turns}"), lit(2**63 - 1)).alias(
        "number"
    )
    turns = turns.withColumn("chunk", struct("conv_id", chunk_index))
    chunks = turns.groupBy("chunk").agg(
        F.max(struct("turn", "role"))["role"].alias("last_role")
    )
    conv_window = Window.partitionBy("chunk.conv_id").orderBy("chunk.number")
    chunk_states = chunks.select(
        "chunk",
        lag("last_role").over(conv_window).alias("entry"),
        lead("last_role").over(conv_window).isNull().alias("ends"),
    )
    chunk_window = Window.partitionBy("chunk").orderBy("turn", "role")
    return turns.join(chunk_states, "chunk").withColumns(
        {
            "state": coalesce(lag("role").over(chunk_window), "entry"),
            "is_last": col("ends") & lead("role").over(chunk_window).isNull(),
        }
    )


def _validate_turn(template: ChatTemplate) -> Column:
    role = col("role")
    is_allowed = when(isnull("state"), role.isin(*template.first_roles))
    for name, state in template.states.items():
        is_allowed = is_allowed.when(
            col("state") == name, role.isin(*state.followed_by)
        )
    final_roles = [name for name, state in template.states.items() if state.final]
    return (
        when(~role.isin(*template.states), "unknown_role")
        .when(~is_allowed.otherwise(True), "out_of_order")
        .when(col("is_last") & ~role.isin(final_roles), "unfinished")
    )


def _render_segments(template: ChatTemplate) -> Column:
    in_loss = col("role").isin(
        [name for name, state in template.states.items() if state.trained]
    )
    role_end = lit(template.role_end)
    role = replace(
        _escape_text("role", template), role_end, lit(_ESCAPE + template.role_end)
    )
    segments = [
        (concat(lit(template.turn_start), role, role_end), lit(False)),
        (_escape_text("text", template), in_loss),
        (lit(template.turn_end), in_loss & lit(template.train_on_end)),
        (lit(template.separator), lit(False)),
    ]
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _escape_text(column: str, template: ChatTemplate) -> Column:
    text = replace(col(column), lit(_ESCAPE), lit(_ESCAPE * 2))
    for marker in (template.turn_start, template.turn_end):
        text = replace(text, lit(marker), lit(marker[0] + _ESCAPE + marker[1:]))
    return text
