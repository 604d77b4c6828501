"""Formatting conversations for training, by a declarative template and its state machine.

The machine reads a conversation's roles in turn order, and every turn emits its markers and its
escaped text as segments with a loss flag. Only built-in functions are used.

A long conversation is formatted in parts, so that no task holds all of its text. Each part reports
where it takes the machine from every state, and these small reports are chained per conversation.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROLE_CODES = string.ascii_letters
_REJECTED_STATE = -1


class Role(NamedTuple):
    """The markers around a role's text, and whether the text and the closing one are learned."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, and in which order they may come.

    `transitions` gives, per state, the state that each allowed role leads to. A role that `roles`
    lacks is spelled out between the first two of the `unknown` markers. Inside a text, a marker or
    the `escape` character becomes that character and a letter, so no text can forge a turn.
    """

    begin: str
    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: Collection[str]
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        targets = {
            state for moves in self.transitions.values() for state in moves.values()
        }
        if not {self.start, *self.accepting, *targets} <= set(self.transitions):
            raise ValueError("every state needs its entry in the transitions")
        openings = [
            self.begin,
            self.unknown[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len({*openings, self.unknown[1]} - set(self.closings)) <= len(openings):
            raise ValueError("only closing markers may be shared")
        if (
            len(self.escape) != 1
            or self.escape in _ROLE_CODES
            or len(self.markers) >= len(_ROLE_CODES)
        ):
            raise ValueError(
                "the escape must be one character, and each marker needs a letter"
            )
        for one, other in product(self.markers, repeat=2):
            overlap = any(other.startswith(one[cut:]) for cut in range(1, len(one)))
            like_an_escape = one[:1] in _ROLE_CODES or self.escape in one
            if overlap or like_an_escape or (one in other and one != other):
                raise ValueError(
                    f"{one!r} cannot be told from the text or markers around it"
                )

    @property
    def closings(self) -> list[str]:
        return [*(role.closing for role in self.roles.values()), self.unknown[2]]

    @property
    def markers(self) -> list[str]:
        """All control strings, each once."""
        around = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return list(dict.fromkeys([self.begin, *around, *self.unknown]))

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """What is replaced by what inside a text, in that order."""
        return list(
            zip(
                [self.escape, *self.markers],
                (self.escape + code for code in _ROLE_CODES),
            )
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", loss=True),
    },
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="new",
    accepting=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 1024,
) -> DataFrame:
    """Rows of `conv_id`, `turn`, `role` and `text` as `segments` (`text`, `loss`) in turn order.

    A conversation has one row per `part_turns` turn numbers: its `part`, from zero, of `n_parts`.
    Each row says whether all turns are `in_order`, which is otherwise the `first_bad_turn`, and
    whether the conversation is `valid`, that is in order and ended in an accepting state. Invalid
    conversations are formatted all the same.

    A null text or role is empty, and null ids are one conversation. Null turn numbers come last,
    ties are ordered by role and text, and repeated rows are repeated turns. Other columns are
    ignored, and an empty table gives an empty one.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    stretch = F.coalesce(F.expr(f"turn DIV {part_turns}"), F.lit(2**63 - 1)).alias(
        "stretch"
    )
    rows = turns.select(
        F.struct("conv_id", stretch).alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    emitted = F.flatten(F.transform("turns", lambda turn: _render_turn(turn, template)))
    begun = F.when(
        F.col("part") == 0, F.array(_make_segment(template.begin))
    ).otherwise(F.array())
    return (
        _collect_sorted_turns(rows)
        .join(
            _validate_conversations(_collect_sorted_turns(rows.drop("text")), template),
            "key",
        )
        .select(
            "key.conv_id",
            "part",
            "n_parts",
            F.concat(begun, emitted).alias("segments"),
            "in_order",
            "first_bad_turn",
            "valid",
        )
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """One row per conversation, for a reader that needs it whole. Only long ones are shuffled."""
    verdict = ("conv_id", "in_order", "first_bad_turn", "valid")
    segments = (
        "flatten(array_sort(collect_list(struct(part, segments))).segments) AS segments"
    )
    joined = parts.filter("n_parts > 1").groupBy(*verdict).agg(F.expr(segments))
    return parts.filter("n_parts = 1").select(*verdict, "segments").unionByName(joined)


def formatted_text(segments: Column) -> Column:
    """The text that a model is trained on."""
    return F.array_join(segments["text"], "")


def loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """All text under the loss mask, unescaped."""
    return _unescape(
        formatted_text(F.filter(segments, lambda segment: segment["loss"])), template
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """The turns (`role`, `text`) from which a formatted text was made."""
    opening, separator, _ = template.unknown

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    def parse(marked: Column) -> Column:
        spelled = _strip_prefix(marked, opening)
        unknown = turn(
            *(F.split_part(spelled, F.lit(separator), F.lit(n)) for n in (1, 2))
        )
        known = (
            F.when(
                marked.startswith(role.opening),
                turn(F.lit(name), _strip_prefix(marked, role.opening)),
            )
            for name, role in template.roles.items()
        )
        return F.coalesce(*known, unknown)

    any_closing = "|".join(_escape_regex(closing) for closing in template.closings)
    pieces = F.split(
        F.replace(formatted, F.lit(template.begin), F.lit("")), any_closing
    )
    escaped = F.transform(F.array_remove(pieces, ""), parse)
    return F.transform(
        escaped,
        lambda it: turn(
            _unescape(it["role"], template), _unescape(it["text"], template)
        ),
    )


def _collect_sorted_turns(rows: DataFrame) -> DataFrame:
    turn = F.struct(*(name for name in rows.columns if name != "key"))
    return rows.groupBy("key").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _validate_conversations(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Per `key` of a part: its number, and the verdict on its whole conversation.

    The machine holds its state's number and the last turn it has read. It stops in `_REJECTED` at
    the first turn that no transition allows.
    """
    number = {state: n for n, state in enumerate(template.transitions)}
    moves = F.array(
        *(
            F.create_map(
                *(
                    F.lit(it)
                    for role, to in allowed.items()
                    for it in (role, number[to])
                )
            )
            for allowed in template.transitions.values()
        )
    )

    def machine(state: Column | int, turn: Column | None = None) -> Column:
        return F.struct(
            F.lit(state).alias("state"), F.lit(turn).cast("bigint").alias("turn")
        )

    def read_turn(now: Column, turn: Column) -> Column:
        state = F.coalesce(
            F.try_element_at(moves[now["state"]], turn["role"]), F.lit(_REJECTED_STATE)
        )
        return F.when(now["state"] == _REJECTED_STATE, now).otherwise(
            machine(state, turn["turn"])
        )

    def read_part(now: Column, part: Column) -> Column:
        return F.when(now["state"] == _REJECTED_STATE, now).otherwise(
            part["outcomes"][now["state"]]
        )

    outcomes = F.array(
        *(F.aggregate("turns", machine(n), read_turn) for n in number.values())
    )
    chained = (
        parts.select(
            "key.conv_id", F.struct("key", outcomes.alias("outcomes")).alias("report")
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("report")).alias("reports"))
        .withColumn(
            "end", F.aggregate("reports", machine(number[template.start]), read_part)
        )
    )
    in_order = F.col("end.state") != _REJECTED_STATE
    return chained.select(
        F.posexplode("reports.key").alias("part", "key"),
        F.size("reports").alias("n_parts"),
        in_order.alias("in_order"),
        F.when(~in_order, F.col("end.turn")).alias("first_bad_turn"),
        F.col("end.state")
        .isin([number[state] for state in template.accepting])
        .alias("valid"),
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    text = _escape(turn["text"], template)
    spelled = _escape(turn["role"], template)
    opening, separator, closing = template.unknown
    known = (
        F.when(
            turn["role"] == name,
            F.array(
                _make_segment(role.opening),
                _make_segment(text, role.loss),
                _make_segment(role.closing, role.closing_loss),
            ),
        )
        for name, role in template.roles.items()
    )
    return F.coalesce(
        *known,
        F.array(*map(_make_segment, (opening, spelled, separator, text, closing))),
    )


def _make_segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _escape(text: Column, template: ChatTemplate) -> Column:
    return _replace_all(text, template.escapes)


def _unescape(text: Column, template: ChatTemplate) -> Column:
    return _replace_all(text, [(code, raw) for raw, code in reversed(template.escapes)])


def _replace_all(text: Column, pairs: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda so_far, pair: F.replace(so_far, *map(F.lit, pair)), pairs, text
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
