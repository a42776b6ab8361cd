"""A chat template and its grammar, as column expressions.

    conversation = begin, { turn }
    turn         = opener of a role, content, closer of that role
                 | opener of other roles, content, divider, content, closer of other roles
    content      = any text in which no marker stands

In content, backslashes after the first character of a marker disarm it, and reading removes one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASSISTANT]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that begin a conversation, enclose each role's turns, and name other roles."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_roles: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        """Refuse markers that could form across the edge of a text, where no escape can help."""
        markers = self._markers
        firsts = {marker[:1] for marker in markers} | {"\\"}
        if any(
            len(mark) < 2 or mark[0] == "\\" or firsts & {*mark[1:]} for mark in markers
        ):
            raise ValueError(
                "a marker must begin with a sign that stands inside no marker"
            )
        if any(a != b and a.startswith(b) for a in markers for b in markers):
            raise ValueError("no marker may begin with another")
        if len({*self._openers} - {self.begin, *self._inner_markers}) < len(
            self._openers
        ):
            raise ValueError("every role needs an opener that marks nothing else")

    def opening(self, role: Column, spelled_role: Column) -> Column:
        """What stands before a turn's text."""
        opener, divider, _ = map(F.lit, self.other_roles)
        known = (F.when(role == name, marks[0]) for name, marks in self.roles.items())
        return F.coalesce(*known, F.concat(opener, spelled_role, divider))

    def closing(self, role: Column) -> Column:
        """What stands after a turn's text."""
        known = (F.when(role == name, marks[1]) for name, marks in self.roles.items())
        return F.coalesce(*known, F.lit(self.other_roles[2]))

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Ever stronger ways to spell content: as it is, with its markers disarmed, and with what
        already looks like a disarmed marker disarmed once more."""
        return [
            lambda text: text,
            lambda text: F.regexp_replace(text, self._first_signs(""), r"$0\\"),
            lambda text: F.regexp_replace(text, self._first_signs(r"\\*+"), r"$0\\"),
        ]

    def unescape(self, content: Column) -> Column:
        """The text that content stands for."""
        return F.regexp_replace(
            content, "({})\\\\".format(self._first_signs(r"\\++")), "$1"
        )

    def parse(self, conversation: Column) -> Column:
        """The ``role`` and ``text`` of each turn; null if the conversation does not begin right."""
        turns = self.parse_turns(F.substr(conversation, F.lit(len(self.begin) + 1)))
        return F.when(conversation.startswith(self.begin), turns)

    def parse_turns(self, rendered: Column) -> Column:
        """Cut before every opener and read each turn; one that breaks the grammar is null."""
        return F.transform(
            F.split(rendered, f"(?={_any_marker_pattern(self._openers)})"),
            self._parse_turn,
        )

    def _parse_turn(self, turn: Column) -> Column:
        def read(parts: Column) -> Column:
            marks = parts["marks"]
            contents = parts["contents"]
            known = (
                F.when(marks == "".join(own), name) for name, own in self.roles.items()
            )
            other = F.when(
                marks == "".join(self.other_roles), self.unescape(contents[1])
            )
            role = F.coalesce(*known, other)
            text = self.unescape(F.element_at(contents, -2))
            is_enclosed = (contents[0] == "") & (F.element_at(contents, -1) == "")
            whole = F.struct(role.alias("role"), text.alias("text"))
            return F.when(role.isNotNull() & is_enclosed, whole)

        marker = _any_marker_pattern(self._markers)
        parts = F.struct(
            F.array_join(F.regexp_extract_all(turn, F.lit(marker), 0), "").alias(
                "marks"
            ),
            F.split(turn, marker).alias("contents"),
        )
        # As the argument of a function, the parts are worked out once however often it uses them.
        return F.transform(F.array(parts), read)[0]

    def _first_signs(self, between: str) -> str:
        """A pattern for the first character of a marker that ``between`` parts from its rest."""
        rests = (
            f"(?<={_quote_regex(m[0])}){between}{_quote_regex(m[1:])}"
            for m in self._markers
        )
        return f"{_first_char_pattern(self._markers)}(?={'|'.join(rests)})"

    @property
    def _openers(self) -> list[str]:
        return [marks[0] for marks in (*self.roles.values(), self.other_roles)]

    @property
    def _inner_markers(self) -> list[str]:
        return [
            mark
            for marks in (*self.roles.values(), self.other_roles)
            for mark in marks[1:]
        ]

    @property
    def _markers(self) -> list[str]:
        return sorted({self.begin, *self._openers, *self._inner_markers})


def _quote_regex(text: str) -> str:
    return f"\\Q{text}\\E"


def _first_char_pattern(markers: Iterable[str]) -> str:
    return "[{}]".format(
        _quote_regex("".join(sorted({marker[0] for marker in markers})))
    )


def _any_marker_pattern(markers: list[str]) -> str:
    """Looking for a first character before trying each marker makes the search much faster."""
    return (
        f"(?={_first_char_pattern(markers)})(?:{'|'.join(map(_quote_regex, markers))})"
    )
