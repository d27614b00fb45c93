"""Chat turn markers, with escaping to prevent marker injection from message text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat format in which each turn is ``turn_start``, role, ``text_start``, text, ``turn_end``.

    If a role or text contains one of these markers, or a ``reserved`` control string from another
    template, it is escaped with a backslash after its first character: ``</s>`` becomes ``<\/s>``.
    An already escaped control string gets one more backslash, so escaping is always reversible.
    All other text is unchanged.

    The loss mask covers the text of ``learned_roles`` turns, plus their end marker if
    ``learns_turn_end`` is set.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.reserved)
        first_chars, suffixes = zip(*self._split_controls())
        if (
            not all(suffixes)
            or "\\" in first_chars
            or {"\\", *first_chars} & set("".join(suffixes))
        ):
            raise ValueError(
                "a control string needs two characters or more and no backslash, "
                "and none may hold a first character anywhere else"
            )
        if sum(
            control.startswith(other) for control in controls for other in controls
        ) > len(controls):
            raise ValueError("no control string may begin with another")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The template's own control strings, in the order of their token ids."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """The text without any control string."""
        return self._opener.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text. Inverse of ``escape``."""
        return self._escaped_opener.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
        *turns, remainder = formatted.split(self.turn_end)
        matches = [self._turn.fullmatch(turn) for turn in turns]
        if remainder or not all(matches):
            raise ValueError("the conversation was not formatted by this template")
        return [(self.unescape(match[1]), self.unescape(match[2])) for match in matches]

    def _split_controls(self) -> list[tuple[str, str]]:
        return [
            (control[:1], control[1:]) for control in (*self.markers, *self.reserved)
        ]

    @cached_property
    def _opener(self) -> re.Pattern:
        """The first character of a control string, even if backslashes follow it."""
        escaped = (map(re.escape, parts) for parts in self._split_controls())
        return re.compile(
            "|".join(rf"{first}(?=\\*{suffix})" for first, suffix in escaped)
        )

    @cached_property
    def _escaped_opener(self) -> re.Pattern:
        return re.compile(rf"({self._opener.pattern})\\")

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile(
            f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.text_start)}(.*)"
        )
