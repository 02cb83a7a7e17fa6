r"""A chat template with an unambiguous grammar, and its parser.

    conversation = turn*
    turn         = "<<SYS>>" text "<</SYS>>"                  the system
                 | "[INST]" text "[/INST]"                    the user
                 | "[RESP]" text "</s>"                       the assistant
                 | "[ROLE]" text "[/ROLE]" text "[/TURN]"     any other role, by name

Text must not contain control strings. To escape one, insert a backslash after its first character:
``<\/s>`` stands for ``</s>``, ``<\\/s>`` for ``<\/s>``, and so on. Other backslashes are literal
characters, so code and formulas are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

ASSISTANT = "assistant"
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[RESP]", "</s>"),
}
_CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
# "<s>" is reserved for the trainer, which uses it as the beginning-of-sequence token.
CONTROL_STRINGS = (
    "<s>",
    *(delim for delims in _ROLE_DELIMITERS.values() for delim in delims),
    *_CUSTOM_ROLE_DELIMITERS,
)

_ROLES_BY_DELIMITERS = {delims: role for role, delims in _ROLE_DELIMITERS.items()}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_QUOTABLE, _QUOTED = (
    re.compile(
        "|".join(
            re.escape(delim[0]) + backslashes + re.escape(delim[1:])
            for delim in CONTROL_STRINGS
        )
    )
    for backslashes in (r"\\*", r"\\+")
)


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _QUOTABLE.sub(lambda match: match[0][0] + "\\" + match[0][1:], text)


def unescape(text: str) -> str:
    return _QUOTED.sub(lambda match: match[0][0] + match[0][2:], text)


def parse(rendered: str) -> list[Turn] | None:
    """Parse a rendered conversation into turns, or return None if it is malformed."""
    extra_text, *parts = _CONTROL_PATTERN.split(rendered)
    delims, texts = tuple(parts[::2]), parts[1::2]
    turns, pos = [], 0
    while pos < len(delims) and not extra_text:
        if delims[pos : pos + 2] in _ROLES_BY_DELIMITERS:
            turns.append(
                Turn(_ROLES_BY_DELIMITERS[delims[pos : pos + 2]], unescape(texts[pos]))
            )
            pos += 2
        elif delims[pos : pos + 3] == _CUSTOM_ROLE_DELIMITERS:
            turns.append(Turn(unescape(texts[pos]), unescape(texts[pos + 1])))
            pos += 3
        else:
            return None
        extra_text = texts[pos - 1]
    return None if extra_text else turns


def render(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered text, validated by round trip, and the spans of assistant messages."""
    rendered_turns, loss_spans, end = [], [], 0
    open_delim, close_delim = _ROLE_DELIMITERS[ASSISTANT]
    for turn in turns:
        rendered_turns.append(_render_escaped_turn(turn))
        start, end = end, end + len(rendered_turns[-1])
        if turn.role == ASSISTANT:
            loss_spans.append((start + len(open_delim), end - len(close_delim)))
    rendered = "".join(rendered_turns)
    if parse(rendered) != list(turns):
        raise ValueError("A rendered conversation doesn't parse back to its turns.")
    return rendered, loss_spans


def _render_escaped_turn(turn: Turn) -> str:
    """Render a turn, escaping its text and then its role only if needed for it to round-trip."""
    for format_role, format_text in ((str, str), (str, escape), (escape, escape)):
        rendered = _apply_template(format_role(turn.role), format_text(turn.text))
        if parse(rendered) == [turn]:
            return rendered
    raise ValueError("No escaping makes a turn parse back to itself.")


def _apply_template(role: str, text: str) -> str:
    if role in _ROLE_DELIMITERS:
        open_delim, close_delim = _ROLE_DELIMITERS[role]
        return open_delim + text + close_delim
    open_delim, role_end_delim, close_delim = _CUSTOM_ROLE_DELIMITERS
    return open_delim + role + role_end_delim + text + close_delim
