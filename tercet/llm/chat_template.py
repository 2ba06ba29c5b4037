"""Chat template that renders turns as text and parses them back losslessly for any content."""

import re
from collections.abc import Iterator

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and ``<|`` so that the text cannot contain control tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def render_turn(role: str, text: str) -> str:
    """Render a turn as a start marker, a single-line role, the escaped text and an end marker."""
    escaped_role = escape(role).replace("\n", "\\n")
    return f"{TURN_START}{escaped_role}\n{escape(text)}{TURN_END}"


def text_span(turn: str) -> tuple[int, int]:
    """Return the start and end offsets of the text within a rendered turn."""
    return turn.index("\n") + 1, len(turn) - len(TURN_END)


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Parse concatenated rendered turns into (role, text) pairs."""
    for turn in rendered.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(TURN_END).partition("\n")
        yield unescape(role), unescape(text)
