"""The ChatML template, with escaping that prevents message text from injecting a turn.

Both special tokens start with ``<|``. In message text, a backslash is inserted between ``<`` and
``|``. Sequences that already have backslashes there get one more, so escaping is always reversible.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPE_PATTERN = re.compile(r"<(?=\\*\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|)")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\\", text) if "|" in text else text


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def render_chatml(turns: Sequence[Turn]) -> str:
    """Render a conversation as ChatML. Roles are percent-encoded to keep each on a single line."""
    return "".join(
        f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}\n" for role, text in turns
    )


def parse_chatml(rendered: str) -> list[Turn]:
    """Parse the output of :func:`render_chatml` back into turns."""
    return [
        Turn(unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered)
    ]
