"""Chat template: a visitor that renders typed content parts as delimited text, and a matching parser.

A turn is rendered as ``<|turn|>role<|says|>content<|end|>``. Each attachment in the content is
replaced by a numbered placeholder such as ``<|image_1|>``.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
# Must be escaped in roles and text: this template's marker prefix and the markers of other common templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_ESCAPE_PATTERN = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)]
    )
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_PLACEHOLDER_PATTERN = re.compile(r"<\|[a-z]+_[0-9]+\|>")
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, (TURN, SAYS, END))), re.DOTALL)


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, and double literal backslashes."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape` to recover the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped ``(role, text)`` of each turn, with attachment placeholders removed."""
    for turn in _TURN_PATTERN.finditer(formatted):
        yield unescape(turn[1]), unescape(_PLACEHOLDER_PATTERN.sub("", turn[2]))


def count_words(text: str) -> int:
    """Count whitespace-separated words as an approximation of the token count."""
    return len(text.split())


@dataclass(frozen=True)
class ChatSettings:
    """Settings for which roles contribute to the loss and how many tokens each part type expands to.

    A marker counts as one token. Attachments with a missing or non-positive size use ``default_tokens``.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    count_tokens: Callable[[str], int] = count_words
    patch_pixels: int = 14
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_tokens: int = 256


class ChatFormatter:
    """Content part visitor that accumulates formatted text, loss spans, attachments and a token count."""

    def __init__(self, settings: ChatSettings):
        self._settings = settings
        self._pieces = []
        self._waiting_text = []
        self._turn, self._is_trained = None, False
        self.n_turns = self.n_chars = self.n_tokens = 0
        self.loss_spans, self.attachments = [], []

    @property
    def formatted(self) -> str:
        """The formatted text of all turns added so far."""
        return "".join(self._pieces)

    def add_turn(
        self, turn: int | None, role: str, parts: Iterable[dict | None]
    ) -> None:
        """Append one turn, skipping null parts and treating untyped parts as text."""
        self._turn, self._is_trained = turn, role in self._settings.trained_roles
        self._write(TURN + escape(role) + SAYS, 2 + self._settings.count_tokens(role))
        for part in filter(None, parts):
            getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_other)(part)
        self._write_text()
        self._write(END, 1)
        self.n_turns += 1

    def visit_text(self, part: dict) -> None:
        """Buffer text so adjacent parts are escaped together, since a control string may span them."""
        self._waiting_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        """Add an image attachment, counting one token per patch."""
        patch_counts = (
            math.ceil(_get_dimension(part, dimension) / self._settings.patch_pixels)
            for dimension in ("width", "height")
        )
        self._attach("image", part, math.prod(patch_counts))

    def visit_audio(self, part: dict) -> None:
        """Add an audio attachment, with a token count based on its duration."""
        self._attach(
            "audio",
            part,
            math.ceil(
                _get_dimension(part, "seconds") * self._settings.tokens_per_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        """Add a document attachment, with a token count based on its page count."""
        self._attach(
            "document",
            part,
            math.ceil(_get_dimension(part, "pages")) * self._settings.tokens_per_page,
        )

    def visit_other(self, part: dict) -> None:
        """Add a part of unknown type as a file attachment with the default token count."""
        self._attach("file", part, 0)

    def _attach(self, attachment_type: str, part: dict, n_tokens: int) -> None:
        self._write_text()
        placeholder = f"<|{attachment_type}_{len(self.attachments) + 1}|>"
        n_tokens = n_tokens or self._settings.default_tokens
        location = {
            "turn": self._turn,
            "start": self.n_chars,
            "placeholder": placeholder,
        }
        self.attachments.append(
            location
            | {"type": attachment_type, "uri": part.get("uri"), "n_tokens": n_tokens}
        )
        self._write(placeholder, n_tokens)

    def _write_text(self) -> None:
        text, self._waiting_text = escape("".join(self._waiting_text)), []
        if text and self._is_trained:
            self.loss_spans.append(
                {"start": self.n_chars, "end": self.n_chars + len(text)}
            )
        self._write(text, self._settings.count_tokens(text))

    def _write(self, text: str, n_tokens: int) -> None:
        self._pieces.append(text)
        self.n_chars += len(text)
        self.n_tokens += n_tokens


def _get_dimension(part: dict, name: str) -> float:
    value = part.get(name)
    return value if value is not None and 0 < value < math.inf else 0
