"""Typed content parts of a chat turn, and the template that renders them as text.

    <|im_start|>role
    some text <|image|> more text<|im_end|>

Every special token begins with ``<|``. Text is escaped by adding a backslash wherever ``<`` is
followed by zero or more backslashes and ``|``. This prevents special token injection, is
reversible, and leaves all other text unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Escape text so that it contains no special tokens."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: Text) -> None: ...
    def visit_image(self, part: Image) -> None: ...
    def visit_audio(self, part: Audio) -> None: ...
    def visit_document(self, part: Document) -> None: ...


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document

_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def part_from(fields: Mapping[str, Any]) -> Part:
    """Build a part by ``type``. Unknown types become a document if there is a URI, else text."""
    fallback = Document if fields.get("uri") else Text
    part_type = _PART_TYPES.get(fields.get("type"), fallback)
    return part_type(*map(fields.get, part_type._fields))


@dataclass(frozen=True)
class TokenExpansionConfig:
    """Encoder settings that determine how many tokens an attachment expands to."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    """Metadata for the attachment whose placeholder starts at ``offset``."""

    kind: str
    uri: str | None
    offset: int
    tokens: int


class RenderedTurn(NamedTuple):
    """A rendered turn, whose content is ``text[content_start:content_end]``."""

    text: str
    content_start: int
    content_end: int
    attachments: list[Attachment]


def render_turn(
    role: str, parts: Iterable[Part], expansion: TokenExpansionConfig
) -> RenderedTurn:
    """Render a turn's parts in order between the turn start and end tokens."""
    header = f"{TURN_START}{quote(role)}\n"
    flattener = _Flattener(expansion, header)
    for part in parts:
        part.accept(flattener)
    text = flattener.text()
    return RenderedTurn(text + TURN_END, len(header), len(text), flattener.attachments)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into the role and unescaped content of each turn."""
    return [
        (unquote(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


@dataclass
class _Flattener:
    """Visitor that renders parts as text and collects their attachments.

    Adjacent text parts are escaped together, since a special token could span two of them.
    """

    expansion: TokenExpansionConfig
    written: str
    unescaped: list[str] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)

    def visit_text(self, part: Text) -> None:
        self.unescaped.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        dimensions = (part.width, part.height)
        patches = (
            _ceil_units((dim or 0) / self.expansion.patch_pixels) for dim in dimensions
        )
        self._attach("image", part.uri, math.prod(patches))

    def visit_audio(self, part: Audio) -> None:
        num_tokens = _ceil_units((part.seconds or 0) * self.expansion.tokens_per_second)
        self._attach("audio", part.uri, num_tokens)

    def visit_document(self, part: Document) -> None:
        num_tokens = _ceil_units(part.pages or 0) * self.expansion.tokens_per_page
        self._attach("document", part.uri, num_tokens)

    def text(self) -> str:
        """Escape and flush the buffered text, and return the output so far."""
        self.written += escape("".join(self.unescaped))
        self.unescaped = []
        return self.written

    def _attach(self, kind: str, uri: str | None, num_tokens: int) -> None:
        self.attachments.append(Attachment(kind, uri, len(self.text()), num_tokens))
        self.written += f"<|{kind}|>"


def _ceil_units(amount: float) -> int:
    """Round up to an integer, defaulting to 1 for non-positive or non-finite values."""
    return math.ceil(amount) if 0 < amount < math.inf else 1
