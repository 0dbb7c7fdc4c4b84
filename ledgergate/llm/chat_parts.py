"""Typed content parts of a chat turn, and a visitor that renders them with the chat template."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby
from math import ceil, isfinite

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)

TURN_START = "<|turn|>"
ROLE_END = "<|says|>"
TURN_END = "<|end|>"
PLACEHOLDER_TEMPLATE = "<|{kind}:{number}|>"
# Escaping inserts a backslash after the first character of anything resembling a control token:
# this template's `<|`, plus `<s>`, `</s>`, `<<SYS>>`, `[INST]` and `[/INST]` from other common
# templates. An existing backslash in that position is doubled so that escaping is reversible.
CONTROL_START_PATTERN = re.compile(r"<(?=\||/?s>|</?SYS>>|\\)|\[(?=/?INST\]|\\)")
ESCAPED_START_PATTERN = re.compile(r"([<\[])\\")


def escape(text: str) -> str:
    return CONTROL_START_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return ESCAPED_START_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class MediaTokenCosts:
    """Parameters that determine how many tokens a model's encoders produce for an attachment."""

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    unmeasured_tokens: int = 256


class PartVisitor(ABC):
    """Dispatches each part, in order, to the handler for its type."""

    def visit(self, parts: Iterable[Mapping | None] | None) -> None:
        """Visit parts, skipping nulls, treating a null type as text and merging adjacent text."""
        handlers = {"image": self.image, "audio": self.audio, "document": self.document}
        for kind, group in groupby(
            filter(None, parts or ()), lambda part: part["type"] or "text"
        ):
            if kind == "text":
                self.text("".join(part["text"] or "" for part in group))
            else:
                for part in group:
                    handlers.get(kind, self.unknown)(part)

    @abstractmethod
    def text(self, text: str) -> None: ...

    @abstractmethod
    def image(self, part: Mapping) -> None: ...

    @abstractmethod
    def audio(self, part: Mapping) -> None: ...

    @abstractmethod
    def document(self, part: Mapping) -> None: ...

    @abstractmethod
    def unknown(self, part: Mapping) -> None: ...


class ChatTemplateRenderer(PartVisitor):
    """Renders turns with the chat template, tracking loss spans, attachments and token counts.

    Offsets are in code points. Each control marker counts as one token, and a placeholder counts
    as the tokens its attachment expands to. Placeholders are numbered from `first_number`.
    """

    def __init__(
        self,
        count_tokens: Callable[[str], int],
        costs: MediaTokenCosts,
        first_number: int,
    ):
        self._count_tokens = count_tokens
        self._costs = costs
        self.next_number = first_number
        self._pieces, self._trained = [], False
        self.loss_spans, self.attachments = [], []
        self.n_chars = self.n_turns = self.n_tokens = 0

    def hand_over(self) -> tuple[str, list[dict], list[dict], int]:
        """Return and reset the buffered text, loss spans, attachments and turn count."""
        segment = "".join(self._pieces), self.loss_spans, self.attachments, self.n_turns
        self._pieces, self.loss_spans, self.attachments, self.n_turns = [], [], [], 0
        return segment

    def turn(
        self, role: str, parts: Iterable[Mapping | None] | None, is_trained: bool
    ) -> None:
        self._write(TURN_START, 1)
        self._write_text(role)
        self._write(ROLE_END, 1)
        self._trained = is_trained
        self.visit(parts)
        self._write(TURN_END, 1)
        self.n_turns += 1

    def text(self, text: str) -> None:
        start = self.n_chars
        self._write_text(text)
        if self._trained and text:
            self.loss_spans.append({"start": start, "end": self.n_chars})

    def image(self, part: Mapping) -> None:
        patches_per_pixel = 1 / self._costs.patch_pixels
        n_patches = _ceil_units(part["width"], patches_per_pixel) * _ceil_units(
            part["height"], patches_per_pixel
        )
        self._attach("image", part, n_patches)

    def audio(self, part: Mapping) -> None:
        self._attach(
            "audio",
            part,
            _ceil_units(part["seconds"], self._costs.audio_tokens_per_second),
        )

    def document(self, part: Mapping) -> None:
        self._attach(
            "document", part, _ceil_units(part["pages"], self._costs.tokens_per_page)
        )

    def unknown(self, part: Mapping) -> None:
        self._attach("file", part, 0)

    def _attach(self, kind: str, part: Mapping, n_tokens: int) -> None:
        n_tokens = n_tokens or self._costs.unmeasured_tokens
        self.attachments.append(
            {
                "kind": kind,
                "uri": part["uri"],
                "offset": self.n_chars,
                "token_start": self.n_tokens,
                "n_tokens": n_tokens,
            }
        )
        self._write(
            PLACEHOLDER_TEMPLATE.format(kind=kind, number=self.next_number), n_tokens
        )
        self.next_number += 1

    def _write_text(self, text: str) -> None:
        escaped = escape(text)
        self._write(escaped, self._count_tokens(escaped))

    def _write(self, text: str, n_tokens: int) -> None:
        self._pieces.append(text)
        self.n_chars += len(text)
        self.n_tokens += n_tokens


def _ceil_units(amount: float | None, rate: float) -> int:
    """Return `amount * rate` rounded up, or 0 if `amount` is null, non-positive or non-finite."""
    return (
        ceil(round(amount * rate, 6))
        if amount and amount > 0 and isfinite(amount)
        else 0
    )
