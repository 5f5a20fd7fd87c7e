"""Streaming parser for JSON documents of any size, buffering only one block and one value."""

import codecs
import json
import re
from collections.abc import Iterable, Iterator

BLOCK_BYTES = 1 << 20

# A number, keyword or escape split across blocks is detected within this distance of the buffer end.
_LOOKAHEAD_CHARS = 16
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


class RawNumber(str):
    """A JSON number preserved as its source text."""


class JsonScanner:
    """Incrementally scans a document's arrays and objects, decoding their values with ``json``.

    Raises ``ValueError`` on reaching input that is not strict UTF-8 JSON or is nested too deeply
    to decode.
    """

    def __init__(self, blocks: Iterable[bytes]):
        self._blocks = codecs.iterdecode(blocks, "utf-8")
        self._decoder = json.JSONDecoder(
            parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
        )
        self._text, self._at, self._dropped = "", 0, 0

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of input."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def take(self, *allowed: str) -> str:
        token = self.peek()
        if token not in allowed:
            raise ValueError(f"Expected one of {allowed}, found {token!r}.")
        self._at += len(token)
        return token

    def value(self) -> object:
        """Decode the next value in full. For duplicate keys, the last occurrence is kept."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
            except RecursionError as error:
                raise ValueError("The value is nested too deeply.") from error
            except json.JSONDecodeError as error:
                near_end = error.pos + _LOOKAHEAD_CHARS > len(self._text)
                if not (
                    (near_end or error.msg.startswith("Unterminated"))
                    and self._read_more()
                ):
                    raise
            else:
                if end + _LOOKAHEAD_CHARS <= len(self._text) or not self._read_more():
                    self._at = end
                    return value

    def runs(self) -> Iterator[list]:
        """Parse the next value as an array and yield its elements in roughly block-sized batches."""
        self.take("[")
        batch, start_offset = [], self._dropped + self._at
        separator = self.take("]") if self.peek() == "]" else ","
        while separator == ",":
            batch.append(self.value())
            separator = self.take(",", "]")
            if (
                separator == "]"
                or self._dropped + self._at - start_offset >= BLOCK_BYTES
            ):
                yield batch
                batch, start_offset = [], self._dropped + self._at

    def keys(self) -> Iterator[str]:
        """Parse the next value as an object and yield its keys. Callers must consume each value."""
        self.take("{")
        separator = self.take("}") if self.peek() == "}" else ","
        while separator == ",":
            if self.peek() != '"':
                raise ValueError("A key has to be a string.")
            key = self.value()
            self.take(":")
            yield key
            separator = self.take(",", "}")

    def skip(self) -> None:
        """Validate and discard the next value. If it is an array, read it in batches."""
        if self.peek() == "[":
            for _ in self.runs():
                pass
        else:
            self.value()

    def _read_more(self) -> bool:
        """At least double the unread buffer, so a long value needs only a few decode attempts."""
        unread_chars = len(self._text) - self._at
        new_blocks = []
        new_chars = 0
        while (
            new_chars <= unread_chars
            and (block := next(self._blocks, None)) is not None
        ):
            new_blocks.append(block)
            new_chars += len(block)
        if new_blocks:
            self._dropped += self._at
            self._text, self._at = "".join([self._text[self._at :], *new_blocks]), 0
        return bool(new_blocks)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")
