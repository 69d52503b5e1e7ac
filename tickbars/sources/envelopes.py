"""Validate a JSON response body and split it into records in a single pass.

Spark's JSON functions parse a body into one value of limited size and depth, and reformat its numbers. This scanner
does not deserialize values. A regex validates and splits 1 MiB of records per call, and nesting beyond the regex's
depth is traversed with a bracket stack, so there is no limit on size, depth or numeric precision. Nearly all bodies are
simple and take a fast path: Arrow's regex engine validates a whole batch at once, and records are split on braces.
"""

import json
import re
from collections.abc import Iterator, Mapping
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc

from tickbars.operators.series import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate chunk size for splitting records and later distributing them across tasks.
CHUNK_BYTES = 1 << 20

PATTERN_DEPTH = 3

# JSON grammar (RFC 8259).
_WHITESPACE = r"[ \t\n\r]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_SCALAR = rf"{_STRING}|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|null|true|false"
_COLON = f"{_WHITESPACE}:{_WHITESPACE}"


def _separator_pattern(closing: str) -> str:
    """Build a regex for the end of an item: a comma followed by another item, or a closing-bracket lookahead."""
    return rf"{_WHITESPACE}(?:,{_WHITESPACE}(?=[^\{closing}])|(?=\{closing}))"


def _shallow_value_pattern() -> str:
    value = f"(?:{_SCALAR})"
    for _ in range(PATTERN_DEPTH):
        members = f"{_STRING}{_COLON}{value}{_separator_pattern('}')}"
        elements = f"{value}{_separator_pattern(']')}"
        value = rf"(?:{_SCALAR}|\{{{_WHITESPACE}(?:{members})*+\}}|\[{_WHITESPACE}(?:{elements})*+\])"
    return value


def _simple_body_pattern() -> str:
    """Build an Arrow regex for an object of scalars, flat objects and flat-object arrays, with no `}` in strings."""

    def build_container(opening: str, item: str, closing: str) -> str:
        return rf"\{opening}{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*)?\{closing}"

    flat_obj = build_container("{", f"{_STRING}{_COLON}(?:{_SCALAR})", "}")
    body = build_container(
        "{",
        f"{_STRING}{_COLON}(?:{_SCALAR}|{flat_obj}|{build_container('[', flat_obj, ']')})",
        "}",
    )
    # Arrow's regex engine (RE2) never backtracks and does not support possessive quantifiers.
    return re.sub(r"([*+?])\+", r"\1", f"^{_WHITESPACE}{body}{_WHITESPACE}$").replace(
        '[^"', '[^"}'
    )


def _compile_pattern(pattern: str) -> re.Pattern:
    return re.compile(pattern.encode(), re.DOTALL)


_VALUE = _shallow_value_pattern()
_PLAIN_BODY = _simple_body_pattern()
_SHALLOW = _compile_pattern(_VALUE)
_KEY = _compile_pattern(f"({_STRING}){_COLON}")
_OPENING = _compile_pattern(rf"[\[{{]{_WHITESPACE}")
_BLANK = _compile_pattern(_WHITESPACE)
_CLOSING_BRACKETS = {ord("{"): ord("}"), ord("["): ord("]")}
_SEPARATORS = {
    closing: _compile_pattern(_separator_pattern(chr(closing)))
    for closing in _CLOSING_BRACKETS.values()
}

Chunks = list[pa.Array]
Members = list[tuple[str, Chunks | slice]]


class LineReader:
    """Reads each element of a JSON array as raw text, preserving the provider's formatting."""

    chunk_type = pa.binary()

    def __init__(self, element: str = _VALUE, simple_element: str = r"\{[^}]*+\}"):
        # The `.+` alternative consumes the remaining input, so the search stops at the first non-matching element.
        self._any, self._plain = (
            _compile_pattern(f"((?:{pattern}){_separator_pattern(']')})|.+")
            for pattern in (element, simple_element)
        )

    def read(self, text: bytes, at: int, is_simple: bool) -> tuple[Chunks, int]:
        """Read the array starting at offset `at`, returning its elements in chunks and its end offset."""
        chunks, buffer = [], []
        start = at = _expect(_OPENING, text, at).end()
        while not text.startswith(b"]", at):
            matches = (self._plain if is_simple else self._any).findall(
                text, at, at + CHUNK_BYTES
            )
            if length := self._length(matches):
                buffer += matches if self._length(matches[-1:]) else matches[:-1]
                at += length
            else:
                element, end = self._read_one(text, at)
                buffer.append(element)
                at = _expect(_SEPARATORS[ord("]")], text, end).end()
            if at - start >= CHUNK_BYTES // 2 or text.startswith(b"]", at):
                chunks.append(pa.array(buffer, self.chunk_type))
                start, buffer = at, []
        return chunks, at + 1

    def _length(self, run: list) -> int:
        return sum(map(len, run))

    def _read_one(self, text: bytes, at: int) -> tuple[bytes, int]:
        end = _find_value_end(text, at)
        return text[at:end], end

    def count(self, chunk: pa.Array) -> int:
        """Return the number of records in the chunk."""
        return len(chunk)

    def finish(self, elements: pa.Array) -> pa.Array:
        """Format each element as a single line. This is safe because JSON allows line breaks only between tokens."""
        lines = pc.ascii_rtrim(elements.view(pa.string()), ", \t\n\r")
        return pc.replace_substring(pc.replace_substring(lines, "\n", " "), "\r", " ")


class FieldReader(LineReader):
    """Extracts selected values as raw JSON text from each object in an array. `keys` maps field names to JSON keys."""

    def __init__(self, keys: Mapping[str, str | None]):
        self._keys = keys
        self._wanted = sorted({key for key in keys.values() if key is not None})
        key_patterns = [
            re.escape(json.dumps(key, ensure_ascii=False)) for key in self._wanted
        ]
        # A key with an escape sequence could decode to a selected key, so its object falls back to `_read_one`.
        other_member = f'(?!{"|".join(key_patterns)})"{_UNESCAPED}"{_COLON}{_VALUE}'
        member = "|".join(
            [*(f"{key}{_COLON}({_SCALAR})" for key in key_patterns), other_member]
        )
        element = rf"\{{{_WHITESPACE}(?:(?:{member}){_separator_pattern('}')})*\}}|(?!\{{){_VALUE}"
        super().__init__(element, element)
        self.chunk_type = pa.struct(
            [(str(group), pa.binary()) for group in range(len(key_patterns) + 1)]
        )

    def _length(self, run: list) -> int:
        return sum(map(len, map(itemgetter(0), run)))

    def _read_one(self, text: bytes, at: int) -> tuple[tuple[bytes, ...], int]:
        members, end = (
            _parse_members(text, at, {}, False)
            if text.startswith(b"{", at)
            else ([], _find_value_end(text, at))
        )
        spans = dict(members)
        return (
            text[at : at + 1],
            *(_get_scalar_bytes(text, spans.get(key)) for key in self._wanted),
        ), end

    def count(self, chunk: pa.Array) -> int:
        """Return the number of JSON objects in the chunk; other elements do not count as records."""
        return pc.starts_with(chunk.field(0), "{").true_count

    def finish(self, elements: pa.Array) -> pa.Array:
        """Return a struct per object and null for other elements. Missing or non-scalar fields are empty strings."""
        values_by_key = {
            key: elements.field(group).view(pa.string())
            for group, key in enumerate(self._wanted, 1)
        }
        fields = [
            values_by_key.get(key, pa.repeat("", len(elements)))
            for key in self._keys.values()
        ]
        null_mask = pc.invert(pc.starts_with(elements.field(0), "{"))
        return pa.StructArray.from_arrays(fields, list(self._keys), mask=null_mask)


def parse_envelopes(
    bodies: pa.Array, readers: Mapping[str, LineReader]
) -> Iterator[dict[str, Chunks | None] | None]:
    """Yield a dict per binary body, mapping each `readers` key present to its element chunks, or None for non-arrays.

    Yields None for a body that is not exactly one UTF-8 JSON object. Duplicate keys keep their last value.
    """
    for body, is_simple in zip(
        bodies, pc.match_substring_regex(bodies, _PLAIN_BODY).to_pylist(), strict=True
    ):
        if (members := _parse_document(body.as_py(), readers, is_simple)) is None:
            yield None
        else:
            yield {
                key: None if isinstance(value, slice) else value
                for key, value in members
                if key in readers
            }


def summarize_record(record: bytes | None, key: str) -> tuple[int, bytes] | None:
    """Return the record's member count and the raw scalar under `key`, or None if it is not a JSON object."""
    members = _parse_document(record, {}, False)
    return (
        None
        if members is None
        else (len(members), _get_scalar_bytes(record, dict(members).get(key)))
    )


def _expect(pattern: re.Pattern, text: bytes, at: int) -> re.Match:
    if not (match := pattern.match(text, at)):
        raise ValueError(f"Not JSON at byte {at}")
    return match


def _get_scalar_bytes(text: bytes, span: slice | None) -> bytes:
    return b"" if span is None or text[span.start] in _CLOSING_BRACKETS else text[span]


def _parse_document(
    text: bytes | None, readers: Mapping[str, LineReader], is_simple: bool
) -> Members | None:
    if not text or not text.startswith(b"{", at := _BLANK.match(text).end()):
        return None
    try:
        if not text.isascii():
            text.decode()
        members, at = _parse_members(text, at, readers, is_simple)
    except ValueError:
        return None
    return members if _BLANK.fullmatch(text, at) else None


def _parse_members(
    text: bytes, at: int, readers: Mapping[str, LineReader], is_simple: bool
) -> tuple[Members, int]:
    """Parse the object at offset `at`, returning (key, reader chunks or value span) pairs and its end offset."""
    members = []
    at = _expect(_OPENING, text, at).end()
    while not text.startswith(b"}", at):
        match = _expect(_KEY, text, at)
        key = json.loads(match[1]) if b"\\" in match[1] else match[1][1:-1].decode()
        start = match.end()
        if key in readers and text.startswith(b"[", start):
            value, end = readers[key].read(text, start, is_simple)
        else:
            value = slice(start, end := _find_value_end(text, start))
        members.append((key, value))
        at = _expect(_SEPARATORS[ord("}")], text, end).end()
    return members, at + 1


def _find_value_end(text: bytes, at: int) -> int:
    """Validate the value at offset `at` and return its end offset, using one byte of memory per nesting level."""
    bracket_stack = bytearray()
    while True:
        if bracket_stack and text.startswith(bracket_stack[-1:], at):
            bracket_stack.pop()
            at += 1
        else:
            if bracket_stack.endswith(b"}"):
                at = _expect(_KEY, text, at).end()
            if not (shallow_match := _SHALLOW.match(text, at)):
                opening_match = _expect(_OPENING, text, at)
                bracket_stack.append(_CLOSING_BRACKETS[text[at]])
                at = opening_match.end()
                continue
            at = shallow_match.end()
        if not bracket_stack:
            return at
        at = _expect(_SEPARATORS[bracket_stack[-1]], text, at).end()
