"""Extract positioned text from simple PDF files.

A *run reader* maps a file's bytes to text runs, emitting :func:`unreadable_page_marker` for each page it cannot
parse. The built-in reader supports uncompressed or deflated pages with single-byte fonts. It marks scans, composite
fonts and transformed pages as unreadable; for those, pass a reader built on a PDF or OCR library.
"""

from __future__ import annotations

import codecs
import logging
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


class TextRun(NamedTuple):
    """A piece of text on one baseline. Positions are in points from the lower left corner of the page."""

    page: int
    x: float
    y: float
    size: float
    text: str | None


TextRunReader = Callable[[bytes], Iterable[TextRun]]

_TEXT_RUN_TYPE = pa.struct(
    [
        ("page", pa.int32()),
        *((name, pa.float64()) for name in ("x", "y", "size")),
        ("text", pa.string()),
    ]
)
_STREAM = re.compile(rb">>\s*stream\r?\n(.*?)endstream", re.DOTALL)
_TOKEN = re.compile(
    rb"\((?P<string>(?:\\.|\([^()\\]*\)|[^\\()])*)\)|<(?P<hex>[0-9A-Fa-f\s]+)>|/[^\s/\[(<]+"
    rb"|(?P<number>[-+]?(?:\d+\.?\d*|\.\d+))|(?P<operator>[A-Za-z'\"]+\*?)",
    re.DOTALL,
)
# Within a TJ array, an offset below this value (in thousandths of the font size) is treated as a space.
_WORD_GAP_THRESHOLD = -200
_IDENTITY_MATRIX = [1, 0, 0, 1, 0, 0]
# Matches the two-byte codes of a composite font, which appear as hex strings or contain null bytes.
_MULTIBYTE_CODES = re.compile(rb"<[0-9A-Fa-f]{4,}>|\\000|\x00")


def unreadable_page_marker(page: int) -> TextRun:
    """Return the sentinel run for a page that a reader detects but cannot parse."""
    return TextRun(page, 0.0, 0.0, 0.0, None)


def read_text_runs(content: Column, readers: Sequence[TextRunReader]) -> Column:
    """Extract each page's runs with the first reader that can parse it. A reader that raises is logged and skipped."""

    def read_with_fallback(data: bytes) -> list[TextRun]:
        text_runs, seen_pages, parsed_pages = [], set(), set()
        for reader in readers:
            try:
                runs = [TextRun(*run) for run in reader(data)]
            except Exception:
                logging.getLogger("civicstats").warning(
                    "%r failed on a file", reader, exc_info=True
                )
                continue
            text_runs += [
                run
                for run in runs
                if run.text is not None and run.page not in parsed_pages
            ]
            seen_pages, parsed_pages = seen_pages | {run.page for run in runs}, {
                run.page for run in text_runs
            }
            if parsed_pages and parsed_pages == seen_pages:
                break
        return text_runs + [
            unreadable_page_marker(page) for page in sorted(seen_pages - parsed_pages)
        ]

    @F.arrow_udf(from_arrow_type(pa.list_(_TEXT_RUN_TYPE)))
    def read(contents: pa.Array) -> pa.Array:
        return pa.array(
            [read_with_fallback(data.as_py()) for data in contents],
            pa.list_(_TEXT_RUN_TYPE),
        )

    return read(content)


def text_layer(content: bytes) -> Iterator[TextRun]:
    """Yield runs using the built-in parser. Pages are numbered in the file order of their text or image content."""
    streams = [_decompress_stream(stream) for stream in _STREAM.findall(content)]
    if b"/Encrypt" in content:
        return
    has_composite_font = any(b"/Type0" in part for part in (content, *streams))
    page_streams = (
        stream for stream in streams if re.search(rb"\sTf\b|/\w+\s+Do\b", stream)
    )
    for page, stream in enumerate(page_streams, 1):
        runs = (
            []
            if has_composite_font and _MULTIBYTE_CODES.search(stream)
            else list(_parse_page_runs(page, stream))
        )
        yield from (
            runs
            if runs and unreadable_page_marker(page) not in runs
            else [unreadable_page_marker(page)]
        )


def _decompress_stream(stream: bytes) -> bytes:
    try:
        return zlib.decompressobj().decompress(stream)
    except zlib.error:
        return stream


def _parse_page_runs(page: int, stream: bytes) -> Iterator[TextRun]:
    x = y = leading = 0.0
    font_size = scale = 1.0
    operands, text_buffer = [], b""
    for token in _TOKEN.finditer(stream):
        if token["string"] is not None:
            unescaped = re.sub(rb"\\([()])|(\\\\)", rb"\1\2", token["string"])
            text_buffer += codecs.decode(unescaped, "unicode_escape").encode("latin-1")
        elif token["hex"]:
            text_buffer += bytes.fromhex(token["hex"].decode())
        elif token["number"]:
            operands.append(float(token["number"]))
            text_buffer += (
                b" " if text_buffer and operands[-1] < _WORD_GAP_THRESHOLD else b""
            )
        elif operator := token["operator"]:
            if operator == b"cm" and operands != _IDENTITY_MATRIX:
                yield unreadable_page_marker(page)
            elif operator == b"BT":
                x, y, scale = 0.0, 0.0, 1.0
            elif operator == b"Tf":
                font_size = operands[-1]
            elif operator == b"TL":
                leading = operands[-1]
            elif operator == b"Tm":
                scale = abs(operands[-3])
                x = operands[-2]
                y = operands[-1]
            elif operator in (b"Td", b"TD"):
                x = x + operands[-2] * scale
                y = y + operands[-1] * scale
                leading = -operands[-1] if operator == b"TD" else leading
            elif operator in (b"T*", b"'", b'"'):
                y -= leading * scale
            if operator in (b"Tj", b"TJ", b"'", b'"') and text_buffer:
                yield TextRun(
                    page,
                    x,
                    y,
                    font_size * scale,
                    text_buffer.decode("cp1252", "replace"),
                )
            operands, text_buffer = [], b""
