"""Split text into overlapping chunks of bounded size. Sizes and offsets are in code points."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civicstats.functions.text import WHITE_SPACE

CHUNK_SIZE = 500
CHUNK_OVERLAP = 50

_CHUNKS_TYPE = pa.struct(
    [("pieces", pa.list_(pa.string())), ("starts", pa.list_(pa.int32()))]
)
_SPACE = f"[{WHITE_SPACE}]"
_INK = f"[^{WHITE_SPACE}]"
_NON_WHITESPACE = re.compile(_INK)
_OVERLAP_START = re.compile(f"(?<=[{WHITE_SPACE}。！？]){_INK}")

# Each pattern matches up to the last boundary of its type; group 1 marks the split point.
_HEADING = re.compile(r".*()\n#{1,6}[ \t]", re.DOTALL)
_BLANK_LINE = re.compile(r".*()\n[ \t\r]*\n", re.DOTALL)
_LINE_END = re.compile(r".*()\n", re.DOTALL)
_SENTENCE_END = re.compile(r".*[.!?。！？]() ", re.DOTALL)
_WORD_END = re.compile(r".*() ", re.DOTALL)
_OTHER_SPACE = re.compile(f".*(){_SPACE}", re.DOTALL)
_UNSPACED_SENTENCE_END = re.compile(r".*[。！？]().", re.DOTALL)


def fixed_windows(
    text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Split text into windows of ``size`` with stride ``size - overlap``, stopping once a window reaches the end."""
    _validate_overlap(size, overlap)
    step = size - overlap
    # Use a single regex pass; a substring call per window would rescan the text from the start each time.
    windows = F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{size}}})).{{1,{step}}}"), 1
    )
    return F.slice(
        windows,
        1,
        F.greatest(F.ceil((F.length(text) - overlap) / step), F.lit(1)).cast("int"),
    )


def split_at_boundaries(
    text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Chunk text with :func:`find_chunk_bounds` into a struct of ``pieces`` and ``starts``; both empty for null."""
    _validate_overlap(size, overlap)

    @F.arrow_udf(from_arrow_type(_CHUNKS_TYPE))
    def split_texts(texts: pa.Array) -> pa.Array:
        return _split_batch(texts, size, overlap)

    return split_texts(text)


def find_chunk_bounds(
    text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of chunks that together cover all non-whitespace text.

    A chunk ends at the best boundary in range, in priority order: Markdown heading, blank line, line end,
    sentence end, space. A line or word of up to ``size - 2 * overlap`` is never split. The next chunk
    repeats the last words or sentence before the split, unless it starts with a heading.
    """
    text_end = len(text.rstrip(WHITE_SPACE))
    if not text_end:
        return
    start = new_text_start = _NON_WHITESPACE.search(text).start()
    while text_end - start > size:
        split_point = _find_split_point(text, new_text_start, start + size)
        end = new_text_start + len(text[new_text_start:split_point].rstrip(WHITE_SPACE))
        yield start, end
        new_text_start = _NON_WHITESPACE.search(text, end).start()
        min_start = max(new_text_start - overlap, start + 1)
        if text[new_text_start] == "#":
            start = new_text_start
        elif overlap_match := _OVERLAP_START.search(
            text, min_start, new_text_start + 1
        ):
            start = overlap_match.start()
        else:
            start = min_start
    yield start, text_end


def _split_batch(texts: pa.Array, size: int, overlap: int) -> pa.Array:
    """Write chunks directly to the output buffers, so only one text at a time is held as a Python string."""
    data = bytearray()
    byte_offsets = array("i", [0])
    starts = array("i")
    list_offsets = array("i", [0])
    for value in texts:
        text = value.as_py() or ""
        for start, end in find_chunk_bounds(text, size, overlap):
            data += text[start:end].encode()
            byte_offsets.append(len(data))
            starts.append(start)
        list_offsets.append(len(starts))
    chunks = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    offsets = pa.array(list_offsets, pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (chunks, pa.array(starts, pa.int32()))
    ]
    return pa.StructArray.from_arrays(lists, fields=list(_CHUNKS_TYPE))


def _find_split_point(text: str, new_text_start: int, limit: int) -> int:
    """Find the split point for a chunk whose new text starts at ``new_text_start`` and may extend to ``limit``."""
    # Prefer a higher-priority boundary only if the resulting chunk is not too short.
    min_preferred_end = new_text_start + (limit - new_text_start) // 4
    boundaries = (
        (_HEADING, min_preferred_end),
        (_BLANK_LINE, min_preferred_end),
        (_LINE_END, new_text_start),
        (_SENTENCE_END, min_preferred_end),
        (_WORD_END, new_text_start),
        (_OTHER_SPACE, new_text_start),
        (_UNSPACED_SENTENCE_END, new_text_start),
    )
    # Trailing whitespace is trimmed from chunks, so a boundary in the whitespace past the limit is also valid.
    search_end = _NON_WHITESPACE.search(text, limit).end()
    for pattern, search_start in boundaries:
        if match := pattern.match(text, search_start, search_end):
            return match.start(1)
    return limit


def _validate_overlap(size: int, overlap: int) -> None:
    if not 0 <= overlap < size / 2:
        raise ValueError("The overlap must be at least 0 and less than half the size.")
