"""Brute-force reference implementations of the CSV and chunking rules, independent of the library under test."""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

# str.isspace also accepts four separator control characters that Unicode does not classify as whitespace.
WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

_CELL = re.compile(r'(?:"((?:[^"]|"")*)"|((?:[^,\r\n]|\r(?!\n))*))(,|\r?\n|\Z)')


def decode(content: bytes | None) -> tuple[str | None, str | None]:
    if content is None or content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return None, None
    for encoding, codec in (("cp932", "cp932"), ("utf-8", "utf-8-sig")):
        try:
            return encoding, content.decode(codec)
        except UnicodeDecodeError:
            pass
    return None, None


def records(text: str) -> list[list[str]]:
    parsed_records, record, position = [], [], 0
    while position < len(text) or record:
        match = _CELL.match(text, position)
        record.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        position = match.end()
        if match[3] != ",":
            parsed_records.append(record)
            record = []
    return parsed_records


def number(cell: str | None) -> Decimal | None:
    trimmed = (cell or "").strip(" ")
    return (
        Decimal(trimmed)
        if re.fullmatch(r"-?[0-9]{1,15}([.][0-9]+)?", trimmed)
        else None
    )


def whole(cell: str) -> int | None:
    value = number(cell)
    return None if value is None else int(value.to_integral_value(ROUND_HALF_UP))


def total(values) -> int | None:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def latest(rows: list[dict], order: str, *key_cols: str) -> dict[tuple, dict]:
    return {
        tuple(row[column] for column in key_cols): row
        for row in sorted(rows, key=lambda row: row[order])
    }


@dataclass
class CsvFile:
    status: str
    header: list[str]
    data: list[list[str]]

    @classmethod
    def of(cls, response: dict | None) -> CsvFile:
        text = (
            decode(response["content"])[1]
            if response and response["http_status"] == 200
            else None
        )
        raw_header, *data = records(text or "") or [[]]
        header = [name.strip(WHITESPACE) for name in raw_header]
        is_valid = all(header) and len(set(header)) == len(header)
        return cls(
            (
                "ERROR"
                if text is None
                else "SKIP" if not data else "OK" if is_valid else "ERROR"
            ),
            header,
            data,
        )

    @property
    def kept(self) -> dict[int, list[str]]:
        return {
            row_no: record
            for row_no, record in enumerate(self.data, 1)
            if "".join(record).strip(WHITESPACE)
        }

    @property
    def rows(self) -> dict[int, list[str]]:
        num_columns = len(self.header)
        return {
            row_no: (record + [""] * num_columns)[:num_columns]
            for row_no, record in self.kept.items()
        }


def assert_valid_chunks(
    text: str, chunks: list[str], starts: list[int], size: int = 500, overlap: int = 50
) -> None:
    """Assert the size, order, overlap, coverage and boundary invariants of natural-boundary chunking."""
    spans = [
        (start, start + len(chunk)) for start, chunk in zip(starts, chunks, strict=True)
    ]
    assert all(
        text[start:end] == chunk and 1 <= len(chunk) <= size
        for (start, end), chunk in zip(spans, chunks)
    )
    assert all(a[0] < b[0] and a[1] - b[0] <= overlap for a, b in zip(spans, spans[1:]))
    covered = {position for start, end in spans for position in range(start, end)}
    assert all(
        position in covered or character in WHITESPACE
        for position, character in enumerate(text)
    )
    if len(text.strip(WHITESPACE)) <= size:
        assert len(chunks) == bool(text.strip(WHITESPACE))
    for pattern in (r"[^\n]+", r"[^ \n]+", f"[^{WHITESPACE}]+"):
        for match in re.finditer(pattern, text):
            segment_start = match.end() - len(match[0].lstrip(WHITESPACE))
            segment_end = segment_start + len(match[0].strip(WHITESPACE))
            if 0 < segment_end - segment_start <= size - 2 * overlap:
                assert any(
                    start <= segment_start and segment_end <= end
                    for start, end in spans
                ), match[0]
