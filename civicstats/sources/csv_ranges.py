"""Load CSV files in byte ranges, so that a large file is read in parallel even if it has multiline cells.

A range may start inside a quoted cell or a multibyte character and cannot detect this, so loading takes three steps:

1. Each range independently computes its state transitions from every possible parser and decoder state.
2. A prefix scan over these small transition tables resolves each range's initial state and preceding record count,
   and each file's encoding. This determines the offset of the first record in each range.
3. Each range reads from that offset up to the next such offset and passes the complete records to the regular parser.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from civicstats.functions.text import strip
from civicstats.operators.joins import lookup
from civicstats.operators.prefix_scan import STATES_SCHEMA, with_scan_states
from civicstats.sources.csv_files import (
    ENCODINGS,
    pad_or_truncate,
    is_blank_record,
    has_conflicting_bom,
    split_records,
)
from civicstats.sources.scratch import materialize

RANGE_BYTES = 2**22
TASK_BYTES = 2**26
# Files with a longer record, most likely caused by an unclosed quote, are rejected.
MAX_RECORD_BYTES = 2**28
MAX_CHARACTER_BYTES = 4

# Parser states, and a byte prefix that produces each. The state after a closing quote is equivalent to AT_CELL.
AT_RECORD, AT_CELL, IN_PLAIN, IN_QUOTES = range(4)
_PARSER_STATE_PREFIXES = (b"", b",", b"x", b'"')
# A decoder state is the number of bytes its last character extends into the next range, or this failure sentinel.
_DECODE_FAILED = MAX_CHARACTER_BYTES

_QUOTED = rb'(?:"[^"]*+")*+'
_CELL = _QUOTED + rb'(?!")[^,\n]*+'
_RECORDS_AND_REST = re.compile(rb"(?s)(?:%b,)*+%b\n|.+" % (_CELL, _CELL))
_LAST_CELL = re.compile(rb"(?s)(?:%b,)*+%b(.?)" % (_CELL, _QUOTED))


class RangeLoadResult(NamedTuple):
    """The ``files``, each with its ``encoding`` or ``failure``, and the ``ranges`` that contain a record start."""

    files: DataFrame
    ranges: DataFrame


def load_ranges(
    files: DataFrame,
    range_bytes: int = RANGE_BYTES,
    encodings: Sequence[str] = ENCODINGS,
) -> RangeLoadResult:
    """Load files that have a ``file_id`` and either their ``content`` or a ``path`` and a ``length``.

    A record belongs to the range that contains its first byte. Each range has a ``range_no``, the ``first_byte`` and
    ``first_row_no`` of its first record, a ``record_count``, and ``loaded_rows``: the stripped header and the non-blank
    records, padded or truncated to the header's width. The first of the ``encodings`` that decodes the whole file is
    used. Each must encode quotes, commas and line feeds as ASCII does, and use those bytes for nothing else.
    """
    if range_bytes < MAX_CHARACTER_BYTES:
        raise ValueError(
            f"A range must hold the longest character, which has {MAX_CHARACTER_BYTES} bytes."
        )
    length = (
        F.octet_length("content") if "content" in files.columns else F.col("length")
    )
    sizes = materialize(
        files.select("file_id", length.cast("long").alias("length")), "sizes"
    )
    total_bytes, max_length = sizes.agg(
        F.zeroifnull(F.sum("length")), F.zeroifnull(F.max("length"))
    ).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )

    def scan_range(data: bytes | None, span: dict) -> tuple[list, list]:
        return _compute_transitions(data, range_bytes, span["range_no"] == 0, encodings)

    transitions = _read(
        files,
        _split_into_ranges(sizes, range_bytes),
        num_partitions,
        scan_range,
        f"struct<moves {STATES_SCHEMA}, firsts array<int>>",
    )
    transitions = materialize(
        transitions.select("file_id", "range_no", "length", "result.*"), "moves"
    )
    decoder_states = [_decoder_state(index, 0) for index in range(len(encodings))]
    range_states = with_scan_states(
        transitions,
        "file_id",
        "range_no",
        [AT_RECORD, *decoder_states],
        -(-max_length // range_bytes),
    )
    range_states = materialize(range_states.drop("moves"), "marks")
    spans = materialize(_compute_record_spans(range_states, range_bytes), "spans")
    outcomes = materialize(
        _compute_file_outcomes(sizes, range_states, spans, range_bytes, encodings),
        "outcomes",
    )

    spans = lookup(
        spans, outcomes.where("failure IS NULL").drop("failure"), "file_id", "inner"
    )
    widths = _read(
        files,
        spans.where("range_no = 0"),
        num_partitions,
        lambda *args: len(next(_records(*args))),
        "int",
    )
    spans = lookup(
        spans,
        materialize(widths.selectExpr("file_id", "result AS width"), "widths"),
        "file_id",
        "inner",
    )
    parsed = _read(
        files,
        spans,
        num_partitions,
        lambda *args: list(_records(*args)),
        "array<array<string>>",
    )
    output_columns = "file_id", "range_no", "first_byte", "first_row_no", "record_count"
    return RangeLoadResult(
        outcomes,
        parsed.select(
            *output_columns, _repair_records(F.col("result")).alias("loaded_rows")
        ),
    )


def _split_into_ranges(sizes: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into ranges, with lookahead bytes to complete the last character. Arrays stay within 2**16 items."""
    last_range = F.expr(f"(length - 1) div {range_bytes}")
    batch = F.col("batch")
    batches = sizes.where("length > 0").withColumn(
        "batch", F.explode(F.sequence(F.lit(0), last_range, F.lit(2**16)))
    )
    ranges = batches.withColumn(
        "range_no", F.explode(F.sequence(batch, F.least(batch + 2**16 - 1, last_range)))
    )
    start = F.col("range_no") * range_bytes
    end = F.least(start + range_bytes + MAX_CHARACTER_BYTES - 1, "length")
    return ranges.withColumns({"first_byte": start, "end_byte": end}).drop("batch")


def _compute_record_spans(range_states: DataFrame, range_bytes: int) -> DataFrame:
    """For each range with a record start, return the byte span from its first record to that of the next such range."""
    before = F.col("before")[0]
    after = F.col("after")[0]
    starts = range_states.where(after["count"] > before["count"]).select(
        "file_id",
        "range_no",
        "length",
        (F.col("range_no") * range_bytes + F.col("firsts")[before["state"]]).alias(
            "first_byte"
        ),
        before["count"].alias("first_row_no"),
        (after["count"] - before["count"]).alias("record_count"),
        after["count"].alias("next_row_no"),
    )
    next_starts = starts.selectExpr(
        "file_id", "first_row_no AS next_row_no", "first_byte AS end_byte"
    )
    spans = starts.join(next_starts, ["file_id", "next_row_no"], "left")
    return spans.withColumn("end_byte", F.coalesce("end_byte", "length")).drop(
        "next_row_no", "length"
    )


def _compute_file_outcomes(
    sizes: DataFrame,
    range_states: DataFrame,
    spans: DataFrame,
    range_bytes: int,
    encodings: Sequence[str],
) -> DataFrame:
    valid_encodings = (
        F.when(
            F.col("after")[index + 1]["state"] != _decoder_state(index, _DECODE_FAILED),
            encoding,
        )
        for index, encoding in enumerate(encodings)
    )
    last_ranges = range_states.where(
        (F.col("range_no") + 1) * range_bytes >= F.col("length")
    )
    max_span_sizes = spans.groupBy("file_id").agg(
        F.max(F.col("end_byte") - F.col("first_byte")).alias("widest")
    )
    failure = (
        F.when(F.col("length") == 0, "the file is empty")
        .when(
            F.col("encoding").isNull(), "the content is missing or in no known encoding"
        )
        .when(F.col("widest") > range_bytes + MAX_RECORD_BYTES, "a record is too long")
    )
    metadata = sizes.join(
        last_ranges.select("file_id", F.coalesce(*valid_encodings).alias("encoding")),
        "file_id",
        "left",
    )
    return metadata.join(max_span_sizes, "file_id", "left").select(
        "file_id", "encoding", failure.alias("failure")
    )


def _repair_records(records: Column) -> Column:
    def build_row(number: Column, cells: Column) -> Column:
        return F.struct(number.alias("row_no"), cells.alias("cells"))

    def repair_row(row: Column) -> Column:
        header = F.transform(row["cells"], lambda name: strip(name))
        return build_row(
            row["row_no"],
            F.when(row["row_no"] == 0, header).otherwise(
                pad_or_truncate(row["cells"], F.col("width"))
            ),
        )

    rows = F.transform(
        records, lambda cells, offset: build_row(F.col("first_row_no") + offset, cells)
    )
    return F.transform(
        F.filter(
            rows, lambda row: (row["row_no"] == 0) | ~is_blank_record(row["cells"])
        ),
        repair_row,
    )


def _read(
    files: DataFrame,
    spans: DataFrame,
    num_partitions: int,
    func: Callable[..., object],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each span's bytes, from ``first_byte`` up to ``end_byte``, and add the output as ``result``.

    Spans are distributed evenly across partitions. With a ``path``, each task reads only the bytes it needs;
    inline ``content`` is sliced before repartitioning.
    """
    span_columns = spans.columns
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, byte_count = [], 0
            for end, span in enumerate(batch.to_pylist(), 1):
                results.append(
                    func(span["data"] if "data" in span else _read_span(span), span)
                )
                byte_count += span["end_byte"] - span["first_byte"]
                if byte_count >= RANGE_BYTES or end == len(batch):
                    processed = batch.select(span_columns)[end - len(results) : end]
                    yield processed.append_column(
                        "result", pa.array(results, arrow_type)
                    )
                    results, byte_count = [], 0

    def slice_content(content: Column) -> Column:
        def with_data(span: Column) -> Column:
            start = span["first_byte"].cast("int")
            end = span["end_byte"].cast("int")
            return span.withField("data", F.substr(content, start + 1, end - start))

        return F.transform("spans", with_data)

    if "content" in files.columns:
        spans_by_file = spans.groupBy("file_id").agg(
            F.collect_list(F.struct(*span_columns)).alias("spans")
        )
        # Wrap the content in an array so that it is fetched once per file rather than once per span.
        inputs = files.join(spans_by_file, "file_id").select(
            F.inline(F.transform(F.array("content"), slice_content)[0])
        )
    else:
        inputs = lookup(spans, files.select("file_id", "path"), "file_id", "inner")
    schema = spans.schema.toNullable().add("result", result_type)
    return inputs.repartition(num_partitions, "file_id", "range_no").mapInArrow(
        process_batches, schema
    )


def _read_span(span: dict) -> bytes | None:
    """Read a span of a landed file; return ``None`` if missing or access is denied. Other errors cause a task retry."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(quote(span["path"], safe="/:"))
    try:
        with filesystem.open_input_file(path) as file:
            return file.read_at(
                span["end_byte"] - span["first_byte"], span["first_byte"]
            )
    except (FileNotFoundError, PermissionError):
        return None


def _records(data: bytes, span: dict) -> Iterator[list[str]]:
    return split_records(
        (data if span["first_byte"] else data.removeprefix(codecs.BOM_UTF8)).decode(
            span["encoding"]
        )
    )


def _compute_transitions(
    data: bytes | None, size: int, is_first: bool, encodings: Sequence[str]
) -> tuple[list, list]:
    """Compute the state transitions for the first ``size`` bytes.

    Return the (end state, record start count) pairs, and the first record's offset for each initial parser state.
    """
    range_data = (data or b"")[:size]
    transitions = []
    first_offsets = []
    for prefix in _PARSER_STATE_PREFIXES:
        segments = _RECORDS_AND_REST.findall(
            prefix
            + (range_data.removeprefix(codecs.BOM_UTF8) if is_first else range_data)
        )
        transitions.append(
            (
                _parser_state(segments[-1]) if segments else AT_RECORD,
                len(segments) - len(prefix),
            )
        )
        first_offsets.append(len(segments[0]) - len(prefix) if prefix else 0)
    for index, encoding in enumerate(encodings):
        is_invalid = data is None or (is_first and has_conflicting_bom(data, encoding))
        for consumed in range(_DECODE_FAILED + 1):
            state = (
                _DECODE_FAILED
                if is_invalid or consumed == _DECODE_FAILED
                else _count_overflow_bytes(range_data[consumed:], data[size:], encoding)
            )
            transitions.append((_decoder_state(index, state), 0))
    return transitions, first_offsets


def _parser_state(last_segment: bytes) -> int:
    """Return the parser state after a complete or partial record."""
    byte_after_quotes = _LAST_CELL.match(last_segment)[1]
    if byte_after_quotes == b'"':
        return IN_QUOTES
    return (
        AT_RECORD
        if last_segment.endswith(b"\n")
        else IN_PLAIN if byte_after_quotes else AT_CELL
    )


def _count_overflow_bytes(range_data: bytes, lookahead: bytes, encoding: str) -> int:
    """Count the lookahead bytes that complete the range's last character, or return ``_DECODE_FAILED`` if invalid."""
    decoder = codecs.getincrementaldecoder(encoding)()
    consumed = 0
    try:
        decoder.decode(range_data)
        while decoder.getstate()[0]:
            decoder.decode(
                lookahead[consumed : consumed + 1], final=consumed == len(lookahead)
            )
            consumed += 1
    except UnicodeDecodeError:
        return _DECODE_FAILED
    return consumed


def _decoder_state(number: int, state: int) -> int:
    return len(_PARSER_STATE_PREFIXES) + number * (_DECODE_FAILED + 1) + state
