"""Decode and parse CSV files of unknown encoding from a binary ``content`` column.

Python handles the two steps Spark has no built-in for: strict decoding with fallback encodings,
and splitting text into records. File validation and row repair run in Spark.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from civicstats.functions.text import is_blank, strip

# Tried in this order. Some UTF-8 files are valid CP932 as well; decode_files flags them.
ENCODINGS = ("cp932", "utf-8")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

BLOCK_RECORDS = 2_000
BATCH_RECORDS = 50_000
# Number of bytes decoded at a time: several small files, or one chunk of a large file.
DECODE_BYTES = 2**20

_DECODED_SCHEMA = pa.schema(
    [("encoding", pa.string()), ("file_text", pa.string()), ("ambiguous", pa.bool_())]
)
_CELLS_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    [
        ("encoding", pa.string()),
        ("header", _CELLS_TYPE),
        ("first_row", pa.int64()),
        ("records", pa.list_(_CELLS_TYPE)),
    ]
)
# Strict decoding never yields a lone surrogate, so it is a safe placeholder for masking carriage returns.
_CR_PLACEHOLDER = chr(0xDC0D)


def decode_files(files: DataFrame, encodings: Sequence[str] = ENCODINGS) -> DataFrame:
    """Replace ``content`` with its ``encoding`` and ``file_text``, both null if it cannot be decoded.

    ``ambiguous`` flags files that are also valid in a later encoding but decode to different text.
    """
    passthrough_schema = files.drop("content").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_batch(batch, encodings)

    return files.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, *from_arrow_schema(_DECODED_SCHEMA)]),
    )


def parse_files(
    files: DataFrame,
    encodings: Sequence[str] = ENCODINGS,
    mentioning: Sequence[str] = (),
) -> DataFrame:
    """Replace ``content`` with blocks of parsed records, at least one block per file.

    Each block has up to ``BLOCK_RECORDS`` data ``records``, their starting row number ``first_row``,
    and the file's metadata: ``encoding``, the stripped ``header``, ``status`` and ``message``.
    Repeating the header in every block avoids a downstream join.

    Files that do not contain every string in ``mentioning`` are filtered out before parsing.
    """
    passthrough_schema = files.drop("content").schema
    passthrough_columns = passthrough_schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks, record_count = [], [], 0
            for file_index, content in enumerate(batch["content"]):
                for block in _parse_blocks(content.as_py(), encodings, mentioning):
                    file_indices.append(file_index)
                    blocks.append(block)
                    record_count += len(block["records"])
                    if record_count >= BATCH_RECORDS:
                        yield _build_block_batch(
                            batch.select(passthrough_columns).take(file_indices), blocks
                        )
                        file_indices, blocks, record_count = [], [], 0
            if blocks:
                yield _build_block_batch(
                    batch.select(passthrough_columns).take(file_indices), blocks
                )

    parsed = files.mapInArrow(
        parse_batches,
        StructType([*passthrough_schema, *from_arrow_schema(_BLOCK_SCHEMA)]),
    )
    parsed = parsed.withColumn(
        "header", F.transform("header", lambda name: strip(name))
    )
    return parsed.withColumn("verdict", _file_status()).select(
        *parsed.columns, "verdict.*"
    )


def extract_repaired_rows(
    blocks: DataFrame, *columns: Column | str, with_header: bool = False
) -> DataFrame:
    """Return the given ``columns``, ``row_no`` and ``cells`` for each non-blank data record.

    Records are truncated or padded with ``''`` to the header's width and keep their original row numbers.
    ``with_header`` adds the header as row 0, with null ``cells`` if the file has no header.
    """
    column_names = blocks.select(*columns).columns
    # Prepend the header to each block, so that the first block can supply row 0 in the same pass.
    records = blocks.select(
        *columns,
        "first_row",
        F.size("header").alias("width"),
        F.array_prepend("records", F.col("header")).alias("all"),
    ).select(
        *column_names,
        "first_row",
        "width",
        F.posexplode("all").alias("offset", "record"),
    )
    row_no = F.col("first_row") + F.col("offset") - 1
    is_data = (F.col("offset") > 0) & ~is_blank_record("record")
    records = records.where(is_data | (row_no == 0) if with_header else is_data)
    return records.select(
        *column_names,
        row_no.alias("row_no"),
        pad_or_truncate(F.col("record"), F.col("width")).alias("cells"),
    )


def count_repairs(blocks: DataFrame, file_id_column: str) -> DataFrame:
    """Return each file's ``status`` and its retained, blank, padded and truncated record counts (0 unless OK)."""
    is_ok = F.col("status") == "OK"
    records = blocks.select(
        file_id_column,
        "status",
        F.when(is_ok, F.size("header")).otherwise(0).alias("column_count"),
        F.when(is_ok, F.col("records")).alias("records"),
    ).withColumn("record", F.explode_outer("records"))
    is_kept = F.col("is_kept")
    width = F.size("record")
    return (
        records.withColumn("is_kept", ~is_blank_record("record"))
        .groupBy(file_id_column, "status", "column_count")
        .agg(
            F.count_if(is_kept).alias("row_count"),
            F.count_if(F.col("record").isNotNull() & ~is_kept).alias("blank_rows"),
            F.count_if(is_kept & (width < F.col("column_count"))).alias("padded_rows"),
            F.count_if(is_kept & (width > F.col("column_count"))).alias("cut_rows"),
        )
    )


def pad_or_truncate(cells: Column, width: Column) -> Column:
    """Truncate ``cells`` to ``width`` elements, or pad it to that length with ``''``."""
    padded = F.concat(cells, F.array_repeat(F.lit(""), width - F.size(cells)))
    return F.when(F.size(cells) == width, cells).otherwise(F.slice(padded, 1, width))


def has_conflicting_bom(content: bytes, encoding: str) -> bool:
    """Check for a UTF-16 BOM when trying CP932, as Python would decode bytes FE and FF as private-use characters."""
    return (
        content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
        and codecs.lookup(encoding).name == "cp932"
    )


def is_blank_record(cells: Column | str) -> Column:
    """Return whether all cells are empty or whitespace. Checking the first cell usually short-circuits the test."""
    return is_blank(F.get(cells, 0)) & is_blank(F.concat_ws("", cells))


def split_records(text: str) -> Iterator[list[str]]:
    """Parse RFC 4180 records terminated by LF or CRLF. An empty line is one empty cell; a lone CR is literal text."""
    csv.field_size_limit(2**31 - 1)
    if text.count("\r") == text.count("\r\n"):
        return (record or [""] for record in csv.reader(io.StringIO(text)))
    masked = text.replace("\r", _CR_PLACEHOLDER).replace(_CR_PLACEHOLDER + "\n", "\r\n")
    return (
        [cell.replace(_CR_PLACEHOLDER, "\r") for cell in record]
        for record in split_records(masked)
    )


def _file_status() -> Column:
    def build_status(status: str, message: str) -> Column:
        return F.struct(F.lit(status).alias("status"), F.lit(message).alias("message"))

    return (
        F.when(
            F.col("encoding").isNull(),
            build_status("ERROR", "the content is missing or in no known encoding"),
        )
        .when(
            F.size("records") == 0, build_status("SKIP", "the file has no data records")
        )
        .when(
            F.array_contains("header", ""),
            build_status("ERROR", "a column has no header"),
        )
        .when(
            F.size(F.array_distinct("header")) < F.size("header"),
            build_status("ERROR", "a header is repeated"),
        )
        .otherwise(build_status("OK", ""))
    )


def _decode_batch(
    batch: pa.RecordBatch, encodings: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode files in small sub-batches. A large file gets its own sub-batch to avoid copying its text."""
    sizes = pc.binary_length(batch["content"]).fill_null(0).to_numpy()
    is_boundary = (np.diff(np.cumsum(sizes) // DECODE_BYTES, append=-1) != 0) | (
        sizes > DECODE_BYTES
    )
    for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1]):
        sub_batch = batch.slice(start, end - start)
        encoding_names, texts, ambiguous = zip(
            *(_decode_file(content, encodings) for content in sub_batch["content"])
        )
        text = pa.concat_arrays(texts) if len(texts) > 1 else texts[0]
        passthrough = sub_batch.drop_columns("content")
        decoded = [pa.array(encoding_names, pa.string()), text, pa.array(ambiguous)]
        yield pa.RecordBatch.from_arrays(
            passthrough.columns + decoded,
            passthrough.schema.names + _DECODED_SCHEMA.names,
        )


def _decode_file(
    content: pa.BinaryScalar, encodings: Sequence[str]
) -> tuple[str | None, pa.Array, bool]:
    """Return the encoding, the text as a one-element array, and whether a later encoding yields different text."""
    attempts = (
        (name, _transcode_to_utf8(content.as_buffer(), name))
        for name in encodings
        if content.is_valid
    )
    decodings = (attempt for attempt in attempts if attempt[1] is not None)
    encoding, text = next(decodings, (None, None))
    if text is None:
        return None, pa.nulls(1, pa.string()), False
    buffers = map(pa.py_buffer, (np.array([0, len(text)], np.int32), text))
    return (
        encoding,
        pa.StringArray.from_buffers(1, *buffers),
        any(other != text for _, other in decodings),
    )


def _transcode_to_utf8(content: pa.Buffer, encoding: str) -> bytearray | None:
    """Return UTF-8 bytes without a BOM, or ``None`` if decoding fails. Works in chunks to avoid one large string."""
    prefix = content[:4].to_pybytes()
    codec_name = codecs.lookup(encoding).name
    text = bytearray()
    if has_conflicting_bom(prefix, encoding):
        return None
    # The incremental UTF-16 and UTF-32 decoders require either a BOM or an explicit byte order.
    if codec_name in ("utf-16", "utf-32"):
        boms = tuple(
            BYTE_ORDER_MARK.encode(f"{codec_name}-{byte_order}")
            for byte_order in ("le", "be")
        )
        encoding = codec_name if prefix.startswith(boms) else f"{codec_name}-le"
    chunks = (
        content[offset : offset + DECODE_BYTES].to_pybytes()
        for offset in range(0, len(content), DECODE_BYTES)
    )
    try:
        for index, chunk in enumerate(codecs.iterdecode(chunks, encoding)):
            text += (chunk if index else chunk.removeprefix(BYTE_ORDER_MARK)).encode()
    except UnicodeDecodeError:
        return None
    return text


def _iter_decodings(
    content: bytes | None, encodings: Sequence[str]
) -> Iterator[tuple[str, str]]:
    for encoding in encodings if content is not None else ():
        if has_conflicting_bom(content, encoding):
            continue
        try:
            yield encoding, content.decode(encoding).removeprefix(BYTE_ORDER_MARK)
        except UnicodeDecodeError:
            continue


def _parse_blocks(
    content: bytes | None, encodings: Sequence[str], mentioning: Sequence[str]
) -> Iterator[dict]:
    encoding, text = next(_iter_decodings(content, encodings), (None, ""))
    if not all(term in text for term in mentioning):
        return
    records = split_records(text)
    header, first_row = next(records, None), 1
    while (block := list(islice(records, BLOCK_RECORDS))) or first_row == 1:
        yield {
            "encoding": encoding,
            "header": header,
            "first_row": first_row,
            "records": block,
        }
        first_row += BLOCK_RECORDS


def _build_block_batch(
    passthrough: pa.RecordBatch, blocks: list[dict]
) -> pa.RecordBatch:
    parsed = pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
    return pa.RecordBatch.from_arrays(
        passthrough.columns + parsed.columns,
        passthrough.schema.names + _BLOCK_SCHEMA.names,
    )
