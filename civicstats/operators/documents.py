"""Extract text from file contents and split it into chunks.

An *extractor* maps a binary column to a text column and returns null for a file it cannot
read. :func:`civicstats.functions.guarded.guarded_text_udf` creates one from any Python parser.
A *splitter* maps a text column to an array of chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.html_blocks import blocks_to_markdown, extract_html_blocks
from civicstats.functions.splitting import split_at_boundaries
from civicstats.operators.layout import to_markdown
from civicstats.sources.pdf import TextRunReader, read_text_runs

Extractor = Callable[[Column], Column]
Splitter = Callable[[Column], Column]

FILE_KEY = ["org_code", "file_path"]
UPLOAD_KEY = [*FILE_KEY, "upload_id"]
MIN_CHUNK_LENGTH = 30

_EXTENSION_PATTERN = r"\.([A-Za-z0-9]+)\z"


def utf8_text(content: Column) -> Column:
    """Extract plain text or Markdown by decoding strict UTF-8 and stripping any byte-order mark."""
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
    body = F.when(
        F.startswith(content, F.lit(bom)), F.substr(content, F.lit(len(bom) + 1))
    ).otherwise(content)
    return F.try_validate_utf8(body.cast("string"))


def html_text(content: Column) -> Column:
    """Convert UTF-8 HTML to Markdown, dropping scripts and elements marked up as navigation."""
    html = utf8_text(content)
    return F.when(html.isNotNull(), blocks_to_markdown(extract_html_blocks(html)))


TEXT_EXTRACTORS: Mapping[str, Extractor] = {"md": utf8_text, "txt": utf8_text}


def file_extension() -> Column:
    """Return the lower-case extension of ``file_path``, or ``''`` if it has none."""
    return F.lower(F.regexp_extract("file_path", _EXTENSION_PATTERN, 1))


def extract_text(
    files: DataFrame,
    extractors: Mapping[str, Extractor] = TEXT_EXTRACTORS,
    pdf_readers: Sequence[TextRunReader] = (),
) -> DataFrame:
    """Return each upload's ``file_name``, ``full_text`` and ``status``, using the extractor for its extension.

    The status is ``UNSUPPORTED`` if there is no extractor, ``ERROR`` if extraction fails, and ``OK`` otherwise.
    If ``pdf_readers`` is given, PDF files are converted by :func:`convert_pdfs_to_markdown`, and the status is
    ``PARTIAL`` when some pages could not be read.
    """
    extension = F.col("extension")
    files = files.withColumn("extension", file_extension())
    # Spark evaluates Python UDFs on every row, so pass each extractor null unless the extension matches.
    texts = [
        extract(F.when(extension == ext, F.col("content")))
        for ext, extract in extractors.items()
    ]
    extracted = files.select(
        *UPLOAD_KEY,
        "extension",
        F.coalesce(*texts, F.lit(None).cast("string")).alias("full_text"),
    )
    extracted = extracted.withColumn("unread_pages", F.lit(0))
    if pdf_readers:
        pdf_texts = convert_pdfs_to_markdown(
            files.filter(extension == "pdf"), pdf_readers
        )
        pdf_texts = pdf_texts.select(
            *UPLOAD_KEY, F.lit("pdf"), "markdown", "unread_pages"
        )
        extracted = extracted.filter(extension != "pdf").union(pdf_texts)
    supported_extensions = [*extractors, "pdf"] if pdf_readers else list(extractors)
    status = (
        F.when(~extension.isin(supported_extensions), "UNSUPPORTED")
        .when(F.isnull("full_text"), "ERROR")
        .when(F.col("unread_pages") > 0, "PARTIAL")
        .otherwise("OK")
    )
    file_name = F.regexp_replace("file_path", _EXTENSION_PATTERN, "").alias("file_name")
    return extracted.select(*UPLOAD_KEY, file_name, status.alias("status"), "full_text")


def convert_pdfs_to_markdown(
    files: DataFrame, readers: Sequence[TextRunReader], by_page: bool = False
) -> DataFrame:
    """Convert PDFs to ``markdown``, one row per upload or per ``page_no``. It is null if no reader finds text."""
    documents = files.select(
        *UPLOAD_KEY, read_text_runs(F.col("content"), readers).alias("runs")
    )
    if not by_page:
        return to_markdown(documents, UPLOAD_KEY)
    runs = documents.select(
        *UPLOAD_KEY, F.posexplode_outer("runs").alias("order", "run")
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("order", "run")))["run"].alias(
        "runs"
    )
    return to_markdown(
        runs.groupBy(*UPLOAD_KEY, F.col("run.page").alias("page_no")).agg(sorted_runs),
        [*UPLOAD_KEY, "page_no"],
    )


def split_naturally(text: Column) -> Column:
    """Split text at heading, paragraph, line and sentence boundaries. This is the default splitter."""
    return split_at_boundaries(text)["pieces"]


def chunk_name() -> Column:
    """Build a chunk's id in a chunk table from its ``file_name`` and ``chunk_index``."""
    return F.format_string("%s_%04d", "file_name", "chunk_index")


def build_chunk_table(
    documents: DataFrame,
    splitter: Splitter = split_naturally,
    min_length: int = MIN_CHUNK_LENGTH,
) -> DataFrame:
    """Split each text into one row per chunk, keeping chunks whose trimmed length exceeds ``min_length``.

    Chunks are indexed before filtering, so chunk ids do not depend on ``min_length``.
    """
    chunks = F.posexplode(splitter(F.col("full_text"))).alias(
        "chunk_index", "chunk_text"
    )
    return (
        documents.select(*UPLOAD_KEY, "file_name", chunks)
        .filter(F.length(F.trim("chunk_text")) > min_length)
        .select(
            *UPLOAD_KEY,
            "chunk_index",
            "file_name",
            chunk_name().alias("chunk_id"),
            "chunk_text",
        )
    )
