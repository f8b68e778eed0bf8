"""Reconstruct a document's headings, paragraphs and tables as Markdown from its text positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Minimum font size for each heading level, relative to the body text.
HEADING_RATIOS = {"# ": 1.6, "## ": 1.3, "### ": 1.15}
# In multiples of the font size: a half-width character's typical width, and the gaps separating cells and paragraphs.
CHARACTER_WIDTH = 0.55
CELL_GAP = 1.5
PARAGRAPH_GAP = 1.9


def to_markdown(documents: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Render each document as ``markdown`` and count its pages, unread pages, headings, paragraphs and tables.

    ``documents`` must have the ``key_cols`` and a ``runs`` array. A run with null text marks an unread page.
    ``markdown`` is null if the document has no text.
    """
    lines = _classify_lines(_group_into_lines(documents, key_cols), key_cols)
    line_window = Window.partitionBy(*key_cols).orderBy("page", F.desc("y"))
    kind = F.col("kind")
    opens_block = F.col("opens_block")
    continues_block = (
        (F.lag("shape").over(line_window) == F.col("shape"))
        & (F.lag("page").over(line_window) == F.col("page"))
        & (
            (kind == "table")
            | (
                F.lag("y").over(line_window) - F.col("y")
                <= PARAGRAPH_GAP * F.col("size")
            )
        )
    )
    lines = lines.withColumn("opens_block", ~F.coalesce(continues_block, F.lit(False)))

    escaped_cells = F.transform(
        "cells", lambda cell: F.replace(cell, F.lit("|"), F.lit("\\|"))
    )
    header_delimiter = F.when(
        opens_block, F.concat(F.lit("\n|"), F.repeat(F.lit("---|"), F.size("cells")))
    )
    row = F.concat_ws(
        "",
        F.lit("| "),
        F.array_join(escaped_cells, " | "),
        F.lit(" |"),
        header_delimiter,
    )
    prose = F.concat_ws(
        "", F.when(opens_block, F.col("marker")), F.array_join("cells", " ")
    )
    separator = F.when(opens_block, "\n\n").when(kind == "heading", " ").otherwise("\n")
    line = F.struct(
        "page",
        -F.col("y"),
        F.concat(separator, F.when(kind == "table", row).otherwise(prose)).alias(
            "text"
        ),
    )
    has_text = F.col("has_text")
    text = F.array_join(
        F.sort_array(F.collect_list(F.when(has_text, line)))["text"], ""
    )
    block_starts = {
        f"{name}s": has_text & opens_block & (kind == name)
        for name in ("heading", "paragraph", "table")
    }
    return lines.groupBy(*key_cols).agg(
        F.coalesce(F.max("page"), F.lit(0)).alias("pages"),
        F.count_if(F.col("page").isNotNull() & ~has_text).alias("unread_pages"),
        *(F.count_if(is_start).alias(name) for name, is_start in block_starts.items()),
        F.nullif(F.substr(text, F.lit(3)), F.lit("")).alias("markdown"),
    )


def _group_into_lines(documents: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group runs into lines by baseline, order them left to right, and split them into ``cells`` at wide gaps."""

    def prepend_separator(run: Column, index: Column) -> Column:
        prev_run = F.get("runs", index - 1)
        # A full-width character is three bytes in UTF-8 and twice as wide as a half-width one.
        width = (
            (F.length(prev_run.text) + F.octet_length(prev_run.text))
            / 2
            * CHARACTER_WIDTH
            * prev_run["size"]
        )
        separator = F.when(
            run.x - prev_run.x - width > CELL_GAP * run["size"], "\t"
        ).when(run.x > prev_run.x, " ")
        return F.concat_ws("", separator, F.translate(run.text, "\t\r\n", "   "))

    runs = documents.repartition(*key_cols).select(
        *key_cols, F.posexplode_outer("runs").alias("order", "run")
    )
    lines = runs.groupBy(
        *key_cols, F.col("run.page").alias("page"), F.round("run.y").alias("y")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("run.x", "order", "run.size", "run.text"))
        ).alias("runs"),
        F.max("run.size").alias("size"),
        (F.count("run.text") > 0).alias("has_text"),
    )
    return lines.withColumn(
        "cells",
        F.split(F.array_join(F.transform("runs", prepend_separator), ""), " *\t *"),
    ).drop("runs")


def _classify_lines(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add each line's ``kind``, its heading ``marker``, and a ``shape`` signature shared by all lines in a block."""
    document_window = Window.partitionBy(*key_cols)
    line_window = document_window.orderBy("page", F.desc("y"))
    font_size_window = document_window.orderBy("size").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    lines = lines.withColumn(
        "ink", F.sum(F.length(F.concat_ws("", "cells"))).over(font_size_window)
    )
    size_ratio = F.try_divide(
        "size", F.max(F.struct("ink", "size")).over(document_window)["size"]
    )
    marker = F.coalesce(
        *(
            F.when(size_ratio >= min_ratio, prefix)
            for prefix, min_ratio in HEADING_RATIOS.items()
        )
    )
    num_cells = F.size("cells")
    in_table = (num_cells > 1) & (
        (F.lag(num_cells).over(line_window) == num_cells)
        | (F.lead(num_cells).over(line_window) == num_cells)
    )
    kind = (
        F.when(in_table, "table")
        .when(F.col("marker").isNotNull(), "heading")
        .otherwise("paragraph")
    )
    shape = F.concat_ws(
        ":",
        "kind",
        F.when(F.col("kind") == "table", num_cells.cast("string")).otherwise(
            F.col("marker")
        ),
    )
    return (
        lines.withColumn("marker", marker)
        .withColumn("kind", kind)
        .withColumn("shape", shape)
    )
