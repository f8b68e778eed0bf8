"""Shared helpers for the corpus operators: text sanitization, row keys and size-aware joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.operators.joins import lookup
from civicstats.operators.partitioning import repartition_if_small
from civicstats.sources.scratch import materialize

# Broadcast threshold, counted in narrow rows (a few numeric columns) or array elements.
BROADCAST_SIZE = 250_000


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def row_key(id_col: str = "doc_id") -> Column:
    """Build a composite row key from the id and a hash of the text.

    The key is never null, and it distinguishes different texts with duplicate or null ids.
    """
    return F.struct(
        F.col(id_col).cast("long").alias(id_col),
        F.xxhash64(F.col("text").cast("string")).alias("hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and sanitized ``text``, dropping all other columns to avoid name collisions."""
    return repartition_if_small(
        docs.select(row_key().alias("row"), sanitized_text().alias("text")), "row"
    )


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, size: int, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table``, broadcasting it if its measured ``size`` is small and salting hot keys otherwise."""
    return (
        rows.join(F.broadcast(table), key, how)
        if size <= BROADCAST_SIZE
        else lookup(rows, table, key, how)
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join documents to ``row`` keys. Texts are shuffled only if there are too many keys to broadcast."""
    keys = materialize(keys.select("row").distinct(), "keys")
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_SIZE else keys.hint("merge")
    return docs.alias("docs").join(
        keys.alias("keys"), row_key() == F.col("keys.row"), how
    )
