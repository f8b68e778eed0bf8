"""Helpers for embedding vectors, as Spark columns and as NumPy matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_SIZE = 64


def embedding_validation_error(
    vector: str = "embedding", size: int | None = EMBEDDING_SIZE
) -> Column:
    """Return a vector's validation error, or null if it is finite, non-zero and of dimension ``size`` (if given)."""
    # Spark sorts NaN above infinity, and array_contains returns null if there is no match and an element is null.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_null = F.array_contains(vector, F.lit(float("nan")).cast("float")).isNull()
    return (
        F.when(F.col(vector).isNull(), "missing")
        .when(
            F.size(vector) == 0 if size is None else F.size(vector) != size,
            "wrong size",
        )
        .when(has_null | (max_abs >= float("inf")), "not finite")
        .when(max_abs == 0, "all zero")
    )


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def norm(vector: str) -> Column:
    """Compute the L2 norm of a vector in double precision."""
    return F.sqrt(
        F.aggregate(
            F.col(vector).cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def unit_vector(vector: str) -> Column:
    """L2-normalise a valid vector and return it in single precision."""
    # Wrap the norm in an array so it is computed once rather than per element.
    scaled = F.transform(
        F.array(norm(vector)),
        lambda l2_norm: F.transform(vector, lambda x: x / l2_norm),
    )
    return scaled[0].cast("array<float>")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to the rows of a double-precision matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def as_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors of equal dimension to a double-precision matrix with L2-normalised rows."""
    matrix = as_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def encode_bigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and packed integer code of every pair of adjacent code points in the texts."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    is_same_text = text_indices[:-1] == text_indices[1:]
    return (
        text_indices[:-1][is_same_text],
        (code_points[:-1] << 21 | code_points[1:])[is_same_text],
    )
