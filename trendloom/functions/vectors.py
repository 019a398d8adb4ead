"""Arithmetic on small, fixed-size vectors.

A vector is specified as the name of an array column, or as one numeric column name per element. Every
expression is unrolled per element. Unlike `zip_with` and `aggregate`, the unrolled form supports
whole-stage code generation, and its sums allow map-side partial aggregation.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 32

Vector = str | Sequence[str]


def dot(left: Vector, right: Vector, size: int = DIMENSIONS) -> Column:
    """Return the dot product of two vectors."""
    return F.expr(" + ".join(f"{a} * {b}" for a, b in _pairs(left, right, size)))


def length(vector: Vector, size: int = DIMENSIONS) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector, size))


def squared_distance(left: Vector, right: Vector, size: int = DIMENSIONS) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return F.expr(
        " + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in _pairs(left, right, size))
    )


def scale_vector(vector: Vector, factor_col: str, size: int = DIMENSIONS) -> Column:
    """Multiply a vector by a numeric column, returning an array."""
    return F.expr(
        f"array({', '.join(f'{element} * {factor_col}' for element in _elements(vector, size))})"
    )


def vector_sum(
    vector: Vector, size: int = DIMENSIONS, weight: str | None = None
) -> Column:
    """Sum a group's vectors element-wise into an array, optionally weighted by the `weight` column."""
    factor = f" * {weight}" if weight else ""
    return F.expr(
        f"array({', '.join(f'sum({element}{factor})' for element in _elements(vector, size))})"
    )


def _elements(vector: Vector, size: int) -> Sequence[str]:
    return (
        [f"{vector}[{index}]" for index in range(size)]
        if isinstance(vector, str)
        else vector
    )


def _pairs(left: Vector, right: Vector, size: int) -> Iterator[tuple[str, str]]:
    return zip(_elements(left, size), _elements(right, size), strict=True)
