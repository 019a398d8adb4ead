"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Record values may be columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    It can't push the filter below a generator, so the expression is evaluated only once.
    """
    return F.explode(F.array(expr))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none matches."""
    (label, condition), *remaining = conditions.items()
    result = F.when(condition, label)
    for label, condition in remaining:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def row_count(df: DataFrame) -> Column:
    """Return a DataFrame's row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()
