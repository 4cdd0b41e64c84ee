"""Operations on small numeric vectors stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

_MIN_NORM = 1e-9


def array_per_dimension(template: str, num_dims: int) -> Column:
    """Build an array by formatting a SQL template, possibly an aggregate, for each ``{axis}``."""
    return expr(
        f"array({', '.join(template.format(axis=axis) for axis in range(num_dims))})"
    )


def subtract_vectors(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return zip_with(left, right, lambda x, y: x - y)


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length, returning null if its norm is near zero."""

    def divide_by_norm(norm: Column) -> Column:
        return when(norm > _MIN_NORM, transform(vector, lambda x: x / norm))

    # Wrap the norm in a single-element array so that it is computed once, not once per dimension.
    return transform(array(length(vector)), divide_by_norm)[0]
