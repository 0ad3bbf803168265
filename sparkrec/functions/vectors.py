"""Vector expressions over ``array<float>`` factor columns, evaluated in double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(features: Column) -> Column:
    return features.cast("array<double>")


def squared_norm(features: Column) -> Column:
    return F.aggregate(as_double(features), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def norm(features: Column) -> Column:
    """Euclidean norm in double; 0 for a zero vector."""
    return F.sqrt(squared_norm(features))


def append_component(features: Column, value: Column) -> Column:
    return F.concat(as_double(features), F.array(value.cast("double")))


def augment_item(features: Column, max_norm: Column) -> Column:
    """Append ``sqrt(max(M^2 - |y|^2, 0))`` so every item has norm M.

    Clamping at 0 keeps a vector whose norm rounds just above M from giving NaN.
    """
    extra = F.sqrt(F.greatest(max_norm * max_norm - squared_norm(features), F.lit(0.0)))
    return append_component(features, extra)


def augment_query(features: Column) -> Column:
    """Append 0, so dot products with augmented items equal the original ones."""
    return append_component(features, F.lit(0.0))
