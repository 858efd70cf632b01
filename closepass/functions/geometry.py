"""Vector arithmetic on flattened (x, y, z) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm3(x: Column, y: Column, z: Column) -> Column:
    """Euclidean length of a 3-vector."""
    return F.sqrt(x * x + y * y + z * z)


def separation(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> Column:
    """Euclidean distance between two 3-vectors (positions or velocities)."""
    return norm3(a[0] - b[0], a[1] - b[1], a[2] - b[2])


def finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite.

    Spark orders NaN above every number, so ``abs(c) < inf`` is false for NaN and infinity.
    """
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))
