"""Vector column expressions over array<float> / array<double> columns.

Sums run left to right in double precision, so results are reproducible and
match the NumPy kernels in `operators.search`, which use the same order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a, b) -> Column:
    """Dot product in doubles; null when the lengths differ."""
    a, b = _col(a), _col(b)
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b), F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, v: acc + v))


def sq_norm(a) -> Column:
    return F.aggregate(_col(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(a) -> Column:
    """Euclidean norm in doubles."""
    return F.sqrt(sq_norm(a))


def cosine_similarity(a, b) -> Column:
    """Cosine of the angle between two vectors; null for a zero vector or a length mismatch."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def cosine_distance(a, b) -> Column:
    return F.lit(1.0) - cosine_similarity(a, b)


def has_bad_value(a) -> Column:
    """True when an element is null, NaN or infinite."""
    return F.exists(
        _col(a),
        lambda x: x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))),
    )


def is_zero_vector(a) -> Column:
    """True when every element is 0 (an empty vector counts as zero)."""
    return F.forall(_col(a), lambda x: x == 0)


def unit_vector(a) -> Column:
    """The vector scaled to unit length, as array<double>."""
    n = norm(a)
    return F.transform(_col(a), lambda x: x.cast("double") / n)
