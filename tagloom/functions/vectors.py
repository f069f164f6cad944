"""Double-precision vector arithmetic on array columns."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def is_finite(vector: Column) -> Column:
    """Check that no element is null, NaN or infinite."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))


def is_valid_vector(vector: Column, length: int | None = None) -> Column:
    """Check that a vector is finite, non-zero and, if ``length`` is given, of that length."""
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    return is_valid if length is None else (F.size(vector) == length) & is_valid


def total(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def distance(left: Column, right: Column) -> Column:
    return F.sqrt(
        total(F.zip_with(left, right, lambda x, y: F.pow(x.cast("double") - y, 2)))
    )


def divide_by_scalar(vector: Column, divisor: Column) -> Column:
    return let(divisor, lambda scalar: F.transform(vector, lambda x: x / scalar))


def l2_normalise(vector: Column) -> Column:
    """Scale a finite, non-zero vector to unit L2 norm."""
    return divide_by_scalar(vector, F.nullif(F.sqrt(dot(vector, vector)), F.lit(0.0)))


def softmax(logits: Column) -> Column:
    exps = let(
        F.array_max(logits),
        lambda shift: F.transform(logits, lambda x: F.exp(x - shift)),
    )
    return let(exps, lambda values: divide_by_scalar(values, total(values)))


def sigmoid(logits: Column) -> Column:
    return F.transform(logits, lambda x: 1 / (1 + F.exp(-x)))
