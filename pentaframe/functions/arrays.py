"""Expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pentaframe.functions.numbers import is_finite


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark re-evaluates an expression inside a lambda for every element; binding it first avoids that.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def has_size(values: Column, size: Column | int) -> Column:
    """Check whether the array has exactly ``size`` elements; false if either argument is null."""
    return F.coalesce(F.array_size(values) == size, F.lit(False))


def all_finite(values: Column, size: int) -> Column:
    """Check whether the array has exactly ``size`` elements and none is null, NaN or infinite."""
    return has_size(values, size) & F.forall(values, is_finite)


def join_as_string(values: Column, separator: str) -> Column:
    """Cast the elements to strings and join them with ``separator``."""
    return F.array_join(values.cast("array<string>"), separator)


def _sum_of(values: Column, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + func(value.cast("double"))
    )


def vector_norm(values: Column) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(_sum_of(values, lambda value: value * value))


def vector_mean(values: Column) -> Column:
    """Compute the mean of the elements; null for an empty array."""
    return F.try_divide(_sum_of(values, lambda value: value), F.array_size(values))


def vector_stddev(values: Column) -> Column:
    """Compute the population standard deviation of the elements; null for an empty array."""
    sum_of_squares = bind(
        vector_mean(values),
        lambda mean: _sum_of(values, lambda x: (x - mean) * (x - mean)),
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.array_size(values)))


def vector_mse(predicted: Column, target: Column) -> Column:
    """Compute the mean squared error between two arrays of equal length."""
    return vector_mean(
        F.zip_with(
            predicted, target, lambda left, right: (left - right) * (left - right)
        )
    )
