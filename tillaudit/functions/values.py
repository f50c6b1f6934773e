"""Missing values and numeric coercion, with NaN and infinity handled explicitly.

Spark treats NaN as an ordinary value (equal to itself and greater than every number)
and ANSI mode raises on bad casts, so every test of emptiness or sign goes through
these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.NumericType,)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating-point column. Empty text is not missing."""
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def infinite(c: Column, dtype: T.DataType) -> Column:
    if is_floating(dtype):
        return c.isin(float("inf"), float("-inf"))
    return F.lit(False)


def measure_or_zero(c: Column, dtype: T.DataType) -> Column:
    """A measure as double with null, NaN, +inf and -inf taken as 0."""
    if is_floating(dtype):
        return F.when(c.isNull() | F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(0.0)).otherwise(
            c.cast("double")
        )
    if isinstance(dtype, T.NumericType):
        return F.coalesce(c.cast("double"), F.lit(0.0))
    return F.coalesce(c.try_cast("double"), F.lit(0.0))


def sanitized_number(c: Column, dtype: T.DataType) -> Column:
    """A value as a number for sign tests: missing and infinite become 0, text is read
    as a decimal number and unparseable text becomes null."""
    if is_floating(dtype):
        return F.when(missing(c, dtype) | infinite(c, dtype), F.lit(0.0)).otherwise(c)
    if isinstance(dtype, T.NumericType):
        return F.coalesce(c, F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c.cast("int"), F.lit(0))
    if isinstance(dtype, T.StringType):
        return c.try_cast(T.DecimalType(38, 9))
    return F.lit(None).cast("double")


# A decimal number below zero, of any size: a minus sign and at least one digit above zero.
NEGATIVE_NUMBER = r"^\s*-(?=[0-9.]*[1-9])([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def negative(c: Column, dtype: T.DataType) -> Column:
    """True when a value is a number below zero; missing and infinite values aren't. Text is
    judged as written, so no magnitude is rounded away or out of range."""
    below = c.rlike(NEGATIVE_NUMBER) if isinstance(dtype, T.StringType) else sanitized_number(c, dtype) < 0
    return F.coalesce(below, F.lit(False))


def stable_sum(c: Column) -> Column:
    """Sum of doubles that doesn't depend on the order of the rows: values are added as
    decimals with nine places; only magnitudes beyond their range are added as doubles."""
    fits = F.abs(c) < F.lit(1e18)
    exact = F.sum(F.when(fits, c).cast("decimal(28,9)")).cast("double")
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(~fits, c)), F.lit(0.0))


def exact_sum_as_double(c: Column) -> Column:
    """Sum a decimal measure exactly, then cast the total to double; 0 when all are null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")
