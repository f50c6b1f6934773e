"""Date parsing and calendar buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Monday that starts week 0 of the week index.
WEEK_ORIGIN = dt.date(1970, 1, 5)


def parsed_timestamp(c: Column, dtype: T.DataType) -> Column:
    """A value as a UTC timestamp: dates count as midnight, text must be a valid
    ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; anything else is null."""
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return c.cast(T.TimestampType())
    if isinstance(dtype, T.StringType):
        return (
            F.when(c.rlike(DATE_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
            .when(c.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
        )
    return F.lit(None).cast(T.TimestampType())


def unparseable_date(c: Column, dtype: T.DataType) -> Column:
    """Non-null text that is not a valid date or date-time; dates always parse."""
    if isinstance(dtype, T.StringType):
        return c.isNotNull() & parsed_timestamp(c, dtype).isNull()
    return F.lit(False)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def week_index(d: Column) -> Column:
    return F.floor(F.datediff(d, F.lit(WEEK_ORIGIN)) / 7)
