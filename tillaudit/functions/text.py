"""Text classification: control characters and the kind of content a cell holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Non-display characters: C0 controls U+0000-U+001F (tab and newline included), DEL and
# the C1 controls U+007F-U+009F.
CONTROL_CHARS = r"[\x00-\x1F\x7F-\x9F]"

# Content classes of a text cell, tested whole and unstripped in this order; text that
# matches none is 'string'.
TEXT_CLASSES = [
    ("integer", r"^[+-]?[0-9]+\z"),
    ("decimal", r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"),
    ("boolean", r"^(?i)(true|false)\z"),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
]


def has_control_char(c: Column, dtype: T.DataType) -> Column:
    """True when a text value contains a non-display character; null and non-text pass."""
    if not isinstance(dtype, T.StringType):
        return F.lit(False)
    return F.coalesce(c.rlike(CONTROL_CHARS), F.lit(False))


def control_char_count(c: Column) -> Column:
    return F.regexp_count(c, F.lit(CONTROL_CHARS))


def content_class(c: Column, dtype: T.DataType) -> Column:
    """The kind of content in a cell: 'null', a text class, or the declared type name."""
    if isinstance(dtype, T.StringType):
        expr = F.when(c.isNull(), F.lit("null"))
        for name, pattern in TEXT_CLASSES:
            expr = expr.when(c.rlike(pattern), F.lit(name))
        return expr.otherwise(F.lit("string"))
    return F.when(c.isNull(), F.lit("null")).otherwise(F.lit(dtype.simpleString()))
