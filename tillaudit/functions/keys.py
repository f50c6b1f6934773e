"""Composite key references built from their parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def composite_key(*parts: Column) -> Column:
    """Parts joined by '_', each cast to text, a null part written as 'None'."""
    return F.concat_ws("_", *[F.coalesce(p.cast("string"), F.lit("None")) for p in parts])


def line_digest(df, columns: list[str]) -> Column:
    """A 256-bit digest identifying a row's content on ``columns``.

    The columns are written as one JSON object (text escaped, nulls left out, so a null
    and the text 'null' differ; every NaN prints the same) after -0.0 is made 0.0, and
    the text is hashed with SHA-256. Grouping or keeping state on the digest instead of
    the columns shuffles and stores 32 bytes per row; two different lines share a
    digest with negligible probability.
    """
    parts = []
    for c in columns:
        dtype = df.schema[c].dataType
        col = F.col(c)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        parts.append(col.alias(c))
    return F.sha2(F.to_json(F.struct(*parts)), 256)
