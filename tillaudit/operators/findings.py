"""The finding record every row and key check emits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import FINDING_SCHEMA
from ..sources.config import Markets

# A finding entry produced by a row-local check, before it is joined with its row.
ENTRY_TYPE = "struct<error_type:string,columns:string>"


def entry(error_type: str, columns: Column) -> Column:
    return F.struct(F.lit(error_type).alias("error_type"), columns.alias("columns"))


def finding_columns(markets: Markets, error_type: Column, columns: Column, available: list[str]) -> list[Column]:
    """The 15 finding columns for the current row, measures as doubles; a context column
    the feeds lack is null."""
    head = [
        F.col("record_id").cast("bigint").alias("record_id"),
        markets.country().alias("country"),
        error_type.alias("error_type"),
        columns.alias("columns"),
    ]
    context = []
    for f in FINDING_SCHEMA.fields[4:]:
        if f.name not in available:
            context.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            context.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            context.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return head + context


def to_findings(
    rows: DataFrame, markets: Markets, error_type: str, columns: Column, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Project flagged rows to findings with one error type and a columns text. ``keep``
    names further columns of the rows to carry along."""
    return rows.select(*finding_columns(markets, F.lit(error_type), columns, rows.columns), *keep)


def explode_entries(rows: DataFrame, markets: Markets, entries: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One finding per entry of an ``array<struct<error_type, columns>>`` column."""
    exploded = rows.select("*", F.explode(entries).alias("_entry"))
    return exploded.select(
        *finding_columns(markets, F.col("_entry.error_type"), F.col("_entry.columns"), rows.columns), *keep
    )
