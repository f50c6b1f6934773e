"""Intermediate results in the shared folder, so later steps re-read instead of recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import stored_as_parquet as stored

__all__ = ["small_text_batches", "stored"]


def small_text_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """Hand Python workers at most so many texts at a time from now on in this session.

    Documents can be long, and a batch is held in memory several times over.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= rows:
        df.sparkSession.conf.set(setting, str(rows))
    return df
