"""The two sales feeds: declared-schema reads, their union, and date windows over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import FEED_SCHEMA
from .tables import TableSet

DETAIL = "pos_detail"
MONTH = "pos_month"


class FeedSchemaError(TypeError):
    """A feed column has a type other than the declared one."""


def check_feed_schema(found: T.StructType, declared: T.StructType = FEED_SCHEMA) -> None:
    """Fail when a declared column arrives with another type. Absent and extra columns are
    reported by the column-contract check instead."""
    have = {f.name: f.dataType for f in found.fields}
    bad = [
        f"{f.name}: declared {f.dataType.simpleString()}, found {have[f.name].simpleString()}"
        for f in declared.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    if bad:
        raise FeedSchemaError("feed column types differ from the declared schema: " + "; ".join(bad))


def read_feed(spark: SparkSession, path: str, declared: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Read one feed with its declared types, failing on a type mismatch.

    Only the Parquet footer is read to check the types; the scan itself prunes columns
    and pushes filters down as usual. Declared columns the files lack are kept out of
    the frame rather than invented, so the contract check can name them.
    """
    found = spark.read.parquet(path).schema
    check_feed_schema(found, declared)
    present = {f.name for f in found.fields}
    schema = T.StructType([f for f in declared.fields if f.name in present] +
                          [f for f in found.fields if f.name not in {d.name for d in declared.fields}])
    return spark.read.schema(schema).parquet(path)


def union_feeds(detail: DataFrame, month: DataFrame) -> DataFrame:
    """Both feeds as one frame, combined by column name; every row stays, repeats too."""
    return detail.unionByName(month, allowMissingColumns=True)


def read_sales(spark: SparkSession, tables: TableSet) -> DataFrame:
    """The union of ``pos_detail`` and ``pos_month`` read with the declared schema."""
    return union_feeds(read_feed(spark, tables.path(DETAIL)), read_feed(spark, tables.path(MONTH)))


def latest_sales_date(sales: DataFrame) -> DataFrame:
    """Greatest sales_date per market across the feeds, future dates included."""
    return sales.groupBy("market").agg(F.max("sales_date").alias("latest_date"))


def incremental_window(sales: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows with ``lo <= sales_date <= hi``; null dates never qualify.

    The bounds are literals so Parquet row-group statistics can skip whole row groups.
    """
    return sales.where(F.col("sales_date").between(F.lit(lo), F.lit(hi)))


def audit_bounds(sales: DataFrame, market_codes: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Per market with a configuration row and a watermark: lo = watermark and hi = the
    market's greatest sales_date (null when it has no dated rows)."""
    latest = latest_sales_date(sales)
    return (
        market_codes.select(F.col("market_code").alias("market"))
        .join(watermarks.select("market", F.col("latest_date").alias("lo")), "market")
        .join(latest.select("market", F.col("latest_date").alias("hi")), "market", "left")
    )


def window_predicate(bounds: list[tuple[str, dt.date | None, dt.date | None]]) -> Column:
    """OR of per-market literal windows, so the scan can prune by market and date."""
    pred = F.lit(False)
    for market, lo, hi in bounds:
        if lo is None or hi is None:
            continue
        pred = pred | ((F.col("market") == F.lit(market)) & F.col("sales_date").between(F.lit(lo), F.lit(hi)))
    return pred


def collect_bounds(bounds: DataFrame) -> list[tuple[str, dt.date | None, dt.date | None]]:
    """Per-market window bounds on the driver; one row per configured market."""
    return [(r["market"], r["lo"], r["hi"]) for r in bounds.collect()]


def audit_batch(sales: DataFrame, bounds: list[tuple[str, dt.date | None, dt.date | None]]) -> DataFrame:
    """Rows of every bounded market's audit window, both bounds inclusive."""
    return sales.where(window_predicate(bounds))


# Reference SQL of the feed queries.
UNION_FEEDS_SQL = "SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month"

LATEST_SALES_DATE_SQL = """
SELECT market, max(sales_date) AS latest_date
FROM (SELECT market, sales_date FROM pos_detail UNION ALL SELECT market, sales_date FROM pos_month)
GROUP BY market
"""

INCREMENTAL_WINDOW_SQL = """
SELECT record_id, market, sales_date
FROM (SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month)
WHERE sales_date BETWEEN DATE '2026-11-30' AND DATE '2026-12-31'
"""

AUDIT_BATCH_SQL = """
WITH s AS (SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month),
hi AS (SELECT market, max(sales_date) AS hi FROM s GROUP BY market)
SELECT s.*
FROM s
JOIN market_config mc ON mc.market_code = s.market
JOIN watermarks w ON w.market = s.market
JOIN hi ON hi.market = s.market
WHERE s.sales_date BETWEEN w.latest_date AND hi.hi
"""
