"""Delivery coverage: how many of a retailer's active stores delivered sales each week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import WEEK_ORIGIN, week_index

STORE = ["market", "retailer_id", "retailer_store_id"]


def delivery_coverage(detail: DataFrame, as_of: dt.date) -> DataFrame:
    """Per market, retailer and week (its Monday) with an active store: active and
    delivering stores, their ratio and the stores that are missing.

    A store is active from the week of its first to that of its last sales date. Rows are
    first reduced to one set of weeks per store, which the calendar bounds however many
    rows a store has; a store's missing weeks are the rest of its own span, so a week in
    which no store delivered appears as well and nothing is joined.
    """
    dated = detail.where(
        F.col("retailer_id").isNotNull() & F.col("retailer_store_id").isNotNull() & (F.col("sales_date") <= F.lit(as_of))
    )
    stores = (
        dated.select(*STORE, week_index(F.col("sales_date")).cast("int").alias("week"))
        .distinct()
        .groupBy(*STORE)
        .agg(F.collect_set("week").alias("weeks"))
    )
    span = F.sequence(F.array_min("weeks"), F.array_max("weeks"))
    by_week = stores.select(*STORE, "weeks", F.explode(span).alias("week")).withColumn(
        "missing", F.when(~F.array_contains("weeks", F.col("week")), F.col("retailer_store_id"))
    )
    counted = by_week.groupBy("market", "retailer_id", "week").agg(
        F.count(F.lit(1)).alias("active_stores"),
        F.sort_array(F.collect_list("missing")).alias("missing_stores"),
    )
    delivered = F.col("active_stores") - F.size("missing_stores")
    return counted.select(
        "market",
        "retailer_id",
        F.date_add(F.lit(WEEK_ORIGIN), F.col("week") * 7).alias("week"),
        "active_stores",
        delivered.cast("bigint").alias("delivered_stores"),
        (delivered / F.col("active_stores")).alias("coverage"),
        "missing_stores",
    )


# Reference SQL (DuckDB).
DELIVERY_COVERAGE_SQL = """
WITH d AS (
  SELECT DISTINCT market, retailer_id, retailer_store_id, CAST(date_trunc('week', sales_date) AS DATE) AS week
  FROM pos_detail
  WHERE retailer_id IS NOT NULL AND retailer_store_id IS NOT NULL AND sales_date <= DATE '2027-01-10'
),
spans AS (SELECT market, retailer_id, retailer_store_id, min(week) AS lo, max(week) AS hi FROM d GROUP BY ALL),
active AS (
  SELECT market, retailer_id, retailer_store_id,
         CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM spans
)
SELECT a.market, a.retailer_id, a.week, count(*) AS active_stores, count(d.week) AS delivered_stores,
       count(d.week) / count(*) AS coverage,
       coalesce(list(a.retailer_store_id ORDER BY a.retailer_store_id) FILTER (WHERE d.week IS NULL), []) AS missing_stores
FROM active a LEFT JOIN d USING (market, retailer_id, retailer_store_id, week)
GROUP BY a.market, a.retailer_id, a.week
"""
