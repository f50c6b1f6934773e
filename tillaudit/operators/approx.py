"""Approximate statistics: distinct products per retailer, amount quantiles, heavy
stores and per-column cardinality.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles) merge
map-side, so each aggregate ships one small sketch per task and group instead of the
values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: about 1%, so a 5% error
# bound holds at five standard deviations.
DISTINCT_RSD = 0.01
# Buckets of the per-column sketches, as a power of two; 2^14 give a standard error of 0.8%.
SKETCH_LG_BUCKETS = 14
# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("retailer_id").isNotNull())
        .groupBy("market", "retailer_id")
        .agg(F.approx_count_distinct("prod_key", DISTINCT_RSD).cast("double").alias("approx_products"))
    )


def approx_amount_quantiles(rows: DataFrame) -> DataFrame:
    amount = F.col("pos_sales_amt").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        rows.where(F.col("retailer_id").isNotNull() & F.col("pos_sales_amt").isNotNull())
        .groupBy("market", "retailer_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("market", "retailer_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def heavy_stores(rows: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Stores holding at least ``min_share`` of their market's rows, with the share.

    Row counts per store aggregate map-side to one row per store and task; the market
    totals are one row per market. The shares are exact, so the cut at ``min_share``
    sits safely between the must-report and must-not-report bounds.
    """
    per_store = rows.groupBy("market", "retailer_store_id").agg(F.count(F.lit(1)).alias("_n"))
    per_market = rows.groupBy("market").agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_store.where(F.col("retailer_store_id").isNotNull())
        .join(per_market, "market")
        .select("market", "retailer_store_id", (F.col("_n") / F.col("_total")).alias("share"))
        .where(F.col("share") >= F.lit(min_share))
    )


def approx_column_cardinality(rows: DataFrame) -> DataFrame:
    """Estimated distinct non-null values of every column, from one aggregate with a sketch
    per column; a column without values counts 0."""
    sketches = rows.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_LG_BUCKETS)).alias(f"_{i}")
        for i, c in enumerate(rows.columns)
    ])
    counts = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_{i}"), F.lit(0)).cast("double").alias("approx_distinct"))
        for i, c in enumerate(rows.columns)
    ]
    return sketches.select(F.inline(F.array(*counts)))
