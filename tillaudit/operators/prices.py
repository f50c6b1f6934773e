"""Unit prices: sales rows whose price per unit is far from the product's usual one, a sign
of wrong units or misplaced decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored_as_parquet
from ..sources.config import Markets
from ..sqltext import SALES

PRODUCT = ["market", "prod_key"]


def priced_rows(rows: DataFrame) -> DataFrame:
    """Rows of a known product with a unit price: amount and quantity are finite, not zero
    and of the same sign, so that returns count too."""
    amount, quantity = F.col("pos_sales_amt").cast("double"), F.col("pos_unit_sales_qty")
    usable = [(~F.isnan(c)) & (F.abs(c) != float("inf")) & (c != 0) for c in (amount, quantity)]
    return rows.where(
        F.col("prod_key").isNotNull() & usable[0] & usable[1] & (F.signum(amount) == F.signum(quantity))
    ).select("record_id", *PRODUCT, "sales_date", F.try_divide(amount, quantity).alias("unit_price"))


def usual_prices(priced: DataFrame) -> DataFrame:
    """Per market and product, the smallest unit price that at least half of its rows don't exceed.

    An exact median without gathering a product in one task: the distinct prices are counted,
    sorted over all tasks by range, and summed per range. Only the range in which a product's
    middle row lies is then searched price by price.
    """
    counted = priced.groupBy(*PRODUCT, "unit_price").agg(F.count(F.lit(1)).alias("rows"))
    ranged = stored_as_parquet(
        counted.repartitionByRange(*PRODUCT, "unit_price").withColumn("_range", F.spark_partition_id()), "unit-prices"
    )
    product = Window.partitionBy(*PRODUCT)
    middle = (
        ranged.groupBy(*PRODUCT, "_range")
        .agg(F.sum("rows").alias("_in_range"))
        .withColumn("_total", F.sum("_in_range").over(product))
        .withColumn("_up_to", F.sum("_in_range").over(product.orderBy("_range")))
        .withColumn("_before", F.col("_up_to") - F.col("_in_range"))
        .where((2 * F.col("_before") < F.col("_total")) & (2 * F.col("_up_to") >= F.col("_total")))
        .select(*PRODUCT, "_range", "_before", "_total")
    )
    ordered = Window.partitionBy(*PRODUCT).orderBy("unit_price")
    return (
        ranged.join(middle, [*PRODUCT, "_range"])
        .withColumn("_up_to", F.col("_before") + F.sum("rows").over(ordered))
        .where(2 * F.col("_up_to") >= F.col("_total"))
        .groupBy(*PRODUCT)
        .agg(F.min("unit_price").alias("usual_price"))
    )


def unit_price_check(rows: DataFrame, markets: Markets, factor: float = 2.0) -> DataFrame:
    """Rows whose unit price is over ``factor`` times their product's usual price, or below
    that price divided by ``factor``."""
    priced = priced_rows(rows.where(F.col("market").isin(*markets.codes)))
    price, usual = F.col("unit_price"), F.col("usual_price")
    return (
        priced.join(usual_prices(priced), PRODUCT)
        .where((price > usual * factor) | (price < usual / factor))
        .select("record_id", markets.country().alias("country"), "prod_key", "sales_date", "unit_price", "usual_price")
    )


# Reference SQL (DuckDB).
UNIT_PRICE_SQL = f"""
WITH p AS (
  SELECT s.record_id, mc.market_name AS country, s.market, s.prod_key, s.sales_date,
         CAST(s.pos_sales_amt AS DOUBLE) / s.pos_unit_sales_qty AS unit_price
  FROM {SALES} s JOIN market_config mc ON mc.market_code = s.market
  WHERE s.prod_key IS NOT NULL AND isfinite(s.pos_unit_sales_qty)
    AND sign(CAST(s.pos_sales_amt AS DOUBLE)) * sign(s.pos_unit_sales_qty) = 1
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY market, prod_key ORDER BY unit_price) AS up_to,
         count(*) OVER (PARTITION BY market, prod_key) AS total FROM p
),
usual AS (SELECT market, prod_key, min(unit_price) AS usual_price FROM ranked WHERE 2 * up_to >= total GROUP BY ALL)
SELECT p.record_id, p.country, p.prod_key, p.sales_date, p.unit_price, u.usual_price
FROM p JOIN usual u ON u.market = p.market AND u.prod_key = p.prod_key
WHERE p.unit_price > 2 * u.usual_price OR p.unit_price < u.usual_price / 2
"""
