"""Monthly totals and growth, per market and per retailer, and the reconciliation of the
fine-grain feed with the month feed.

Each is one grouped aggregate to a row per market (or retailer) and month; the growth
``lag`` then runs over that small table only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import exact_sum_as_double, measure_or_zero, stable_sum
from ..sources.config import Markets

DEFAULT_START = dt.date(2022, 1, 1)
DEFAULT_END = dt.date(2027, 1, 10)


def monthly_totals(
    rows: DataFrame, markets: Markets, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Per configured market and calendar month with rows in [start, end]: the exact
    sales total and the quantity total with missing and infinite values as 0."""
    qty = rows.schema["pos_unit_sales_qty"].dataType
    scoped = rows.where(F.col("sales_date").between(F.lit(start), F.lit(end)) & F.col("market").isin(*markets.codes))
    agg = scoped.groupBy("market", F.trunc("sales_date", "month").alias("month")).agg(
        exact_sum_as_double(F.col("pos_sales_amt")).alias("total_sales"),
        stable_sum(measure_or_zero(F.col("pos_unit_sales_qty"), qty)).alias("total_quantity"),
    )
    return agg.select("month", "total_sales", "total_quantity", markets.country().alias("country"))


def sales_restatements(
    rows: DataFrame, markets: Markets, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """How each month's sales grew as its rows were loaded: per configured market, month of
    sale and month of loading, the rows and sales loaded then and the sales known by then.

    Rows are summed exactly to one row per pair of months; only those run through the
    window that adds them up, so the last figure of a month equals its monthly total.
    """
    scoped = rows.where(F.col("sales_date").between(F.lit(start), F.lit(end)) & F.col("market").isin(*markets.codes))
    loaded = scoped.groupBy(
        "market",
        F.trunc("sales_date", "month").alias("month"),
        F.trunc(F.to_date("bq_insert_timestamp"), "month").alias("load_month"),
    ).agg(F.count(F.lit(1)).alias("rows_loaded"), F.coalesce(F.sum("pos_sales_amt"), F.lit(0)).alias("sales"))
    month = Window.partitionBy("market", "month")
    known = F.sum("sales").over(month.orderBy("load_month"))
    latest = F.sum("sales").over(month)
    return loaded.select(
        markets.country().alias("country"),
        "month",
        "load_month",
        "rows_loaded",
        F.col("sales").cast("double").alias("sales_loaded"),
        known.cast("double").alias("sales_to_date"),
        F.when(latest != 0, known.cast("double") / latest.cast("double")).alias("share_of_latest"),
    )


def _growth(total, keys):
    prev = F.lag(total).over(Window.partitionBy(*keys).orderBy("month"))
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        (total.cast("double") / prev.cast("double") - 1) * 100
    )


def monthly_growth(rows: DataFrame, markets: Markets) -> DataFrame:
    """Per market and month with rows: the sales total formatted for a report and its
    growth against the market's previous month with rows."""
    scoped = rows.where(F.col("sales_date").isNotNull() & F.col("market").isin(*markets.codes))
    monthly = scoped.groupBy("market", F.trunc("sales_date", "month").alias("month")).agg(
        F.coalesce(F.sum("pos_sales_amt"), F.lit(0)).alias("total")
    )
    return monthly.select(
        markets.country().alias("country"),
        F.date_format("month", "yyyy-MM").alias("month"),
        F.format_number(F.round(F.col("total"), 2), 2).alias("month_sales"),
        _growth(F.col("total"), ["market"]).alias("growth_percentage"),
        F.date_format("month", "MMMM, yyyy").alias("month_name"),
    )


def retailer_monthly_growth(rows: DataFrame, markets: Markets) -> DataFrame:
    """Per market, retailer and month with rows: exact sales total and growth against
    the retailer's previous month with rows."""
    scoped = rows.where(
        F.col("sales_date").isNotNull() & F.col("retailer_id").isNotNull() & F.col("market").isin(*markets.codes)
    )
    monthly = scoped.groupBy("market", "retailer_id", F.trunc("sales_date", "month").alias("month")).agg(
        exact_sum_as_double(F.col("pos_sales_amt")).alias("total")
    )
    return monthly.select(
        markets.country().alias("country"),
        "retailer_id",
        "month",
        "total",
        _growth(F.col("total"), ["market", "retailer_id"]).alias("growth_percentage"),
    )


def feed_reconciliation(detail: DataFrame, month: DataFrame) -> DataFrame:
    """Monthly sales per market and retailer in each feed, side by side, and their gap."""

    def monthly(feed: DataFrame, name: str) -> DataFrame:
        return (
            feed.where(F.col("retailer_id").isNotNull() & F.col("sales_date").isNotNull())
            .groupBy("market", "retailer_id", F.trunc("sales_date", "month").alias("month"))
            .agg(exact_sum_as_double(F.col("pos_sales_amt")).alias(name))
        )

    both = monthly(detail, "detail_sales").join(
        monthly(month, "month_sales"), ["market", "retailer_id", "month"], "full_outer"
    )
    return both.select(
        "market",
        "retailer_id",
        "month",
        "detail_sales",
        "month_sales",
        (F.col("detail_sales") - F.col("month_sales")).alias("difference"),
    )


# Reference SQL of the trend queries (DuckDB).
_SALES = "(SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month)"

MONTHLY_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', s.sales_date) AS DATE) AS month,
       CAST(coalesce(sum(s.pos_sales_amt), 0) AS DOUBLE) AS total_sales,
       sum(CASE WHEN s.pos_unit_sales_qty IS NULL OR isnan(s.pos_unit_sales_qty) OR isinf(s.pos_unit_sales_qty)
                THEN 0 ELSE s.pos_unit_sales_qty END) AS total_quantity,
       mc.market_name AS country
FROM {_SALES} s JOIN market_config mc ON mc.market_code = s.market
WHERE s.sales_date BETWEEN DATE '2022-01-01' AND DATE '2027-01-10'
GROUP BY ALL
"""

SALES_RESTATEMENTS_SQL = f"""
WITH m AS (
  SELECT mc.market_name AS country, CAST(date_trunc('month', s.sales_date) AS DATE) AS month,
         CAST(date_trunc('month', timezone('UTC', s.bq_insert_timestamp)) AS DATE) AS load_month,
         count(*) AS rows_loaded, coalesce(sum(s.pos_sales_amt), 0) AS sales
  FROM {_SALES} s JOIN market_config mc ON mc.market_code = s.market
  WHERE s.sales_date BETWEEN DATE '2022-01-01' AND DATE '2027-01-10'
  GROUP BY ALL
)
SELECT a.country, a.month, a.load_month, a.rows_loaded, CAST(a.sales AS DOUBLE) AS sales_loaded,
       CAST(sum(b.sales) FILTER (WHERE b.load_month <= a.load_month) AS DOUBLE) AS sales_to_date,
       CAST(sum(b.sales) FILTER (WHERE b.load_month <= a.load_month) AS DOUBLE)
         / nullif(CAST(sum(b.sales) AS DOUBLE), 0) AS share_of_latest
FROM m a JOIN m b ON b.country = a.country AND b.month = a.month
GROUP BY a.country, a.month, a.load_month, a.rows_loaded, a.sales
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT mc.market_name AS country, CAST(date_trunc('month', s.sales_date) AS DATE) AS month,
         coalesce(sum(s.pos_sales_amt), 0) AS total
  FROM {_SALES} s JOIN market_config mc ON mc.market_code = s.market
  WHERE s.sales_date IS NOT NULL GROUP BY ALL
),
g AS (SELECT *, lag(total) OVER (PARTITION BY country ORDER BY month) AS prev FROM m)
SELECT country, strftime(month, '%Y-%m') AS month, format('{{:,.2f}}', round(total, 2)) AS month_sales,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE (CAST(total AS DOUBLE) / CAST(prev AS DOUBLE) - 1) * 100 END AS growth_percentage,
       strftime(month, '%B, %Y') AS month_name
FROM g
"""

RETAILER_MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT mc.market_name AS country, s.retailer_id, CAST(date_trunc('month', s.sales_date) AS DATE) AS month,
         CAST(coalesce(sum(s.pos_sales_amt), 0) AS DOUBLE) AS total
  FROM {_SALES} s JOIN market_config mc ON mc.market_code = s.market
  WHERE s.sales_date IS NOT NULL AND s.retailer_id IS NOT NULL GROUP BY ALL
),
g AS (SELECT *, lag(total) OVER (PARTITION BY country, retailer_id ORDER BY month) AS prev FROM m)
SELECT country, retailer_id, month, total,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (total / prev - 1) * 100 END AS growth_percentage
FROM g
"""

FEED_RECONCILIATION_SQL = """
WITH d AS (
  SELECT market, retailer_id, CAST(date_trunc('month', sales_date) AS DATE) AS month,
         CAST(coalesce(sum(pos_sales_amt), 0) AS DOUBLE) AS detail_sales
  FROM pos_detail WHERE retailer_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT market, retailer_id, CAST(date_trunc('month', sales_date) AS DATE) AS month,
         CAST(coalesce(sum(pos_sales_amt), 0) AS DOUBLE) AS month_sales
  FROM pos_month WHERE retailer_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL
)
SELECT coalesce(d.market, m.market) AS market, coalesce(d.retailer_id, m.retailer_id) AS retailer_id,
       coalesce(d.month, m.month) AS month, d.detail_sales, m.month_sales,
       d.detail_sales - m.month_sales AS difference
FROM d FULL OUTER JOIN m ON d.market = m.market AND d.retailer_id = m.retailer_id AND d.month = m.month
"""
