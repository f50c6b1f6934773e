"""Dormant stores and products: a sale that fell more than 90% below the entity's
previous month average, followed by a zero sale of the same product the next month.

The monthly averages and the zero-sale months come from one grouped aggregate of the
rows (one row per entity, product and month); the previous month is a ``lag`` over the
monthly table, where an entity has one row per month. Sales rows meet it in one equi-join on (market, entity, month), and the earliest
qualifying row per entity is a ``min`` over a struct, which aggregates map-side
instead of sorting a hot entity's rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.config import Markets

DEFAULT_THRESHOLD = 90.0


def dormant_entities(
    rows: DataFrame,
    entity: str,
    markets: Markets,
    follow_up_key: str = "prod_key",
    threshold: float = DEFAULT_THRESHOLD,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """First collapsing row per entity that a zero sale of its ``follow_up_key`` follows
    in the next calendar month (at any store of the same market)."""
    base = rows.where(
        F.col("sales_date").isNotNull() & F.col(entity).isNotNull() & F.col("market").isin(*markets.codes)
    ).select(
        "record_id",
        "market",
        *scope,
        F.col(entity).alias("_entity"),
        F.col(follow_up_key).alias("_follow"),
        "sales_date",
        F.trunc("sales_date", "month").alias("_month"),
        F.col("pos_sales_amt").cast("double").alias("_amount"),
        F.col("pos_sales_amt").cast("decimal(38,9)").alias("_exact"),
    )
    # One pass over the rows: per market, entity, follow-up key and month, the amount
    # total and count and whether a zero sale exists. The monthly averages and the zero
    # months both derive from it; it is checkpointed so that neither column pruning nor
    # the semi join's push-down below the feed union makes Spark aggregate the rows again.
    cells = materialize(
        base.groupBy("market", *scope, "_entity", "_follow", "_month").agg(
            F.sum("_exact").alias("_sum"),
            F.count("_amount").alias("_n"),
            F.max((F.col("_amount") == 0).cast("int")).alias("_zero"),
        )
    )
    monthly = cells.groupBy("market", *scope, "_entity", "_month").agg((F.sum("_sum").cast("double") / F.sum("_n")).alias("_avg"))
    prev = monthly.select(
        "market",
        *scope,
        "_entity",
        "_month",
        F.lag("_avg").over(Window.partitionBy("market", *scope, "_entity").orderBy("_month")).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    amount, prev_avg = F.col("_amount"), F.col("_prev")
    drops = F.when(prev_avg == 0, amount < 0).otherwise((prev_avg - amount) / prev_avg * 100 > F.lit(threshold))
    candidates = base.drop("_exact").join(prev, ["market", *scope, "_entity", "_month"]).where(amount.isNotNull() & drops)

    zeros = (
        cells.where(F.col("_zero") == 1)
        .select("market", *[F.col(c).alias(f"_z{c}") for c in scope], F.col("_follow").alias("_z_follow"),
                F.col("_month").alias("_z_month"))
        .distinct()
    )
    same_scope = F.lit(True)
    for c in scope:
        same_scope = same_scope & (candidates[c] == zeros[f"_z{c}"])
    followed = candidates.join(
        zeros,
        (candidates["market"] == zeros["market"])
        & same_scope
        & candidates["_follow"].eqNullSafe(zeros["_z_follow"])
        & (zeros["_z_month"] == F.add_months(candidates["_month"], 1)),
        "left_semi",
    )
    first = followed.groupBy("market", *scope, "_entity").agg(
        F.min(F.struct("sales_date", "record_id", "_amount", "_prev")).alias("_first")
    )
    pct = F.when(F.col("_first._prev") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("_first._prev") - F.col("_first._amount")) / F.col("_first._prev") * 100
    )
    return first.select(
        markets.country().alias("country"),
        F.col("_entity").alias(entity),
        F.col("_first.record_id").alias("record_id"),
        F.col("_first.sales_date").alias("sales_date"),
        F.date_format("_first.sales_date", "yyyy-MM").alias("year_month"),
        F.col("_first._amount").alias("sales_amount"),
        F.col("_first._prev").alias("previous_average_sale"),
        pct.alias("drop_percentage"),
        *scope,
    )


def dormant_stores(rows: DataFrame, markets: Markets, **kw) -> DataFrame:
    return dormant_entities(rows, "retailer_store_id", markets, **kw)


def dormant_products(rows: DataFrame, markets: Markets, **kw) -> DataFrame:
    return dormant_entities(rows, "prod_key", markets, **kw)


# Reference SQL of the dormancy queries (DuckDB).
def _dormant_sql(entity: str) -> str:
    return f"""
WITH s AS (SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month),
base AS (
  SELECT s.record_id, s.market, s.{entity} AS entity, s.prod_key, s.sales_date,
         CAST(date_trunc('month', s.sales_date) AS DATE) AS m, CAST(s.pos_sales_amt AS DOUBLE) AS amt
  FROM s JOIN market_config mc ON mc.market_code = s.market
  WHERE s.sales_date IS NOT NULL AND s.{entity} IS NOT NULL
),
monthly AS (SELECT market, entity, m, avg(amt) AS a FROM base GROUP BY ALL),
prev AS (SELECT market, entity, m, lag(a) OVER (PARTITION BY market, entity ORDER BY m) AS p FROM monthly),
cand AS (
  SELECT b.*, prev.p FROM base b JOIN prev USING (market, entity, m)
  WHERE b.amt IS NOT NULL AND prev.p IS NOT NULL
    AND CASE WHEN prev.p = 0 THEN b.amt < 0 ELSE (prev.p - b.amt) / prev.p * 100 > 90 END
),
kept AS (
  SELECT * FROM cand c WHERE EXISTS (
    SELECT 1 FROM base z WHERE z.market = c.market AND z.prod_key IS NOT DISTINCT FROM c.prod_key
      AND z.amt = 0 AND z.m = CAST(c.m + INTERVAL 1 MONTH AS DATE))
),
firsts AS (SELECT *, row_number() OVER (PARTITION BY market, entity ORDER BY sales_date, record_id) AS rn FROM kept)
SELECT mc.market_name AS country, f.entity AS {entity}, f.record_id, f.sales_date,
       strftime(f.sales_date, '%Y-%m') AS year_month, f.amt AS sales_amount, f.p AS previous_average_sale,
       CASE WHEN f.p = 0 THEN NULL ELSE (f.p - f.amt) / f.p * 100 END AS drop_percentage
FROM firsts f JOIN market_config mc ON mc.market_code = f.market
WHERE f.rn = 1
"""


DORMANT_STORES_SQL = _dormant_sql("retailer_store_id")
DORMANT_PRODUCTS_SQL = _dormant_sql("prod_key")
