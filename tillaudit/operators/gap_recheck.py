"""Recheck of stored reporting gaps: which of their periods later deliveries have filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..schema import GAP_COLUMNS
from ..sources.config import Markets
from ..sqltext import SALES
from .gaps import GAP_KEY, reported_period

RECHECK_KEY = [*GAP_KEY, "gap_start", "gap_end"]

# Unit that a grain's calendar buckets start on, and their length.
CALENDAR = {
    "Week": ("week", "interval 7 days"),
    "Month": ("month", "interval 1 month"),
    "Quarter": ("quarter", "interval 3 months"),
    "Year": ("year", "interval 12 months"),
}


def _bucket_of(day: Column) -> Column:
    """First day, within the gap, of the bucket that a day of the gap lies in."""
    start, grain = F.col("gap_start"), F.col("missing_period")
    out = F.when(grain == "Half-Week", F.date_add(start, (F.floor(F.datediff(day, start) / 2) * 2).cast("int")))
    for name, (unit, _) in CALENDAR.items():
        out = out.when(grain == name, F.greatest(start, F.trunc(day, unit)))
    return out.otherwise(start)


def _all_buckets() -> Column:
    """First days, within the gap, of all its buckets in order."""
    start, end, grain = F.col("gap_start"), F.col("gap_end"), F.col("missing_period")
    out = F.when(grain == "Half-Week", F.sequence(start, end, F.expr("interval 2 days")))
    for name, (unit, step) in CALENDAR.items():
        starts = F.sequence(F.trunc(start, unit), end, F.expr(step))
        out = out.when(grain == name, F.transform(starts, lambda d: F.greatest(d, start)))
    return out.otherwise(F.array(start))


def entity_days(rows: DataFrame, markets: Markets) -> DataFrame:
    """Per country, retailer or product, and day: its rows and their earliest load."""
    entities = F.array(
        F.struct(F.lit("retailer").alias("entity_type"), F.col("retailer_name").alias("entity")),
        F.struct(F.lit("product").alias("entity_type"), F.col("prod_key").alias("entity")),
    )
    return (
        rows.where(F.col("sales_date").isNotNull())
        .select(markets.country().alias("country"), F.explode(entities).alias("_e"), "sales_date", "bq_insert_timestamp")
        .select("country", "_e.entity_type", "_e.entity", "sales_date", "bq_insert_timestamp")
        .where(F.col("country").isNotNull() & F.col("entity").isNotNull())
        .groupBy("country", "entity_type", "entity", "sales_date")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("bq_insert_timestamp").alias("_loaded"))
    )


def recheck_gaps(history: DataFrame, rows: DataFrame, markets: Markets) -> DataFrame:
    """Each distinct stored gap with the rows now present in it: their number, their earliest
    load, the first days of the buckets still empty, and whether the gap is open, partly
    closed or closed. Stored gaps that end before they start are left out.

    Sales rows are first reduced to one row per entity and day. Gaps meet them month by month
    in an equi-join, so a gap is only paired with the days of the months it touches.
    """
    gaps = history.select(*RECHECK_KEY).where(F.col("gap_start") <= F.col("gap_end")).distinct()
    months = F.sequence(month_start(F.col("gap_start")), F.col("gap_end"), F.expr("interval 1 month"))
    g = gaps.withColumn("_month", F.explode(months)).alias("g")
    d = entity_days(rows, markets).withColumn("_month", month_start(F.col("sales_date"))).alias("d")
    same = [F.col(f"g.{c}") == F.col(f"d.{c}") for c in ("country", "entity_type", "entity", "_month")]
    within = F.col("d.sales_date").between(F.col("g.gap_start"), F.col("g.gap_end"))
    filled = (
        g.join(d, [*same, within], "left")
        .select(*[f"g.{c}" for c in RECHECK_KEY], "_rows", "_loaded", "sales_date")
        .groupBy(*RECHECK_KEY)
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("filled_rows"),
            F.min("_loaded").alias("first_filled"),
            F.collect_set(F.when(F.col("sales_date").isNotNull(), _bucket_of(F.col("sales_date")))).alias("_filled"),
        )
    )
    return filled.withColumn("open_buckets", F.array_except(_all_buckets(), "_filled")).select(
        *RECHECK_KEY,
        "filled_rows",
        "first_filled",
        "open_buckets",
        F.when(F.size("_filled") == 0, "open")
        .when(F.size("open_buckets") == 0, "closed")
        .otherwise("partly closed")
        .alias("status"),
    )


def without_filled_buckets(history: DataFrame, rechecked: DataFrame) -> DataFrame:
    """The gap history after a recheck: closed gaps are gone, and of a partly closed gap each
    bucket still empty is a gap of its own. Other gaps stay as they are."""
    stored = history.select(*GAP_COLUMNS).distinct().join(
        rechecked.select(*RECHECK_KEY, "open_buckets", "status"), RECHECK_KEY, "left"
    )
    partly = F.col("status") == "partly closed"
    untouched = stored.where(F.coalesce(F.col("status"), F.lit("open")) == "open").select(*GAP_COLUMNS)
    start, grain = F.col("_start"), F.col("missing_period")
    last = F.when(grain == "Half-Week", F.date_add(start, 1))
    for name, (unit, step) in CALENDAR.items():
        last = last.when(grain == name, F.date_sub((F.trunc(start, unit) + F.expr(step)).cast("date"), 1))
    split = (
        stored.where(partly)
        .withColumn("_start", F.explode("open_buckets"))
        .withColumn("gap_end", F.least(F.col("gap_end"), last))
        .withColumn("gap_start", start)
    )
    p_start, p_end = reported_period(grain, F.col("gap_start"), F.col("gap_end"))
    split = (
        split.withColumn("period_start_date", p_start)
        .withColumn("period_end_date", p_end)
        .withColumn("days_missing", (F.datediff("period_end_date", "period_start_date") + 1).cast("int"))
        .select(*GAP_COLUMNS)
        .distinct()
    )
    return untouched.unionByName(split)


# Reference SQL (DuckDB): every day of every gap is listed and looked up.
GAP_RECHECK_SQL = f"""
WITH g AS (SELECT DISTINCT country, entity_type, entity, missing_period, gap_start, gap_end
           FROM gap_history WHERE gap_start <= gap_end),
r AS (
  SELECT mc.market_name AS country, e.entity_type, e.entity, s.sales_date, count(*) AS n,
         min(s.bq_insert_timestamp) AS loaded
  FROM {SALES} s JOIN market_config mc ON mc.market_code = s.market,
       LATERAL (SELECT 'retailer' AS entity_type, s.retailer_name AS entity
                UNION ALL SELECT 'product', s.prod_key) e
  GROUP BY ALL
),
days AS (SELECT *, CAST(unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS DATE) AS day FROM g),
b AS (
  SELECT days.*, r.n, r.loaded,
    CASE missing_period
      WHEN 'Half-Week' THEN gap_start + CAST(datediff('day', gap_start, day) // 2 * 2 AS INTEGER)
      WHEN 'Week' THEN greatest(gap_start, CAST(date_trunc('week', day) AS DATE))
      WHEN 'Month' THEN greatest(gap_start, CAST(date_trunc('month', day) AS DATE))
      WHEN 'Quarter' THEN greatest(gap_start, CAST(date_trunc('quarter', day) AS DATE))
      WHEN 'Year' THEN greatest(gap_start, CAST(date_trunc('year', day) AS DATE))
      ELSE gap_start END AS bucket
  FROM days LEFT JOIN r ON r.country = days.country AND r.entity_type = days.entity_type
    AND r.entity = days.entity AND r.sales_date = days.day
),
per AS (
  SELECT country, entity_type, entity, missing_period, gap_start, gap_end, bucket,
         coalesce(sum(n), 0) AS n, min(loaded) AS loaded
  FROM b GROUP BY ALL
)
SELECT country, entity_type, entity, missing_period, gap_start, gap_end, CAST(sum(n) AS BIGINT) AS filled_rows,
       min(loaded) AS first_filled,
       coalesce(list(bucket ORDER BY bucket) FILTER (WHERE n = 0), []) AS open_buckets,
       CASE WHEN sum(n) = 0 THEN 'open' WHEN bool_and(n > 0) THEN 'closed' ELSE 'partly closed' END AS status
FROM per GROUP BY country, entity_type, entity, missing_period, gap_start, gap_end
"""
