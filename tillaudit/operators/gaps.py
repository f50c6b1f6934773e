"""Reporting gaps: calendar buckets with no rows for a retailer or product between its
first and last sales date, at week, half-week, month, quarter and year grain, and the
merge of new gaps into the stored gap history.

Only the holes between occupied buckets are generated, never a full calendar join. The
rows are first reduced to distinct (market, entity, date) with a map-side aggregate;
an entity has at most one row per calendar day after that, so no later step can gather
an unbounded group into one task, however hot the entity is in the sales rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import WEEK_ORIGIN, month_index, week_index
from ..schema import GAP_COLUMNS
from ..session import materialize, stored_as_parquet
from ..sources.config import Markets

GAPS_PER_TASK = 1_000_000

GRAINS = ("Week", "Half-Week", "Month", "Quarter", "Year")

RETAILER = {"entity_type": "retailer", "error_type": "Missing Retailer Error", "columns": "retailer_name"}
PRODUCT = {"entity_type": "product", "error_type": "Missing Product Error", "columns": "product_name"}


def _bucket_indexes(d: Column, first: Column) -> Column:
    m = month_index(d)
    return F.array(
        F.struct(F.lit("Week").alias("grain"), week_index(d).cast("long").alias("idx")),
        F.struct(F.lit("Half-Week").alias("grain"), F.floor(F.datediff(d, first) / 2).cast("long").alias("idx")),
        F.struct(F.lit("Month").alias("grain"), m.cast("long").alias("idx")),
        F.struct(F.lit("Quarter").alias("grain"), F.floor(m / 3).cast("long").alias("idx")),
        F.struct(F.lit("Year").alias("grain"), F.year(d).cast("long").alias("idx")),
    )


def _bucket_bounds(grain: Column, idx: Column, first: Column) -> tuple[Column, Column]:
    """First and last day of bucket ``idx`` of a grain."""
    month_start = F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
    quarter_start = F.make_date(F.floor(idx / 4).cast("int"), ((idx % 4) * 3 + 1).cast("int"), F.lit(1))
    week_start = F.date_add(F.lit(WEEK_ORIGIN), (idx * 7).cast("int"))
    half_start = F.date_add(first, (idx * 2).cast("int"))
    year_start = F.make_date(idx.cast("int"), F.lit(1), F.lit(1))
    start = (
        F.when(grain == "Week", week_start)
        .when(grain == "Half-Week", half_start)
        .when(grain == "Month", month_start)
        .when(grain == "Quarter", quarter_start)
        .otherwise(year_start)
    )
    end = (
        F.when(grain == "Week", F.date_add(week_start, 6))
        .when(grain == "Half-Week", F.date_add(half_start, 1))
        .when(grain == "Month", F.last_day(month_start))
        .when(grain == "Quarter", F.last_day(F.add_months(quarter_start, 2)))
        .otherwise(F.make_date(idx.cast("int"), F.lit(12), F.lit(31)))
    )
    return start, end


def reported_period(grain: Column, gap_start: Column, gap_end: Column) -> tuple[Column, Column]:
    """The bucket as the audit reports it: labelled by its last day (one period late),
    except half-weeks, which are labelled by their first day."""
    start = F.when(grain == "Half-Week", gap_start).otherwise(gap_end)
    end = (
        F.when(grain == "Week", F.date_add(gap_end, 7))
        .when(grain == "Half-Week", F.date_add(gap_start, 3))
        .when(grain == "Month", F.last_day(F.add_months(gap_start, 1)))
        .when(grain == "Quarter", F.last_day(F.add_months(gap_start, 5)))
        .otherwise(F.last_day(F.add_months(gap_start, 23)))
    )
    return start, end


def gap_stretches(
    rows: DataFrame, entity: str, markets: Markets, labels: dict[str, str], scope: tuple[str, ...] = ()
) -> DataFrame:
    """Every stretch of empty buckets of every grain within each entity's span, by the numbers
    of its first and last bucket. None comes twice, and they are far fewer than the buckets.
    ``scope`` columns split a market's rows into separately audited batches and are carried to
    the output."""
    key = ["country", *scope, "entity"]
    dates = (
        rows.where(F.col("sales_date").isNotNull() & F.col(entity).isNotNull() & F.col("market").isin(*markets.codes))
        .select(markets.country().alias("country"), *scope, F.col(entity).alias("entity"), "sales_date")
        .distinct()
    )
    span = Window.partitionBy(*key)
    dated = dates.withColumn("first_date", F.min("sales_date").over(span))
    buckets = dated.select(
        *key, "first_date", F.explode(_bucket_indexes(F.col("sales_date"), F.col("first_date"))).alias("b")
    ).select(*key, "first_date", "b.grain", "b.idx").distinct()
    seq = Window.partitionBy(*key, "grain").orderBy("idx")
    return (
        buckets.withColumn("next_idx", F.lead("idx").over(seq))
        .where(F.col("next_idx") > F.col("idx") + 1)
        .select(
            *key,
            F.col("grain").alias("missing_period"),
            "first_date",
            (F.col("idx") + 1).alias("from_idx"),
            (F.col("next_idx") - 1).alias("to_idx"),
            *[F.lit(text).alias(name) for name, text in labels.items()],
        )
    )


def list_gaps(stretches: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """The empty buckets of the stretches, one row per bucket."""
    grain = F.col("missing_period")
    buckets = stretches.select("*", F.explode(F.sequence("from_idx", "to_idx")).alias("idx"))
    gap_start, gap_end = _bucket_bounds(grain, F.col("idx"), F.col("first_date"))
    holes = buckets.select("*", gap_start.alias("gap_start"), gap_end.alias("gap_end"))
    p_start, p_end = reported_period(grain, F.col("gap_start"), F.col("gap_end"))
    days = (F.datediff("period_end_date", "period_start_date") + 1).cast("int").alias("days_missing")
    return (
        holes.select("*", p_start.alias("period_start_date"), p_end.alias("period_end_date"))
        .select("*", days)
        .select(*GAP_COLUMNS, *scope)
    )


def retailer_stretches(rows: DataFrame, markets: Markets, scope: tuple[str, ...] = ()) -> DataFrame:
    return gap_stretches(rows, "retailer_name", markets, RETAILER, scope)


def product_stretches(rows: DataFrame, markets: Markets, scope: tuple[str, ...] = ()) -> DataFrame:
    return gap_stretches(rows, "prod_key", markets, PRODUCT, scope)


def retailer_gaps(rows: DataFrame, markets: Markets, scope: tuple[str, ...] = ()) -> DataFrame:
    return list_gaps(retailer_stretches(rows, markets, scope), scope)


def product_gaps(rows: DataFrame, markets: Markets, scope: tuple[str, ...] = ()) -> DataFrame:
    return list_gaps(product_stretches(rows, markets, scope), scope)


GAP_KEY = ["country", "entity_type", "entity", "missing_period"]


def merge_gap_history(
    history: DataFrame, new_gaps: DataFrame, cut_lineage: bool = True, batch: str | None = None,
    stretches: bool = False,
) -> DataFrame:
    """Merge new gaps into the stored history, per country, entity type, entity and grain.

    1. New gaps lying within a stored gap are dropped.
    2. The rest form runs of adjacent buckets.
    3. A run starting the day after a stored gap ends extends that gap.
    4. Other new gaps are added, one row per bucket.

    With ``batch``, the new gaps come from consecutive audit batches (the column orders
    them, and gaps of different batches do not overlap in time), and the result is the
    one merging them batch after batch would give: runs do not cross batches, a run that
    continues the previous batch's gap extends that gap, and chains of such runs keep
    extending it. Without ``batch`` every run is its own chain, which is the merge above.

    Coverage, runs and chains come from running windows over the sorted gaps of one
    entity and grain, so no stored gap is ever paired with every new one. New gaps of an
    entity and grain without history are added as they are and take no part in this. The
    new gaps, the distinct history and the runs are read several times, so they are stored
    once instead of being recomputed from the sales rows; callers whose inputs are already
    stored pass ``cut_lineage=False``. With ``stretches``, the new
    gaps are given as ``gap_stretches`` finds them: those are stored and compared with the
    history's entities, and the many gaps they stand for are listed only afterwards.
    Merging the output again with the same new gaps changes nothing.
    """
    keep = materialize if cut_lineage else (lambda df: df)
    hist = keep(history.select(*GAP_COLUMNS).distinct())
    order_col = batch or "_batch"
    unseen = None
    if stretches:
        found = stored_as_parquet(new_gaps, "gap-stretches")
        known = hist.select(*GAP_KEY).distinct()
        n_gaps = found.agg(F.sum(F.col("to_idx") - F.col("from_idx") + 1)).first()[0] or 0
        unseen = list_gaps(found.join(known, GAP_KEY, "left_anti").repartition(n_gaps // GAPS_PER_TASK + 1))
        new = list_gaps(found.join(known, GAP_KEY, "left_semi")).withColumn(order_col, F.lit(0))
    else:
        new = new_gaps.select(*GAP_COLUMNS, (F.col(batch) if batch else F.lit(0)).alias(order_col)).distinct()
        if not batch:  # gaps of consecutive batches can extend each other, with or without history
            new = stored_as_parquet(new, "new-gaps") if cut_lineage else new
            known = hist.select(*GAP_KEY).distinct()
            unseen = new.join(known, GAP_KEY, "left_anti").select(*GAP_COLUMNS)
            new = new.join(known, GAP_KEY, "left_semi")

    # 1. Coverage: the latest stored end among stored gaps starting no later.
    tagged = hist.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)), allowMissingColumns=True)
    upto = (
        Window.partitionBy(*GAP_KEY)
        .orderBy("gap_start", "_new")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    covered = F.max(F.when(F.col("_new") == 0, F.col("gap_end"))).over(upto)
    remaining = (
        tagged.withColumn("_covered_to", covered)
        .where((F.col("_new") == 1) & ~F.coalesce(F.col("_covered_to") >= F.col("gap_end"), F.lit(False)))
        .drop("_new", "_covered_to")
    )

    # 2. Runs of adjacent buckets within one batch.
    order = Window.partitionBy(*GAP_KEY).orderBy("gap_start", "gap_end")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts_run = F.coalesce(
        (F.col("gap_start") != F.date_add(F.lag("gap_end").over(order), 1))
        | (F.col(order_col) != F.lag(order_col).over(order)),
        F.lit(True),
    )
    runs = keep(
        remaining.withColumn("_starts", starts_run.cast("int")).withColumn("_run", F.sum("_starts").over(running))
    )
    run_bounds = runs.groupBy(*GAP_KEY, "_run").agg(
        F.min("gap_start").alias("_run_start"),
        F.max(F.struct("gap_end", "period_end_date")).alias("_last"),
    )

    # 3. Chains: runs each starting the day after the previous run ends.
    by_start = Window.partitionBy(*GAP_KEY).orderBy("_run_start")
    starts_chain = F.coalesce(
        F.col("_run_start") != F.date_add(F.lag("_last.gap_end").over(by_start), 1), F.lit(True)
    )
    chained = run_bounds.withColumn("_chain", F.sum(starts_chain.cast("int")).over(
        by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chains = chained.groupBy(*GAP_KEY, "_chain").agg(
        F.min(F.struct("_run_start", "_run", "_last")).alias("_head"),
        F.max("_last").alias("_end"),
        F.count(F.lit(1)).alias("_runs"),
    )

    # A chain whose head starts the day after a stored gap ends extends that gap.
    h = hist.alias("h")
    c = chains.alias("c")
    link = [F.col(f"h.{k}") == F.col(f"c.{k}") for k in GAP_KEY] + [
        F.col("c._head._run_start") == F.date_add(F.col("h.gap_end"), 1)
    ]
    extensions = h.join(c, link, "inner").select(
        *[F.col(f"h.{k}") for k in GAP_KEY],
        F.col("h.gap_start").alias("_h_start"),
        F.col("h.gap_end").alias("_h_end"),
        F.col("h.period_start_date").alias("_h_pstart"),
        F.col("c._chain").alias("_chain"),
        F.col("c._end.gap_end").alias("_new_end"),
        F.col("c._end.period_end_date").alias("_new_pend"),
    )
    ext_by_hist = extensions.groupBy(*GAP_KEY, "_h_start", "_h_end", "_h_pstart").agg(
        F.max(F.struct("_new_end", "_new_pend")).alias("_ext")
    )
    merged_hist = _extend(
        hist,
        ext_by_hist.withColumnRenamed("_h_start", "gap_start")
        .withColumnRenamed("_h_end", "gap_end")
        .withColumnRenamed("_h_pstart", "period_start_date"),
        [*GAP_KEY, "gap_start", "gap_end", "period_start_date"],
    )

    # 4. Other chains: the head run's gaps are added; later runs extend its last gap.
    used = extensions.select(*GAP_KEY, "_chain").distinct()
    free = chains.join(used, [*GAP_KEY, "_chain"], "left_anti")
    head_rows = runs.join(
        free.select(
            *GAP_KEY,
            F.col("_head._run").alias("_run"),
            F.col("_head._last.gap_end").alias("_head_end"),
            "_end",
            "_runs",
        ),
        [*GAP_KEY, "_run"],
    )
    tail = F.col("_tail")
    added = (
        head_rows.withColumn("_tail", (F.col("gap_end") == F.col("_head_end")) & (F.col("_runs") > 1))
        .withColumn("gap_end", F.when(tail, F.col("_end.gap_end")).otherwise(F.col("gap_end")))
        .withColumn("period_end_date", F.when(tail, F.col("_end.period_end_date")).otherwise(F.col("period_end_date")))
        .withColumn(
            "days_missing",
            F.when(tail, (F.datediff("period_end_date", "period_start_date") + 1).cast("int")).otherwise(
                F.col("days_missing")
            ),
        )
        .select(*GAP_COLUMNS)
    )
    # Stored rows are distinct and added rows are new buckets no stored row covers, so
    # only extended stored rows can coincide (two stored rows differing only in their old
    # end); just those are de-duplicated.
    merged = merged_hist.unionByName(added)
    return merged if unseen is None else merged.unionByName(unseen)


def _extend(hist: DataFrame, ext: DataFrame, on: list[str]) -> DataFrame:
    """Stored gaps with their extension applied: new end, new reported end, day count;
    extended rows that end up identical are kept once."""
    joined = hist.join(ext, on, "left")
    untouched = joined.where(F.col("_ext").isNull()).select(*GAP_COLUMNS)
    extended = (
        joined.where(F.col("_ext").isNotNull())
        .withColumn("gap_end", F.coalesce(F.col("_ext._new_end"), F.col("gap_end")))
        .withColumn("period_end_date", F.coalesce(F.col("_ext._new_pend"), F.col("period_end_date")))
        .withColumn(
            "days_missing",
            F.when(
                F.col("_ext").isNotNull(), (F.datediff("period_end_date", "period_start_date") + 1).cast("int")
            ).otherwise(F.col("days_missing")),
        )
        .select(*GAP_COLUMNS)
        .distinct()
    )
    return untouched.unionByName(extended)


# Reference SQL of the gap queries (DuckDB). Unlike the Spark plan, it enumerates every
# bucket of each entity's span and removes the occupied ones.
def _gaps_sql(entity: str, labels: dict[str, str]) -> str:
    return f"""
WITH s AS (SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month),
d AS (SELECT DISTINCT mc.market_name AS country, s.{entity} AS entity, s.sales_date
      FROM s JOIN market_config mc ON mc.market_code = s.market
      WHERE s.sales_date IS NOT NULL AND s.{entity} IS NOT NULL),
f AS (SELECT *, min(sales_date) OVER (PARTITION BY country, entity) AS first_date FROM d),
g AS (SELECT * FROM (VALUES ('Week'), ('Half-Week'), ('Month'), ('Quarter'), ('Year')) t(grain)),
occ AS (
  SELECT DISTINCT country, entity, first_date, grain,
    CASE grain
      WHEN 'Week' THEN CAST(floor(datediff('day', DATE '1970-01-05', sales_date) / 7) AS BIGINT)
      WHEN 'Half-Week' THEN CAST(floor(datediff('day', first_date, sales_date) / 2) AS BIGINT)
      WHEN 'Month' THEN year(sales_date) * 12 + month(sales_date) - 1
      WHEN 'Quarter' THEN CAST(floor((year(sales_date) * 12 + month(sales_date) - 1) / 3) AS BIGINT)
      ELSE year(sales_date) END AS idx
  FROM f, g
),
span AS (SELECT country, entity, first_date, grain, min(idx) AS lo, max(idx) AS hi FROM occ GROUP BY ALL),
every AS (SELECT country, entity, first_date, grain, unnest(generate_series(lo, hi)) AS idx FROM span),
holes AS (SELECT * FROM every e WHERE NOT EXISTS (
  SELECT 1 FROM occ o WHERE o.country = e.country AND o.entity = e.entity AND o.grain = e.grain AND o.idx = e.idx)),
b AS (
  SELECT country, entity, grain,
    CASE grain
      WHEN 'Week' THEN DATE '1970-01-05' + CAST(idx * 7 AS INTEGER)
      WHEN 'Half-Week' THEN first_date + CAST(idx * 2 AS INTEGER)
      WHEN 'Month' THEN make_date(CAST(idx // 12 AS INTEGER), CAST(idx % 12 + 1 AS INTEGER), 1)
      WHEN 'Quarter' THEN make_date(CAST(idx // 4 AS INTEGER), CAST((idx % 4) * 3 + 1 AS INTEGER), 1)
      ELSE make_date(CAST(idx AS INTEGER), 1, 1) END AS gap_start
  FROM holes
),
e AS (
  SELECT *, CAST(CASE grain
      WHEN 'Week' THEN gap_start + 6
      WHEN 'Half-Week' THEN gap_start + 1
      WHEN 'Month' THEN last_day(gap_start)
      WHEN 'Quarter' THEN last_day(gap_start + INTERVAL 2 MONTH)
      ELSE make_date(year(gap_start), 12, 31) END AS DATE) AS gap_end
  FROM b
),
r AS (
  SELECT *, CASE WHEN grain = 'Half-Week' THEN gap_start ELSE gap_end END AS period_start_date,
    CAST(CASE grain
      WHEN 'Week' THEN gap_end + 7
      WHEN 'Half-Week' THEN gap_start + 3
      WHEN 'Month' THEN last_day(gap_start + INTERVAL 1 MONTH)
      WHEN 'Quarter' THEN last_day(gap_start + INTERVAL 5 MONTH)
      ELSE make_date(year(gap_start) + 1, 12, 31) END AS DATE) AS period_end_date
  FROM e
)
SELECT country, '{labels["entity_type"]}' AS entity_type, entity, grain AS missing_period,
       period_start_date, period_end_date,
       CAST(datediff('day', period_start_date, period_end_date) + 1 AS INTEGER) AS days_missing,
       '{labels["error_type"]}' AS error_type, '{labels["columns"]}' AS columns, gap_start, gap_end
FROM r
"""


RETAILER_GAPS_SQL = _gaps_sql("retailer_name", RETAILER)
PRODUCT_GAPS_SQL = _gaps_sql("prod_key", PRODUCT)


def merge_sql(new_gaps_sql: str) -> str:
    """Reference SQL of the history merge of ``new_gaps_sql`` into ``gap_history``."""
    cols = ", ".join(GAP_COLUMNS)
    key = "country, entity_type, entity, missing_period"
    return f"""
WITH hist AS (SELECT DISTINCT {cols} FROM gap_history),
new AS (SELECT DISTINCT {cols} FROM ({new_gaps_sql})),
remaining AS (
  SELECT * FROM new n WHERE NOT EXISTS (
    SELECT 1 FROM hist h WHERE h.country = n.country AND h.entity_type = n.entity_type AND h.entity = n.entity
      AND h.missing_period = n.missing_period AND h.gap_start <= n.gap_start AND n.gap_end <= h.gap_end)
),
marked AS (
  SELECT *, CASE WHEN gap_start = lag(gap_end) OVER w + 1 THEN 0 ELSE 1 END AS starts
  FROM remaining WINDOW w AS (PARTITION BY {key} ORDER BY gap_start, gap_end)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY {key} ORDER BY gap_start, gap_end
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked
),
bounds AS (
  SELECT {key}, run, min(gap_start) AS run_start, arg_max(gap_end, gap_start) AS run_end,
         arg_max(period_end_date, gap_start) AS run_pend
  FROM runs GROUP BY {key}, run
),
links AS (
  SELECT h.country, h.entity_type, h.entity, h.missing_period, h.gap_start, h.gap_end, h.period_start_date,
         max(b.run_end) AS new_end, arg_max(b.run_pend, b.run_end) AS new_pend
  FROM hist h JOIN bounds b ON b.country = h.country AND b.entity_type = h.entity_type AND b.entity = h.entity
   AND b.missing_period = h.missing_period AND b.run_start = h.gap_end + 1
  GROUP BY ALL
),
used AS (
  SELECT DISTINCT b.country, b.entity_type, b.entity, b.missing_period, b.run
  FROM bounds b JOIN hist h ON b.country = h.country AND b.entity_type = h.entity_type AND b.entity = h.entity
   AND b.missing_period = h.missing_period AND b.run_start = h.gap_end + 1
)
SELECT DISTINCT h.country, h.entity_type, h.entity, h.missing_period, h.period_start_date,
       coalesce(l.new_pend, h.period_end_date) AS period_end_date,
       CASE WHEN l.new_end IS NULL THEN h.days_missing
            ELSE CAST(datediff('day', h.period_start_date, l.new_pend) + 1 AS INTEGER) END AS days_missing,
       h.error_type, h.columns, h.gap_start, coalesce(l.new_end, h.gap_end) AS gap_end
FROM hist h LEFT JOIN links l ON l.country = h.country AND l.entity_type = h.entity_type AND l.entity = h.entity
 AND l.missing_period = h.missing_period AND l.gap_start = h.gap_start AND l.gap_end = h.gap_end
 AND l.period_start_date = h.period_start_date
UNION
SELECT {cols} FROM runs r WHERE NOT EXISTS (
  SELECT 1 FROM used u WHERE u.country = r.country AND u.entity_type = r.entity_type AND u.entity = r.entity
    AND u.missing_period = r.missing_period AND u.run = r.run)
"""


MERGED_GAP_HISTORY_SQL = merge_sql(f"SELECT * FROM ({RETAILER_GAPS_SQL}) UNION ALL SELECT * FROM ({PRODUCT_GAPS_SQL})")
