"""Replaying the full audit month by month from each market's first sales date.

Window k of a market covers its k-th calendar month: the first window starts on the
market's first sales date, every later one on the previous window's end day (the
boundary day is read again, as the watermark audit does), and the last ends at the
market's latest sales date or the audit date, whichever is earlier.

Only two steps depend on the months before: the gap-history merge and the watermark.
Everything else is computed for all windows in one pass, with the window id as an extra
grouping column (duplicates, odd-type modes, summaries, dormancy and gaps are formed
within one window's rows), and written once. The gaps of consecutive windows never
overlap in time, so the merge of all windows' gaps ordered by month gives the history a
month-by-month replay leaves (see ``merge_gap_history``'s ``batch``); the watermark then
advances window by window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import gaps as gap_ops
from ..operators import key_checks as kc
from ..operators import row_checks as rc
from ..operators.dormancy import dormant_products, dormant_stores
from ..operators.findings import explode_entries
from ..schema import FINDING_SCHEMA, SUMMARY_SCHEMA
from ..session import materialize, stored_as_parquet
from .audit import (
    DORMANT_TABLE_SCHEMA,
    AuditContext,
    AuditStore,
    _on,
    fused_findings,
    numeric_findings,
    refresh_monthly_totals,
    table_summary,
)
from .sinks import guarded_append

WINDOW = "_window"


def month_windows(sales: DataFrame, codes: list[str], as_of) -> DataFrame:
    """Per market: ``(market, _window, month, lo, hi, _first, _cap)``, one row per window."""
    spans = (
        sales.where(F.col("sales_date").isNotNull() & F.col("market").isin(*codes))
        .groupBy("market")
        .agg(F.min("sales_date").alias("_first"), F.least(F.max("sales_date"), F.lit(as_of)).alias("_cap"))
        .where(F.col("_first") <= F.col("_cap"))
    )
    first_month = F.trunc("_first", "month")
    n = (F.months_between(F.trunc("_cap", "month"), first_month).cast("int") + 1)
    w = spans.select("market", "_first", "_cap", F.explode(F.sequence(F.lit(1), n)).alias(WINDOW))
    month = F.add_months(first_month, F.col(WINDOW) - 1)
    lo = F.when(F.col(WINDOW) == 1, F.col("_first")).otherwise(F.last_day(F.add_months(first_month, F.col(WINDOW) - 2)))
    hi = F.least(F.last_day(month), F.col("_cap"))
    out = w.select("market", WINDOW, month.alias("month"), lo.alias("lo"), hi.alias("hi"), "_first", "_cap")
    return out.where((F.col(WINDOW) == 1) | (F.col("lo") < F.col("_cap")))


def tag_windows(sales: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows of the replay with their window id; a month's last day also belongs to the
    next window, which starts on it."""
    joined = sales.join(F.broadcast(spans.select("market", "_first", "_cap", "_windows")), "market")
    in_range = joined.where(F.col("sales_date").between(F.col("_first"), F.col("_cap")))
    k = (F.months_between(F.trunc("sales_date", "month"), F.trunc("_first", "month")).cast("int") + 1)
    also_next = F.when(
        (F.col("sales_date") == F.last_day("sales_date")) & (F.col("sales_date") < F.col("_cap")) & (k < F.col("_windows")),
        k + 1,
    )
    return in_range.select("*", F.explode(F.array_compact(F.array(k, also_next))).alias(WINDOW)).drop(
        "_first", "_cap", "_windows"
    )


def backfill_by_month(ctx: AuditContext, store: AuditStore) -> DataFrame:
    """Replay the audit of every configured market month by month into ``store``.

    Returns one row per market and window: its bounds and rows.
    """
    spark = ctx.spark
    codes = ctx.markets.codes
    windows = materialize(month_windows(ctx.sales, codes, ctx.as_of_date))
    spans = windows.groupBy("market").agg(
        F.min("_first").alias("_first"), F.max("_cap").alias("_cap"), F.max(WINDOW).alias("_windows")
    )
    tagged = stored_as_parquet(tag_windows(ctx.sales, spans), "replay-rows")
    scope = (WINDOW,)

    # Row findings of every window: fused row-local and odd-type checks, duplicates.
    row_findings = (
        fused_findings(tagged, ctx.rules, ctx.markets, ctx.as_of, scope=scope)
        .unionByName(rc.duplicate_check(tagged, ctx.rules, ctx.markets, scope))
        .distinct()
        .unionByName(numeric_findings(ctx, tagged.select(ctx.markets.country().alias("country")).distinct()))
    )
    retailer_on = [c for c in codes if _on(ctx.rules, c, "Retailer Key")]
    store_on = [c for c in codes if _on(ctx.rules, c, "Store Key")]
    product_on = [c for c in codes if _on(ctx.rules, c, "Product Key")]
    keyed = kc.with_mapped_name(tagged.where(F.col("market").isin(*sorted(set(retailer_on + store_on + product_on)))),
                                ctx.retailer_map)
    key_findings = explode_entries(keyed, ctx.markets, kc.key_entries(retailer_on, store_on, product_on)).distinct()
    summary = table_summary(ctx, tagged, codes, windows.select("market", WINDOW)).drop(WINDOW)
    store_on_d = [c for c in codes if _on(ctx.rules, c, "Dormant Store")]
    product_on_d = [c for c in codes if _on(ctx.rules, c, "Dormant Product")]
    d_stores = dormant_stores(tagged.where(F.col("market").isin(*store_on_d)), ctx.markets, scope=scope)
    d_products = dormant_products(tagged.where(F.col("market").isin(*product_on_d)), ctx.markets, scope=scope)
    dcols = DORMANT_TABLE_SCHEMA.fieldNames()
    results = {
        "summary": (summary, SUMMARY_SCHEMA),
        "row_findings": (row_findings, FINDING_SCHEMA),
        "key_findings": (key_findings, FINDING_SCHEMA),
        "dormant_stores": (d_stores.withColumnRenamed("retailer_store_id", "entity").select(*dcols).distinct(),
                           DORMANT_TABLE_SCHEMA),
        "dormant_products": (d_products.withColumnRenamed("prod_key", "entity").select(*dcols).distinct(),
                             DORMANT_TABLE_SCHEMA),
    }
    for table, (rows, schema) in results.items():
        guarded_append(spark, rows, store.table(table), schema)

    # Gaps of every window, then the history merged month by month.
    retailer_on_g = [c for c in codes if _on(ctx.rules, c, "Missing Retailer")]
    product_on_g = [c for c in codes if _on(ctx.rules, c, "Missing Product")]
    new = (
        gap_ops.retailer_gaps(tagged.where(F.col("market").isin(*retailer_on_g)), ctx.markets, scope)
        .unionByName(gap_ops.product_gaps(tagged.where(F.col("market").isin(*product_on_g)), ctx.markets, scope))
    )
    country_of = windows.select("market", WINDOW, "month").join(
        ctx.market_config.select(F.col("market_code").alias("market"), F.col("market_name").alias("country")), "market"
    )
    new = materialize(new.join(country_of, ["country", WINDOW]).drop("market"))
    months = [r["month"] for r in windows.select("month").distinct().orderBy("month").collect()]

    # The history as merging month after month leaves it, in one pass.
    store.seed(ctx)
    stored = store.gap_history("retailer").read_or_empty().unionByName(store.gap_history("product").read_or_empty())
    final = materialize(gap_ops.merge_gap_history(stored, new, batch="month"))
    for et in ("retailer", "product"):
        store.gap_history(et).write(final.where(F.col("entity_type") == et), partition_by=["country"])

    refresh_monthly_totals(ctx, codes, store.table("monthly_totals"))

    # The watermark moves window by window, after the results above are written.
    wm_table = store.watermarks()
    for month in months:
        bounds = windows.where(F.col("month") == F.lit(month)).select("market", F.col("hi").alias("_hi"))
        wm_table.write(
            wm_table.read()
            .join(bounds, "market", "full_outer")
            .select("market", F.coalesce(F.col("_hi"), F.col("latest_date")).alias("latest_date"))
        )

    counts = tagged.groupBy("market", WINDOW).agg(F.count(F.lit(1)).alias("rows"))
    return (
        windows.join(counts, ["market", WINDOW], "left")
        .select(
            "market",
            F.col(WINDOW).cast("int").alias("run"),
            "month",
            "lo",
            "hi",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )
