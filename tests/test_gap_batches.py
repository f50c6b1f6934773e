"""Merging gaps of ordered batches in one pass equals merging them batch after batch."""
# The gaps below are made up for the test.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillaudit.operators import gaps
from tillaudit.schema import GAP_COLUMNS
from tillaudit.sources.config import Market, Markets

from .builders import sales

SCHEMA = (
    "country string, entity_type string, entity string, missing_period string, period_start_date date, "
    "period_end_date date, days_missing int, error_type string, columns string, gap_start date, gap_end date, "
    "batch int"
)


def week(entity: str, monday: str, batch: int):
    start = dt.date.fromisoformat(monday)
    end = start + dt.timedelta(days=6)
    return ("Thailand", "product", entity, "Week", end, end + dt.timedelta(days=7), 8, "Missing Product Error",
            "product_name", start, end, batch)


def rows(df):
    return sorted(tuple(r) for r in df.select(*GAP_COLUMNS).collect())


def sequential(history, new):
    batches = sorted(r["batch"] for r in new.select("batch").distinct().collect())
    for b in batches:
        history = gaps.merge_gap_history(history, new.where(F.col("batch") == b).drop("batch"))
    return history


def test_one_pass_equals_batch_after_batch(spark):
    new = spark.createDataFrame(
        [
            # P: a run in batch 1, continued by runs in batches 2 and 3.
            week("P", "2024-01-08", 1), week("P", "2024-01-15", 1),
            week("P", "2024-01-22", 2), week("P", "2024-02-05", 2),
            week("P", "2024-02-12", 3),
            # Q: continues a stored gap, then a later batch continues it again.
            week("Q", "2024-01-08", 1), week("Q", "2024-01-15", 2),
            # R: one gap covered by the stored history, one free.
            week("R", "2024-01-08", 1), week("R", "2024-03-04", 3),
        ],
        SCHEMA,
    )
    stored = spark.createDataFrame([week("Q", "2024-01-01", 0), week("R", "2024-01-08", 0)], SCHEMA).drop("batch")
    one_pass = gaps.merge_gap_history(stored, new, batch="batch")
    assert rows(one_pass) == rows(sequential(stored, new))
    # The chain of P: first gap kept, second extended over the later batches' runs.
    p = [r for r in rows(one_pass) if r[2] == "P"]
    assert [(r[9].isoformat(), r[10].isoformat()) for r in p] == [
        ("2024-01-08", "2024-01-14"), ("2024-01-15", "2024-01-28"), ("2024-02-05", "2024-02-18")
    ]


def test_replay_windows_merge_like_a_month_by_month_run(spark):
    """On real rows: gaps of the first replay months, merged in one pass or month by month."""
    from tillaudit.jobs import context
    from tillaudit.plans.backfill import WINDOW, month_windows, tag_windows

    from .conftest import data_root

    ctx = context(spark, data_root("sf0.01"))
    windows = month_windows(ctx.sales, ctx.markets.codes, ctx.as_of_date).cache()
    spans = windows.groupBy("market").agg(
        F.min("_first").alias("_first"), F.max("_cap").alias("_cap"), F.max(WINDOW).alias("_windows")
    )
    tagged = tag_windows(ctx.sales, spans).where(F.col(WINDOW) <= 8)
    new = gaps.product_gaps(tagged, ctx.markets, (WINDOW,)).withColumnRenamed(WINDOW, "batch").cache()
    stored = ctx.gap_history.where(F.col("entity_type") == "product").select(*GAP_COLUMNS)
    assert new.count() > 0
    assert rows(gaps.merge_gap_history(stored, new, batch="batch")) == rows(sequential(stored, new))


def test_found_gaps_are_merged_without_moving_them(spark):
    """Markets of one country share their products' gaps, so no gap comes twice; and where the
    history is too long for a broadcast, stretches of gaps are dealt out, not single gaps."""
    markets = Markets({m: Market(m, "Thailand", "WK", ()) for m in ("TH", "T2")})
    days = [dt.date(2024, 1, 1), dt.date(2024, 6, 3)]
    feed = sales(spark, [{"market": m, "prod_key": p, "sales_date": d} for m in ("TH", "T2") for p in "PQ" for d in days])
    plain = gaps.product_gaps(feed, markets)
    assert plain.count() == plain.distinct().count() > 0
    stored = spark.createDataFrame([week("Q", "2024-01-01", 0), week("Q", "2024-03-04", 0)], SCHEMA).drop("batch")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = gaps.product_stretches(feed, markets)
        merged = gaps.merge_gap_history(stored, found, stretches=True)
        plan = merged._jdf.queryExecution().optimizedPlan().toString().split("\n")
        listed = next(i for i, line in enumerate(plan) if "Generate explode(sequence(" in line)
        above, depth = [], plan[listed].index("Generate")
        for line in reversed(plan[:listed]):
            at = len(line) - len(line.lstrip(" :+-"))
            if at < depth:
                above.append(line.strip(" :+-"))
                depth = at
        assert above and not [line for line in above if line.startswith(("Join", "Aggregate"))]
        assert rows(merged) == rows(gaps.merge_gap_history(stored, plain))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
