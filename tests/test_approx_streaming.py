"""Approximate statistics within their bounds, streaming results equal to batch ones,
and the split and window properties of quarantine and backlog catch-up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillaudit import jobs
from tillaudit.operators import analytics
from tillaudit.plans import audit
from tillaudit.schema import FINDING_COLUMNS
from tillaudit.session import new_work_dir
from tillaudit.streaming import jobs as stream_jobs

from .conftest import canonical, data_root

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def ctx(spark):
    return jobs.context(spark, data_root(ROOT))


def test_distinct_products_within_five_percent(spark, ctx):
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_products(spark, data_root(ROOT)).collect()}
    exact = ctx.sales.where("retailer_id is not null").groupBy("market", "retailer_id").agg(
        F.countDistinct("prod_key").alias("n"))
    for r in exact.collect():
        assert abs(est[(r[0], r[1])] - r[2]) <= 0.05 * max(r[2], 1)


def test_column_cardinality_within_five_percent(spark, ctx):
    est = {r[0]: r[1] for r in jobs.approx_column_cardinality(spark, data_root(ROOT)).collect()}
    exact = ctx.sales.agg(*[F.countDistinct(c).alias(c) for c in ctx.sales.columns]).first().asDict()
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * max(n, 1), c


def test_quantiles_lie_between_neighbouring_exact_quantiles(spark, ctx):
    got = {(r["market"], r["retailer_id"]): r for r in jobs.approx_amount_quantiles(spark, data_root(ROOT)).collect()}
    amounts = (
        ctx.sales.where("retailer_id is not null and pos_sales_amt is not null")
        .groupBy("market", "retailer_id")
        .agg(F.sort_array(F.collect_list(F.col("pos_sales_amt").cast("double"))).alias("v"))
    )

    def exact(values, q):
        need = q * len(values)
        for i, v in enumerate(values):
            if i + 1 >= need:
                return v
        return values[-1]

    for r in amounts.collect():
        row = got[(r["market"], r["retailer_id"])]
        assert row["rows"] == len(r["v"])
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            assert exact(r["v"], max(q - 0.01, 0)) <= row[name] <= exact(r["v"], min(q + 0.01, 1))


def test_heavy_stores_bounds(spark, ctx):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_stores(spark, data_root(ROOT)).collect()}
    totals = {r[0]: r[1] for r in ctx.sales.groupBy("market").count().collect()}
    for r in ctx.sales.where("retailer_store_id is not null").groupBy("market", "retailer_store_id").count().collect():
        share = r[2] / totals[r[0]]
        key = (r[0], r[1])
        if share >= 0.05:
            assert key in got and abs(got[key] - share) <= 0.005
        if share < 0.04:
            assert key not in got


def test_streaming_findings_equal_the_batch_checks_on_the_detail_feed(spark, ctx):
    streamed = jobs.streaming_row_checks(spark, data_root(ROOT))
    batch = audit.fused_findings(ctx.detail, ctx.rules, ctx.markets, ctx.as_of, with_odd_types=False,
                                 retailer_map=ctx.retailer_map)
    key = ["record_id", "error_type", "columns"]
    assert streamed.count() == streamed.select(*key).distinct().count()
    def rows(df):
        return sorted((tuple(canonical(v) for v in r) for r in df.select(*FINDING_COLUMNS).collect()), key=repr)

    assert rows(streamed) == rows(batch)


def test_streaming_restart_on_the_same_checkpoint_adds_nothing(spark, ctx):
    work = new_work_dir(spark, "restart_stream")
    folder, glob = ctx.tables.stream_location(spark, "pos_detail")

    def run():
        stream = stream_jobs.feed_stream(spark, folder, glob)
        findings = stream_jobs.stream_row_findings(stream, ctx.rules, ctx.markets, ctx.retailer_map, ctx.as_of)
        return stream_jobs.run_row_findings(findings, f"{work}/findings", f"{work}/checkpoint").count()

    first = run()
    assert first > 0 and run() == first


def test_quarantine_places_every_row_once(spark, ctx):
    clean, held = analytics.quarantine(ctx.sales, audit.whole_feed_findings(ctx, ctx.sales))
    ids = clean.select("record_id").unionByName(held.select("record_id"))
    assert ids.count() == ctx.sales.count() == ids.distinct().count()
    assert held.where(F.size("reasons") == 0).count() == 0


def test_catchup_windows_match_a_direct_count(spark, ctx):
    got = jobs.watermark_catchup(spark, data_root(ROOT)).collect()
    assert got
    latest = {r[0]: r[1] for r in ctx.sales.groupBy("market").agg(F.max("sales_date")).collect()}
    marks = {r[0]: r[1] for r in ctx.watermarks.collect()}
    expected = []
    for m in ctx.markets.codes:
        if m not in marks or latest.get(m) is None:
            continue
        cap = min(latest[m], dt.date(2027, 1, 10))
        lo, run = marks[m], 1
        while lo < cap:
            hi = min(lo + dt.timedelta(days=30), cap)
            n = ctx.sales.where((F.col("market") == m) & F.col("sales_date").between(lo, hi)).count()
            expected.append((m, run, lo, hi, n))
            lo, run = hi, run + 1
    assert sorted(tuple(r) for r in got) == sorted(expected)
