"""Streams fed files in two arrivals, late dates in the second: after both arrivals
on the same checkpoint, the results equal the batch results over all the rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tillaudit import jobs
from tillaudit.operators import analytics, trends
from tillaudit.plans import audit
from tillaudit.schema import FINDING_COLUMNS
from tillaudit.session import new_work_dir
from tillaudit.streaming import jobs as sj

from .conftest import canonical, data_root


def rows(df, cols):
    return sorted((tuple(canonical(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_streams_over_two_arrivals_of_late_files(spark):
    ctx = jobs.context(spark, data_root("sf0.01"))
    incoming = tempfile.mkdtemp(prefix="arrivals-")
    detail = ctx.detail
    # First arrival: rows dated before 2025, in three files; second arrival: the rest, older dates mixed in.
    early = detail.where(F.col("sales_date") < "2025-01-01")
    late = detail.where(~(F.col("sales_date") < "2025-01-01") | F.col("sales_date").isNull())
    early.repartition(3).write.parquet(f"{incoming}/first")
    work = new_work_dir(spark, "arrivals")

    def run_all():
        stream = sj.feed_stream(spark, incoming + "/*", None, files_per_batch=1)
        findings = sj.stream_row_findings(stream, ctx.rules, ctx.markets, ctx.retailer_map, ctx.as_of)
        found = sj.run_row_findings(findings, f"{work}/findings", f"{work}/ck_findings")
        totals = sj.run_snapshot(
            sj.monthly_totals_stream(stream, ctx.markets, trends.DEFAULT_START, ctx.as_of_date),
            f"{work}/totals", f"{work}/ck_totals",
        )
        first = sj.run_first_copies(sj.first_copies_stream(stream), f"{work}/first", f"{work}/ck_first")
        return found, sj.monthly_totals_result(totals, ctx.markets), first

    run_all()
    late.repartition(2).write.parquet(f"{incoming}/second")
    found, totals, first = run_all()

    batch_findings = audit.fused_findings(detail, ctx.rules, ctx.markets, ctx.as_of, with_odd_types=False,
                                          retailer_map=ctx.retailer_map)
    assert rows(found, FINDING_COLUMNS) == rows(batch_findings, FINDING_COLUMNS)

    expected_totals = (
        detail.where(F.col("sales_date").between("2022-01-01", "2027-01-10"))
        .groupBy("market", F.trunc("sales_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    assert rows(totals.select("month", "rows"), ["month", "rows"]) == rows(
        expected_totals.select("month", "rows"), ["month", "rows"]
    )

    lines = analytics.redelivered_lines(detail)
    singles = detail.count() - lines.agg(F.sum(F.col("copies") - 1)).first()[0]
    assert first.count() == singles
    assert first.join(lines.select(F.col("first_record_id").alias("record_id")), "record_id", "left_semi").count() \
        == lines.count()
