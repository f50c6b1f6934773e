"""Plan checks: no Python UDFs or cartesian products, filters and columns pushed to the
scan, one scan per feed for the fused checks; and the two report queries against the
checks they summarise."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillaudit import jobs
from tillaudit.operators import analytics
from tillaudit.operators import row_checks as rc
from tillaudit.plans import audit

from .builders import TH, ids, rules, sales
from .conftest import data_root

ROOT = "sf0.01"
SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.null_check, jobs.duplicate_check, jobs.odd_type_check, jobs.retailer_mapping_check,
        jobs.store_key_suffix_check, jobs.product_gaps, jobs.dormant_stores_job, jobs.monthly_growth,
        jobs.findings_by_error_type, jobs.redelivered_lines, jobs.late_arrivals, jobs.feed_freshness,
        jobs.column_missing_profile, jobs.approx_column_cardinality, jobs.load_feed_batch,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_udf_or_pairwise_join(spark, job):
    plan = plan_of(job(spark, data_root(ROOT)))
    for bad in SLOW_PATHS:
        assert bad not in plan


def test_audit_batch_pushes_its_window_into_the_scan(spark):
    plan = plan_of(jobs.load_feed_batch(spark, data_root(ROOT)))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)", plan)
    assert pushed and all("GreaterThanOrEqual(sales_date" in p for p in pushed)


def test_monthly_totals_read_only_the_columns_they_need(spark):
    plan = plan_of(jobs.monthly_totals(spark, data_root(ROOT)))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert set(re.findall(r"(\w+):", schema)) <= {"market", "sales_date", "pos_sales_amt", "pos_unit_sales_qty"}


def test_fused_row_checks_scan_each_feed_once(spark):
    ctx = jobs.context(spark, data_root(ROOT))
    fused = audit.fused_findings(ctx.sales, ctx.rules, ctx.markets, ctx.as_of, with_odd_types=False,
                                 retailer_map=ctx.retailer_map)
    plan = plan_of(fused)
    assert len(re.findall(r"FileScan parquet [^\n]*pos_detail", plan)) == 1
    assert len(re.findall(r"FileScan parquet [^\n]*pos_month", plan)) == 1
    assert "Exchange hashpartitioning" not in plan


def test_duplicates_aggregate_instead_of_windowing_rows(spark):
    plan = plan_of(jobs.duplicate_check(spark, data_root(ROOT)))
    assert "Window" not in plan and "HashAggregate" in plan


def test_control_char_cells_match_the_check(spark):
    cells = jobs.control_char_cells(spark, data_root(ROOT))
    check = jobs.control_char_check(spark, data_root(ROOT))
    per_cell = check.select("record_id", F.explode(F.split("columns", ", ")).alias("column_name"))
    assert sorted(map(tuple, cells.select("record_id", "column_name").collect())) == sorted(
        map(tuple, per_cell.collect())
    )
    assert cells.where((F.col("control_chars") < 1) | (F.size("code_points") < 1)).count() == 0


def test_findings_by_column_count_each_named_column(spark):
    by_col = jobs.findings_by_column(spark, data_root(ROOT))
    ctx = jobs.context(spark, data_root(ROOT))
    whole = audit.whole_feed_findings(ctx, ctx.sales)
    expected = whole.select(F.sum(F.size(F.split("columns", ", ")))).first()[0]
    assert by_col.agg(F.sum("findings")).first()[0] == expected


def test_a_hot_duplicate_key_is_split_by_the_skew_join(spark):
    """A third of the rows share one key; with broadcasts off the semi join shuffles and
    AQE splits the hot key's partition instead of sending it to one task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ctx = jobs.context(spark, data_root("sf0.1"))
        hot = F.rand(7) < 0.34
        rows = ctx.sales
        for c, v in (("sales_date", F.lit("2025-05-05").cast("date")), ("prod_key", F.lit("HOT")),
                     ("retailer_store_id", F.lit("900001")), ("data_grain", F.lit("WK")),
                     ("retailer_id", F.lit(2102).cast("bigint"))):
            rows = rows.withColumn(c, F.when(hot, v).otherwise(F.col(c)))
        found = rc.duplicate_check(rows, ctx.rules, ctx.markets)
        assert len(found.collect()) > 0
        plan = plan_of(found)
        joins = [line.strip()[:60] for line in plan.split("\n") if "Join" in line]
        assert any("SortMergeJoin(skew=true)" in j for j in joins), joins
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_clean_rows_are_told_apart_without_sorting_whole_rows(spark):
    """With too many flagged records for a broadcast, the rows meet them in a hash join."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = sales(spark, [{"retailer_name": "A"}, {"retailer_name": None}, {"record_id": None, "retailer_name": None}])
        found = rc.null_check(rows, rules(Null=["retailer_name"]), TH).withColumn("market", F.lit("TH"))
        clean, held = analytics.quarantine(rows, found, cut_lineage=True)
        plan = plan_of(clean)
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan
        assert [r["record_id"] for r in clean.orderBy("record_id").collect()] == [None, 1]
        assert ids(held) == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
