"""Audits that follow one another on one result store, and findings of markets or checks
that the configuration leaves out."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillaudit import jobs
from tillaudit.operators import analytics
from tillaudit.plans import audit, sinks
from tillaudit.plans.audit import AuditStore
from tillaudit.schema import FINDING_SCHEMA

from .builders import TH, d, rules, sales
from .conftest import data_root


def _context(spark, upto=None):
    """The audit's inputs with the feeds as they stood on a day."""
    ctx = jobs.context(spark, data_root("sf0.001"))
    if upto:
        ctx.__dict__["sales"] = ctx.sales.where(F.col("sales_date") <= F.lit(upto))
    return ctx


def test_every_audit_appends_what_came_since_the_last_one(spark, tmp_path):
    store = AuditStore(spark, str(tmp_path))
    held, marks = [], []
    for upto in (d("2026-11-15"), d("2026-12-15"), None):
        ctx = _context(spark, upto)
        marks.append({r["market"]: r["latest_date"] for r in audit.audit_all(ctx, store).collect()})
        held.append(sinks.read_result_table(spark, store.table("row_findings"), FINDING_SCHEMA).count())
    assert 0 < held[0] < held[1] < held[2]
    assert all(marks[0][m] <= marks[1][m] <= marks[2][m] for m in marks[0]) and marks[0] != marks[1] != marks[2]
    runs = [f for f in os.listdir(tmp_path / "row_findings") if f.startswith("run=")]
    assert len(runs) == 3
    tables = {r["result_table"] for r in audit.held_rows_by_country(_context(spark), store).collect()}
    assert {"summary", "row_findings", "retailer_gaps"} <= tables


def test_stored_gaps_count_when_the_gap_checks_are_off(spark, tmp_path):
    ctx = _context(spark)
    on = ctx.rule_sheet
    gap_check = F.col("check_name").isin("Missing Retailer", "Missing Product")
    ctx.__dict__["rule_sheet"] = on.withColumn("setting", F.when(gap_check, F.lit("no")).otherwise(F.col("setting")))
    counts = audit.audit_market(ctx, AuditStore(spark, str(tmp_path)), "TH")
    stored = {r["entity_type"]: r["count"] for r in
              ctx.gap_history.where("country = 'Thailand'").drop("written_at").distinct().groupBy("entity_type").count().collect()}
    assert {"retailer": counts["retailer_gaps"], "product": counts["product_gaps"]} == {
        "retailer": stored.get("retailer", 0), "product": stored.get("product", 0)}
    assert sum(stored.values()) > 0


def test_rows_of_a_market_without_configuration_keep_their_market(spark):
    ctx = _context(spark)
    ctx.__dict__["markets"], ctx.__dict__["rules"] = TH, rules()
    key = {"retailer_id": 1, "sales_date": d("2024-05-05"), "sales_store_key_reference": "None_1_None"}
    rows = sales(spark, [key | {"market": "VN"}, key | {"market": "VN", "sales_prod_key_reference": "None_1_None_None"}, key])
    findings = audit.whole_feed_findings(ctx, rows)
    _, held = analytics.quarantine(rows, findings)
    assert sorted((r["record_id"], r["market"]) for r in held.collect()) == [(1, "VN"), (3, "TH")]
    card = {r["market"]: (r["rows"], r["flagged_rows"]) for r in analytics.retailer_quality_scorecard(rows, findings).collect()}
    assert card == {"VN": (2, 1), "TH": (1, 1)}
