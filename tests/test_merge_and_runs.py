"""The gap-history merge against a plain-Python statement of its four steps on real
gaps, and the per-table counts of a one-market audit run against the reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tillaudit import jobs
from tillaudit.operators import gaps
from tillaudit.operators.trends import MONTHLY_TOTALS_SQL
from tillaudit.plans import audit
from tillaudit.schema import GAP_COLUMNS

from .conftest import data_root, duckdb_over

ONE = dt.timedelta(days=1)


def python_merge(history: list[dict], new: list[dict]) -> set[tuple]:
    def key(r):
        return (r["country"], r["entity_type"], r["entity"], r["missing_period"])

    hist = {tuple(r[c] for c in GAP_COLUMNS) for r in history}
    hist = [dict(zip(GAP_COLUMNS, t)) for t in hist]
    by_key = defaultdict(list)
    for r in hist:
        by_key[key(r)].append(r)
    fresh = defaultdict(list)
    for r in {tuple(r[c] for c in GAP_COLUMNS) for r in new}:
        r = dict(zip(GAP_COLUMNS, r))
        if not any(h["gap_start"] <= r["gap_start"] and r["gap_end"] <= h["gap_end"] for h in by_key[key(r)]):
            fresh[key(r)].append(r)
    added = []
    for k, rows in fresh.items():
        rows.sort(key=lambda r: (r["gap_start"], r["gap_end"]))
        runs, run = [], [rows[0]]
        for r in rows[1:]:
            if r["gap_start"] == run[-1]["gap_end"] + ONE:
                run.append(r)
            else:
                runs.append(run)
                run = [r]
        runs.append(run)
        for run in runs:
            targets = [h for h in by_key[k] if h["gap_end"] + ONE == run[0]["gap_start"]]
            if targets:
                for h in targets:
                    h["gap_end"] = run[-1]["gap_end"]
                    h["period_end_date"] = run[-1]["period_end_date"]
                    h["days_missing"] = (h["period_end_date"] - h["period_start_date"]).days + 1
            else:
                added.extend(run)
    return {tuple(r[c] for c in GAP_COLUMNS) for r in hist + added}


def test_merge_matches_its_plain_statement_on_real_gaps(spark):
    ctx = jobs.context(spark, data_root("sf0.01"))
    new = gaps.retailer_gaps(ctx.sales, ctx.markets).unionByName(gaps.product_gaps(ctx.sales, ctx.markets))
    history = ctx.gap_history.select(*GAP_COLUMNS)
    # Made-up stored gaps that new ones continue, besides the stored history.
    continued = new.where(F.col("missing_period") == "Week").limit(50).select(
        *[F.date_sub("gap_start", 7).alias(c) if c == "gap_start" else
          F.date_sub("gap_end", 7).alias(c) if c == "gap_end" else F.col(c) for c in GAP_COLUMNS]
    )
    history = history.unionByName(continued)
    got = {tuple(r) for r in gaps.merge_gap_history(history, new).select(*GAP_COLUMNS).collect()}
    want = python_merge([r.asDict() for r in history.collect()], [r.asDict() for r in new.collect()])
    assert got == want


def test_one_market_run_counts_match_the_reference_sql(spark):
    root = data_root("sf0.01")
    counts = {r["result_table"]: r["rows_written"] for r in jobs.audit_market_run(spark, root, "TH").collect()}
    con = duckdb_over(root)

    def n(sql: str) -> int:
        return con.sql(f"SELECT count(*) FROM ({sql}) WHERE country = 'Thailand'").fetchall()[0][0]

    assert counts["summary"] == 1
    assert counts["row_findings"] == n(audit.ROW_CHECK_LOG_SQL)
    assert counts["key_findings"] == n(audit.KEY_CHECK_LOG_SQL)
    assert counts["dormant_stores"] + counts["dormant_products"] == n(audit.DORMANCY_REPORT_SQL)
    assert counts["monthly_totals"] == n(MONTHLY_TOTALS_SQL)
