"""Audit of late sales rows: rows that arrived after the audit had passed their date, which no
later audit window reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import sqltext
from ..operators import row_checks as rc
from ..operators.findings import explode_entries
from ..schema import FINDING_SCHEMA
from ..session import stored_as_parquet
from ..sources import feeds
from .audit import KEY_CHECK_LOG_SQL, ROW_CHECK_LOG_SQL, AuditContext, AuditStore, fused_row_findings, key_check_log
from .sinks import append_run, read_result_table

FINDING_KEY = ["record_id", "error_type", "columns"]


def passed_rows(ctx: AuditContext) -> tuple[DataFrame, Column]:
    """The rows dated before their market's watermark, and the condition under which one of
    them is late: loaded at or after midnight (UTC) of the day after the watermark. One date
    per configured market is read to the driver, so the bounds reach the scan as literals."""
    codes = ctx.market_config.select(F.col("market_code").alias("market")).distinct()
    passed = late = F.lit(False)
    for market, latest in ctx.watermarks.join(codes, "market", "left_semi").select("market", "latest_date").collect():
        if latest is None:
            continue
        closed = dt.datetime.combine(latest + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        of_market = F.col("market") == F.lit(market)
        passed = passed | (of_market & (F.col("sales_date") < F.lit(latest)))
        late = late | (of_market & (F.col("bq_insert_timestamp") >= F.lit(closed)))
    return ctx.sales.where(passed), late


def new_duplicates(ctx: AuditContext, rows: DataFrame, late: Column) -> DataFrame:
    """Duplicates that exist only since the late rows came. Only groups with a late row can
    have any, so all other rows drop out before the groups are compared."""
    touched = stored_as_parquet(rc.duplicate_rows(rows, ctx.rules, ctx.markets, touched=late)[0], "late-duplicates")
    before = rc.duplicate_check(touched.where(~late), ctx.rules, ctx.markets).select("record_id")
    return rc.duplicate_check(touched, ctx.rules, ctx.markets).join(before, "record_id", "left_anti")


def new_odd_types(ctx: AuditContext, rows: DataFrame, late: Column) -> DataFrame:
    """Odd types of late rows, and those of other rows that show only since the late rows
    changed what is common in a column. Both views are taken of each row in one pass."""
    per_market = ctx.rules.per_market_columns("Odd Data Types", ctx.markets.codes, set(rows.columns))
    views = rows
    for name, seen in (("_before", rows.where(~late)), ("_now", rows)):
        modes = rc.odd_type_modes(seen, per_market)  # one row per market
        views = views.join(F.broadcast(modes), "market", "left").select(
            *[views[c] for c in views.columns], rc.odd_type_entries(rows, per_market).alias(name)
        )
    entries = F.when(late, F.col("_now")).otherwise(F.array_except("_now", "_before"))
    return explode_entries(views, ctx.markets, entries)


def late_row_findings(ctx: AuditContext) -> tuple[DataFrame, DataFrame]:
    """Row findings and key findings that exist only because of late rows: every finding of a
    late row, and rows that came in time but that late rows turned into duplicates or odd
    types. Checks that look at single rows read the late rows alone."""
    rows, late = passed_rows(ctx)
    late_rows = rows.where(late)
    found = fused_row_findings(late_rows, ctx.rules, ctx.markets, ctx.as_of, with_odd_types=False)
    found = found.unionByName(new_duplicates(ctx, rows, late)).unionByName(new_odd_types(ctx, rows, late))
    return found.dropDuplicates(FINDING_KEY), key_check_log(ctx, late_rows).dropDuplicates(FINDING_KEY)


def audit_late_rows(ctx: AuditContext, store: AuditStore) -> DataFrame:
    """Add the findings that late rows bring to the store's row and key findings, and return
    them. Findings that the store already holds are not added again; watermarks stay as they
    are."""
    out = []
    for table, found in zip(("row_findings", "key_findings"), late_row_findings(ctx)):
        found = stored_as_parquet(found.select(*FINDING_SCHEMA.fieldNames()), f"late-{table}")
        held = read_result_table(ctx.spark, store.table(table), FINDING_SCHEMA).select(*FINDING_KEY)
        fresh = stored_as_parquet(found.join(held, FINDING_KEY, "left_anti"), f"new-{table}")
        if not fresh.isEmpty():
            append_run(fresh.select(*FINDING_SCHEMA.fieldNames()), store.table(table))
        out.append(found)
    return out[0].unionByName(out[1])


# Reference SQL (DuckDB): all findings with and without the late rows, and the difference.
_PASSED_SQL = f"""
SELECT s.* FROM {sqltext.SALES} s JOIN market_config mc ON mc.market_code = s.market
JOIN watermarks w ON w.market = s.market WHERE s.sales_date < w.latest_date"""
_IN_TIME_SQL = f"{_PASSED_SQL} AND s.bq_insert_timestamp < timezone('UTC', CAST(w.latest_date + 1 AS TIMESTAMP))"


def _findings_sql(batch: str) -> str:
    both = f"SELECT * FROM ({ROW_CHECK_LOG_SQL}) UNION ALL SELECT * FROM ({KEY_CHECK_LOG_SQL})"
    return both.replace(feeds.AUDIT_BATCH_SQL, batch)


LATE_ROW_FINDINGS_SQL = f"""
SELECT DISTINCT a.* FROM ({_findings_sql(_PASSED_SQL)}) a
WHERE a.record_id IS NOT NULL AND (a.record_id, a.error_type, a.columns) NOT IN (
  SELECT (record_id, error_type, columns) FROM ({_findings_sql(_IN_TIME_SQL)}) WHERE record_id IS NOT NULL)
"""
