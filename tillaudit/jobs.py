"""Runnable audit jobs. Each takes a Spark session and the folder holding the input
tables (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that write (result tables, state versions) put them in a fresh folder below the
session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .operators import analytics, approx, coverage, finding_sources, gap_recheck, master_data, prices, repair
from .operators import gaps as gap_ops
from .operators import key_checks as kc
from .operators import profile
from .operators import row_checks as rc
from .operators import trends
from .operators.dormancy import dormant_products, dormant_stores
from .plans import audit
from .plans.audit import AuditContext, AuditStore
from .plans.backfill import backfill_by_month as replay
from .plans import late_rows, rule_preview
from .plans.catchup import catch_up
from .plans.sinks import append_run, read_result_table
from .plans.state import VersionedTable, advance_watermark
from .schema import DORMANCY_SCHEMA, FINDING_SCHEMA, GAP_SCHEMA, SUMMARY_SCHEMA, WATERMARK_SCHEMA
from .session import new_work_dir, stored_as_parquet
from .sources import config, feeds
from .sources.tables import TableSet
from .streaming import jobs as stream_jobs


LOG = logging.getLogger(__name__)


def context(spark: SparkSession, root: str) -> AuditContext:
    """The audit's inputs under ``root``, read lazily and once per job."""
    return AuditContext(spark, TableSet(root))


# -- sources -------------------------------------------------------------------------


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both sales feeds as one frame, combined by name; every row kept."""
    return context(spark, root).sales


def latest_sales_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivered sales date per market, the upper bound of its audit window."""
    return feeds.latest_sales_date(context(spark, root).sales)


def incremental_window(
    spark: SparkSession, root: str, lo: dt.date = dt.date(2026, 11, 30), hi: dt.date = dt.date(2026, 12, 31)
) -> DataFrame:
    """Record, market and date of the feed rows dated within ``[lo, hi]``."""
    return feeds.incremental_window(context(spark, root).sales, lo, hi).select("record_id", "market", "sales_date")


def load_feed_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every watermarked market's audit window of rows, after the contract check: the
    contract columns each market's feeds lack are logged as warnings."""
    ctx = context(spark, root)
    for row in profile.missing_columns(ctx.market_config, ctx.sales.columns).collect():
        if row["missing_columns"]:
            LOG.warning("feeds of %s lack contract columns: %s", row["country"], row["missing_columns"])
    return ctx.batch()


def enabled_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each market's rule sheet as switches and ordered column lists."""
    return config.enabled_rules(context(spark, root).rule_sheet)


def rule_sheet_issues(spark: SparkSession, root: str) -> DataFrame:
    """Rule-sheet lines the audit would silently ignore or misread."""
    ctx = context(spark, root)
    return config.rule_sheet_issues(ctx.rule_sheet, ctx.sales.columns)


# -- profile ---------------------------------------------------------------------------


def missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per market, the contract columns the feeds lack."""
    ctx = context(spark, root)
    return profile.missing_columns(ctx.market_config, ctx.sales.columns)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Per market, rows across both feeds and the column count."""
    ctx = context(spark, root)
    return profile.table_shape(ctx.sales, ctx.market_config)


def measure_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per market, exact sales total and sanitized quantity total."""
    ctx = context(spark, root)
    return profile.measure_totals(ctx.sales, ctx.market_config)


def empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per market, rows whose data columns are all missing."""
    ctx = context(spark, root)
    return profile.empty_rows(ctx.sales, ctx.market_config)


def last_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per market, when the table its rule sheet names was last modified."""
    ctx = context(spark, root)
    return profile.last_refresh(spark, ctx.market_config, ctx.rule_sheet, ctx.resolve_table)


# -- row checks -------------------------------------------------------------------------


def _row_check(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        ctx = context(spark, root)
        return fn(ctx.sales, ctx.rules, ctx.markets)

    job.__doc__ = fn.__doc__
    return job


null_check = _row_check(rc.null_check)
nan_check = _row_check(rc.nan_check)
duplicate_check = _row_check(rc.duplicate_check)
control_char_check = _row_check(rc.control_char_check)
negative_check = _row_check(rc.negative_check)
zero_mismatch_check = _row_check(rc.zero_mismatch_check)
odd_type_check = _row_check(rc.odd_type_check)
country_code_check = _row_check(rc.country_code_check)
unparseable_date_check = _row_check(rc.unparseable_date_check)


def future_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose first listed date lies after the audit time."""
    ctx = context(spark, root)
    return rc.future_date_check(ctx.sales, ctx.rules, ctx.markets, ctx.as_of)


def sanitize_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Sales amount and quantity of every row with missing and infinite values as 0."""
    return rc.sanitize_numeric(context(spark, root).sales)


def numeric_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Listed columns whose declared type is not numeric, per market."""
    ctx = context(spark, root)
    return rc.numeric_column_check(config.enabled_rules(ctx.rule_sheet), ctx.market_config, ctx.sales.schema)


def unit_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose price per unit is far from their product's usual one."""
    ctx = context(spark, root)
    return prices.unit_price_check(ctx.sales, ctx.markets)


# -- key checks -------------------------------------------------------------------------


def retailer_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose retailer name differs from the retailer map."""
    ctx = context(spark, root)
    return kc.retailer_mapping_check(ctx.sales, ctx.retailer_map, ctx.markets)


def store_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose store key reference is not built from its parts."""
    ctx = context(spark, root)
    return kc.store_key_check(ctx.sales, ctx.markets)


def store_key_suffix_check(spark: SparkSession, root: str) -> DataFrame:
    """Store key check accepting each retailer's channel suffixes."""
    ctx = context(spark, root)
    return kc.store_key_suffix_check(ctx.sales, ctx.store_suffixes, ctx.markets)


def product_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose product key reference is not built from its parts."""
    ctx = context(spark, root)
    return kc.product_key_check(ctx.sales, ctx.markets)


# -- gaps, dormancy, trends ------------------------------------------------------------------


def retailer_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Empty weeks, half-weeks, months, quarters and years of each retailer's span."""
    ctx = context(spark, root)
    return gap_ops.retailer_gaps(ctx.sales, ctx.markets)


def product_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Empty weeks, half-weeks, months, quarters and years of each product's span."""
    ctx = context(spark, root)
    return gap_ops.product_gaps(ctx.sales, ctx.markets)


def merge_gap_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored gap history merged with the gaps of the whole feeds, written as a new
    version of the history and read back."""
    ctx = context(spark, root)
    new = gap_ops.retailer_stretches(ctx.sales, ctx.markets).unionByName(
        gap_ops.product_stretches(ctx.sales, ctx.markets))
    merged = gap_ops.merge_gap_history(ctx.gap_history, new, stretches=True)
    table = VersionedTable(spark, new_work_dir(spark, "gap_history"), GAP_SCHEMA)
    table.write(merged)
    return table.read()


def recheck_gap_history(spark: SparkSession, root: str) -> DataFrame:
    """Which stored gaps later deliveries have filled. The history without the filled
    buckets is written as a new version; the stored one stays."""
    ctx = context(spark, root)
    table = VersionedTable(spark, new_work_dir(spark, "gap_history"), GAP_SCHEMA)
    table.write(ctx.gap_history.select(*GAP_SCHEMA.fieldNames()))
    history = table.read()
    rechecked = stored_as_parquet(gap_recheck.recheck_gaps(history, ctx.sales, ctx.markets), "gap-recheck")
    table.write(gap_recheck.without_filled_buckets(history, rechecked))
    return rechecked


def dormant_stores_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose sale collapsed and whose product then sold zero."""
    ctx = context(spark, root)
    return dormant_stores(ctx.sales, ctx.markets)


def dormant_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Products whose sale collapsed and then sold zero."""
    ctx = context(spark, root)
    return dormant_products(ctx.sales, ctx.markets)


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales and quantity per market over the whole feeds since 2022."""
    ctx = context(spark, root)
    return trends.monthly_totals(ctx.sales, ctx.markets, trends.DEFAULT_START, ctx.as_of_date)


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per market with growth, formatted for a report."""
    ctx = context(spark, root)
    return trends.monthly_growth(ctx.sales, ctx.markets)


def retailer_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales and growth per retailer."""
    ctx = context(spark, root)
    return trends.retailer_monthly_growth(ctx.sales, ctx.markets)


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per retailer in the fine-grain and the month feed, side by side."""
    ctx = context(spark, root)
    return trends.feed_reconciliation(ctx.detail, ctx.month)


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's reported sales changed with every month of loading."""
    ctx = context(spark, root)
    return trends.sales_restatements(ctx.sales, ctx.markets, trends.DEFAULT_START, ctx.as_of_date)


def delivery_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Active and delivering stores of every retailer and week, with the missing ones."""
    ctx = context(spark, root)
    return coverage.delivery_coverage(ctx.detail, ctx.as_of_date)


# -- reference data from the feeds -----------------------------------------------------------


def build_master_data(spark: SparkSession, root: str) -> DataFrame:
    """The master record of every product and store, by majority of the sales rows."""
    return master_data.master_data(context(spark, root).sales)


def repair_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corrected feed with all its columns, and a log of every changed cell.

    The log is taken from the written feed, so the two agree. Returns the repaired columns
    of every remaining row and which of them changed."""
    ctx = context(spark, root)
    dest = new_work_dir(spark, "repaired_feed")
    repair.repaired_feed(ctx.sales, ctx.retailer_map, ctx.store_suffixes).write.parquet(f"{dest}/feed")
    repaired = spark.read.parquet(f"{dest}/feed")
    repair.change_log(repaired).write.parquet(f"{dest}/change_log")
    changed = F.transform("changes", lambda c: c["column_name"]).alias("changed")
    return repaired.select("record_id", "market", *repair.REPAIRED_COLUMNS, changed)


# -- state -------------------------------------------------------------------------------------


def advance_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    """The watermark state after a batch of every feed row, written as a new version."""
    ctx = context(spark, root)
    table = VersionedTable(spark, new_work_dir(spark, "watermarks"), WATERMARK_SCHEMA)
    table.write(ctx.watermarks.select("market", "latest_date"))
    table.write(advance_watermark(table.read(), ctx.sales, ctx.as_of_date))
    return table.read()


# -- audit of the watermarked batches --------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    path = f"{new_work_dir(spark, name)}/{name}"
    append_run(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), path)
    return read_result_table(spark, path, schema)


def row_check_log(spark: SparkSession, root: str) -> DataFrame:
    """Row-level findings of every watermarked market's batch, written partitioned by country."""
    ctx = context(spark, root)
    return _written(spark, audit.row_check_log(ctx, ctx.batch()), "row_findings", FINDING_SCHEMA)


def key_check_log(spark: SparkSession, root: str) -> DataFrame:
    """Key findings of every watermarked market's batch for its switched-on key checks."""
    ctx = context(spark, root)
    return _written(spark, audit.key_check_log(ctx, ctx.batch()), "key_findings", FINDING_SCHEMA)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per watermarked market's batch, written partitioned by country."""
    ctx = context(spark, root)
    return _written(
        spark, audit.table_summary(ctx, ctx.batch(), ctx.watermarked_markets()), "summary", SUMMARY_SCHEMA
    )


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Gap histories after merging the batches' new gaps, one versioned table per entity type."""
    ctx = context(spark, root)
    store = AuditStore(spark, new_work_dir(spark, "gap_report"))
    store.seed(ctx)
    batch = ctx.batch()
    retailer_new, product_new = audit.new_gaps(ctx, batch)
    for et, new in (("retailer", retailer_new), ("product", product_new)):
        hist = store.gap_history(et)
        hist.write(gap_ops.merge_gap_history(hist.read_or_empty(), new, stretches=True), partition_by=["country"])
    histories = [store.gap_history(et).read() for et in store.entity_types(ctx)]
    return reduce(DataFrame.unionByName, histories).distinct()


def dormancy_report(spark: SparkSession, root: str) -> DataFrame:
    """Dormant stores and products of the batches, written to their own tables."""
    ctx = context(spark, root)
    stores, products = audit.dormant_sets(ctx, ctx.batch())
    dest = new_work_dir(spark, "dormancy")
    schema = audit.DORMANT_TABLE_SCHEMA
    parts = []
    for et, table, rows in (("store", "dormant_stores", stores), ("product", "dormant_products", products)):
        path = f"{dest}/{table}"
        append_run(rows, path)
        parts.append(read_result_table(spark, path, schema).withColumn("entity_type", F.lit(et)))
    return parts[0].unionByName(parts[1]).select(*DORMANCY_SCHEMA.fieldNames())


def monthly_totals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Totals table after replacing the audited markets' part with fresh totals."""
    ctx = context(spark, root)
    path = f"{new_work_dir(spark, 'monthly_totals')}/monthly_totals"
    return audit.refresh_monthly_totals(ctx, ctx.watermarked_markets(), path)


# One period per market to audit again, both days inclusive.
PERIODS = {
    "TH": (dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
    "ID": (dt.date(2025, 7, 1), dt.date(2025, 12, 31)),
    "MY": (dt.date(2026, 1, 1), dt.date(2026, 6, 30)),
    "SG": (dt.date(2026, 7, 1), dt.date(2031, 12, 31)),
    "PH": (dt.date(2024, 1, 1), dt.date(2025, 12, 31)),
}


def audit_window_findings(
    spark: SparkSession, root: str, periods: dict[str, tuple[dt.date, dt.date]] = PERIODS
) -> DataFrame:
    """Row findings of a chosen period per market. No watermark is read or moved."""
    ctx = context(spark, root)
    bounds = [(market, *periods[market]) for market in ctx.markets.codes if market in periods]
    return audit.row_check_log(ctx, feeds.audit_batch(ctx.sales, bounds))


AUDIT_WINDOW_FINDINGS_SQL = audit.ROW_CHECK_LOG_SQL.replace(feeds.AUDIT_BATCH_SQL, f"""
SELECT s.* FROM (SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month) s
JOIN market_config mc ON mc.market_code = s.market
WHERE {" OR ".join(f"(s.market = '{m}' AND s.sales_date BETWEEN DATE '{lo}' AND DATE '{hi}')" for m, (lo, hi) in PERIODS.items())}
""")


def audit_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Findings that rows bring which arrived after the audit had passed their date, added to
    the row and key findings of a fresh result store."""
    return late_rows.audit_late_rows(context(spark, root), AuditStore(spark, new_work_dir(spark, "late_audit")))


def preview_rule_changes(spark: SparkSession, root: str, proposed: DataFrame | None = None) -> DataFrame:
    """What a proposed rule sheet would change in the flagged rows; by default one that
    switches every listed column of the row checks on."""
    ctx = context(spark, root)
    sheet = rule_preview.all_columns_on(ctx.rule_sheet) if proposed is None else proposed
    return rule_preview.preview_rule_changes(ctx, config.RuleBook.load(sheet))


def audit_market_run(spark: SparkSession, root: str, market: str = "TH") -> DataFrame:
    """Audit one market end to end into a fresh result store; rows held per table."""
    ctx = context(spark, root)
    store = AuditStore(spark, new_work_dir(spark, "audit"))
    counts = audit.audit_market(ctx, store, market)
    rows = [] if counts is None else [(t, int(counts[t])) for t in audit.RESULT_TABLES]
    return spark.createDataFrame(rows, "result_table string, rows_written bigint")


def audit_all_markets(spark: SparkSession, root: str) -> DataFrame:
    """Audit every watermarked market into a fresh result store; the watermarks after."""
    ctx = context(spark, root)
    store = AuditStore(spark, new_work_dir(spark, "audit"))
    return audit.audit_all(ctx, store)


# -- reports ---------------------------------------------------------------------------------



def _whole_findings(ctx: AuditContext) -> DataFrame:
    return audit.whole_feed_findings(ctx, ctx.sales)


def findings_by_error_type(spark: SparkSession, root: str) -> DataFrame:
    """Findings and flagged rows per country and error type over the whole feeds."""
    return analytics.findings_by_error_type(_whole_findings(context(spark, root)))


def findings_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Findings per country, error type and month over the whole feeds."""
    return analytics.findings_monthly_trend(_whole_findings(context(spark, root)))


def retailer_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows with a finding per market, retailer and month."""
    ctx = context(spark, root)
    return analytics.retailer_quality_scorecard(ctx.sales, _whole_findings(ctx))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean rows and quarantined rows to their own tables; returns the
    quarantined ones."""
    ctx = context(spark, root)
    # Most flagged rows show it themselves; only the others are looked up among the flagged records.
    # A retailer mapped twice must not double its rows.
    names = ctx.retailer_map.dropDuplicates(["market", "retailer_id"])
    rows = audit.with_error_types(ctx.sales, ctx.rules, ctx.markets, ctx.as_of, "_errors", names)
    unflagged = rows.where(F.col("record_id").isNull() | (F.size("_errors") == 0)).drop("_errors")
    clean, held = analytics.quarantine(unflagged, _whole_findings(ctx), cut_lineage=True)
    dest = new_work_dir(spark, "quarantine")
    clean.write.parquet(f"{dest}/clean")
    held.write.parquet(f"{dest}/quarantined")
    return spark.read.parquet(f"{dest}/quarantined")


def column_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per market and feed column."""
    ctx = context(spark, root)
    return analytics.column_missing_profile(ctx.sales, ctx.market_config, ctx.markets)


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once, with their first copy and copy count."""
    return analytics.redelivered_lines(context(spark, root).sales)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded after their market's watermark had passed their sales date."""
    ctx = context(spark, root)
    return analytics.late_arrivals(ctx.sales, ctx.watermarks)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How far behind each mapped retailer's deliveries are, per feed."""
    ctx = context(spark, root)
    return analytics.feed_freshness(ctx.detail, ctx.month, ctx.retailer_map, ctx.as_of_date)


def gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, entities and gap days per country, entity type and grain."""
    ctx = context(spark, root)
    gaps = gap_ops.retailer_gaps(ctx.sales, ctx.markets).unionByName(gap_ops.product_gaps(ctx.sales, ctx.markets))
    return analytics.gap_summary(gaps)


def duplicate_key_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The 100 largest groups sharing market, date, product and retailer."""
    return analytics.duplicate_key_hotspots(context(spark, root).sales)


# -- approximate statistics ----------------------------------------------------------------


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per market and retailer."""
    return approx.approx_distinct_products(context(spark, root).sales)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th percentile of line amounts per retailer."""
    return approx.approx_amount_quantiles(context(spark, root).sales)


def approx_heavy_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores holding a large share of their market's rows."""
    return approx.heavy_stores(context(spark, root).sales)


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of every feed column."""
    return approx.approx_column_cardinality(context(spark, root).sales)


# -- streaming ---------------------------------------------------------------------------------



def _detail_stream(ctx: AuditContext) -> DataFrame:
    folder, glob = ctx.tables.stream_location(ctx.spark, feeds.DETAIL)
    return stream_jobs.feed_stream(ctx.spark, folder, glob)


def streaming_row_checks(spark: SparkSession, root: str) -> DataFrame:
    """Row and key findings of the fine-grain feed, kept up to date as files arrive."""
    ctx = context(spark, root)
    work = new_work_dir(spark, "stream_row_checks")
    findings = stream_jobs.stream_row_findings(_detail_stream(ctx), ctx.rules, ctx.markets, ctx.retailer_map, ctx.as_of)
    return stream_jobs.run_row_findings(findings, f"{work}/findings", f"{work}/checkpoint")


def streaming_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of the fine-grain feed, late rows included, as files arrive."""
    ctx = context(spark, root)
    work = new_work_dir(spark, "stream_monthly_totals")
    agg = stream_jobs.monthly_totals_stream(_detail_stream(ctx), ctx.markets, trends.DEFAULT_START, ctx.as_of_date)
    snap = stream_jobs.run_snapshot(agg, f"{work}/totals", f"{work}/checkpoint")
    return stream_jobs.monthly_totals_result(snap, ctx.markets)


def streaming_latest_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest sales date per market up to the audit date, as files arrive."""
    ctx = context(spark, root)
    work = new_work_dir(spark, "stream_latest_date")
    agg = stream_jobs.latest_date_stream(_detail_stream(ctx), ctx.as_of_date)
    return stream_jobs.run_snapshot(agg, f"{work}/latest", f"{work}/checkpoint")


def streaming_redelivery_filter(spark: SparkSession, root: str) -> DataFrame:
    """The first copy of each fine-grain line, as files arrive."""
    ctx = context(spark, root)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", stream_jobs.ROCKSDB)
    work = new_work_dir(spark, "stream_redelivery")
    first = stream_jobs.first_copies_stream(_detail_stream(ctx))
    return stream_jobs.run_first_copies(first, f"{work}/first", f"{work}/checkpoint")


def streaming_silent_retailers(spark: SparkSession, root: str) -> DataFrame:
    """Mapped retailers whose fine-grain deliveries went quiet for over two weeks."""
    ctx = context(spark, root)
    work = new_work_dir(spark, "stream_silent")
    agg = stream_jobs.retailer_last_date_stream(_detail_stream(ctx), ctx.as_of_date)
    snap = stream_jobs.run_snapshot(agg, f"{work}/last", f"{work}/checkpoint")
    return stream_jobs.silent_retailers(snap, ctx.retailer_map, ctx.as_of_date)


def watermark_catchup(spark: SparkSession, root: str) -> DataFrame:
    """Work through each market's backlog in windows of at most 30 days, advancing a
    stored copy of the watermarks after each window."""
    ctx = context(spark, root)
    table = VersionedTable(spark, new_work_dir(spark, "catchup"), WATERMARK_SCHEMA)
    table.write(ctx.watermarks.select("market", "latest_date"))
    return catch_up(ctx.sales, ctx.market_config, table, ctx.as_of_date)


def backfill_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Replay the full audit month by month into a fresh result store; one row per
    market and window with its bounds and rows."""
    ctx = context(spark, root)
    store = AuditStore(spark, new_work_dir(spark, "backfill"))
    return replay(ctx, store)


def findings_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Which columns fail most: findings per country, error type and named column over
    the whole feeds."""
    return analytics.findings_by_column(_whole_findings(context(spark, root)))


def control_char_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the listed text columns holding non-display characters, with their count
    and code points."""
    ctx = context(spark, root)
    return analytics.control_char_cells(ctx.sales, ctx.rules, ctx.markets)


def trace_finding_sources(spark: SparkSession, root: str) -> DataFrame:
    """Retailers, stores, channels, systems, file types and load jobs, alone or in pairs, in
    which findings pile up."""
    ctx = context(spark, root)
    rows = audit.with_error_types(ctx.sales, ctx.rules, ctx.markets, ctx.as_of, "error_types", ctx.retailer_map)
    keep = ("market", "channel_name", "source_system", "file_type", "bq_job_name")
    duplicates = rc.duplicate_check(ctx.sales, ctx.rules, ctx.markets, keep=keep)
    return finding_sources.finding_sources(rows, duplicates, ctx.markets, audit.error_types(ctx.as_of))
