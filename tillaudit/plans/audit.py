"""The audit of a market's new sales rows, end to end.

For each market with a configuration row and a watermark, the batch is every row of
both feeds from the watermark to the market's latest sales date, both inclusive. The
batch is read once with literal per-market bounds (so the scan prunes row groups),
written to the shared checkpoint folder to cut its lineage, and then every enabled check
reads that copy. Results go to eight typed tables partitioned by country; the
watermark advances only after a market's results are written, so a stopped run is
simply run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import sqltext
from ..operators import dormancy
from ..operators import gaps as gap_ops
from ..operators import key_checks as kc
from ..operators import profile
from ..operators import row_checks as rc
from ..operators.dormancy import dormant_products, dormant_stores
from ..operators.findings import ENTRY_TYPE, explode_entries
from ..operators.trends import DEFAULT_START, MONTHLY_TOTALS_SQL, monthly_totals
from ..schema import (
    DATA_COLUMNS,
    DORMANCY_SCHEMA,
    FINDING_SCHEMA,
    GAP_COLUMNS,
    GAP_SCHEMA,
    MONTHLY_TOTALS_SCHEMA,
    SUMMARY_SCHEMA,
    WATERMARK_SCHEMA,
)
from ..sources import feeds
from ..sources.config import Markets, RuleBook, enabled_rules
from ..sources.tables import TableSet
from ..session import stored_as_parquet
from .sinks import publish, read_result_table
from .state import VersionedTable, advance_watermark

AS_OF = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)

RESULT_TABLES = (
    "summary",
    "row_findings",
    "key_findings",
    "retailer_gaps",
    "product_gaps",
    "dormant_stores",
    "dormant_products",
    "monthly_totals",
)

PROFILE_SWITCHES = {
    "missing_columns": "All Columns Exist",
    "number_of_rows": "Total Rows",
    "number_of_columns": "Total Columns",
    "total_sales_amount": "Total Sales",
    "total_unit_sales_quantity": "Total Quantity",
    "last_refresh": "Last Refresh",
    "empty_rows": "Empty Rows",
}


@dataclass
class AuditContext:
    """Inputs of an audit: where the tables are, and the audit time."""

    spark: SparkSession
    tables: TableSet
    as_of: dt.datetime = AS_OF

    def __post_init__(self) -> None:
        # Sales dates, load timestamps and date text are all UTC; date conversions of
        # timestamps follow the session zone, so the audit pins it.
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    @cached_property
    def detail(self) -> DataFrame:
        return feeds.read_feed(self.spark, self.tables.path(feeds.DETAIL))

    @cached_property
    def month(self) -> DataFrame:
        return feeds.read_feed(self.spark, self.tables.path(feeds.MONTH))

    @cached_property
    def sales(self) -> DataFrame:
        return feeds.union_feeds(self.detail, self.month)

    @cached_property
    def market_config(self) -> DataFrame:
        return self.tables.read(self.spark, "market_config")

    @cached_property
    def rule_sheet(self) -> DataFrame:
        return self.tables.read(self.spark, "rule_sheet")

    @cached_property
    def markets(self) -> Markets:
        return Markets.load(self.market_config)

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.load(self.rule_sheet)

    @cached_property
    def retailer_map(self) -> DataFrame:
        return self.tables.read(self.spark, "retailer_map")

    @cached_property
    def store_suffixes(self) -> DataFrame:
        return self.tables.read(self.spark, "store_suffixes")

    @cached_property
    def watermarks(self) -> DataFrame:
        return self.tables.read(self.spark, "watermarks")

    @cached_property
    def gap_history(self) -> DataFrame:
        return self.tables.read(self.spark, "gap_history")

    def resolve_table(self, name: str) -> str | None:
        return self.tables.path(name) if self.tables.exists(self.spark, name) else None

    # -- batches -----------------------------------------------------------------

    def bounds(self, watermarks: DataFrame | None = None) -> list[tuple[str, dt.date | None, dt.date | None]]:
        wm = self.watermarks if watermarks is None else watermarks
        return feeds.collect_bounds(feeds.audit_bounds(self.sales, self.market_config, wm))

    def batch(self, watermarks: DataFrame | None = None, only: list[str] | None = None) -> DataFrame:
        b = self.bounds(watermarks)
        if only is not None:
            b = [x for x in b if x[0] in only]
        return feeds.audit_batch(self.sales, b)

    def watermarked_markets(self, watermarks: DataFrame | None = None) -> list[str]:
        return sorted(m for m, _, _ in self.bounds(watermarks))


def _on(rules: RuleBook, code: str, switch: str) -> bool:
    return rules.market(code).on(switch)


# -- row and key findings ------------------------------------------------------------


def row_local_checks(as_of: dt.datetime) -> list[rc.RowCheck]:
    return [
        rc.NULL_CHECK,
        rc.NAN_CHECK,
        rc.CONTROL_CHAR_CHECK,
        rc.NEGATIVE_CHECK,
        rc.ZERO_MISMATCH_CHECK,
        rc.COUNTRY_CODE_CHECK,
        rc.future_date_check_of(as_of),
    ]


def error_types(as_of: dt.datetime) -> list[str]:
    """The error types of every row and key check that the whole-feed reports cover."""
    local = [chk.error_type for chk in row_local_checks(as_of)]
    return [*local, rc.ODD_TYPE_ERROR, rc.DUPLICATE_ERROR, kc.RETAILER_ERROR, kc.STORE_KEY_ERROR, kc.PRODUCT_KEY_ERROR]


def fused_entries(
    rows: DataFrame,
    rules: RuleBook,
    markets: Markets,
    as_of: dt.datetime,
    with_odd_types: bool = True,
    retailer_map: DataFrame | None = None,
    key_markets: tuple[list[str] | None, list[str] | None, list[str] | None] = (None, None, None),
    scope: tuple[str, ...] = (),
) -> tuple[DataFrame, Column]:
    """The rows with what the checks need joined to them, and each row's finding entries of
    every row-local check, the odd-type check and (with a retailer map) the three key checks.
    The per-market modes and the retailer map are attached by joins of a bounded size."""
    source, per_market = (rc.with_odd_type_modes(rows, rules, markets, scope) if with_odd_types else (rows, {}))
    parts = [chk.entries(rows, rules, markets) for chk in row_local_checks(as_of)]
    if per_market:
        parts.append(rc.odd_type_entries(rows, per_market))
    if retailer_map is not None:
        source = kc.with_mapped_name(source, retailer_map)
        parts.append(kc.key_entries(*key_markets))
    return source, F.concat(*[p.cast(f"array<{ENTRY_TYPE}>") for p in parts])


def fused_findings(
    rows: DataFrame,
    rules: RuleBook,
    markets: Markets,
    as_of: dt.datetime,
    with_odd_types: bool = True,
    retailer_map: DataFrame | None = None,
    key_markets: tuple[list[str] | None, list[str] | None, list[str] | None] = (None, None, None),
    scope: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The entries of ``fused_entries`` as findings: one projection over one scan, in which
    the checks' entries are concatenated per row and exploded once."""
    source, entries = fused_entries(
        rows, rules, markets, as_of, with_odd_types, retailer_map, key_markets, scope
    )
    return explode_entries(source, markets, entries, keep)


def with_error_types(
    rows: DataFrame, rules: RuleBook, markets: Markets, as_of: dt.datetime, name: str,
    retailer_map: DataFrame | None = None,
) -> DataFrame:
    """The rows with one more column ``name``: the distinct error types that the fused checks
    find in each. Duplicates are not among them, as they show only between rows."""
    source, entries = fused_entries(rows, rules, markets, as_of, retailer_map=retailer_map)
    types = F.array_distinct(F.transform(entries, lambda e: e["error_type"]))
    return source.select(*[rows[c] for c in rows.columns], types.alias(name))


def fused_row_findings(rows: DataFrame, rules: RuleBook, markets: Markets, as_of: dt.datetime,
                       with_odd_types: bool = True) -> DataFrame:
    """Findings of every row-local check and the odd-type check in one projection."""
    return fused_findings(rows, rules, markets, as_of, with_odd_types)


def numeric_findings(ctx: AuditContext, countries_with_rows: DataFrame | None) -> DataFrame:
    """Non-numeric listed columns, as findings without a record or context."""
    found = rc.numeric_column_check(enabled_rules(ctx.rule_sheet), ctx.market_config, ctx.sales.schema)
    if countries_with_rows is not None:
        found = found.join(countries_with_rows, "country", "left_semi")
    return found.select(
        *[
            (F.col(f.name) if f.name in ("country", "error_type", "columns") else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in FINDING_SCHEMA.fields
        ]
    )


def row_check_log(ctx: AuditContext, batch: DataFrame) -> DataFrame:
    """Every row-level finding of the batch: row-local and odd-type checks fused in one
    pass, duplicates from their aggregate, non-numeric columns once per market."""
    fused = fused_row_findings(batch, ctx.rules, ctx.markets, ctx.as_of)
    dups = rc.duplicate_check(batch, ctx.rules, ctx.markets)
    nonempty = batch.select(ctx.markets.country().alias("country")).distinct()
    return fused.unionByName(dups).unionByName(numeric_findings(ctx, nonempty))


def key_check_log(ctx: AuditContext, batch: DataFrame) -> DataFrame:
    """Key findings of the batch for the key checks each market switches on, in one
    pass: the retailer map is broadcast, the key references are row-local."""
    codes = ctx.markets.codes
    retailer_on = [c for c in codes if _on(ctx.rules, c, "Retailer Key")]
    store_on = [c for c in codes if _on(ctx.rules, c, "Store Key")]
    product_on = [c for c in codes if _on(ctx.rules, c, "Product Key")]
    scoped = batch.where(F.col("market").isin(*sorted(set(retailer_on + store_on + product_on))))
    joined = kc.with_mapped_name(scoped, ctx.retailer_map)
    return explode_entries(joined, ctx.markets, kc.key_entries(retailer_on, store_on, product_on))


def whole_feed_findings(ctx: AuditContext, rows: DataFrame) -> DataFrame:
    """Findings of every row and key check over the given rows, whatever the switches:
    row-local, odd-type and key checks fused in one pass, plus duplicates. Each carries its
    row's ``market``, which a market without configuration has although it has no country."""
    keep = ("market",)
    fused = fused_findings(rows, ctx.rules, ctx.markets, ctx.as_of, retailer_map=ctx.retailer_map, keep=keep)
    return fused.unionByName(rc.duplicate_check(rows, ctx.rules, ctx.markets, keep=keep))


# -- profile ---------------------------------------------------------------------------


def table_summary(ctx: AuditContext, batch: DataFrame, codes: list[str], scopes: DataFrame | None = None) -> DataFrame:
    """One profile row per audited market, each metric null when its switch is off. With
    ``scopes`` (market and more columns) there is one row for each of its rows instead,
    those without sales rows included."""
    scope = tuple(c for c in scopes.columns if c != "market") if scopes is not None else ()
    metrics = profile.market_metrics(batch, scope)
    miss = profile.missing_columns(ctx.market_config, ctx.sales.columns)
    refresh = profile.last_refresh(ctx.spark, ctx.market_config, ctx.rule_sheet, ctx.resolve_table)
    base = (
        ctx.market_config.where(F.col("market_code").isin(*codes))
        .select(F.col("market_code").alias("market"), F.col("market_name").alias("country"))
        .transform(lambda df: df if scopes is None else df.join(scopes, "market"))
        .join(metrics, ["market", *scope], "left")
        .join(miss, "country", "left")
        .join(refresh, "country", "left")
    )
    values = {
        "missing_columns": F.col("missing_columns"),
        "number_of_rows": F.coalesce(F.col("number_of_rows"), F.lit(0)).cast("bigint"),
        "number_of_columns": F.lit(len(ctx.sales.columns)).cast("bigint"),
        "total_sales_amount": F.coalesce(F.col("total_sales_amount"), F.lit(0.0)),
        "total_unit_sales_quantity": F.coalesce(F.col("total_unit_sales_quantity"), F.lit(0.0)),
        "last_refresh": F.col("last_refresh"),
        "empty_rows": F.coalesce(F.col("empty_rows"), F.lit(0)).cast("bigint"),
    }
    cols = [F.col("country"), *scope]
    for name, switch in PROFILE_SWITCHES.items():
        on = [c for c in codes if _on(ctx.rules, c, switch)]
        dtype = SUMMARY_SCHEMA[name].dataType
        cols.append(F.when(F.col("market").isin(*on), values[name]).cast(dtype).alias(name))
    return base.select(*cols)


# -- gaps, dormancy, totals ------------------------------------------------------------


def new_gaps(ctx: AuditContext, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch's stretches of retailer and of product gaps, for the markets that switch each on."""
    codes = ctx.markets.codes
    retailer_on = [c for c in codes if _on(ctx.rules, c, "Missing Retailer")]
    product_on = [c for c in codes if _on(ctx.rules, c, "Missing Product")]
    return (
        gap_ops.retailer_stretches(batch.where(F.col("market").isin(*retailer_on)), ctx.markets),
        gap_ops.product_stretches(batch.where(F.col("market").isin(*product_on)), ctx.markets),
    )


def gap_report(ctx: AuditContext, batch: DataFrame, history: DataFrame) -> DataFrame:
    """The gap history after merging the batch's new retailer and product gaps."""
    retailer, product = new_gaps(ctx, batch)
    return gap_ops.merge_gap_history(history, retailer.unionByName(product), stretches=True)


def dormant_sets(ctx: AuditContext, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dormant stores and dormant products of the batch, for the markets that switch
    each on, as entity rows of the dormancy tables."""
    codes = ctx.markets.codes
    store_on = [c for c in codes if _on(ctx.rules, c, "Dormant Store")]
    product_on = [c for c in codes if _on(ctx.rules, c, "Dormant Product")]
    stores = dormant_stores(batch.where(F.col("market").isin(*store_on)), ctx.markets)
    products = dormant_products(batch.where(F.col("market").isin(*product_on)), ctx.markets)
    rest = ["record_id", "sales_date", "year_month", "sales_amount", "previous_average_sale", "drop_percentage"]
    return (
        stores.select("country", F.col("retailer_store_id").alias("entity"), *rest),
        products.select("country", F.col("prod_key").alias("entity"), *rest),
    )


def dormancy_report(ctx: AuditContext, batch: DataFrame) -> DataFrame:
    """Dormant stores and products of the batch for the markets that switch them on."""
    stores, products = dormant_sets(ctx, batch)
    return stores.withColumn("entity_type", F.lit("store")).unionByName(
        products.withColumn("entity_type", F.lit("product"))
    ).select(*DORMANCY_SCHEMA.fieldNames())


def totals_markets(ctx: AuditContext, codes: list[str]) -> list[str]:
    return [c for c in codes if _on(ctx.rules, c, "Month on Month Growth")]


def refresh_monthly_totals(ctx: AuditContext, codes: list[str], path: str) -> DataFrame:
    """Recompute the monthly totals of the given markets over the whole feeds and
    replace only their part of the totals table.

    The table is versioned: the new version holds the other markets' stored rows and the
    refreshed markets' new totals, partitioned by country; nothing stored is deleted, and
    readers see the latest finished version. Refreshing twice gives the same table.
    """
    refreshed = totals_markets(ctx, codes)
    table = VersionedTable(ctx.spark, path, MONTHLY_TOTALS_SCHEMA)
    if refreshed:
        totals = monthly_totals(
            ctx.sales.where(F.col("market").isin(*refreshed)), ctx.markets, DEFAULT_START, ctx.as_of_date
        ).select(*MONTHLY_TOTALS_SCHEMA.fieldNames())
        names = [ctx.markets.name_of(c) for c in refreshed]
        kept = table.read_or_empty().where(~F.col("country").isin(*names))
        table.write(kept.unionByName(totals), partition_by=["country"])
    return table.read_or_empty().select(*MONTHLY_TOTALS_SCHEMA.fieldNames())


# -- one market, all markets -------------------------------------------------------------


@dataclass
class AuditStore:
    """Where an audit keeps its results and state."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def watermarks(self) -> VersionedTable:
        return VersionedTable(self.spark, self.table("watermarks"), WATERMARK_SCHEMA)

    def gap_history(self, entity_type: str) -> VersionedTable:
        return VersionedTable(self.spark, self.table(f"{entity_type}_gaps"), GAP_SCHEMA)

    def seed(self, ctx: AuditContext) -> None:
        """Start the store from the input watermark and gap-history tables, once."""
        wm = self.watermarks()
        if wm.latest() is None:
            wm.write(ctx.watermarks.select("market", "latest_date"))
        for et in self.entity_types(ctx):
            hist = self.gap_history(et)
            if hist.latest() is None:
                rows = ctx.gap_history.where(F.col("entity_type") == et).select(*GAP_COLUMNS)
                hist.write(rows, partition_by=["country"])

    @staticmethod
    def entity_types(ctx: AuditContext) -> list[str]:
        """The kinds of entity with a gap history: retailers, products and any other stored one."""
        stored = {r[0] for r in ctx.gap_history.select("entity_type").distinct().collect()}
        return sorted(stored | {"retailer", "product"})


DORMANT_TABLE_SCHEMA = T.StructType([f for f in DORMANCY_SCHEMA.fields if f.name != "entity_type"])


def result_sets(ctx: AuditContext, batch: DataFrame, codes: list[str]) -> dict[str, tuple[DataFrame, T.StructType]]:
    """The appended result sets of an audit batch, with their table schemas."""
    stores, products = dormant_sets(ctx, batch)
    return {
        "summary": (table_summary(ctx, batch, codes), SUMMARY_SCHEMA),
        "row_findings": (row_check_log(ctx, batch), FINDING_SCHEMA),
        "key_findings": (key_check_log(ctx, batch), FINDING_SCHEMA),
        "dormant_stores": (stores, DORMANT_TABLE_SCHEMA),
        "dormant_products": (products, DORMANT_TABLE_SCHEMA),
    }


def run_audit(
    ctx: AuditContext, store: AuditStore, only: list[str] | None = None, save_watermark: bool = True
) -> list[str]:
    """Audit the watermarked markets (all, or those in ``only``) in one pass.

    The batch of every audited market is read once with literal bounds and written as
    Parquet, of which each check reads its own columns. Each result table gets one guarded append (whole per country or not
    at all), each gap history one merge written as a new version, the totals table a
    replacement of the audited markets' partitions. The watermark state is written last,
    once everything else is, so a stopped run is repeated as it is. With
    ``save_watermark`` false the run ends before that step. Returns the audited markets.
    """
    spark = ctx.spark
    store.seed(ctx)
    wm_table = store.watermarks()
    state = wm_table.read()
    bounds = [b for b in ctx.bounds(state) if only is None or b[0] in only]
    codes = sorted(b[0] for b in bounds)
    if not codes:
        return []
    batch = stored_as_parquet(feeds.audit_batch(ctx.sales, bounds), "audit-batch")
    publish(spark, result_sets(ctx, batch, codes), store.root, [ctx.markets.name_of(c) for c in codes])

    retailer_new, product_new = new_gaps(ctx, batch)
    for et, new in (("retailer", retailer_new), ("product", product_new)):
        hist = store.gap_history(et)
        hist.write(gap_ops.merge_gap_history(hist.read_or_empty(), new, stretches=True), partition_by=["country"])

    refresh_monthly_totals(ctx, codes, store.table("monthly_totals"))

    # Results are all written: only now do the watermarks move.
    if save_watermark:
        wm_table.write(advance_watermark(state, batch, ctx.as_of_date))
    return codes


def audit_market(
    ctx: AuditContext, store: AuditStore, market: str, save_watermark: bool = True
) -> dict[str, int] | None:
    """Audit one market from its stored watermark, publish its results, then advance
    its watermark. Returns the rows each result table holds for the market, or None
    when the market has no watermark or no configuration."""
    if not run_audit(ctx, store, [market], save_watermark):
        return None
    return held_rows(ctx, store, market)


def held_rows(ctx: AuditContext, store: AuditStore, market: str) -> dict[str, int]:
    """Rows each result table holds for a market. A switched-off check adds none, but the
    gap tables still hold, and count, the market's stored history."""
    spark = ctx.spark
    country = ctx.markets.name_of(market)
    rules = ctx.rules.market(market)
    out = {}
    for table in ("summary", "row_findings", "key_findings", "dormant_stores", "dormant_products"):
        df = read_result_table(spark, store.table(table), T.StructType([T.StructField("country", T.StringType())]))
        out[table] = df.where(F.col("country") == country).count()
    for et in ("retailer", "product"):
        out[f"{et}_gaps"] = store.gap_history(et).read_or_empty().where(F.col("country") == country).count()
    totals = VersionedTable(spark, store.table("monthly_totals"), MONTHLY_TOTALS_SCHEMA).read_or_empty()
    out["monthly_totals"] = totals.where(F.col("country") == country).count() if rules.on("Month on Month Growth") else 0
    return out


def held_rows_by_country(ctx: AuditContext, store: AuditStore) -> DataFrame:
    """Rows per result table and country, as the store holds them now."""
    spark = ctx.spark
    country_only = T.StructType([T.StructField("country", T.StringType())])
    parts = []
    for table in RESULT_TABLES:
        if table in ("retailer_gaps", "product_gaps"):
            df = store.gap_history(table.split("_")[0]).read_or_empty().select("country")
        elif table == "monthly_totals":
            df = VersionedTable(spark, store.table(table), MONTHLY_TOTALS_SCHEMA).read_or_empty().select("country")
        else:
            df = read_result_table(spark, store.table(table), country_only)
        parts.append(df.groupBy("country").agg(F.count(F.lit(1)).alias("rows")).withColumn("result_table", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("result_table", "country", "rows")


def audit_all(ctx: AuditContext, store: AuditStore) -> DataFrame:
    """Audit every configured market with a watermark and return the watermark state
    afterwards. After a stop the same call resumes: the guarded append refuses result
    sets already written, the gap merge is idempotent and the totals replace their
    partitions."""
    run_audit(ctx, store)
    return store.watermarks().read()


# ---------------------------------------------------------------------------------------
# Reference SQL of the audit-batch results (DuckDB): the checks' SQL with the feeds
# replaced by the watermarked batches, so groups and modes form within a market's batch.

def _on_batch(sql: str) -> str:
    return sql.replace(sqltext.SALES, f"({feeds.AUDIT_BATCH_SQL})")


def _switched_on(check_name: str) -> str:
    return (
        "(SELECT mc.market_name FROM market_config mc JOIN (SELECT DISTINCT * FROM rule_sheet) r "
        f"ON r.market = mc.market_code WHERE r.check_name = '{check_name}' AND lower(r.setting) = 'yes')"
    )


_NO_CONTEXT = ", ".join(
    f"CAST(NULL AS {'BIGINT' if f.dataType == T.LongType() else 'DOUBLE' if f.dataType == T.DoubleType() else 'DATE' if f.dataType == T.DateType() else 'VARCHAR'}) AS {f.name}"
    for f in FINDING_SCHEMA.fields[4:]
)

ROW_CHECK_LOG_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT * FROM ({_on_batch(q)})"
        for q in (
            rc.MISSING_VALUE_SQL,
            rc.NAN_VALUE_SQL,
            rc.DUPLICATE_ROWS_SQL,
            rc.CONTROL_CHARACTER_SQL,
            rc.NEGATIVE_VALUE_SQL,
            rc.ZERO_MISMATCH_SQL,
            rc.ODD_TYPE_SQL,
            rc.COUNTRY_CODE_MISMATCH_SQL,
            rc.FUTURE_DATE_SQL,
        )
    ]
    + [
        f"""SELECT CAST(NULL AS BIGINT) AS record_id, n.country, n.error_type, n.columns, {_NO_CONTEXT}
FROM ({rc.NON_NUMERIC_COLUMNS_SQL}) n JOIN market_config mc ON mc.market_name = n.country
WHERE mc.market_code IN (SELECT DISTINCT market FROM ({feeds.AUDIT_BATCH_SQL}))"""
    ]
)

KEY_CHECK_LOG_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_on_batch(q)}) WHERE country IN {_switched_on(switch)}"
    for q, switch in (
        (kc.RETAILER_NAME_MISMATCH_SQL, "Retailer Key"),
        (kc.STORE_KEY_MISMATCH_SQL, "Store Key"),
        (kc.PRODUCT_KEY_MISMATCH_SQL, "Product Key"),
    )
)

DORMANCY_REPORT_SQL = f"""
SELECT country, 'store' AS entity_type, retailer_store_id AS entity, record_id, sales_date, year_month,
       sales_amount, previous_average_sale, drop_percentage
FROM ({_on_batch(dormancy.DORMANT_STORES_SQL)}) WHERE country IN {_switched_on("Dormant Store")}
UNION ALL
SELECT country, 'product', prod_key, record_id, sales_date, year_month, sales_amount, previous_average_sale,
       drop_percentage
FROM ({_on_batch(dormancy.DORMANT_PRODUCTS_SQL)}) WHERE country IN {_switched_on("Dormant Product")}
"""

# The last refresh time of a table is file metadata SQL cannot read; this states every
# other column of the summary and leaves last_refresh out.
TABLE_SUMMARY_WITHOUT_REFRESH_SQL = f"""
WITH b AS ({feeds.AUDIT_BATCH_SQL}),
m AS (SELECT mc.market_code, mc.market_name FROM market_config mc JOIN watermarks w ON w.market = mc.market_code),
sw AS (SELECT market, check_name, bool_or(coalesce(lower(setting) = 'yes', false)) AS on_
       FROM (SELECT DISTINCT * FROM rule_sheet) WHERE section = 'profile' GROUP BY ALL),
metrics AS (
  SELECT market, count(*) AS n,
         CAST(coalesce(sum(pos_sales_amt), 0) AS DOUBLE) AS amt,
         coalesce(sum(CASE WHEN pos_unit_sales_qty IS NULL OR isnan(pos_unit_sales_qty) OR isinf(pos_unit_sales_qty)
                           THEN 0 ELSE pos_unit_sales_qty END), 0) AS qty,
         count(*) FILTER (WHERE {" AND ".join(
             f"({c} IS NULL OR isnan({c}))" if c in ("pos_unit_sales_qty", "pos_volume_sales_qty") else f"{c} IS NULL"
             for c in DATA_COLUMNS)}) AS empty
  FROM b GROUP BY market
),
miss AS ({profile.MISSING_COLUMNS_SQL})
SELECT m.market_name AS country,
  CASE WHEN (SELECT on_ FROM sw WHERE sw.market = m.market_code AND check_name = 'All Columns Exist') THEN miss.missing_columns END AS missing_columns,
  CASE WHEN (SELECT on_ FROM sw WHERE sw.market = m.market_code AND check_name = 'Total Rows') THEN coalesce(metrics.n, 0) END AS number_of_rows,
  CASE WHEN (SELECT on_ FROM sw WHERE sw.market = m.market_code AND check_name = 'Total Columns') THEN 51 END AS number_of_columns,
  CASE WHEN (SELECT on_ FROM sw WHERE sw.market = m.market_code AND check_name = 'Total Sales') THEN coalesce(metrics.amt, 0) END AS total_sales_amount,
  CASE WHEN (SELECT on_ FROM sw WHERE sw.market = m.market_code AND check_name = 'Total Quantity') THEN coalesce(metrics.qty, 0) END AS total_unit_sales_quantity,
  CASE WHEN (SELECT on_ FROM sw WHERE sw.market = m.market_code AND check_name = 'Empty Rows') THEN coalesce(metrics.empty, 0) END AS empty_rows
FROM m LEFT JOIN metrics ON metrics.market = m.market_code LEFT JOIN miss ON miss.country = m.market_name
"""

MONTHLY_TOTALS_REFRESH_SQL = f"""
SELECT t.* FROM ({MONTHLY_TOTALS_SQL}) t
JOIN market_config mc ON mc.market_name = t.country
JOIN watermarks w ON w.market = mc.market_code
WHERE t.country IN {_switched_on("Month on Month Growth")}
"""

# The watermark state after auditing every configured market that has a watermark: its
# batch's greatest date capped at the audit date, or the old value for an empty batch.
AUDITED_WATERMARKS_SQL = f"""
WITH b AS ({feeds.AUDIT_BATCH_SQL}),
latest AS (SELECT market, least(max(sales_date), DATE '2027-01-10') AS new_date FROM b GROUP BY market)
SELECT w.market, coalesce(l.new_date, w.latest_date) AS latest_date
FROM watermarks w LEFT JOIN latest l ON l.market = w.market
"""

GAP_REPORT_SQL = gap_ops.merge_sql(
    f"SELECT * FROM ({_on_batch(gap_ops.RETAILER_GAPS_SQL)}) WHERE country IN {_switched_on('Missing Retailer')} "
    f"UNION ALL SELECT * FROM ({_on_batch(gap_ops.PRODUCT_GAPS_SQL)}) WHERE country IN {_switched_on('Missing Product')}"
)


def audit_market_run_sql(market: str = "TH") -> str:
    """Reference SQL of the rows each result table holds for one audited market."""
    name = f"(SELECT market_name FROM market_config WHERE market_code = '{market}')"
    audited = f"EXISTS (SELECT 1 FROM market_config mc JOIN watermarks w ON w.market = mc.market_code " \
              f"WHERE mc.market_code = '{market}')"

    def held(sql: str, extra: str = "TRUE") -> str:
        return f"(SELECT count(*) FROM ({sql}) WHERE country = {name} AND {extra})"

    parts = [
        ("summary", "1"),
        ("row_findings", held(ROW_CHECK_LOG_SQL)),
        ("key_findings", held(KEY_CHECK_LOG_SQL)),
        ("retailer_gaps", held(GAP_REPORT_SQL, "entity_type = 'retailer'")),
        ("product_gaps", held(GAP_REPORT_SQL, "entity_type = 'product'")),
        ("dormant_stores", held(DORMANCY_REPORT_SQL, "entity_type = 'store'")),
        ("dormant_products", held(DORMANCY_REPORT_SQL, "entity_type = 'product'")),
        ("monthly_totals", held(MONTHLY_TOTALS_REFRESH_SQL)),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS result_table, CAST({expr} AS BIGINT) AS rows_written WHERE {audited}"
        for table, expr in parts
    )


AUDIT_MARKET_RUN_SQL = audit_market_run_sql("TH")
