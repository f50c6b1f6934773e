"""Reports built on the sales rows and on the audit's findings: finding counts and
trends, quality scorecards, missing-value profiles, quarantine, re-delivered lines, late
arrivals, feed freshness, gap summaries and duplicate-key hotspots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import CONTROL_CHARS, control_char_count
from ..functions.keys import line_digest
from ..functions.values import missing
from ..schema import FEED_COLUMNS, FEED_FIELDS, LINE_COLUMNS
from ..session import stored_as_parquet
from ..sources.config import Markets
from . import key_checks, row_checks
from .gaps import PRODUCT_GAPS_SQL, RETAILER_GAPS_SQL


def findings_by_error_type(findings: DataFrame) -> DataFrame:
    """Findings and distinct flagged records per country and error type."""
    return findings.groupBy("country", "error_type").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("record_id").alias("flagged_rows")
    )


def findings_monthly_trend(findings: DataFrame) -> DataFrame:
    """Findings per country, error type and month of the finding's sales date."""
    return findings.groupBy("country", "error_type", F.trunc("sales_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("findings")
    )


def findings_by_column(findings: DataFrame) -> DataFrame:
    """Findings per country, error type and named column: which columns fail most.

    A finding naming several columns counts once for each of them."""
    named = findings.where(F.col("columns").isNotNull()).select(
        "country", "error_type", "record_id", F.explode(F.split("columns", ", ")).alias("column_name")
    )
    return named.groupBy("country", "error_type", "column_name").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("record_id").alias("flagged_rows")
    )


def control_char_cells(rows: DataFrame, rules, markets: Markets) -> DataFrame:
    """Per row and listed text column holding non-display characters: how many it holds
    and which code points they are, so the source can be repaired.

    One unpivot of the listed text columns and a filter, in the same stage as the scan."""
    per_market = rules.per_market_columns("Bad Character", markets.codes, set(rows.columns))
    cols = sorted({c for cs in per_market.values() for c in cs if isinstance(rows.schema[c].dataType, T.StringType)})
    schema = "record_id bigint, country string, column_name string, control_chars int, code_points array<int>"
    if not cols:
        return rows.sparkSession.createDataFrame([], schema)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.when(F.col("market").isin(*[m for m, cs in per_market.items() if c in cs]), F.col(c)).alias("v"),
                )
                for c in cols
            ]
        )
    )
    found = rows.select("record_id", "market", cells.alias("_c")).where(F.col("_c.v").rlike(CONTROL_CHARS))
    chars = F.regexp_extract_all(F.col("_c.v"), F.lit(f"({CONTROL_CHARS})"), 1)
    return found.select(
        "record_id",
        markets.country().alias("country"),
        F.col("_c.column_name").alias("column_name"),
        control_char_count(F.col("_c.v")).cast("int").alias("control_chars"),
        F.array_sort(F.array_distinct(F.transform(chars, lambda ch: F.ascii(ch)))).alias("code_points"),
    )


def flagged_records(findings: DataFrame) -> DataFrame:
    """Distinct records with at least one finding: (record_id, market, sorted reasons)."""
    return (
        findings.where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(F.min("market").alias("market"), F.array_sort(F.collect_set("error_type")).alias("reasons"))
    )


def retailer_quality_scorecard(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Share of rows with a finding, per market, retailer and month.

    Findings carry their row's market, retailer and date, so rows and flagged records are
    counted apart and only the counts meet; the feed itself is never joined.
    """
    group = ["market", "retailer_id", "month"]
    month = F.trunc("sales_date", "month").alias("month")
    delivered = rows.groupBy("market", "retailer_id", month).agg(F.count(F.lit(1)).alias("rows"))
    flagged = (
        findings.where(F.col("record_id").isNotNull())
        .select("record_id", "market", "retailer_id", month)
        .distinct()
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("flagged_rows"))
    )
    return (
        delivered.unionByName(flagged, allowMissingColumns=True)
        .groupBy(*group)
        .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("flagged_rows"), F.lit(0)).alias("flagged_rows"))
        .withColumn("flagged_share", F.col("flagged_rows") / F.col("rows"))
    )


def quarantine(rows: DataFrame, findings: DataFrame, cut_lineage: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split rows into clean rows (all feed columns) and quarantined rows with reasons.

    The flagged records are the quarantined side; every other row is clean. Callers that
    write both sides pass ``cut_lineage=True``: the flagged records are then stored once,
    so the checks run once and only the clean side reads the rows again. ``rows`` may lack rows
    known to be flagged: their records come from the findings.

    The rows are wide and the flagged records can be too many for a broadcast. A hash table of
    a partition's record ids is small, whereas a merge join would sort, and spill, whole rows.
    """
    held = flagged_records(findings)
    if cut_lineage:
        held = stored_as_parquet(held, "flagged-records")
    ids = held.select("record_id").hint("shuffle_hash")
    return rows.join(ids, "record_id", "left_anti").select(*rows.columns), held


def column_missing_profile(rows: DataFrame, market_config: DataFrame, markets: Markets) -> DataFrame:
    """Missing values per configured market and feed column, in one aggregate."""
    cols = [c for c in rows.columns if c not in ("record_id", "market")]
    agg = rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(F.col(c), rows.schema[c].dataType)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    per_market = market_config.select(F.col("market_code").alias("market")).join(agg, "market", "left")
    stacked = per_market.select(
        "market",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_m{i}"), F.lit(0)).alias("missing"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(
        markets.country().alias("country"),
        F.col("_c.column_name").alias("column_name"),
        "rows",
        F.col("_c.missing").cast("bigint").alias("missing"),
        F.when(F.col("rows") > 0, F.col("_c.missing") / F.col("rows")).alias("missing_share"),
    )


def redelivered_lines(rows: DataFrame) -> DataFrame:
    """Lines delivered more than once: rows equal on market and every content column.

    A grouped aggregate on the market and a digest of the line's content columns, so the
    shuffle carries four small columns per row instead of the whole line; the first copy
    is a ``min`` over (insert time, record id).
    """
    content = [c for c in LINE_COLUMNS if c in rows.columns and c != "market"]
    return (
        rows.select("market", line_digest(rows, content).alias("_line"), "bq_insert_timestamp", "record_id")
        .groupBy("market", "_line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("bq_insert_timestamp", "record_id")).alias("_first"),
            F.max("bq_insert_timestamp").alias("last_insert"),
        )
        .where(F.col("copies") > 1)
        .select(F.col("_first.record_id").alias("first_record_id"), "market", "copies", "last_insert")
    )


def late_arrivals(rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Rows loaded after their market's watermark had passed their sales date."""
    wm = watermarks.select("market", "latest_date")
    joined = rows.join(wm, "market")
    cutoff = F.date_add("latest_date", 1).cast("timestamp")
    return joined.where(
        (F.col("sales_date") <= F.col("latest_date")) & (F.col("bq_insert_timestamp") >= cutoff)
    ).select(
        "record_id",
        "market",
        "sales_date",
        "bq_insert_timestamp",
        F.datediff(F.to_date("bq_insert_timestamp"), F.col("sales_date")).alias("days_late"),
    )


def feed_freshness(detail: DataFrame, month: DataFrame, retailer_map: DataFrame, as_of: dt.date) -> DataFrame:
    """Per mapped retailer and feed: last sales date up to ``as_of``, last load, lag."""

    def latest(feed: DataFrame, name: str) -> DataFrame:
        return (
            feed.where(F.col("sales_date") <= F.lit(as_of))
            .groupBy("market", "retailer_id")
            .agg(F.max("sales_date").alias("last_sales_date"), F.max("bq_insert_timestamp").alias("last_load"))
            .withColumn("feed", F.lit(name))
        )

    both = latest(detail, "detail").unionByName(latest(month, "month"))
    feeds = retailer_map.select("market", "retailer_id", F.explode(F.array(F.lit("detail"), F.lit("month"))).alias("feed"))
    return feeds.join(both, ["market", "retailer_id", "feed"], "left").select(
        "market",
        "retailer_id",
        "feed",
        "last_sales_date",
        "last_load",
        F.datediff(F.lit(as_of), F.col("last_sales_date")).alias("days_behind"),
    )


def gap_summary(gaps: DataFrame) -> DataFrame:
    """Gaps, distinct entities and gap days per country, entity type and grain."""
    return gaps.groupBy("country", "entity_type", "missing_period").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.countDistinct("entity").alias("entities"),
        F.sum(F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("gap_days"),
    )


def duplicate_key_hotspots(rows: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` largest groups sharing market, date, product and retailer.

    Counted with a map-side aggregate; the ranking runs on the group counts only, as a
    global top-k that keeps ``top`` rows per task before the final sort.
    """
    keys = ["market", "sales_date", "prod_key", "retailer_id"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keys, "rows"
    )


# Reference SQL of the reports (DuckDB).
_SALES = "(SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month)"


def _line_group_sql(source: str) -> str:
    keys = ", ".join(["market", *[c for c in LINE_COLUMNS if c != "market"]])
    return f"""
SELECT arg_min(record_id, (bq_insert_timestamp, record_id)) AS first_record_id, market,
       count(*) AS copies, max(bq_insert_timestamp) AS last_insert
FROM {source} GROUP BY {keys}
"""


REDELIVERED_LINES_SQL = f"SELECT * FROM ({_line_group_sql(_SALES)}) WHERE copies > 1"

FIRST_COPIES_SQL = f"""
SELECT g.first_record_id AS record_id, g.market, p.bq_insert_timestamp
FROM ({_line_group_sql("pos_detail")}) g JOIN pos_detail p ON p.record_id = g.first_record_id
"""

LATE_ARRIVALS_SQL = f"""
SELECT s.record_id, s.market, s.sales_date, s.bq_insert_timestamp,
       CAST(datediff('day', s.sales_date, CAST(timezone('UTC', s.bq_insert_timestamp) AS DATE)) AS INTEGER) AS days_late
FROM {_SALES} s JOIN watermarks w ON w.market = s.market
WHERE s.sales_date <= w.latest_date
  AND s.bq_insert_timestamp >= timezone('UTC', CAST(w.latest_date + 1 AS TIMESTAMP))
"""

FEED_FRESHNESS_SQL = """
WITH f AS (
  SELECT 'detail' AS feed, market, retailer_id, max(sales_date) AS last_sales_date, max(bq_insert_timestamp) AS last_load
  FROM pos_detail WHERE sales_date <= DATE '2027-01-10' GROUP BY ALL
  UNION ALL
  SELECT 'month', market, retailer_id, max(sales_date), max(bq_insert_timestamp)
  FROM pos_month WHERE sales_date <= DATE '2027-01-10' GROUP BY ALL
)
SELECT m.market, m.retailer_id, feeds.feed, f.last_sales_date, f.last_load,
       CAST(datediff('day', f.last_sales_date, DATE '2027-01-10') AS INTEGER) AS days_behind
FROM retailer_map m CROSS JOIN (VALUES ('detail'), ('month')) feeds(feed)
LEFT JOIN f ON f.market = m.market AND f.retailer_id = m.retailer_id AND f.feed = feeds.feed
"""

DUPLICATE_KEY_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, market NULLS FIRST, sales_date NULLS FIRST,
                                prod_key NULLS FIRST, retailer_id NULLS FIRST) AS INTEGER) AS rank,
       market, sales_date, prod_key, retailer_id, rows
FROM (SELECT market, sales_date, prod_key, retailer_id, count(*) AS rows FROM {_SALES} GROUP BY ALL)
ORDER BY rank LIMIT 100
"""

COLUMN_MISSING_PROFILE_SQL = f"""
WITH s AS {_SALES},
flags AS (
  UNPIVOT (SELECT market, {", ".join(
      (f'CAST(({n} IS NULL OR isnan({n})) AS INTEGER) AS "{n}"' if n in ("pos_unit_sales_qty", "pos_volume_sales_qty")
       else f'CAST(({n} IS NULL) AS INTEGER) AS "{n}"')
      for n in FEED_COLUMNS if n not in ("record_id", "market"))} FROM s)
  ON COLUMNS(* EXCLUDE (market)) INTO NAME column_name VALUE missing
),
names AS (SELECT unnest([{", ".join(repr(n) for n in FEED_COLUMNS if n not in ("record_id", "market"))}]) AS column_name),
agg AS (SELECT market, column_name, count(*) AS rows, sum(missing) AS missing FROM flags GROUP BY ALL)
SELECT mc.market_name AS country, names.column_name, coalesce(agg.rows, 0) AS rows,
       CAST(coalesce(agg.missing, 0) AS BIGINT) AS missing,
       CASE WHEN coalesce(agg.rows, 0) = 0 THEN NULL ELSE agg.missing / agg.rows END AS missing_share
FROM market_config mc CROSS JOIN names
LEFT JOIN agg ON agg.market = mc.market_code AND agg.column_name = names.column_name
"""


def _whole_findings_sql() -> str:
    """Findings of every row and key check over the whole feeds, as reference SQL."""
    parts = (
        row_checks.MISSING_VALUE_SQL,
        row_checks.NAN_VALUE_SQL,
        row_checks.DUPLICATE_ROWS_SQL,
        row_checks.CONTROL_CHARACTER_SQL,
        row_checks.NEGATIVE_VALUE_SQL,
        row_checks.ZERO_MISMATCH_SQL,
        row_checks.ODD_TYPE_SQL,
        row_checks.COUNTRY_CODE_MISMATCH_SQL,
        row_checks.FUTURE_DATE_SQL,
        key_checks.RETAILER_NAME_MISMATCH_SQL,
        key_checks.STORE_KEY_MISMATCH_SQL,
        key_checks.PRODUCT_KEY_MISMATCH_SQL,
    )
    return "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in parts)


WHOLE_FINDINGS_SQL = _whole_findings_sql()

FINDINGS_BY_ERROR_TYPE_SQL = f"""
SELECT country, error_type, count(*) AS findings, count(DISTINCT record_id) AS flagged_rows
FROM ({WHOLE_FINDINGS_SQL}) GROUP BY ALL
"""

FINDINGS_MONTHLY_TREND_SQL = f"""
SELECT country, error_type, CAST(date_trunc('month', sales_date) AS DATE) AS month, count(*) AS findings
FROM ({WHOLE_FINDINGS_SQL}) GROUP BY ALL
"""

FINDINGS_BY_COLUMN_SQL = f"""
SELECT country, error_type, column_name, count(*) AS findings, count(DISTINCT record_id) AS flagged_rows
FROM (SELECT country, error_type, record_id, unnest(string_split(columns, ', ')) AS column_name
      FROM ({WHOLE_FINDINGS_SQL}) WHERE columns IS NOT NULL)
GROUP BY ALL
"""

RETAILER_QUALITY_SCORECARD_SQL = f"""
WITH flagged AS (SELECT DISTINCT record_id FROM ({WHOLE_FINDINGS_SQL}) WHERE record_id IS NOT NULL)
SELECT s.market, s.retailer_id, CAST(date_trunc('month', s.sales_date) AS DATE) AS month, count(*) AS rows,
       count(f.record_id) AS flagged_rows, count(f.record_id) / count(*) AS flagged_share
FROM {_SALES} s LEFT JOIN flagged f ON f.record_id = s.record_id
GROUP BY ALL
"""

QUARANTINED_ROWS_SQL = f"""
WITH f AS (SELECT record_id, list_sort(list_distinct(list(error_type))) AS reasons
           FROM ({WHOLE_FINDINGS_SQL}) WHERE record_id IS NOT NULL GROUP BY record_id)
SELECT s.record_id, s.market, f.reasons FROM {_SALES} s JOIN f ON f.record_id = s.record_id
"""


def _gap_summary_sql() -> str:
    return f"""
SELECT country, entity_type, missing_period, count(*) AS gaps, count(DISTINCT entity) AS entities,
       CAST(sum(datediff('day', gap_start, gap_end) + 1) AS BIGINT) AS gap_days
FROM (SELECT * FROM ({RETAILER_GAPS_SQL}) UNION ALL SELECT * FROM ({PRODUCT_GAPS_SQL}))
GROUP BY ALL
"""


GAP_SUMMARY_SQL = _gap_summary_sql()

FEED_TEXT_COLUMNS = [(n, t) for n, t in FEED_FIELDS if isinstance(t, T.StringType) and n != "market"]

CONTROL_CHAR_CELLS_SQL = f"""
WITH r AS (SELECT DISTINCT market, column_name FROM rule_sheet
           WHERE section = 'row' AND check_name = 'Bad Character' AND lower(setting) = 'yes'
             AND column_name IS NOT NULL),
cells AS (
  UNPIVOT (SELECT record_id, market, {", ".join(f'"{c}"' for c, t in FEED_TEXT_COLUMNS)} FROM {_SALES})
  ON COLUMNS(* EXCLUDE (record_id, market)) INTO NAME column_name VALUE v
),
hits AS (
  SELECT c.record_id, c.market, c.column_name,
         regexp_extract_all(c.v, '[\\x00-\\x1F\\x7F-\\x9F]') AS chars
  FROM cells c JOIN r ON r.market = c.market AND r.column_name = c.column_name
  WHERE regexp_matches(c.v, '[\\x00-\\x1F\\x7F-\\x9F]')
)
SELECT h.record_id, mc.market_name AS country, h.column_name, CAST(len(h.chars) AS INTEGER) AS control_chars,
       list_sort(list_distinct(list_transform(h.chars, lambda ch: CAST(unicode(ch) AS INTEGER)))) AS code_points
FROM hits h LEFT JOIN market_config mc ON mc.market_code = h.market
"""
