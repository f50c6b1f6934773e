"""Continuous audits of the fine-grain feed.

Each job reads the feed's files as a stream with the declared schema, keeps its progress
and state in a checkpoint folder (so a restart resumes without losing or repeating
rows), and writes to a sink. Run with ``trigger(availableNow=True)`` the job processes
everything that has arrived and stops; run with a processing-time trigger it keeps up
with new files. Aggregating jobs keep no watermark: the contracts count late rows too,
and their state is bounded by markets x months (totals) or markets x retailers (latest
dates). Line de-duplication keeps one state entry per distinct line; the RocksDB state
store keeps that off the JVM heap.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sqltext
from ..functions.keys import line_digest
from ..operators import key_checks, row_checks
from ..functions.values import measure_or_zero
from ..plans.audit import fused_findings
from ..schema import FEED_SCHEMA, FINDING_SCHEMA, LINE_COLUMNS
from ..sources.config import Markets, RuleBook

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int = 100) -> DataFrame:
    """The feed's Parquet files under ``folder`` as a stream of appended rows."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_row_findings(
    stream: DataFrame,
    rules: RuleBook,
    markets: Markets,
    retailer_map: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Row-local findings and key findings of each arriving row. Every check is
    row-local (the retailer map is a broadcast stream-static join), so no state is kept."""
    return fused_findings(stream, rules, markets, as_of, with_odd_types=False, retailer_map=retailer_map)


def run_row_findings(findings: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append findings to a Parquet findings table, exactly once per row."""
    _run(findings.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return findings.sparkSession.read.schema(FINDING_SCHEMA).parquet(sink)


def _batch_sink(sink: str):
    """A foreachBatch sink that stores each batch's output in a folder of its own,
    ``batch=<id>/attempt=<uuid>``. A batch replayed after a restart writes a second,
    identical attempt instead of overwriting the first; readers use finished attempts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{sink}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    return write


def _finished_attempts(spark: SparkSession, sink: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(sink)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    if not fs.exists(root):
        return out
    for b in fs.listStatus(root):
        name = b.getPath().getName()
        if not name.startswith("batch="):
            continue
        for a in fs.listStatus(b.getPath()):
            if a.getPath().getName().startswith("attempt=") and fs.exists(a.getPath().suffix("/_SUCCESS")):
                out.append((int(name[6:]), a.getPath().toString()))
    return sorted(out)


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The output of the latest finished batch (any one of its identical attempts)."""
    attempts = _finished_attempts(spark, sink)
    last = max(b for b, _ in attempts)
    path = next(p for b, p in attempts if b == last)
    return spark.read.parquet(path)


def all_batches(spark: SparkSession, sink: str) -> DataFrame:
    """Every finished attempt of every batch."""
    return spark.read.parquet(*[p for _, p in _finished_attempts(spark, sink)])


def monthly_totals_stream(stream: DataFrame, markets: Markets, start: dt.date, end: dt.date) -> DataFrame:
    qty = stream.schema["pos_unit_sales_qty"].dataType
    return (
        stream.where(F.col("sales_date").between(F.lit(start), F.lit(end)) & F.col("market").isin(*markets.codes))
        .groupBy("market", F.trunc("sales_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("pos_sales_amt").alias("_sales"),
            F.sum(measure_or_zero(F.col("pos_unit_sales_qty"), qty)).alias("total_quantity"),
        )
    )


def run_snapshot(aggregate: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep a complete-mode aggregate's latest snapshot in ``sink``."""
    _run(aggregate.writeStream.outputMode("complete").foreachBatch(_batch_sink(sink)), checkpoint)
    return latest_snapshot(aggregate.sparkSession, sink)


def monthly_totals_result(snapshot: DataFrame, markets: Markets) -> DataFrame:
    return snapshot.select(
        markets.country().alias("country"),
        "month",
        "rows",
        F.coalesce(F.col("_sales"), F.lit(0)).cast("double").alias("total_sales"),
        "total_quantity",
    )


def latest_date_stream(stream: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        stream.where(F.col("sales_date") <= F.lit(as_of))
        .groupBy("market")
        .agg(F.max("sales_date").alias("latest_date"))
    )


def retailer_last_date_stream(stream: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        stream.where((F.col("sales_date") <= F.lit(as_of)) & F.col("retailer_id").isNotNull())
        .groupBy("market", "retailer_id")
        .agg(F.max("sales_date").alias("last_sales_date"))
    )


def silent_retailers(last_dates: DataFrame, retailer_map: DataFrame, as_of: dt.date, quiet_days: int = 14) -> DataFrame:
    """Mapped retailers whose last delivered sales date is unknown or older than
    ``quiet_days`` before ``as_of``."""
    joined = retailer_map.select("market", "retailer_id").join(last_dates, ["market", "retailer_id"], "left")
    days = F.datediff(F.lit(as_of), F.col("last_sales_date"))
    return joined.where(F.col("last_sales_date").isNull() | (days > quiet_days)).select(
        "market", "retailer_id", "last_sales_date", days.cast("int").alias("days_silent")
    )


def first_copies_stream(stream: DataFrame) -> DataFrame:
    """Per line, the copy with the earliest insert time (ties: smaller record id), kept
    up to date as copies arrive in any order. The state is keyed by the market and a
    digest of the line's content, 32 bytes per line instead of the whole line."""
    content = [c for c in LINE_COLUMNS if c != "market" and c in stream.columns]
    return (
        stream.select("market", line_digest(stream, content).alias("_line"), "bq_insert_timestamp", "record_id")
        .groupBy("market", "_line")
        .agg(F.min(F.struct("bq_insert_timestamp", "record_id")).alias("_first"))
    )


def run_first_copies(first: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Emit each line's improved first copy per batch (update mode); the result is the
    best copy per line over everything emitted."""

    spark = first.sparkSession
    _run(first.writeStream.outputMode("update").foreachBatch(_batch_sink(sink)), checkpoint)
    emitted = all_batches(spark, sink)
    keys = [c for c in emitted.columns if c != "_first"]
    best = emitted.groupBy(*keys).agg(F.min("_first").alias("_first"))
    return best.select(
        F.col("_first.record_id").alias("record_id"), "market", F.col("_first.bq_insert_timestamp").alias("bq_insert_timestamp")
    )


# Reference SQL of the final results of the streaming jobs (DuckDB, over the whole table).
STREAM_MONTHLY_TOTALS_SQL = """
SELECT mc.market_name AS country, CAST(date_trunc('month', p.sales_date) AS DATE) AS month, count(*) AS rows,
       CAST(coalesce(sum(p.pos_sales_amt), 0) AS DOUBLE) AS total_sales,
       sum(CASE WHEN p.pos_unit_sales_qty IS NULL OR isnan(p.pos_unit_sales_qty) OR isinf(p.pos_unit_sales_qty)
                THEN 0 ELSE p.pos_unit_sales_qty END) AS total_quantity
FROM pos_detail p JOIN market_config mc ON mc.market_code = p.market
WHERE p.sales_date BETWEEN DATE '2022-01-01' AND DATE '2027-01-10'
GROUP BY ALL
"""

STREAM_LATEST_DATE_SQL = """
SELECT market, max(sales_date) AS latest_date FROM pos_detail
WHERE sales_date <= DATE '2027-01-10' GROUP BY market
"""

SILENT_RETAILERS_SQL = """
WITH last AS (
  SELECT market, retailer_id, max(sales_date) AS last_sales_date FROM pos_detail
  WHERE sales_date <= DATE '2027-01-10' GROUP BY ALL
)
SELECT m.market, m.retailer_id, l.last_sales_date,
       CAST(datediff('day', l.last_sales_date, DATE '2027-01-10') AS INTEGER) AS days_silent
FROM retailer_map m LEFT JOIN last l ON l.market = m.market AND l.retailer_id = m.retailer_id
WHERE l.last_sales_date IS NULL OR datediff('day', l.last_sales_date, DATE '2027-01-10') > 14
"""

def _on_detail(sql: str) -> str:
    return sql.replace(sqltext.SALES, "(SELECT * FROM pos_detail)")


STREAM_ROW_FINDINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_on_detail(q)})"
    for q in (
        row_checks.MISSING_VALUE_SQL,
        row_checks.NAN_VALUE_SQL,
        row_checks.CONTROL_CHARACTER_SQL,
        row_checks.NEGATIVE_VALUE_SQL,
        row_checks.ZERO_MISMATCH_SQL,
        row_checks.COUNTRY_CODE_MISMATCH_SQL,
        row_checks.FUTURE_DATE_SQL,
        key_checks.RETAILER_NAME_MISMATCH_SQL,
        key_checks.STORE_KEY_MISMATCH_SQL,
        key_checks.PRODUCT_KEY_MISMATCH_SQL,
    )
)
