"""Table profile: contract columns, shape, measure totals, last refresh and empty rows.

Every data metric of every market comes out of one grouped aggregate over the sales
rows; schema metrics come from the feeds' schema alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import exact_sum_as_double, measure_or_zero, missing, stable_sum
from ..schema import DATA_COLUMNS


def missing_columns(market_config: DataFrame, feed_columns: list[str]) -> DataFrame:
    """Per market, the contract columns the feeds lack, in contract order, joined by ', '."""
    have = F.array(*[F.lit(c) for c in feed_columns])
    absent = F.filter("contract_columns", lambda c: ~F.array_contains(have, c))
    return market_config.select(
        F.col("market_name").alias("country"), F.array_join(absent, ", ").alias("missing_columns")
    )


def empty_row_flag(rows: DataFrame) -> Column:
    """All data columns missing (null, or NaN in a double column)."""
    cols = [c for c in DATA_COLUMNS if c in rows.columns]
    flag = F.lit(True)
    for c in cols:
        flag = flag & missing(F.col(c), rows.schema[c].dataType)
    return flag


def market_metrics(rows: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Rows, measure totals and empty rows per market (and scope value), in one aggregate."""
    amt = rows.schema["pos_sales_amt"].dataType
    qty = rows.schema["pos_unit_sales_qty"].dataType
    return rows.groupBy("market", *scope).agg(
        F.count(F.lit(1)).alias("number_of_rows"),
        exact_sum_as_double(F.when(~missing(F.col("pos_sales_amt"), amt), F.col("pos_sales_amt"))).alias(
            "total_sales_amount"
        ),
        stable_sum(measure_or_zero(F.col("pos_unit_sales_qty"), qty)).alias("total_unit_sales_quantity"),
        F.count_if(empty_row_flag(rows)).alias("empty_rows"),
    )


def _per_config_market(market_config: DataFrame, metrics: DataFrame) -> DataFrame:
    return market_config.select(F.col("market_code").alias("market"), F.col("market_name").alias("country")).join(
        metrics, "market", "left"
    )


def table_shape(rows: DataFrame, market_config: DataFrame) -> DataFrame:
    """Per configured market: its rows across both feeds and the column count."""
    m = _per_config_market(market_config, market_metrics(rows))
    return m.select(
        "country",
        F.coalesce(F.col("number_of_rows"), F.lit(0)).cast("bigint").alias("number_of_rows"),
        F.lit(len(rows.columns)).cast("bigint").alias("number_of_columns"),
    )


def measure_totals(rows: DataFrame, market_config: DataFrame) -> DataFrame:
    """Per configured market: exact sales total and sanitized quantity total."""
    m = _per_config_market(market_config, market_metrics(rows))
    return m.select(
        "country",
        F.coalesce(F.col("total_sales_amount"), F.lit(0.0)).alias("total_sales_amount"),
        F.coalesce(F.col("total_unit_sales_quantity"), F.lit(0.0)).alias("total_unit_sales_quantity"),
    )


def empty_rows(rows: DataFrame, market_config: DataFrame) -> DataFrame:
    """Per configured market: rows whose data columns are all missing."""
    m = _per_config_market(market_config, market_metrics(rows))
    return m.select("country", F.coalesce(F.col("empty_rows"), F.lit(0)).cast("bigint").alias("empty_rows"))


def table_modified_at(spark: SparkSession, path: str) -> DataFrame:
    """Latest modification time of the files of a Parquet table, one row per file and no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(F.max("modificationTime").alias("last_refresh"))


def last_refresh(spark: SparkSession, market_config: DataFrame, rule_sheet: DataFrame, resolve) -> DataFrame:
    """Per market, when the table named by its rule sheet's 'Table ID' line last changed.

    ``resolve`` maps a table name to its path, or None when the table does not exist.
    """
    named = (
        rule_sheet.where(F.col("check_name") == "Table ID")
        .groupBy("market")
        .agg(F.min("setting").alias("table_id"))
    )
    names = sorted({r["table_id"] for r in named.collect() if r["table_id"]})
    stamps = []
    for name in names:
        path = resolve(name)
        if path is None:
            continue
        stamps.append(table_modified_at(spark, path).select(F.lit(name).alias("table_id"), "last_refresh"))
    base = market_config.select(F.col("market_code").alias("market"), F.col("market_name").alias("country")).join(
        named, "market", "left"
    )
    if stamps:
        times = stamps[0]
        for s in stamps[1:]:
            times = times.unionByName(s)
        base = base.join(times, "table_id", "left")
    else:
        base = base.withColumn("last_refresh", F.lit(None).cast("timestamp"))
    return base.select("country", "last_refresh")


# Reference SQL of the profile queries.
_SALES = "(SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month)"

MISSING_COLUMNS_SQL = """
WITH c AS (SELECT market_name, unnest(contract_columns) AS name,
                  generate_subscripts(contract_columns, 1) AS pos FROM market_config),
feed_cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'pos_detail')
SELECT mc.market_name AS country,
       coalesce(string_agg(c.name, ', ' ORDER BY c.pos)
                FILTER (WHERE c.name NOT IN (SELECT column_name FROM feed_cols)), '') AS missing_columns
FROM market_config mc LEFT JOIN c ON c.market_name = mc.market_name
GROUP BY mc.market_name
"""

TABLE_SHAPE_SQL = f"""
SELECT mc.market_name AS country, count(s.market) AS number_of_rows, 51 AS number_of_columns
FROM market_config mc LEFT JOIN {_SALES} s ON s.market = mc.market_code
GROUP BY mc.market_name
"""

MEASURE_TOTALS_SQL = f"""
SELECT mc.market_name AS country,
       CAST(coalesce(sum(s.pos_sales_amt), 0) AS DOUBLE) AS total_sales_amount,
       coalesce(sum(CASE WHEN s.pos_unit_sales_qty IS NULL OR isnan(s.pos_unit_sales_qty)
                          OR isinf(s.pos_unit_sales_qty) THEN 0 ELSE s.pos_unit_sales_qty END), 0)
         AS total_unit_sales_quantity
FROM market_config mc LEFT JOIN {_SALES} s ON s.market = mc.market_code
GROUP BY mc.market_name
"""

EMPTY_ROWS_SQL = f"""
SELECT mc.market_name AS country,
       count(s.market) FILTER (WHERE {" AND ".join(
           f"(s.{c} IS NULL OR isnan(s.{c}))" if c in ("pos_unit_sales_qty", "pos_volume_sales_qty") else f"s.{c} IS NULL"
           for c in DATA_COLUMNS)}) AS empty_rows
FROM market_config mc LEFT JOIN {_SALES} s ON s.market = mc.market_code
GROUP BY mc.market_name
"""
