"""A corrected sales feed: re-delivered lines dropped, and country codes, retailer names
and key references repaired from reference data, each change kept with its row.

Repairs build on one another: the key references are rebuilt from the repaired country
code. They are expressions on the row once the retailer map and the store suffixes are
joined, so the feed is read and written once. Only narrow rows (a digest of the line, its
load time and its id) are shuffled to find re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import line_digest
from ..functions.text import has_control_char
from ..schema import LINE_COLUMNS
from ..session import stored_as_parquet
from .key_checks import (
    accepted_with_suffix,
    expected_product_key,
    expected_store_key,
    with_mapped_name,
    with_store_suffixes,
)

# Repaired columns in the order of their repair.
REPAIRED_COLUMNS = ["country_code", "retailer_name", "sales_store_key_reference", "sales_prod_key_reference"]
CHANGES_TYPE = "array<struct<column_name:string,old_value:string,new_value:string>>"


def repeated_deliveries(rows: DataFrame) -> DataFrame:
    """Ids of rows that deliver a line again: all of a line's rows but the first loaded
    (of several, the smallest id)."""
    content = [c for c in LINE_COLUMNS if c in rows.columns and c != "market"]
    lines = stored_as_parquet(
        rows.select("market", line_digest(rows, content).alias("line"), "bq_insert_timestamp", "record_id"), "lines"
    )
    first = (
        lines.groupBy("market", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("bq_insert_timestamp", "record_id")).alias("first"))
        .where(F.col("copies") > 1)
        .select("market", "line", F.col("first.record_id").alias("first_id"))
    )
    return lines.join(first, ["market", "line"]).where(F.col("record_id") != F.col("first_id")).select("record_id")


def _usable(rows: DataFrame, parts: list[str]) -> Column:
    """True when every part of a key is present and free of control characters."""
    flags = [F.col(c).isNotNull() & ~has_control_char(F.col(c), rows.schema[c].dataType) for c in parts]
    out = flags[0]
    for flag in flags[1:]:
        out = out & flag
    return out


def repaired_rows(rows: DataFrame, retailer_map: DataFrame, store_suffixes: DataFrame) -> DataFrame:
    """Rows with repaired values and ``changes``: column, old and new value of every
    repaired cell whose value differs, in the order of repair.

    The country code becomes the market and the retailer name the mapped one. A key
    reference is rebuilt where the retailer is mapped and its parts are usable; a store key
    that carries one of the retailer's channel suffixes stays.
    """
    columns = rows.columns
    delivered = [F.col(c).alias(f"_old_{c}") for c in REPAIRED_COLUMNS]
    out = with_store_suffixes(with_mapped_name(rows.select("*", *delivered), retailer_map), store_suffixes)
    mapped = F.col("_map_id").isNotNull()
    out = out.withColumns(
        {"country_code": F.col("market"), "retailer_name": F.when(mapped, F.col("_mapped_name")).otherwise(F.col("retailer_name"))}
    )
    store, product = F.col("sales_store_key_reference"), F.col("sales_prod_key_reference")
    store_ok = _usable(rows, ["country_code", "retailer_id", "retailer_store_id"])
    product_ok = _usable(rows, ["country_code", "retailer_id", "mfgr_name", "retailer_prod_id"])
    out = out.withColumns(
        {
            "sales_store_key_reference": F.when(
                mapped & store_ok & ~F.coalesce(accepted_with_suffix(), F.lit(False)), expected_store_key()
            ).otherwise(store),
            "sales_prod_key_reference": F.when(mapped & product_ok, expected_product_key()).otherwise(product),
        }
    )
    changes = F.array_compact(
        F.array(
            *[
                F.when(
                    ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value")),
                )
                for c in REPAIRED_COLUMNS
            ]
        )
    ).cast(CHANGES_TYPE)
    return out.select(*columns, changes.alias("changes"))


def repaired_feed(rows: DataFrame, retailer_map: DataFrame, store_suffixes: DataFrame) -> DataFrame:
    """The feed with each line once and its references repaired. The ids of repeated
    deliveries are stored first, so Spark knows their size before it joins the feed."""
    repeated = stored_as_parquet(repeated_deliveries(rows), "repeated-deliveries")
    return repaired_rows(rows.join(repeated, "record_id", "left_anti").select(*rows.columns), retailer_map, store_suffixes)


def change_log(repaired: DataFrame) -> DataFrame:
    """One row per changed cell of a repaired feed, with its old and new value."""
    return repaired.select("record_id", "market", F.explode("changes").alias("c")).select("record_id", "market", "c.*")


# Reference SQL of the repaired feed (DuckDB).
_SALES = "(SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month)"
_LINE_KEYS = ", ".join(LINE_COLUMNS)


def _usable_sql(*text_columns: str) -> str:
    return " AND ".join(
        f"{c} IS NOT NULL AND NOT regexp_matches({c}, '[\\x00-\\x1F\\x7F-\\x{{9F}}]')" for c in text_columns
    )


REPAIRED_FEED_SQL = f"""
WITH kept AS (
  SELECT * FROM {_SALES}
  QUALIFY row_number() OVER (PARTITION BY {_LINE_KEYS} ORDER BY bq_insert_timestamp, record_id) = 1
),
k AS (
  SELECT s.*, m.retailer_id IS NOT NULL AS mapped, m.retailer_name AS map_name, x.suffixes,
         s.market || '_' || s.retailer_id || '_' || s.retailer_store_id AS store_key_wanted,
         s.market || '_' || s.retailer_id || '_' || s.mfgr_name || '_' || s.retailer_prod_id AS prod_key_wanted
  FROM kept s LEFT JOIN retailer_map m ON m.market = s.market AND m.retailer_id = s.retailer_id
  LEFT JOIN store_suffixes x ON x.retailer_id = s.retailer_id
),
r AS (
  SELECT *, CASE WHEN mapped THEN map_name ELSE retailer_name END AS new_name,
    CASE WHEN mapped AND {_usable_sql("retailer_store_id")}
              AND NOT coalesce(list_contains(list_transform(suffixes, lambda s: store_key_wanted || '_' || s),
                                             sales_store_key_reference), false)
         THEN store_key_wanted ELSE sales_store_key_reference END AS new_store,
    CASE WHEN mapped AND {_usable_sql("mfgr_name", "retailer_prod_id")}
         THEN prod_key_wanted ELSE sales_prod_key_reference END AS new_prod
  FROM k
)
SELECT record_id, market, market AS country_code, new_name AS retailer_name,
       new_store AS sales_store_key_reference, new_prod AS sales_prod_key_reference,
       list_filter([CASE WHEN country_code IS DISTINCT FROM market THEN 'country_code' END,
                    CASE WHEN retailer_name IS DISTINCT FROM new_name THEN 'retailer_name' END,
                    CASE WHEN sales_store_key_reference IS DISTINCT FROM new_store THEN 'sales_store_key_reference' END,
                    CASE WHEN sales_prod_key_reference IS DISTINCT FROM new_prod THEN 'sales_prod_key_reference' END],
                   lambda c: c IS NOT NULL) AS changed
FROM r
"""
