"""Key and reference-data checks: retailer names against the retailer map, and the
store and product key references against the parts they are built from.

The retailer map and the suffix table are reference tables with one row per retailer.
Spark broadcasts them while their files are small, so no sales row moves; larger tables
would be joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import sqltext
from ..functions.keys import composite_key
from ..sources.config import Markets
from .findings import to_findings

RETAILER_ERROR = "Retailer Name Mismatch error"
STORE_KEY_ERROR = "Sales Store Key error"
PRODUCT_KEY_ERROR = "Sales Product Key error"

RETAILER_COLUMNS = "retailer_id, retailer_name"
STORE_KEY_COLUMNS = "country_code, retailer_id, retailer_store_id"
PRODUCT_KEY_COLUMNS = "country_code, retailer_id, mfgr_name, retailer_prod_id"


def expected_store_key():
    return composite_key(F.col("country_code"), F.col("retailer_id"), F.col("retailer_store_id"))


def expected_product_key():
    return composite_key(F.col("country_code"), F.col("retailer_id"), F.col("mfgr_name"), F.col("retailer_prod_id"))


MAPPED_COLUMNS = ("_map_market", "_map_id", "_mapped_name")


def with_mapped_name(rows: DataFrame, retailer_map: DataFrame) -> DataFrame:
    """Rows with the mapped name of their (market, retailer_id), by a join that
    Spark broadcasts while the retailer map is small."""
    ref = retailer_map.select(
        F.col("market").alias("_map_market"),
        F.col("retailer_id").alias("_map_id"),
        F.col("retailer_name").alias("_mapped_name"),
    )
    return rows.join(
        ref,
        (rows["market"] == ref["_map_market"]) & (rows["retailer_id"] == ref["_map_id"]),
        "left",
    )


def retailer_name_flag():
    """On rows carrying the mapped name: the name differs, or there is no mapping and the
    row names a retailer."""
    return F.when(F.col("_map_id").isNull(), F.col("retailer_name").isNotNull()).otherwise(
        ~F.col("retailer_name").eqNullSafe(F.col("_mapped_name"))
    )


def retailer_mapping_flagged(rows: DataFrame, retailer_map: DataFrame) -> DataFrame:
    """Rows whose retailer_name differs from the mapped name of (market, retailer_id);
    with no mapped name, rows whose retailer_name is not null."""
    return with_mapped_name(rows, retailer_map).where(retailer_name_flag()).drop(*MAPPED_COLUMNS)


def retailer_mapping_check(rows: DataFrame, retailer_map: DataFrame, markets: Markets) -> DataFrame:
    return to_findings(retailer_mapping_flagged(rows, retailer_map), markets, RETAILER_ERROR, F.lit(RETAILER_COLUMNS))


def store_key_flag():
    ref = F.col("sales_store_key_reference")
    return ref.isNull() | (ref != expected_store_key())


def store_key_check(rows: DataFrame, markets: Markets) -> DataFrame:
    """Rows whose store key reference is null or not exactly the expected key."""
    return to_findings(rows.where(store_key_flag()), markets, STORE_KEY_ERROR, F.lit(STORE_KEY_COLUMNS))


def with_store_suffixes(rows: DataFrame, store_suffixes: DataFrame) -> DataFrame:
    """Rows with the channel suffixes of their retailer as ``_suffixes``, null if it has none."""
    sfx = store_suffixes.select(F.col("retailer_id").alias("_sfx_id"), F.col("suffixes").alias("_suffixes"))
    return rows.join(sfx, rows["retailer_id"] == sfx["_sfx_id"], "left")


def accepted_with_suffix():
    """On rows carrying the suffixes: the store key reference is the expected key, alone or
    followed by one of them. Null for a null reference."""
    ref, expected = F.col("sales_store_key_reference"), expected_store_key()
    suffixed = F.exists(F.col("_suffixes"), lambda s: ref == F.concat(expected, F.lit("_"), s))
    return (ref == expected) | F.coalesce(suffixed, F.lit(False))


def store_key_suffix_flagged(rows: DataFrame, store_suffixes: DataFrame) -> DataFrame:
    """Store-key mismatches, where a retailer's listed channel suffixes are also accepted
    as ``<expected>_<suffix>``."""
    joined = with_store_suffixes(rows, store_suffixes)
    return joined.where(~F.coalesce(accepted_with_suffix(), F.lit(False))).drop("_sfx_id", "_suffixes")


def store_key_suffix_check(rows: DataFrame, store_suffixes: DataFrame, markets: Markets) -> DataFrame:
    return to_findings(
        store_key_suffix_flagged(rows, store_suffixes), markets, STORE_KEY_ERROR, F.lit(STORE_KEY_COLUMNS)
    )


def product_key_flag():
    ref = F.col("sales_prod_key_reference")
    return ref.isNull() | (ref != expected_product_key())


def product_key_check(rows: DataFrame, markets: Markets) -> DataFrame:
    """Rows whose product key reference is null or not exactly the expected key."""
    return to_findings(rows.where(product_key_flag()), markets, PRODUCT_KEY_ERROR, F.lit(PRODUCT_KEY_COLUMNS))


# Reference SQL of the key checks (DuckDB).
_SALES_AND_COUNTRY = f"FROM {sqltext.SALES} s {sqltext.COUNTRY_JOIN}"


def _none(col: str) -> str:
    return f"coalesce(CAST(s.{col} AS VARCHAR), 'None')"


_STORE_KEY_SQL = f"({_none('country_code')} || '_' || {_none('retailer_id')} || '_' || {_none('retailer_store_id')})"
_PRODUCT_KEY_SQL = (
    f"({_none('country_code')} || '_' || {_none('retailer_id')} || '_' || {_none('mfgr_name')} || '_' "
    f"|| {_none('retailer_prod_id')})"
)

RETAILER_NAME_MISMATCH_SQL = f"""
{sqltext.finding_select(f"'{RETAILER_ERROR}'", f"'{RETAILER_COLUMNS}'")}
{_SALES_AND_COUNTRY}
LEFT JOIN retailer_map m ON m.market = s.market AND m.retailer_id = s.retailer_id
WHERE CASE WHEN m.retailer_id IS NULL THEN s.retailer_name IS NOT NULL
           ELSE s.retailer_name IS DISTINCT FROM m.retailer_name END
"""

STORE_KEY_MISMATCH_SQL = f"""
{sqltext.finding_select(f"'{STORE_KEY_ERROR}'", f"'{STORE_KEY_COLUMNS}'")}
{_SALES_AND_COUNTRY}
WHERE s.sales_store_key_reference IS NULL OR s.sales_store_key_reference <> {_STORE_KEY_SQL}
"""

STORE_KEY_WITH_SUFFIXES_SQL = f"""
{sqltext.finding_select(f"'{STORE_KEY_ERROR}'", f"'{STORE_KEY_COLUMNS}'")}
{_SALES_AND_COUNTRY}
LEFT JOIN store_suffixes x ON x.retailer_id = s.retailer_id
WHERE s.sales_store_key_reference IS NULL
   OR (s.sales_store_key_reference <> {_STORE_KEY_SQL}
       AND NOT coalesce(list_contains(list_transform(x.suffixes, lambda sfx: {_STORE_KEY_SQL} || '_' || sfx),
                                      s.sales_store_key_reference), false))
"""

PRODUCT_KEY_MISMATCH_SQL = f"""
{sqltext.finding_select(f"'{PRODUCT_KEY_ERROR}'", f"'{PRODUCT_KEY_COLUMNS}'")}
{_SALES_AND_COUNTRY}
WHERE s.sales_prod_key_reference IS NULL OR s.sales_prod_key_reference <> {_PRODUCT_KEY_SQL}
"""


def key_entries(retailer_on: list[str] | None, store_on: list[str] | None, product_on: list[str] | None):
    """Finding entries of the three key checks for a row that carries its mapped name;
    each check applies to the listed markets, or to every market when None."""

    def entry_if(codes, flag, error_type, columns):
        scope = F.lit(True) if codes is None else F.col("market").isin(*codes)
        return F.when(
            scope & F.coalesce(flag, F.lit(False)),
            F.array(F.struct(F.lit(error_type).alias("error_type"), F.lit(columns).alias("columns"))),
        ).otherwise(F.array().cast("array<struct<error_type:string,columns:string>>"))

    return F.concat(
        entry_if(retailer_on, retailer_name_flag(), RETAILER_ERROR, RETAILER_COLUMNS),
        entry_if(store_on, store_key_flag(), STORE_KEY_ERROR, STORE_KEY_COLUMNS),
        entry_if(product_on, product_key_flag(), PRODUCT_KEY_ERROR, PRODUCT_KEY_COLUMNS),
    )
