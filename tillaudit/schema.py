"""Declared schemas of the sales feeds, the configuration tables and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(38, 9)

# The 51 columns of both sales feeds, in delivery order: a load surrogate, the market
# whose feed holds the row, then the 49 feed columns of the column contract.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("market", T.StringType()),
    ("retailer_id", T.LongType()),
    ("retailer_name", T.StringType()),
    ("prod_key", T.StringType()),
    ("store_key", T.StringType()),
    ("prod_hist_key", T.StringType()),
    ("store_hist_key", T.StringType()),
    ("country_code", T.StringType()),
    ("material_id", T.StringType()),
    ("material_name", T.StringType()),
    ("internal_item_id", T.StringType()),
    ("internal_item_name", T.StringType()),
    ("ean_code", T.StringType()),
    ("ean_name", T.StringType()),
    ("retailer_prod_id", T.StringType()),
    ("retailer_store_id", T.StringType()),
    ("retailer_store_name", T.StringType()),
    ("store_id", T.StringType()),
    ("sales_rep_id", T.StringType()),
    ("sales_date", T.DateType()),
    ("data_grain", T.StringType()),
    ("file_type", T.StringType()),
    ("segment_id", T.StringType()),
    ("segment_name", T.StringType()),
    ("is_innovation", T.StringType()),
    ("is_promo", T.StringType()),
    ("promo_year", T.LongType()),
    ("promo_week", T.StringType()),
    ("promo_description", T.StringType()),
    ("discount", T.StringType()),
    ("promo_definition", T.StringType()),
    ("pos_unit_sales_qty", T.DoubleType()),
    ("pos_sales_amt", DECIMAL),
    ("pos_sales_online_amt", DECIMAL),
    ("pos_volume_sales_qty", T.DoubleType()),
    ("shelf_price_amt", DECIMAL),
    ("price_start_date", T.StringType()),
    ("price_end_date", T.StringType()),
    ("delta_flag", T.StringType()),
    ("mfgr_name", T.StringType()),
    ("channel_name", T.StringType()),
    ("sales_store_key_reference", T.StringType()),
    ("sales_prod_key_reference", T.StringType()),
    ("source_system", T.StringType()),
    ("bq_insert_timestamp", T.TimestampType()),
    ("bq_update_timestamp", T.TimestampType()),
    ("bq_job_name", T.StringType()),
    ("bq_updated_by", T.StringType()),
    ("bq_inserted_by", T.StringType()),
    ("transaction_key", T.StringType()),
]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])
FEED_COLUMNS = [n for n, _ in FEED_FIELDS]

# Load bookkeeping columns: not part of a row's content.
LOAD_COLUMNS = [
    "bq_insert_timestamp",
    "bq_update_timestamp",
    "bq_job_name",
    "bq_updated_by",
    "bq_inserted_by",
]

# Columns that carry sales content, for the empty-row count: everything but the
# surrogate, the market and the load columns (transaction_key is a load key as well).
DATA_COLUMNS = [
    c for c in FEED_COLUMNS
    if c not in {"record_id", "market", "transaction_key", *LOAD_COLUMNS}
]

# Columns that identify a delivered line: two rows are the same line when they agree on
# all of these. A re-delivery changes only the surrogate, the delta flag and load columns.
LINE_COLUMNS = [
    c for c in FEED_COLUMNS if c not in {"record_id", "delta_flag", *LOAD_COLUMNS}
]

# Context columns carried by every finding, under their input names.
CONTEXT_COLUMNS = [
    "sales_date",
    "pos_sales_amt",
    "pos_unit_sales_qty",
    "store_key",
    "mfgr_name",
    "prod_key",
    "retailer_name",
    "retailer_id",
    "sales_store_key_reference",
    "country_code",
    "retailer_store_id",
]

FINDING_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("pos_sales_amt", T.DoubleType()),
        T.StructField("pos_unit_sales_qty", T.DoubleType()),
        T.StructField("store_key", T.StringType()),
        T.StructField("mfgr_name", T.StringType()),
        T.StructField("prod_key", T.StringType()),
        T.StructField("retailer_name", T.StringType()),
        T.StructField("retailer_id", T.LongType()),
        T.StructField("sales_store_key_reference", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("retailer_store_id", T.StringType()),
    ]
)
FINDING_COLUMNS = [f.name for f in FINDING_SCHEMA.fields]

GAP_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("missing_period", T.StringType()),
        T.StructField("period_start_date", T.DateType()),
        T.StructField("period_end_date", T.DateType()),
        T.StructField("days_missing", T.IntegerType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("gap_start", T.DateType()),
        T.StructField("gap_end", T.DateType()),
    ]
)
GAP_COLUMNS = [f.name for f in GAP_SCHEMA.fields]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("missing_columns", T.StringType()),
        T.StructField("number_of_rows", T.LongType()),
        T.StructField("number_of_columns", T.LongType()),
        T.StructField("total_sales_amount", T.DoubleType()),
        T.StructField("total_unit_sales_quantity", T.DoubleType()),
        T.StructField("last_refresh", T.TimestampType()),
        T.StructField("empty_rows", T.LongType()),
    ]
)

DORMANCY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("sales_amount", T.DoubleType()),
        T.StructField("previous_average_sale", T.DoubleType()),
        T.StructField("drop_percentage", T.DoubleType()),
    ]
)

MONTHLY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("total_quantity", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

WATERMARK_SCHEMA = T.StructType(
    [T.StructField("market", T.StringType()), T.StructField("latest_date", T.DateType())]
)
