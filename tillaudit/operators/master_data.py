"""Master records of products and stores, built from what the sales rows say of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per entity type: the column that identifies an entity within its market, and its attributes.
ENTITIES = {
    "product": ("prod_key", ["material_id", "material_name", "ean_code", "mfgr_name", "segment_id"]),
    "store": (
        "store_key",
        ["retailer_id", "retailer_name", "retailer_store_id", "retailer_store_name", "channel_name"],
    ),
}


def attribute_values(rows: DataFrame, entity_type: str) -> DataFrame:
    """How many rows give each non-null value of each attribute of an entity.

    Rows are counted by their whole attribute combination before it is split into single
    attributes: an entity has few combinations, so only a small part of the rows' volume
    is multiplied and shuffled.
    """
    key, attributes = ENTITIES[entity_type]
    combinations = (
        rows.where(F.col(key).isNotNull())
        .groupBy("market", F.col(key).alias("entity"), *attributes)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]
    )
    return (
        combinations.select("market", "entity", "n", F.explode(cells).alias("c"))
        .where(F.col("c.value").isNotNull())
        .groupBy("market", F.lit(entity_type).alias("entity_type"), "entity", "c.attribute", "c.value")
        .agg(F.sum("n").alias("n"))
    )


def master_data(rows: DataFrame) -> DataFrame:
    """Per market, product or store and attribute: the commonest value (of equally common
    ones the smallest text), how many values occur, and how many rows deviate from it."""
    values = attribute_values(rows, "product").unionByName(attribute_values(rows, "store"))
    commonest = F.min(F.struct((-F.col("n")).alias("less"), F.col("value")))
    return (
        values.groupBy("market", "entity_type", "entity", "attribute")
        .agg(commonest.alias("top"), F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("n"))
        .select(
            "market",
            "entity_type",
            "entity",
            "attribute",
            F.col("top.value").alias("value"),
            "distinct_values",
            (F.col("n") + F.col("top.less")).alias("deviating_rows"),
        )
    )


def _entity_sql(entity_type: str) -> str:
    key, attributes = ENTITIES[entity_type]
    return "\nUNION ALL\n".join(
        f"SELECT market, '{entity_type}' AS entity_type, {key} AS entity, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value "
        f"FROM (SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month) WHERE {key} IS NOT NULL AND {a} IS NOT NULL"
        for a in attributes
    )


# Reference SQL (DuckDB).
MASTER_DATA_SQL = f"""
WITH v AS ({_entity_sql("product")} UNION ALL {_entity_sql("store")}),
n AS (SELECT *, count(*) AS n FROM v GROUP BY ALL)
SELECT market, entity_type, entity, attribute, first(value ORDER BY n DESC, value) AS value,
       count(*) AS distinct_values, CAST(sum(n) - max(n) AS BIGINT) AS deviating_rows
FROM n GROUP BY ALL
"""
