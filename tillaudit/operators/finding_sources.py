"""Where quality findings come from: retailers, stores, channels, systems, file types and load
jobs, alone or in pairs, whose rows are flagged far more often than their market's."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored_as_parquet
from ..sources.config import Markets
from ..sqltext import SALES
from .analytics import WHOLE_FINDINGS_SQL

ATTRIBUTES = ("retailer_id", "retailer_store_id", "channel_name", "source_system", "file_type", "bq_job_name")
SOURCE = ["attribute_1", "value_1", "attribute_2", "value_2"]


def _sources():
    """All sources of a row: one value of one attribute, or one value each of two."""
    none = F.lit(None).cast("string")
    out = []
    for names in [(a,) for a in ATTRIBUTES] + list(combinations(ATTRIBUTES, 2)):
        a, b = names[0], names[1] if len(names) == 2 else None
        source = F.struct(
            F.lit(a).alias("attribute_1"),
            F.col(a).alias("value_1"),
            (F.lit(b) if b else none).alias("attribute_2"),
            (F.col(b) if b else none).alias("value_2"),
        )
        known = F.col(a).isNotNull() & (F.col(b).isNotNull() if b else F.lit(True))
        out.append(F.when(known, source))
    return F.explode(F.array_compact(F.array(*out)))


def finding_sources(
    rows: DataFrame,
    duplicates: DataFrame,
    markets: Markets,
    error_types: list[str],
    min_flagged: int = 20,
    min_deviation: float = 5.0,
) -> DataFrame:
    """Sources with at least ``min_flagged`` flagged rows of an error type whose number exceeds
    the expected one by ``min_deviation`` times the expected one's square root. Expected is the
    market's share of flagged rows.

    ``rows`` are all sales rows with their ``error_types``; ``duplicates`` the flagged rows of
    the duplicate check, each with its ``error_type``. Rows are counted once per combination
    of attribute values; sources are then summed from these counts, not from rows.
    """
    values = [F.col(a).cast("string").alias(a) for a in ATTRIBUTES]
    sums = ["rows", *[f"_f{i}" for i in range(len(error_types))]]
    counted = rows.select("market", *values, F.lit(1).alias("rows"), *[
        F.array_contains("error_types", e).cast("int").alias(f"_f{i}") for i, e in enumerate(error_types)
    ]).unionByName(duplicates.select("market", *values, F.lit(0).alias("rows"), *[
        (F.col("error_type") == e).cast("int").alias(f"_f{i}") for i, e in enumerate(error_types)
    ]))
    counted = stored_as_parquet(
        counted.groupBy("market", *ATTRIBUTES).agg(*[F.sum(c).alias(c) for c in sums]), "attribute-counts"
    )
    market = counted.groupBy("market").agg(*[F.sum(c).alias(f"_all{c}") for c in sums])
    by_source = (
        counted.select("market", _sources().alias("_s"), *sums)
        .select("market", "_s.*", *sums)
        .groupBy("market", *SOURCE)
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    per_type = F.explode(F.array(*[
        F.struct(
            F.lit(e).alias("error_type"),
            F.col(f"_f{i}").alias("flagged_rows"),
            (F.col("rows") * (F.col(f"_all_f{i}") / F.col("_allrows"))).alias("expected_rows"),
        )
        for i, e in enumerate(error_types)
    ]))
    found = by_source.join(F.broadcast(market), "market")  # one row per market
    excess = F.col("flagged_rows") - F.col("expected_rows")
    return (
        found.select(markets.country().alias("country"), *SOURCE, "rows", per_type.alias("_t"))
        .select("country", "_t.error_type", *SOURCE, "rows", "_t.flagged_rows", "_t.expected_rows")
        .where((F.col("flagged_rows") >= min_flagged) & (excess >= min_deviation * F.sqrt("expected_rows")))
    )


# Reference SQL (DuckDB): each source counted on its own.
def _one_source_sql(a: str, b: str | None) -> str:
    second = f"'{b}' AS attribute_2, CAST({b} AS VARCHAR) AS value_2" if b else (
        "CAST(NULL AS VARCHAR) AS attribute_2, CAST(NULL AS VARCHAR) AS value_2"
    )
    known = f"{a} IS NOT NULL" + (f" AND {b} IS NOT NULL" if b else "")
    return f"SELECT record_id, market, '{a}' AS attribute_1, CAST({a} AS VARCHAR) AS value_1, {second} FROM s WHERE {known}"


FINDING_SOURCES_SQL = f"""
WITH s AS {SALES},
f AS (SELECT DISTINCT record_id, error_type FROM ({WHOLE_FINDINGS_SQL})),
src AS ({" UNION ALL ".join(_one_source_sql(a, b) for a, b in [(a, None) for a in ATTRIBUTES] + list(combinations(ATTRIBUTES, 2)))}),
n AS (SELECT market, attribute_1, value_1, attribute_2, value_2, count(*) AS rows FROM src GROUP BY ALL),
k AS (SELECT market, attribute_1, value_1, attribute_2, value_2, error_type, count(*) AS flagged_rows
      FROM src JOIN f USING (record_id) GROUP BY ALL),
m AS (SELECT s.market, f.error_type, count(*) AS flagged FROM s JOIN f USING (record_id) GROUP BY ALL),
t AS (SELECT market, count(*) AS total FROM s GROUP BY ALL),
e AS (
  SELECT k.*, n.rows, n.rows * (m.flagged / t.total) AS expected_rows
  FROM k JOIN n ON n.market = k.market AND n.attribute_1 = k.attribute_1 AND n.value_1 = k.value_1
    AND n.attribute_2 IS NOT DISTINCT FROM k.attribute_2 AND n.value_2 IS NOT DISTINCT FROM k.value_2
  JOIN m ON m.market = k.market AND m.error_type = k.error_type JOIN t ON t.market = k.market
)
SELECT mc.market_name AS country, error_type, attribute_1, value_1, attribute_2, value_2, rows, flagged_rows, expected_rows
FROM e LEFT JOIN market_config mc ON mc.market_code = e.market
WHERE flagged_rows >= 20 AND flagged_rows - expected_rows >= 5 * sqrt(expected_rows)
"""
