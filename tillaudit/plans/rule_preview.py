"""Preview of a changed rule sheet: which sales rows it would newly flag or no longer flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import sqltext
from ..operators import row_checks as rc
from ..sources.config import RuleBook
from .audit import AuditContext, with_error_types


def all_columns_on(rule_sheet: DataFrame) -> DataFrame:
    """The rule sheet with every listed column of every row check switched on."""
    return rule_sheet.withColumn("setting", F.when(F.col("section") == "row", "yes").otherwise(F.col("setting")))


def preview_rule_changes(ctx: AuditContext, proposed: RuleBook) -> DataFrame:
    """Per country and error type, the rows flagged under the stored and under the proposed
    rule sheet, and those that only one of them flags.

    Both sheets are applied to each row in one pass, so their findings never have to be
    joined. Only duplicates, which show between rows, are compared by record. Nothing is written.
    """
    rows = ctx.sales
    for name, rules in (("_stored", ctx.rules), ("_proposed", proposed)):
        rows = with_error_types(rows, rules, ctx.markets, ctx.as_of, name)
    types = F.array_union("_stored", "_proposed")
    local = rows.select(
        ctx.markets.country().alias("country"), F.explode(types).alias("error_type"), "_stored", "_proposed"
    ).select(
        "country",
        "error_type",
        F.array_contains("_stored", F.col("error_type")).alias("stored"),
        F.array_contains("_proposed", F.col("error_type")).alias("proposed"),
    )
    duplicates = [
        rc.duplicate_check(ctx.sales, rules, ctx.markets).select(
            "record_id", "country", "error_type", F.lit(stored).alias("stored"), F.lit(not stored).alias("proposed")
        )
        for rules, stored in ((ctx.rules, True), (proposed, False))
    ]
    by_record = (
        duplicates[0]
        .unionByName(duplicates[1])
        .groupBy("record_id", "country", "error_type")
        .agg(F.bool_or("stored").alias("stored"), F.bool_or("proposed").alias("proposed"))
        .drop("record_id")
    )
    stored, new = F.col("stored"), F.col("proposed")
    return (
        local.unionByName(by_record)
        .groupBy("country", "error_type")
        .agg(
            F.count_if(stored).alias("flagged_stored"),
            F.count_if(new).alias("flagged_proposed"),
            F.count_if(new & ~stored).alias("added"),
            F.count_if(stored & ~new).alias("removed"),
        )
    )


# Reference SQL (DuckDB) of the preview with every row check's columns switched on.
_CHECKS = (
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
_STORED_SQL = " UNION ALL ".join(f"SELECT record_id, country, error_type FROM ({q})" for q in _CHECKS)
_ALL_ON = "(SELECT * REPLACE (CASE WHEN section = 'row' THEN 'yes' ELSE setting END AS setting) FROM rule_sheet)"

RULE_PREVIEW_SQL = f"""
WITH a AS (SELECT DISTINCT *, TRUE AS stored FROM ({_STORED_SQL})),
b AS (SELECT DISTINCT *, TRUE AS proposed FROM ({_STORED_SQL.replace("FROM rule_sheet", f"FROM {_ALL_ON}")})),
f AS (SELECT record_id, country, error_type, coalesce(stored, FALSE) AS stored, coalesce(proposed, FALSE) AS proposed
      FROM a FULL OUTER JOIN b USING (record_id, country, error_type))
SELECT country, error_type, count(*) FILTER (WHERE stored) AS flagged_stored,
       count(*) FILTER (WHERE proposed) AS flagged_proposed,
       count(*) FILTER (WHERE proposed AND NOT stored) AS added,
       count(*) FILTER (WHERE stored AND NOT proposed) AS removed
FROM f GROUP BY country, error_type
"""
