"""Shared pieces of the reference SQL (DuckDB dialect) that state the queries' results
over the input tables registered as views under their names."""

from __future__ import annotations

from .schema import CONTEXT_COLUMNS, FEED_FIELDS
from pyspark.sql import types as T

SALES = "(SELECT * FROM pos_detail UNION ALL BY NAME SELECT * FROM pos_month)"

COUNTRY_JOIN = "LEFT JOIN market_config mc ON mc.market_code = s.market"


def finding_select(error_type_sql: str, columns_sql: str, alias: str = "s") -> str:
    """The 15 finding columns of row ``alias`` (with ``mc`` the market's config row)."""
    ctx = []
    for c in CONTEXT_COLUMNS:
        if c in ("pos_sales_amt", "pos_unit_sales_qty"):
            ctx.append(f"CAST({alias}.{c} AS DOUBLE) AS {c}")
        else:
            ctx.append(f"{alias}.{c}")
    return (
        f"SELECT {alias}.record_id, mc.market_name AS country, {error_type_sql} AS error_type, "
        f"{columns_sql} AS columns, " + ", ".join(ctx)
    )


def rule_columns(check_name: str) -> str:
    """Switched-on listed columns of a row check: (market, line_no, column_name)."""
    return (
        "(SELECT DISTINCT market, line_no, column_name FROM rule_sheet "
        f"WHERE section = 'row' AND check_name = '{check_name}' AND lower(setting) = 'yes' "
        "AND column_name IS NOT NULL)"
    )


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing_sql(name: str, dtype: T.DataType) -> str:
    if _is_floating(dtype):
        return f"({name} IS NULL OR isnan({name}))"
    return f"({name} IS NULL)"


def cells(flag_of, columns=None) -> str:
    """Unpivot of one boolean per feed column: (record_id, market, column_name, flag)."""
    fields = [(n, t) for n, t in FEED_FIELDS if n not in ("record_id", "market")]
    if columns is not None:
        fields = [(n, t) for n, t in fields if n in columns]
    exprs = ", ".join(f"{flag_of(n, t)} AS \"{n}\"" for n, t in fields)
    return (
        f"(UNPIVOT (SELECT record_id, market, {exprs} FROM {SALES}) "
        "ON COLUMNS(* EXCLUDE (record_id, market)) INTO NAME column_name VALUE flag)"
    )


def flagged_rows_sql(check_name: str, error_type: str, flag_of) -> str:
    """Findings of a row check naming the flagged listed columns of each row in rule order."""
    return f"""
WITH s AS {SALES},
r AS {rule_columns(check_name)},
f AS {cells(flag_of)},
hits AS (
  SELECT f.record_id, string_agg(f.column_name, ', ' ORDER BY r.line_no) AS cols
  FROM f JOIN r ON r.market = f.market AND r.column_name = f.column_name
  WHERE f.flag
  GROUP BY f.record_id
)
{finding_select(f"'{error_type}'", "hits.cols")}
FROM s JOIN hits ON hits.record_id = s.record_id {COUNTRY_JOIN}
"""


def flagged_cells_sql(check_name: str, error_type: str, flag_of) -> str:
    """Findings of a per-cell check: one per row and flagged listed column."""
    return f"""
WITH s AS {SALES},
r AS (SELECT DISTINCT market, column_name FROM {rule_columns(check_name)}),
f AS {cells(flag_of)},
hits AS (
  SELECT f.record_id, f.column_name FROM f JOIN r ON r.market = f.market AND r.column_name = f.column_name
  WHERE f.flag
)
{finding_select(f"'{error_type}'", "hits.column_name")}
FROM s JOIN hits ON hits.record_id = s.record_id {COUNTRY_JOIN}
"""
