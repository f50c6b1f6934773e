"""Row checks: missing values, duplicates, control characters, signs, zero mismatches,
odd content types, non-numeric columns, country codes and dates.

Each market lists its own columns per check in the rule sheet. A row-local check is
compiled into one ``CASE market WHEN ...`` expression that yields the offending column
names of the row, so any number of checks run fused in a single projection over one scan
of the sales rows. Only the duplicate and odd-type checks need an aggregate first; both
pre-aggregate map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import sqltext as _sql
from ..functions.dates import parsed_timestamp, unparseable_date
from ..functions.text import TEXT_CLASSES, content_class, has_control_char
from ..functions.values import missing, negative, sanitized_number
from ..schema import FEED_FIELDS as FEED_FIELDS_FOR_SQL
from ..sources.config import Markets, RuleBook
from .findings import ENTRY_TYPE, entry, explode_entries, to_findings

NULL_ERROR = "Null Value Error"
NAN_ERROR = "NaN Value Error"
DUPLICATE_ERROR = "Duplicate Value error"
CONTROL_ERROR = "Non-display Characters"
NEGATIVE_ERROR = "Negative Values"
MISMATCH_ERROR = "Sales & Quantity Mismatch error"
ODD_TYPE_ERROR = "Data Type Mismatch error"
NUMERIC_ERROR = "Column not Numeric"
COUNTRY_ERROR = "Country Code Invalid error"
FUTURE_DATE_ERROR = "Invalid Date error"
UNPARSEABLE_DATE_ERROR = "Unparseable Date error"

DEFAULT_AS_OF = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)


def _names(flags: list[tuple[str, Column]]) -> Column:
    """Names whose flag is true, in list order."""
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]))


def _per_market(per_market: dict[str, Column], default: Column) -> Column:
    """Choose a market's expression by the row's market code."""
    expr = None
    for code, col in per_market.items():
        cond = F.col("market") == F.lit(code)
        expr = F.when(cond, col) if expr is None else expr.when(cond, col)
    return default if expr is None else expr.otherwise(default)


@dataclass(frozen=True)
class RowCheck:
    """A row-local check: for one market's column list, an ``array<string>`` of the
    offending column names of a row. ``per_cell`` checks emit one finding per name;
    the others one finding per row naming all of them."""

    check_name: str
    error_type: str
    per_cell: bool
    offending: Callable[[list[str], T.StructType], Column]
    keep_absent: bool = False

    def markets_columns(self, rows: DataFrame, rules: RuleBook, markets: Markets) -> dict[str, list[str]]:
        present = None if self.keep_absent else set(rows.columns)
        return rules.per_market_columns(self.check_name, markets.codes, present)

    def names(self, rows: DataFrame, rules: RuleBook, markets: Markets) -> Column:
        per = {
            code: self.offending(cols, rows.schema)
            for code, cols in self.markets_columns(rows, rules, markets).items()
        }
        return _per_market(per, F.array().cast("array<string>"))

    def entries(self, rows: DataFrame, rules: RuleBook, markets: Markets) -> Column:
        names = self.names(rows, rules, markets)
        if self.per_cell:
            return F.transform(names, lambda n: entry(self.error_type, n))
        return F.when(F.size(names) > 0, F.array(entry(self.error_type, F.array_join(names, ", ")))).otherwise(
            F.array().cast(f"array<{ENTRY_TYPE}>")
        )

    def findings(self, rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
        return explode_entries(rows, markets, self.entries(rows, rules, markets))


def _dtype(schema: T.StructType, name: str) -> T.DataType:
    return schema[name].dataType


def _missing_names(cols: list[str], schema: T.StructType) -> Column:
    return _names([(c, missing(F.col(c), _dtype(schema, c))) for c in cols])


def _control_names(cols: list[str], schema: T.StructType) -> Column:
    return _names([(c, has_control_char(F.col(c), _dtype(schema, c))) for c in cols])


def _negative_names(cols: list[str], schema: T.StructType) -> Column:
    return _names(
        [(c, negative(F.col(c), _dtype(schema, c))) for c in cols]
    )


def _is_zero(c: str, schema: T.StructType) -> Column:
    dtype = _dtype(schema, c)
    value = F.col(c) if isinstance(dtype, T.NumericType) else F.col(c).try_cast("double")
    return F.coalesce(value == 0, F.lit(False))


def _mismatch_names(cols: list[str], schema: T.StructType) -> Column:
    if len(cols) < 2:
        return F.array().cast("array<string>")
    a, b = cols[0], cols[1]
    present = ~missing(F.col(a), _dtype(schema, a)) & ~missing(F.col(b), _dtype(schema, b))
    flag = F.coalesce(present & (_is_zero(a, schema) != _is_zero(b, schema)), F.lit(False))
    return F.when(flag, F.array(F.lit(a), F.lit(b))).otherwise(F.array().cast("array<string>"))


def _country_names(cols: list[str], schema: T.StructType) -> Column:
    c = cols[0]
    if c not in schema.fieldNames():
        return F.array(F.lit(c))
    return F.when(~F.col(c).cast("string").eqNullSafe(F.col("market")), F.array(F.lit(c))).otherwise(
        F.array().cast("array<string>")
    )


def _future_names(as_of: dt.datetime) -> Callable[[list[str], T.StructType], Column]:
    def build(cols: list[str], schema: T.StructType) -> Column:
        c = cols[0]
        if c not in schema.fieldNames():
            return F.array().cast("array<string>")
        after = F.coalesce(parsed_timestamp(F.col(c), _dtype(schema, c)) > F.lit(as_of), F.lit(False))
        return F.when(after, F.array(F.lit(c))).otherwise(F.array().cast("array<string>"))

    return build


def _unparseable_names(cols: list[str], schema: T.StructType) -> Column:
    return _names([(c, unparseable_date(F.col(c), _dtype(schema, c))) for c in cols])


NULL_CHECK = RowCheck("Null", NULL_ERROR, False, _missing_names)
NAN_CHECK = RowCheck("NaN", NAN_ERROR, False, _missing_names)
CONTROL_CHAR_CHECK = RowCheck("Bad Character", CONTROL_ERROR, False, _control_names)
NEGATIVE_CHECK = RowCheck("Negatives", NEGATIVE_ERROR, True, _negative_names)
ZERO_MISMATCH_CHECK = RowCheck("Sales Mismatch", MISMATCH_ERROR, False, _mismatch_names)
COUNTRY_CODE_CHECK = RowCheck("Country Code", COUNTRY_ERROR, False, _country_names, keep_absent=True)
UNPARSEABLE_DATE_CHECK = RowCheck("Invalid Date", UNPARSEABLE_DATE_ERROR, True, _unparseable_names)


def future_date_check_of(as_of: dt.datetime = DEFAULT_AS_OF) -> RowCheck:
    return RowCheck("Invalid Date", FUTURE_DATE_ERROR, False, _future_names(as_of), keep_absent=True)


def null_check(rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
    """One finding per row with a missing value in a listed column."""
    return NULL_CHECK.findings(rows, rules, markets)


def nan_check(rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
    """As the null check, with the NaN check's own column list."""
    return NAN_CHECK.findings(rows, rules, markets)


def control_char_check(rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
    """One finding per row whose listed text holds a non-display character."""
    return CONTROL_CHAR_CHECK.findings(rows, rules, markets)


def negative_check(rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
    """One finding per row and listed column whose sanitized value is below zero."""
    return NEGATIVE_CHECK.findings(rows, rules, markets)


def zero_mismatch_check(rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
    """Rows where exactly one of the first two listed measures is zero, neither missing."""
    return ZERO_MISMATCH_CHECK.findings(rows, rules, markets)


def country_code_check(rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
    """Rows whose first listed column differs from the market code; null differs."""
    return COUNTRY_CODE_CHECK.findings(rows, rules, markets)


def future_date_check(
    rows: DataFrame, rules: RuleBook, markets: Markets, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rows whose first listed date lies after ``as_of``; null and unreadable pass."""
    return future_date_check_of(as_of).findings(rows, rules, markets)


def unparseable_date_check(rows: DataFrame, rules: RuleBook, markets: Markets) -> DataFrame:
    """One finding per row and listed date column whose text is not a valid date."""
    return UNPARSEABLE_DATE_CHECK.findings(rows, rules, markets)


def sanitize_numeric(rows: DataFrame) -> DataFrame:
    """Sales amount and unit quantity as doubles with missing and infinite values as 0."""
    out = [F.col("record_id")]
    for c in ("pos_sales_amt", "pos_unit_sales_qty"):
        dtype = rows.schema[c].dataType
        out.append(sanitized_number(F.col(c), dtype).cast("double").alias(c))
    return rows.select(*out)


# ---------------------------------------------------------------------------
# Checks that need an aggregate over the market's rows.


def _keyed_columns(per_market: dict[str, list[str]]) -> list[str]:
    seen: list[str] = []
    for cols in per_market.values():
        for c in cols:
            if c not in seen:
                seen.append(c)
    return seen


def _masked(name: str, per_market: dict[str, list[str]]) -> Column:
    """The column for markets that list it, null for the others, so one grouping serves
    every market whatever its list."""
    listing = [code for code, cols in per_market.items() if name in cols]
    return F.when(F.col("market").isin(*listing), F.col(name))


def duplicate_rows(
    rows: DataFrame, rules: RuleBook, markets: Markets, scope: tuple[str, ...] = (), touched: Column | None = None
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Rows sharing every listed duplicate column with another row of their market.

    Groups are counted with a partial (map-side) aggregate, then the rows of groups of
    two or more are found with a null-safe semi join; AQE splits a hot group's join
    partition, where a window would send the whole group to one task. ``scope`` names
    columns that split a market's rows into separately audited batches. With ``touched``,
    only groups with a row for which it holds are reported.
    """
    per_market = rules.per_market_columns("Duplicate", markets.codes, set(rows.columns))
    keys = _keyed_columns(per_market)
    if not per_market:
        return rows.limit(0), per_market
    scoped = rows.where(F.col("market").isin(*per_market)).select(
        "*", *[_masked(c, per_market).alias(f"_k{i}") for i, c in enumerate(keys)]
    )
    key_cols = [f"_k{i}" for i in range(len(keys))]
    groups = (
        scoped.groupBy("market", *scope, *key_cols)
        .agg(F.count(F.lit(1)).alias("count"), F.bool_or(F.lit(True) if touched is None else touched).alias("touched"))
        .where((F.col("count") > 1) & F.col("touched"))
        .drop("count", "touched")
    )
    g = groups.alias("g")
    cond = [F.col(f"s.{k}") == F.col(f"g.{k}") for k in ("market", *scope)] + [
        F.col(f"s.{k}").eqNullSafe(F.col(f"g.{k}")) for k in key_cols
    ]
    flagged = scoped.alias("s").join(g, cond, "left_semi").drop(*key_cols)
    return flagged, per_market


def duplicate_check(
    rows: DataFrame, rules: RuleBook, markets: Markets, scope: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every member of a group of two or more rows agreeing on all listed columns."""
    flagged, per_market = duplicate_rows(rows, rules, markets, scope)
    columns = _per_market(
        {code: F.lit(", ".join(cols)) for code, cols in per_market.items()}, F.lit(None).cast("string")
    )
    return to_findings(flagged, markets, DUPLICATE_ERROR, columns, keep)


def _classes_of(dtype: T.DataType) -> list[str]:
    if isinstance(dtype, T.StringType):
        return sorted(["null", "string", *[n for n, _ in TEXT_CLASSES]])
    return sorted(["null", dtype.simpleString()])


def odd_type_modes(rows: DataFrame, per_market: dict[str, list[str]], scope: tuple[str, ...] = ()) -> DataFrame:
    """Per market, the commonest content class of each listed column (ties go to the
    alphabetically first class). One row per market: ``market, _mode0, _mode1, ...``.

    Each listed cell is classified once, in a projection of its own; a single grouped
    aggregate then counts the classes and shrinks to one row per market and task before
    the shuffle.
    """
    cols = _keyed_columns(per_market)
    classes = []
    for i, c in enumerate(cols):
        listed = F.col("market").isin(*[m for m, cs in per_market.items() if c in cs])
        classes.append(F.when(listed, content_class(F.col(c), rows.schema[c].dataType)).alias(f"_class{i}"))
    scoped = rows.where(F.col("market").isin(*per_market)).select("market", *scope, *classes)
    aggs = [
        F.count_if(F.col(f"_class{i}") == F.lit(k)).alias(f"_n{i}_{j}")
        for i, c in enumerate(cols)
        for j, k in enumerate(_classes_of(rows.schema[c].dataType))
    ]
    counts = scoped.groupBy("market", *scope).agg(*aggs)
    modes = []
    for i, c in enumerate(cols):
        candidates = F.array(
            *[
                F.struct((-F.col(f"_n{i}_{j}")).alias("neg"), F.lit(k).alias("cls"))
                for j, k in enumerate(_classes_of(rows.schema[c].dataType))
            ]
        )
        best = F.array_min(F.filter(candidates, lambda s: s["neg"] < 0))
        modes.append(best["cls"].alias(f"_mode{i}"))
    return counts.select("market", *scope, *modes)


def odd_type_entries(rows: DataFrame, per_market: dict[str, list[str]]) -> Column:
    """Entries for listed cells whose class differs from the mode; needs the mode columns."""
    cols = _keyed_columns(per_market)
    per = {}
    for code, listed in per_market.items():
        flags = []
        for c in listed:
            i = cols.index(c)
            cls = content_class(F.col(c), rows.schema[c].dataType)
            flags.append((c, F.coalesce(cls != F.col(f"_mode{i}"), F.lit(False))))
        per[code] = _names(flags)
    names = _per_market(per, F.array().cast("array<string>"))
    return F.transform(names, lambda n: entry(ODD_TYPE_ERROR, n))


def with_odd_type_modes(
    rows: DataFrame, rules: RuleBook, markets: Markets, scope: tuple[str, ...] = ()
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Rows with their market's mode columns attached: a join to one row per market (and
    scope value), so small that it is broadcast."""
    per_market = rules.per_market_columns("Odd Data Types", markets.codes, set(rows.columns))
    if not per_market:
        return rows, per_market
    modes = odd_type_modes(rows, per_market, scope)
    return rows.join(F.broadcast(modes), ["market", *scope], "left"), per_market


def odd_type_check(rows: DataFrame, rules: RuleBook, markets: Markets, scope: tuple[str, ...] = ()) -> DataFrame:
    """One finding per listed cell whose content class is not its column's mode."""
    joined, per_market = with_odd_type_modes(rows, rules, markets, scope)
    if not per_market:
        return to_findings(rows.limit(0), markets, ODD_TYPE_ERROR, F.lit(None).cast("string"))
    return explode_entries(joined, markets, odd_type_entries(rows, per_market))


# ---------------------------------------------------------------------------
# Schema check.

NUMERIC_TYPES = (T.NumericType, T.BooleanType)


def non_numeric_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_column_check(
    rule_sheet_rules: DataFrame, markets_df: DataFrame, feed_schema: T.StructType
) -> DataFrame:
    """One row per configured market and listed column whose declared type is neither
    numeric nor boolean. Reads the enabled rules and the feeds' schema, not their rows."""
    present = F.array(*[F.lit(f.name) for f in feed_schema.fields])
    bad = F.array(*[F.lit(c) for c in non_numeric_columns(feed_schema)])
    listed = rule_sheet_rules.where(
        (F.col("section") == "row") & (F.col("check_name") == "Numeric")
    ).select("market", F.posexplode("columns").alias("pos", "column_name"))
    return (
        listed.join(markets_df.select(F.col("market_code").alias("market"), F.col("market_name")), "market")
        .where(F.array_contains(present, F.col("column_name")) & F.array_contains(bad, F.col("column_name")))
        .select(
            F.col("market_name").alias("country"),
            F.lit(NUMERIC_ERROR).alias("error_type"),
            F.col("column_name").alias("columns"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL of the row checks (DuckDB), generic over the rule sheet: each feed
# column gets one flag per row, unpivoted and joined with the listed columns.



def _sql_missing(name, dtype):
    return _sql.missing_sql(name, dtype)


def _sql_control(name, dtype):
    if isinstance(dtype, T.StringType):
        return f"coalesce(regexp_matches({name}, '[\\x00-\\x1F\\x7F-\\x9F]'), false)"
    return "false"


def _sql_negative(name, dtype):
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"(CASE WHEN {name} IS NULL OR isnan({name}) OR isinf({name}) THEN 0 ELSE {name} END < 0)"
    if isinstance(dtype, T.NumericType):
        return f"(coalesce({name}, 0) < 0)"
    if isinstance(dtype, T.StringType):
        return f"coalesce(TRY_CAST({name} AS DECIMAL(38, 9)) < 0, false)"
    return "false"


_DATE_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_TS_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def _sql_parsed(name, dtype):
    if isinstance(dtype, T.StringType):
        return (
            f"(CASE WHEN regexp_matches({name}, {_DATE_TEXT}) THEN try_strptime({name}, '%Y-%m-%d') "
            f"WHEN regexp_matches({name}, {_TS_TEXT}) THEN try_strptime({name}, '%Y-%m-%d %H:%M:%S') END)"
        )
    if isinstance(dtype, T.DateType):
        return f"CAST({name} AS TIMESTAMP)"
    return "CAST(NULL AS TIMESTAMP)"


def _sql_unparseable(name, dtype):
    if isinstance(dtype, T.StringType):
        return f"({name} IS NOT NULL AND {_sql_parsed(name, dtype)} IS NULL)"
    return "false"


def _sql_future(name, dtype):
    return f"coalesce({_sql_parsed(name, dtype)} > TIMESTAMP '2027-01-10 00:00:00', false)"


MISSING_VALUE_SQL = _sql.flagged_rows_sql("Null", NULL_ERROR, _sql_missing)
NAN_VALUE_SQL = _sql.flagged_rows_sql("NaN", NAN_ERROR, _sql_missing)
CONTROL_CHARACTER_SQL = _sql.flagged_rows_sql("Bad Character", CONTROL_ERROR, _sql_control)
NEGATIVE_VALUE_SQL = _sql.flagged_cells_sql("Negatives", NEGATIVE_ERROR, _sql_negative)
UNPARSEABLE_DATE_SQL = _sql.flagged_cells_sql("Invalid Date", UNPARSEABLE_DATE_ERROR, _sql_unparseable)


def _first_listed_sql(check_name: str, error_type: str, flag_of, absent_flags: bool) -> str:
    absent = "coalesce(f.flag, true)" if absent_flags else "coalesce(f.flag, false)"
    return f"""
WITH s AS {_sql.SALES},
r AS (SELECT market, arg_min(column_name, line_no) AS column_name FROM {_sql.rule_columns(check_name)} GROUP BY market),
f AS {_sql.cells(flag_of)},
hits AS (
  SELECT s.record_id, r.column_name FROM s JOIN r ON r.market = s.market
  LEFT JOIN f ON f.record_id = s.record_id AND f.column_name = r.column_name
  WHERE {absent}
)
{_sql.finding_select(f"'{error_type}'", "hits.column_name")}
FROM s JOIN hits ON hits.record_id = s.record_id {_sql.COUNTRY_JOIN}
"""


COUNTRY_CODE_MISMATCH_SQL = _first_listed_sql(
    "Country Code", COUNTRY_ERROR, lambda n, t: f"(CAST({n} AS VARCHAR) IS DISTINCT FROM market)", True
)
FUTURE_DATE_SQL = _first_listed_sql("Invalid Date", FUTURE_DATE_ERROR, _sql_future, False)


def _sql_as_double(name, dtype):
    if isinstance(dtype, T.NumericType):
        return f"CAST({name} AS DOUBLE)"
    return f"TRY_CAST({name} AS DOUBLE)"


ZERO_MISMATCH_SQL = f"""
WITH s AS {_sql.SALES},
r AS (SELECT market, column_name, row_number() OVER (PARTITION BY market ORDER BY line_no) AS k
      FROM {_sql.rule_columns("Sales Mismatch")}
      WHERE column_name IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'pos_detail')),
pair AS (SELECT market, max(column_name) FILTER (WHERE k = 1) AS a, max(column_name) FILTER (WHERE k = 2) AS b
         FROM r GROUP BY market HAVING count(*) >= 2),
miss AS {_sql.cells(_sql_missing)},
zero AS {_sql.cells(lambda n, t: f"({_sql_as_double(n, t)} = 0)" if isinstance(t, (T.NumericType, T.StringType)) else "false")},
hits AS (
  SELECT s.record_id, pair.a || ', ' || pair.b AS cols
  FROM s JOIN pair ON pair.market = s.market
  JOIN miss ma ON ma.record_id = s.record_id AND ma.column_name = pair.a
  JOIN miss mb ON mb.record_id = s.record_id AND mb.column_name = pair.b
  JOIN zero za ON za.record_id = s.record_id AND za.column_name = pair.a
  JOIN zero zb ON zb.record_id = s.record_id AND zb.column_name = pair.b
  WHERE NOT ma.flag AND NOT mb.flag AND coalesce(za.flag, false) <> coalesce(zb.flag, false)
)
{_sql.finding_select(f"'{MISMATCH_ERROR}'", "hits.cols")}
FROM s JOIN hits ON hits.record_id = s.record_id {_sql.COUNTRY_JOIN}
"""


def _sql_text(name, dtype):
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN isnan({name}) THEN 'NaN' ELSE CAST({name} AS VARCHAR) END"
    return f"CAST({name} AS VARCHAR)"


def _value_cells() -> str:
    fields = [(n, t) for n, t in FEED_FIELDS_FOR_SQL if n not in ("record_id", "market")]
    exprs = ", ".join(
        f"struct_pack(v := {_sql_text(n, t)}, isnull := {n} IS NULL) AS \"{n}\"" for n, t in fields
    )
    return (
        f"(UNPIVOT (SELECT record_id, market, {exprs} FROM {_sql.SALES}) "
        "ON COLUMNS(* EXCLUDE (record_id, market)) INTO NAME column_name VALUE cell)"
    )



DUPLICATE_ROWS_SQL = f"""
WITH s AS {_sql.SALES},
r AS (SELECT * FROM {_sql.rule_columns("Duplicate")}
      WHERE column_name IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'pos_detail')),
listed AS (SELECT market, string_agg(column_name, ', ' ORDER BY line_no) AS cols FROM r GROUP BY market),
c AS {_value_cells()},
keys AS (
  SELECT c.record_id, c.market, list(c.cell ORDER BY r.line_no) AS k
  FROM c JOIN r ON r.market = c.market AND r.column_name = c.column_name
  GROUP BY c.record_id, c.market
),
dup AS (SELECT record_id, market FROM (SELECT *, count(*) OVER (PARTITION BY market, k) AS n FROM keys) WHERE n > 1)
{_sql.finding_select(f"'{DUPLICATE_ERROR}'", "listed.cols")}
FROM s JOIN dup ON dup.record_id = s.record_id JOIN listed ON listed.market = s.market {_sql.COUNTRY_JOIN}
"""


def _sql_class(name, dtype):
    if isinstance(dtype, T.StringType):
        return (
            f"CASE WHEN {name} IS NULL THEN 'null' "
            f"WHEN regexp_matches({name}, '^[+-]?[0-9]+$') THEN 'integer' "
            f"WHEN regexp_matches({name}, '^[+-]?([0-9]+[.][0-9]*|[.][0-9]+)$') THEN 'decimal' "
            f"WHEN regexp_matches({name}, '^(true|false)$', 'i') THEN 'boolean' "
            f"WHEN regexp_matches({name}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN 'date' "
            "ELSE 'string' END"
        )
    return f"CASE WHEN {name} IS NULL THEN 'null' ELSE '{dtype.simpleString()}' END"


ODD_TYPE_SQL = f"""
WITH s AS {_sql.SALES},
r AS (SELECT DISTINCT market, column_name FROM {_sql.rule_columns("Odd Data Types")}),
c AS (UNPIVOT (SELECT record_id, market, {", ".join(f'{_sql_class(n, t)} AS "{n}"' for n, t in FEED_FIELDS_FOR_SQL if n not in ("record_id", "market"))}
      FROM {_sql.SALES}) ON COLUMNS(* EXCLUDE (record_id, market)) INTO NAME column_name VALUE cls),
listed AS (SELECT c.* FROM c JOIN r ON r.market = c.market AND r.column_name = c.column_name),
counts AS (SELECT market, column_name, cls, count(*) AS n FROM listed GROUP BY ALL),
mode AS (SELECT market, column_name, arg_min(cls, (-n, cls)) AS mode_cls FROM counts GROUP BY market, column_name),
hits AS (SELECT l.record_id, l.column_name FROM listed l JOIN mode m USING (market, column_name) WHERE l.cls <> m.mode_cls)
{_sql.finding_select(f"'{ODD_TYPE_ERROR}'", "hits.column_name")}
FROM s JOIN hits ON hits.record_id = s.record_id {_sql.COUNTRY_JOIN}
"""

NON_NUMERIC_COLUMNS_SQL = f"""
WITH r AS {_sql.rule_columns("Numeric")},
feed_cols AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'pos_detail')
SELECT mc.market_name AS country, '{NUMERIC_ERROR}' AS error_type, r.column_name AS columns
FROM r JOIN market_config mc ON mc.market_code = r.market
JOIN feed_cols f ON f.column_name = r.column_name
WHERE NOT (f.data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT', 'BOOLEAN', 'HUGEINT')
           OR f.data_type LIKE 'DECIMAL%')
"""

SANITIZED_MEASURES_SQL = f"""
SELECT record_id,
  CAST(coalesce(pos_sales_amt, 0) AS DOUBLE) AS pos_sales_amt,
  CASE WHEN pos_unit_sales_qty IS NULL OR isnan(pos_unit_sales_qty) OR isinf(pos_unit_sales_qty) THEN 0
       ELSE pos_unit_sales_qty END AS pos_unit_sales_qty
FROM {_sql.SALES}
"""
