"""Market configuration and the audit rule sheet.

Both are configuration tables of fixed size. They are collected once to the driver and
turned into literal Spark expressions, so a check costs no join against them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


IDENTIFIER_LINES = ("Project ID", "Dataset ID", "Table ID")

# Rule-sheet names of the row checks, in the order the audit runs them.
ROW_CHECK_NAMES = (
    "Null",
    "NaN",
    "Duplicate",
    "Bad Character",
    "Negatives",
    "Sales Mismatch",
    "Odd Data Types",
    "Country Code",
    "Invalid Date",
    "Numeric",
)


@dataclass(frozen=True)
class Market:
    code: str
    name: str
    detail_grain: str
    contract_columns: tuple[str, ...]


@dataclass(frozen=True)
class Markets:
    by_code: dict[str, Market]

    @classmethod
    def load(cls, market_config: DataFrame) -> "Markets":
        rows = market_config.collect()
        return cls(
            {
                r["market_code"]: Market(
                    r["market_code"], r["market_name"], r["detail_grain"], tuple(r["contract_columns"] or ())
                )
                for r in rows
            }
        )

    @property
    def codes(self) -> list[str]:
        return sorted(self.by_code)

    def country(self, market: Column | None = None) -> Column:
        """The market's name for a market-code column, by literal lookup."""
        market = F.col("market") if market is None else market
        if not self.by_code:
            return F.lit(None).cast("string")
        pairs = []
        for code in self.codes:
            pairs += [F.lit(code), F.lit(self.by_code[code].name)]
        return F.create_map(*pairs)[market]

    def name_of(self, code: str) -> str:
        return self.by_code[code].name


def is_on(setting: str | None) -> bool:
    """A rule line is on when its setting equals 'yes' ignoring case (but not spaces)."""
    return setting is not None and setting.lower() == "yes"


def setting_on(setting: Column) -> Column:
    return F.coalesce(F.lower(setting) == F.lit("yes"), F.lit(False))


@dataclass(frozen=True)
class MarketRules:
    market: str
    switches: dict[str, bool] = field(default_factory=dict)
    lists: dict[str, tuple[str, ...]] = field(default_factory=dict)
    settings: dict[str, str | None] = field(default_factory=dict)

    def on(self, check_name: str) -> bool:
        return self.switches.get(check_name, False)

    def columns(self, check_name: str, present: set[str] | None = None) -> list[str]:
        """The check's switched-on columns in sheet order, optionally only those present."""
        cols = list(self.lists.get(check_name, ()))
        if present is not None:
            cols = [c for c in cols if c in present]
        return cols


@dataclass(frozen=True)
class RuleBook:
    by_market: dict[str, MarketRules]

    @classmethod
    def load(cls, rule_sheet: DataFrame) -> "RuleBook":
        rows = (
            rule_sheet.select("market", "line_no", "section", "check_name", "column_name", "setting")
            .dropDuplicates(["market", "line_no"])
        ).collect()
        rows = sorted(rows, key=lambda r: (r["market"], r["line_no"]))
        building: dict[str, MarketRules] = {}
        for r in rows:
            mr = building.setdefault(r["market"], MarketRules(r["market"]))
            name = r["check_name"]
            if name in IDENTIFIER_LINES:
                mr.settings[name] = r["setting"]
            elif r["section"] == "row":
                cols = list(mr.lists.get(name, ()))
                if r["column_name"] is not None and is_on(r["setting"]):
                    cols.append(r["column_name"])
                mr.lists[name] = tuple(cols)
            else:
                mr.switches[name] = mr.switches.get(name, False) or is_on(r["setting"])
        return cls(building)

    def market(self, code: str) -> MarketRules:
        return self.by_market.get(code, MarketRules(code))

    def per_market_columns(self, check_name: str, codes: list[str], present: set[str] | None = None) -> dict[str, list[str]]:
        out = {}
        for code in codes:
            cols = self.market(code).columns(check_name, present)
            if cols:
                out[code] = cols
        return out


def enabled_rules(rule_sheet: DataFrame) -> DataFrame:
    """Each market's rule sheet as on/off switches and ordered column lists.

    One row per market, section and check; identifier lines are left out. Row checks
    list their switched-on columns in line order and are enabled when the list is not
    empty; other lines are switches.
    """
    lines = (
        rule_sheet.dropDuplicates(["market", "line_no"])
        .where(~F.col("check_name").isin(*IDENTIFIER_LINES))
        .withColumn("on", setting_on(F.col("setting")))
    )
    grouped = lines.groupBy("market", "section", "check_name").agg(
        F.array_sort(
            F.collect_list(
                F.when(F.col("on") & F.col("column_name").isNotNull(), F.struct("line_no", "column_name"))
            )
        ).alias("picked"),
        F.max(F.col("on").cast("int")).alias("any_on"),
    )
    row_section = F.col("section") == F.lit("row")
    columns = F.when(row_section, F.transform("picked", lambda s: s["column_name"])).otherwise(
        F.array().cast("array<string>")
    )
    return grouped.select(
        "market",
        "section",
        "check_name",
        F.when(row_section, F.size(columns) > 0).otherwise(F.col("any_on") == 1).alias("enabled"),
        columns.alias("columns"),
    )


def rule_sheet_issues(rule_sheet: DataFrame, feed_columns: list[str]) -> DataFrame:
    """Rule-sheet lines the audit would silently ignore or misread.

    'unknown column': a row-check line naming no feed column; 'unclear setting': a
    setting that is neither yes nor no ignoring case (stray spaces included); 'no
    setting': a null setting. A line can carry two issues.
    """
    lines = rule_sheet.dropDuplicates(["market", "line_no"]).where(~F.col("check_name").isin(*IDENTIFIER_LINES))
    known = F.array(*[F.lit(c) for c in feed_columns])
    issues = F.array_compact(
        F.array(
            F.when(
                (F.col("section") == "row") & ~F.coalesce(F.array_contains(known, F.col("column_name")), F.lit(False)),
                F.lit("unknown column"),
            ),
            F.when(
                F.col("setting").isNotNull() & ~F.lower(F.col("setting")).isin("yes", "no"), F.lit("unclear setting")
            ),
            F.when(F.col("setting").isNull(), F.lit("no setting")),
        )
    )
    return lines.select(
        "market", "line_no", "check_name", "column_name", F.explode(issues).alias("issue")
    )


# Reference SQL of the rule-sheet queries.
ENABLED_RULES_SQL = """
WITH l AS (
  SELECT DISTINCT market, line_no, section, check_name, column_name, setting FROM rule_sheet
  WHERE check_name NOT IN ('Project ID', 'Dataset ID', 'Table ID')
)
SELECT market, section, check_name,
  CASE WHEN section = 'row'
       THEN count(*) FILTER (WHERE lower(setting) = 'yes' AND column_name IS NOT NULL) > 0
       ELSE bool_or(coalesce(lower(setting) = 'yes', false)) END AS enabled,
  CASE WHEN section = 'row'
       THEN coalesce(list(column_name ORDER BY line_no)
                     FILTER (WHERE lower(setting) = 'yes' AND column_name IS NOT NULL), [])
       ELSE [] END AS columns
FROM l GROUP BY market, section, check_name
"""

RULE_SHEET_ISSUES_SQL = """
WITH l AS (
  SELECT DISTINCT market, line_no, section, check_name, column_name, setting FROM rule_sheet
  WHERE check_name NOT IN ('Project ID', 'Dataset ID', 'Table ID')
),
feed_cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'pos_detail')
SELECT market, line_no, check_name, column_name, 'unknown column' AS issue FROM l
WHERE section = 'row' AND (column_name IS NULL OR column_name NOT IN (SELECT column_name FROM feed_cols))
UNION ALL
SELECT market, line_no, check_name, column_name, 'unclear setting' FROM l
WHERE setting IS NOT NULL AND lower(setting) NOT IN ('yes', 'no')
UNION ALL
SELECT market, line_no, check_name, column_name, 'no setting' FROM l WHERE setting IS NULL
"""
