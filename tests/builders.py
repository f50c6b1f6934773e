"""Small made-up sales rows for unit tests, with every feed column present."""

from __future__ import annotations

import datetime as dt


from tillaudit.schema import FEED_SCHEMA
from tillaudit.sources.config import Market, MarketRules, Markets, RuleBook

TH = Markets({"TH": Market("TH", "Thailand", "WK", ())})


def rules(**lists) -> RuleBook:
    """Rule book for market TH with the given check column lists, e.g. Null=[...]."""
    mr = MarketRules("TH")
    for name, cols in lists.items():
        mr.lists[name.replace("_", " ")] = tuple(cols)
    return RuleBook({"TH": mr})


def sales(spark, rows: list[dict]):
    """Feed rows from dicts; absent columns are null, record ids default to position."""
    full = []
    for i, r in enumerate(rows):
        base = {"record_id": i + 1, "market": "TH"}
        base.update(r)
        full.append(tuple(base.get(f.name) for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(full, FEED_SCHEMA)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ids(df) -> list[int]:
    return sorted(r["record_id"] for r in df.select("record_id").collect())


def pairs(df) -> list[tuple]:
    return sorted((r["record_id"], r["columns"]) for r in df.select("record_id", "columns").collect())
