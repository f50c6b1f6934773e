"""Repaired feed, master data, delivery coverage and restatements on hand-worked rows.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillaudit.operators import coverage, master_data, repair, trends

from .builders import TH, d, sales

LOADED = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
MAP = ("market string, retailer_id bigint, retailer_name string", [("TH", 7, "Corner Shop")])
SUFFIXES = ("retailer_id bigint, suffixes array<string>", [(7, ["ON", "OFF"])])


def _table(spark, spec):
    schema, rows = spec
    return spark.createDataFrame(rows, schema)


def _repaired(spark, rows):
    out = repair.repaired_feed(sales(spark, rows), _table(spark, MAP), _table(spark, SUFFIXES))
    return out, {r["record_id"]: r for r in out.collect()}


GOOD = {"country_code": "TH", "retailer_id": 7, "retailer_name": "Corner Shop", "retailer_store_id": "s1",
        "mfgr_name": "M", "retailer_prod_id": "p1", "sales_store_key_reference": "TH_7_s1",
        "sales_prod_key_reference": "TH_7_M_p1", "bq_insert_timestamp": LOADED}


def test_keys_are_rebuilt_from_the_repaired_country_code(spark):
    out, rows = _repaired(spark, [
        GOOD,
        GOOD | {"country_code": "th ", "retailer_name": "corner shop", "sales_store_key_reference": "th _7_s1",
                "sales_prod_key_reference": None},
        GOOD | {"country_code": None, "sales_store_key_reference": "TH_7_s1_ON"},
        GOOD | {"sales_store_key_reference": "TH_7_s1_XX"},
    ])
    assert [r["changes"] for r in (rows[1],)] == [[]]
    assert [(c["column_name"], c["old_value"], c["new_value"]) for c in rows[2]["changes"]] == [
        ("country_code", "th ", "TH"),
        ("retailer_name", "corner shop", "Corner Shop"),
        ("sales_store_key_reference", "th _7_s1", "TH_7_s1"),
        ("sales_prod_key_reference", None, "TH_7_M_p1"),
    ]
    assert rows[3]["sales_store_key_reference"] == "TH_7_s1_ON"  # an allowed suffix of the repaired key stays
    assert rows[4]["sales_store_key_reference"] == "TH_7_s1"
    log = {(r["record_id"], r["column_name"]): r["new_value"] for r in repair.change_log(out).collect()}
    assert log == {(i, c["column_name"]): c["new_value"] for i, r in rows.items() for c in r["changes"]}


def test_a_key_is_left_alone_without_usable_parts_or_a_mapped_retailer(spark):
    _, rows = _repaired(spark, [
        GOOD | {"retailer_id": 8, "retailer_name": "x", "sales_store_key_reference": "bad", "sales_prod_key_reference": "bad"},
        GOOD | {"retailer_store_id": None, "sales_store_key_reference": "bad"},
        GOOD | {"mfgr_name": "M\tN", "sales_prod_key_reference": None},
        {"bq_insert_timestamp": LOADED},
    ])
    assert [rows[i]["changes"] for i in (1, 2, 3)] == [[], [], []]
    assert [c["column_name"] for c in rows[4]["changes"]] == ["country_code"]


def test_only_the_first_loaded_copy_of_a_line_stays(spark):
    later = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    nan = {"pos_unit_sales_qty": float("nan")}
    _, rows = _repaired(spark, [
        GOOD | {"bq_insert_timestamp": later, "delta_flag": "U"}, GOOD, GOOD,
        GOOD | nan, GOOD | nan | {"bq_insert_timestamp": later}, GOOD | {"discount": ""},
    ])
    assert sorted(rows) == [2, 4, 6]


def test_a_week_in_which_no_store_delivered_is_listed(spark):
    def sale(store, day, **more):
        return {"retailer_id": 7, "retailer_store_id": store, "sales_date": d(day)} | more

    rows = sales(spark, [
        sale("a", "2024-01-01"), sale("a", "2024-01-07"), sale("a", "2024-01-22"), sale("a", "2024-01-22"),
        sale("B", "2024-01-08"), sale("B", "2024-01-24"), sale("c", "2024-01-14"), sale("c", "2031-01-01"),
        sale(None, "2024-02-01"), sale("d", "2024-02-01", retailer_id=None),
        {"retailer_id": 7, "retailer_store_id": "e"},
    ])
    got = {r["week"].isoformat(): (r["active_stores"], r["delivered_stores"], r["coverage"], r["missing_stores"])
           for r in coverage.delivery_coverage(rows, d("2027-01-10")).collect()}
    assert got == {
        "2024-01-01": (1, 1, 1.0, []),
        "2024-01-08": (3, 2, 2 / 3, ["a"]),
        "2024-01-15": (2, 0, 0.0, ["B", "a"]),
        "2024-01-22": (2, 2, 1.0, []),
    }


def test_the_commonest_value_wins_and_ties_go_to_the_smallest_text(spark):
    rows = sales(spark, [
        {"prod_key": "P", "mfgr_name": m, "ean_code": e}
        for m, e in [("b", "1"), ("b", "1"), ("a", None), ("a", ""), (None, "1"), ("B ", None)]
    ] + [{"mfgr_name": "no key"}])
    got = {r["attribute"]: (r["value"], r["distinct_values"], r["deviating_rows"])
           for r in master_data.master_data(rows).where("entity_type = 'product'").collect()}
    assert got == {"mfgr_name": ("a", 3, 3), "ean_code": ("1", 2, 1)}


def test_restated_sales_end_at_the_monthly_total(spark):
    def sale(day, loaded, amount):
        return {"sales_date": d(day), "bq_insert_timestamp": dt.datetime.fromisoformat(f"{loaded}T23:59:59+00:00"),
                "pos_sales_amt": None if amount is None else Decimal(amount)}

    rows = sales(spark, [
        sale("2024-01-05", "2024-01-31", 10), sale("2024-01-31", "2024-02-01", 5), sale("2024-01-01", "2024-02-29", None),
        sale("2024-01-02", "2024-04-01", 5), sale("2024-02-02", "2024-02-03", 4), sale("2024-02-02", "2024-03-03", -4),
        sale("2031-02-02", "2024-03-03", 9), {"market": "XX"} | sale("2024-01-05", "2024-01-31", 10),
    ])
    out = trends.sales_restatements(rows, TH).orderBy("month", "load_month").collect()
    assert [(str(r["month"])[:7], str(r["load_month"])[:7], *r[3:]) for r in out] == [
        ("2024-01", "2024-01", 1, 10.0, 10.0, 0.5),
        ("2024-01", "2024-02", 2, 5.0, 15.0, 0.75),
        ("2024-01", "2024-04", 1, 5.0, 20.0, 1.0),
        ("2024-02", "2024-02", 1, 4.0, 4.0, None),
        ("2024-02", "2024-03", 1, -4.0, 0.0, None),
    ]
    totals = {r["month"]: r["total_sales"] for r in trends.monthly_totals(rows, TH).collect()}
    assert totals == {r["month"]: r["sales_to_date"] for r in out}
