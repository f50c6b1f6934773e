"""Hand-worked cases of the row checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillaudit.operators import row_checks as rc

from .builders import TH, d, ids, pairs, rules, sales


def test_null_and_nan_flag_null_and_nan_but_not_empty_text_or_zero(spark):
    rows = sales(
        spark,
        [
            {"pos_unit_sales_qty": None, "store_key": "a"},
            {"pos_unit_sales_qty": float("nan"), "store_key": "a"},
            {"pos_unit_sales_qty": 1.0, "store_key": ""},
            {"pos_unit_sales_qty": 0.0, "store_key": "a"},
        ],
    )
    rb = rules(Null=["store_key", "pos_unit_sales_qty"], NaN=["pos_unit_sales_qty"])
    assert pairs(rc.null_check(rows, rb, TH)) == [(1, "pos_unit_sales_qty"), (2, "pos_unit_sales_qty")]
    assert ids(rc.nan_check(rows, rb, TH)) == [1, 2]


def test_null_check_names_only_missing_columns_in_list_order(spark):
    rows = sales(spark, [{"store_key": None, "mfgr_name": None, "prod_key": "p"}])
    rb = rules(Null=["mfgr_name", "prod_key", "store_key", "not_a_column"])
    assert pairs(rc.null_check(rows, rb, TH)) == [(1, "mfgr_name, store_key")]


def test_duplicates_flag_every_member_and_nulls_are_equal(spark):
    rows = sales(
        spark,
        [
            {"retailer_id": 1, "prod_key": None},
            {"retailer_id": 1, "prod_key": None},
            {"retailer_id": 2, "prod_key": "x"},
        ],
    )
    found = rc.duplicate_check(rows, rules(Duplicate=["retailer_id", "prod_key"]), TH)
    assert pairs(found) == [(1, "retailer_id, prod_key"), (2, "retailer_id, prod_key")]


def test_control_characters(spark):
    # Made-up names holding a tab, a C1 control, an accented letter and a no-break space.
    rows = sales(
        spark,
        [{"mfgr_name": "A\tB"}, {"mfgr_name": "A\u0085B"}, {"mfgr_name": "Café"}, {"mfgr_name": "A B"}, {}],
    )
    assert ids(rc.control_char_check(rows, rules(Bad_Character=["mfgr_name"]), TH)) == [1, 2]


def test_negatives_after_sanitizing(spark):
    rows = sales(
        spark,
        [
            {"pos_unit_sales_qty": -1.0},
            {"pos_unit_sales_qty": float("-inf")},
            {"pos_unit_sales_qty": float("nan")},
            {"promo_week": "-2"},
            {"promo_week": "x"},
        ],
    )
    found = rc.negative_check(rows, rules(Negatives=["pos_unit_sales_qty", "promo_week"]), TH)
    assert pairs(found) == [(1, "pos_unit_sales_qty"), (4, "promo_week")]


def test_zero_mismatch(spark):
    def row(a, b):
        return {"pos_sales_amt": None if a is None else Decimal(a), "pos_unit_sales_qty": b}

    rows = sales(spark, [row(0, 5.0), row(5, 0.0), row(0, 0.0), row(0, None), row(0, float("nan")), row(None, 0.0)])
    found = rc.zero_mismatch_check(rows, rules(Sales_Mismatch=["pos_sales_amt", "pos_unit_sales_qty"]), TH)
    assert pairs(found) == [(1, "pos_sales_amt, pos_unit_sales_qty"), (2, "pos_sales_amt, pos_unit_sales_qty")]


def test_odd_types_flag_cells_outside_the_mode(spark):
    rows = sales(spark, [{"promo_week": "1"}, {"promo_week": "2"}, {"promo_week": "3"}, {"promo_week": "x"}, {}])
    assert ids(rc.odd_type_check(rows, rules(Odd_Data_Types=["promo_week"]), TH)) == [4, 5]


def test_odd_type_ties_go_to_the_alphabetically_first_class(spark):
    rows = sales(spark, [{"promo_week": "1"}, {"promo_week": "x"}])
    # integer < string, so the string cell is the odd one.
    assert ids(rc.odd_type_check(rows, rules(Odd_Data_Types=["promo_week"]), TH)) == [2]


def test_country_code_is_exact_and_null_differs(spark):
    rows = sales(spark, [{"country_code": "TH"}, {"country_code": "th"}, {"country_code": None}])
    assert ids(rc.country_code_check(rows, rules(Country_Code=["country_code"]), TH)) == [2, 3]


def test_country_code_on_an_absent_column_flags_every_row(spark):
    rows = sales(spark, [{"country_code": "TH"}]).drop("country_code")
    assert ids(rc.country_code_check(rows, rules(Country_Code=["country_code"]), TH)) == [1]


def test_future_and_unparseable_dates(spark):
    as_of = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    rows = sales(
        spark,
        [
            {"price_end_date": "2027-01-10"},
            {"price_end_date": "2027-01-11"},
            {"price_end_date": "junk"},
            {"price_end_date": None},
            {"price_end_date": "2027-01-10 00:00:01"},
            {"price_end_date": "2024-02-30"},
            {"price_end_date": ""},
        ],
    )
    rb = rules(Invalid_Date=["price_end_date"])
    assert ids(rc.future_date_check(rows, rb, TH, as_of)) == [2, 5]
    assert ids(rc.unparseable_date_check(rows, rb, TH)) == [3, 6, 7]


def test_future_date_on_a_date_column(spark):
    as_of = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    rows = sales(spark, [{"sales_date": d("2027-01-10")}, {"sales_date": d("2027-01-11")}])
    assert ids(rc.future_date_check(rows, rules(Invalid_Date=["sales_date"]), TH, as_of)) == [2]


def test_empty_list_disables_a_check(spark):
    rows = sales(spark, [{"store_key": None}])
    assert rc.null_check(rows, rules(), TH).count() == 0
    assert rc.duplicate_check(rows, rules(), TH).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    rows = sales(spark, [{"store_key": None if i % 3 else "k", "prod_key": str(i % 4)} for i in range(60)])
    rb = rules(Null=["store_key"], Duplicate=["prod_key", "store_key"])
    for check in (rc.null_check, rc.duplicate_check):
        assert pairs(check(rows.repartition(1), rb, TH)) == pairs(check(rows.repartition(7), rb, TH))
