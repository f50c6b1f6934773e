"""Late rows, filled gaps, unit prices, rule previews and sources of findings on hand-worked
rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillaudit import jobs
from tillaudit.operators import finding_sources, gap_recheck, prices
from tillaudit.plans import late_rows
from tillaudit.plans.audit import AuditStore
from tillaudit.plans.sinks import append_run, read_result_table
from tillaudit.schema import FINDING_SCHEMA, GAP_SCHEMA
from tillaudit.session import new_work_dir

from .builders import TH, d, rules, sales
from .conftest import data_root

WATERMARK = d("2024-06-10")
IN_TIME = dt.datetime(2024, 6, 10, 23, 59, 59, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2024, 6, 11, tzinfo=dt.timezone.utc)


# -- unit prices --------------------------------------------------------------------------


def _sale(product, amount, quantity, **more):
    amount = None if amount is None else Decimal(amount)
    return {"prod_key": product, "pos_sales_amt": amount, "pos_unit_sales_qty": quantity} | more


def test_prices_over_twice_or_under_half_the_middle_one_are_flagged(spark):
    rows = sales(spark, [
        _sale("a", 10, 1.0), _sale("a", 20, 1.0), _sale("a", "20.01", 1.0), _sale("a", -5, -1.0), _sale("a", "4.99", 1.0),
        _sale("a", 10, 1.0),
        _sale("b", 1000, 1.0),  # a product's only row
        _sale("a", 999, -1.0), _sale("a", 999, 0.0), _sale("a", 0, 5.0), _sale("a", None, 5.0), _sale("a", 999, None),
        _sale("a", 999, float("nan")), _sale("a", 999, float("inf")), _sale(None, 999, 1.0),
        _sale("a", 999, 1.0, market="XX"),
    ])
    got = {r["record_id"]: (r["unit_price"], r["usual_price"]) for r in prices.unit_price_check(rows, TH).collect()}
    assert got == {3: (20.01, 10.0), 5: (4.99, 10.0)}


def test_the_usual_price_of_a_product_spread_over_many_ranges_is_exact(spark):
    """One product holds nearly all rows; its prices fill all ranges of the sort."""
    priced = spark.range(20_001).select(
        F.lit("TH").alias("market"), F.lit("hot").alias("prod_key"), ((F.col("id") * 7919) % 20_001 + 1.0).alias("unit_price")
    ).unionByName(spark.createDataFrame([("TH", "even", 1.0), ("TH", "even", 2.0)], "market string, prod_key string, unit_price double"))
    got = {r["prod_key"]: r["usual_price"] for r in prices.usual_prices(priced).collect()}
    assert got == {"hot": 10_001.0, "even": 1.0}


# -- gap recheck ----------------------------------------------------------------------------


def _gap(period, start, end, entity="Shop", kind="retailer"):
    return ("Thailand", kind, entity, period, d(end), d(end), 1, "Missing Retailer Error", "retailer_name", d(start), d(end))


def test_gaps_lose_the_buckets_that_later_rows_filled(spark):
    history = spark.createDataFrame([
        _gap("Week", "2024-01-03", "2024-01-21"), _gap("Week", "2024-01-03", "2024-01-21"),
        _gap("Half-Week", "2024-01-08", "2024-01-12"),
        _gap("Month", "2024-01-01", "2024-01-31"),
        _gap("Quarter", "2024-02-01", "2024-07-15"),
        _gap("Fortnight", "2024-01-08", "2024-01-21"),
        _gap("Year", "2025-01-01", "2025-12-31"),
        _gap("Week", "2024-01-08", "2024-01-14", entity="shop"),
        _gap("Week", "2024-02-05", "2024-02-01"),
        _gap("Week", "2024-01-08", "2024-01-14", entity="p", kind="product"),
    ], GAP_SCHEMA)
    rows = sales(spark, [
        {"retailer_name": "Shop", "sales_date": d("2024-01-10"), "bq_insert_timestamp": LATE},
        {"retailer_name": "Shop", "sales_date": d("2024-01-10"), "bq_insert_timestamp": IN_TIME},
        {"retailer_name": "Shop", "prod_key": "p", "sales_date": d("2024-05-01"), "bq_insert_timestamp": LATE},
        {"retailer_name": "Shop", "bq_insert_timestamp": LATE},
        {"market": "XX", "retailer_name": "Shop", "sales_date": d("2025-01-10"), "bq_insert_timestamp": LATE},
    ])
    out = gap_recheck.recheck_gaps(history, rows, TH)
    got = {(r["entity"], r["missing_period"], str(r["gap_start"])):
           (r["filled_rows"], [str(b)[5:] for b in r["open_buckets"]], r["status"]) for r in out.collect()}
    assert got == {
        ("Shop", "Week", "2024-01-03"): (2, ["01-03", "01-15"], "partly closed"),
        ("Shop", "Half-Week", "2024-01-08"): (2, ["01-08", "01-12"], "partly closed"),
        ("Shop", "Month", "2024-01-01"): (2, [], "closed"),
        ("Shop", "Quarter", "2024-02-01"): (1, ["02-01", "07-01"], "partly closed"),
        ("Shop", "Fortnight", "2024-01-08"): (2, [], "closed"),
        ("Shop", "Year", "2025-01-01"): (0, ["01-01"], "open"),
        ("shop", "Week", "2024-01-08"): (0, ["01-08"], "open"),
        ("p", "Week", "2024-01-08"): (0, ["01-08"], "open"),
    }
    first = out.where("missing_period = 'Month'").select(F.unix_timestamp("first_filled")).first()[0]
    assert first == int(IN_TIME.timestamp())

    left = gap_recheck.without_filled_buckets(history, out)
    spans = sorted((r["missing_period"], r["entity"], str(r["gap_start"]), str(r["gap_end"])) for r in left.collect())
    assert spans == [
        ("Half-Week", "Shop", "2024-01-08", "2024-01-09"), ("Half-Week", "Shop", "2024-01-12", "2024-01-12"),
        ("Quarter", "Shop", "2024-02-01", "2024-03-31"), ("Quarter", "Shop", "2024-07-01", "2024-07-15"),
        ("Week", "Shop", "2024-01-03", "2024-01-07"), ("Week", "Shop", "2024-01-15", "2024-01-21"),
        ("Week", "Shop", "2024-02-05", "2024-02-01"), ("Week", "p", "2024-01-08", "2024-01-14"),
        ("Week", "shop", "2024-01-08", "2024-01-14"), ("Year", "Shop", "2025-01-01", "2025-12-31"),
    ]
    again = gap_recheck.recheck_gaps(left, rows, TH)
    assert {r["status"] for r in again.collect()} == {"open"}


# -- late rows ------------------------------------------------------------------------------


class _Inputs:
    """The parts of an audit's inputs that the audit of late rows reads."""

    def __init__(self, spark, rows, book):
        self.spark, self.sales, self.rules, self.markets = spark, rows, book, TH
        self.as_of = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
        self.market_config = spark.createDataFrame([("TH", "Thailand")], "market_code string, market_name string")
        self.watermarks = spark.createDataFrame([("TH", WATERMARK), ("XX", WATERMARK)], "market string, latest_date date")
        self.retailer_map = spark.createDataFrame([], "market string, retailer_id bigint, retailer_name string")


def _row(prod, loaded, day="2024-06-01", **more):
    return {"prod_key": prod, "sales_date": d(day), "bq_insert_timestamp": loaded} | more


@pytest.fixture
def late_inputs(spark):
    rows = sales(spark, [
        _row("a", IN_TIME), _row("a", LATE),                             # a late row makes a duplicate of the first
        _row("b", IN_TIME), _row("b", IN_TIME), _row("b", LATE),         # two were duplicates before
        _row(None, IN_TIME), _row(None, LATE, day="2024-06-02"),         # only the late row's missing value is new
        _row("c", LATE, day="2024-06-10"),                               # the next audit window reads the watermark's day
        _row("d", IN_TIME, discount="1"), _row("e", LATE, discount="x"), _row("f", LATE, discount="x"),
    ])
    return _Inputs(spark, rows, rules(Duplicate=["prod_key", "sales_date"], Null=["prod_key"], Odd_Data_Types=["discount"]))


def test_only_findings_that_late_rows_bring_are_reported(spark, late_inputs):
    found, keys = late_rows.late_row_findings(late_inputs)
    by_type = {}
    for r in found.collect():
        by_type.setdefault(r["error_type"], set()).add(r["record_id"])
    assert by_type == {
        "Duplicate Value error": {1, 2, 5},
        "Null Value Error": {7},
        "Data Type Mismatch error": {10, 11},
    }
    assert keys.count() == 0


def test_auditing_late_rows_again_adds_nothing(spark, late_inputs):
    store = AuditStore(spark, new_work_dir(spark, "late-test"))
    held = spark.createDataFrame([(1, "Thailand", "Duplicate Value error", "prod_key, sales_date") + (None,) * 11], FINDING_SCHEMA)
    append_run(held, store.table("row_findings"))
    for _ in range(2):
        assert late_rows.audit_late_rows(late_inputs, store).count() == 6
        assert read_result_table(spark, store.table("row_findings"), FINDING_SCHEMA).count() == 6
    assert store.watermarks().latest() is None


# -- rule preview and sources ------------------------------------------------------------------


def test_an_unchanged_rule_sheet_changes_nothing(spark):
    root = data_root("odd")
    sheet = jobs.context(spark, root).rule_sheet
    out = jobs.preview_rule_changes(spark, root, sheet).collect()
    assert out and all(r["added"] == r["removed"] == 0 and r["flagged_stored"] == r["flagged_proposed"] for r in out)


def test_findings_pile_up_in_a_pair_whose_single_values_are_common(spark):
    schema = ("market string, retailer_id bigint, retailer_store_id string, channel_name string, source_system string, "
              "file_type string, bq_job_name string, error_types array<string>")
    plain = [("TH", r, None, c, None, "", None, ["E"] if i == 0 else []) for r in (1, 2) for c in "xy" for i in range(500)]
    bad = [("TH", 1, None, "x", None, "", None, ["E"])] * 30
    rows = spark.createDataFrame(plain + bad, schema)
    none = rows.limit(0).withColumn("error_type", F.lit("D"))
    out = finding_sources.finding_sources(rows, none, TH, ["E", "D"]).collect()
    assert [(r["attribute_1"], r["value_1"], r["attribute_2"], r["value_2"], r["rows"], r["flagged_rows"]) for r in out] == [
        ("retailer_id", "1", "channel_name", "x", 530, 31)]
    assert out[0]["expected_rows"] == pytest.approx(530 * 34 / 2030)
