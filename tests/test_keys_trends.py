"""Hand-worked cases of the key checks, gaps, history merge, dormancy and growth."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillaudit.operators import dormancy, gaps, key_checks as kc, trends
from tillaudit.plans import sinks
from tillaudit.schema import FINDING_SCHEMA, GAP_COLUMNS

from .builders import TH, d, ids, sales


def test_unknown_retailer_is_flagged_only_with_a_name(spark):
    rows = sales(spark, [{"retailer_id": 9, "retailer_name": "X"}, {"retailer_id": 9, "retailer_name": None},
                         {"retailer_id": 1, "retailer_name": "ONE "}, {"retailer_id": 1, "retailer_name": "ONE"}])
    ref = spark.createDataFrame([(1, "ONE", "TH")], "retailer_id bigint, retailer_name string, market string")
    assert ids(kc.retailer_mapping_check(rows, ref, TH)) == [1, 3]


def test_store_key_suffix_is_accepted_only_by_the_suffix_check(spark):
    rows = sales(
        spark,
        [
            {"country_code": "TH", "retailer_id": 2002, "retailer_store_id": "S1",
             "sales_store_key_reference": "TH_2002_S1_retail sales_Online"},
            {"country_code": "TH", "retailer_id": 2002, "retailer_store_id": "S1", "sales_store_key_reference": "TH_2002_S1"},
            {"country_code": None, "retailer_id": 2003, "retailer_store_id": "S1", "sales_store_key_reference": "None_2003_S1"},
            {"country_code": "TH", "retailer_id": 2002, "retailer_store_id": "S1", "sales_store_key_reference": None},
        ],
    )
    suffixes = spark.createDataFrame([(2002, ["retail sales_Online"])], "retailer_id bigint, suffixes array<string>")
    assert ids(kc.store_key_check(rows, TH)) == [1, 4]
    assert ids(kc.store_key_suffix_check(rows, suffixes, TH)) == [4]


def _gaps(spark, dates, grain):
    rows = sales(spark, [{"retailer_name": "R", "sales_date": d(x)} for x in dates])
    out = gaps.retailer_gaps(rows, TH).where(F.col("missing_period") == grain)
    return sorted(
        (r["gap_start"].isoformat(), r["period_start_date"].isoformat(), r["period_end_date"].isoformat(), r["days_missing"])
        for r in out.collect()
    )


def test_week_gap_is_reported_one_week_late(spark):
    assert _gaps(spark, ["2024-01-01", "2024-01-16"], "Week") == [("2024-01-08", "2024-01-14", "2024-01-21", 8)]


def test_half_week_gaps_count_from_the_first_date(spark):
    got = _gaps(spark, ["2024-01-01", "2024-01-16"], "Half-Week")
    assert [g[0] for g in got] == ["2024-01-03", "2024-01-05", "2024-01-07", "2024-01-09", "2024-01-11", "2024-01-13"]
    assert {g[3] for g in got} == {4}


def test_month_gap(spark):
    assert _gaps(spark, ["2024-01-15", "2024-03-10"], "Month") == [("2024-02-01", "2024-02-29", "2024-03-31", 32)]


def _gap_row(spark, start, end, pstart, pend, days):
    return (("Thailand", "retailer", "R", "Month", d(pstart), d(pend), days, "Missing Retailer Error", "retailer_name",
             d(start), d(end)))


def test_history_merge_extends_a_stored_gap_and_is_idempotent(spark):
    schema = "country string, entity_type string, entity string, missing_period string, period_start_date date, " \
             "period_end_date date, days_missing int, error_type string, columns string, gap_start date, gap_end date"
    stored = spark.createDataFrame([_gap_row(spark, "2024-02-01", "2024-02-29", "2024-02-29", "2024-03-31", 32)], schema)
    new = spark.createDataFrame(
        [
            _gap_row(spark, "2024-03-01", "2024-03-31", "2024-03-31", "2024-04-30", 31),
            _gap_row(spark, "2024-04-01", "2024-04-30", "2024-04-30", "2024-05-31", 32),
            _gap_row(spark, "2024-06-01", "2024-06-30", "2024-06-30", "2024-07-31", 32),
        ],
        schema,
    )
    merged = gaps.merge_gap_history(stored, new)
    got = sorted(
        (r["gap_start"].isoformat(), r["gap_end"].isoformat(), r["period_start_date"].isoformat(),
         r["period_end_date"].isoformat(), r["days_missing"]) for r in merged.collect()
    )
    assert got == [
        ("2024-02-01", "2024-04-30", "2024-02-29", "2024-05-31", 93),
        ("2024-06-01", "2024-06-30", "2024-06-30", "2024-07-31", 32),
    ]
    again = gaps.merge_gap_history(merged, new)
    assert sorted(map(tuple, again.select(*GAP_COLUMNS).collect())) == sorted(map(tuple, merged.select(*GAP_COLUMNS).collect()))


def _product_rows(spark, months):
    rows = []
    for i, (month, amount) in enumerate(months):
        rows.append({"record_id": i + 1, "prod_key": "P", "retailer_store_id": "A", "sales_date": d(month),
                     "pos_sales_amt": Decimal(amount)})
    return sales(spark, rows)


def test_dormant_product_needs_a_drop_over_90_and_a_zero_next_month(spark):
    hit = dormancy.dormant_products(_product_rows(spark, [("2024-01-10", 100), ("2024-02-10", 5), ("2024-03-10", 0)]), TH)
    (row,) = hit.collect()
    assert row["record_id"] == 2 and row["drop_percentage"] == 95.0 and row["previous_average_sale"] == 100.0
    exactly_90 = _product_rows(spark, [("2024-01-10", 100), ("2024-02-10", 10), ("2024-03-10", 0)])
    assert dormancy.dormant_products(exactly_90, TH).count() == 0
    no_march = _product_rows(spark, [("2024-01-10", 100), ("2024-02-10", 5)])
    assert dormancy.dormant_products(no_march, TH).count() == 0


def test_dormant_store_follows_its_product_at_any_store(spark):
    rows = sales(
        spark,
        [
            {"prod_key": "P", "retailer_store_id": "A", "sales_date": d("2024-01-05"), "pos_sales_amt": Decimal(100)},
            {"prod_key": "P", "retailer_store_id": "A", "sales_date": d("2024-02-05"), "pos_sales_amt": Decimal(5)},
            {"prod_key": "P", "retailer_store_id": "B", "sales_date": d("2024-03-05"), "pos_sales_amt": Decimal(0)},
        ],
    )
    assert [r["retailer_store_id"] for r in dormancy.dormant_stores(rows, TH).collect()] == ["A"]


def test_growth_is_against_the_previous_month_with_rows(spark):
    rows = sales(spark, [{"sales_date": d("2024-01-03"), "pos_sales_amt": Decimal(100)},
                         {"sales_date": d("2024-03-03"), "pos_sales_amt": Decimal("1150.005")}])
    got = sorted((r["month"], r["growth_percentage"], r["month_sales"], r["month_name"])
                 for r in trends.monthly_growth(rows, TH).collect())
    assert got[0] == ("2024-01", None, "100.00", "January, 2024")
    assert got[1][0] == "2024-03" and abs(got[1][1] - 1050.005) < 1e-9
    assert got[1][2] == "1,150.01"


def test_guarded_append_writes_nothing_for_an_overlapping_country_and_merge_unions(spark, tmp_path):
    a = sales(spark, [{"record_id": 1, "store_key": None}])
    b = sales(spark, [{"record_id": 1, "store_key": None}, {"record_id": 2, "store_key": None}])
    def to_findings(df):
        fixed = {"country": F.lit("Thailand"), "error_type": F.lit("e"), "columns": F.lit("c")}
        return df.select(
            *[fixed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in FINDING_SCHEMA.fields]
        )

    path = str(tmp_path / "row_findings")
    first = sinks.guarded_append(spark, to_findings(a), path, FINDING_SCHEMA)
    assert [(r.country, r.rows_written) for r in first] == [("Thailand", 1)]
    second = sinks.guarded_append(spark, to_findings(b), path, FINDING_SCHEMA)
    assert [(r.country, r.rows_written) for r in second] == [("Thailand", 0)]
    assert sinks.read_result_table(spark, path, FINDING_SCHEMA).count() == 1
    merged = sinks.merge_results(sinks.read_result_table(spark, path, FINDING_SCHEMA), to_findings(b))
    assert ids(merged) == [1, 2]
