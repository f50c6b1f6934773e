"""Result tables after stopped and repeated writes, and inputs that once misled a check.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillaudit import jobs
from tillaudit.operators import dormancy, profile
from tillaudit.operators import row_checks as rc
from tillaudit.plans import audit, sinks
from tillaudit.plans.audit import AuditStore
from tillaudit.plans.backfill import backfill_by_month
from tillaudit.schema import FINDING_SCHEMA
from tillaudit.sources import feeds

from .builders import TH, d, ids, rules, sales
from .conftest import data_root


def test_text_ending_in_a_newline_is_neither_number_nor_date(spark):
    rows = sales(spark, [{"discount": "1"}, {"discount": "2"}, {"discount": "123\n"}, {"discount": "2024-01-01\n"}])
    assert ids(rc.odd_type_check(rows, rules(Odd_Data_Types=["discount"]), TH)) == [3, 4]


def test_a_numeric_country_code_is_compared_as_text(spark):
    rows = sales(spark, [{"retailer_id": 5}, {"retailer_id": None}])
    assert ids(rc.country_code_check(rows, rules(Country_Code=["retailer_id"]), TH)) == [1, 2]


def test_unreadable_text_beside_a_zero_is_a_mismatch(spark):
    rows = sales(spark, [{"discount": "abc", "pos_sales_amt": Decimal(0)}, {"discount": "0", "pos_sales_amt": Decimal(0)}])
    assert ids(rc.zero_mismatch_check(rows, rules(Sales_Mismatch=["discount", "pos_sales_amt"]), TH)) == [1]


def test_negative_text_is_found_at_any_magnitude(spark):
    texts = ["-0.0000000001", "-1e35", "-5", "-0.00", "-x", "5", "-1e-400"]
    rows = sales(spark, [{"discount": t} for t in texts])
    assert ids(rc.negative_check(rows, rules(Negatives=["discount"]), TH)) == [1, 2, 3, 7]


def _findings(spark, n: int):
    fixed = {"country": F.lit("Thailand"), "record_id": F.col("id")}
    return spark.range(n).select(*[fixed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FINDING_SCHEMA.fields])


def test_an_append_stopped_halfway_is_completed_by_the_rerun(spark, tmp_path):
    path = str(tmp_path / "row_findings")
    sinks.append_run(_findings(spark, 21), path)
    (run,) = os.listdir(path)
    os.remove(f"{path}/{run}/_SUCCESS")  # as if the job had died before Spark finished the folder
    assert sinks.read_result_table(spark, path, FINDING_SCHEMA).count() == 0
    assert sinks.guarded_append(spark, _findings(spark, 42), path, FINDING_SCHEMA)[0].rows_written == 42
    assert sinks.guarded_append(spark, _findings(spark, 42), path, FINDING_SCHEMA)[0].rows_written == 0
    assert sinks.read_result_table(spark, path, FINDING_SCHEMA).count() == 42


def test_totals_and_averages_do_not_depend_on_row_order(spark):
    rows = sales(spark, [{"prod_key": "P", "sales_date": d(f"2024-01-{1 + i % 28:02d}"), "pos_unit_sales_qty": 0.1 * i,
                          "pos_sales_amt": Decimal(i) / 7} for i in range(1, 400)]
                 + [{"prod_key": "P", "sales_date": d("2024-02-03"), "pos_sales_amt": Decimal("0.01")},
                    {"prod_key": "P", "sales_date": d("2024-03-03"), "pos_sales_amt": Decimal(0)}])
    layouts = [rows.repartition(1), rows.repartition(7, "record_id"), rows.orderBy(F.desc("record_id")).coalesce(2)]
    assert len({tuple(profile.market_metrics(x).collect()) for x in layouts}) == 1
    assert len({tuple(dormancy.dormant_products(x, TH).collect()) for x in layouts}) == 1


def test_a_history_of_another_entity_type_survives_the_gap_report(spark, tmp_path):
    root = str(tmp_path / "in")
    shutil.copytree(data_root("sf0.001"), root)
    depot = spark.read.parquet(f"{root}/gap_history.parquet").limit(1).withColumn("entity_type", F.lit("depot")).toPandas()
    history = spark.read.parquet(f"{data_root('sf0.001')}/gap_history.parquet")
    os.chmod(root, 0o755)
    os.remove(f"{root}/gap_history.parquet")
    history.unionByName(spark.createDataFrame(depot, history.schema)).write.parquet(f"{root}/gap_history.parquet")
    assert jobs.gap_report(spark, root).where("entity_type = 'depot'").count() == 1


def test_all_result_tables_are_partitioned_by_country(spark, tmp_path):
    ctx = jobs.context(spark, data_root("sf0.001"))
    audit.audit_all(ctx, AuditStore(spark, str(tmp_path)))
    for table in audit.RESULT_TABLES:
        held = [name for _, folders, _ in os.walk(tmp_path / table) for name in folders]
        assert not held or any(name.startswith("country=") for name in held), table
    assert {"retailer_gaps", "product_gaps", "summary"} <= set(os.listdir(tmp_path))


def test_a_replay_has_a_summary_for_every_month_and_all_findings(spark, tmp_path):
    ctx, store = jobs.context(spark, data_root("sf0.001")), AuditStore(spark, str(tmp_path))
    windows = backfill_by_month(ctx, store)
    assert sinks.read_result_table(spark, store.table("summary"), audit.SUMMARY_SCHEMA).count() == windows.count()
    found = sinks.read_result_table(spark, store.table("row_findings"), FINDING_SCHEMA)
    assert found.where(F.col("error_type") == rc.NUMERIC_ERROR).count() > 0


def test_last_refresh_is_the_time_of_the_newest_file(spark, tmp_path):
    root = str(tmp_path / "in")
    os.makedirs(root)
    for name in os.listdir(data_root("sf0.001")):
        shutil.copyfile(f"{data_root('sf0.001')}/{name}", f"{root}/{name}")
    stamp = dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
    for name in ("pos_detail", "pos_month"):
        os.utime(f"{root}/{name}.parquet", (stamp.timestamp(),) * 2)
    seen = {r["t"] for r in jobs.last_refresh(spark, root).select(F.unix_timestamp("last_refresh").alias("t")).collect()}
    assert int(stamp.timestamp()) in seen


def test_a_feed_with_a_wrong_column_type_fails_and_a_missing_column_is_reported(spark, tmp_path, caplog):
    root = str(tmp_path / "in")
    os.makedirs(root)
    for name in os.listdir(data_root("sf0.001")):
        if name != "pos_month.parquet":
            shutil.copyfile(f"{data_root('sf0.001')}/{name}", f"{root}/{name}")
    month = spark.read.parquet(f"{data_root('sf0.001')}/pos_month.parquet")
    month.withColumn("pos_unit_sales_qty", F.lit("many")).write.parquet(f"{root}/pos_month.parquet")
    with pytest.raises(Exception, match="(?i)type|convert|column"):
        jobs.load_feed_batch(spark, root).select("pos_unit_sales_qty").collect()
    config = spark.read.parquet(f"{root}/market_config.parquet")
    wider = config.withColumn("contract_columns", F.array_append("contract_columns", F.lit("not_delivered")))
    assert profile.missing_columns(wider, feeds.read_feed(spark, f"{root}/pos_detail.parquet").columns).where(
        F.col("missing_columns").contains("not_delivered")).count() == config.count()


def test_rows_of_one_country_are_written_by_the_tasks_that_hold_them(spark, tmp_path):
    path = str(tmp_path / "row_findings")
    sinks.guarded_append(spark, _findings(spark, 60).repartition(6), path, FINDING_SCHEMA)
    (run,) = os.listdir(path)
    files = [f for f in os.listdir(f"{path}/{run}/country=Thailand") if f.endswith(".parquet")]
    assert len(files) == 6
    assert sinks.read_result_table(spark, path, FINDING_SCHEMA).count() == 60
