"""Result sinks: the guarded append, the merge of stored and new results, and publishing
the audit's result sets to their tables, partitioned by country."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize


def _finished_runs(spark: SparkSession, path: str) -> list[str]:
    """The folders of finished appends to a result table."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    runs = [status.getPath() for status in fs.listStatus(hpath) if status.getPath().getName().startswith("run=")]
    return sorted(run.toString() for run in runs if fs.exists(run.suffix("/_SUCCESS")))


def read_result_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished appends to a result table; none when it does not exist yet."""
    runs = _finished_runs(spark, path)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*runs).select(*schema.fieldNames())


def append_run(rows: DataFrame, path: str, key: str = "country") -> None:
    """Append rows to a result table in a folder of their own, partitioned by ``key``.

    Readers see the folder once Spark has finished it, so a stopped append leaves nothing
    behind that counts and is simply repeated.
    """
    rows.write.partitionBy(key).parquet(f"{path}/run={uuid.uuid4().hex}")


def overlapping_countries(new_rows: DataFrame, stored: DataFrame, key: str = "country") -> DataFrame:
    """Countries for which some new row equals a stored row on every column, nulls equal.

    Equal rows share a sales date, so the stored side is first cut to the new rows' dates
    by literal bounds that reach the scan; the equality is then a null-safe semi join.
    """
    cols = [c for c in new_rows.columns if c in stored.columns]
    if "sales_date" in cols:
        lo, hi = new_rows.agg(F.min("sales_date"), F.max("sales_date")).first()
        dated = F.col("sales_date").between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
        stored = stored.where(dated | F.col("sales_date").isNull())
    n, s = new_rows.select(*cols).alias("n"), stored.select(*cols).alias("s")
    return n.join(s, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in cols], "left_semi").select(key).distinct()


@dataclass(frozen=True)
class AppendResult:
    country: str | None
    rows_written: int


def guarded_append(
    spark: SparkSession, new_rows: DataFrame, path: str, schema: T.StructType, key: str = "country"
) -> list[AppendResult]:
    """Append new rows to a table partitioned by ``key``, whole per country or not at all.

    A country's rows are written only if none of them already exists in the table for
    that country; otherwise nothing of that country is written. An absent table is
    created with ``schema``. Returns the rows written per country of the new rows.
    """
    # The overlap test, the counts and the write all read the new rows: compute them once.
    # There are few countries, so rows stay where they are: dealt out by country, all of a
    # country's rows would go to one task.
    new_rows = materialize(new_rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    held = materialize(overlapping_countries(new_rows, read_result_table(spark, path, schema), key)).withColumnRenamed(key, "_held")
    same = F.col(key).eqNullSafe(F.col("_held"))
    counts = new_rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(
        held.withColumn("_blocked", F.lit(True)), same, "left").collect()
    if any(not r["_blocked"] for r in counts):
        append_run(new_rows.join(F.broadcast(held), same, "left_anti"), path, key)
    return [AppendResult(r[key], 0 if r["_blocked"] else r["n"]) for r in sorted(counts, key=lambda r: str(r[key]))]


def merge_results(stored: DataFrame, new: DataFrame, plain_columns: list[str] | None = None) -> DataFrame:
    """Stored and new rows as one set without repeats; where rows agree on every plain
    (atomic) column, the stored row wins.

    A grouped ``min_by`` over the source order instead of a window, so identical rows
    are combined map-side however many copies there are.
    """
    cols = stored.columns
    if plain_columns is None:
        plain_columns = [
            f.name for f in stored.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        ]
    others = [c for c in cols if c not in plain_columns]
    both = stored.withColumn("_src", F.lit(0)).unionByName(new.select(*cols).withColumn("_src", F.lit(1)))
    if not others:
        return both.groupBy(*plain_columns).agg(F.min("_src").alias("_src")).select(*cols)
    picked = both.groupBy(*plain_columns).agg(F.min_by(F.struct(*others), F.col("_src")).alias("_rest"))
    return picked.select(*plain_columns, *[F.col(f"_rest.{c}").alias(c) for c in others]).select(*cols)


def publish(
    spark: SparkSession,
    results: dict[str, tuple[DataFrame, T.StructType]],
    dest: str,
    countries: list[str],
) -> list[tuple[str, str, int]]:
    """Publish each result set to ``dest/<table>`` with the guarded append. Empty sets
    are skipped and create no table. Returns (table, country, rows_written) for every
    table and country, 0 where nothing was written."""
    out = []
    for table, (rows, schema) in results.items():
        written = {res.country: res.rows_written for res in guarded_append(spark, rows, f"{dest}/{table}", schema)}
        for country in countries:
            out.append((table, country, written.get(country, 0)))
    return out
