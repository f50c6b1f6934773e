"""From raw documents to training shards, one written stage after another.

Each stage takes (spark, docs, root) and returns what it keeps with the columns of the
documents; the last one returns where every remaining document goes. ``run`` writes each
stage's result as Parquet in the shared folder and hands the next stage what it reads
back, so a lost executor never costs more than a part of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillaudit.llm import decontamination, language, mixing, sharding, simhash
from tillaudit.llm.jobs import fitted_language_model
from tillaudit.llm.storage import stored
from tillaudit.sources.tables import TableSet

SHARDS = 16


def _with_whole_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns a stage needs, beside the whole row as ``_row``: no name an operator adds can
    clash with a document's column."""
    return docs.select(*needed, F.struct(*docs.columns).alias("_row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language, that is, null texts and those without a letter. A missing
    ``lang`` is filled in. Repeated rows are judged alike; all other columns stay as they are."""
    found = language.identify_languages(_with_whole_rows(docs, "text"), fitted_language_model(docs))
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    filled = F.col("_row").withField("lang", F.coalesce("_row.lang", "lang_pred"))
    return known.select(filled.alias("_row")).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every SimHash group, and one row of it if rows
    share that id. Null and empty texts form one group. All columns stay as they are."""
    groups = stored(simhash.near_duplicate_groups(docs.select("doc_id", "text"), shingle_words=4, radius=4), "near-duplicates")
    copies = stored(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "copies")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    first = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    once = first.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return first.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a whole shorter
    one. Null texts contain none and stay, as do all columns."""
    found = decontamination.benchmark_matches(docs.select("doc_id", "text"), TableSet(root).read(spark, "benchmark"))
    leaks = stored(found.where(F.col("n_hit") > 0).select("doc_id"), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document is repeated as equal rows. Texts without words take part and weigh nothing;
    documents without a source are a source of their own. All columns stay as they are."""
    mixed = mixing.mix_sources(_with_whole_rows(docs, "doc_id", "source", "text"))
    taken = mixed.where(F.col("copies") > 0).select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("_row.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The shard and the place in it of every row of the mix, equal rows included. Null and empty
    texts are placed like others; only the shard's own columns come back."""
    return sharding.shard_documents(docs.select("doc_id", "text"), SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents below ``root``."""
    docs = TableSet(root).read(spark, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
