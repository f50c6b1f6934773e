"""Runnable jobs: each reads its tables below a root folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import TableSet
from . import (
    collocations,
    credentials,
    decontamination,
    html_text,
    language,
    mixing,
    neighbours,
    periodicity,
    personal_data,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from .storage import small_text_batches


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return small_text_batches(TableSet(root).read(spark, "documents"))


def _fold(parts: int):
    """The fold of a document: the CRC-32 of its id as text, modulo the number of parts."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def fitted_language_model(documents: DataFrame) -> language.LanguageModel:
    """A language model learned from labelled documents outside fold 2 of 4."""
    labelled = documents.where(_fold(4) != 2).select(F.col("doc_id").alias("key"), "text", "lang")
    return language.fit_language_model(labelled)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = _documents(spark, root)
    found = language.identify_languages(docs.select("doc_id", "text"), fitted_language_model(docs))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in each document by runs of ten words."""
    found = decontamination.benchmark_matches(_documents(spark, root), TableSet(root).read(spark, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = small_text_batches(TableSet(root).read(spark, "pages")).select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = TableSet(root).read(spark, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random strings in every document."""
    found = credentials.find_secrets(_documents(spark, root).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != credentials.RANDOM)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in credentials.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(credentials.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        credentials.span_list(F.col("spans")).alias("spans"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_documents(spark, root))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with capped source weights takes."""
    mixed = mixing.mix_sources(_documents(spark, root).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to Parquet and read their places and checksums back."""
    path = new_work_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_documents(spark, root), path, vocabulary)
    rows = token_files.read_token_files(spark, path)
    return rows.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"),
                       token_files.ids_checksum(F.col("ids")).alias("ids_crc32"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, copies of a text kept together where they fit."""
    placed = sharding.shard_documents(_documents(spark, root).select("doc_id", "text"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = _documents(spark, root).select("doc_id", "text")
    labels = TableSet(root).read(spark, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = docs.withColumn("score", toxicity.toxicity_score(F.col("text"), model))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def described_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in documents (doc_id, text): their number, the strongest one, and
    checksums of all runs and of the text with each run cut to one period."""
    found = documents.select("doc_id", periodicity.periodic_runs(F.col("text")).alias("found"))
    runs, best = F.col("found.runs"), F.col("best")
    lines = F.transform(runs, lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("best", periodicity.strongest_run(runs)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        *[best[c].cast("long").alias(c) for c in ("start", "length", "period")],
        F.expr("1000L * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words in every language."""
    found = collocations.collocations(_documents(spark, root).select("lang", "text"))
    return found.select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(_documents(spark, root).select("doc_id", "text"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    return found.select("doc_id", *counts, F.sha2(credentials.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        credentials.span_list(F.col("spans")).alias("spans"))
