"""Find benchmark items inside training documents through a positional inverted index.

The index stores, for every word that occurs in a benchmark, where it stands in which
document. An item is looked up from its rarest words: their positions, each moved back by
the word's place in the item, meet where the item may start. Only there are all of its
words checked against the index, which gives exact phrase matches and, when most but not
all words are in place, proximity matches. Inserted and missing words shift the rest of an
item, so proximity matches add up the words found at neighbouring starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands behind the last word of every document, so the index also knows each one's length.
_END = ""


def words(text: Column) -> Column:
    """The words of a text: runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)), F.array())


def item_words(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Benchmark items by word: (item, item_id, item_len, place, word). ``item`` tells apart
    rows that share an id; items without words have no row."""
    rows = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col(item).alias("item_id"),
                            words(F.col(text)).alias("_words"))
    return stored(
        rows.select("item", "item_id", F.size("_words").alias("item_len"), F.posexplode("_words").alias("place", "word")),
        "benchmark-words",
    )


def positional_index(documents: DataFrame, vocabulary: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (term, doc, key, position) of the vocabulary's words (word, term).

    Every document also has a posting of the end mark, whose position is its word count.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("doc"), F.col(key).alias("key"), F.col(text).alias("_text"))
    postings = rows.select("doc", "key", F.posexplode(F.concat(words(F.col("_text")), F.array(F.lit(_END)))).alias("position", "word"))
    return stored(postings.join(vocabulary, "word").select("term", "doc", "key", "position"), "positional-index")


def _aligned(index: DataFrame, items: DataFrame, rare_words: int, window: int, near: float, slop: int) -> DataFrame:
    """Where items may start: (item, doc, shift), found by their rarest words.

    A full window holds its own rarest words. A near match may lack some of the item's words,
    so that many more of the item's rarest are looked up: enough of them are then left.
    """
    frequency = index.groupBy("term").count()
    counted = items.join(frequency, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    first = F.sequence(F.greatest(F.col("place") - window + 1, F.lit(0)),
                       F.least(F.col("place"), F.greatest(F.col("item_len") - window, F.lit(0))))
    rarest = Window.partitionBy("item", "first").orderBy("count", "place")
    rarest_of_item = Window.partitionBy("item").orderBy("count", "place")
    least = F.ceil(near * F.col("item_len")).cast("int")
    rare = stored(
        counted.withColumn("item_rank", F.row_number().over(rarest_of_item)).withColumn("first", F.explode(first))
        .withColumn("rank", F.row_number().over(rarest))
        .where((F.col("rank") <= rare_words) | (F.col("item_rank") <= F.col("item_len") - least + rare_words))
        .select("item", "term", "place", F.least(F.lit(rare_words), least).alias("enough")).distinct(),
        "rare-words",
    )
    close = Window.partitionBy("doc", "item").orderBy("shift").rangeBetween(0, slop)
    return stored(
        index.join(rare, "term").select("doc", "item", "enough", (F.col("position") - F.col("place")).alias("shift"))
        .withColumn("n", F.count(F.lit(1)).over(close)).where(F.col("n") >= F.col("enough"))
        .select("doc", "item", F.explode(F.sequence(F.col("shift") - slop, F.col("shift") + slop)).alias("shift")).distinct(),
        "alignments",
    )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, near: float = 0.8,
                      slop: int = 2, rare_words: int = 2, key: str = "doc_id") -> DataFrame:
    """Benchmark content of every document.

    A document contains an item if ``window`` consecutive words of it, or all words of a
    shorter one, occur in it. Returns per document: the key, n_words, n_hit (words inside
    such occurrences, each counted once), items (ids as sorted text), and near_items (items
    of which at least the share ``near`` stands in place, up to ``slop`` words apart from each
    other's places). Null texts have no words. Rows that share a key stay rows of their own; a
    null item id counts as a hit but isn't listed.
    """
    items = item_words(benchmark)
    vocabulary = stored(
        items.select("word").distinct().unionByName(items.sparkSession.range(1).select(F.lit(_END).alias("word")))
        .withColumn("term", F.monotonically_increasing_id()),
        "vocabulary",
    )
    items = items.join(vocabulary, "word").drop("word")
    index = positional_index(documents, vocabulary, key)
    found = _aligned(index, items, rare_words, window, near, slop)

    # All words of an item are looked up at its places, within the documents that are left.
    # The documents are stored first: while they are few, Spark then picks their postings in
    # the scan of the index, before anything is shuffled.
    left = stored(found.select("doc").distinct(), "candidate-documents")
    postings = index.join(left, "doc", "left_semi").select("doc", "position", "term")
    expected = found.join(items.select("item", "item_id", "item_len", "place", "term"), "item").withColumn(
        "position", F.col("shift") + F.col("place"))
    at = ["doc", "item", "item_id", "item_len", "shift"]
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("place"))
    runs = (
        expected.join(postings, ["doc", "position", "term"]).select(*at, "place", run.alias("run"))
        .groupBy(*at, "run").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    matches = runs.groupBy(*at).agg(
        F.flatten(F.collect_list(F.sequence("first", "last"))).alias("places"),
        F.collect_list(F.when(F.col("n") >= F.least(F.lit(window), F.col("item_len")), F.struct(
            (F.col("shift") + F.col("first")).alias("first"), (F.col("shift") + F.col("last")).alias("last")))).alias("spans"),
    )
    close = Window.partitionBy("doc", "item").orderBy("shift").rangeBetween(0, slop)
    matches = matches.withColumn("in_place", F.size(F.array_distinct(F.flatten(F.collect_list("places").over(close)))))
    item_text = F.col("item_id").cast("string")
    per_document = matches.groupBy("doc").agg(
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.collect_set(F.when(F.size("spans") > 0, item_text))).alias("items"),
        F.sort_array(F.collect_set(F.when(F.col("in_place") >= near * F.col("item_len"), item_text))).alias("near_items"),
    )
    ends = vocabulary.where(F.col("word") == _END).select("term")
    lengths = index.join(F.broadcast(ends), "term").select("doc", F.col("key").alias(key), F.col("position").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return lengths.join(per_document, "doc", "left").select(
        key, "n_words", F.coalesce(_covered("spans"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def _covered(spans: str) -> Column:
    """Positions covered by sorted spans (first, last), overlaps counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end"))
    return F.aggregate(
        spans, start,
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"] - 1, a["end"]))).alias("n"),
                              F.greatest(a["end"], s["last"]).alias("end")),
        lambda a: a["n"],
    )
