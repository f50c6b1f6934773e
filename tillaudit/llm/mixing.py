"""Mix text sources to target weights with a limit on repetition.

Each source has a weight. Its target is its share of the word budget, but no source is
repeated more than a maximum number of times: what a small source can't fill is shared
among the others by weight, until every target is feasible. The water level below gives
that end result directly. Each document is then taken a whole number of times, and some
documents, drawn by a seeded hash, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

# Each source's documents are drawn in the order of a hash. Its words are tallied in slices of
# that order, then in slices of the one in which the target is reached, and so on.
_SLICE_BITS, _LEVELS = 12, 3
# Documents that fill what the drawn ones leave, one after another.
_FILLERS = 6


def capped_targets(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Targets for sources (source_size, weight): add ``target``.

    Sources are filled to ``max_epochs`` times their size in the order in which a rising
    level, in words per unit of weight, reaches that limit; the level at which the budget
    is spent sets the targets of the rest. Runs over one row per source.
    """
    limit = max_epochs * F.col("source_size")
    rising = Window.orderBy(limit / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum(limit).over(rising), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rising), F.lit(0))
    return (
        sources.withColumn("_level", (budget - filled) / weight_left)
        .withColumn("_open", F.col("_level") * F.col("weight") < limit)
        # The first source that the level leaves open fixes it; computed further on, it only falls.
        .withColumn("_final", F.max(F.when(F.col("_open"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(limit, F.coalesce(F.col("_final") * F.col("weight"), limit)).cast("double"))
        .drop("_level", "_open", "_final")
    )


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _long_documents_first(draws: DataFrame, targets: DataFrame, max_epochs: float, long_share: float = 0.01) -> DataFrame:
    """Decide how often documents with over a hundredth of their source's words are taken.

    There are at most a hundred of them in a source. The longest choose first, near the
    average number of copies, but so that the rest of the source can still reach the
    target. Adds ``_long`` (their draws and copies), and ``_whole`` and ``_more`` for the rest.
    """
    size, most = F.col("size"), int(max_epochs)
    long = draws.join(targets.select("_at", "source_size"), "_at").where(size > long_share * F.col("source_size")).groupBy("_at").agg(
        F.reverse(F.sort_array(F.collect_list(F.struct("size", "_draw")))).alias("_documents"))
    held = "array<struct<draw:long,copies:int>>"

    def step(state: Column, d: Column) -> Column:
        rest = state["rest"] - d["size"]
        options = []
        for copies in range(most + 1):
            missing = state["missing"] - copies * d["size"]
            unreachable = F.greatest(-missing, missing - max_epochs * rest, F.lit(0.0))
            options.append(F.struct(unreachable.alias("off"), F.abs(copies - F.col("_epochs")).alias("far"), F.lit(copies).alias("copies")))
        copies = F.array_min(F.array(*options))["copies"]
        entry = F.array(F.struct(d["_draw"].alias("draw"), copies.alias("copies"))).cast(held)
        return F.struct((state["missing"] - copies * d["size"]).alias("missing"), rest.alias("rest"), F.concat(state["held"], entry).alias("held"))

    start = F.struct(F.col("target").alias("missing"), F.col("source_size").alias("rest"), F.array().cast(held).alias("held"))
    decided = F.aggregate(F.coalesce("_documents", F.array().cast("array<struct<size:long,_draw:long>>")), start, step)
    missing, rest = F.greatest(F.least(F.col("_d.missing"), max_epochs * F.col("_d.rest")), F.lit(0.0)), F.col("_d.rest")
    whole = F.when(rest > 0, F.floor(missing / rest)).otherwise(0)
    return stored(
        targets.join(long, "_at", "left").withColumn("_d", decided)
        .select("_at", "source", "source_size", "target", F.map_from_entries("_d.held").alias("_long"), whole.alias("_whole"),
                (missing - whole * rest).alias("_more")),
        "source-targets",
    )


def _drawn(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``_upto`` and ``_gap`` to the targets: documents drawn before ``_upto`` are taken once
    more, which leaves ``_gap`` words to the target. Every level of slices looks only at the
    slice in which the target lies, so no task sorts a source."""
    targets = targets.withColumns({"_upto": F.lit(0).cast("long"), "_gap": F.col("_more")})
    for level in range(1, _LEVELS + 1):
        width = 1 << (_SLICE_BITS * (_LEVELS - level))
        inside = sizes.join(targets.select("_at", "_upto"), "_at").where(
            (F.col("_draw") >= F.col("_upto")) & (F.col("_draw") < F.col("_upto") + width * (1 << _SLICE_BITS)))
        slices = inside.groupBy("_at", (F.floor((F.col("_draw") - F.col("_upto")) / width)).alias("_slice")).agg(F.sum("size").alias("_words"))
        so_far = F.sum("_words").over(Window.partitionBy("_at").orderBy("_slice"))
        whole = (
            slices.withColumn("_words", so_far).join(targets.select("_at", "_gap"), "_at").where(F.col("_words") <= F.col("_gap"))
            .groupBy("_at").agg(F.max("_slice").alias("_last"), F.max("_words").alias("_taken"))
        )
        targets = stored(
            targets.join(whole, "_at", "left").withColumns({
                "_upto": F.col("_upto") + width * F.coalesce(F.col("_last") + 1, F.lit(0)),
                "_gap": F.col("_gap") - F.coalesce("_taken", F.lit(0)),
            }).drop("_last", "_taken"),
            "source-draws",
        )
    return targets


def _filled(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``_fillers``: draws of further documents that bring the total nearer to the target,
    each the one that comes nearest to what is missing."""
    targets = targets.withColumn("_fillers", F.array().cast("array<long>"))
    for _ in range(_FILLERS):
        off = F.abs(F.col("_gap") - F.col("size"))
        open_rows = sizes.join(targets.select("_at", "_upto", "_gap", "_fillers"), "_at").where(
            (F.col("_draw") >= F.col("_upto")) & (off < F.abs("_gap")) & ~F.array_contains("_fillers", F.col("_draw")))
        best = open_rows.groupBy("_at").agg(F.min(F.struct(off.alias("off"), "_draw", "size")).alias("_best"))
        targets = stored(
            targets.join(best, "_at", "left").withColumns({
                "_fillers": F.when(F.col("_best").isNull(), F.col("_fillers")).otherwise(F.array_append("_fillers", F.col("_best._draw"))),
                "_gap": F.col("_gap") - F.coalesce("_best.size", F.lit(0)),
            }).drop("_best"),
            "source-fillers",
        )
        if targets.where(F.abs("_gap") >= 1).isEmpty():
            break
    return targets


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 11,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add size, source_size, target, copies and taken to every document.

    Sources in code-point order, null last, get the ``weights`` in turn. ``copies`` says how
    often the mix takes a document and ``taken`` how many words that makes. Very long documents
    are decided on first. Of a source's others, all are taken equally often and some once
    more, in a seeded order as long as they fit; a few that fit what is left then bring the
    total next to the target. The same rows and seed always
    give the same mix. Rows equal in key and size are taken equally often. Other columns pass
    through; those named like a result are replaced.
    """
    results = ["size", "source_size", "target", "copies", "taken"]
    size = word_count(F.col(text))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), size), 64 - _SLICE_BITS * _LEVELS)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sizes = stored(documents.select(F.col(source).alias("source"), size.alias("size"), draw.alias("_draw")), "document-sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_at", turn), "source-sizes")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_at") - 1) % len(weights) + 1).cast("int"))
    budget = F.sum("source_size").over(Window.partitionBy())
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = capped_targets(totals.withColumns({"weight": weight, "_budget": budget}), F.col("_budget"), max_epochs)
    targets = stored(targets.select("_at", "source", "source_size", "target", epochs.alias("_epochs")), "source-targets")
    # Rows that share a draw are taken together, so they count as one document here.
    same_source = sizes["source"].eqNullSafe(totals["source"])
    draws = stored(
        sizes.join(totals.select("source", "_at"), same_source).groupBy("_at", "_draw").agg(F.sum("size").alias("size")),
        "document-draws",
    )
    targets = _long_documents_first(draws, targets, max_epochs)
    short = draws.join(targets.select("_at", "_long"), "_at").where(~F.map_contains_key("_long", F.col("_draw"))).select(*draws.columns)
    targets = _filled(short, _drawn(short, targets)).withColumnRenamed("source", "_source")
    once = F.when((F.col("_draw") < F.col("_upto")) | F.array_contains("_fillers", F.col("_draw")), 1).otherwise(0)
    return (
        documents.drop(*[c for c in results if c not in (key, source, text)])
        .withColumns({"size": size, "_draw": draw})
        .join(targets, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("copies", F.coalesce(F.try_element_at("_long", F.col("_draw")), F.col("_whole") + F.when(F.col("_more") > 0, once).otherwise(0)).cast("int"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_draw", "_source", "_at", "_whole", "_more", "_upto", "_gap", "_fillers", "_long")
    )
