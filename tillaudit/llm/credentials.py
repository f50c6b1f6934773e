"""Credentials in text: known patterns, and strings too random to be anything else.

Assignments, access keys and long hex strings are found by pattern. Any other long
unbroken string is put through a battery of randomness tests for the alphabet it seems to
be encoded in: a chi-squared test of uniform symbols, a runs test and a lag-one serial
correlation. What passes is weighed against how ordinary text of that length would score,
and false-discovery control over the whole corpus decides which strings are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

# Kinds in their listed order: pattern, the group whose length counts, its least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
# Unbroken strings of 20 or more symbols. Long words are among them; the tests tell them apart.
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Encodings, the narrowest first: pattern, alphabet in value order, and how much more often
# than by chance two symbols of ordinary text in it are equal (times the alphabet's size).
ENCODINGS = {
    "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.8),
    "letters": (r"^(?:[a-z]+|[A-Z]+)$", "abcdefghijklmnopqrstuvwxyz", 0.7),
    "base32": (r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 1.2),
    "base64": (r"^[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 2.6),
}


def pattern_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs (start, rank, kind, end, found), in code points.

    The text between matches gives their places. Matches whose ``group`` is shorter than
    ``least`` are dropped after matching.
    """
    rank = [*PATTERNS, RANDOM].index(kind)
    matches = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("kept"),
    )
    span = "struct<start:int,rank:int,kind:string,end:int,found:string>"

    def step(done: Column, m: Column) -> Column:
        start = done["end"] + m["gap"]
        end = start + F.coalesce(F.char_length(m["found"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                               end.alias("end"), m["found"].alias("found")).cast(span))
        return F.struct(end.alias("end"), F.when(F.char_length(m["kept"]) >= least, F.concat(done["spans"], one))
                        .otherwise(done["spans"]).alias("spans"))

    empty = F.array().cast(f"array<{span}>")
    found = F.aggregate(matches, F.struct(F.lit(0).alias("end"), empty.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, within about 0.3%."""
    x = F.abs(z)
    tail = F.exp(-x * x / 2) / 2.5066282746310002 / (0.661 * x + 0.339 * F.sqrt(x * x + 5.51))
    return F.when(z < 0, 1 - tail).otherwise(tail)


def randomness(candidates: DataFrame, found: str = "found") -> DataFrame:
    """Add encoding, p_uniform, p_runs, p_serial and p_text for the string in ``found``.

    The first three are small for strings that are not random in their encoding. ``p_text``
    is the chance that ordinary text of the same length has symbols so evenly spread.
    """
    encoding = F.coalesce(*[F.when(F.col(found).rlike(p), F.lit(name)) for name, (p, _, _) in ENCODINGS.items()])
    pick = lambda at: F.element_at(F.create_map(*[F.lit(x) for name, e in ENCODINGS.items() for x in (name, at(e))]), F.col("encoding"))
    text = F.when(F.col("encoding") == "base64", F.translate(found, "-_", "+/")).otherwise(F.lower(found))
    n, k = F.char_length(found).cast("double"), F.length(pick(lambda e: e[1])).cast("double")
    rows = candidates.withColumn("encoding", encoding).withColumns({"_text": text, "_n": n, "_k": k}).withColumns({
        "_symbols": F.filter(F.split("_text", ""), lambda c: c != ""),
        "_alphabet": pick(lambda e: e[1]), "_excess": pick(lambda e: e[2]),
    }).withColumn("_values", F.transform("_symbols", lambda c: F.instr(F.col("_alphabet"), c).cast("double")))
    n, k, values = F.col("_n"), F.col("_k"), F.col("_values")
    total = lambda array, value: F.aggregate(array, F.lit(0.0), lambda a, x: a + value(x))
    squares = total(F.array_distinct("_symbols"), lambda c: F.pow(n - F.char_length(F.replace(F.col("_text"), c, F.lit(""))), F.lit(2.0)))
    pairs = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values)).alias("b"))
    mean, middle = total(values, lambda v: v) / n, (k + 1) / 2
    rows = rows.withColumns({"_chi": k * squares / n - n, "_mean": mean}).withColumns({
        "_high": total(values, lambda v: (v > middle).cast("double")),
        "_changes": total(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")),
        "_spread": total(values, lambda v: (v - F.col("_mean")) * (v - F.col("_mean"))),
        "_lagged": total(pairs, lambda p: (p["a"] - F.col("_mean")) * (p["b"] - F.col("_mean"))),
    })
    both = 2 * F.col("_high") * (n - F.col("_high"))
    runs_z = (F.col("_changes") - both / n) / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
    # Text repeats symbols more: its chi-squared grows with length, so long strings tell more.
    text_mean, text_spread = k - 1 + (n - 1) * F.col("_excess"), F.sqrt(2 * (k - 1) + 4 * (n - 1) * F.col("_excess"))
    return rows.withColumns({
        "p_uniform": _upper_tail((F.col("_chi") - (k - 1)) / F.sqrt(2 * (k - 1))),
        "p_runs": 2 * _upper_tail(F.abs(runs_z)),
        "p_serial": F.when(F.col("_spread") > 0, 2 * _upper_tail(F.abs(F.col("_lagged") / F.col("_spread") * F.sqrt(n)))).otherwise(0.0),
        "p_text": _upper_tail((text_mean - F.col("_chi")) / text_spread),
    }).drop(*[c for c in rows.columns if c.startswith("_") and c not in candidates.columns])


def discovery_limit(candidates: DataFrame, false_share: float) -> float:
    """The largest p_text at which at most ``false_share`` of the reported strings are expected
    to be ordinary text (Benjamini-Hochberg), read from a histogram of all candidates."""
    step = F.floor(-20 * F.log10(F.greatest("p_text", F.lit(1e-40))))
    below = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = candidates.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"),
                                                       F.count_if(F.col("passes")).alias("passing"))
    limit = F.pow(F.lit(10.0), -F.col("step") / 20)
    good = steps.withColumns({"limit": limit, "reported": F.sum("passing").over(below),
                              "all": F.sum("n").over(Window.partitionBy())}).where(F.col("limit") * F.col("all") <= false_share * F.col("reported"))
    return good.agg(F.max("limit")).first()[0] or 0.0


def find_secrets(documents: DataFrame, false_share: float = 0.01, least_p: float = 0.001, text: str = "text") -> DataFrame:
    """Replace the text of every document by ``spans``: structs (start, rank, kind, end), in order.

    Places are code points, the end exclusive. Pattern matches are always reported. A random
    string is added if no test of the battery rejects randomness at ``least_p``, the
    discovery limit admits it, and no pattern match overlaps it. Null texts are empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.flatten(F.array(*[pattern_spans(whole, kind, *how) for kind, how in PATTERNS.items()]))
    found = documents.withColumns({"_row": F.monotonically_increasing_id(), "_base": F.sort_array(base),
                                   "_candidates": pattern_spans(whole, RANDOM, _CANDIDATE)}).drop(text)
    found = stored(found, "secret-candidates")
    tested = randomness(found.select("_row", F.explode("_candidates").alias("_c")).select("_row", "_c", F.col("_c.found").alias("found")))
    tested = stored(tested.withColumn("passes", F.least("p_uniform", "p_runs", "p_serial") >= least_p), "tested-strings")
    limit = discovery_limit(tested, false_share)
    random = tested.where(F.col("passes") & (F.col("p_text") <= limit)).groupBy("_row").agg(F.collect_list("_c").alias("_random"))
    plain = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))
    apart = F.filter(F.coalesce("_random", F.slice("_base", 1, 0)),
                     lambda r: ~F.exists("_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.join(random, "_row", "left").withColumn(
        "spans", F.sort_array(F.transform(F.concat("_base", apart), plain))).drop("_row", "_base", "_candidates", "_random")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
