"""Personal data in text: addresses and numbers by pattern, and what weak signs agree on.

E-mail and IP addresses, payment cards and international phone numbers are found by
pattern and check rules. Names, account numbers and national phone numbers have no such
sure form: for these, several weak labelers (form, word lists, words before it, personal
data nearby) each vote yes, no or nothing. Expectation-maximisation estimates from their
agreement over the whole corpus how reliable each one is. The labels that follow train a
classifier of the spans' features, which decides what is reported.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

# Kinds in their listed order. Each pattern stands where a match may start and never gives
# back what it took, which changes no match but keeps long texts from being searched twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "name": r"(?<!\p{L})\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,2}(?!\p{L})",
    "local_phone": r"(?<![0-9+])\(?0[0-9]{1,4}\)?[\x20/-][0-9]{2,4}(?:[\x20-]?[0-9]{2,4}){1,2}(?![0-9])",
}
BASE = ("email", "ip", "card", "phone")
# What a text must hold for any match of the kind to pass its check.
_HINTS = {"card": r"(?:[0-9][\x20-]?){11}[0-9]"}
KINDS = [*PATTERNS, "account"]

GIVEN_NAMES = """Alexander Alice Ana Andreas Anna Anne Antoine Antonio Barbara Carlos Carmen Catherine Charles Christian
Claire Claudia Daniel David Elena Elizabeth Emily Emma Eva Felix Francisco Franz Hans Helen Isabel Jack James Jan Javier
Jean Jennifer John José Juan Julia Karl Klaus Laura Linda Louis Lucas Lucía Luis Manuel Maria Marie Mark Martin Mary Michael
Michel Nicolas Olivia Patricia Paul Peter Pierre Robert Sabine Sarah Simon Sofia Sophie Stefan Susan Thomas William""".split()
# Capitalised words that names don't have.
OTHER_CAPITALS = """April August Avenue Bank Company Council December February Friday Institute January July June March May Monday
Museum National New North November October Park Republic Road Saturday School September South Street Sunday The Thursday
Tuesday Union United University Wednesday West""".split()
# Words before a span that speak for or against personal data.
CUES = {
    "name": (r"(?i)\b(?:mrs?|ms|dr|prof|herr|frau|madame|monsieur|señora?|name|nom|nombre|signed|regards|by)\b\W*$",
             r"(?i)\b(?:the|in|at|of|der|die|das|la|le|el)\W*$"),
    "local_phone": (r"(?i)\b(?:tel|telefon|teléfono|téléphone|phone|mobile|mobil|call|fax|contact)\b[^.;]{0,15}$",
                    r"(?i)\b(?:isbn|order|invoice|page|version|part|item)\b[^.;]{0,15}$"),
    "account": (r"(?i)\b(?:account|konto|kontonummer|cuenta|compte|iban|card|karte|tarjeta|carte|customer|ssn|passport)\b[^.;]{0,15}$",
                r"(?i)\b(?:isbn|order|invoice|page|version|part|item|id|ticket)\b[^.;]{0,15}$"),
}
_CONTEXT = 40
_NEAR = 100


def _matches(text: Column, kind: str) -> Column:
    """All matches in order, each with the length and the end of the text before it."""
    pattern = PATTERNS[kind]
    pieces = F.split(text, pattern, -1)
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.transform(pieces, F.char_length).alias("gap"),
        F.transform(pieces, lambda p: F.right(p, F.lit(_CONTEXT))).alias("before"),
    )
    present = F.filter(zipped, lambda m: m["found"].isNotNull())
    tagged = F.transform(present, lambda m: F.struct(F.lit(kind).alias("kind"), m["found"].alias("found"), m["gap"].alias("gap"), m["before"].alias("before")))
    nothing = F.array().cast("array<struct<kind:string,found:string,gap:int,before:string>>")
    return F.when(text.rlike(_HINTS.get(kind, pattern)), tagged).otherwise(nothing)


def passes_luhn(digits: Column) -> Column:
    """The check of payment card numbers: every second digit from the right is doubled."""
    reverse = F.split(F.reverse(digits), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int"))
    return F.aggregate(F.transform(F.filter(reverse, lambda d: d != ""), value), F.lit(0), lambda a, v: a + v) % 10 == 0


def located_matches(documents: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """The documents with a ``_row`` instead of their text, and all matches of all patterns that
    pass their check: (_row, kind, start, end, found, before), in code points.

    Long numbers that are no payment cards come back as ``account``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = stored(documents.withColumns({
        "_row": F.monotonically_increasing_id(), "_matches": F.concat(*[_matches(whole, kind) for kind in PATTERNS]),
    }).drop(text), "personal-data-matches")
    upto = Window.partitionBy("_row", "kind").orderBy("at")
    digits = F.regexp_replace("found", "[^0-9]", "")
    n = F.char_length("_digits")
    card = (n >= 16) & (n <= 19) & passes_luhn(F.col("_digits"))
    valid = (
        F.when(F.col("kind") == "ip", ~F.exists(F.split("found", r"\."), lambda p: ~p.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
        .when(F.col("kind") == "phone", (n >= 8) & (n <= 15))
        .when(F.col("kind") == "account", (n >= 12) & (n <= 19))
        .otherwise(F.lit(True))
    )
    located = (
        found.select("_row", F.posexplode("_matches").alias("at", "m")).select("_row", "at", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.char_length("found")).over(upto).cast("int"))
        .withColumn("start", F.col("end") - F.char_length("found")).withColumn("_digits", digits)
        .withColumn("kind", F.when((F.col("kind") == "card") & ~card, F.lit("account")).otherwise(F.col("kind")))
        .where(valid).select("_row", "kind", "start", "end", "found", "before")
    )
    return found.drop("_matches"), stored(located, "personal-data-spans")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(F.coalesce(yes, F.lit(False)), 1).when(F.coalesce(no, F.lit(False)), -1).otherwise(0)


def candidate_votes(spans: DataFrame) -> DataFrame:
    """Spans without a sure form that overlap none with one, each with its labelers' votes (1,
    -1 or 0) and the features ``size`` and ``opens`` (it opens a sentence)."""
    base = F.col("kind").isin(*BASE)
    order = Window.partitionBy("_row").orderBy("start", "end")
    before = F.max(F.when(base, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(base, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    start, end, kind = F.col("start"), F.col("end"), F.col("kind")
    words = F.split("found", " ")
    cue = lambda i: F.coalesce(*[F.when(kind == k, F.col("before").rlike(c[i])) for k, c in CUES.items()])
    rows = spans.withColumns({"_before": before, "_after": after}).where(~base)
    apart = F.coalesce(F.col("_before") <= start, F.lit(True)) & F.coalesce(F.col("_after") >= end, F.lit(True))
    named, other = words[0].isin(*GIVEN_NAMES), F.exists(words, lambda w: w.isin(*OTHER_CAPITALS))
    near = (start - F.col("_before") <= _NEAR) | (F.col("_after") - end <= _NEAR)
    return rows.where(apart).select(
        "_row", "kind", "start", "end",
        _vote(F.col("found").rlike(r"^\(0|[0-9] [0-9]{4} |^\p{Lu}\p{Ll}{1,11} \p{Lu}\p{Ll}{2,14}$"), F.col("found").rlike("^[0-9]+$")).alias("form"),
        _vote((kind == "name") & named & ~other, (kind == "name") & other).alias("listed"),
        _vote(cue(0), cue(1)).alias("context"), _vote(near, F.lit(False)).alias("nearby"),
        F.when(kind == "name", F.size(words)).otherwise(F.least(F.floor((end - start) / 6), F.lit(3))).cast("int").alias("size"),
        F.col("before").rlike(r"(?:^|[.!?\n]\s*)$").alias("opens"),
    )


LABELERS = ("form", "listed", "context", "nearby")


def label_chances(groups: list[dict], rounds: int = 50) -> list[float]:
    """The chance that each group of spans with equal votes is personal data.

    Expectation-maximisation over the votes alone: given the chances, each labeler's vote
    rates among personal and other spans are estimated, and from these the chances again.
    The start is the majority of votes; without any, a span is held to be ordinary text.
    """
    chances = [{1: 0.9, 0: 0.1, -1: 0.02}[(v > 0) - (v < 0)] for v in (sum(g[name] for name in LABELERS) for g in groups)]
    for _ in range(rounds):
        share, rates, totals = defaultdict(lambda: [1.0, 1.0]), defaultdict(lambda: [1.0, 1.0]), [3.0, 3.0]
        for g, p in zip(groups, chances, strict=True):
            for y, weight in ((0, g["n"] * (1 - p)), (1, g["n"] * p)):
                totals[y] += weight
                share[g["kind"]][y] += weight
                for name in LABELERS:
                    rates[name, g[name]][y] += weight
        chances = []
        for g in groups:
            odds = math.log(share[g["kind"]][1] / share[g["kind"]][0])
            odds += sum(math.log(rates[name, g[name]][1] / totals[1] * totals[0] / rates[name, g[name]][0]) for name in LABELERS)
            chances.append(_chance(odds))
    return chances


def _chance(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _features(g: dict) -> list[str]:
    return ["all", *[f"{name} {g['kind']} {g[name]}" for name in (*LABELERS, "size", "opens")]]


def fit_span_classifier(groups: list[dict], chances: list[float], steps: int = 300) -> dict[str, float]:
    """Weights of a logistic classifier of span features, fitted to uncertain labels."""
    weights, seen = defaultdict(float), defaultdict(float)
    total = sum(g["n"] for g in groups)
    for _ in range(steps):
        slope = defaultdict(float)
        for g, p in zip(groups, chances, strict=True):
            names = _features(g)
            miss = g["n"] / total * (p - _chance(sum(weights[f] for f in names)))
            for f in names:
                slope[f] += miss
        for f, s in slope.items():
            s -= 1e-4 * weights[f]
            seen[f] += s * s
            weights[f] += 0.5 * s / math.sqrt(seen[f] + 1e-12)
    return dict(weights)


def find_personal_data(documents: DataFrame, least_chance: float = 0.5, text: str = "text") -> DataFrame:
    """Replace the text of every document by ``spans``: structs (rank, start, end, kind), in order
    of kind, then place.

    Places are code points, the end exclusive. Spans of the ``BASE`` kinds are always there; a
    span of another kind is added if the classifier gives it at least ``least_chance``.
    Null texts are empty. Only counts of equal votes and features leave Spark.
    """
    rows, spans = located_matches(documents, text)
    votes = stored(candidate_votes(spans), "personal-data-votes")
    features = ["kind", *LABELERS, "size", "opens"]
    groups = [r.asDict() for r in votes.groupBy(*features).agg(F.count(F.lit(1)).alias("n")).orderBy(*features).collect()]
    kept = spans.where(F.col("kind").isin(*BASE)).select("_row", "kind", "start", "end")
    if groups:
        weights = fit_span_classifier(groups, label_chances(groups))
        good = [g for g in groups if _chance(sum(weights[f] for f in _features(g))) >= least_chance]
        if good:
            chosen = F.concat_ws("|", *[F.col(f).cast("string") for f in features]).isin(
                *["|".join(str(g[f]).lower() if f == "opens" else str(g[f]) for f in features) for g in good])
            kept = kept.unionByName(votes.where(chosen).select("_row", "kind", "start", "end"))
    rank = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)]), F.col("kind"))
    listed = kept.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<rank:int,start:int,end:int,kind:string>>")
    return rows.join(listed, "_row", "left").withColumn("spans", F.coalesce("spans", none)).drop("_row")
