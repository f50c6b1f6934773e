"""Periodic runs compared with a direct search. All texts are made up for the tests."""

import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tillaudit.llm import jobs, periodicity


def direct_search(words):
    """Every maximal stretch for every period, the smallest period first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i = max(i, start + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive_words(rng):
    words = []
    while len(words) < rng.randint(0, 160):
        unit = [rng.randint(1, 3) for _ in range(rng.randint(1, 12))]
        words += unit * rng.randint(1, 7)
        words = words[: len(words) - rng.randint(0, len(unit) - 1)]
    return words


def test_transforms_are_exact():
    rows = np.random.default_rng(0).integers(0, periodicity._PRIME, (3, 32))
    assert (periodicity.inverse_transform(periodicity.transform(rows)) == rows).all()
    codes = np.array([5, 9, 5, 9, 5, 7, 1, 9, 0, 0, 0, 0])
    blocks = np.array([0, 2])
    wanted = [[((codes[b : b + 2] - codes[b + d : b + d + 2]) ** 2).sum() for d in (2, 3)] for b in blocks]
    assert periodicity.squared_differences(codes, blocks, 2).tolist() == wanted


def test_runs_equal_a_direct_search():
    rng = random.Random(3)
    for _ in range(400):
        words = repetitive_words(rng)
        assert periodicity.find_runs(np.array(words, dtype=np.int64)) == direct_search(words)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x " + "b c " * 4, "b c " * 9, "word " * 200_000, "y " + "one two three " * 30_000]
    texts += [" ".join(map(str, repetitive_words(rng))) for _ in range(60)] * 2
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in frame.select("doc_id", "runs", periodicity.periodic_runs(F.col("text")).alias("r")).collect()}
    assert {r["runs"] for r in got.values()} == {"kept"}
    for i, text in enumerate(texts):
        words = (text or "").split(" ") if i >= 10 else (text or "").encode().split()
        words = [w for w in words if w]
        if len(words) > 10_000:
            continue
        runs = direct_search(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = [w if isinstance(w, str) else w.decode() for k, w in enumerate(words) if k not in dropped]
        assert [tuple(x) for x in got[i]["r"]["runs"]] == runs
        assert (got[i]["r"]["n_words"], got[i]["r"]["collapsed"]) == (len(words), " ".join(kept))
    assert [tuple(x) for x in got[8]["r"]["runs"]] == [(0, 200_000, 1)] and got[8]["r"]["collapsed"] == "word"
    assert [tuple(x) for x in got[9]["r"]["runs"]] == [(1, 90_000, 3)] and got[9]["r"]["collapsed"] == "y one two three"


def test_the_strongest_run_has_the_greatest_exact_exponent(spark):
    rng = random.Random(5)
    texts = [" ".join(map(str, repetitive_words(rng))) for _ in range(80)] + ["no run here", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in jobs.described_runs(frame).collect():
        runs = direct_search((texts[row["doc_id"]] or "").split())
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
    assert jobs.described_runs(frame.limit(0)).count() == 0
