"""Phrase counts and scores compared with plain counting. All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from tillaudit.llm import collocations

ODD = [None, "", " , ;", "\t", "Word", "é É ü x", "a" * 5000, "one two " * 4000]


def plain_collocations(rows, longest, least, percent, top):
    """Every contiguous phrase counted one by one."""
    counts, total = Counter(), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[group] += len(words)
            for size in range(1, longest + 1):
                counts.update((group, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = []
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    for (group, phrase), a in frequent.items():
        cuts = [(10**6 * a * a // (counts[group, phrase[:k]] * counts[group, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        covered = any(
            g == group and len(p) > len(phrase) and 100 * n >= percent * a
            and any(p[i : i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))
            for (g, p), n in frequent.items())
        if not covered:
            found.append((group, -score, -a, " ".join(phrase).encode(), counts[group, phrase[:k]], counts[group, phrase[k:]]))
    out, rank = [], Counter()
    for group, score, a, phrase, left, right in sorted(found):
        rank[group] += 1
        if rank[group] <= top:
            out.append((group, rank[group], phrase.decode(), -a, left, right, total[group], -score))
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["the", "of", "new", "York", "é", "Ü", "x-y", "z", "in", "a"] + [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(words, k=200))
    texts = [" ".join(w + rng.choice(["", "", "", ",", ".\n", "  "]) for w in rng.choices(words[: rng.choice([4, 10, 70])], k=rng.randint(0, 120)))
             for _ in range(150)]
    texts += [passage] * 12 + [passage.upper() + " tail"] + ODD + ODD
    return [(rng.choice(["en", "de", None]), t) for t in texts]


def test_collocations_equal_plain_counting(spark):
    rows = corpus(1)
    frame = spark.createDataFrame([(g, t, "kept") for g, t in rows], "lang string, text string, phrase string")
    for longest, percent, top in [(3, 50, 2000), (3, 50, 7), (4, 80, 2000), (2, 50, 50)]:
        got = collocations.collocations(frame, longest=longest, covered_percent=percent, top=top).collect()
        assert sorted(tuple(r) for r in got) == sorted(plain_collocations(rows, longest, 10, percent, top))


def test_an_empty_table_has_no_collocations(spark):
    frame = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(frame).count() == 0


def test_each_phrase_is_counted_in_one_chunk_only():
    text = b"A b c d e f g h i j k l m n o p, q r s t u v w x y z a b c d"
    groups, chunks = collocations.parse_texts(["x"], [text], 2)
    assert len(chunks) > 2 and set(groups) == {"x"}
    found = Counter()
    for batch in collocations.count_phrases(groups, chunks, np.ones(len(chunks), dtype=np.int64), range(4)):
        for row in batch.to_pylist():
            found[row["size"]] += row["n"]
    assert found == {0: 30, 1: 30, 2: 28, 3: 26}


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 10**14 + 7
    counts = spark.createDataFrame(
        [("x", 0, "", 10**15), ("x", 1, "a", big + 3), ("x", 1, "b", big + 11), ("x", 2, "a b", big)],
        "group string, size int, phrase string, n long")
    assert collocations.scored(counts).first()["score"] == 10**6 * big * big // ((big + 3) * (big + 11))


def test_each_distinct_word_is_hashed_once(monkeypatch):
    hashed = Counter()

    class Hashes:
        @staticmethod
        def crc32(data):
            hashed[data] += 1
            return zlib.crc32(data)

    monkeypatch.setattr(collocations, "zlib", Hashes)
    frequent = np.full(collocations.FILTER_BITS // 64, 2**64 - 1, dtype=np.uint64)
    chunks = [b"one two three one two", b"two three one two"]
    found = list(collocations.count_phrases(["x", "x"], chunks, np.ones(2, dtype=np.int64), range(3, 4), frequent))
    assert found and hashed == {b"x": 1, b"one": 1, b"two": 1, b"three": 1}
