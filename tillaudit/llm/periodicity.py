"""Periodic runs of words in text, such as a phrase that a page or a model repeats over and over.

Texts are laid end to end as word numbers and cut into blocks at every power of two. For
each pair of neighbouring blocks an integer number-theoretic transform gives the sum of
squared differences to the words that follow at every distance of one to two block
lengths; where it is zero, the words recur. Each such distance seeds an extension to both
sides, which gives the whole run or shows that there is none.

A run of period q holds at least 4q words, hence two neighbouring blocks of a length up to
q that recur at distance q: no run is missed, and the work grows with n log n.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A prime 15 * 2^27 + 1, whose powers of 31 serve transforms of up to 2^27 numbers.
_PRIME, _ROOT = 2013265921, 31
_TRANSFORMED_AT_ONCE = 1 << 21
_WORDS_AT_ONCE = 1 << 20
LEAST_LENGTH, LEAST_REPEATS = 6, 4

RUN_TYPE = "struct<runs:array<struct<start:int,length:int,period:int>>,n_words:int,collapsed:string>"


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half."""
    root = pow(_ROOT, (_PRIME - 1) // (2 * half), _PRIME)
    root = pow(root, -1, _PRIME) if inverse else root
    powers = np.ones(half, dtype=np.int64)
    done = 1
    while done < half:
        powers[done : 2 * done] = powers[:done] * pow(root, done, _PRIME) % _PRIME
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row (a power of two long), in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % _PRIME, (low - high) % _PRIME * _roots(half, False) % _PRIME], axis=2)
        half //= 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _PRIME
        rows = np.stack([(low + high) % _PRIME, (low - high) % _PRIME], axis=2)
        half *= 2
    return rows.reshape(count, size) * pow(size, -1, _PRIME) % _PRIME


def squared_differences(codes: np.ndarray, blocks: np.ndarray, size: int) -> np.ndarray:
    """For each block, given by its first position, the sum of squared differences to the
    words ``size`` to ``2 * size - 1`` places on, modulo the prime. ``codes`` must reach three
    block lengths beyond the last block."""
    own = codes[blocks[:, None] + np.arange(size)]
    following = codes[blocks[:, None] + np.arange(size, 3 * size)]
    reversed_own = np.zeros_like(following)
    reversed_own[:, :size] = own[:, ::-1]
    products = inverse_transform(transform(reversed_own) * transform(following) % _PRIME)[:, size - 1 : 2 * size - 1]
    squares = np.cumsum(np.pad(following * following % _PRIME, ((0, 0), (1, 0))), axis=1)
    theirs = squares[:, size : 2 * size] - squares[:, :size]
    return ((own * own % _PRIME).sum(axis=1)[:, None] + theirs - 2 * products) % _PRIME


def _matching(codes: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those ``distance`` later."""
    done, span = 0, 64
    while True:
        a = at + step * done
        if step > 0:
            same = codes[a : min(a + span, len(codes) - distance)] == codes[a + distance : a + distance + span]
        else:
            low = max(a - span + 1, 0)
            same = (codes[low : a + 1] == codes[low + distance : a + 1 + distance])[::-1]
        if not same.all():
            return done + int(same.argmin())
        if len(same) < span:
            return done + len(same)
        done, span = done + span, 2 * span


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of numbers above 0, in order.

    A run is a stretch with smallest period q, at least max(6, 4q) long, that no neighbour
    extends.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    # Places until the same word comes again. A block can recur only if all its words do.
    until = np.full(n, n + 1, dtype=np.int64)
    until[order[again]] = order[again + 1] - order[again]
    runs: dict[tuple[int, int], int] = {}
    # The run that reaches furthest from each place: its end and period.
    reach, period_there = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    size = 1
    while LEAST_REPEATS * size <= n:
        if size > 1:
            until = until[: len(until) // 2 * 2].reshape(-1, 2).max(axis=1)
        recurs = until < 2 * size
        pairs = np.flatnonzero(recurs[:-1] & recurs[1:])
        # Deep inside a known run, words recur at multiples of its period only, which lead back to it.
        pairs = pairs[pairs * size + 4 * size > reach[pairs * size]]
        padded = np.pad(codes, (0, 4 * size)) if len(pairs) else codes
        for at in range(0, len(pairs), max(1, _TRANSFORMED_AT_ONCE // (2 * size))):
            pair = pairs[at : at + max(1, _TRANSFORMED_AT_ONCE // (2 * size))]
            blocks = np.union1d(pair, pair + 1)
            equal = squared_differences(padded, blocks * size, size) == 0
            place = np.searchsorted(blocks, pair)
            which, further = np.nonzero(equal[place] & equal[place + 1])
            for start, distance in zip((pair[which] * size).tolist(), (further + size).tolist(), strict=True):
                if start + 2 * size + distance <= reach[start] and distance % period_there[start] == 0:
                    continue
                before = _matching(codes, start - 1, distance, -1) if start else 0
                length = before + _matching(codes, start, distance, 1) + distance
                if length < max(LEAST_LENGTH, LEAST_REPEATS * distance):
                    continue
                begin = start - before
                runs.setdefault((begin, length), distance)
                further_on = np.flatnonzero(reach[begin : begin + length] < begin + length) + begin
                reach[further_on], period_there[further_on] = begin + length, distance
        size *= 2
    return sorted((start, length, period) for (start, length), period in runs.items())


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words. Between texts stands a number of its own."""
    lengths = np.array([len(t) for t in texts])
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    codes = np.zeros(int(lengths.sum()) + len(texts), dtype=np.int64)
    ends = np.cumsum(lengths + 1) - 1
    inside = np.ones(len(codes), dtype=bool)
    inside[ends] = False
    codes[inside] = words.indices.to_numpy() + 1
    codes[ends] = len(words.dictionary) + 1 + np.arange(len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(codes):
        text = int(np.searchsorted(ends, start))
        found[text].append((start - int(ends[text] - lengths[text]), length, period))
    return found


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stand in no run after its first period."""
    dropped = np.zeros(len(words), dtype=bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped)]


def periodic_runs(text: Column) -> Column:
    """The periodic runs of whole texts, as a struct.

    ``runs`` holds start (word number from 0), length and period in words, by start, then
    period; ``n_words`` counts all words between ASCII white space; ``collapsed`` is the text
    with one period of each run left and single spaces. A null text has no words.
    """

    def described(texts: list[bytes | None]) -> pa.Array:
        words = [(t or b"").split() for t in texts]
        runs, at = [], 0
        while at < len(words):
            upto, held = at, 0
            while upto < len(words) and (upto == at or held + len(words[upto]) <= _WORDS_AT_ONCE):
                held += len(words[upto])
                upto += 1
            runs += _runs_of_texts(words[at:upto])
            at = upto
        flat = np.array([run for r in runs for run in r], dtype=np.int32).reshape(-1, 3)
        offsets = np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32)
        kept = [_without_repeats(w, r) if r else w for w, r in zip(words, runs, strict=True)]
        structs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), structs), pa.array([len(w) for w in words], pa.int32()),
             pa.array([b" ".join(w) for w in kept], pa.binary()).cast(pa.string())],
            names=["runs", "n_words", "collapsed"],
        )

    @F.arrow_udf(RUN_TYPE)
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield described(batch.cast(pa.binary()).to_pylist())

    return describe(text)


def strongest_run(runs: Column) -> Column:
    """The run with the greatest exact length / period; of equal ones the first to start, then
    the one with the smallest period. Null without runs."""

    def stronger(a: Column, b: Column) -> Column:
        ours, theirs = a["length"].cast("long") * b["period"], b["length"].cast("long") * a["period"]
        first = (b["start"] < a["start"]) | ((b["start"] == a["start"]) & (b["period"] < a["period"]))
        return F.when((theirs > ours) | ((theirs == ours) & first), b).otherwise(a)

    return F.when(F.size(runs) > 0, F.aggregate(runs, F.get(runs, F.lit(0)), stronger))
