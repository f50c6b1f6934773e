"""Phrases whose words stand together more often than their parts would by chance.

Texts are parsed into chunks that end at trigger words, chosen by their content alone, so
equal passages give equal chunks wherever they stand. A chunk reaches a few words into
the next one, and a phrase belongs to the chunk in which it starts: every occurrence is
whole in one chunk and counted once. Phrases are then counted in the dictionary of
distinct chunks, weighted by how often each was parsed, so repeated passages cost nothing.

Longer phrases are looked at only where all their shorter parts are frequent. A bit table
of fixed size tells that; what it lets through by chance is counted like the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

# One word in so many ends a chunk.
TRIGGER_SHARE = 16
# Size of the table of frequent phrases, in bits; 16 MB whatever the corpus.
FILTER_BITS = 1 << 27
_BYTES_AT_ONCE = 12 << 20
_FOLD = 1000003
# Lower-cases A-Z, makes tabs spaces and every mark that ends a piece a line feed.
_NORMAL = bytes(
    10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)
_NO_WORD = b"\n"


class Coded(NamedTuple):
    """Words as numbers, with the hash of each. Distinct words are hashed once."""

    words: pa.DictionaryArray
    codes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: pa.BinaryArray) -> Coded:
        coded = words.dictionary_encode()
        codes, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy(zero_copy_only=False)
        return cls(coded, codes, np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))[codes])

    def are(self, word: bytes) -> np.ndarray:
        return pc.equal(self.words.dictionary, pa.scalar(word, pa.binary())).to_numpy(zero_copy_only=False)[self.codes]

    def are_triggers(self) -> np.ndarray:
        return self.hashes % TRIGGER_SHARE == 0


def parse_texts(groups: list[str], texts: list[bytes | None], overlap: int) -> tuple[list[str], list[bytes]]:
    """The chunks of all texts, with the group of each.

    A chunk ends with its first trigger word or with its piece, and goes on for ``overlap``
    words if the piece does.
    """
    words, ends_of_texts = [], []
    for text in texts:
        marked = (text or b"").translate(_NORMAL).replace(b"\n", b" \n ")
        words += filter(None, marked.split(b" "))
        words.append(_NO_WORD)
        ends_of_texts.append(len(words))
    coded = Coded.of(pa.array(words, pa.binary()))
    gap = coded.are(_NO_WORD)
    real, gaps = np.flatnonzero(~gap), np.flatnonzero(gap)
    last = coded.are_triggers()[real] | gap[real + 1]
    ends = np.flatnonzero(last)
    starts = real[np.append(0, ends[:-1] + 1)] if len(ends) else ends
    stops = np.minimum(real[ends] + 1 + overlap, gaps[np.searchsorted(gaps, real[ends])])
    of_text = np.searchsorted(ends_of_texts, starts, side="right")
    return [groups[i] for i in of_text], [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]


def chunk_dictionary(documents: DataFrame, group: str, text: str, overlap: int) -> DataFrame:
    """Distinct chunks per group and how often each was parsed: (group, chunk, n)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, chunks = parse_texts(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), overlap)
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, pa.string()), pa.array(chunks, pa.binary()).cast(pa.string())], names=["group", "chunk"])

    chunks = documents.select(F.col(group).alias("group"), F.col(text).alias("text")).mapInArrow(parse, "group string, chunk string")
    return stored(chunks.groupBy("group", "chunk").agg(F.count(F.lit(1)).alias("n")), "chunks")


def count_phrases(
    groups: list[str], chunks: list[bytes], weights: np.ndarray, sizes: range, frequent: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Phrases of each size that start in the own part of the chunks: (group, size, phrase, n).

    Size 0 counts all words, as one empty phrase. With a bit table of ``frequent`` phrases,
    only phrases are counted whose two parts one word shorter than ``sizes.start`` are in it.
    """
    split = pc.split_pattern(pa.array(chunks, pa.binary()), b" ")
    lengths = np.diff(split.offsets.to_numpy()).astype(np.int64)
    coded = Coded.of(split.flatten())
    chunk = np.repeat(np.arange(len(chunks)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(chunk)) - starts[chunk]
    left = lengths[chunk] - place
    # A chunk's own words end with its first trigger.
    triggers = np.where(coded.are_triggers(), place, len(chunk))
    wanted = place <= np.minimum.reduceat(triggers, starts)[chunk]
    names = pa.array(groups, pa.string()).dictionary_encode()
    group_codes = names.indices.to_numpy().astype(np.int64)[chunk]
    if frequent is not None:
        hashes = np.array([zlib.crc32(g.encode()) for g in names.dictionary.to_pylist()], dtype=np.int64)[group_codes] % FILTER_BITS
        for i in range(sizes.start - 1):
            hashes = (hashes * _FOLD + np.roll(coded.hashes, -i)) % FILTER_BITS
        known = (frequent[hashes >> 6] >> (hashes & 63).astype(np.uint64)) & np.uint64(1) == 1
        wanted &= (left >= sizes.start) & known & np.roll(known, -1)
    at = np.flatnonzero(wanted)
    ids = group_codes[at]
    for size in range(sizes.stop):
        if size:
            fits = left[at] >= size
            at = at[fits]
            ids = ids[fits] * len(coded.words.dictionary) + coded.codes[at + size - 1]
        if not len(at):
            return
        # Phrases are numbered densely, so a number times the vocabulary stays small.
        _, first, ids = np.unique(ids, return_index=True, return_inverse=True)
        if size in sizes:
            n = np.zeros(len(first), dtype=np.int64)
            np.add.at(n, ids, weights[chunk[at]])
            words = [coded.words.take(pa.array(at[first] + i)).cast(pa.binary()) for i in range(size)]
            phrase = pc.binary_join_element_wise(*words, b" ") if words else pa.array([b""] * len(first), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(chunk[at[first]])).cast(pa.string()), pa.array(np.full(len(first), size, dtype=np.int32)),
                 phrase.cast(pa.string()), pa.array(n)],
                names=["group", "size", "phrase", "n"],
            )


def frequent_phrases(chunks: DataFrame, sizes: range, least: int, shorter: DataFrame | None = None) -> DataFrame:
    """Phrases of the given sizes with at least ``least`` occurrences in their group, and the
    group's words as size 0. ``shorter`` names the frequent phrases one word shorter."""
    table = chunks.sparkSession.sparkContext.broadcast(None if shorter is None else _bit_table(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            yield from count_phrases(rows.column(0).to_pylist(), rows.column(1).cast(pa.binary()).to_pylist(),
                                     rows.column(2).to_numpy(), sizes, table.value)

        for batch in batches:
            if len(batch):
                held.append(batch)
                size += batch.nbytes
            if size > _BYTES_AT_ONCE:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    counts = chunks.select("group", "chunk", "n").mapInArrow(count, "group string, size int, phrase string, n long")
    total = counts.groupBy("group", "size", "phrase").agg(F.sum("n").alias("n"))
    return stored(total.where((F.col("n") >= least) | (F.col("size") == 0)), "frequent-phrases")


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of all phrases, as 64-bit numbers. Its size is fixed, however many there are."""
    crc = lambda c: F.crc32(c.cast("binary"))
    fold = F.aggregate(F.split("phrase", " "), crc(F.col("group")) % FILTER_BITS, lambda h, w: (h * _FOLD + crc(w)) % FILTER_BITS)
    bits = phrases.select(fold.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    rows = bits.toArrow()
    table = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    table[rows.column(0).to_numpy()] = rows.column(1).to_numpy().view(np.uint64)
    return table


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words as (group, phrase, size, a, score, l, r).

    A phrase is cut into two parts wherever it can be; ``score`` is a million times the
    square of its count ``a`` over the product of the parts' counts ``l`` and ``r``, rounded
    down, at the cut where that is lowest.
    """
    words, k = F.split("phrase", " "), F.col("k")
    cuts = (
        counts.where("size > 1").select("group", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
        .withColumns({"_first": F.array_join(F.slice(words, F.lit(1), k), " "),
                      "_rest": F.array_join(F.slice(words, k + 1, F.col("size") - k), " ")})
    )
    first = counts.select("group", F.col("phrase").alias("_first"), F.col("n").alias("l"))
    rest = counts.select("group", F.col("phrase").alias("_rest"), F.col("n").alias("r"))
    exact = F.expr("(1000000 * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return (
        cuts.join(first, ["group", "_first"]).join(rest, ["group", "_rest"])
        .groupBy("group", "phrase", "size", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("_cut"))
        .select("group", "phrase", "size", "a", "_cut.score", "_cut.l", "_cut.r")
    )


def _covered(counts: DataFrame) -> DataFrame:
    """The phrases inside longer ones, with the count of the most frequent of these."""
    inner = F.expr("""flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1),
                      i -> array_join(slice(split(phrase, ' '), i, s), ' '))))""")
    longer = counts.where("size > 2").select("group", "n", F.explode(inner).alias("phrase"))
    return longer.groupBy("group", "phrase").agg(F.max("n").alias("_longer"))


def collocations(
    documents: DataFrame, group: str = "lang", text: str = "text", longest: int = 3, least: int = 10,
    covered_percent: int = 50, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each group of documents.

    Returns group, rank, phrase, a, l, r, n (all words of the group) and score, see
    ``scored``. Phrases lie within a piece of text, between marks such as commas and line
    ends. Phrases with fewer than ``least`` occurrences are left out, and so are those that
    lie in a longer phrase with at least ``covered_percent`` percent of their occurrences.
    Null texts are empty; a null group is called ``und``. Repeated rows count each time.
    """
    rows = documents.select(F.coalesce(group, F.lit("und")).alias("group"), F.col(text).alias("text"))
    chunks = chunk_dictionary(rows, "group", "text", longest - 1)
    counts = frequent_phrases(chunks, range(min(3, longest + 1)), least)
    for size in range(3, longest + 1):
        shorter = counts.where(F.col("size") == size - 1)
        counts = counts.unionByName(frequent_phrases(chunks, range(size, size + 1), least, shorter))
    total = counts.where("size = 0").select("group", F.col("n"))
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = scored(counts).join(_covered(counts), ["group", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < covered_percent * F.col("a")))
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score")
