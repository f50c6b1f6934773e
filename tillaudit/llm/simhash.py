"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A fingerprint summarises a document's word shingles in 64 bits. Documents are linked when
their fingerprints differ in few bits, and linked documents form groups. Fingerprints are
dealt to shards so that every pair within the distance meets in a shard; each shard's
BK-tree (children keyed by their integer Hamming distance to the parent) then finds the
links by following only the edges within the radius.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import small_text_batches, stored

SEED = 42
# Shingles are hashed and tallied in blocks of this many, which bounds memory for long texts.
_BLOCK = 1 << 15
_LEAF = 256


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer words is
    one shingle; a text without words has fingerprint 0. A bit is set if it is set in more
    than half of the shingle hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), _BLOCK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])],
                          dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprints of whole texts as signed longs."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            codes = np.array([fingerprint_of(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(codes.view(np.int64))

    return of(text)


def hex_digits(code: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))


class BkTree:
    """A BK-tree over 64-bit codes whose found members are taken out."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.children, self.pivot = codes, {}, None
        if len(codes) > _LEAF:
            distance = np.bitwise_count(codes ^ codes[0])
            if (distance > 0).any():
                self.pivot = codes[0]
                self.children = {int(d): BkTree(codes[distance == d]) for d in np.unique(distance)}
                self.codes = codes[:0]

    def take_within(self, code: np.uint64, radius: int) -> list[np.ndarray]:
        """Remove and return the members at most ``radius`` bits from the code."""
        if self.pivot is None:
            near = np.bitwise_count(self.codes ^ code) <= radius
            if not near.any():
                return []
            found, self.codes = self.codes[near], self.codes[~near]
            return [found]
        at = int(np.bitwise_count(self.pivot ^ code))
        return [x for d, child in self.children.items() if abs(d - at) <= radius for x in child.take_within(code, radius)]


def shard_links(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the codes of a shard as far as steps within the radius reach:
    each code of a connected group is linked to the group's first."""
    if len(codes) == 2:
        return [(codes[0], codes[1])] if np.bitwise_count(codes[0] ^ codes[1]) <= radius else []
    tree, links, seen = BkTree(codes), [], set()
    for first in codes:
        if first in seen:
            continue
        waiting = [first]
        for found in tree.take_within(first, 0):
            seen.update(found)
        while waiting:
            for found in tree.take_within(waiting.pop(), radius):
                seen.update(found)
                waiting.extend(found)
                links.extend((first, x) for x in found)
    return links


def shard_masks(count: int, radius: int) -> list[int]:
    """Bit masks such that two codes within the radius agree on all bits of at least one.

    The 64 bits are cut into blocks; ``radius`` differing bits spoil at most as many
    blocks, so some combination of the other blocks is equal. More codes get more blocks,
    hence longer masks, so a shard of unrelated codes stays small at any corpus size.
    """
    blocks = radius + 2
    while blocks < 2 * radius and count >> (64 * (blocks - radius) // blocks) >= 64:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(codes: DataFrame, radius: int, largest_shard: int = 20_000) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (``code``) within ``radius`` bits.

    A shard with more than ``largest_shard`` codes, as a very large group of near copies
    makes, is cut into pieces and every pair of pieces is searched as a shard of its own.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in shard_masks(codes.count(), radius)])
    dealt = codes.select("code", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("code")))).alias("mask", "bits"))
    large = stored(
        dealt.groupBy("mask", "bits").count().where(F.col("count") > largest_shard)
        .select("mask", "bits", F.ceil(F.col("count") / largest_shard).cast("int").alias("pieces")),
        "large-shards",
    )
    own = F.pmod(F.xxhash64("code"), F.col("pieces")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda other: F.least(own, other) * F.col("pieces") + F.greatest(own, other),
    )
    dealt = dealt.join(large, ["mask", "bits"], "left").withColumn(
        "piece", F.explode(F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(pairs))
    )
    shard = ["mask", "bits", "piece"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in _and_last(batches):
            rows = rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if rows.empty:
                continue
            keys = rows[shard].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            ends = np.append(starts[1:], len(rows))
            if batch is not None:  # the last shard may go on in the next batch
                rest = rows.iloc[starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
            code = rows["code"].to_numpy().view(np.uint64)
            links = [x for s, e in zip(starts, ends) if e - s > 1 for x in shard_links(code[s:e], radius)]
            if links:
                found = np.array(links, dtype=np.uint64).view(np.int64)
                yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return (
        dealt.select(*shard, "code").repartition(*shard).sortWithinPartitions(*shard)
        .mapInPandas(search, "a long, b long")
    )


def _and_last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: (key, fingerprint, component_id).

    ``component_id`` is the smallest key reachable over links of at most ``radius``
    differing bits, the document itself included. Null and empty texts share fingerprint 0.
    Rows with a null key take part and keep it.
    """
    prints = stored(small_text_batches(documents).select(F.col(key), fingerprint(F.col(text), shingle_words).alias("code")), "fingerprints")
    links = stored(fingerprint_links(prints.select("code").distinct(), radius).distinct(), "fingerprint-links")
    groups = connected_components(links)
    codes = prints.groupBy("code").agg(F.min(key).alias("least"))
    grouped = stored(codes.join(groups, codes["code"] == groups["node"], "left").select("code", "least", "component"), "grouped-fingerprints")
    linked = grouped.where("component is not null")
    # Stored first, so that Spark can split a component with a large share of all fingerprints.
    least = stored(linked.groupBy("component").agg(F.min("least").alias("component_id")), "least-of-components")
    of_code = stored(
        linked.join(least, "component").select("code", "component_id")
        .unionByName(grouped.where("component is null").select("code", F.col("least").alias("component_id"))),
        "fingerprint-groups",
    )
    return prints.join(of_code, "code").select(key, hex_digits(F.col("code")).alias("fingerprint"), "component_id")
