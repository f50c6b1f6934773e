"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring. A document's text places it on the ring,
so equal texts start at the same spot, and the next node clockwise names its shard. No
shard takes more than its bounded share of the bytes: what would overflow a full shard
goes on clockwise to the next one with room.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

# The ring has 2^16 cells. All that the driver sees are the byte totals of cells and of
# the pieces of overlarge ones, so its work does not grow with the corpus.
RING_BITS = 16


def _walks(shards: int, virtual_nodes: int) -> tuple[list[int], list[list[int]]]:
    """The ring positions of all virtual nodes in order and, for each, the distinct shards
    met when walking clockwise from it."""

    def position(name: str) -> int:
        return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big") >> (64 - RING_BITS)

    nodes = sorted((position(f"{s}/{v}"), s) for s in range(shards) for v in range(virtual_nodes))
    owners, order = [s for _, s in nodes], []
    for i in range(len(owners)):
        order.append(list(dict.fromkeys(owners[i:] + owners[:i])))
    return [p for p, _ in nodes], order


def place_cells(
    cells: list[tuple[int, int, int]], shards: int, virtual_nodes: int = 64, slack: float = 0.0005
) -> dict[tuple[int, int], int]:
    """Give every piece of a ring cell (cell, piece, bytes) to a shard.

    The largest pieces choose first, so that small ones fill what room is left. A shard
    holds at most ``1 + slack`` times an equal share; a piece that fits nowhere, as in
    tiny corpora, goes to the shard with the least load.
    """
    positions, order = _walks(shards, virtual_nodes)
    limit = (1 + slack) * sum(size for *_, size in cells) / shards
    load, placed = [0] * shards, {}
    for cell, piece, size in sorted(cells, key=lambda c: (-c[2], c[0], c[1])):
        walk = order[bisect.bisect_left(positions, cell) % len(positions)]
        home = next((s for s in walk if load[s] + size <= limit), None)
        if home is None:
            home = min(walk, key=load.__getitem__)
        load[home] += size
        placed[cell, piece] = home
    return placed


def _lookup(values: dict[int, int], size: int, index: Column) -> Column:
    """A column's number replaced by its entry in a small fixed table."""
    table = F.split(F.lit(",".join(str(values.get(i, 0)) for i in range(size))), ",").cast("array<int>")
    return F.get(table, index)


def shard_documents(documents: DataFrame, shards: int, virtual_nodes: int = 64, slack: float = 0.0005,
                    text: str = "text", tie: str = "doc_id") -> DataFrame:
    """Give every document size, text_crc32, shard and slot; other columns but the text pass
    through, so that no text is moved to decide where it goes.

    ``size`` is the text's UTF-8 bytes plus 1, so null and empty texts count too. Copies
    of a text share a shard unless they alone would fill more than half of one; then their
    cell is cut into pieces by a hash of ``tie``. ``slot`` numbers a shard's rows from 0
    without gaps. The same rows always get the same shards.
    """
    half = 1 << (RING_BITS - 1)  # hashes are signed
    placed = stored(
        documents.withColumns({
            "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
            "text_crc32": F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")),
            "_cell": F.shiftright(F.xxhash64(text), 64 - RING_BITS).cast("int") + half,
            "_spread": F.pmod(F.xxhash64(F.col(tie), F.lit("spread")), F.lit(1 << 20)).cast("int"),
        }).drop(text),
        "ring-positions",
    )
    totals = {r["_cell"]: (r["size"], r["n"])
              for r in placed.groupBy("_cell").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    share = sum(size for size, _ in totals.values()) / shards
    pieces = {c: min(n, 1 + int(8 * size / share)) for c, (size, n) in totals.items() if 2 * size > share and n > 1}
    cells = [(c, 0, size) for c, (size, _) in totals.items() if c not in pieces]
    piece = F.lit(0)
    if pieces:
        count = _lookup(pieces, 1 << RING_BITS, F.col("_cell"))
        piece = F.when(count > 0, F.pmod(F.col("_spread"), F.greatest(count, F.lit(1)))).otherwise(0)
        large = placed.where(count > 0).groupBy("_cell", piece.alias("piece")).agg(F.sum("size").alias("size"))
        cells += [(r["_cell"], r["piece"], r["size"]) for r in large.collect()]
    home = place_cells(cells, shards, virtual_nodes, slack)
    shard = _lookup({c: s for (c, p), s in home.items() if p == 0}, 1 << RING_BITS, F.col("_cell"))
    cut = [(c, p, s) for (c, p), s in home.items() if c in pieces]
    if cut:
        by_piece = F.create_map(*[x for c, p, s in cut for x in (F.lit(c * (1 << 20) + p), F.lit(s))])
        shard = F.coalesce(F.element_at(by_piece, F.col("_cell").cast("long") * (1 << 20) + piece), shard)
    return _numbered(placed.withColumn("shard", shard), sum(n for _, n in totals.values()), tie)


def _numbered(placed: DataFrame, rows: int, tie: str, rows_per_run: int = 100_000) -> DataFrame:
    """Number each shard's rows from 0: rows are counted in runs of bounded length, whose
    first numbers follow from the runs' row counts."""
    runs = 1 + rows // rows_per_run
    placed = placed.withColumn("_run", F.pmod(F.col("_spread"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_run").count()
        .select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_run").orderBy("_spread", tie, "text_crc32", "size")
    return (
        placed.withColumn("_row", F.row_number().over(within) - 1)
        .join(F.broadcast(starts) if runs <= 1000 else starts, ["shard", "_run"])
        .withColumn("slot", (F.col("_start") + F.col("_row")).cast("long"))
        .drop("_cell", "_spread", "_run", "_start", "_row")
    )
