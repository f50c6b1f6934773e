"""Token ids of a corpus as Parquet files that can be read selectively.

A file holds one row per document: its key, its place in the token stream and its ids as a
list column. Keys, offsets and counts are delta encoded and the ids dictionary encoded;
row groups and pages are small, and page indexes let a reader fetch the metadata alone or
just the pages of some documents.
"""

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

# Small row groups and pages, version-2 pages for delta encoding, no dictionary for the
# columns whose values hardly repeat.
PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}
# Chunks that each Python worker remembers, at some 200 bytes each.
_REMEMBERED_CHUNKS = 800_000
_BYTES_AT_ONCE = 4 << 20
_LONG_CHUNK = 64
# A long string is encoded more slowly than the same chunks in several short ones.
_CHUNKS_A_STRING = 100
# A mark behind a word of Latin letters is a piece of its own.
_MARKS = ".,;:!?"
_LATIN_END = "\u0250"
_SPLIT = re.compile(r" (?=\S)")


class ChunkTokens(dict):
    """Token ids, as little-endian bytes, of the chunks between spaces, encoded on first use.

    A byte-level vocabulary starts a new piece at every space before a visible character,
    so a text's ids are those of its chunks in a row.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.starts_chunk = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # Byte-level vocabularies write a space as the letter \u0120.
        self.starts_chunk[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.heads = {}
        self.marks = {mark: self._ids(mark).tobytes() for mark in _MARKS}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _head(self, chunk: str) -> bytes:
        """The ids of a text's first chunk, which no space precedes."""
        ids = self.heads.get(chunk)
        if ids is None:
            ids = self._ids(chunk).tobytes()
            if len(chunk) < _LONG_CHUNK:
                self.heads[chunk] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes:
        return self._ids(" " + chunk).tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Encode new short chunks, many in one go; a token with a leading space starts the next chunk."""
        new, marked = [], []
        for c in chunks:
            if c not in self and 0 < len(c) < _LONG_CHUNK and " " not in c:
                if c[-1] in _MARKS and c[:-1].isalpha() and max(c) < _LATIN_END:
                    marked.append(c)
                else:
                    new.append(c)
        new += [c for c in {c[:-1] for c in marked}.difference(chunks) if c not in self]
        for i in range(0, len(new), _CHUNKS_A_STRING):
            some = new[i : i + _CHUNKS_A_STRING]
            ids = self._ids(" " + " ".join(some))
            starts = np.flatnonzero(self.starts_chunk[ids]) * 4
            raw, ends = ids.tobytes(), np.append(starts[1:], 4 * len(ids))
            self.update(zip(some, [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], strict=True))
        for c in marked:
            self[c] = self[c[:-1]] + self.marks[c[-1]]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The token ids of each text. Chunks are cut, told apart and put together as columns, so
        only distinct ones are looked up."""
        cut = pc.split_pattern(texts, " ")
        coded = cut.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        known = list(map(self.get, distinct))
        new = [i for i, found in enumerate(known) if found is None]
        self._learn({distinct[i] for i in new})
        for i in new:
            known[i] = self[distinct[i]]
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        starts = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        places = np.frombuffer(ids.buffers()[1], dtype=np.int64, count=len(ids) + 1)
        data = memoryview(ids.buffers()[2] or b"")
        # White space that follows a space belongs to neither chunk: such texts are cut by pattern.
        kept = pc.binary_length(pc.utf8_ltrim_whitespace(coded.dictionary))
        starts_blank = pc.or_(pc.equal(kept, 0), pc.not_equal(kept, pc.binary_length(coded.dictionary)))
        blank = np.append(0, np.cumsum(starts_blank.to_numpy(zero_copy_only=False)[codes]))
        runs = blank[starts[1:]] > blank[starts[:-1] + 1]
        out = []
        for i, (head, begin, end) in enumerate(zip(codes[starts[:-1]], places[starts[:-1] + 1].tolist(), places[starts[1:]].tolist(), strict=True)):
            if runs[i]:
                first, *chunks = _SPLIT.split(texts[i].as_py())
                out.append(b"".join([self._head(first), *map(self.__getitem__, chunks)]))
            else:
                out.append(self._head(distinct[head]) + data[begin:end])
        self._forget(distinct, known)
        return out

    def _forget(self, chunks: list[str], ids: list[bytes]) -> None:
        """Once too many chunks are remembered, keep only the latest, which frequent words are among."""
        if len(self) > _REMEMBERED_CHUNKS:
            self.clear()
            latest = islice(zip(chunks, ids, strict=True), _REMEMBERED_CHUNKS // 2)
            self.update((chunk, found) for chunk, found in latest if 0 < len(chunk) < _LONG_CHUNK)
        if len(self.heads) > _REMEMBERED_CHUNKS // 10:
            self.heads.clear()


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows in batches of a few MB, however many texts that are: the more texts are encoded
    together, the fewer chunks are looked up again."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), rows):
            held.append(batch.slice(at, rows))
            size += held[-1].nbytes
            if size >= _BYTES_AT_ONCE:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


@lru_cache(maxsize=1)
def _chunk_tokens(tokenizer_file: str) -> ChunkTokens:
    """Loaded once in each Python worker, which goes on to use it for later tasks."""
    return ChunkTokens(Tokenizer.from_file(tokenizer_file))


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them in ascending key order, one file per range of keys.

    Each document's ids end with ``end_id``; a null text has no other. Columns: the key,
    ``part`` (the file's place in the order), ``offset`` (ids before the document in its
    file), ``n_tokens`` and ``ids``. ``tokenizer_file`` is a byte-level vocabulary without
    added white space, at the same path on every executor.
    """
    schema = f"{documents.select(key).schema.simpleString()[7:-1].replace(':', ' ')}, part int, offset long, n_tokens int, ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, part, offset = _chunk_tokens(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for rows in _joined(batches):
            ids = [x + end for x in chunks.encode(rows.column(1).fill_null(""))]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int32)
            ends = np.cumsum(counts, dtype=np.int64)
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(offset + ends - counts),
                 pa.array(counts), pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)],
                names=[key, "part", "offset", "n_tokens", "ids"],
            )
            offset += int(ends[-1])

    writer = (
        documents.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
        .mapInArrow(encode, schema).write
    )
    for name, value in PARQUET_OPTIONS.items():
        writer = writer.option(name.replace("#doc_id", f"#{key}"), value)
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``, the ids of all documents before each in the corpus.

    Offsets within a file are stored, so only the counts of each file are added up.
    Selecting columns other than ``ids`` reads none of the tokens.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("_ids")).select(
        "part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(files), "part").withColumn("start", F.col("_before") + F.col("offset")).drop("_before")


def ids_checksum(ids: Column) -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            edges = lists.offsets.to_numpy()
            values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")
            yield pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])], type=pa.int64())

    return checksum(ids)
