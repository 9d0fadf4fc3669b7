"""Documents as token sequences of one length, almost without padding.

Each partition packs its documents online in bounded space: a fixed number of
windows is open, and a document goes to the one it fits best. If it fits nowhere, its
first ids fill up the fullest window, which is then finished. What is in the open
windows at the end of all partitions is put in a row and cut into further sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velocast.llm.encoding import shared_encoder
from velocast.operators.sequence import running_total
from velocast.llm.words import blocks

PIECE = pa.schema(
    [("sequence_id", pa.int64()), ("offset", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())]
    + [("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary()), ("open_ids", pa.binary())]
)
# Ids of windows that are still open are in a column of their own, so that they are found without reading the others.
SCHEMA = (
    "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids_crc32 long, "
    "ids binary, open_ids binary"
)


class Windows:
    """Open windows of `length` ids. Pieces are (doc_id, start, length, doc_tokens, checksum, ids)."""

    def __init__(self, length: int, count: int, first_id: int, kind: str):
        self.length, self.next_id, self.kind = length, first_id, kind
        self.pieces: list[list[tuple]] = [[] for _ in range(count)]
        self.room = [length] * count
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place one document."""
        total, at = len(ids), 0

        def piece(size: int) -> tuple:
            part = ids[at : at + size]
            return doc_id, at, size, total, zlib.crc32(part), part.astype(self.kind).tobytes()

        while total - at >= self.length:
            self._finish([piece(self.length)])
            at += self.length
        if total > at and max(self.room) < total - at:
            fullest = self.room.index(min(self.room))
            size = self.room[fullest]
            self._put(fullest, piece(size))
            at += size
        if total > at:
            room = min(r for r in self.room if r >= total - at)
            self._put(self.room.index(room), piece(total - at))

    def _put(self, k: int, piece: tuple) -> None:
        self.pieces[k].append(piece)
        self.room[k] -= piece[2]
        if not self.room[k]:
            self._finish(self.pieces[k])
            self.pieces[k], self.room[k] = [], self.length

    def _finish(self, pieces: list[tuple], full: bool = True) -> None:
        offset = 0
        for *piece, ids in pieces:
            self.rows.append((self.next_id, offset, *piece, *((ids, None) if full else (None, ids))))
            offset += piece[2]
        self.next_id += 1

    def close(self) -> None:
        for pieces in self.pieces:
            if pieces:
                self._finish(pieces, full=False)

    def taken(self) -> pa.RecordBatch:
        """The rows that are ready, once."""
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(PIECE)
        self.rows = []
        arrays = [pa.array(c, f.type) for c, f in zip(columns, PIECE, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, schema=PIECE)


def id_kind(tokenizer: str) -> str:
    """Little-endian integers that hold any id of the tokenizer: of two bytes if they suffice, else of four."""
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def _pack(tokenizer: str, end: int, length: int, count: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = shared_encoder(tokenizer), None
        for batch in batches:
            for begin, texts in blocks(batch.column("text")):
                windows = windows or Windows(length, count, (batch.column("part")[0].as_py() + 1) << 33, kind)
                ids, sizes = encoder(texts, end)
                ids, at = ids.astype("<u4", copy=False), 0
                for doc_id, size in zip(batch.column("doc_id").slice(begin, len(texts)).to_pylist(), sizes.tolist(), strict=True):
                    windows.add(doc_id, ids[at : at + size])
                    at += size
                yield windows.taken()
        if windows:
            windows.close()
            yield windows.taken()

    return run


def _summed(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Checksums of pieces that were cut again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(ids, kind).astype("<u4")) for ids in batch.column("ids").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("ids_crc32"), "ids_crc32", pa.array(sums, pa.int64()))

    return run


def _merged(left: DataFrame, length: int, kind: str) -> DataFrame:
    """Pieces of unfinished windows in a row, cut into sequences; the ids after the last full one into powers of two."""
    placed = running_total(left.withColumn("all", F.lit(0)), "all", ["sequence_id", "offset"], "length", "at")
    total = placed.agg(F.max(F.col("at") + F.col("length"))).first()[0] or 0
    full, rest = divmod(total, length)
    last, at = [], full * length
    for size in (1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1):
        last.append((full + len(last), at, at + size))
        at += size
    ends = F.col("at") + F.col("length")
    sequences = F.transform(
        F.sequence(F.floor(F.col("at") / length), F.floor((ends - 1) / length)),
        lambda k: F.struct(k.alias("id"), (k * length).alias("a"), ((k + 1) * length).alias("b")),
    )
    sequences = F.filter(sequences, lambda s: s["id"] < full)
    for k, a, b in last:
        one = F.struct(F.lit(k).cast("long").alias("id"), F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"))
        none = F.array().cast("array<struct<id: bigint, a: bigint, b: bigint>>")
        sequences = F.concat(sequences, F.when((F.col("at") < b) & (ends > a), F.array(one)).otherwise(none))
    begin, stop = F.greatest("at", "s.a"), F.least(ends, F.col("s.b"))
    skipped, size, width = begin - F.col("at"), stop - begin, np.dtype(kind).itemsize
    pieces = placed.select("*", F.explode(sequences).alias("s")).select(
        F.col("s.id").alias("sequence_id"),
        (begin - F.col("s.a")).alias("offset"),
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        size.alias("length"),
        "doc_tokens",
        F.lit(0).cast("long").alias("ids_crc32"),
        F.substring("open_ids", (width * skipped + 1).cast("int"), (width * size).cast("int")).alias("ids"),
        F.lit(None).cast("binary").alias("open_ids"),
    )
    return pieces.mapInArrow(_summed(kind), SCHEMA)


def pack_documents(
    docs: DataFrame, tokenizer: str, path: str, end: int = 0, length: int = 1024, open_windows: int = 16
) -> None:
    """Write `docs` (doc_id, text) to a new folder as sequences of `length` ids; `packed_pieces` reads them.

    `tokenizer` is the tokenizer's JSON text; `end` follows each document. Null and
    empty texts have the end id only. Repeated rows and null ids are packed like any other.
    At most a few sequences, whose lengths are powers of two below `length`, are shorter.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.spark_partition_id().alias("part")
    )
    kind = id_kind(tokenizer)
    texts.mapInArrow(_pack(tokenizer, end, length, open_windows, kind), SCHEMA).write.parquet(f"{path}/windows")
    left = docs.sparkSession.read.schema(SCHEMA).parquet(f"{path}/windows").where("open_ids IS NOT NULL")
    _merged(left, length, kind).write.parquet(f"{path}/merged")


def packed_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The pieces of all sequences: sequence_id, offset there, doc_id, start in the document, length, doc_tokens, ids.

    `ids` holds the integers of `id_kind`; `ids_crc32` is the checksum of them as integers of four bytes.
    """
    stored = [spark.read.schema(SCHEMA).parquet(f"{path}/{part}") for part in ("windows", "merged")]
    return stored[0].where("open_ids IS NULL").union(stored[1]).drop("open_ids")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) with the whole ids of each sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.groupBy("sequence_id").agg(ids.alias("ids"))
