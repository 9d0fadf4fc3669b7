"""Token ids of whole texts in compressed, randomly accessible blocks.

A store is a Parquet folder with one row per block of documents, in ascending
doc_id order or one that the caller gives. Within a block, frequent pairs of ids are replaced by new
symbols again and again (Re-Pair); a pair never crosses two documents. The row
keeps the rules, how many ids each symbol stands for, the symbols, and where each
document's symbols begin, so one document can be decoded without the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.encoding import shared_encoder
from velocast.llm.words import blocks

FIRST_RULE = 1 << 20  # ids are below, symbols of rules from here on
BINS = 1 << 20
BLOCK_BYTES = 2 << 20
RARE = 32  # pairs seen less often than this are left alone
ROUNDS = 8
SCHEMA = (
    "shard int, block int, doc_ids array<long>, n_tokens array<int>, starts array<int>, "
    "rules binary, lengths binary, symbols binary"
)


def compress(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, symbols, `last` of the symbols): `last` marks the end of each document."""
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    n_rules = 0
    for _ in range(ROUNDS):
        left, right = symbols[:-1], symbols[1:]
        bins = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(12)
        often = np.bincount(bins[~last[:-1]], minlength=BINS) >= RARE
        at = np.flatnonzero(often[bins] & ~last[:-1])
        if not len(at):
            break
        # One pair stands for each bin: the one that occurs in it first.
        first = np.zeros(BINS, np.int64)
        first[bins[at][::-1]] = at[::-1]
        model = first[bins[at]]
        at = at[(left[at] == left[model]) & (right[at] == right[model])]
        # Of overlapping places in a row, every second one is replaced.
        begins = np.concatenate([[True], np.diff(at) != 1])
        run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        used, rule = np.unique(bins[at], return_inverse=True)
        rules.append(np.stack([left[first[used]], right[first[used]]], axis=1))
        symbols, keep = symbols.copy(), np.ones(len(symbols), bool)
        symbols[at] = FIRST_RULE + n_rules + rule
        last = last.copy()
        last[at] = last[at + 1]
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        n_rules += len(used)
    return np.concatenate(rules), symbols, last


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while True:
        pair = symbols >= FIRST_RULE
        if not pair.any():
            return symbols
        size = 1 + pair.astype(np.int64)
        at = np.cumsum(size) - size
        rule = symbols[pair] - np.uint32(FIRST_RULE)
        symbols = np.repeat(symbols, size)
        symbols[at[pair]], symbols[at[pair] + 1] = rules[rule, 0], rules[rule, 1]


def _lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule's symbol stands for; rules refer to earlier ones only."""
    out = np.zeros(len(rules), np.int64)
    while (todo := np.flatnonzero(out == 0)).size:
        sides = [np.where(x < FIRST_RULE, 1, out[np.maximum(x.astype(np.int64) - FIRST_RULE, 0)]) for x in rules[todo].T]
        ready = (sides[0] > 0) & (sides[1] > 0)
        out[todo[ready]] = (sides[0] + sides[1])[ready]
    return out


def _encode(tokenizer: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = shared_encoder(tokenizer), 0
        for batch in batches:
            for begin, texts in blocks(batch.column("text"), BLOCK_BYTES):
                ids, n_tokens = encoder(texts, end)
                last = np.zeros(len(ids), bool)
                last[np.cumsum(n_tokens) - 1] = True
                rules, symbols, last = compress(ids, last)
                starts = np.concatenate([[0], np.flatnonzero(last) + 1])
                row = {
                    "shard": batch.column("shard")[begin].as_py(),
                    "block": block,
                    "doc_ids": batch.column("doc_id").slice(begin, len(texts)).to_pylist(),
                    "n_tokens": n_tokens.tolist(),
                    "starts": starts.tolist(),
                    "rules": rules.astype("<u4").tobytes(),
                    "lengths": _lengths(rules).astype("<u4").tobytes(),
                    "symbols": symbols.astype("<u4").tobytes(),
                }
                block += 1
                yield pa.RecordBatch.from_pylist([row], schema=_arrow())

    return run


def _arrow() -> pa.Schema:
    long, many = pa.list_(pa.int64()), pa.list_(pa.int32())
    return pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", long), ("n_tokens", many), ("starts", many)]
        + [(name, pa.binary()) for name in ("rules", "lengths", "symbols")]
    )


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int = 1, order: Sequence[Column] = ()) -> None:
    """Write the ids of `docs` (doc_id, text) to a new folder, each text's followed by `end`.

    `tokenizer` is the tokenizer's JSON text. Null and empty texts have the end id only.
    Documents are stored by the columns of `order`. Without it they are stored by doc_id: a
    null doc_id comes first, and rows with the same doc_id are kept next to each other.
    """
    text = F.col("text").cast("string")
    keys = [c.alias(f"key{k}") for k, c in enumerate(order or [F.col("doc_id").cast("long")])]
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *keys)
    names = [f"key{k}" for k in range(len(keys))]
    placed = placed.repartitionByRange(*names).sortWithinPartitions(*names, F.xxhash64("text"))
    placed = placed.select("doc_id", "text", F.spark_partition_id().alias("shard"))
    placed.mapInArrow(_encode(tokenizer, end), SCHEMA).write.option("compression", "zstd").parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
            ids = expand(np.frombuffer(row["symbols"], "<u4"), rules)
            n = np.array(row["n_tokens"], np.int64)
            at = np.concatenate([[0], np.cumsum(n)])
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            same = [pa.array(np.full(len(n), row[k], np.int32)) for k in ("shard", "block")]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(row["doc_ids"], pa.int64()), pa.array(at[:-1]), pa.array(n), pa.array(sums, pa.int64())],
                names=["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the decoded blocks of a store.

    `start` counts the ids of all documents before; the checksum is over the ids as
    little-endian 32-bit integers.
    """
    stored = spark.read.schema(SCHEMA).parquet(path)
    sizes = stored.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    # Blocks are added up within their shard; only one row per shard goes to the window over all shards.
    before = [w.rowsBetween(Window.unboundedPreceding, -1) for w in (Window.orderBy("shard"), Window.partitionBy("shard").orderBy("block"))]
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before[0]), F.lit(0)).alias("begin"))
    within = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before[1]), F.lit(0)).alias("within"))
    offsets = within.join(shards, "shard").select("shard", "block", (F.col("begin") + F.col("within")).alias("offset"))
    schema = "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long"
    docs = stored.mapInArrow(_decode, schema).join(offsets, ["shard", "block"])
    return docs.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(row: dict, k: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids of the k-th document of one stored block, or those from `start` to before `stop`.

    Lengths of the symbols tell which of them to expand, so nothing else is decoded.
    """
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    symbols = np.frombuffer(row["symbols"], "<u4")[row["starts"][k] : row["starts"][k + 1]]
    stop = row["n_tokens"][k] if stop is None else min(stop, row["n_tokens"][k])
    if start >= stop:
        return symbols[:0]
    sizes, pair = np.ones(len(symbols), np.int64), symbols >= FIRST_RULE
    sizes[pair] = np.frombuffer(row["lengths"], "<u4")[symbols[pair] - FIRST_RULE]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop)
    skipped = start - (ends[first] - sizes[first])
    return expand(symbols[first : last + 1], rules)[skipped : skipped + stop - start]
