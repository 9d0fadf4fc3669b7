"""Draw the documents that are most like a target collection, by importance resampling.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain says
how much more often the target uses it than the documents do; a document's weight is
its mean gain. Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, with chances that follow their weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.words import blocks
from velocast.operators.sequence import with_sequence
from velocast.session import checkpoint_root

BUCKETS = 10_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # on lower-cased texts: all ASCII but letters and digits
BLOCK_BYTES = 4 << 20


class Features(NamedTuple):
    words: np.ndarray  # bucket of each word, text by text
    pairs: np.ndarray  # bucket of each pair of neighbours
    word_text: np.ndarray  # which text each word is in
    pair_text: np.ndarray


def _buckets(names: pa.Array) -> np.ndarray:
    names = names.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, names), np.int64, len(names)) % BUCKETS


def find_features(texts: pa.Array) -> Features:
    """Buckets of all words and pairs; each distinct one is hashed once."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, text = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.not_equal(words, "")
    words, text = words.filter(filled).dictionary_encode(), text.filter(filled).to_numpy()
    names, index = words.dictionary, words.indices.to_numpy().astype(np.int64)
    near = np.flatnonzero(text[1:] == text[:-1])
    pairs = pa.array(index[near] * len(names) + index[near + 1]).dictionary_encode()
    codes = pairs.dictionary.to_numpy()
    left, right = (names.take(pa.array(side)) for side in np.divmod(codes, max(1, len(names))))
    return Features(
        _buckets(names)[index],
        _buckets(pc.binary_join_element_wise(left, right, " "))[pairs.indices.to_numpy()],
        text,
        text[near],
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in blocks(batch.column("text"), BLOCK_BYTES):
            found = find_features(texts)
            for buckets in (found.words, found.pairs):
                counts += np.bincount(buckets, minlength=BUCKETS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of `texts`; one row per bucket reaches the driver."""
    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * s / ((source + 1.0) * t)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in blocks(batch.column("text"), BLOCK_BYTES):
                found = find_features(texts)
                total, count = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                for buckets, text in ((found.words, found.word_text), (found.pairs, found.pair_text)):
                    if len(text):
                        first = np.flatnonzero(np.diff(text, prepend=-1))
                        total[text[first]] += np.add.reduceat(gains[buckets], first)
                        count += np.bincount(text, minlength=len(texts))
                columns = [
                    batch.column("doc_id").slice(begin, len(texts)),
                    pa.array(np.bincount(found.word_text, minlength=len(texts)).astype(np.int64)),
                    pa.array(count),
                    pa.array(total // np.maximum(count, 1)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of `docs` (doc_id, text); `target` has text.

    Of the documents with at least `min_words` words, `percent` per cent are drawn:
    those with the highest scores, ties to the smaller doc_id. The others have no rank. Null and
    empty texts have no features and weight 0. Noise depends on the seed and the doc_id only, so
    repeated rows get the same score, but each its own rank; a null doc_id comes first among ties.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    checkpoint_root(docs.sparkSession)
    weighed = docs.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumns({"score": F.col("weight") + noise, "fit": F.col("n_words") >= min_words}).checkpoint()
    take = scored.where("fit").count() * percent // 100
    placed = with_sequence(scored, [F.desc("fit"), F.desc("score"), "doc_id", "n_features", "weight"], "place", start=1)
    rank = F.when(F.col("fit") & (F.col("place") <= take), F.col("place").cast("long"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
