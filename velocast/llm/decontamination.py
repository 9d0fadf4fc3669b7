"""Benchmark passages in documents, found by a prefix-filtered join of word windows.

Every benchmark item is cut into windows of consecutive words. A document that
holds a window holds all its words, so it is enough to look for one: the
window's rarest word over all documents. Where that word occurs, its offset in
the window gives the only possible start; length and position bounds are
checked next, then all words of the window.

Each document first drops the words that cannot be anchors, by a byte map of the
anchors' hashes, and keeps the few words around the others; only these rows meet
the windows. Both are sent out in parts of a fixed number of fixed-size rows; a
larger benchmark takes further passes over the documents rather than a larger
broadcast. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything that is not a letter, a digit or beyond ASCII parts two words.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 250_000


def _words(text: str) -> Column:
    """Words in their own case; the first and last may be empty."""
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), BREAKS)


def _keys(words: Column) -> Column:
    """Cheap word keys, equal for words that differ in case only; `_exact` settles the rest."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _exact(words: Column) -> Column:
    return F.xxhash64(F.translate(F.array_join(words, " "), UPPER, LOWER), F.lit("window"))


def _marked(marks: bytes) -> Callable[[Column], Column]:
    """A test of hashes by a byte map."""
    return lambda x: F.substring(F.lit(marks), F.pmod(x, F.lit(len(marks))).cast("int") + 1, F.lit(1)) == F.lit(b"\x01")


def _parts(table: DataFrame, key: str) -> Iterator[tuple[DataFrame, Callable[[Column], Column]]]:
    """A checkpointed table of fixed-size rows in parts that are small enough to broadcast.

    With each part comes a test that holds for all its keys and few others.
    """
    parts = -(-table.count() // BROADCAST_ROWS)
    for k in range(parts):
        part = table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == k)
        places = 1 << 16
        while places < 16 * min(BROADCAST_ROWS, table.count()):
            places *= 2
        marks = bytearray(places)
        for row in part.select(F.pmod(key, F.lit(places)).alias("place")).distinct().collect():
            marks[row["place"]] = 1
        yield F.broadcast(part), _marked(bytes(marks))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def _windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, window, keys) for each distinct window of each item."""
    words = items.select("item_id", F.array_remove(_words("text"), "").alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(length))
    starts = F.explode_outer(F.sequence(F.lit(1), F.size("w") - size + 1))
    cut = words.select("item_id", "w", starts.alias("at")).select("item_id", F.slice("w", F.col("at"), size).alias("w"))
    return cut.select("item_id", _exact(F.col("w")).alias("window"), _keys(F.col("w")).alias("keys")).distinct()


def _anchored(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, keys, anchor, offset): each window's word that the fewest documents hold."""
    placed = windows.select("window", F.posexplode_outer("keys").alias("offset", "anchor"))
    vocabulary = placed.select("anchor").distinct().checkpoint()
    found = []
    for part, test in _parts(vocabulary, "anchor"):
        keys = F.array_distinct(F.filter(_keys(_words("text")), test))
        found.append(docs.select(F.explode_outer(keys).alias("anchor")).join(part, "anchor", "left_semi"))
    counts = _union(found).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "anchor", "offset")).alias("least")
    least = placed.join(counts, "anchor", "left").groupBy("window").agg(rarest)
    return windows.join(least, "window").select("window", "keys", "least.anchor", "least.offset")


def _at_key(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda at: test(F.get("k", at))


def _around(length: int) -> Callable[[Column], Column]:
    """The words that windows through a place can reach."""

    def near(at: Column) -> Column:
        left = F.greatest(at - (length - 1), F.lit(0))
        words = [F.slice(x, left + 1, 2 * length - 1).alias(x) for x in ("k", "w")]
        return F.struct(at.alias("at"), left.alias("left"), F.get("k", at).alias("anchor"), *words)

    return near


def _occurrences(docs: DataFrame, anchored: DataFrame, length: int) -> DataFrame:
    """(doc_id, version, start, size, window) wherever a document holds a window."""
    words = docs.select("doc_id", "version", _words("text").alias("w")).withColumn("k", _keys(F.col("w")))
    # Counted from the first of the words kept around the anchor.
    start, size = F.col("c.at") - F.col("c.left") - F.col("offset"), F.size("keys")
    first = F.greatest(start, F.lit(0)) + 1
    found = []
    for part, test in _parts(anchored, "anchor"):
        places = F.filter(F.sequence(F.lit(0), F.size("k") - 1), _at_key(test))
        rows = words.select("doc_id", "version", F.explode_outer(F.transform(places, _around(length))).alias("c"))
        hit = rows.join(part, F.col("c.anchor") == F.col("anchor"))
        hit = hit.where((start >= 0) & (start + size <= F.size("c.k")) & (F.slice("c.k", first, size) == F.col("keys")))
        hit = hit.where(_exact(F.slice("c.w", first, size)) == F.col("window"))
        found.append(hit.select("doc_id", "version", (F.col("c.left") + start).alias("start"), size.alias("size"), "window"))
    return _union(found)


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document (doc_id, text) is made of windows of benchmark items (item_id, text).

    Words are runs of ASCII letters and digits and characters beyond ASCII, with
    A-Z lower-cased. An item of fewer than `length` words is one window. Returns
    for each row of `docs`: doc_id, n_words, n_hit (words inside any occurrence),
    n_items, items_sha256 (of the found item_ids, sorted as strings and joined by
    commas) and contaminated (n_hit > 0). Null and empty texts have no words and
    match nothing, rows without an item_id are left out, repeated items count
    once, and repeated documents each get the same answer. With no usable item, no
    document is contaminated.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL")
    by_item = _windows(items, length).checkpoint()
    w = _words("text")
    words = F.size("w") - (F.element_at("w", 1) == "").cast("int") - (F.element_at("w", -1) == "").cast("int")
    out = docs.select("doc_id", "version", w.alias("w")).select(
        "doc_id", "version", F.greatest(words, F.lit(0)).cast("long").alias("n_words")
    )
    if by_item.isEmpty():
        hits = docs.sparkSession.createDataFrame([], "id long, v long, n_hit long, items array<string>")
    else:
        anchored = _anchored(docs, by_item.select("window", "keys").distinct()).checkpoint()
        spans = _occurrences(docs, anchored, length).groupBy("doc_id", "version").agg(
            F.collect_set(F.struct("start", "size")).alias("spans"), F.collect_set("window").alias("windows")
        )
        spans = spans.checkpoint()
        places = F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.size - 1)))
        found = spans.select("doc_id", "version", F.explode_outer("windows").alias("window"))
        found = found.join(by_item.select("window", "item_id"), "window").groupBy("doc_id", "version")
        found = found.agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        hits = spans.select("doc_id", "version", F.size(F.array_distinct(places)).cast("long").alias("n_hit"))
        hits = hits.join(found, ["doc_id", "version"]).toDF("id", "v", "n_hit", "items")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("version").eqNullSafe(F.col("v"))
    n_hit, found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return out.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
