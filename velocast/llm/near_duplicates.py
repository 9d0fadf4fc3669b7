"""Near-duplicate groups by a chosen-path set similarity join.

A document is the set of its distinct runs of five words. Documents with equal
sets are one class. Each class has a signature of minwise tokens; independent
trees branch the classes by the tokens at chosen signature positions, so that
similar classes stay together on some path. Nodes that are small enough are
compared exhaustively on the full sets; larger ones branch again. Two classes at
the similarity threshold miss each other in one branching with probability
(1 - threshold) ** 2, and in all trees with that to the power of `trees`.

A node that stays large after `depth` branchings holds mutually similar classes.
It is compared in blocks: first every block against the same few pivots, which
joins nearly everything, then whatever is not in the node's largest group
against all blocks. No partner is capped, and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.words import blocks, find_words, mix, shingles
from velocast.operators.graph import connected_components
from velocast.session import checkpoint_root

POSITIONS = 32
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text in a row, and where each text's begin."""
    doc, h = shingles(find_words(texts, lower=True))
    at = np.searchsorted(doc, np.arange(len(texts) + 1))
    sets = [np.unique(h[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    sizes = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return np.concatenate(sets) if sets else h, sizes


def _digests(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that name each non-empty set."""
    sums = [np.add.reduceat(mix(values ^ np.uint64(salt)), at) for salt in (0x5BD1E995, 0x1B873593)]
    return sums[0].view(np.int64), sums[1].view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in blocks(batch.column(1)):
            values, at = shingle_sets(texts)
            n = np.diff(at)
            some = n > 0
            tokens = np.zeros((len(texts), POSITIONS), np.int32)
            a, b = np.zeros((2, len(texts)), np.int64)
            if some.any():
                starts = at[:-1][some]
                a[some], b[some] = _digests(values, starts)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(values * factor, starts)
                    tokens[some, k] = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            flat = pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, POSITIONS, dtype=np.int32), tokens.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(texts)), pa.array(n), pa.array(a), pa.array(b), flat],
                names=["doc_id", "n_shingles", "set_a", "set_b", "tokens"],
            )


def _linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set of its group; sets are linked at `percent` of common elements."""
    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [0, 0 if 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common) else 1]
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    at = np.concatenate([[0], np.cumsum(sizes)])
    names, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    mark = np.zeros(len(names), np.int32)
    groups = len(sets)
    for x in range(len(order) - 1):
        # Only sets of at most this size can reach the threshold with set x.
        last = int(np.searchsorted(sizes, sizes[x] * 100 // percent, "right"))
        if groups == 1 or last <= x + 1:
            continue
        own = ids[at[x] : at[x + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[ids[at[x + 1] : at[last]]], at[x + 1 : last] - at[x + 1])
        mark[own] = 0
        for y in np.flatnonzero(100 * common >= percent * (sizes[x] + sizes[x + 1 : last] - common)):
            p, q = top(order[x]), top(order[x + 1 + int(y)])
            if p != q:
                group[max(p, q)] = min(p, q)
                groups -= 1
    return [top(i) for i in range(len(sets))]


def _compare(percent: int):
    """Reads rows sorted by node; yields (class, link) rows, equal links marking one group."""

    def node_links(node: int, members: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
        ids = list(members)
        group = _linked(list(members.values()), percent) if len(ids) > 1 else []
        for i, g in enumerate(group):
            if group.count(g) > 1 if len(group) < 64 else True:
                yield ids[i], hash((node, ids[g]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, members = None, {}
        for batch in batches:
            out: list[tuple[int, int]] = []
            nodes, reps, a, b = (batch.column(k).to_numpy() for k in range(4))
            for begin, texts in blocks(batch.column(4)):
                values, at = shingle_sets(texts)
                n = np.diff(at)
                digests = np.zeros((2, len(texts)), np.int64)
                if (n > 0).any():
                    digests[:, n > 0] = _digests(values, at[:-1][n > 0])
                for i in range(len(texts)):
                    row = begin + i
                    if nodes[row] != node:
                        out += node_links(node, members)
                        node, members = nodes[row], {}
                    if digests[0, i] == a[row] and digests[1, i] == b[row]:
                        members[int(reps[row])] = values[at[i] : at[i + 1]].copy()
            yield _links(out)
        yield _links(list(node_links(node, members)))

    return run


def _links(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    data = np.array(rows, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(data[:, 0]), pa.array(data[:, 1])], names=["rep", "link"])


def _children(node: Column, first: Column | None = None) -> Column:
    """The two children of a node: its key with the tokens at two chosen positions."""
    p = F.pmod(F.xxhash64(node, F.lit("position")), F.lit(POSITIONS)).cast("int")
    q = F.pmod(p + 1 + F.pmod(F.xxhash64(node, F.lit("other")), F.lit(POSITIONS - 1)), F.lit(POSITIONS)).cast("int")
    return F.array(*[F.xxhash64(node, at, F.element_at("tokens", at + 1)) for at in (p, q)])


def _in_blocks(large: DataFrame, classes: DataFrame, texts, percent: int, room: int, pivots: int) -> DataFrame:
    """Links within nodes that stayed large; `large` has (node, rep, n)."""
    weight = Window.partitionBy("node")
    sizes = large.groupBy("node").agg(
        F.ceil(F.sum("n") * 2 / F.lit(room)).alias("blocks"),
        F.min(F.struct(F.xxhash64("rep"), "rep")).alias("least"),
        F.count(F.lit(1)).alias("members"),
    )
    rows = large.join(sizes, "node").withColumn("block", F.pmod(F.xxhash64("rep", F.lit("block")), "blocks"))
    # About `pivots` members by hash, and the one of least hash, which exists in every node.
    chosen = (F.pmod(F.xxhash64("rep"), F.greatest(F.lit(1), F.col("members") / pivots).cast("long")) == 0) | (
        F.col("rep") == F.col("least.rep")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = rows.where(~chosen).select("node", "block", "rep").union(rows.where(chosen).select("node", every, "rep"))
    links = _compared(first.select(F.xxhash64("node", "block").alias("node"), "rep"), classes, texts, percent)
    links = links.checkpoint()
    groups = connected_components(links, "rep", "link").select("rep", "group_id")
    rows = rows.join(groups, "rep", "left").withColumn("group_id", F.coalesce("group_id", "rep"))
    largest = rows.groupBy("node", "group_id").agg(F.count(F.lit(1)).alias("size"))
    largest = largest.groupBy("node").agg(F.max_by("group_id", F.struct("size", "group_id")).alias("main"))
    rows = rows.join(largest, "node").withColumn("rest", F.col("group_id") != F.col("main"))
    # What is left over meets every block, itself in blocks as well: (block of the rest, block of members).
    rest = rows.where("rest").select("node", F.col("block").alias("of"), every.alias("block"), "rep")
    kinds = rest.select("node", "of").distinct()
    second = rest.union(rows.join(kinds, "node").select("node", "of", "block", "rep"))
    second = second.select(F.xxhash64("node", "of", "block").alias("node"), "rep").distinct()
    return links.union(_compared(second, classes, texts, percent))


def _compared(members: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(rep, link) of the exhaustive comparison inside each node of (node, rep)."""
    rows = members.join(classes.select("rep", "set_a", "set_b"), "rep").join(texts, "rep")
    rows = rows.select("node", "rep", "set_a", "set_b", "text").repartition("node").sortWithinPartitions("node", "rep")
    return rows.mapInArrow(_compare(percent), "rep long, link long")


def near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    trees: int = 4,
    depth: int = 4,
    node_shingles: int = 2_000_000,
    pivots: int = 8,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Words are runs of non-white-space, with A-Z lower-cased. A text of fewer
    than five words is one shingle; a null text or one without words has none
    and stays alone. Documents are linked when they share `percent` of their
    united shingles; `component_id` is the smallest doc_id that links lead to, and
    that document is kept. Rows with the same doc_id and text are in one group
    and get the same answer. Further columns of `docs` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = docs.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>"
    ).checkpoint()
    classes = (
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("rep"))
        .join(signed.select(F.col("doc_id").alias("rep"), "set_a", "set_b", "tokens").distinct(), ["rep", "set_a", "set_b"])
        .withColumnRenamed("n_shingles", "n")
        .checkpoint()
    )

    roots = F.posexplode(F.slice("tokens", 1, 2 * trees)).alias("at", "token")
    frontier = classes.select("rep", "n", roots).select(F.xxhash64("at", "token").alias("node"), "rep", "n")
    small, large = [], None
    for level in range(depth):
        nodes = frontier.groupBy("node").agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("n").alias("weight"),
            F.sum(F.xxhash64("rep").cast("decimal(20,0)")).alias("who"),
        )
        nodes = nodes.where("members > 1").checkpoint()
        fits = F.col("weight") <= node_shingles
        # Paths of different trees often end in the same members, which are compared once.
        once = nodes.where(fits).groupBy("who", "members").agg(F.min("node").alias("node")).select("node")
        small.append(frontier.join(once, "node").select("node", "rep"))
        if nodes.where(~fits).isEmpty():
            break
        large = frontier.join(nodes.where(~fits).select("node"), "node")
        if level < depth - 1:
            deeper = large.join(classes.select("rep", "tokens"), "rep")
            frontier = deeper.select(F.explode(_children(F.col("node"))).alias("node"), "rep", "n").checkpoint()
            large = None
    members = small[0]
    for more in small[1:]:
        members = members.union(more)

    texts = docs.withColumnRenamed("doc_id", "rep")
    links = _compared(members, classes, texts, percent)
    if large is not None:
        links = links.union(_in_blocks(large.checkpoint(), classes, texts, percent, node_shingles, pivots))
    groups = connected_components(links, "rep", "link").select("rep", "group_id")
    classes = classes.join(groups, "rep", "left").select(
        "set_a", "set_b", F.coalesce("group_id", "rep").alias("component_id")
    )
    return (
        signed.drop("tokens")
        .join(classes, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
