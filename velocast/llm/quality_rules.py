"""Quality rules with risk-controlled thresholds.

Two fixed rules reject very short and very repetitive texts. Further rules reject
a text whose share of symbols, capitals, duplicate lines and so on exceeds a cutoff
of its stratum. Cutoffs come from labelled documents: they are allowed
only if exact binomial tests show that all cutoffs of a stratum together reject less than a given share of its
good documents, at a level divided by the number of strata. Where the
labels are too few to show that, there is no cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.signals import COUNTS, SHARES, text_signals
from velocast.llm.words import blocks
from velocast.session import checkpoint_root

STEPS = 20  # cutoffs tried are the multiples of 1 / STEPS


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in blocks(batch.column("text")):
            signals = text_signals(texts)
            rest = [batch.column(k).slice(begin, len(texts)) for k in ("doc_id", "stratum")]
            counts = [pa.array(signals[c].astype(np.int64)) for c in COUNTS]
            # A share's level is the number of cutoffs that it exceeds.
            levels = [pa.array(np.ceil(signals[s] * STEPS - 1e-9).astype(np.int32)) for s in SHARES]
            yield pa.RecordBatch.from_arrays([*rest, *counts, *levels], names=["doc_id", "stratum", *COUNTS, *SHARES])


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for n draws of chance p."""
    if k >= n:
        return 1.0
    log = n * math.log1p(-p)
    total = math.exp(log)
    for i in range(1, k + 1):
        log += math.log((n - i + 1) / i) + math.log(p / (1 - p))
        total += math.exp(log)
    return min(1.0, total)


def failing(rules: dict[tuple[str, str], tuple[int, Any]]) -> list[Column]:
    """Per signal, the name given to the rule that a row's stratum has for it and the row fails, else null."""
    out = []
    for wanted in SHARES:
        own = [(of, level, name) for (of, signal), (level, name) in sorted(rules.items()) if signal == wanted]
        if own:
            levels, names = (F.create_map(*[F.lit(x) for r in own for x in (r[0], r[k])]) for k in (1, 2))
            out.append(F.when(F.col(wanted) >= F.try_element_at(levels, "stratum"), F.try_element_at(names, "stratum")))
    return out


def safe_cutoffs(labelled: DataFrame, false_rejection: float, error: float) -> dict[tuple[str, str], int]:
    """{(stratum, signal): level from which to reject}, from measured rows with doc_id and a 0/1 `quality`.

    One half of the labelled documents proposes rules, the other tests them. A stratum's rules are ordered, those
    that rejected fewest good documents first, and added one by one as long as an exact binomial test shows
    that all rules so far together reject less than `false_rejection` of the good documents. The
    first one that fails ends the list, so that only the number of strata divides the level `error`. Only counts reach the driver.
    """
    tested = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("level")) for s in SHARES]))
    counts = labelled.where(~tested).select("stratum", "quality", each.alias("s")).groupBy("stratum", "s.signal", "s.level").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    tables: dict[tuple[str, str], np.ndarray] = {}
    for r in counts.collect():
        table = tables.setdefault((r["stratum"], r["signal"]), np.zeros((STEPS + 1, 2), np.int64))
        table[min(r["level"], STEPS)] += (r["good"], r["bad"])
    proposed: dict[str, list[tuple[int, int, str, int]]] = {}
    for (stratum, signal), table in tables.items():
        above = table[::-1].cumsum(axis=0)[::-1]  # good and bad documents at this level or higher
        good, bad = above[1:].T
        # Each signal gets its share of the limit, so that several rules fit under it.
        useful = np.flatnonzero((bad > good) & (good <= false_rejection / len(SHARES) * above[0, 0]))
        if len(useful):
            best = useful[np.argmax((bad - good)[useful])]
            proposed.setdefault(stratum, []).append((int(good[best]), -int(bad[best]), signal, int(best) + 1))
    if not proposed:
        return {}
    rules = [(k, of, signal, level) for of, own in proposed.items() for k, (_, _, signal, level) in enumerate(sorted(own))]
    first = F.array_min(F.array(*failing({(of, signal): (level, k) for k, of, signal, level in rules})))
    good = labelled.where(tested & (F.col("quality") == 1)).groupBy("stratum", first.alias("rule")).count().collect()
    rejected = {(r["stratum"], r["rule"]): r["count"] for r in good}
    cutoffs, total, failed = {}, dict.fromkeys(proposed, 0), set()
    for k, of, signal, level in sorted(rules):
        total[of] += rejected.get((of, k), 0)
        n = sum(c for (stratum, _), c in rejected.items() if stratum == of)
        if of not in failed and binomial_tail(total[of], n, false_rejection) <= error / len(proposed):
            cutoffs[of, signal] = level
        else:
            failed.add(of)
    return cutoffs


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = 0.015,
    error: float = 0.05,
) -> DataFrame:
    """(doc_id, counts of `signals.COUNTS`, base_failed, kept, failed_rule) for each row of `docs`.

    `docs` has doc_id, text and the stratum column, whose values must be few;
    null is a stratum of its own. `labels` has (doc_id, quality), 1 for good.
    With probability 1 - `error`, the rules with cutoffs reject together less than
    `false_rejection` of the good documents of every stratum.
    Null and empty texts have no words and fail the first rule. Repeated rows each
    get the same answer; contradictory labels of a document count once each.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
    )
    schema = ", ".join(
        ["doc_id long", "stratum string", *[f"{c} long" for c in COUNTS], *[f"{s} int" for s in SHARES]]
    )
    labels = labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct()
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    checkpoint_root(docs.sparkSession)
    # Only the numbers meet the labels, not the texts.
    measured = docs.mapInArrow(_measure, schema).withColumn("base_failed", failed).checkpoint()
    labelled = measured.where("NOT base_failed").join(labels, "doc_id")
    cutoffs = safe_cutoffs(labelled, false_rejection, error)

    rule = F.coalesce(*failing({key: (level, key[1]) for key, level in cutoffs.items()}), F.lit(None).cast("string"))
    measured = measured.withColumn("failed_rule", F.when(F.col("base_failed"), "base").otherwise(rule))
    return measured.select(
        "doc_id", *COUNTS, "base_failed", F.col("failed_rule").isNull().alias("kept"), "failed_rule"
    )
