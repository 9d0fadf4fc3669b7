"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

Cuts are drawn as numbers of words, but texts are cut at bytes. A learned index gives
the byte position of any word's end: over stretches of a text, positions grow almost
linearly with the number of words, so each stretch keeps a straight line and every word's small distance
from it. Where a line is off by more than a byte can hold, the stretch is halved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.words import blocks, find_words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"
LARGEST = 127  # distance from a line that a stored byte can hold
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class RankIndex(NamedTuple):
    """Lines over the boundaries of many texts, and each boundary's distance from its line."""

    first: np.ndarray  # number of each text's boundary 0, and the number of all boundaries
    begin: np.ndarray  # number of the boundary at which each line begins
    offset: np.ndarray  # where the line is there
    slope: np.ndarray
    residual: np.ndarray

    def position(self, text: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Byte position of the given boundary of each given text."""
        at = self.first[text] + rank
        line = np.searchsorted(self.begin, at, "right") - 1
        return _line(self.offset[line], self.slope[line], at - self.begin[line]) + self.residual[at]


def _line(offset: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return offset + np.rint(slope * steps).astype(np.int64)


def fit_index(bounds: np.ndarray, first: np.ndarray) -> RankIndex:
    """Index of rising positions; text k has those from first[k] to before first[k + 1], one at least."""
    residual = np.zeros(len(bounds), np.int8)
    low, high = first[:-1], first[1:] - 1
    lines = []
    while len(low):
        steps = high - low
        slope = (bounds[high] - bounds[low]) / np.maximum(steps, 1)
        line = np.repeat(np.arange(len(low)), steps + 1)
        begins = np.cumsum(steps + 1) - steps - 1
        step = np.arange(len(line)) - begins[line]
        off = bounds[low[line] + step] - _line(bounds[low][line], slope[line], step)
        good = np.maximum.reduceat(np.abs(off), begins) <= LARGEST
        fits = good[line]
        residual[(low[line] + step)[fits]] = off[fits]
        lines.append((low[good], bounds[low[good]], slope[good]))
        low, high = low[~good], high[~good]
        half = (low + high) // 2
        low, high = np.concatenate([low, half]), np.concatenate([half, high])
    columns = [np.concatenate(c) for c in zip(*lines, strict=True)] if lines else [np.zeros(0, np.int64)] * 3
    order = np.argsort(columns[0], kind="stable")
    return RankIndex(first, *(c[order] for c in columns), residual)


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, first, data): each text's start and word ends; white space at its end counts as a word."""
    words = find_words(texts)
    starts, ends = words.offsets[:-1], words.offsets[1:]
    last = np.array(starts)
    last[words.doc] = words.end
    at = np.concatenate([words.end, ends[last < ends], starts])
    begins = np.arange(len(at)) >= len(at) - len(starts)
    order = np.argsort(2 * at + begins, kind="stable")  # a text's end comes before the next one's start
    return at[order], np.append(np.flatnonzero(begins[order]), len(at)), words.data


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id only."""
    text = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(text[k : k + 8], 16) for k in range(0, 32, 8)]


def _rearrange(seed: int, share: int, suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in blocks(pc.fill_null(batch.column("text"), "")):
                ids = batch.column("doc_id").slice(begin, len(texts))
                bounds, first, data = word_bounds(texts)
                index = fit_index(bounds, first)
                n = np.diff(first) - 1
                h = np.array([draws(i, seed) for i in ids.to_pylist()], np.int64)
                cuts = np.sort(h[:, :2] % (n[:, None] + 1), axis=1)
                every = np.arange(len(texts))
                a, b = index.position(every, cuts[:, 0]), index.position(every, cuts[:, 1])
                marked = pc.match_substring_regex(texts, MARKER).to_numpy(zero_copy_only=False)
                plain = (n == 0) | marked | (h[:, 2] % 100 >= share)
                forms = np.where(plain, "plain", np.where(h[:, 3] % 100 < suffix_first, "spm", "psm"))

                raw, outputs, sizes = data.tobytes(), [], []
                spans = zip(bounds[first[:-1]].tolist(), a.tolist(), b.tolist(), bounds[first[1:] - 1].tolist(), strict=True)
                for form, (start, one, two, stop) in zip(forms.tolist(), spans, strict=True):
                    if form == "plain":
                        outputs.append(raw[start:stop].decode())
                        sizes.append((None, None))
                        continue
                    prefix, middle, suffix = raw[start:one].decode(), raw[one:two].decode(), raw[two:stop].decode()
                    sizes.append((len(prefix), len(middle)))
                    head = [PREFIX, prefix, SUFFIX, suffix] if form == "psm" else [SUFFIX, suffix, PREFIX, prefix]
                    outputs.append("".join([*head, MIDDLE, middle]))
                chars = [pa.array(c, pa.int64()) for c in zip(*sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n), pa.array(forms.tolist(), pa.string()), *chars, pa.array(outputs, pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of `docs` (doc_id, text).

    `share` per cent of the texts are rearranged, and of these `suffix_first` per cent
    have the suffix before the prefix (form spm, else psm). Both cuts are after any of the text's `n` words,
    or before the first. Null and empty texts, and those that hold a marker already, stay as they are (form plain). The
    same doc_id gets the same draws, also if it is null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_rearrange(seed, share, suffix_first), SCHEMA)


def original_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` rearranged."""

    def between(a: str, b: str) -> Column:
        return F.substring_index(F.substring_index(output, a, -1), b, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
