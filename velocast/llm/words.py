"""Words and word hashes of many texts at once, on the UTF-8 bytes of an Arrow string column.

All separators are ASCII, so words can be cut on bytes. A word's 64-bit hash
comes from prefix sums of byte codes times powers of an odd number, which
needs no loop over words. Long words can be chosen so that such hashes are
equal, so these are hashed one by one. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
BLOCK_BYTES = 1 << 20  # texts are worked on in blocks of this size; a longer text is a block of its own
LONG_WORD = 64  # bytes

_P = 0x9E3779B97F4A7C15 | 1
_P_INVERSE = pow(_P, -1, 1 << 64)
_Q = 0xD1342543DE82EF95
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    doc: np.ndarray  # which text each word is in
    start: np.ndarray  # byte positions in `data`
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # where each text starts in `data`, and the end

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.doc, np.arange(len(self.offsets)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of about `size` bytes: (first row, texts)."""
    at = np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))])
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield begin, texts.slice(begin, end - begin)
        begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts; null counts as empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n + n // 4, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def find_words(texts: pa.Array, lower: bool = False, separators: bytes = SPACES) -> Words:
    """Words of each text: runs of bytes that are no separators. `lower` treats A-Z as a-z."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), data, offsets)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~apart[data]
    filled = offsets[1:] > offsets[:-1]
    begins = inside[1:-1] & ~inside[:-2]
    begins[offsets[:-1][filled]] = inside[1:-1][offsets[:-1][filled]]
    ends = inside[1:-1] & ~inside[2:]
    ends[offsets[1:][filled] - 1] = inside[1:-1][offsets[1:][filled] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _CODES)[data] * _power(_P, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power(_P_INVERSE, n)[start])
    if len(long := np.flatnonzero(end - start > LONG_WORD)):
        raw = data.tobytes().lower() if lower else data.tobytes()
        spans = zip(start[long].tolist(), end[long].tolist(), strict=True)
        hashes[long] = np.frombuffer(b"".join(blake2b(raw[a:b], digest_size=8).digest() for a, b in spans), "<u8")
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hashes, data, offsets)


def windows(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of `length` words inside one text."""
    h = words.hash
    total = h[: max(0, len(h) - length + 1)].copy()
    for j in range(1, length):
        total = total * np.uint64(_Q) + h[j : j + len(total)]
    at = np.flatnonzero(words.doc[: len(total)] == words.doc[len(h) - len(total) :])
    return at, mix(total[at])


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of `length` words, by text; a shorter text is one run."""
    at, hashes = windows(words, length)
    first = words.first
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < length))
    if not len(short):
        return words.doc[at], hashes
    whole = count[short].astype(np.uint64)
    for j in range(length - 1):
        more = count[short] > j
        whole[more] = whole[more] * np.uint64(_Q) + words.hash[first[short][more] + j]
    docs = np.concatenate([words.doc[at], short])
    order = np.argsort(docs, kind="stable")
    return docs[order], np.concatenate([hashes, mix(whole)])[order]
