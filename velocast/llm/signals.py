"""Countable signs of text quality, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from velocast.llm.words import find_words, mix, windows

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbols", "duplicate_lines", "repeated_words", "capitals", "exclamations", "common_word"]
MORE = ["log_words", "word_length", "digits", "stops", "distinct_words", "line_words"]


def _class(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_CHARS = {
    "capitals": _class(bytes(range(65, 91))),
    "exclamations": _class(b"!"),
    "digits": _class(b"0123456789"),
    "stops": _class(b".,;:?"),
}
_SYMBOLS = _class(SYMBOLS)
_LATER = np.arange(256) & 0xC0 == 0x80  # bytes that continue a character


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts and shares named above, one value for each text; null and empty texts have zeros.

    A repeated word lies in a run of five words that the text holds more than once. A
    duplicate line has a word and equals an earlier line of its text.
    """
    n = len(texts)
    words = find_words(texts)
    data, offsets = words.data, words.offsets
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    count = np.bincount(words.doc, minlength=n)

    chars = np.concatenate([[0], np.cumsum(~_LATER[data], dtype=np.int64)])
    word_chars = np.zeros(n, np.int64)
    np.add.at(word_chars, words.doc, chars[words.end] - chars[words.start])

    lines = find_words(texts, separators=b"\n")
    worded = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    line_doc = lines.doc[worded]
    _, earliest = np.unique(lines.hash[worded] ^ salt[line_doc], return_index=True)
    n_lines = np.bincount(line_doc, minlength=n)
    dup_lines = n_lines - np.bincount(line_doc[earliest], minlength=n)

    at, hashes = windows(words)
    _, kind, often = np.unique(hashes ^ salt[words.doc[at]], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.doc), bool)
    again = at[often[kind] > 1]
    for j in range(5):
        repeated[again + j] = True

    _, where, uses = np.unique(words.hash ^ salt[words.doc], return_index=True, return_counts=True)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, words.doc[where], uses)

    out = {
        "n_words": count,
        "word_chars": word_chars,
        "n_symbols": _per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(words.doc[repeated], minlength=n),
    }
    some_words, some_chars = np.maximum(count, 1), np.maximum(word_chars, 1)
    out |= {name: _per_text(marks[data], offsets) / some_chars for name, marks in _CHARS.items()}
    return out | {
        "symbols": out["n_symbols"] / np.maximum(some_chars, out["n_symbols"]),
        "duplicate_lines": dup_lines / np.maximum(n_lines, 1),
        "repeated_words": out["n_repeat_words"] / some_words,
        # Beyond what short texts have by chance.
        "common_word": np.maximum(most - 5, 0) / some_words,
        "log_words": np.log1p(count),
        "word_length": word_chars / some_words,
        "distinct_words": np.bincount(words.doc[where], minlength=n) / np.sqrt(some_words),
        "line_words": np.log1p(count / np.maximum(n_lines, 1)),
    }
