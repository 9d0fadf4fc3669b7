"""Token ids of many texts at once; words that come again are encoded once.

Byte-level tokenizers keep white space and cut a text so that no piece runs from a
word into the white space after it. Of the white space before a word, a last
space belongs to the word; any other last character and what comes before it are pieces of their own. Other
tokenizers may drop white space, so that a text's ids are those of its words in a
row. For any further kind, and for the few texts where these rules don't hold, whole texts are encoded.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from velocast.llm.words import Words, find_words, mix

SLOTS = 1 << 23  # of the table of known pieces; once it is half full, an empty one takes its place
WIDE_SPACE = r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PROBES = ["a b", " a\n\nb  c ", "\ta, b.", "é\r\nb"]


class Encoder:
    """Ids of texts by the tokenizer with the given JSON text, without its special tokens around them."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget(0)
        settings = json.loads(tokenizer)
        added = [re.escape(t["content"]) for t in settings.get("added_tokens") or []]
        before = settings.get("pre_tokenizer") or {}
        self.spaced = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not settings.get("normalizer")
        )
        self.dropped = not self.spaced and all(
            self._encode([p])[0] == list(chain.from_iterable(self._encode(p.split()))) for p in PROBES
        )
        odd = [*added, rf"[{WIDE_SPACE}][\s\x0B]", rf"[\s\x0B][{WIDE_SPACE}]"] if self.spaced else added
        self.odd = "|".join(odd)

    def _forget(self, coming: int) -> None:
        """Start an empty table that has room for so many pieces."""
        slots = max(SLOTS, 1 << (2 * coming).bit_length())
        self.hashes = np.zeros(slots, np.uint64)  # known pieces, each at the first free slot from the one its hash names
        self.place = np.zeros(slots, np.int32)  # and where `at` has each
        self.n_known, self.n_ids = 0, 0
        self.ids = np.zeros(slots, np.uint32)
        self.at = np.zeros(slots // 2 + 1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by `end`, and how many each text has. Null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not (self.spaced or self.dropped):
            whole = np.ones(len(texts), bool)
        elif self.odd:
            whole = pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)
        else:
            whole = np.zeros(len(texts), bool)
        found = self._encode(texts.filter(pa.array(whole)).to_pylist()) if whole.any() else []
        words = find_words(pc.if_else(pa.array(whole), "", texts) if found else texts)
        doc, start, stop, names = _pieces(words) if self.spaced else (words.doc, words.start, words.end, words.hash)
        row = self._rows(words.data, start, stop, names)
        size = self.at[row + 1] - self.at[row]
        pieced = np.bincount(doc, weights=size, minlength=len(texts)).astype(np.int64)
        per_text = pieced + 1
        per_text[whole] += np.array([len(ids) for ids in found], np.int64)
        out = np.full(int(per_text.sum()), end, np.uint32)
        begins = np.cumsum(per_text) - per_text
        shift = begins - (np.cumsum(pieced) - pieced)
        every = np.arange(int(size.sum()))
        out[every + np.repeat(shift[doc], size)] = self.ids[every + np.repeat(self.at[row] - np.cumsum(size) + size, size)]
        for k, ids in zip(np.flatnonzero(whole), found, strict=True):
            out[begins[k] : begins[k] + len(ids)] = ids
        return out, per_text

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and how many each piece has."""
        found = self._encode(pieces)
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _rows(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Where `at` has each piece; new ones are encoded first."""
        hashes = np.maximum(hashes, 1)  # 0 marks a free slot
        slot = self._find(hashes)
        new = np.flatnonzero(self.hashes[slot] == 0)
        if len(new):
            names, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            if self.n_known + len(names) > len(self.hashes) // 2:
                self._forget(len(np.unique(hashes)))
                return self._rows(data, start, stop, hashes)
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(start[first].tolist(), stop[first].tolist(), strict=True)]
            self._learn(names, *self._encode_pieces(pieces))
            slot[new] = self._find(hashes[new])
        return self.place[slot]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash: where it is, or the free one where it would be."""
        slot = (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        there = self.hashes[slot]
        todo = np.flatnonzero((there != hashes) & (there != 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) % len(self.hashes)
            there = self.hashes[slot[todo]]
            todo = todo[(there != hashes[todo]) & (there != 0)]
        return slot

    def _learn(self, names: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        total, n = len(ids), self.n_known
        while self.n_ids + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.n_ids : self.n_ids + total] = ids
        self.at[n + 1 : n + 1 + len(names)] = self.n_ids + np.cumsum(sizes)
        self.n_known, self.n_ids = n + len(names), self.n_ids + total
        todo = np.arange(len(names))
        while len(todo):
            slot = self._find(names[todo])
            self.hashes[slot] = names[todo]  # of several for one slot, the last one gets it
            got = self.hashes[slot] == names[todo]
            self.place[slot[got]] = n + todo[got]
            todo = todo[~got]

def _pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end, hash) of words with the space before them, and of the white space that is left."""
    data, offsets = words.data, words.offsets
    first = np.concatenate([[True], words.doc[1:] != words.doc[:-1]])[: len(words.doc)]
    gap = np.where(first, offsets[words.doc], np.concatenate([[0], words.end])[:-1][: len(words.doc)])
    joined = (words.start > gap) & (data[words.start - 1] == 32) if len(words.doc) else first
    start = words.start - joined
    names = np.where(joined, mix(words.hash + np.uint64(1)), words.hash)

    # White space before a word: all but the last character, and this one unless it went to the word.
    some = start > gap
    cut = np.where(joined, start, start - 1)
    long = cut > gap
    last = some & ~joined
    # White space at the end of a text is one piece.
    final = np.array(offsets[:-1])
    final[words.doc] = words.end  # later words overwrite earlier ones
    tail = np.flatnonzero(offsets[1:] > final)
    doc = np.concatenate([words.doc[long], words.doc[last], tail])
    begin = np.concatenate([gap[long], start[last] - 1, final[tail]])
    end = np.concatenate([cut[long], start[last], offsets[1:][tail]])
    raw = data.tobytes()
    spaces = [_space_hash(raw[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]

    doc, begin = np.concatenate([words.doc, doc]), np.concatenate([start, begin])
    order = np.argsort(begin, kind="stable")
    end, names = np.concatenate([words.end, end]), np.concatenate([names, np.array(spaces, np.uint64)])
    return doc[order], begin[order], end[order], names[order]


@lru_cache(maxsize=10_000)
def _space_hash(space: bytes) -> int:
    return int.from_bytes(blake2b(space, digest_size=8).digest(), "little")


@lru_cache(maxsize=2)
def shared_encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task already
    return Encoder(tokenizer)
