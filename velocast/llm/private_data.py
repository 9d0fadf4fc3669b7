"""Personal data in texts: fixed patterns, and boosted trees for what the patterns miss.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Looser generators propose further spans, which may overlap, such as a phone number
without its country code or an address written with "(at)". Gradient-boosted trees
judge each proposal by its format and the words before it. Their positive examples are
spans that a fixed pattern confirms, rewritten into looser forms in their place. What
the patterns miss may be personal data or not, so it counts as unlabelled: it shows how common a
format is, and how much of it the rewritten spans can explain sets a threshold per
kind. A kind with few confirmed spans adds nothing.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, which keeps the search linear.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")

DIGIT = re.compile(r"[0-9]")
WRITTEN_AT = re.compile(r"[@(\[](?:(?<=@)|(?:at|AT)[)\]])")
WRITTEN_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+(?=\s?\Z)")
WRITTEN_DOMAIN = re.compile(r"\s?[A-Za-z0-9-]+(?:(?:\.|\s\.\s|\s?[(\[]dot[)\]]\s?)[A-Za-z0-9-]+)+", re.I)
NUMBER = re.compile(r"[+(0-9](?<![0-9]{2})[0-9\x20().-]{5,}[0-9]")
CONTEXT = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"tel|phone|call|mobile|fax|cell", re.I),
}

# Looser ways to write a span that a fixed pattern finds.
LOOSER: dict[str, list[Callable[[str], str]]] = {
    "email": [
        lambda s: s.replace("@", " (at) "),
        lambda s: s.replace("@", "[at]"),
        lambda s: s.partition("@")[0] + " (at) " + s.partition("@")[2].replace(".", " (dot) "),
    ],
    "ip": [lambda s: s.replace(".", ". ")],
    "card": [lambda s: re.sub("[ -]", ".", s), lambda s: re.sub("[ -]", " - ", s)],
    "phone": [lambda s: s[1:], lambda s: "00" + s[1:], lambda s: re.sub(r"\A\+[0-9]{1,3}[\x20.-]?(?=[\x20(0-9])", "", s).strip()],
}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then kind."""
    found: list[Span] = []
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        domain = DOMAIN.match(text, at)
        begin = at
        while domain and begin > end and (text[begin - 1].isascii() and text[begin - 1].isalnum() or text[begin - 1] in "._%+-"):
            begin -= 1
        if begin < at:
            end = domain.end()
            found.append(("email", begin, end))
        at = max(at + 1, end)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= len(DIGITS.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> tuple[list[Span], list[list[bool]]]:
    """Spans that may be personal data, with yes-or-no features of format and context."""
    spans: list[Span] = []
    for m in WRITTEN_AT.finditer(text):
        near = text[max(0, m.start() - 64) : m.start()]
        local, domain = WRITTEN_LOCAL.search(near), WRITTEN_DOMAIN.match(text, m.end())
        if local and domain:
            spans.append(("email", m.start() - len(near) + local.start(), domain.end()))
    for m in NUMBER.finditer(text) if DIGIT.search(text) else ():
        n = len(DIGITS.sub("", m[0]))
        if m[0].count(".") == 3 and n <= 12:
            spans.append(("ip", *m.span()))
        if 12 <= n <= 19:
            spans.append(("card", *m.span()))
        if 7 <= n <= 15:
            spans.append(("phone", *m.span()))
    return spans, [_features(text, *s) for s in spans]


def _features(text: str, kind: str, begin: int, end: int) -> list[bool]:
    part, before = text[begin:end], text[max(0, begin - 40) : begin]
    digits = DIGITS.sub("", part)
    groups = re.findall("[0-9]+", part)
    return [
        *[kind == k for k in KINDS],
        *[bool(c.search(before)) for c in CONTEXT.values()],
        *[len(digits) >= n for n in (8, 9, 10, 11, 12, 13, 15, 16, 17)],
        *[len(groups) >= n for n in (2, 3, 4, 5)],
        *[c in part for c in "().- @"],
        luhn(digits) if digits else False,
        all(len(g) <= 3 and int(g) <= 255 for g in groups),
        begin == 0 or text[begin - 1].isspace(),
        end == len(text) or not text[end].isalnum(),
        bool(re.search(r"[0-9]\s*\Z", before)),
        len(part) > 24,
    ]


class Model(NamedTuple):
    trees: list
    start: float
    limits: dict[str, float]  # the least score by kind

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for tree in self.trees:
            total += _leaf(tree, x)
        return 1 / (1 + np.exp(-total))


def _leaf(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, yes, no = tree
    return np.where(x[:, feature], _leaf(yes, x), _leaf(no, x))


def _grow(x: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int):
    """A regression tree on yes-or-no features by second-order gain."""
    total = g.sum() ** 2 / (h.sum() + 1)
    gy, hy = g @ x, h @ x
    gain = gy**2 / (hy + 1) + (g.sum() - gy) ** 2 / (h.sum() - hy + 1) - total
    best = int(np.argmax(gain))
    if depth == 0 or gain[best] < 1e-3:
        return float(-0.3 * g.sum() / (h.sum() + 1))
    yes = x[:, best] > 0
    return best, _grow(x[yes], g[yes], h[yes], depth - 1), _grow(x[~yes], g[~yes], h[~yes], depth - 1)


def fit(
    x: np.ndarray, form: np.ndarray, rows: np.ndarray, train: np.ndarray, precision: float, trees: int = 40, depth: int = 3, least: int = 50
) -> Model:
    """Trees that tell rewritten spans from unlabelled ones (`form` 0), learned on the `train` rows; the rest sets the thresholds.

    Each row stands for as many equal ones as `rows` says. If a share r of a form's spans and k unlabelled ones reach a
    score, about k / r of the unlabelled ones have that form at most. The least such bound over all scores gives the
    precision at each score. Forms are taken one by one, as nobody knows how common each is.
    """
    y = form > 0
    model = Model([], 0.0, {})
    if not y[train].any():
        return model
    a, b, n = x[train].astype(float), y[train].astype(float), rows[train]
    for _ in range(trees):
        p = model.score(x[train])
        model.trees.append(_grow(a, n * (p - b), n * p * (1 - p), depth))
    score = model.score(x)
    for i, kind in enumerate(KINDS):
        own = ~train & x[:, i].astype(bool)
        for f in np.unique(form[own & y]):
            known = own & (form == f)
            if rows[known].sum() < least:
                continue
            limits = np.unique(score[known])
            share = _reaching(score[known], rows[known], limits) / rows[known].sum()
            reach = _reaching(score[own & ~y], rows[own & ~y], limits)
            # The upper end of what chance allows, so that a few rows missing at one score don't rule out all others.
            most = np.min((reach + 2 * np.sqrt(reach) + 3) / share)
            good = limits[most * share >= precision * reach]
            if len(good):
                model.limits[kind] = min(model.limits.get(kind, 1.0), float(good[0]))
    return model


def _reaching(score: np.ndarray, rows: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many rows have at least each score."""
    order = np.argsort(score)
    before = np.concatenate([[0], np.cumsum(rows[order])])
    return before[-1] - before[np.searchsorted(score[order], limits)]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < o[2] and o[1] < span[2] for o in others)


def rewritten(text: str, span: Span) -> Iterator[tuple[int, list[bool]]]:
    """(form, features) of a confirmed span in each looser form in which it is proposed, forms from 1."""
    kind, begin, end = span
    before = text[max(0, begin - 100) : begin]
    for form, write in enumerate(LOOSER[kind], 1):
        looser = write(text[begin:end])
        spans, features = proposals(before + looser + text[end : end + 100])
        own = (kind, len(before), len(before) + len(looser))
        if own in spans:
            yield form, features[spans.index(own)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of confirmed spans in looser forms, and of what the patterns miss as form 0, with the number of equal ones.

    The features are the bits of `x`. Half of the spans, chosen by a checksum, are for training.
    """
    for batch in batches:
        found: Counter[tuple[int, int, bool]] = Counter()
        for text in batch.column("text").to_pylist():
            base = base_spans(text)
            for s in base:
                found.update((_bits(f), n, _for_training(text, s)) for n, f in rewritten(text, s))
            found.update((_bits(f), 0, _for_training(text, s)) for s, f in zip(*proposals(text), strict=True) if not _overlaps(s, base))
        x, form, train = zip(*found, strict=True) if found else ((), (), ())
        columns = [pa.array(x, pa.int64()), pa.array(form, pa.int32()), pa.array(train, pa.bool_()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["x", "form", "train", "rows"])


def _bits(features: list[bool]) -> int:
    return sum(1 << i for i, f in enumerate(features) if f)


def _for_training(text: str, span: Span) -> bool:
    return zlib.crc32(f"{span[1]}:{text[span[1] : span[2]]}".encode()) % 1000 < 500


def all_spans(text: str, base: list[Span], model: Model) -> list[Span]:
    """The base spans, and the best-scored proposals that overlap neither them nor each other."""
    if not model.limits:
        return base
    spans, features = proposals(text)
    new = [i for i, s in enumerate(spans) if s[0] in model.limits and not _overlaps(s, base)]
    if not new:
        return base
    score = model.score(np.array([features[i] for i in new], bool))
    out = list(base)
    for i, p in sorted(zip(new, score, strict=True), key=lambda t: (-t[1], t[0])):
        if p >= model.limits[spans[i][0]] and not _overlaps(spans[i], out):
            out.append(spans[i])
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for kind, begin, end in spans)


def _find(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, joined = [], [], []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                counts.append([sum(s[0] == k for s in base) for k in KINDS])
                sums.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                joined.append(_joined(all_spans(text or "", base, model)))
            numbers = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).reshape(-1, len(KINDS)).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(sums, pa.string()), pa.array(joined, pa.string())],
                names=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"],
            )

    return run


def learn_forms(docs: DataFrame, precision: float = 0.98) -> Model:
    """Trees that tell personal data written in looser forms, from all documents.

    Spark counts the spans with equal features, so that only the combinations that occur reach the driver.
    """
    some = docs.where(F.col("text").rlike("[0-9@]|(?i)[(\\[]at[)\\]]"))
    found = some.select("text").mapInArrow(_examples, "x long, form int, train boolean, rows long")
    counts = found.groupBy("x", "form", "train").agg(F.sum("rows").alias("rows")).orderBy("x", "form", "train").toArrow()
    bits, form, train, rows = (counts.column(c).to_numpy() for c in ("x", "form", "train", "rows"))
    if not len(form):
        return Model([], 0.0, {})
    x = (bits[:, None] >> np.arange(len(_features("0", "ip", 0, 1)))) & 1 > 0
    return fit(x, form, rows, train.astype(bool), precision)


def find_private_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row of `docs` (doc_id, text).

    The counts and the checksum are of what the fixed patterns find; `spans` adds the
    trees' findings. A span is kind:start:end in characters, end exclusive, by start and
    then kind, joined by commas. The trees learn from all documents. Null and empty texts
    have no spans; repeated rows each get the same answer.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = learn_forms(docs, precision)
    columns = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.mapInArrow(_find(model), f"doc_id long, {columns}, base_sha256 string, spans string")


def redact_private_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """`docs` with each span of personal data in `text` replaced by its kind, such as <email>; all else stays as it is.

    Where spans overlap, they are replaced together by the kind of the first. Null texts stay null.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    model = learn_forms(docs, precision)

    def redacted(text: str | None) -> str | None:
        parts, at = [], 0
        for kind, begin, end in all_spans(text, base_spans(text), model) if text else []:
            if begin >= at:
                parts += [text[at:begin], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            texts = pa.array([redacted(t) for t in batch.column(k).to_pylist()], batch.schema.field(k).type)
            yield batch.set_column(k, batch.schema.field(k), texts)

    return docs.mapInArrow(run, docs.schema)
