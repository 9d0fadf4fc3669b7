"""Resampling, fill-in-the-middle and packing against plain Python, on stored tables and on small odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velocast.llm import encoding, queries
from velocast.llm.encoding import Encoder
from velocast.llm.fill_in_middle import fill_in_middle, fit_index, original_text
from velocast.llm.packing import pack_documents, packed_pieces, packed_sequences
from velocast.llm.resampling import resample

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
# Made-up rows: nulls, white space only, markers, ties, a repeated row, uneven and very long words.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, " one\n\ntwo  "), (5, "É漢字  x　"), (6, "a <P> b"), (7, LONG), (8, "x" * 9000 + " y" * 50),
    (9, "same text of a few words " * 9), (9, "same text of a few words " * 9), (None, "same text of a few words " * 9),
    (10, "<|endoftext|> is a\n\n<|endoftext|>"), (11, "<<S M>"), (12, "y " * 1023),
]


def odd_docs(spark, rows=ODD):
    """With columns whose names the operators use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({c: F.lit("x") for c in ("n", "part", "score", "fit", "place", "all", "at", "form", "output", "ids")})


def documents(spark, base):
    return [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]


def resampled_by_hand(rows, target, percent=25):
    def features(text):
        w = WORD.findall((text or "").translate(LOWER))
        return w, [zlib.crc32(f.encode()) % 10_000 for f in [*w, *map(" ".join, zip(w, w[1:], strict=False))]]

    own = [(i, *features(text)) for i, text in rows]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in s}
    scored = []
    for i, w, f in own:
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((i, len(f), weight, score, len(w) >= 20))
    fit = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = fit[: percent * len(fit) // 100]
    ranked = [(*r[:4], k + 1) for k, r in enumerate(drawn)] + [(*r[:4], None) for r in fit[len(drawn) :]]
    return sorted(ranked + [(*r[:4], None) for r in scored if not r[4]], key=str)


def test_resampling_equals_plain_counts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    target = [r["text"] for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    got = sorted((tuple(r) for r in queries.resampled_documents(spark, base).collect()), key=str)
    assert got == resampled_by_hand(documents(spark, base), target)


def test_resampling_of_odd_rows(spark):
    target = spark.createDataFrame([("Same words",), (None,), ("w1x1",)], "text string")
    got = sorted((tuple(r) for r in resample(odd_docs(spark), target, percent=60).collect()), key=str)
    assert got == resampled_by_hand(ODD, ["Same words", "w1x1"], percent=60)
    assert resample(odd_docs(spark).limit(0), target).count() == 0
    assert resample(odd_docs(spark), target.limit(0)).count() == len(ODD)


def rearranged_by_hand(i, text):
    text = text or ""
    name = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h = [int(name[k : k + 8], 16) for k in range(0, 32, 8)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return i, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return i, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return i, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_rearranged_texts_equal_plain_cuts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    expect = []
    for i, text in documents(spark, base):
        *row, output = rearranged_by_hand(i, text)
        expect.append((*row, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert {r[2] for r in expect} == {"plain", "spm", "psm"}
    assert sorted(map(tuple, queries.rearranged_documents(spark, base).collect())) == sorted(expect)


def test_rearranged_odd_rows_can_be_restored(spark):
    rows = ODD + [(i, text) for i in range(20, 60) for _, text in ODD]
    cut = fill_in_middle(odd_docs(spark, rows)).withColumn("restored", original_text(F.col("output"), F.col("form")))
    got = sorted((tuple(r) for r in cut.collect()), key=str)
    assert got == sorted(((*rearranged_by_hand(i, text), text or "") for i, text in rows), key=str)
    assert fill_in_middle(odd_docs(spark).limit(0)).count() == 0


def test_rank_index_is_exact_on_uneven_steps():
    rng = np.random.default_rng(5)
    sizes = [1, 2, 5000, 1, 300]
    steps = np.where(rng.random(sum(sizes)) < 0.01, 50_000, rng.integers(1, 9, sum(sizes)))
    first = np.concatenate([[0], np.cumsum(sizes)])
    index = fit_index(np.cumsum(steps), first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    assert (index.position(text, np.arange(len(text)) - first[text]) == np.cumsum(steps)).all()
    assert len(index.begin) < len(steps) / 10


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(name):
    parts = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "a", "B'", "'s", "don't", "12", "é", "漢", ".", "<|endoftext|>"]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    ids, sizes = Encoder(queries.tokenizer_text(name=name))(pa.array([None, *texts]), end=7)
    plain = Tokenizer.from_str(queries.tokenizer_text(name=name)).encode_batch(["", *texts], add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [[*e.ids, 7] for e in plain]


def test_encoder_forgets_and_grows(monkeypatch):
    monkeypatch.setattr(encoding, "SLOTS", 64)
    encoder = Encoder(queries.tokenizer_text(name="byte_bpe_50k.json"))
    for n in (10, 20, 30, 500, 40, 2000):
        texts = [f"word{n}x{k} again" for k in range(n)]
        ids, sizes = encoder(pa.array(texts), end=7)
        plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [[*e.ids, 7] for e in plain]


def check_packed(pieces, sequences, rows, length=1024):
    """Every id is in one piece, pieces fill their sequences, and only few sequences are shorter."""
    tokenizer = Tokenizer.from_str(queries.tokenizer_text(name="byte_bpe_50k.json"))
    texts = [[*e.ids, 0] for e in tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    expect = Counter((i, tuple(ids)) for (i, _), ids in zip(rows, texts, strict=True))
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u2") for r in sequences}
    assert sum(map(len, whole.values())) == sum(map(len, texts))
    filled, found = defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == r["length"] and r["ids_crc32"] == zlib.crc32(ids.astype("<u4")) and (whole[r["sequence_id"]][r["offset"] :][: len(ids)] == ids).all()
        filled[r["sequence_id"]].append((r["offset"], len(ids)))
        found[r["doc_id"], r["doc_tokens"]].append((r["start"], ids.tolist()))
    for own in filled.values():
        assert [a for a, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1].tolist()]
    short = [len(x) for x in whole.values() if len(x) != length]
    assert len(short) == len(set(short)) and all(n < length and n & (n - 1) == 0 for n in short)
    for (i, ids), copies in expect.items():
        assert copies > 1 or i is None or [x for _, p in sorted(found[i, len(ids)]) for x in p] == list(ids)


@pytest.mark.parametrize("parts", [1, 5])
def test_packed_odd_rows(spark, tmp_root, parts):
    pack_documents(odd_docs(spark).repartition(parts), queries.tokenizer_text(name="byte_bpe_50k.json"), tmp_root, open_windows=3)
    pieces = packed_pieces(spark, tmp_root)
    check_packed(pieces.collect(), packed_sequences(pieces).collect(), ODD)


def test_packed_documents(spark, data_dir, tmp_root):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").repartition(4)
    pack_documents(docs, queries.tokenizer_text(name="byte_bpe_50k.json"), tmp_root)
    pieces = packed_pieces(spark, tmp_root)
    check_packed(pieces.collect(), packed_sequences(pieces).collect(), documents(spark, f"{data_dir}/sf0.01"))


def test_nothing_to_pack(spark, tmp_root):
    pack_documents(odd_docs(spark).limit(0), queries.tokenizer_text(name="byte_bpe_50k.json"), tmp_root)
    assert packed_pieces(spark, tmp_root).count() == 0
