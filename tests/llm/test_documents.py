"""Document operators against plain Python versions, on stored tables and on small odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velocast.llm import private_data, queries, token_store
from velocast.llm.decontamination import benchmark_overlap
from velocast.llm.mixing import mix, plan_mix, taken_texts
from velocast.llm.near_duplicates import near_duplicates
from velocast.llm.private_data import find_private_data, luhn, redact_private_data
from velocast.llm.quality_model import score_quality
from velocast.llm.quality_rules import STEPS, binomial_tail, judge_quality, safe_cutoffs
from velocast.llm.signals import SHARES

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(UPPER, UPPER.lower())
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
# Made-up rows: nulls, no words, few words, ties, a repeated row, one id with two texts, a very long text.
ODD = [
    (1, None, "a"), (2, "", None), (3, " \n\t", "a"), (4, "one two", "b"), (5, "ONE  two", "b"), (6, "É one", "b"),
    (7, "é one", "b"), (8, LONG, "a"), (9, LONG + " end", "b"), (10, "a b c d e f g h", "a"), (10, "a b c d e f g h", "a"),
    (11, "p q r s t", None), (11, "u v w x y", None), (None, "a b c d e f g h", "a"),
]


def odd_docs(spark, rows=ODD):
    """With columns whose names the operators use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.withColumns({c: F.lit("x") for c in ("n", "node", "size", "kept", "score", "version", "item_id", "lang")})


def texts_of(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def groups_by_brute_force(texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    holders, group = {}, {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        common = Counter(j for s in sets[i] for j in holders.get(s, []))
        for j, n in common.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                group[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("limits", [{}, {"node_shingles": 2500, "depth": 2}])
def test_near_duplicates_equal_all_pairs(spark, data_dir, limits):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(docs, **limits).collect()}
    assert got == groups_by_brute_force(texts_of(spark, f"{data_dir}/sf0.01"))


def test_near_duplicates_of_odd_rows(spark):
    got = near_duplicates(odd_docs(spark)).collect()
    assert len(got) == len(ODD)
    by_id = {r["doc_id"]: r for r in got}
    assert [by_id[i]["n_shingles"] for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert by_id[5]["component_id"] == 4 and by_id[7]["component_id"] == 7
    assert by_id[9]["component_id"] == 8 and not by_id[9]["kept"]
    assert near_duplicates(odd_docs(spark).limit(0)).count() == 0


def overlap_by_brute_force(texts, items, length=10):
    windows = {}
    for i, text in items:
        w = PLAIN_WORD.findall((text or "").translate(LOWER))
        size = min(length, len(w))
        for k in range(len(w) - size + 1) if size and i is not None else ():
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(i))
    out = []
    for i, text in texts:
        w = PLAIN_WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= own
        names = ",".join(sorted(found))
        out.append((i, len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_benchmark_overlap_equals_search(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted((tuple(r) for r in queries.document_contamination(spark, base).collect()), key=str)
    assert got == overlap_by_brute_force(texts_of(spark, base).items(), items)


def test_benchmark_overlap_of_odd_rows(spark):
    words = LONG.split(" ")
    items = [(1, "Two"), (1, "two"), (2, " ".join(words[20_000:20_025])), (3, None), (4, "..."), (None, "one"), (5, "é-one"), (6, "a a b")]
    table = spark.createDataFrame(items, "item_id int, text string").withColumn("doc_id", F.lit(1))
    got = sorted((tuple(r) for r in benchmark_overlap(odd_docs(spark), table).collect()), key=str)
    assert got == overlap_by_brute_force([(i, t) for i, t, _ in ODD], items)
    none = benchmark_overlap(odd_docs(spark), table.limit(0))
    assert none.where("contaminated").isEmpty() and none.count() == len(ODD)


def test_quality_counts_equal_plain_counts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r["doc_id"]: r for r in queries.document_quality(spark, base).collect()}
    for i, text in texts_of(spark, base).items():
        w, seen, doubles = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                doubles += line in seen
                seen.add(line)
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        expect = (i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), doubles, len(repeated), failed)
        assert tuple(got[i])[:7] == expect


def test_quality_cutoffs_spare_good_documents(spark):
    """Made-up texts: a thousand good ones, and half as many full of symbols."""
    good = [(i, f"plain text number {i} goes on and on with words like any other of its kind", "en") for i in range(1000)]
    bad = [(1000 + i, f"b&&y ** n%%w {i} $$ || ## << >> %% && c|i|c|k h##re ** now", "en") for i in range(500)]
    docs = spark.createDataFrame(good + bad + [(5000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in range(1500)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, labels).collect()}
    assert all(kept[i] for i in range(1000)) and not any(kept[i] for i in range(1000, 1500)) and not kept[5000]
    few = judge_quality(docs, labels.where("doc_id % 100 = 0"))
    assert few.where("kept").count() == 1500  # too few labels to show that a cutoff is safe
    assert judge_quality(odd_docs(spark), labels.limit(0)).count() == len(ODD)


def test_all_rules_of_a_stratum_keep_the_limit_together(spark):
    """Made-up measurements: sixty strata, each a new sample of labels, with known chances of every level."""
    rng = np.random.default_rng(11)
    n, strata, chances = 3000, 60, [0.5, 0.55, 0.6, 0.62, 0.65, 0.7]  # of one more level, per signal
    good = {s: rng.geometric(1 - c, n * strata) - 1 for s, c in zip(SHARES, chances, strict=True)}
    bad = {s: rng.integers(0, STEPS + 1, n * strata // 4) for s in SHARES}
    rows = pd.DataFrame({s: np.minimum(np.concatenate([good[s], bad[s]]), STEPS) for s in SHARES})
    rows["doc_id"], rows["quality"] = np.arange(len(rows)), (np.arange(len(rows)) < n * strata).astype(int)
    rows["stratum"] = (rows["doc_id"] % strata).astype(str)
    for limit in (0.01, 0.03):
        cutoffs = safe_cutoffs(spark.createDataFrame(rows), limit, 0.05)
        spared = dict.fromkeys({of for of, _ in cutoffs}, 1.0)
        for (of, signal), level in cutoffs.items():
            spared[of] *= 1 - chances[SHARES.index(signal)] ** level
        assert len(spared) > strata / 2 and all(1 - share <= limit for share in spared.values())
    assert len(cutoffs) > 2 * len(spared)


def test_binomial_tail():
    assert binomial_tail(0, 3, 0.5) == pytest.approx(1 / 8)
    assert binomial_tail(2, 3, 0.5) == pytest.approx(7 / 8)
    assert binomial_tail(3, 3, 0.5) == 1


def test_quality_scores_on_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = queries.document_scores(spark, base).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    for quality in (0, 1):
        own = [r["predicted"] == quality for r in held if labels[r["doc_id"]] == quality]
        assert np.mean(own) > 0.8
    assert {r["score"] for r in score_quality(odd_docs(spark), spark.createDataFrame([], "doc_id long, quality int")).collect()} == {0.5}


def test_private_data_equals_plain_patterns(spark, data_dir):
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]

    def holds(kind, s):
        digits = re.sub("[^0-9]", "", s)
        return {
            "email": True,
            "ip": all(int(p) <= 255 for p in s.split(".") if kind == "ip"),
            "card": 12 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    texts = texts_of(spark, f"{data_dir}/sf0.01")
    # Made-up addresses and numbers at the edges of the patterns.
    odd = [
        "a@b.c@d.e", "@x.y", "x@y", "a@@b.cc", "1.2.3.4.5.6.7.8", "1.2.3.256 and 001.02.3.4", "4111 1111-1111 1111 4111111111111111",
        "+1 (2) 34-56 78 9) +", "++12345678901 +12+345678901", "é1@ü.de z@q-.-", "12 a@b.c1.2.3.4",
    ]
    texts |= {10**6 + k: t for k, t in enumerate(odd)} | {10**7: ""}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()] + [(10**8, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in find_private_data(docs).collect()}
    for i, text in [*texts.items(), (10**8, "")]:
        found = [(m.start(), n, k, m.end()) for n, (k, p) in enumerate(patterns) for m in re.finditer(p, text) if holds(k, m[0])]
        spans = [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:80]
        assert set(filter(None, spans)) <= set(got[i]["spans"].split(","))


def test_private_data_in_looser_forms(spark):
    """Made-up addresses and numbers: as many written loosely as in the plain form, and numbers that are neither."""
    rows, loose = [], {}
    for i in range(1200):
        phone, name = f"{200 + i % 700} {100 + i * 7 % 900} {1000 + i * 13 % 9000}", f"user{i}"
        written = [f"+1 {phone}", f"{name}@host{i % 50}.org"] if i % 2 else [f"1 {phone}", f"{name} (at) host{i % 50}.org"]
        text = f"Call {written[0]} or mail {written[1]}. Thanks for order {1000000 + i * 7919} today"
        rows.append((i, text))
        loose[i] = [f"{k}:{text.index(w)}:{text.index(w) + len(w)}" for k, w in zip(("phone", "email"), written, strict=True)]
    got = {r["doc_id"]: r["spans"].split(",") for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == loose
    docs = spark.createDataFrame([*rows, (None, None), (5000, "nothing here")], "doc_id long, text string").withColumn("form", F.lit(1))
    clean = redact_private_data(docs)
    assert clean.columns == docs.columns
    for r in clean.collect():
        if r["doc_id"] in loose:
            assert r["text"] == f"Call <phone> or mail <email>. Thanks for order {1000000 + r['doc_id'] * 7919} today"
        else:
            assert r["text"] in (None, "nothing here")


def test_mix_meets_its_targets(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    rows = queries.document_mix(spark, base).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    texts = texts_of(spark, base)
    total, target, taken, largest = Counter(), {}, Counter(), Counter()
    for r in rows:
        s = source[r["doc_id"]]
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]])) and r["taken"] <= 3 * r["size"]
        total[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        target[s] = r["target"]
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(total))}
    for s in total:
        assert target[s] == pytest.approx(sum(total.values()) * weights[s] / sum(weights.values()))
        assert abs(taken[s] - target[s]) <= largest[s]
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.document_mix(spark, base).collect()))


def test_mix_limits_small_sources_and_keeps_columns(spark):
    docs = odd_docs(spark)
    plan = plan_mix(docs, *queries.source_weights()).collect()
    by_source = {r["source"]: r for r in plan}
    total = sum(r["source_size"] for r in by_source.values())
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(total)
    assert by_source[None]["target"] == pytest.approx(3 * by_source[None]["source_size"])
    mixed = mix(docs, *queries.source_weights())
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"] or "")) for r in mixed.collect()) == sum(r["copies"] * r["size"] * r["rows"] for r in plan)
    assert mix(docs.limit(0), *queries.source_weights()).count() == 0


def test_token_store_round_trip(spark, data_dir, tmp_root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(i, t) for i, t in texts_of(spark, f"{data_dir}/sf0.01").items()] + [(10**6, None), (10**6 + 1, "a b <|endoftext|> c\x1cd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("x"))
    token_store.write_tokens(docs, queries.tokenizer_text(), tmp_root)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_store.token_index(spark, tmp_root).collect()}
    start = 0
    for i, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    block = spark.read.parquet(tmp_root).orderBy("shard", "block").first().asDict()
    some = dict(rows)[block["doc_ids"][3]]
    assert token_store.document_tokens(block, 3).tolist() == [*tokenizer.encode(some, add_special_tokens=False).ids, 1]
    assert len(block["symbols"]) < 4 * sum(block["n_tokens"])
    whole = token_store.document_tokens(block, 3).tolist()
    for a, b in [(0, 1), (1, 3), (5, 5), (len(whole) // 2, len(whole) - 1), (2, 10**6), (len(whole), None)]:
        assert token_store.document_tokens(block, 3, a, b).tolist() == whole[a:b]


def test_words_made_to_collide_stay_apart(spark, tmp_root):
    """Made-up words: swapping their letters gives equal sums of powers modulo 2**64."""
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    two = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, one), (2, two)], "doc_id long, text string").repartition(1)
    assert near_duplicates(docs).where("kept").count() == 2
    token_store.write_tokens(docs, queries.tokenizer_text(), tmp_root)
    sums = {r["ids_crc32"] for r in token_store.token_index(spark, tmp_root).collect()}
    assert len(sums) == 2


def test_compressed_ids_expand_again():
    rng = np.random.default_rng(5)
    for ids in (np.zeros(1000, np.uint32), rng.integers(0, 3, 5000).astype(np.uint32), np.array([7], np.uint32)):
        last = rng.random(len(ids)) < 0.1
        last[-1] = True
        rules, symbols, ends = token_store.compress(ids, last)
        assert (token_store.expand(symbols, rules) == ids).all() and ends.sum() == last.sum()


def test_looser_forms_are_learned_from_all_documents(spark, monkeypatch):
    """The phone number is made up for the test."""
    seen = []

    def fit(x, form, rows, train, precision):
        seen.append(int(rows.sum()))
        return private_data.Model([], 0.0, {})

    monkeypatch.setattr(private_data, "fit", fit)
    private_data.learn_forms(spark.range(21_000).select(F.col("id").alias("doc_id"), F.lit("tel 555 010 0199").alias("text")))
    assert seen == [21_000]


def test_mix_moves_only_texts_that_it_takes(spark):
    rows = [(i, "a b c", "abc"[i % 3]) for i in range(300)] + ODD
    docs = odd_docs(spark, rows)
    weights = queries.source_weights()
    taken = {tuple(r) for r in plan_mix(docs, *weights).where("copies > 0").select("doc_id", "source", "size").collect()}
    sized = taken_texts(docs, plan_mix(docs, *weights))
    assert {(r["doc_id"], r["source"], r["_words"]) for r in sized.collect()} == taken
    assert len(taken) < len({r[::2] for r in rows})


def test_taken_words_are_counted_in_the_mix(spark, tmp_root, monkeypatch):
    spark.createDataFrame([(1, "a", "one two"), (2, None, "three"), (2, None, "three")], "doc_id long, source string, text string").write.parquet(
        f"{tmp_root}/documents.parquet"
    )
    monkeypatch.setattr(queries, "mix", lambda docs, *weights: docs.union(docs))
    assert sorted((r["doc_id"], r["taken"]) for r in queries.document_mix(spark, tmp_root).collect()) == [(1, 4), (2, 2), (2, 2)]
