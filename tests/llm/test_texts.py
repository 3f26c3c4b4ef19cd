"""Corpus operators on documents, against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendscope.llm import near_duplicates
from lendscope.llm.fingerprints import compare_versions, edited, likeness, paragraph_digests, peel, sketch
from lendscope.llm.mixing import mix_sources, mixing_plan
from lendscope.llm.near_duplicates import near_duplicate_groups
from lendscope.llm.packing import binary_lengths, load_tokenizer, pack
from lendscope.llm.quality import score_quality, train_quality
from lendscope.llm.repeats import remove_repeats
from lendscope.llm.rule_cascade import judge_texts, order_rules, text_rules, with_text_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, rank string"
WORDS = [a + b for a in ("an", "der", "mon", "tir", "sol", "é") for b in ("e", "ou", "is", "and", "ñ")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _rows(texts, sources=("a", "b", None)):
    return [(i, t, "en", sources[i % len(sources)], None if t is None else len(t), "x", None, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and blank texts, a very long one, copies, near copies and a repeated row."""
    rng = random.Random(3)
    base = [_text(rng, rng.randint(3, 300)) for _ in range(40)]
    near = [t + " tail" for t in base[:8]]
    rows = _rows([None, "", "  \n ", "one", _text(rng, 20_000), *base, *near, base[20], base[20]])
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("length", [2, 7, 40])
def test_every_repeated_passage_goes(spark, length):
    rng = random.Random(length)
    texts = [None, "", "a", "ab" * 60, "é" * 50] + ["".join(rng.choice("abc é") for _ in range(rng.randint(0, 200))) for _ in range(60)]
    texts += [t[:90] + "x" + t[91:] for t in texts[20:40]] + [texts[30]] * 2
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    want = {}
    for i, b in enumerate(data):
        gone = set()
        for at in range(len(b) - length + 1):
            if seen[b[at : at + length]] > 1:
                gone |= set(range(at, at + length))
        want[i] = (bytes(x for j, x in enumerate(b) if j not in gone), len(b), len(gone), sum(j - 1 not in gone for j in gone))
    got = remove_repeats(spark.createDataFrame(_rows(texts), SCHEMA), length).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == want


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.collect()
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert near_duplicate_groups(docs).count() == len(rows)
    table = near_duplicates.document_frequencies(docs, "text")
    idf = np.log1p(len(rows) / table)
    import pyarrow as pa

    hashes, starts = near_duplicates.shingle_hashes(pa.array([r.text for r in rows]))
    sets = [np.sort(hashes[a:b].astype(np.uint32)) for a, b in zip(starts, starts[1:])]
    root = {r.doc_id: r.doc_id for r in rows}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if (len(sets[i]) > 0) == (len(sets[j]) > 0) and near_duplicates.weighted_jaccard(sets[i], sets[j], idf) >= 0.8:
                low, high = sorted((root[a.doc_id], root[b.doc_id]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert groups == root


def test_all_edited_copies_of_one_text_are_found(spark):
    """Copies that lack different parts are similar to the original, but seldom to one another."""
    rng = random.Random(8)
    original = [rng.choice(WORDS) + str(i) for i in range(600)]
    texts = [" ".join(original)]
    for _ in range(500):
        gone = {i + j for i in rng.sample(range(0, 600, 20), 3) for j in range(20)}
        texts.append(" ".join(w for i, w in enumerate(original) if i not in gone))
    got = near_duplicate_groups(spark.createDataFrame(_rows(texts), SCHEMA)).collect()
    assert [(r.group_id, r.group_size) for r in got] == [(0, len(texts))] * len(texts)


def test_shared_weights_count_repeats():
    rng = np.random.default_rng(4)
    runs = [np.sort(rng.integers(0, 40, n).astype(np.uint32)) for n in (1, 9, 60, 200)]
    idf = rng.uniform(1, 5, 1 << 16)
    want = [[sum(idf[h] * min((a == h).sum(), (b == h).sum()) for h in range(40)) for b in runs] for a in runs[:3]]
    assert near_duplicates.shared_weights(runs[:3], runs, idf) == pytest.approx(np.array(want))


def test_consistent_samples_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    hashes, matches = rng.integers(1, 1 << 63, 400, dtype=np.uint64), []
    for _ in range(30):
        x, y = rng.uniform(1, 5, 400), rng.uniform(1, 5, 400)
        hashes = rng.integers(1, 1 << 63, 400, dtype=np.uint64)
        same = near_duplicates.weighted_samples(hashes, x) == near_duplicates.weighted_samples(hashes, y)
        matches.append(same.mean() - np.minimum(x, y).sum() / np.maximum(x, y).sum())
    assert abs(np.mean(matches)) < 0.04


def test_fingerprint_differences_are_recovered():
    rng = random.Random(5)
    a = ["\n".join(_text(rng, 30) for _ in range(n)) for n in (1, 5, 60)] + ["", "x"]
    b = [a[0], a[1] + "\nnew line", _text(rng, 500), "", "y"]
    x, y = paragraph_digests(a), paragraph_digests(b)
    sets = [[set(d[t == i].tolist()) for i in range(5)] for d, t in (x, y)]
    want = [len(p & q) / len(p | q) if p | q else 1.0 for p, q in zip(*sets)]
    assert likeness(x, y, 5) == pytest.approx(want)
    digests, text, signs, complete = peel(sketch(*x, 5, 512) - sketch(*y, 5, 512), 5, 512)
    assert complete.all()
    assert {(int(t), int(d)) for d, t, s in zip(digests, text, signs) if s > 0} == {(i, d) for i in range(5) for d in sets[0][i] - sets[1][i]}


def test_versions_compare_with_the_next_document(docs, nothing):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.distinct().collect()))
    got = {r.doc_id: r for r in compare_versions(docs.distinct()).collect()}
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited(text, following).encode()).hexdigest())
    same = {}
    for key, text in rows:
        same.setdefault(text, set()).add(got[key].fingerprint)
    assert all(len(x) == 1 for x in same.values())
    assert compare_versions(docs).count() == docs.count() and compare_versions(nothing).count() == 0


def test_packing_cuts_into_powers_of_two(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = pack(docs.distinct(), path).collect()
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    for row in docs.distinct().collect():
        mine = sorted((r for r in pieces if r.doc_id == row.doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in mine), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert [r.length for r in mine] == binary_lengths(len(ids), 1024) and all(r.length & (r.length - 1) == 0 for r in mine)
    assert pack(nothing, path).count() == 0
    odd = "  a  b \n\n c\t d <|endoftext|> x’s don't   é　\x00\x7f\xad日本"
    assert load_tokenizer(path).encode_ordinary(odd) == tokenizer.encode(odd, add_special_tokens=False).ids


def test_packing_survives_endless_blanks_and_sorts_by_length(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, *(_text(random.Random(i), 3 * i) for i in range(200))]
    pieces = pack(spark.createDataFrame(_rows(texts), SCHEMA).repartition(6), path).orderBy("sequence_id").collect()
    lengths = [r.length for r in pieces]
    assert lengths == sorted(lengths, reverse=True)
    for i in (0, 1, 50):
        mine = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in mine), "<u4").tolist() == tokenizer.encode(texts[i], add_special_tokens=False).ids + [0]


def test_mix_with_missing_and_shared_ids(spark):
    rng = random.Random(11)
    rows = [(None if i % 3 == 0 else i // 2, _text(rng, rng.randint(1, 60)) if i % 50 else None, "en", "ab"[i % 5 > 0], 1, None, None, None) for i in range(600)]
    docs = spark.createDataFrame([*rows, *rows[:30]], SCHEMA)
    planned, mixed = mixing_plan(docs).agg({"copies": "sum", "taken": "sum"}).first(), mix_sources(docs).collect()
    assert len(mixed) == planned["sum(copies)"]
    assert sum(len((r.text or "").split()) for r in mixed) == planned["sum(taken)"]
    given = Counter(docs.collect())
    assert all(n <= 3 * given[row] for row, n in Counter(mixed).items()) and mix_sources(docs.limit(0)).isEmpty()


def test_mix_meets_its_targets(spark, nothing):
    rng = random.Random(9)
    rows = _rows([None, ""] + [_text(rng, rng.randint(1, 60)) for _ in range(900)], ("a",) + ("b",) * 8 + (None,) * 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing_plan(docs).collect()
    assert sorted(plan) == sorted(mixing_plan(docs.repartition(7)).collect())
    source = {r[0]: r[3] for r in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in plan:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    total = sum(size.values())
    assert target["a"] == pytest.approx(3 * size["a"])  # its weight would give it five eighths of all words
    assert target["b"] == pytest.approx((total - 3 * size["a"]) * 2 / 3) and target[None] == pytest.approx((total - 3 * size["a"]) / 3)
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert mix_sources(docs).count() == sum(r.copies for r in plan) and mix_sources(docs).columns == docs.columns
    assert mixing_plan(nothing).count() == 0


def test_text_counts_and_cascade(docs, nothing):
    def count(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
        covered = {i + j for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    texts = {r.doc_id: r.text for r in docs.collect()}
    judged = judge_texts(docs).collect()
    assert len(judged) == docs.count() and judge_texts(nothing).count() == 0
    for r in judged:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == count(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)
    sample = with_text_counts(docs)
    assert sorted(order_rules(sample, text_rules())) == sorted(text_rules())


def test_rules_are_timed_on_a_filled_cache(spark, docs, monkeypatch):
    from lendscope.llm import rule_cascade

    def cached():
        return sum(x.numCachedPartitions() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    before, during = cached(), []
    monkeypatch.setattr(rule_cascade, "order_rules", lambda sample, rules: during.append(cached()) or list(rules))
    judge_texts(docs)
    assert during[0] > before


def test_quality_score_is_the_factorised_sum(spark, nothing):
    rng = random.Random(2)
    rows = [(i, _text(rng, 80) if i % 3 else " | ".join(rng.choice(WORDS) for _ in range(80)), i, int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    model = train_quality(table.where("doc_id < 200"))
    scored = score_quality(table.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    machine = model.stages[-1]
    v, x = machine.factors.toArray(), np.random.default_rng(0).random(machine.numFeatures) * (np.arange(machine.numFeatures) % 97 == 0)
    some = np.flatnonzero(x)
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for a, i in enumerate(some) for j in some[:a])
    from pyspark.ml.linalg import Vectors

    want = 1 / (1 + np.exp(-(machine.intercept + machine.linear.toArray() @ x + pairs)))
    assert machine.predictProbability(Vectors.dense(x))[1] == pytest.approx(want)
    odd = spark.createDataFrame([(1, None, None, None), (2, "", 5, 1)], table.schema)
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert train_quality(nothing.withColumn("quality", nothing.n_chars)) == 0.5 and score_quality(nothing, 0.5).count() == 0


def test_empty_tables(nothing):
    assert near_duplicate_groups(nothing).count() == 0 and remove_repeats(nothing).count() == 0
