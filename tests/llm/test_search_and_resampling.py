"""License scans, ranked search, importance resampling and the radix sort, against brute-force versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from lendscope.llm import licenses, search as search_module
from lendscope.llm.importance import resample
from lendscope.llm.licenses import evaluate, scan_licenses
from lendscope.llm.radix import radix_ranked
from lendscope.llm.search import search

# The columns after the first two have names that the operators use themselves.
SCHEMA = "doc_id long, text string, n long, score string, rank string, item int, id string"
WORDS = ["an", "Der", "mon", "tir", "École", "ñu", "7", "x9", "sol", "rar", "MIT", "license"]


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _texts():
    rng = random.Random(5)
    plain = ["-, \n"[rng.randrange(4)].join(rng.choice(WORDS[: rng.randint(2, 12)]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " ..\n", " ".join(rng.choice(WORDS) for _ in range(30_000)), *plain, *plain[:20], "mit " * 40]


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7919 % 1000, text) for i, text in enumerate(_texts())]
    return [*made, made[9], made[9], (None, made[8][1]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", None, 2, "y") for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _key(row):
    return tuple((x is None, x) for x in row)


def _ranking(rows, items, most):
    """Every document's score for every item, computed one by one."""
    counts = [(id, Counter(_words(text))) for id, text in rows]
    holding = [c for _, c in counts if c]
    total = sum(sum(c.values()) for c in holding)
    df = Counter(term for c in holding for term in c)
    for item, text in items:
        scores = []
        for id, c in counts:
            m = c and 75 + 25 * sum(c.values()) * len(holding) // total
            score = sum(math.floor(1000 * math.log((2 * len(holding) + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in _words(text) if t in c)
            if score > 0:
                scores.append((-score, id is None, id))
        yield from ((item, i + 1, id, -score) for i, (score, _, id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:most]))


def test_search_finds_the_best_of_all_documents(spark, docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(search_module, "_ITEMS", 4)  # several blocks of items
    items = [(1, "mon tir tir, unknown"), (2, "École ñu 7"), (3, None), (4, ""), (5, "nowhere"), (6, "Der der SOL rar x9"), (7, rows[30][1]), (None, "an an an mit"), (9, "license"), (10, rows[3][1][:3000])]
    table = spark.createDataFrame(items, "item_id int, text string")
    for most in (3, 20):
        found = [tuple(r) for r in search(docs, table, most).collect()]
        assert sorted(found, key=_key) == sorted(_ranking(rows, items, most), key=_key)
    assert search(nothing, table).isEmpty() and search(docs, table.limit(0)).isEmpty()
    twice = search(docs, table.limit(1).union(table.limit(1)), 2).groupBy("item_id", "rank").count().collect()
    assert {(r["rank"], r["count"]) for r in twice} == {(1, 2), (2, 2)}


def test_search_prunes(monkeypatch):
    """Documents that can't be among the best are not scored."""
    import numpy as np

    rng = np.random.default_rng(1)
    paths = [(np.unique(np.append(rng.integers(1, 40, 3), 0 if i < 50 else 1)).astype("int32"),) for i in range(2000)]
    paths = [(p, np.ones(len(p), np.int64)) for (p,) in paths]
    weights = np.zeros((40, 1), np.int64)
    weights[0] = 5
    best, scored = search_module._Best(1, 5), []
    offer = best.offer
    best.offer = lambda scores, items, id: (scored.append(id), offer(scores, items, id))
    search_module._Tree(paths, np.full(2000, 100), list(range(2000))).search(weights, best)
    assert [id for _, _, id in best.found[0]] == [0, 1, 2, 3, 4] and len(scored) < 200


def test_resampling_draws_the_highest_scores(spark, docs, rows, nothing):
    target = [("mon tir ñu",), ("tir tir 7",), (None,)]
    table = spark.createDataFrame(target, "text string")
    for longest in (1, 2):

        def features(text):
            w = _words(text)
            return [" ".join(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1)]

        raw, aim = (Counter(crc32(f.encode()) % 50 for text in texts for f in features(text)) for texts in ([t for _, t in rows], [t for t, in target]))
        S, T = sum(raw.values()), sum(aim.values())
        gain = [math.floor(1000 * math.log((aim[b] + 1) * (S + 50) / ((raw[b] + 1) * (T + 50)))) for b in range(50)]
        want = []
        for id, text in rows:
            weight = sum(gain[crc32(f.encode()) % 50] for f in features(text))
            draw = int(hashlib.sha256(f"2024:{'' if id is None else id}".encode()).hexdigest()[:8], 16)
            want.append([id, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None, len(_words(text))])
        long = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
        for i, w in enumerate(long[: len(long) * 30 // 100]):
            w[4] = i + 1
        found = [tuple(r) for r in resample(docs, table, percent=30, longest=longest, buckets=50).collect()]
        assert sorted(found, key=_key) == sorted((tuple(w[:5]) for w in want), key=_key)
    assert resample(nothing, table).isEmpty()
    assert resample(docs, table.limit(0)).count() == len(rows)


def test_radix_sort_ranks_like_a_sort(spark):
    rng = random.Random(2)
    keys = [(rng.choice([0, 5, 1 << 40]), rng.randrange(1 << 20)) for _ in range(500)] + [(5, 5)] * 100 + [(1, -1)]  # -1 is the greatest unsigned number
    ranked = radix_ranked(spark.createDataFrame(keys, "a long, b long").repartition(7), ["a", "b"]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(keys) + 1))
    assert [(r["a"], r["b"]) for r in ranked] == sorted(keys, key=lambda k: (k[0], k[1] % 2**64))
    same = radix_ranked(spark.createDataFrame([(1,)] * 50, "a long").repartition(7), ["a"])
    assert sorted(r["rank"] for r in same.collect()) == list(range(1, 51))


def test_license_phrases_are_found_between_any_separators(spark, docs, rows, nothing):
    # Made-up notices.
    texts = ["MIT\nLicense, MIT-license mit_license", "the Apache  License", "a" + " b" * 700_000 + " MIT License" + " c" * 700_000 + " mit license", "émit license", "mit licenses"]
    more = [(5000 + i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    found = {(r["doc_id"], r["n_words"]): r for r in scan_licenses(docs.union(spark.createDataFrame(more, SCHEMA))).collect()}
    for id, text in [*rows, *[m[:2] for m in more]]:
        words = _words(text)
        places = {(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()}
        starts = [i for i, _ in places]
        row = found[id, len(words)]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(starts), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert scan_licenses(nothing).isEmpty() and scan_licenses(docs).count() == len(rows)


@pytest.mark.parametrize(
    "text, labels, score",
    [
        ("/* SPDX-License-Identifier: (MIT AND GPL-3.0-or-later) OR Apache-2.0 */", "apache,gpl,mit", 0.9),
        ("SPDX-License-Identifier: MIT OR Apache-2.0 AND GPL-2.0-only", "apache,gpl,mit", 0.9),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only", "apache,gpl,mit", 0.4),
        ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\nint x;", "gpl", 0.6),
        ("License-Expression: Own-1.0", "other", 0.0),
        ("SPDX-License-Identifier: (MIT", "", 0.0),
        ("under the GNU Lesser General Public License", "gpl,lgpl", 0.6),
        ("licensed under CC BY-NC 4.0", "cc-by-nc", 0.1),
        ("no notice", "", 0.0),
    ],
)
def test_license_expressions(text, labels, score):
    assert licenses.scan(text.encode())[5:] == (labels, score)


def test_expressions_agree_with_python():
    """Random expressions against Python's own parser, whose `and` also binds closer than `or`."""
    rng = random.Random(4)
    names = {"mit": 0.9, "gpl": 0.4, "cc0": 1.0, "lgpl": 0.6, "agpl": 0.3}

    class Freedom(float):
        __and__ = lambda a, b: min(a, b)
        __or__ = lambda a, b: max(a, b)

    def grow(depth):
        if not depth or rng.random() < 0.2:
            return rng.choice(list(names))
        return f"({grow(depth - 1)} {rng.choice(['and', 'or'])} {grow(depth - 1)})"[slice(*rng.choice([(0, None), (1, -1)]))]

    for _ in range(200):
        text = grow(5)
        value = eval(text.replace("and", "&").replace("or", "|"), {name: Freedom(value) for name, value in names.items()})
        assert evaluate(text.encode())[1] == value
