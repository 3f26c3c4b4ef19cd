"""Rings of linked applications and joins with uneven keys, against row-by-row calculations."""

import random
import re
from collections import Counter, defaultdict

from lendscope.operators.joins import connected, join_unique
from lendscope.operators.rings import application_rings
from lendscope.plans import applications as A
from lendscope.sources import read_applications

from compare import assert_same_rows, rows_of_spark


def _roots(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    return {x: find(x) for x in list(parent)}


def _rings(apps):
    """(application_id, ring_id, ring_size, pans, mobiles) of (application_id, pan, mobile) rows."""
    keys = {}
    for id, pan, mobile in apps:
        pan = re.sub(r"^\s+|\s+$", "", pan or "").upper()
        digits = re.sub("[^0-9]", "", mobile or "")
        keys[id] = ([("pan", pan)] if pan else []) + ([("mobile", digits[-10:])] if len(digits) >= 10 else [])
    roots = _roots([(("id", id), key) for id, found in keys.items() for key in found or [("id", id)]])
    members, kinds = defaultdict(list), Counter((root, node[0]) for node, root in roots.items())
    for id in keys:
        members[roots["id", id]].append(id)
    return [(id, min(ids), len(ids), kinds[root, "pan"], kinds[root, "mobile"]) for root, ids in members.items() for id in ids]


def test_rings_of_odd_applications(spark):
    # Made-up applications: a chain of shared PANs and numbers, spellings of both, and some without either.
    chain = [(i, f"CHAIN{(i + 1) // 2}", f"+91 90000-{i // 2:05d}") for i in range(60)]
    odd = [(100, " aaapa1111a\n", None), (101, "AAAPA1111A", "0/919876543210"), (102, None, "98765 43210"), (103, "", "12345"), (104, "  ", None), (105, None, "٩٨٧٦٥٤٣٢١٠"), (106, "9876543210", None)]
    busy = [(1000 + i, "BUSYX0000X", f"{7000000000 + i}") for i in range(1500)]
    apps = chain + odd + busy
    found = rows_of_spark(application_rings(spark.createDataFrame(apps, "application_id long, pan string, mobile string").repartition(5)))
    assert_same_rows(found, _rings(apps))
    assert {r[2] for r in found} == {1, 3, 60, 1500}
    assert application_rings(spark.createDataFrame([], "application_id long, pan string, mobile string")).isEmpty()


def test_linked_applications_of_the_feed(spark, small_dir):
    apps = {r["application_id"]: tuple(r) for r in read_applications(spark, small_dir).select("application_id", "pan", "mobile").collect()}
    assert_same_rows(rows_of_spark(A.linked_applications(spark, small_dir)), _rings(apps.values()))


def test_connected_nodes_share_a_root(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(3000), draw.randrange(3000)) for _ in range(1400)] + [(5000, 5000 + i) for i in range(900)]
    want, found = _roots((a, b) for a, b in edges if a != b), dict(rows_of_spark(connected(spark.createDataFrame(edges, "a long, b long"))))
    assert found.keys() == want.keys()
    assert len(set(found.values())) == len(set(want.values())) == len({(found[x], want[x]) for x in want})


def test_a_key_on_most_rows_is_joined_like_any_other(spark):
    rows = [(i, 7 if i % 3 else i) for i in range(6000)]
    names = {k: f"name {k}" for k in range(0, 6000, 2)} | {7: "hot"}
    found = join_unique(spark.createDataFrame(rows, "id long, k long"), spark.createDataFrame(list(names.items()), "k long, name string"), "k")
    assert_same_rows(rows_of_spark(found.select("id", "name")), [(i, names.get(k)) for i, k in rows])
