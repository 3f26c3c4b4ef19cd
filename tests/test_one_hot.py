"""Indicators of very many categories."""

from collections import Counter

from lendscope.operators.features import one_hot_long


def test_twenty_thousand_categories(spark):
    rows = [(i, f"c{i:05d}", None if i % 3 else "x_y") for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, many string, few string")
    sample = one_hot_long(df, "id", ["many", "few"]).where("id % 5000 = 1 or value = 1").groupBy("id", "value").count().collect()
    found = {(r["id"], r["value"]): r["count"] for r in sample}
    # The first category of each column is dropped: c00000 and, as the only one, x_y.
    assert {i for i, value in found if value == 1} == set(range(1, 20_000))
    assert all(n == 1 for (_, value), n in found.items() if value == 1)
    assert Counter(n for (_, value), n in found.items() if value == 0) == {19_998: 4}


def test_columns_without_values(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, "é"), (2, None, "z"), (3, None, None)], "id long, none string, some string")
    found = sorted(tuple(r) for r in one_hot_long(df, "id", ["none", "some"], block=1).collect())
    assert found == sorted([(i, f"some_{c}", int(v == c)) for i, v in [(1, "a"), (2, "é"), (2, "z"), (3, None)] for c in ("z", "é")])
    assert one_hot_long(df.where("id < 0"), "id", ["none", "some"]).isEmpty()
