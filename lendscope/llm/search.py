"""Ranked lexical search: the best documents for each of many short texts, found in trees of term vectors."""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import materialise
from lendscope.llm.terms import word_blocks
from lendscope.operators.ranking import top_k_per_group

_ITEMS = 250  # items searched for at once, which bounds what every task has to hold
_TREE = 4096  # documents in a tree
_LEAF = 16  # a node with no more documents than this is not divided further


def _term_vectors(docs: DataFrame, id: str, text: str, terms: list[bytes]) -> DataFrame:
    """id, n (terms in the text, repeats included), and the text's terms among ``terms``, by number, with their occurrences."""
    numbers = {term: i for i, term in enumerate(terms)}

    def count(batches):
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for content in batch.column(1):
                counts: Counter = Counter()
                size = 0
                for words in word_blocks(content.as_py()):
                    size += len(words)
                    counts.update(filter(numbers.__contains__, words))
                sizes.append(size)
                found += map(numbers.__getitem__, counts)
                times += counts.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind)) for values, kind in ((found, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "times"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(f"`{id}`"), F.col(f"`{text}`").cast("binary")).mapInArrow(count, f"id {kind}, n long, terms array<int>, times array<long>")


class _Best:
    """The best documents found so far for each item, and the least score that still counts."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.found: list[list[tuple]] = [[] for _ in range(items)]
        self.floor = np.ones(items, np.int64)

    def offer(self, scores: np.ndarray, items: np.ndarray, id) -> None:
        for item in items[scores[items] >= self.floor[items]].tolist():
            insort(best := self.found[item], (-int(scores[item]), id is None, id))
            if len(best) >= self.most:
                del best[self.most :]
                self.floor[item] = -best[-1][0]


class _Tree:
    """Term vectors as paths from a root, the most frequent term first; equal beginnings are shared.

    The paths are kept in sorted order, so a node is a stretch of them that agrees on its
    first terms. ``m`` is the length measure of each document.
    """

    def __init__(self, paths: list[tuple[np.ndarray, np.ndarray]], m: np.ndarray, ids: list):
        keys = [terms.astype(">u4").tobytes() for terms, _ in paths]
        order = sorted(range(len(paths)), key=keys.__getitem__)
        self.ids, self.m = [ids[i] for i in order], m[order]
        self.terms, self.times = (np.concatenate([paths[i][part] for i in order]) for part in (0, 1))
        self.ends = np.append(0, np.cumsum([len(paths[i][0]) for i in order]))

    def _children(self, low: int, high: int, depth: int) -> Iterator[tuple[int, int, int]]:
        """The nodes below that of documents low to high, which agree on their first ``depth`` terms."""
        first, last = (self.terms[self.ends[i] : self.ends[i + 1]] for i in (low, high - 1))
        shared = min(len(first), len(last))
        differing = np.flatnonzero(first[depth:shared] != last[depth:shared])
        depth = depth + int(differing[0]) if len(differing) else shared
        if depth == len(last):  # all paths are the same
            for start in range(low, high, _LEAF):
                yield start, min(start + _LEAF, high), depth
            return
        at = self.ends[low:high] + depth
        here = at < self.ends[low + 1 : high + 1]
        following = np.where(here, self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        cuts = [low, *(np.flatnonzero(np.diff(following)) + 1 + low).tolist(), high]
        for start, end in zip(cuts, cuts[1:]):
            yield start, end, depth

    def search(self, weights: np.ndarray, best: _Best) -> None:
        """Offer ``best`` every document that may be among the best of an item (a column of ``weights``).

        Depth-first branch and bound: no document below a node scores more than one that had,
        of each term, the most occurrences there, and the least length measure. Items for which
        that is too little leave the search at that node.
        """
        stack = [(0, len(self.ids), 0, np.arange(weights.shape[1]))]
        while stack:
            low, high, depth, items = stack.pop()
            terms, times = (values[self.ends[low] : self.ends[high]] for values in (self.terms, self.times))
            if high - low > 1:
                most = np.zeros(len(weights), np.int64)
                np.maximum.at(most, terms, times)
                present = np.flatnonzero(most)
                bound = _worth(most[present], self.m[low:high].min()) @ weights[present]
                items = items[bound[items] >= best.floor[items]]
                if not len(items):
                    continue
            if high - low > _LEAF:
                stack += [(*node, items) for node in self._children(low, high, depth)]
                continue
            for doc in range(low, high):
                own = slice(self.ends[doc], self.ends[doc + 1])
                scores = _worth(self.times[own], self.m[doc]) @ weights[self.terms[own]]
                best.offer(scores, items, self.ids[doc])


def _worth(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term is worth to a document in which it occurs so many times, for a term of weight 1."""
    return 1_000_000_000 * times // (1000 * times + 12 * m)


def _best_of_tasks(vectors: DataFrame, place: np.ndarray, weights: list[tuple[int, int, int]], shape: tuple[int, int], totals: tuple[int, int], most: int) -> DataFrame:
    """(item, id, score): the best documents of every task for each item.

    ``place`` has each term's place by frequency, ``weights`` (place, item, weight) of the
    terms of every item, ``totals`` the number of documents and of their terms.
    """

    def search(batches):
        matrix = np.zeros(shape, np.int64)
        for term, item, weight in weights:
            matrix[term, item] = weight
        best, waiting, kind = _Best(shape[1], most), {}, pa.null()

        def grow(rows: list) -> None:
            ids, sizes, paths = zip(*rows)
            _Tree(paths, 75 + 25 * np.array(sizes, np.int64) * totals[0] // totals[1], ids).search(matrix, best)

        for batch in batches:
            kind = batch.column(0).type
            for id, n, terms, times in zip(*(column.to_pylist() for column in batch.columns[:2]), *batch.columns[2:]):
                if len(terms.values):
                    path = place[terms.values.to_numpy()]
                    order = np.argsort(path)
                    # Documents of like length share a tree: its bounds are closer then.
                    tree = waiting.setdefault(n.bit_length(), [])
                    tree.append((id, n, (path[order], times.values.to_numpy()[order])))
                    if len(tree) == _TREE:
                        grow(waiting.pop(n.bit_length()))
        for rows in waiting.values():
            grow(rows)
        found = [(item, id, -score) for item, rows in enumerate(best.found) for score, _, id in rows]
        items, ids, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), pa.array(ids, kind), pa.array(scores, pa.int64())], ["item", "id", "score"])

    return vectors.mapInArrow(search, f"item int, id {vectors.schema['id'].dataType.simpleString()}, score long")


def _search_block(docs: DataFrame, id: str, text: str, items: DataFrame, most: int) -> DataFrame:
    """item_id, rank, id, score for a bounded block of items."""
    rows = items.collect()
    counts = [Counter(word for words in word_blocks(row["text"]) for word in words) for row in rows]
    terms = sorted(set().union(*counts))
    vectors = materialise(_term_vectors(docs, id, text, terms), "term_vectors")
    totals = vectors.agg(F.count_if(F.col("n") > 0).alias("N"), F.coalesce(F.sum("n"), F.lit(0)).alias("L")).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(F.lit(1000.0) * F.log(F.lit(float(2 * totals["N"] + 2)) / (2.0 * F.col("df") + 1.0)))
    known = held.select("term", weight.alias("weight")).orderBy(F.desc("df"), "term").collect()  # one row for each term of the items at most
    place = np.zeros(len(terms), np.int32)
    place[[row["term"] for row in known]] = np.arange(len(known))
    at = {terms[row["term"]]: (i, row["weight"]) for i, row in enumerate(known)}
    weights = [(at[term][0], item, n * at[term][1]) for item, count in enumerate(counts) for term, n in count.items() if term in at]
    best = _best_of_tasks(vectors, place, weights, (len(known), len(rows)), (totals["N"], totals["L"]), most)
    ranked = top_k_per_group(best, ["item"], [F.desc("score"), F.asc_nulls_last("id")], most)
    named = F.element_at(F.array(*[F.lit(row["item"]) for row in rows]), F.col("item") + 1)
    return ranked.select(named.alias("item"), "rank", "id", "score")


def search(
    docs: DataFrame, items: DataFrame, most: int = 20, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``most`` highest-scoring documents of ``docs`` for the text of every row of ``items``.

    A document scores, for each term of an item, more with the term's occurrences, its rarity
    and the document's shortness, all in whole numbers (BM25 with k = 1.2 and b = 0.25). Only the
    terms of the items are kept of a document. Each task grows trees of these vectors and
    searches them by branch and bound, so that it passes on ``most`` documents for each item
    at most. Items are taken ``_ITEMS`` at a time, documents always in full.

    Returns the item's id, rank (from 1), the document's id and its score, if above 0; ties go
    to the smaller id, missing ids last. Null and empty texts match nothing and count as no
    document. Repeated documents are ranked each; so are repeated items, as items of their own.
    """
    rows = materialise(items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{item_text}`").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row")), "items")
    blocks = max(1, -(-rows.count() // _ITEMS))
    block = F.pmod(F.xxhash64("row"), F.lit(blocks))
    found = [_search_block(docs, id, text, rows.where(block == i), most) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found).select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")
