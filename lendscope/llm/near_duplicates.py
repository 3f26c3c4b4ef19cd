"""Groups of near-duplicate documents: weighted MinHash over TF-IDF shingles, banded and verified.

1. A document's shingles of five words weigh their count times the inverse document
   frequency, taken from a table of hashed shingles of fixed size.
2. Improved consistent weighted sampling draws samples from the weighted shingles; two
   documents share a sample with a probability equal to their weighted Jaccard similarity.
3. Samples form bands; texts that share a band are candidates. First only neighbours are
   compared, in the order of their other samples. This joins most of a large group at a
   cost that grows with the documents.
4. Then every text is compared with all texts of its bands that are not yet in its group,
   block against block, so that a band of any size is spread over many tasks.
5. The weighted Jaccard similarity of the shingles decides. Groups are the connected
   components of the links.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.components import components
from lendscope.llm.rolling import mix
from lendscope.llm.shingles import shingle_hashes
from lendscope.llm.tables import materialise

SHINGLE = 5
BANDS, ROWS = 16, 3
_BUCKETS = 1 << 16  # entries of the document-frequency table
_AT_ONCE = 1 << 12  # shingles sampled at once
_BLOCK_SHINGLES = 1 << 21  # shingles of the texts that are compared as one block
_COLUMNS = 1 << 11  # shared shingles compared at once
_CELLS = "array<struct<cell: bigint, open: boolean>>"
_NIBBLES = np.uint64(0x1111111111111111)
_ALIKE = 8  # of 16 further samples that candidates share; at a similarity of 0.8 about 13 do

# The 16 samples after each band's own, and where their lowest four bits go in a row's place.
_OTHERS = (np.arange(1, BANDS + 1)[:, None] * ROWS + np.arange(16)) % (BANDS * ROWS)
_SHIFTS = np.arange(60, -4, -4, dtype=np.uint64)

_random = np.random.default_rng(20)
_MULTIPLIERS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GAMMA = _random.gamma(2, 1, 1 << 12).astype(np.float32)
_LOG_GAMMA = np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample of the distinct ``hashes`` for every multiplier."""
    best = np.full(len(_MULTIPLIERS), np.inf, np.float32)
    samples = np.zeros(len(_MULTIPLIERS), np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    for low in range(0, len(hashes), _AT_ONCE):
        some = hashes[low : low + _AT_ONCE]
        bits = (some * _MULTIPLIERS[:, None] >> np.uint64(8)).view(np.int64)
        r = _GAMMA.take(bits >> 44)
        beta = (bits & 0xFFFFF).astype(np.float32) * np.float32(2**-20)
        t = np.floor(log_weights[low : low + _AT_ONCE] / r + beta)
        rank = _LOG_GAMMA.take((bits >> 28) & 0xFFFF) - r * (t - beta + 1)
        at = rank.argmin(axis=1)
        line = np.arange(len(at))
        better = rank[line, at] < best
        best = np.where(better, rank[line, at], best)
        samples = np.where(better, mix(some[at] + t[line, at].astype(np.int64).view(np.uint64)), samples)
    return samples


def document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """How many documents hold a shingle of each hash bucket; a fixed number of buckets for any corpus."""

    def count(batches):
        total = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            hashes, starts = shingle_hashes(batch.column(0), SHINGLE)
            buckets = (hashes % np.uint64(_BUCKETS)).astype(np.int64)
            for low, high in zip(starts[:-1], starts[1:]):
                # Fancy assignment adds one for a bucket however often a text names it.
                total[buckets[low:high]] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = docs.select(F.col(f"`{text}`")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    table = np.ones(_BUCKETS, np.int64)
    for row in rows:
        table[row["bucket"]] = row["n"]
    return table


def _weights(hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return counts * idf[(hashes % np.uint64(_BUCKETS)).astype(np.int64)]


def _signatures(idf):
    """(id, content, bands, order): a digest of the text, its band keys, and its place within each band."""

    def sign(batches):
        for batch in batches:
            ids, column = batch.column("id"), batch.column("text")
            hashes, starts = shingle_hashes(column, SHINGLE)
            bands = np.zeros((len(ids), BANDS), np.int64)
            order = np.zeros((len(ids), BANDS), np.int64)
            content = []
            for i, text in enumerate(column):
                mine = hashes[starts[i] : starts[i + 1]]
                content.append(hashlib.md5(text.as_buffer() if len(mine) else b"", usedforsecurity=False).digest())
                if len(mine):
                    distinct, counts = np.unique(mine, return_counts=True)
                    samples = weighted_samples(distinct, _weights(distinct, counts, idf.value))
                    key = np.arange(BANDS, dtype=np.uint64)
                    for row in samples.reshape(BANDS, ROWS).T:
                        key = (key ^ row) * np.uint64(0x9FB21C651E98DF25)
                    key = mix(key)
                    place = np.bitwise_or.reduce((samples & np.uint64(15))[_OTHERS] << _SHIFTS, axis=1)
                    bands[i], order[i] = key.view(np.int64), place.view(np.int64)
            lists = [pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * BANDS, x.ravel()) for x in (bands, order)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(content, pa.binary()), pa.array(np.diff(starts)), *lists], ["id", "content", "n", "bands", "places"])

    return sign


def _neighbours(batches):
    """Candidates among neighbouring rows of one band; b is null in the first and last row of a partition."""
    from pyspark import TaskContext

    part, last = TaskContext.get().partitionId(), None
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("key", pa.int64()), ("place", pa.int64()), ("part", pa.int32())])
    for batch in batches:
        if not batch.num_rows:
            continue
        edge = [] if last is not None else [batch.slice(0, 1)]
        table = pa.Table.from_batches([*([last] if last is not None else []), batch]).combine_chunks()
        key, place = (table.column(c).to_numpy() for c in ("key", "place"))
        differ = (place[1:] ^ place[:-1]).view(np.uint64)
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        found = np.flatnonzero((key[1:] == key[:-1]) & (np.bitwise_count(differ & _NIBBLES) <= 16 - _ALIKE))
        nodes = table.column("node")
        a, b = nodes.take(pa.array(found)).combine_chunks(), nodes.take(pa.array(found + 1)).combine_chunks()
        none = pa.nulls(len(found), pa.int64())
        yield pa.RecordBatch.from_arrays([a, b, none, none, pa.nulls(len(found), pa.int32())], schema=schema)
        last = batch.slice(batch.num_rows - 1, 1)
        for row in edge:
            yield pa.RecordBatch.from_arrays([row.column("node"), pa.nulls(1, pa.binary()), row.column("key"), row.column("place"), pa.array([2 * part], pa.int32())], schema=schema)
    if last is not None:
        yield pa.RecordBatch.from_arrays([last.column("node"), pa.nulls(1, pa.binary()), last.column("key"), last.column("place"), pa.array([2 * part + 1], pa.int32())], schema=schema)


def _shared_bands(signed: DataFrame) -> DataFrame:
    """(key, node, place, n) of every band that two texts or more have; each text stands for all its copies."""
    texts = signed.where("n > 0").groupBy("content").agg(F.first("bands").alias("bands"), F.first("places").alias("places"), F.first("n").alias("n"))
    rows = texts.select(F.col("content").alias("node"), "n", F.explode(F.arrays_zip("bands", "places")).alias("x"))
    rows = materialise(rows.select(F.col("x.bands").alias("key"), "node", F.col("x.places").alias("place"), "n"), "bands")
    return rows.join(rows.groupBy("key").count().where("count > 1").select("key"), "key")


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of neighbours within a band."""
    rows = rows.select("node", "key", "place")
    order = ["key", "place", "node"]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = materialise(
        rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a binary, b binary, key long, place long, part int"), "neighbours"
    )
    # Rows that a partition's border parts: at most two for each partition.
    after = Window.partitionBy("key").orderBy("part")
    borders = near.where("b is null").withColumn("b", F.lead("a").over(after)).where("b is not null")
    pairs = near.where("b is not null").select("a", "b").union(borders.select("a", "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def _features(batches):
    """A text's shingles as one sorted run of 32-bit hashes."""
    for batch in batches:
        hashes, starts = shingle_hashes(batch.column("text"), SHINGLE)
        short = hashes.astype(np.uint32)
        found = [np.sort(short[low:high]).tobytes() for low, high in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])


def weighted_jaccard(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Similarity of two sorted runs of shingle hashes: sum of lesser weights over sum of greater ones."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = _weights(x[i], np.minimum(n[i], m[j]), idf).sum()
    total = _weights(x, n, idf).sum() + _weights(y, m, idf).sum() - shared
    return float(shared / total) if total else 1.0


def _verify(idf, threshold: float):
    def verify(batches):
        for batch in batches:
            runs = zip(batch.column("x"), batch.column("y"))
            similar = [weighted_jaccard(*(np.frombuffer(v.as_buffer(), np.uint32) for v in pair), idf.value) >= threshold for pair in runs]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return verify


def _cells(rows: DataFrame) -> DataFrame:
    """(cell, open, node, root): which texts to compare so that all pairs of a band with different roots meet.

    The texts outside a band's largest group are open: in a cell, each of them meets all
    texts. Both the open texts and all texts are dealt into blocks, a cell for each pair of
    blocks. A block grows with the root of the band's size, and holds fewer of longer texts.
    """
    groups = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
    bands = groups.groupBy("key").agg(F.sum("texts").alias("texts"), F.max("texts").alias("most"), F.max_by("root", F.struct("texts", "root")).alias("largest"), F.sum("n").alias("n"), F.bit_xor("members").alias("members"))
    # Bands with the same texts are compared once.
    bands = bands.where("texts > most").groupBy("members", "texts", "most", "largest", "n").agg(F.min("key").alias("key"))
    block = F.greatest(F.lit(1.0), F.least(256 + 4 * F.sqrt("texts"), _BLOCK_SHINGLES * F.col("texts") / F.col("n")))
    bands = materialise(bands.select("key", "largest", F.ceil(F.col("texts") / block).alias("blocks"), F.ceil((F.col("texts") - F.col("most")) / block).alias("open_blocks")), "open_bands")
    among_all, among_open = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node", F.lit(1)), "open_blocks")

    def cells(count: str, place, open: bool) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), lambda i: F.struct(F.xxhash64("key", *place(i)).alias("cell"), F.lit(open).alias("open")))

    met = cells("open_blocks", lambda i: (i, among_all), False)
    meets = F.when(F.col("root") != F.col("largest"), cells("blocks", lambda i: (among_open, i), True))
    placed = rows.join(bands, "key").select("node", "root", F.explode(F.concat(met, F.coalesce(meets, F.array().cast(_CELLS)))).alias("x"))
    return placed.select("x.cell", "x.open", "node", "root")


def shared_weights(a: list[np.ndarray], b: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """The sum of lesser weights of every text of ``a`` with every one of ``b``, all sorted runs of shingle hashes."""

    def entries(runs):
        # A shingle's second, third ... time in a text is an entry of its own: shared entries then count the lesser number.
        run, text = np.concatenate(runs).astype(np.uint64), np.repeat(np.arange(len(runs)), [len(x) for x in runs])
        first = np.append(True, (run[1:] != run[:-1]) | (text[1:] != text[:-1]))
        at = np.arange(len(run))
        return run << np.uint64(32) | (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64), text

    (x, i), (y, j) = entries(a), entries(b)
    both = np.intersect1d(x, y)
    weights = _weights(both >> np.uint64(32), 1, idf)
    total = np.zeros((len(a), len(b)))

    def places(values, text):
        column = np.minimum(np.searchsorted(both, values), max(0, len(both) - 1))
        found = np.flatnonzero(both[column] == values) if len(both) else np.empty(0, np.int64)
        found = found[np.argsort(column[found], kind="stable")]
        return column[found], text[found]

    (x, i), (y, j) = places(x, i), places(y, j)
    for low in range(0, len(both), _COLUMNS):
        sides = []
        for column, text, n in ((x, i, len(a)), (y, j, len(b))):
            some = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
            side = np.zeros((n, min(_COLUMNS, len(both) - low)))
            side[text[some], column[some] - low] = 1
            sides.append(side)
        total += (sides[0] * weights[low : low + _COLUMNS]) @ sides[1].T
    return total


def _links(cell: pa.Table, idf: np.ndarray, threshold: float) -> list[tuple[bytes, bytes]]:
    """Pairs of roots that similar texts of one cell join; no more than connect them."""
    names = cell.column("root").combine_chunks().dictionary_encode()
    root, names = names.indices.to_numpy(), names.dictionary.to_pylist()
    is_open = cell.column("open").to_numpy()
    runs = [np.frombuffer(x.as_buffer(), np.uint32) for x in cell.column("shingles")]
    weight = np.array([_weights(x, 1, idf).sum() for x in runs])
    left, right = np.flatnonzero(is_open), np.flatnonzero(~is_open)
    if not len(left) or not len(right):
        return []
    shared = shared_weights([runs[i] for i in left], [runs[i] for i in right], idf)
    similar = shared >= threshold * (weight[left][:, None] + weight[right] - shared)
    i, j = np.nonzero(similar & (root[left][:, None] != root[right]))
    leader, links = list(range(len(names))), []

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for pair in np.unique(root[left][i].astype(np.int64) * len(names) + root[right][j]).tolist():
        a, b = map(lead, divmod(pair, len(names)))
        if a != b:
            leader[a] = b
            links.append((names[a], names[b]))
    return links


def _compare(idf, threshold: float):
    """Links (a, b) between roots from rows sorted by cell."""

    def compare(batches):
        held: list[pa.RecordBatch] = []  # the parts of one cell, which can span batches

        def links():
            found = _links(pa.Table.from_batches(held), idf.value, threshold)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["a", "b"])

        last = None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low == high:
                    continue
                if held and cells[low] != last:
                    yield from links()
                    held.clear()
                held.append(batch.slice(low, high - low))
                last = cells[low]
        if held:
            yield from links()

    return compare


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: its id, group_id (the least id of its group) and group_size.

    Documents whose weighted Jaccard similarity is at least ``threshold`` are linked, and
    linked documents form a group. Equal texts are always in one group; so are all texts
    without words, null ones included. Texts of fewer than five words are one shingle.
    """
    spark = docs.sparkSession
    table = document_frequencies(docs, text)
    narrow = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    n = docs.count()
    idf = spark.sparkContext.broadcast(np.log1p(n / table))
    kind = docs.schema[id].dataType.simpleString()
    signed = materialise(narrow.mapInArrow(_signatures(idf), f"id {kind}, content binary, n long, bands array<long>, places array<long>"), "signatures")

    shared = materialise(_shared_bands(signed), "shared_bands")
    # One document stands for all copies of a text.
    first = signed.groupBy(F.col("content").alias("node")).agg(F.min("id").alias("first")).join(shared.select("node").distinct(), "node")
    needed = narrow.join(first.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("first"))).where(F.unhex(F.md5("text")) == F.col("node")).select("node", "text")
    features = materialise(needed.mapInArrow(_features, "node binary, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles")), "features")

    pairs = materialise(_candidates(shared), "candidates")
    both = pairs.join(features.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(features.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    roots = materialise(components(both.mapInArrow(_verify(idf, threshold), "a binary, b binary")), "roots")

    rows = materialise(shared.join(roots, "node", "left").select("key", "node", "n", F.coalesce("root", "node").alias("root")), "rooted_bands")
    cells = _cells(rows).join(features, "node").select("cell", "open", "root", "shingles").repartition("cell").sortWithinPartitions("cell")
    joined = components(cells.mapInArrow(_compare(idf, threshold), "a binary, b binary")).select(F.col("node").alias("root"), F.col("root").alias("top"))
    roots = rows.select("node", "root").distinct().join(joined, "root", "left").select("node", F.coalesce("top", "root").alias("root"))

    members = materialise(
        signed.select("id", F.col("content").alias("node")).join(roots, "node", "left").select("id", F.coalesce("root", "node").alias("root")), "members"
    )
    groups = materialise(members.groupBy("root").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    return members.join(groups, "root").select(F.col("id").alias(id), "group_id", "group_size")
