"""Document fingerprints: invertible Bloom lookup tables of paragraph digests.

Every paragraph digest is added to three cells of a small table: a cell holds how
many digests it has, their sum, and the sum of their check values. Subtracting the
tables of two versions cancels what they share. Cells left with a single digest
give it away; taking it out of its other cells frees more of them (peeling). If
the difference is too large for the table, both versions are sketched anew at
twice the size.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.rolling import mix, text_buffer
from lendscope.llm.shingles import word_hashes

SMALLEST = 8  # cells in each of the three parts of a fingerprint
_LONGEST = 64  # words of a paragraph that are digested together
_ODD = np.multiply.accumulate(np.full(_LONGEST, 0x9FB21C651E98DF25, np.uint64))


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of each text's paragraphs and the text each belongs to.

    Long paragraphs are cut after words chosen by their hash, about every 16 words,
    and after 64 words at the latest, so that an edit changes few digests. The nth
    copy of a paragraph in a text has a digest of its own.
    """
    data, offsets = text_buffer(pa.array(texts, pa.large_string()))
    hashes, counts, start = word_hashes(data, offsets)
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    line = np.cumsum(data == 10)[start]
    cut = np.append(True, (text[1:] != text[:-1]) | (line[1:] != line[:-1]) | (hashes[:-1] % np.uint64(16) == 0))
    place = np.arange(len(hashes))
    cut |= (place - np.maximum.accumulate(np.where(cut, place, 0))) % _LONGEST == 0
    first = np.flatnonzero(cut)
    within = place - np.repeat(first, np.diff(np.append(first, len(hashes))))
    digests, text = mix(np.add.reduceat(mix(hashes) * _ODD[within], first)), text[first]
    order = np.lexsort((digests, text))
    new = np.append(True, (digests[order][1:] != digests[order][:-1]) | (text[order][1:] != text[order][:-1]))
    place = np.arange(len(order))
    return mix(digests[order] + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)), text[order]


def _cells(digests: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """The three cells of each digest in tables of 3 x size cells that lie one after another."""
    return np.stack([(3 * text + part) * size + (mix(digests + np.uint64(part + 1)) % np.uint64(size)).astype(np.int64) for part in range(3)])


def _add(table: np.ndarray, digests: np.ndarray, text: np.ndarray, size: int, sign: np.ndarray) -> None:
    values = sign.astype(np.int64).view(np.uint64)
    for cells in _cells(digests, text, size):
        for row, x in zip(table, (values, digests * values, mix(~digests) * values)):
            np.add.at(row, cells, x)


def sketch(digests: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """For each text a table of 3 x size cells: numbers of digests, their sums, and sums of check values."""
    table = np.zeros((3, texts * 3 * size), np.uint64)
    _add(table, digests, text, size, np.ones(len(digests)))
    return table


def peel(table: np.ndarray, texts: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what the subtracted tables hold: digests, their texts, their signs, and which texts are complete."""
    table, found = table.copy(), []
    while True:
        sign = table[0].view(np.int64)
        single = np.flatnonzero(np.abs(sign) == 1)
        signs = sign[single]
        digests = table[1][single] * signs.view(np.uint64)
        pure = table[2][single] * signs.view(np.uint64) == mix(~digests)
        if not pure.any():
            break
        rows = np.unique(np.rec.fromarrays([single[pure] // (3 * size), digests[pure], signs[pure]]))
        found.append((rows.f1, rows.f0, rows.f2))
        _add(table, rows.f1.copy(), rows.f0.copy(), size, -rows.f2)
    complete = ~table.any(axis=0).reshape(texts, -1).any(axis=1)
    digests, text, signs = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))
    return digests, text, signs, complete


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """For each pair of texts, the paragraphs they share over all they have; 1 for two texts without words."""
    sizes = [np.bincount(x[1], minlength=texts) for x in (a, b)]
    only_a, open_, size = np.zeros(texts, int), np.arange(texts), SMALLEST
    while len(open_):
        tables = []
        for digests, text in (a, b):
            at = np.searchsorted(open_, text)
            here = (at < len(open_)) & (open_[np.minimum(at, len(open_) - 1)] == text)
            tables.append(sketch(digests[here], at[here], len(open_), size))
        _, text, signs, complete = peel(tables[0] - tables[1], len(open_), size)
        only_a[open_[complete]] = np.bincount(text[signs > 0], minlength=len(open_))[complete]
        open_, size = open_[~complete], size * 2
    shared = sizes[0] - only_a
    total = sizes[0] + sizes[1] - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 1.0)


def fingerprints(paragraphs: tuple[np.ndarray, np.ndarray], texts: int) -> list[str]:
    """The smallest table of each text as a string."""
    counts, sums, checks = sketch(*paragraphs, texts, SMALLEST).reshape(3, texts, -1)
    return [base64.b64encode(n.astype("<u4").tobytes() + s.astype("<u8").tobytes() + c.astype("<u4").tobytes()).decode() for n, s, c in zip(counts, sums, checks)]


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(rows: list[tuple], id: str, kind: pa.DataType) -> pa.RecordBatch:
    """Fingerprints of all rows (id, text) but the last, which is the last one's successor."""
    texts = [text for _, text in rows]
    changed = [edited(*pair) for pair in zip(texts, texts[1:])]
    n = len(changed)
    digests, text = paragraph_digests(texts)
    own, following, new = (digests[text < n], text[text < n]), (digests[text > 0], text[text > 0] - 1), paragraph_digests(changed)
    columns = {
        id: pa.array([key for key, _ in rows[:-1]], kind),
        "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in changed]),
        "fingerprint": pa.array(fingerprints(own, n)),
        "edited_fingerprint": pa.array(fingerprints(new, n)),
        "near_edited": pa.array(likeness(own, new, n)),
        "near_next": pa.array(likeness(own, following, n)),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def compare_versions(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare both and its successor.

    The edited version has its last half replaced by the beginning of the next document
    in ascending order of the id; the first one follows the last. Returns the id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null texts are
    empty; a null id comes first; documents with the same id follow each other in the order
    of a hash of their texts; a single document is its own successor.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * partitions
    ids = docs.agg(F.min(id).alias("first"), F.percentile_approx(id, [i / ranges for i in range(ranges)], 100 * ranges).alias("starts"), F.count_if(F.col(id).isNull()).alias("nulls")).first()
    starts = np.unique(np.array(ids["starts"] or [0]))
    starts[0] = ids["first"] if ids["first"] is not None else 0
    first, last = (None if ids["nulls"] else ids["first"]), len(starts) - 1

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        """A document's range, and the range before it if the document opens its own."""
        values = keys.fillna(starts[0]).to_numpy(starts.dtype)
        at = np.searchsorted(starts, values, side="right") - 1
        opens = (starts[at] == values) & (at > 0)
        leads = keys.isna() if first is None else keys == first
        return pd.Series([[r, *([r - 1] if o else []), *([last + 1] if f else [])] for r, o, f in zip(at.tolist(), opens, leads)])

    kind = docs.schema[id].dataType
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    own = F.col("places")[0]
    dealt = rows.withColumn("places", ranges_of("id")).withColumn("own", own).withColumn("range", F.explode("places"))
    # The very first document is marked one past the last range, which it closes.
    dealt = dealt.withColumns({"after": F.col("range") != F.col("own"), "range": F.least("range", F.lit(last))}).drop("places", "own")
    placed = dealt.repartition(partitions, "range").sortWithinPartitions("range", "after", "id", F.xxhash64("text"))

    def compare(batches):
        held, range_, done = [], None, False
        arrow = None
        for batch in batches:
            arrow = batch.schema.field("id").type
            for key, value, here, after in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "range", "after"))):
                if here != range_:
                    held, range_, done = [], here, False
                if done:
                    continue
                held.append((key, value))
                done = after
                if len(held) > 1 and (after or len(held) > 300):
                    yield _compare(held, id, arrow)
                    held = held[-1:]

    return placed.select("id", "text", "range", "after").mapInArrow(
        compare, f"`{id}` {kind.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
