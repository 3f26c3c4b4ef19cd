"""Removal of text that repeats, by a depth-limited radix sort of all suffixes.

Two suffixes share a repeated passage when they agree on their first ``length``
bytes, so suffixes are told apart by that many bytes and no further. They are
dealt into groups digit by digit, the most significant first, and a suffix that
is alone in its group is dropped before the next pass:

1. The first digit is the passage's anchor: of all its substrings of half the
   length, the one with the least hash. Neighbouring suffixes nearly always have
   the same anchor, so one row stands for a run of about a hundred suffixes.
2. The second digit is all the text that such a run covers. Runs that agree on
   it are repeated whole.
3. Runs that share an anchor but differ elsewhere are opened, and their suffixes
   are compared one by one on the whole ``length`` bytes.

Groups of two or more after the last pass are exactly the repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from lendscope.llm.rolling import SubstringHashes, sliding_min, text_buffer
from lendscope.llm.tables import materialise, whole_row

_BLOCK = 1 << 18  # suffixes hashed at once, which bounds memory for texts of any length
_PLACE = np.uint64((1 << 24) - 1)
_RUNS = "key long, anchor long, passage long, start long, n long"


def _valid_starts(offsets: np.ndarray, low: int, high: int, length: int) -> np.ndarray:
    """Which byte positions in [low, high) start a passage that ends within its text."""
    steps = np.zeros(high - low + 1, np.int32)
    begin, end = np.clip(offsets[:-1], low, high), np.clip(offsets[1:] - length + 1, low, high)
    some = end > begin
    np.add.at(steps, begin[some] - low, 1)
    np.add.at(steps, end[some] - low, -1)
    return np.cumsum(steps[:-1]) > 0


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """(text's index, anchor, passage, start in the text, suffixes) of each run of suffixes."""
    k = length // 2
    for low in range(0, len(data), _BLOCK):
        high = min(len(data), low + _BLOCK)
        valid = _valid_starts(offsets, low, high, length)
        if not valid.any():
            continue
        block = data[low : high + length]
        hashes = SubstringHashes(block)
        grams = hashes.of_length(k)
        places = np.arange(len(grams), dtype=np.uint64)
        least = sliding_min((grams & ~_PLACE) | places, length - k + 1)
        valid = valid[: len(least)]
        place = (least[: len(valid)] & _PLACE).astype(np.int64)
        fresh = valid.copy()
        fresh[1:] &= ~valid[:-1] | (place[1:] != place[:-1])
        start = np.flatnonzero(fresh)
        ends = np.flatnonzero(valid & ~np.append(valid[1:] & ~fresh[1:], False))
        n = ends - start + 1
        passage = hashes.of(start, start + n - 1 + length)
        text = np.searchsorted(offsets, start + low, side="right") - 1
        yield text, grams[place[start]].view(np.int64), passage.view(np.int64), start + low - offsets[text], n


def _find_runs(length: int):
    def find(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for text, *found in _runs(data, offsets, length):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[text], *found)], ["key", "anchor", "passage", "start", "n"])

    return find


def _open_runs(length: int):
    """The single suffixes of a text's runs, with the hash of their first ``length`` bytes."""

    def find(batches):
        for batch in batches:
            keys, texts, runs = batch.column("key").to_pylist(), batch.column("text"), batch.column("runs").to_pylist()
            for i, key in enumerate(keys):
                data, _ = text_buffer(texts.slice(i, 1))
                for run in runs[i]:
                    first, n = run["start"], run["n"]
                    suffixes = SubstringHashes(data[first : first + n - 1 + length]).of_length(length).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, key)), pa.array(np.full(n, run["anchor"])), pa.array(suffixes), pa.array(np.arange(first, first + n))],
                        ["key", "anchor", "passage", "start"],
                    )

    return find


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """(key, spans): the runs of suffixes of each text whose first ``length`` bytes occur elsewhere.

    ``keyed`` has columns key and text. A span (start, n) says that the passages
    starting at bytes start .. start + n - 1 are repeated.
    """
    runs = keyed.mapInArrow(_find_runs(length), _RUNS)
    anchors = materialise(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    shared = materialise(runs.join(anchors, "anchor"), "shared_runs")

    passages = materialise(
        shared.groupBy("anchor", "passage").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "n")).alias("first")), "passages"
    )
    whole = shared.join(passages.where("copies > 1").select("anchor", "passage"), ["anchor", "passage"]).select("key", "start", "n")

    # An anchor with different passages around it: one run for each passage is opened.
    mixed = materialise(passages.groupBy("anchor").count().where("count > 1").select("anchor"), "mixed_anchors")
    opened = passages.join(mixed, "anchor").select("first.*", "anchor").groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    suffixes = materialise(
        keyed.join(opened.hint("shuffle_hash"), "key").select("key", "text", "runs").mapInArrow(_open_runs(length), "key long, anchor long, passage long, start long"),
        "suffixes",
    )
    repeated = materialise(suffixes.groupBy("anchor", "passage").count().where("count > 1").select("anchor", "passage"), "repeated_suffixes")
    single = suffixes.join(repeated, ["anchor", "passage"]).select("key", "start", F.lit(1).cast("long").alias("n"))
    return whole.union(single).groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def _cut(length: int, decode: bool):
    """What is left of each row's text and how much was taken out."""

    def cut(batches):
        for batch in batches:
            texts, spans = batch.column("text"), batch.column("spans").to_pylist()
            rows: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for i, found in enumerate(spans):
                data, _ = text_buffer(texts.slice(i, 1))
                steps = np.zeros(len(data) + 1, np.int32)
                if found:
                    start = np.array([s["start"] for s in found])
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + np.array([s["n"] for s in found]) - 1 + length, -1)
                gone = np.cumsum(steps[:-1]) > 0
                rest = data[~gone].tobytes()
                rows["kept"].append(rest.decode("utf-8", "ignore") if decode else rest)
                rows["n_bytes"].append(len(data))
                rows["n_removed"].append(int(gone.sum()))
                rows["n_spans"].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            new = [pa.array(rows["kept"], pa.string() if decode else pa.binary())] + [pa.array(rows[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *new], ["row", *rows])

    return cut


def _without_repeats(docs: DataFrame, length: int, text: str, keep: list[str], decode: bool) -> DataFrame:
    """row (the columns ``keep``), kept, n_bytes, n_removed and n_spans of every document."""
    if length < 2:
        raise ValueError("length must be at least 2 bytes")
    rows = docs.select(
        F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("key"), F.col(f"`{text}`").alias("text"), whole_row(docs.select(*[F.col(f"`{c}`") for c in keep]))
    )
    spans = materialise(repeated_spans(rows.select("key", "text"), length), "spans")
    joined = rows.join(spans.hint("shuffle_hash"), "key", "left").select("text", "spans", "row")
    schema = StructType([rows.schema["row"], StructField("kept", StringType() if decode else BinaryType()), *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]])
    return joined.mapInArrow(_cut(length, decode), schema)


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Take out of every text each byte that a repeated passage of ``length`` bytes covers.

    A passage is repeated when it also starts anywhere else, in the same text or
    another; every occurrence goes, the first included. Passages are judged on
    the input, may overlap, and never cross texts.

    Returns the id, kept (the remaining bytes), n_bytes, n_removed and n_spans
    (maximal removed runs). Null and empty texts have no bytes; texts shorter
    than ``length`` stay whole; repeated rows are copies of each other, so what
    they share goes from all.
    """
    return _without_repeats(docs, length, text, [id], decode=False).select(F.col("row")[id].alias(id), "kept", "n_bytes", "n_removed", "n_spans")


def cut_repeats(docs: DataFrame, length: int = 400, text: str = "text", n_chars: str | None = None) -> DataFrame:
    """``docs`` with the same columns, its texts without what ``remove_repeats`` takes out.

    Of a character that is cut in part, nothing stays. A column ``n_chars``, if
    named, gets the new lengths.
    """
    cut = _without_repeats(docs, length, text, [c for c in docs.columns if c != text], decode=True)
    new = {text: F.col("kept"), **({n_chars: F.length("kept").cast("long")} if n_chars else {})}
    return cut.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])
