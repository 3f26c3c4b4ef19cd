"""Packing of documents into training sequences without padding and without mixing documents."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm.tables import materialise

#: How byte-level tokenizers of this family part a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as an encoding with the same ids, loaded once for each worker.

    The file spells bytes as printable characters: printable ones as themselves, the
    others in order from code point 256 on. Merged tokens are numbered in the order of
    their merges, so the ids are the ranks. Special tokens in a text are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    spelt = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {bytes(spelt[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


#: The fast encoder's search for words overflows at about a million blanks in a row.
_LONG_BLANK = re.compile(r"\s{100000}")


@cache
def encoder(path: str) -> Callable[[str], list[int]]:
    """The ids of a text by the tokenizer file ``path``, special tokens read as ordinary text."""
    fast, plain = load_tokenizer(path), Tokenizer.from_file(path)
    plain.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and _LONG_BLANK.search(text):
            return plain.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two, none above ``longest``, the largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", longest: int = 1024, end: int = 0) -> DataFrame:
    """Cut every document into pieces whose lengths are powers of two; each piece is a sequence.

    A document's tokens and the closing token ``end`` are cut into as many pieces
    of ``longest`` tokens (a power of two) as fit, then into the binary digits of
    the rest. The output is sorted by length, the longest first, so that sequences of
    equal length stand together and can be batched as they are: nothing is padded and
    no sequence holds two documents. Pieces of one length are spread over as many
    partitions as they fill.

    Returns the id, start (the document's tokens before the piece), length,
    doc_tokens, ids (little-endian unsigned 32-bit integers), sequence_id and
    offset (the piece's place in its sequence). A null or empty text has the
    closing token alone; repeated rows are packed each. ``tokenizer`` is the path of a byte-level tokenizer file
    that every executor can read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    closing = np.array([end], "<u4").tobytes()
    tokenizer = os.fspath(tokenizer)

    def cut(batches):
        encode = encoder(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                rows = []
                for i, value in enumerate(some.column(1).to_pylist()):
                    ids = np.array(encode(value or ""), "<u4").tobytes() + closing
                    start = 0
                    for n in binary_lengths(len(ids) // 4, longest):
                        rows.append((n, i, start, len(ids) // 4, ids[4 * start : 4 * (start + n)]))
                        start += n
                n, at, start, total, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(at)), pa.array(start), pa.array(n), pa.array(total), pa.array(ids, pa.binary())], [id, "start", "length", "doc_tokens", "ids"]
                )

    kind = docs.schema[id].dataType.simpleString()
    pieces = docs.select(F.col(f"`{id}`"), F.col(f"`{text}`")).mapInArrow(cut, f"`{id}` {kind}, start long, length long, doc_tokens long, ids binary")
    pieces = materialise(pieces, "pieces")  # sorting into ranges reads them twice
    order = [F.desc("length"), F.xxhash64("ids", "start"), F.col("start")]
    pieces = pieces.repartitionByRange(*order).sortWithinPartitions(*order)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
