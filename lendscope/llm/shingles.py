"""Word shingles of whole texts as hashes, for a batch of texts at once."""

from __future__ import annotations

import numpy as np

from lendscope.llm.rolling import SubstringHashes, mix, text_buffer

_BLOCK = 1 << 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, A-Z folded to a-z, how many words each text has, and where each word starts."""
    blank = np.append(_BLANK[data], True)
    first = np.append(True, blank[:-1])
    first[offsets] = True
    last = np.append(blank[1:], True)
    last[offsets[1:] - 1] = True
    start = np.flatnonzero(first & ~blank)
    end = np.flatnonzero(last & ~blank) + 1
    hashes = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):  # blocks of whole words bound the memory of very long texts
        to = max(done + 1, int(np.searchsorted(end, start[done] + _BLOCK, side="right")))
        low = start[done]
        block = SubstringHashes(_LOWER[data[low : end[to - 1]]])
        hashes[done:to] = block.of(start[done:to] - low, end[done:to] - low)
        done = to
    return hashes, np.diff(np.searchsorted(start, offsets)), start


def shingle_hashes(column, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` neighbouring words, repeats included, and where each text's begin.

    A text with fewer words has one shingle of all of them; a text without words has none.
    """
    data, offsets = text_buffer(column)
    hashes, counts, _ = word_hashes(data, offsets)
    slots = np.where(counts > 0, np.maximum(counts, width), 0)
    begin = np.append(0, np.cumsum(slots))
    text = np.repeat(np.arange(len(counts)), counts)
    padded = np.zeros(begin[-1] + width, np.uint64)
    padded[np.arange(len(hashes)) - (np.cumsum(counts) - counts)[text] + begin[text]] = hashes
    total = np.zeros(begin[-1], np.uint64)
    for i in range(width):
        total += mix(padded[i : i + begin[-1]] + np.uint64(i + 1))
        total *= np.uint64(0x9FB21C651E98DF25)
    per_text = np.maximum(slots - width + 1, 0)
    starts = np.append(0, np.cumsum(per_text))
    inside = np.arange(starts[-1]) - np.repeat(starts[:-1], per_text) + np.repeat(begin[:-1], per_text)
    return mix(total[inside]), starts
