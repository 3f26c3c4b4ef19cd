"""License scans: which licenses a text names, and how freely they let it be used."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.terms import word_blocks

#: Phrases that name a license wherever their words follow each other, and the license's label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notices, and their labels.
NOTICES = {
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "boost software license": "boost",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc",
    "cc by nc nd": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "all rights reserved": "reserved",
}

#: How license identifiers begin, and their label; the longest beginning counts.
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "bsd": "bsd", "0bsd": "bsd", "isc": "isc", "mpl": "mpl", "epl": "epl", "bsl": "boost",
    "unlicense": "public-domain", "cc0": "cc0", "cc-by": "cc-by", "cc-by-sa": "cc-by-sa", "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd",
}

#: How freely a text under each license may be used: 1 with hardly a condition, 0 not at all without a further permission.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "boost": 0.9, "apache": 0.9, "cc-by": 0.8, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6,
    "cc-by-sa": 0.4, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
#: An exception ("with") lets a text be combined with others, as the weaker reciprocal licenses do.
EXCEPTION = 0.6

#: What stands before a license expression in source files and package descriptions.
TAGS = ("spdx-license-identifier:", "license-expression:")

_TOKEN = re.compile(rb"[ \t]*([()]|[\w.+:-]+)")
_BINDS = {b"or": 1, b"and": 2, b"with": 3}
_EXPRESSION = 2000  # bytes after a tag in which its expression ends


def evaluate(expression: bytes) -> tuple[set[str], float] | None:
    """The labels in a lower-case license expression, and the freedom it leaves; None if it isn't one.

    A shunting-yard parser: ``with`` binds closest, then ``and``, then ``or``. Of licenses
    joined by ``or`` the freest counts, of those joined by ``and`` the strictest. The
    expression ends where the text no longer continues it; unknown licenses leave no freedom.
    """
    labels: set[str] = set()
    values: list[float] = []
    operators: list[bytes] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append(max(left, right) if operator == b"or" else min(left, right) if operator == b"and" else max(left, EXCEPTION) if left else left)

    at, operand = 0, True
    while found := _TOKEN.match(expression, at):
        token = found[1]
        if operand and token == b"(":
            operators.append(token)
        elif operand and token != b")" and token not in _BINDS:
            name = token.decode(errors="replace")
            if not (operators and operators[-1] == b"with"):
                label = max((known for known in IDENTIFIERS if re.match(rf"{known}(?![a-z])", name)), key=len, default=None)
                label = IDENTIFIERS.get(label, "other")
                labels.add(label)
                values.append(FREEDOM.get(label, 0.0))
            else:
                values.append(EXCEPTION)
            operand = False
        elif not operand and token in _BINDS:
            while operators and operators[-1] != b"(" and _BINDS[operators[-1]] >= _BINDS[token]:
                apply()
            operators.append(token)
            operand = True
        elif not operand and token == b")" and b"(" in operators:
            while operators[-1] != b"(":
                apply()
            operators.pop()
        else:
            break
        at = found.end()
    if operand or b"(" in operators:  # broken off
        return None
    while operators:
        apply()
    return labels, values[0]


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """One automaton finds phrases in words joined by blanks, the other tags in lower-case text."""
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (NOTICES | PHRASES).items():
        phrases.add_word(f" {phrase} ", (len(phrase.split()), label, phrase in PHRASES))
    for tag in TAGS:
        tags.add_word(tag, len(tag))
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan(text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    phrases, tags = _automata()
    lower = (text or b"").lower()  # of bytes: A-Z only
    found: list[tuple[int, int, str, bool]] = []  # first word, number of words, label, whether it is one of PHRASES
    done, before = 0, []
    for words in word_blocks(lower):
        reach = before + words
        # Latin-1 keeps bytes apart that belong to one character, which no phrase holds.
        line = " " + b" ".join(reach).decode("latin-1") + " "
        at, blanks = 0, 0
        for end, (length, label, plain) in phrases.iter(line):
            blanks += line.count(" ", at, end)
            at = end
            if blanks > len(before):  # else it ends within the block before, where it was found
                found.append((done - len(before) + blanks - length, length, label, plain))
        done += len(words)
        before = reach[-8:]
    places = [start for start, _, _, plain in found if plain]
    base = {label for _, _, label, plain in found if plain}
    # A phrase within a longer one, such as that of a related license, says nothing by itself.
    from_start, to_end = {}, {}
    for start, length, _, _ in found:
        from_start[start] = max(length, from_start.get(start, 0))
        to_end[start + length] = max(length, to_end.get(start + length, 0))
    named = {label for start, length, label, _ in found if length == from_start[start] == to_end[start + length]}
    freedom = [FREEDOM[label] for label in named]
    for end, _ in tags.iter(lower.decode("latin-1")) if b"license-" in lower else ():
        if expression := evaluate(lower[end + 1 : end + 1 + _EXPRESSION]):
            named |= expression[0]
            freedom.append(expression[1])
    return done, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(named | base)), min(freedom, default=0.0)


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find license notices and license expressions in every text.

    Returns the id, n_words, n_base (places of ``PHRASES``), first_word and last_word (where
    the first and last of these begin, counting words from 0), base_labels (theirs), labels
    (of all findings; both sorted and joined by commas) and score: the freedom that the
    strictest finding leaves, from 0 to 1, and 0 where nothing is found, as no permission is
    known then. Null and empty texts have no words and no findings; every row gives one row.
    """
    kind = docs.schema[id].dataType.simpleString()
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def find(batches):
        for batch in batches:
            columns = zip(*(scan(text.as_py()) for text in batch.column(1))) if batch.num_rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], ["id", *names])

    schema = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col(f"`{id}`"), F.col(f"`{text}`").cast("binary")).mapInArrow(find, schema).withColumnRenamed("id", id)
