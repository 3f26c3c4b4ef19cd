"""Rule-based quality filter: a cascade that tries the rules which reject most for their cost first."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import let, words

SAMPLE_ROWS = 2_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÂÄÇÈÉÊËÍÑÓÖÜÚ"


def symbol_count(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\v\f\r", "")) > 0), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """Words that lie in a run of ``width`` words found twice or more in the text, the first time included."""

    def covered(runs: Column) -> Column:
        # Runs sorted by hash: a repeated one has an equal neighbour.
        def places(ordered: Column) -> Column:
            def equal(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))

            return F.array_sort(F.transform(F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: equal(i, i - 1) | equal(i, i + 1)), lambda i: F.get(ordered, i)["i"]))

        # Each run covers the words up to the next one's start, and no more than its width.
        def total(starts: Column) -> Column:
            return F.aggregate(starts, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")), lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(width), x - s["last"])).alias("n")))["n"]

        found = let(let(F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), places), total)
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(found)

    def runs(all: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(all) - width), lambda i: F.xxhash64(*[F.get(all, i + j) for j in range(width)]))

    return let(tokens, lambda all: F.when(F.size(all) < width, F.lit(0)).otherwise(let(runs(all), covered)))


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text; a null text counts as empty."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    blanks = F.length(body) - F.length(F.translate(body, " \t\n\v\f\r", ""))
    counts = let(words(body), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    added = docs.withColumns({"_counts": counts, "word_chars": (F.length(body) - blanks).cast("long"), "n_symbols": symbol_count(body).cast("long"), "n_dup_lines": repeated_lines(body).cast("long")})
    return added.withColumns({"n_words": F.col("_counts.n").cast("long"), "n_repeat_words": F.col("_counts.r").cast("long")}).drop("_counts")


def text_rules(text: str = "text") -> dict[str, Column]:
    """Conditions that reject a text; the columns of ``with_text_counts`` must be there."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return {
        "many_symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "many_repeated_lines": F.col("n_dup_lines") * 2 > (F.length(body) - F.length(F.translate(body, "\n", "")) + 1),
        "odd_word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "shouting": (F.length(body) - F.length(F.translate(body, _CAPITALS, ""))) * 10 > 3 * F.col("word_chars"),
        "many_marks": (F.length(body) - F.length(F.translate(body, "!?", ""))) * 5 > F.col("n_words"),
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The rules by the share of rows they reject per second, the best first.

    ``sample`` is read once for every rule, so it should be cached and small. A rule
    that rejects nothing comes last; the order changes the cost, never the verdict.
    """
    rates = {}
    for name, rejects in rules.items():
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        rates[name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda name: (-rates[name], name))


def judge_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: dict[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The id, the counts, base_failed, kept and rejected_by of every document.

    Texts of fewer than 50 words, and those in which more than half of the words lie
    in repeated runs of three, fail the base rules. The others go through the cascade,
    which stops at the first rule that rejects them. Cost and selectivity are measured
    on about ``sample_rows`` rows chosen by a hash of the id. A condition that is null
    does not reject.
    """
    rules = text_rules(text) if rules is None else rules
    narrow = docs.select(F.col(f"`{id}`"), F.col(f"`{text}`"))
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = with_text_counts(narrow.where(F.pmod(F.xxhash64(F.col(f"`{id}`")), F.lit(1 << 30)) < int(share * (1 << 30))), text).cache()
    sample.count()  # fills the cache, so that no rule's time includes the text counts
    order = order_rules(sample, rules)
    sample.unpersist()

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cascade = F.when(base_failed, F.lit("base"))
    for name in order:
        cascade = cascade.when(rules[name], F.lit(name))
    judged = with_text_counts(narrow, text).withColumns({"base_failed": base_failed, "rejected_by": cascade})
    return judged.withColumn("kept", F.col("rejected_by").isNull()).drop(text)
