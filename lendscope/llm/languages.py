"""Language of web pages by Bayesian fusion of text, declared language, address suffix and host.

* Text: byte-trigram likelihoods per language, learned from labelled documents.
* Markup: how often pages of each language declare each language, learned from the
  pages themselves by grouped aggregation of what their texts say.
* Host: the languages of a host's other pages, smoothed by those of its domain,
  these by those of the address suffix, and these by all pages'.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.rolling import text_buffer
from lendscope.llm.tables import materialise

_GRAMS = 1 << 15
_COUNTED = 60.0  # trigrams of a text that count in full, as neighbouring ones are not independent
_SMOOTHING = 5.0  # pages that a wider group's shares stand for
_BOILERPLATE = r"(?is)<!--.*?-->|<(script|style|nav|footer|aside|header)\b.*?</\1\s*>|<div class=\"ad\">.*?</div>|<[^>]*>"


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, menus, advertisements and markup."""
    return F.regexp_replace(F.coalesce(html, F.lit("")), _BOILERPLATE, " ")


def declared_language(html: Column) -> Column:
    """The main part of the lang attribute of the html element in lower case; '' if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))


def _grams(column) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts, and where each text's begin; the last two bytes of a text start none."""
    data, offsets = text_buffer(column)
    data = data.astype(np.int64)
    grams = np.zeros(len(data), np.int64)
    if len(data) > 2:
        grams[:-2] = ((data[:-2] * 961 + data[1:-1]) * 961 + data[2:]) * 0x9E3779B1 >> 7 & _GRAMS - 1
    return grams, offsets


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in alphabetical order, and the log-likelihood of every trigram in each."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            grams, offsets = _grams(batch.column(0))
            for name, low, high in zip(batch.column(1).to_pylist(), offsets[:-1], offsets[1:]):
                totals.setdefault(name, np.zeros(_GRAMS, np.int64))
                totals[name] += np.bincount(grams[low : max(low, high - 2)], minlength=_GRAMS)
        for name, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(total[some])], ["lang", "gram", "n"])

    rows = labelled.where(F.col(lang).isNotNull()).select(text, lang).mapInArrow(count, "lang string, gram long, n long")
    counts = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()  # at most one row for each language and trigram
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), _GRAMS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["gram"].to_numpy()] += counts["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, model: tuple[list[str], np.ndarray], id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The id, lang, probability, text_lang and declared language of every page.

    A page without text is judged by its markup and host alone; without a URL, by what
    is known of all pages. Of equally likely languages the first in alphabetical order
    is taken. If the model knows no language, lang is null.
    """
    languages, likelihoods = model
    shares = [f"p{i}" for i in range(len(languages))]
    rows = pages.select(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").alias("url"), declared_language(F.col(f"`{html}`")).alias("declared"), visible_text(F.col(f"`{html}`")).alias("text"))
    if not languages:
        return rows.select(F.col("id").alias(id), F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("probability"), F.lit(None).cast("string").alias("text_lang"), "declared")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://([^/?#:]*)", 1))
    table = pages.sparkSession.sparkContext.broadcast(likelihoods.T.astype(np.float32).copy())

    def weigh(batches):
        """Add to each page the probability of every language by its text alone."""
        for batch in batches:
            grams, offsets = _grams(batch.column("text"))
            found = np.zeros((batch.num_rows, len(languages)))
            for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
                n = max(0, high - low - 2)
                if n:
                    found[i] = table.value[grams[low : low + n]].mean(axis=0, dtype=np.float64) * min(n, _COUNTED)
            found = np.exp(found - found.max(axis=1, keepdims=True))
            found /= found.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "host", "declared")), *map(pa.array, found.T.copy())], ["id", "host", "declared", *shares])

    kind = pages.schema[id].dataType.simpleString()
    texts = rows.withColumn("host", host).select("id", "host", "declared", "text")
    weighed = texts.mapInArrow(weigh, f"id {kind}, host string, declared string, " + ", ".join(f"{c} double" for c in shares))
    weighed = weighed.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1), "said": F.when(F.col("declared").isin(languages), F.col("declared")).when(F.col("declared") == "", F.lit("")).otherwise(F.lit("?"))})
    weighed = materialise(weighed, "page_languages")

    # What pages of each language declare: one row for each language, for none and for any other.
    said = {r["said"]: r for r in weighed.groupBy("said").agg(*[F.sum(c).alias(c) for c in shares]).collect()}
    totals = {c: sum(r[c] for r in said.values()) for c in shares}
    kinds = len(languages) + 2

    def declares(c: str) -> Column:
        own = F.lit((0 + 1) / (totals.get(c, 0) + kinds))
        for value, r in said.items():
            own = F.when(F.col("said") == value, F.lit((r[c] + 1) / (totals[c] + kinds))).otherwise(own)
        return own

    # Shares of a group's other pages, each level smoothed by the next wider one.
    everywhere = sum(totals.values())
    prior = {c: F.lit((totals[c] + 1) / (everywhere + len(languages))) for c in shares}
    judged = weighed
    for level in ("suffix", "domain", "host"):
        groups = weighed.groupBy(F.col(level).alias(f"{level}_")).agg(F.count(F.lit(1)).alias(f"{level}_n"), *[F.sum(c).alias(f"{level}_{c}") for c in shares])
        judged = judged.join(materialise(groups, f"{level}_languages"), F.col(level) == F.col(f"{level}_"))
        prior = {c: (F.greatest(F.col(f"{level}_{c}") - F.col(c), F.lit(0.0)) + _SMOOTHING * prior[c]) / (F.col(f"{level}_n") - 1 + _SMOOTHING) for c in shares}
    judged = judged.withColumns({f"b{i}": F.col(c) * declares(c) * prior[c] for i, c in enumerate(shares)})
    total = sum((F.col(f"b{i}") for i in range(1, len(shares))), F.col("b0"))

    def best(columns: list[str]) -> Column:
        return F.array_max(F.array(*[F.struct(F.col(c).alias("p"), F.lit(-i).alias("i")) for i, c in enumerate(columns)]))

    names = F.array(*[F.lit(x) for x in languages])
    judged = judged.withColumns({"best": best([f"b{i}" for i in range(len(shares))]), "by_text": best(shares), "total": total})
    return judged.select(
        F.col("id").alias(id), F.get(names, -F.col("best.i")).alias("lang"), (F.col("best.p") / F.col("total")).alias("probability"), F.get(names, -F.col("by_text.i")).alias("text_lang"), "declared"
    )
