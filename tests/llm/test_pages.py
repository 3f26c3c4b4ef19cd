"""Corpus operators on web pages. All pages here are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from lendscope.llm.languages import identify_languages, train_languages
from lendscope.llm.url_rules import judge_urls, possibly_listed
from lendscope.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, host string, rule string, digest string"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)


def test_url_rules_equal_a_direct_search(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block"), ("net", "/fr/a", "allow")]
    urls = [None, "", "no address", "http://", "http://A.Com", "http://a.com/", "https://x.Example.com/en/1?q", "https://www.example.com/en/", "http://net/fr/a#b", "http://a.net/fr/b", "http://anet/fr/", "x://b.net?/fr/", "http://ÉA.com/é/"]
    urls += [urls[6]] * 3

    def judge(url):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = _pages(spark, [(i % 14, u, None) for i, u in enumerate(urls)])
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(map(str, ((i % 14, *judge(u)) for i, u in enumerate(urls)))) == sorted(str(tuple(r)) for r in got)
    assert judge_urls(pages.limit(0), spark.createDataFrame([], "host string, path string, verdict string")).count() == 0


def test_a_million_url_rules_still_filter(spark):
    keys = spark.range(1_000_000).selectExpr("concat('site', id, '.example /') AS key").cache()
    test = possibly_listed(keys)
    assert keys.where(~test(F.col("key"))).isEmpty()
    others = spark.range(100_000).selectExpr("concat('other', id, '.example /') AS key")
    assert others.where(test(F.col("key"))).count() < 2_000
    keys.unpersist()


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "né " * 200
    html = [None, "", "short", "short", long, long, long + "x", "a\r\n\r\nb" * 40, "b" * 3_000_000]
    rows = [(i - 2, None if i == 3 else f"http://a.com/{i}\r\nX: y", h) for i, h in enumerate(html)]
    files = write_archives(_pages(spark, rows), str(tmp_path / "archives"))
    got = {r.page_id: r for r in read_archives(files, payloads=True).collect()}
    assert len(got) == len(rows)
    for page, _, text in rows:
        data, row = (text or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        if page == 3:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 2, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)
    assert read_archives(write_archives(_pages(spark, []), str(tmp_path / "none"))).count() == 0


def test_archives_keep_pages_without_an_id_or_with_a_shared_one(spark, tmp_path):
    shared, other = "<p>" + "abc " * 50, "<p>" + "xyz " * 50
    rows = [(1, None, shared), (5, None, shared), (5, None, other), (None, None, shared), (None, None, None)]
    got = read_archives(write_archives(_pages(spark, rows), str(tmp_path / "archives"))).collect()
    found = sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to)) for r in got)
    kinds = ["response", "revisit", "response", "response", "response"]
    data = [(h or "").encode() for _, _, h in rows]
    assert found == sorted((str(p), len(d), hashlib.sha256(d).hexdigest(), k, "1" if k == "revisit" else "None") for (p, _, _), d, k in zip(rows, data, kinds))


def test_languages_fuse_text_markup_and_host(spark):
    en, de = "the cat and the dog sat on the mat with this hat ", "der hund und die katze sitzen auf dem dach mit dem hut "
    model = train_languages(spark.createDataFrame([(en, "en"), (de, "de"), (None, "en"), (en, None)], "text string, lang string"))
    assert model[0] == ["de", "en"]
    rows = [(i, f"http://h.de/{i}", f'<html lang="de"><nav>{en}</nav><p>{de}') for i in range(20)]
    rows += [(20 + i, f"http://h.com/{i}", f'<html lang="en"><p>{en}') for i in range(20)]
    rows += [(40, "http://h.de/x", ""), (41, "http://new.com/x", None), (42, None, f"<p>{de}"), (43, None, '<html lang="de">'), (44, "http://h.de/y", f'<html lang="xx"><p>{en * 9}')]
    got = {r.page_id: r for r in identify_languages(_pages(spark, rows), model).collect()}
    want = {**{i: "de" if i < 20 else "en" for i in range(40)}, 40: "de", 41: "en", 42: "de", 43: "de", 44: "en"}
    assert {k: r.lang for k, r in got.items()} == want
    assert all(0 < r.probability <= 1 + 1e-9 for r in got.values())
    assert identify_languages(_pages(spark, []), model).count() == 0
    none = train_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(_pages(spark, rows), none).where("lang is null").count() == len(rows)


def test_a_rare_language_is_known_in_a_large_table(spark, tmp_path):
    from lendscope.llm.jobs import page_languages

    rare = F.col("doc_id") % 20_000 == 7
    docs = spark.range(60_000).select(F.col("id").alias("doc_id")).withColumns({"text": F.when(rare, "zwölf Boxkämpfer jagen Viktor quer über den Sylter Deich").otherwise("the cat sat on the mat"), "lang": F.when(rare, "de").otherwise("en")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pages = [(1, None, "<html><p>Boxkämpfer jagen quer über den Deich</p></html>"), (2, None, "<html><p>the cat sat</p></html>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert {r.page_id: r.text_lang for r in page_languages(spark, str(tmp_path)).collect()} == {1: "de", 2: "en"}
