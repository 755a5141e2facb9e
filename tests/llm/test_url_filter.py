import numpy as np
from pyspark.sql import functions as F

from ridelens.llm.bloom import build_bloom
from ridelens.llm.url_filter import canonical_url, filter_urls

LISTED = [
    ("net/", "block"), ("example.net/en/", "allow"), ("a.example.net/", "block"), ("org/fr/", "allow"),
    ("shop.org/item?id=3", "block"), ("twice.org", "allow"), ("twice.org", "block"), (None, "block"), ("odd.org/", None),
]
URLS = [
    "http://example.net/en/1", "https://A.B.example.NET/en/", "http://example.net/english", "http://badexample.net/en/1",
    "http://a.example.net/en/1", "http://net/", "http://net", "http://x.net", "http://x.net?/a", "https://x.org/fr/y",
    "https://www.shop.org/item/?utm_source=x&id=3#top", "http://shop.org:80/item?id=3", "http://shop.org/item?id=4",
    "//twice.org", "ftp://twice.org/", "http://odd.org/", "", None, "no address", "a\nhttp://x.net/", "http:///en/",
    "http://x.org/fr/" + "a/" * 30_000,
]


def _expected(url):
    """Every rule tried in turn; the canonical forms of the listed pages are spelled out."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min(i for i in [*map(rest.find, "/?#"), len(rest)] if i >= 0)
        host, path = rest[:end].lower(), rest[end:].split("#")[0].split("?")[0]
    rules = []
    for entry, verdict in LISTED:
        if entry and verdict and entry.endswith("/"):
            name, folder = entry.split("/", 1)
            if ("." + host).endswith("." + name) and path.startswith("/" + folder):
                rules.append((len(entry), len(name), entry, verdict))
    if rules:
        return host, path, *max(rules)[2:]
    listed = url in ("https://www.shop.org/item/?utm_source=x&id=3#top", "http://shop.org:80/item?id=3", "ftp://twice.org/")
    return host, path, None, "block" if listed else "allow"


def test_every_address_gets_its_longest_rule(spark):
    rows = [(i % 7 or None, u, "old") for i, u in enumerate(URLS + URLS[:3] + URLS[:1] * 200)]
    pages = spark.createDataFrame(rows, "page_id int, url string, rule string").repartition(3)
    listed = spark.createDataFrame(LISTED, "entry string, verdict string")
    for max_bytes in (1 << 20, 32):
        got = filter_urls(pages, listed, max_filter_bytes=max_bytes)
        assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        expected = [(i, u, *_expected(u)) for i, u, _ in rows]
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "entry string, verdict string")
    pages = spark.createDataFrame([(1, "http://x.net/")], "page_id int, url string")
    assert filter_urls(pages, none).first().verdict == "allow"
    assert filter_urls(pages.limit(0), none).count() == 0


def test_one_form_for_the_same_page(spark):
    urls = ["http://www.a.com/x/?b=2&a=1", "https://A.com:443/x?a=1&b=2&ref=z#end", "http://a.com/x?&a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0] for r in df.select(canonical_url(F.col("url"))).collect()} == {"a.com/x?a=1&b=2"}


def test_filter_misses_no_key_and_stops_most_strangers(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("h"))
    bloom = build_bloom(keys, F.col("h"), 20_000)
    column = lambda df: np.array([r.h for r in df.collect()])
    assert bloom.may_hold(column(keys)).all()
    others = spark.range(10**6, 10**6 + 20_000).select(F.xxhash64("id").alias("h"))
    assert bloom.may_hold(column(others)).mean() < 0.03
