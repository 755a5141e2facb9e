"""Allowing and blocking web addresses by a long list of folders and single addresses.

An entry of the list that ends in "/" is a rule: it covers its host with all
subdomains, and every path that starts with the rule's. Any other entry is one
canonical address (:func:`canonical_url`). Each address of the crawl is looked
up under every rule that could cover it and under its canonical form: first in a
blocked Bloom filter of the list, which every task holds, then, for the few
addresses that may be listed, in a hash join with the list itself, which removes
the filter's false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.bloom import build_bloom
from ridelens.llm.tables import written

#: Query parameters that tell where a reader came from, not what the page is.
TRACKING = "utm_[a-z]+|ref|gclid|fbclid"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first "://" up to "/", "?", "#" or the end, A-Z in lower case; empty without "://"."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to "?", "#" or the end; empty without "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, "www.", default port, fragment, tracking or last slash.

    Empty for what is not an address.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)?$", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^?#]*\?([^#]*)", 1)
    told = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)"))
    asked = F.when(F.size(told) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(told), "&"))).otherwise("")
    return F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), asked)


def _part(text: Column, mark: str, n: Column) -> Column:
    """Up to the n-th mark, or from there on when counted from the end."""
    return F.call_function("substring_index", text, F.lit(mark), n)


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _lookups(host: Column, path: Column, url: Column, labels: int, folders: int) -> Column:
    """The rules that could cover an address, and its canonical form."""
    n_hosts = F.when(host == "", 0).otherwise(F.least(_count(host, ".") + 1, F.lit(labels)))
    n_paths = F.least(_count(path, "/"), F.lit(folders))
    up_to = lambda n: F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    hosts = F.transform(up_to(n_hosts), lambda i: _part(host, ".", -i))
    paths = F.transform(up_to(n_paths), lambda i: F.concat(_part(path, "/", i), F.lit("/")))
    rules = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.array_distinct(F.concat(rules, F.array(canonical_url(url))))


def filter_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url", max_filter_bytes: int = 16 << 20) -> DataFrame:
    """Every row of ``pages`` with its ``host`` and ``path``, the ``rule`` that covers it, and its ``verdict``.

    ``listed`` holds (entry, verdict), the verdict being "allow" or "block". The
    longest rule that covers an address decides (of equal ones that with the
    longer host); without a rule a listed address does; else it is allowed. An
    entry listed with both verdicts blocks. Null entries and verdicts count as
    not listed. A null address, or one without "://", has no host and is allowed.
    Columns of ``pages`` that have the name of a new one are replaced. Pass only
    the columns that are needed: all are kept through the join.
    """
    entries = written(
        listed.where("entry <> '' and verdict is not null").groupBy("entry").agg(F.max("verdict").alias("verdict")),
        "listed-urls",
    )
    rule = F.when(F.col("entry").endswith("/"), F.col("entry"))
    n, labels, folders = entries.agg(
        F.count("*"),
        F.coalesce(F.max(_count(F.substring_index(rule, "/", 1), ".") + 1), F.lit(0)),
        F.coalesce(F.max(_count(rule, "/")), F.lit(0)),
    ).first()
    bloom = pages.sparkSession.sparkContext.broadcast(build_bloom(entries, F.xxhash64("entry"), n, max_filter_bytes))

    def possibly_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lookups, hashes = batch["lookups"], batch["hashes"]
            found = bloom.value.may_hold(hashes.flatten().to_numpy())
            found_before = np.concatenate([[0], np.cumsum(found)])
            ends = np.concatenate([[0], np.cumsum(lookups.value_lengths().to_numpy())])
            kept = lookups.flatten().filter(pa.array(found, pa.bool_()))
            lists = pa.ListArray.from_arrays(pa.array(found_before[ends], pa.int32()), kept)
            yield pa.record_batch([*batch.columns[:-2], lists], batch.schema.names[:-1])

    page, url = F.struct("*").alias("page"), F.col(url_col)
    judged = pages.select(page, url_host(url).alias("host"), url_path(url).alias("path"), url.alias("url"))
    lookups = _lookups(F.col("host"), F.col("path"), F.col("url"), labels, folders)
    looked_up = judged.select("page", "host", "path", lookups.alias("lookups"))
    hashes = F.transform("lookups", lambda x: F.xxhash64(x))
    looked_up = looked_up.withColumn("hashes", hashes).mapInArrow(possibly_listed, looked_up.schema)
    possible = looked_up.where(F.size("lookups") > 0)
    host_length = F.length(F.substring_index("entry", "/", 1))
    best = F.max(F.struct(rule.isNotNull(), F.length("entry"), host_length, rule.alias("rule"), "verdict"))
    decided = written(
        possible.select("lookups").distinct().select("lookups", F.explode("lookups").alias("entry"))
        .join(entries, "entry").groupBy("lookups").agg(best.alias("best")),
        "listed-lookups",
    )
    judged = possible.join(decided, "lookups", "left").select("page", "host", "path", "best.rule", "best.verdict")
    strangers = looked_up.where(F.size("lookups") == 0).select(
        "page", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")
    )
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": F.coalesce("verdict", F.lit("allow"))}
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in new]
    return judged.union(strangers).select(*kept, *[c.alias(name) for name, c in new.items()])
