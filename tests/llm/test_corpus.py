"""Operators over whole corpora: urls, mixing, sharding, near duplicates, pipeline."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from roadplan.llm import jobs, joins, mixing, sharding, simhash, urls


def verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_verdicts(spark, small_tables):
    table = spark.read.parquet(f"{small_tables}/pages.parquet")
    pages = {r["page_id"]: r["url"] for r in table.collect()}
    expected = {p: verdict(u, jobs.SITE_RULES) for p, u in pages.items()}
    got = {r["page_id"]: tuple(r)[1:] for r in jobs.url_verdicts(spark, small_tables, table.limit(0)).collect()}
    assert got == expected
    assert len({r[2] for r in got.values()}) > 3
    unwanted = {p for p, (host, _, rule, _) in expected.items() if not rule and set(re.split("[.-]", host)) & set(urls.UNWANTED_WORDS)}
    got = {r["page_id"]: tuple(r)[1:] for r in jobs.url_verdicts(spark, small_tables).collect()}
    assert got == {p: (*v[:3], "block") if p in unwanted else v for p, v in expected.items()}


def test_listed_urls_are_found_in_every_spelling(spark):
    listed = ["https://www.shop.example.com/a/?b=2&a=1", "http://bad.example.net", "http://c.example.com/page", None, "", "no url", "http://"]
    pages = {
        "http://SHOP.example.com/a?a=1&utm_source=x&b=2#top": True, "https://m.shop.example.com:443/a/?b=2&ref=y&a=1": True,
        "http://shop.example.com/a": False, "http://shop.example.com/A?a=1&b=2": False, "http://shop.example.com:81/a?a=1&b=2": False,
        "http://bad.example.net/any/page?x=1": True, "http://u@bad.example.net.": True, "http://notbad.example.net/": False,
        "http://c.example.com/page/?x=1": True, "http://c.example.com/page/2": False, None: False, "": False, "http://": False,
        "http://?": False, "no url": False}
    rows = spark.createDataFrame([(u, 7) for u in [*pages, *pages]], "url string, listed int")
    got = urls.with_listed(rows, spark.createDataFrame([(u,) for u in listed], "url string")).collect()
    assert Counter((r["url"], r["listed"]) for r in got) == Counter([*pages.items(), *pages.items()])
    assert not urls.with_listed(rows, rows.limit(0)).filter("listed").count() and not urls.with_listed(rows.limit(0), rows).count()


def test_url_verdicts_of_odd_urls(spark):
    found = ["http://ORG/", "http://org", "x.org/", None, "", "a://b.org://c/x", "http://notexample.org/es/", "http://EXAMPLE.org/es/?a",
             "https://u:p@example.org/en/12#x", "http://example.org/EN/1", "http://.org/", "http://org./", "http://a.com/fr/", "http://a.com/fr/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(found)], "page_id int, url string, rule string")
    for rules in (jobs.SITE_RULES, []):
        listed = spark.createDataFrame(rules, "host string, path string, verdict string")
        got = urls.with_verdicts(pages, listed).select("page_id", "host", "path", "rule", "verdict").collect()
        assert {r["page_id"]: tuple(r)[1:] for r in got} == {i: verdict(u, rules) for i, u in enumerate(found)}


def test_key_filter_misses_no_listed_key(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("site"), "id").alias("key"))
    for blocks in (urls.MAX_BLOCKS, 1):
        listed = urls.key_filter(keys, "key", blocks)
        assert keys.filter(listed(F.col("key"))).count() == 20_000
    assert keys.filter(urls.key_filter(keys, "key")(F.concat("key", F.lit("x")))).count() < 200


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in above}
        left = 1.5 * sum(sizes.values()) - sum(full.values())


def test_mix_meets_the_targets(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    size = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs}
    sources, largest = Counter(), Counter()
    for r in docs:
        sources[r["source"]] += size[r["doc_id"]]
        largest[r["source"]] = max(largest[r["source"]], size[r["doc_id"]])
    targets = expected_targets(sources)
    got = {r["doc_id"]: r for r in jobs.source_mix(spark, small_tables).collect()}
    taken = Counter()
    for r in docs:
        row = got[r["doc_id"]]
        assert (row["size"], row["source_size"]) == (size[r["doc_id"]], sources[r["source"]])
        assert row["target"] == pytest.approx(targets[r["source"]]) and row["taken"] in (0, row["size"], 2 * row["size"])
        taken[r["source"]] += row["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1
    assert {r["doc_id"]: r["taken"] for r in jobs.source_mix(spark, small_tables).collect()} == {d: r["taken"] for d, r in got.items()}


def test_mix_of_odd_rows(spark, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0), odd_documents.filter("text is null")):
        mixed = mixing.with_mix(docs, jobs.word_count(), [5, 2, 1], 1.5, 2)
        assert mixed.count() == docs.count() and mixed.filter("times is null or times > 2").count() == 0


def test_many_sources_are_joined_alike(spark, odd_documents, monkeypatch):
    def times():
        return sorted(map(str, mixing.with_mix(odd_documents, jobs.word_count(), [5, 2, 1], 1.5, 2).select("doc_id", "times").collect()))

    few = times()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert times() == few


def jump(key: int, shards: int) -> int:
    at, ahead = -1, 0
    while ahead < shards:
        at = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash():
    keys = np.random.default_rng(2).integers(0, 2**64, 2000, dtype=np.uint64)
    for shards in (1, 2, 24, 25):
        assert sharding.jump_hash(keys, shards).tolist() == [jump(int(k), shards) for k in keys]


def test_shards_have_slots_without_gaps(spark, small_tables, odd_documents):
    got = jobs.document_shards(spark, small_tables).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    assert {r["doc_id"]: r["size"] for r in got} == {d: len(t.encode()) + 8 for d, t in texts.items()}
    assert all(r["grown_shard"] in (r["shard"], jobs.SHARDS) for r in got)
    odd = sharding.with_shards(odd_documents.repartition(5), 3).collect()
    for rows in (got, odd):
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(odd) == 12 and len({r["shard"] for r in odd if r["doc_id"] is None}) == 1
    assert sharding.with_shards(odd_documents.limit(0), 3).count() == 0


def plain_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, bits: int) -> dict:
    """Smallest key reachable over links, by comparing all pairs."""
    first = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if first[b] < first[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    first[a], changed = first[b], True
    return first


def test_near_duplicates(spark, small_tables):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    prints = {d: plain_simhash(t) for d, t in texts.items()}
    got = jobs.near_duplicates(spark, small_tables).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(prints, 2)


def test_links_survive_the_cuts(spark, monkeypatch):
    """Chains and dense balls of invented fingerprints, with tiny shards."""
    random = np.random.default_rng(3)
    prints = random.integers(0, 2**62, 300, dtype=np.int64).tolist()
    for start in prints[:6]:
        for _ in range(25):
            start ^= (1 << int(random.integers(60))) ^ (1 << int(random.integers(60)))
            prints.append(start)
    prints += [prints[7] ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)]
    monkeypatch.setattr(simhash, "SHARD_SIZE", 40)
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 16)
    table = spark.createDataFrame([(p,) for p in set(prints)], "fingerprint long")
    got = {r["fingerprint"]: r["first"] for r in simhash.first_of_each(table, F.col("fingerprint"), 2).collect()}
    assert got == groups({p: p for p in set(prints)}, 2)


def test_one_of_each_group_of_odd_rows_stays(spark, odd_documents):
    left = simhash.without_near_duplicates(odd_documents, 3, 2)
    assert left.columns == odd_documents.columns
    assert sorted((r["doc_id"] for r in left.collect()), key=str) == [1, 4, 6, 7, 8, 9, None]
    assert simhash.without_near_duplicates(odd_documents.limit(0), 3, 2).count() == 0


def test_pipeline_stages(spark, small_tables, odd_documents):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    done = corpus_pipeline.run(spark, small_tables)
    assert {*docs.columns, "shard", "slot"} <= set(done.columns)
    assert 0 < done.select("doc_id").distinct().count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents, small_tables).columns == odd_documents.columns
        assert stage(spark, odd_documents.limit(0), small_tables).count() == 0
