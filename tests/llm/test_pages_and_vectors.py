"""Web archives, URL rules and vector links against brute-force versions."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime, timezone
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from paylane.llm import archives, url_filter, vector_links

CRAWL = datetime(2026, 1, 2, tzinfo=timezone.utc)
# Made-up pages: equal long payloads, equal short ones, separators inside a payload, repeated and missing ids.
PAGES = [(5, "http://b.example/x", "p" * 100), (3, "http://a.example/y?q", "p" * 100), (9, "https://A.example/", "p" * 100),
         (1, "http://a.example/1", "short"), (2, "http://a.example/2", "short"), (4, None, None), (6, "", ""),
         (7, "no scheme", "a\r\n\r\nWARC/1.1\r\n\r\nb" * 20), (8, "http://é.example/ü\r\nX: y", "ünï" * 60), (10, "http://a.example/2", "q" * 300_000),
         (5, "http://b.example/x", "p" * 100), (None, "http://a.example/3", "p" * 100)]


def test_archives_round_trip(spark):
    df = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    got = archives.archive_pages(spark, df, CRAWL).collect()
    assert len(got) == len(PAGES)
    expected = sorted(((i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                        "revisit" if h == "p" * 100 and i in (5, 9) else "response", 3 if h == "p" * 100 and i in (5, 9) else None)
                       for i, _, h in PAGES), key=str)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == expected
    order = [(r.url_key, r.captured_at, r.page_id or -1) for r in sorted(got, key=lambda r: (r.history_range, r.history_position))]
    assert order == sorted(order)
    assert archives.archive_pages(spark, df.limit(0), CRAWL).count() == 0


def test_many_runs_merge_into_one_order(spark, sf001, monkeypatch):
    monkeypatch.setattr(archives, "FILE_BYTES", 20_000)
    monkeypatch.setattr(archives, "RANGE_CAPTURES", 40)
    pages = spark.read.parquet(f"{sf001}/pages.parquet").repartition(6)
    got = sorted(archives.archive_pages(spark, pages, CRAWL).collect(), key=lambda r: (r.history_range, r.history_position))
    assert len({r.run for r in got}) > 20 and len({r.history_range for r in got}) > 3
    order = [(r.url_key, r.page_id) for r in got]
    assert order == sorted(order) and len(order) == pages.count()


def test_each_record_opens_alone(spark, tmp_path):
    """A capture's part of its file is a whole gzip file with a standard record; long records are no exception."""
    # Made-up pages; the last one is longer than a whole archive file may be.
    pages = [(1, "http://a.example/1", "same " * 40), (2, "http://a.example/2", "same " * 40), (3, "http://a.example/3", "long " * 4_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    archives.write_archives(spark, df, str(tmp_path / "warc"), CRAWL)
    captures = {r.page_id: r for r in archives.read_captures(spark, str(tmp_path / "warc")).collect()}
    assert len({r.run for r in captures.values()}) == 2
    for page, url, html in pages:
        r = captures[page]
        with open(unquote(urlparse(r.run).path), "rb") as file:
            file.seek(r.record_start)
            head, http, payload = gzip.decompress(file.read(r.record_bytes)).split(b"\r\n\r\n", 2)
        assert f"WARC-Target-URI: {url}".encode() in head and http.startswith(b"HTTP/1.1 200 OK")
        assert payload.decode() == ("" if page == 2 else html) + "\r\n\r\n"
        assert (b"WARC-Profile: " in head) == (b"WARC-Type: revisit" in head) == (page == 2)
    for run in {r.run for r in captures.values()}:
        with gzip.open(unquote(urlparse(run).path)) as whole:
            assert whole.read().startswith(b"WARC/1.1")


@pytest.mark.parametrize("sizes", [[], [0], [3], [5, 0, 2], [1] * 9, [40, 3, 17, 0, 8]])
def test_loser_tree_merges(sizes):
    draw = np.random.default_rng(len(sizes))
    runs = [sorted((int(x), i, k) for k, x in enumerate(draw.integers(0, 20, n))) for i, n in enumerate(sizes)]
    assert list(archives.merge_sorted(runs)) == sorted(x for r in runs for x in r)


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
URLS = [None, "", "no scheme", "http://example.org/es/1", "http://www.Example.ORG/en/123?x", "http://example.org/ES/", "http://example.org",
        "http://badexample.org/es/2", "http://x.com/de/a", "http://x.com/de", "http://com/fr/", "http://x.net/a-casino-b/", "http://x.net/casinos",
        "http://cheap-pills.net", "http://example.org:80/en/1", "a://b://c.org/", "http://org?x=/es/", "http://org/#", "http://x.com\n.org/fr/1"]


def judge(url):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_url_verdicts(spark, sf001):
    urls = URLS + [r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, verdict string, token string")
    got = url_filter.judge_urls(spark, df).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule, verdict = judge(urls[r.page_id])
        assert (r.host, r.path) == (host, path)
        if rule:
            assert (r.rule, r.verdict) == (rule, verdict)
        else:
            bad = any(w in f"{host}{path}" for w in ("a-casino-b", "cheap-pills"))
            assert r.rule is None and r.verdict == ("block" if bad else "allow") and (r.word is not None) == bad
    assert url_filter.judge_urls(spark, df.limit(0)).count() == 0


def test_thousands_of_url_rules(spark):
    """Most URLs fetch few rules; a clashing column name is no trouble."""
    rules = tuple(url_filter.word_rule("block", f"bad{i}") for i in range(3000)) + tuple(url_filter.site_rule("allow", f"h{i}.org", "/ok") for i in range(2000))
    urls = [(f"http://h{i}.org/{p}/bad{i}", "x") for i in range(0, 4000, 7) for p in ("ok", "no")]
    got = url_filter.judge_urls(spark, spark.createDataFrame(urls, "url string, url_best string"), rules).collect()
    assert len(got) == len(urls)
    for r in got:
        i, listed = int(r.host[1:-4]), r.path.startswith("/ok")
        allowed = i < 2000 and listed
        assert (r.rule, r.word, r.verdict, r.url_best) == (
            f"h{i}.org/ok" if allowed else None, None if allowed or i >= 3000 else f"bad{i}", "block" if i < 3000 and not allowed else "allow", "x")


def vectors():
    draw = np.random.default_rng(5)
    points = draw.normal(size=(900, 12))
    points[:300] = points[0] + draw.normal(size=(300, 12)) * 0.2
    points[300:500] = points[300] * draw.uniform(0.5, 2, 200)[:, None]
    points[500:520] = points[500] + np.linspace(0, 2, 20)[:, None] * points[501]  # a chain
    return points.astype(np.float32)


def test_rows_that_repeat_an_id_count_alone(spark):
    rows = [(7, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [1.0, 0.01]), (9, [0.0, 1.0]), (9, [0.0, 1.0])]
    got = vector_links.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(7, 2, 7), (7, 2, 7), (8, 2, 7), (9, 1, 9), (9, 1, 9)]


def test_dense_groups_give_a_forest():
    """A thousand near-equal vectors have half a million links, but fewer edges than vectors."""
    draw = np.random.default_rng(6)
    points = np.ones(8) + draw.normal(size=(1000, 8)) * 0.05
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = vector_links.CoverTree.build(np.stack([np.arange(1000)] * 2), points)
    counts, edges = vector_links.count_links(tree, tree, 0.95, float(np.sqrt(0.1)))
    assert len(edges[0]) < 1000 and counts[0][1].sum() == (points @ points.T >= 0.95).sum() - 1000


def test_norms_are_computed_once_per_vector(spark, monkeypatch):
    plans, write = {}, vector_links.Staging.table

    def table(self, name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, name, df)
    monkeypatch.setattr(vector_links.Staging, "table", table)
    rows = [(1, [3.0, 4.0]), (2, [6.0, 8.0]), (3, [None, 1.0]), (4, [0.0, 0.0]), (5, None), (6, []), (7, [float("nan"), 1.0]), (None, [3.0, 4.0])]
    got = vector_links.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in got} == {1: 1, 2: 1} | dict.fromkeys([3, 4, 5, 6, 7, None], 0)
    assert "transform(" in plans["unit"] and "aggregate(" not in plans["unit"]


def test_wide_and_narrow_nodes_link_as_all_pairs_do():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 6))
    points = np.concatenate([c + rng.normal(size=(20, 6)) * width for c, width in zip(centres, np.linspace(0, 0.6, 40))])
    points /= np.linalg.norm(points, axis=1)[:, None]
    numbers = np.stack([np.arange(len(points))] * 2)
    one, two = (vector_links.CoverTree.build(numbers[:, part], points[part]) for part in (slice(0, 500), slice(500, None)))
    linked = points[:500] @ points[500:].T >= 0.95
    counts, _ = vector_links.count_links(one, two, 0.95, float(np.sqrt(0.1)))
    for (rows, n), want, shift in zip(counts, (linked.sum(axis=1), linked.sum(axis=0)), (0, 500)):
        assert dict(zip(rows.tolist(), n.tolist())) == {i + shift: int(k) for i, k in enumerate(want) if k}
