from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from shoplake.llm.queries import URL_RULES
from shoplake.llm.url_templates import judge_urls, with_host_and_path, with_templates
from shoplake.llm.warc import Records, archive_round_trip, arrow_uri, page_record

SCHEMA = "page_id long, url string, html string, path string, host string, response long"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "p", "h", 1) for r in rows], SCHEMA).repartition(4)


def test_archives_round_trip(spark):
    rows = [(i, f"http://a.org/{i}\r\nX: y", "<p>é</p>" * (i % 7)) for i in range(60)] + [(60, None, None), (61, "u", "z" * 3_000_000), (None, "v", "alone"), (None, "w", "<p>é</p>")]
    equal = {}
    for page_id, _, html in rows:
        equal[html or ""] = max(equal.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html in rows:
        payload, largest = (html or "").encode(), equal[html or ""]
        own = largest in (-1, page_id)
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if own else "revisit",
                         None if own else largest, payload if own else None))
    found = [(*r[:5], None if r[5] is None else bytes(r[5])) for r in archive_round_trip(pages(spark, rows)).collect()]
    assert Counter(found) == Counter(expected)
    assert archive_round_trip(pages(spark, rows), 1 << 30).where("record_type = 'revisit'").count() == 0
    assert archive_round_trip(pages(spark, [])).count() == 0


def test_folders_have_the_schemes_that_arrow_knows():
    named = {"/a/b": "file:///a/b", "file:/a": "file:///a", "file:///a": "file:///a", "s3a://b/s3a://c": "s3://b/s3a://c", "hdfs://n/a": "hdfs://n/a"}
    assert {folder: arrow_uri(folder) for folder in named} == named


def test_damaged_archives_are_noticed():
    archive = page_record(1, "u", b"one", None) + page_record(2, "u", b"two", 1)
    assert [h["WARC-Type"] for h, _ in Records(io.BytesIO(archive))] == ["response", "revisit"]
    with pytest.raises(ValueError, match="ends within"):
        list(Records(io.BytesIO(archive[:-20])))
    changed = gzip.compress(gzip.decompress(page_record(1, "u", b"one", None)).replace(b"one", b"0ne"))
    with pytest.raises(ValueError, match="digest"):
        list(Records(io.BytesIO(changed)))


def test_rules_and_templates(spark):
    urls = {"https://Blog.Example.ORG/es/1": ("blog.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/en/19?x": ("example.org", "/en/19", "example.org/en/1", "block"),
            "http://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"), "http://notorg/x": ("notorg", "/x", None, "allow"), "http://a.org": ("a.org", "", None, "allow"),
            None: ("", "", None, "allow"), "a.org/x": ("", "", None, "allow"), "x://a.com/fr/://b": ("a.com", "/fr/://b", "com/fr/", "allow"), "http://a.com?/de/": ("a.com", "", None, "allow")}
    found = judge_urls(pages(spark, [(i, u, None) for i, u in enumerate(urls)]), URL_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(urls.values())


def test_templates_take_the_verdict_of_their_labelled_urls(spark):
    rules = [("block", "a.net/shop/1"), ("allow", "a.net/news/1")]
    rows = [(i, f"http://a.net/{('shop', 'news')[i % 2]}/{i:04d}", None) for i in range(1000, 3000)]
    found = judge_urls(pages(spark, [(i, u.replace("/0", "/"), h) for i, u, h in rows]), rules).where("rule IS NULL")
    assert {(r.template, r.verdict) for r in found.select("template", "verdict").distinct().collect()} == {("/shop/*", "block"), ("/news/*", "allow")}


def test_unlabelled_branches_take_the_verdict_of_the_branches_above(spark):
    rules = [("block", "bad.net/a/b/"), ("allow", "good.net/a/"), ("allow", "mixed.net/x/"), ("block", "mixed.net/y/old/")]
    paths = ("bad.net/a/b", "bad.net/a/c", "bad.net/d", "good.net/a", "good.net/b", "mixed.net/x", "mixed.net/y/old", "mixed.net/y/new", "none.net/a")
    rows = [(i, f"http://{path}/{i}", None) for i, path in enumerate(p for p in paths for _ in range(40))]
    found = judge_urls(pages(spark, rows), rules).where("rule IS NULL").select("host", "template", "verdict").distinct().collect()
    assert {(r.host + r.template, r.verdict) for r in found} == {
        ("bad.net/a/c/*", "block"), ("bad.net/d/*", "block"), ("good.net/b/*", "allow"), ("mixed.net/y/new/*", "block"), ("none.net/a/*", "allow")}


def test_a_label_counts_once_however_deep_its_branch(spark):
    rows = [(i, f"http://a.net/b/c/d/{i}", None) for i in range(100, 140)]
    assert judge_urls(pages(spark, rows), [("block", "a.net/b/c/d/100")]).where("rule IS NULL AND verdict = 'block'").count() == 0


def test_sections_are_told_apart_at_any_depth_and_number(spark):
    paths = [f"wide.net/s{k:02d}" for k in range(60)] + ["deep.net/a/b/c/d/e/good", "deep.net/a/b/c/d/e/bad"]
    rows = [(i, f"http://{path}/{i}", None) for i, path in enumerate(p for p in paths for _ in range(40))] + [(9999, "http://deep.net/" + "x/" * 300, None)]
    # Half of every section is labelled: ids in it that end on an even digit.
    rules = [("block" if path.endswith(("/s07", "/bad")) else "allow", f"{path}/{i}") for path in ("wide.net/s07", "wide.net/s08", *paths[-2:])
             for i in range(40 * paths.index(path), 40 * paths.index(path) + 40, 2)]
    found = judge_urls(pages(spark, rows), rules).where("rule IS NULL AND page_id < 9999").select("host", "template", "verdict").distinct().collect()
    assert {(r.host + r.template, r.verdict) for r in found} == {(f"{path}/*", "block" if path.endswith(("/s07", "/bad")) else "allow") for path in paths}


def test_repeated_urls_change_no_template(spark):
    urls = [f"http://a.org/{section}/item-{i}" for section in ("news", "shop") for i in range(40)] + ["http://a.org/", "http://b.org/x"]
    once = with_templates(with_host_and_path(spark.createDataFrame([(u,) for u in urls], "url string")))
    often = with_templates(with_host_and_path(spark.createDataFrame([(u,) for u in urls * 3], "url string")))
    found = {r.url: r.template for r in once.collect()}
    assert set(found.values()) == {"/news/*", "/shop/*", "/*"} and often.count() == 3 * len(urls)
    assert {(r.url, r.template) for r in often.collect()} == set(found.items())
