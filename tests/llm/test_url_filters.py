from __future__ import annotations

import random
from datetime import datetime, timedelta

from shopstream.llm.url_filters import judge_captures

START = datetime(2025, 1, 1)
CAPTURES = "id int, url string, fetched_at timestamp, rule int"
ENTRIES = "scope string, key string, blocked boolean, listed_at timestamp"


def keys(url: str | None) -> dict:
    if not url or "://" not in url:
        return {}
    host, _, path = url.split("://", 1)[1].split("?")[0].partition("/")
    host = host.lower()
    return {"page": host + "/" + path, "host": host, "site": ".".join(host.split(".")[-2:])}


def slow_verdict(url, at, entries) -> tuple:
    for scope, key in keys(url).items():
        past = [(e[3], e[2]) for e in entries if None not in e and at and e[0] == scope and e[1] == key and e[3] <= at]
        if past:
            return max(past)[1], scope
    return False, None


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    rng = random.Random(3)
    day = lambda: START + timedelta(days=rng.randrange(30))
    urls = [f"http://{h}.Example.{t}/{p}{q}" for h in ("a", "b", "www.c") for t in ("com", "org") for p in ("", "x", "y/z") for q in ("", "?q=1")]
    urls += [None, "", "no url", "http://a.example.com"]
    captures = [(i, rng.choice(urls), day() if rng.random() > 0.05 else None, 0) for i in range(400)]
    captures += captures[:5]
    known = sorted({pair for url in urls for pair in keys(url).items()})
    entries = [(*rng.choice(known), rng.random() < 0.5, day()) for _ in range(60)]
    entries += [("host", None, True, START), ("host", "a.example.com", None, START), (None, "x", True, None)] + entries[:3]
    found = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    expected = sorted(((i, *slow_verdict(url, at, entries)) for i, url, at, _ in captures), key=str)
    assert sorted(((r.id, r.blocked, r.rule) for r in found), key=str) == expected


def test_the_longest_listed_domain_decides(spark):
    entries = [("host", "win.example.com", True, START), ("site", "free.win.example.com", False, START), ("site", "shop.co.uk", True, START),
               ("page", "m.free.win.example.com/x", True, START)]
    expected = {
        "http://win.example.com/": (True, "host"), "http://m.win.example.com/a": (True, "host"), "http://a.b.free.win.example.com/": (False, "site"),
        "http://m.free.win.example.com/x": (True, "page"), "http://awin.example.com/": (False, None), "http://example.com/": (False, None),
        "https://www.shop.co.uk/": (True, "site"), "https://www.other.co.uk/": (False, None),
    }
    captures = [(i, url, START, 0) for i, url in enumerate(expected)]
    found = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    assert {r.url: (r.blocked, r.rule) for r in found} == expected


def test_hosts_and_entries_are_read_alike(spark):
    entries = [("host", "Upper.com", True, START), ("site", "bad.com.", True, START), ("page", "Page.com./X", True, START)]
    expected = {"http://upper.com/": True, "http://bad.com./x": True, "http://BAD.com": True, "http://page.com/X": True, "http://page.com/x": False}
    captures = spark.createDataFrame([(url, START, "a", "b") for url in expected], "url string, fetched_at timestamp, _url string, `_at` string")
    found = judge_captures(captures, spark.createDataFrame(entries, ENTRIES)).collect()
    assert {r.url: r.blocked for r in found} == expected and {(r._url, r._at) for r in found} == {("a", "b")}


def test_empty_tables(spark):
    captures, entries = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)
    assert judge_captures(captures, entries).count() == 0
    one = spark.createDataFrame([(1, "http://a.b/c", START, 0)], CAPTURES)
    assert [(r.blocked, r.rule) for r in judge_captures(one, entries).collect()] == [(False, None)]
