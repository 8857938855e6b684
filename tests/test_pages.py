"""Page jobs: URL normalisation and JSON-LD picking against plain-Python
versions, and extraction on small hand-made pages."""

from __future__ import annotations

import json
import time
import re
from urllib.parse import parse_qs, urlencode, urlparse, urlunparse

import pytest
from pyspark.sql import functions as F

from leadspark.functions.urls import normalize_url
from tests.helpers import sf_dir


def py_normalize(url: str) -> str:
    u = url.strip()
    if not u:
        return ""
    if u.startswith("//"):
        u = "https:" + u
    elif not (u.startswith("http://") or u.startswith("https://")):
        u = "https://" + u
    p = urlparse(u)
    q = parse_qs(p.query, keep_blank_values=True)
    kept = {k: v for k, v in q.items() if not (k.lower().startswith("utm_") or k.lower() in ("fbclid", "gclid"))}
    return urlunparse(("https", p.netloc, p.path, p.params, urlencode(kept, doseq=True), ""))


MADE_UP_URLS = [
    "http://example.com/a?utm_source=x&b=1&a=2&b=3#frag",
    "//cdn.example.com/x?fbclid=1",
    "Example.com/path?GCLID=9&q=a+b&q=c%20d",
    "https://example.com:8443/p?empty=&flag",
    "https://example.com/?utm_medium=cpc",
    "   https://example.com/trim   ",
    "",
    "https://example.com/p?k=%E2%9C%93&x=~*",
]


def test_normalize_url_matches_urllib(spark):
    tasks = spark.read.parquet(f"{sf_dir('sf0.01')}/scrape_tasks.parquet").select("target_url")
    urls = [r.target_url for r in tasks.collect()] + MADE_UP_URLS
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.n for r in df.select(normalize_url(F.col("u")).alias("n")).collect()]
    want = [py_normalize(u) for u in urls]
    mismatches = [(u, g, w) for u, g, w in zip(urls, got, want) if g != w]
    assert not mismatches, mismatches[:5]


def py_jsonld(html: str, target_type: str):
    wanted = {"company_website": {"Organization", "LocalBusiness", "Corporation"}, "job_posting": {"JobPosting"}}.get(target_type, set())
    for block in re.findall(r'<script type="application/ld\+json">(.*?)</script>', html, re.S | re.I):
        try:
            data = json.loads(block)
        except ValueError:
            continue
        items = [data] if isinstance(data, dict) else [x for x in data if isinstance(x, dict)] if isinstance(data, list) else []
        for item in items:
            t = item.get("@type")
            if isinstance(t, str) and t in wanted:
                return item
    return None


def test_normalize_url_generated(spark):
    import random

    rnd = random.Random(7)
    keys = ["utm_source", "UTM_Medium", "fbclid", "gclid", "q", "a", "b", "x y", "é", "k%20", ""]
    vals = ["1", "a b", "a+b", "%41", "é", "", "=", "x%zz", "~*-._", "/?"]
    urls = []
    for _ in range(1500):
        qs = "&".join(
            f"{rnd.choice(keys)}={rnd.choice(vals)}" if rnd.random() < 0.8 else rnd.choice(keys) for _ in range(rnd.randint(0, 4))
        )
        urls.append(
            rnd.choice(["http://", "https://", "HTTPS://", "//", ""]) + rnd.choice(["ex.com", "ex.com:8080", "sub.ex.org"])
            + rnd.choice(["", "/", "/a/b", "/p;x=1"]) + ("?" + qs if qs or rnd.random() < 0.2 else "") + rnd.choice(["", "#f", "#"])
        )
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.n for r in df.select(normalize_url(F.col("u")).alias("n")).collect()]
    assert [g for g, u in zip(got, urls) if g != py_normalize(u)] == []


def test_page_reader_on_irregular_markup():
    from leadspark.operators.page_fields import page_facts

    # Made-up pages: a heading in a comment, nested elements, single quotes,
    # character references, marked sections, unclosed elements, a stray end tag.
    html = """<html><head><meta name='description' content='Tools &amp; toys'><!-- <h1>Old name</h1> --><![foo[ x ]]><![if !IE]></head>
    <body></b><h1><span>O&#39;Neil</span> <i>Works</i></h1><p>Text<div class="site location"><div>Oslo</div>, <b class=location>NO</b></div>
    <style>.x{}</style><a href='MAILTO:a%2Bb@oneil.test?subject=x'>mail</a><![CDATA[ y ]]></body></html>"""
    assert page_facts(html) == {"meta description": "Tools & toys", "tag h1": "O'Neil Works", "class location": "Oslo, NO", "link mailto": "a+b@oneil.test"}
    assert page_facts("<ul><li class=location>Oslo<li class=location>Rome</ul>")["class location"] == "Oslo"
    assert page_facts(None) == page_facts("") == page_facts("<![") == page_facts("<![CDATA[ x") == {}


@pytest.mark.parametrize("tag", ["<li class=location>", "<div class=location>x", "<div>", "<p>", "<b>", "<![x", "</p>"])
def test_page_reader_takes_time_in_proportion(tag):
    from leadspark.operators.page_fields import page_facts

    start = time.process_time()
    page_facts(tag * 8_000 + "</i></td>" * 8_000)
    assert time.process_time() - start < 1
