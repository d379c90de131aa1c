"""Price, size and image rules against plain-Python versions over the sf0.01 tables.

The element text that feeds a rule (script text, price text) comes from the
shared parse stage; the rule itself - strict JSON, 32-bit rounding, the
display-price grammar, the raw-body patterns - is recomputed here without
Spark and must agree on every product container.
"""

import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import fields
from vitrine.operators.fields import fields_a, fields_b, shop_containers
from vitrine.operators.snapshots import snapshot_keys, with_bodies
from vitrine.sources.tables import Crawl

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
PRICE_RUN = re.compile("[0-9](?:[0-9  .,]*[0-9])?")
IMAGE = re.compile(r"'image': isDesktop \? '([^\n]+?)'")


def _reject(_):
    raise ValueError


def offer(script):
    try:
        v = json.loads(script, parse_constant=_reject)
    except ValueError:
        return 0.0, ""
    if not isinstance(v, list) or not v or not isinstance(v[0], dict):
        return 0.0, ""
    o = v[0].get("offers")
    p = o.get("price") if isinstance(o, dict) else None
    if not isinstance(p, str) or not NUMBER.match(p):
        return 0.0, ""
    f = np.float32(float(p))
    cur = o.get("priceCurrency", "")
    cur = "" if cur is None else cur
    if not np.isfinite(f) or not isinstance(cur, str):
        return 0.0, ""
    return float(f), cur


def display(text, tokens):
    m = PRICE_RUN.search(text)
    if not m:
        return 0.0, ""
    run = m.group(0)
    d = re.search(r"[.,]([0-9]{1,2})$", run)
    whole, dec = (run[:d.start()], d.group(1)) if d else (run, "")
    number = re.sub(r"[^0-9]", "", whole) + ("." + dec if dec else "")
    rest = (text[:m.start()] + text[m.end():]).strip(" \n\t ").lower()
    return float(number), tokens.get(rest, "")


def sizes(html):
    i = html.find("'sizes':")
    if i < 0:
        return None
    rest = html[i + len("'sizes':"):]
    j = rest.find("]")
    if j < 0:
        return None
    try:
        v = json.loads(rest[:j + 1], parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(v, list) or not v or not all(isinstance(o, dict) for o in v):
        return None
    return [o["name"] if isinstance(o.get("name"), str) else "" for o in v]


@pytest.fixture(scope="module")
def crawl01(spark):
    return Crawl.open(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_offer_prices(crawl01):
    c = crawl01
    scripts = shop_containers(c).where("profile = 'A'").select(
        "url", "root_ord", fields_a()["script"].alias("script")).collect()
    got = {(r.url, r.root_ord): (r.price, r.currency) for r in fields.offer_prices(c).collect()}
    assert scripts and len(got) == len(scripts)
    for r in scripts:
        assert got[(r.url, r.root_ord)] == offer(r.script), r.script


def test_display_prices(crawl01):
    c = crawl01
    tokens = {r.token: r.currency for r in c.tokens.collect()}
    texts = shop_containers(c).where("profile = 'B'").select(
        "url", "root_ord", fields_b()["price_text"].alias("t")).collect()
    got = {(r.url, r.root_ord): (r.price, r.currency) for r in fields.display_prices(c).collect()}
    assert texts and len(got) == len(texts)
    for r in texts:
        assert got[(r.url, r.root_ord)] == display(r.t, tokens), r.t


def test_script_sizes_and_images(crawl01):
    c = crawl01
    got_sizes = {(r.url, r.root_ord): r.sizes for r in fields.script_sizes_view(c).collect()}
    got_images = {(r.url, r.root_ord): list(r.stock_image_urls) for r in fields.script_images_view(c).collect()}
    urls = sorted({u for u, _ in got_sizes})
    bodies = {r.url: r.html for r in with_bodies(snapshot_keys(c.pages), c.pages).where(F.col("url").isin(urls)).collect()}
    assert got_sizes and got_sizes.keys() == got_images.keys()
    for key, value in got_sizes.items():
        body = bodies[key[0]]
        assert value == sizes(body)
        assert got_images[key] == IMAGE.findall(body)[:5]
