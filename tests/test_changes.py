"""Page histories, dry runs of settings and learned fields. All pages, settings and products are made up."""

import copy
import datetime as dt
import json
import random

from shop_pages import A_PRODUCT, SETTINGS, T0, crawl
from vitrine.operators.page_history import catalog_history
from vitrine.plans.dry_run import settings_dry_run

URL = "https://www.alpha.example/p/{}.html"


def test_history_equals_the_states_in_order(spark):
    rng = random.Random(9)
    states = [(200, A_PRODUCT, 29.989999771118164), (200, A_PRODUCT.replace("29.99", "5"), 5.0), (404, "gone", None), (404, None, None),
              (200, "<html></HTML>", None), (503, None, "skip"), (200, A_PRODUCT.replace("</html>", ""), "skip")]
    rows = []
    for page_id in range(160):
        status, html, price = rng.choice(states)
        rows.append((page_id, None, URL.format(rng.randrange(9)), T0 + dt.timedelta(hours=rng.randrange(40)), status, html, price))
    rows += [(200 + k, 2, URL.format("never"), T0 + dt.timedelta(hours=k), 404, None, None) for k in range(3)]
    rows.append((300, 2, "https://elsewhere.example/", T0, 200, A_PRODUCT, 1.0))
    expected = []
    for url in {row[2] for row in rows if "alpha" in row[2]}:
        told = {}
        for row in sorted(row for row in rows if row[2] == url and row[6] != "skip"):
            told.setdefault(row[3], row[6])
        series = []
        for at, price in sorted(told.items()):
            if series and series[-1][1] == price:
                series[-1][2] += 1
            else:
                series.append([at, price, 1])
        ends = [start for start, _, _ in series[1:]] + [None]
        if any(price for _, price, _ in series):
            expected += [(url, start, end, price is not None, price, n) for (start, price, n), end in zip(series, ends)]
    arrived = [row[:6] for row in rows]
    found = catalog_history(crawl(spark, page_rows=arrived[::2] + arrived[:9:2], late_pages=arrived[1::2])).collect()
    naive = [(r.url, r.valid_from, r.valid_to, r.present, r.price, r.fetches) for r in found]

    def text(listed):
        return sorted(str(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)) for row in listed)

    assert text(naive) == text(expected) and len(expected) > 20


def test_settings_are_compared_with_the_valid_version_before(spark):
    other = copy.deepcopy(SETTINGS)
    del other["scraperConfig"]["locales"]["beta"]
    other["scraperConfig"]["locales"]["alpha"][0]["alpha3Code"] = "KAZ"
    bodies = [json.dumps(SETTINGS), "not json", json.dumps(other), json.dumps({"scraperConfig": {"locales": {}}})]
    saved = [(k, body, T0 + dt.timedelta(days=k)) for k, body in enumerate(bodies, 1)]
    found = {(r.setting_id, r.url.split("/")[-1]): (r.change, r.old_sex, r.sex, r.old_category, r.category, r.country)
             for r in settings_dry_run(crawl(spark, shop_settings=saved)).collect()}
    lost = {key: row[0] for key, row in found.items() if key[0] == 4}
    assert lost == {(4, f"{k}.html"): "lost" for k in (1, 2, 3)}
    assert {key[1]: (row[0], row[5]) for key, row in found.items() if key[0] == 3} == {
        "productpage.7.html": ("lost", None), **{f"{k}.html": ("changed", "KAZ") for k in (1, 2, 3)}}
    assert settings_dry_run(crawl(spark, shop_settings=saved[:2])).count() == 0
