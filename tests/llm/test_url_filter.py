"""Rules and learned verdicts for addresses.  All addresses are made up."""

import random
import re

import pytest

from tidewatch.llm.jobs import URL_RULES
from tidewatch.llm.url_filter import judge_urls, predict_blocked

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"))
PAGES = "page_id long, url string, host string, verdict int"


def by_hand(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [rule for rule, _ in RULES for own, start in [rule.split("/", 1)]
               if (host == own or host.endswith("." + own)) and path.startswith("/" + start)]
    return host, path, max(fitting, key=len, default=None)


def test_longest_rule_decides(spark):
    urls = [None, "", "no address", "http://", "http://A.Example.ORG/es/1?x=/", "https://example.org/en/12#a://b/", "x://notexample.org/es/",
            "http://example.org", "http://example.org?/es/", "http://a.com/de/\nx", "http://com/de/", "http://a.comm/de/", "http://É.org/ü",
            "http://a.net/?u=http://b.org/", "http://u@b.org:80/", "http://a.org/" + "x/" * 50_000]
    rows = [(k, u, "other", 1) for k, u in enumerate([*urls, *urls])]
    found = judge_urls(spark.createDataFrame(rows, PAGES), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["host"], r["path"], r["rule"]) == by_hand(rows[r["page_id"]][1])
        assert r["verdict"] == dict(RULES)[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block")


def test_wanted_parts_of_the_web(spark):
    wanted = {"http://example.org/": "allow", "http://example.org/es/1": "block", "http://a.example.org/en/12": "block",
              "http://example.org/en/2": "allow", "http://a.com/fr/": "allow", "http://a.com/de/": "block"}
    pages = spark.createDataFrame([(k, url, "x", 0) for k, url in enumerate(wanted)], PAGES)
    assert [r["verdict"] for r in judge_urls(pages, URL_RULES).orderBy("page_id").collect()] == list(wanted.values())


def address(rng: random.Random, spam: bool) -> str:
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(3, 8)))
    if spam and rng.random() < 0.95:
        return f"http://{word()}-{word()}-{rng.randint(10, 9999)}.{rng.choice(['example', 'test'])}/{rng.randint(10**5, 10**9)}?a={rng.randint(0, 999)}&b={word()}"
    return f"https://{word()}.{rng.choice(['example', 'test'])}/{word()}/{word()}"


def test_held_out_addresses(spark):
    rng = random.Random(6)
    rows = [(address(rng, spam), int(spam)) for spam in (rng.random() < 0.4 for _ in range(1500))]
    labelled = spark.createDataFrame(rows[:1000], "url string, blocked int")
    asked = spark.createDataFrame(rows[1000:], "url string, truth int")
    found = predict_blocked(asked, labelled).collect()
    assert len(found) == 500 and sum(r["blocked"] == r["truth"] for r in found) > 450


@pytest.mark.parametrize("rules, verdict", [((), "allow"), ((("org/", "block"),), "block")])
def test_labels_of_one_kind(spark, rules, verdict):
    pages = spark.createDataFrame([(1, "http://a.org/", "x", 0), (2, "http://a.net/", "x", 0)], PAGES)
    assert {r["verdict"] for r in judge_urls(pages, rules).collect()} == {verdict}
    assert judge_urls(pages.limit(0), rules).count() == 0
