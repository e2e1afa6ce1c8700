"""URL verdicts by a large rule table against trying every rule, and digests that nearly agree; made-up rows."""

import random
import re

import numpy as np

from humeur.llm import perfect_hash, url_filter


def test_twenty_thousand_rules_equal_trying_each(spark):
    rng = random.Random(6)
    name = lambda: rng.choice("abcdefgh") + str(rng.randrange(4000))
    rules = {url_filter.host_rule(rng.choice(["allow", "block"]), f"{name()}.{rng.choice(['com', 'net'])}/{rng.choice(['', 'en/'])}")
             for _ in range(24_000)}
    rules = tuple({r.name: r for r in rules}.values())
    assert len(rules) > 20_000
    urls = [f"http://{rng.choice(['', 'www.'])}{name()}.{rng.choice(['com', 'net'])}/{rng.choice(['', 'en/', 'en'])}{i}"
            for i in range(500)] + [None, "http://"]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge(pages.select("url"), url_filter.rule_table(spark, rules)).collect()}
    compiled = [(re.compile(r.pattern), r) for r in rules]
    for url in urls:
        fits = [r for pattern, r in compiled if url and pattern.search(url.split("://")[1])]
        best = max(fits, key=lambda r: len(r.name), default=None)
        assert found[url] == ((best.name, best.verdict) if best else (None, "allow"))
    assert sum(rule is not None for rule, _ in found.values()) > 50


def test_digests_that_share_some_words_get_their_own_slots():
    digests = np.zeros((40, 4), np.uint64)
    digests[:10, 0], digests[10:20, 1], digests[20:30, 2], digests[30:, 3] = (np.arange(1, 11),) * 4
    assert sorted(perfect_hash.build_levels(digests)[2]) == list(range(40))
