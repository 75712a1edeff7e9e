"""URL verdicts on made-up pages, and alias groups against a plain search."""

import random

import pytest

from boxstar.llm.url_filters import RULES, alias_groups, filter_urls, matching_rule, page_links

PAGES = "page_id long, url string, html string, verdict int"
BLOCKED = '<link rel="canonical" href="http://b.com/de/9">'


def verdicts(spark, pages):
    frame = spark.createDataFrame([(i, *page, 0) for i, page in enumerate(pages)], PAGES)
    rows = filter_urls(frame, page_links(frame), RULES).orderBy("page_id").collect()
    return [r["verdict"] for r in rows]


def test_only_declared_links_make_aliases(spark):
    assert verdicts(spark, [
        ("no host", BLOCKED), ("neither has this", ""), ("", ""),
        ("http://a.net/", '<link rel="stylesheet" href="http://b.com/de/canonical.css">'),
        ("http://c.net/", f"<!-- {BLOCKED} --><p>"), ("http://d.net/", f"<!-- {BLOCKED}"),
        ("http://e.net/", '<meta name="refresh" content="0; url=http://b.com/de/1">'),
        ("http://f.net/", f"<!-- a note -->{BLOCKED}"),
        ("http://g.net/", "<LINK href='http://b.com/de/9' rel='nofollow canonical' />"),
        ("http://h.net/", '<meta content="0; url=http://b.com/de/1" http-equiv=refresh>'),
    ]) == ["allow"] * 7 + ["block"] * 3


def test_long_and_broken_pages_take_little_time(spark):
    pages = ["<link " * 300_000, "<!-- " * 300_000, "<link rel=" * 200_000 + BLOCKED, " rel=canonical" * 200_000]
    assert verdicts(spark, [(f"http://a{i}.net/", html) for i, html in enumerate(pages)]) == ["allow", "allow", "block", "allow"]


def test_allowed_alias_outweighs_blocked_ones_along_a_chain(spark):
    chain = [(f"http://p{i}.net/", f'<link rel=canonical href="http://p{i + 1}.net/">') for i in range(30)]
    blocked = [*chain, ("http://p30.net/", BLOCKED)]
    assert verdicts(spark, blocked) == ["block"] * 31
    assert verdicts(spark, [*blocked, ("http://p9.net/?utm_source=x", '<link rel=canonical href="http://b.com/fr/1">')]) == ["allow"] * 32


def test_repeated_rows_and_equally_long_rules(spark):
    assert verdicts(spark, [("http://x.com/de/1", None)] * 3 + [("http://x.com/fr/1", None)]) == ["block"] * 3 + ["allow"]
    page = spark.createDataFrame([("a.com", "/x")], "h string, p string")
    rules = [("block", "com/x"), ("allow", "com/x")]
    for order in (rules, rules[::-1]):
        assert page.select(matching_rule(page.h, page.p, order).verdict).first()[0] == "allow"


def test_empty_table(spark):
    assert verdicts(spark, []) == []


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    names = [f"{rng.random()}" for _ in range(300)]
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(180)]
    pairs += list(zip(names[:60], names[1:60])) + [("hot", n) for n in names[100:160]] + pairs[:9] + [(None, "x")]
    group = {n: n for pair in pairs if None not in pair for n in pair}
    for _ in range(400):
        for a, b in pairs:
            if a is not None:
                group[a] = group[b] = min(group[a], group[b])
    alone = {n for n in group} - {n for a, b in pairs if a not in (None, b) for n in (a, b)}
    got = alias_groups(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r["address"]: r["alias"] for r in got} == {n: g for n, g in group.items() if n not in alone}
    assert len(got) == len(group) - len(alone)
