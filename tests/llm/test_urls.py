import random

from eventide.llm.urls import ALLOW, BLOCK, SITE_RULES, Rule, RuleTrie, judge_urls


def slow_find(rules, host, path):
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fitting, key=lambda r: (len(r.text), len(r.host), r.verdict == BLOCK), default=None)


def test_trie_agrees_with_trying_every_rule():
    pick = random.Random(5)
    hosts = ["org", "com", "a.org", "b.a.org", "aa.org", "example.com", "x.example.com"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "//", "/a//b"]
    for _ in range(300):
        rules = [Rule(pick.choice([ALLOW, BLOCK]), pick.choice(hosts), pick.choice(paths)) for _ in range(6)]
        trie = RuleTrie(rules)
        for host in [*hosts, "", "net", "xorg"]:
            for path in [*paths, "/abc/d", "/a/bc/d"]:
                assert trie.find(host, path) == slow_find(rules, host, path)


def test_odd_addresses(spark):
    urls = ["http://Blog.Example.ORG/en/123?x=/es/", "https://example.org/es/1", "http://a.com/de/", "ftp://a.com",
            "no scheme", "", None, "http://x.org", "x://y?u=http://a.org/", "http://a.org:80/é#z", "http://a.com/fr/\n1"]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [tuple(r) for r in judge_urls(df, SITE_RULES, key_cols=["page_id"]).orderBy("page_id").collect()]
    assert got == [
        (0, "blog.example.org", "/en/123", "example.org/en/1", "block"),
        (1, "example.org", "/es/1", "example.org/es/", "block"),
        (2, "a.com", "/de/", "com/de/", "block"),
        (3, "a.com", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"),
        (7, "x.org", "", None, "allow"),
        (8, "y", "", None, "allow"),
        (9, "a.org:80", "/é", None, "allow"),
        (10, "a.com", "/fr/\n1", "com/fr/", "allow"),
    ]


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), SITE_RULES).count() == 0
