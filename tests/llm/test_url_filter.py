import random
import re

import pyarrow as pa
import pytest

from ledgergate.llm import queries
from ledgergate.llm.url_filter import UrlRule, apply_url_rules
from ledgergate.llm.wildcards import GlobAutomaton
from tests.llm.corpus import get_physical_plan, with_conflicting_columns


def judged(spark, urls, rules, **kwargs) -> list[tuple]:
    pages = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"), "host", "RULE"
    )
    return [
        (r.host, r.path, r.rule, r.verdict)
        for r in apply_url_rules(pages, rules, **kwargs).collect()
    ]


@pytest.mark.parametrize("seed", range(10))
def test_glob_automaton_matches_equivalent_regex(seed):
    rng = random.Random(seed)
    patterns = [
        "".join(rng.choices("aabbé#*?", k=rng.randint(0, 7))) for _ in range(80)
    ]
    patterns += ["a" * 70 + "*" + "b" * 70]
    texts = ["".join(rng.choices("aabbé😀#", k=rng.randint(0, 9))) for _ in range(500)]
    texts += ["a" * 80 + "b" * 70]
    rng.shuffle(patterns)
    regexes = [
        re.compile(p.replace("?", "[^#]").replace("*", "[^#]*")) for p in patterns
    ]
    expected = [
        next((n for n, p in enumerate(regexes) if p.fullmatch(t)), -1) for t in texts
    ]
    assert (
        GlobAutomaton(patterns, "#").first_match(pa.array(texts)).tolist() == expected
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/x": ("net", "/es/x", "net/es/", "block"),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "http://a.com?next=http://b.net/es/": ("a.com", "", None, "allow"),
        "http://É.com:80/": ("É.com:80", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, cases, queries.SITE_RULES, canonical=False) == list(
        cases.values()
    )


def test_wildcards_anchors_priorities_and_ties(spark):
    rules = [
        UrlRule("block", "ads?.*"),
        UrlRule("block", "*", "/*.exe$"),
        UrlRule("allow", "tools.org", priority=1),
        UrlRule("allow", "tie.org", "/a"),
        UrlRule("block", "tie.org", "/?"),
    ]
    long_path = "/" + "x" * 20_000 + ".exe"
    urls = ["x://m.ads1.org/", "x://ads12.org/", f"x://a{long_path}", "x://a/b.exe/c"]
    urls += ["x://tools.org/b.exe", "x://tie.org/a", "x://tie.org/a"]
    verdicts = [row[3] for row in judged(spark, urls, rules)]
    assert verdicts == ["block", "allow", "block", "allow", "allow", "block", "block"]


def test_non_canonical_urls_cannot_bypass_rules(spark, tmp_path):
    blocked = [
        "a.net:80/es/",
        "a.net./es/",
        "a.net/%65s/",
        "a.net/x/../es/",
        "a.org/x%2Eexe",
        "me:pw@a.net//es/.",
    ]
    blocked += ["a.net\\es\\", "a.%4Eet/x/%2e%2E/es/", "a.n\tet/../es/"]
    allowed = [
        "casino@good.org",
        "a.net/es%2F",
        "a.net/%2565s/",
        "a.net/es",
        "a.org/%23/%zz",
    ]
    rows = [(page_id, f"http://{url}") for page_id, url in enumerate(blocked + allowed)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.verdict for row in actual] == ["block"] * len(blocked) + [
        "allow"
    ] * len(allowed)
    assert [(row.host + row.path, row.rule) for row in actual[:6]] == [
        (url, None) for url in blocked[:6]
    ]


def test_scales_to_100k_rules(spark):
    rules = [UrlRule("block", f"site{i}.example") for i in range(100_000)]
    rules += [
        UrlRule("allow", "example", priority=-1),
        UrlRule("allow", "site7.example", "/open/to/all"),
    ]
    urls = [
        f"x://{url}"
        for url in (
            "www.site99999.example/",
            "site7.example/",
            "site7.example/open/to/all",
        )
    ]
    matched_rules = [
        row[2]
        for row in judged(
            spark, [*urls, "x://site100000.example/", "x://other/"], rules
        )
    ]
    assert matched_rules == [
        "site99999.example",
        "site7.example",
        "site7.example/open/to/all",
        "example",
        None,
    ]


def test_handles_empty_rules_and_empty_input(spark):
    assert judged(spark, ["x://a/"], [], default="block") == [("a", "/", None, "block")]
    assert judged(spark, [], queries.SITE_RULES) == []


def test_plan_prunes_html_column_and_has_no_shuffle(spark, data_dir):
    plan = get_physical_plan(queries.url_verdicts(spark, data_dir))
    assert "html" not in plan and "Exchange" not in plan
