"""URL rules and their spread to aliases. All sites are made up for the tests."""

from quayline.llm import url_filter
from quayline.llm.queries import URL_RULES
from quayline.llm.url_filter import Rule
from tests.llm.support import table
from tests.support import assert_same_rows


def run_url_filter(spark, pages, rules, redirects=()):
    return url_filter.evaluate_rules(
        table(spark, pages, page_id="int64", url="string", html="string"),
        url_filter.create_rule_table(spark, rules),
        table(spark, list(redirects), source="string", target="string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://M.Example.org/es/a?b#c": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/://a.org/": ("com", "/de/://a.org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://É.NET/a\nb": ("É.net", "/a\nb", None, "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, [(None, url, None) for url in cases] * 2, URL_RULES)
    assert_same_rows(
        result.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        Rule("block", "bad.test", "/"),
        *(Rule(v, "ok.test", "/") for v in ("block", "allow")),
    ]
    canonical = '<link rel="canonical" href="https://bad.test/x?a=1&amp;b=2">'
    pages = [
        (1, "http://a.test/1", "text " * 200_000 + canonical),
        (2, "http://a.test/dir/2", "<LINK href=../1 REL='alternate Canonical'>"),
        (
            3,
            "http://b.test/",
            """<meta content="0; URL='//A.test/dir/2#a'" http-equiv=Refresh>""",
        ),
        (4, "http://ok.test/", canonical),
        (5, "http://hop.test/30", ""),
        (6, "http://c.test/", f"<!-- {canonical} --><script>'{canonical}'</script>"),
        (7, "http://d.test/", canonical.replace("canonical", "stylesheet")),
        (8, "http://a.test/1?other", '<link rel="canonical" href="http://[broken">'),
        (9, None, canonical),
    ]
    redirects = [
        (f"http://hop.test/{n + 1}", f"https://hop.test/{n}") for n in range(30)
    ]
    redirects += [
        ("http://bad.test/x?a=1&b=2", "http://hop.test/0"),
        (None, "http://c.test/"),
    ]
    result = run_url_filter(spark, pages, rules, redirects).select(
        "page_id", "verdict", "blocked_by"
    )
    blocked = [(page_id, "block", "bad.test/") for page_id in (1, 2, 3, 5)]
    assert_same_rows(
        result, [*blocked, *((page_id, "allow", None) for page_id in (4, 6, 7, 8, 9))]
    )


def test_alias_matching_normalizes_default_port_and_root_path(spark):
    pages = [
        (1, "http://a.test/", '<link rel="canonical" href="https://bad.test">'),
        (2, "http://b.test/x", '<link rel="canonical" href="https://a.test:443">'),
        (3, "http://a.test", ""),
        (4, "http://a.test:8080/", ""),
        (5, "http://b.test/x/", ""),
    ]
    result = run_url_filter(spark, pages, [Rule("block", "bad.test", "/")]).select(
        "page_id", "verdict"
    )
    assert_same_rows(
        result, [(1, "block"), (2, "block"), (3, "block"), (4, "allow"), (5, "allow")]
    )


def test_allows_all_pages_without_valid_rules(spark):
    result = run_url_filter(
        spark, [(1, "http://a.test/", "")], [Rule("block", None, "/")]
    )
    assert_same_rows(result, [(1, "a.test", "/", None, "allow", None)])
