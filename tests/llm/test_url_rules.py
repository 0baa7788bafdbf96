"""Tests for URL rule matching against a brute-force check of every rule on every URL. All URLs are synthetic."""

import itertools
import re

from reelmill.llm.url_rules import (
    ALLOW,
    BLOCK,
    UNWANTED_PATTERNS,
    index_rules,
    apply_url_rules,
    build_rule_table,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_tuples,
)

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de": BLOCK,
    "org/fr/": ALLOW,
    "Test": BLOCK,
}
SITE_RULES |= {"a.org/f": BLOCK, "bücher.example/": ALLOW, "example.com/a+b(*": BLOCK}
PATTERN_RULES = {
    "^casino^": BLOCK,
    "||ads^": BLOCK,
    "ban*ner": BLOCK,
    "/free/*.php^": BLOCK,
    "^casino^royale^": ALLOW,
}
PATTERN_RULES |= {"?q=\\E.": BLOCK}


def fold(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def evaluate_url_rules(url):
    _, _, schemeless_url = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", schemeless_url).groups()
    host = fold(host)

    def matches_site(rule):
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{fold(domain)}") and path.startswith(
            slash + path_prefix
        )

    def matches_pattern(rule):
        wildcard_regexes = {"*": ".*", "^": r"(\A|\Z|[^a-z0-9])"}
        regex = "".join(
            wildcard_regexes.get(character, re.escape(character))
            for character in fold(rule).removeprefix("||")
        )
        return re.search(
            r"\A([^/?#]*\.)?" * rule.startswith("||") + regex,
            fold(schemeless_url),
            re.DOTALL,
        )

    site, pattern = (
        max(
            filter(predicate, rules),
            key=lambda rule: (len(rule), rules[rule], rule),
            default=None,
        )
        for predicate, rules in (
            (matches_site, SITE_RULES),
            (matches_pattern, PATTERN_RULES),
        )
    )
    return (
        host,
        path,
        site,
        pattern,
        SITE_RULES.get(site) or PATTERN_RULES.get(pattern) or ALLOW,
    )


def test_indexed_rule_lookup_matches_brute_force(spark, at_both_sizes):
    hosts = [
        "",
        "net",
        "Example.NET",
        "a.b.example.net",
        "notexample.net",
        "example.net:80",
        "u@example.com",
        "a.org",
    ]
    hosts += [
        "example.com",
        "planet",
        "x.test",
        "BÜCHER.example",
        "bücher.example",
        "ads.x",
        "roads.x",
        "a\n.net",
    ]
    hosts += ["m.casino-win.org", "casinos.org", "net\n", "ne\u212a.test."]
    paths = [
        "",
        "/",
        "/en/1",
        "/EN/1",
        "/en",
        "/deutsch",
        "/fr/\n",
        "?u=http://example.net/en/",
        "#/fr/",
        "/a+b(*c",
    ]
    paths += [
        "/Casino_Royale",
        "/urbanplanner",
        "/free/a/b.PHP?x",
        "/free/b.php5",
        "/x.ads/",
        "/?q=\\E.",
        "/ads",
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://" + "a." * 20_000 + "net/" + "en/" * 20_000,
    ]
    urls += [
        f"https://{host}{path}" for host, path in itertools.product(hosts, paths)
    ] + ["http://a.net/"] * 150
    pages = with_conflicting_columns(
        create_df(spark, [(url,) for url in urls], "url string"),
        "Host",
        "rule",
        "address",
        "page",
    )
    result = apply_url_rules(pages, build_rule_table(spark, SITE_RULES, PATTERN_RULES))
    assert {"address", "odd.name"} < set(result.columns)
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "pattern", "verdict"),
        [(url, *evaluate_url_rules(url)) for url in urls],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    observed_tokens = create_df(
        spark,
        [(token,) for token in ["com"] * 9 + ["example"] * 5 + ["en"] * 7],
        "token string",
    )
    rules = build_rule_table(
        spark,
        {"example.com/en/": BLOCK, "com/en/rare": BLOCK},
        {"/en/rare*": BLOCK, "open": BLOCK},
    )
    expected = [
        ("example.com/en/", "example"),
        ("com/en/rare", "en"),
        ("/en/rare*", "en"),
        ("open", ""),
    ]
    assert_rows_equal(
        index_rules(rules, observed_tokens).select("rule", "token"), expected
    )


def test_invalid_rules_are_ignored(spark):
    rules = [
        ("site", None, BLOCK),
        ("pattern", "", BLOCK),
        (None, "net/", BLOCK),
        ("site", "net/", None),
    ]
    rules = create_df(
        spark,
        [*rules, ("site", "net/?a", BLOCK)],
        "kind string, rule string, verdict string",
    )
    result = apply_url_rules(
        create_df(spark, [("http://a.net/?a",)], "url string"),
        with_conflicting_columns(rules, "token"),
        "unknown",
    )
    assert collect_tuples(result.select("rule", "pattern", "verdict")) == [
        (None, None, "unknown")
    ]


def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_tables):
    rules = build_rule_table(spark, SITE_RULES, dict.fromkeys(UNWANTED_PATTERNS, BLOCK))
    plan = get_executed_plan(
        apply_url_rules(
            spark.read.parquet(f"{tiny_tables}/pages.parquet"), rules
        ).select("url", "verdict")
    )
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
