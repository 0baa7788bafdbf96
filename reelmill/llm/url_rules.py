"""URL filtering with rules indexed by their rarest literal token, using only built-in Spark expressions.

A token is a lowercased run of ASCII letters and digits. Each rule is indexed by one token that every matching URL must
contain. A join on tokens finds the few candidate rules for each URL, and only their regular expressions are evaluated,
so the cost scales with the URL count and barely with the rule count. Rules with no such token are checked for all URLs.

There are two kinds of rule, each a row of ``kind, rule, verdict``:

- A ``site`` such as ``example.com/de/`` matches that host and its subdomains if the path starts with the rule's path.
- A ``pattern`` matches anywhere after ``://``, ignoring ASCII case. ``*`` matches any text, and ``^`` matches the
  start, the end, or a non-alphanumeric character. A leading ``||`` anchors it to the start of a hostname label.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.functions.expressions import evaluate_once
from reelmill.operators.joins import lookup_join
from reelmill.operators.stacking import create_literal_dataframe

ALLOW, BLOCK = "allow", "block"

# A starter blocklist for gambling, adult, pharmacy-spam, link-farm, advertising and login pages.
UNWANTED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^porn^",
    "^xxx^",
    "||adult^",
    "^cheap^pills^",
    "^viagra^",
    "||spam^",
    "^link^farm^",
    "||ads^",
    "||adserver^",
    "/wp-login.php^",
    "/wp-admin/",
)

# Catch-all token added to every URL. It is the join key for rules that have no literal token.
_ANY_URL = ""


def build_rule_table(
    spark: SparkSession, sites: Mapping[str, str], patterns: Mapping[str, str]
) -> DataFrame:
    """Build a rule table from sites and patterns mapped to verdicts. For large lists, use any DataFrame instead."""
    rules = [("site", *rule) for rule in sites.items()] + [
        ("pattern", *rule) for rule in patterns.items()
    ]
    return create_literal_dataframe(
        spark, rules, "kind string, rule string, verdict string"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host, path, rule, pattern, verdict`` based on each row's ``url``, replacing columns with these names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path continues
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. ``rule`` is the longest matching site and
    ``pattern`` the longest matching pattern; ties go to block rules, then to the lexicographically last rule. The site
    verdict takes precedence, then the pattern verdict, then ``default``. Duplicate pages are preserved, and rules are
    deduplicated. Rules that are null, empty, or have an unknown kind or verdict are ignored. Empty ``pages`` gives an
    empty result.
    """
    url = F.col("url").cast("string")
    after_scheme = F.when(
        F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)
    ).otherwise("")
    host = F.regexp_extract("rest", "^[^/?#]*", 0)
    parsed = (
        pages.select(F.struct("*").alias("page"), after_scheme.alias("rest"))
        .withColumns(
            {
                "host": _ascii_lower(host),
                "path": F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1),
            }
        )
        .select(
            "page",
            "host",
            "path",
            evaluate_once(
                F.concat("host", F.substr("rest", F.length("host") + 1))
            ).alias("address"),
        )
    )
    tokens = F.array_append(_extract_tokens(F.col("address"), "[a-z0-9]+"), _ANY_URL)
    url_tokens = parsed.select("address", F.explode(tokens).alias("token"))
    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens), "token", "inner"
    )
    priority = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    best_matches = (
        candidates.filter(F.regexp_like("address", "expression"))
        .groupBy("address")
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, priority)).alias(kind)
                for kind in ("site", "pattern")
            )
        )
    )
    new_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("site.rule"),
        "pattern": F.col("pattern.rule"),
        "verdict": F.coalesce("site.verdict", "pattern.verdict", F.lit(default)),
    }
    page_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_cols
    ]
    return lookup_join(parsed, best_matches, "address").select(
        *page_cols, *(col.alias(name) for name, col in new_cols.items())
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex (``expression``) and the ``token`` from it that occurs in the fewest URLs.

    The index is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    rule_tokens = (
        _compile_rules(rules).withColumn("token", F.explode("tokens")).drop("tokens")
    )
    matched_tokens = lookup_join(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        "token",
        "semi",
    )
    with_counts = lookup_join(
        rule_tokens, matched_tokens.groupBy("token").count(), "token"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rarest_token = F.min(sort_key)["token"].alias("token")
    return materialize(
        with_counts.groupBy("kind", "rule", "verdict", "expression").agg(rarest_token)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's regex (``expression``) and complete ``tokens``: those not next to an unanchored end or ``*``."""
    rule = F.col("rule")
    is_site = F.col("kind") == "site"
    host = _ascii_lower(F.substring_index(rule, "/", 1))
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    label_anchor = F.lit(r"\A(?:[^/?#]*\.)?")
    site_regex = F.concat(
        label_anchor, _escape_regex(host), F.lit("(?![^/?#])"), _escape_regex(path)
    )
    body = _escape_regex(F.regexp_replace(rule, r"\A\|\|", ""))
    body = F.replace(
        F.replace(body, F.lit(r"\*"), F.lit(".*")),
        F.lit(r"\^"),
        F.lit(r"(?:[^a-z0-9]|\A|\z)"),
    )
    pattern_regex = F.concat(
        F.lit("(?is)"), F.when(rule.startswith("||"), label_anchor).otherwise(""), body
    )

    literal = F.when(is_site, F.concat(F.lit("."), host, F.lit("/"), path)).otherwise(
        rule
    )
    tokens = _extract_tokens(literal, "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    is_valid = (
        F.col("kind").isin("site", "pattern")
        & F.col("verdict").isin(ALLOW, BLOCK)
        & (rule != "")
    )
    return rules.filter(is_valid & ~(is_site & rule.rlike("[?#]"))).select(
        "kind",
        "rule",
        "verdict",
        F.when(is_site, site_regex).otherwise(pattern_regex).alias("expression"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_ANY_URL)))
        .alias("tokens"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_tokens(text: Column, token_regex: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(_ascii_lower(text), F.lit(token_regex), 0)
    )
