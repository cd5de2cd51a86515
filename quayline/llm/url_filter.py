"""URL filtering with allow and block rules, propagating blocks to each URL's aliases.

URLs are aliases if they are transitively connected by redirects or canonical links, in either
direction. A URL that matches a rule gets that rule's verdict, so an explicit allow overrides a
block inherited from an alias. Any other URL is blocked if one of its aliases is blocked by a rule.
"""

import html
from collections.abc import Iterable
from typing import Literal, NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    startswith,
    struct,
    transform,
    translate,
    when,
)

from quayline.llm import texts
from quayline.llm.components import connected_components
from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that any tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_REFRESH_TARGET = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by `evaluate_rules`."""
    schema = pa.schema((name, pa.string()) for name in Rule._fields)
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def evaluate_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matched `rule`, `verdict` and `blocked_by`.

    `pages` has `page_id`, `url` and `html` columns; aliases come from the canonical links and meta
    refresh tags in the HTML. `redirects` can add more as `source` and `target` URL pairs. `rules`
    has `verdict`, `host` and `path` columns and can be arbitrarily large. The longest matching rule
    takes precedence, with ties going to allow rules. `blocked_by` is the page's own blocking rule,
    falling back to the lexicographically smallest one among its aliases.

    URL comparison ignores the scheme, fragment and host case. Link matching also ignores default
    ports and treats an empty path as `/`. A null URL, or one without `://`, has an empty host and
    path, no rule and no alias, and is allowed. Null HTML yields no links. Rules containing a null
    are ignored. Every input row is returned, including those with null or duplicate ids.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    edges = materialize(
        links.select(
            _node_key("source").alias("first"), _node_key("target").alias("second")
        )
        .where("first <> second")
        .distinct()
    )
    aliases = connected_components(edges)
    page_urls = pages.select(
        "page_id",
        _host("url").alias("host"),
        _url_part("url", 2).alias("path"),
        _normalize_url("url").alias("address"),
        _node_key("url").alias("node"),
    )
    addresses = page_urls.select("address").union(aliases.select("node"))
    matches = materialize(_match_rules(addresses, rules))
    blocked_components = (
        aliases.join(matches.where("verdict = 'block'"), col("node") == col("address"))
        .groupBy("component")
        .agg(F.min("rule").alias("inherited"))
    )
    inherited = skew_safe_join(aliases, blocked_components, "component").drop(
        "component"
    )
    joined = skew_safe_join(
        skew_safe_join(page_urls, inherited, "node", how="left"),
        matches,
        "address",
        how="left",
    )
    blocked_by = when(
        ~col("verdict").eqNullSafe("allow"), coalesce("rule", "inherited")
    )
    verdict = when(blocked_by.isNull(), "allow").otherwise("block")
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_by.alias("blocked_by"),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return the `source` and absolute `target` URL of each canonical link and meta refresh tag."""

    @arrow_udf("string")
    def resolve_urls(bases: pa.Array, links: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, texts.to_strings(bases), texts.to_strings(links)),
            pa.string(),
        )

    is_canonical = _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    is_refresh = lower(_extract_attribute("http-equiv")) == "refresh"
    refresh_target = regexp_extract(_extract_attribute("content"), _REFRESH_TARGET, 1)
    link = when(is_canonical, _extract_attribute("href")).when(
        is_refresh, refresh_target
    )
    tags = array_remove(regexp_extract_all("html", lit(_HEAD_TAG), 1), "")
    return (
        pages.select("url", explode(tags).alias("tag"))
        .select("url", link.alias("link"))
        .where("link <> ''")
        .select(col("url").alias("source"), resolve_urls("url", "link").alias("target"))
    )


def _resolve_url(base: str, link: str) -> str | None:
    try:
        return urljoin(base, html.unescape(link).strip())
    except ValueError:
        return None


def _extract_attribute(name: str) -> Column:
    value = regexp_extract(
        "tag", rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1
    )
    return btrim(value, lit("\"'"))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and `verdict` for each distinct matched `address`."""
    valid_rules = rules.select(
        _ascii_lower(col("host")).alias("domain"),
        col("path").alias("prefix"),
        "verdict",
    ).dropna()
    # Host suffixes with more labels than the deepest rule domain can never match.
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host = _host("address")
    suffixes = transform(
        sequence(lit(1), lit(max_labels)),
        lambda num_labels: call_function(
            "substring_index", host, lit("."), -num_labels
        ),
    )
    rule = concat("domain", "prefix").alias("rule")
    precedence = struct(length(rule), col("verdict") == "allow", rule, "verdict")
    return (
        addresses.dropna()
        .select("address", explode(array_distinct(suffixes)).alias("domain"))
        .join(valid_rules, "domain")
        .where(startswith(_url_part("address", 2), "prefix"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
        .select("address", "winner.rule", "winner.verdict")
    )


def _url_part(url_col: str, group: int) -> Column:
    return coalesce(regexp_extract(url_col, _URL_PARTS, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _host(url_col: str) -> Column:
    return _ascii_lower(_url_part(url_col, 1))


def _normalize_url(url_col: str) -> Column:
    """Normalise a URL for rule matching, dropping scheme and fragment; null if it has no host."""
    address = concat(
        lit("://"), _host(url_col), _url_part(url_col, 2), _url_part(url_col, 3)
    )
    return when(_host(url_col) != "", address)


def _node_key(url_col: str) -> Column:
    """Return the canonical graph node key shared by all equivalent forms of a URL."""
    host = regexp_replace(_host(url_col), r":(?:80|443)\z", "")
    path = regexp_replace(_url_part(url_col, 2), r"\A\z", "/")
    return when(host != "", concat(lit("://"), host, path, _url_part(url_col, 3)))
