"""URL allowlist and blocklist filtering, with blocks propagated across URL aliases.

Two URLs are aliases if a redirect or canonical link connects them. If a rule blocks any URL in a
connected component of aliases, the whole component is blocked, except for explicitly allowed URLs.
"""

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    when,
)

from offermill.llm.frames import make_arrow_udf, lower_ascii, unique_column_name
from offermill.operators.distribution import AdaptiveLookup, skew_join
from offermill.operators.graph import connected_components
from offermill.workspace import checkpointed

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?\s*canonical\b)\s[^<>]*"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)\s[^<>]*"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
# Maximum number of labels in a DNS name, and therefore in a rule's host.
_MAX_LABELS = 127


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://`, if any, up to `/`, `?` or `#`."""
    return lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to `?` or `#`. Empty if there is no `://`."""
    return _url_part(url, 2)


def extract_page_aliases(pages: DataFrame) -> DataFrame:
    """Extract (`url`, `target`) pairs from the canonical link and meta refresh in each `html`.

    Relative targets are resolved against the page's URL. HTML comments and scripts are ignored.
    """
    markup = regexp_replace("html", _INERT_MARKUP, "")
    targets = [
        regexp_extract(regexp_extract("markup", tag_re, 0), target_re, 1)
        for tag_re, target_re in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    links = (
        pages.filter(
            col("url").isNotNull() & col("html").rlike("(?i)canonical|refresh")
        )
        .select("url", markup.alias("markup"))
        .select("url", explode(array(*targets)).alias("link"))
        .filter("link != ''")
    )
    return links.select(
        "url", make_arrow_udf(_resolve_urls, "string")("url", "link").alias("target")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `alias_rule` and `verdict` for each row's `url`.

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain by
    path prefix. The longest match (host plus path) is returned as `rule`, and allow rules win ties.
    A URL with no matching rule is allowed unless an alias is blocked, as recorded in `alias_rule`.
    `aliases` has `url` and `target`, from `extract_page_aliases`, a crawler's redirect log, or
    both. URL comparison ignores the scheme, fragment and host case.

    A null URL, or one without `://`, has an empty host and path, no aliases, and is allowed. Rules
    with a null host or verdict are ignored, and a null path matches every path.
    """
    rule_lookup = AdaptiveLookup(
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")).select(
            lower_ascii(col("host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
    )
    key_col, rule_col, alias_col = (
        unique_column_name(pages, name) for name in ("_key", "_own", "_inherited")
    )
    url = col("url")
    best_rules = _find_best_rules(
        pages.select(_normalise_url(url).alias("node")), rule_lookup
    ).toDF(key_col, rule_col)
    blocked_aliases = AdaptiveLookup(
        _propagate_blocks(aliases, rule_lookup).toDF(key_col, alias_col)
    )
    joined = skew_join(
        pages.withColumn(key_col, _normalise_url(url)), best_rules, [key_col], "left"
    )
    joined = blocked_aliases.join_to(joined, [key_col], "left")
    alias_rule = when(col(rule_col).isNull(), col(alias_col))
    alias_verdict = when(alias_rule.isNull(), ALLOW).otherwise(BLOCK)
    output_cols = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": col(rule_col).rule,
        "alias_rule": alias_rule,
        "verdict": coalesce(col(rule_col).verdict, alias_verdict),
    }
    return joined.withColumns(output_cols).drop(key_col, rule_col, alias_col)


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def _normalise_url(url: Column) -> Column:
    """Strip the scheme and fragment, keeping `://` so `url_host` and `url_path` still work."""
    return concat(lit("://"), url_host(url), url_path(url), _url_part(url, 3))


def _find_best_rules(nodes: DataFrame, rules: AdaptiveLookup) -> DataFrame:
    """Return the longest matching rule per `node`, if any, by joining on each domain suffix."""
    host = col("host")
    n_labels = least(regexp_count(host, lit(r"\.")) + 1, lit(_MAX_LABELS))
    domains = (
        nodes.select("node", url_host(col("node")).alias("host"))
        .select("node", "host", explode(sequence(lit(1), n_labels)).alias("n_labels"))
        .selectExpr("node", "substring_index(host, '.', -n_labels) AS domain")
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    matches = rules.join_to(domains, ["domain"]).filter(
        url_path(col("node")).startswith(col("prefix"))
    )
    return matches.groupBy("node").agg(F.max(precedence).alias("best"))


def _propagate_blocks(aliases: DataFrame, rules: AdaptiveLookup) -> DataFrame:
    """Return each `node` of a component with a blocked URL, and the block rule that sorts first."""
    url, target = col("url"), col("target")
    edges = aliases.filter((url_host(url) != "") & (url_host(target) != "")).select(
        _normalise_url(url).alias("src"), _normalise_url(target).alias("dst")
    )
    components = checkpointed(connected_components(checkpointed(edges)))
    blocked_components = (
        components.join(_find_best_rules(components, rules), "node")
        .filter(col("best.verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("best.rule").alias("rule"))
    )
    return skew_join(components, blocked_components, ["component"]).select(
        "node", "rule"
    )


def _resolve_urls(urls: pa.Array, links: pa.Array) -> pa.Array:
    def resolve_link(base_url: str, link: str) -> str | None:
        try:
            return urljoin(base_url, unescape(link))
        except ValueError:
            return None

    return pa.array(map(resolve_link, urls.to_pylist(), links.to_pylist()), pa.string())
