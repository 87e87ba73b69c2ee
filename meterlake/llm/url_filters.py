"""Allow or block URLs using rule lists of any size, without evaluating every rule against every URL.

Each rule is indexed by a token that every matching URL must contain, choosing the least frequent one among the URLs.
Joining on URL tokens yields candidate rules, and only their regexes are evaluated. Everything runs as native Spark
expressions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = "[a-z0-9]+"
# A token next to a wildcard may match only part of a URL token, so it cannot be the rule's index key.
_WHOLE_TOKEN = "(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"
# Added to every URL as the join key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_BOUNDARY = r"(?:\A|\z|[\W_])"


def evaluate_urls(
    pages: DataFrame, sites: DataFrame, patterns: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` and ``pattern``, and ``verdict`` per row.

    ``sites`` has ``host``, ``path`` and ``action``. A site rule matches its host and all subdomains by path prefix.
    ``patterns`` has ``pattern`` and ``action``; see :func:`compile_patterns`. The longest matching site rule takes
    precedence, then the longest matching pattern, then ``default``. Ties in length resolve to block.

    A URL that is null or has no ``://`` gets an empty host and path. Rules containing a null are ignored, and an action
    other than allow or block raises an error. Duplicate rows get the same verdict, extra columns are ignored, and empty
    input yields no rows.
    """
    urls = parse_urls(pages)
    targets = materialize(urls.select("target").distinct())
    url_tokens = targets.withColumn("token", F.explode(_tokenize("target", _TOKEN)))
    rules = compile_sites(sites).unionByName(compile_patterns(patterns))
    candidates = Lookup.of(index_rules(rules, url_tokens)).join_to(
        url_tokens, ["token"], "inner"
    )

    priority = F.struct(F.length("rule"), "action", "rule")
    best_matches = (
        candidates.where(F.regexp_like("target", F.col("regex")))
        .groupBy("target")
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, priority)).alias(kind)
                for kind in ("site", "pattern")
            )
        )
    )
    # Joining to a materialized table lets AQE split partitions skewed by heavily duplicated URLs.
    return urls.join(materialize(best_matches), "target", "left").select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("site.rule").alias("rule"),
        F.col("pattern.rule").alias("pattern"),
        F.coalesce("site.action", "pattern.action", F.lit(default)).alias("verdict"),
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, lowercase ``host``, ``path``, and the match ``target`` (host, path and query)."""
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    parsed = pages.select(
        "page_id", "url", _lower(host).alias("host"), path.alias("path")
    )
    return parsed.withColumn("target", F.concat("host", "path", query))


def compile_sites(sites: DataFrame) -> DataFrame:
    """Compile site rules to regular expressions. Paths are literal and case-sensitive."""
    host, path = _lower("host"), F.col("path")
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    return _compile_rules(
        sites,
        "site",
        F.concat(host, path),
        regex,
        outline=F.concat(host, F.lit("/"), path, F.lit("*")),
    )


def compile_patterns(patterns: DataFrame) -> DataFrame:
    """Compile patterns to case-insensitive regular expressions that match anywhere in a URL's host, path and query.

    ``*`` matches any characters, and ``^`` matches either end of the URL or one character other than an ASCII letter or
    digit. A leading ``||`` anchors the pattern to the start of the host or of a subdomain, a trailing ``|`` to the end.
    """
    pattern = F.col("pattern")
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    body_regex = F.replace(
        F.replace(_escape_regex(body), F.lit(r"\*"), F.lit(".*")),
        F.lit(r"\^"),
        F.lit(_BOUNDARY),
    )
    regex = F.concat(
        F.lit("(?is)"),
        F.when(host_anchored, _HOST_OR_SUBDOMAIN).otherwise(""),
        body_regex,
        F.when(end_anchored, r"\z").otherwise(""),
    )
    outline = F.concat(
        F.when(host_anchored, "").otherwise("*"),
        body,
        F.when(end_anchored, "").otherwise("*"),
    )
    return _compile_rules(patterns, "pattern", pattern, regex, outline)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate compiled rules and index each by its ``token`` that is least frequent in ``url_tokens``."""
    rule_tokens = rules.withColumn("token", F.explode("tokens"))
    matches = Lookup.of(rule_tokens.select("token").distinct()).join_to(
        url_tokens.select("token"), ["token"], "inner"
    )
    rule_token_counts = Lookup.of(matches.groupBy("token").count()).join_to(
        rule_tokens, ["token"]
    )
    sort_key = F.struct(
        F.col("token") == _CATCH_ALL_TOKEN, F.coalesce("count", F.lit(0)), "token"
    )
    return rule_token_counts.groupBy("kind", "rule", "action", "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )


def _compile_rules(
    rules: DataFrame, kind: str, name: Column, regex: Column, outline: Column
) -> DataFrame:
    """Validate and tokenize rules. ``outline`` is the rule text with a ``*`` wherever extra characters may match."""
    action_error = F.raise_error(
        F.concat(F.lit("a URL rule must allow or block, not "), "action")
    )
    return rules.where(name.isNotNull() & F.col("action").isNotNull()).select(
        F.lit(kind).alias("kind"),
        name.alias("rule"),
        F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action"))
        .otherwise(action_error)
        .alias("action"),
        regex.alias("regex"),
        _tokenize(outline, _WHOLE_TOKEN).alias("tokens"),
    )


def _tokenize(text: Column | str, token_regex: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(_lower(text), F.lit(token_regex), 0),
        F.array(F.lit(_CATCH_ALL_TOKEN)),
    )


def _lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
