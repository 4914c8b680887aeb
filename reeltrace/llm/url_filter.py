"""Allow or block URLs by host and path rules, using only built-in Spark functions."""

from __future__ import annotations

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.bloom_cascade import MAX_BYTES, Cascade, CascadeTooLarge
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import exprs

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

log = logging.getLogger(__name__)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``; empty if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path; a null path matches every path. The longest ``host + path`` takes precedence. Ties prefer block
    over allow, then the last rule in sort order. Rules are deduplicated, and those without a host or a known verdict
    are ignored. An unmatched or null URL gets a null ``rule`` and the ``default`` verdict.

    Each URL expands to a few candidate rule keys. One Bloom filter cascade, exact over the input's candidate keys,
    identifies which are rules, and a second identifies which of those block. Rows are never shuffled, so host skew
    has no cost. If a cascade would exceed ``max_bytes``, this falls back to a join with identical results.

    All rows and other columns are preserved, including duplicates and URLs of any length; empty input gives empty
    output. Existing columns with the same names as the added ones are replaced.
    """
    valid_rules = _normalise_rules(rules)
    rule_sizes = valid_rules.agg(
        *exprs("collect_set(n_labels)", "collect_set(path_length)")
    ).first()
    keys = _candidate_rule_keys(F.col("host"), F.col("path"), *map(sorted, rule_sizes))
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    )
    try:
        rule_filter = Cascade.build(
            valid_rules, parsed_pages.select(F.explode(keys).alias("key")), max_bytes
        )
        block_filter = Cascade.build(
            valid_rules.where("blocks"), valid_rules, max_bytes
        )
    except CascadeTooLarge as exc:
        log.warning(
            "the URL rules are joined because their cascade is too large: %s", exc
        )
        with_rule = _join_best_rule(parsed_pages, valid_rules, keys)
    else:
        matches = F.transform(
            F.filter(keys, rule_filter.contains),
            lambda key: _rule_priority(key, block_filter.contains(key)),
        )
        with_rule = parsed_pages.withColumn("rule", F.array_max(matches))
    is_blocked = F.col("rule.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return with_rule.withColumn("verdict", verdict).withColumn(
        "rule", F.col("rule.key")
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, deduplicated. Hosts have no slash and paths start with one, so keys can't collide."""
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.select(
        _ascii_lower("host").alias("host"), path.alias("path"), "verdict"
    ).where(
        f"verdict IN ('{ALLOW}', '{BLOCK}') AND host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    group_cols = exprs(
        "host || path AS key",
        "size(split(host, '[.]')) AS n_labels",
        "length(path) AS path_length",
    )
    return valid_rules.groupBy(*group_cols).agg(
        *exprs(f"bool_or(verdict = '{BLOCK}') AS blocks")
    )


def _candidate_rule_keys(
    host: Column, path: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Combine every host suffix with every path prefix, using only the sizes that occur in the rules."""
    host_suffixes = F.transform(
        F.lit(label_counts).cast("ARRAY<INT>"), lambda count: _last_labels(host, count)
    )
    path_prefixes = F.transform(
        F.lit(path_lengths).cast("ARRAY<INT>"), lambda length: F.left(path, length)
    )

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(
            F.array_distinct(path_prefixes), lambda prefix: F.concat(domain, prefix)
        )

    return F.flatten(F.transform(F.array_distinct(host_suffixes), build_domain_keys))


def _join_best_rule(
    parsed_pages: DataFrame, valid_rules: DataFrame, keys: Column
) -> DataFrame:
    candidates = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("key", F.explode(keys))
    )
    matches = lookup_join(
        candidates, valid_rules.select("key", "blocks"), "key", how="inner"
    )
    best_rules = matches.groupBy("host", "path").agg(
        F.max(_rule_priority(F.col("key"), F.col("blocks"))).alias("rule")
    )
    packed = parsed_pages.select(F.struct("*").alias("page"), "host", "path").select(
        "host", "path", "page"
    )
    return lookup_join(packed, best_rules, "host", "path").select("page.*", "rule")


def _rule_priority(key: Column, is_blocked: Column) -> Column:
    return F.struct(
        F.length(key).alias("length"), is_blocked.alias("blocks"), key.alias("key")
    )


def _last_labels(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
