"""Exact corpus token statistics, all derived from a single histogram of tokenized document lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.bpe import Tokenizer
from reeltrace.llm.staging import stored
from reeltrace.runtime import exprs

# Suffix sums are computed within each length band and then across bands. No text exceeds 2 GiB, so neither
# window has more than 65,536 rows.
_BAND_LENGTHS = 32_768


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its document count ``n_docs`` and cumulative sums.

    ``docs_at_least`` and ``tokens_at_least`` cover the documents of this length or more. ``truncated_tokens`` is
    the corpus token count after truncating every document to this length. ``shorter_length`` is the previous row's
    length, or -1. ``total_docs`` and ``total_tokens`` are the same on all rows.

    Only ``text`` is read. Rows are neither truncated nor deduplicated; null and empty texts have length 0. Empty
    input gives an empty histogram. Counts are partially aggregated before the shuffle, so common lengths cause no skew.
    """
    lengths = docs.select(tokenizer.count("text").alias("n_tokens"))
    length_counts = stored(
        lengths.groupBy("n_tokens").agg(*exprs("count(*) AS n_docs"))
    )
    banded = length_counts.selectExpr(
        "*", "n_tokens * n_docs AS tokens", f"n_tokens div {_BAND_LENGTHS} AS band"
    )
    band_totals = (
        banded.groupBy("band")
        .agg(
            *exprs(
                "sum(n_docs) AS n_docs",
                "sum(tokens) AS tokens",
                "max(n_tokens) AS longest",
            )
        )
        .selectExpr(
            "band",
            "sum(n_docs) OVER (ORDER BY band DESC) - n_docs AS docs_above",
            "sum(tokens) OVER (ORDER BY band DESC) - tokens AS tokens_above",
            "lead(longest, 1, -1) OVER (ORDER BY band DESC) AS longest_below",
            "sum(n_docs) OVER () AS total_docs",
            "sum(tokens) OVER () AS total_tokens",
        )
    )
    desc_window = "OVER (PARTITION BY band ORDER BY n_tokens DESC)"
    cumulative = banded.join(band_totals, "band").selectExpr(
        "n_tokens",
        "n_docs",
        f"coalesce(lead(n_tokens) {desc_window}, longest_below) AS shorter_length",
        f"docs_above + sum(n_docs) {desc_window} AS docs_at_least",
        f"tokens_above + sum(tokens) {desc_window} AS tokens_at_least",
        "total_docs",
        "total_tokens",
    )
    return cumulative.selectExpr(
        "*", f"{_tokens_after_truncation('n_tokens')} AS truncated_tokens"
    )


def with_percentiles(
    histogram: DataFrame, percents: Sequence[float] = range(101)
) -> DataFrame:
    """Add a ``percentiles`` column listing the values of ``percents`` whose percentile is the row's length.

    The p-th percentile is the smallest length that p percent of the documents don't exceed (nearest rank), so ties
    can map several percentiles to one row. The 0th percentile is the minimum length.
    """
    rank = "greatest(ceil(CAST(p AS DECIMAL(9, 6)) * total_docs / 100), 1)"
    rank_in_row = f"{rank} - (total_docs - docs_at_least) BETWEEN 1 AND n_docs"
    df = histogram.withColumn(
        "percentiles",
        F.lit([float(percent) for percent in percents]).cast("ARRAY<DOUBLE>"),
    )
    return df.withColumn(
        "percentiles", F.expr(f"filter(percentiles, p -> {rank_in_row})")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the number of truncated documents, kept tokens and lost tokens for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit can't be negative")
    # Match each limit to the first row whose length is at least the limit, or to the last row if there is none.
    matches_row = (
        "limit > shorter_length AND (limit <= n_tokens OR docs_at_least = n_docs)"
    )
    with_limits = histogram.withColumn(
        "limits", F.lit(sorted(set(limits))).cast("ARRAY<BIGINT>")
    )
    matched = with_limits.selectExpr(
        "*", f"explode(filter(limits, limit -> {matches_row})) AS context_limit"
    )
    tokens_kept = _tokens_after_truncation("least(context_limit, n_tokens)")
    return matched.selectExpr(
        "context_limit",
        "docs_at_least - IF(context_limit >= n_tokens, n_docs, 0) AS docs_cut",
        f"{tokens_kept} AS tokens_kept",
        f"total_tokens - {tokens_kept} AS tokens_lost",
    )


def _tokens_after_truncation(limit_expr: str) -> str:
    return f"(total_tokens - tokens_at_least + {limit_expr} * docs_at_least)"
