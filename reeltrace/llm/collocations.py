"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Counts are laid out as in disk-based n-gram model estimation (Heafield et al., ACL 2013). In prefix order, a phrase
sorts after its prefixes and immediately before its extensions. The streams for all phrase lengths can therefore be
merged in one pass, with one cursor per length, and each phrase gets the counts it needs without a hash table. Suffix
order does the same for suffixes and left extensions.

A stream can be range-partitioned at any key, even among the phrases that start with one very common word. The few
counts needed across a range boundary are replicated to the other side.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from reeltrace.llm.phrase_counts import find_frequent_phrases
from reeltrace.llm.staging import stored, workspace
from reeltrace.operators.skew import top_n_per_key
from reeltrace.sources.batches import Record, map_partitions

# A key is a phrase with a space after every word, so word prefixes are also string prefixes of the key. ``parts`` holds
# the sub-phrase counts collected so far, and is null in replicated rows.
_STREAM_SCHEMA = (
    "lang STRING, key STRING, count BIGINT, extension BIGINT, parts ARRAY<BIGINT>"
)
_REVERSED_KEY_SQL = "array_join(transform(reverse(array_remove(split({}, ' '), '')), word -> word || ' '), '') AS key"
_SAMPLES_PER_RANGE = 16
_SORT_KEY = itemgetter("lang", "key")


@dataclass(frozen=True)
class CollocationRule:
    """Collocation mining settings. Candidates have two to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is absorbed (dropped) if a longer one contains it and has at least ``absorbed_percent`` of its count.
    ``top`` limits the results per language. ``range_phrases`` is the approximate number of phrases per task; it only
    affects partitioning, never the result.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_percent: int = 100
    top: int = 2000
    range_phrases: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.max_words - 1,
                self.min_count,
                self.absorbed_percent,
                self.top,
                self.range_phrases,
            )
            < 1
        ):
            raise ValueError(f"{self} is out of range")


def score_phrases(
    docs: DataFrame, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Score every candidate phrase in ``text``, per ``lang``, by its lowest-scoring split into two parts.

    Columns: ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the parts, the language's word count
    ``n``, ``score`` = floor(1000 a n / (l r)) in exact arithmetic, and whether it is ``absorbed`` by a longer
    candidate. Ties between splits go to the first. A to Z are lower-cased, phrases never cross punctuation or line
    breaks, and occurrences may overlap.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, duplicate rows are each
    counted, other columns are ignored, and empty input gives an empty result.
    """
    with workspace(docs.sparkSession) as stage:
        counts = find_frequent_phrases(docs, rule.max_words, rule.min_count, stage)
        add_counts = partial(
            _add_prefix_counts,
            n_phrases=counts.count(),
            range_phrases=rule.range_phrases,
        )
        initial_cols = (
            "count",
            "0L AS extension",
            "CAST(array() AS ARRAY<BIGINT>) AS parts",
        )
        by_suffix = stage(
            add_counts(
                counts.selectExpr(
                    "lang", _REVERSED_KEY_SQL.format("phrase"), *initial_cols
                )
            )
        )
        by_prefix = add_counts(
            by_suffix.selectExpr(
                "lang", _REVERSED_KEY_SQL.format("key"), "count", "extension", "parts"
            )
        )
        return stored(score_weakest_splits(by_prefix, rule.absorbed_percent))


def mine_collocations(
    docs: DataFrame, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Return the top non-absorbed phrases per language from :func:`score_phrases`, with a 1-based ``rank``.

    Ties in ``score`` are broken by descending count, then by phrase in UTF-8 byte order.
    """
    unabsorbed = score_phrases(docs, rule).where("NOT absorbed")
    top_phrases = top_n_per_key(
        unabsorbed, ["lang"], "struct(-score, -a, phrase)", rule.top
    )
    return top_phrases.selectExpr(
        "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_weakest_splits(stream: DataFrame, absorbed_percent: int) -> DataFrame:
    """Score each row by its weakest split. ``parts`` holds suffix counts (0, 1, ... words), then prefix counts."""
    phrases = stream.selectExpr("*", "int(size(parts) DIV 2) AS width").where(
        "width > 1"
    )
    left = "parts[width + k]"
    right = "parts[width - k]"
    as_decimal = "CAST({} AS DECIMAL(19))".format
    score = (
        f"{as_decimal('count')} * parts[0] * 1000 DIV ({as_decimal(left)} * {right})"
    )
    splits = f"transform(sequence(1, width - 1), k -> struct({score} AS score, k, {left} AS l, {right} AS r))"
    return phrases.selectExpr("*", f"array_min({splits}) AS cut").selectExpr(
        "lang",
        "rtrim(key) AS phrase",
        "count AS a",
        "cut.l",
        "cut.r",
        "parts[0] AS n",
        "cut.score",
        f"100 * {as_decimal('extension')} >= {absorbed_percent} * {as_decimal('count')} AS absorbed",
    )


def _add_prefix_counts(
    stream: DataFrame, n_phrases: int, range_phrases: int
) -> DataFrame:
    """Sort a stream by key, adding to each row the counts of its prefixes and of its most frequent extension."""
    n_ranges = max(
        n_phrases // range_phrases + 1,
        stream.sparkSession.sparkContext.defaultParallelism,
    )
    fraction = min(n_ranges * _SAMPLES_PER_RANGE / max(n_phrases, 1), 1.0)
    sample = sorted(
        map(tuple, stream.select("lang", "key").sample(fraction, seed=0).collect())
    )
    boundaries = sample[:: max(len(sample) // n_ranges, 1)][1:]
    routed = map_partitions(
        stream,
        partial(_route_to_ranges, cuts=boundaries),
        f"{_STREAM_SCHEMA}, range INT",
    )
    ranges = routed.repartitionById(len(boundaries) + 1, "range").sortWithinPartitions(
        "lang", "key"
    )
    return map_partitions(ranges.drop("range"), _merge, _STREAM_SCHEMA)


def _route_to_ranges(
    rows: Iterator[Record], cuts: list[tuple[str, str]]
) -> Iterator[Record]:
    """Assign each phrase to its range partition and replicate it to later ranges that hold its extensions.

    If a phrase's immediate prefix is in an earlier range, also emit the prefix's maximum extension count there.
    """
    extension_counts = {}
    for row in rows:
        lang, key = _SORT_KEY(row)
        range_id = replica_id = bisect_right(cuts, (lang, key))
        yield row | {"range": range_id}
        while (
            replica_id < len(cuts)
            and cuts[replica_id][0] == lang
            and cuts[replica_id][1].startswith(key)
        ):
            replica_id += 1
            yield row | {"range": replica_id, "parts": None}
        prefix = lang, key[: key.rfind(" ", 0, -1) + 1]
        if range_id and prefix < cuts[range_id - 1]:
            extension_counts[prefix] = max(
                extension_counts.get(prefix, 0), row["count"]
            )
    for (lang, key), count in extension_counts.items():
        yield {
            "lang": lang,
            "key": key,
            "count": 0,
            "extension": count,
            "range": bisect_right(cuts, (lang, key)),
        }


def _merge(rows: Iterator[Record]) -> Iterator[Record]:
    """Merge a sorted range using one cursor per phrase length. Each row is emitted when its cursor advances."""
    cursors = []

    def flush_cursors(length: int) -> Iterator[Record]:
        yield from (row for row in cursors[length:] if row["parts"] is not None)
        del cursors[length:]

    for (_, key), group in groupby(rows, _SORT_KEY):
        key_rows = list(group)
        row = max(key_rows, key=itemgetter("count")) | {
            "extension": max(map(itemgetter("extension"), key_rows))
        }
        yield from flush_cursors(key.count(" "))
        if cursors:
            cursors[-1]["extension"] = max(cursors[-1]["extension"], row["count"])
        if row["parts"] is not None:
            row["parts"] += [cursor["count"] for cursor in cursors]
        cursors.append(row)
    yield from flush_cursors(0)
