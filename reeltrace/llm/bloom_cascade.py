"""Bloom filter cascade: an exact membership test over a known key universe, as a single SQL expression.

The first level encodes the listed keys. The second encodes the unlisted keys that pass the first, the third encodes
the listed keys that pass the second, and so on until a level has no false positives (Larisch et al., "CRLite",
2017). The parity of the first level that rejects a key determines whether the key is listed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.staging import workspace
from reeltrace.runtime import exprs

MAX_BYTES = 16 * 1024 * 1024

# The size of the bitmaps that Spark's bitmap_construct_agg builds.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES
# Each level costs a Spark job, so cap its false positive rate at 2**-_MIN_PROBES rather than the more compact 1/2.
_MIN_PROBES = 4


class CascadeTooLarge(Exception):
    """Raised when the cascade would be too large to ship with every task."""


@dataclass(frozen=True)
class Level:
    seed: int
    n_probes: int
    n_pages: int
    bits: bytes = b""

    def filled(self, keys_df: DataFrame) -> Level:
        """Return a copy with the bits set for every ``key``. Executors build the pages; only those are collected."""
        bits_df = keys_df.select(F.explode(self._positions(F.col("key"))).alias("bit"))
        by_page = bits_df.groupBy(F.expr(f"bit div {_PAGE_BITS}"))
        pages = dict(
            by_page.agg(*exprs(f"bitmap_construct_agg(bit % {_PAGE_BITS})")).collect()
        )
        return replace(
            self,
            bits=b"".join(
                pages.get(page, bytes(_PAGE_BYTES)) for page in range(self.n_pages)
            ),
        )

    def passes(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            byte = F.substring(
                F.lit(self.bits), (F.shiftright(bit, 3) + 1).cast("INT"), F.lit(1)
            )
            return (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("INT"), (bit % 8).cast("INT"))
                == 1
            )

        return F.forall(self._positions(key), is_set)

    def _positions(self, key: Column) -> Column:
        hashes = (
            F.xxhash64(F.lit(self.seed), F.lit(probe), key)
            for probe in range(self.n_probes)
        )
        return F.array(
            *(F.pmod(value, F.lit(self.n_pages * _PAGE_BITS)) for value in hashes)
        )


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    @classmethod
    def build(
        cls, listed_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> Cascade:
        """Build a cascade from the listed keys and all keys that may be queried, both as string ``key`` columns.

        Keys are deduplicated and nulls are ignored. Each level's size is computed and checked against
        ``max_bytes`` before the level is built.
        """
        combined_df = listed_df.selectExpr("key", "true AS listed").union(
            universe_df.selectExpr("key", "false")
        )
        keys_df = (
            combined_df.where("key IS NOT NULL")
            .groupBy("key")
            .agg(*exprs("bool_or(listed) AS listed"))
        )
        levels: list[Level] = []
        with workspace(listed_df.sparkSession) as materialize:
            while True:
                keys_df, is_encoded = materialize(keys_df), F.col("listed") == (
                    len(levels) % 2 == 0
                )
                n_encoded, n_excluded = keys_df.agg(
                    F.count_if(is_encoded), F.count_if(~is_encoded)
                ).first()
                if not n_encoded:
                    return cls(tuple(levels))
                n_probes = max(_MIN_PROBES, (n_excluded // n_encoded).bit_length())
                level = Level(
                    len(levels),
                    n_probes,
                    math.ceil(n_encoded * n_probes / math.log(2) / _PAGE_BITS),
                )
                if (
                    sum(lvl.n_pages for lvl in (*levels, level)) * _PAGE_BYTES
                    > max_bytes
                ):
                    raise CascadeTooLarge(f"level {len(levels)} has {n_encoded} keys")
                levels.append(level.filled(keys_df.where(is_encoded)))
                keys_df = keys_df.where(is_encoded | levels[-1].passes(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether a key is listed (false for null). Keys outside the universe may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member
