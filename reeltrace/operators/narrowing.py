"""Push a key filter down to a large table's scan, so that non-matching rows are dropped early."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.operators import skew
from reeltrace.runtime import materialize, materialize_with_metric, exprs

BUCKET_BITS = 14

# Maximum number of 64-bit words in the Bloom filter table. Each key sets three bits of one word.
_FILTER_WORDS = 2**21


def key_bucket_sql(
    columns: tuple[str, ...], bits: int = BUCKET_BITS, stride: int = 1
) -> str:
    """Return SQL for a key's bucket name: the leading bits of its hash. A shorter name covers all names it prefixes.

    Each range of ``stride`` consecutive integers has the same hash.
    """
    key_exprs = (
        columns if stride == 1 else [f"{column} DIV {stride}" for column in columns]
    )
    return hash_bucket_sql(f"xxhash64({', '.join(key_exprs)})", bits)


def hash_bucket_sql(key_hash: str, bits: int = BUCKET_BITS) -> str:
    """Like :func:`key_bucket_sql`, but for a key's precomputed ``xxhash64``."""
    return f"concat('h', left(lpad(bin({key_hash}), 64, '0'), {bits}))"


class RowKeyFilter:
    """Semi- and anti-join filter over materialized ``keys`` with a measured ``size`` in bytes.

    Ids that exceed the broadcast limit are packed into a bitmap of 64-bit words, so that adjacent ids share a row. The
    filtered table is then shuffled only if the bitmap also exceeds the limit.
    """

    def __init__(self, keys: DataFrame, size: int):
        self._on = keys.columns
        if size > skew.BROADCAST_BYTES and [dtype for _, dtype in keys.dtypes] == [
            "bigint"
        ]:
            (key,) = keys.columns
            word_index = f"shiftright({key}, 6)"
            mask = f"shiftleft(1L, int({key} & 63))"
            bitmap = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
                *exprs(f"bit_or({mask}) AS _bits")
            )
            keys, size = materialize_with_metric(
                bitmap,
                f"{skew.broadcast_size_sql(bitmap.select('_word'))} + 8 * count(*)",
            )
            self._on = F.expr(f"{word_index} = _word AND (_bits & {mask}) != 0")
        self._keys = skew.with_join_hint(keys, size)
        self.are_broadcast = size <= skew.BROADCAST_BYTES

    def among(self, df: DataFrame) -> DataFrame:
        return df.join(self._keys, self._on, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self._keys, self._on, "anti")


class LookupKeys:
    """The distinct ``keys`` in the given columns, materialized and measured once. Keys containing nulls are dropped."""

    def __init__(self, df: DataFrame, *columns: str, stride: int = 1):
        keys = df.select(*columns).dropna().distinct()
        metrics = f"struct({skew.broadcast_size_sql(keys)}, collect_set({key_bucket_sql(columns, stride=stride)}))"
        self.columns, (self.keys, (self._size, self.buckets)) = (
            columns,
            materialize_with_metric(keys, metrics),
        )

    @classmethod
    def of(
        cls, source: DataFrame | LookupKeys, columns: tuple[str, ...], stride: int = 1
    ) -> LookupKeys:
        """Build keys from a DataFrame, or return an existing instance unchanged so that lookups can share it."""
        return (
            source
            if isinstance(source, LookupKeys)
            else cls(source, *columns, stride=stride)
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys.

        Small key sets are broadcast. For larger ones, a bounded-size Bloom filter is broadcast instead, and only the
        rows that pass it are shuffled for the exact semi join.
        """
        if self._size <= skew.BROADCAST_BYTES:
            return df.join(F.broadcast(self.keys), list(self.columns), "semi").select(
                *df.columns
            )
        word_index, mask = self._filter_place
        candidates = df.join(
            F.broadcast(self._filter),
            F.expr(f"{word_index} = _word AND (_bits & {mask}) = {mask}"),
            "semi",
        )
        return skew.lookup_join(
            candidates,
            skew.with_join_hint(self.keys, self._size),
            *self.columns,
            how="semi",
        )

    @property
    def _filter_place(self) -> tuple[str, str]:
        key_hash = f"xxhash64({', '.join(self.columns)})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (24, 30, 36)
        )
        return f"pmod({key_hash}, {_FILTER_WORDS})", f"({mask})"

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._filter_place
        return materialize(
            self.keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
                *exprs(f"bit_or({mask}) AS _bits")
            )
        )
