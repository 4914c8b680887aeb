"""Parallel first-come, first-served conflict resolution.

Items are ordered by ``turn``. An item is accepted unless an earlier *accepted* item holds a resource that it
claims; rejected items hold nothing. Feed files claim record keys this way, and new creatives claim index entries.

Claims are range-partitioned by ``turn`` into blocks, and each task scans one block. An item that depends on
another block stays unresolved until the next pass. Every pass resolves at least the first block, so even a chain
of conflicts across all items takes few passes, and independent conflicts are resolved in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import materialize_with_metric, exprs, spill, union_all

# Claim status (``standing``): the resource has no earlier claim, has an unresolved one, or is already held.
FREE, CONTESTED, TAKEN = 0, 1, 2

CLAIMS_PER_BLOCK = 500_000


def resolve_claims_in_order(
    claims: DataFrame, block_size: int = CLAIMS_PER_BLOCK
) -> DataFrame:
    """Resolve ``(item, turn, resource, standing)`` claims. Return each ``item`` and whether it was accepted (``won``)."""
    resolved = []
    while True:
        claims, results, n_unresolved = sweep(claims, block_size)
        resolved.append(results.where("won IS NOT NULL"))
        if not n_unresolved:
            return union_all(resolved)
        active_claims = claims.join(results.where("won IS NOT FALSE"), "item")
        resource_states = active_claims.groupBy("resource").agg(
            *exprs("bool_or(won) AS taken", "min(turn) AS first_turn")
        )
        status_sql = f"CASE WHEN taken THEN {TAKEN} WHEN turn = first_turn THEN {FREE} ELSE {CONTESTED} END"
        unresolved = lookup_join(
            active_claims.where("won IS NULL"), resource_states, "resource"
        )
        claims = spill(
            unresolved.selectExpr(
                "item", "turn", "resource", f"{status_sql} AS standing"
            )
        )


def sweep(
    claims: DataFrame, block_size: int = CLAIMS_PER_BLOCK
) -> tuple[DataFrame, DataFrame, int]:
    """Run one pass. Return the materialized claims, the per-item results (null if unresolved) and the unresolved count."""
    claims, n_claims = materialize_with_metric(claims, "count(*)")
    blocks = claims.repartitionByRange(
        n_claims // block_size + 1, "turn"
    ).sortWithinPartitions("turn")
    results = blocks.selectExpr("item", "resource", "standing").mapInArrow(
        _resolve_block_claims,
        f"item {claims.schema['item'].dataType.simpleString()}, won BOOLEAN",
    )
    return claims, *materialize_with_metric(results, "count_if(won IS NULL)")


def _resolve_block_claims(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    resource_states, items, accepted = {}, [], []
    for item, claims in groupby(rows, key=itemgetter(0)):
        statuses = {
            resource: resource_states.setdefault(resource, status)
            for _, resource, status in claims
        }
        worst_status = max(statuses.values())
        if worst_status != TAKEN:
            resource_states.update(
                dict.fromkeys(statuses, TAKEN if worst_status == FREE else CONTESTED)
            )
        items.append(item)
        accepted.append(None if worst_status == CONTESTED else worst_status == FREE)
    if items:
        yield pa.record_batch({"item": items, "won": pa.array(accepted, pa.bool_())})
