"""Build the part of a prefix trie spanned by one sorted block of paths, using union-find.

Adjacent paths in sort order are connected by an edge whose depth is the length of their longest common prefix. Edges
are processed deepest first, each merging two components at a branching node. A node on the block's first or last path
is *open*: it may have members in other blocks. Its subtree is contracted to a *stub*, which has the same schema as a
path, so the same code merges the stubs of adjacent blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import pairwise

from reeltrace.sources.batches import Record

DIGEST_BYTES = 16
# Row kinds: a finalized node, the end of a conversation, the root of a later segment's tree, and a stub.
NODE, END, JOINT, STUB = range(4)
FOREST_SCHEMA = """kind INT, conv_id BIGINT, depth BIGINT, parent_conv_id BIGINT, n_convs BIGINT, n_children BIGINT,
    n_leaves BIGINT, saved_tokens BIGINT, turn_digest BINARY, key BINARY, parent_key BINARY,
    segment BIGINT, anchor BINARY, digests BINARY, words ARRAY<BIGINT>, is_path BOOLEAN"""

_DISJOINT = -1


@dataclass(slots=True)
class _Component:
    """The current root node of a run of adjacent paths. ``waiting`` buffers rows until its ``conv_id`` is known."""

    segment: int
    anchor: bytes
    digests: bytes
    words: list[int]
    conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    is_path: bool
    depth: int = 0
    is_open: bool = False
    waiting: list[Record] = field(default_factory=list)

    def totals(self) -> Record:
        return {
            "conv_id": self.conv_id,
            "n_convs": self.n_convs,
            "n_children": self.n_children,
            "n_leaves": self.n_leaves,
            "saved_tokens": self.saved_tokens,
        }

    def prefix(self) -> bytes:
        return self.digests[: self.depth * DIGEST_BYTES]

    def key(self) -> bytes:
        return blake2b(
            b"%d %b%b" % (self.segment, self.anchor, self.prefix()),
            digest_size=DIGEST_BYTES,
        ).digest()

    def absorb(self, other: _Component) -> None:
        if other.n_convs and (not self.n_convs or other.conv_id < self.conv_id):
            self.conv_id = other.conv_id
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.is_path |= other.is_path
        self.is_open |= other.is_open
        self.waiting += other.waiting


@dataclass(frozen=True)
class Forest:
    """One merge level. The first level reads conversations, later ones read stubs, and the last has no open nodes."""

    segment_turns: int
    is_first: bool
    is_last: bool

    def grow(self, rows: Iterator[Record]) -> Iterator[Record]:
        """Yield ``FOREST_SCHEMA`` rows for a block sorted by ``segment``, ``anchor`` and ``digests``."""
        components = [self._single(row) for row in rows]
        if components and not self.is_last:
            components[-1].is_open = next(
                component for component in components if component.is_path
            ).is_open = True
        parents = list(range(len(components)))
        sizes = [1] * len(components)

        def find(idx: int) -> int:
            while parents[idx] != idx:
                parents[idx] = parents[parents[idx]]
                idx = parents[idx]
            return idx

        edges = [
            (_common_prefix_turns(left, right), i)
            for i, (left, right) in enumerate(pairwise(components))
        ]
        for depth, i in sorted(
            (edge for edge in edges if edge[0] != _DISJOINT), reverse=True
        ):
            small, large = sorted((find(i), find(i + 1)), key=sizes.__getitem__)
            yield from self._lift(components[small], depth)
            yield from self._lift(components[large], depth)
            components[large].absorb(components[small])
            parents[small], sizes[large] = large, sizes[large] + sizes[small]
        for idx, parent in enumerate(parents):
            if idx == parent:
                yield from self._lift(components[idx], _DISJOINT)

    def _single(self, row: Record) -> _Component:
        component = _Component(**row, depth=len(row["words"]))
        if self.is_first and component.depth < self.segment_turns:
            component.waiting.append(
                {
                    "kind": END,
                    "conv_id": component.conv_id,
                    "depth": self._depth(component),
                }
            )
        return component

    def _depth(self, component: _Component) -> int:
        return component.segment * self.segment_turns + component.depth

    def _lift(self, component: _Component, depth: int) -> Iterator[Record]:
        """Finalize or contract the component's nodes deeper than ``depth``. No remaining edge can reach them."""
        while component.depth > depth:
            yield from (
                self._contract(component)
                if component.is_open
                else self._finish(component)
            )
            component.depth, component.is_path = component.depth - 1, False

    def _finish(self, component: _Component) -> list[Record]:
        output_rows = component.waiting
        for row in output_rows:
            row["parent_conv_id"] = component.conv_id
        component.n_leaves += (
            not component.n_children and component.depth < self.segment_turns
        )
        node = {
            "kind": NODE,
            "depth": self._depth(component),
            "key": None if self.is_first else component.key(),
        }
        if not component.depth:
            return [
                *output_rows,
                node
                | component.totals()
                | {"kind": JOINT if component.segment else NODE},
            ]
        component.saved_tokens += (component.n_convs - 1) * component.words[
            component.depth - 1
        ]
        component.waiting = [
            node
            | component.totals()
            | {"turn_digest": component.prefix()[-DIGEST_BYTES:]}
        ]
        component.n_children = 1
        return output_rows

    def _contract(self, component: _Component) -> list[Record]:
        if not component.n_convs:
            return []
        output_rows = component.waiting
        key = component.key()
        for row in output_rows:
            row["parent_key"] = key
        sort_fields = {
            "segment": component.segment,
            "anchor": component.anchor,
            "digests": component.prefix(),
        }
        output_rows.append(
            sort_fields
            | component.totals()
            | {
                "kind": STUB,
                "words": component.words[: component.depth],
                "is_path": component.is_path,
            }
        )
        component.n_convs = component.n_children = component.n_leaves = (
            component.saved_tokens
        ) = 0
        component.waiting = []
        return output_rows


def _common_prefix_turns(left: _Component, right: _Component) -> int:
    if (left.segment, left.anchor) != (right.segment, right.anchor):
        return _DISJOINT
    n_bytes = min(len(left.digests), len(right.digests))
    diff_bits = int.from_bytes(left.digests[:n_bytes]) ^ int.from_bytes(
        right.digests[:n_bytes]
    )
    return (8 * n_bytes - diff_bits.bit_length()) // (8 * DIGEST_BYTES)
