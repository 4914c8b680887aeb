"""Compare the similarity join and dependent operators with brute-force results on inputs that stress pruning."""

import random

import pytest

from reeltrace.operators.catalogue import match_or_register
from reeltrace.operators.families import connected_components
from reeltrace.operators.first_come import sweep
from reeltrace.schemas import FEED_FILES, FINGERPRINT_INDEX, URL_LEDGER, Table

FINGERPRINTS = Table("prints", "file_md5 STRING, n_files BIGINT, hashes ARRAY<STRING>")
ARRIVALS = Table("arrivals", "turn BIGINT, file_md5 STRING, own_label STRING")
EDGES = Table("edges", "a BIGINT, b BIGINT")


def make_hash_range(first, last):
    return frozenset(f"h{number}" for number in range(first, last + 1))


def random_feature_sets(seed, count, prefix):
    """Generate hash sets for overlapping segments of one video, adding shared intro hashes to every third set."""
    rng, sets = random.Random(seed), {}
    for number in range(count):
        first = rng.randrange(150)
        intro_hashes = (
            make_hash_range(-rng.randrange(1, 5), -1)
            if number % 3 == 0
            else frozenset()
        )
        sets[f"{prefix}{number:03}"] = (
            make_hash_range(first, first + rng.choice([0, 4, 10, 20, 45]))
            | intro_hashes
        )
    return sets


@pytest.fixture
def prints(frame):
    return lambda sets: frame(
        FINGERPRINTS,
        [{"file_md5": key, "n_files": 1, "hashes": list(sets[key])} for key in sets],
    )


@pytest.fixture
def index(frame):
    return lambda sets: frame(
        FINGERPRINT_INDEX, [{"label": key, "hashes": list(sets[key])} for key in sets]
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of unresolved files after each registration pass."""
    unresolved_counts = []

    def sweep_spy(*args):
        *outputs, n_unresolved = sweep(*args)
        unresolved_counts.append(n_unresolved)
        return *outputs, n_unresolved

    monkeypatch.setattr("reeltrace.operators.catalogue.sweep", sweep_spy)
    return unresolved_counts


def test_connected_components_span_blocks(frame):
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, n) for n in range(1001, 1200)]
    pairs = [(n, -n) for n in range(2000, 2100)]
    components_df = connected_components(
        frame(EDGES, [{"a": a, "b": b} for a, b in chain + star + pairs]), block=200
    )
    groups = components_df.groupBy("component").agg({"node": "collect_set"}).collect()
    expected = [range(601), range(1000, 1200), *pairs]
    assert sorted(sorted(nodes) for _, nodes in groups) == sorted(map(sorted, expected))
