"""Test data and brute-force reference implementations for the corpus tests. All texts and URLs are synthetic."""

import random
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """archive blocks bundles class content doc draw first guess host ids item key length n_tokens node
    origin page part path payload position range row rule size slot start tokens verdict words""".split()


def generate_words(seed, n_words, common_words=("the", "a", "of", "is")):
    """Generate words unique to this seed, mixed with common words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(common_words)
            if common_words and rng.random() < 0.3
            else f"w{seed}x{n}"
        )
        for n in range(n_words)
    ]


def apply_random_edits(words, seed, n_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(edited_words))
        edited_words[i : i + 1] = rng.choice(
            [[], ["the"], [f"new{seed}"], [edited_words[i], "extra"]]
        )
    return edited_words


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS), "0 AS `odd.name`"
    )


def compute_connected_components(sets, percent):
    """Return (key, set size, smallest key in its component, degree) for each set in the Jaccard similarity graph."""
    adjacency = {key: [] for key in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            adjacency[a].append(b)
            adjacency[b].append(a)
    component_ids = {}
    for key in sorted(sets):
        stack = [key]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = key
                stack += adjacency[node]
    return [
        (key, len(sets[key]), component_ids[key], len(adjacency[key])) for key in sets
    ]
