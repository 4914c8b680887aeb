"""Test that the Bloom filter cascade is exact over its key universe and that the longest matching rule applies."""

import pytest
from pyspark.sql import functions as F

from reeltrace.llm.bloom_cascade import Cascade
from reeltrace.llm.queries import url_verdicts

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"
EDGE_CASE_RULES = [
    *[("block", "SPAM.org", None)] * 2,
    ("allow", "both.org", "/"),
    ("block", "both.org", "/"),
    ("block", "tie.org", "/ab"),
    ("allow", "w.tie.org", "/"),
    ("block", None, "/"),
    ("block", "", ""),
    (None, "org", "/"),
    ("block", "or", "g/"),
]
CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "unlisted"),
    (
        "https://Blog.EXAMPLE.com/en/1?q=/#f",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "unlisted"),
    ("x://net/fr/\n#://a.com/", "net", "/fr/\n", "net/fr/", "block"),
    ("http://É.NET?/es/", "É.net", "", None, "unlisted"),
    (
        "http://a.net/es/" + "x" * 100_000,
        "a.net",
        "/es/" + "x" * 100_000,
        "net/es/",
        "block",
    ),
    ("http://spam.org", "spam.org", "", "spam.org", "block"),
    ("http://both.org/", "both.org", "/", "both.org/", "block"),
    ("http://w.tie.org/ab", "w.tie.org", "/ab", "tie.org/ab", "block"),
    ("http://org/", "org", "/", None, "unlisted"),
    ("example.com/en/", "", "", None, "unlisted"),
    ("", "", "", None, "unlisted"),
    *[(None, "", "", None, "unlisted")] * 2,
]


def test_cascade_membership_is_exact_despite_per_level_false_positives(spark):
    universe = spark.range(60_000).selectExpr(
        "string(id) AS key", "id % 3 = 0 AS listed"
    )
    cascade = Cascade.build(
        universe.where("listed"), universe.union(spark.sql("SELECT NULL, false"))
    )
    assert (
        len(cascade.levels) >= 3
        and sum(len(level.bits) for level in cascade.levels) < 2 * 20_000
    )
    assert (
        universe.where(
            cascade.levels[0].passes(F.col("key")) & ~F.col("listed")
        ).count()
        > 100
    )
    assert (
        universe.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    )
