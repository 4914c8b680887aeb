"""Test that the pipeline applies every stage's filter and handles edge-case rows end to end."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_words,
)

BENCHMARK_ITEM = generate_words(50, 30)
GREEK = "ο καιρός ήταν καλός και τα παιδιά έπαιζαν στον κήπο με τους φίλους τους"

CLEAN_ROWS = [
    (1, " ".join(generate_words(1, 120)), "en"),
    (2, GREEK, "el"),
    (None, " ".join(GREEK.split()[::-1]), None),
    (3, "the weather is fine " * 100_000, "en"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [
        (10, None, "en"),
        (11, "", "en"),
        (12, "12 + 3", "el"),
        (13, "ж", None),
    ],
    "ngram_jaccard_join": [
        (20, " ".join(apply_random_edits(generate_words(1, 120), 1, 1)), "en"),
        CLEAN_ROWS[1],
        (21, GREEK, None),
    ],
    "decontamination": [
        (
            30,
            " ".join(generate_words(4, 40) + BENCHMARK_ITEM + generate_words(5, 40)),
            "en",
        )
    ],
}
ROWS = CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture
def tables(table, tmp_path):
    table(
        BENCHMARK_SCHEMA,
        [(1, " ".join(BENCHMARK_ITEM)), (None, None)],
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


@pytest.mark.parametrize(
    ("rows", "clean"), [(ROWS, CLEAN_ROWS), ([], [])], ids=["odd rows", "empty table"]
)
def test_pipeline_returns_token_ids_for_clean_documents(
    spark, table, tables, library_ids, rows, clean
):
    table(DOCUMENTS_SCHEMA, rows, tables / "documents.parquet")
    result = corpus_pipeline.run_pipeline(spark, str(tables))
    assert result.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
    actual = [(row.doc_id, row.token_ids) for row in result.collect()]
    assert len(actual) == len(clean) and dict(actual) == {
        doc_id: library_ids(text) for doc_id, text, _ in clean
    }
